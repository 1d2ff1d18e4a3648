"""Joins of rows to one row per key that stay even when a key is hot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``groups``, which were aggregated by ``keys``.

    Adaptive execution splits a hot key's rows only if both sides were shuffled for
    the join itself. An aggregate is already dealt by its keys, so its rows would
    stay where they are and the hot key whole. The keys are therefore passed
    through a function that changes nothing, and the few group rows are dealt anew.
    """
    kinds = dict(groups.dtypes)
    same = {k: F.concat(k, F.lit("" if kinds[k] == "string" else b"")) if kinds[k] in ("string", "binary") else F.col(k).bitwiseXOR(F.lit(0)) for k in keys}
    return rows.join(groups.withColumns(same), keys, how)
