"""The semantic layer: named dimensions and measures over the two serving views.

A metric question names a view, some dimensions and some measures; each
measure is aggregated by its declared default. The answer is an ordinary
filter and group-by, so Spark plans it like any other aggregate. The two views
are not related to each other, so a question uses one of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SemanticTable:
    """Declared fields of one serving view."""

    name: str
    dimensions: tuple[str, ...]
    time_dimensions: tuple[str, ...]
    measures: dict[str, str]


WATCHLIST = SemanticTable(
    name="watchlist",
    dimensions=("ticker", "company_name", "sector", "signal_label", "source_signal", "source_smart_money_label"),
    time_dimensions=("trade_date",),
    measures={"score": "avg", "persist_days_20d": "avg", "ret_20d_pct": "avg", "avg_value_20d": "avg"},
)

POSITION_SIZING = SemanticTable(
    name="position_sizing",
    dimensions=("ticker", "signal_label", "sizing_caveat"),
    time_dimensions=("trade_date",),
    measures={
        "suggested_weight": "avg",
        "kelly_full": "avg",
        "win_rate": "avg",
        "payoff_ratio": "avg",
        "edge_sample_size": "max",
    },
)

MODEL = {t.name: t for t in (WATCHLIST, POSITION_SIZING)}

# Time grains a time dimension can be truncated to, as "<dimension>__<grain>".
GRAINS = {"day": None, "week": "week", "month": "month", "quarter": "quarter", "year": "year"}

_AGGREGATES = {"avg": F.avg, "max": F.max, "min": F.min, "sum": F.sum, "count": F.count}


def _dimension(table: SemanticTable, name: str) -> Column:
    if name in table.dimensions:
        return F.col(name)
    base, _, grain = name.partition("__")
    if base in table.time_dimensions and grain in GRAINS:
        unit = GRAINS[grain]
        col = F.col(base) if unit is None else F.date_trunc(unit, F.col(base)).cast("date")
        return col
    raise KeyError(f"{name!r} is not a dimension of {table.name}")


def metric_query(
    view: DataFrame,
    table: SemanticTable,
    dimensions: Sequence[str],
    measures: Sequence[str],
    where: Column | None = None,
    aliases: dict[str, str] | None = None,
) -> DataFrame:
    """Group ``view`` by named dimensions and aggregate named measures by their defaults.

    A time dimension may carry a grain, as in ``trade_date__month``. Each
    measure ``m`` with default ``agg`` becomes column ``<agg>_<m>``. ``where``
    filters rows before grouping; ``aliases`` renames dimension columns.
    """
    aliases = aliases or {}
    rows = view if where is None else view.where(where)
    dims = [_dimension(table, d).alias(aliases.get(d, d)) for d in dimensions]
    aggs = []
    for m in measures:
        if m not in table.measures:
            raise KeyError(f"{m!r} is not a measure of {table.name}")
        agg = table.measures[m]
        aggs.append(_AGGREGATES[agg](m).alias(f"{agg}_{m}"))
    return rows.groupBy(*dims).agg(*aggs)


def metric_query_watchlist(watchlist: DataFrame) -> DataFrame:
    """Average score, persistence, return and liquidity by label and month of the latest row."""
    return metric_query(
        watchlist,
        WATCHLIST,
        ["signal_label", "trade_date__month"],
        ["score", "persist_days_20d", "ret_20d_pct", "avg_value_20d"],
        aliases={"trade_date__month": "month"},
    )


def metric_query_sizing(sizing: DataFrame) -> DataFrame:
    """Weights, Kelly, win rate and payoff by label and caveat, by their declared defaults."""
    return metric_query(
        sizing,
        POSITION_SIZING,
        ["signal_label", "sizing_caveat"],
        ["suggested_weight", "kelly_full", "win_rate", "payoff_ratio", "edge_sample_size"],
    )


def metric_query_by_sector(watchlist: DataFrame) -> DataFrame:
    """Average score and 20-row return of the accumulation labels per sector."""
    return metric_query(
        watchlist,
        WATCHLIST,
        ["sector", "signal_label"],
        ["score", "ret_20d_pct"],
        where=F.col("signal_label").isin("STEALTH_ACCUMULATION", "ACCUMULATION"),
    )
