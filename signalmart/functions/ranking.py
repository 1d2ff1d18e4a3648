"""Exact cross-sectional ranks and medians that survive a hot group.

A percent rank needs a group's values in order. Full rows are never sorted for it.
Rows of one input partition that share a value become one narrow row with their
number, so a day on which every ticker has the same value is a handful of rows. A running
sum of these numbers in value order gives the rank, and a narrow table of ranks is joined
back to the rows by their key.

A median splits each group into value ranges first: approximate quantiles give the bounds, a
small table of row counts tells which ranges hold the middle positions, and only those are
sorted. The approximate quantiles decide how evenly the work is split, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmart.session import shared_dir

DIRECT = "window"
BUCKETED = "bucketed"
COUNTED = "counted"


@dataclass(frozen=True)
class RankSpec:
    """Percent rank of ``column`` (or of ``-column`` when ``negate``) into ``out``."""

    out: str
    column: str
    negate: bool = False

    def key(self) -> Column:
        x = F.col(self.column).cast("double")
        return -x if self.negate else x


def percent_ranks(
    df: DataFrame,
    group: Sequence[str],
    specs: Sequence[RankSpec],
    row_key: Sequence[str] = ("ticker",),
    strategy: str = COUNTED,
) -> DataFrame:
    """Add one percent-rank column per spec, ranking rows within ``group``.

    The percent rank of x is the number of the group's rows with a smaller
    value divided by (n - 1), and 0 for a group of one row. A null counts as
    larger than every value and nulls tie, so a null ranks highest.

    ``row_key`` tells the rows of a group apart. The direct strategy, a plain window,
    sorts each group's full rows in one task and is there for comparison.
    """
    if strategy == DIRECT:
        for spec in specs:
            w = Window.partitionBy(*group).orderBy(spec.key().asc_nulls_last())
            df = df.withColumn(spec.out, F.percent_rank().over(w))
        return df
    if strategy != COUNTED:
        raise ValueError(f"unknown ranking strategy {strategy!r}")
    keys = [*group, *row_key]
    values = F.array(*[F.struct(F.lit(i).alias("_spec"), s.key().isNull().alias("_last"), s.key().alias("_value")) for i, s in enumerate(specs)])
    held = (
        df.select(*keys, F.spark_partition_id().alias("_part"), F.explode(values).alias("_v"))
        .groupBy(*group, "_v._spec", "_v._last", "_v._value", "_part")
        .agg(F.collect_list(F.struct(*row_key)).alias("_rows"), F.count(F.lit(1)).alias("_n"))
    )
    in_order = Window.partitionBy(*group, "_spec").orderBy("_last", "_value")
    up_to = F.sum("_n").over(in_order)
    ties = F.sum("_n").over(in_order.rangeBetween(Window.currentRow, Window.currentRow))
    others = F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) - F.lit(1)
    rank = F.coalesce(F.try_divide((up_to - ties).cast("double"), others.cast("double")), F.lit(0.0))
    ranked = held.select(*group, "_spec", "_rows", rank.alias("_rank"))
    ranks = (
        ranked.select(*group, "_spec", "_rank", F.explode("_rows").alias("_row"))
        .select(*group, "_row.*", "_spec", "_rank")
        .groupBy(*keys)
        .agg(*[F.max(F.when(F.col("_spec") == i, F.col("_rank"))).alias(s.out) for i, s in enumerate(specs)])
    )
    return df.join(ranks, keys)


def _small(df: DataFrame, few_groups: bool) -> DataFrame:
    return F.broadcast(df) if few_groups else df


def _materialise(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _range_of(key: str, bounds: str, ranges: int) -> Column:
    """How many quantile bounds lie below the key; a null key goes to the last range."""
    below = F.coalesce(F.size(F.filter(bounds, lambda b: b < F.col(key))), F.lit(0))
    return F.when(F.col(key).isNull(), F.lit(ranges)).otherwise(below)


def _assign_ranges(
    df: DataFrame, group: list[str], keys: list[str], ranges: int, few_groups: bool
) -> DataFrame:
    """Add ``_range<i>`` for each key from one quantile aggregate over all keys."""
    probs = [i / ranges for i in range(1, ranges)]
    bounds = df.groupBy(*group).agg(
        *[F.percentile_approx(k, probs, 1000).alias(f"_bounds{i}") for i, k in enumerate(keys)]
    )
    out = df.join(_small(bounds, few_groups), group, "left")
    out = out.withColumns({f"_range{i}": _range_of(k, f"_bounds{i}", ranges) for i, k in enumerate(keys)})
    return out.drop(*[f"_bounds{i}" for i in range(len(keys))])


def _range_offsets(df: DataFrame, group: list[str], n_keys: int, weight: Column) -> DataFrame:
    """Per (group, key index, range): rows in the range, rows in lower ranges, group size."""
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("_k"), F.col(f"_range{i}").alias("_range")) for i in range(n_keys)]))
    counts = (
        df.select(*group, weight.alias("_w"), pairs.alias("_p"))
        .groupBy(*group, "_p._k", "_p._range")
        .agg(F.sum("_w").alias("_cnt"))
    )
    below = Window.partitionBy(*group, "_k").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(below), F.lit(0))).withColumn(
        "_n", F.sum("_cnt").over(Window.partitionBy(*group, "_k"))
    )


def exact_median(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    out: str,
    ranges: int = 256,
    few_groups: bool = True,
    strategy: str = BUCKETED,
) -> DataFrame:
    """One row per group holding a non-null ``value``: the exact median.

    For an even count it is the mean of the two middle values. On the
    bucketed plan, repeated values are collapsed into (value, multiplicity)
    first, so a value repeated a billion times is one row, and only the one or
    two ranges holding the middle positions are ever sorted. The direct plan
    sorts each group in one task and is there for comparison.
    """
    group = list(group)
    rows = df.where(F.col(value).isNotNull())
    if strategy == DIRECT:
        return _direct_median(rows, group, value, out)
    distinct = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    keyed = _materialise(_assign_ranges(distinct.withColumn("_key0", F.col(value)), group, ["_key0"], ranges, few_groups))
    offsets = _range_offsets(keyed, group, 1, F.col("_c")).drop("_k").withColumnRenamed("_range", "_range0")
    lower_pos = F.floor((F.col("_n") + F.lit(1)) / F.lit(2))
    upper_pos = F.floor(F.col("_n") / F.lit(2)) + F.lit(1)

    def holds(pos: Column) -> Column:
        return (pos > F.col("_off")) & (pos <= F.col("_off") + F.col("_cnt"))

    targets = offsets.withColumn("_k1", lower_pos).withColumn("_k2", upper_pos).where(
        holds(F.col("_k1")) | holds(F.col("_k2"))
    )
    cand = keyed.join(_small(targets.drop("_n", "_cnt"), few_groups), [*group, "_range0"])
    running = Window.partitionBy(*group, "_range0").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cand = cand.withColumn("_hi", F.col("_off") + F.sum("_c").over(running)).withColumn(
        "_lo", F.col("_hi") - F.col("_c") + F.lit(1)
    )

    def at(pos: str) -> Column:
        return (F.col("_lo") <= F.col(pos)) & (F.col(pos) <= F.col("_hi"))

    mid = cand.groupBy(*group).agg(
        F.max(F.when(at("_k1"), F.col(value))).alias("_a"),
        F.max(F.when(at("_k2"), F.col(value))).alias("_b"),
    )
    return mid.select(*group, ((F.col("_a") + F.col("_b")) / F.lit(2.0)).alias(out))


def _direct_median(rows: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    """Exact median from the two middle values found by a per-group sort."""
    w = Window.partitionBy(*group).orderBy(value)
    ranked = rows.select(
        *group, value, F.row_number().over(w).alias("_rn"), F.count(F.lit(1)).over(Window.partitionBy(*group)).alias("_n")
    )
    lower = F.floor((F.col("_n") + F.lit(1)) / F.lit(2))
    upper = F.floor(F.col("_n") / F.lit(2)) + F.lit(1)
    mid = ranked.groupBy(*group).agg(
        F.max(F.when(F.col("_rn") == lower, F.col(value))).alias("_a"),
        F.max(F.when(F.col("_rn") == upper, F.col(value))).alias("_b"),
    )
    return mid.select(*group, ((F.col("_a") + F.col("_b")) / F.lit(2.0)).alias(out))
