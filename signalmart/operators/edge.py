"""Edge: how each label performed over the following 20 rows.

The edge pools all dates in-sample and counts a zero return as a loss. The
label is a hot key (one label usually holds most observations), so every
statistic here is a mergeable aggregate that Spark combines map-side, and the
exact median uses the range-split plan of :mod:`signalmart.functions.ranking`
instead of collecting a label's returns into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmart import config
from signalmart.functions.numeric import ratio, share
from signalmart.functions.ranking import BUCKETED, exact_median
from signalmart.operators.factors import WINDOW_END

RET = "fwd_ret_20d"


def edge_measures(ret: str = RET) -> list[Column]:
    """Count, win rate, mean win and absolute mean loss of a forward return."""
    r = F.col(ret)
    return [
        F.count(F.lit(1)).alias("n_obs"),
        share(r > 0).alias("win_rate"),
        F.avg(F.when(r > 0, r)).alias("avg_win"),
        F.abs(F.avg(F.when(r <= 0, r))).alias("avg_loss"),
    ]


def _observations(scores: DataFrame) -> DataFrame:
    return scores.where(F.col(RET).isNotNull())


def signal_edge(scores: DataFrame, ranges: int = 256, strategy: str = BUCKETED) -> DataFrame:
    """Per label: count, win rate, mean win, mean loss, mean and exact median forward return."""
    obs = _observations(scores)
    stats = obs.groupBy("signal_label").agg(*edge_measures(), F.avg(RET).alias("avg_fwd_ret_20d"))
    median = exact_median(
        obs, ["signal_label"], RET, "med_fwd_ret_20d", ranges=ranges, strategy=strategy
    )
    return stats.join(median, "signal_label", "left")


def signal_edge_approx(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """:func:`signal_edge` with an approximate median from a mergeable quantile sketch.

    The median's rank error is at most ``n_obs / accuracy``; every other
    column is exact.
    """
    obs = _observations(scores)
    return obs.groupBy("signal_label").agg(
        *edge_measures(),
        F.avg(RET).alias("avg_fwd_ret_20d"),
        F.percentile_approx(RET, 0.5, accuracy).alias("approx_med_fwd_ret_20d"),
    )


def ticker_sectors(issuers: DataFrame) -> DataFrame:
    """One sector per ticker: the master's sector when all its rows agree, else null."""
    agg = issuers.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("sector").alias("_with_sector"),
        F.min("sector").alias("_lo"),
        F.max("sector").alias("_hi"),
    )
    agree = (F.col("_rows") == F.col("_with_sector")) & (F.col("_lo") == F.col("_hi"))
    return agg.select("ticker", F.when(agree, F.col("_lo")).alias("sector"))


def edge_by_sector(scores: DataFrame, issuers: DataFrame) -> DataFrame:
    """Forward edge per (sector, label); an unknown or ambiguous sector is its own null group."""
    obs = _observations(scores).join(ticker_sectors(issuers), "ticker", "left")
    return obs.groupBy("sector", "signal_label").agg(*edge_measures(), F.avg(RET).alias("avg_fwd_ret_20d"))


def walk_forward_edge(scores: DataFrame, labels: Sequence[str] = config.LABELS) -> DataFrame:
    """Each label's edge as known on each scored date, from closed forward windows only.

    An observation's window closes on its ``fwd_end_date``; it counts for an as-of date
    strictly after that.
    Observations are aggregated per (label, close date), and one ordered pass
    per label accumulates them: as-of rows sort before the close dates they
    equal, so a running sum at an as-of row holds exactly the windows closed
    before it. The per-label timeline has one row per calendar date, so no
    row-level pairs are formed.
    """
    obs = _observations(scores).where(F.col(WINDOW_END).isNotNull())
    r = F.col(RET)
    events = obs.groupBy("signal_label", F.col(WINDOW_END).alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(r > 0, 1).otherwise(0)).alias("_wins"),
        F.sum(F.when(r > 0, r)).alias("_win_sum"),
        F.sum(F.when(r <= 0, 1).otherwise(0)).alias("_losses"),
        F.sum(F.when(r <= 0, r)).alias("_loss_sum"),
    ).withColumn("_asof", F.lit(False))
    as_of = (
        scores.select(F.col("trade_date").alias("_day"))
        .distinct()
        .withColumn("signal_label", F.explode(F.array(*[F.lit(x) for x in labels])))
        .withColumn("_asof", F.lit(True))
    )
    timeline = events.unionByName(as_of, allowMissingColumns=True)
    before = (
        Window.partitionBy("signal_label")
        .orderBy("_day", F.col("_asof").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    run = timeline.select(
        "signal_label",
        "_day",
        "_asof",
        *[F.sum(c).over(before).alias(c) for c in ("_n", "_wins", "_win_sum", "_losses", "_loss_sum")],
    )
    return run.where(F.col("_asof") & (F.col("_n") > 0)).select(
        F.col("_day").alias("as_of_date"),
        "signal_label",
        F.col("_n").cast("bigint").alias("n_obs"),
        ratio("_wins", "_n").alias("win_rate"),
        ratio("_win_sum", "_wins").alias("avg_win"),
        F.abs(ratio("_loss_sum", "_losses")).alias("avg_loss"),
    )


def kelly(payoff: Column, win_rate: Column) -> Column:
    """Full Kelly fraction ``(b p - (1 - p)) / b``; null when b is null or 0."""
    return F.try_divide(payoff * win_rate - (F.lit(1.0) - win_rate), F.nullif(payoff, F.lit(0.0)))


def bucket_report(edge: DataFrame, min_obs: int = 50) -> DataFrame:
    """Each label's edge with a one-word verdict on whether it supports sizing."""
    payoff = ratio("avg_win", "avg_loss")
    with_kelly = edge.select(
        "signal_label", "n_obs", "win_rate", payoff.alias("payoff"), "avg_fwd_ret_20d"
    ).withColumn("kelly", kelly(F.col("payoff"), F.col("win_rate")))
    verdict = (
        F.when(F.col("n_obs") < min_obs, F.lit(config.INSUFFICIENT_SAMPLE))
        .when(F.col("kelly").isNull() | (F.col("kelly") <= 0), F.lit(config.NO_EDGE))
        .otherwise(F.lit("EDGE"))
    )
    return with_kelly.select(
        "signal_label", "n_obs", "win_rate", "payoff", "avg_fwd_ret_20d", "kelly", verdict.alias("verdict")
    )


def edge_confidence(scores: DataFrame) -> DataFrame:
    """Each label's mean forward return, plain and against its date's other stocks, with an error margin.

    Forward windows of nearby dates overlap, so single rows are no independent evidence. The error
    comes from leaving out one calendar quarter at a time; it is null with a single quarter. All of it
    follows from counts and sums per label and date.
    """
    days = _observations(scores).groupBy("trade_date", "signal_label").agg(F.count(F.lit(1)).alias("_n"), F.sum(RET).alias("_ret"))
    same_day = Window.partitionBy("trade_date")
    peers = ratio(F.sum("_ret").over(same_day), F.sum("_n").over(same_day))
    quarters = (
        days.withColumn("_excess", F.col("_ret") - F.col("_n") * peers)
        .groupBy("signal_label", F.trunc("trade_date", "quarter").alias("_quarter"))
        .agg(*[F.sum(c).alias(c) for c in ("_n", "_ret", "_excess")])
    )
    label = Window.partitionBy("signal_label")
    rest = {c: F.sum(c).over(label) - F.col(c) for c in ("_n", "_ret", "_excess")}
    left_out = quarters.select("*", *[ratio(rest[c], rest["_n"]).alias(f"{c}_rest") for c in ("_ret", "_excess")])
    g = F.count(F.lit(1))

    def error(column: str) -> Column:
        return F.when(g > 1, F.sqrt((g - 1) * F.var_pop(column)))

    def cleared(value: Column) -> Column:
        return F.when(F.abs(value) < 1e-9, 0.0).otherwise(value)

    return left_out.groupBy("signal_label").agg(
        F.sum("_n").alias("n_obs"),
        g.alias("n_quarters"),
        ratio(F.sum("_ret"), F.sum("_n")).alias("avg_fwd_ret_20d"),
        cleared(error("_ret_rest")).alias("ret_error"),
        cleared(ratio(F.sum("_excess"), F.sum("_n"))).alias("avg_excess"),
        cleared(error("_excess_rest")).alias("excess_error"),
    )


def upstream_label_edge(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """How often each upstream signal meets each model label, and how those ticker-days did over the next 20 rows.

    Signals that differ in case or outer spaces are one. A ticker-day counts once under each of its
    upstream signals, and under null when it has none.
    """
    signal = F.upper(F.trim("source_signal"))
    upstream = labels.select("ticker", "trade_date", signal.alias("upstream_signal")).where("upstream_signal <> ''").distinct()
    r = F.col(RET)
    met = scores.select("ticker", "trade_date", "signal_label", RET).join(upstream, ["ticker", "trade_date"], "left")
    return met.groupBy("signal_label", "upstream_signal").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count(RET).alias("n_obs"),
        F.avg(F.when(r > 0, 1.0).when(r <= 0, 0.0)).alias("win_rate"),
        F.avg(RET).alias("avg_fwd_ret_20d"),
    )
