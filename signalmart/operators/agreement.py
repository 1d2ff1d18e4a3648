"""How well two scoring models agree with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _average_ranks(rows: DataFrame, score: str, rank: str) -> DataFrame:
    """Add the rank of ``score`` within its date, ties sharing their average; only distinct scores are sorted."""
    before = Window.partitionBy("trade_date").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    values = rows.groupBy("trade_date", score).agg(F.count(F.lit(1)).alias("_n"))
    first = F.coalesce(F.sum("_n").over(before), F.lit(0))
    ranks = values.select("trade_date", score, (first + (F.col("_n") + 1) / 2).alias(rank))
    return rows.join(ranks, ["trade_date", score])


def proxy_vs_flow(factor: DataFrame, broker: DataFrame) -> DataFrame:
    """Per date: rows of each model, matched tickers, Spearman correlation of scores and share of equal labels."""
    sides = [
        df.select("ticker", "trade_date", F.col("score").alias(f"_{s}"), F.col("signal_label").alias(f"_label_{s}"), F.lit(1).alias(f"_in_{s}"))
        for df, s in ((factor, "f"), (broker, "b"))
    ]
    rows = sides[0].join(sides[1], ["ticker", "trade_date"], "full").checkpoint()
    both = rows.where("_in_f = 1 AND _in_b = 1")
    ranked = _average_ranks(_average_ranks(both, "_f", "_rank_f"), "_b", "_rank_b")
    varied = (F.min("_f") < F.max("_f")) & (F.min("_b") < F.max("_b"))
    correlation = F.covar_pop("_rank_f", "_rank_b") / (F.stddev_pop("_rank_f") * F.stddev_pop("_rank_b"))
    agreement = ranked.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n_both"),
        F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("rank_corr"),
        F.avg((F.col("_label_f") == F.col("_label_b")).cast("int")).alias("same_label_share"),
    )
    counts = rows.groupBy("trade_date").agg(F.count("_in_f").alias("n_factor"), F.count("_in_b").alias("n_broker"))
    return counts.join(agreement, "trade_date", "left").select(
        "trade_date", "n_factor", "n_broker", F.coalesce("n_both", F.lit(0)).cast("bigint").alias("n_both"), "rank_corr", "same_label_share"
    )
