"""Spells: how long a stock has carried its signal label, and what its price did meanwhile and after."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalmart.functions.numeric import growth
from signalmart.functions.windows import by_ticker


def signal_episodes(scores: DataFrame) -> DataFrame:
    """One row per unbroken run of a ticker's scored rows under one label.

    Dates without a scored row neither end nor lengthen a spell. The spells are numbered in the
    ticker's date order and then aggregated, so everything runs on one shuffle by ticker.
    """
    label_before = F.lag("signal_label").over(by_ticker())
    starts = F.when(label_before.eqNullSafe(F.col("signal_label")), 0).otherwise(1)
    rows = scores.select("ticker", "trade_date", "signal_label", "score", "close_price", "fwd_ret_20d", starts.alias("_starts"))
    spells = (
        rows.withColumn("_spell", F.sum("_starts").over(by_ticker()))
        .groupBy("ticker", "_spell")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            F.first("signal_label").alias("signal_label"),  # equal in all rows of a spell
            F.count(F.lit(1)).alias("n_rows"),
            F.max("score").alias("max_score"),
            F.min_by("close_price", "trade_date").alias("_first_close"),
            F.max_by("close_price", "trade_date").alias("_last_close"),
            F.max_by("fwd_ret_20d", "trade_date").alias("fwd_ret_20d"),
        )
    )
    in_order = Window.partitionBy("ticker").orderBy("_spell")
    return spells.select(
        "ticker",
        "start_date",
        "end_date",
        "signal_label",
        F.lag("signal_label").over(in_order).alias("previous_label"),
        "n_rows",
        F.lead("_spell").over(in_order).isNull().alias("is_current"),
        "max_score",
        growth("_last_close", "_first_close").alias("ret_during"),
        "fwd_ret_20d",
    )
