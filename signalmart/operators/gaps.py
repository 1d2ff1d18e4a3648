"""Missing price bars: which sessions to fetch again, and how sure it is that the stock traded on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalmart import config
from signalmart.sources.loads import keyed_since


def _ticker_days(rows: DataFrame, since: dt.date, is_bar: bool) -> DataFrame:
    """Ticker and date alone. Spellings of a ticker that differ in case or outer spaces are one stock."""
    return rows.where(keyed_since(since)).select(F.upper(F.trim("ticker")).alias("ticker"), "trade_date", F.lit(is_bar).alias("_bar"))


def backfill_worklist(
    market_data: DataFrame, expert_scores: DataFrame, broker_summary: DataFrame, since: dt.date = config.DEFAULT.since
) -> DataFrame:
    """Every stretch of sessions between two bars of a stock for which it has none.

    ``n_traded`` counts the stretch's sessions with a factor score or broker flow. Each such day is
    filed under the last bar before it, so gaps need no range join. A bar with bad prices still counts as a bar.
    """
    bars = _ticker_days(market_data, since, True)
    order = Window.orderBy("trade_date")  # one row per session, so this window and the broadcast stay small
    sessions = bars.select("trade_date").distinct().select(
        "trade_date",
        F.row_number().over(order).alias("_no"),
        F.lag("trade_date").over(order).alias("_before"),
        F.lead("trade_date").over(order).alias("_after"),
    )
    signs = _ticker_days(expert_scores, since, False).unionByName(_ticker_days(broker_summary, since, False))
    days = bars.unionByName(signs).groupBy("ticker", "trade_date").agg(F.max("_bar").alias("_bar"))
    days = days.join(F.broadcast(sessions), "trade_date")

    by_day = Window.partitionBy("ticker").orderBy("_no")
    filed = days.withColumn("_bars", F.sum(F.col("_bar").cast("int")).over(by_day)).where("_bars > 0")
    bar = F.col("_bar")
    stretches = filed.groupBy("ticker", "_bars").agg(
        F.max(F.when(bar, F.col("_no"))).alias("_no"),
        F.max(F.when(bar, F.col("_before"))).alias("_before"),
        F.max(F.when(bar, F.col("_after"))).alias("gap_start"),
        F.count(F.when(~bar, 1)).alias("n_traded"),
    )
    missing = (F.lead("_no").over(by_day) - F.col("_no") - 1).cast("bigint")
    found = stretches.select("ticker", "gap_start", F.lead("_before").over(by_day).alias("gap_end"), missing.alias("n_sessions"), "n_traded")
    return found.where("n_sessions > 0")
