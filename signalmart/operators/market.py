"""The market as a whole: an equal-weighted index of all stocks, and each stock's strength against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalmart.functions.numeric import growth, ratio
from signalmart.functions.windows import by_ticker

EQUAL_WEIGHTED = "EQUAL_WEIGHTED"
BASE_LEVEL = 1000.0


def _traded(prices: DataFrame) -> DataFrame:
    return prices.where(F.col("close_price") > 0)


def market_index(prices: DataFrame, index_code: str = EQUAL_WEIGHTED) -> DataFrame:
    """One row per session: the index level, with all stocks' volume and traded value.

    A session moves the level by the plain mean of its stocks' returns since their previous
    rows, and by nothing when there are none. Prices without a positive close take no part.
    """
    rows = _traded(prices).withColumn("_ret", growth("close_price", F.lag("close_price").over(by_ticker())))
    sessions = rows.groupBy("trade_date").agg(
        F.coalesce(F.avg("_ret"), F.lit(0.0)).alias("_ret"),
        F.sum("volume_shares").alias("volume_shares"),
        F.sum("value_idr").alias("value_idr"),
    )
    so_far = Window.orderBy("trade_date")  # one row per session, so this window stays small at any size
    return sessions.select(
        F.lit(index_code).alias("index_code"),
        "trade_date",
        (F.lit(BASE_LEVEL) * F.product(F.lit(1.0) + F.col("_ret")).over(so_far)).alias("close_level"),
        "volume_shares",
        "value_idr",
    )


def relative_strength(prices: DataFrame, index: DataFrame, rows_back: int = 20) -> DataFrame:
    """Each stock's return over its last 20 rows against the index over the same dates; above 1 beats the market.

    ``index`` has one row per session of one index, so it is broadcast.
    """
    levels = index.select("trade_date", F.col("close_level").alias("_level"))
    rows = _traded(prices).select("ticker", "trade_date", "close_price").join(F.broadcast(levels), "trade_date")

    def growth_of(column: str):
        return growth(column, F.lag(column, rows_back).over(by_ticker()))

    both = rows.select("ticker", "trade_date", growth_of("close_price").alias("ret_20d"), growth_of("_level").alias("market_ret_20d"))
    return both.withColumn("relative_strength", ratio(F.lit(1.0) + F.col("ret_20d"), F.lit(1.0) + F.col("market_ret_20d")))
