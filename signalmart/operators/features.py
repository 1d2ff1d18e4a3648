"""Price features per ticker: returns, lags, rolling liquidity and volatility, leads.

Input is the current-price table, one row per (ticker, trade_date). "n rows
back" counts rows, so a missing session is skipped, not filled. Every window
here partitions by ticker and orders by date, so Spark shuffles and sorts the
panel once for all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalmart import config
from signalmart.functions.numeric import growth, trailing_mean
from signalmart.functions.windows import by_ticker, trailing


def _with_daily_return(prices: DataFrame) -> DataFrame:
    return prices.withColumn("ret_1d", growth("close_price", F.lag("close_price", 1).over(by_ticker())))


def daily_return(prices: DataFrame) -> DataFrame:
    """One-session close-to-close return; null on a ticker's first row or a null or zero base."""
    return _with_daily_return(prices).select("ticker", "trade_date", "close_price", "ret_1d")


def _lag_columns(lags: Sequence[int]) -> list:
    return [F.lag("close_price", n).over(by_ticker()).alias(f"close_lag{n}") for n in lags]


def _lead_columns(leads: Sequence[int]) -> list:
    return [F.lead("close_price", n).over(by_ticker()).alias(f"close_fwd{n}") for n in leads]


def price_lags(prices: DataFrame, lags: Sequence[int] = config.DEFAULT.lags) -> DataFrame:
    """Close from 1, 5 and 20 rows earlier of the same ticker."""
    return prices.select("ticker", "trade_date", "close_price", *_lag_columns(lags))


def price_leads(prices: DataFrame, leads: Sequence[int] = config.DEFAULT.leads) -> DataFrame:
    """Close from 5 and 20 rows later of the same ticker, for forward returns."""
    return prices.select("ticker", "trade_date", "close_price", *_lead_columns(leads))


def rolling_liquidity(prices: DataFrame, window: int = config.DEFAULT.window) -> DataFrame:
    """Mean traded value over the current and up to 19 earlier rows, nulls skipped."""
    return prices.select(
        "ticker", "trade_date", "value_idr", trailing_mean("value_idr", by_ticker(), window).alias("avg_value_20d")
    )


def rolling_volatility(prices: DataFrame, window: int = config.DEFAULT.window) -> DataFrame:
    """Sample standard deviation of daily returns over 20 rows; null below two returns."""
    return _with_daily_return(prices).select(
        "ticker", "trade_date", F.stddev_samp("ret_1d").over(trailing(window)).alias("vol_20d")
    )


FEATURE_COLUMNS = [
    "ticker",
    "trade_date",
    "close_price",
    "volume_shares",
    "value_idr",
    "close_lag1",
    "close_lag5",
    "close_lag20",
    "avg_value_20d",
    "vol_20d",
    "close_fwd5",
    "close_fwd20",
]


def with_price_features(
    prices: DataFrame, cfg: config.ModelConfig = config.DEFAULT, within: Sequence[str] = ()
) -> DataFrame:
    """Add the price-feature columns to every row, keeping all input columns.

    ``within`` adds partition columns to the ticker windows, so that rows of
    another kind sharing the ticker partitioning (flagged by those columns)
    neither see nor occupy the price rows' frames.
    """
    by = Window.partitionBy("ticker", *within).orderBy("trade_date")
    w = by.rowsBetween(-(cfg.window - 1), Window.currentRow)
    with_ret = prices.withColumn("ret_1d", growth("close_price", F.lag("close_price", 1).over(by)))
    return with_ret.select(
        "*",
        *[F.lag("close_price", n).over(by).alias(f"close_lag{n}") for n in cfg.lags],
        trailing_mean("value_idr", by, cfg.window).alias("avg_value_20d"),
        F.stddev_samp("ret_1d").over(w).alias("vol_20d"),
        *[F.lead("close_price", n).over(by).alias(f"close_fwd{n}") for n in cfg.leads],
    ).drop("ret_1d")


def price_features(prices: DataFrame, cfg: config.ModelConfig = config.DEFAULT) -> DataFrame:
    """The price-feature table: lags, 20-row liquidity and volatility, forward closes.

    Backward columns of a row depend only on earlier rows, so adding a session
    changes the forward columns of earlier rows and nothing else.
    """
    return with_price_features(prices, cfg).select(*FEATURE_COLUMNS)


def horizon_returns(features: DataFrame) -> DataFrame:
    """Trailing and forward 5- and 20-row returns; null on a null part or a zero divisor."""
    return features.select("ticker", "trade_date", *_horizon_columns())


def _horizon_columns() -> list:
    return [
        growth("close_price", "close_lag5").alias("ret_5d"),
        growth("close_price", "close_lag20").alias("ret_20d"),
        growth("close_fwd5", "close_price").alias("fwd_ret_5d"),
        growth("close_fwd20", "close_price").alias("fwd_ret_20d"),
    ]
