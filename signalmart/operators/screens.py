"""Screens over the serving views: short ranked lists with a stated tie-break.

Ties are common (a whole bucket can share one weight), so every ordered
screen ends with the ticker as its last sort key. Sort plus limit plans as a
top-k, which keeps only k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalmart import config


def screen_stealth(watchlist: DataFrame, k: int = 20) -> DataFrame:
    """Stocks being quietly accumulated: stealth first, then plain accumulation, by score."""
    stealth_first = F.when(F.col("signal_label") == config.STEALTH, F.lit(0)).otherwise(F.lit(1))
    return (
        watchlist.where(F.col("signal_label").isin(config.STEALTH, config.ACCUMULATION))
        .orderBy(stealth_first, F.col("score").desc(), F.col("ticker").asc())
        .limit(k)
        .select("ticker", "company_name", "sector", "signal_label", "score", "persist_days_20d", "ret_20d_pct")
    )


def screen_stealth_liquid(watchlist: DataFrame, min_value: float = 5e9, k: int = 20) -> DataFrame:
    """Stealth-accumulation stocks that clear a higher liquidity floor, by score."""
    return (
        watchlist.where((F.col("signal_label") == config.STEALTH) & (F.col("avg_value_20d") >= F.lit(float(min_value))))
        .orderBy(F.col("score").desc(), F.col("ticker").asc())
        .limit(k)
        .select("ticker", "company_name", "sector", "score", "persist_days_20d", "ret_20d_pct")
    )


def screen_persistent(watchlist: DataFrame, k: int = 20) -> DataFrame:
    """Accumulation-labelled stocks with the most consistent accumulation lately."""
    return (
        watchlist.where(F.col("signal_label").isin(config.STEALTH, config.ACCUMULATION))
        .orderBy(F.col("persist_days_20d").desc(), F.col("score").desc(), F.col("ticker").asc())
        .limit(k)
        .select("ticker", "company_name", "score", "persist_days_20d", "ret_20d_pct")
    )


def screen_sized(sizing: DataFrame, k: int = 20) -> DataFrame:
    """The largest suggested weights among tickers whose sizing carries no caveat."""
    return (
        sizing.where((F.col("sizing_caveat") == config.OK) & (F.col("suggested_weight") > 0))
        .orderBy(F.col("suggested_weight").desc(), F.col("ticker").asc())
        .limit(k)
        .select(
            "ticker", "signal_label", "score", "win_rate", "payoff_ratio", "kelly_full",
            "suggested_weight", "sizing_caveat", "edge_sample_size",
        )
    )


def screen_distribution(watchlist: DataFrame, sector: str | None = None, k: int = 20) -> DataFrame:
    """Stocks under distribution, optionally in one sector (exact match), lowest score first."""
    rows = watchlist.where(F.col("signal_label") == config.DISTRIBUTION)
    if sector is not None:
        rows = rows.where(F.col("sector") == F.lit(sector))
    return (
        rows.orderBy(F.col("score").asc(), F.col("ticker").asc())
        .limit(k)
        .select("ticker", "company_name", "sector", "score", "ret_20d_pct")
    )


def screen_caveats(sizing: DataFrame) -> DataFrame:
    """Every sized ticker whose weight carries a caveat; no limit."""
    return sizing.where(F.col("sizing_caveat") != config.OK)


def ticker_lookup(scores: DataFrame, requests: DataFrame) -> DataFrame:
    """Current signal and scored history per requested code, saying plainly when one is unknown.

    ``requests`` has a ``ticker`` column, compared exactly. The current signal is
    that of the newest scored row. Nothing is filled in for an unknown code: it is
    reported with ``found`` false and nulls.
    """
    wanted = requests.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    newest = F.max_by(F.struct("trade_date", "score", "signal_label"), "trade_date")
    history = scores.groupBy("ticker").agg(F.count(F.lit(1)).alias("history_rows"), newest.alias("_newest"))
    return wanted.join(history, "ticker", "left").select(
        "ticker",
        F.col("history_rows").isNotNull().alias("found"),
        F.coalesce(F.col("history_rows"), F.lit(0)).cast("bigint").alias("history_rows"),
        "_newest.*",
    )


def screen_new_accumulation(scores: DataFrame) -> DataFrame:
    """Tickers whose newest scored row has just entered an accumulation label, by score.

    A ticker qualifies when its newest scored row is labelled stealth or
    plain accumulation and the scored row before it (however many sessions
    earlier) was not, or there was none. The previous date and label show
    where it came from. Every entrant is listed; ties end on the ticker.
    """
    accumulating = [config.STEALTH, config.ACCUMULATION]
    history = Window.partitionBy("ticker").orderBy("trade_date")
    marked = scores.select(
        "ticker",
        "trade_date",
        "signal_label",
        "score",
        F.lag("trade_date").over(history).alias("previous_date"),
        F.lag("signal_label").over(history).alias("previous_label"),
    )
    payload = F.struct("trade_date", "signal_label", "score", "previous_date", "previous_label")
    newest = marked.groupBy("ticker").agg(F.max_by(payload, "trade_date").alias("_row")).select("ticker", "_row.*")
    entered = F.col("signal_label").isin(*accumulating) & (
        F.col("previous_label").isNull() | ~F.col("previous_label").isin(*accumulating)
    )
    return newest.where(entered).orderBy(F.col("score").desc(), F.col("ticker").asc())
