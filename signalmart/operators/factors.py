"""Factor signals: attach daily factor scores to prices, smooth them, count accumulation days.

The factor scores are a price-and-volume proxy computed upstream, not order
flow. Rolling means are taken over each ticker's last 20 *price* rows, so a
price row without factor scores still occupies a frame slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmart import config, schemas
from signalmart.functions.numeric import trailing_mean, trailing_sum
from signalmart.functions.windows import by_ticker
from signalmart.operators.features import _horizon_columns, price_features, with_price_features
from signalmart.sources import loads as L

SCORES = ("accumulation_score", "distribution_score", "volume_score")
KEY_MEAN = "decimal(20,15)"


def _key_means() -> list[Column]:
    return [F.round(F.try_divide(F.sum(s), F.count(s)), 15).cast(KEY_MEAN).alias(s) for s in SCORES]


def factor_rows(loaded_scores: DataFrame) -> DataFrame:
    """One factor row per (ticker, trade_date): each score the mean of the key's non-null values.

    Means are decimals with as many places as a double can tell apart, so that
    rolling them later is exact and equal inputs give equal outputs.
    """
    return loaded_scores.groupBy("ticker", "trade_date").agg(*_key_means())


def _attached(features: DataFrame, factors: DataFrame) -> DataFrame:
    """Price features left-joined to factor rows, with the net-accumulation flag."""
    joined = features.join(factors, ["ticker", "trade_date"], "left")
    flag = F.when(F.col("accumulation_score") > F.col("distribution_score"), F.lit(1)).otherwise(F.lit(0))
    return joined.withColumn("net_accum_day", flag.cast("int"))


def attach_factors(features: DataFrame, factors: DataFrame) -> DataFrame:
    """Each price row with its same-day factor scores and a flag for accumulation > distribution.

    The flag is 0 when either score is null or no factor row exists; factor
    rows without a price row are dropped.
    """
    return _attached(features, factors).select(
        "ticker",
        "trade_date",
        *[F.col(s).cast("double").alias(s) for s in SCORES],
        "net_accum_day",
    )


def _rolled(attached: DataFrame, window: int) -> DataFrame:
    by = by_ticker()
    return attached.withColumns(
        {
            "accum_score_20d": trailing_mean("accumulation_score", by, window),
            "dist_score_20d": trailing_mean("distribution_score", by, window),
            "volume_score_20d": trailing_mean("volume_score", by, window),
            "persist_days_20d": trailing_sum("net_accum_day", by, window).cast("bigint"),
        }
    )


def rolling_factors(attached: DataFrame, window: int = config.DEFAULT.window) -> DataFrame:
    """Means of the non-null accumulation, distribution and volume scores over 20 price rows."""
    return _rolled(attached, window).select(
        "ticker", "trade_date", "accum_score_20d", "dist_score_20d", "volume_score_20d"
    )


def accumulation_persistence(attached: DataFrame, window: int = config.DEFAULT.window) -> DataFrame:
    """How many of the last 20 price rows were net-accumulation days: a count, not a streak."""
    return _rolled(attached, window).select("ticker", "trade_date", "persist_days_20d")


SIGNAL_COLUMNS = [
    "ticker",
    "trade_date",
    "close_price",
    "avg_value_20d",
    "vol_20d",
    "accum_score_20d",
    "dist_score_20d",
    "volume_score_20d",
    "persist_days_20d",
    "ret_20d",
    "ret_5d",
    "fwd_ret_5d",
    "fwd_ret_20d",
]


def accumulation_signals(
    prices: DataFrame, factors: DataFrame, cfg: config.ModelConfig = config.DEFAULT
) -> DataFrame:
    """The signal table: smoothed factor scores, persistence, trailing and forward returns.

    ``prices`` are current prices; ``factors`` come from :func:`factor_rows`.
    Every rolling value runs over all price rows, before any liquidity filter.
    """
    return signals_from_features(price_features(prices, cfg), factors, cfg)


def signals_from_features(
    features: DataFrame, factors: DataFrame, cfg: config.ModelConfig = config.DEFAULT
) -> DataFrame:
    """:func:`accumulation_signals` from an already built price-feature table."""
    rolled = _rolled(_attached(features, factors), cfg.window)
    return rolled.select(*SIGNAL_COLUMNS[:-4], *_horizon_columns()).select(*SIGNAL_COLUMNS)


BAR = "_bar"
VERSION = "_version"


def bar_rows(price_rows: DataFrame) -> DataFrame:
    """Collector or current-price rows as (ticker, trade_date, bar, version) for co-grouping."""
    payload = [c for c in L.CURRENT_PRICE_COLUMNS if c not in ("ticker", "trade_date")]
    return price_rows.select(
        "ticker", "trade_date", F.struct(*payload).alias(BAR), F.struct("fetched_at", "id").alias(VERSION)
    )


def newest_bar() -> Column:
    """The newest bar of a key among co-grouped rows; rows of other kinds carry no version."""
    return F.max_by(BAR, VERSION).alias(BAR)


def bar_columns() -> list[Column]:
    """Current-price columns of a co-grouped row's newest bar, value recomputed."""
    bar = [F.col(f"{BAR}.{c}").alias(c) for c in L.PRICE_COLUMNS[2:-1]]
    close = F.coalesce(F.col(f"{BAR}.close_price"), F.lit(0).cast(schemas.PRICE))
    volume = F.coalesce(F.col(f"{BAR}.volume_shares"), F.lit(0).cast(schemas.SHARES))
    return [*bar, F.round(close * volume, 0).cast(schemas.SHARES).alias("value_idr")]


def price_factor_panel(
    price_rows: DataFrame, loaded_scores: DataFrame, since=config.DEFAULT.since
) -> DataFrame:
    """Current prices left-joined to key-averaged factor scores, built as one co-group.

    Price rows (any versions) and factor rows are unioned and partitioned by
    ticker once; a single aggregate per (ticker, trade_date) then keeps the
    newest bar and averages the scores, and keys without a bar are dropped.
    The output stays partitioned by ticker, so the ticker windows that follow
    need no further shuffle; a join would have shuffled both sides by
    (ticker, trade_date) and then again by ticker.
    """
    bars = bar_rows(price_rows.where(L.keyed_since(since)))
    scores = loaded_scores.select("ticker", "trade_date", *SCORES)
    grouped = (
        bars.unionByName(scores, allowMissingColumns=True)
        .repartition("ticker")
        .groupBy("ticker", "trade_date")
        .agg(newest_bar(), *_key_means())
    )
    return grouped.where(F.col(BAR).isNotNull()).select("ticker", "trade_date", *bar_columns(), *SCORES)


WINDOW_END = "fwd_end_date"


def signals_from_panel(panel: DataFrame, cfg: config.ModelConfig = config.DEFAULT, window_end: bool = False) -> DataFrame:
    """The signal table from a price-factor panel, every window on one ticker partitioning.

    ``window_end`` adds the date on which each row's longest forward window closes.
    """
    flag = F.when(F.col("accumulation_score") > F.col("distribution_score"), F.lit(1)).otherwise(F.lit(0))
    attached = with_price_features(panel, cfg).withColumn("net_accum_day", flag.cast("int"))
    rolled = _rolled(attached, cfg.window)
    ends = [F.lead("trade_date", max(cfg.leads)).over(by_ticker()).alias(WINDOW_END)] if window_end else []
    return rolled.select(*SIGNAL_COLUMNS[:-4], *_horizon_columns(), *ends).select(*SIGNAL_COLUMNS, *([WINDOW_END] if ends else []))


def eligible_universe(signals: DataFrame, floor: float = config.DEFAULT.liquidity_floor) -> DataFrame:
    """Ticker-days liquid enough and covered by factor scores to be ranked.

    One factor value in the last 20 rows is enough. The filter runs after the
    rolling values, never before.
    """
    return signals.where((F.col("avg_value_20d") >= F.lit(float(floor))) & F.col("accum_score_20d").isNotNull())
