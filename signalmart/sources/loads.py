"""Load jobs: extract the source tables into typed, validated raw tables.

Each load keeps rows dated on or after the history cut-off, enforces the key
and length rules of the target table and rejects, rather than truncates, rows
that break them. Values are otherwise kept as stored: tickers are not trimmed
or upper-cased, because the source compares them exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmart import config, schemas

PRICE_COLUMNS = list(schemas.LOADED_PRICE_COLUMNS)
FACTOR_COLUMNS = [f.name for f in schemas.EXPERT_SCORES.fields]
LABEL_COLUMNS = [f.name for f in schemas.STOCK_SCORES.fields]
ISSUER_COLUMNS = [
    "ticker",
    "company_name",
    "sector",
    "sub_sector",
    "listed_shares",
    "free_float_pct",
    "is_lq45",
    "is_active",
]


def _fits(column: str, limit: int) -> Column:
    """True when the string is null or at most ``limit`` characters."""
    return F.col(column).isNull() | (F.length(column) <= limit)


def keyed_since(since: dt.date) -> Column:
    """Dated on or after ``since``, with a full key."""
    return F.col("ticker").isNotNull() & F.col("trade_date").isNotNull() & (F.col("trade_date") >= F.lit(since))


def loadable_since(since: dt.date) -> Column:
    """The same, with a ticker that fits its column in the raw tables."""
    return keyed_since(since) & (F.length("ticker") <= config.TICKER_MAX)


def traded_value() -> Column:
    """Traded value recomputed as close times volume, rounded half away from zero.

    The source stores 0 for most bars, so the stored value is never used.
    """
    close = F.coalesce(F.col("close_price"), F.lit(0).cast(schemas.PRICE))
    volume = F.coalesce(F.col("volume_shares"), F.lit(0).cast(schemas.SHARES))
    return F.round(close * volume, 0).cast(schemas.SHARES)


def load_market_data(market_data: DataFrame, since: dt.date = config.DEFAULT.since) -> DataFrame:
    """Raw price table: one row per source bar from ``since``, value recomputed.

    Repeated rows and repeated keys are kept; the collector's ``id`` and
    ``fetched_at`` are not part of the raw table.
    """
    return market_data.where(loadable_since(since)).select(
        *PRICE_COLUMNS[:-1], traded_value().alias("value_idr")
    )


def load_expert_scores(expert_scores: DataFrame, since: dt.date = config.DEFAULT.since) -> DataFrame:
    """Raw factor table: scores from ``since`` as stored; out-of-range scores are kept."""
    return expert_scores.where(loadable_since(since)).select(*FACTOR_COLUMNS)


def load_stock_scores(stock_scores: DataFrame, since: dt.date = config.DEFAULT.since) -> DataFrame:
    """Raw label table: upstream labels from ``since`` whose strings fit their columns.

    A row with any over-long string is rejected whole. Empty strings stay
    empty and differ from null; nothing is trimmed or case-folded.
    """
    fits = (
        _fits("signal", config.SIGNAL_MAX)
        & _fits("source_signal", config.SOURCE_SIGNAL_MAX)
        & _fits("source_smart_money_label", config.SMART_MONEY_MAX)
    )
    return stock_scores.where(loadable_since(since) & fits).select(*LABEL_COLUMNS)


def load_issuer_master(listed_stocks: DataFrame, issuer_overrides: DataFrame) -> DataFrame:
    """Issuer master: active listings merged with hand-kept issuer facts.

    Listings that are inactive or whose name, sector or industry is too long
    are rejected. Each kept listing is left-joined on the exact ticker to the
    overrides, giving one row per matching override or one row of nulls;
    ``is_lq45`` is false when no override matches.
    """
    listed = listed_stocks.where(
        (F.col("is_active") == 1)
        & F.col("ticker").isNotNull()
        & _fits("name", config.COMPANY_NAME_MAX)
        & _fits("sector", config.SECTOR_MAX)
        & _fits("industry", config.SECTOR_MAX)
    ).select(
        "ticker",
        F.col("name").alias("company_name"),
        "sector",
        F.col("industry").alias("sub_sector"),
    )
    overrides = issuer_overrides.select(
        "ticker", "listed_shares", "free_float_pct", "is_lq45", F.lit(True).alias("_matched")
    )
    merged = listed.join(overrides, "ticker", "left")
    return merged.select(
        "ticker",
        "company_name",
        "sector",
        "sub_sector",
        "listed_shares",
        "free_float_pct",
        F.when(F.col("_matched").isNull(), F.lit(False)).otherwise(F.col("is_lq45")).alias("is_lq45"),
        F.lit(True).alias("is_active"),
    )


def merge_landed(existing: DataFrame, landed: DataFrame, since: dt.date = config.DEFAULT.since) -> DataFrame:
    """Replace the rows of ``existing`` by landed rows with the same key, and add those with a new key.

    The key is the ticker, with the date where the table has one. Columns that landed
    files lack are null in their rows; traded value is recomputed.
    """
    keys = [c for c in ("ticker", "trade_date") if c in landed.columns]
    if "trade_date" in keys:
        landed = landed.where(keyed_since(since))
    if "value_idr" in landed.columns:
        landed = landed.withColumn("value_idr", traded_value())
    values = F.struct(*[c for c in landed.columns if c not in (*keys, "file_path", "line_no")])
    last = landed.groupBy(*keys).agg(F.max_by(values, F.struct("file_path", "line_no")).alias("_row")).select(*keys, "_row.*")
    return existing.join(last.select(*keys), keys, "left_anti").unionByName(last, allowMissingColumns=True)


CURRENT_PRICE_COLUMNS = [*PRICE_COLUMNS, "id", "fetched_at"]


def newest_per_key(rows: DataFrame) -> DataFrame:
    """Keep the newest version of each (ticker, trade_date): latest fetch, then largest id.

    A plain aggregate with a max-by, so partial aggregation collapses repeated
    deliveries before the shuffle and no per-key sort is needed. The choice is
    order-independent, which makes merges idempotent and batch-size blind.
    """
    version = F.struct("fetched_at", "id")
    payload = F.struct(*[c for c in CURRENT_PRICE_COLUMNS if c not in ("ticker", "trade_date")])
    return rows.groupBy("ticker", "trade_date").agg(F.max_by(payload, version).alias("_row")).select(
        "ticker", "trade_date", "_row.*"
    )


def current_prices(market_data: DataFrame, since: dt.date = config.DEFAULT.since) -> DataFrame:
    """Current prices: exactly the newest version of each ticker-session from ``since``.

    Late and restated bars replace earlier versions; rows delivered twice
    count once; value is recomputed from the kept bar.
    """
    kept = newest_per_key(market_data.where(keyed_since(since)))
    return kept.select(*PRICE_COLUMNS[:-1], traded_value().alias("value_idr"), "id", "fetched_at")


def upsert_prices(current: DataFrame, incoming: DataFrame, since: dt.date = config.DEFAULT.since) -> DataFrame:
    """Merge incoming collector rows into a current-price table by key.

    Replaying the same rows, in any order or batches, leaves the result
    unchanged; a later restatement replaces the earlier row.
    """
    rows = current.select(*CURRENT_PRICE_COLUMNS).unionByName(
        incoming.where(keyed_since(since)).select(*CURRENT_PRICE_COLUMNS)
    )
    kept = newest_per_key(rows)
    return kept.select(*PRICE_COLUMNS[:-1], traded_value().alias("value_idr"), "id", "fetched_at")
