"""Streaming maintenance of current prices and price-bar alerts.

Collector rows arrive in fetch order, in batches of any size, with late and
restated bars among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalmart import config, schemas
from signalmart.operators.quality import broken_ohlc
from signalmart.sources import loads as L
from signalmart.streaming.tables import keep_rows, state_dir, table_stream

ALERT_COLUMNS = ["ticker", "trade_date", "open_price", "high_price", "low_price", "close_price", "id", "fetched_at"]


def _arriving_bars(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    return table_stream(spark, source_dir, "market_data", schemas.MARKET_DATA, max_files).where(L.keyed_since(config.DEFAULT.since))


def stream_price_upsert(spark: SparkSession, source_dir: str, max_files: int | None = None, state: str | None = None) -> DataFrame:
    """Keep every version of each bar as it arrives; return the current-price table, the newest version per key.

    Versions are merged when the table is read, so arrivals are never rewritten, and their
    order and batches don't matter.
    """
    versions = keep_rows(_arriving_bars(spark, source_dir, max_files), state_dir(spark, source_dir, "price_upsert", state))
    return L.current_prices(versions)


def stream_ohlc_alerts(spark: SparkSession, source_dir: str, max_files: int | None = None, state: str | None = None) -> DataFrame:
    """Raise one alert per arriving bar whose high, low and close are inconsistent; return all alerts.

    The stream remembers the ids that have alerted, so a bar delivered again stays silent.
    """
    alerts = broken_ohlc(_arriving_bars(spark, source_dir, max_files)).select(*ALERT_COLUMNS).dropDuplicates(["id"])
    return keep_rows(alerts, state_dir(spark, source_dir, "ohlc_alerts", state))
