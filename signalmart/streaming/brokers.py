"""Streaming maintenance of the per ticker-day broker table.

Broker rows arrive in any order and batch sizes; a ticker-day's rows may be spread over several
batches. The stream's state holds sums per ticker-day, so a late row only adds to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalmart import schemas
from signalmart.operators import brokers as B
from signalmart.sources.tables import read_source
from signalmart.streaming.tables import keep_groups, state_dir, table_stream


def stream_broker_daily(spark: SparkSession, source_dir: str, max_files: int | None = None, state: str | None = None) -> DataFrame:
    """Maintain the per ticker-day broker table from the broker-row stream; return it."""
    rows = table_stream(spark, source_dir, "broker_summary", schemas.BROKER_SUMMARY, max_files)
    sums = B.daily_partials(B.broker_net_flow(rows, read_source(spark, source_dir, "brokers")))
    kept = keep_groups(sums, B.KEYS, state_dir(spark, source_dir, "broker_daily", state))
    return B.finish_daily(kept).select(*B.DAILY_COLUMNS)
