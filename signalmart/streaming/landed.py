"""Streaming ingest of landed price files, with a quarantine for bad lines.

Each line is parsed exactly like in the batch load. The stream remembers which lines (file path
and line number) it has seen, so a file landed twice is loaded once, and a file that
lands in parts is still loaded whole. Good and bad lines go to one table together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmart import schemas
from signalmart.sources import landed as LF
from signalmart.streaming.tables import keep_rows, state_dir, table_stream


def _ingested(spark: SparkSession, source_dir: str, max_files: int | None, state: str | None) -> DataFrame:
    lines = table_stream(spark, source_dir, "landed_files", schemas.LANDED_FILES, max_files)
    parsed = LF.split_landed_csv(lines.dropDuplicates(["file_path", "line_no"]))
    return keep_rows(parsed, state_dir(spark, source_dir, "landed_ingest", state))


def stream_landed_ingest(spark: SparkSession, source_dir: str, max_files: int | None = None, state: str | None = None) -> DataFrame:
    """Ingest landed price files as they appear; return the loaded rows."""
    return _ingested(spark, source_dir, max_files, state).where(F.col("_reason").isNull()).select(*LF.OUTPUT_COLUMNS)


def stream_landed_quarantine(spark: SparkSession, source_dir: str, max_files: int | None = None, state: str | None = None) -> DataFrame:
    """Ingest landed price files as they appear; return the quarantined lines with the first reason each failed."""
    return _ingested(spark, source_dir, max_files, state).where(F.col("_reason").isNotNull()).select(
        "file_path", "line_no", "line", F.col("_reason").alias("reason")
    )
