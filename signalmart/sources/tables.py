"""Reading the source tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalmart import schemas


def table_path(source_dir: str, name: str) -> str:
    """Location of a source table stored as ``<source_dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema; nothing is inferred."""
    return spark.read.schema(schemas.SOURCES[name]).parquet(table_path(source_dir, name))


class Sources:
    """The source tables of one source folder, read lazily by name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.SOURCES:
            return read_source(self.spark, self.source_dir, name)
        raise AttributeError(name)
