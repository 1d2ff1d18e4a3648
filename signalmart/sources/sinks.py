"""Derived tables and published views.

A table is written whole to a new folder; then its name in the catalog is pointed at that
folder by replacing a view, which is one step. Readers see the previous complete table or the
new one, a stopped run leaves no partial table, and a rerun replaces the contents. Old folders
are kept: this code never deletes what an earlier run wrote.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    """Named tables in one catalog database, their files under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.database = f"signalmart_{hashlib.sha1(self.folder.encode()).hexdigest()[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Create or replace table ``name`` with the rows of ``df``, which may come from that very table; read it back."""
        path = f"{self.folder}/{name}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS SELECT * FROM parquet.`{path}`")
        return self.spark.read.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result to ad hoc SQL under ``name`` for this session."""
    df.createOrReplaceTempView(name)
    return df
