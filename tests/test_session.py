"""Session sizing from the stored input."""

from __future__ import annotations

import os

import pyarrow as pa

from signalmart.session import BATCH_BYTES, input_bytes, scale_settings, small_batches


def test_partitions_follow_input_size():
    mb = 1 << 20
    assert scale_settings(10 * mb)["spark.sql.shuffle.partitions"] == "8"
    assert scale_settings(100 * 1024 * mb)["spark.sql.shuffle.partitions"] == "400"
    assert scale_settings(100 * (1 << 40))["spark.sql.shuffle.partitions"] == "409600"
    assert scale_settings(1 << 30, partition_bytes=128 * mb)["spark.sql.files.maxPartitionBytes"] == str(128 * mb)


def test_input_bytes_counts_only_the_named_tables(spark, small):
    every = input_bytes(spark, small)
    prices = input_bytes(spark, small, ["market_data"])
    assert 0 < prices < every
    path = os.path.join(small, "market_data.parquet")
    if os.path.isfile(path):
        assert prices == os.path.getsize(path)


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    session = spark.newSession()
    small_batches(session)
    texts = session.range(0, 1000, numPartitions=1).selectExpr("repeat('text ', 4000) AS text")
    found = texts.mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(r["rows"] for r in found) == 1000
    assert max(r["bytes"] for r in found) < 2 * BATCH_BYTES


def test_a_batch_size_of_the_session_stays(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1m")
    small_batches(session)
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "1m"
