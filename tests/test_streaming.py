"""Streams fed in many small batches end equal to the batch jobs, also across a restart."""

from __future__ import annotations


import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from signalmart.plans import jobs
from signalmart.streaming import brokers, landed, prices, scores
from tests import compare

STATIC = ["stock_scores", "listed_stocks", "issuer_overrides", "brokers"]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _split(spark, src, dst, name, parts, order, first=1, last=None):
    """Write table ``name`` as numbered files ``first..last`` of ``parts`` in the given order."""
    df = spark.read.parquet(f"{src}/{name}.parquet").withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(first, (last or parts) + 1):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{dst}/{name}.parquet/part{i:03d}")




def _build(spark, small, dst, upto=None):
    _split(spark, small, dst, "market_data", 5, ["fetched_at", "id"], last=upto)
    _split(spark, small, dst, "expert_scores", 3, [F.xxhash64("ticker", "trade_date", "accumulation_score")], last=upto and min(upto, 3))
    _split(spark, small, dst, "broker_summary", 4, [F.xxhash64("ticker", "trade_date", "broker_code")], last=upto and min(upto, 4))
    _split(spark, small, dst, "landed_files", 2, ["file_path", "line_no"], last=upto and min(upto, 2))


def _static(spark, small, dst):
    for t in STATIC:
        spark.read.parquet(f"{small}/{t}.parquet").write.parquet(f"{dst}/{t}.parquet")


CASES = [
    (prices.stream_price_upsert, jobs.upsert_restated_prices),
    (brokers.stream_broker_daily, jobs.broker_daily),
    (landed.stream_landed_ingest, jobs.parse_landed_csv),
    (landed.stream_landed_quarantine, jobs.landed_rejects),
    (scores.stream_daily_scores, jobs.scores),
]


@pytest.mark.parametrize("stream,batch", CASES, ids=[c[0].__name__ for c in CASES])
def test_many_batches_equal_batch(spark, small, scratch, stream, batch):
    _build(spark, small, scratch)
    _static(spark, small, scratch)
    out = stream(spark, scratch, max_files=1)
    ref = batch(spark, small)
    assert compare.diff(out.columns, _rows(out), ref.columns, _rows(ref)) is None


@pytest.mark.parametrize("stream,batch", CASES, ids=[c[0].__name__ for c in CASES])
def test_dirty_tables_in_batches_equal_batch(spark, odd, scratch, stream, batch):
    _build(spark, odd, scratch)
    _static(spark, odd, scratch)
    out = stream(spark, scratch, max_files=1)
    ref = batch(spark, odd)
    assert compare.diff(out.columns, _rows(out), ref.columns, _rows(ref)) is None


def test_daily_arrival_rewrites_only_tails_and_equals_batch(spark, small, scratch):
    # Sessions arrive roughly in date order, so most batches only extend each ticker's history.
    _split(spark, small, scratch, "market_data", 6, ["trade_date", "fetched_at", "id"])
    _split(spark, small, scratch, "expert_scores", 4, ["trade_date", "ticker"])
    _static(spark, small, scratch)
    state = f"{scratch}/state"
    out = scores.stream_daily_scores(spark, scratch, max_files=1, state=state)
    ref = jobs.scores(spark, small)
    assert compare.diff(out.columns, _rows(out), ref.columns, _rows(ref)) is None
    signal_rows = spark.read.parquet(f"{small}/market_data.parquet").select("ticker", "trade_date").distinct().count()
    written = scores.ScoreTables(spark, state).read("signals").count()
    # Whole-history rewrites would write about one full history per batch.
    assert written < 3 * signal_rows, (written, signal_rows)


def test_restart_continues_without_loss_or_repeats(spark, small, scratch):
    _static(spark, small, scratch)
    _build(spark, small, scratch, upto=2)
    first = scores.stream_daily_scores(spark, scratch, max_files=1)
    assert first.count() > 0
    daily_first = brokers.stream_broker_daily(spark, scratch, max_files=1).count()
    assert daily_first > 0
    # The rest of the files land; the same jobs restart from their checkpoints.
    _split(spark, small, scratch, "market_data", 5, ["fetched_at", "id"], first=3)
    _split(spark, small, scratch, "expert_scores", 3, [F.xxhash64("ticker", "trade_date", "accumulation_score")], first=3)
    _split(spark, small, scratch, "broker_summary", 4, [F.xxhash64("ticker", "trade_date", "broker_code")], first=3)
    out = scores.stream_daily_scores(spark, scratch, max_files=1)
    ref = jobs.scores(spark, small)
    assert compare.diff(out.columns, _rows(out), ref.columns, _rows(ref)) is None
    daily = brokers.stream_broker_daily(spark, scratch, max_files=1)
    ref_daily = jobs.broker_daily(spark, small)
    assert compare.diff(daily.columns, _rows(daily), ref_daily.columns, _rows(ref_daily)) is None


def test_batch_stopped_midway_is_replayed_exactly(spark, small, scratch, monkeypatch):
    _build(spark, small, scratch)
    _static(spark, small, scratch)
    state = f"{scratch}/state"
    append = scores.ScoreTables.append

    def stop_before_scores(tables, name, df, batch_id):
        # Stands in for a lost driver: batch 2 has written its other tables but not its scores.
        if name == "scores" and batch_id == 2:
            raise RuntimeError("stopped for the test")
        return append(tables, name, df, batch_id)

    monkeypatch.setattr(scores.ScoreTables, "append", stop_before_scores)
    with pytest.raises(Exception):
        scores.stream_daily_scores(spark, scratch, max_files=1, state=state)
    monkeypatch.setattr(scores.ScoreTables, "append", append)
    out = scores.stream_daily_scores(spark, scratch, max_files=1, state=state)
    ref = jobs.scores(spark, small)
    assert compare.diff(out.columns, _rows(out), ref.columns, _rows(ref)) is None


def test_repeated_delivery_alerts_once(spark, small, scratch):
    _static(spark, small, scratch)
    _split(spark, small, scratch, "market_data", 3, ["fetched_at", "id"])
    # The first file is delivered a second time.
    spark.read.parquet(f"{scratch}/market_data.parquet/part001").write.parquet(f"{scratch}/market_data.parquet/part009")
    alerts = prices.stream_ohlc_alerts(spark, scratch, max_files=1)
    ids = [r["id"] for r in alerts.collect()]
    assert len(ids) == len(set(ids))
    ref = compare.duckdb_rows(small, open(prices.__file__.replace("prices.py", "stream_ohlc_alerts.sql")).read())
    assert compare.diff(alerts.columns, _rows(alerts), *ref) is None
