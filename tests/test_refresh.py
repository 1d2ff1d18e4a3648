"""Full refreshes replace tables atomically, and a stopped run resumes safely."""

from __future__ import annotations

import pytest

from signalmart.operators import factors as FA
from signalmart.operators import scoring as S
from signalmart.plans import jobs
from signalmart.plans.refresh import nightly_refresh, refresh_broker_model, refresh_factor_model
from signalmart.sources.loads import merge_landed
from signalmart.sources.sinks import TableStore
from tests import compare

TABLES = ["market_data", "current_prices", "price_features", "accumulation_signals", "scores", "signal_edge"]


class Stop(Exception):
    pass


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_writes_every_table_and_publishes_views(spark, small, scratch):
    scores = refresh_factor_model(spark, small, warehouse=scratch)
    assert _rows(scores) == _rows(jobs.scores(spark, small))
    store = TableStore(spark, scratch)
    assert _rows(store.read("price_features")) == _rows(jobs.price_features(spark, small))
    stored, edge = store.read("signal_edge"), jobs.signal_edge(spark, small)
    # Means are sums of doubles, whose last bit depends on the order of rows.
    assert compare.diff(stored.columns, _rows(stored), edge.columns, _rows(edge)) is None
    assert _rows(spark.table("position_sizing")) == _rows(jobs.position_sizing(spark, small))
    assert _rows(spark.sql("SELECT * FROM watchlist")) == _rows(jobs.watchlist(spark, small))


def test_rerun_replaces_instead_of_appending(spark, small, scratch):
    refresh_factor_model(spark, small, warehouse=scratch)
    refresh_factor_model(spark, small, warehouse=scratch)
    store = TableStore(spark, scratch)
    assert store.read("scores").count() == jobs.scores(spark, small).count()


def test_a_stopped_run_leaves_whole_tables_and_can_be_started_again(spark, small, scratch):
    seen = []

    def stop_after_three(name):
        seen.append(name)
        if len(seen) == 3:
            raise Stop(name)

    with pytest.raises(Stop):
        refresh_factor_model(spark, small, warehouse=scratch, progress=stop_after_three)
    store = TableStore(spark, scratch)
    assert not store.exists("scores")  # nothing partial is visible

    scores = refresh_factor_model(spark, small, warehouse=scratch)
    assert _rows(scores) == _rows(jobs.scores(spark, small))
    for name in TABLES:
        assert store.exists(name)
    assert _rows(store.read("scores")) == _rows(scores)


def test_broker_refresh_returns_top_sized_tickers(spark, small, scratch):
    out = refresh_broker_model(spark, small, warehouse=scratch)
    assert _rows(out) == _rows(jobs.broker_position_sizing(spark, small))
    store = TableStore(spark, scratch)
    assert _rows(store.read("broker_daily")) == _rows(jobs.broker_daily(spark, small))


def test_landed_rows_replace_whole_rows_and_merge_twice_alike(spark):
    old = spark.createDataFrame([("A", "x", 1), ("A", "y", 2), ("B", "z", None)], "ticker string, sector string, n int")
    landed = spark.createDataFrame(
        [("f1", 2, "A", "old"), ("f2", 2, "A", None), ("f2", 3, "C", "new")],
        "file_path string, line_no long, ticker string, sector string",
    )
    once = merge_landed(old, landed)
    assert set(_rows(once)) == {("A", None, None), ("B", "z", None), ("C", "new", None)} == set(_rows(merge_landed(once, landed)))


def test_nightly_refresh_stores_reports_beside_the_tables(spark, odd, scratch):
    scores = nightly_refresh(spark, odd, warehouse=scratch)
    store = TableStore(spark, scratch)
    merged = S.scores(FA.accumulation_signals(store.read("prices_with_landed"), FA.factor_rows(store.read("expert_scores"))))
    assert _rows(merged) == _rows(scores)
    assert store.read("quality_report").count() == 7 and store.read("table_profile").count() == 3
    prices = store.read("prices_with_landed")
    assert prices.count() == prices.select("ticker", "trade_date").distinct().count()
    landed = jobs.parse_landed_csv(spark, odd).where("trade_date >= '2024-02-01'").select("ticker", "trade_date")
    assert landed.join(prices, ["ticker", "trade_date"], "left_anti").isEmpty()


def test_merged_prices_are_the_same_before_and_after_a_nightly_refresh(spark, small):
    before = _rows(jobs.upsert_restated_prices(spark, small))
    jobs.nightly_refresh(spark, small)
    assert _rows(jobs.upsert_restated_prices(spark, small)) == before
