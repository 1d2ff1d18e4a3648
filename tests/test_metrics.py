"""The semantic layer: named dimensions and measures, time grains and filters."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from signalmart.operators.metrics import POSITION_SIZING, WATCHLIST, metric_query


@pytest.fixture()
def view(spark):
    rows = [
        ("AAAA", "Energy", "ACCUMULATION", dt.date(2026, 1, 5), 71.0, 4, 1.5, 2e9),
        ("BBBB", "Energy", "ACCUMULATION", dt.date(2026, 1, 20), 75.0, 6, None, 3e9),
        ("CCCC", "Finance", "NEUTRAL", dt.date(2026, 2, 2), 50.0, 1, -2.0, 1e9),
        ("DDDD", None, "NEUTRAL", dt.date(2026, 4, 1), None, 0, 0.5, None),
    ]
    return spark.createDataFrame(
        rows,
        "ticker string, sector string, signal_label string, trade_date date, score double,"
        " persist_days_20d bigint, ret_20d_pct double, avg_value_20d double",
    )


def test_measures_use_their_declared_aggregate(view):
    out = {r["sector"]: r for r in metric_query(view, WATCHLIST, ["sector"], ["score", "ret_20d_pct"]).collect()}
    assert out["Energy"]["avg_score"] == 73.0 and out["Energy"]["avg_ret_20d_pct"] == 1.5
    assert out[None]["avg_score"] is None


@pytest.mark.parametrize(
    "grain,expected",
    [("month", {dt.date(2026, 1, 1): 2, dt.date(2026, 2, 1): 1, dt.date(2026, 4, 1): 1}),
     ("quarter", {dt.date(2026, 1, 1): 3, dt.date(2026, 4, 1): 1}),
     ("year", {dt.date(2026, 1, 1): 4})],
)
def test_time_grains(view, grain, expected):
    out = metric_query(view, WATCHLIST, [f"trade_date__{grain}"], ["persist_days_20d"]).withColumn(
        "n", F.lit(1)
    )
    counts = {
        r[0]: r[1]
        for r in view.groupBy(F.date_trunc(grain, "trade_date").cast("date")).count().collect()
    }
    assert counts == expected
    assert sorted(r[0] for r in out.collect()) == sorted(expected)


def test_filter_applies_before_grouping(view):
    out = metric_query(view, WATCHLIST, ["signal_label"], ["score"], where=F.col("persist_days_20d") > 3).collect()
    assert [(r["signal_label"], r["avg_score"]) for r in out] == [("ACCUMULATION", 73.0)]


def test_unknown_fields_are_rejected(view):
    with pytest.raises(KeyError):
        metric_query(view, WATCHLIST, ["colour"], ["score"])
    with pytest.raises(KeyError):
        metric_query(view, WATCHLIST, ["sector"], ["kelly_full"])


def test_sizing_declares_max_for_sample_size(spark):
    sizing = spark.createDataFrame(
        [("A", "NEUTRAL", "OK", 0.01, 0.1, 0.5, 1.2, 100), ("B", "NEUTRAL", "OK", 0.03, 0.2, 0.6, 1.0, 300)],
        "ticker string, signal_label string, sizing_caveat string, suggested_weight double, kelly_full double,"
        " win_rate double, payoff_ratio double, edge_sample_size bigint",
    )
    row = metric_query(sizing, POSITION_SIZING, ["signal_label"], ["suggested_weight", "edge_sample_size"]).first()
    assert row["avg_suggested_weight"] == pytest.approx(0.02) and row["max_edge_sample_size"] == 300
