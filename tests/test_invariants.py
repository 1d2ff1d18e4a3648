"""Invariants of the model and checks on the physical plans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from signalmart.plans import jobs, model, refresh
from signalmart.plans.model import FactorModel
from signalmart.operators import factors as FA
from signalmart.operators import features as FE
from signalmart.operators import market as MK
from signalmart.operators import scoring as S


def test_value_ranges(spark, medium):
    scores = jobs.scores(spark, medium)
    bad = scores.where(
        (F.col("score") < 0) | (F.col("score") > 100) | (F.col("persist_days_20d") < 0) | (F.col("persist_days_20d") > 20)
    )
    assert bad.count() == 0
    sizing = jobs.position_sizing(spark, medium)
    assert sizing.where((F.col("suggested_weight") < 0) | (F.col("suggested_weight") > 0.10)).count() == 0


@pytest.mark.parametrize("name", ["position_sizing", "watchlist", "latest_per_ticker", "kelly_fraction"])
def test_one_row_per_ticker(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert df.count() == df.select("ticker").distinct().count()


def test_result_does_not_depend_on_partitioning(spark, small):
    m = FactorModel(spark, small)
    once = sorted(tuple(r) for r in m.scores.collect())
    shuffled = FA.signals_from_features(
        FE.price_features(m.prices.repartition(7, "trade_date"), m.cfg), m.factors.repartition(3), m.cfg
    )
    again = sorted(tuple(r) for r in S.scores(shuffled, m.cfg).collect())
    assert once == again


def test_future_prices_never_change_past_scores(spark, small):
    m = FactorModel(spark, small)
    cutoff = m.prices.agg(F.max("trade_date")).first()[0] - dt.timedelta(days=60)
    backward = ["ticker", "trade_date", "close_price", "accum_score_20d", "dist_score_20d", "persist_days_20d", "ret_20d",
                "avg_value_20d", "vol_20d", "score", "signal_label"]
    full = {(r[0], r[1]): tuple(r) for r in m.scores.where(F.col("trade_date") <= cutoff).select(*backward).collect()}
    early = FA.signals_from_features(
        FE.price_features(m.prices.where(F.col("trade_date") <= cutoff), m.cfg), m.factors, m.cfg
    )
    cut = {(r[0], r[1]): tuple(r) for r in S.scores(early, m.cfg).select(*backward).collect()}
    assert full == cut and len(full) > 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _declared(spark, folder, monkeypatch, name):
    """The plan that a job computes, where the job would write or store its result."""
    monkeypatch.setattr(model, "stored", lambda df: df)
    monkeypatch.setattr(refresh.TableStore, "write", lambda store, df, name: df)
    monkeypatch.setattr(refresh.TableStore, "read", lambda store, name: kept[name])
    kept = {}

    def write_all(steps, tables):
        kept.update(tables)
        return tables

    monkeypatch.setattr(refresh._Steps, "write_all", write_all)
    return _plan(getattr(jobs, name)(spark, folder))


@pytest.mark.parametrize(
    "name",
    ["scores", "position_sizing", "watchlist", "broker_scores", "walk_forward_edge", "backtest_sizing", "quality_gate", "model_sensitivity", "edge_confidence", "signal_episodes", "broker_edge"],
)
def test_plans_have_no_python_rows_and_no_pairs(spark, small, monkeypatch, name):
    plan = _declared(spark, small, monkeypatch, name)
    assert "market_data" in plan  # the whole plan, from the source tables on
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name} plans {forbidden}"
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            assert "partial_" in child or "TakeOrderedAndProject" in child or "Limit" in child, (
                f"{name} gathers unaggregated rows into one partition:\n{line}\n{child}"
            )


def test_later_sessions_never_change_relative_strength(spark, small):
    prices = FactorModel(spark, small).prices
    middle = sorted(r[0] for r in prices.select("trade_date").distinct().collect())[100]

    def rows(of):
        found = MK.relative_strength(of, MK.market_index(of)).where(F.col("trade_date") <= middle)
        return {tuple(r) for r in found.select("ticker", "trade_date", F.round("relative_strength", 9)).collect()}

    assert rows(prices) == rows(prices.where(F.col("trade_date") <= middle)) != set()


def test_sizing_ranks_once(spark, small):
    plan = _plan(FactorModel(spark, small).sizing)
    assert "Window" not in plan and "market_data" not in plan  # it starts from the stored scores


def test_scores_need_few_shuffles_of_narrow_rows(spark, small):
    plan = _plan(FactorModel(spark, small).scores)
    assert plan.count("Exchange hashpartitioning") <= 5 and "Scan ExistingRDD" not in plan


def test_quality_gate_reads_each_table_once(spark, small, monkeypatch):
    assert _declared(spark, small, monkeypatch, "quality_gate").count("FileScan") == 7


def test_filters_and_columns_reach_the_scan(spark, small, monkeypatch):
    assert "GreaterThanOrEqual(trade_date" in _plan(FactorModel(spark, small).loaded_prices)
    scan = _declared(spark, small, monkeypatch, "broker_daily")
    assert "buy_lot" not in scan.split("ReadSchema")[1].split("\n")[0]
