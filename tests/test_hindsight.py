"""Looking back: the sizing backtest, fitted weights and scores as known, each against a plain version."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalmart import config, schemas
from signalmart.operators import factors as FA
from signalmart.operators import hindsight as H
from signalmart.operators import scoring as S
from signalmart.operators.known import scores_as_known
from signalmart.plans import jobs
from signalmart.plans.model import FactorModel
from signalmart.sources import loads as L

RANKS = [f.name for f in config.FACTOR_SCORE.factors]


@pytest.fixture(scope="module")
def scored(spark, medium):
    rows = FactorModel(spark, medium).scored_rows
    return rows, rows.where("fwd_ret_20d IS NOT NULL").toPandas()


def test_fitted_weights_equal_a_local_fit(scored):
    rows, local = scored
    found = {r["weights"]: r for r in H.fit_factor_weights(rows).collect()}
    dates = sorted(set(local["trade_date"]))
    first_test = dates[len(dates) // 2]
    train, test = local[local["fwd_end_date"] < first_test], local[local["trade_date"] >= first_test]
    x = np.c_[train[RANKS].to_numpy(float), np.ones(len(train))]
    fitted = np.linalg.lstsq(x, train["fwd_ret_20d"].to_numpy(float), rcond=None)[0][:4]
    assert found["judged"]["n_train"] == len(train) > 0 and found["fitted"]["n_test"] == len(test) > 0
    for kind, weights in (("judged", [0.40, 0.25, 0.20, 0.15]), ("fitted", fitted)):
        assert np.allclose(list(found[kind][1:5]), weights, atol=1e-9)
        blend = test[RANKS].to_numpy(float) @ np.array(weights)
        assert found[kind]["test_corr"] == pytest.approx(np.corrcoef(blend, test["fwd_ret_20d"].astype(float))[0, 1], abs=1e-9)


def test_backtest_equals_sizing_each_day_from_closed_windows_alone(spark, medium, scored):
    _, local = scored
    found = {r["trade_date"]: r for r in jobs.backtest_sizing(spark, medium).collect()}
    assert set(found) == set(local["trade_date"])
    for day in sorted(found)[::7]:
        rows, past = local[local["trade_date"] == day], local[local["fwd_end_date"] < day]
        weights = []
        for label, vol in zip(rows["signal_label"], rows["vol_20d"]):
            r = past[past["signal_label"] == label]["fwd_ret_20d"]
            wins, losses = r[r > 0], r[r <= 0]
            w = 0.0
            if len(wins) and len(losses) and losses.mean() != 0:
                b, p = wins.mean() / -losses.mean(), len(wins) / len(r)
                w = max((b * p - (1 - p)) / b, 0) * 0.25 * (0.5 if len(r) < 100 else 1) * (0.5 if vol > 0.05 else 1)
            weights.append(min(w, 0.10))
        w, r = np.array(weights), rows["fwd_ret_20d"].to_numpy(float)
        row = found[day]
        assert (row["n_scored"], row["n_sized"]) == (len(rows), int((w > 0).sum()))
        assert row["gross_weight"] == pytest.approx(w.sum(), abs=1e-12) and row["peer_return"] == pytest.approx(r.mean())
        assert row["sized_return"] is None if w.sum() == 0 else row["sized_return"] == pytest.approx((w * r).sum() / w.sum())


def test_scores_as_known_equal_a_rebuild_on_each_evening(spark):
    # Made-up bars of five tickers: some arrive days late, some are restated later, some twice on one day.
    rng = np.random.default_rng(6)
    days = [dt.date(2024, 3, 1) + dt.timedelta(days=i) for i in range(34)]
    bars, row_id = [], 0
    for ticker in "ABCDE":
        for day in days:
            if rng.random() < 0.1:
                continue
            late = int(rng.integers(1, 9)) if rng.random() < 0.2 else 0
            for delay in [late] + [late + int(rng.integers(0, 6))] * (rng.random() < 0.2):
                row_id += 1
                close = Decimal(int(rng.integers(90, 110)))
                fetched = dt.datetime.combine(day, dt.time(10), dt.timezone.utc) + dt.timedelta(days=delay, minutes=row_id)
                bars.append((ticker, day, close, close, close, close, Decimal(10**9), Decimal(0), row_id, fetched))
    market = spark.createDataFrame(bars, schemas.MARKET_DATA)
    raw = [(t, d, *[Decimal(int(x)) for x in rng.integers(0, 100, 5)]) for t in "ABCDE" for d in days if rng.random() < 0.9]
    factors = L.load_expert_scores(spark.createDataFrame(raw, schemas.EXPERT_SCORES))

    def scores(rows):
        return S.scores(FA.signals_from_panel(FA.price_factor_panel(rows, factors))).select("ticker", "trade_date", "score", "signal_label")

    found = {(r[0], r[1]): tuple(r[2:]) for r in scores_as_known(market, factors, scores(market)).collect()}
    now = {(r[0], r[1]): (r[2], r[3]) for r in scores(market).collect()}
    assert {k: v[2:] for k, v in found.items() if v[2] is not None} == now
    for day in [days[3], *days[22::3]]:
        midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        then = {r[0]: (r[2], r[3]) for r in scores(market.where(F.col("fetched_at") < F.lit(midnight))).where(F.col("trade_date") == F.lit(day)).collect()}
        assert {t: v[:2] for (t, d), v in found.items() if d == day and v[0] is not None} == then
    assert any(v[0] is None for v in found.values()) and any(v[0] not in (None, v[2]) for v in found.values())
