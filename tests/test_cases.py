"""Hand-computed cases for the semantics that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from signalmart import config
from signalmart.functions.ranking import BUCKETED, COUNTED, DIRECT, RankSpec, percent_ranks
from signalmart.operators import brokers as B
from signalmart.operators import edge as E
from signalmart.operators import factors as FA
from signalmart.operators import features as FE
from signalmart.operators import quality as Q
from signalmart.operators import scoring as S
from signalmart.operators import sizing as Z

D = dt.date


def by_ticker(rows, key="ticker"):
    return {r[key]: r for r in rows}


SIZING_CASES = [
    # ticker, n_obs, win_rate, avg_win, avg_loss, vol_20d, raw kelly, weight, caveat
    ("C01", 997, 0.408, 0.844, 1.0, 0.02, -0.2934, 0.0, "NO_EDGE"),
    ("C02", 100, 0.55, 1.0, 1.0, 0.05, 0.1, 0.025, "OK"),
    ("C03", 100, 0.55, 1.0, 1.0, 0.06, 0.1, 0.0125, "HIGH_VOLATILITY"),
    ("C04", 100, 0.55, 1.0, 1.0, None, 0.1, 0.025, "OK"),
    ("C05", 50, 0.55, 1.0, 1.0, 0.02, 0.1, 0.0125, "OK"),
    ("C06", 49, 0.55, 1.0, 1.0, 0.02, 0.1, 0.0125, "INSUFFICIENT_SAMPLE"),
    ("C07", 200, 0.7, 3.0, 1.0, 0.02, 0.6, 0.1, "OK"),
    ("C08", 200, 0.7, 3.0, 1.0, 0.06, 0.6, 0.075, "HIGH_VOLATILITY"),
    ("C09", 3, 1.0, 0.1, None, 0.02, None, 0.0, "INSUFFICIENT_SAMPLE"),
    ("C10", 200, 0.0, None, 0.05, 0.02, None, 0.0, "OK"),
]


def test_sizing_cases(spark):
    latest = spark.createDataFrame(
        [(c[0], D(2026, 8, 5), Decimal("100.0000"), 50.0, f"L{c[0]}", 3, 0.01, c[5]) for c in SIZING_CASES],
        "ticker string, trade_date date, close_price decimal(18,4), score double, signal_label string,"
        " persist_days_20d bigint, ret_20d double, vol_20d double",
    )
    edge = spark.createDataFrame(
        [(f"L{c[0]}", c[1], c[2], c[3], c[4]) for c in SIZING_CASES],
        "signal_label string, n_obs bigint, win_rate double, avg_win double, avg_loss double",
    )
    sized = by_ticker(Z.position_sizing(latest, edge).collect())
    kelly = by_ticker(Z.kelly_fraction(latest, edge).collect())
    for c in SIZING_CASES:
        row = sized[c[0]]
        assert row["suggested_weight"] == pytest.approx(c[7]), c
        assert row["sizing_caveat"] == c[8], c
        assert 0.0 <= row["suggested_weight"] <= 0.10
        if c[6] is None:
            assert kelly[c[0]]["kelly_full"] is None and row["kelly_full"] == 0.0
        else:
            assert kelly[c[0]]["kelly_full"] == pytest.approx(c[6], abs=5e-5), c


@pytest.mark.parametrize("strategy", [DIRECT, COUNTED])
def test_null_ranks_highest_and_ties_share(spark, strategy):
    df = spark.createDataFrame(
        [("A", D(2024, 3, 1), 0.1, 5), ("B", D(2024, 3, 1), 0.2, 5), ("C", D(2024, 3, 1), None, 9)],
        "ticker string, trade_date date, ret_20d double, persist bigint",
    )
    specs = [RankSpec("r_quiet", "ret_20d", negate=True), RankSpec("r_persist", "persist")]
    rows = by_ticker(percent_ranks(df, ["trade_date"], specs, strategy=strategy).collect())
    assert [rows[t]["r_quiet"] for t in "ABC"] == [0.5, 0.0, 1.0]
    assert [rows[t]["r_persist"] for t in "ABC"] == [0.0, 0.0, 1.0]


def test_counted_ranks_equal_window_ranks(spark):
    rows = []
    for i in range(3000):
        day = D(2024, 3, 1 + i % 3) if i % 5 else D(2024, 3, 1)  # one hot day
        value = None if i % 17 == 0 else float((i * 7919) % 97) / 7.0  # ties and nulls
        rows.append((f"T{i:05d}", day, value))
    df = spark.createDataFrame(rows, "ticker string, trade_date date, x double")
    specs = [RankSpec("r", "x"), RankSpec("rn", "x", negate=True)]
    direct = by_ticker(percent_ranks(df, ["trade_date"], specs, strategy=DIRECT).collect())
    counted = by_ticker(percent_ranks(df, ["trade_date"], specs).collect())
    assert direct.keys() == counted.keys()
    for t, row in direct.items():
        assert row["r"] == counted[t]["r"] and row["rn"] == counted[t]["rn"], t


def test_lone_ticker_scores_zero_and_distribution(spark):
    df = spark.createDataFrame(
        [("A", D(2024, 3, 1), 50.0, 40.0, 3, 0.05)],
        "ticker string, trade_date date, accum_score_20d double, dist_score_20d double,"
        " persist_days_20d bigint, ret_20d double",
    )
    row = S.blend(S.rank_factors(df, config.FACTOR_SCORE), config.FACTOR_SCORE).first()
    assert row["score"] == 0.0 and row["signal_label"] == "DISTRIBUTION"


def test_label_is_taken_before_rounding(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 0.9998, 0.0)], "r_accum double, r_anti_dist double, r_persist double, r_quiet double"
    )
    row = S.blend(df, config.FACTOR_SCORE).first()
    assert row["_raw"] < 85 and row["score"] == 85.0 and row["signal_label"] == "ACCUMULATION"


def test_zero_price_returns(spark):
    prices = spark.createDataFrame(
        [("A", D(2024, 3, d), Decimal(c)) for d, c in ((1, "100"), (4, "0"), (5, "50"))],
        "ticker string, trade_date date, close_price decimal(18,4)",
    )
    rets = [r["ret_1d"] for r in FE.daily_return(prices).orderBy("trade_date").collect()]
    assert rets == [None, -1.0, None]


def test_missing_factors_still_occupy_frame_slots(spark):
    prices = spark.createDataFrame(
        [("A", D(2024, 3, d), Decimal("10"), Decimal("1"), Decimal("10")) for d in (1, 4, 5)],
        "ticker string, trade_date date, close_price decimal(18,4), volume_shares decimal(38,0),"
        " value_idr decimal(38,0)",
    )
    scores = spark.createDataFrame(
        [("A", D(2024, 3, 1), Decimal("60"), Decimal("40"), None, None, None),
         ("A", D(2024, 3, 5), Decimal("50"), Decimal("50"), None, None, None)],
        "ticker string, trade_date date, accumulation_score decimal(5,2), distribution_score decimal(5,2),"
        " volume_score decimal(5,2), liquidity_score decimal(5,2), volatility_score decimal(5,2)",
    )
    signals = FA.accumulation_signals(prices, FA.factor_rows(scores)).orderBy("trade_date").collect()
    assert [r["persist_days_20d"] for r in signals] == [1, 1, 1]
    assert [r["accum_score_20d"] for r in signals] == [60.0, 60.0, 55.0]


def test_repeated_factor_keys_are_averaged(spark):
    scores = spark.createDataFrame(
        [("A", D(2024, 3, 1), Decimal("50.25"), None), ("A", D(2024, 3, 1), Decimal("50.26"), Decimal("1"))],
        "ticker string, trade_date date, accumulation_score decimal(5,2), distribution_score decimal(5,2)",
    ).withColumn("volume_score", F.lit(None).cast("decimal(5,2)"))
    row = FA.factor_rows(scores).first()
    assert float(row["accumulation_score"]) == 50.255 and float(row["distribution_score"]) == 1.0


def test_zero_return_is_a_loss_and_median_is_exact(spark):
    rows = [("A", D(2024, 3, d), r, "NEUTRAL") for d, r in ((1, 0.1), (4, 0.0), (5, -0.1), (6, None))]
    scores = spark.createDataFrame(rows, "ticker string, trade_date date, fwd_ret_20d double, signal_label string")
    edge = E.signal_edge(scores).first()
    assert edge["n_obs"] == 3 and edge["win_rate"] == pytest.approx(1 / 3)
    assert edge["avg_win"] == pytest.approx(0.1) and edge["avg_loss"] == pytest.approx(0.05)
    assert edge["med_fwd_ret_20d"] == 0.0


@pytest.mark.parametrize("strategy", [DIRECT, BUCKETED])
def test_exact_median_on_a_hot_group(spark, strategy):
    import numpy as np

    rng = np.random.default_rng(7)
    hot = [("HOT", float(round(v, 3))) for v in rng.normal(size=4000)]
    cold = [("COLD", float(v)) for v in (3.0, 1.0, 2.0, 2.0)]
    df = spark.createDataFrame(hot + cold, "g string, v double")
    from signalmart.functions.ranking import exact_median

    got = {r["g"]: r["m"] for r in exact_median(df, ["g"], "v", "m", ranges=16, strategy=strategy).collect()}
    assert got["HOT"] == pytest.approx(float(np.median([v for _, v in hot])), abs=0)
    assert got["COLD"] == 2.0


def test_approximate_median_is_within_one_percent_of_the_middle(spark, small):
    from signalmart.plans import jobs

    scores = jobs.scores(spark, small)
    approx = {r["signal_label"]: r for r in E.signal_edge_approx(scores).collect()}
    for label, row in approx.items():
        values = sorted(
            r[0] for r in scores.where((F.col("signal_label") == label) & F.col("fwd_ret_20d").isNotNull())
            .select("fwd_ret_20d").collect()
        )
        n = len(values)
        target = -(-n // 2)
        slack = max(1, int(0.01 * n))
        positions = [i + 1 for i, v in enumerate(values) if v == row["approx_med_fwd_ret_20d"]]
        assert positions and min(abs(p - target) for p in positions) <= slack
        assert row["n_obs"] == n


def test_bucketed_edge_equals_direct_edge(spark, medium):
    from signalmart.plans import jobs

    scores = jobs.scores(spark, medium)
    direct = sorted(tuple(r) for r in E.signal_edge(scores, strategy=DIRECT).collect())
    bucketed = sorted(tuple(r) for r in E.signal_edge(scores, ranges=8, strategy=BUCKETED).collect())
    assert direct == bucketed


def test_stale_ticker_keeps_its_last_row(spark):
    rows = [("A", D(2024, 3, 1), 10.0), ("A", D(2024, 3, 5), 20.0), ("B", D(2024, 2, 1), 30.0)]
    scores = spark.createDataFrame(rows, "ticker string, trade_date date, score double")
    for c in S.SCORE_COLUMNS:
        if c not in scores.columns:
            scores = scores.withColumn(c, F.lit(None).cast("string"))
    latest = by_ticker(Z.latest_per_ticker(scores).collect())
    assert latest["A"]["trade_date"] == D(2024, 3, 5) and latest["B"]["trade_date"] == D(2024, 2, 1)


def _net(spark, rows):
    return spark.createDataFrame(
        rows, "ticker string, trade_date date, broker_code string, is_foreign boolean, net_value bigint, gross_value bigint"
    )


def test_concentration_and_top_buyer(spark):
    day = D(2024, 3, 1)
    net = _net(spark, [("A", day, "XA", True, 30, 30), ("A", day, "XB", False, 10, 10), ("A", day, "XC", False, -40, 40)])
    row = B.broker_daily_all(net).first()
    assert row["buy_hhi"] == pytest.approx(0.625) and row["top_buyer_code"] == "XA"
    assert row["top_buyer_share"] == pytest.approx(0.75) and row["foreign_net_value"] == 30


def test_no_net_buyer(spark):
    day = D(2024, 3, 1)
    net = _net(spark, [("A", day, "XA", False, -5, 5), ("A", day, "XB", False, -10, 10), ("A", day, "XC", False, None, None)])
    row = B.broker_daily_all(net).first()
    assert row["buy_hhi"] == 0.0 and row["top_buyer_code"] == "XA" and row["top_buyer_share"] is None
    assert row["total_net_buy"] == 0


def test_top_buyer_ties_go_to_the_smallest_code(spark):
    day = D(2024, 3, 1)
    net = _net(spark, [("A", day, "ZZ", False, 7, 7), ("A", day, "AA", False, 7, 7)])
    assert B.broker_daily_all(net).first()["top_buyer_code"] == "AA"


def test_leader_persistence_uses_calendar_days(spark):
    rows = [("A", D(2026, 1, d), "XA") for d in (1, 28, 29)] + [("A", D(2026, 1, 30), None)]
    daily = spark.createDataFrame(rows, "ticker string, trade_date date, top_buyer_code string")
    got = [r["top_buyer_persistence"] for r in B.top_buyer_persistence(daily).orderBy("trade_date").collect()]
    assert got == [1, 2, 2, 0]


def test_open_price_is_not_checked(spark):
    bars = spark.createDataFrame(
        [("A", D(2024, 3, 1), Decimal(o), Decimal(h), Decimal(lo), Decimal(c)) for o, h, lo, c in
         (("12", "11", "9", "10"), ("10", "9", "11", "10"), ("10", "11", "9", "12"))],
        "ticker string, trade_date date, open_price decimal(18,4), high_price decimal(18,4),"
        " low_price decimal(18,4), close_price decimal(18,4)",
    )
    flagged = Q.broken_ohlc(bars).collect()
    assert sorted(float(r["high_price"]) for r in flagged) == [9.0, 11.0]


def test_new_accumulation_lists_only_fresh_entrants(spark):
    from signalmart.operators.screens import screen_new_accumulation

    d = dt.date
    rows = [
        ("AAAA", d(2026, 3, 2), "NEUTRAL", 50.0),
        ("AAAA", d(2026, 3, 9), "ACCUMULATION", 72.0),
        ("BBBB", d(2026, 3, 6), "ACCUMULATION", 71.0),
        ("BBBB", d(2026, 3, 9), "ACCUMULATION", 74.0),
        ("CCCC", d(2026, 3, 9), "STEALTH_ACCUMULATION", 88.0),
        ("DDDD", d(2026, 3, 6), "ACCUMULATION", 75.0),
        ("DDDD", d(2026, 3, 9), "NEUTRAL", 40.0),
        # An older newest row still counts: the screen is per ticker, not per overall latest date.
        ("EEEE", d(2026, 1, 5), "DISTRIBUTION", 10.0),
        ("EEEE", d(2026, 2, 5), "ACCUMULATION", 72.0),
        ("FFFF", d(2026, 3, 9), "ACCUMULATION", 72.0),
    ]
    scores = spark.createDataFrame(rows, "ticker string, trade_date date, signal_label string, score double")
    out = [tuple(r) for r in screen_new_accumulation(scores).collect()]
    assert out == [
        ("CCCC", d(2026, 3, 9), "STEALTH_ACCUMULATION", 88.0, None, None),
        ("AAAA", d(2026, 3, 9), "ACCUMULATION", 72.0, d(2026, 3, 2), "NEUTRAL"),
        ("EEEE", d(2026, 2, 5), "ACCUMULATION", 72.0, d(2026, 1, 5), "DISTRIBUTION"),
        ("FFFF", d(2026, 3, 9), "ACCUMULATION", 72.0, None, None),
    ]


BROKER_SIZING_CASES = [
    # ticker, score, label, vol_20d | n_obs, win_rate, payoff, kelly_full, suggested_weight
    ("AAAA", 90.0, "WIN", 0.02, 200, 0.6, 2.0, 0.4, 0.1),
    ("BBBB", 80.0, "WIN", 0.06, 200, 0.6, 2.0, 0.4, 0.05),
    ("CCCC", 70.0, "FEW", 0.02, 80, 0.5, 1.2, 0.0833, 0.0104),
    ("DDDD", 70.0, "LOSE", 0.02, 300, 0.3, 1.0, 0.0, 0.0),
    ("EEEE", 60.0, "ONLY_WINS", None, 3, 1.0, None, 0.0, 0.0),
]


def test_broker_sizing_cases(spark):
    """The newest row of each ticker counts, labels without an edge are left out, and the best scores come first."""
    rows = [(c[0], D(2026, 8, 5), c[1], c[2], c[3]) for c in BROKER_SIZING_CASES]
    rows += [("AAAA", D(2026, 8, 4), 99.0, "LOSE", 0.5), ("FFFF", D(2026, 8, 5), 95.0, "UNMEASURED", 0.02)]
    rows += [(f"Z{i}", D(2026, 8, 5), float(i), "LOSE", 0.02) for i in range(6)]
    scores = spark.createDataFrame(rows, "ticker string, trade_date date, score double, signal_label string, vol_20d double")
    others = [F.lit(None).cast("string").alias(c) for c in B.BROKER_SCORE_COLUMNS if c not in scores.columns]
    edge = spark.createDataFrame(
        [("WIN", 200, 0.6, 0.1, 0.05), ("FEW", 80, 0.5, 0.06, 0.05), ("LOSE", 300, 0.3, 0.05, 0.05), ("ONLY_WINS", 3, 1.0, 0.1, None)],
        "signal_label string, n_obs bigint, win_rate double, avg_win double, avg_loss double",
    )
    got = B.broker_position_sizing(scores.select("*", *others), edge).collect()
    assert [r.ticker for r in got] == [c[0] for c in BROKER_SIZING_CASES] + ["Z5", "Z4", "Z3"]
    for row, case in zip(got, BROKER_SIZING_CASES):
        assert (row.n_obs, row.win_rate, row.payoff, row.kelly_full, row.suggested_weight) == pytest.approx(case[4:]), case
