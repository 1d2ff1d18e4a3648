"""Agreement of two models, on rows made up for the test."""

import datetime as dt

import pytest

from signalmart.operators.agreement import proxy_vs_flow


def test_agreement_per_date(spark):
    days = [dt.date(2026, 8, d) for d in (3, 4, 5)]
    columns = "ticker string, trade_date date, score double, signal_label string"
    factor = [("A", days[0], 1.0, "X"), ("B", days[0], 2.0, "X"), ("C", days[0], 2.0, "Y"), ("D", days[0], 9.0, "Y"), ("A", days[1], 5.0, "X"), ("B", days[1], 5.0, "X")]
    broker = [("A", days[0], 3.0, "X"), ("B", days[0], 1.0, "Y"), ("C", days[0], 8.0, "Y"), ("A", days[1], 5.0, "X"), ("B", days[1], 6.0, "X"), ("A", days[2], 5.0, "X")]
    got = proxy_vs_flow(spark.createDataFrame(factor, columns), spark.createDataFrame(broker, columns)).orderBy("trade_date").collect()
    assert [tuple(r)[:4] for r in got] == [(days[0], 4, 3, 3), (days[1], 2, 2, 2), (days[2], 0, 1, 0)]
    assert got[0].rank_corr == pytest.approx(0.0) and got[0].same_label_share == pytest.approx(2 / 3)
    assert got[1].rank_corr is None and got[1].same_label_share == 1.0 and got[2].same_label_share is None
