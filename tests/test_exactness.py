"""Cases where a cut, a limit or a replay would lose something."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from signalmart import schemas
from signalmart.functions.numeric import trailing_mean, trailing_sum
from signalmart.functions.windows import by_ticker
from signalmart.operators.factors import factor_rows
from signalmart.sources import landed, loads

DAY = dt.date(2024, 3, 1)


def _bar(spark, ticker, row_id, high):
    values = {"ticker": ticker, "trade_date": DAY, "id": row_id, "fetched_at": dt.datetime(2024, 3, 1, 10)}
    prices = {c: Decimal(5) for c in ("open_price", "low_price", "close_price", "volume_shares", "value_idr")}
    row = values | prices | {"high_price": Decimal(high)}
    return spark.createDataFrame([tuple(row[f.name] for f in schemas.MARKET_DATA)], schemas.MARKET_DATA)


def test_mean_of_three_unequal_scores_is_not_cut(spark):
    fields = ["accumulation_score", "distribution_score", "volume_score"]
    schema = T.StructType(
        [T.StructField("ticker", T.StringType()), T.StructField("trade_date", T.DateType())]
        + [T.StructField(f, T.DecimalType(5, 2)) for f in fields]
    )
    rows = [("A", DAY, *[Decimal(x)] * 3) for x in ("10.00", "10.00", "10.01")]
    got = factor_rows(spark.createDataFrame(rows, schema)).first()
    assert float(got["accumulation_score"]) == 30.01 / 3


def test_long_tickers_stay_in_current_prices_but_not_in_the_raw_table(spark):
    bar = _bar(spark, "LONGTICKER-W", 1, 6)
    assert loads.current_prices(bar).count() == 1
    assert loads.load_market_data(bar).count() == 0


def test_very_long_lines_are_rejected_and_the_load_goes_on(spark):
    good = "ABCD,2024-03-01,1,1,1,1,10,10"
    lines = ["header", '"' + "x" * 1_000_000 + '",2024-03-01,1,1,1,1,10,10', "," * 100_000, good]
    df = spark.createDataFrame([("in/market_data.csv", i + 1, x) for i, x in enumerate(lines)], "file_path string, line_no long, line string")
    assert [r["line_no"] for r in landed.parse_landed_csv(df).collect()] == [4]
    assert sorted(r["line_no"] for r in landed.landed_rejects(df).collect()) == [2, 3]


def test_trailing_mean_equals_the_mean_of_each_window(spark):
    values = [None, 3, 10**20, None, None, None, 7, -(10**20), 1, 2, 2]
    rows = [(t, DAY + dt.timedelta(days=i), v if v is None else Decimal(v)) for t in "AB" for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "ticker string, trade_date date, x decimal(38,0)")
    got = df.select("trade_date", trailing_mean("x", by_ticker(), 3).alias("mean"), trailing_sum("x", by_ticker(), 3).alias("sum"))
    assert got.count() == len(rows)
    for row in got.collect():
        at = (row["trade_date"] - DAY).days
        window = [v for v in values[max(0, at - 2) : at + 1] if v is not None]
        assert row["sum"] == sum(window)
        assert row["mean"] == (float(sum(window)) / len(window) if window else None)
