"""Parsing of landed files, line by line."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from signalmart.sources import landed as LF

HEADER = "ticker,date,open,high,low,close,volume,value_idr"

# Lines made up for the test, one per rule, with the reason each should get.
CSV_LINES = [
    ("AAAA,2024-03-01,1,2,0.5,1.5,100,0", None),
    ('"BB,B",2024-03-01,1,2,0.5,1.5,100,0', None),
    ('"JJ""J",2024-03-01,1,2,0.5,1.5,100,0', None),
    ("CCCC,2024-03-01,1,2,0.5,1.5,100,0\r", None),
    ("IIII,2024-03-01,,2,0.5,NaN,100,null", None),
    ("", "field_count"),
    ("DDDD,2024-03-01,1,2,0.5,1.5,100", "field_count"),
    ("LLLL,2024-03-01,1.234,50,2,0.5,1.5,100,0", "field_count"),
    ('"MMMM,2024-03-01,1,2,0.5,1.5,100,0', "field_count"),
    (",2024-03-01,1,2,0.5,1.5,100,0", "null_key"),
    ("NULL,2024-03-01,1,2,0.5,1.5,100,0", "null_key"),
    ("NNNN,,1,2,0.5,1.5,100,0", "null_key"),
    ("ABCDEFGHIJK,2024-03-01,1,2,0.5,1.5,100,0", "too_long"),
    ("ABCDEFGHIJK,bad,1,2,0.5,1.5,100,0", "too_long"),
    ("EEEE,2024-02-30,1,2,0.5,1.5,100,0", "bad_value"),
    ("KKKK,03/01/2024,1,2,0.5,1.5,100,0", "bad_value"),
    ("FFFF,2024-03-01,1.23456,2,0.5,1.5,100,0", "bad_value"),
    ("GGGG,2024-03-01,1,2,0.5,1.5,1.5,0", "bad_value"),
    ("HHHH,2024-03-01,1,2,0.5,1.5,abc,0", "bad_value"),
    ("OOOO,2024-03-01,1,2,0.5,1.,100,0", "bad_value"),
]


def _landed(spark, path, lines):
    rows = [(path, 1, HEADER)] + [(path, i + 2, text) for i, (text, _) in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def test_each_line_is_loaded_or_rejected_with_its_first_reason(spark):
    landed = _landed(spark, "landing/x/market_data.csv", CSV_LINES)
    loaded = {r["line_no"]: r for r in LF.parse_landed_csv(landed).collect()}
    rejected = {r["line_no"]: r for r in LF.landed_rejects(landed).collect()}
    for i, (text, reason) in enumerate(CSV_LINES):
        n = i + 2
        if reason is None:
            assert n in loaded and n not in rejected, text
        else:
            assert rejected[n]["reason"] == reason and n not in loaded, text
            assert rejected[n]["line"] == text
    assert loaded[3]["ticker"] == "BB,B" and loaded[4]["ticker"] == 'JJ"J'
    assert loaded[6]["open_price"] is None and loaded[6]["close_price"] is None and loaded[6]["value_idr"] is None
    assert loaded[2]["close_price"] == Decimal("1.5000") and loaded[2]["volume_shares"] == Decimal(100)


def test_other_files_and_headers_are_ignored(spark):
    landed = _landed(spark, "landing/x/expert_scores.csv", CSV_LINES)
    assert LF.parse_landed_csv(landed).count() == 0 and LF.landed_rejects(landed).count() == 0


def test_tsv_equals_csv_for_the_same_rows(spark):
    rows = [
        ("AAAA", "2024-03-01", "1", "2", "0.5", "1.5", "100", "0"),
        ("BBBB", "2024-03-04", "NULL", "2.25", "0.5", "1.5", "NULL", "0"),
        ("CCCC", "2024-03-05", "1", "2", "0.5", "1.5", "1e", "0"),
        ("DDDD", "2024-03-06", "", "2", "0.5", "1.5", "7", "0"),
    ]
    tsv = [("\t".join(r), None) for r in rows]
    csv = [(",".join(r), None) for r in rows]
    got_tsv = LF.parse_landed_tsv(_landed(spark, "landing/dumps/market_data.tsv", tsv)).drop("file_path")
    got_csv = LF.parse_landed_csv(_landed(spark, "landing/market_data.csv", csv)).drop("file_path")
    tsv_rows = sorted(tuple(r) for r in got_tsv.collect())
    csv_rows = sorted(tuple(r) for r in got_csv.where(F.col("ticker") != "DDDD").collect())
    assert tsv_rows == csv_rows and len(tsv_rows) == 2


def test_manifest_matches_paths_ignoring_case(spark):
    rows = [("a/b.CSV", 1, "héllo"), ("a/b.CSV", 2, "x"), ("a/c.tsv", 1, "y"), ("a/d.csv", 1, "")]
    landed = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    got = {r["file_path"]: (r["size_bytes"], r["line_count"]) for r in LF.landing_manifest(landed).collect()}
    assert got == {"a/b.CSV": (7 + 2, 2), "a/d.csv": (1, 1)}


def test_other_kinds_load_or_reject_each_line(spark):
    # Lines made up for the test.
    files = {
        "expert_scores": [
            ("AAAA,2024-03-01,150.25,-1,,NaN,3", None),
            ("AAAA,2024-03-01,1000,1,1,1,1", "bad_value"),
            ("AAAA,2024-03-01,1.234,1,1,1,1", "bad_value"),
            ("AAAA,,1,1,1,1,1", "null_key"),
        ],
        "stock_scores": [
            ("AAAA,2024-03-01,1,BUY,2, Neutral ,null", None),
            (f"AAAA,2024-03-01,1,{'x' * 21},2,NEUTRAL,NONE", "too_long"),
            ("AAAA,2024-03-01,1,BUY,2,NEUTRAL", "field_count"),
        ],
        "issuers": [
            ('AAAA,"PT A, ""B"" Tbk",Energy,Coal,100,12.3456,YES,false', None),
            ("AAAA,A,Energy,Coal,1.5,1,YES,false", "bad_value"),
            ("AAAA,A,Energy,Coal,1,1,1,false", "bad_value"),
            (f"AAAA,{'x' * 301},Energy,Coal,1,1,,", "too_long"),
        ],
    }
    for kind, lines in files.items():
        landed = _landed(spark, f"x/{kind}.csv", lines)
        assert {r["line_no"] for r in LF.parse_landed_csv(landed, kind).collect()} == {2}
        assert {r["line_no"]: r["reason"] for r in LF.landed_rejects(landed, kind).collect()} == {
            i + 2: reason for i, (_, reason) in enumerate(lines) if reason
        }
        report = LF.load_report(landed).first()
        assert (report["table_name"], report["lines_read"], report["lines_loaded"]) == (kind, len(lines), 1)
    issuer = LF.parse_landed_csv(_landed(spark, "x/issuers.csv", files["issuers"]), "issuers").first()
    assert (issuer["company_name"], issuer["is_lq45"], issuer["is_active"]) == ('PT A, "B" Tbk', True, False)


def test_very_long_lines_are_rejected_and_the_load_continues(spark):
    lines = [('"' + "x" * 1_000_000 + '",2024-03-01,1,2,0.5,1.5,100,0', "too_long"), ("," * 100_000, "field_count"), CSV_LINES[0]]
    landed = _landed(spark, "x/market_data.csv", lines)
    assert {r["line_no"]: r["reason"] for r in LF.landed_rejects(landed).collect()} == {2: "too_long", 3: "field_count"}
    assert [r["line_no"] for r in LF.parse_landed_csv(landed).collect()] == [4]
