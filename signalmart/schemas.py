"""Fixed schemas of the source and loaded tables.

Inputs are always read with an explicit schema, never inferred, so a source
that drifts fails loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 4)
SHARES = T.DecimalType(38, 0)
SCORE = T.DecimalType(5, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MARKET_DATA = _schema(
    ("ticker", T.StringType()),
    ("trade_date", T.DateType()),
    ("open_price", PRICE),
    ("high_price", PRICE),
    ("low_price", PRICE),
    ("close_price", PRICE),
    ("volume_shares", SHARES),
    ("value_idr", SHARES),
    ("id", T.LongType()),
    ("fetched_at", T.TimestampType()),
)

EXPERT_SCORES = _schema(
    ("ticker", T.StringType()),
    ("trade_date", T.DateType()),
    ("accumulation_score", SCORE),
    ("distribution_score", SCORE),
    ("volume_score", SCORE),
    ("liquidity_score", SCORE),
    ("volatility_score", SCORE),
)

STOCK_SCORES = _schema(
    ("ticker", T.StringType()),
    ("trade_date", T.DateType()),
    ("final_score", SCORE),
    ("signal", T.StringType()),
    ("source_score", SCORE),
    ("source_signal", T.StringType()),
    ("source_smart_money_label", T.StringType()),
)

LISTED_STOCKS = _schema(
    ("ticker", T.StringType()),
    ("name", T.StringType()),
    ("sector", T.StringType()),
    ("industry", T.StringType()),
    ("is_active", T.IntegerType()),
)

ISSUER_OVERRIDES = _schema(
    ("ticker", T.StringType()),
    ("listed_shares", SHARES),
    ("free_float_pct", T.DecimalType(9, 4)),
    ("is_lq45", T.BooleanType()),
)

ISSUERS = _schema(
    ("ticker", T.StringType()),
    ("company_name", T.StringType()),
    ("sector", T.StringType()),
    ("sub_sector", T.StringType()),
    ("listed_shares", SHARES),
    ("free_float_pct", T.DecimalType(9, 4)),
    ("is_lq45", T.BooleanType()),
    ("is_active", T.BooleanType()),
)

BROKERS = _schema(
    ("broker_code", T.StringType()),
    ("broker_name", T.StringType()),
    ("is_foreign", T.BooleanType()),
    ("broker_tier", T.StringType()),
)

BROKER_SUMMARY = _schema(
    ("ticker", T.StringType()),
    ("trade_date", T.DateType()),
    ("broker_code", T.StringType()),
    ("buy_lot", T.LongType()),
    ("buy_value", T.LongType()),
    ("sell_lot", T.LongType()),
    ("sell_value", T.LongType()),
)

LANDED_FILES = _schema(
    ("file_path", T.StringType()),
    ("line_no", T.LongType()),
    ("line", T.StringType()),
)

SOURCES: dict[str, T.StructType] = {
    "market_data": MARKET_DATA,
    "expert_scores": EXPERT_SCORES,
    "stock_scores": STOCK_SCORES,
    "listed_stocks": LISTED_STOCKS,
    "issuer_overrides": ISSUER_OVERRIDES,
    "brokers": BROKERS,
    "broker_summary": BROKER_SUMMARY,
    "landed_files": LANDED_FILES,
}

# Columns of the loaded price table, in load order.
LOADED_PRICE_COLUMNS = (
    "ticker",
    "trade_date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume_shares",
    "value_idr",
)
