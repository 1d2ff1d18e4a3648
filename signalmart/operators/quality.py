"""Load-time data-quality checks.

The checks advise; nothing stops the next step. Each is a plain aggregate or
anti join: counts are pre-aggregated before any shuffle and anti joins run on
distinct keys, so a repeated key or a hot ticker costs a partial aggregate,
not a large shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmart.functions.numeric import ratio


def dq_table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per loaded fact table: row count, distinct tickers as stored, first and last date."""
    profiles = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("ticker").alias("ticker_count"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
        for name, df in tables.items()
    ]
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


def dq_orphan_tickers(prices: DataFrame, issuers: DataFrame) -> DataFrame:
    """Distinct priced tickers equal to no issuer-master ticker (exact comparison)."""
    return prices.select("ticker").distinct().join(issuers.select("ticker").distinct(), "ticker", "left_anti")


def dq_factor_coverage(prices: DataFrame, factors: DataFrame) -> DataFrame:
    """Distinct priced ticker-days, and how many of them have a factor row.

    Keys with a null part are never counted; factor rows without a price do
    not count.
    """
    keys = ["ticker", "trade_date"]
    priced = prices.select(*keys).where(F.col("ticker").isNotNull() & F.col("trade_date").isNotNull()).distinct()
    flagged = factors.select(*keys).distinct().withColumn("_covered", F.lit(1))
    return priced.join(flagged, keys, "left").agg(
        F.count(F.lit(1)).alias("price_ticker_days"), F.count("_covered").alias("factor_ticker_days")
    )


def broken_ohlc(prices: DataFrame) -> DataFrame:
    """Bars with high below low or close outside [low, high]; open is not checked."""
    h, lo, c = F.col("high_price"), F.col("low_price"), F.col("close_price")
    flagged = (h < lo) | (c > h) | (c < lo)
    return prices.where(F.coalesce(flagged, F.lit(False)))


OHLC_COLUMNS = ["ticker", "trade_date", "open_price", "high_price", "low_price", "close_price"]


def dq_broken_ohlc(prices: DataFrame, limit: int = 20) -> DataFrame:
    """A sample of the first ``limit`` inconsistent bars in key order, nulls first."""
    return (
        broken_ohlc(prices)
        .select(*OHLC_COLUMNS)
        .orderBy(*[F.col(c).asc_nulls_first() for c in OHLC_COLUMNS])
        .limit(limit)
    )


def duplicate_keys(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Key values held by more than one row of ``df``, with how many rows hold them."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    date = F.col("trade_date") if "trade_date" in keys else F.lit(None).cast("date")
    return counted.select(F.lit(table_name).alias("table_name"), "ticker", date.alias("trade_date"), "n_rows")


def dq_duplicate_keys(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Rows breaking each loaded table's declared key, for all the given tables."""
    parts = [duplicate_keys(df, name, keys) for name, (df, keys) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_unmapped_brokers(flows: DataFrame, brokers: DataFrame) -> DataFrame:
    """Broker codes in the flows missing from the master, with the rows carrying them.

    Flows are counted per code first, so the anti join sees one row per code.
    """
    per_code = flows.groupBy("broker_code").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_code.join(brokers.select("broker_code"), "broker_code", "left_anti")


def flow_balance(flows: DataFrame) -> DataFrame:
    """Per ticker-day: summed buys and sells and their relative imbalance."""
    sums = flows.groupBy("ticker", "trade_date").agg(
        F.sum("buy_value").alias("buy_value"), F.sum("sell_value").alias("sell_value")
    )
    return sums.withColumn(
        "imbalance", F.abs(ratio(F.col("buy_value") - F.col("sell_value"), "buy_value"))
    )


def dq_flow_imbalance(flows: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Ticker-days whose buys and sells differ by more than ``tolerance`` of the buys."""
    return flow_balance(flows).where(F.col("imbalance") > F.lit(tolerance))


def dq_broker_coverage(prices: DataFrame, flows: DataFrame) -> DataFrame:
    """Ticker-days priced, with broker rows, and on only one of the two sides.

    The broker model inner-joins the two, so a day on one side only is
    silently left out of it; this counts those days. Rows with a null ticker
    or date name no ticker-day and are not counted. Both sides are reduced to
    distinct keys and co-grouped, so no row-level join is formed.
    """
    keys = ["ticker", "trade_date"]
    known = F.col("ticker").isNotNull() & F.col("trade_date").isNotNull()
    priced = prices.select(*keys).where(known).distinct().withColumn("_side", F.lit(1))
    flowed = flows.select(*keys).where(known).distinct().withColumn("_side", F.lit(2))
    sides = priced.unionByName(flowed).groupBy(*keys).agg(F.sum("_side").alias("_s"))
    s = F.col("_s")
    return sides.agg(
        F.count(F.when(s != 2, F.lit(1))).alias("price_ticker_days"),
        F.count(F.when(s != 1, F.lit(1))).alias("broker_ticker_days"),
        F.count(F.when(s == 1, F.lit(1))).alias("priced_without_flows"),
        F.count(F.when(s == 2, F.lit(1))).alias("flows_without_price"),
    )


def _findings(counts: DataFrame) -> DataFrame:
    """One row per column of a one-row table of counts."""
    each = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("findings")) for c in counts.columns])
    return counts.select(F.explode(each).alias("_f")).select("_f.*")


def quality_gate(
    prices: DataFrame,
    factors: DataFrame,
    labels: DataFrame,
    issuers: DataFrame,
    flows: DataFrame,
    brokers: DataFrame,
    tolerance: float = 0.02,
) -> DataFrame:
    """One finding count per check, seven rows; a count of 0 is reported, never omitted.

    Each table is read once. The keyed tables are counted per (ticker, date) together, then per
    ticker, which gives repeated keys, coverage and orphans at one go. Broker rows are summed
    per ticker-day and per broker code in the same pass.
    """
    tables = {"_p": prices, "_f": factors, "_l": labels, "_i": issuers}
    h, lo, c = F.col("high_price"), F.col("low_price"), F.col("close_price")
    broken = F.coalesce((h < lo) | (c > h) | (c < lo), F.lit(False)).cast("int")
    parts = [
        df.select(
            "ticker",
            (F.col("trade_date") if "trade_date" in df.columns else F.lit(None).cast("date")).alias("trade_date"),
            F.lit(side).alias("_side"),
            (broken if side == "_p" else F.lit(0)).alias("_broken"),
        )
        for side, df in tables.items()
    ]
    rows = reduce(DataFrame.unionByName, parts)
    keys = rows.groupBy("ticker", "trade_date").agg(
        *[F.count_if(F.col("_side") == side).alias(side) for side in tables], F.sum("_broken").alias("_broken")
    )
    priced = (F.col("_p") > 0) & F.col("ticker").isNotNull() & F.col("trade_date").isNotNull()
    tickers = keys.groupBy("ticker").agg(
        (F.max(F.col("_p") > 0) & ~F.max(F.col("_i") > 0)).alias("_orphan"),
        F.count_if(priced).alias("_days"),
        F.count_if(priced & (F.col("_f") > 0)).alias("_covered"),
        F.sum("_broken").alias("_broken"),
        F.sum(sum((F.col(side) > 1).cast("int") for side in tables)).alias("_repeated"),
    )
    keyed = tickers.agg(
        F.count_if("_orphan").alias("orphan_tickers"),
        F.coalesce(F.sum("_days"), F.lit(0)).alias("price_ticker_days"),
        F.coalesce(F.sum("_covered"), F.lit(0)).alias("factor_ticker_days"),
        F.coalesce(F.sum("_broken"), F.lit(0)).alias("broken_ohlc"),
        F.coalesce(F.sum("_repeated"), F.lit(0)).alias("duplicate_keys"),
    )
    day, code = [F.col("ticker"), F.col("trade_date")], [F.col("broker_code")]
    sums = flows.groupingSets([day, code], *day, *code).agg(
        F.grouping("broker_code").alias("_is_day"), F.sum("buy_value").alias("_buy"), F.sum("sell_value").alias("_sell")
    )
    known = brokers.select(F.col("broker_code").alias("_known")).distinct()
    uneven = F.abs(ratio(F.col("_buy") - F.col("_sell"), "_buy")) > F.lit(tolerance)
    flow = sums.join(known, F.col("broker_code") == F.col("_known"), "left").agg(
        F.count_if((F.col("_is_day") == 0) & F.col("_known").isNull()).alias("unmapped_brokers"),
        F.count_if((F.col("_is_day") == 1) & uneven).alias("imbalanced_flow_days"),
    )
    return _findings(keyed).unionByName(_findings(flow))
