"""Scores as they were known on the evening of each day, beside today's.

A bar has versions, each known from the UTC day it was fetched until a newer one replaces it. On most
days a ticker's last rows were all fetched in time and are still the same, so the values of that
evening are today's. Only where a row of the window came or changed later is the
window built again from the versions known that evening. Nothing is computed once per day for all tickers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmart import config
from signalmart.functions.numeric import exact_mean, growth
from signalmart.functions.windows import by_ticker, trailing
from signalmart.operators import factors as FA
from signalmart.operators import scoring as S
from signalmart.session import shared_dir
from signalmart.sources import loads as L

KEYS = ["ticker", "trade_date"]
VALUES = ["avg_value_20d", "accum_score_20d", "dist_score_20d", "persist_days_20d", "ret_20d"]


def _day(date: str) -> Column:
    return F.unix_date(date)


def bar_versions(market_data: DataFrame, factor_rows: DataFrame, cfg: config.ModelConfig = config.DEFAULT) -> DataFrame:
    """Every version of each bar, with its factor scores, the first day it was known (``_from``) and the first it no longer was (``_to``).

    Of versions fetched on one day only the newest was known in the evening. ``_first`` is the day the bar was first known at all.
    """
    bar = F.struct("close_price", L.traded_value().alias("value_idr"))
    fetched = market_data.where(L.keyed_since(cfg.since)).select(
        *KEYS, bar.alias("_bar"), F.struct("fetched_at", "id").alias("_version"), F.floor(F.unix_seconds("fetched_at") / 86400).alias("_from")
    )
    key = Window.partitionBy(*KEYS)
    versions = fetched.groupBy(*KEYS, "_from").agg(F.max_by("_bar", "_version").alias("_bar"))
    flag = F.when(F.col("accumulation_score") > F.col("distribution_score"), F.lit(1)).otherwise(F.lit(0))
    return (
        versions.select(*KEYS, "_bar.*", "_from", F.lead("_from").over(key.orderBy("_from")).alias("_to"), F.min("_from").over(key).alias("_first"))
        .join(factor_rows, KEYS, "left")
        .withColumn("_flag", flag)
    )


def values_as_known(versions: DataFrame, cfg: config.ModelConfig = config.DEFAULT) -> DataFrame:
    """The rolling values of each ticker-day from the bars known that evening; none for a bar that came later."""
    reach = max(cfg.window, max(cfg.lags) + 1)
    w = trailing(cfg.window)
    in_time = F.when(F.col("_first") <= _day("trade_date"), F.lit(1)).otherwise(F.lit(0))
    now = versions.where("_to IS NULL").select(
        *KEYS,
        exact_mean("value_idr", w).alias("avg_value_20d"),
        exact_mean("accumulation_score", w).alias("accum_score_20d"),
        exact_mean("distribution_score", w).alias("dist_score_20d"),
        F.sum("_flag").over(w).cast("bigint").alias("persist_days_20d"),
        growth("close_price", F.lag("close_price", max(cfg.lags)).over(by_ticker())).alias("ret_20d"),
        in_time.alias("_in_time"),
        (F.max("_from").over(trailing(reach)) <= _day("trade_date")).alias("_steady"),
        F.sum(in_time).over(by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_place"),
    )
    known = now.where("_in_time = 1")

    # Bars that came in time stay known, so the window reaches back over at most ``reach`` of them.
    places = F.sequence(F.greatest(F.col("_place") - reach + 1, F.lit(0).cast("long")), F.col("_place"))
    changed = known.where(~F.col("_steady")).select("ticker", F.col("trade_date").alias("_evening"), F.explode(places).alias("_place"))
    evening = _day("_evening")
    members = (
        versions.join(now.select(*KEYS, "_place"), KEYS)
        .join(changed, ["ticker", "_place"])
        .where((F.col("trade_date") <= F.col("_evening")) & (F.col("_from") <= evening) & (F.col("_to").isNull() | (F.col("_to") > evening)))
        .withColumn("_back", F.row_number().over(Window.partitionBy("ticker", "_evening").orderBy(F.desc("trade_date"))))
    )

    def within(column: str) -> Column:
        return F.when(F.col("_back") <= cfg.window, F.col(column))

    def close(back: int) -> Column:
        return F.max(F.when(F.col("_back") == back + 1, F.col("close_price")))

    again = members.groupBy("ticker", F.col("_evening").alias("trade_date")).agg(
        exact_mean(within("value_idr")).alias("avg_value_20d"),
        exact_mean(within("accumulation_score")).alias("accum_score_20d"),
        exact_mean(within("distribution_score")).alias("dist_score_20d"),
        F.sum(within("_flag")).cast("bigint").alias("persist_days_20d"),
        growth(close(0), close(max(cfg.lags))).alias("ret_20d"),
    )
    return known.where("_steady").select(*KEYS, *VALUES).unionByName(again)


def scores_as_known(market_data: DataFrame, loaded_scores: DataFrame, scores: DataFrame, cfg: config.ModelConfig = config.DEFAULT) -> DataFrame:
    """Each ticker-day's score and label as known that evening and as they are now; null on a side without the row.

    Factor scores carry no fetch time and count as always known.
    """
    shared_dir(market_data.sparkSession)
    versions = bar_versions(market_data, FA.factor_rows(loaded_scores), cfg).checkpoint()
    then = S.scored(values_as_known(versions, cfg).checkpoint(), cfg)
    sides = [df.select(*KEYS, F.col("score").alias(f"score_{s}"), F.col("signal_label").alias(f"label_{s}")) for df, s in ((then, "then"), (scores, "now"))]
    return sides[0].join(sides[1], KEYS, "full")
