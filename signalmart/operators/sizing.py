"""Serving views: latest row per ticker, Kelly sizing and the watchlist.

Sizing is risk sizing for decision support, not a buy call. The weight is a
quarter Kelly, halved for a thin sample, halved again for a volatile stock and
only then capped; the caveat is judged independently, so a thin sample can
still carry a weight and an all-losing bucket can read OK with weight 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmart import config
from signalmart.functions.numeric import ratio, round_half_away
from signalmart.operators.edge import kelly
from signalmart.operators.scoring import SCORE_COLUMNS

# The edge table has one row per signal label, and labels come from a fixed
# set of four, so broadcasting it is bounded whatever the data size.
EDGE_ROWS_BOUND = len(config.LABELS)


def latest_per_ticker(scores: DataFrame) -> DataFrame:
    """Each ticker's newest scored row, however old; no filter on the overall latest date.

    A max-by aggregate, so no per-ticker sort of the whole history is needed.
    """
    payload = F.struct(*[c for c in SCORE_COLUMNS if c != "ticker"])
    return scores.groupBy("ticker").agg(F.max_by(payload, "trade_date").alias("_row")).select("ticker", "_row.*")


def _with_kelly(latest: DataFrame, edge: DataFrame) -> DataFrame:
    """Latest rows inner-joined to their label's edge, with payoff and raw Kelly."""
    e = edge.select("signal_label", "n_obs", "win_rate", "avg_win", "avg_loss")
    joined = latest.join(F.broadcast(e), "signal_label")
    payoff = ratio("avg_win", "avg_loss")
    return joined.withColumn("payoff_b", payoff).withColumn(
        "kelly_full", kelly(F.col("payoff_b"), F.col("win_rate"))
    )


def kelly_fraction(latest: DataFrame, edge: DataFrame) -> DataFrame:
    """Each ticker's label edge, payoff ratio and unclipped full Kelly fraction."""
    return _with_kelly(latest, edge).select(
        "ticker", "signal_label", "n_obs", "win_rate", "avg_win", "avg_loss", "payoff_b", "kelly_full"
    )


def capped_weight(k: Column, n_obs: Column, vol: Column, sizing: config.SizingConfig) -> Column:
    """Capped fractional Kelly, unrounded; 0 when Kelly is null. Clipped before capping."""
    thin = F.when(n_obs < F.lit(sizing.haircut_below_obs), F.lit(0.5)).otherwise(F.lit(1.0))
    volatile = F.when(vol > F.lit(sizing.high_volatility), F.lit(0.5)).otherwise(F.lit(1.0))
    raw = F.greatest(k, F.lit(0.0)) * F.lit(sizing.kelly_fraction) * thin * volatile
    return F.coalesce(F.least(raw, F.lit(sizing.weight_cap)), F.lit(0.0))


def suggested_weight(k: Column, n_obs: Column, vol: Column, sizing: config.SizingConfig) -> Column:
    """:func:`capped_weight`, rounded to 4 places."""
    return round_half_away(capped_weight(k, n_obs, vol, sizing), 4)


def sizing_caveat(k: Column, n_obs: Column, vol: Column, sizing: config.SizingConfig) -> Column:
    """First of thin sample, no edge, high volatility, else OK; a null input skips its test."""
    return (
        F.when(n_obs < F.lit(sizing.caveat_below_obs), F.lit(config.INSUFFICIENT_SAMPLE))
        .when(k <= F.lit(0.0), F.lit(config.NO_EDGE))
        .when(vol > F.lit(sizing.high_volatility), F.lit(config.HIGH_VOLATILITY))
        .otherwise(F.lit(config.OK))
    )


POSITION_COLUMNS = [
    "ticker",
    "trade_date",
    "close_price",
    "score",
    "signal_label",
    "persist_days_20d",
    "ret_20d_pct",
    "edge_sample_size",
    "win_rate",
    "payoff_ratio",
    "kelly_full",
    "suggested_weight",
    "sizing_caveat",
]


def position_sizing(latest: DataFrame, edge: DataFrame, cfg: config.ModelConfig = config.DEFAULT) -> DataFrame:
    """Each ticker's capped fractional-Kelly weight with the caveat that qualifies it."""
    rows = _with_kelly(latest, edge)
    k, n, vol = F.col("kelly_full"), F.col("n_obs"), F.col("vol_20d")
    return rows.select(
        "ticker",
        "trade_date",
        "close_price",
        "score",
        "signal_label",
        "persist_days_20d",
        round_half_away(F.lit(100.0) * F.col("ret_20d"), 2).alias("ret_20d_pct"),
        n.alias("edge_sample_size"),
        round_half_away("win_rate", 4).alias("win_rate"),
        round_half_away("payoff_b", 4).alias("payoff_ratio"),
        F.coalesce(round_half_away(F.greatest(k, F.lit(0.0)), 4), F.lit(0.0)).alias("kelly_full"),
        suggested_weight(k, n, vol, cfg.sizing).alias("suggested_weight"),
        sizing_caveat(k, n, vol, cfg.sizing).alias("sizing_caveat"),
    )


def one_issuer_per_ticker(issuers: DataFrame) -> DataFrame:
    """Name and sector per ticker; with several master rows, the smallest (name, sector)."""
    return issuers.groupBy("ticker").agg(F.min(F.struct("company_name", "sector")).alias("_i")).select(
        "ticker", "_i.company_name", "_i.sector"
    )


def with_day_labels(latest: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the upstream labels of each ticker's latest day; with repeats, the smallest pair.

    ``latest`` has one row per ticker. Only labels of its days are grouped, not
    their whole history.
    """
    pair = F.struct("source_signal", "source_smart_money_label")
    row = F.struct(*[c for c in latest.columns if c != "ticker"])
    return (
        latest.join(labels.select("ticker", "trade_date", pair.alias("_pair")), ["ticker", "trade_date"], "left")
        .groupBy("ticker")
        .agg(F.first(row).alias("_row"), F.min("_pair").alias("_pair"))
        .select("ticker", "_row.*", "_pair.*")
    )


WATCHLIST_COLUMNS = [
    "ticker",
    "company_name",
    "sector",
    "trade_date",
    "close_price",
    "score",
    "signal_label",
    "persist_days_20d",
    "ret_20d_pct",
    "avg_value_20d",
    "source_signal",
    "source_smart_money_label",
]


def watchlist(latest: DataFrame, issuers: DataFrame, labels: DataFrame) -> DataFrame:
    """Each ticker's latest score and label with issuer name, sector and same-day upstream labels.

    The latest row is taken before joining, and both joins end with one row per
    key, so the view keeps one row per ticker.
    """
    rows = with_day_labels(latest, labels).join(one_issuer_per_ticker(issuers), "ticker", "left")
    return rows.withColumn("ret_20d_pct", round_half_away(F.lit(100.0) * F.col("ret_20d"), 2)).select(
        *WATCHLIST_COLUMNS
    )


def explain_sizing(sizing: DataFrame, kelly_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Requested tickers' weights beside their bucket inputs and the unclipped Kelly value.

    ``requests`` has a ``ticker`` column; codes without a sized row are absent.
    """
    wanted = requests.select("ticker").distinct()
    k = kelly_rows.select(
        "ticker", "signal_label", "n_obs", "win_rate", "avg_win", "avg_loss", "payoff_b",
        F.col("kelly_full").alias("kelly_raw"),
    )
    s = sizing.select("ticker", "score", "suggested_weight", "sizing_caveat")
    return (
        k.join(s, "ticker")
        .join(wanted, "ticker", "left_semi")
        .select(
            "ticker", "signal_label", "score", "n_obs", "win_rate", "avg_win", "avg_loss", "payoff_b",
            "kelly_raw", "suggested_weight", "sizing_caveat",
        )
    )


def proven_edge_count(sizing: DataFrame, min_obs: int = 50) -> DataFrame:
    """How many sized tickers have enough observations and a positive (rounded) Kelly."""
    proven = (F.col("edge_sample_size") >= min_obs) & (F.col("kelly_full") > 0)
    return sizing.agg(
        F.count(F.when(proven, F.lit(1))).alias("n_proven"), F.count(F.lit(1)).alias("n_sized")
    )


def edge_disclosure(sizing: DataFrame) -> DataFrame:
    """Tickers per (label, caveat) with their mean rounded win rate and floored Kelly."""
    return sizing.groupBy("signal_label", "sizing_caveat").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.avg("win_rate").alias("avg_win_rate"),
        F.avg("kelly_full").alias("avg_kelly_full"),
    )
