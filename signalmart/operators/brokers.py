"""The broker-flow model: score ticker-days from per-broker buying and selling.

Per ticker-day it measures turnover, net buying, foreign net flow, how
concentrated net buying is (a Herfindahl index) and who bought most; it rolls
those over 20 rows, ranks them across tickers each day and sizes the top
tickers with the same Kelly rules as the factor model.

All per-day measures come from one grouped aggregate over the flow rows, so
the flow table (the largest input) is shuffled once, after map-side partial
aggregation; a broker active in a tenth of all rows is only a partial sum.
The Herfindahl index is a sum of squares over a squared sum, both mergeable,
so the same aggregate also works incrementally on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmart import config
from signalmart.functions.numeric import growth, ratio, round_half_away
from signalmart.functions.ranking import COUNTED
from signalmart.functions.windows import trailing
from signalmart.operators import factors as FA
from signalmart.operators.features import with_price_features
from signalmart.sources.loads import keyed_since
from signalmart.operators.edge import edge_measures, kelly
from signalmart.operators.scoring import blend, rank_factors
from signalmart.operators.sizing import suggested_weight

KEYS = ["ticker", "trade_date"]


def broker_net_flow(flows: DataFrame, brokers: DataFrame) -> DataFrame:
    """Each flow row with its net and gross value and the broker's foreign flag.

    A code missing from the master counts as domestic; repeated rows stay.
    """
    joined = flows.join(brokers.select("broker_code", "is_foreign"), "broker_code", "left")
    return joined.select(
        "ticker",
        "trade_date",
        "broker_code",
        F.coalesce(F.col("is_foreign"), F.lit(False)).alias("is_foreign"),
        (F.col("buy_value") - F.col("sell_value")).alias("net_value"),
        (F.col("buy_value") + F.col("sell_value")).alias("gross_value"),
    )


def _leader_key(net: Column, code: Column) -> Column:
    """Ordering of leader candidates: largest net first, then smallest code; null net never leads."""
    return F.when(net.isNotNull(), F.struct((-net).alias("neg_net"), code.alias("code")))


def daily_partials(net: DataFrame) -> DataFrame:
    """Mergeable per ticker-day partial aggregates of net-flow rows.

    Partials of disjoint row sets merge with :func:`merge_daily_partials`, so
    the same measures can be built in one pass or incrementally per batch.
    """
    n = F.col("net_value")
    positive = F.when(n > 0, n)
    exact = "decimal(38,0)"
    return net.groupBy(*KEYS).agg(
        F.sum("gross_value").alias("_gross"),
        F.sum(positive).alias("_pos"),
        F.sum(F.when(F.col("is_foreign"), n)).alias("_foreign"),
        F.sum(positive.cast(exact) * positive.cast(exact)).alias("_sumsq"),
        F.min_by(
            F.struct(F.col("broker_code").alias("code"), n.alias("net")), _leader_key(n, F.col("broker_code"))
        ).alias("_top"),
    )


def merge_daily_partials(partials: DataFrame) -> DataFrame:
    """Combine partial aggregates of the same ticker-day into one."""
    return partials.groupBy(*KEYS).agg(
        F.sum("_gross").alias("_gross"),
        F.sum("_pos").alias("_pos"),
        F.sum("_foreign").alias("_foreign"),
        F.sum("_sumsq").alias("_sumsq"),
        F.min_by("_top", _leader_key(F.col("_top.net"), F.col("_top.code"))).alias("_top"),
    )


def finish_daily(parts: DataFrame) -> DataFrame:
    """Per-day measures from (merged) partial aggregates."""
    total = F.coalesce(F.col("_pos"), F.lit(0)).cast("bigint")
    exact = total.cast("decimal(38,0)")
    hhi = F.when(total > 0, ratio("_sumsq", exact * exact)).otherwise(F.lit(0.0))
    return parts.select(
        *KEYS,
        (F.col("_gross").cast("double") / F.lit(2.0)).alias("total_value"),
        total.alias("total_net_buy"),
        F.coalesce(F.col("_foreign"), F.lit(0)).cast("bigint").alias("foreign_net_value"),
        hhi.alias("buy_hhi"),
        F.col("_top.code").alias("top_buyer_code"),
        F.col("_top.net").alias("top_buyer_net"),
        ratio("_top.net", F.nullif(total, F.lit(0))).alias("top_buyer_share"),
    )


def broker_daily_all(net: DataFrame) -> DataFrame:
    """Every per-day measure in one aggregate (internal; includes ``top_buyer_net``)."""
    return finish_daily(daily_partials(net))


def broker_daily_totals(net: DataFrame) -> DataFrame:
    """Per ticker-day turnover (gross / 2), total positive net and foreign net flow."""
    return broker_daily_all(net).select(*KEYS, "total_value", "total_net_buy", "foreign_net_value")


def buyer_concentration(net: DataFrame) -> DataFrame:
    """Herfindahl index of net buying across brokers; 0 when nobody bought net."""
    return broker_daily_all(net).select(*KEYS, "buy_hhi")


def top_buyer(net: DataFrame) -> DataFrame:
    """Broker with the largest net (even if negative; ties to the smallest code) and its share."""
    return broker_daily_all(net).select(*KEYS, "top_buyer_code", "top_buyer_net", "top_buyer_share")


DAILY_COLUMNS = [
    *KEYS,
    "total_value",
    "total_net_buy",
    "foreign_net_value",
    "buy_hhi",
    "top_buyer_code",
    "top_buyer_share",
]


def broker_daily(net: DataFrame) -> DataFrame:
    """The per ticker-day broker table: turnover, net buying, foreign flow, concentration, top buyer."""
    return broker_daily_all(net).select(*DAILY_COLUMNS)


def top_buyer_persistence(daily: DataFrame, days: int = config.DEFAULT_BROKER.leader_days) -> DataFrame:
    """Days in the last ``days`` calendar days, today included, on which today's leader also led.

    A range window over (ticker, leader) ordered by day number replaces a
    date-range self-join; its groups are bounded by one ticker's history.
    """
    w = (
        Window.partitionBy("ticker", "top_buyer_code")
        .orderBy(F.unix_date("trade_date"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    count = F.when(F.col("top_buyer_code").isNull(), F.lit(0)).otherwise(F.count(F.lit(1)).over(w))
    return daily.select(*KEYS, "top_buyer_code", count.cast("bigint").alias("top_buyer_persistence"))


ROLLING_COLUMNS = [
    *KEYS,
    "close_price",
    "avg_value_20d",
    "vol_20d",
    "top_buyer_code",
    "top_buyer_persistence",
    "foreign_net_20d",
    "hhi_20d",
    "total_value_20d",
]


def _rolling(daily: DataFrame, persistence: DataFrame, features: DataFrame, window: int) -> DataFrame:
    joined = daily.join(persistence.drop("top_buyer_code"), KEYS).join(features, KEYS)
    return _roll_flows(joined, window)


def _roll_flows(joined: DataFrame, window: int) -> DataFrame:
    """20-row foreign net sum, mean Herfindahl and turnover sum over joined rows."""
    w = trailing(window)
    return joined.withColumns(
        {
            "foreign_net_20d": F.sum("foreign_net_value").over(w).cast("bigint"),
            "hhi_20d": F.try_divide(F.sum("buy_hhi").over(w), F.count("buy_hhi").over(w).cast("double")),
            "total_value_20d": F.sum("total_value").over(w),
            "close_price": F.col("close_price").cast("double"),
        }
    )


def broker_rolling_flow(
    daily: DataFrame, persistence: DataFrame, features: DataFrame, window: int = config.DEFAULT_BROKER.window
) -> DataFrame:
    """Broker days inner-joined to price features, with 20-row foreign net, mean HHI and turnover.

    Price features are computed on all price rows before the join; the
    rolling frame then runs over joined rows only.
    """
    return _rolling(daily, persistence, features, window).select(*ROLLING_COLUMNS)


def _intensity(rolled: DataFrame) -> DataFrame:
    return rolled.withColumns(
        {
            "accum_intensity": ratio("foreign_net_20d", "total_value_20d"),
            "ret_20d": growth("close_price", "close_lag20"),
            "fwd_ret_20d": growth("close_fwd20", "close_price"),
        }
    )


def accumulation_intensity(
    daily: DataFrame, persistence: DataFrame, features: DataFrame, window: int = config.DEFAULT_BROKER.window
) -> DataFrame:
    """Foreign net flow over turnover across 20 rows, with trailing and forward 20-row returns."""
    rows = _intensity(_rolling(daily, persistence, features, window))
    return rows.select(*KEYS, "accum_intensity", "ret_20d", "fwd_ret_20d")


BROKER_SCORE_COLUMNS = [
    *KEYS,
    "close_price",
    "accum_intensity",
    "hhi_20d",
    "top_buyer_code",
    "top_buyer_persistence",
    "ret_20d",
    "fwd_ret_20d",
    "vol_20d",
    "score",
    "signal_label",
]


def broker_scores(
    daily: DataFrame,
    persistence: DataFrame,
    features: DataFrame,
    cfg: config.BrokerModelConfig = config.DEFAULT_BROKER,
    strategy: str = COUNTED,
) -> DataFrame:
    """Rank intensity, concentration, leader persistence and quietness per day; blend and label.

    Rows without a 20-row return are dropped; there is no liquidity floor.
    """
    rows = _intensity(_rolling(daily, persistence, features, cfg.window)).where(F.col("ret_20d").isNotNull())
    ranked = rank_factors(rows, cfg.score, strategy)
    return blend(ranked, cfg.score).select(*BROKER_SCORE_COLUMNS)


def broker_price_panel(
    price_rows: DataFrame, daily: DataFrame, since=config.DEFAULT.since
) -> DataFrame:
    """Current prices and broker days of each (ticker, trade_date), built as one co-group.

    Price rows (any versions) and the broker day table are unioned and
    partitioned by ticker once; one aggregate keeps the newest bar and the
    broker day of each key. Flags tell which sides a key has, and every later
    window partitions by ticker plus a flag, so the ticker partitioning is
    reused and no join shuffles either side again.
    """
    bars = FA.bar_rows(price_rows.where(keyed_since(since)))
    measures = [c for c in DAILY_COLUMNS if c not in KEYS]
    days = daily.select(*KEYS, F.struct(*measures).alias("_day"))
    grouped = (
        bars.unionByName(days, allowMissingColumns=True)
        .repartition("ticker")
        .groupBy(*KEYS)
        .agg(FA.newest_bar(), F.max("_day").alias("_day"))
    )
    return grouped.select(
        *KEYS,
        F.col(FA.BAR).isNotNull().alias("_is_price"),
        F.col("_day").isNotNull().alias("_is_day"),
        *FA.bar_columns(),
        *[F.col(f"_day.{m}").alias(m) for m in measures],
    )


def broker_scores_from_panel(
    panel: DataFrame,
    cfg: config.BrokerModelConfig = config.DEFAULT_BROKER,
    price_cfg: config.ModelConfig = config.DEFAULT,
    strategy: str = COUNTED,
) -> DataFrame:
    """Broker scores from a broker-price panel, with every ticker window on one partitioning.

    Price features run over price rows only, leader persistence over broker
    days only, and the rolling flows over rows that have both.
    """
    feats = with_price_features(panel, price_cfg, within=["_is_price"])
    leader = (
        Window.partitionBy("ticker", "_is_day", "top_buyer_code")
        .orderBy(F.unix_date("trade_date"))
        .rangeBetween(-(cfg.leader_days - 1), Window.currentRow)
    )
    persisted = feats.withColumn(
        "top_buyer_persistence",
        F.when(F.col("top_buyer_code").isNull(), F.lit(0)).otherwise(F.count(F.lit(1)).over(leader)).cast("bigint"),
    )
    joined = persisted.where(F.col("_is_price") & F.col("_is_day"))
    rows = _intensity(_roll_flows(joined, cfg.window)).where(F.col("ret_20d").isNotNull())
    ranked = rank_factors(rows, cfg.score, strategy)
    return blend(ranked, cfg.score).select(*BROKER_SCORE_COLUMNS)


def broker_signal_edge(scores: DataFrame) -> DataFrame:
    """Per broker-model label: count, win rate, mean win and absolute mean loss of forward returns."""
    return scores.where(F.col("fwd_ret_20d").isNotNull()).groupBy("signal_label").agg(*edge_measures())


def broker_position_sizing(
    scores: DataFrame, edge: DataFrame, cfg: config.BrokerModelConfig = config.DEFAULT_BROKER
) -> DataFrame:
    """Top-k tickers by latest broker score, sized with capped fractional Kelly; no caveat."""
    payload = F.struct(*[c for c in BROKER_SCORE_COLUMNS if c != "ticker"])
    latest = scores.groupBy("ticker").agg(F.max_by(payload, "trade_date").alias("_r")).select("ticker", "_r.*")
    e = edge.select("signal_label", "n_obs", "win_rate", "avg_win", "avg_loss")
    rows = latest.join(F.broadcast(e), "signal_label").withColumn("_b", ratio("avg_win", "avg_loss"))
    rows = rows.withColumn("_k", kelly(F.col("_b"), F.col("win_rate")))
    k, n = F.col("_k"), F.col("n_obs")
    return (
        rows.select(
            "ticker",
            "score",
            "signal_label",
            F.col("top_buyer_code"),
            n,
            round_half_away("win_rate", 3).alias("win_rate"),
            round_half_away("_b", 3).alias("payoff"),
            F.coalesce(round_half_away(F.greatest(k, F.lit(0.0)), 4), F.lit(0.0)).alias("kelly_full"),
            suggested_weight(k, n, F.col("vol_20d"), cfg.sizing).alias("suggested_weight"),
        )
        .orderBy(F.col("score").desc(), F.col("ticker").asc())
        .limit(cfg.top_k)
    )



def broker_edge(net: DataFrame, returns: DataFrame) -> DataFrame:
    """Per broker: how stocks did over the next 20 rows after it bought or sold them on balance, beside their peers.

    ``net`` comes from :func:`broker_net_flow`, ``returns`` has each ticker-day's forward return. A date's
    peer return is the mean over all stocks with any broker flow, each counted once: for that, one broker
    row per ticker-day is marked. After the join with the returns, all else is sums per broker and date, so
    a broker in a tenth of all rows is only a partial sum.
    """
    flows = net.groupBy(*KEYS, "broker_code", "is_foreign").agg(F.sum("net_value").alias("_net")).where(F.col("_net").isNotNull())
    known = returns.select(*KEYS, F.col("fwd_ret_20d").alias("_r")).where(F.col("_r").isNotNull())
    one = F.row_number().over(Window.partitionBy(*KEYS).orderBy("broker_code")) == 1
    rows = flows.join(known, KEYS).withColumn("_one", one)
    kinds = {"buy": F.col("_net") > 0, "sell": F.col("_net") < 0, "peer": F.col("_one")}
    days = rows.groupBy("trade_date", "broker_code", "is_foreign").agg(
        *[F.count(F.when(c, 1)).alias(f"n_{k}s") for k, c in kinds.items()],
        *[F.sum(F.when(c, F.col("_r"))).alias(f"_{k}") for k, c in kinds.items()],
    )
    same_day = Window.partitionBy("trade_date")
    days = days.withColumn("_peers", ratio(F.sum("_peer").over(same_day), F.sum("n_peers").over(same_day)))

    def measures(kind: str) -> list[Column]:
        n = F.sum(f"n_{kind}s")
        peers = F.sum(F.col(f"n_{kind}s") * F.col("_peers"))
        return [n.alias(f"n_{kind}s"), ratio(F.sum(f"_{kind}"), n).alias(f"{kind}_return"), ratio(peers, n).alias(f"{kind}_peer_return")]

    return days.groupBy("broker_code", "is_foreign").agg(*measures("buy"), *measures("sell"))
