"""Cross-sectional scoring: rank each day's eligible tickers, blend, label.

Ranks are per trading day across tickers, so the score compares a ticker with
its peers on the same day whatever the raw scale of each factor. Forward
returns are carried along for measuring edge but never feed a score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmart import config
from signalmart.functions.numeric import round_half_away
from signalmart.functions.ranking import COUNTED, RankSpec, percent_ranks
from signalmart.operators.factors import eligible_universe

SCORE_COLUMNS = [
    "ticker",
    "trade_date",
    "close_price",
    "accum_score_20d",
    "dist_score_20d",
    "persist_days_20d",
    "ret_20d",
    "fwd_ret_5d",
    "fwd_ret_20d",
    "avg_value_20d",
    "vol_20d",
    "score",
    "signal_label",
]


def rank_factors(
    df: DataFrame, score: config.ScoreConfig, strategy: str = COUNTED, within: Sequence[str] = ()
) -> DataFrame:
    """Add one percent-rank column per factor, ranked within each trade date (and ``within``), nulls highest."""
    specs = [RankSpec(f.name, f.column, f.negate) for f in score.factors]
    return percent_ranks(df, [*within, "trade_date"], specs, strategy=strategy)


def raw_score(score: config.ScoreConfig) -> Column:
    """100 times the weighted sum of the rank columns, added in factor order."""
    total = None
    for f in score.factors:
        term = F.lit(float(f.weight)) * F.col(f.name)
        total = term if total is None else total + term
    return F.lit(100.0) * total


def label(raw: Column, score: config.ScoreConfig) -> Column:
    """Label from the unrounded score: stealth, accumulation, distribution, else neutral."""
    return (
        F.when(raw >= F.lit(score.stealth_at), F.lit(config.STEALTH))
        .when(raw >= F.lit(score.accumulation_at), F.lit(config.ACCUMULATION))
        .when(raw <= F.lit(score.distribution_at), F.lit(config.DISTRIBUTION))
        .otherwise(F.lit(config.NEUTRAL))
    )


def blend(ranked: DataFrame, score: config.ScoreConfig) -> DataFrame:
    """Add ``_raw``, the 2-place ``score`` and ``signal_label`` to ranked rows."""
    with_raw = ranked.withColumn("_raw", raw_score(score))
    return with_raw.withColumns(
        {"score": round_half_away("_raw", 2), "signal_label": label(F.col("_raw"), score)}
    )


def cross_section_ranks(
    eligible: DataFrame, cfg: config.ModelConfig = config.DEFAULT, strategy: str = COUNTED
) -> DataFrame:
    """Per-date percent ranks of accumulation, anti-distribution, persistence and quietness."""
    ranked = rank_factors(eligible, cfg.score, strategy)
    return ranked.select("ticker", "trade_date", *[f.name for f in cfg.score.factors])


def composite_score(ranks: DataFrame, cfg: config.ModelConfig = config.DEFAULT) -> DataFrame:
    """Blend the four ranks into a 0-100 score (2 places) and label it from the unrounded value."""
    return blend(ranks, cfg.score).select("ticker", "trade_date", "score", "signal_label")


def scored(
    signals: DataFrame, cfg: config.ModelConfig = config.DEFAULT, strategy: str = COUNTED
) -> DataFrame:
    """Eligible signal rows with rank columns, ``_raw``, score and label (internal)."""
    eligible = eligible_universe(signals, cfg.liquidity_floor)
    return blend(rank_factors(eligible, cfg.score, strategy), cfg.score)


def scores(
    signals: DataFrame, cfg: config.ModelConfig = config.DEFAULT, strategy: str = COUNTED
) -> DataFrame:
    """The scored table: eligible ticker-days with score, label and the returns used for edge."""
    return scored(signals, cfg, strategy).select(*SCORE_COLUMNS)


def explain_score(
    signals: DataFrame, cfg: config.ModelConfig = config.DEFAULT, strategy: str = COUNTED
) -> DataFrame:
    """Split each score into the weighted contributions of its ranks.

    The contributions are unrounded and sum to the unrounded score.
    """
    rows = scored(signals, cfg, strategy)
    contrib = {
        "r_accum": "contrib_accum",
        "r_anti_dist": "contrib_anti_dist",
        "r_persist": "contrib_persist",
        "r_quiet": "contrib_quiet",
    }
    cols = [(F.lit(100.0 * f.weight) * F.col(f.name)).alias(contrib.get(f.name, f"contrib_{f.name}")) for f in cfg.score.factors]
    return rows.select("ticker", "trade_date", *cols, "score")
