"""How far labels and their measured edge depend on the model's judged settings."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmart import config
from signalmart.operators.edge import RET
from signalmart.operators.scoring import label, rank_factors, raw_score

DEFAULT = "default"


@dataclass(frozen=True)
class Setting:
    """One variant of the factor model: a liquidity floor and blend weights."""

    name: str
    floor: float
    score: config.ScoreConfig

    def label(self) -> Column:
        """The label under this setting; weights rescaled to sum to one carry noise, so the score is rounded first."""
        return label(F.round(raw_score(self.score), 9), self.score)


def without(score: config.ScoreConfig, dropped: str) -> config.ScoreConfig:
    """The blend without one factor, the other weights scaled up to sum to one."""
    rest = sum(f.weight for f in score.factors if f.name != dropped)
    return replace(score, factors=tuple(replace(f, weight=0.0 if f.name == dropped else f.weight / rest) for f in score.factors))


def judged_settings(cfg: config.ModelConfig = config.DEFAULT) -> list[Setting]:
    """The model as it is, with no floor and with five times the usual one, and without each factor in turn."""
    return [
        Setting(DEFAULT, cfg.liquidity_floor, cfg.score),
        Setting("floor_0", 0.0, cfg.score),
        Setting("floor_5e9", 5e9, cfg.score),
        *[Setting(f"no_{f.name.removeprefix('r_')}", cfg.liquidity_floor, without(cfg.score, f.name)) for f in cfg.score.factors],
    ]


def model_sensitivity(signals: DataFrame, cfg: config.ModelConfig = config.DEFAULT) -> DataFrame:
    """Per setting and label: ticker-days, those labelled alike by default, and how they did over the next 20 rows.

    Ranks depend on the floor alone. So every ticker-day is ranked once per floor that it clears, all
    floors in one pass, and settings that only change weights blend the same ranks anew.
    """
    settings = judged_settings(cfg)
    floors = sorted({s.floor for s in settings})
    cleared = F.filter(F.array(*[F.lit(f) for f in floors]), lambda f: F.col("avg_value_20d") >= f)
    columns = list(dict.fromkeys(f.column for f in cfg.score.factors))
    rows = signals.where(F.col("accum_score_20d").isNotNull()).select("ticker", "trade_date", RET, *columns, F.explode(cleared).alias("_floor"))
    ranked = rank_factors(rows, cfg.score, within=["_floor"])

    labelled = F.array(*[F.when(F.col("_floor") == s.floor, F.struct(F.lit(s.name).alias("setting"), s.label().alias("signal_label"))) for s in settings])
    own = F.filter(labelled, lambda x: x.isNotNull())
    days = ranked.groupBy("ticker", "trade_date").agg(F.flatten(F.collect_list(own)).alias("_labels"), F.max(RET).alias(RET))  # a label per setting at most
    usual = F.filter("_labels", lambda x: x["setting"] == DEFAULT)
    each = days.select(RET, F.get(usual, 0)["signal_label"].alias("_usual"), F.explode("_labels").alias("_l")).select("_l.*", "_usual", RET)
    r = F.col(RET)
    return each.groupBy("setting", "signal_label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_usual") == F.col("signal_label"), 1)).alias("n_same"),
        F.count(RET).alias("n_obs"),
        F.avg(F.when(r > 0, 1.0).when(r <= 0, 0.0)).alias("win_rate"),
        F.avg(RET).alias("avg_fwd_ret_20d"),
    )
