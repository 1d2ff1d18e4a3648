"""Model parameters.

The defaults are the published model's values. The weights and the liquidity
floor are judgement calls of the model's authors, so they are parameters
rather than constants buried in the operators.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Signal labels, best first, and the score cut-offs that assign them.
STEALTH = "STEALTH_ACCUMULATION"
ACCUMULATION = "ACCUMULATION"
NEUTRAL = "NEUTRAL"
DISTRIBUTION = "DISTRIBUTION"
LABELS = (STEALTH, ACCUMULATION, NEUTRAL, DISTRIBUTION)

# Sizing caveats, in the order they are tested.
INSUFFICIENT_SAMPLE = "INSUFFICIENT_SAMPLE"
NO_EDGE = "NO_EDGE"
HIGH_VOLATILITY = "HIGH_VOLATILITY"
OK = "OK"


@dataclass(frozen=True)
class Factor:
    """One ranked input of a composite score.

    ``column`` is ranked per trading day; ``negate`` ranks ``-column`` so that
    smaller values rank higher; ``weight`` is its share of the blend.
    """

    name: str
    column: str
    weight: float
    negate: bool = False


@dataclass(frozen=True)
class ScoreConfig:
    """Blend weights and label cut-offs of a composite score."""

    factors: tuple[Factor, ...]
    stealth_at: float = 85.0
    accumulation_at: float = 70.0
    distribution_at: float = 15.0


# The factor model: accumulation 0.40, anti-distribution 0.25,
# persistence 0.20, quietness (price has not run yet) 0.15.
FACTOR_SCORE = ScoreConfig(
    factors=(
        Factor("r_accum", "accum_score_20d", 0.40),
        Factor("r_anti_dist", "dist_score_20d", 0.25, negate=True),
        Factor("r_persist", "persist_days_20d", 0.20),
        Factor("r_quiet", "ret_20d", 0.15, negate=True),
    )
)

# The broker-flow model: foreign accumulation intensity 0.40, buyer
# concentration 0.25, top-buyer persistence 0.20, quietness 0.15.
BROKER_SCORE = ScoreConfig(
    factors=(
        Factor("r_accum", "accum_intensity", 0.40),
        Factor("r_conc", "hhi_20d", 0.25),
        Factor("r_persist", "top_buyer_persistence", 0.20),
        Factor("r_quiet", "ret_20d", 0.15, negate=True),
    )
)


@dataclass(frozen=True)
class SizingConfig:
    """Fractional-Kelly sizing rules."""

    kelly_fraction: float = 0.25
    weight_cap: float = 0.10
    haircut_below_obs: int = 100
    high_volatility: float = 0.05
    caveat_below_obs: int = 50


@dataclass(frozen=True)
class ModelConfig:
    """Everything the factor model needs besides its input tables."""

    since: dt.date = dt.date(2024, 2, 1)
    window: int = 20
    lags: tuple[int, ...] = (1, 5, 20)
    leads: tuple[int, ...] = (5, 20)
    liquidity_floor: float = 1e9
    score: ScoreConfig = FACTOR_SCORE
    sizing: SizingConfig = field(default_factory=SizingConfig)


@dataclass(frozen=True)
class BrokerModelConfig:
    """Everything the broker-flow model needs besides its input tables."""

    window: int = 20
    leader_days: int = 28
    top_k: int = 8
    score: ScoreConfig = BROKER_SCORE
    sizing: SizingConfig = field(default_factory=SizingConfig)


DEFAULT = ModelConfig()
DEFAULT_BROKER = BrokerModelConfig()

# Column length limits of the loaded tables.
TICKER_MAX = 10
SIGNAL_MAX = 20
SOURCE_SIGNAL_MAX = 50
SMART_MONEY_MAX = 20
SECTOR_MAX = 100
COMPANY_NAME_MAX = 300
