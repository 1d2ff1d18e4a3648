"""Lazy wiring of both models from one source folder.

Each property declares a DataFrame, and Spark only plans and executes the ones a
caller uses. Tables that need the scores more than once (edge, sizing and what follows)
read ``stored_scores``, which runs a job: it computes the scores once and keeps them in the
shared checkpoint folder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmart import config
from signalmart.operators import brokers as B
from signalmart.operators import edge as E
from signalmart.operators import factors as FA
from signalmart.operators import features as FE
from signalmart.operators import scoring as S
from signalmart.operators import sizing as Z
from signalmart.session import shared_dir
from signalmart.sources import loads as L
from signalmart.sources.tables import Sources


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


class FactorModel:
    """The factor model's tables, declared lazily from the source tables."""

    def __init__(self, spark: SparkSession, source_dir: str, cfg: config.ModelConfig = config.DEFAULT):
        self.spark = spark
        self.src = Sources(spark, source_dir)
        self.cfg = cfg

    # Loaded raw tables.
    @cached_property
    def loaded_prices(self) -> DataFrame:
        return L.load_market_data(self.src.market_data, self.cfg.since)

    @cached_property
    def loaded_factors(self) -> DataFrame:
        return L.load_expert_scores(self.src.expert_scores, self.cfg.since)

    @cached_property
    def loaded_labels(self) -> DataFrame:
        return L.load_stock_scores(self.src.stock_scores, self.cfg.since)

    @cached_property
    def issuers(self) -> DataFrame:
        return L.load_issuer_master(self.src.listed_stocks, self.src.issuer_overrides)

    # Derived tables.
    @cached_property
    def prices(self) -> DataFrame:
        return L.current_prices(self.src.market_data, self.cfg.since)

    @cached_property
    def factors(self) -> DataFrame:
        return FA.factor_rows(self.loaded_factors)

    @cached_property
    def features(self) -> DataFrame:
        return FE.price_features(self.prices, self.cfg)

    @cached_property
    def attached(self) -> DataFrame:
        return FA.attach_factors(self.features, self.factors)

    @cached_property
    def panel(self) -> DataFrame:
        return FA.price_factor_panel(self.src.market_data, self.loaded_factors, self.cfg.since)

    @cached_property
    def signals(self) -> DataFrame:
        return FA.signals_from_panel(self.panel, self.cfg)

    @cached_property
    def eligible(self) -> DataFrame:
        return FA.eligible_universe(self.signals, self.cfg.liquidity_floor)

    @cached_property
    def scores(self) -> DataFrame:
        return S.scores(self.signals, self.cfg)

    @cached_property
    def stored_scores(self) -> DataFrame:
        return stored(self.scores)

    @cached_property
    def scored_rows(self) -> DataFrame:
        """Scored rows with their ranks and the end of their forward window, stored, for measuring past performance."""
        signals = FA.signals_from_panel(self.panel, self.cfg, window_end=True)
        ranks = [f.name for f in self.cfg.score.factors]
        return stored(S.scored(signals, self.cfg).select(*S.SCORE_COLUMNS, *ranks, FA.WINDOW_END))

    @cached_property
    def edge(self) -> DataFrame:
        return E.signal_edge(self.stored_scores)

    @cached_property
    def latest(self) -> DataFrame:
        return Z.latest_per_ticker(self.scores)

    @cached_property
    def kelly(self) -> DataFrame:
        return Z.kelly_fraction(Z.latest_per_ticker(self.stored_scores), self.edge)

    @cached_property
    def sizing(self) -> DataFrame:
        return Z.position_sizing(Z.latest_per_ticker(self.stored_scores), self.edge, self.cfg)

    @cached_property
    def watchlist(self) -> DataFrame:
        return Z.watchlist(self.latest, self.issuers, self.loaded_labels)

    @cached_property
    def listed_codes(self) -> DataFrame:
        """Every code in the source's stock list: a request list of known and unknown codes."""
        return self.src.listed_stocks.select("ticker").where(F.col("ticker").isNotNull()).distinct()


class BrokerModel:
    """The broker-flow model's tables, declared lazily from the source tables."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        cfg: config.BrokerModelConfig = config.DEFAULT_BROKER,
        prices: FactorModel | None = None,
    ):
        self.spark = spark
        self.src = Sources(spark, source_dir)
        self.cfg = cfg
        self.price_model = prices or FactorModel(spark, source_dir)

    @cached_property
    def net(self) -> DataFrame:
        return B.broker_net_flow(self.src.broker_summary, self.src.brokers)

    @cached_property
    def daily_all(self) -> DataFrame:
        return B.broker_daily_all(self.net)

    @cached_property
    def daily(self) -> DataFrame:
        return self.daily_all.select(*B.DAILY_COLUMNS)

    @cached_property
    def persistence(self) -> DataFrame:
        return B.top_buyer_persistence(self.daily, self.cfg.leader_days)

    @cached_property
    def features(self) -> DataFrame:
        return self.price_model.features

    @cached_property
    def panel(self) -> DataFrame:
        return B.broker_price_panel(self.src.market_data, self.daily, self.price_model.cfg.since)

    @cached_property
    def scores(self) -> DataFrame:
        return B.broker_scores_from_panel(
            self.panel, self.cfg, self.price_model.cfg
        )

    @cached_property
    def edge(self) -> DataFrame:
        return B.broker_signal_edge(self.scores)

    @cached_property
    def sizing(self) -> DataFrame:
        scores = stored(self.scores)
        return B.broker_position_sizing(scores, B.broker_signal_edge(scores), self.cfg)
