"""Catalog of jobs: each takes a session and a source folder and returns a DataFrame.

A source folder holds the source tables as ``<name>.parquet``. Every job
reads whole tables; nothing is collected. Jobs that own a table write it, replacing
the version that readers see, and return it as stored; the others declare a lazy plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalmart.operators import agreement
from signalmart.operators import brokers as B
from signalmart.operators import edge as E
from signalmart.operators import episodes as EP
from signalmart.operators import factors as FA
from signalmart.operators import features as FE
from signalmart.operators import gaps as G
from signalmart.operators import hindsight as H
from signalmart.operators import known as KN
from signalmart.operators import market as MK
from signalmart.operators import metrics as M
from signalmart.operators import quality as Q
from signalmart.operators import scoring as S
from signalmart.operators import screens as SC
from signalmart.operators import sensitivity as SE
from signalmart.operators import sizing as Z
from signalmart.plans import refresh as R
from signalmart.plans.model import BrokerModel, FactorModel
from signalmart.session import shared_dir
from signalmart.sources import landed as LF
from signalmart.sources.sinks import publish_view
from signalmart.sources.tables import Sources

# Loads and current prices.


def load_market_data(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.store_table(spark, source_dir, "market_data", FactorModel(spark, source_dir).loaded_prices)


def load_expert_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.store_table(spark, source_dir, "expert_scores", FactorModel(spark, source_dir).loaded_factors)


def load_stock_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.store_table(spark, source_dir, "stock_scores", FactorModel(spark, source_dir).loaded_labels)


def load_issuer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.store_table(spark, source_dir, "issuers", FactorModel(spark, source_dir).issuers)


def upsert_restated_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.merge_prices(spark, source_dir)


# Landed files.


def parse_landed_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return LF.parse_landed_csv(Sources(spark, source_dir).landed_files)


def landed_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return LF.landed_rejects(Sources(spark, source_dir).landed_files)


def parse_landed_expert_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return LF.parse_landed_csv(Sources(spark, source_dir).landed_files, "expert_scores")


def parse_landed_stock_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return LF.parse_landed_csv(Sources(spark, source_dir).landed_files, "stock_scores")


def parse_landed_issuers(spark: SparkSession, source_dir: str) -> DataFrame:
    return LF.parse_landed_csv(Sources(spark, source_dir).landed_files, "issuers")


def load_landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.load_landed_files(spark, source_dir)


def parse_landed_tsv(spark: SparkSession, source_dir: str) -> DataFrame:
    return LF.parse_landed_tsv(Sources(spark, source_dir).landed_files)


def tsv_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return LF.tsv_rejects(Sources(spark, source_dir).landed_files)


def landing_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return LF.landing_manifest(Sources(spark, source_dir).landed_files)


# Data quality.


def dq_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FactorModel(spark, source_dir)
    return Q.dq_table_profile(
        {"market_data": m.loaded_prices, "expert_scores": m.loaded_factors, "stock_scores": m.loaded_labels}
    )


def dq_orphan_tickers(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FactorModel(spark, source_dir)
    return Q.dq_orphan_tickers(m.loaded_prices, m.issuers)


def dq_factor_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FactorModel(spark, source_dir)
    return Q.dq_factor_coverage(m.loaded_prices, m.loaded_factors)


def dq_broken_ohlc(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_broken_ohlc(FactorModel(spark, source_dir).loaded_prices)


def dq_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FactorModel(spark, source_dir)
    keys = ["ticker", "trade_date"]
    return Q.dq_duplicate_keys(
        {
            "market_data": (m.loaded_prices, keys),
            "expert_scores": (m.loaded_factors, keys),
            "stock_scores": (m.loaded_labels, keys),
            "issuers": (m.issuers, ["ticker"]),
        }
    )


def dq_unmapped_brokers(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return Q.dq_unmapped_brokers(src.broker_summary, src.brokers)


def dq_flow_imbalance(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_flow_imbalance(Sources(spark, source_dir).broker_summary)


def dq_broker_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FactorModel(spark, source_dir)
    return Q.dq_broker_coverage(m.loaded_prices, m.src.broker_summary)


def backfill_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return G.backfill_worklist(src.market_data, src.expert_scores, src.broker_summary)


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.quality_gate(spark, source_dir)


# Price features.


def daily_return(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.daily_return(FactorModel(spark, source_dir).prices)


def price_lags(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.price_lags(FactorModel(spark, source_dir).prices)


def rolling_liquidity(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.rolling_liquidity(FactorModel(spark, source_dir).prices)


def rolling_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.rolling_volatility(FactorModel(spark, source_dir).prices)


def price_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.price_leads(FactorModel(spark, source_dir).prices)


def price_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.store_table(spark, source_dir, "price_features", FactorModel(spark, source_dir).features)


def horizon_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.horizon_returns(FactorModel(spark, source_dir).features)


def market_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.store_table(spark, source_dir, "index_daily", MK.market_index(FactorModel(spark, source_dir).prices))


def relative_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    return MK.relative_strength(FactorModel(spark, source_dir).prices, market_index(spark, source_dir))


# Factor signals and scoring.


def attach_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    return FactorModel(spark, source_dir).attached


def rolling_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FactorModel(spark, source_dir)
    return FA.rolling_factors(FA._attached(m.features, m.factors), m.cfg.window)


def accumulation_persistence(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FactorModel(spark, source_dir)
    return FA.accumulation_persistence(FA._attached(m.features, m.factors), m.cfg.window)


def accumulation_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.store_table(spark, source_dir, "accumulation_signals", FactorModel(spark, source_dir).signals)


def eligible_universe(spark: SparkSession, source_dir: str) -> DataFrame:
    return FactorModel(spark, source_dir).eligible


def cross_section_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FactorModel(spark, source_dir)
    return S.cross_section_ranks(m.eligible, m.cfg)


def composite_score(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FactorModel(spark, source_dir)
    return S.composite_score(S.rank_factors(m.eligible, m.cfg.score), m.cfg)


def scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.store_table(spark, source_dir, "scores", FactorModel(spark, source_dir).scores)


def explain_score(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FactorModel(spark, source_dir)
    return S.explain_score(m.signals, m.cfg)


# Edge.


def signal_edge(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.store_table(spark, source_dir, "signal_edge", FactorModel(spark, source_dir).edge)


def signal_edge_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.signal_edge_approx(FactorModel(spark, source_dir).scores)


def edge_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FactorModel(spark, source_dir)
    return E.edge_by_sector(m.scores, m.issuers)


def walk_forward_edge(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.walk_forward_edge(FactorModel(spark, source_dir).scored_rows)


def backtest_sizing(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FactorModel(spark, source_dir)
    return H.backtest_sizing(m.scored_rows, E.walk_forward_edge(m.scored_rows), m.cfg.sizing)


def scores_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FactorModel(spark, source_dir)
    return KN.scores_as_known(m.src.market_data, m.loaded_factors, m.scores, m.cfg)


def fit_factor_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FactorModel(spark, source_dir)
    return H.fit_factor_weights(m.scored_rows, m.cfg.score)


def edge_confidence(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.edge_confidence(FactorModel(spark, source_dir).scores)


def upstream_label_edge(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FactorModel(spark, source_dir)
    return E.upstream_label_edge(m.scores, m.loaded_labels)


def model_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FactorModel(spark, source_dir)
    return SE.model_sensitivity(m.signals, m.cfg)


def signal_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return EP.signal_episodes(FactorModel(spark, source_dir).scores)


def bucket_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.bucket_report(FactorModel(spark, source_dir).edge)


# Sizing and serving views.


def latest_per_ticker(spark: SparkSession, source_dir: str) -> DataFrame:
    return FactorModel(spark, source_dir).latest


def kelly_fraction(spark: SparkSession, source_dir: str) -> DataFrame:
    return FactorModel(spark, source_dir).kelly


def position_sizing(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_view(FactorModel(spark, source_dir).sizing, "position_sizing")


def watchlist(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_view(FactorModel(spark, source_dir).watchlist, "watchlist")


def explain_sizing(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FactorModel(spark, source_dir)
    return Z.explain_sizing(m.sizing, m.kelly, m.listed_codes)


def proven_edge_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return Z.proven_edge_count(FactorModel(spark, source_dir).sizing)


def edge_disclosure(spark: SparkSession, source_dir: str) -> DataFrame:
    return Z.edge_disclosure(FactorModel(spark, source_dir).sizing)


# Screens.


def screen_stealth(spark: SparkSession, source_dir: str) -> DataFrame:
    return SC.screen_stealth(FactorModel(spark, source_dir).watchlist)


def screen_new_accumulation(spark: SparkSession, source_dir: str) -> DataFrame:
    return SC.screen_new_accumulation(FactorModel(spark, source_dir).scores)


def screen_stealth_liquid(spark: SparkSession, source_dir: str) -> DataFrame:
    return SC.screen_stealth_liquid(FactorModel(spark, source_dir).watchlist)


def screen_persistent(spark: SparkSession, source_dir: str) -> DataFrame:
    return SC.screen_persistent(FactorModel(spark, source_dir).watchlist)


def screen_sized(spark: SparkSession, source_dir: str) -> DataFrame:
    return SC.screen_sized(FactorModel(spark, source_dir).sizing)


def screen_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return SC.screen_distribution(FactorModel(spark, source_dir).watchlist)


def screen_caveats(spark: SparkSession, source_dir: str) -> DataFrame:
    return SC.screen_caveats(FactorModel(spark, source_dir).sizing)


def ticker_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FactorModel(spark, source_dir)
    return SC.ticker_lookup(m.stored_scores, m.listed_codes)


# Metric queries.


def metric_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.metric_query_by_sector(FactorModel(spark, source_dir).watchlist)


def metric_query_watchlist(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.metric_query_watchlist(FactorModel(spark, source_dir).watchlist)


def metric_query_sizing(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.metric_query_sizing(FactorModel(spark, source_dir).sizing)


# Broker-flow model.


def broker_net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return BrokerModel(spark, source_dir).net


def broker_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.broker_daily_totals(BrokerModel(spark, source_dir).net)


def buyer_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.buyer_concentration(BrokerModel(spark, source_dir).net)


def top_buyer(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.top_buyer(BrokerModel(spark, source_dir).net)


def broker_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.store_table(spark, source_dir, "broker_daily", BrokerModel(spark, source_dir).daily)


def top_buyer_persistence(spark: SparkSession, source_dir: str) -> DataFrame:
    return BrokerModel(spark, source_dir).persistence


def broker_rolling_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    m = BrokerModel(spark, source_dir)
    return B.broker_rolling_flow(m.daily, m.persistence, m.features, m.cfg.window)


def accumulation_intensity(spark: SparkSession, source_dir: str) -> DataFrame:
    m = BrokerModel(spark, source_dir)
    return B.accumulation_intensity(m.daily, m.persistence, m.features, m.cfg.window)


def broker_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return BrokerModel(spark, source_dir).scores


def broker_signal_edge(spark: SparkSession, source_dir: str) -> DataFrame:
    return BrokerModel(spark, source_dir).edge


def broker_edge(spark: SparkSession, source_dir: str) -> DataFrame:
    m = BrokerModel(spark, source_dir)
    return B.broker_edge(m.net, FE.horizon_returns(m.features))


def broker_position_sizing(spark: SparkSession, source_dir: str) -> DataFrame:
    return BrokerModel(spark, source_dir).sizing


def proxy_vs_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    shared_dir(spark)
    return agreement.proxy_vs_flow(FactorModel(spark, source_dir).scores, BrokerModel(spark, source_dir).scores)


# End-to-end refreshes.


def refresh_factor_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.refresh_factor_model(spark, source_dir)


def nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.nightly_refresh(spark, source_dir)


def rerun_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.refresh_factor_model(spark, source_dir)


def refresh_broker_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.refresh_broker_model(spark, source_dir)
