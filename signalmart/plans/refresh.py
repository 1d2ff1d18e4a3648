"""Full rebuilds of both models, each table replaced as a whole.

Each run rebuilds every table from the whole input, as a new session also
changes the forward returns, and so the edge, of earlier rows. Each step reads
the written output of the step before it, so a table's lineage is cut at
every stage and a lost executor recomputes one stage, not the whole chain.

A run that stopped part way is simply started again: it replaces every table, and readers
only ever see complete ones.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from signalmart import config
from signalmart.operators import brokers as B
from signalmart.operators import edge as E
from signalmart.operators import factors as FA
from signalmart.operators import features as FE
from signalmart.operators import quality as Q
from signalmart.operators import scoring as S
from signalmart.operators import sizing as Z
from signalmart.plans.model import FactorModel
from signalmart.session import warehouse_for
from signalmart.sources import landed as LF
from signalmart.sources import loads as L
from signalmart.sources.sinks import TableStore, publish_view
from signalmart.sources.tables import Sources

Progress = Callable[[str], None]


class _Steps:
    """Writes one run's tables and reports each once it is in place."""

    def __init__(self, store: TableStore, progress: Progress | None = None):
        self.store, self.progress = store, progress

    def write(self, name: str, df: DataFrame) -> DataFrame:
        return self.write_all({name: df})[name]

    def write_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables as concurrent Spark jobs; each is replaced on its own."""
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            futures = {name: pool.submit(self.store.write, df, name) for name, df in tables.items()}
            done = {name: f.result() for name, f in futures.items()}
        if self.progress is not None:
            for name in tables:
                self.progress(name)
        return done


def _store(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> TableStore:
    return TableStore(spark, warehouse or warehouse_for(spark, source_dir))


def store_table(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write one derived table, replacing the one that readers see, and read it back."""
    return _store(spark, source_dir).write(df, name)


def _checked(steps: _Steps, src: Sources, loaded: dict[str, DataFrame]) -> None:
    """Store the quality report and the profile of the loaded tables. Findings never stop a run."""
    prices, factors, labels = (loaded[name] for name in ("market_data", "expert_scores", "stock_scores"))
    steps.write_all(
        {
            "quality_report": Q.quality_gate(prices, factors, labels, loaded["issuers"], src.broker_summary, src.brokers),
            "table_profile": Q.dq_table_profile({"market_data": prices, "expert_scores": factors, "stock_scores": labels}),
        }
    )


def quality_gate(spark: SparkSession, source_dir: str, cfg: config.ModelConfig = config.DEFAULT) -> DataFrame:
    """Check the loaded tables, store the report with their profile beside it, and return the report."""
    store, m = _store(spark, source_dir), FactorModel(spark, source_dir, cfg)
    _checked(
        _Steps(store),
        m.src,
        {"market_data": m.loaded_prices, "expert_scores": m.loaded_factors, "stock_scores": m.loaded_labels, "issuers": m.issuers},
    )
    return store.read("quality_report")


def merge_prices(spark: SparkSession, source_dir: str, cfg: config.ModelConfig = config.DEFAULT) -> DataFrame:
    """Merge the source's bars into the stored current prices by key; a replay changes nothing.

    Only the source's own bars are in this table. Prices with landed files merged in are another one.
    """
    store, incoming = _store(spark, source_dir), Sources(spark, source_dir).market_data
    if store.exists("current_prices"):
        return store.write(L.upsert_prices(store.read("current_prices"), incoming, cfg.since), "current_prices")
    return store.write(L.current_prices(incoming, cfg.since), "current_prices")


def load_landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every landed file into the table of its kind, keep rejected lines, and report on each file."""
    steps = _Steps(_store(spark, source_dir))
    landed = Sources(spark, source_dir).landed_files
    good = {f"landed_{kind}": LF.parse_landed_csv(landed, kind) for kind in LF.KINDS}
    steps.write_all({**good, "landed_rejects": LF.all_rejects(landed)})
    return LF.load_report(landed)


def refresh_factor_model(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    cfg: config.ModelConfig = config.DEFAULT,
    progress: Progress | None = None,
) -> DataFrame:
    """Rebuild the factor model end to end and return the scored table.

    Writes the loaded tables and current prices, then their quality report, price
    features, signals, scores and edge, and publishes ``position_sizing`` and
    ``watchlist`` as views.
    ``progress`` is called with each table's name once it is in place. After a stop, call
    this again: nothing partial is left, and every table is replaced.
    """
    steps = _Steps(_store(spark, source_dir, warehouse), progress)
    src = Sources(spark, source_dir)

    loaded = steps.write_all(
        {
            "market_data": L.load_market_data(src.market_data, cfg.since),
            "expert_scores": L.load_expert_scores(src.expert_scores, cfg.since),
            "stock_scores": L.load_stock_scores(src.stock_scores, cfg.since),
            "issuers": L.load_issuer_master(src.listed_stocks, src.issuer_overrides),
            "current_prices": L.current_prices(src.market_data, cfg.since),
        }
    )
    _checked(steps, src, loaded)
    return _derive(steps, loaded, cfg)


def _derive(steps: _Steps, loaded: dict[str, DataFrame], cfg: config.ModelConfig) -> DataFrame:
    """Write every table that follows from the loaded ones, publish both views and return the scores."""
    factors_raw, labels, issuers, prices = (
        loaded["expert_scores"], loaded["stock_scores"], loaded["issuers"], loaded["current_prices"]
    )
    features = steps.write("price_features", FE.price_features(prices, cfg))
    signals = steps.write("accumulation_signals", FA.signals_from_features(features, FA.factor_rows(factors_raw), cfg))
    scores = steps.write("scores", S.scores(signals, cfg))
    edge = steps.write("signal_edge", E.signal_edge(scores))

    latest = Z.latest_per_ticker(scores)
    publish_view(Z.position_sizing(latest, edge, cfg), "position_sizing")
    publish_view(Z.watchlist(latest, issuers, labels), "watchlist")
    return scores


def nightly_refresh(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, cfg: config.ModelConfig = config.DEFAULT
) -> DataFrame:
    """Merge all landed files into the loaded tables, check the result and rebuild the factor model on it.

    A landed row replaces all rows with its key as a whole; of landed rows that share
    a key, the last by path and line stays. Rejected lines are kept with their reason.
    Merging the same files again changes nothing. Returns the scored table.
    """
    steps = _Steps(_store(spark, source_dir, warehouse))
    m = FactorModel(spark, source_dir, cfg)
    landed = m.src.landed_files
    existing = {"market_data": m.prices, "expert_scores": m.loaded_factors, "stock_scores": m.loaded_labels, "issuers": m.issuers}
    merged = {kind: L.merge_landed(table, LF.parse_landed_csv(landed, kind), cfg.since) for kind, table in existing.items()}
    loaded = steps.write_all(
        {"prices_with_landed": merged.pop("market_data"), **merged, "landed_rejects": LF.all_rejects(landed)}
    )
    prices = loaded["prices_with_landed"]
    _checked(steps, m.src, {**loaded, "market_data": prices})
    return _derive(steps, {**loaded, "current_prices": prices}, cfg)


def refresh_broker_model(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    cfg: config.BrokerModelConfig = config.DEFAULT_BROKER,
    progress: Progress | None = None,
) -> DataFrame:
    """Rebuild the broker-flow model end to end and return the top sized tickers.

    Writes broker_net_flow, broker_daily, top_buyer_persistence, broker_scores
    and broker_signal_edge; each rerun replaces them.
    """
    steps = _Steps(_store(spark, source_dir, warehouse), progress)
    src = Sources(spark, source_dir)
    price_model = FactorModel(spark, source_dir)

    net = steps.write("broker_net_flow", B.broker_net_flow(src.broker_summary, src.brokers))
    daily = steps.write("broker_daily", B.broker_daily(net))
    steps.write("top_buyer_persistence", B.top_buyer_persistence(daily, cfg.leader_days))
    panel = B.broker_price_panel(src.market_data, daily, price_model.cfg.since)
    scores = steps.write(
        "broker_scores",
        B.broker_scores_from_panel(panel, cfg, price_model.cfg),
    )
    edge = steps.write("broker_signal_edge", B.broker_signal_edge(scores))
    return B.broker_position_sizing(scores, edge, cfg)
