"""Streaming maintenance of the daily scored table.

Price bars and factor scores arrive as two streams, in any batch sizes, with late and
restated rows. A changed row of a ticker at position m (in its date order) changes its
backward columns from row m on, and its forward returns from F rows earlier, F being the longest lead.
A changed row also changes the ranks of every ticker on its date. Each batch therefore

1. adds its price versions and factor sums to their tables;
2. recomputes the signals of each touched ticker from row m - F on. That takes B further
   rows before it, B being the longest lag or window, so only recent months are read. Tickers that
   traded too rarely for that get their older months too;
3. scores the dates of these rows again, across all tickers.

All tables are plain Parquet by month, to which batches append. Readers take the newest batch of a
ticker-day or date, so a batch that is run again after a stop changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalmart import config, schemas
from signalmart.operators import factors as FA
from signalmart.operators import scoring as S
from signalmart.sources import loads as L
from signalmart.streaming.tables import BATCH, catch_up, read_rows, state_dir, table_stream

KEYS = ["ticker", "trade_date"]
MONTH = "_month"
#: Calendar days that hold the rows of most tickers' windows.
RECENT_DAYS = 120


def _columns(kinds: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])


_KINDS = {"ticker": T.StringType(), "trade_date": T.DateType(), "close_price": schemas.PRICE, "persist_days_20d": T.LongType(), "signal_label": T.StringType()}
_SUMS = {f"{s}_{n}": kind for s in FA.SCORES for n, kind in (("sum", T.DecimalType(15, 2)), ("n", T.LongType()))}
TABLES = {
    "prices": schemas.MARKET_DATA,
    "factors": _columns({c: _KINDS[c] for c in KEYS} | _SUMS),
    "signals": _columns({c: _KINDS.get(c, T.DoubleType()) for c in FA.SIGNAL_COLUMNS}),
    "scores": _columns({c: _KINDS.get(c, T.DoubleType()) for c in S.SCORE_COLUMNS}),
}


class ScoreTables:
    """The tables behind the maintained scores, each appended to by month."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def append(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Add a batch's rows, gathered by month first so that a month gets few files, not one from every task."""
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in TABLES[name]], F.lit(batch_id).cast("long").alias(BATCH))
        by_month = rows.withColumn(MONTH, F.trunc("trade_date", "month")).hint("rebalance", F.col(MONTH))
        by_month.write.mode("append").partitionBy(MONTH).parquet(f"{self.folder}/{name}")

    def read(self, name: str, since: dt.date | None = None) -> DataFrame:
        """All rows with their batch, or only those of months from ``since`` on."""
        schema = T.StructType([*TABLES[name], T.StructField(BATCH, T.LongType()), T.StructField(MONTH, T.DateType())])
        rows = read_rows(self.spark, f"{self.folder}/{name}", schema)
        return (rows if since is None else rows.where(F.col(MONTH) >= F.lit(since.replace(day=1)))).drop(MONTH)


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that the newest batch wrote for each key, each once."""
    newest = rows.groupBy(*keys).agg(F.max(BATCH).alias(BATCH))
    return rows.join(newest, [*keys, BATCH]).dropDuplicates([*KEYS, BATCH]).drop(BATCH)


def _factor_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(*[f(s).alias(f"{s}_{n}") for s in FA.SCORES for f, n in ((F.sum, "sum"), (F.count, "n"))])


def _factor_means(sums: DataFrame) -> DataFrame:
    """Each key's mean scores over all batches; a batch counts once, also if it was run twice."""

    def mean(s: str) -> Column:
        return F.round(F.try_divide(F.sum(f"{s}_sum").cast("decimal(15,2)"), F.sum(f"{s}_n")), 15).cast(FA.KEY_MEAN).alias(s)

    return sums.dropDuplicates([*KEYS, BATCH]).groupBy(*KEYS).agg(*[mean(s) for s in FA.SCORES])


def score_batch(tables: ScoreTables, batch: DataFrame, batch_id: int, cfg: config.ModelConfig = config.DEFAULT) -> None:
    """Bring the tables up to date with one batch of price bars and factor rows."""
    bars = batch.where("p IS NOT NULL").select("p.*").where(L.keyed_since(cfg.since))
    factor_rows = L.load_expert_scores(batch.where("f IS NOT NULL").select("f.*"), cfg.since)
    touched = bars.select(*KEYS).unionByName(factor_rows.select(*KEYS)).groupBy("ticker").agg(F.min("trade_date").alias("_d0"))
    first = touched.agg(F.min("_d0")).first()[0]
    if first is None:
        return
    tables.append("prices", L.newest_per_key(bars), batch_id)
    tables.append("factors", _factor_sums(factor_rows), batch_id)

    forward, back = max(cfg.leads), max(*cfg.lags, cfg.window)
    since: dt.date | None = first - dt.timedelta(days=RECENT_DAYS)
    earlier = tables.read("prices", since).select(*KEYS).distinct().join(touched, "ticker").where("trade_date < _d0").groupBy("ticker").count()
    short = touched.join(earlier.where(F.col("count") >= forward + back), "ticker", "left_anti")
    if since > cfg.since and not short.isEmpty():
        since = None

    history = L.current_prices(tables.read("prices", since).join(touched, "ticker", "left_semi"), cfg.since).join(touched, "ticker")
    ticker = Window.partitionBy("ticker")
    placed = history.withColumns(
        {"_at": F.row_number().over(ticker.orderBy("trade_date")), "_before": F.count_if(F.col("trade_date") < F.col("_d0")).over(ticker)}
    ).where(F.col("_at") > F.col("_before") - forward - back)
    changed = placed.where(F.col("_at") > F.col("_before") - forward).select(*KEYS)
    factors = _factor_means(tables.read("factors", since).join(touched, "ticker", "left_semi"))
    signals = FA.accumulation_signals(placed.drop("_d0", "_at", "_before"), factors, cfg).join(changed, KEYS, "left_semi")
    tables.append("signals", signals, batch_id)

    # One row per session at most, so the dates can be broadcast.
    dates = tables.read("signals", since).where(F.col(BATCH) == batch_id).select("trade_date").distinct()
    on_dates = _newest(tables.read("signals", since).join(F.broadcast(dates), "trade_date", "left_semi"), KEYS)
    # A row without a ticker marks each date as scored, also if no ticker is eligible any more.
    tables.append("scores", S.scores(on_dates, cfg).unionByName(dates, allowMissingColumns=True), batch_id)


def stream_daily_scores(spark: SparkSession, source_dir: str, max_files: int | None = None, state: str | None = None) -> DataFrame:
    """Keep daily scores current as price bars and factor scores stream in; return the table."""
    folder = state_dir(spark, source_dir, "daily_scores", state)
    tables = ScoreTables(spark, folder)
    bars = table_stream(spark, source_dir, "market_data", schemas.MARKET_DATA, max_files)
    factor_rows = table_stream(spark, source_dir, "expert_scores", schemas.EXPERT_SCORES, max_files)
    both = bars.select(F.struct(*bars.columns).alias("p")).unionByName(
        factor_rows.select(F.struct(*factor_rows.columns).alias("f")), allowMissingColumns=True
    )
    catch_up(both.writeStream.foreachBatch(lambda batch, batch_id: score_batch(tables, batch, batch_id)), folder)
    return _newest(tables.read("scores"), ["trade_date"]).where("ticker IS NOT NULL").select(*S.SCORE_COLUMNS)
