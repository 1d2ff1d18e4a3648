"""Source tables as streams, and tables that streams keep up to date.

Rows that only ever arrive go to Spark's file sink, which neither loses nor repeats them over
restarts. Groups that change are appended in their new form by each batch; readers take the
newest form, so a batch that is run again after a stop changes nothing.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from signalmart.session import warehouse_for
from signalmart.sources.tables import table_path

BATCH = "_batch"


def _status(spark: SparkSession, path: str):
    """The file system's entry for ``path``, or None."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def table_stream(spark: SparkSession, source_dir: str, name: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A source table read as a stream of its parquet files.

    A table stored as a folder streams its files, at any depth, as they appear; a table
    stored as a single file is matched with a one-file pattern.
    """
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    status = _status(spark, path)
    if status is not None and status.isDirectory():
        return reader.option("recursiveFileLookup", "true").parquet(path)
    return reader.option("basePath", source_dir).parquet(f"{path[:-1]}[{path[-1]}]")


def _code_digest() -> str:
    """Digest of the library's source, so saved stream state never outlives the code that wrote it."""
    root = Path(__file__).resolve().parent.parent
    digest = hashlib.sha1()
    for path in sorted(root.rglob("*.py")):
        digest.update(path.relative_to(root).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:10]


def state_dir(spark: SparkSession, source_dir: str, job: str, state: str | None = None) -> str:
    """Folder for one streaming job's progress and tables.

    By default it is keyed by the source folder and the library's code, so a
    restart with the same code resumes where it stopped, while changed code
    starts from the beginning. ``state`` names a folder explicitly.
    """
    return state.rstrip("/") if state else f"{warehouse_for(spark, source_dir)}/streams/{job}-{_code_digest()}"


def catch_up(writer: DataStreamWriter, folder: str) -> None:
    """Run a stream over everything that has arrived, from where it last stopped."""
    query = writer.option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start()
    query.awaitTermination()


def read_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows that a stream has written to ``path`` so far."""
    return spark.read.schema(schema).parquet(path) if _status(spark, path) else spark.createDataFrame([], schema)


def keep_rows(stream: DataFrame, folder: str) -> DataFrame:
    """Append the rows of a stream to a table, each exactly once; return the table."""
    catch_up(stream.writeStream.format("parquet").option("path", f"{folder}/rows"), folder)
    return read_rows(stream.sparkSession, f"{folder}/rows", stream.schema)


def keep_groups(groups: DataFrame, keys: list[str], folder: str) -> DataFrame:
    """Keep the aggregated groups of a stream up to date; return one row per group."""
    path = f"{folder}/groups"

    def append(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    catch_up(groups.writeStream.outputMode("update").foreachBatch(append), folder)
    written = read_rows(groups.sparkSession, path, T.StructType([*groups.schema.fields, T.StructField(BATCH, T.LongType())]))
    values = F.struct(*[c for c in groups.columns if c not in keys])
    return written.groupBy(*keys).agg(F.max_by(values, BATCH).alias("_newest")).select(*keys, "_newest.*")
