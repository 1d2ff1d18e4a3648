"""Session helpers: the shared work folder and a local session for development."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

#: Bytes of rows that Spark hands to a Python worker at a time.
BATCH_BYTES = 4 << 20


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage is cut and derived tables are kept there, never on a machine's
    local disk. Only a local-mode session without the setting gets a fresh
    temporary folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="signalmart-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of about ``BATCH_BYTES``, unless the session sets a size of its own.

    An executor and its Python workers each hold whole batches. Spark's own limit
    allows 64 MB, which long texts reach. The setting stays with the session.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(BATCH_BYTES))


def warehouse_for(spark: SparkSession, source_dir: str) -> str:
    """Folder for the derived tables built from one source folder."""
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/signalmart/{key}"


def input_bytes(spark: SparkSession, source_dir: str, tables: list[str] | None = None) -> int:
    """Stored size of the source tables, from file-system metadata only (no data is read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    root = jvm.org.apache.hadoop.fs.Path(source_dir)
    fs = root.getFileSystem(conf)
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if tables is None or name.removesuffix(".parquet") in tables:
            total += fs.getContentSummary(st.getPath()).getLength()
    return total


def scale_settings(
    stored_bytes: int, partition_bytes: int = 256 << 20, min_partitions: int = 8
) -> dict[str, str]:
    """Session settings sized to the stored input: scan splits and shuffle partitions of about ``partition_bytes``.

    The shuffle partition count is the input size over ``partition_bytes``,
    and at least ``min_partitions``. Column pruning and partial aggregation make
    every shuffle here much smaller than the input, so adaptive execution
    coalesces partitions that come out small and splits those a hot key
    makes large; the starting count only has to keep any one partition from
    spilling before it does.
    """
    wanted = -(-stored_bytes // partition_bytes)
    partitions = max(min_partitions, wanted)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def apply_scale_settings(spark: SparkSession, source_dir: str, **kwargs) -> dict[str, str]:
    """Size the session to the source tables' stored bytes; return the settings applied."""
    settings = scale_settings(input_bytes(spark, source_dir), **kwargs)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("signalmart")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
