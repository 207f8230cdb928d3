"""Session-level helpers: checkpoint folder, bounded broadcasts, table reads."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
COMPRESSION_CONF = "spark.sql.sources.fileCompressionFactor"
#: Timetable rows take about this many times the space of their Parquet files once they are in memory.
COMPRESSION = "30.0"
#: Shuffled timetable rows are packed as tightly. One task gets this many bytes of files or of
#: shuffled rows, however large the tables are, and shuffles have parts enough to keep to it.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    The cluster names it in ``spark.checkpoint.dir``; that setting always wins.
    Only a local session without the setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="ferrolink-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def expect_compression(spark: SparkSession) -> None:
    """Let Spark estimate tables by the size of their rows, unless the session has a factor of its own.

    By the size of its files a table of millions of rows looks small enough to be sent whole
    to the driver and to every executor.
    """
    if float(spark.conf.get(COMPRESSION_CONF)) == 1:
        spark.conf.set(COMPRESSION_CONF, COMPRESSION)


def keep_tasks_small(spark: SparkSession) -> None:
    """Bound what a task of a timetable job holds in memory, unless the session has settings of its own."""
    for name, value in TASK_SIZES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage: later plans read the written files, so a lost
    executor re-reads them instead of recomputing the whole upstream plan.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/ferrolink/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    expect_compression(spark)
    return spark.read.parquet(path)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run, under the shared checkpoint folder.

    A run that is to go on where another stopped gets that run's folder as an
    argument instead.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/ferrolink-runs/{name}-{uuid.uuid4().hex}"


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast hint only after checking the row count; otherwise a shuffled join."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    expect_compression(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table with every column cast to text, as a header CSV read would give it."""
    keep_tasks_small(spark)
    df = read_table(spark, tables_dir, name)
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])
