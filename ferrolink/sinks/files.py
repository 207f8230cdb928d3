"""Durable outputs: versioned snapshots, idempotent mart publication, resumable
per-feed staging and quarantine of rejected feeds.

Every write goes to a folder the caller names (a shared file system or object
store on a cluster). Tables are replaced by overwrite, never appended twice,
so a rerun after a stop leaves the same contents.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

log = logging.getLogger(__name__)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Folders directly under ``path``; none if it does not exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def free_snapshot_id(spark: SparkSession, root: str, snapshot_id: str) -> str:
    """``snapshot_id`` if unused under ``root``, else the first free ``_01``, ``_02``, ..."""
    candidate = snapshot_id
    n = 0
    while path_exists(spark, f"{root.rstrip('/')}/{candidate}"):
        n += 1
        candidate = f"{snapshot_id}_{n:02d}"
    return candidate


def write_snapshot(trips: DataFrame, root: str, snapshot_id: str) -> str:
    """Write ``trips`` as a new Parquet snapshot; an existing one is never touched."""
    used = free_snapshot_id(trips.sparkSession, root, snapshot_id)
    trips.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{used}")
    return used


def read_snapshot(spark: SparkSession, root: str, snapshot_id: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{snapshot_id}").withColumn("snapshot_id", F.lit(snapshot_id))


def load_snapshots(spark: SparkSession, root: str, ids, new_extract: DataFrame | None = None) -> DataFrame | None:
    """Union of the snapshots that exist (missing ids skipped with a note) and a new extract."""
    frames = []
    for sid in ids:
        path = f"{root.rstrip('/')}/{sid}"
        if path_exists(spark, path):
            frames.append(spark.read.parquet(path))
        else:
            log.warning("snapshot %s not found, skipped", sid)
    if new_extract is not None:
        frames.append(new_extract)
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def publish_tables(tables: list[tuple[str, DataFrame]], root: str) -> dict[str, str]:
    """Replace each named table under ``root`` in the given order (dimensions before facts)."""
    written = {}
    for name, df in tables:
        path = f"{root.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        written[name] = path
    return written


def quarantine_feeds(tables: dict[str, DataFrame], rejected: DataFrame, root: str) -> None:
    """Write every row of rejected feeds, with the reason, under ``root``/<table>.

    Tables are replaced, so an earlier run's rows go even when no feed is rejected.
    """
    reasons = rejected.select("feed_id", F.concat(F.lit("missing "), F.array_join("missing", ",")).alias("reject_reason"))
    none = rejected.limit(1).count() == 0
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        if not none or path_exists(df.sparkSession, path):
            df.join(reasons, "feed_id").write.mode("overwrite").parquet(path)


def fingerprints(tables: list[DataFrame], key: str) -> DataFrame:
    """Per key one text that changes with any of its rows in ``tables``, in whatever order they come."""
    sums = [
        df.groupBy(key).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(F.lit(i), *df.columns).cast("decimal(38,0)")).alias("h")
        )
        for i, df in enumerate(tables)
    ]
    total = reduce(DataFrame.union, sums).groupBy(key).agg(F.sum("n").alias("n"), F.sum("h").alias("h"))
    return total.select(key, F.concat_ws(":", "n", "h").alias("fingerprint"))


def staged_feeds(spark: SparkSession, staging: str) -> DataFrame | None:
    """Feeds staged so far, each with the fingerprint of the input that was staged last."""
    manifest = f"{staging.rstrip('/')}/_staged_feeds"
    if not path_exists(spark, manifest):
        return None
    return spark.read.parquet(manifest).groupBy("feed_id").agg(F.max_by("fingerprint", "staged_at").alias("fingerprint"))


def stage_by_feed(rows: DataFrame, feeds: DataFrame, staging: str) -> None:
    """Write the rows of ``feeds`` into the staging table, replacing only those feeds.

    ``feeds`` has ``feed_id`` and ``fingerprint``; every row carries its feed's
    fingerprint. Data goes first, then the feeds are recorded; a stop in between
    only means the feed is staged again, which replaces rather than doubles it.
    """
    path = staging.rstrip("/")
    (
        rows.join(feeds, "feed_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed_id")
        .parquet(f"{path}/segments")
    )
    feeds.withColumn("staged_at", F.current_timestamp()).write.mode("append").parquet(f"{path}/_staged_feeds")


def read_staged(feeds: DataFrame, schema: StructType, staging: str) -> DataFrame:
    """Staged rows that match the feeds' present fingerprints.

    The schema is given because feed ids come back from folder names, where one
    like ``0012`` would read as a number.
    """
    stored = StructType([*schema.fields, StructField("fingerprint", StringType())])
    staged = feeds.sparkSession.read.schema(stored).parquet(f"{staging.rstrip('/')}/segments")
    return staged.join(feeds, ["feed_id", "fingerprint"], "left_semi").select(*schema.names)
