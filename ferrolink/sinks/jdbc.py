"""Batched JDBC writes of mart tables into a serving database.

Each table is appended by the executors in batches; a failed append is retried
once with fewer partitions and smaller batches. Time-of-day text columns are
cast to a SQL ``TIME`` type by the database on insert (``stringtype=unspecified``
for PostgreSQL drivers). Dimensions are written before facts so foreign keys
resolve.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

DEFAULT_PARTITIONS = 8
DEFAULT_BATCH = 5000
RETRY_PARTITIONS = 4
RETRY_BATCH = 100


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    partitions: int = DEFAULT_PARTITIONS,
    batch: int = DEFAULT_BATCH,
    truncate_first: bool = False,
) -> None:
    """Append ``df`` to ``table``; on failure retry once with 4 partitions and batch 100."""
    mode = "overwrite" if truncate_first else "append"
    opts = dict(properties)
    if truncate_first:
        opts["truncate"] = "true"
    try:
        df.coalesce(partitions).write.mode(mode).option("batchsize", batch).jdbc(url, table, properties=opts)
    except Exception:
        log.warning("append to %s failed, retrying with smaller batches", table)
        df.coalesce(RETRY_PARTITIONS).write.mode(mode).option("batchsize", RETRY_BATCH).jdbc(
            url, table, properties=opts
        )


def publish_jdbc(tables: list[tuple[str, DataFrame]], url: str, properties: dict[str, str]) -> None:
    """Replace each table in order (dimensions first), truncating rather than dropping it."""
    for name, df in tables:
        write_jdbc(df, url, name, properties, truncate_first=True)
