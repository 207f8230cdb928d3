"""Parallel JDBC read of staged segments by ranges of a numeric staging id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_PARTITIONS = 32


def read_staged_segments(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    id_column: str = "_stage_id",
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges between the min and max staging id."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) b", properties=properties
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=id_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions,
        properties=properties,
    )
