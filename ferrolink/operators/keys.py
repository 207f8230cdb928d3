"""Dense surrogate keys without a single-partition window.

Rows are range-partitioned on the key order and sorted inside each range. Every
row gets its position inside its range; the ranges' row counts (one small row
per range) give each range its offset. The tagged rows are written once under
the checkpoint folder before counting: range bounds come from sampling, so two
evaluations of the range shuffle could split the rows differently, and counts
and positions must describe the same split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrolink.session import materialize

def asc(*names: str) -> list[Column]:
    """Ascending order with nulls first, the order used by every mart key."""
    return [F.col(n).asc_nulls_first() for n in names]


def with_dense_key(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    key_type: str = "int",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``key`` = 1, 2, 3, ... in ``order``; the order must be total for stable keys.

    Without a number of ``ranges`` Spark makes as many as the rows need.
    """
    split = df.repartitionByRange(*order) if ranges is None else df.repartitionByRange(ranges, *order)
    tagged = (
        split.sortWithinPartitions(*order)
        .withColumn("_key_range", F.spark_partition_id())
        .withColumn("_key_row", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged, "keys")
    sizes = tagged.groupBy("_key_range").agg(
        F.count(F.lit(1)).alias("_key_n"), F.min("_key_row").alias("_key_first")
    )
    # One row per range: a window over it is small whatever the data size.
    before = Window.orderBy("_key_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_key_range",
        "_key_first",
        F.coalesce(F.sum("_key_n").over(before), F.lit(0)).alias("_key_offset"),
    )
    out = tagged.join(F.broadcast(offsets), "_key_range").withColumn(
        key,
        (F.col("_key_offset") + F.col("_key_row") - F.col("_key_first") + 1).cast(key_type),
    )
    return out.select(key, *df.columns)
