"""Learning samples of bounded size, the same in every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_STEPS = 1 << 30


def per_class_sample(rows: DataFrame, class_col: str, key_col: str, size: int) -> DataFrame:
    """About ``size`` rows of each class, or all where a class has fewer.

    Rows are chosen by the hash of their key, so a rerun takes the same ones.
    Classes are few: their counts are joined as a broadcast of that proven size.
    """
    counts = rows.groupBy(F.col(class_col).alias("__class")).agg(F.count(F.lit(1)).alias("__n"))
    chosen = F.pmod(F.xxhash64(key_col), F.lit(HASH_STEPS)) / HASH_STEPS * F.col("__n") < size
    return rows.join(F.broadcast(counts), F.col(class_col) == F.col("__class")).filter(chosen).drop("__class", "__n")
