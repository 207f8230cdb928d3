"""Distinct air routes over any span of days, from small daily summaries kept between runs.

Routes flown on several days must not be counted twice, so daily numbers cannot be added
up. Each day and country therefore keeps a HyperLogLog sketch of its routes; sketches merge
to that of the whole span.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolink.functions.times import utc_day

#: Binary logarithm of a sketch's slots: estimates are off by about 0.8 percent, 12 KB at most.
SKETCH_BITS = 14
SUMMARY = "departure_country string, flights long, routes binary, day date"


def store_days(flights: DataFrame, store: str) -> None:
    """Write one summary for each day and departure country of ``flights``.

    Every day has a folder of its own. Days that ``flights`` does not have are neither read nor
    changed; a day that comes again, whole, replaces its summary.
    """
    route = F.concat_ws(">", "departure_code", "arrival_code")
    daily = flights.groupBy(utc_day("filed_off_block_time").alias("day"), "departure_country").agg(
        F.count(F.lit(1)).alias("flights"), F.hll_sketch_agg(route, SKETCH_BITS).alias("routes")
    )
    by_day = daily.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by_day.partitionBy("day").parquet(store)


def read_days(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(store)


def default_spans(days: DataFrame) -> DataFrame:
    """Every calendar month that has a flight, whole, and the span from the first to the last day."""
    months = days.select(F.trunc("day", "month").alias("first_day"), F.last_day("day").alias("last_day")).distinct()
    return months.union(days.agg(F.min("day"), F.max("day")).filter("min(day) IS NOT NULL")).distinct()


def distinct_routes(days: DataFrame, spans: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Flights and the estimated number of distinct routes per span and departure country.

    ``spans`` are first and last days, both included. Only the summaries are read.
    """
    asked = default_spans(days) if spans is None else days.sparkSession.createDataFrame(list(spans), "first_day date, last_day date").distinct()
    # A span asks for each of its days, so that days and spans meet by equal values.
    wanted = asked.withColumn("day", F.explode(F.when(F.col("first_day") <= F.col("last_day"), F.sequence("first_day", "last_day"))))
    merged = days.join(wanted, "day").groupBy("first_day", "last_day", "departure_country")
    return merged.agg(F.sum("flights").alias("flights"), F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes_estimate"))
