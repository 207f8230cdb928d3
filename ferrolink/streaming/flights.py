"""Streaming reports over the flight list as its rows arrive.

Rows arrive in ``received_at`` order and some days late; state is kept for
every group, so a late row still updates its day. State stays small: one row
per (day, country, route) and per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolink.functions.times import utc_day
from ferrolink.plans.flights import flight_list_trips
from ferrolink.streaming.results import run_to_table


def flight_source(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Flight rows as a stream of Parquet files dropped into ``folder``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def route_day_counts(flights: DataFrame, airports_ref: DataFrame, watermark: str | None = None) -> DataFrame:
    """Kept commercial European flights per departure day, country and route."""
    kept = flight_list_trips(flights, airports_ref, keep=("filed_off_block_time",))
    if watermark:
        kept = kept.withWatermark("filed_off_block_time", watermark)
    return kept.groupBy(
        utc_day("filed_off_block_time").alias("day"), "departure_country", "departure_code", "arrival_code"
    ).agg(F.count(F.lit(1)).alias("flights"))


def daily_counts_from_routes(routes: DataFrame) -> DataFrame:
    """Day and country rows from the route-level result table."""
    return routes.groupBy("day", "departure_country").agg(
        F.sum("flights").cast("bigint").alias("flights"), F.count(F.lit(1)).alias("distinct_routes")
    )


def run_daily_counts(
    spark: SparkSession, flights: DataFrame, airports_ref: DataFrame, result: str, checkpoint: str
) -> DataFrame:
    """Process every available flight row into the result table, then read the day rows."""
    agg = route_day_counts(flights, airports_ref)
    run_to_table(agg, f"{result}/routes", ["day", "departure_country", "departure_code", "arrival_code"], "day", checkpoint)
    return daily_counts_from_routes(spark.read.parquet(f"{result}/routes"))


def hourly_lag(flights: DataFrame, watermark: str | None = None) -> DataFrame:
    """Rows received per hour, rows that came over a day after landing, rows without arrival."""
    s = flights
    if watermark:
        s = s.withWatermark("received_at", watermark)
    late = F.col("actual_arrival_time").isNotNull() & (
        F.col("received_at") > F.col("actual_arrival_time") + F.expr("INTERVAL 24 HOURS")
    )
    return s.groupBy(F.window("received_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(late).alias("late"),
        F.count_if(F.col("actual_arrival_time").isNull()).alias("no_arrival"),
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.to_date(F.col("window.start")).alias("window_day"),
        "received",
        "late",
        "no_arrival",
    )


def run_hourly_lag(spark: SparkSession, flights: DataFrame, result: str, checkpoint: str) -> DataFrame:
    run_to_table(hourly_lag(flights), f"{result}/hours", ["window_start"], "window_day", checkpoint)
    return spark.read.parquet(f"{result}/hours").select("window_start", "window_end", "received", "late", "no_arrival")
