"""Alerts for air routes without a flight, raised and withdrawn while flight rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrolink.plans.flights import flight_list_trips
from ferrolink.session import materialize
from ferrolink.sinks.files import path_exists
from ferrolink.streaming.results import BUCKET, upsert, with_bucket

SILENT_DAYS = 7
#: Flights this much older than the newest row no longer change alerts; only the last of them is kept.
LATEST_DAYS = 31
DAY_MICROS = 86_400_000_000
#: Stands for the next flight of a silence that goes on.
NO_FLIGHT = -1
ROUTE = ("departure_code", "arrival_code")


def silences(flown: DataFrame, now: int, days: int = SILENT_DAYS) -> DataFrame:
    """Flight times (``flew``) of each route with the ``next`` one and, after more than ``days`` without a flight, ``ended``.

    ``ended`` is the flight that ended the silence, or ``NO_FLIGHT``; it is null if there was none.
    """
    later = F.lead("flew").over(Window.partitionBy(*ROUTE).orderBy("flew"))
    silent = F.coalesce("next", F.lit(now)) - F.col("flew") > days * DAY_MICROS
    return flown.withColumn("next", later).withColumn("ended", F.when(silent, F.coalesce("next", F.lit(NO_FLIGHT))))


def watch_routes(batch: DataFrame, airports_ref: DataFrame, before: str, after: str, result: str, days: int = SILENT_DAYS) -> None:
    """Add the rows of one batch to the recent flights and write the alerts that change to ``result``.

    The recent flights, with what was told about each, are read from ``before`` and written
    to ``after``, so a batch that is run again starts from the same flights. The clock is the
    latest ``received_at`` of all rows, kept or not.
    """
    spark = batch.sparkSession
    batch = batch.filter("received_at IS NOT NULL")
    flown = flight_list_trips(batch, airports_ref, keep=("filed_off_block_time",)).select(
        *ROUTE, F.unix_micros("filed_off_block_time").alias("flew"), F.lit(None).cast("long").alias("told")
    )
    clock = batch.select(F.unix_micros("received_at").alias("now"))
    if path_exists(spark, f"{before}/clock"):
        flown = flown.union(spark.read.parquet(f"{before}/flights"))
        clock = clock.union(spark.read.parquet(f"{before}/clock"))
    now = clock.agg(F.max("now")).first()[0]
    if now is None:
        return
    known = silences(flown.groupBy(*ROUTE, "flew").agg(F.max("told").alias("told")), now, days)
    known = materialize(known, "silent_routes")
    changed = known.filter("NOT (ended <=> told)").select(
        *ROUTE, F.col("flew").alias("silent_from"), F.coalesce("ended", F.lit(NO_FLIGHT)).alias("next_flight"), F.col("ended").isNull().alias("withdrawn")
    )
    upsert(with_bucket(changed, ROUTE), result, [*ROUTE, "silent_from"], BUCKET)
    # What lies before the oldest flight that can still come stays as it was told.
    recent = F.col("next").isNull() | (F.col("next") >= now - LATEST_DAYS * DAY_MICROS)
    known.filter(recent).select(*ROUTE, "flew", F.col("ended").alias("told")).write.mode("overwrite").parquet(f"{after}/flights")
    spark.range(1).select(F.lit(now).alias("now")).write.mode("overwrite").parquet(f"{after}/clock")


def run_silences(spark: SparkSession, flights: DataFrame, airports_ref: DataFrame, result: str, checkpoint: str, days: int = SILENT_DAYS) -> DataFrame:
    """Bring the alert table up to date with all available rows and read the alerts that stand."""
    airports = materialize(airports_ref, "airports")
    # Two folders in turn: the flights before a batch stay until the batch after it.
    place = lambda batch_id: f"{checkpoint}/recent_flights/{batch_id % 2}"

    def watch(batch: DataFrame, batch_id: int) -> None:
        watch_routes(batch, airports, place(batch_id - 1), place(batch_id), result, days)

    query = flights.writeStream.option("checkpointLocation", checkpoint).foreachBatch(watch).trigger(availableNow=True).start()
    query.awaitTermination()
    next_flight = F.timestamp_micros(F.nullif("next_flight", F.lit(NO_FLIGHT)))
    standing = spark.read.parquet(result).filter("NOT withdrawn")
    return standing.select(*ROUTE, F.timestamp_micros("silent_from").alias("silent_from"), next_flight.alias("next_flight"))
