"""Arriving flights matched with later departures from the same airport while rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolink.plans.flights import flight_list_trips

#: Rows that come this long after their flight still find all their connections.
LATEST = "31 days"
LEAST_WAIT, MOST_WAIT = "60 minutes", "240 minutes"
#: Seconds of one stretch of departures. Flights only meet those of their own stretch.
STRETCH = 3 * 3600


def connections(arriving: DataFrame, leaving: DataFrame, airports_ref: DataFrame) -> DataFrame:
    """Pairs of an inbound and an outbound flight that leaves one to four hours after it.

    Both inputs hold the flight list, as streams or as tables. Either flight of a pair may
    come first. Streams forget a flight once no row can come any more that connects to it:
    an inbound flight four hours after its arrival, an outbound one an hour before its
    departure, each plus ``LATEST``.

    Flights are held by airport and stretch of departure time. An inbound flight is held in
    every stretch in which a connection may leave, an outbound one in its own alone, so a new
    flight is compared with a few hours of its airport and each pair is still found once.
    """
    stretch = lambda time: F.floor(F.unix_seconds(time) / STRETCH)
    later = lambda wait: F.expr(f"arrived + INTERVAL {wait}")
    inbound = (
        flight_list_trips(arriving, airports_ref, keep=("actual_arrival_time",))
        .filter("actual_arrival_time IS NOT NULL")
        .select(F.col("flight_id").alias("inbound_id"), F.col("arrival_code").alias("airport"), F.col("actual_arrival_time").alias("arrived"))
        .withWatermark("arrived", LATEST)
        .withColumn("stretch", F.explode(F.sequence(stretch(later(LEAST_WAIT)), stretch(later(MOST_WAIT)))))
    )
    outbound = (
        flight_list_trips(leaving, airports_ref, keep=("filed_off_block_time",))
        .select(F.col("flight_id").alias("outbound_id"), F.col("departure_code").alias("at"), F.col("filed_off_block_time").alias("leaves"))
        .withWatermark("leaves", LATEST)
        .withColumn("leaves_in", stretch(F.col("leaves")))
    )
    in_time = F.expr(f"at = airport AND leaves_in = stretch AND leaves >= arrived + INTERVAL {LEAST_WAIT} AND leaves <= arrived + INTERVAL {MOST_WAIT}")
    wait = (F.unix_micros("leaves") - F.unix_micros("arrived")) / 60e6
    return inbound.join(outbound, in_time).select("inbound_id", "outbound_id", "airport", wait.alias("wait_minutes"))


def run_connections(spark: SparkSession, arriving: DataFrame, leaving: DataFrame, airports_ref: DataFrame, result: str, checkpoint: str) -> DataFrame:
    """Append the new pairs of all available rows to ``result``, each exactly once, and read it."""
    pairs = connections(arriving, leaving, airports_ref)
    query = pairs.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(result)
    query.awaitTermination()
    return spark.read.schema(pairs.schema).parquet(result)
