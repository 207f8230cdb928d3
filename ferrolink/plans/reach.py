"""Earliest arrivals by train, with changes, from one place on one service day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrolink.functions.geo import point_in_range
from ferrolink.functions.text import parse_int
from ferrolink.plans import gtfs
from ferrolink.plans.traffic import clock_minutes, service_days
from ferrolink.session import materialize

START_SECONDS = 6 * 3600
CHANGE_SECONDS = 5 * 60
PLACE = ("lat2", "lon2")
TRIP = ("feed_id", "trip_id")


def trains_on(
    routes: DataFrame, trips: DataFrame, calendar: DataFrame, calendar_dates: DataFrame, accepted: DataFrame, day: dt.date
) -> DataFrame:
    """``feed_id`` and ``trip_id`` of the trains of ``accepted`` feeds that run on ``day``."""
    running = service_days(calendar, calendar_dates).filter(F.col("day") == F.lit(day))
    services = trips.join(running, ["feed_id", "service_id"], "left_semi").select(*TRIP).distinct()
    return gtfs.train_trips(routes, trips, accepted).join(services, list(TRIP), "left_semi")


def stop_places(resolved_stops: DataFrame) -> DataFrame:
    """The place of every stop with usable coordinates: two decimals of a degree, over all feeds."""
    return resolved_stops.filter(point_in_range("stop_lat", "stop_lon")).select(
        "feed_id", "stop_id", F.round("stop_lat", 2).alias("lat2"), F.round("stop_lon", 2).alias("lon2"), F.trim("stop_name").alias("station_name")
    )


def train_calls(stop_times: DataFrame, resolved_stops: DataFrame, trains: DataFrame) -> DataFrame:
    """Calls of ``trains`` with their place (two decimals of a degree) and times in seconds.

    Calls without a usable place, a whole-number sequence or a readable time are left out.
    """
    seconds = lambda first, second: F.round(clock_minutes(first, second) * 60).cast("int")
    return (
        stop_times.join(trains, list(TRIP), "left_semi")
        .select(
            *TRIP,
            "stop_id",
            parse_int("stop_sequence").alias("seq"),
            seconds("departure_time", "arrival_time").alias("leaves"),
            seconds("arrival_time", "departure_time").alias("comes"),
        )
        .filter("seq IS NOT NULL AND (leaves IS NOT NULL OR comes IS NOT NULL)")
        .join(stop_places(resolved_stops), ["feed_id", "stop_id"])
        .drop("stop_id")
    )


def busiest_place(calls: DataFrame) -> DataFrame:
    """The place where most trains call; the smallest latitude, then longitude, on ties."""
    trains = calls.select(*PLACE, *TRIP).distinct().groupBy(*PLACE).agg(F.count(F.lit(1)).alias("n"))
    return trains.orderBy(F.col("n").desc(), *PLACE).limit(1).select(*PLACE)


def rail_reach(calls: DataFrame, origin: tuple[float, float] | None = None, start: int = START_SECONDS) -> DataFrame:
    """Least minutes from ``start`` to every place that trains reach from ``origin``.

    Each round rides the trains that call where the round before arrived earlier
    than known, until no arrival gets earlier. Arrivals only ever fall and there are
    finitely many, so it ends; the number of rounds is that of changes. A train's
    calls are grouped by train, never by place, so a hub is no hot key.
    """
    calls = materialize(calls, "train_calls")
    first = busiest_place(calls) if origin is None else calls.sparkSession.createDataFrame([origin], "lat2 double, lon2 double")
    best = materialize(first.withColumn("at", F.lit(start)), "reached_places")
    ready = best.withColumnRenamed("at", "ready")
    earlier_calls = Window.partitionBy(*TRIP).orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    while True:
        # The earliest departure that can be caught at any earlier call of the same train.
        boarded = F.min(F.when(F.col("leaves") >= F.col("ready"), F.col("leaves"))).over(earlier_calls)
        rides = calls.select(*TRIP, "seq", "leaves", "comes", *PLACE)
        arrivals = (
            rides.join(ready, list(PLACE), "left")
            .withColumn("boarded", boarded)
            .filter("comes >= boarded")
            .groupBy(*PLACE)
            .agg(F.min("comes").alias("new"))
        )
        merged = materialize(
            best.join(arrivals, list(PLACE), "full").select(
                *PLACE, F.least("at", "new").alias("at"), F.coalesce(F.col("new") < F.col("at"), F.col("at").isNull()).alias("earlier")
            ),
            "reached_places",
        )
        best = merged.drop("earlier")
        ready = merged.filter("earlier").select(*PLACE, (F.col("at") + CHANGE_SECONDS).alias("ready"))
        if ready.isEmpty():
            break
    names = calls.groupBy(*PLACE).agg(F.min("station_name").alias("station_name"))
    return best.join(names, list(PLACE), "left").select(*PLACE, "station_name", ((F.col("at") - start) / 60.0).alias("minutes"))
