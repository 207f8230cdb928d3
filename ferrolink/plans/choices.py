"""Journeys by train and flight that no other journey beats in time, changes and CO2."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrolink.functions.geo import RAIL_FACTOR, haversine_km, point_in_range
from ferrolink.functions.transport import CO2_AIR_PER_KM, TRAIN, rail_co2_rate
from ferrolink.operators.keys import asc, with_dense_key
from ferrolink.plans import gtfs
from ferrolink.plans.reach import CHANGE_SECONDS, PLACE, START_SECONDS, TRIP, busiest_place
from ferrolink.plans.traffic import within_reach
from ferrolink.session import materialize

#: Least time between two rides of which one is a flight.
AIRPORT_SECONDS = 60 * 60
BY_TRAIN, BY_FLIGHT, AT_START = "train", "flight", "start"


def with_co2_rate(calls: DataFrame, routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Train calls with ``rate``, the kilograms of CO2 for 100 km of their train."""
    modes = gtfs.route_modes(routes).filter(F.col("transport_type") == TRAIN)
    rates = gtfs.unique_trips(trips).join(modes, ["feed_id", "route_id"]).select(*TRIP, rail_co2_rate("specificite", "train_type").alias("rate"))
    return calls.join(rates, list(TRIP))


def flights_on(flights: DataFrame, day: dt.date) -> DataFrame:
    """Flights of one UTC day between places, with times in seconds after its midnight and CO2 in grams.

    ``flights`` has flight-list trips with ``filed_off_block_time`` and ``actual_arrival_time``.
    """
    midnight = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.UTC).timestamp())
    place = lambda side: [F.round(f"{side}_{c}", 2).alias(f"{name}_{c}2") for c in ("lat", "lon") for name in ("from" if side == "departure" else "to",)]
    km = haversine_km("from_lat2", "from_lon2", "to_lat2", "to_lon2")
    return (
        flights.filter(point_in_range("departure_lat", "departure_lon") & point_in_range("arrival_lat", "arrival_lon"))
        .filter("actual_arrival_time >= filed_off_block_time")
        .select(
            *place("departure"),
            *place("arrival"),
            (F.unix_seconds("filed_off_block_time") - midnight).alias("leaves"),
            (F.unix_seconds("actual_arrival_time") - midnight).alias("comes"),
        )
        .filter(F.col("leaves").between(0, 86399))
        .withColumn("grams", F.round(km * CO2_AIR_PER_KM * 1000).cast("long"))
        .distinct()
    )


def _train_rides(calls: DataFrame, ready: DataFrame) -> DataFrame:
    """Arrivals of all trains that can be boarded from ``ready``, least CO2 for each place and time.

    How long somebody waited no longer matters once they are on board, so every call is
    boarded once, with the least CO2. A train that could be boarded there with as little CO2
    after fewer rides (``ready`` that is not ``new``) brings nothing better and is left alone.
    """
    waiting = ready.select(*PLACE, F.col("ready").alias("time"), F.lit(False).alias("call"), "co2_g", "new")
    leaving = calls.filter("leaves IS NOT NULL").select(*PLACE, F.col("leaves").cast("long").alias("time"), F.lit(True).alias("call"), "train", "seq")
    so_far = Window.partitionBy(*PLACE).orderBy("time", "call").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    boarded = (
        waiting.unionByName(leaving, allowMissingColumns=True)
        .withColumns({"least": F.min(F.when(F.col("new"), F.col("co2_g"))).over(so_far), "before": F.min(F.when(~F.col("new"), F.col("co2_g"))).over(so_far)})
        .filter("call AND least IS NOT NULL AND (before IS NULL OR least < before)")
        .select("train", F.col("seq").alias("from_seq"), F.col("time").alias("boarded"), F.col("lat2").alias("from_lat2"), F.col("lon2").alias("from_lon2"), F.col("least").alias("co2_g"))
    )
    # Written first: once only few trains are left to board, they are sent to the calls and not the calls to them.
    boarded = materialize(boarded, "boarded_trains")
    km = haversine_km("from_lat2", "from_lon2", *PLACE) * RAIL_FACTOR
    ride = F.round(km * F.col("rate") / 100 * 1000).cast("long")
    return (
        calls.select("train", "seq", "comes", "rate", *PLACE)
        .join(boarded, "train")
        .filter("seq > from_seq AND comes >= boarded")
        .groupBy(*PLACE, F.col("comes").cast("long").alias("at"))
        .agg(F.min(F.col("co2_g") + ride).alias("co2_g"))
        .withColumn("by", F.lit(BY_TRAIN))
    )


def _flight_rides(flights: DataFrame, ready: DataFrame) -> DataFrame:
    waiting = ready.select(F.col("lat2").alias("from_lat2"), F.col("lon2").alias("from_lon2"), "ready", "co2_g")
    return (
        flights.join(waiting, ["from_lat2", "from_lon2"])
        .filter("leaves >= ready")
        .groupBy(F.col("to_lat2").alias("lat2"), F.col("to_lon2").alias("lon2"), F.col("comes").alias("at"))
        .agg(F.min(F.col("co2_g") + F.col("grams")).alias("co2_g"))
        .withColumn("by", F.lit(BY_FLIGHT))
    )


def _unbeaten(known: DataFrame, arrivals: DataFrame, rides: int) -> DataFrame:
    """``known`` arrivals and those new ones that none beats which came the same way.

    All known arrivals took fewer rides, so a new one must be earlier or cost less CO2 than
    each of them. ``shown`` tells whether it also stands against those that came otherwise.
    """
    both = known.withColumn("new", F.lit(False)).unionByName(arrivals.withColumns({"rides": F.lit(rides), "shown": F.lit(True), "new": F.lit(True)}))
    least = lambda *by: F.min("co2_g").over(Window.partitionBy(*by).orderBy("at", "co2_g", "rides", "by").rowsBetween(Window.unboundedPreceding, -1))
    better = lambda column: F.col(column).isNull() | (F.col("co2_g") < F.col(column))
    # Equal arrivals by train and by flight are one row of the result.
    return (
        both.withColumn("same_way", least(*PLACE, "by"))
        .withColumn("any_way", least(*PLACE))
        .filter(~F.col("new") | better("same_way"))
        .withColumn("shown", F.col("shown") & (~F.col("new") | better("any_way")))
        .drop("same_way", "any_way")
    )


def rail_air_choices(calls: DataFrame, flights: DataFrame, origin: tuple[float, float] | None = None, start: int = START_SECONDS) -> DataFrame:
    """Per place all (``seconds``, ``rides``, ``co2_g``) of journeys from ``origin`` that no other beats.

    ``calls`` are the day's train calls with their CO2 ``rate``, ``flights`` the day's flights.
    Each round adds one ride to the journeys that the round before left unbeaten and drops
    what fewer rides reach as early with as little CO2. It ends when nothing is left; CO2
    and arrival times have finitely many values. Journeys are kept by place and arrival time,
    never one by one, so a hub has at most one row for each second and way of arriving.
    """
    calls = materialize(calls, "train_calls")
    flights = materialize(flights, "day_flights")
    first = busiest_place(calls) if origin is None else calls.sparkSession.createDataFrame([origin], "lat2 double, lon2 double")
    first = materialize(first, "origin_place")
    # Every round moves calls between tasks: with a number for their train they take far less space.
    trains = with_dense_key(calls.select(*TRIP).distinct(), "train", asc(*TRIP))
    calls = materialize(calls.join(trains, list(TRIP)).select("train", "seq", "leaves", "comes", "rate", *PLACE), "numbered_calls")
    airports = flights.select(F.inline(F.array(*[F.struct(F.col(f"{s}_lat2").alias("lat"), F.col(f"{s}_lon2").alias("lon")) for s in ("from", "to")]))).distinct()
    places = calls.select(*PLACE).union(airports).union(first).distinct()
    near = materialize(within_reach(places, *PLACE, airports), "places_near_airports")
    state = {"by": F.lit(AT_START), "at": F.lit(start).cast("long"), "co2_g": F.lit(0).cast("long"), "rides": F.lit(0), "shown": F.lit(True)}
    merged = materialize(first.withColumns(state | {"new": F.lit(True)}), "choices")
    rides = 0
    while True:
        known, latest = merged.drop("new"), merged.filter("new")
        if latest.isEmpty():
            break
        rides += 1
        by_flight = F.col("by") == BY_FLIGHT
        changed = F.when(F.col("by") == AT_START, F.col("at")).otherwise(F.col("at") + CHANGE_SECONDS)
        on_foot = merged.filter(by_flight).select(F.col("lat2").alias("lat"), F.col("lon2").alias("lon"), (F.col("at") + AIRPORT_SECONDS).alias("ready"), "co2_g", "new")
        for_trains = merged.filter(~by_flight).select(*PLACE, changed.alias("ready"), "co2_g", "new").union(on_foot.join(near, ["lat", "lon"]).select(*PLACE, "ready", "co2_g", "new"))
        for_flights = latest.join(near, list(PLACE)).select(F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), (F.col("at") + AIRPORT_SECONDS).alias("ready"), "co2_g")
        arrivals = _train_rides(calls, for_trains).unionByName(_flight_rides(flights, for_flights))
        merged = materialize(_unbeaten(known, arrivals, rides), "choices")
    return known.filter("shown").select(*PLACE, (F.col("at") - start).alias("seconds"), "rides", "co2_g")
