"""Trains and flights that actually run: daily traffic, and flights that trains could replace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrolink.functions.geo import haversine_km, point_in_range
from ferrolink.functions.text import blank_to_null, parse_int
from ferrolink.functions.times import parse_yyyymmdd, utc_day
from ferrolink.functions.transport import CO2_AIR_PER_KM, TRAIN
from ferrolink.operators.keys import asc, with_dense_key
from ferrolink.plans import gtfs
from ferrolink.session import materialize

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
# Stops this near an airport serve the same travellers.
AIRPORT_REACH_KM = 50.0
# A little less than the kilometres of one degree of latitude, so that cells never miss a stop.
DEGREE_KM = 111.0
# Widths of search cells; each divides the full circle.
CELL_DEGREES = (1, 2, 4, 8, 20, 40, 90, 180)


def service_days(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Every day on which a service runs: ``feed_id``, ``service_id``, ``day``.

    An added day (exception type 1) always runs; a day of the weekly pattern runs
    unless an exception of type 2 removes it. Rows without readable dates count
    for nothing.
    """
    exceptions = calendar_dates.select(
        "feed_id", "service_id", parse_yyyymmdd("date").alias("day"), F.trim("exception_type").alias("kind")
    ).filter("day IS NOT NULL")
    added = exceptions.filter("kind = '1'").drop("kind")
    removed = exceptions.filter("kind = '2'").drop("kind")
    period = calendar.select(
        "feed_id",
        "service_id",
        F.array(*[F.coalesce(F.trim(d) == "1", F.lit(False)) for d in WEEKDAYS]).alias("runs"),
        parse_yyyymmdd("start_date").alias("first"),
        parse_yyyymmdd("end_date").alias("last"),
    ).filter("first <= last")
    weekly = (
        period.withColumn("day", F.explode(F.sequence("first", "last")))
        .filter(F.get("runs", F.weekday("day")))
        .select("feed_id", "service_id", "day")
    )
    return weekly.join(removed, ["feed_id", "service_id", "day"], "left_anti").union(added).distinct()


def trip_services(trips: DataFrame) -> DataFrame:
    """``services`` of each trip, over all its rows."""
    return trips.groupBy("feed_id", "trip_id").agg(F.array_sort(F.collect_set("service_id")).alias("services"))


def on_days(rows: DataFrame, calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """``rows`` (with ``feed_id`` and ``services``) once for each ``day`` on which one of their services runs.

    Days are looked up for each set of services, not for each train. The days of all services
    are many more than the calendar has rows, from which Spark would take them to be few
    enough to be sent whole to the driver and to every task; so they are always sorted and merged.
    """
    rows = materialize(rows, "rows_by_services")
    days = (
        rows.select("feed_id", "services")
        .distinct()
        .withColumn("service_id", F.explode("services"))
        .join(service_days(calendar, calendar_dates).hint("merge"), ["feed_id", "service_id"])
        .select("feed_id", "services", "day")
        .distinct()
    )
    return rows.join(days, ["feed_id", "services"])


def daily_rail_air_traffic(
    canonical: DataFrame, trips: DataFrame, calendar: DataFrame, calendar_dates: DataFrame, flights: DataFrame
) -> DataFrame:
    """Trains running and flights leaving per day and departure country.

    ``canonical`` has the canonical GTFS trips, ``flights`` the flight-list trips
    with ``filed_off_block_time``. Trains with the same services are counted before
    the days come in, so a long timetable is not multiplied by its days.
    """
    trains = (
        canonical.filter(F.col("transport_type") == TRAIN)
        .join(trip_services(trips), ["feed_id", "trip_id"])
        .groupBy("feed_id", "services", "departure_country")
        .agg(F.count(F.lit(1)).alias("trains"), F.count_if("is_night").alias("night_trains"))
    )
    by_train = on_days(trains, calendar, calendar_dates).select("day", "departure_country", "trains", "night_trains", F.lit(0).alias("flights"))
    by_flight = flights.select(
        utc_day("filed_off_block_time").alias("day"), "departure_country", F.lit(0).alias("trains"), F.lit(0).alias("night_trains"), F.lit(1).alias("flights")
    )
    return by_train.union(by_flight).groupBy("day", "departure_country").agg(*[F.sum(c).alias(c) for c in ("trains", "night_trains", "flights")])


def clock_minutes(first: str, second: str) -> Column:
    """Minutes after midnight of a time text, of ``second`` where ``first`` is blank.

    Hours past 24 stay. Anything but ``H:MM`` or ``H:MM:SS`` is null.
    """
    text = F.trim(F.coalesce(blank_to_null(first), F.col(second)))
    part = lambda i: F.get(F.split(text, ":"), i).try_cast("int")
    minutes = part(0) * 60.0 + part(1) + F.coalesce(part(2), F.lit(0)) / 60.0
    return F.when(text.rlike(r"^[0-9]{1,4}:[0-9]{2}(:[0-9]{2})?$"), minutes)


def within_reach(points: DataFrame, lat: str, lon: str, centres: DataFrame, reach_km: float = AIRPORT_REACH_KM) -> DataFrame:
    """``points`` with every one of ``centres`` (``lat``, ``lon``) that lies within reach.

    Centres are put into all cells that their surroundings touch, so each point only meets
    the centres of its own cell. Cells are a degree wide, or as wide as the reach if that is
    more, and go on across the date line. Surroundings that hold a pole touch all longitudes.
    """
    width = next(w for w in CELL_DEGREES if w >= reach_km / DEGREE_KM or w == CELL_DEGREES[-1])
    lat_reach = F.lit(reach_km / DEGREE_KM)
    pole = F.abs("lat") + lat_reach >= 89
    lon_reach = F.when(pole, 180.0).otherwise(F.least(F.degrees(F.asin(F.least(F.sin(F.radians(lat_reach)) / F.cos(F.radians("lat")), F.lit(1.0)))) * 1.01, F.lit(180.0)))
    span = lambda c, reach: F.sequence(F.floor((F.col(c) - reach) / width), F.floor((F.col(c) + reach) / width))
    around = lambda cell: F.pmod(cell, F.lit(360 // width))
    spread = centres.withColumn("cell_lat", F.explode(span("lat", lat_reach))).withColumn(
        "cell_lon", F.explode(F.array_distinct(F.transform(span("lon", lon_reach), around)))
    )
    placed = points.withColumn("cell_lat", F.floor(F.col(lat) / width)).withColumn("cell_lon", around(F.floor(F.col(lon) / width)))
    near = haversine_km(lat, lon, "lat", "lon") <= reach_km
    return placed.join(spread, ["cell_lat", "cell_lon"]).filter(near).drop("cell_lat", "cell_lon")


def stops_near_airports(stops: DataFrame, airports: DataFrame) -> DataFrame:
    """``feed_id``, ``stop_id`` and ``code`` of every airport within reach of a stop."""
    placed = stops.filter(point_in_range("stop_lat", "stop_lon")).select("feed_id", "stop_id", "stop_lat", "stop_lon")
    return within_reach(placed, "stop_lat", "stop_lon", airports).select("feed_id", "stop_id", "code")


def train_patterns(calls: DataFrame) -> DataFrame:
    """Trains (``calls``: one sorted list for each) that visit the same areas at the same sequence numbers, counted as one row."""
    visits = F.array_distinct(F.transform("calls", lambda c: F.struct(c["seq"].alias("seq"), c["area"].alias("area"))))
    counted = calls.groupBy(visits.alias("visits")).agg(F.count(F.lit(1)).alias("trains"))
    return materialize(counted.withColumn("pattern", F.monotonically_increasing_id()), "train_patterns")


def linking_trains(patterns: DataFrame, areas: DataFrame) -> DataFrame:
    """Number of trains that call near one airport and later near another.

    A train does so exactly if its first call near the one comes before its last near the
    other, so pairs of calls are not needed.
    """
    met = (
        patterns.select("pattern", "trains", F.inline("visits"))
        .join(areas, "area")
        .select("pattern", "trains", "seq", F.explode("codes").alias("code"))
        .groupBy("pattern", "trains", "code")
        .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    )
    airports = F.collect_list(F.struct("code", "first_seq", "last_seq")).alias("airports")
    pairs = met.groupBy("pattern", "trains").agg(airports).select("trains", F.explode("airports").alias("a"), "airports").select("trains", "a", F.explode("airports").alias("b"))
    return (
        pairs.filter("a.first_seq < b.last_seq AND a.code != b.code")
        .groupBy(F.col("a.code").alias("departure_code"), F.col("b.code").alias("arrival_code"))
        .agg(F.sum("trains").alias("trains"))
    )


def fastest_rides(calls: DataFrame, areas: DataFrame) -> DataFrame:
    """Least minutes by direct train between two airports' surroundings, first found between areas."""
    rides = calls.select(F.explode("calls").alias("a"), "calls").select("a", F.explode("calls").alias("b")).filter("a.seq < b.seq AND b.comes >= a.leaves")
    between = rides.groupBy(F.col("a.area").alias("from_area"), F.col("b.area").alias("to_area")).agg(F.min(F.col("b.comes") - F.col("a.leaves")).alias("minutes"))
    side = lambda area, codes: areas.select(F.col("area").alias(area), F.col("codes").alias(codes))
    return (
        between.join(side("from_area", "from_codes"), "from_area")
        .join(side("to_area", "to_codes"), "to_area")
        .select("minutes", "to_codes", F.explode("from_codes").alias("departure_code"))
        .select("minutes", "departure_code", F.explode("to_codes").alias("arrival_code"))
        .groupBy("departure_code", "arrival_code")
        .agg(F.min("minutes").alias("fastest_minutes"))
    )


def replaceable_flights(
    flights: DataFrame, routes: DataFrame, trips: DataFrame, stop_times: DataFrame, resolved_stops: DataFrame
) -> DataFrame:
    """Per air route its flights and CO2, and the direct trains between both surroundings.

    Stops near the same airports form one area. Calls are compared by area, and only the
    results for areas are carried over to their airports, so a call is never repeated for
    every airport near it.
    """
    ends = [F.first(c).alias(c) for c in ("departure_lat", "departure_lon", "arrival_lat", "arrival_lon")]
    air = materialize(flights.filter("departure_code != arrival_code").groupBy("departure_code", "arrival_code").agg(F.count(F.lit(1)).alias("flights"), *ends), "air_routes")
    sides = [air.select(F.col(f"{s}_code").alias("code"), F.col(f"{s}_lat").alias("lat"), F.col(f"{s}_lon").alias("lon")) for s in ("departure", "arrival")]
    near = stops_near_airports(resolved_stops, sides[0].union(sides[1]).dropDuplicates(["code"]))
    near = materialize(near.groupBy("feed_id", "stop_id").agg(F.array_sort(F.collect_set("code")).alias("codes")), "stops_near_airports")
    areas = materialize(with_dense_key(near.select("codes").distinct(), "area", asc("codes")), "areas")

    trains = gtfs.unique_trips(trips).join(gtfs.route_modes(routes).filter(F.col("transport_type") == TRAIN), ["feed_id", "route_id"], "left_semi")
    call = F.struct("seq", "area", "leaves", "comes")
    calls = (
        stop_times.select(
            "feed_id",
            "trip_id",
            "stop_id",
            parse_int("stop_sequence").alias("seq"),
            clock_minutes("departure_time", "arrival_time").alias("leaves"),
            clock_minutes("arrival_time", "departure_time").alias("comes"),
        )
        .filter("seq IS NOT NULL")
        .join(near.join(areas, "codes").drop("codes"), ["feed_id", "stop_id"])
        .join(trains.select("feed_id", "trip_id"), ["feed_id", "trip_id"], "left_semi")
        .groupBy("feed_id", "trip_id")
        .agg(F.array_sort(F.collect_set(call)).alias("calls"))
        .filter(F.size("calls") > 1)
    )
    calls = materialize(calls.select("calls"), "calls_near_airports")
    km = haversine_km("departure_lat", "departure_lon", "arrival_lat", "arrival_lon")
    return (
        air.withColumn("distance_km", km)
        .join(linking_trains(train_patterns(calls), areas), ["departure_code", "arrival_code"], "left")
        .join(fastest_rides(calls, areas), ["departure_code", "arrival_code"], "left")
        .select(
            "departure_code",
            "arrival_code",
            "flights",
            "distance_km",
            (F.col("flights") * F.col("distance_km") * CO2_AIR_PER_KM).alias("co2_kg"),
            F.coalesce("trains", F.lit(0)).alias("trains"),
            "fastest_minutes",
        )
    )
