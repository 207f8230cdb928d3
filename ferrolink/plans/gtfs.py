"""GTFS feeds to canonical origin-destination trips.

Every feed goes through one plan: ``feed_id`` is part of every join and
grouping key, so ids never match across feeds and no driver loop per feed is
needed. Heavy work happens once per trip (after endpoints are aggregated), not
once per stop call.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrolink.functions.text import country_or_default, parse_int, parse_number, upper_trim
from ferrolink.functions.transport import (
    AIR,
    AIR_ROUTE_TYPES,
    NIGHT_TRAIN_TYPE,
    TRAIN,
    TRAIN_ROUTE_TYPES,
    air_label,
    has_night_word,
    route_text,
    train_label,
)
from ferrolink.session import bounded_broadcast, materialize
from ferrolink.sources.tables import CORE_GTFS

def route_modes(routes: DataFrame, keep_measures: bool = False) -> DataFrame:
    """Train and air routes with label, integer train type and night hint.

    Types 2 and 100-117 are trains, 1100-1107 air services; any other or
    unreadable type drops the route. ``keep_measures`` also keeps the route's
    raw ``distance`` and ``emissions`` text, taken from the same row.
    """
    rt = parse_int("route_type")
    blob = route_text("route_short_name", "route_long_name", "route_desc")
    mode = F.when(rt.isin(*TRAIN_ROUTE_TYPES), F.lit(TRAIN)).when(rt.isin(*AIR_ROUTE_TYPES), F.lit(AIR))
    fields = ["transport_type", "specificite", "train_type", "night_hint"]
    measures = []
    if keep_measures:
        measures = [
            (F.col("distance") if "distance" in routes.columns else F.lit(None).cast("string")).alias("route_distance"),
            (F.col("emissions") if "emissions" in routes.columns else F.lit(None).cast("string")).alias(
                "route_emissions"
            ),
        ]
        fields += ["route_distance", "route_emissions"]
    classified = routes.select(
        "feed_id",
        "route_id",
        mode.alias("transport_type"),
        F.when(mode == TRAIN, train_label(blob)).otherwise(air_label(blob)).alias("specificite"),
        F.when(mode == TRAIN, rt).alias("train_type"),
        ((mode == TRAIN) & ((rt == NIGHT_TRAIN_TYPE) | has_night_word(blob))).alias("night_hint"),
        *measures,
    ).filter(F.col("transport_type").isNotNull())
    # A route id repeated inside a feed keeps one deterministic row.
    pick = F.min(F.struct(*fields)).alias("r")
    return classified.groupBy("feed_id", "route_id").agg(pick).select("feed_id", "route_id", "r.*")


def resolve_parent_stops(stops: DataFrame) -> DataFrame:
    """One row per stop; a parent station's non-null attributes override the child's.

    Stops that name no parent are looked up under their own id, where nothing is found:
    under one common null they would all meet in one task.
    """
    attrs = ("stop_name", "stop_lat", "stop_lon", "stop_country")
    one = (
        stops.groupBy("feed_id", "stop_id")
        .agg(F.min(F.struct(*attrs, "parent_station")).alias("s"))
        .select("feed_id", "stop_id", "s.*")
    )
    parents = one.select(
        "feed_id",
        F.col("stop_id").alias("_ref"),
        F.lit(True).alias("_named"),
        F.lit(True).alias("_found"),
        *[F.col(a).alias(f"_p_{a}") for a in attrs],
    )
    named = one.withColumn("_ref", F.coalesce("parent_station", "stop_id")).withColumn("_named", F.col("parent_station").isNotNull())
    joined = named.join(parents, ["feed_id", "_ref", "_named"], "left")
    name = F.coalesce("_p_stop_name", "stop_name")
    lat = F.coalesce("_p_stop_lat", "stop_lat")
    lon = F.coalesce("_p_stop_lon", "stop_lon")
    country = F.coalesce("_p_stop_country", "stop_country")
    return joined.select(
        "feed_id",
        "stop_id",
        name.alias("stop_name"),
        parse_number(lat).alias("stop_lat"),
        parse_number(lon).alias("stop_lon"),
        country.alias("stop_country"),
        F.coalesce(F.col("_found"), F.lit(False)).alias("has_parent"),
    )


def trip_endpoints(stop_times: DataFrame) -> DataFrame:
    """First and last call of each trip by numeric stop sequence.

    Ties on a sequence go to the smallest stop id, then departure time, then
    arrival time, nulls first. The rows are shuffled once, by trip; both
    aggregations then run inside that partitioning.
    """
    calls = stop_times.select(
        "feed_id",
        "trip_id",
        parse_int("stop_sequence").alias("seq"),
        "stop_id",
        "departure_time",
        "arrival_time",
    ).filter(F.col("seq").isNotNull())
    per_seq = (
        calls.repartition("feed_id", "trip_id")
        .groupBy("feed_id", "trip_id", "seq")
        .agg(F.min(F.struct("stop_id", "departure_time", "arrival_time")).alias("c"))
    )
    ends = per_seq.groupBy("feed_id", "trip_id").agg(
        F.min(F.struct(F.col("seq"), F.col("c"))).alias("first"),
        F.min(F.struct((-F.col("seq").cast("bigint")).alias("neg"), F.col("seq"), F.col("c"))).alias("last"),
        F.count(F.lit(1)).alias("n_calls"),
    )
    return ends.select(
        "feed_id",
        "trip_id",
        F.col("first.seq").alias("first_sequence"),
        F.col("last.seq").alias("last_sequence"),
        F.col("first.c.stop_id").alias("departure_stop_id"),
        F.col("last.c.stop_id").alias("arrival_stop_id"),
        F.col("first.c.departure_time").alias("departure_time_raw"),
        F.col("last.c.arrival_time").alias("arrival_time_raw"),
        F.col("first.c.arrival_time").alias("_first_arrival_raw"),
        F.col("last.c.departure_time").alias("_last_departure_raw"),
        "n_calls",
    )


def feed_countries(catalog: DataFrame) -> DataFrame:
    """Catalog country of each feed id, trimmed and upper-cased."""
    return catalog.select(
        F.col("id").alias("feed_id"), upper_trim("location_country_code").alias("feed_country")
    ).dropDuplicates(["feed_id"])


def feed_validation(
    routes: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    calendar: DataFrame,
    calendar_dates: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Per feed: row counts of the six GTFS tables and which core tables are missing."""
    counted = {
        "routes": routes,
        "trips": trips,
        "stop_times": stop_times,
        "stops": stops,
        "calendar": calendar,
        "calendar_dates": calendar_dates,
    }
    parts = [
        df.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n")).withColumn("t", F.lit(name))
        for name, df in counted.items()
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    wide = stacked.groupBy("feed_id").pivot("t", list(counted)).agg(F.first("n"))
    counts = {name: F.coalesce(F.col(name), F.lit(0)).cast("bigint") for name in counted}
    missing = F.filter(
        F.array(*[F.when(counts[n] == 0, F.lit(n)) for n in CORE_GTFS]), lambda x: x.isNotNull()
    )
    ids = catalog.select(F.col("id").alias("feed_id"), F.lit(True).alias("_cat")).dropDuplicates(["feed_id"])
    return (
        wide.join(ids, "feed_id", "left")
        .select(
            "feed_id",
            (F.size(missing) == 0).alias("accepted"),
            missing.alias("missing"),
            F.coalesce(F.col("_cat"), F.lit(False)).alias("in_catalog"),
            *[counts[n].alias(f"n_{n}") for n in counted],
        )
    )


def accepted_feeds(validation: DataFrame) -> DataFrame:
    return validation.filter("accepted").select("feed_id")


def core_feeds(routes: DataFrame, trips: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Feed ids that have rows in all four core GTFS tables."""
    tables = (routes, trips, stop_times, stops)
    marked = [df.select("feed_id", F.lit(1 << i).alias("has")) for i, df in enumerate(tables)]
    found = reduce(DataFrame.union, marked).groupBy("feed_id").agg(F.bit_or("has").alias("has"))
    return found.filter(F.col("has") == (1 << len(tables)) - 1).select("feed_id")


def feed_list(accepted: DataFrame) -> DataFrame:
    """The accepted feed ids, written once.

    Tables are filtered by it where they are read, and it is broadcast as long as it is small.
    A shuffle by feed would put a large feed's stop calls into one task.
    """
    return bounded_broadcast(materialize(accepted.select("feed_id").distinct(), "accepted_feeds"))


def unique_trips(trips: DataFrame) -> DataFrame:
    """One row per (feed_id, trip_id); exact repeats collapse, differing rows keep the smallest."""
    cols = [c for c in ("route_id", "service_id", "trip_short_name", "distance", "emissions") if c in trips.columns]
    return (
        trips.groupBy("feed_id", "trip_id")
        .agg(F.min(F.struct(*cols)).alias("t"))
        .select("feed_id", "trip_id", "t.*")
    )


def train_trips(routes: DataFrame, trips: DataFrame, accepted: DataFrame) -> DataFrame:
    """``feed_id`` and ``trip_id`` of all trains of ``accepted`` feeds."""
    rail = route_modes(routes).filter(F.col("transport_type") == TRAIN)
    known = unique_trips(trips).join(rail, ["feed_id", "route_id"], "left_semi")
    return known.join(accepted, "feed_id", "left_semi").select("feed_id", "trip_id")


def endpoint_stops(resolved: DataFrame, side: str) -> DataFrame:
    """Resolved stops renamed as the departure or arrival end of a trip."""
    return resolved.select(
        "feed_id",
        F.col("stop_id").alias(f"{side}_stop_id"),
        F.col("stop_name").alias(f"_{side}_name"),
        F.col("stop_lat").alias(f"{side}_lat"),
        F.col("stop_lon").alias(f"{side}_lon"),
        F.col("stop_country").alias(f"_{side}_country"),
    )


def canonical_trips(
    routes: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    catalog: DataFrame,
    accepted: DataFrame | None = None,
    force_night: bool | Column = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Origin-destination trips of every accepted feed.

    ``keep`` names columns of ``trip_endpoints`` to carry along, such as times.

    Where ``force_night`` holds (a condition on ``feed_id``, or for all feeds) every
    train is a night train, as those of workbook feeds are.
    """
    if accepted is None:
        accepted = core_feeds(routes, trips, stop_times, stops)
    accepted = feed_list(accepted)
    modes = route_modes(routes, keep_measures=True)
    kept_trips = unique_trips(trips.join(accepted, "feed_id", "left_semi")).join(modes, ["feed_id", "route_id"])
    # Written once: they first sort out the calls of buses, trams and the like, then get the ends.
    base_trips = materialize(kept_trips, "rail_air_trips")
    ends = trip_endpoints(stop_times.join(base_trips, ["feed_id", "trip_id"], "left_semi")).select(
        "feed_id", "trip_id", "departure_stop_id", "arrival_stop_id", *keep
    )
    resolved = resolve_parent_stops(stops)
    countries = bounded_broadcast(feed_countries(catalog))

    joined = (
        ends.join(base_trips, ["feed_id", "trip_id"])
        .join(endpoint_stops(resolved, "departure"), ["feed_id", "departure_stop_id"], "left")
        .join(endpoint_stops(resolved, "arrival"), ["feed_id", "arrival_stop_id"], "left")
        .join(countries, "feed_id", "left")
    )
    night = F.col("night_hint") | F.coalesce(has_night_word("trip_short_name"), F.lit(False))
    night = night | (F.lit(force_night) & (F.col("transport_type") == TRAIN))
    fc = F.col("feed_country")
    return joined.select(
        "feed_id",
        "trip_id",
        "transport_type",
        "specificite",
        "train_type",
        night.alias("is_night"),
        F.coalesce(parse_number("distance"), parse_number("route_distance")).alias("supplied_distance_km"),
        F.coalesce(parse_number("emissions"), parse_number("route_emissions")).alias("supplied_co2_kg"),
        "departure_stop_id",
        F.trim("_departure_name").alias("departure_station"),
        "departure_lat",
        "departure_lon",
        country_or_default("_departure_country", fc).alias("departure_country"),
        "arrival_stop_id",
        F.trim("_arrival_name").alias("arrival_station"),
        "arrival_lat",
        "arrival_lon",
        country_or_default("_arrival_country", fc).alias("arrival_country"),
        *keep,
    )
