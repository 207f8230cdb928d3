"""GTFS feeds to rail trip segments, and the cleaning chain that prepares them
for the rail star.

A segment is one trip from its first to its last stop call. Every step is a
DataFrame transformation keyed by ``feed_id`` and ``trip_id``; lookups against
derived tables (canonical names, canonical coordinates) are equi-joins that
Spark may broadcast once their measured size is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrolink.functions.geo import RAIL_FACTOR, haversine_km, point_in_range, point_valid_far, round4
from ferrolink.functions.text import blank_to_null, parse_int, upper_trim
from ferrolink.functions.times import night_by_time, normalize_time, parse_yyyymmdd
from ferrolink.plans import gtfs
from ferrolink.session import bounded_broadcast

# Route types a rail segment may have: the basic rail code and the railway range.
RAIL_ROUTE_TYPES = (2,) + tuple(range(100, 118))
MIN_SEGMENT_KM = 100

SEGMENT_COLUMNS = (
    "feed_id",
    "country",
    "operator",
    "trip_id",
    "route_id",
    "route_type",
    "departure_stop_id",
    "departure_time",
    "departure_station",
    "departure_lat",
    "departure_lon",
    "arrival_stop_id",
    "arrival_time",
    "arrival_station",
    "arrival_lat",
    "arrival_lon",
    "is_cross_border",
    "service_date",
)
# Kept beside the segment columns: the raw and normalised country of both end stops.
END_COUNTRY_COLUMNS = ("departure_country_raw", "arrival_country_raw", "departure_country", "arrival_country")

CLEAN_COLUMNS = (
    "feed_id",
    "country",
    "operator",
    "trip_id",
    "route_id",
    "route_type",
    "departure_stop_id",
    "departure_time",
    "departure_station",
    "departure_lat",
    "departure_lon",
    "arrival_stop_id",
    "arrival_time",
    "arrival_station",
    "arrival_lat",
    "arrival_lon",
    "is_cross_border",
    "is_night",
    "distance_km",
    "service_date",
    "load_ts",
)


def service_dates(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """One representative date per service: earliest added exception, else earliest start."""
    added = calendar_dates.filter(F.trim("exception_type") == "1").select(
        "feed_id", "service_id", parse_yyyymmdd("date").alias("d"), F.lit(1).alias("src")
    )
    every_exception = calendar_dates.select("feed_id", "service_id", F.lit(None).cast("date").alias("d"), F.lit(1).alias("src"))
    starts = calendar.select("feed_id", "service_id", parse_yyyymmdd("start_date").alias("d"), F.lit(2).alias("src"))
    pooled = added.unionByName(every_exception).unionByName(starts)
    agg = pooled.groupBy("feed_id", "service_id").agg(
        F.min(F.when(F.col("src") == 1, F.col("d"))).alias("added"),
        F.min(F.when(F.col("src") == 2, F.col("d"))).alias("started"),
    )
    sd = F.coalesce("added", "started")
    return agg.select("feed_id", "service_id", sd.alias("service_date"), F.date_format(sd, "yyyyMMdd").cast("int").alias("date_key"))


def valid_stops(resolved: DataFrame) -> DataFrame:
    """Resolved stops whose coordinates are usable: in range, non-zero, not near (0, 0)."""
    return resolved.filter(point_valid_far("stop_lat", "stop_lon"))


def _arrival_else_departure(arrival: str, departure: str) -> Column:
    return F.when(blank_to_null(arrival).isNotNull(), F.col(arrival)).otherwise(F.col(departure))


def clean_station_name(c) -> Column:
    """Trimmed, each word capitalised and the rest lower case."""
    return F.initcap(F.trim(c if isinstance(c, Column) else F.col(c)))


def rail_segments(
    routes: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    calendar: DataFrame,
    calendar_dates: DataFrame,
    catalog: DataFrame,
    accepted: DataFrame | None = None,
) -> DataFrame:
    """One segment per trip with endpoints, with the end stops' countries kept beside it."""
    if accepted is None:
        accepted = gtfs.core_feeds(routes, trips, stop_times, stops)
    accepted = gtfs.feed_list(accepted)
    base_trips = gtfs.unique_trips(trips.join(accepted, "feed_id", "left_semi"))
    ends = gtfs.trip_endpoints(stop_times.join(accepted, "feed_id", "left_semi"))
    route_types = (
        routes.groupBy("feed_id", "route_id")
        .agg(F.min("route_type").alias("route_type"))
    )
    usable = valid_stops(gtfs.resolve_parent_stops(stops))
    dates = service_dates(calendar, calendar_dates).select("feed_id", "service_id", "service_date")

    def side(prefix: str) -> DataFrame:
        return usable.select(
            "feed_id",
            F.col("stop_id").alias(f"{prefix}_stop_id"),
            F.col("stop_name").alias(f"_{prefix}_name"),
            F.col("stop_lat").alias(f"{prefix}_lat"),
            F.col("stop_lon").alias(f"{prefix}_lon"),
            F.col("stop_country").alias(f"{prefix}_country_raw"),
        )

    joined = (
        ends.join(base_trips, ["feed_id", "trip_id"])
        .join(route_types, ["feed_id", "route_id"], "left")
        .join(side("departure"), ["feed_id", "departure_stop_id"], "left")
        .join(side("arrival"), ["feed_id", "arrival_stop_id"], "left")
        .join(bounded_broadcast(gtfs.feed_countries(catalog)), "feed_id", "left")
        .join(dates, ["feed_id", "service_id"], "left")
    )
    dep_c = upper_trim("departure_country_raw")
    arr_c = upper_trim("arrival_country_raw")
    return joined.select(
        "feed_id",
        F.col("feed_country").alias("country"),
        F.col("feed_id").alias("operator"),
        "trip_id",
        "route_id",
        "route_type",
        "departure_stop_id",
        normalize_time(_arrival_else_departure("_first_arrival_raw", "departure_time_raw")).alias("departure_time"),
        clean_station_name("_departure_name").alias("departure_station"),
        "departure_lat",
        "departure_lon",
        "arrival_stop_id",
        normalize_time(_arrival_else_departure("arrival_time_raw", "_last_departure_raw")).alias("arrival_time"),
        clean_station_name("_arrival_name").alias("arrival_station"),
        "arrival_lat",
        "arrival_lon",
        F.coalesce(dep_c != arr_c, F.lit(False)).alias("is_cross_border"),
        "service_date",
        "departure_country_raw",
        "arrival_country_raw",
        dep_c.alias("departure_country"),
        arr_c.alias("arrival_country"),
    )


def segment_endpoints(segments: DataFrame) -> DataFrame:
    """Both ends of every segment as rows, with side, name and coordinates."""
    cols = ("station", "lat", "lon", "stop_id")
    both = F.array(
        *[
            F.struct(F.lit(side).alias("side"), *[F.col(f"{side}_{c}").alias(c) for c in cols])
            for side in ("departure", "arrival")
        ]
    )
    return segments.select("feed_id", "trip_id", "country", F.inline(both))


def canonical_station_names(segments: DataFrame) -> DataFrame:
    """Per 4-place coordinate, the name with most endpoint occurrences there.

    Ties go to the longest name, then the smallest in code-point order. Counting
    per (coordinate, name) first keeps a hot coordinate to a few rows per task.
    """
    ends = segment_endpoints(segments).select(
        round4("lat").alias("lat4"), round4("lon").alias("lon4"), F.trim("station").alias("name")
    ).filter(F.col("name").isNotNull() & F.col("lat4").isNotNull() & F.col("lon4").isNotNull())
    counted = ends.groupBy("lat4", "lon4", "name").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), (-F.length("name")).alias("neg_len"), F.col("name")))
    return counted.groupBy("lat4", "lon4").agg(
        best.alias("b"), F.count(F.lit(1)).alias("n_names"), F.sum("n").alias("n_endpoints")
    ).select("lat4", "lon4", F.col("b.name").alias("canonical_name"), "n_names", "n_endpoints")


def apply_canonical_names(segments: DataFrame, names: DataFrame) -> DataFrame:
    """Replace each end's name by the canonical name of its 4-place coordinate."""
    out = segments
    for side in ("departure", "arrival"):
        lookup = names.select(
            F.col("lat4").alias("_lat4"), F.col("lon4").alias("_lon4"), F.col("canonical_name").alias("_cn")
        )
        out = (
            out.withColumn("_lat4", round4(f"{side}_lat"))
            .withColumn("_lon4", round4(f"{side}_lon"))
            .join(lookup, ["_lat4", "_lon4"], "left")
            .withColumn(f"{side}_station", F.coalesce(F.col("_cn"), F.col(f"{side}_station")))
            .drop("_lat4", "_lon4", "_cn")
        )
    return out


def canonical_station_coords(segments_named: DataFrame) -> DataFrame:
    """Per trimmed name, the 4-place coordinate with most occurrences under it.

    Ties go to the coordinate seen more often on the departure side, then the
    smallest latitude, then the smallest longitude.
    """
    ends = segment_endpoints(segments_named).select(
        F.trim("station").alias("station_name"),
        round4("lat").alias("lat4"),
        round4("lon").alias("lon4"),
        (F.col("side") == "departure").cast("int").alias("dep"),
    ).filter(F.col("station_name").isNotNull() & F.col("lat4").isNotNull() & F.col("lon4").isNotNull())
    counted = ends.groupBy("station_name", "lat4", "lon4").agg(
        F.count(F.lit(1)).alias("n"), F.sum("dep").alias("n_dep")
    )
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), (-F.col("n_dep")).alias("neg_dep"), "lat4", "lon4"))
    return counted.groupBy("station_name").agg(best.alias("b"), F.sum("n").alias("n_endpoints")).select(
        "station_name", F.col("b.lat4").alias("lat4"), F.col("b.lon4").alias("lon4"), "n_endpoints"
    )


def apply_canonical_coords(segments: DataFrame, coords: DataFrame) -> DataFrame:
    """Replace each end's coordinates by the canonical coordinate of its name."""
    out = segments
    for side in ("departure", "arrival"):
        lookup = coords.select(
            F.col("station_name").alias("_name"), F.col("lat4").alias("_clat"), F.col("lon4").alias("_clon")
        )
        out = (
            out.withColumn("_name", F.trim(f"{side}_station"))
            .join(lookup, "_name", "left")
            .withColumn(f"{side}_lat", F.coalesce("_clat", f"{side}_lat"))
            .withColumn(f"{side}_lon", F.coalesce("_clon", f"{side}_lon"))
            .drop("_name", "_clat", "_clon")
        )
    return out


def canonicalize_stations(segments: DataFrame) -> DataFrame:
    """Names by coordinate, then coordinates by name, both learned from ``segments``."""
    named = apply_canonical_names(segments, canonical_station_names(segments))
    return apply_canonical_coords(named, canonical_station_coords(named))


def complete_times(segments: DataFrame) -> DataFrame:
    """Blank times become null; departure falls back to arrival; ids and times required."""
    dep = blank_to_null("departure_time")
    arr = blank_to_null("arrival_time")
    out = segments.withColumn("departure_time", F.coalesce(dep, arr)).withColumn("arrival_time", arr)
    need = ("departure_stop_id", "arrival_stop_id", "departure_time", "arrival_time")
    cond = F.lit(True)
    for c in need:
        cond = cond & F.col(c).isNotNull()
    return out.filter(cond)


def rail_distance_km(rail_factor: float = RAIL_FACTOR) -> Column:
    gc = haversine_km("departure_lat", "departure_lon", "arrival_lat", "arrival_lon")
    return F.round(gc * rail_factor).cast("int")


def dedupe_reverse_segments(segments: DataFrame) -> DataFrame:
    """One segment per country, operator and unordered pair of lower-cased names.

    The kept row is the one with the smallest (feed_id, trip_id), direction kept.
    """
    d = F.lower("departure_station")
    a = F.lower("arrival_station")
    keyed = segments.withColumn("_lo", F.least(d, a)).withColumn("_hi", F.greatest(d, a))
    # least/greatest skip nulls: a null name pairs with itself only.
    keyed = keyed.withColumn("_lo", F.when(d.isNull() | a.isNull(), F.lit(None)).otherwise(F.col("_lo")))
    keyed = keyed.withColumn("_hi", F.when(d.isNull() | a.isNull(), F.coalesce(d, a)).otherwise(F.col("_hi")))
    rest = [c for c in segments.columns if c not in ("feed_id", "trip_id")]
    best = F.min(F.struct("feed_id", "trip_id", *rest)).alias("s")
    return keyed.groupBy("country", "operator", "_lo", "_hi").agg(best).select("s.*")


def clean_segments_steps(
    segments: DataFrame, load_ts: dt.datetime | None = None, min_km: int = MIN_SEGMENT_KM
) -> DataFrame:
    """Cleaning steps before the reverse dedupe.

    Segments are already unique per (feed_id, trip_id), so the first dedupe (on
    trip, both stops and service date) keeps every row and needs no shuffle.
    """
    s = complete_times(segments)
    s = s.withColumn("is_night", night_by_time("departure_time"))
    s = s.filter(point_in_range("departure_lat", "departure_lon") & point_in_range("arrival_lat", "arrival_lon"))
    s = canonicalize_stations(s)
    s = s.withColumn("distance_km", rail_distance_km()).filter(F.col("distance_km") >= min_km)
    ts = load_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return s.withColumn("load_ts", F.lit(ts).cast("timestamp"))


def clean_segments(segments: DataFrame, load_ts: dt.datetime | None = None, min_km: int = MIN_SEGMENT_KM) -> DataFrame:
    """The whole cleaning chain; keeps the end-stop countries beside the segment columns."""
    keep = [c for c in END_COUNTRY_COLUMNS if c in segments.columns]
    steps = clean_segments_steps(segments, load_ts, min_km)
    return dedupe_reverse_segments(steps).select(*CLEAN_COLUMNS, *keep)


def drop_loop_trips(segments: DataFrame) -> DataFrame:
    """Segments that do not start and end at the same stop id, name or coordinates."""
    same_id = F.coalesce(F.col("departure_stop_id") == F.col("arrival_stop_id"), F.lit(False))
    same_name = F.coalesce(
        F.lower(F.trim("departure_station")) == F.lower(F.trim("arrival_station")), F.lit(False)
    )
    same_point = F.coalesce(
        (F.col("departure_lat") == F.col("arrival_lat")) & (F.col("departure_lon") == F.col("arrival_lon")),
        F.lit(False),
    )
    return segments.filter(~(same_id | same_name | same_point)).withColumn("is_loop", F.lit(False))


def filter_route_types(segments: DataFrame, allowed=RAIL_ROUTE_TYPES, allow_unknown: bool = True) -> DataFrame:
    """Keep segments whose integer route type is allowed; unknown types when ``allow_unknown``."""
    rt = parse_int("route_type")
    out = segments.withColumn("route_type_int", rt)
    allowed = tuple(allowed)
    if not allowed:
        return out
    cond = F.coalesce(F.col("route_type_int").isin(*allowed), F.lit(False))
    if allow_unknown:
        cond = cond | F.col("route_type_int").isNull()
    return out.filter(cond)


def normalize_selected_countries(segments: DataFrame, codes=("FR", "DE")) -> DataFrame:
    """Canonical names and coordinates for the chosen countries only; the rest unchanged."""
    chosen = [c.strip().upper() for c in codes]
    inside = F.coalesce(F.col("country").isin(*chosen), F.lit(False))
    picked = canonicalize_stations(segments.filter(inside))
    return picked.unionByName(segments.filter(~inside))
