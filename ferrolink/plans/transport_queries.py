"""Search, listing and coverage queries over the transport mart.

Each function takes a built :class:`TransportMart` and optional filters, and
returns a DataFrame. Filters are joined by AND; country arguments are
upper-cased; name filters are case-insensitive ``%value%`` patterns in which a
user's ``%`` and ``_`` stay wildcards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrolink.functions.text import blank_to_null, contains_any, ilike_contains
from ferrolink.plans.transport_mart import TransportMart

# Largest page sizes a caller may ask for.
JOURNEY_LIMIT_MAX = 10_000
TRIPS_LIMIT_MAX = 20_000
# Service kinds of the trip search and the label substrings that select them.
TRIP_KINDS = {
    "tgv": ("tgv", "inoui"),
    "rer": ("rer",),
    "intercite": ("intercite", "intercité", "intercity"),
}
NIGHT_TRAIN_TYPE = 105


def _cap(limit: int, most: int) -> int:
    return max(0, min(int(limit), most))


def page(df: DataFrame, order, limit: int, offset: int = 0) -> DataFrame:
    """Ordered page of ``limit`` rows after ``offset`` rows."""
    out = df.orderBy(*order)
    if offset:
        out = out.offset(offset)
    return out.limit(limit)


def cross_border(a: str, b: str):
    """Both countries known and different, case ignored."""
    return F.coalesce(F.upper(F.col(a)) != F.upper(F.col(b)), F.lit(False))


def search_journeys(
    mart: TransportMart,
    mode: str | None = None,
    label: str | None = None,
    train_type: int | None = None,
    night: bool | None = None,
    country: str | None = None,
    dep: str | None = None,
    arr: str | None = None,
    min_km: float | None = None,
    max_km: float | None = None,
    limit: int = 1000,
    offset: int = 0,
) -> DataFrame:
    """Trips with vehicle and both stations, filtered, by trip id."""
    df = mart.enriched()
    if mode is not None:
        df = df.filter(F.col("type_transport") == mode)
    if label is not None:
        df = df.filter(F.col("specificite") == label)
    if train_type is not None:
        df = df.filter(F.col("train_type") == train_type)
    if night is not None:
        df = df.filter(F.col("is_night") == night)
    if country is not None:
        c = country.upper()
        df = df.filter((F.col("departure_country") == c) | (F.col("arrival_country") == c))
    if dep is not None:
        df = df.filter(ilike_contains("departure_station", dep))
    if arr is not None:
        df = df.filter(ilike_contains("arrival_station", arr))
    if min_km is not None:
        df = df.filter(F.col("distance_km") >= min_km)
    if max_km is not None:
        df = df.filter(F.col("distance_km") <= max_km)
    cols = [
        "trajet_id",
        "type_transport",
        "specificite",
        "train_type",
        "is_night",
        "departure_station",
        "departure_country",
        "arrival_station",
        "arrival_country",
        "distance_km",
        "co2_kg",
    ]
    return page(df.select(*cols), ["trajet_id"], _cap(limit, JOURNEY_LIMIT_MAX), offset)


def search_trips(
    mart: TransportMart,
    mode: str | None = None,
    night: bool | None = None,
    country: str | None = None,
    operator: str | None = None,
    kind: str | None = None,
    dep: str | None = None,
    arr: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Trips with operator and cross-border flag; an unknown kind is ignored."""
    df = mart.enriched().withColumn("operator", F.coalesce(F.col("specificite"), F.col("type_transport")))
    if mode is not None:
        df = df.filter(F.col("type_transport") == mode)
    if night is not None:
        df = df.filter(F.col("is_night") == night)
    if country is not None:
        c = country.upper()
        df = df.filter((F.col("departure_country") == c) | (F.col("arrival_country") == c))
    if operator is not None:
        df = df.filter(ilike_contains("operator", operator))
    if kind is not None and kind.lower() in TRIP_KINDS:
        df = df.filter(contains_any(F.col("specificite"), TRIP_KINDS[kind.lower()]))
    if dep is not None:
        df = df.filter(ilike_contains("departure_station", dep))
    if arr is not None:
        df = df.filter(ilike_contains("arrival_station", arr))
    out = df.select(
        "trajet_id",
        "operator",
        "type_transport",
        "is_night",
        "departure_station",
        "arrival_station",
        "departure_country",
        "arrival_country",
        cross_border("departure_country", "arrival_country").alias("is_cross_border"),
        F.lit(None).cast("string").alias("departure_time"),
        F.lit(None).cast("string").alias("arrival_time"),
        F.lit(None).cast("string").alias("route_id"),
        "distance_km",
    )
    return page(out, ["trajet_id"], _cap(limit, TRIPS_LIMIT_MAX))


def list_vehicles(
    mart: TransportMart,
    mode: str | None = None,
    label: str | None = None,
    train_type: int | None = None,
    limit: int = 5000,
) -> DataFrame:
    df = mart.vehicles
    if mode is not None:
        df = df.filter(F.col("type_transport") == mode)
    if label is not None:
        df = df.filter(F.col("specificite") == label)
    if train_type is not None:
        df = df.filter(F.col("train_type") == train_type)
    return page(df, ["vehicule_id"], limit)


def served_stations(mart: TransportMart, mode: str) -> DataFrame:
    """Station ids that end at least one trip of ``mode``."""
    trips = mart.trips.join(mart.vehicles.filter(F.col("type_transport") == mode), "vehicule_id", "left_semi")
    ends = trips.select(F.explode(F.array("departure_station_id", "arrival_station_id")).alias("station_id"))
    return ends.distinct()


def list_stations(
    mart: TransportMart,
    country: str | None = None,
    name: str | None = None,
    mode: str | None = None,
    limit: int = 5000,
) -> DataFrame:
    df = mart.stations
    if country is not None:
        df = df.filter(F.col("pays") == country.upper())
    if name is not None:
        df = df.filter(ilike_contains("station_name", name))
    if mode is not None:
        df = df.join(served_stations(mart, mode), "station_id", "left_semi")
    cols = ["station_id", "stop_id", "station_name", "latitude", "longitude", "pays"]
    return page(df.select(*cols), [F.col("station_name").asc_nulls_last(), "station_id"], limit)


def country_display_names(countries: DataFrame) -> DataFrame:
    """Code to English display name; ``UK`` reads as GB and ``EL`` as GR.

    A name written all in upper or all in lower case is title-cased.
    """
    code = F.upper(F.trim("cntr_id"))
    code = F.when(code == "UK", "GB").when(code == "EL", "GR").otherwise(code)
    name = F.trim("name_engl")
    single_case = (name == F.upper(name)) | (name == F.lower(name))
    shown = F.when(single_case, F.initcap(name)).otherwise(name)
    return (
        countries.select(code.alias("code"), shown.alias("name"))
        .groupBy("code")
        .agg(F.min("name").alias("name"))
    )


def list_countries(mart: TransportMart, countries: DataFrame) -> DataFrame:
    codes = mart.stations.select(blank_to_null("pays").alias("code")).filter(F.col("code").isNotNull()).distinct()
    names = F.broadcast(country_display_names(countries))
    return (
        codes.join(names, "code", "left")
        .select("code", F.coalesce("name", "code").alias("name"))
        .orderBy("code")
    )


def list_operators(mart: TransportMart, mode: str | None = None) -> DataFrame:
    v = mart.vehicles
    if mode is not None:
        v = v.filter(F.col("type_transport") == mode)
    operator = F.when(blank_to_null("specificite").isNotNull(), F.col("specificite")).otherwise(
        F.col("type_transport")
    )
    return (
        v.groupBy(operator.alias("operator"), "type_transport")
        .agg(
            F.coalesce(F.bool_or(F.col("train_type") == NIGHT_TRAIN_TYPE), F.lit(False)).alias("is_night"),
            F.count(F.lit(1)).alias("n_vehicles"),
        )
        .orderBy("operator", "type_transport")
    )


def country_coverage(mart: TransportMart, mode: str | None = None) -> DataFrame:
    """Distinct trips touching each country; a domestic trip counts once."""
    trips = mart.enriched(mode)
    countries = F.array_distinct(
        F.filter(F.array("departure_country", "arrival_country"), lambda c: c.isNotNull())
    )
    per_country = trips.select("trajet_id", F.explode(countries).alias("country"))
    return (
        per_country.groupBy("country")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("trips").desc(), "country")
    )


def ratio(part: str, total: str):
    return F.coalesce(F.round(F.try_divide(F.col(part).cast("double"), F.col(total)), 4), F.lit(0.0))


def coverage_stats(mart: TransportMart, mode: str | None = None) -> DataFrame:
    trips = mart.enriched(mode)
    stats = trips.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce(F.col("is_night"), F.lit(False))).alias("night"),
        F.count_if(cross_border("departure_country", "arrival_country")).alias("cross_border"),
    )
    return stats.select(
        "total",
        "night",
        "cross_border",
        ratio("night", "total").alias("night_ratio"),
        ratio("cross_border", "total").alias("cross_border_ratio"),
    )


def mart_totals(mart: TransportMart) -> DataFrame:
    """Row counts of the three mart tables and the number of night trips, as one row."""
    parts = (
        mart.trips.select(F.lit("trips").alias("t"), F.coalesce("is_night", F.lit(False)).alias("night")),
        mart.vehicles.select(F.lit("vehicles").alias("t"), F.lit(False).alias("night")),
        mart.stations.select(F.lit("stations").alias("t"), F.lit(False).alias("night")),
    )
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.agg(
        F.count_if(F.col("t") == "trips").alias("trips"),
        F.count_if(F.col("t") == "vehicles").alias("vehicles"),
        F.count_if(F.col("t") == "stations").alias("stations"),
        F.count_if((F.col("t") == "trips") & F.col("night")).alias("night_trips"),
    )
