"""Search, coverage and listing queries over the rail star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrolink.functions.text import ilike_contains
from ferrolink.plans.star_mart import StarMart
from ferrolink.plans.transport_queries import page, ratio


def star_segments_enriched(star: StarMart) -> DataFrame:
    """Fact rows with the attributes of all eight dimension lookups (nulls when unmatched)."""
    d = star.dims
    f = star.fact
    out = (
        f.join(d.country.select("country_key", "country_code"), "country_key", "left")
        .join(d.operator.select("operator_key", "operator_id", "operator_name"), "operator_key", "left")
        .join(d.route.select("route_key", "route_id"), "route_key", "left")
        .join(
            d.station.select(
                F.col("station_key").alias("departure_station_key"), F.col("station_name").alias("departure_station")
            ),
            "departure_station_key",
            "left",
        )
        .join(
            d.station.select(
                F.col("station_key").alias("arrival_station_key"), F.col("station_name").alias("arrival_station")
            ),
            "arrival_station_key",
            "left",
        )
        .join(
            d.time.select(F.col("time_key").alias("departure_time_key"), F.col("time_value").alias("departure_time")),
            "departure_time_key",
            "left",
        )
        .join(
            d.time.select(F.col("time_key").alias("arrival_time_key"), F.col("time_value").alias("arrival_time")),
            "arrival_time_key",
            "left",
        )
        .join(d.date.select("date_key", "date_value"), "date_key", "left")
    )
    return out


def star_search_trips(
    star: StarMart,
    night: bool | None = None,
    country: str | None = None,
    operator: str | None = None,
    dep: str | None = None,
    arr: str | None = None,
    limit: int = 100,
) -> DataFrame:
    df = star_segments_enriched(star)
    if night is not None:
        df = df.filter(F.col("is_night") == night)
    if country is not None:
        df = df.filter(F.col("country_code") == country.upper())
    if operator is not None:
        df = df.filter(ilike_contains("operator_id", operator) | ilike_contains("operator_name", operator))
    if dep is not None:
        df = df.filter(ilike_contains("departure_station", dep))
    if arr is not None:
        df = df.filter(ilike_contains("arrival_station", arr))
    cols = [
        "fact_trip_key",
        "country_code",
        "operator_id",
        "operator_name",
        "route_id",
        "departure_station",
        "arrival_station",
        "departure_time",
        "arrival_time",
        "date_value",
        "trip_business_id",
        "is_night",
        "is_cross_border",
        "distance_km",
    ]
    return page(df.select(*cols), ["fact_trip_key"], max(0, int(limit)))


STOP_COLUMNS = (
    "trip_stop_key",
    "stop_sequence",
    "stop_id",
    "stop_name",
    "stop_lat",
    "stop_lon",
    "arrival_time",
    "departure_time",
    "date_value",
)


def star_trip_stops(detail: DataFrame, trip: str, operator: str, country: str) -> DataFrame:
    """One trip's stops, all three arguments matched exactly, by date then sequence."""
    rows = detail.filter(
        (F.col("trip_id") == trip) & (F.col("operator_id") == operator) & (F.col("country_code") == country)
    )
    return rows.select(*STOP_COLUMNS).orderBy("date_value", "stop_sequence")


def star_trip_stops_of_first(detail: DataFrame) -> DataFrame:
    """The stops of the trip, operator and country of the detail row keyed 1."""
    first = detail.filter(F.col("trip_stop_key") == 1).select("trip_id", "operator_id", "country_code")
    rows = detail.join(first, ["trip_id", "operator_id", "country_code"], "left_semi")
    return rows.select(*STOP_COLUMNS).orderBy("date_value", "stop_sequence")


def star_coverage(star: StarMart) -> DataFrame:
    """Segments per EU, EFTA or candidate country, zeros included, most covered first."""
    counts = star.fact.groupBy("country_key").agg(F.count(F.lit(1)).alias("trips"))
    members = star.country.filter(
        (F.col("eu_member") == "T") | (F.col("efta_member") == "T") | (F.col("candidate_member") == "T")
    )
    return (
        members.join(counts, "country_key", "left")
        .select("country_code", "country_name_en", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))
        .orderBy(F.col("trips").desc(), "country_code")
    )


def star_countries(star: StarMart) -> DataFrame:
    used = star.fact.select("country_key").filter(F.col("country_key").isNotNull()).distinct()
    return (
        star.country.join(used, "country_key", "left_semi")
        .select("country_key", "country_code", "country_name_en", "country_name_fr")
        .orderBy(F.col("country_name_en").asc_nulls_last(), "country_code")
    )


def star_operators(star: StarMart) -> DataFrame:
    return star.operator.orderBy(F.col("operator_name").asc_nulls_last(), "operator_id")


def star_stations(star: StarMart, country: str | None = None, name: str | None = None, limit: int = 5000) -> DataFrame:
    df = star.station
    if country is not None:
        df = df.filter(F.col("country_code") == country.upper())
    if name is not None:
        df = df.filter(ilike_contains("station_name", name))
    return page(df, [F.col("station_name").asc_nulls_last(), "station_key"], max(0, int(limit)))


def star_coverage_stats(star: StarMart) -> DataFrame:
    stats = star.fact.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce("is_night", F.lit(False))).alias("night"),
        F.count_if(F.coalesce("is_cross_border", F.lit(False))).alias("cross_border"),
    )
    return stats.select(
        "total",
        "night",
        "cross_border",
        ratio("night", "total").alias("night_ratio"),
        ratio("cross_border", "total").alias("cross_border_ratio"),
    )
