"""Rail star jobs: feeds to segments, cleaned segments, dimensions, fact and queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ferrolink.plans import segments as sg
from ferrolink.plans import star_mart as sm
from ferrolink.plans import star_queries as sq
from ferrolink.session import materialize
from ferrolink.sources.tables import Tables


def _segments_full(t: Tables) -> DataFrame:
    return sg.rail_segments(t.routes, t.trips, t.stop_times, t.stops, t.calendar, t.calendar_dates, t.catalog)


def rail_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segments_full(Tables(spark, tables_dir)).select(*sg.SEGMENT_COLUMNS)


def service_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sg.service_dates(t.calendar, t.calendar_dates)


def canonical_station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sg.canonical_station_names(_segments_full(Tables(spark, tables_dir)))


def canonical_station_coords(spark: SparkSession, tables_dir: str) -> DataFrame:
    segs = staged_segments(Tables(spark, tables_dir))
    named = sg.apply_canonical_names(segs, sg.canonical_station_names(segs))
    return sg.canonical_station_coords(named)


def dedupe_reverse_segments(spark: SparkSession, tables_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    steps = sg.clean_segments_steps(staged_segments(Tables(spark, tables_dir)), load_ts)
    return sg.dedupe_reverse_segments(steps).select(
        "feed_id", "trip_id", "country", "operator", "departure_station", "arrival_station", "distance_km"
    )


def staged_segments(t: Tables) -> DataFrame:
    """Rail segments written once as a staging table; cleaning reads them several times."""
    return materialize(_segments_full(t), "segments")


def cleaned_segments(t: Tables, load_ts: dt.datetime | None = None) -> DataFrame:
    """Cleaned segments, written once so the dimension and fact builds share them."""
    return materialize(sg.clean_segments(staged_segments(t), load_ts), "clean_segments")


def clean_segments(spark: SparkSession, tables_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    return cleaned_segments(Tables(spark, tables_dir), load_ts).select(*sg.CLEAN_COLUMNS)


def star_mart(spark: SparkSession, tables_dir: str, load_ts: dt.datetime | None = None, use_country_list: bool = True) -> sm.StarMart:
    t = Tables(spark, tables_dir)
    ts = load_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return sm.StarMart(
        segments=cleaned_segments(t, ts),
        countries=t.countries if use_country_list else None,
        night_operators=t.night_operators,
        load_date=ts.date(),
    )


def dim_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.dim_country(Tables(spark, tables_dir).countries)


def dim_country_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_mart(spark, tables_dir, use_country_list=False).country


def night_operator_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.night_operator_list(Tables(spark, tables_dir).night_operators)


def country_code_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    values = sm.segment_country_values(_segments_full(t))
    return sm.country_code_mapping(values, sm.dim_country(t.countries))


def dim_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_mart(spark, tables_dir).operator


def dim_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_mart(spark, tables_dir).station


def dim_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_mart(spark, tables_dir).route


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_mart(spark, tables_dir).time


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_mart(spark, tables_dir).date


def fact_trip_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_mart(spark, tables_dir).fact


def trip_stop_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sm.trip_stop_detail(t.trips, t.stop_times, t.stops, t.calendar, t.calendar_dates, t.catalog)


def star_search_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.star_search_trips(star_mart(spark, tables_dir))


def star_trip_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.star_trip_stops_of_first(trip_stop_detail(spark, tables_dir))


def star_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.star_coverage(star_mart(spark, tables_dir))


def star_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.star_countries(star_mart(spark, tables_dir))


def star_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.star_operators(star_mart(spark, tables_dir))


def star_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.star_stations(star_mart(spark, tables_dir))


def star_coverage_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.star_coverage_stats(star_mart(spark, tables_dir))


def normalize_selected_countries(spark: SparkSession, tables_dir: str, codes=("FR", "DE")) -> DataFrame:
    out = sg.normalize_selected_countries(staged_segments(Tables(spark, tables_dir)), codes)
    return out.select(
        "feed_id", "trip_id", "country", "departure_station", "departure_lat", "departure_lon",
        "arrival_station", "arrival_lat", "arrival_lon",
    )


def drop_loop_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = sg.drop_loop_trips(_segments_full(Tables(spark, tables_dir)))
    return out.select(
        "feed_id", "trip_id", "departure_stop_id", "arrival_stop_id", "departure_station", "arrival_station", "is_loop"
    )


def route_type_filter(spark: SparkSession, tables_dir: str, allowed=sg.RAIL_ROUTE_TYPES, allow_unknown: bool = True) -> DataFrame:
    out = sg.filter_route_types(_segments_full(Tables(spark, tables_dir)), allowed, allow_unknown)
    return out.select("feed_id", "trip_id", out["route_type_int"].alias("route_type"))
