"""Report jobs: flows and CO2, catalog selection, data quality and integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferrolink.jobs import star as star_jobs
from ferrolink.jobs import transport as transport_jobs
from ferrolink.plans import analysis, catalog, flights, gtfs, quality, stations, timetable
from ferrolink.plans import transport_mart as tm
from ferrolink.session import materialize, run_folder
from ferrolink.sinks import files
from ferrolink.sources.tables import Tables


def country_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.country_pair_flows(transport_jobs.filtered_trips(spark, tables_dir))


def rail_air_co2_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.rail_air_co2_comparison(transport_jobs.transport_mart(spark, tables_dir))


def night_network_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.night_network_summary(transport_jobs.filtered_trips(spark, tables_dir))


def cross_border_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.cross_border_links(star_jobs.cleaned_segments(Tables(spark, tables_dir)))


def approx_distinct_stations_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.approx_distinct_stations_per_country(transport_jobs.filtered_trips(spark, tables_dir))


def approx_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.approx_distance_quantiles(transport_jobs.filtered_trips(spark, tables_dir))


def approx_busiest_station_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.busiest_station_pairs(transport_jobs.filtered_trips(spark, tables_dir))


def catalog_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.catalog_candidates(Tables(spark, tables_dir).catalog)


def rank_rail_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = Tables(spark, tables_dir).catalog
    return catalog.rank_rail_feeds(cat, catalog.catalog_candidates(cat))


def first_feeds_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.first_feeds_per_country(catalog.catalog_candidates(Tables(spark, tables_dir).catalog))


def ignore_list(t: Tables, existing: DataFrame | None = None, reset: bool = False) -> DataFrame:
    canonical = gtfs.canonical_trips(t.routes, t.trips, t.stop_times, t.stops, t.catalog)
    return catalog.update_ignore_list(t.catalog, canonical, existing, reset)


def update_ignore_list(spark: SparkSession, tables_dir: str, path: str | None = None, reset: bool = False) -> DataFrame:
    """Add feeds that yield no trips to the ignore list file and rewrite it as a sorted set."""
    t = Tables(spark, tables_dir)
    path = path or f"{run_folder(spark, 'ignore')}/ignore_list"
    existing = catalog.read_ignore_list(spark, path) if files.path_exists(spark, path) else None
    urls = materialize(ignore_list(t, existing, reset), "ignore_list")
    catalog.write_ignore_list(urls, path)
    return catalog.read_ignore_list(spark, path)


def feed_selection(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """First three usable catalog feeds per target country, minus the ignore list; manifest written."""
    t = Tables(spark, tables_dir)
    out = out_root or run_folder(spark, "feed_selection")
    list_path = f"{out}/ignore_list"
    catalog.write_ignore_list(materialize(ignore_list(t), "ignore_list"), list_path)
    ignored = catalog.read_ignore_list(spark, list_path)
    candidates = catalog.without_ignored(catalog.catalog_candidates(t.catalog), ignored)
    selected = catalog.first_feeds_per_country(candidates, k=3)
    selected.write.mode("overwrite").parquet(f"{out}/manifest")
    return spark.read.parquet(f"{out}/manifest")


def feed_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    extracted = materialize(tm.union_sources(*transport_jobs.extracted_trips(t)), "extracted_trips")
    kept = tm.measure_trips(extracted)
    return quality.feed_yield(extracted, kept, gtfs.feed_countries(t.catalog))


def drop_reason_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.drop_reason_stats(star_jobs.staged_segments(Tables(spark, tables_dir)))


def invalid_coordinates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_coordinates_report(gtfs.resolve_parent_stops(Tables(spark, tables_dir).stops))


def stop_country_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.stop_country_check(gtfs.resolve_parent_stops(t.stops), gtfs.feed_countries(t.catalog))


def feed_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    # Flights have no feed: the timetable trips are all that is counted.
    rail = materialize(tm.union_sources(transport_jobs.rail_trips(t), None, None), "extracted_trips")
    kept = tm.measure_trips(rail)
    return quality.feed_quality_scorecard(
        t.trips,
        t.stop_times,
        gtfs.trip_endpoints(t.stop_times),
        rail,
        kept,
        quality.invalid_coordinates_report(gtfs.resolve_parent_stops(t.stops)),
    )


def mart_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = transport_jobs.transport_mart(spark, tables_dir)
    return quality.mart_integrity_report(mart.stations, mart.vehicles, mart.trips)


def star_mart_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = star_jobs.star_mart(spark, tables_dir)
    return quality.star_integrity_report(star, star_jobs.trip_stop_detail(spark, tables_dir))


def station_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ferrolink.plans import network

    return network.station_clusters(gtfs.resolve_parent_stops(Tables(spark, tables_dir).stops))


def station_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ferrolink.plans import network

    return network.station_hops(transport_jobs.transport_mart(spark, tables_dir).trips)


def station_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ferrolink.plans import network

    return network.station_rank(transport_jobs.transport_mart(spark, tables_dir).trips)


def critical_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of the rail network whose loss cuts places off from each other."""
    from ferrolink.plans import network

    t = Tables(spark, tables_dir)
    accepted = gtfs.feed_list(gtfs.core_feeds(t.routes, t.trips, t.stop_times, t.stops))
    trains = gtfs.train_trips(t.routes, t.trips, accepted)
    return network.critical_links(network.rail_links(t.stop_times, gtfs.resolve_parent_stops(t.stops), trains))


def timed_trains(t: Tables) -> DataFrame:
    canonical = gtfs.canonical_trips(t.routes, t.trips, t.stop_times, t.stops, t.catalog, keep=timetable.TIMES)
    return timetable.timed_trains(canonical, t.trips)


def trains_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most trains under way at the same moment, per country and calendar day."""
    t = Tables(spark, tables_dir)
    return timetable.trains_under_way(timed_trains(t), t.calendar, t.calendar_dates)


def service_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest time without a departure, per pair of places and service day."""
    t = Tables(spark, tables_dir)
    return timetable.service_gaps(timed_trains(t), t.calendar, t.calendar_dates)


def nearest_stations(spark: SparkSession, tables_dir: str, k: int = stations.NEAREST) -> DataFrame:
    """The nearest railway stations of every airport."""
    t = Tables(spark, tables_dir)
    trains = gtfs.train_trips(t.routes, t.trips, t.routes.select("feed_id").distinct())
    found = stations.rail_stations(t.stop_times, gtfs.resolve_parent_stops(t.stops), trains)
    return stations.nearest_stations(flights.airport_reference(t.airports), found, k)


def similar_station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station names of different feeds that are nearly the same."""
    return stations.similar_station_names(gtfs.resolve_parent_stops(Tables(spark, tables_dir).stops))


def trip_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, distance and CO2 at every level of mode, country and label."""
    return analysis.trip_cube(transport_jobs.filtered_trips(spark, tables_dir))


def stop_country_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ferrolink.plans import learning

    return learning.stop_country_imputation(gtfs.resolve_parent_stops(Tables(spark, tables_dir).stops))


def route_type_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ferrolink.plans import learning

    t = Tables(spark, tables_dir)
    features = learning.route_features(t.routes, t.trips, t.stop_times, gtfs.resolve_parent_stops(t.stops))
    return learning.route_type_imputation(features)


def country_name_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ferrolink.plans import countries

    t = Tables(spark, tables_dir)
    values = countries.country_values_of_tables(t.catalog, t.stops, t.night_operators, t.airports)
    return countries.country_name_codes(values, t.countries)


def operator_night_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.operator_night_share(star_jobs.cleaned_segments(Tables(spark, tables_dir)))
