"""Transport mart jobs: GTFS and flights to trips, stations, vehicles and facts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolink.plans import flights as fl
from ferrolink.plans import choices, gtfs, merging, reach, route_sketches, traffic
from ferrolink.plans import transport_mart as tm
from ferrolink.plans import transport_queries as tq
from ferrolink.session import materialize, run_folder
from ferrolink.sinks import files
from ferrolink.sources.tables import Tables


def route_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gtfs.route_modes(Tables(spark, tables_dir).routes)


def trip_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    ends = gtfs.trip_endpoints(Tables(spark, tables_dir).stop_times)
    return ends.drop("_first_arrival_raw", "_last_departure_raw")


def resolve_parent_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gtfs.resolve_parent_stops(Tables(spark, tables_dir).stops)


def validate_feeds(t: Tables, out_root: str) -> DataFrame:
    """Per-feed validation, written once; rejected feeds' rows go to quarantine with the reason."""
    validation = materialize(
        gtfs.feed_validation(t.routes, t.trips, t.stop_times, t.stops, t.calendar, t.calendar_dates, t.catalog),
        "feed_validation",
    )
    rejected = validation.filter(~F.col("accepted"))
    rejected.select("feed_id", "missing").write.mode("overwrite").parquet(f"{out_root}/rejected_feeds")
    files.quarantine_feeds(
        {
            "gtfs_routes": t.routes,
            "gtfs_trips": t.trips,
            "gtfs_stop_times": t.stop_times,
            "gtfs_stops": t.stops,
            "gtfs_calendar": t.calendar,
            "gtfs_calendar_dates": t.calendar_dates,
        },
        rejected,
        f"{out_root}/quarantine",
    )
    return validation


def gtfs_feed_validation(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    out = out_root or run_folder(spark, "feed_validation")
    return validate_feeds(Tables(spark, tables_dir), out)


def gtfs_canonical_trips(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Canonical trips of accepted feeds; rejected feeds are reported with their reason."""
    t = Tables(spark, tables_dir)
    validation = validate_feeds(t, out_root or run_folder(spark, "canonical_trips"))
    return gtfs.canonical_trips(
        t.routes, t.trips, t.stop_times, t.stops, t.catalog, accepted=gtfs.accepted_feeds(validation)
    )


def airport_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.airport_reference(Tables(spark, tables_dir).airports)


def flight_list_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fl.flight_list_trips(t.flight_list, fl.airport_reference(t.airports))


def flight_legs_trips(spark: SparkSession, tables_dir: str, default_country: str | None = None) -> DataFrame:
    return fl.flight_legs_trips(Tables(spark, tables_dir).flight_legs, default_country)


def rail_trips(t: Tables) -> DataFrame:
    return gtfs.canonical_trips(t.routes, t.trips, t.stop_times, t.stops, t.catalog)


def extracted_trips(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Canonical trips of the three sources, before filtering."""
    air = fl.flight_list_trips(t.flight_list, fl.airport_reference(t.airports))
    return rail_trips(t), air, fl.flight_legs_trips(t.flight_legs)


def filtered_trips_of(t: Tables) -> DataFrame:
    return tm.measure_trips(tm.union_sources(*extracted_trips(t)))


def filtered_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filtered_trips_of(Tables(spark, tables_dir))


def transport_mart(spark: SparkSession, tables_dir: str) -> tm.TransportMart:
    return tm.TransportMart.build(filtered_trips(spark, tables_dir))


def station_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tm.station_table(filtered_trips(spark, tables_dir)).drop("k_name")


def vehicle_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tm.vehicle_table(filtered_trips(spark, tables_dir))


def trip_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transport_mart(spark, tables_dir).trips


def search_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.search_journeys(transport_mart(spark, tables_dir))


def search_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.search_trips(transport_mart(spark, tables_dir))


def list_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.list_vehicles(transport_mart(spark, tables_dir))


def list_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.list_stations(transport_mart(spark, tables_dir))


def list_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.list_countries(transport_mart(spark, tables_dir), Tables(spark, tables_dir).countries)


def list_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.list_operators(transport_mart(spark, tables_dir))


def country_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.country_coverage(transport_mart(spark, tables_dir))


def coverage_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.coverage_stats(transport_mart(spark, tables_dir))


def mart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.mart_totals(transport_mart(spark, tables_dir))


def daily_rail_air_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains running and flights leaving per day and country."""
    t = Tables(spark, tables_dir)
    rail = gtfs.canonical_trips(t.routes, t.trips, t.stop_times, t.stops, t.catalog)
    air = fl.flight_list_trips(t.flight_list, fl.airport_reference(t.airports), keep=("filed_off_block_time",))
    return traffic.daily_rail_air_traffic(rail, t.trips, t.calendar, t.calendar_dates, air)


def replaceable_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air routes with the direct trains that could replace them."""
    t = Tables(spark, tables_dir)
    air = fl.flight_list_trips(t.flight_list, fl.airport_reference(t.airports))
    return traffic.replaceable_flights(air, t.routes, t.trips, t.stop_times, gtfs.resolve_parent_stops(t.stops))


SERVICE_DAY = dt.date(2026, 3, 17)


def day_calls(t: Tables, day: dt.date) -> DataFrame:
    """Calls of all trains that run on ``day``, with places and times."""
    accepted = gtfs.feed_list(gtfs.core_feeds(t.routes, t.trips, t.stop_times, t.stops))
    trains = reach.trains_on(t.routes, t.trips, t.calendar, t.calendar_dates, accepted, day)
    return reach.train_calls(t.stop_times, gtfs.resolve_parent_stops(t.stops), trains)


def rail_reach(spark: SparkSession, tables_dir: str, day: dt.date = SERVICE_DAY, origin: tuple[float, float] | None = None) -> DataFrame:
    """Earliest arrival by train at every place reachable from ``origin`` (default: the busiest) on ``day``."""
    return reach.rail_reach(day_calls(Tables(spark, tables_dir), day), origin)


def rail_air_choices(spark: SparkSession, tables_dir: str, day: dt.date = SERVICE_DAY, origin: tuple[float, float] | None = None) -> DataFrame:
    """Journeys by train and flight from ``origin`` on ``day`` that no other beats in time, rides and CO2."""
    t = Tables(spark, tables_dir)
    calls = choices.with_co2_rate(day_calls(t, day), t.routes, t.trips)
    air = fl.flight_list_trips(t.flight_list, fl.airport_reference(t.airports), keep=("filed_off_block_time", "actual_arrival_time"))
    return choices.rail_air_choices(calls, choices.flights_on(air, day), origin)


def air_route_counts(
    spark: SparkSession, tables_dir: str, spans: Sequence[tuple[dt.date, dt.date]] | None = None, store: str | None = None
) -> DataFrame:
    """Estimated distinct air routes per span of days and country, from daily summaries in ``store``."""
    t = Tables(spark, tables_dir)
    store = store or run_folder(spark, "route_sketches")
    air = fl.flight_list_trips(t.flight_list, fl.airport_reference(t.airports), keep=("filed_off_block_time",))
    route_sketches.store_days(air, store)
    return route_sketches.distinct_routes(route_sketches.read_days(spark, store), spans)


@dataclass
class InternationalTrains:
    """The timetables of international trains, as several railways publish them."""

    stop_times: DataFrame
    resolved_stops: DataFrame
    trains: DataFrame
    days: DataFrame

    @classmethod
    def read(cls, t: Tables) -> InternationalTrains:
        routes, stop_times, stops, trips = t.text("intl_routes"), t.text("intl_stop_times"), t.text("intl_stops"), t.raw("intl_trips")
        accepted = gtfs.feed_list(gtfs.core_feeds(routes, trips, stop_times, stops))
        days = materialize(merging.running_days(trips), "running_days")
        trains = gtfs.train_trips(routes, trips, accepted)
        return cls(stop_times, gtfs.resolve_parent_stops(stops), materialize(trains, "international_trains"), days)

    def calls(self) -> DataFrame:
        return merging.located_calls(self.stop_times, self.resolved_stops, self.trains)


def merged_timetable(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Which publications of international trains are the same train.

    The merged timetable, with each train once, is written to ``trains`` and ``calls`` under
    ``out_root``.
    """
    out = out_root or run_folder(spark, "merged_timetable")
    given = InternationalTrains.read(Tables(spark, tables_dir))
    publications = materialize(merging.same_trains(given.calls(), given.days), "publications")
    trains, calls = merging.merged_timetable(publications, given.calls(), given.days)
    trains.write.mode("overwrite").parquet(f"{out}/trains")
    calls.write.mode("overwrite").parquet(f"{out}/calls")
    return publications


def border_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains over each border, with those of several railways counted once."""
    given = InternationalTrains.read(Tables(spark, tables_dir))
    publications = materialize(merging.same_trains(given.calls(), given.days), "publications")
    return merging.border_crossings(given.stop_times, given.resolved_stops, given.trains, given.days, publications)
