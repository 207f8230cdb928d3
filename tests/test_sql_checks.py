"""Each job against its plain SQL statement (DuckDB over the same tables)."""

from __future__ import annotations

import os

import pytest

from ferrolink.jobs import reports, star, transport
from ferrolink.plans import star_sql, traffic_sql, transport_sql
from frames import assert_same_rows, duckdb_over

CASES = [
    (transport.route_modes, transport_sql.ROUTE_MODES_SQL),
    (transport.trip_endpoints, transport_sql.TRIP_ENDPOINTS_SQL),
    (transport.resolve_parent_stops, transport_sql.RESOLVE_PARENT_STOPS_SQL),
    (transport.gtfs_canonical_trips, transport_sql.GTFS_CANONICAL_TRIPS_SQL),
    (transport.airport_reference, transport_sql.AIRPORT_REFERENCE_SQL),
    (transport.flight_list_trips, transport_sql.FLIGHT_LIST_TRIPS_SQL),
    (transport.flight_legs_trips, transport_sql.FLIGHT_LEGS_TRIPS_SQL),
    (transport.filtered_trips, transport_sql.FILTERED_TRIPS_SQL),
    (transport.station_table, transport_sql.STATION_TABLE_SQL),
    (transport.vehicle_table, transport_sql.VEHICLE_TABLE_SQL),
    (transport.trip_fact, transport_sql.TRIP_FACT_SQL),
    (transport.country_coverage, transport_sql.COUNTRY_COVERAGE_SQL),
    (transport.list_operators, transport_sql.LIST_OPERATORS_SQL),
    (transport.mart_totals, transport_sql.MART_TOTALS_SQL),
    (transport.coverage_stats, transport_sql.COVERAGE_STATS_SQL),
    (transport.daily_rail_air_traffic, traffic_sql.DAILY_RAIL_AIR_TRAFFIC_SQL),
    (transport.replaceable_flights, traffic_sql.REPLACEABLE_FLIGHTS_SQL),
    (star.service_dates, star_sql.SERVICE_DATES_SQL),
    (star.rail_segments, star_sql.RAIL_SEGMENTS_SQL),
    (star.canonical_station_names, star_sql.CANONICAL_STATION_NAMES_SQL),
    (star.canonical_station_coords, star_sql.CANONICAL_STATION_COORDS_SQL),
    (star.clean_segments, star_sql.CLEAN_SEGMENTS_SQL),
    (star.dim_country, star_sql.DIM_COUNTRY_SQL),
    (star.dim_operator, star_sql.DIM_OPERATOR_SQL),
    (star.dim_station, star_sql.DIM_STATION_SQL),
    (star.dim_route, star_sql.DIM_ROUTE_SQL),
    (star.dim_time, star_sql.DIM_TIME_SQL),
    (star.fact_trip_segment, star_sql.FACT_TRIP_SEGMENT_SQL),
    (star.trip_stop_detail, star_sql.TRIP_STOP_DETAIL_SQL),
    (star.star_coverage, star_sql.STAR_COVERAGE_SQL),
    (star.star_coverage_stats, star_sql.STAR_COVERAGE_STATS_SQL),
    (reports.operator_night_share, star_sql.OPERATOR_NIGHT_SHARE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duckdb_over(path)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    path, con = tables
    df = job(spark, path)
    columns = list(con.execute(sql).df().columns)
    assert_same_rows(df, con, sql, columns=columns, digits=5)
