"""Small hand-built cases for the GTFS, transport and star operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ferrolink.operators.keys import asc, with_dense_key
from ferrolink.plans import gtfs, segments
from ferrolink.plans.transport_mart import TransportMart, measure_trips
from ferrolink.plans.transport_queries import country_coverage, coverage_stats

ST = "feed_id string, trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence string"
STOPS = "feed_id string, stop_id string, stop_name string, stop_lat string, stop_lon string, stop_country string, parent_station string"


def test_endpoints_numeric_order_and_ties(spark):
    rows = [
        ("f", "t", "08:00:00", "08:00:00", "B", "2"),
        ("f", "t", "09:00:00", "09:00:00", "C", "10"),
        ("f", "t", "07:00:00", "07:00:00", "A", "x"),
        ("f", "t", "08:30:00", "08:30:00", "A", " 2 "),
        ("f", "t", "09:00:00", "09:00:00", "C", "10"),
        ("g", "t", "", "10:00:00", "Z", "1"),
    ]
    ends = gtfs.trip_endpoints(spark.createDataFrame(rows, ST)).orderBy("feed_id").collect()
    f, g = ends
    assert (f.first_sequence, f.last_sequence, f.departure_stop_id, f.arrival_stop_id) == (2, 10, "A", "C")
    assert f.n_calls == 2
    # A one-call trip has the same stop at both ends; blank times stay blank.
    assert (g.departure_stop_id, g.arrival_stop_id, g.arrival_time_raw) == ("Z", "Z", "")


def test_parent_station_overrides_non_null_attributes(spark):
    rows = [
        ("f", "P", "Central", "48,5", "2.5", "FR", None),
        ("f", "C1", "Quai 1", "48.6", "2.6", None, "P"),
        ("f", "C2", "Quai 2", "48.7", "2.7", "DE", "MISSING"),
        ("f", "C2", "Quai 2", "48.7", "2.7", "DE", "MISSING"),
        ("g", "C1", "Other", "50.0", "3.0", None, "P"),
    ]
    got = {(r.feed_id, r.stop_id): r for r in gtfs.resolve_parent_stops(spark.createDataFrame(rows, STOPS)).collect()}
    assert len(got) == 4
    c1 = got[("f", "C1")]
    assert (c1.stop_name, c1.stop_lat, c1.stop_lon, c1.stop_country, c1.has_parent) == ("Central", 48.5, 2.5, "FR", True)
    c2 = got[("f", "C2")]
    assert (c2.stop_name, c2.stop_lat, c2.has_parent) == ("Quai 2", 48.7, False)
    # Ids match only inside a feed.
    assert got[("g", "C1")].has_parent is False


def test_service_only_in_exceptions_takes_earliest_added_date(spark):
    import datetime as dt

    cal = spark.createDataFrame([("f", "S1", "20260301", "20260601")], "feed_id string, service_id string, start_date string, end_date string")
    dates = spark.createDataFrame(
        [("f", "S1", "20260201", "2"), ("f", "S2", "20260420", "1"), ("f", "S2", "20260410", " 1 "), ("f", "S3", "20260101", "2")],
        "feed_id string, service_id string, date string, exception_type string",
    )
    got = {r.service_id: r.service_date for r in segments.service_dates(cal, dates).collect()}
    assert got == {"S1": dt.date(2026, 3, 1), "S2": dt.date(2026, 4, 10), "S3": None}


def _trips(spark, rows):
    cols = (
        "transport_type string, specificite string, train_type int, is_night boolean, departure_station string, "
        "departure_lat double, departure_lon double, departure_country string, arrival_station string, "
        "arrival_lat double, arrival_lon double, arrival_country string"
    )
    df = spark.createDataFrame(rows, cols)
    return measure_trips(
        df.withColumn("source", F.lit("gtfs")).withColumn("feed_id", F.lit("f")).withColumn("source_id", F.lit("x"))
    )


def test_rail_factor_applies_before_threshold(spark):
    # 80 km great circle: the train (104 km on rails) is kept, the flight dropped.
    lat2 = 48.0 + 80 / 111.195
    rows = [
        ("train", "TER", 2, False, "A", 48.0, 2.0, "FR", "B", lat2, 2.0, "FR"),
        ("avion", "AF", None, False, "A", 48.0, 2.0, "FR", "B", lat2, 2.0, "FR"),
    ]
    kept = _trips(spark, rows).collect()
    assert [r.transport_type for r in kept] == ["train"]
    assert kept[0].distance_km == pytest.approx(104.0, abs=0.1)


def test_reverse_trips_collapse_and_coverage(spark):
    rows = [
        ("train", "TGV", 2, False, "Paris", 48.85, 2.35, "FR", "Lyon", 45.76, 4.84, "FR"),
        ("train", "TGV", 2, False, "Lyon", 45.76, 4.84, "fr", "Paris", 48.85, 2.35, "FR"),
        ("train", "ICE", 2, True, "Paris", 48.85, 2.35, "FR", "Berlin", 52.52, 13.40, "DE"),
    ]
    mart = TransportMart.build(_trips(spark, rows))
    assert mart.trips.count() == 2
    fact = mart.trips.orderBy("trajet_id").collect()
    assert [r.trajet_id for r in fact] == [1, 2]
    assert all(r.departure_station_id < r.arrival_station_id for r in fact)
    cov = {r.country: r.trips for r in country_coverage(mart).collect()}
    assert cov == {"FR": 2, "DE": 1}
    stats = coverage_stats(mart).first()
    assert (stats.total, stats.night, stats.cross_border, stats.night_ratio) == (2, 1, 1, 0.5)


def test_empty_mart_gives_zero_ratios(spark):
    mart = TransportMart.build(_trips(spark, []))
    stats = coverage_stats(mart).first()
    assert (stats.total, stats.night, stats.cross_border, stats.night_ratio, stats.cross_border_ratio) == (0, 0, 0, 0.0, 0.0)


def test_dense_keys_are_dense_ordered_and_partition_independent(spark):
    rows = [(i % 7, None if i % 11 == 0 else f"k{i:03d}") for i in range(300)]
    df = spark.createDataFrame(rows, "a int, b string").distinct()
    keyed = with_dense_key(df, "key", asc("a", "b"), ranges=5).orderBy("key").collect()
    assert [r.key for r in keyed] == list(range(1, len(keyed) + 1))
    order = sorted(((r.a, r.b) for r in keyed), key=lambda t: (t[0], "" if t[1] is None else "~" + t[1]))
    assert [(r.a, r.b) for r in keyed] == order
    again = with_dense_key(df.repartition(3), "key", asc("a", "b"), ranges=17).orderBy("key").collect()
    assert [(r.a, r.b, r.key) for r in again] == [(r.a, r.b, r.key) for r in keyed]


def test_two_feeds_never_join_across(spark):
    routes = spark.createDataFrame(
        [("f1", "R", "2", "IC", "A - B", None, None, None), ("f2", "R", "1100", "AF", None, None, None, None)],
        "feed_id string, route_id string, route_type string, route_short_name string, route_long_name string, "
        "route_desc string, distance string, emissions string",
    )
    trips = spark.createDataFrame(
        [("f1", "R", "S", "T", None, None, None), ("f2", "R", "S", "T", None, None, None)],
        "feed_id string, route_id string, service_id string, trip_id string, trip_short_name string, distance string, emissions string",
    )
    st = spark.createDataFrame(
        [("f1", "T", "08:00", "08:00", "1", "1"), ("f1", "T", "09:00", "09:00", "2", "2"),
         ("f2", "T", "10:00", "10:00", "1", "1"), ("f2", "T", "11:00", "11:00", "2", "2")],
        ST,
    )
    stops = spark.createDataFrame(
        [("f1", "1", "Alpha", "48.0", "2.0", "FR", None), ("f1", "2", "Beta", "49.0", "2.0", "FR", None),
         ("f2", "1", "Gamma", "52.0", "13.0", "DE", None), ("f2", "2", "Delta", "53.0", "10.0", "DE", None)],
        STOPS,
    )
    cat = spark.createDataFrame([("f1", "FR"), ("f2", "DE")], "id string, location_country_code string")
    got = {r.feed_id: r for r in gtfs.canonical_trips(routes, trips, st, stops, cat).collect()}
    assert got["f1"].departure_station == "Alpha" and got["f1"].transport_type == "train"
    assert got["f2"].departure_station == "Gamma" and got["f2"].transport_type == "avion"
