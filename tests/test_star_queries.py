"""Searches and lists over a hand-written star, and single steps of segment cleaning."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from ferrolink.plans import segments, star_mart
from ferrolink.plans import star_queries as sq

DAY = dt.date(2026, 3, 17)


@pytest.fixture(scope="module")
def star(spark):
    df = spark.createDataFrame
    dims = SimpleNamespace(
        country=df(
            [(1, "DE", "Germany", "Allemagne", "T", "F", "F"), (2, "FR", "France", "France", "T", "F", "F"), (3, "US", "America", None, "F", "F", "F")],
            "country_key int, country_code string, country_name_en string, country_name_fr string, eu_member string, efta_member string, candidate_member string",
        ),
        operator=df([(1, "f1", "Nachtzug"), (2, "f2", None)], "operator_key int, operator_id string, operator_name string"),
        route=df([(1, "R1")], "route_key int, route_id string"),
        station=df([(1, "Berlin", "DE"), (2, "Paris", "FR"), (3, None, "FR")], "station_key int, station_name string, country_code string"),
        time=df([(1, "08:00:00"), (2, "23:30:00")], "time_key int, time_value string"),
        date=df([(20260317, DAY)], "date_key int, date_value date"),
    )
    fact = df(
        [(1, 1, 1, 1, 1, 2, 2, 1, 20260317, "a", True, False, 900), (2, 2, 2, None, 2, 1, 1, 2, None, "b", False, True, 900), (3, 1, 1, 1, 1, 1, 1, 1, 20260317, "c", None, None, 100)],
        "fact_trip_key bigint, country_key int, operator_key int, route_key int, departure_station_key int, arrival_station_key int, departure_time_key int, "
        "arrival_time_key int, date_key int, trip_business_id string, is_night boolean, is_cross_border boolean, distance_km int",
    )
    return SimpleNamespace(dims=dims, fact=fact, **vars(dims))


@pytest.mark.parametrize(
    "choice, found",
    [
        ({}, "abc"),
        ({"night": True}, "a"),
        ({"country": "fr"}, "b"),
        ({"operator": "NACHT"}, "ac"),
        ({"operator": "f2"}, "b"),
        ({"dep": "par"}, "b"),
        ({"arr": "BERLIN"}, "bc"),
        ({"limit": 2}, "ab"),
    ],
)
def test_each_search_filter(star, choice, found):
    assert [r.trip_business_id for r in sq.star_search_trips(star, **choice).collect()] == list(found)


def test_search_rows_have_their_names_even_without_a_route_or_date(star):
    a, b = sq.star_search_trips(star, limit=2).collect()
    assert (a.departure_station, a.arrival_station, a.departure_time, a.route_id, a.date_value) == ("Berlin", "Paris", "23:30:00", "R1", DAY)
    assert (b.route_id, b.date_value) == (None, None)


def test_lists(star):
    assert [tuple(r) for r in sq.star_coverage(star).collect()] == [("DE", "Germany", 2), ("FR", "France", 1)]
    assert [r.country_code for r in sq.star_countries(star).collect()] == ["FR", "DE"]
    assert [r.operator_id for r in sq.star_operators(star).collect()] == ["f1", "f2"]
    assert [r.station_key for r in sq.star_stations(star).collect()] == [1, 2, 3]
    assert [r.station_key for r in sq.star_stations(star, country="fr", name="ARI").collect()] == [2]


def test_stops_of_one_trip(spark):
    rows = [(3, "t", "o", "FR", 2), (2, "t", "o", "FR", 1), (1, "t", "p", "FR", 1)]
    detail = spark.createDataFrame(
        [(k, trip, o, c, n, "s", "S", 1.0, 2.0, None, None, DAY) for k, trip, o, c, n in rows],
        "trip_stop_key long, trip_id string, operator_id string, country_code string, stop_sequence int, stop_id string, stop_name string, "
        "stop_lat double, stop_lon double, arrival_time string, departure_time string, date_value date",
    )
    assert [r.trip_stop_key for r in sq.star_trip_stops(detail, "t", "o", "FR").collect()] == [2, 3]
    assert [r.trip_stop_key for r in sq.star_trip_stops_of_first(detail).collect()] == [1]


ENDS = "id string, departure_stop_id string, arrival_stop_id string, departure_station string, arrival_station string, departure_lat double, departure_lon double, arrival_lat double, arrival_lon double"


def test_loops_by_stop_name_or_place(spark):
    rows = [
        ("id", "1", "1", "A", "B", 1.0, 1.0, 2.0, 2.0),
        ("name", "1", "2", "A ", "a", 1.0, 1.0, 2.0, 2.0),
        ("place", "1", "2", "A", "B", 1.0, 1.0, 1.0, 1.0),
        ("line", "1", "2", "A", None, 1.0, 1.0, 1.0, 2.0),
    ]
    assert [r.id for r in segments.drop_loop_trips(spark.createDataFrame(rows, ENDS)).collect()] == ["line"]


def test_route_types(spark):
    df = spark.createDataFrame([("2",), (" 101 ",), ("3",), ("x",), (None,)], "route_type string")
    kinds = lambda **how: [r.route_type for r in segments.filter_route_types(df, **how).collect()]
    assert kinds() == ["2", " 101 ", "x", None]
    assert kinds(allow_unknown=False) == ["2", " 101 "]
    assert kinds(allowed=(3,), allow_unknown=False) == ["3"]
    assert len(kinds(allowed=())) == 5


def test_country_dimension_without_a_country_list(spark):
    df = spark.createDataFrame([(" fr",), ("DE",), ("FR",), ("",), (None,)], "country string")
    rows = star_mart.dim_country_fallback(df).orderBy("country_key").collect()
    assert [(r.country_key, r.country_code, r.country_name_en, r.eu_member) for r in rows] == [(1, "DE", "", None), (2, "FR", "", None)]
