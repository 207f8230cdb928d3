"""Searches and lists over a small built mart, publication and refresh."""

from __future__ import annotations

import pytest

from ferrolink.plans import mart_refresh
from ferrolink.plans import transport_queries as tq
from ferrolink.plans.transport_mart import TRIP_COLUMNS, TransportMart
from ferrolink.sinks import files

PLACES = {
    "Paris": (48.85, 2.35, "FR"),
    "Lyon": (45.76, 4.84, "FR"),
    "Berlin": (52.52, 13.4, "DE"),
    "Wien": (48.2, 16.37, None),
}
TRIPS = [
    ("train", "TGV Inoui", 101, False, 500.0, "Paris", "Lyon"),
    ("train", "ICE", 105, True, 1100.0, "Paris", "Berlin"),
    ("train", "ICE", 105, True, 1100.0, "Berlin", "Paris"),
    ("avion", "AFR", None, False, 900.0, "Berlin", "Paris"),
    ("train", "ICE", 105, True, 700.0, "Berlin", "Wien"),
]


def filtered(spark, trips):
    rows = [
        ("gtfs", "f", str(i), mode, label, kind, night, km, km / 10, a, a, *PLACES[a], b, b, *PLACES[b])
        for i, (mode, label, kind, night, km, a, b) in enumerate(trips)
    ]
    types = dict.fromkeys(TRIP_COLUMNS, "string") | {"train_type": "int", "is_night": "boolean"}
    types |= {c: "double" for c in TRIP_COLUMNS if c.endswith(("_km", "_kg", "_lat", "_lon"))}
    return spark.createDataFrame(rows, ", ".join(f"{c} {types[c]}" for c in TRIP_COLUMNS))


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("mart"))
    files.publish_tables(TransportMart.build(filtered(spark, TRIPS)).tables(), root)
    return TransportMart.load(spark, root)


def ends(df):
    return {(r.departure_station, r.arrival_station, r.type_transport) for r in df.collect()}


FLIGHT, NIGHT = ("Berlin", "Paris", "avion"), ("Berlin", "Paris", "train")
DAY, EAST = ("Lyon", "Paris", "train"), ("Berlin", "Wien", "train")


def test_station_ids_follow_names_and_reverse_trips_are_one(mart):
    assert [r.station_name for r in mart.stations.orderBy("station_id").collect()] == ["Berlin", "Lyon", "Paris", "Wien"]
    assert ends(tq.search_journeys(mart)) == {FLIGHT, NIGHT, DAY, EAST}
    assert mart.trips.count() == 4


@pytest.mark.parametrize(
    "choice, found",
    [
        ({"mode": "avion"}, {FLIGHT}),
        ({"label": "ICE"}, {NIGHT, EAST}),
        ({"train_type": 101}, {DAY}),
        ({"night": False}, {FLIGHT, DAY}),
        ({"country": "de"}, {FLIGHT, NIGHT, EAST}),
        ({"dep": "LYO"}, {DAY}),
        ({"arr": "wien"}, {EAST}),
        ({"min_km": 700.0, "max_km": 900.0}, {FLIGHT, EAST}),
    ],
)
def test_each_journey_filter(mart, choice, found):
    assert ends(tq.search_journeys(mart, **choice)) == found


@pytest.mark.parametrize(
    "choice, found",
    [
        ({"kind": "TGV"}, {DAY}),
        ({"kind": "unheard of"}, {FLIGHT, NIGHT, DAY, EAST}),
        ({"operator": "af"}, {FLIGHT}),
        ({"night": True, "arr": "Paris"}, {NIGHT}),
    ],
)
def test_each_trip_filter(mart, choice, found):
    assert ends(tq.search_trips(mart, **choice)) == found


def test_only_two_known_countries_make_a_border(mart):
    border = {(r.departure_station, r.arrival_station) for r in tq.search_trips(mart).filter("is_cross_border").collect()}
    assert border == {("Berlin", "Paris")}


def test_pages_follow_each_other(mart):
    ids = [r.trajet_id for page in (0, 2) for r in tq.search_journeys(mart, limit=2, offset=page).collect()]
    assert ids == [1, 2, 3, 4]


def test_country_names(spark, mart):
    names = spark.createDataFrame([("FR", "FRANCE"), ("UK", "United Kingdom")], "cntr_id string, name_engl string")
    assert [tuple(r) for r in tq.list_countries(mart, names).collect()] == [("DE", "DE"), ("FR", "France")]


def test_refresh_keeps_ids_and_never_gives_one_again(spark, tmp_path):
    root = str(tmp_path / "releases")
    status = lambda trips: {r.trajet_id: r.status for r in mart_refresh.refresh_release(spark, root, filtered(spark, trips)).collect()}
    assert status(TRIPS[:4]) == {1: "new", 2: "new", 3: "new"}
    first = TransportMart.load(spark, mart_refresh.releases(spark, root)[0])
    kept = {r.station_name: r.station_id for r in first.stations.collect()}
    # The last trip goes, one to a new station comes.
    changed = status([*TRIPS[:3], TRIPS[4]])
    assert sorted(changed.values()) == ["kept", "kept", "new", "withdrawn"] and changed[4] == "new"
    second = TransportMart.load(spark, mart_refresh.releases(spark, root)[1])
    assert {r.station_name: r.station_id for r in second.stations.collect()} == kept | {"Wien": 4}
    assert set(status([*TRIPS[:3], TRIPS[4]]).values()) == {"kept"}
    # Trip 4 goes too; what comes next is 5, though 4 is free.
    status(TRIPS[:3])
    assert {i for i, s in status([*TRIPS[:3], TRIPS[4]]).items() if s == "new"} == {5}


def test_unfinished_release_is_not_used(spark, tmp_path):
    root = str(tmp_path / "releases")
    mart_refresh.refresh_release(spark, root, filtered(spark, TRIPS[:2]))
    files.publish_tables([("station", spark.range(1))], f"{root}/000002")
    assert [p.rsplit("/", 1)[-1] for p in mart_refresh.releases(spark, root)] == ["000001"]
    assert {r.status for r in mart_refresh.refresh_release(spark, root, filtered(spark, TRIPS[:2])).collect()} == {"kept"}
    assert [p.rsplit("/", 1)[-1] for p in mart_refresh.releases(spark, root)] == ["000001", "000003"]
