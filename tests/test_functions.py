"""Hand-computed cases for the scalar expressions and their thresholds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ferrolink.functions.geo import haversine_km, point_in_range, point_valid_far
from ferrolink.functions.text import parse_int, parse_number
from ferrolink.functions.times import night_by_time, normalize_time, parse_yyyymmdd
from ferrolink.functions.transport import co2_kg, has_night_word, train_label


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_haversine_one_degree_of_latitude(spark):
    df = spark.createDataFrame([(45.0, 5.0, 46.0, 5.0)], "a double, b double, c double, d double")
    km = df.select(haversine_km("a", "b", "c", "d").alias("km")).first()["km"]
    assert km == pytest.approx(111.195, abs=1e-3)
    assert km * 1.3 == pytest.approx(144.553, abs=1e-3)
    assert round(km * 1.3) == 145


def test_haversine_is_symmetric(spark):
    df = spark.createDataFrame([(48.85, 2.35, 52.52, 13.40)], "a double, b double, c double, d double")
    r = df.select(haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")).first()
    assert r["x"] == pytest.approx(r["y"], rel=1e-12)


@pytest.mark.parametrize(
    "text,expected",
    [(" 12,5 ", 12.5), ("1e3", None), ("abc", None), ("-3", -3.0), ("", None), (None, None), ("7.", None)],
)
def test_parse_number(spark, text, expected):
    assert one(spark, parse_number("v"), text) == expected


@pytest.mark.parametrize("text,expected", [(" 2 ", 2), ("2.0", None), ("x", None), ("10", 10), (None, None)])
def test_parse_int(spark, text, expected):
    assert one(spark, parse_int("v"), text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("TGV INOUI", "TGV"),
        ("Amsterdam", "TER"),
        ("Nice", "ICE"),
        ("", "Train"),
        ("Intercités", "TER"),
        ("Intercity Express", "Intercity"),
        ("Nightjet", "Night"),
        ("  Regio  ", "Regio"),
    ],
)
def test_train_label_first_substring_wins(spark, text, expected):
    assert one(spark, train_label(F.col("v")), text) == expected


def test_night_words(spark):
    assert one(spark, has_night_word(F.col("v")), "Sleeper to Inverness") is True
    assert one(spark, has_night_word(F.col("v")), "Regional") is False


@pytest.mark.parametrize(
    "text,expected", [("25:10:00", "01:10:00"), ("7:05", "07:05:00"), ("", None), ("  ", None), ("0930", "0930")]
)
def test_normalize_time(spark, text, expected):
    assert one(spark, normalize_time("v"), text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("19:59:59", False), ("20:00:00", True), ("05:59:59", True), ("06:00:00", False), (None, False), ("26:00:00", True)],
)
def test_night_by_time(spark, text, expected):
    assert one(spark, night_by_time("v"), text) is expected


def test_parse_service_date(spark):
    import datetime as dt

    assert one(spark, parse_yyyymmdd("v"), "20260105") == dt.date(2026, 1, 5)
    assert one(spark, parse_yyyymmdd("v"), "2026-01-05") is None
    assert one(spark, parse_yyyymmdd("v"), "20261399") is None


@pytest.mark.parametrize(
    "mode,label,ttype,expected",
    [("train", "TGV", None, 1.45), ("train", "Intercite", None, 4.5), ("train", "RER", None, 13.85), ("avion", "AF", None, 50.4),
     ("train", "Regio", 101, 1.45), ("train", "Regio", None, 4.5)],
)
def test_co2_for_500_km(spark, mode, label, ttype, expected):
    df = spark.createDataFrame([(mode, label, ttype, 500.0, None)], "m string, l string, t int, km double, s double")
    got = df.select(co2_kg("m", "l", "t", "km", "s").alias("c")).first()["c"]
    assert got == pytest.approx(expected)


def test_supplied_co2_wins(spark):
    df = spark.createDataFrame([("train", "TGV", None, 500.0, 9.0)], "m string, l string, t int, km double, s double")
    assert df.select(co2_kg("m", "l", "t", "km", "s").alias("c")).first()["c"] == 9.0


@pytest.mark.parametrize(
    "lat,lon,in_range,far", [(51.5, 0.0, False, False), (91.0, 2.0, False, False), (5.0, 5.0, True, False), (48.0, 2.0, True, True)]
)
def test_coordinate_checks(spark, lat, lon, in_range, far):
    df = spark.createDataFrame([(lat, lon)], "a double, b double")
    r = df.select(point_in_range("a", "b").alias("x"), point_valid_far("a", "b").alias("y")).first()
    assert (r["x"], r["y"]) == (in_range, far)
