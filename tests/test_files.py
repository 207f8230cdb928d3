"""Staging and quarantine on small tables built here."""

from __future__ import annotations

from ferrolink.functions.times import normalize_time
from ferrolink.plans.countries import country_name_codes
from ferrolink.sinks import files


def stage(spark, rows, staging):
    table = spark.createDataFrame(rows, "feed_id string, trip string")
    current = files.fingerprints([table], "feed_id")
    done = files.staged_feeds(spark, staging)
    todo = current if done is None else current.join(done, ["feed_id", "fingerprint"], "left_anti")
    staged_now = {r.feed_id for r in todo.collect()}
    if staged_now:
        files.stage_by_feed(table.join(todo.select("feed_id"), "feed_id", "left_semi"), todo, staging)
    return staged_now, sorted(tuple(r) for r in files.read_staged(current, table.schema, staging).collect())


def test_changed_feeds_are_staged_again_and_removed_ones_left_out(spark, tmp_path):
    staging = str(tmp_path / "staging")
    first = [("0012", "a"), ("0012", "b"), ("f2", "c"), ("f3", "d")]
    assert stage(spark, first, staging) == ({"0012", "f2", "f3"}, first)
    assert stage(spark, first[::-1], staging) == (set(), first)
    second = [("0012", "a"), ("0012", "x"), ("f3", "d")]
    assert stage(spark, second, staging) == ({"0012"}, second)
    assert stage(spark, first, staging) == ({"0012"}, first)


def test_quarantine_holds_every_table_and_is_cleared(spark, tmp_path):
    root = str(tmp_path / "quarantine")
    tables = {n: spark.createDataFrame([("bad", n), ("good", n)], "feed_id string, x string") for n in ("gtfs_trips", "gtfs_calendar")}
    rejected = spark.createDataFrame([("bad", ["stops"])], "feed_id string, missing array<string>")
    files.quarantine_feeds(tables, rejected, root)
    for name in tables:
        (row,) = spark.read.parquet(f"{root}/{name}").collect()
        assert tuple(row) == ("bad", name, "missing stops")
    files.quarantine_feeds(tables, rejected.limit(0), root)
    assert all(spark.read.parquet(f"{root}/{name}").count() == 0 for name in tables)


def test_country_values_become_two_letter_codes(spark):
    listed = [("FR", "France", "France", "FRA"), ("UK", "United Kingdom", "Royaume-Uni", "GBR"), ("EL", "Greece", "Grèce", "GRC")]
    countries = spark.createDataFrame(listed, "cntr_id string, name_engl string, name_fren string, iso3_code string")
    want = {
        "FRA": "FR", " fr": "FR", "France": "FR", "UK": "GB", "gb": "GB", "united_kingdom": "GB", "Royaume Uni": "GB",
        "GRC": "GR", "xx": "XX", "XYZ": None, "": None, "Atlantis": None,
    }
    values = spark.createDataFrame([(v,) for v in want], "raw_value string")
    got = {r.raw_value: (r.country_code, r.is_target) for r in country_name_codes(values, countries).collect()}
    assert got == {v: (c, c in ("FR", "GB")) for v, c in want.items()}


def test_long_minutes_are_not_cut(spark):
    times = spark.createDataFrame([("7:5",), ("25:100:7",)], "t string").select(normalize_time("t").alias("t")).collect()
    assert [r.t for r in times] == ["07:05:00", "01:100:07"]
