"""Distinct routes of spans from stored daily summaries."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ferrolink.plans.route_sketches import distinct_routes, read_days, store_days

FLIGHT = "departure_code string, arrival_code string, departure_country string, filed_off_block_time timestamp"


def test_spans_come_from_summaries_that_stay(spark, tmp_path):
    rng, store = random.Random(1), str(tmp_path / "days")
    rows = []
    for _ in range(6000):
        day = dt.datetime(2026, 1, 20) + dt.timedelta(days=rng.randrange(20), minutes=rng.randrange(1440))
        rows.append((f"A{rng.randrange(30)}", f"B{rng.randrange(40)}", rng.choice(["FR", "DE", None]), day))
    flights = spark.createDataFrame(rows, FLIGHT)
    early = "filed_off_block_time < '2026-02-05'"
    store_days(flights.filter(early), store)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "days").rglob("*.parquet")}
    store_days(flights.filter(f"NOT {early}"), store)
    assert all(p.exists() and p.stat().st_mtime_ns == changed for p, changed in before.items())

    days = read_days(spark, store)
    assert days.count() == 20 * 3
    spans = [(dt.date(2026, 1, 1), dt.date(2026, 1, 31)), (dt.date(2026, 2, 1), dt.date(2026, 2, 28)), (dt.date(2026, 1, 20), dt.date(2026, 2, 8))]
    found = {tuple(r[:3]): tuple(r[3:]) for r in distinct_routes(days).collect()}
    assert set(found) == {(*s, c) for s in spans for c in ("FR", "DE", None)}
    for (first, last, country), (n, routes) in found.items():
        own = [r[:2] for r in rows if r[2] == country and first <= r[3].date() <= last]
        assert n == len(own) and routes == pytest.approx(len(set(own)), rel=0.05, abs=1)
    one = distinct_routes(days, [(dt.date(2026, 2, 1), dt.date(2026, 2, 1)), (dt.date(2026, 3, 1), dt.date(2026, 2, 1))]).collect()
    assert {r.first_day for r in one} == {dt.date(2026, 2, 1)}
    assert distinct_routes(days.limit(0)).collect() == []
