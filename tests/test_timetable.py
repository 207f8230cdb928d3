"""Trains under way, gaps between departures and totals against plain loops over made-up trains."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from ferrolink.plans.analysis import trip_cube
from ferrolink.plans.timetable import service_gaps, timed_trains, trains_under_way
from ferrolink.plans.traffic import on_days

DAYS = [dt.date(2026, 3, d) for d in (1, 2, 3, 5)]
TRIP = (
    "feed_id string, trip_id string, transport_type string, departure_country string, departure_lat double, departure_lon double, arrival_lat double, "
    "arrival_lon double, departure_time_raw string, _first_arrival_raw string, arrival_time_raw string, _last_departure_raw string"
)


@pytest.fixture(scope="module")
def timetable(spark):
    """Trains with their services, the frames the jobs read, and (country, pair, times, days) of each train."""
    rng = random.Random(4)
    clock = lambda s: f"{s // 3600}:{s % 3600 // 60:02d}" + (f":{s % 60:02d}" if s % 60 else "")
    runs = {f"s{i}": sorted(rng.sample(DAYS, rng.randrange(1, 4))) for i in range(4)}
    dates = [("f", s, f"{d:%Y%m%d}", "1") for s, days in runs.items() for d in days]
    rows, services, plain = [], [], []
    for i in range(70):
        leaves = rng.randrange(0, 27 * 60) * 60 + rng.choice([0, 0, 30])
        comes = leaves + rng.choice([0, 600, 3600, 5 * 3600, 30 * 3600])
        country, own = rng.choice(["FR", "DE", None]), rng.sample(sorted(runs), rng.choice([1, 2]))
        ends = rng.choice([(48.001, 2.0, 50.0, 4.0), (48.004, 2.0, 50.0, 4.0), (50.0, 4.0, 48.0, 2.0), (0.0, 4.0, 48.0, 2.0)])
        times = (clock(leaves), "1:00", clock(comes), "2:00") if i % 5 else ("", clock(leaves), None, clock(comes))
        rows.append(("f", f"t{i}", "train", country, *ends, *times))
        services += [("f", f"t{i}", s) for s in own]
        plain.append((country, ends, leaves, comes, {d for s in own for d in runs[s]}))
    rows += [("f", "t0x", "train", "FR", 48.0, 2.0, 50.0, 4.0, "soon", None, "9:00", None), ("f", "air", "avion", "FR", 48.0, 2.0, 50.0, 4.0, "8:00", None, "9:00", None)]
    services += [("f", "t0x", "s0"), ("f", "air", "s0"), ("f", "t1", services[1][2])]
    weekdays = ", ".join(f"{d} string" for d in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"))
    calendar = spark.createDataFrame([], f"feed_id string, service_id string, {weekdays}, start_date string, end_date string")
    trips = spark.createDataFrame(services, "feed_id string, trip_id string, service_id string")
    exceptions = spark.createDataFrame(dates, "feed_id string, service_id string, date string, exception_type string")
    return timed_trains(spark.createDataFrame(rows, TRIP), trips), calendar, exceptions, plain


def test_trains_under_way(timetable):
    *frames, plain = timetable
    seconds, trains = defaultdict(Counter), Counter()
    for country, _, leaves, comes, days in plain:
        for day in days:
            for later in range(4):
                a, b = max(leaves - later * 86400, 0), min(comes - later * 86400, 86400)
                if a < b:
                    key = (day + dt.timedelta(days=later), country)
                    trains[key] += 1
                    seconds[key].update(range(a // 30, b // 30))
    want = []
    for (day, country), running in seconds.items():
        peak = max(running.values())
        first = min(t for t, n in running.items() if n == peak) * 30
        want.append((day, country, trains[day, country], peak, f"{first // 3600:02d}:{first % 3600 // 60:02d}:{first % 60:02d}"))
    assert sorted(map(tuple, trains_under_way(*frames).collect()), key=str) == sorted(want, key=str)


def test_service_gaps(timetable):
    *frames, plain = timetable
    times = defaultdict(list)
    for _, ends, leaves, _, days in plain:
        for day in days if ends[0] else ():
            times[(day, *(round(x, 2) for x in ends))].append(leaves)
    want = []
    for key, found in times.items():
        found.sort()
        gaps = [(b - a, -a) for a, b in zip(found, found[1:], strict=False)]
        gap, start = max(gaps, default=(None, None))
        want.append((*key, len(found), None if gap is None else gap / 60, None if gap is None else -start / 60))
    assert sorted(map(tuple, service_gaps(*frames).collect()), key=str) == sorted(want, key=str)


def test_the_days_of_all_services_are_never_sent_whole(timetable):
    """A short calendar stands for many days, so its size says nothing about theirs."""
    plan = service_gaps(*timetable[:3])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[feed_id#\d+, service_id#\d+\]", plan)


def test_every_total_is_the_sum_of_its_trips(spark):
    trips = [(m, c, s, float(i), 2.0 * i) for i, (m, c, s) in enumerate(product(["train", "avion"], ["FR", None, "DE"], ["TGV", None, "tgv"]))] * 2
    want = Counter()
    for *dims, km, co2 in trips:
        for flags in product([False, True], repeat=3):
            key = (*(None if flag else d for d, flag in zip(dims, flags, strict=True)), *flags)
            want[key, "n"] += 1
            want[key, "km"] += km
            want[key, "co2"] += co2
    rows = trip_cube(spark.createDataFrame(trips, "transport_type string, departure_country string, specificite string, distance_km double, co2_kg double")).collect()
    got = {(tuple(r[:6]), name): value for r in rows for name, value in zip(("n", "km", "co2"), r[6:], strict=True)}
    assert len(rows) == 3 * 4 * 4 and got == want


def test_days_multiply_seconds_not_trains(spark, timetable, monkeypatch):
    """100 trains of one service that leave and arrive at 20 different times are 20 changes on each day."""
    given = []

    def counted(rows, *calendars):
        given.append(rows.count())
        return on_days(rows, *calendars)

    monkeypatch.setattr("ferrolink.plans.timetable.on_days", counted)
    trains = [("f", ["s0"], "FR", 3600 + a, 7200 + b) for a, b in product(range(10), range(10))]
    frame = spark.createDataFrame(trains, "feed_id string, services array<string>, departure_country string, leaves int, comes int")
    found = trains_under_way(frame, *timetable[1:3]).collect()
    assert given == [20]
    assert found and {tuple(r[1:]) for r in found} == {("FR", 100, 100, "01:00:09")}
