"""Trains of several feeds recognised as one, against a comparison of all trains with all others."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

from ferrolink.plans.merging import border_crossings, merged_timetable, same_trains

CALLS = "feed_id string, trip_id string, stop_id string, seq int, leaves int, lat double, lon double"
DAYS = "feed_id string, trip_id string, days array<date>"


def km(a, b):
    la, lb = math.radians(a[0]), math.radians(b[0])
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 6371.0 * 2 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def published(seed: int) -> tuple[list, list]:
    """Made-up trains, most of them in two or three feeds with small differences in place and time."""
    rng, calls, days = random.Random(seed), [], []
    for train in range(60):
        stops = [(rng.uniform(45, 47), rng.uniform(5, 7)) for _ in range(4)]
        start, runs = rng.randrange(300, 330) * 60, [dt.date(2026, 3, d) for d in rng.sample(range(1, 6), 2)]
        for feed in rng.sample("abc", rng.choice([1, 2, 2, 3])):
            trip = f"t{rng.randrange(10**6)}"
            later, off = rng.choice([0, 60, 120, 180]), rng.choice([0.0, 0.005, 0.008, 0.012])
            first = rng.choice([0, 0, 1, 3])
            for seq, (lat, lon) in list(enumerate(stops))[first:]:
                calls.append((feed, trip, f"s{seq}", seq * 10, start + seq * 1800 + later, lat + off, lon))
            days.append((feed, trip, runs if rng.random() < 0.8 else [dt.date(2026, 4, 1)]))
    return calls + calls[:5], days


def plain_groups(calls, days) -> dict:
    trains, runs = defaultdict(set), {d[:2]: set(d[2]) for d in days}
    for c in calls:
        trains[c[:2]].add((c[3], c[4], c[5], c[6]))
    group = {t: t for t in trains}
    for a, b in combinations(trains, 2):
        if a[0] == b[0] or not runs[a] & runs[b]:
            continue
        agree = [(x[0], y[0]) for x in trains[a] for y in trains[b] if abs(x[1] - y[1]) <= 120 and km(x[2:], y[2:]) <= 1]
        if any(p[0] != q[0] and p[1] != q[1] for p, q in combinations(agree, 2)):
            group = {t: group[a] if g == group[b] else g for t, g in group.items()}
    members = defaultdict(list)
    for t, g in group.items():
        members[g].append("|".join(t))
    return {t: (min(members[g]), len(members[g])) for t, g in group.items()}


def test_same_as_comparing_all_trains(spark):
    calls, days = published(3)
    frames = spark.createDataFrame(calls, CALLS), spark.createDataFrame(days, DAYS)
    publications = same_trains(*frames)
    got = {(r.feed_id, r.trip_id): (r.train_id, r.publications) for r in publications.collect()}
    want = plain_groups(calls, days)
    assert got == want and {n for _, n in want.values()} >= {1, 2, 3}
    trains, merged = merged_timetable(publications, *frames)
    rows = trains.collect()
    assert sorted(r.train_id for r in rows) == sorted({t for t, _ in want.values()})
    assert {(r.feed_id, r.trip_id) for r in merged.select("feed_id", "trip_id").distinct().collect()} == {(r.feed_id, r.trip_id) for r in rows}


def test_border_crossings_count_a_train_once(spark):
    stops = spark.createDataFrame([("a", "1", "fr"), ("a", "2", "nan"), ("a", "3", " DE "), ("b", "1", "FR"), ("b", "3", "DE")], "feed_id string, stop_id string, stop_country string")
    times = [("a", "x", "1", "21:50:00", "21:55:00", "1"), ("a", "x", "2", "22:00:00", "", "2"), ("a", "x", "3", "22:30:00", "", "3"), ("b", "y", "1", "", "21:56", "7"), ("b", "y", "3", "22:25", "", "8")]
    times += [("b", "z", "3", "9:00", "9:00", "1"), ("b", "z", "1", "8:00", "8:00", "2"), ("b", "z", "1", "8:30", "8:30", "x")]
    stop_times = spark.createDataFrame(times, "feed_id string, trip_id string, stop_id string, arrival_time string, departure_time string, stop_sequence string")
    day = [dt.date(2026, 3, d) for d in (1, 2, 3)]
    days = spark.createDataFrame([("a", "x", day[:2]), ("b", "y", day[1:]), ("b", "z", day[:1])], DAYS)
    publications = spark.createDataFrame([("a", "x", "a|x", 2), ("b", "y", "a|x", 2)], "feed_id string, trip_id string, train_id string, publications long")
    found = border_crossings(stop_times, stops, days.select("feed_id", "trip_id"), days, publications).collect()
    assert sorted(map(tuple, found)) == [("DE", "FR", 1, 1, 0, None), ("FR", "DE", 1, 3, 1, 29.0)]
