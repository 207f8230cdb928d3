"""Earliest arrivals against a search call by call over made-up timetables."""

from __future__ import annotations

import random

import pytest

from ferrolink.plans.reach import CHANGE_SECONDS, START_SECONDS, rail_reach

CALLS = "feed_id string, trip_id string, seq int, leaves int, comes int, lat2 double, lon2 double, station_name string"


def slow_reach(calls, origin):
    best, ready = {origin: START_SECONDS}, {origin: START_SECONDS}
    while True:
        earlier = {}
        for a in calls:
            if a[3] is None or a[5:7] not in ready or a[3] < ready[a[5:7]]:
                continue
            for b in calls:
                if b[:2] == a[:2] and b[2] > a[2] and b[4] is not None and b[4] >= a[3]:
                    place = b[5:7]
                    if b[4] < min(best.get(place, 10**9), earlier.get(place, 10**9)):
                        earlier[place] = b[4]
        if not earlier:
            return {p: (t - START_SECONDS) / 60 for p, t in best.items()}
        best |= earlier
        ready |= {p: t + CHANGE_SECONDS for p, t in earlier.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_same_as_slow_search(spark, seed):
    rng = random.Random(seed)
    calls = []
    for trip in range(25):
        time = rng.randrange(5 * 3600, 12 * 3600)
        for seq in range(rng.randrange(2, 6)):
            # Some calls lack a time, some lie before the call ahead of them, some repeat a sequence.
            comes, time = time, time + rng.choice([60, 300, 1800, 5000, -900])
            place = rng.randrange(14)
            gap = rng.random() < 0.1
            calls.append(("f", f"t{trip}", seq - gap, None if gap else time, comes, float(place), 1.0, f"s{place}"))
    df = spark.createDataFrame(calls + calls[:10], CALLS)
    got = {(r.lat2, r.lon2): r.minutes for r in rail_reach(df, (3.0, 1.0)).collect()}
    want = slow_reach(calls, (3.0, 1.0))
    assert len(want) > 3
    assert got == pytest.approx(want)


def test_busiest_place_is_the_start_and_nothing_gives_nothing(spark):
    calls = [("f", "a", 1, 30000, 30000, 2.0, 1.0, "B"), ("f", "a", 2, 31000, 31000, 1.0, 1.0, "A"), ("f", "b", 1, 1, 1, 2.0, 1.0, "B")]
    got = [tuple(r) for r in rail_reach(spark.createDataFrame(calls, CALLS)).orderBy("minutes").collect()]
    assert got == [(2.0, 1.0, "B", 0.0), (1.0, 1.0, "A", pytest.approx(9400 / 60))]
    assert rail_reach(spark.createDataFrame([], CALLS)).count() == 0
