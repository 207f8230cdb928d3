"""Unbeaten journeys by train and flight against a search through all journeys of made-up timetables."""

from __future__ import annotations

import math
import random

import pytest

from ferrolink.plans import choices
from ferrolink.plans.choices import rail_air_choices
from ferrolink.session import materialize

CALLS = "feed_id string, trip_id string, seq int, leaves int, comes int, lat2 double, lon2 double, rate double"
FLIGHTS = "from_lat2 double, from_lon2 double, to_lat2 double, to_lon2 double, leaves long, comes long, grams long"
START = 6 * 3600


def km(a, b):
    la, lb = math.radians(a[0]), math.radians(b[0])
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 6371.0 * 2 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def all_journeys(calls, flights, origin):
    """Every journey that no other state (place, way of arriving) makes pointless, one by one."""
    states, todo, ends = set(), [(origin, "start", START, 0, 0)], {(origin, START, 0, 0)}
    beaten = lambda s: any(o[:2] == s[:2] and all(x <= y for x, y in zip(o[2:], s[2:], strict=True)) for o in states)
    while todo:
        state = todo.pop(0)
        if beaten(state):
            continue
        states.add(state)
        place, by, at, rides, grams = state
        found = []
        for a in calls:
            stop = a[5:7]
            wait = {"start": 0, "train": 300, "flight": 3600}[by]
            if a[3] is None or a[3] < at + wait or (km(place, stop) > 50 if by == "flight" else place != stop):
                continue
            for b in calls:
                if b[:2] == a[:2] and b[2] > a[2] and b[4] is not None and b[4] >= a[3]:
                    found.append((b[5:7], "train", b[4], rides + 1, grams + math.floor(km(stop, b[5:7]) * 1.3 * a[7] / 100 * 1000 + 0.5)))
        for f in flights:
            if km(place, f[:2]) <= 50 and f[4] >= at + 3600:
                found.append((f[2:4], "flight", f[5], rides + 1, grams + f[6]))
        todo += found
        ends |= {(s[0], *s[2:]) for s in found}
    best = {e for e in ends if not any(o != e and o[0] == e[0] and all(x <= y for x, y in zip(o[1:], e[1:], strict=True)) for o in ends)}
    return sorted((*place, at - START, rides, grams) for place, at, rides, grams in best)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_same_as_all_journeys(spark, seed):
    rng = random.Random(seed)
    places = [(40.0 + round(rng.random() * 3, 2), 5.0 + round(rng.random() * 3, 2)) for _ in range(9)]
    places[8] = (places[0][0] + 0.2, places[0][1])  # an airport close to the origin
    calls, flights = [], []
    for trip in range(18):
        time, rate = rng.randrange(5 * 3600, 14 * 3600), rng.choice([0.2, 0.6, 2.5])
        for seq in range(rng.randrange(2, 5)):
            comes, time = time, time + rng.choice([60, 300, 1800, 5000])
            calls.append(("f", f"t{trip}", seq, None if rng.random() < 0.1 else time, comes, *places[rng.randrange(8)], rate))
    for _ in range(10):
        a, b = rng.sample(places[3:], 2)
        leaves = rng.randrange(6 * 3600, 20 * 3600)
        flights.append((*a, *b, leaves, leaves + rng.randrange(1800, 7200), rng.randrange(1000, 90000)))
    got = rail_air_choices(spark.createDataFrame(calls, CALLS), spark.createDataFrame(flights, FLIGHTS), places[0]).collect()
    want = all_journeys(calls, flights, places[0])
    assert len(want) > 5 and {r[3] for r in want} >= {0, 1, 2}
    assert sorted(map(tuple, got)) == want


def test_changes_to_a_flight_take_an_hour_across_the_date_line(spark):
    flights = [(10.0, -179.9, 20.0, 20.0, START + 3599, START + 5000, 5), (10.0, -179.9, 20.0, 20.0, START + 3600, START + 6000, 5)]
    got = rail_air_choices(spark.createDataFrame([], CALLS), spark.createDataFrame(flights, FLIGHTS), (10.0, 179.9)).collect()
    assert sorted(map(tuple, got)) == [(10.0, 179.9, 0, 0, 0), (20.0, 20.0, 6000, 1, 5)]


def test_a_train_is_boarded_again_only_with_less_co2(spark, monkeypatch):
    boarded = []

    def write(df, name="table"):
        written = materialize(df, name)
        boarded.extend([written] if name == "boarded_trains" else [])
        return written

    monkeypatch.setattr(choices, "materialize", write)
    ends = [(40.0, 5.0), (41.0, 5.0)]
    calls = [("f", f"t{i}", seq, START + i * 600 + seq * 300, START + i * 600 + seq * 300, *ends[(i + seq) % 2], 1.0) for i in range(8) for seq in range(2)]
    got = rail_air_choices(spark.createDataFrame(calls, CALLS), spark.createDataFrame([], FLIGHTS), ends[0]).collect()
    assert sorted(map(tuple, got))[1][:4] == (*ends[1], 300, 1)
    rounds = [{(r["train"], r["from_seq"]): r["co2_g"] for r in b.collect()} for b in boarded]
    assert len(rounds[0]) == 8
    for earlier, later in zip(rounds, rounds[1:]):
        assert all(grams < earlier.get(call, math.inf) for call, grams in later.items())
