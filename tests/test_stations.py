"""Nearest stations and similar names against a comparison of everything with everything."""

from __future__ import annotations

import math
import random
import re

import pytest

from ferrolink.plans.stations import nearest_stations, similar_station_names


def km(a, b):
    la, lb = math.radians(a[0]), math.radians(b[0])
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 6371.0 * 2 * math.atan2(math.sqrt(h), math.sqrt(max(1 - h, 0.0)))


@pytest.mark.parametrize("stations", [60, 2, 0])
def test_nearest_on_the_whole_globe(spark, stations):
    rng = random.Random(stations)
    places = [(round(rng.uniform(40, 55), 4), round(rng.uniform(-5, 20), 4)) for _ in range(stations)]
    places += [(89.9, 10.0), (70.0, 179.95), (70.0, -179.9)] if stations > 2 else []
    airports = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(25)] + [(50.0, 8.0), (89.5, -170.0), (70.0, -180.0), (70.0, 180.0), (-48.0, -170.0)]
    frame = spark.createDataFrame([(f"A{i:03d}", *p) for i, p in enumerate(airports)] + [("FAR", 95.0, 1.0)], "icao_code string, lat double, lon double")
    found = nearest_stations(frame, spark.createDataFrame([(*p, "S") for p in places], "lat4 double, lon4 double, station_name string")).collect()
    want = {(f"A{i:03d}", n): p for i, a in enumerate(airports) for n, p in enumerate(sorted(places, key=lambda p: (round(km(a, p), 6), p))[:3], 1)}
    assert {(r.icao_code, r["rank"]): (r.lat4, r.lon4) for r in found} == want and len(found) == len(want)
    for r in found:
        assert r.distance_km == pytest.approx(km(airports[int(r.icao_code[1:])], (r.lat4, r.lon4)), abs=1e-6)


def plain_pairs(stops: list[tuple]) -> list[tuple]:
    feeds: dict[str, set] = {}
    for feed, name in stops:
        name = re.sub(r"\s+", " ", re.sub(r"\([^)]*\)", "", (name or "").lower())).strip(" ")
        if name:
            feeds.setdefault(name, set()).add(feed)
    runs = {n: {f" {n} "[i : i + 3] for i in range(len(n))} for n in feeds}
    found = []
    for a in feeds:
        for b in feeds:
            if a < b and len(feeds[a] | feeds[b]) > 1:
                likeness = len(runs[a] & runs[b]) / len(runs[a] | runs[b])
                if likeness >= 0.6:
                    found.append((a, b, likeness, len(feeds[a]), len(feeds[b])))
    return sorted(found)


def test_all_similar_names_are_found(spark):
    rng = random.Random(2)
    names = ["Gare de Lyon", "GARE  DE LYON (Paris)", "Gare de Lyons", "Köln Hbf", "Koln Hbf", "Köln Hbf.", "", None, "(x)", "A", "a", "Ab", "aaaa", "aaaaa"]
    for _ in range(150):
        base = list("station " + rng.choice(["northend", "southbury", "eastwickham", "weston mare"]))
        for _ in range(rng.randrange(4)):
            base[rng.randrange(len(base))] = rng.choice("abcdé ")
        names.append("".join(base))
    stops = [(f"f{rng.randrange(3)}", n) for n in names] + [("f9", "Gare de Lyon"), ("f9", "Gare de Lyon")]
    got = similar_station_names(spark.createDataFrame(stops, "feed_id string, stop_name string")).collect()
    want = plain_pairs(stops)
    assert len(want) > 100 and sorted(map(tuple, got)) == want
