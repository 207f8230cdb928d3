"""Bridges against a search that takes every edge out in turn."""

from __future__ import annotations

import random

import pytest

from ferrolink.operators.graph import bridges, subtree_sums
from ferrolink.plans.network import critical_links, rail_links


def reachable(edges: set[tuple], start) -> set:
    seen, todo = {start}, [start]
    while todo:
        node = todo.pop()
        for a, b in edges:
            for x, y in ((a, b), (b, a)):
                if x == node and y not in seen:
                    seen.add(y)
                    todo.append(y)
    return seen


def plain_bridges(edges: set[tuple]) -> list[tuple]:
    found = []
    for a, b in edges:
        one = reachable(edges - {(a, b)}, a)
        if b not in one:
            found.append((a, b, min(len(one), len(reachable(edges - {(a, b)}, b)))))
    return sorted(found)


@pytest.mark.parametrize("seed", [1, 2])
def test_same_as_taking_out_every_edge(spark, seed):
    rng = random.Random(seed)
    edges = {tuple(sorted(rng.sample(range(70), 2))) for _ in range(62)} | {(100 + i, 101 + i) for i in range(25)} | {(100, 125), (125, 126)}
    rows = [e if rng.random() < 0.5 else e[::-1] for e in edges] + [(5, 5), (100, 101)]
    got = sorted(map(tuple, bridges(spark.createDataFrame(rows, "src long, dst long")).collect()))
    assert got == plain_bridges(edges) and (125, 126, 1) in got


def test_sums_of_a_deep_tree(spark):
    chain = [(i, i - 1 if i else None, 1) for i in range(40)] + [(100, 20, 5)]
    rows = subtree_sums(spark.createDataFrame(chain, "node long, parent long, n long"), ["n"]).collect()
    assert {r.node: r.n for r in rows} == {i: 40 - i + (5 if i <= 20 else 0) for i in range(40)} | {100: 5}


def test_links_follow_the_calls_of_trains(spark):
    stops = [("f", s, s, float(i + 1), 1.0) for i, s in enumerate("ABCD")] + [("f", "X", "X", None, None)]
    calls = [("1", "A", " 1"), ("1", "X", "2"), ("1", "B", "3"), ("1", "D", "3"), ("1", "C", "10"), ("2", "B", "1"), ("2", "C", "2"), ("2", "B", "3"), ("3", "D", "1"), ("2", "A", "x")]
    times = spark.createDataFrame([("f", t, s, q) for t, s, q in calls], "feed_id string, trip_id string, stop_id string, stop_sequence string")
    resolved = spark.createDataFrame(stops, "feed_id string, stop_id string, stop_name string, stop_lat double, stop_lon double")
    links = rail_links(times, resolved, times.select("feed_id", "trip_id").distinct())
    assert sorted((r.src.lat2, r.dst.lat2, r.trains) for r in links.collect()) == [(1.0, 2.0, 1), (2.0, 3.0, 2)]
    assert sorted(map(tuple, critical_links(links).collect())) == [(1.0, 1.0, 2.0, 1.0, 1, 1), (2.0, 1.0, 3.0, 1.0, 2, 1)]
    assert critical_links(links.limit(0)).collect() == []
