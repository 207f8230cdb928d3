"""Graph operators against plain Python versions on small graphs built here."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from ferrolink.operators.graph import bfs_hops, components_by_groups, connected_components, pagerank

EDGES = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 6), (6, 7), (4, 4), (8, 9), (9, 8), (2, 3)]


def test_components_match_union_find(spark):
    memberships = [("a", "g1"), ("b", "g1"), ("b", "g2"), ("c", "g2"), ("d", "g3"), ("e", "g4"), ("e", "g3"), ("f", "g5")]
    got = {r.node: r.component for r in components_by_groups(spark.createDataFrame(memberships, "node string, group string")).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_group = defaultdict(list)
    for n, g in memberships:
        by_group[g].append(n)
    for nodes in by_group.values():
        for n in nodes[1:]:
            ra, rb = find(nodes[0]), find(n)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = sorted({n for n, _ in memberships})
    roots = {n: find(n) for n in nodes}
    want = {n: min(m for m in nodes if roots[m] == roots[n]) for n in nodes}
    assert got == want


def test_long_chain_of_groups_is_one_component(spark):
    links = [(f"s{i:03d}", f"g{g}") for i in range(150) for g in (i, i + 1)]
    got = components_by_groups(spark.createDataFrame(links, "node string, group string")).collect()
    assert len(got) == 150 and {r.component for r in got} == {"s000"}


def test_components_ignore_null_ends_and_loops(spark):
    edges = [(5, 4), (4, 9), (7, 7), (None, 3), (2, 1), (1, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {4: 4, 5: 4, 9: 4, 1: 1, 2: 1}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_pagerank_that_cannot_settle_raises(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 2)], "src int, dst int")
    with pytest.raises(RuntimeError, match="rounds"):
        pagerank(edges, tol=-1.0, check_every=1, max_rounds=2)


def test_bfs_matches_python(spark):
    both = EDGES + [(b, a) for a, b in EDGES]
    edges = spark.createDataFrame(both, "src int, dst int")
    origin = spark.createDataFrame([(1,)], "node int")
    got = {r.node: r.hops for r in bfs_hops(edges, origin).collect()}
    adj = defaultdict(set)
    for a, b in both:
        adj[a].add(b)
    want, q = {1: 0}, deque([1])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in want:
                want[v] = want[u] + 1
                q.append(v)
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    plain = [(a, b) for a, b in EDGES if a != b]
    both = plain + [(b, a) for a, b in plain]
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame(both, "src int, dst int"), tol=1e-12).collect()}
    nodes = sorted({n for e in both for n in e})
    deg = defaultdict(int)
    for a, _ in both:
        deg[a] += 1
    r = {n: 1 / len(nodes) for n in nodes}
    for _ in range(500):
        nxt = {n: 0.15 / len(nodes) for n in nodes}
        for a, b in both:
            nxt[b] += 0.85 * r[a] / deg[a]
        r = nxt
    assert sum(got.values()) == pytest.approx(1.0)
    for n in nodes:
        assert got[n] == pytest.approx(r[n], rel=1e-6)
