"""SimHash groups against plain Python over every pair of small built texts."""

from __future__ import annotations

import random

import numpy as np
from xxhash import xxh64_intdigest

from ferrolink.llm import simhash as sh


def plain_fingerprint(text: str | None) -> int:
    tokens = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    spans = [tokens[i : i + 3] for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxh64_intdigest(b" ".join(s), 42) for s in spans]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 3:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in prints}


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice(["Rail", "air", "Été", "night", "x", "trip"]) + str(rng.randrange(90)) for _ in range(150)) for _ in range(12)]
    texts = [None, "", " \n\t", "one", "One", "two words", "two words", *base, *base[:3]]
    texts += [t.replace(" ", "  ", 4) + " end" for t in base] + [" ".join(t.split()[:-1]) for t in base]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = sh.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    want = plain_groups(prints)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len(got) == len(texts)


def test_links_join_everything_within_the_radius(spark, monkeypatch):
    monkeypatch.setattr(sh, "TILE_ROWS", 8)
    monkeypatch.setattr(sh, "STRIP_ROWS", 4)
    rng = random.Random(1)
    seeds = [rng.getrandbits(64) for _ in range(40)] + [0, (1 << 64) - 1]
    values = set(seeds)
    for s in seeds:
        for _ in range(12):
            for b in rng.sample(range(64), rng.randrange(1, 6)):
                s ^= 1 << b
            values.add(s)
    values = sorted(values)
    rows = [(int(np.uint64(v).astype(np.int64)),) for v in values]
    links = sh.linked_prints(spark.createDataFrame(rows, "print long")).collect()
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for r in links:
        a, b = sorted((find(r.src % (1 << 64)), find(r.dst % (1 << 64))))
        root[b] = a
    index = dict(enumerate(values))
    want = plain_groups(index)
    got = {}
    for i, v in index.items():
        got.setdefault(find(v), []).append(i)
    assert {i: min(g) for g in got.values() for i in g} == want


def test_null_ids_and_empty_table(spark):
    rows = [(None, "a b c d"), (3, "a b c d"), (5, "a b c d"), (None, "lonely text here now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = sh.near_duplicate_groups(docs)
    assert sorted((r.doc_id is None, r.component_id) for r in groups.collect() if r.component_id) == [(False, 3), (False, 3), (True, 3)]
    assert sorted(r.text for r in sh.keep_one_per_group(docs, groups).collect()) == ["a b c d", "a b c d", "lonely text here now"]
    assert sh.near_duplicate_groups(docs.limit(0)).count() == 0
