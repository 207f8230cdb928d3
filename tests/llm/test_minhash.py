"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from ferrolink.llm import minhash, queries
from ferrolink.llm.minhash import chunk_keys, similar_groups, tile_links


def plain_groups(texts: dict[int, str | None], percent: int = 85) -> dict[int, tuple]:
    """The same result from sets of word tuples, every document against every other."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    ids = sorted(texts)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if not small or 100 * small < percent * large or group[a] == group[b]:
                continue
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def edited_copies(seed: int = 3) -> list[str]:
    """Copies of a few texts with growing numbers of changed words."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3000)}"
    texts = []
    for copies in (120, 3, 2, 2, 1):
        original = [word() for _ in range(rng.randrange(40, 200))]
        texts.append(" ".join(original))
        for _ in range(copies):
            changed = list(original)
            for _ in range(rng.randrange(0, 8)):
                changed[rng.randrange(len(changed))] = word()
            texts.append(" ".join(changed))
    return texts


def found_groups(frame) -> dict[int, tuple]:
    rows = frame.collect()
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}
    assert len(found) == len(rows)
    return found


def test_equals_all_pairs(spark):
    texts = edited_copies() + ["one two three", "One  TWO three", "one two three four", "Ä b", "ä b", "", None, " \n", "x" * 100_000]
    rows = [(i, t, -i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node long, key string").repartition(6)
    assert found_groups(similar_groups(docs)) == plain_groups(dict(enumerate(texts)))


def test_equals_all_pairs_of_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    assert found_groups(queries.similar_documents(spark, sf001)) == plain_groups(texts)


def test_large_groups_are_cut_into_slices(spark, monkeypatch):
    monkeypatch.setattr(minhash, "TILE_SHINGLES", 500)
    texts = dict(enumerate(edited_copies(5)))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert found_groups(similar_groups(docs)) == plain_groups(texts)


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "d"), (None, None), (7, "")], "doc_id long, text string")
    rows = sorted(((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in similar_groups(docs).collect()))
    assert rows == [(0, 0, 0, True), (0, 1, 0, True), (0, 1, 4, False), (4, 1, 4, True), (4, 1, 4, True), (7, 0, 7, True)]
    assert similar_groups(docs.limit(0)).collect() == []


def test_signatures_within_the_distance_share_a_key():
    rng = random.Random(1)
    values = [rng.randrange(1 << 16) for _ in range(24)]
    for _ in range(300):
        other = list(values)
        for place in rng.sample(range(24), 11):
            other[place] ^= rng.randrange(1, 1 << 16)
        assert set(chunk_keys(values)) & set(chunk_keys(other))
    assert len(set(chunk_keys(values))) == 24


def test_a_tile_joins_each_group_once():
    sets = [np.arange(a, a + 100, dtype=np.uint64) for a in (0, 1, 2, 50, 51)]
    links = tile_links(np.arange(5), sets, np.ones(5, dtype=bool), np.arange(5), 85)
    assert len(links) == 3
    assert tile_links(np.arange(5), sets, np.zeros(5, dtype=bool), np.arange(5), 85) == []
    assert len(tile_links(np.arange(5), sets, np.ones(5, dtype=bool), np.array([0, 0, 0, 1, 2]), 85)) == 1
