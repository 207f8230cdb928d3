"""Source mixes: deviation from the target weights and whole use of the input."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ferrolink.llm import mixing as mx


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 9, **{f"b{i}": 0.1 for i in range(10)}}, {"a": 1, "b": 1, "c": 1}, {"a": 0.37, "b": 0.35, "c": 0.28}])
def test_every_prefix_is_within_one_block_of_the_weights(weights):
    slots = mx.quotas(weights, 1000)
    assert sum(slots.values()) == 1000
    order = {t: s for s, taken in mx.fair_pattern(slots).items() for t in taken}
    assert sorted(order) == list(range(1000))
    seen = Counter()
    for t in range(1000):
        seen[order[t]] += 1
        assert all(abs(seen[s] - n * (t + 1) / 1000) < 1 for s, n in slots.items())


def test_mix_uses_every_row_and_meets_the_weights(spark):
    rows = [(i, "big" if i % 3 else "small", "x" * (i % 7), 5) for i in range(3000)]
    rows += [(None, None, None, 5), (7, "big", "x", 5), (7, "big", "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, slot int")
    mixed = mx.mix_sources(docs, {"big": 0.5, "small": 0.4, "": 0.1}, block_chars=50, max_epochs=100).cache()
    assert mixed.columns == ["doc_id", "source", "text", "epoch", "slot"]
    assert mixed.filter("epoch = 0").count() == len(rows)
    blocks = mixed.groupBy("slot").agg(F.count_distinct(F.coalesce("source", F.lit(""))).alias("n"), F.first("source").alias("source"), F.sum(F.length("text")).alias("size"))
    found = blocks.collect()
    assert all(r.n == 1 for r in found) and all((r["size"] or 0) <= 60 for r in found)
    share = Counter(r.source for r in found)
    end = max(r.slot for r in found) + 1
    assert abs(share["big"] - 0.5 * end) < 2 and abs(share["small"] - 0.4 * end) < 2
    again = mx.mix_sources(docs.repartition(5), {"big": 0.5, "small": 0.4, "": 0.1}, block_chars=50, max_epochs=100)
    assert again.exceptAll(mixed).count() == 0


@pytest.mark.parametrize("weights", [{"a": 1 / 3, "b": 2 / 3}, {"a": 0.37, "b": 0.35, "c": 0.28}, {"a": 1, "b": 2, "c": 4}])
def test_shares_do_not_drift_over_many_periods(weights):
    slots = mx.quotas(weights)
    pattern, period, total = mx.fair_pattern(slots), sum(slots.values()), sum(weights.values())
    for s, w in weights.items():
        for k in (0, 1, 500, 999):
            for i, slot in enumerate(pattern[s]):
                time = k * period + slot
                assert abs(k * slots[s] + i + 1 - w / total * (time + 1)) < 1


def test_tiny_source_beside_a_huge_one_is_not_repeated_without_end(spark):
    rows = [(i, "huge", 1000) for i in range(60_000)] + [(-1, "tiny", 5), (-2, "small", 1000), (-3, "small", 900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long")
    for weights in (None, {"huge": 0.4, "tiny": 0.3, "small": 0.3}):
        mixed = mx.mix_sources(docs, weights, size=F.col("n"), block_chars=1000).cache()
        used = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
        assert len(used) == len(rows) and used[-1] == mx.MAX_EPOCHS and used[0] == 1
        slots = sorted(r.slot for r in mixed.filter("source = 'tiny'").collect())
        end = mixed.agg(F.max("slot")).first()[0]
        assert end < 60_000 * 1.001 and all(abs(slot / end - (i + 0.5) / 4) < 0.17 for i, slot in enumerate(slots))
        assert mixed.select("slot", "source").distinct().groupBy("slot").count().filter("count > 1").count() == 0


def test_empty_table_and_wrong_weights(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mx.mix_sources(docs).count() == 0
    with pytest.raises(ValueError):
        mx.quotas({"a": 0.0})


def test_slots_are_nearest_to_the_weights_with_many_sources():
    few = mx.quotas({"hot": 1 / 3, **{f"s{i}": 2 / 57 for i in range(19)}})
    assert abs(few["hot"] - sum(few.values()) / 3) < 1
    many = mx.quotas({"hot": 0.3, **{f"s{i}": 0.7 / 12_000 for i in range(12_000)}})
    assert abs(many["hot"] / sum(many.values()) - 0.3) < 0.003 and min(many.values()) >= 1
    assert mx.quotas({"a": 1e9, "b": 1, "c": 1}, 100) == {"a": 98, "b": 1, "c": 1}
