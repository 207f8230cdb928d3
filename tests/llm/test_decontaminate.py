"""Leak search against plain dynamic programming and built copies of test items."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ferrolink.llm import decontaminate as dc


def plain_score(item, text) -> int:
    h = [[0] * (len(text) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(text, 1):
            h[i][j] = max(0, h[i - 1][j - 1] + (2 if a == b else -1), h[i - 1][j] - 1, h[i][j - 1] - 1)
    return max(map(max, h))


def test_alignment_matches_plain_dynamic_programming():
    rng = np.random.default_rng(2)
    for _ in range(200):
        item, text = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(0, 20))
        share, a, b = dc.align(item, text)
        assert round(share * 2 * item.size) == plain_score(item, text)
        assert round(share * 2 * item.size) == plain_score(item, text[a:b])


def test_copies_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    say = lambda n: rng.choices(vocabulary, k=n)
    items = [say(30) for _ in range(20)]
    formula = "at the end of the day".split()
    items[0][5:11] = formula

    def edited(words):
        out = list(words)
        out[7], out[19] = "changed", "other"
        del out[13]
        return [*out[:22], "more", *out[22:]]

    rows, want = [], {}
    for i in range(60):
        words, kind = say(120), i % 4
        if kind in (1, 2):
            copy = items[i % 20] if kind == 1 else edited(items[i % 20])
            words[40:40] = copy
            want[i] = str(i % 20)
        elif kind == 3:
            words[10:10] = formula
        rows.append((i, ", ".join(words).title(), "x"))
    rows += [(100, None, "x"), (101, "", "x"), (None, " ".join(items[3]), "x"), (102, " ".join(items[3]) + " " + " ".join(say(50_000)), "x")]
    want |= {None: "3", 102: "3"}
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaks string")
    tests = [(str(i), " ".join(w)) for i, w in enumerate(items)] + [("1", " ".join(items[1])), (None, "x"), ("n", None), ("s", "w1 w2")]
    benchmark = spark.createDataFrame(tests, "item_id string, text string")
    found = dc.find_leaks(docs, benchmark).cache()
    assert found.count() == len(rows)
    leaks = found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*").collect()
    assert {r.doc_id: r.item_id for r in leaks} == want and len(leaks) == len(want)
    assert all(r.similarity == 1 for r in leaks if r.doc_id in (1, None, 102))
    assert dc.find_leaks(docs, benchmark.limit(0)).filter("size(leaks) = 0").count() == len(rows)
    assert dc.find_leaks(docs.limit(0), benchmark).count() == 0


def test_many_equal_edits_do_not_hide_each_other(spark):
    item = [f"w{i}" for i in range(40)]
    edited = [f"x{i}" if i % 6 == 5 else w for i, w in enumerate(item)]
    rows = [(i, " ".join(edited)) for i in range(20)] + [(20, " ".join(item))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = dc.find_leaks(docs, spark.createDataFrame([("a", " ".join(item))], "item_id string, text string"))
    assert found.filter("size(leaks) = 1").count() == 21


def test_same_as_aligning_every_text_with_every_item():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["the", "of"] * 15
    items = [rng.choices(vocabulary, k=rng.randrange(13, 45)) for _ in range(12)]
    block = dc.item_block([(str(i), " ".join(w)) for i, w in enumerate(items)], dc.MIN_SIMILARITY)
    found_edited = 0
    for n in range(240):
        copy, step, kind = list(items[n % 12]), rng.choice([2, 3, 4, 5]), n % 4
        if kind == 0:
            copy[step - 1 :: step] = ["x"] * len(copy[step - 1 :: step])
        elif kind == 1:
            copy = [w for i, word in enumerate(copy) for w in ([word, "new"] if i % step == step - 1 else [word])]
        elif kind == 2:
            del copy[step - 1 :: step]
        text = rng.choices(vocabulary, k=rng.randrange(80)) + copy + rng.choices(vocabulary, k=rng.randrange(80))
        numbers = np.array([block.numbers.get(w.encode(), 0) for w in text])
        want = {str(i): share for i, words in enumerate(block.words) if (share := dc.align(words, numbers)[0]) >= dc.MIN_SIMILARITY}
        got = {leak["item_id"]: leak["similarity"] for leak in dc.leaks_in(" ".join(text), block)}
        assert got == want
        found_edited += kind < 3 and bool(want)
    assert found_edited > 100


def test_short_items_and_scripts_without_spaces():
    items = [("france", "What is the capital of France?"), ("zh", "法国的首都是哪里？"), ("few", "Yes or no?")]
    block = dc.item_block(items, dc.MIN_SIMILARITY)
    found = lambda text: [leak["item_id"] for leak in dc.leaks_in(text, block)]
    assert found("Tell me: what is the capital of Peru?") == [] and found("yes or no") == []
    assert found("Quiz. What is the capital of France? Paris") == ["france"]
    assert found("问题：法国的首都是哪里？巴黎。") == ["zh"] and found("德国的首都是哪里？") == []
