"""Learned text models: held-out accuracy on built texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ferrolink.llm import language_id as li
from ferrolink.llm import quality_model as qm

SYLLABLES = {"aa": ["ka", "to", "mi", "ren"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["ção", "nho", "que", "os"]}


def speak(rng, language, n):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(n))


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    rows = [(i, speak(rng, lang, rng.randrange(2, 60)), lang) for i, lang in enumerate(["aa", "bb", "cc", "aa", "aa"] * 80)]
    rows += [(900, None, "aa"), (901, "12 !? ½²", "bb"), (902, "kato", None), (None, "kato", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = li.train(docs.filter("doc_id % 5 != 0"))
    assert model.languages == ["aa", "bb", "cc"]
    found = docs.withColumn("found", li.language(F.col("text"), model)).select("doc_id", "lang", "found.*").collect()
    by_id = {r.doc_id: r for r in found}
    assert [by_id[i].lang_pred for i in (900, 901, 902)] == ["und", "und", "aa"] and by_id[900].score == 0
    tested = [r for r in found if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 5 == 0]
    assert np.mean([r.lang_pred == r.lang for r in tested]) >= 0.95 and all(0 <= r.score <= 1 for r in found)
    nothing = li.train(docs.limit(0))
    assert docs.select(li.language(F.col("text"), nothing)["lang_pred"].alias("p")).distinct().collect() == [("und",)]


def test_kernel_is_the_share_of_common_grams():
    sets = np.array([li.spectrum(t) for t in ("kato mi", "kato", "ung")], dtype=np.float64)
    found = li.kernel(sets, sets)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            assert np.isclose(found[i, j], (a * b).sum() / np.sqrt(a.sum() * b.sum()))


def test_quality_model_learns_shapes_and_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.random((6000, len(qm.FEATURES)))
    labels = ((rows[:, 2] > 0.5) != (rows[:, 6] > 0.5)).astype(np.int64)
    model = qm.fit(rows[:4000], labels[:4000])
    assert (2, 6) in model.pairs
    assert ((model.score(rows[4000:]) >= 0.5) == labels[4000:]).mean() > 0.9


def test_quality_scores_of_odd_texts(spark):
    rng = random.Random(2)
    rows = [(i, speak(rng, "aa", 50) if i % 3 else speak(rng, "aa", 50).replace(" ", "## "), int(i % 3 > 0)) for i in range(600)]
    rows += [(None, "x", 1), (700, None, None), (701, "", None), (702, " \n", None), (703, "kato " * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").withColumn("shape", qm.describe(F.col("text")))
    model = qm.train(docs.filter("doc_id % 2 = 0"), "shape", "label", "doc_id")
    found = docs.withColumn("score", qm.quality(F.col("shape"), model)).select("doc_id", "label", "score").collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert all((r.score >= 0.5) == bool(r.label) for r in found if r.doc_id is not None and r.doc_id < 600)
    blank = qm.train(docs.limit(0), "shape", "label", "doc_id")
    assert docs.select(qm.quality(F.col("shape"), blank).alias("s")).distinct().collect() == [(0.5,)]
