"""The corpus pipeline as a whole, on built documents with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_planted_ones(spark, tmp_path):
    rng = random.Random(5)
    say = lambda n: " ".join("".join(rng.choices(["ka", "to", "mi", "ren", "sol"], k=3)) for _ in range(n)).capitalize() + "."
    clean = {i: " ".join(say(12) for _ in range(8)) for i in range(60)}
    item = say(30)
    texts = dict(clean)
    texts[100] = clean[7]  # a copy
    texts[101] = " ".join([say(12), item, say(12), say(30)])  # a leaked test item
    texts[102] = "too short"
    texts[103], texts[104] = None, ""
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "x") for i, t in texts.items()]
    rows.append((None, say(40), None, None, None, None))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*documents.columns, "epoch", "slot"]
    assert {r.doc_id: r.text for r in mixed.filter("doc_id IS NOT NULL").collect()} == clean
    docs = documents.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.count() == 0
