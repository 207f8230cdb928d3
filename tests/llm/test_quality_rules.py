"""Text measures and host verdicts against plain Python on small built texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ferrolink.llm import quality_rules as qr

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_measures_match_plain_python(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t\x0b ", "one", "a b c d e f g h", "a b c d e f g h " * 3, "x\n\nx\n x\nx\r", "Ünï &|# \U0001f600 a\xa0b"]
    texts += ["".join(rng.choice(["a", "b", "c"]) + rng.choice([" ", " ", "\n", "  "]) for _ in range(rng.randrange(120))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_words string")
    got = {r.doc_id: r for r in qr.measure(docs).collect()}
    for i, text in enumerate(texts):
        want = plain_measures(text)
        assert tuple(got[i][c] for c in MEASURES) == want, text
        assert got[i].base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def clean(i: int) -> str:
    return " ".join(f"word{i}x{k}" for k in range(30))


def noisy(i: int) -> str:
    return clean(i).replace(" ", "## ")


def test_hosts_decide_what_a_failure_means(spark):
    rows = [("good", clean(i)) for i in range(3000)] + [("good", noisy(0))]
    rows += [("mixed", clean(i)) for i in range(60)] + [("mixed", noisy(i)) for i in range(20)]
    rows += [("spam", noisy(i)) for i in range(95)] + [("spam", clean(i)) for i in range(5)]
    rows += [("tiny", noisy(1)), (None, clean(1)), (None, None)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id int, source string, text string")
    judged = qr.judge(docs).withColumn("noisy", F.contains("text", F.lit("##")))
    got = {(r.source, r.noisy): (r.n, r.kept) for r in judged.groupBy("source", "noisy").agg(F.count("*").alias("n"), F.count_if("kept").alias("kept")).collect()}
    assert got == {
        ("good", False): (3000, 3000),
        ("good", True): (1, 1),  # a misfire on a host that hardly ever fails
        ("mixed", False): (60, 60),
        ("mixed", True): (20, 0),
        ("spam", False): (5, 0),
        ("spam", True): (95, 0),
        ("tiny", True): (1, 0),
        (None, False): (1, 1),
        (None, None): (1, 0),
    }


def test_no_python_runs_and_empty_tables_work(spark):
    docs = spark.createDataFrame([], "doc_id int, source string, text string")
    assert qr.judge(docs).count() == 0
    plan = qr.measure(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
