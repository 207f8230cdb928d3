"""Passage removal against a plain sequential version on small built texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ferrolink.llm import substring_dedup as sd


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def sentence(rng, n):
    return " ".join(words(rng, n)).capitalize() + "."


def plain(docs: dict[int, str]) -> dict[int, str]:
    """Goes through the documents by id and remembers every piece met so far."""
    met, out = set(), {}
    for i in sorted(docs):
        own = set() if (found := sd.pieces(docs[i])) is None else set(found.digests().tolist())
        left, at = "", 0
        for a, b in sd.repeated_spans(docs[i], np.array(sorted(own & met), dtype=np.int64)):
            left += docs[i][at:a]
            at = b
        out[i] = left + docs[i][at:]
        met |= own
    return out


def test_matches_sequential_version(spark):
    rng = random.Random(3)
    pool = [sentence(rng, rng.randrange(1, 20)) for _ in range(60)]
    docs = {}
    for i in range(150):
        parts = [rng.choice(pool) if rng.random() < 0.6 else sentence(rng, 8) for _ in range(rng.randrange(12))]
        docs[i] = rng.choice([" ", "\n"]).join(parts)
    docs[200] = docs[199] = " ".join(pool)
    rows = [(i, t, 1, "x") for i, t in docs.items()]
    found = sd.remove_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string, removed int, __x string")).collect()
    assert {r.doc_id: r.text for r in found} == plain(docs)
    for r in found:
        original, left, at = docs[r.doc_id], "", 0
        for a, b in r.removed:
            left += original[at:a]
            at = b
        assert left + original[at:] == r.text
    assert any(r.removed for r in found) and found[0].__fields__ == ["doc_id", "text", "__x", "removed"]


def test_passages_inside_a_line_and_whole_lines_go(spark):
    rng = random.Random(9)
    passage = " ".join(sentence(rng, 12) for _ in range(6))
    own = [" ".join(words(rng, 40)) for _ in range(4)]
    line = "Read more about it here."
    rows = [
        (1, passage), (2, f"{own[0]} {passage} {own[1]}"), (3, line), (4, f"{own[2]}\n\n  read MORE about it here.\n\n{own[3]}\nTop\nTop"), (5, None), (None, own[2]), (6, ""),
        (7, f"{own[2][:20]} one, {line} And two."), (8, line),
    ]
    got = {r.doc_id: r.text for r in sd.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    last_five = " ".join(passage.split()[12:])
    assert got[1] == passage and last_five not in got[2] and len(got[2].split()) <= 80 + 12
    assert own[0] in got[2] and own[1] in got[2]
    assert got[4] == f"{own[2]}\n\n\n{own[3]}\nTop\n"
    assert (got[3], got[5], got[6], got[None], got[8]) == (line, None, "", own[2], "")
    assert got[7] == rows[7][1]  # a short phrase inside a line stays
    assert sd.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("mark", ["", ",", "."])
def test_long_passages_go_however_they_are_punctuated(mark):
    rng = random.Random(4)
    for _ in range(200):
        passage = [w + mark * (rng.random() < 0.6) for w in words(rng, sd.SAMPLE_WINDOW + sd.MIN_RUN_WORDS - 1)]
        before, after = ([f"own{rng.random()}" for _ in range(rng.randrange(60))] for _ in range(2))
        first = " ".join([*words(rng, rng.randrange(60)), *passage, *words(rng, rng.randrange(60))])
        second = " ".join([*before, *passage, *after])
        spans = sd.repeated_spans(second, sd.pieces(first).digests())
        cut = " ".join(second[a:b] for a, b in spans).split()
        assert len(cut) >= sd.MIN_RUN_WORDS and set(cut) <= set(passage)


def test_lines_match_a_plain_set_of_lines():
    rng = random.Random(5)
    pool = [sentence(rng, rng.randrange(1, 20)) for _ in range(300)]
    met_lines, met = set(), set()
    for _ in range(150):
        lines = [rng.choice(pool) if rng.random() < 0.6 else sentence(rng, 8) for _ in range(rng.randrange(1, 12))]
        text, want = "\n".join(lines), []
        for line in lines:
            if line not in met_lines:
                want.append(line)
            met_lines.add(line)
        left, at = "", 0
        for a, b in sd.repeated_spans(text, np.array(sorted(met), dtype=np.int64)):
            left += text[at:a]
            at = b
        assert (left + text[at:]).split("\n") == want or (left + text[at:]).rstrip("\n").split("\n") == (want or [""])
        met |= set(sd.pieces(text).digests().tolist())


def test_what_stands_between_repeated_clauses_stays():
    rng = random.Random(6)
    first, second = (", ".join(" ".join(words(rng, 7)) for _ in range(5)) for _ in range(2))
    met = sd.pieces(f"{first}, {second}.").digests()
    text = f"{first}, Maria Lopez, {second}."
    left, at = "", 0
    for a, b in sd.repeated_spans(text, met):
        left, at = left + text[at:a], b
    assert "Maria Lopez," in left + text[at:] and len((left + text[at:]).split()) < 20


def test_every_removed_word_stands_earlier(spark):
    """Looks for three words around each removed one, or its line, in the texts before it."""
    rng = random.Random(8)
    pool = [sentence(rng, rng.randrange(1, 12)).replace(".", rng.choice([",", ".", ""])) for _ in range(80)]
    docs = []
    for _ in range(300):
        start, size = rng.randrange(60), rng.randrange(20)
        parts = [x for p in pool[start : start + size] for x in ([p] if rng.random() < 0.8 else [p, f"own{rng.randrange(10**9)},"])]
        docs.append("".join(x + rng.choice([" ", " ", " ", "\n"]) for x in parts))
    found = sd.remove_repeated_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string")).collect()
    near, lines, removed = set(), set(), 0
    for r in sorted(found, key=lambda r: r.doc_id):
        gone = [(s.start, s.end) for s in r.removed]
        place, all_words = 0, []
        for line in docs[r.doc_id].split("\n"):
            at = place
            for w in line.split():
                at = docs[r.doc_id].index(w, at)
                all_words.append((w.lower(), " ".join(line.lower().split()), any(a <= at < b for a, b in gone)))
                at += len(w)
            place += len(line) + 1
        plain_words = [w for w, _, _ in all_words]
        for i, (_, line, is_gone) in enumerate(all_words):
            if is_gone:
                removed += 1
                assert line in lines or any(tuple(plain_words[j : j + 3]) in near for j in range(max(i - 2, 0), i + 1))
            near.add(tuple(plain_words[max(i - 2, 0) : i + 1]))
            if i + 1 == len(all_words) or all_words[i + 1][1] != line:
                lines.add(line)
    assert removed > 1000
