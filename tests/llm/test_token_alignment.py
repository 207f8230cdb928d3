"""Token alignment against a plain version that walks through both token lists."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ferrolink.llm import queries
from ferrolink.llm.token_alignment import align_tokens, merged_counts, read_run, runs_of
from ferrolink.llm.token_counts import byte_alphabet

TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "The quick brown fox jumps over the lazy dog.",
    "the the the  the\n\nthe\tthe",
    "",
    None,
    " ",
    "<s> and </s> and <|endoftext|> are plain text here",
    "Größe, naïve, 東京都, Ǻ 🙂 ﬁ",
    "ⅷ ꟿ new letters",
    "x" * 5000,
    "ß",
]


@pytest.fixture(scope="module")
def vocabularies() -> tuple[str, bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, queries.VOCABULARY), encoding="utf-8") as text, open(os.path.join(folder, queries.PIECE_MODEL), "rb") as model:
        return text.read(), model.read()


def plain_alignment(texts: dict[int, str | None], byte_vocabulary: str, piece_model: bytes) -> dict[int, tuple]:
    """The same figures, token by token, with all links in one dictionary."""
    left, right = Tokenizer.from_str(byte_vocabulary), sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    left.encode_special_tokens = True
    byte_of = {c: b for b, c in enumerate(byte_alphabet())}
    groups, links = {}, {}
    for i, text in texts.items():
        if not text:
            continue
        a = [(t, bytes(byte_of[c] for c in left.id_to_token(t))) for t in left.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for t in right.encode(text):
            piece = right.id_to_piece(t)
            b.append((t, bytes([int(piece[3:5], 16)]) if right.is_byte(t) else piece.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            continue
        groups[i], links[i] = [], []
        while a:
            one, two, ahead = [a.pop(0)], [b.pop(0)], 0
            ahead = len(one[0][1]) - len(two[0][1])
            while ahead:
                more = (b if ahead > 0 else a).pop(0)
                (two if ahead > 0 else one).append(more)
                ahead += -len(more[1]) if ahead > 0 else len(more[1])
            groups[i].append(([t for t, _ in one], [t for t, _ in two]))
            links[i].append((two[-1][0], one[-1][0]))
    count = Counter(pair for found in links.values() for pair in found)
    highest: dict[int, int] = {}
    for (right_id, _), n in count.items():
        highest[right_id] = max(n, highest.get(right_id, 0))
    out = {}
    for i in texts:
        if i not in groups:
            out[i] = (0, 0, 0, 0, 0, 0, "")
            continue
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups[i])
        own = [count[pair] for pair in links[i]]
        best = sum(count[pair] == highest[pair[0]] for pair in links[i])
        sizes = [sum(len(g[side]) for g in groups[i]) for side in (0, 1)]
        out[i] = (*sizes, len(groups[i]), len(own), best, sum(own), hashlib.sha256(text.encode()).hexdigest())
    return out


def test_equals_plain_alignment(spark, vocabularies):
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, n_a int").repartition(4)
    found = {r[0]: tuple(r[1:]) for r in align_tokens(docs, *vocabularies).collect()}
    assert found == plain_alignment({r[0]: r[1] for r in rows}, *vocabularies)


def test_equals_plain_alignment_of_documents(spark, sf0001, vocabularies):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    found = {r[0]: tuple(r[1:]) for r in queries.aligned_tokens(spark, sf0001).collect()}
    assert found == plain_alignment(texts, *vocabularies)


def test_repeated_and_missing_ids_keep_their_rows(spark, vocabularies):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one two"), (2, None)], "doc_id long, text string")
    rows = align_tokens(docs, *vocabularies).collect()
    assert len(rows) == 4
    assert {r.count_sum for r in rows if r.n_links} == {3 * r.n_links for r in rows if r.n_links}
    assert align_tokens(docs.limit(0), *vocabularies).collect() == []


def test_runs_merge_to_the_counts_of_all_links():
    import numpy as np

    left, right = np.array([5, 5, 7, 5]), np.array([16, 16, 32, 16])
    runs = [list(runs_of([left, left[:1]], [right, right[:1]], [0, 3])), list(runs_of([left], [right], [1]))]
    assert [digit for run in runs for digit, _, _ in run] == [0, 0]
    merged = dict(merged_counts(pairs for run in runs for _, pairs, _ in run))
    assert merged == {16 << 24 | 5: 7, 32 << 24 | 7: 2}
    records, times = read_run(runs[0][0][2])
    assert dict(zip(records.tolist(), times.tolist(), strict=True)) == {(16 << 24 | 5) << 16: 3, (16 << 24 | 5) << 16 | 3: 1, (32 << 24 | 7) << 16: 1}
