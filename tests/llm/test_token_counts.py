"""Token counts against the tokenizers library on built and odd texts."""

from __future__ import annotations

import os
import random
import sys
import time

import pytest
from tokenizers import Tokenizer, pre_tokenizers

from ferrolink.llm import token_counts as tc


@pytest.fixture(scope="module")
def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_counts_match_the_library(spark, vocabulary):
    rng = random.Random(3)
    parts = ["a", "b", " ", "\n", "é", "1", "'s", "<|endoftext|>", " ", "!", "日本", "\U0001f600", "the ", "tion"]
    texts = ["", "a" * 5000, " " * 999, "\x1c\x85  x", "<|endof", *("".join(rng.choices(parts, k=150)) for _ in range(200))]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(None, None, 7), (1, texts[1], 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = tc.count_tokens(docs, tc.read_merges(vocabulary), limit=100).collect()
    library = Tokenizer.from_str(vocabulary)
    want = [(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 100) for i, t, _ in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert tc.count_tokens(docs.limit(0), tc.read_merges(vocabulary), 100).count() == 0


def test_own_split_equals_the_library_where_it_is_used():
    split = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for code in range(1, sys.maxunicode):
        c = chr(code)
        if not 0xD800 <= code < 0xE000 and not tc.NEWER.search(c):
            text = f"a{c}b1 {c} {c}{c}.x"
            assert [text[i:j] for _, (i, j) in split.pre_tokenize_str(text)] == tc.PRETOKEN.findall(text)


def test_very_long_words_match_the_library(vocabulary):
    rng = random.Random(5)
    library, counter = Tokenizer.from_str(vocabulary), tc.Counter(tc.read_merges(vocabulary))
    texts = ["a" * n for n in (999, 1000, 1001, 4097)] + ["=" * 5001, "ab" * 3000, "\n" * 3000, "the" * 70_000]
    texts += ["".join(rng.choices(letters, k=n)) for letters in ("ab", "etaoinshr", "éаb日") for n in (1000, 1500, 20_000)]
    texts.append("".join(rng.choices("etaoinshrdlucmfwypvbgkqjxz", range(26, 0, -1), k=1_000_000)))
    started = time.monotonic()
    got = counter.count(texts)
    assert time.monotonic() - started < 60
    assert got == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError):
        tc.read_merges('{"model": {"type": "WordPiece"}, "pre_tokenizer": null, "normalizer": null}')
