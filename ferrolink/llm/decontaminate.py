"""Benchmark passages inside training texts, edited copies included.

Pairs of neighbouring words of the test items are looked up in every text. Where enough
of an item's pairs stand near each other, Smith-Waterman alignment of the item with the
words around scores the copy, which allows for changed, added and missing words.

How many pairs are enough follows from the least similarity: a match scores 2, every
changed, added or missing word costs 1 and parts one run of matches from the next, so a
copy of n words with similarity s keeps at least (2s - 1)n - 1 pairs. Half of these may
be missing from the index, so each item leaves out its most frequent pairs. No copy over
the least similarity is lost by this, and formulas like "which of the" start few alignments.

Short questions often differ in one word that makes them another question, so short items
count only if a text has them word for word.

Texts are never shuffled. Test items are taken in blocks of bounded size, which go
to all tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes that separate words: all of ASCII but letters and digits.
BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())
AS_SPACES = bytes.maketrans(BREAKS, b" " * len(BREAKS))
#: Scripts that put no spaces between words: each character is a word.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Punctuation of these scripts.
UNSPACED_BREAKS = re.compile(r"[\u3000-\u303f\uff00-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
SEED_WORDS = 2
#: Fewer words say nothing about where a text comes from; fewer than the second must all agree.
LEAST_WORDS, SHORT_WORDS = 4, 13
#: Share of the best possible alignment score from which a text counts as holding the item.
MIN_SIMILARITY = 0.6
MATCH, MISMATCH, GAP = 2, -1, -1
BLOCK_ITEMS = 5_000
LEAKS = "array<struct<item_id: string, similarity: double, start_word: int, end_word: int>>"


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words of a text without punctuation, as UTF-8 bytes."""
    text = text or ""
    if UNSPACED.search(text):
        text = UNSPACED_BREAKS.sub(" ", UNSPACED.sub(r" \g<0> ", text))
    return text.lower().encode("utf-8", "replace").translate(AS_SPACES).split()


@dataclass(frozen=True)
class Items:
    """Test items of one block with their seeds, sorted by key.

    ``least`` is the similarity that each item asks for, ``near`` how many of its seeds every
    copy has.
    """

    ids: list[str]
    words: list[np.ndarray]
    sizes: np.ndarray
    least: np.ndarray
    near: np.ndarray
    numbers: dict[bytes, int]
    keys: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _keys(numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A key for the n-gram of word numbers at each place; equal n-grams have equal keys."""
    keys = np.zeros(places.size, dtype=np.uint64)
    for i in range(SEED_WORDS):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + numbers[places + i].astype(np.uint64)
    return keys


def item_block(rows: list[tuple[str, str]], min_similarity: float) -> Items:
    numbers: dict[bytes, int] = {}
    words = [np.array([numbers.setdefault(w, len(numbers) + 1) for w in plain_words(t)], dtype=np.int64) for _, t in rows]
    sizes = np.array([w.size for w in words], dtype=np.int64)
    least = np.where(sizes < SHORT_WORDS, 1.0, min_similarity)
    kept = np.maximum(np.ceil((2 * least - 1) * sizes - 1 - 1e-9), 1).astype(np.int64)
    near = (kept + 1) // 2
    keys = [_keys(w, np.arange(max(0, w.size - SEED_WORDS + 1))) if w.size >= LEAST_WORDS else np.zeros(0, dtype=np.uint64) for w in words]
    _, same, times = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    common = np.split(times[same], np.cumsum([k.size for k in keys])[:-1])
    # The rarest seeds: without the others, a copy still has ``near`` of them.
    place = [np.argsort(n, kind="stable")[: n.size - left_out] for n, left_out in zip(common, (kept - near).tolist(), strict=True)]
    flat = np.concatenate([k[p] for k, p in zip(keys, place, strict=True)])
    item = np.repeat(np.arange(len(rows)), [p.size for p in place])
    order = np.argsort(flat, kind="stable")
    return Items([i for i, _ in rows], words, sizes, least, near, numbers, flat[order], item[order], np.concatenate(place)[order])


def seed_hits(text: str | None, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of a text (0: in no item), and the places and seeds that match.

    A place that matches a seed of several items comes up once for each.
    """
    words = plain_words(text)
    numbers = np.fromiter(map(items.numbers.get, words, repeat(0)), dtype=np.int64, count=len(words))
    # Places from which a whole n-gram of words that items have starts.
    known, starts = numbers != 0, max(0, numbers.size - SEED_WORDS + 1)
    places = np.flatnonzero(np.logical_and.reduce([known[i : i + starts] for i in range(SEED_WORDS)]))
    if not places.size:
        return numbers, places, places
    keys = _keys(numbers, places)
    first, last = np.searchsorted(items.keys, keys), np.searchsorted(items.keys, keys, side="right")
    counts = last - first
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return numbers, np.repeat(places, counts), np.repeat(first, counts) + within


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: share of the item's full score, start and end in ``text``."""
    steps = np.arange(text.size + 1)
    score = np.zeros(text.size + 1, dtype=np.int64)
    begin = steps.copy()
    best = (0, 0, 0)
    for word in item:
        diagonal = np.append(0, score[:-1] + np.where(text == word, MATCH, MISMATCH))
        above = score + GAP
        fresh = np.maximum(diagonal, above)
        start = np.where(diagonal >= above, np.append(0, begin[:-1]), begin)
        start = np.where(fresh > 0, start, steps)
        fresh = np.maximum(fresh, 0)
        # A gap in the item: the best score to the left, less one gap for each step.
        level = fresh - GAP * steps
        top = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == top, steps, 0))
        score, begin = top + GAP * steps, start[source]
        end = int(score.argmax())
        if score[end] > best[0]:
            best = (int(score[end]), int(begin[end]), end)
    return best[0] / (MATCH * item.size), best[1], best[2]


def leaks_in(text: str | None, items: Items) -> list[dict]:
    """Items that a text holds, each at its best place."""
    numbers, places, seeds = seed_hits(text, items)
    which = items.item[seeds]
    starts = places - items.place[seeds]
    sizes, least = items.sizes[which], items.least[which]
    # A copy has fewer added words than the item has words.
    lows, highs = np.maximum(0, starts - sizes), np.minimum(numbers.size, starts + 2 * sizes + sizes // 2)
    line = np.sort(which * (numbers.size + 1) + places)
    at = lambda ends: np.searchsorted(line, which * (numbers.size + 1) + ends)
    # An alignment scores no more than its equal words, so that many must be near.
    known = np.append(0, np.cumsum(numbers != 0))
    enough = (at(highs) - at(lows) >= items.near[which]) & (known[highs] - known[lows] >= least * sizes)
    best: dict[int, tuple[float, int, int]] = {}
    tried: dict[int, int] = {}
    for i, start, low, high in zip(*(x[enough].tolist() for x in (which, starts, lows, highs)), strict=True):
        size, needed = items.words[i].size, items.least[i]
        # The seeds of one copy point to nearly the same start.
        if i in tried and abs(start - tried[i]) <= size // 8:
            continue
        tried[i] = start
        near = numbers[low:high]
        if np.isin(items.words[i], near).sum() < needed * size:
            continue
        similarity, a, b = align(items.words[i], near)
        if similarity >= needed and similarity > best.get(i, (0,))[0]:
            best[i] = (similarity, low + a, low + b)
    return [{"item_id": items.ids[i], "similarity": s, "start_word": a, "end_word": b} for i, (s, a, b) in sorted(best.items())]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, min_similarity: float) -> Iterator[Items]:
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).dropna().distinct().toLocalIterator()
    while block := [tuple(r) for r in islice(rows, BLOCK_ITEMS)]:
        yield item_block(block, min_similarity)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """``docs`` with ``leaks``: the test items that each text holds.

    Each leak has the item's id as text, its similarity (1: word for word, case
    and punctuation aside) and the first and last word of the copy, counted from
    zero, the end excluded. Every row stays, with an empty array if it is clean,
    null or empty. Items with a null id or text, or with fewer than four words,
    match nothing; those with fewer than 13 only match word for word. In scripts
    without spaces each character is a word. Repeated items count once. An input column called ``leaks`` is
    replaced.
    """

    def leaks(items: Items) -> Column:
        @F.pandas_udf(LEAKS)
        def found(texts: pd.Series) -> pd.Series:
            return pd.Series([leaks_in(t, items) for t in texts], dtype=object)

        return found(F.col(text_col))

    none = F.array().cast(LEAKS)
    parts = [leaks(items) for items in _blocks(benchmark, item_id_col, item_text_col, min_similarity)]
    return docs.withColumn("leaks", reduce(F.concat, parts) if parts else none)
