"""Removal of lines and passages that an earlier document already has.

Three kinds of pieces are hashed, and over the whole corpus the earliest document
with a digest keeps the piece:

- whole lines, which go whatever their length;
- clauses, which go in runs with enough words, so chance repeats of phrases stay;
- samples of ``MIN_RUN_WORDS`` words. Where they start depends on the words alone,
  so a long passage has the same samples wherever it is pasted and however it is
  punctuated.

Only one row per document and digest is shuffled, never the texts of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrolink.session import materialize

#: A clause ends with a line or with a word that ends in one of these.
CLAUSE_ENDS = np.array([ord(c) for c in ".!?,;:|"], dtype=np.uint32)
#: Shorter clauses are one piece with the clause behind them, the last one of a line with the one before.
MIN_UNIT_WORDS = 3
#: Repeated runs of fewer words stay, unless they are whole lines.
MIN_RUN_WORDS = 25
#: Of so many neighbouring places one starts a sample at least: passages of
#: SAMPLE_WINDOW + MIN_RUN_WORDS - 1 words are always found.
SAMPLE_WINDOW = 25

SPACES = np.array([chr(c).isspace() for c in range(0x3002)])
POWERS = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, dtype=np.uint64))
NO_DIGESTS = np.array([], dtype=np.int64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each stretch of values; zeros at a stretch's end do not count."""
    places = np.arange(values.size) - np.repeat(starts, np.diff(starts, append=values.size))
    return _mixed(np.add.reduceat(values * POWERS[places % POWERS.size], starts))


def _sliding(pick: Callable, x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = pick(x[:-step], x[step:])
        done += step
    return x


def sample_starts(words: np.ndarray) -> np.ndarray:
    """Words at which samples start: those whose pair has the least hash of some window."""
    places = words.size - MIN_RUN_WORDS + 1
    if places < 1:
        return np.array([], dtype=np.int64)
    pairs = _mixed(words[:places] + words[1 : places + 1] * POWERS[1])
    width = min(SAMPLE_WINDOW, places)
    least = np.pad(_sliding(np.minimum, pairs, width), width - 1)
    return np.flatnonzero(_sliding(np.maximum, least, width) == pairs)


def clause_starts(new_line: np.ndarray, new_clause: np.ndarray) -> np.ndarray:
    """Words at which clauses start. Only a line that is short as a whole has a short clause."""
    starts = np.flatnonzero(new_clause)
    short = np.diff(starts, append=new_clause.size) < MIN_UNIT_WORDS
    opens = new_line[starts]
    closes = np.append(opens[1:], True)
    return starts[opens | ~(np.append(False, short[:-1]) | (short & closes))]


@dataclass(frozen=True)
class Pieces:
    """Words of a text and the pieces they form; places of pieces count in words."""

    starts: np.ndarray
    ends: np.ndarray
    breaks: np.ndarray
    lines: np.ndarray
    clauses: np.ndarray
    samples: np.ndarray
    line_digests: np.ndarray
    clause_digests: np.ndarray
    sample_digests: np.ndarray

    def digests(self) -> np.ndarray:
        found = np.unique(np.concatenate([self.line_digests, self.clause_digests, self.sample_digests]))
        return found[found != 0]


def pieces(text: str) -> Pieces | None:
    """The pieces of a text, None if it has no words. Case and white space do not count."""
    # The capital dotted I is the one letter that gets longer in lower case.
    codes = np.frombuffer(text.replace("İ", "i").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = ~SPACES[np.minimum(codes, SPACES.size - 1)]
    edges = np.flatnonzero(np.diff(letters, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not starts.size:
        return None
    values = np.where(letters, _mixed(codes.astype(np.uint64) + np.uint64(1)), np.uint64(0))[starts[0] :]
    words = _hashes(values, starts - starts[0])
    breaks = np.flatnonzero(codes == ord("\n"))
    new_line = np.diff(np.searchsorted(breaks, starts), prepend=-1) > 0
    new_clause = new_line | np.append(True, np.isin(codes[ends[:-1] - 1], CLAUSE_ENDS))
    lines, clauses, samples = np.flatnonzero(new_line), clause_starts(new_line, new_clause), sample_starts(words)
    long_enough = np.diff(clauses, append=words.size) >= MIN_UNIT_WORDS
    sums = np.zeros(samples.size, dtype=np.uint64)
    for i in range(MIN_RUN_WORDS):
        sums += words[samples + i] * POWERS[i]
    kinds = (_hashes(words, lines) + np.uint64(1), np.where(long_enough, _hashes(words, clauses), np.uint64(0)), _mixed(sums) + np.uint64(2))
    return Pieces(starts, ends, breaks, lines, clauses, samples, *(k.view(np.int64) for k in kinds))


def _had(digests: np.ndarray, had_before: np.ndarray, places: np.ndarray, apart: int = 1) -> np.ndarray:
    """Which pieces an earlier document has, or this one at least ``apart`` words before."""
    _, first, which = np.unique(digests, return_index=True, return_inverse=True)
    return (digests != 0) & (np.isin(digests, had_before) | (places >= places[first][which] + apart))


def repeated_spans(text: str, had_before: np.ndarray, min_run_words: int = MIN_RUN_WORDS) -> list[tuple[int, int]]:
    """Character spans of ``text`` to remove, in order.

    A piece is repeated if its digest is in ``had_before`` or came up earlier in
    the text. Every word that goes is part of a repeated piece; what stands between
    two of them stays.
    """
    p = pieces(text)
    if p is None:
        return []
    n = p.starts.size
    line_sizes, clause_sizes = np.diff(p.lines, append=n), np.diff(p.clauses, append=n)
    whole_lines = np.repeat(_had(p.line_digests, had_before, p.lines), line_sizes)
    sampled = np.zeros(n + 1, dtype=np.int64)
    if p.samples.size:
        again = p.samples[_had(p.sample_digests, had_before, p.samples, MIN_RUN_WORDS)]
        np.add.at(sampled, again, 1)
        np.add.at(sampled, again + MIN_RUN_WORDS, -1)
    repeated = whole_lines | np.repeat(_had(p.clause_digests, had_before, p.clauses), clause_sizes) | (sampled.cumsum()[:-1] > 0)
    if not repeated.any():
        return []
    edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False))
    gone = whole_lines.copy()
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        if b - a >= min_run_words:
            gone[a:b] = True
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
    return [(_begin(p, a), _end(p, b, len(text))) for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _begin(p: Pieces, word: int) -> int:
    """Where a cut before a word starts: with the word, or with its line if it is the first there."""
    if word == 0:
        return 0
    last = np.searchsorted(p.breaks, p.starts[word]) - 1
    return int(p.breaks[last] + 1 if last >= 0 and p.breaks[last] >= p.ends[word - 1] else p.starts[word])


def _end(p: Pieces, word: int, length: int) -> int:
    """Where a cut up to a word ends: before the word, or after the line break that comes first."""
    if word == p.starts.size:
        return length
    first = np.searchsorted(p.breaks, p.ends[word - 1])
    return int(p.breaks[first] + 1 if first < p.breaks.size and p.breaks[first] < p.starts[word] else p.starts[word])


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i in range(0, len(batch), 100):
            part = batch.iloc[i : i + 100]
            found = [NO_DIGESTS if p is None else p.digests() for p in map(pieces, part["text"])]
            yield pd.DataFrame({"id": np.repeat(part["id"].to_numpy(), [f.size for f in found]), "digest": np.concatenate(found)})


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_run_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """``docs`` with repeated lines and passages cut out of ``text_col``.

    Adds ``removed``: the start and end offsets, in characters of the original
    text, of what was cut, in order; an input column of that name is replaced.
    A passage stays in the document with the smallest id (a whole number) that
    has it, at its first place there. Every row stays, with an empty text if all
    of it was repeated. Rows that repeat an id are one document and keep the same
    passages. Rows without an id lose only what they repeat themselves; null and
    empty texts stay as they are.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    digests = materialize(source.dropna().mapInPandas(_digests, "id long, digest long"), "passage_digests")
    owners = materialize(
        digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last"),
        "passage_owners",
    )
    had_before = (
        digests.join(owners, "digest")
        .filter("id > first")
        .groupBy(F.col("id").alias("__id"))
        .agg(F.collect_set("digest").alias("__digests"))
    )

    def cut(texts: pd.Series, had: pd.Series) -> pd.DataFrame:
        left, removed = [], []
        for text, digests in zip(texts, had, strict=True):
            spans = repeated_spans(text or "", NO_DIGESTS if digests is None else np.asarray(digests, dtype=np.int64), min_run_words)
            if spans:
                edges = [0, *(x for s in spans for x in s), len(text)]
                text = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            left.append(text)
            removed.append([{"start": a, "end": b} for a, b in spans])
        return pd.DataFrame({"text": left, "removed": removed})

    # Called non-deterministic, it runs once a row, even where a later filter asks for its result too.
    cut = F.pandas_udf(cut, "text string, removed array<struct<start: bigint, end: bigint>>").asNondeterministic()
    joined = docs.join(had_before, docs[id_col].cast("long") == F.col("__id"), "left")
    return joined.withColumn("__cut", cut(F.col(text_col), F.col("__digests"))).select(
        *(F.col("__cut.text").alias(c) if c == text_col else docs[c] for c in docs.columns if c != "removed"), "__cut.removed"
    )
