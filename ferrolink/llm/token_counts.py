"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens by the vocabulary's own rule. The distinct
pre-tokens that a task has not met yet are merged together: their bytes lie
behind each other in one array, and every step applies to each pre-token its
lowest-ranked pair, all pre-tokens at once. What is left of a pre-token is its
number of tokens. In very long pre-tokens only the pairs beside a merge are looked up
again, so the time grows with their length alone. Nothing is shuffled; a task holds one batch of texts and a
bounded table of known pre-tokens.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

#: The split rule of byte-level BPE vocabularies.
PRETOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters whose class may differ between Unicode versions lie outside these ranges.
NEWER = regex.compile(r"[^\u0000-\u0557\u2000-\u206f\u4e00-\u9fef]")
#: Pre-tokens that a task remembers before it starts its table anew.
KNOWN_PRETOKENS = 500_000
#: Bytes from which a pre-token counts as very long.
LONG_PRETOKEN = 1000
NO_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Merges:
    """Pair merges as sorted arrays: pair key, rank and resulting symbol."""

    byte_symbols: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    size: int
    special: tuple[str, ...]


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def read_merges(tokenizer_json: str) -> Merges:
    """Merges of a ``tokenizers`` file's text; only plain byte-level BPE is accepted."""
    spec = json.loads(tokenizer_json)
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec["normalizer"]:
        raise ValueError("not a plain byte-level BPE vocabulary")
    vocab, size = model["vocab"], len(model["vocab"])
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], dtype=np.int64)
    results = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
    order = np.argsort(keys, kind="stable")
    return Merges(
        byte_symbols=np.array([vocab[c] for c in byte_alphabet()], dtype=np.int64),
        keys=keys[order],
        ranks=order.astype(np.int32),
        results=results[order],
        size=size,
        special=tuple(t["content"] for t in spec.get("added_tokens") or ()),
    )


def _every_second(follows: np.ndarray) -> np.ndarray:
    """Places of pairs that merge where pairs overlap, as in "aaaa": every second one of a run.

    ``follows`` tells which pairs start with the last symbol of the one before.
    """
    places = np.arange(follows.size)
    return (places - np.maximum.accumulate(np.where(follows, 0, places))) % 2 == 0


def long_merged_length(pretoken: bytes, merges: Merges) -> int:
    """Number of symbols left of one pre-token after all merges.

    Symbols are linked to their neighbours, and the places of each pair wait under
    its rank. The lowest rank merges at all its places at once.
    """
    symbols = merges.byte_symbols[np.frombuffer(pretoken, dtype=np.uint8)]
    after, before = np.arange(1, symbols.size + 1), np.arange(-1, symbols.size - 1)
    after[-1:] = -1
    by_rank = np.argsort(merges.ranks)
    waiting: dict[int, list[np.ndarray]] = {}
    ranks: list[int] = []

    def look_up(places: np.ndarray) -> None:
        places = places[after[places] >= 0]
        keys = symbols[places] * merges.size + symbols[after[places]]
        at = np.minimum(np.searchsorted(merges.keys, keys), merges.keys.size - 1)
        known = merges.keys[at] == keys
        places, rank = places[known], merges.ranks[at[known]]
        order = np.argsort(rank, kind="stable")
        found, starts = np.unique(rank[order], return_index=True)
        for r, same in zip(found.tolist(), np.split(places[order], starts[1:]), strict=False):
            if r not in waiting:
                heapq.heappush(ranks, r)
            waiting.setdefault(r, []).append(same)

    look_up(np.arange(symbols.size))
    while ranks:
        rank = heapq.heappop(ranks)
        places, merge = np.unique(np.concatenate(waiting.pop(rank))), by_rank[rank]
        # A place may have changed since it was looked up; merged symbols are -1.
        places = places[after[places] >= 0]
        places = places[(symbols[places] >= 0) & (symbols[places] * merges.size + symbols[after[places]] == merges.keys[merge])]
        places = places[_every_second(np.append(False, after[places[:-1]] == places[1:])[: places.size])]
        right = after[places]
        symbols[places], symbols[right] = merges.results[merge], -1
        after[places] = after[right]
        inner = places[after[places] >= 0]
        before[after[inner]] = inner
        left = before[places]
        look_up(np.union1d(places, left[left >= 0]))
    return int(np.count_nonzero(symbols >= 0))


def merged_lengths(pretokens: list[bytes], merges: Merges) -> np.ndarray:
    """Number of symbols left of each pre-token after all merges."""
    long = [i for i, p in enumerate(pretokens) if len(p) >= LONG_PRETOKEN]
    if long:
        counts = merged_lengths([b"" if len(p) >= LONG_PRETOKEN else p for p in pretokens], merges)
        counts[long] = [long_merged_length(pretokens[i], merges) for i in long]
        return counts
    owner = np.repeat(np.arange(len(pretokens)), [len(p) for p in pretokens])
    symbols = merges.byte_symbols[np.frombuffer(b"".join(pretokens), dtype=np.uint8)]
    counts = np.zeros(len(pretokens), dtype=np.int64)
    while symbols.size:
        keys = symbols[:-1] * merges.size + symbols[1:]
        at = np.minimum(np.searchsorted(merges.keys, keys), merges.keys.size - 1)
        found = (merges.keys[at] == keys) & (owner[:-1] == owner[1:])
        rank = np.append(np.where(found, merges.ranks[at], NO_RANK), NO_RANK)
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        sizes = np.diff(np.append(starts, owner.size))
        lowest = np.minimum.reduceat(rank, starts)
        done = lowest == NO_RANK
        counts[owner[starts[done]]] = sizes[done]
        places = np.flatnonzero((rank != NO_RANK) & (rank == np.repeat(lowest, sizes)))
        places = places[_every_second(np.append(False, np.diff(places) == 1)[: places.size])]
        symbols[places] = merges.results[at[places]]
        keep = np.repeat(~done, sizes)
        keep[places + 1] = False
        symbols, owner = symbols[keep], owner[keep]
    return counts


class Counter:
    """Counts the tokens of texts, remembering pre-tokens between batches."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.known: dict[str, int] = {}
        self.split = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.special = regex.compile("|".join(map(regex.escape, merges.special))) if merges.special else None

    def pretokens(self, text: str) -> list[str]:
        if NEWER.search(text) is None:
            return PRETOKEN.findall(text)
        return [text[a:b] for _, (a, b) in self.split.pre_tokenize_str(text)]

    def count(self, texts: Iterable[str | None]) -> list[int]:
        extra, split = [], []
        for text in texts:
            pieces = [text or ""]
            if self.special is not None and self.special.search(pieces[0]):
                pieces = self.special.split(pieces[0])
            extra.append(len(pieces) - 1)
            split.append([p for piece in pieces for p in self.pretokens(piece)])
        if len(self.known) > KNOWN_PRETOKENS:
            self.known.clear()
        new = list(set().union(*split) - self.known.keys())
        if new:
            self.known.update(zip(new, merged_lengths([p.encode() for p in new], self.merges).tolist(), strict=True))
        return [n + sum(map(self.known.__getitem__, tokens)) for n, tokens in zip(extra, split, strict=True)]


def token_count(text: Column, merges: Merges) -> Column:
    """Tokens of a text column as the vocabulary's own library counts them.

    No begin, end or padding tokens are added and nothing is truncated. The
    vocabulary's special strings count as one token each where a text holds
    them. Null and empty texts have no tokens.
    """

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = Counter(merges)
        for texts in batches:
            # A few texts at a time bound the memory for their pre-tokens.
            yield pd.Series([n for i in range(0, len(texts), 200) for n in counter.count(texts.iloc[i : i + 200])], dtype="int64")

    return counted(text)


def count_tokens(docs: DataFrame, merges: Merges, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Every input row gives one row, repeated and null ids included; other columns
    of the input are left out, whatever their names. An empty table gives none.
    """
    counted = docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col(text_col), merges).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
