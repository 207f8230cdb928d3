"""How two tokenizers cut the same texts, and which of their tokens stand for each other.

A text is encoded by a byte-level BPE vocabulary (the left side) and by a
sentencepiece model (the right side). Where tokens of both sides end at the same
byte, the text is cut into groups, and the two tokens that end there are linked.
Links are counted over the whole corpus, and every text learns how common its own
links are.

The counting never holds more than a few runs at a time:

1. Each task cuts its documents into blocks. The block's links become records of
   token pair and document, dealt out by the last digit of the right token and
   written as one zstd-compressed run for each digit, sorted by right token, left
   token and document.
2. Runs are merged with a heap, a bounded number at once, into pair counts; Spark
   adds up what the tasks counted. This sends a row for each pair, not for each link,
   so the commonest token is no hot key.
3. The counts of a digit, in the order of right tokens, meet its runs: the highest
   count of every right token comes out of one pass over the counts, and each run
   gives its documents' shares back. Runs of one digit are spread over as many tasks as
   their number needs.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from ferrolink.llm.token_counts import NEWER, PRETOKEN, byte_alphabet
from ferrolink.session import materialize

#: Runs of a block: one for each value of a right token's last digit in this base.
DIGITS = 16
#: Text bytes and documents of one block at most; a longer text is a block of its own.
BLOCK_BYTES = 8 << 20
BLOCK_DOCS = 1 << 15
#: Runs that are merged at once, and runs of a digit that one task gives back.
MERGED_RUNS = 512
#: Tokens whose ids are written out at once for a text's checksum.
WRITTEN_TOKENS = 1 << 20
SLOT_BITS = 16

BLOCK_COLUMNS = (
    "block long, slot int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, digit int, pairs binary, run binary"
)


class Aligner:
    """Encodes texts with both vocabularies and finds where their tokens end together."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        spec = json.loads(byte_vocabulary)
        vocab = spec["model"]["vocab"]
        byte_of = {c: b for b, c in enumerate(byte_alphabet())}
        added = {t["content"] for t in spec.get("added_tokens") or ()}
        size = max([*vocab.values(), *(t["id"] for t in spec.get("added_tokens") or ())]) + 1
        self.left_bytes = [b""] * size
        for token, i in vocab.items():
            self.left_bytes[i] = bytes(map(byte_of.__getitem__, token))
        ranks = {self.left_bytes[i]: i for token, i in vocab.items() if token not in added}
        self.left = tiktoken.Encoding("left", pat_str=PRETOKEN.pattern, mergeable_ranks=ranks, special_tokens={})
        self.exact_left = Tokenizer.from_str(byte_vocabulary)
        self.exact_left.encode_special_tokens = True
        self.right = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.right_bytes = [self._piece(i) for i in range(self.right.vocab_size())]
        self.left_sizes = np.array([len(b) for b in self.left_bytes], dtype=np.int64)
        self.right_sizes = np.array([len(b) for b in self.right_bytes], dtype=np.int64)
        # An id and the sign behind it: within a group, at the end of its left side, at its end.
        self.written = [str(i).encode() + sign for i in range(max(size, len(self.right_bytes))) for sign in (b",", b"|", b";")]

    def _piece(self, i: int) -> bytes:
        piece = self.right.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.right.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Token ids of both sides; None if either does not give the text back byte by byte."""
        if not text:
            return None
        spaced = " " + text
        # The fast encoder knows other Unicode classes for newer characters.
        left = self.exact_left.encode(spaced, add_special_tokens=False).ids if NEWER.search(text) else self.left.encode_ordinary(spaced)
        right = self.right.encode(text, num_threads=1)
        whole = spaced.encode()
        if b"".join(map(self.left_bytes.__getitem__, left)) != whole or b"".join(map(self.right_bytes.__getitem__, right)) != whole:
            return None
        return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)

    def shared_ends(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the left and right tokens that end at the same byte."""
        left_ends, right_ends = np.cumsum(self.left_sizes[left]), np.cumsum(self.right_sizes[right])
        ends = np.zeros(left_ends[-1] + 1, dtype=bool)
        ends[right_ends] = True
        last_left = np.flatnonzero(ends[left_ends])
        return last_left, np.searchsorted(right_ends, left_ends[last_left])

    def checksum(self, left: np.ndarray, right: np.ndarray, last_left: np.ndarray, last_right: np.ndarray) -> str:
        """SHA-256 of the groups, written as ``a1,a2|b1;a3|b2,b3`` with decimal ids."""
        signs = np.zeros(left.size + right.size, dtype=np.int64)
        before = lambda last, n: np.searchsorted(last, np.arange(n))  # the group of each token
        starts = lambda last: np.append(0, last + 1)
        at_left = np.arange(left.size) + starts(last_right)[before(last_left, left.size)]
        at_right = np.arange(right.size) + starts(last_left)[1:][before(last_right, right.size)]
        signs[at_left], signs[at_right] = left * 3, right * 3
        signs[at_left[last_left]] += 1
        signs[at_right[last_right]] += 2
        digest = hashlib.sha256()
        for i in range(0, signs.size, WRITTEN_TOKENS):
            part = b"".join(map(self.written.__getitem__, signs[i : i + WRITTEN_TOKENS].tolist()))
            digest.update(part[:-1] if i + WRITTEN_TOKENS >= signs.size else part)
        return digest.hexdigest()


@lru_cache(maxsize=1)
def _aligner(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_vocabulary, piece_model)


def _packed(values: np.ndarray) -> bytes:
    """Rising numbers as compressed differences."""
    return zstandard.compress(np.diff(values, prepend=0).astype("<i8").tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), dtype="<i8"))


def runs_of(lefts: list[np.ndarray], rights: list[np.ndarray], slots: list[int]) -> Iterator[tuple[int, bytes, bytes]]:
    """The sorted runs of one block: digit, counts by token pair, and records by pair and document.

    A pair's key has the right token above the left one; a record puts the document's
    slot below the key. Equal records are stored once with their number.
    """
    right = np.concatenate(rights)
    keys = (right << 24 | np.concatenate(lefts)) << SLOT_BITS | np.repeat(slots, [a.size for a in lefts])
    for digit in range(DIGITS):
        records, times = np.unique(keys[right % DIGITS == digit], return_counts=True)
        if records.size:
            pairs, first = np.unique(records >> SLOT_BITS, return_index=True)
            totals = np.add.reduceat(times, first)
            yield digit, _packed(pairs) + _tail(totals), _packed(records) + _tail(times)


def _tail(counts: np.ndarray) -> bytes:
    """Counts behind the keys; the last eight bytes say how long they are."""
    data = zstandard.compress(counts.astype("<u4").tobytes(), 1)
    return data + len(data).to_bytes(8, "little")


def read_run(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Keys in rising order and their counts."""
    size = int.from_bytes(data[-8:], "little")
    return _unpacked(data[: -8 - size]), np.frombuffer(zstandard.decompress(data[-8 - size : -8]), dtype="<u4").astype(np.int64)


def merged_counts(runs: Iterable[bytes]) -> Iterator[tuple[int, int]]:
    """Pair keys in rising order with their sums over all runs, merged with a heap."""
    streams = [zip(*(part.tolist() for part in read_run(run)), strict=True) for run in runs]
    for key, found in groupby(heapq.merge(*streams), key=itemgetter(0)):
        yield key, sum(map(itemgetter(1), found))


def _blocks(id_type: pa.DataType, byte_vocabulary: str, piece_model: bytes):
    """Batches of documents to rows of documents and rows of runs, in blocks of bounded size."""
    schema = pa.schema(
        [("id", id_type), ("block", pa.int64()), ("slot", pa.int32()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links"))]
        + [("groups_sha256", pa.string()), ("digit", pa.int32()), ("pairs", pa.binary()), ("run", pa.binary())]
    )

    def rows(**columns) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(byte_vocabulary, piece_model), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(1)
            begin = 0
            while begin < len(texts):
                found, lefts, rights, slots, size, end = [], [], [], [], 0, begin
                while end < len(texts) and end - begin < BLOCK_DOCS and size < BLOCK_BYTES:
                    text = texts[end].as_py() or ""
                    ids = aligner.encode(text)
                    if ids is None:
                        found.append((0, 0, 0, 0, ""))
                    else:
                        ends = aligner.shared_ends(*ids)
                        found.append((ids[0].size, ids[1].size, ends[0].size, ends[0].size, aligner.checksum(*ids, *ends)))
                        lefts.append(ids[0][ends[0]])
                        rights.append(ids[1][ends[1]])
                        slots.append(end - begin)
                    size += len(text)
                    end += 1
                columns = dict(zip(("n_a", "n_b", "n_groups", "n_links", "groups_sha256"), zip(*found, strict=True), strict=True))
                yield rows(id=batch.column(0).slice(begin, end - begin), block=[block] * len(found), slot=range(len(found)), **columns)
                for digit, pairs, run in runs_of(lefts, rights, slots) if slots else ():
                    yield rows(block=[block], digit=[digit], pairs=[pairs], run=[run])
                begin, block = end, block + 1

    return blocks


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pair counts of the task's runs; few enough runs wait for each other."""
    waiting: dict[int, list[bytes]] = {}

    def merged(digits: Iterable[int]) -> Iterator[pd.DataFrame]:
        for digit in digits:
            yield pd.DataFrame(merged_counts(waiting.pop(digit)), columns=["key", "n"]).assign(digit=digit)

    for batch in batches:
        for digit, pairs in zip(batch["digit"], batch["pairs"], strict=True):
            waiting.setdefault(digit, []).append(pairs)
            if len(waiting[digit]) == MERGED_RUNS:
                yield from merged([digit])
    yield from merged(list(waiting))


def _given_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shares of a block's documents from each run, after the counts of the run's digit.

    Rows come in the order of ``part``, counts before runs. The counts are in the order
    of right tokens, so one pass finds the highest count of each.
    """
    part, keys, counts, best, fresh = None, [], [], None, True
    for batch in batches:
        for now, rows in batch.groupby("part", sort=False):
            if now != part:
                part, keys, counts, fresh = now, [], [], True
            pairs = rows[rows["run"].isna()]
            keys.append(pairs["key"].to_numpy())
            counts.append(pairs["n"].to_numpy())
            runs = rows[rows["run"].notna()]
            if runs.empty:
                continue
            if fresh:
                known, n, fresh = np.concatenate(keys), np.concatenate(counts), False
                starts = np.flatnonzero(np.diff(known >> 24, prepend=-1))
                best = n == np.repeat(np.maximum.reduceat(n, starts), np.diff(np.append(starts, n.size)))
            for block, run in zip(runs["block"], runs["run"], strict=True):
                records, times = read_run(run)
                at, slots = np.searchsorted(known, records >> SLOT_BITS), records & ((1 << SLOT_BITS) - 1)
                shares = np.zeros((2, slots.max() + 1), dtype=np.int64)
                np.add.at(shares[0], slots, times * best[at])
                np.add.at(shares[1], slots, times * n[at])
                yield pd.DataFrame({"block": [block], "best": [shares[0].tobytes()], "total": [shares[1].tobytes()]})


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each document of a block, from the block's shares of all digits."""
    block, sums = None, np.zeros((2, 0), dtype=np.int64)

    def rows() -> pd.DataFrame:
        slots = np.flatnonzero(sums[1])
        return pd.DataFrame({"block": block, "slot": slots, "n_best": sums[0][slots], "count_sum": sums[1][slots]})

    for batch in batches:
        for now, *shares in zip(batch["block"], batch["best"], batch["total"], strict=True):
            if now != block:
                if block is not None:
                    yield rows()
                block, sums = now, np.zeros((2, 0), dtype=np.int64)
            share = np.stack([np.frombuffer(s, dtype=np.int64) for s in shares])
            if share.shape[1] > sums.shape[1]:
                sums = np.pad(sums, ((0, 0), (0, share.shape[1] - sums.shape[1])))
            sums[:, : share.shape[1]] += share
    if block is not None:
        yield rows()


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, the tokens of both sides, their groups and how common its links are.

    ``byte_vocabulary`` is the text of a ``tokenizers`` file, ``piece_model`` the content of
    a sentencepiece file. The left side encodes a space and the text, as the right side adds
    that space itself; special tokens are neither added nor read from texts.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the stretches between bytes where tokens
    of both sides end, ``n_links`` the token pairs that end there. ``n_best`` counts links
    whose pair is the commonest of its right token in the whole corpus, ties included;
    ``count_sum`` adds up the corpus-wide counts of all links. ``groups_sha256`` is the
    checksum of all groups.

    Null and empty texts, and texts that either side does not give back byte by byte, have
    zeros and an empty checksum. Every input row gives one row and counts once, repeated and
    null ids included; other columns are left out, whatever their names. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.limit(0).toArrow().schema.field("id").type
    schema = StructType([rows.schema["id"], *StructType.fromDDL(BLOCK_COLUMNS)])
    blocks = materialize(rows.mapInArrow(_blocks(id_type, byte_vocabulary, piece_model), schema), "token_blocks")
    runs = blocks.filter("digit IS NOT NULL")
    partial = runs.select("digit", "pairs").mapInPandas(_counted, "key long, n long, digit int")
    counts = materialize(partial.groupBy("digit", "key").agg(F.sum("n").alias("n")), "token_pairs")

    tasks = max(1, -(-runs.count() // (DIGITS * MERGED_RUNS)))  # for each digit
    copies = F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)))
    counted = counts.withColumn("copy", copies).selectExpr(f"digit * {tasks} + copy AS part", "-1L AS block", "key", "n", "CAST(NULL AS BINARY) AS run")
    dealt = runs.selectExpr(f"digit * {tasks} + CAST(pmod(block, {tasks}) AS INT) AS part", "block", "-1L AS key", "0L AS n", "run")
    shares = (
        counted.union(dealt)
        .repartition("part")
        .sortWithinPartitions("part", "block", "key")
        .mapInPandas(_given_back, "block long, best binary, total binary")
    )
    totals = shares.repartition("block").sortWithinPartitions("block").mapInPandas(
        _summed, StructType([StructField(n, LongType()) for n in ("block", "slot", "n_best", "count_sum")])
    )
    found = blocks.filter("digit IS NULL").join(totals, ["block", "slot"], "left")
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return found.select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256"
    )
