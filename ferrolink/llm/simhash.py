"""Near-duplicate groups by SimHash fingerprints.

Every text gets a 64-bit fingerprint of its word shingles; texts whose
fingerprints differ in few bits belong together, transitively.

Fingerprints are compared exactly, in tiles: numpy takes the exclusive or of all
rows of one tile with all rows of another and counts the bits. Comparing every
tile with every other would grow with the square of the corpus, so tiles only
hold fingerprints that agree in two of five bit blocks. Three differing bits
leave at least two blocks untouched, so no link is lost. Within a tile rows are
ordered by their number of set bits, and strips whose numbers differ by more than
the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ferrolink.llm.text import words
from ferrolink.operators.graph import connected_components
from ferrolink.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Rows of a tile; larger sets of agreeing fingerprints are dealt over several tiles.
TILE_ROWS = 4096
#: Rows of one strip of a tile, compared as a whole with another strip.
STRIP_ROWS = 512


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the lower-cased word shingles, each as often as it occurs.

    A bit is set if more than half of the shingle hashes have it. A text with
    fewer words than a shingle is one shingle; a text without words gives zero.
    Only A-Z are lower-cased.
    """
    tokens = [w.lower() for w in words(text)]
    if not tokens:
        return 0
    spans = zip(*(tokens[i:] for i in range(shingle_words)), strict=False) if len(tokens) >= shingle_words else [tokens]
    hashes = np.array([xxh64_intdigest(b" ".join(s), HASH_SEED) for s in spans], dtype="<u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for i in range(0, hashes.size, 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > hashes.size, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return hashed(text)


def block_masks(radius: int) -> list[int]:
    """Masks of two bit blocks out of ``radius + 2``.

    ``radius`` differing bits touch at most ``radius`` blocks, so two fingerprints
    within the radius agree under at least one of the masks.
    """
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def tile_groups(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of grouped fingerprints of one tile and of their group's head.

    Links within the radius are followed inside the tile. A tile of thousands of
    near copies so gives as many rows as it has fingerprints, not as many as pairs.
    """
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    sorted_prints, ones = prints[order], np.bitwise_count(prints[order]).astype(np.int64)
    root = np.arange(prints.size)

    def find(nodes: np.ndarray) -> np.ndarray:
        while True:
            up = root[nodes]
            if (up == nodes).all():
                return nodes
            nodes = up

    for a in range(0, prints.size, STRIP_ROWS):
        top = ones[min(a + STRIP_ROWS, prints.size) - 1]
        for b in range(a, prints.size, STRIP_ROWS):
            if ones[b] - top > radius:
                break
            differ = np.bitwise_count(sorted_prints[a : a + STRIP_ROWS, None] ^ sorted_prints[None, b : b + STRIP_ROWS])
            left, right = np.nonzero(differ <= radius)
            left, right = left + a, right + b
            while left.size:
                x, y = find(left), find(right)
                apart = x != y
                left, right, x, y = left[apart], right[apart], x[apart], y[apart]
                np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
    heads = find(np.arange(prints.size))
    linked = np.flatnonzero(heads != np.arange(prints.size))
    return order[linked], order[heads[linked]]


def _tile_links(radius: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def linked(tiles: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
            cuts = np.flatnonzero(np.append(True, tiles[1:] != tiles[:-1]))
            sizes = np.diff(np.append(cuts, tiles.size))
            src, dst = [], []
            pairs = cuts[sizes == 2]  # most tiles hold two rows: all of them at once
            near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= radius]
            src.append(prints[near])
            dst.append(prints[near + 1])
            for a, n in zip(cuts[sizes > 2], sizes[sizes > 2], strict=True):
                tile = prints[a : a + n]
                i, j = tile_groups(tile, radius)
                src.append(tile[i])
                dst.append(tile[j])
            return pd.DataFrame({"src": np.concatenate(src).view(np.int64), "dst": np.concatenate(dst).view(np.int64)})

        # A tile may go on in the next batch: its rows wait for it.
        tiles, prints = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        for batch in batches:
            tiles = np.append(tiles, batch["tile"].to_numpy())
            prints = np.append(prints, batch["print"].to_numpy().view(np.uint64))
            if tiles.size and tiles[0] != tiles[-1]:
                last = np.flatnonzero(tiles != tiles[-1])[-1] + 1
                yield linked(tiles[:last], prints[:last])
                tiles, prints = tiles[last:], prints[last:]
        if tiles.size:
            yield linked(tiles, prints)

    return links


def linked_prints(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """``src``/``dst`` links that join all fingerprints within ``radius`` bits.

    ``prints`` has distinct ``print`` values. Sets of fingerprints that agree
    under a mask and exceed ``TILE_ROWS`` are cut into slices, and every two slices
    meet in a tile of their own, so no task gets an unbounded set.
    """
    masked = prints.select(
        "print",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(_signed(m)).alias("bits")) for i, m in enumerate(block_masks(radius))])
        ).alias("at"),
    ).select("print", "at.*")
    sizes = materialize(
        masked.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "simhash_sizes"
    )
    slices = F.ceil(F.col("n") / TILE_ROWS)
    own = F.pmod(F.xxhash64("print"), slices)
    tiles = (
        masked.join(sizes, ["mask", "bits"])
        .select("print", "mask", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("other"))
        .select("print", F.xxhash64("mask", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))
    )
    return (
        tiles.repartition("tile").sortWithinPartitions("tile").mapInPandas(_tile_links(radius), "src long, dst long").distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_BITS,
) -> DataFrame:
    """Per row its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that links of up to ``radius`` bits reach,
    the row's own included. Null, empty and blank texts have fingerprint zero and
    are linked like any other. Rows with a null id take part and get the smallest
    id of their group, null if it has none. Repeated rows stay repeated; other
    columns of the input are left out, whatever their names. An empty table gives
    an empty result.
    """
    rows = materialize(
        docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("print")), "simhash_rows"
    )
    prints = materialize(rows.groupBy("print").agg(F.min("id").alias("first")), "simhash_prints")
    members = connected_components(linked_prints(prints.select("print"), radius)).join(
        prints, F.col("node") == F.col("print")
    )
    members = materialize(members.select("print", "component", "first"), "simhash_members")
    lowest = materialize(members.groupBy("component").agg(F.min("first").alias("low")), "simhash_lowest")
    labels = members.join(lowest, "component").select("print", "low")
    groups = materialize(
        prints.join(labels, "print", "left").select("print", F.coalesce("low", "first").alias("component_id")),
        "simhash_groups",
    )
    return rows.join(groups, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose group has a smaller id.

    Rows that repeat an id are one document and stay or go together. Rows without
    an id cannot be told apart by one and stay.
    """
    copies = groups.filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("copy_id"))
    return docs.join(copies, F.col(id_col) == F.col("copy_id"), "left_anti")
