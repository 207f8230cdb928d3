"""Near-duplicate documents by MinHash signatures and an indexed Hamming join.

A document is the set of its word shingles. Its signature has the smallest hash value of
the set under each of 24 hash functions, cut to 16 bits. Two signatures differ in about as
many values as the sets' similarity tells.

Signatures are cut into six chunks of four values. If two signatures differ in at most 11
values, some chunk differs in at most one (else there were 12). So every chunk is indexed
four times, each time with another value left out: documents with such a chunk in common
meet under at least one key. Two sets with a similarity of 0.85 miss each other with a
probability of two in a million.

Documents that meet are compared by their whole sets, in two steps that never form all
pairs of a group of copies:

1. Under every key, each document meets one head: the one that shares most keys with others,
   in a group of copies usually the original. The links found are followed.
2. What is still apart under a key is compared with all others there. Documents that
   already belong to the key's largest group are not compared with each other again, and
   keys with the same documents are compared once.

Equal sets are one vertex from the start. Sets are only made of documents that meet others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ferrolink.operators.graph import connected_components
from ferrolink.session import materialize

SHINGLE_WORDS = 5
#: Percent of all shingles of two documents that both must have.
MIN_PERCENT = 85
CHUNKS = 6
CHUNK_VALUES = 4
VALUE_BITS = 16
HASH_SEED = 42
#: Shingles of the documents that one task compares with each other; more are cut into slices.
TILE_SHINGLES = 1 << 20

#: Odd factors of the hash functions, from a fixed generator.
FACTORS = np.random.default_rng(HASH_SEED).integers(0, 1 << 63, CHUNKS * CHUNK_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the lower-cased word shingles.

    Only A-Z are lower-cased. A text with fewer words than a shingle is one shingle; a text
    without words has none.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.array([xxh64_intdigest(t, HASH_SEED) for t in tokens], dtype=np.uint64)
    length = min(shingle_words, hashes.size)
    mixed = np.zeros(hashes.size - length + 1, dtype=np.uint64)
    for i in range(length):
        mixed = mixed * MIX + hashes[i : i + mixed.size]
    return np.unique((mixed ^ mixed >> np.uint64(32)) * MIX + np.uint64(length))


def signature(hashes: np.ndarray) -> list[int]:
    """The lowest bits of the smallest value under each hash function; empty for an empty set."""
    return [int((hashes * f).min()) & ((1 << VALUE_BITS) - 1) for f in FACTORS] if hashes.size else []


def chunk_keys(values: list[int]) -> list[int]:
    """Index keys of a signature: every chunk with each of its values left out in turn."""
    keys = []
    for place in range(len(values)):
        first = place - place % CHUNK_VALUES
        kept = [values[i] for i in range(first, first + CHUNK_VALUES) if i != place]
        keys.append(sum(v << VALUE_BITS * at for at, v in enumerate(kept)) * CHUNKS * CHUNK_VALUES + place)
    return keys


def _digest(hashes: np.ndarray) -> int:
    return xxh64_intdigest(hashes.tobytes(), HASH_SEED) - (1 << 63)


def _described(shingle_words: int):
    def described(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            hashes = shingles(text, shingle_words)
            rows.append((_digest(hashes), hashes.size, chunk_keys(signature(hashes))))
        return pd.DataFrame(rows, columns=["node", "n_shingles", "keys"])

    return F.pandas_udf(described, "node long, n_shingles long, keys array<long>")


def _set_of(shingle_words: int):
    return F.pandas_udf(lambda texts: texts.map(lambda t: shingles(t, shingle_words).tobytes()), "binary")


def tile_links(nodes: np.ndarray, sets: list[np.ndarray], leads: np.ndarray, groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets of a tile; sets of one group count as joined.

    Sets are compared if at least one of them leads. No link is given twice over a way that
    others already make, so a tile gives fewer links than it has sets.
    """
    sizes = np.array([s.size for s in sets])
    _, members = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.append(0, np.cumsum(sizes)[:-1])
    _, root = np.unique(groups, return_inverse=True)
    links, marks = [], np.zeros(members.max() + 1, dtype=np.int64)
    for i in np.flatnonzero(leads):
        own = members[starts[i] : starts[i] + sizes[i]]
        marks[own] = 1
        shared = np.add.reduceat(marks[members], starts)
        marks[own] = 0
        near = np.flatnonzero((100 * shared >= percent * (sizes[i] + sizes - shared)) & (root != root[i]))
        for j in near:
            if root[j] != root[i]:
                links.append((int(nodes[i]), int(nodes[j])))
                root[root == root[j]] = root[i]
    return links


def _tile_links(percent: int):
    def linked(tile: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, dtype=np.uint64) for s in tile["set"]]
        links = tile_links(tile["node"].to_numpy(), sets, tile["leads"].to_numpy(), tile["grp"].to_numpy(), percent)
        return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A tile may go on in the next batch: its rows wait for it.
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            for tile, rows in batch.groupby("tile", sort=False):
                if waiting and waiting[0]["tile"].iat[0] != tile:
                    yield linked(pd.concat(waiting))
                    waiting = []
                waiting.append(rows)
        if waiting:
            yield linked(pd.concat(waiting))

    return links


def _confirmed(places: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between the sets that ``places`` (node, tile, leads, grp) puts into the same tile."""
    at = places.groupBy("node").agg(F.collect_set(F.struct("tile", "leads", "grp")).alias("at"))
    placed = texts.join(at, "node").select("node", "at", _set_of(shingle_words)("text").alias("set"))
    tiles = placed.select("node", "set", F.explode("at").alias("p")).select("node", "set", "p.*")
    return tiles.repartition("tile").sortWithinPartitions("tile").mapInPandas(_tile_links(percent), "src long, dst long")


def _sliced(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Places of documents under their keys, large keys cut into slices.

    ``rows`` has key, node and grp; ``sizes`` has for each key its largest group (``main``)
    and the shingles inside (``n_main``) and outside it (``n_rest``). Every slice of the rest
    meets every other slice; slices of the main group do not meet.
    """
    slices = lambda n: F.ceil(F.col(n) / TILE_SHINGLES)
    spread = lambda n: F.pmod(F.xxhash64("node"), n)
    is_main = F.col("grp") == F.col("main")
    every = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    own = F.when(is_main, -1 - spread(slices("n_main"))).otherwise(spread(slices("n_rest")))
    rest, main = every(slices("n_rest")), F.transform(every(slices("n_main")), lambda s: -1 - s)
    met = F.when(is_main, rest).otherwise(F.concat(F.filter(rest, lambda s: s != own), main))
    return (
        rows.join(sizes, "key")
        .select("key", "node", "grp", (~is_main).alias("leads"), own.alias("own"), F.explode(met).alias("other"))
        .select("node", "leads", "grp", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))
    )


def _grouped(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``grp``: the component of every node, its own id without links."""
    found = connected_components(links).withColumnRenamed("component", "grp")
    return materialize(nodes.select("node").join(found, "node", "left").select("node", F.coalesce("grp", "node").alias("grp")), "minhash_groups")


def similar_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
) -> DataFrame:
    """Per row its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if at least ``percent`` of the shingles that either has are in
    both; every link is confirmed on the whole sets. ``component_id`` is the smallest id that
    links reach, the row's own included, and ``kept`` marks the row with that id.

    Null and blank texts have no shingles and are linked with nothing. Rows with a null id
    take part and get the smallest id of their group; a group without any id has a
    null ``component_id`` and is kept. Repeated rows stay repeated; other columns
    of the input are left out, whatever their names. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = docs.select("id", F.xxhash64("text").alias("text_hash"), _described(shingle_words)("text").alias("d")).select("id", "text_hash", "d.*")
    rows = materialize(rows, "minhash_rows")
    nodes = materialize(
        rows.filter("n_shingles > 0")
        .groupBy("node")
        .agg(F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("source"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))
        .select("node", "source.id", "source.text_hash", "n_shingles", "keys"),
        "minhash_nodes",
    )
    # One document stands for each set; only those that share a key are read again.
    keyed = nodes.select("node", "n_shingles", F.explode("keys").alias("key"))
    common = materialize(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "minhash_keys")
    met = materialize(keyed.join(common, "key"), "minhash_met")
    sources = nodes.join(met.select("node").distinct(), "node", "left_semi")
    same = sources["id"].eqNullSafe(docs["id"]) & (sources["text_hash"] == F.xxhash64(docs["text"]))
    texts = materialize(docs.join(sources, same).select("node", "text"), "minhash_texts")

    weight = met.groupBy("node").agg(F.sum("n").alias("weight"))
    heads = materialize(met.join(weight, "node").groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("head")), "minhash_heads")
    stars = materialize(met.join(heads, "key").filter("node != head").select("node", "head", "n_shingles").distinct(), "minhash_stars")
    slices = materialize(stars.groupBy("head").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).alias("slices")), "minhash_slices")
    tile = lambda at: F.xxhash64("head", at)
    members = stars.join(slices, "head").select("node", F.lit(False).alias("leads"), F.col("node").alias("grp"), tile(F.pmod(F.xxhash64("node"), "slices")).alias("tile"))
    leading = slices.select(
        F.col("head").alias("node"), F.lit(True).alias("leads"), F.col("head").alias("grp"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"), "head"
    ).select("node", "leads", "grp", tile("slice").alias("tile"))
    links = materialize(_confirmed(members.union(leading), texts, shingle_words, percent), "minhash_links")
    groups = _grouped(nodes, links)

    # Keys of two documents are done; of the others those that still hold several groups.
    open_keys = met.filter("n > 2").join(groups, "node")
    by_group = open_keys.groupBy("key", "grp").agg(F.sum("n_shingles").alias("size"), F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("sum"))
    sizes = (
        by_group.groupBy("key")
        .agg(F.max(F.struct("size", "grp")).alias("m"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"), F.sum("sum").alias("sum"))
        .filter("groups > 1")
        .groupBy("n", "sum")
        .agg(F.min_by(F.struct("key", F.col("m.grp").alias("main"), F.col("m.size").alias("n_main"), (F.col("size") - F.col("m.size")).alias("n_rest")), "key").alias("k"))
        .select("k.*")
    )
    more = _confirmed(_sliced(open_keys, materialize(sizes, "minhash_open")), texts, shingle_words, percent)
    groups = _grouped(nodes, links.union(materialize(more, "minhash_links")))

    members = materialize(groups.join(nodes.select("node", "id"), "node"), "minhash_members")
    lowest = materialize(members.groupBy("grp").agg(F.min("id").alias("low")), "minhash_lowest")
    labels = materialize(members.join(lowest, "grp").select("node", "low"), "minhash_labels")
    component = F.when(F.col("n_shingles") > 0, F.col("low")).otherwise(F.col("id"))
    return (
        rows.join(labels, "node", "left")
        .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.col("component_id").isNull()))
    )
