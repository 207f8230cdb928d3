"""Interleaving of sources so that every stretch of the mix has the target weights.

Each source's documents are dealt, in shuffled order, into blocks of equal text
size. Blocks are then scheduled like proportionate-fair tasks: block ``k`` of a
source with weight ``w`` may not come before slot ``floor(k / w)`` and must come
before ``ceil((k + 1) / w)``, and every slot takes the released block with the
earliest deadline. After any number of slots each source so is less than one
block away from its share.

The pattern repeats after a period in which every share is a whole number of slots.
Only that pattern is worked out up front; documents look up their slot in it by
column expressions. Shares that no short period fits are rounded to the nearest slot.

A source that has less text than its share asks for comes round again, but only so
often. What it then lacks goes to the other sources, and its blocks are spread
evenly over the whole mix.
"""

from __future__ import annotations

import bisect
import heapq
import json
import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ferrolink.session import materialize

#: Slots after which the pattern repeats, at least.
PERIOD = 10_000
#: With many sources the period has so many slots for each, so lifting the smallest to one slot costs the others 1% at most.
SLOTS_PER_SOURCE = 100
#: Characters of a block.
BLOCK_CHARS = 100_000
#: Parts into which each source is cut for running totals; of a source of 30 TB one has half a GB.
PARTS = 1 << 16
#: How often a document is used at most. Up to about four times, repeated text teaches a model nearly as much as new text.
MAX_EPOCHS = 4
#: Default weights are the sources' sizes to this power, which lifts small sources.
SIZE_POWER = 0.7


def period_of(weights: Mapping[str, float]) -> int:
    """A period in which all shares are whole slots, or the least period if there is no short one."""
    least = max(PERIOD, SLOTS_PER_SOURCE * len(weights))
    total, common = sum(weights.values()), 1
    for w in weights.values():
        common = math.lcm(common, Fraction(w / total).limit_denominator(least).denominator)
        if common > least:
            return least
    return -(-least // common) * common


def quotas(weights: Mapping[str, float], period: int | None = None) -> dict[str, int]:
    """Whole slots per source in one period, nearest to the weights; one where that would be none."""
    if any(w <= 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    period = period or period_of(weights)
    shared = dict(weights)
    while True:
        total, spare = sum(shared.values()), period - len(weights) + len(shared)
        exact = {s: w / total * spare for s, w in shared.items()}
        slots = {s: int(x) for s, x in exact.items()}
        by_rest = sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))
        for s in by_rest[: spare - sum(slots.values())]:
            slots[s] += 1
        shared = {s: w for s, w in shared.items() if slots[s]}
        if len(shared) == len(slots):
            return {s: slots.get(s, 1) for s in weights}


def fair_pattern(slots: Mapping[str, int]) -> dict[str, list[int]]:
    """The slots that each source's blocks take within one period.

    Earliest deadline first among released blocks, ties by name.
    """
    period = sum(slots.values())
    taken: dict[str, list[int]] = {s: [] for s in slots}
    waiting = [(0, s) for s in sorted(slots)]
    ready: list[tuple[int, str]] = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, s = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(len(taken[s]) + 1) * period // slots[s]), s))
        _, s = heapq.heappop(ready)
        taken[s].append(slot)
        heapq.heappush(waiting, (len(taken[s]) * period // slots[s], s))
    return taken


def _plan(sizes: Mapping[str, int], weights: Mapping[str, float] | None, block_chars: int, max_epochs: int) -> list[dict]:
    """Per source its blocks, its pattern, and how many slots it has in the mix and uses."""
    blocks = {s: max(1, -(-n // block_chars)) for s, n in sizes.items()}
    if weights is None:
        weights = {s: n**SIZE_POWER for s, n in blocks.items()}
    longest = max(blocks, key=lambda s: blocks[s] / weights[s])
    # A source that would be used too often gets no larger share than it can fill.
    full = blocks[longest] / weights[longest]
    slots = quotas({s: weights[s] * min(1.0, max_epochs * n / (weights[s] * full)) for s, n in blocks.items()})
    pattern, period = fair_pattern(slots), sum(slots.values())
    # The mix ends when the source that lasts longest has come to its last block.
    end = 1 + max((n - 1) // slots[s] * period + pattern[s][(n - 1) % slots[s]] for s, n in blocks.items())
    plan = []
    for s, n in sorted(blocks.items()):
        offered = end // period * slots[s] + bisect.bisect_left(pattern[s], end % period)
        used = min(offered, max_epochs * n)
        plan.append({"mixed": s, "blocks": n, "offered": offered, "used": used, "pattern": pattern[s], "__period": period})
    return plan


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    source_col: str = "source",
    id_col: str = "doc_id",
    size: Column | None = None,
    block_chars: int = BLOCK_CHARS,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """``docs`` with ``slot``, the place of the row's block in the mix, and ``epoch``.

    Every row is used at least once. A source that the target weights ask more of
    than it has comes round again: its rows are repeated with the next ``epoch``,
    ``max_epochs`` times in all at most. A slot holds one block of one source, or
    nothing where a source has no more to give; reading by ``slot`` gives the mix.

    ``weights`` names each source's share and must cover all sources; by default
    small sources are lifted (see ``SIZE_POWER``). ``size`` measures a row, by
    default the characters of ``text``. A null source counts as the source ``''``.
    Null texts and ids and repeated rows take part; input columns called ``slot``
    or ``epoch`` are replaced. An empty table gives an empty result.
    """
    size = F.char_length("text") if size is None else size
    rows = docs.drop("slot", "epoch").withColumns(
        {"__source": F.coalesce(source_col, F.lit("")), "__size": F.coalesce(size, F.lit(0)).cast("long"), "__order": F.xxhash64(id_col)}
    )
    rows = rows.withColumn("__part", F.pmod("__order", F.lit(PARTS)))
    parts = materialize(rows.groupBy("__source", "__part").agg(F.sum("__size").alias("__total")), "mix_parts")
    sizes = {r["__source"]: r["n"] for r in parts.groupBy("__source").agg(F.sum("__total").alias("n")).collect()}
    if not sizes:
        return rows.select(*docs.drop("slot", "epoch").columns, F.lit(0).alias("epoch"), F.lit(0).cast("long").alias("slot"))
    plan = docs.sparkSession.range(1).select(
        F.inline(
            F.from_json(
                F.lit(json.dumps(_plan(sizes, weights, block_chars, max_epochs))),
                "array<struct<mixed: string, blocks: bigint, offered: bigint, used: bigint, pattern: array<int>, __period: bigint>>",
            )
        )
    )
    in_source = W.partitionBy("__source").orderBy("__part")
    before = parts.withColumn("__before", F.sum("__total").over(in_source) - F.col("__total")).drop("__total")
    in_part = W.partitionBy("__source", "__part").orderBy("__order", "__size").rowsBetween(W.unboundedPreceding, W.currentRow)
    start = F.col("__before") + F.sum("__size").over(in_part) - F.col("__size")
    placed = (
        rows.join(before, ["__source", "__part"])
        .withColumn("__start", start)
        .join(F.broadcast(plan), F.col("__source") == F.col("mixed"))
        .withColumn("epoch", F.explode(F.expr("sequence(0, CAST((used - 1) div blocks AS INT))")))
        .withColumn("__block", F.col("epoch") * F.col("blocks") + F.least(F.expr(f"__start div {block_chars}"), F.col("blocks") - 1))
        .filter("__block < used")
        # Where a source has more slots than blocks, each block takes the middle one of its stretch of them.
        .withColumn("__turn", F.expr("CAST(2 * __block + 1 AS DECIMAL(19, 0)) * CAST(offered AS DECIMAL(18, 0)) div (2 * used)"))
        .withColumn("slot", F.expr("__turn div size(pattern) * __period + pattern[CAST(__turn % size(pattern) AS INT)]"))
    )
    return placed.select(*docs.drop("slot", "epoch").columns, "epoch", "slot")
