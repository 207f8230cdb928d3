"""Iterative graph operators on DataFrames: connected components, breadth-first
hops, bridges and PageRank.

Each iteration is a join and a grouped aggregation; the driver only loops over
iterations and checks convergence with one small count. The current state is
written under the checkpoint folder every few iterations, which bounds the plan
size and lets a lost executor re-read state instead of replaying every round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrolink.session import materialize


def _edge_state(edges: DataFrame) -> tuple:
    """Size and checksum of an edge set, to see whether a round changed it."""
    row = edges.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("s")
    ).first()
    return row["n"], row["s"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as ``src``/``dst`` edges.

    Alternates two contractions until nothing changes: every node first links its
    larger neighbours to its smallest one, then its smaller neighbours to the
    smallest of them. Each round shortens all paths, so long chains need few
    rounds. Returns ``node`` and ``component`` = the smallest node reachable, for
    every node with an edge; null ends and loops count as no edge.

    The smallest neighbours are written before they are joined back: both sides
    of the join then have a shuffle of their own, which lets Spark split the
    edges of a node that holds a large part of the graph.
    """
    edges = materialize(
        edges.filter("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(),
        "cc_edges",
    )
    state = _edge_state(edges)
    while True:
        both = edges.union(edges.select("dst", "src"))
        smallest = materialize(both.groupBy("src").agg(F.min("dst").alias("low")), "cc_low")
        edges = (
            both.filter("dst > src")
            .join(smallest, "src")
            .select(F.col("dst").alias("src"), F.least("low", "src").alias("dst"))
            .distinct()
        )
        edges = materialize(edges, "cc_edges")
        smallest = materialize(edges.groupBy("src").agg(F.min("dst").alias("low")), "cc_low")
        edges = (
            edges.join(smallest, "src")
            .filter("dst != low")
            .select(F.col("dst").alias("src"), F.col("low").alias("dst"))
            .union(smallest.select("src", "low"))
            .distinct()
        )
        edges = materialize(edges, "cc_edges")
        before, state = state, _edge_state(edges)
        if state == before:
            break
    roots = edges.select(F.col("dst").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(roots)


def components_by_groups(memberships: DataFrame) -> DataFrame:
    """Connected components of nodes linked through shared groups.

    ``memberships`` has ``node`` and ``group`` (string) columns; two nodes are
    linked when they share a group, transitively. Groups are vertices of a
    bipartite graph, so no pairs of nodes are ever formed. Returns ``node`` and
    ``component`` = the smallest node id of its component.
    """
    edges = memberships.select(
        F.concat(F.lit("n"), "node").alias("src"), F.concat(F.lit("g"), "group").alias("dst")
    )
    found = materialize(connected_components(edges).filter("node LIKE 'n%'"), "cc_nodes").select(
        F.expr("substring(node, 2)").alias("node"), F.col("component").alias("root")
    )
    lowest = materialize(found.groupBy("root").agg(F.min("node").alias("component")), "cc_roots")
    return found.join(lowest, "root").select("node", "component")


def bfs_hops(edges: DataFrame, origin: DataFrame) -> DataFrame:
    """Fewest edges from ``origin`` (one ``node`` row) to every reachable node.

    ``edges`` has ``src`` and ``dst``; they are followed in the given direction.
    Goes on until a hop finds no new node.
    """
    adj = materialize(edges.select("src", "dst").distinct(), "bfs_edges")
    visited = materialize(origin.select("node").withColumn("hops", F.lit(0)), "bfs_visited")
    frontier = visited
    for hop in count(1):
        nxt = (
            frontier.join(adj, frontier["node"] == adj["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(visited.select("node"), "node", "left_anti")
            .withColumn("hops", F.lit(hop))
        )
        nxt = materialize(nxt, "bfs_frontier")
        if nxt.limit(1).count() == 0:
            break
        visited = materialize(visited.unionByName(nxt), "bfs_visited")
        frontier = nxt
    return visited


def spanning_forest(edges: DataFrame) -> DataFrame:
    """A tree through every component of an undirected ``src``/``dst`` graph.

    Returns ``node``, its ``parent`` (null for the smallest node of a component) and its
    ``component``. Trees grow by one hop in each round, so paths to the top are shortest.
    """
    adj = materialize(edges.union(edges.select("dst", "src")).filter("src != dst").distinct(), "forest_edges")
    components = materialize(connected_components(adj), "forest_components")
    top = components.filter("node = component").select("node", F.lit(None).cast(adj.schema["src"].dataType).alias("parent"))
    reached = frontier = materialize(top, "forest_nodes")
    while True:
        found = (
            adj.join(frontier.select(F.col("node").alias("src")), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("src").alias("parent"))
            .join(reached.select("node"), "node", "left_anti")
        )
        frontier = materialize(found, "forest_frontier")
        if frontier.isEmpty():
            return reached.join(components, "node")
        reached = materialize(reached.unionByName(frontier), "forest_nodes")


def subtree_sums(forest: DataFrame, values: list[str]) -> DataFrame:
    """``forest`` with each of ``values`` summed over the node and everything below it.

    After each round a node has the sum of twice as many levels, because it adds what the
    nodes that many levels below have gathered. Deep trees so need few rounds.
    """
    state = materialize(forest.withColumn("above", F.col("parent")), "subtree_sums")
    while not state.filter("above IS NOT NULL").isEmpty():
        lower = state.filter("above IS NOT NULL").groupBy(F.col("above").alias("node")).agg(*[F.sum(v).alias(f"{v}_below") for v in values])
        higher = state.select(F.col("node").alias("above"), F.col("above").alias("next_above"))
        added = {v: (F.col(v) + F.coalesce(f"{v}_below", F.lit(0))).cast(forest.schema[v].dataType) for v in values}
        state = materialize(
            state.join(lower, "node", "left").join(higher, "above", "left").withColumns(added).select(*forest.columns, F.col("next_above").alias("above")),
            "subtree_sums",
        )
    return state.drop("above")


def bridges(edges: DataFrame) -> DataFrame:
    """Edges of an undirected ``src``/``dst`` graph whose loss splits their component.

    Every edge outside a spanning tree adds a number of its own at one end and takes it off
    at the other. Below a tree edge these numbers cancel out exactly if no other edge leads
    out of the subtree; the tree edge is then a bridge. The numbers are 64-bit hashes, so
    others cancel out by chance with a probability of about 2 to the power of -64.

    Returns ``src`` < ``dst`` and ``cut``, the number of nodes in the smaller part.
    """
    edges = materialize(edges.filter("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(), "bridge_edges")
    forest = materialize(spanning_forest(edges), "forest")
    ends = [F.least("node", "parent").alias("src"), F.greatest("node", "parent").alias("dst")]
    tree = forest.filter("parent IS NOT NULL").select(*ends)
    number = F.xxhash64("src", "dst").cast("decimal(38,0)")
    others = edges.join(tree, ["src", "dst"], "left_anti").select(
        F.inline(F.array(F.struct(F.col("src").alias("node"), number.alias("number")), F.struct(F.col("dst").alias("node"), (-number).alias("number"))))
    )
    marked = forest.join(others.groupBy("node").agg(F.sum("number").alias("number")), "node", "left").select(
        "node", "parent", "component", F.lit(1).cast("long").alias("size"), F.coalesce("number", F.lit(0)).cast("decimal(38,0)").alias("number")
    )
    summed = subtree_sums(marked, ["size", "number"])
    whole = summed.filter("parent IS NULL").select("component", F.col("size").alias("whole"))
    found = summed.filter("parent IS NOT NULL AND number = 0").join(whole, "component")
    return found.select(*ends, F.least("size", F.col("whole") - F.col("size")).alias("cut"))


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-8,
    check_every: int = 10,
    max_rounds: int = 1000,
) -> DataFrame:
    """PageRank over directed ``src``/``dst`` edges; parallel edges count.

    Every node must have an out-edge (true for undirected graphs given as both
    directions). Iterates until the largest relative change of a check round
    falls under ``tol``; raises an error if ``max_rounds`` do not get there.

    Ranks go from task to task. Sent whole to all tasks, they would pass through the driver
    in every round.
    """
    e = edges.select("src", "dst")
    deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weights = materialize(
        e.join(deg, "src").groupBy("src", "dst").agg(F.sum(1.0 / F.col("deg")).alias("w")), "pr_weights"
    )
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    nodes = materialize(nodes, "pr_nodes")
    n = nodes.count()
    # Start from the degree share: for an undirected graph it is the walk's
    # stationary distribution without teleports, close to the answer.
    total = deg.agg(F.sum("deg")).first()[0]
    ranks = materialize(
        nodes.join(deg.withColumnRenamed("src", "node"), "node", "left").select(
            "node", (F.coalesce(F.col("deg"), F.lit(0)) / F.lit(float(total))).alias("rank")
        ),
        "pr_ranks",
    )
    base = (1.0 - damping) / n
    done = 0
    while True:
        prev = ranks
        cur = ranks
        for _ in range(check_every):
            contrib = weights.join(cur.withColumnRenamed("node", "src").hint("shuffle_hash"), "src").groupBy("dst").agg(
                F.sum(F.col("w") * F.col("rank")).alias("s")
            )
            cur = nodes.join(contrib.withColumnRenamed("dst", "node").hint("shuffle_hash"), "node", "left").select(
                "node", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("s"), F.lit(0.0))).alias("rank")
            )
        done += check_every
        ranks = materialize(cur, "pr_ranks")
        delta = (
            ranks.join(prev.withColumnRenamed("rank", "old").hint("shuffle_hash"), "node")
            .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("d"))
            .first()["d"]
        )
        if delta is None or delta < tol:
            return ranks
        if done >= max_rounds:
            raise RuntimeError(f"ranks still change by {delta} after {done} rounds")
