"""Station networks: physical station clusters over all feeds, links without which the rail
network falls apart, and the trip graph of the transport mart (hops from an origin,
random-walk importance)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrolink.functions.geo import point_in_range
from ferrolink.functions.text import parse_int
from ferrolink.operators.graph import bfs_hops, bridges, components_by_groups, pagerank
from ferrolink.plans.reach import TRIP, stop_places
from ferrolink.session import materialize


def station_clusters(resolved_stops: DataFrame) -> DataFrame:
    """Stops grouped into physical stations by equal name or equal 3-place position, transitively."""
    nodes = resolved_stops.filter(point_in_range("stop_lat", "stop_lon")).select(
        F.concat_ws("|", "feed_id", "stop_id").alias("node"),
        "feed_id",
        "stop_id",
        F.lower(F.trim("stop_name")).alias("name_key"),
        F.concat_ws(",", F.round("stop_lat", 3).cast("string"), F.round("stop_lon", 3).cast("string")).alias("pos_key"),
    )
    by_name = nodes.filter(F.col("name_key").isNotNull()).select("node", F.concat(F.lit("n:"), "name_key").alias("group"))
    by_pos = nodes.select("node", F.concat(F.lit("p:"), "pos_key").alias("group"))
    comps = components_by_groups(by_name.unionByName(by_pos))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        nodes.select("node", "feed_id", "stop_id")
        .join(comps, "node")
        .join(sizes, "component")
        .select("feed_id", "stop_id", F.col("component").alias("cluster_id"), "cluster_size")
    )


def rail_links(stop_times: DataFrame, resolved_stops: DataFrame, trains: DataFrame) -> DataFrame:
    """Pairs of places (``src`` < ``dst``, latitude first) with the number of trains that call at one after the other.

    Of several calls with one sequence number the smallest stop id counts. Calls without a
    usable place are passed over.
    """
    calls = (
        stop_times.join(trains, list(TRIP), "left_semi")
        .select(*TRIP, parse_int("stop_sequence").alias("seq"), "stop_id")
        .filter("seq IS NOT NULL")
        .groupBy(*TRIP, "seq")
        .agg(F.min("stop_id").alias("stop_id"))
        .join(stop_places(resolved_stops), ["feed_id", "stop_id"])
        .select(*TRIP, "seq", F.struct("lat2", "lon2").alias("place"))
    )
    follows = F.lead("place").over(Window.partitionBy(*TRIP).orderBy("seq"))
    used = calls.select(*TRIP, "place", follows.alias("next")).filter("place != next")
    links = used.select(*TRIP, F.least("place", "next").alias("src"), F.greatest("place", "next").alias("dst")).distinct()
    return links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("trains"))


def critical_links(links: DataFrame) -> DataFrame:
    """Links whose loss leaves their two places without any way between them.

    ``trains`` use the link; ``places_cut`` is the number of places in the smaller part.
    """
    links = materialize(links, "rail_links")
    ends = [F.col(f"{end}.{c}").alias(f"{c}_{side}") for end, side in (("src", "a"), ("dst", "b")) for c in ("lat2", "lon2")]
    return bridges(links.select("src", "dst")).join(links, ["src", "dst"]).select(*ends, "trains", F.col("cut").alias("places_cut"))


def trip_edges(trips: DataFrame, drop_self: bool = False) -> DataFrame:
    """Both directions of every trip fact row as ``src``/``dst`` station ids."""
    t = trips.select(F.col("departure_station_id").alias("a"), F.col("arrival_station_id").alias("b"))
    if drop_self:
        t = t.filter(F.col("a") != F.col("b"))
    return t.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        t.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )


def busiest_station(trips: DataFrame) -> DataFrame:
    """The station that ends the most trips (smallest id on ties), as one ``node`` row."""
    ends = trips.select(F.explode(F.array("departure_station_id", "arrival_station_id")).alias("node"))
    counts = ends.groupBy("node").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), "node").limit(1).select("node")


def station_hops(trips: DataFrame, origin: DataFrame | None = None) -> DataFrame:
    """Fewest trips from ``origin`` (default: the busiest station) to each reachable station."""
    start = origin if origin is not None else busiest_station(trips)
    hops = bfs_hops(trip_edges(trips), start)
    return hops.select(F.col("node").cast("int").alias("station_id"), F.col("hops").cast("int"))


def station_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of stations over the undirected trip graph; self-loops ignored."""
    ranks = pagerank(trip_edges(trips, drop_self=True), damping=damping)
    return ranks.select(F.col("node").cast("int").alias("station_id"), F.col("rank").alias("score"))
