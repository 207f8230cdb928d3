"""Stations near airports, and station names that are nearly the same."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrolink.functions.geo import haversine_km, point_in_range, round4
from ferrolink.plans.traffic import within_reach
from ferrolink.session import materialize

NEAREST = 3
#: The search around an airport starts this wide and grows until it covers the globe.
FIRST_REACH_KM, GROWTH, GLOBE_KM = 25.0, 3, 20_100.0
MIN_SIMILARITY = 0.6


def rail_stations(stop_times: DataFrame, resolved_stops: DataFrame, trains: DataFrame) -> DataFrame:
    """Distinct positions (four decimals) of stops at which a train calls, with one of their names."""
    called = stop_times.join(trains, ["feed_id", "trip_id"], "left_semi").select("feed_id", "stop_id").distinct()
    placed = resolved_stops.filter(point_in_range("stop_lat", "stop_lon")).join(called, ["feed_id", "stop_id"], "left_semi")
    return placed.groupBy(round4("stop_lat").alias("lat4"), round4("stop_lon").alias("lon4")).agg(F.min(F.trim("stop_name")).alias("station_name"))


def nearest_stations(airports_ref: DataFrame, stations: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest stations of every airport, ranked by distance, latitude and longitude.

    An airport is done once ``k`` stations lie within the reach of a round: no nearer one can
    be missing. Only the others go on with a wider reach, so remote airports cost rounds,
    not pairs of all airports with all stations.
    """
    stations = materialize(stations, "rail_stations")
    wanted = min(k, stations.count())
    placed = airports_ref.filter("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")
    todo, found, reach = placed.select("icao_code", "lat", "lon"), [], FIRST_REACH_KM
    order = Window.partitionBy("icao_code").orderBy("distance_km", "lat4", "lon4")
    while wanted:
        near = within_reach(stations, "lat4", "lon4", todo, reach).withColumn("distance_km", haversine_km("lat", "lon", "lat4", "lon4"))
        ranked = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        ranked = materialize(ranked, "near_stations")
        done = ranked.filter(F.col("rank") == wanted).select("icao_code")
        found.append(ranked.join(done, "icao_code", "left_semi"))
        todo = materialize(todo.join(done, "icao_code", "left_anti"), "remote_airports")
        if reach >= GLOBE_KM or todo.isEmpty():
            break
        reach = min(reach * GROWTH, GLOBE_KM)
    columns = ["icao_code", "rank", "lat4", "lon4", "station_name", "distance_km"]
    if not found:
        nothing = stations.limit(0).withColumns({"icao_code": F.lit(""), "rank": F.lit(0), "distance_km": F.lit(0.0)})
        return nothing.select(*columns)
    return reduce(DataFrame.union, [f.select(*columns) for f in found])


def similar_station_names(resolved_stops: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of different names, from different feeds, that share most runs of three letters.

    The similarity is the share of runs that both names have among all runs of either. Two
    names that reach ``least`` have one of their rarest runs in common, so only those are
    joined: as many of each name as it may lack, and one more. A frequent run like that of
    "station" brings no names together.
    """
    name = F.trim(F.regexp_replace(F.regexp_replace(F.lower("stop_name"), r"\([^)]*\)", ""), r"\s+", " "))
    feeds = resolved_stops.select(name.alias("name"), "feed_id").filter("name != ''").groupBy("name")
    names = feeds.agg(F.count_distinct("feed_id").alias("feeds"), F.min("feed_id").alias("feed"))
    framed = F.concat(F.lit(" "), "name", F.lit(" "))
    runs = F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length("name")), lambda i: F.substring(framed, i, F.lit(3))))
    names = materialize(names.withColumn("runs", runs), "station_names")
    common = names.select(F.explode("runs").alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    by_rarity = names.select("name", F.explode("runs").alias("run")).join(common, "run").groupBy("name").agg(F.array_sort(F.collect_list(F.struct("n", "run")))["run"].alias("rare"))
    first = F.slice("rare", 1, F.size("rare") - F.ceil(F.size("rare") * F.lit(least) - 1e-9).cast("int") + 1)
    indexed = materialize(names.join(by_rarity.select("name", first.alias("first")), "name"), "name_runs").withColumn("run", F.explode("first"))
    side = lambda s: indexed.select("run", *[F.col(c).alias(f"{c}_{s}") for c in ("name", "feeds", "feed", "runs", "first")])
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    similarity = shared / (F.size("runs_a") + F.size("runs_b") - shared)
    return (
        side("a")
        .join(side("b"), "run")
        .filter("name_a < name_b AND (feeds_a > 1 OR feeds_b > 1 OR feed_a != feed_b)")
        .filter(F.least(F.size("runs_a"), F.size("runs_b")) >= least * F.greatest(F.size("runs_a"), F.size("runs_b")) - 1e-9)
        # Names that meet under several runs are one pair: that of the first run.
        .filter(F.array_intersect("first_a", "first_b")[0] == F.col("run"))
        .withColumn("similarity", similarity)
        .filter(F.col("similarity") >= least)
        .select("name_a", "name_b", "similarity", "feeds_a", "feeds_b")
    )
