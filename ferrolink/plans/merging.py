"""One timetable out of those of several railways, and the trains that cross borders in it.

International trains stand in the feed of every railway that runs them, under different
trip, stop and service ids. Publications are the same train if two of their calls agree in
place and time and they share a running day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrolink.functions.geo import haversine_km, point_in_range
from ferrolink.functions.text import country_or_default, parse_int
from ferrolink.functions.times import is_night_hour, parse_yyyymmdd
from ferrolink.operators.graph import connected_components
from ferrolink.plans.reach import TRIP
from ferrolink.plans.traffic import DEGREE_KM, clock_minutes
from ferrolink.session import materialize

SAME_STOP_KM = 1.0
SAME_TIME_SECONDS = 120
#: Degrees of latitude and longitude of a search cell.
CELL = 0.05


def running_days(trips: DataFrame) -> DataFrame:
    """``days`` on which each trip runs, from the ``service_days`` of all its rows."""
    texts = trips.select(*TRIP, F.explode("service_days").alias("text"))
    return texts.select(*TRIP, parse_yyyymmdd("text").alias("day")).filter("day IS NOT NULL").groupBy(*TRIP).agg(F.collect_set("day").alias("days"))


def located_calls(stop_times: DataFrame, resolved_stops: DataFrame, trains: DataFrame) -> DataFrame:
    """Calls of ``trains`` with coordinates and departure in seconds after midnight.

    Calls without usable coordinates, a whole-number sequence or a readable time are left out.
    """
    places = resolved_stops.filter(point_in_range("stop_lat", "stop_lon")).select("feed_id", "stop_id", F.col("stop_lat").alias("lat"), F.col("stop_lon").alias("lon"))
    return (
        stop_times.join(trains, list(TRIP), "left_semi")
        .select(*TRIP, "stop_id", parse_int("stop_sequence").alias("seq"), F.round(clock_minutes("departure_time", "arrival_time") * 60).cast("int").alias("leaves"))
        .filter("seq IS NOT NULL AND leaves IS NOT NULL")
        .join(places, ["feed_id", "stop_id"])
    )


def same_trains(calls: DataFrame, days: DataFrame) -> DataFrame:
    """Per publication its ``train_id`` and the number of ``publications`` of that train.

    Calls of different feeds meet in cells of place and time; one side is put into all cells
    that its surroundings touch. Two calls agree with two others, each with each, exactly
    if neither side has the same sequence number in all agreeing pairs.
    """
    calls = materialize(calls.select(F.concat_ws("|", *TRIP).alias("id"), *TRIP, "seq", "leaves", "lat", "lon").distinct(), "located_calls")
    reach = F.lit(SAME_STOP_KM / DEGREE_KM)
    lon_reach = F.least(reach / F.greatest(F.cos(F.radians(F.abs("lat") + reach)), F.lit(0.01)), F.lit(180.0))
    cells = lambda c, around, size: F.explode(F.sequence(F.floor((F.col(c) - around) / size), F.floor((F.col(c) + around) / size)))
    side = lambda s: [F.col(c).alias(f"{c}_{s}") for c in ("id", "feed_id", "seq", "leaves", "lat", "lon")]
    spread = calls.select(*side("a"), cells("lat", reach, CELL).alias("y"), "lon", "lat", "leaves").select("*", cells("lon", lon_reach, CELL).alias("x"))
    spread = spread.withColumn("t", cells("leaves", SAME_TIME_SECONDS, SAME_TIME_SECONDS)).drop("lat", "lon", "leaves")
    own = calls.select(*side("b"), F.floor(F.col("lat") / CELL).alias("y"), F.floor(F.col("lon") / CELL).alias("x"), F.floor(F.col("leaves") / SAME_TIME_SECONDS).alias("t"))
    agree = (F.abs(F.col("leaves_a") - F.col("leaves_b")) <= SAME_TIME_SECONDS) & (haversine_km("lat_a", "lon_a", "lat_b", "lon_b") <= SAME_STOP_KM)
    pairs = (
        spread.join(own, ["y", "x", "t"])
        .filter("feed_id_a < feed_id_b")
        .filter(agree)
        .groupBy("id_a", "id_b")
        .agg(*[f(f"seq_{s}").alias(f"{n}_{s}") for s in "ab" for n, f in (("first", F.min), ("last", F.max))])
        .filter("first_a < last_a AND first_b < last_b")
    )
    when = lambda s: days.select(F.concat_ws("|", *TRIP).alias(f"id_{s}"), F.col("days").alias(f"days_{s}"))
    links = pairs.join(when("a"), "id_a").join(when("b"), "id_b").filter(F.arrays_overlap("days_a", "days_b"))
    groups = connected_components(links.select(F.col("id_a").alias("src"), F.col("id_b").alias("dst")))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    known = groups.join(sizes, "component").select(F.col("node").alias("id"), "component", "n")
    found = calls.select("id", *TRIP).distinct().join(known, "id", "left")
    return found.select(*TRIP, F.coalesce("component", "id").alias("train_id"), F.coalesce("n", F.lit(1)).cast("long").alias("publications"))


def merged_timetable(publications: DataFrame, calls: DataFrame, days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each train once: its running days over all publications, and the calls of its fullest one."""
    counted = publications.join(calls.groupBy(*TRIP).agg(F.count_distinct("seq").alias("calls")), list(TRIP))
    fullest = counted.groupBy("train_id").agg(F.max_by(F.struct(*TRIP), F.struct("calls", *TRIP)).alias("p")).select("train_id", "p.*")
    all_days = publications.join(days, list(TRIP)).select("train_id", F.explode("days").alias("day")).groupBy("train_id").agg(F.array_sort(F.collect_set("day")).alias("days"))
    return fullest.join(all_days, "train_id", "left"), calls.join(fullest, list(TRIP)).select("train_id", *TRIP, "seq", "stop_id", "leaves", "lat", "lon")


def border_crossings(stop_times: DataFrame, resolved_stops: DataFrame, trains: DataFrame, days: DataFrame, publications: DataFrame) -> DataFrame:
    """Trains, train days, night trains and the fastest crossing per pair of neighbouring countries.

    A train crosses where two successive calls with a known country lie in different ones.
    Trains that several feeds publish count once.
    """
    country = country_or_default("stop_country", F.lit(None).cast("string"))
    calls = (
        stop_times.join(trains, list(TRIP), "left_semi")
        .select(*TRIP, parse_int("stop_sequence").alias("seq"), "stop_id", clock_minutes("departure_time", "arrival_time").alias("leaves"), clock_minutes("arrival_time", "departure_time").alias("comes"))
        .filter("seq IS NOT NULL")
        .groupBy(*TRIP, "seq")
        .agg(F.min(F.struct("stop_id", "leaves", "comes")).alias("c"))
        .select(*TRIP, "seq", "c.*")
        .join(resolved_stops.select("feed_id", "stop_id", country.alias("country")).filter("country IS NOT NULL"), ["feed_id", "stop_id"])
    )
    order = Window.partitionBy(*TRIP).orderBy("seq")
    crossing = calls.select(*TRIP, F.col("country").alias("from_country"), "leaves", F.lead("country").over(order).alias("to_country"), F.lead("comes").over(order).alias("comes"))
    found = (
        crossing.filter("from_country != to_country")
        .join(publications.select(*TRIP, "train_id"), list(TRIP), "left")
        .withColumn("train_id", F.coalesce("train_id", F.concat_ws("|", *TRIP)))
    )
    found = materialize(found, "crossings")
    pair = ["from_country", "to_country"]
    at_night = F.coalesce(is_night_hour(F.pmod(F.floor(F.col("leaves") / 60), F.lit(24))), F.lit(False))
    minutes = F.when(F.col("comes") >= F.col("leaves"), F.col("comes") - F.col("leaves"))
    by_train = found.groupBy(*pair, "train_id").agg(F.max(at_night).alias("night"), F.min(minutes).alias("minutes"))
    counts = by_train.groupBy(*pair).agg(F.count(F.lit(1)).alias("trains"), F.count_if("night").alias("night_trains"), F.min("minutes").alias("fastest_minutes"))
    run = found.join(days, list(TRIP)).select(*pair, "train_id", F.explode("days").alias("day")).distinct().groupBy(*pair).agg(F.count(F.lit(1)).alias("train_days"))
    return counts.join(run, pair, "left").select(*pair, "trains", F.coalesce("train_days", F.lit(0)).alias("train_days"), "night_trains", "fastest_minutes")
