"""Plan properties: no Python in the relational jobs, no unpartitioned window over
data, and idempotent deduplication."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from ferrolink.jobs import star, transport
from ferrolink.operators import graph, keys
from ferrolink.plans.segments import dedupe_reverse_segments
from ferrolink.session import TASK_SIZES, materialize
from ferrolink.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [transport.trip_fact, transport.country_coverage, star.fact_trip_segment, star.trip_stop_detail]
)
def test_no_python_and_no_global_window_over_data(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert not any(node in text for node in PYTHON_NODES)
    # A window whose spec starts with an ordering term has no partition spec; it
    # may only run over the per-range size table of the dense keys.
    specs = re.findall(r"windowspecdefinition\(([^,]*)", text)
    assert specs, "expected the dense-key offset windows in the plan"
    for first in specs:
        if " ASC " in f"{first} " or " DESC " in f"{first} ":
            assert first.startswith("_key_range"), first


def over_stop_times(plan, found: list[str], above: tuple[str, ...] = ()) -> list[str]:
    """Exchanges that the stop calls pass through, as text."""
    text = plan.simpleString(1000)
    above = (*above, text) if text.startswith("Exchange") else above
    children = plan.children()
    if "gtfs_stop_times" in text:
        found.extend(above)
    for i in range(children.size()):
        over_stop_times(children.apply(i), found, above)
    return found


def test_stop_calls_are_never_shuffled_by_feed_alone(spark, data_root):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = star.rail_segments(spark, os.path.join(data_root, "sf0.001"))
        trips = transport.filtered_trips(spark, os.path.join(data_root, "sf0.001"))
        plans = [d._jdf.queryExecution().executedPlan() for d in (df, trips)]
        shuffles = [e for plan in plans for e in over_stop_times(plan, [])]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    by_trip = [e for e in shuffles if re.search(r"hashpartitioning\(feed_id#\d+, trip_id#\d+", e)]
    assert by_trip
    by_feed = [e for e in shuffles if re.search(r"hashpartitioning\(feed_id#\d+, \d+\)", e)]
    assert not by_feed, by_feed


def test_a_table_is_not_broadcast_because_its_files_are_small(spark):
    """400,000 rows of repeated text: over 40 MB in memory, under 10 MB as Parquet."""
    text = [F.lit(c * 40).alias(c) for c in "ab"]
    rows = materialize(spark.range(400_000).select("id", *text), "repeated_text")
    assert "BroadcastExchange" not in plan_text(rows.join(rows.select("id"), "id"))


def test_timetable_tasks_stay_small(spark, data_root):
    own = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    Tables(spark, os.path.join(data_root, "sf0.001")).stop_times
    assert {name: spark.conf.get(name) for name in TASK_SIZES} == TASK_SIZES
    spark.conf.set(own, "8m")
    try:
        Tables(spark, os.path.join(data_root, "sf0.001")).stop_times
        assert spark.conf.get(own) == "8m"
    finally:
        spark.conf.set(own, TASK_SIZES[own])


def with_settings(spark, settings: dict[str, str], run):
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return run()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_large_timetable_file_is_read_by_several_tasks(spark, tmp_path):
    """Even by a cluster with so few cores that Spark would read it in one piece."""
    rows = spark.range(500_000).select(F.sha2(F.col("id").cast("string"), 256).alias("trip_id"))
    rows.coalesce(1).write.option("parquet.block.size", 1 << 20).parquet(str(tmp_path / "gtfs_trips.parquet"))
    parts = with_settings(spark, {"spark.sql.files.minPartitionNum": "1"}, lambda: Tables(spark, str(tmp_path)).trips.rdd.getNumPartitions())
    assert parts >= 3


def test_key_ranges_grow_with_the_rows(spark, monkeypatch):
    written = []

    def write(df, name="table"):
        written.append(materialize(df, name))
        return written[-1]

    monkeypatch.setattr(keys, "materialize", write)
    rows = spark.range(500_000).select(F.sha2(F.col("id").cast("string"), 256).alias("name"))
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m", "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000"}
    keyed = with_settings(spark, small, lambda: keys.with_dense_key(rows, "key", keys.asc("name")))
    assert written[0].select("_key_range").distinct().count() > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = [r["name"] for r in keyed.orderBy("key").collect()]
    assert found == sorted(found) and keyed.agg(F.max("key"), F.count_distinct("key")).first() == (500_000, 500_000)


def test_ranks_are_never_sent_whole(spark, monkeypatch):
    plans = []

    def written(df, name="table"):
        plans.extend([plan_text(df)] if name == "pr_ranks" else [])
        return materialize(df, name)

    monkeypatch.setattr(graph, "materialize", written)
    ranks = graph.pagerank(spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 2)], "src int, dst int")).collect()
    assert sum(r["rank"] for r in ranks) == pytest.approx(1.0)
    assert len(plans) > 1 and not any("BroadcastExchange" in plan for plan in plans[1:])


def test_reverse_dedupe_is_idempotent(spark, data_root):
    from ferrolink.plans import segments as sg

    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    segs = sg.clean_segments_steps(
        sg.rail_segments(t.routes, t.trips, t.stop_times, t.stops, t.calendar, t.calendar_dates, t.catalog)
    )
    once = dedupe_reverse_segments(segs)
    twice = dedupe_reverse_segments(once)
    cols = ["feed_id", "trip_id", "departure_station", "arrival_station"]
    assert sorted(map(tuple, once.select(*cols).collect())) == sorted(map(tuple, twice.select(*cols).collect()))
