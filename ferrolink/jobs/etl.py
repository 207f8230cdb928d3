"""Whole runs: the transport mart ETL, the rail star ETL, snapshots and staging.

Outputs go under ``out_root``; when none is given each run gets a new folder under
the session's checkpoint folder (``spark.checkpoint.dir``), which a cluster points
at shared storage. To go on after a stop, pass the stopped run's folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolink.jobs.transport import validate_feeds
from ferrolink.plans import catalog, gtfs, quality
from ferrolink.plans import flights as fl
from ferrolink.plans import segments as sg
from ferrolink.plans import star_mart as sm
from ferrolink.plans import transport_mart as tm
from ferrolink.session import materialize, run_folder
from ferrolink.sinks import files
from ferrolink.sources.feed_files import read_drop_folder
from ferrolink.sources.tables import Tables

SNAPSHOT_COLUMNS = (
    "snapshot_id",
    "source",
    "feed_id",
    "source_id",
    "transport_type",
    "specificite",
    "train_type",
    "is_night",
    "distance_km",
    "co2_kg",
    "departure_station",
    "departure_country",
    "arrival_station",
    "arrival_country",
)


def default_root(spark: SparkSession, name: str) -> str:
    return run_folder(spark, name)


def trip_snapshot(
    spark: SparkSession, tables_dir: str, snapshot_id: str = "trips", root: str | None = None
) -> DataFrame:
    """Write the filtered trips as a new versioned snapshot and read it back."""
    from ferrolink.jobs.transport import filtered_trips

    root = root or default_root(spark, "snapshots")
    used = files.write_snapshot(filtered_trips(spark, tables_dir), root, snapshot_id)
    return files.read_snapshot(spark, root, used).select(*SNAPSHOT_COLUMNS)


def mart_from_snapshots(
    spark: SparkSession, root: str, ids, new_extract: DataFrame | None = None, out_root: str | None = None
) -> DataFrame:
    """Rebuild and replace the transport mart from snapshots (not filtered again)."""
    trips = files.load_snapshots(spark, root, ids, new_extract)
    mart = tm.TransportMart.build(trips.select(*tm.TRIP_COLUMNS))
    out = out_root or default_root(spark, "transport_mart")
    files.publish_tables(mart.tables(), out)
    return spark.read.parquet(f"{out}/trajet")


def transport_mart_etl(
    spark: SparkSession, tables_dir: str, out_root: str | None = None, snapshot_id: str = "transport"
) -> DataFrame:
    """Feeds and flights in; snapshot, reports, ignore list and the three mart tables out."""
    t = Tables(spark, tables_dir)
    out = (out_root or default_root(spark, "transport_etl")).rstrip("/")
    validation = validate_feeds(t, f"{out}/reports")
    accepted = gtfs.accepted_feeds(validation)

    rail = gtfs.canonical_trips(t.routes, t.trips, t.stop_times, t.stops, t.catalog, accepted=accepted)
    air = fl.flight_list_trips(t.flight_list, fl.airport_reference(t.airports))
    legs = fl.flight_legs_trips(t.flight_legs, None)
    extracted = materialize(tm.union_sources(rail, air, legs), "extracted_trips")
    kept = tm.measure_trips(extracted)
    used = files.write_snapshot(kept, f"{out}/snapshots", snapshot_id)
    trips = spark.read.parquet(f"{out}/snapshots/{used}")

    quality.feed_yield(extracted, trips, gtfs.feed_countries(t.catalog)).write.mode("overwrite").parquet(
        f"{out}/reports/feed_yield"
    )
    ignore_path = f"{out}/ignore_list"
    existing = catalog.read_ignore_list(spark, ignore_path) if files.path_exists(spark, ignore_path) else None
    # A feed yields when at least one of its trips survived filtering.
    yielded = trips.filter(F.col("source") == "gtfs").select("feed_id")
    ignored = materialize(catalog.update_ignore_list(t.catalog, yielded, existing), "ignore_list")
    catalog.write_ignore_list(ignored, ignore_path)

    files.publish_tables(tm.TransportMart.build(trips).tables(), f"{out}/mart")
    return spark.read.parquet(f"{out}/mart/trajet")


def transport_files_etl(
    spark: SparkSession, inputs_dir: str, tables_dir: str, out_root: str | None = None, snapshot_id: str = "transport"
) -> DataFrame:
    """A drop folder of feeds and flight files to a snapshot of filtered trips.

    ``tables_dir`` holds the feed catalog and the airports. Inputs that could not be
    used are listed with the reason in ``reports/rejected_inputs``.
    """
    out = (out_root or default_root(spark, "transport_files")).rstrip("/")
    dropped = read_drop_folder(spark, inputs_dir)
    dropped.rejected.write.mode("overwrite").parquet(f"{out}/reports/rejected_inputs")
    t = Tables(spark, tables_dir)
    rail = gtfs.canonical_trips(
        dropped.routes, dropped.trips, dropped.stop_times, dropped.stops, t.catalog,
        force_night=F.col("feed_id").isin(dropped.workbook_feeds),
    )
    air = fl.flight_list_trips(dropped.flight_list, fl.airport_reference(t.airports))
    kept = tm.measure_trips(tm.union_sources(rail, air, fl.flight_legs_trips(dropped.flight_legs)))
    used = files.write_snapshot(kept, f"{out}/snapshots", snapshot_id)
    return spark.read.parquet(f"{out}/snapshots/{used}")


def stage_rail_segments(t: Tables, staging: str, feeds: DataFrame | None = None) -> DataFrame:
    """Stage the segments of accepted feeds that are new or changed; ``feeds`` limits this call.

    Returns the staged segments of the feeds as they are now: those of feeds that
    left the input, or whose rows have changed since, are not among them.
    """
    accepted = gtfs.core_feeds(t.routes, t.trips, t.stop_times, t.stops)
    inputs = [t.routes, t.trips, t.stop_times, t.stops, t.calendar, t.calendar_dates]
    inputs.append(t.catalog.withColumnRenamed("id", "feed_id"))
    current = materialize(files.fingerprints(inputs, "feed_id").join(accepted, "feed_id", "left_semi"), "feeds")
    done = files.staged_feeds(t.spark, staging)
    todo = current if done is None else current.join(done, ["feed_id", "fingerprint"], "left_anti")
    if feeds is not None:
        todo = todo.join(feeds.select("feed_id"), "feed_id", "left_semi")
    todo = materialize(todo, "feeds_to_stage")
    segs = sg.rail_segments(
        t.routes, t.trips, t.stop_times, t.stops, t.calendar, t.calendar_dates, t.catalog, accepted=todo.select("feed_id")
    )
    if done is None or todo.limit(1).count() > 0:
        files.stage_by_feed(segs, todo, staging)
    return files.read_staged(current, segs.schema, staging)


def rail_star_etl(
    spark: SparkSession, tables_dir: str, out_root: str | None = None, load_ts: dt.datetime | None = None
) -> DataFrame:
    """Feeds to staged segments, cleaned segments, six dimensions, fact and trip stops."""
    t = Tables(spark, tables_dir)
    out = (out_root or default_root(spark, "rail_star")).rstrip("/")
    ts = load_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    staged = stage_rail_segments(t, f"{out}/staging")
    clean = materialize(sg.clean_segments(staged, ts), "clean_segments")
    star = sm.StarMart(clean, t.countries, t.night_operators, ts.date())
    accepted = gtfs.core_feeds(t.routes, t.trips, t.stop_times, t.stops)
    trip_stops = sm.trip_stop_detail(
        t.trips, t.stop_times, t.stops, t.calendar, t.calendar_dates, t.catalog, accepted=accepted
    )
    files.publish_tables(
        [
            ("dim_country", star.country),
            ("dim_operator", star.operator),
            ("dim_station", star.station),
            ("dim_route", star.route),
            ("dim_time", star.time),
            ("dim_date", star.date),
            ("fact_trip_segment", star.fact),
            ("trip_stop", trip_stops),
        ],
        f"{out}/mart",
    )
    return spark.read.parquet(f"{out}/mart/fact_trip_segment")

