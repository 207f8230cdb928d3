"""A drop folder of timetable feeds and flight files as stacked tables.

Feeds come as folders of CSV files, as ZIP archives or as spreadsheet workbooks,
flights as Parquet or CSV files. Whatever a feed is packed in, its rows are the
same: text columns tagged with ``feed_id``, the folder's name or the file's name
without extension.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolink.session import materialize
from ferrolink.sources import archives
from ferrolink.sources.csv_files import first_line, read_with_header
from ferrolink.sources.flight_files import read_flight_files

#: Columns that the trip jobs use, by table.
FEED_COLUMNS = {
    "routes": ("route_id", "agency_id", "route_short_name", "route_long_name", "route_desc", "route_type", "distance", "emissions"),
    "trips": ("route_id", "service_id", "trip_id", "trip_headsign", "trip_short_name", "direction_id", "distance", "emissions"),
    "stop_times": ("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"),
    "stops": ("stop_id", "stop_name", "stop_lat", "stop_lon", "location_type", "parent_station", "stop_country"),
}
FLIGHT_COLUMNS = {
    "flight_id": "bigint",
    "adep": "string",
    "ades": "string",
    "icao_operator": "string",
    "icao_aircraft_class": "string",
}
REJECTED = "path string, reason string"


@dataclass
class DropFolder:
    """What a drop folder holds: tables, the workbooks' feed ids, and inputs that give no row with the reason."""

    routes: DataFrame
    trips: DataFrame
    stop_times: DataFrame
    stops: DataFrame
    flight_list: DataFrame
    flight_legs: DataFrame
    workbook_feeds: list[str]
    rejected: DataFrame


def feed_name(path: str, kind: str) -> str:
    """The folder's name, or the file's name without extension."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[0] if kind != "folder" and "." in name[1:] else name


def folder_table(spark: SparkSession, folders: list[str], table: str) -> DataFrame:
    """One GTFS table of all feed folders that have it."""
    columns = FEED_COLUMNS[table]
    by_header: dict[tuple[str, ...], list[str]] = {}
    for folder in folders:
        for path, is_folder in archives.list_children(spark, folder):
            if path.endswith(f"/{table}.txt") and not is_folder:
                by_header.setdefault(tuple(h.strip() for h in first_line(spark, path)), []).append(path)
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in ("file", *columns)))
    frames = [
        read_with_header(spark, files, len(header), {c: header.index(c) for c in columns if c in header}, columns)
        for header, files in by_header.items()
        if any(header)
    ]
    # The feed is the folder that holds the file.
    name = F.url_decode(F.replace(F.substring_index(F.substring_index("file", "/", -2), "/", 1), F.lit("+"), F.lit("%2B")))
    return reduce(DataFrame.unionByName, frames, empty).select(name.alias("feed_id"), *columns)


def read_flight_tables(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, dict[str, str]]:
    """Flights of all readable Parquet files; and why the others are rejected."""
    frames = [spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in FLIGHT_COLUMNS.items()))]
    rejected = {}
    for path in paths:
        try:
            flights = spark.read.parquet(path)
        except (PySparkException, Py4JJavaError):
            rejected[path] = "damaged"
            continue
        missing = [c for c in FLIGHT_COLUMNS if c not in flights.columns]
        if missing:
            rejected[path] = f"missing {','.join(missing)}"
        else:
            frames.append(flights.select(*[F.col(c).cast(t).alias(c) for c, t in FLIGHT_COLUMNS.items()]))
    return reduce(DataFrame.union, frames), rejected


def read_drop_folder(spark: SparkSession, folder: str) -> DropFolder:
    """Read every input of ``folder``; damaged, incomplete and unsupported ones only give a reason.

    Empty text is null. A feed is complete if all four tables have rows. Inputs of
    the same name are one feed.
    """
    by_kind: dict[str, list[str]] = {}
    for path, kind in archives.classify_inputs(spark, folder).collect():  # one row for each input
        by_kind.setdefault(kind, []).append(path)
    rejected = {path: "unsupported" for path in by_kind.get("unsupported", [])}

    parts = {table: [folder_table(spark, by_kind.get("folder", []), table)] for table in FEED_COLUMNS}
    damaged = [spark.createDataFrame([], "archive string")]
    if zips := by_kind.get("zip"):
        rows = materialize(archives.archive_rows(spark, zips, "*"), "archive_rows")
        damaged.append(rows.filter("status = 'corrupt'").select("archive"))
        for table, columns in FEED_COLUMNS.items():
            parts[table].append(archives.member_table(rows, f"{table}.txt", columns))
    if books := by_kind.get("workbook"):
        rows = materialize(archives.workbook_rows(spark, books), "workbook_rows")
        damaged.append(rows.filter("status = 'corrupt'").select("archive"))
        # Feeds that lack a table are told apart below, whatever they are packed in.
        report = materialize(archives.workbook_report(rows).withColumn("status", F.lit("ok")), "workbook_report")
        for table, columns in FEED_COLUMNS.items():
            parts[table].append(archives.workbook_table(rows, report, table, columns))
    tables = {}
    for table, frames in parts.items():
        stacked = reduce(DataFrame.unionByName, frames)
        tables[table] = materialize(
            stacked.select("feed_id", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in FEED_COLUMNS[table]]), f"dropped_{table}"
        )

    flights, bad_tables = read_flight_tables(spark, by_kind.get("parquet", []))
    legs, bad_legs = read_flight_files(spark, by_kind.get("csv", []))
    legs = legs.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in legs.columns if c != "file"])
    rejected |= bad_tables | {path: f"missing {','.join(columns)}" for path, columns in bad_legs.items()}

    broken = {r["archive"] for r in reduce(DataFrame.union, damaged).collect()}  # one row for each damaged input
    rejected |= dict.fromkeys(broken, "damaged")
    feeds = [(p, feed_name(p, kind)) for kind in ("folder", "zip", "workbook") for p in by_kind.get(kind, []) if p not in broken]
    inputs = spark.createDataFrame(feeds, "path string, feed_id string")
    for table, df in tables.items():
        inputs = inputs.join(df.select("feed_id", F.lit(table).alias(table)).distinct(), "feed_id", "left")
    missing = F.filter(F.array(*[F.when(F.col(t).isNull(), t) for t in tables]), lambda t: t.isNotNull())
    incomplete = inputs.filter(F.size(missing) > 0).select("path", F.concat(F.lit("missing "), F.array_join(missing, ",")).alias("reason"))
    return DropFolder(
        **tables,
        flight_list=flights,
        flight_legs=legs,
        workbook_feeds=[feed_name(p, "workbook") for p in by_kind.get("workbook", [])],
        rejected=incomplete.union(spark.createDataFrame(list(rejected.items()), REJECTED)),
    )
