"""Flight CSV files whose columns go by different names."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolink.sources.csv_files import first_line, read_with_header

log = logging.getLogger(__name__)

# Names each leg column may have in a file; the first that a file has counts.
COLUMN_NAMES = {
    "origin_name": ("origin_name", "origin", "from", "departure", "dep_name", "origin_station"),
    "origin_lat": ("origin_lat", "dep_lat", "from_lat", "departure_lat", "origin_latitude"),
    "origin_lon": ("origin_lon", "origin_lng", "dep_lon", "from_lon", "departure_lon", "origin_longitude"),
    "origin_country": ("origin_country", "from_country", "departure_country", "origin_iso"),
    "destination_name": ("destination_name", "destination", "to", "arrival", "arr_name", "dest_name"),
    "destination_lat": ("destination_lat", "dest_lat", "to_lat", "arrival_lat", "destination_latitude"),
    "destination_lon": ("destination_lon", "destination_lng", "dest_lon", "to_lon", "arrival_lon", "destination_longitude"),
    "destination_country": ("destination_country", "to_country", "arrival_country", "destination_iso"),
    "airline": ("airline", "carrier", "operator", "company"),
}
COORDINATES = ("origin_lat", "origin_lon", "destination_lat", "destination_lon")


def match_columns(header: list[str]) -> dict[str, int]:
    """Place of each leg column in a header; case and white space around names do not count."""
    places: dict[str, int] = {}
    for i, name in enumerate(header):
        places.setdefault(name.strip().lstrip("﻿").lower(), i)
    found = {column: next((places[n] for n in names if n in places), None) for column, names in COLUMN_NAMES.items()}
    return {column: place for column, place in found.items() if place is not None}


def read_flight_files(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, dict[str, list[str]]]:
    """Legs of all usable files as text columns, with ``file``; and what each rejected file lacks.

    Only the first line of each file is looked at up front. Files with the same
    header are then read together. A file without all four coordinate columns is
    rejected; other missing columns are null.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    rejected = {}
    for path in paths:
        header = first_line(spark, path)
        missing = [c for c in COORDINATES if c not in match_columns(header)]
        if missing:
            rejected[path] = missing
            log.warning("%s rejected, it lacks %s", path, ", ".join(missing))
        else:
            by_header.setdefault(tuple(header), []).append(path)
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in ("file", *COLUMN_NAMES)))
    frames = [read_with_header(spark, files, len(header), match_columns(list(header)), COLUMN_NAMES) for header, files in by_header.items()]
    return reduce(DataFrame.unionByName, frames, empty), rejected
