"""Readers for the stacked GTFS tables, flight inputs and reference lists.

GTFS feeds arrive stacked: one table per GTFS file, every row tagged with its
``feed_id``. All GTFS, catalog and list columns are read as text, exactly as a
header CSV read would give them; typing happens in the jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ferrolink.session import read_table, read_text_table

GTFS_TABLES = (
    "gtfs_routes",
    "gtfs_trips",
    "gtfs_stop_times",
    "gtfs_stops",
    "gtfs_calendar",
    "gtfs_calendar_dates",
)
# The four GTFS files a feed cannot do without, in report order.
CORE_GTFS = ("routes", "trips", "stop_times", "stops")
TEXT_TABLES = GTFS_TABLES + ("feed_catalog", "flight_legs", "airports", "countries", "night_operators")


@dataclass
class Tables:
    """Lazy access to the input tables of one folder."""

    spark: SparkSession
    base: str

    def text(self, name: str) -> DataFrame:
        return read_text_table(self.spark, self.base, name)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @property
    def routes(self) -> DataFrame:
        return self.text("gtfs_routes")

    @property
    def trips(self) -> DataFrame:
        return self.text("gtfs_trips")

    @property
    def stop_times(self) -> DataFrame:
        return self.text("gtfs_stop_times")

    @property
    def stops(self) -> DataFrame:
        return self.text("gtfs_stops")

    @property
    def calendar(self) -> DataFrame:
        return self.text("gtfs_calendar")

    @property
    def calendar_dates(self) -> DataFrame:
        return self.text("gtfs_calendar_dates")

    @property
    def catalog(self) -> DataFrame:
        return self.text("feed_catalog")

    @property
    def flight_list(self) -> DataFrame:
        return self.raw("flight_list")

    @property
    def flight_legs(self) -> DataFrame:
        return self.text("flight_legs")

    @property
    def airports(self) -> DataFrame:
        return self.raw("airports")

    @property
    def countries(self) -> DataFrame:
        return self.text("countries")

    @property
    def night_operators(self) -> DataFrame:
        return self.text("night_operators")
