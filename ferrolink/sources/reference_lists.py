"""Reference lists delivered as CSV: the feed catalog, the countries and the night-train operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolink.sinks.files import path_exists
from ferrolink.sources.csv_files import first_line, read_with_header


def column_places(header: list[str], columns: Iterable[str]) -> dict[str, int]:
    """Place of each column in a header.

    Catalogs are also published with dots for the parts of a name (``urls.latest``); case
    and white space around a name do not count. Of two equal names the first is taken.
    """
    places: dict[str, int] = {}
    for i, name in enumerate(header):
        places.setdefault(name.strip().lower().replace(".", "_"), i)
    return {c: places[c.lower()] for c in columns if c.lower() in places}


def read_list(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The rows of a list with just ``columns``, as text.

    Columns may come in any order. One that the file lacks is null, others are left out. A
    missing file is a list without rows. Repeated rows stay.
    """
    header = first_line(spark, path) if path_exists(spark, path) else []
    if not header:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
    return read_with_header(spark, [path], len(header), column_places(header, columns), columns).select(*columns)


def filled_values(lists: Mapping[str, DataFrame]) -> DataFrame:
    """One row per list, list row and column that has a value there; blank text of no length is none.

    ``row_id`` is the value of the list's first column. Deliveries are compared in this form,
    whatever columns they have.
    """

    def values(name: str, rows: DataFrame) -> DataFrame:
        cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in rows.columns))
        listed = rows.select(F.lit(name).alias("list"), F.col(rows.columns[0]).alias("row_id"), F.inline(cells))
        return listed.filter("value != ''")

    return reduce(DataFrame.unionByName, (values(name, rows) for name, rows in lists.items()))
