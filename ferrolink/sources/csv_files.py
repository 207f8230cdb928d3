"""CSV files whose columns differ from file to file."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def first_line(spark: SparkSession, path: str) -> list[str]:
    """Column names in a file's first line; none if it is empty."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return next(csv.reader([(line or "").lstrip("﻿")]), [])


def read_with_header(
    spark: SparkSession, paths: list[str], width: int, places: Mapping[str, int], columns: Iterable[str]
) -> DataFrame:
    """Rows of files with the same header of ``width`` columns, as text, with their ``file``.

    ``places`` has the position of each column; those without one are null. Fields
    may hold line breaks, so one file is read by one task.
    """
    schema = ", ".join(f"c{i} string" for i in range(width))
    rows = spark.read.schema(schema).csv(paths, header=True, enforceSchema=True, multiLine=True, escape='"')
    found = [(F.col(f"c{places[c]}") if c in places else F.lit(None).cast("string")).alias(c) for c in columns]
    return rows.select(F.col("_metadata.file_path").alias("file"), *found)
