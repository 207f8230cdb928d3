"""Free-text country values to two-letter codes, and matching of feeds to the
target countries of a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrolink.plans.catalog import DEFAULT_COUNTRIES
from ferrolink.session import bounded_broadcast

# Codes of the statistics office that differ from the usual two letters.
OFFICE_CODES = {"UK": "GB", "EL": "GR"}


def normalize_country_text(c) -> F.Column:
    """Lower case, separators (``-``, ``_``, ``.``, ``,``, ``/``) as single spaces, trimmed."""
    s = F.regexp_replace(F.lower(F.trim(c)), r"[-_.,/]+", " ")
    return F.trim(F.regexp_replace(s, r"\s+", " "))


def country_name_codes(values: DataFrame, countries: DataFrame, targets=DEFAULT_COUNTRIES) -> DataFrame:
    """Two-letter code for each distinct ``raw_value``.

    A value may be a two- or three-letter code or an English or French name of the
    country list. Two letters that the list lacks stay as they are; anything else
    unknown has no code. ``is_target`` tells whether the code is one of ``targets``.
    """
    office = F.upper(F.trim("cntr_id"))
    code = F.coalesce(F.create_map(*[F.lit(x) for pair in OFFICE_CODES.items() for x in pair])[office], office)
    kinds = [("code", code), ("code", office), ("iso3", F.col("iso3_code")), ("name", F.col("name_engl")), ("name", F.col("name_fren"))]
    listed = countries.select(
        code.alias("code"), F.explode(F.array(*[F.struct(F.lit(k).alias("rule"), c.alias("text")) for k, c in kinds])).alias("e")
    )
    known = listed.groupBy(normalize_country_text(F.col("e.text")).alias("normalized")).agg(
        F.min(F.struct("e.rule", "code")).alias("found")
    )
    keyed = values.select("raw_value").distinct().withColumn("normalized", normalize_country_text(F.col("raw_value")))
    letters = F.col("normalized").rlike("^[a-z]{2}$")
    result = F.coalesce("found.code", F.when(letters, F.upper("normalized")))
    return keyed.join(bounded_broadcast(known), "normalized", "left").select(
        "raw_value",
        "normalized",
        result.alias("country_code"),
        F.coalesce("found.rule", F.when(letters, "letters"), F.lit("none")).alias("rule"),
        F.coalesce(result.isin(*[t.upper() for t in targets]), F.lit(False)).alias("is_target"),
    )


def country_values_of_tables(catalog: DataFrame, stops: DataFrame, night_operators: DataFrame, airports: DataFrame) -> DataFrame:
    """Every free-text country value the inputs carry."""
    parts = [
        catalog.select(F.col("location_country_code").alias("raw_value")),
        stops.select(F.col("stop_country").alias("raw_value")),
        night_operators.select(F.col("agency_state").alias("raw_value")),
        airports.select(F.col("iso_country").cast("string").alias("raw_value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("raw_value").isNotNull()).distinct()
