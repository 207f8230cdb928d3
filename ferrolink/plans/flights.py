"""Flight inputs to canonical air trips.

The airport list is a bounded reference table (every airfield in the world is
well under a million rows), so it is broadcast after a size check: the hub
airport that ends a large share of flights then never becomes a hot shuffle key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrolink.functions.text import DECIMAL_PATTERN, blank_to_null, country_or_default, parse_number, upper_trim
from ferrolink.functions.transport import AIR

# Countries whose flights count as European, as two-letter codes.
EUROPEAN_COUNTRIES = (
    "AT BE BG HR CY CZ DK EE FI FR DE GR HU IE IT LV LT LU MT NL PL PT RO SK SI ES SE NO IS CH GB LI"
).split()
# Aircraft classes of commercial jets and turboprops: landplane, engine count, jet or turboprop.
COMMERCIAL_CLASS_PATTERN = r"^[Ll][0-9][JT]$"


def plain_decimal(c) -> F.Column:
    """Trimmed plain decimal text (dot separator) as a double, else null."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def airport_reference(airports: DataFrame) -> DataFrame:
    """Airports keyed by four-letter ICAO code; the smallest id wins a shared code."""
    code = upper_trim(F.col("ident").cast("string"))
    cleaned = airports.select(
        F.col("id"),
        code.alias("icao_code"),
        F.coalesce(blank_to_null(F.col("name").cast("string")), code).alias("airport_name"),
        plain_decimal(F.col("latitude_deg").cast("string")).alias("lat"),
        plain_decimal(F.col("longitude_deg").cast("string")).alias("lon"),
        upper_trim(F.col("iso_country").cast("string")).alias("country"),
    ).filter((F.length("icao_code") == 4) & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (
        cleaned.groupBy("icao_code")
        .agg(F.min(F.struct("id", "airport_name", "lat", "lon", "country")).alias("a"))
        .select("icao_code", "a.airport_name", "a.lat", "a.lon", "a.country")
    )


def flight_list_trips(flights: DataFrame, airports_ref: DataFrame, keep=()) -> DataFrame:
    """Commercial European flights geocoded to both airports, as air trips.

    ``keep`` names extra flight columns to carry along (for example times).
    """
    base = flights.select(
        *keep,
        "flight_id",
        upper_trim("adep").alias("departure_code"),
        upper_trim("ades").alias("arrival_code"),
        "icao_operator",
        "icao_aircraft_class",
    ).filter(
        (F.length("departure_code") == 4)
        & (F.length("arrival_code") == 4)
        & blank_to_null("icao_operator").isNotNull()
        & F.coalesce(F.col("icao_aircraft_class").rlike(COMMERCIAL_CLASS_PATTERN), F.lit(False))
    )

    def side(prefix: str) -> DataFrame:
        return airports_ref.select(
            F.col("icao_code").alias(f"{prefix}_code"),
            F.col("airport_name").alias(f"{prefix}_station"),
            F.col("lat").alias(f"{prefix}_lat"),
            F.col("lon").alias(f"{prefix}_lon"),
            F.col("country").alias(f"{prefix}_country"),
        )

    joined = base.join(side("departure"), "departure_code").join(side("arrival"), "arrival_code")
    joined = joined.filter(
        F.col("departure_country").isin(*EUROPEAN_COUNTRIES) & F.col("arrival_country").isin(*EUROPEAN_COUNTRIES)
    )
    return joined.select(
        *keep,
        F.col("flight_id").cast("bigint").alias("flight_id"),
        F.lit(AIR).alias("transport_type"),
        F.col("icao_operator").alias("specificite"),
        F.lit(None).cast("int").alias("train_type"),
        F.lit(False).alias("is_night"),
        "departure_code",
        "departure_station",
        "departure_lat",
        "departure_lon",
        "departure_country",
        "arrival_code",
        "arrival_station",
        "arrival_lat",
        "arrival_lon",
        "arrival_country",
    )


def flight_legs_trips(legs: DataFrame, default_country: str | None = None, keep=()) -> DataFrame:
    """Coordinate-based legs as air trips; missing countries take ``default_country``.

    ``keep`` names extra columns to carry along.
    """
    default = F.lit(default_country.strip().upper() if default_country else None).cast("string")
    out = legs.select(
        *keep,
        F.lit(AIR).alias("transport_type"),
        F.coalesce(blank_to_null("airline"), F.lit("Avion")).alias("specificite"),
        F.lit(None).cast("int").alias("train_type"),
        F.lit(False).alias("is_night"),
        F.coalesce(blank_to_null("origin_name"), F.lit("Unknown")).alias("departure_station"),
        parse_number("origin_lat").alias("departure_lat"),
        parse_number("origin_lon").alias("departure_lon"),
        country_or_default("origin_country", default).alias("departure_country"),
        F.coalesce(blank_to_null("destination_name"), F.lit("Unknown")).alias("arrival_station"),
        parse_number("destination_lat").alias("arrival_lat"),
        parse_number("destination_lon").alias("arrival_lon"),
        country_or_default("destination_country", default).alias("arrival_country"),
    )
    coords = ("departure_lat", "departure_lon", "arrival_lat", "arrival_lon")
    cond = F.lit(True)
    for c in coords:
        cond = cond & F.col(c).isNotNull()
    return out.filter(cond)
