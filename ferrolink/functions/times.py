"""Time-of-day and service-date expressions for GTFS text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferrolink.functions.text import col_of

# A service is a night service when its hour (mod 24) is at or after 20 or before 6.
NIGHT_FROM_HOUR = 20
NIGHT_UNTIL_HOUR = 6
# A time of day that needs no change: most of a timetable, so it is told apart before any text is split.
NORMAL_TIME = r"^([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}$"


def _two_digits(text: Column) -> Column:
    """Zero-padded to two characters; longer text stays whole."""
    return F.when(F.length(text) < 2, F.lpad(text, 2, "0")).otherwise(text)


def normalize_time(c) -> Column:
    """``HH:MM:SS`` with the hour taken mod 24 and zero-padded; seconds default to ``00``.

    Blank or null gives null; text without a colon is kept as it is.
    """
    t = F.trim(col_of(c))
    parts = F.split(t, ":")
    hour = F.pmod(F.try_element_at(parts, F.lit(1)).try_cast("int"), F.lit(24))
    minute = F.try_element_at(parts, F.lit(2))
    second = F.coalesce(F.try_element_at(parts, F.lit(3)), F.lit("00"))
    formatted = F.concat_ws(
        ":",
        _two_digits(hour.cast("string")),
        _two_digits(minute),
        _two_digits(second),
    )
    return (
        F.when(t.isNull() | (t == ""), F.lit(None).cast("string"))
        .when(t.rlike(NORMAL_TIME) | (F.size(parts) < 2), t)
        .otherwise(formatted)
    )


def hour_of(c) -> Column:
    """Leading hour of a time text as an integer, null when unreadable."""
    return F.try_element_at(F.split(F.trim(col_of(c)), ":"), F.lit(1)).try_cast("int")


def is_night_hour(hour) -> Column:
    h = F.pmod(col_of(hour), F.lit(24))
    return F.coalesce((h >= NIGHT_FROM_HOUR) | (h < NIGHT_UNTIL_HOUR), F.lit(False))


def night_by_time(c) -> Column:
    """Hour (mod 24) at or after 20 or before 6; a null time is not night."""
    return is_night_hour(hour_of(c))


def parse_yyyymmdd(c) -> Column:
    """``yyyyMMdd`` text to a date; every other form is null."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def utc_day(c) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(c)) / 86400).cast("int"))


def date_key(c) -> Column:
    """A date as its ``yyyyMMdd`` integer."""
    return F.date_format(col_of(c), "yyyyMMdd").cast("int")
