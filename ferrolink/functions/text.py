"""Text clean-up expressions shared by every job.

All helpers return built-in Column expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a decimal number once trimmed and with commas read as dots.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
# Accepted shape of an integer once trimmed.
INTEGER_PATTERN = r"^-?[0-9]+$"
# Country placeholders that mean "no country" in stop and flight inputs.
MISSING_COUNTRY_WORDS = ("", "NAN", "NULL")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with blank text turned into null."""
    t = F.trim(col_of(c))
    return F.when(t != "", t)


def parse_number(c: Column | str) -> Column:
    """Decimal text to double: trimmed, comma read as dot, plain decimals only."""
    t = F.regexp_replace(F.trim(col_of(c)), ",", ".")
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_int(c: Column | str) -> Column:
    """Trimmed integer text to int; anything else, or out of int range, is null."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def upper_trim(c: Column | str) -> Column:
    return F.upper(F.trim(col_of(c)))


def country_or_default(c: Column | str, default: Column) -> Column:
    """Trimmed upper-cased country; null, blank, NAN and NULL take ``default``."""
    u = upper_trim(c)
    return F.when(u.isNull() | u.isin(*MISSING_COUNTRY_WORDS), default).otherwise(u)


def contains_any(text: Column, words) -> Column:
    """True when lower-cased ``text`` holds any of ``words`` as a substring."""
    low = F.lower(text)
    cond = F.lit(False)
    for w in words:
        cond = cond | F.coalesce(low.contains(w), F.lit(False))
    return cond


def ilike_contains(c: Column | str, value: str) -> Column:
    """Whether the text holds ``value``, case ignored; ``%`` and ``_`` in it are wildcards."""
    return col_of(c).ilike(f"%{value}%")
