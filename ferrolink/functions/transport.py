"""Service labels, night hints and CO2 factors for rail and air trips."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferrolink.functions.text import blank_to_null, col_of, contains_any

# Train service labels: first lower-case substring found in the route text wins.
TRAIN_LABELS = (
    ("tgv", "TGV"),
    ("rer", "RER"),
    ("intercite", "Intercite"),
    ("intercity", "Intercity"),
    ("ter", "TER"),
    ("ice", "ICE"),
    ("thaly", "Thalys"),
    ("eurostar", "Eurostar"),
    ("night", "Night"),
    ("nuit", "Night"),
)
# Words in a route text or trip name that mark a night service.
NIGHT_WORDS = ("night", "nuit", "noct", "overnight", "sleeper", "sleeping", "nightjet", "couchette")
# GTFS route type of night trains.
NIGHT_TRAIN_TYPE = 105
# GTFS route types that are trains: the basic rail code and the extended railway range.
TRAIN_ROUTE_TYPES = (2,) + tuple(range(100, 118))
# GTFS route types that are air services.
AIR_ROUTE_TYPES = tuple(range(1100, 1108))

# Train CO2 in kg per 100 km by label or route type, first match wins; air is per km.
CO2_HIGH_SPEED_PER_100KM = 0.29
CO2_INTERCITY_PER_100KM = 0.90
CO2_SUBURBAN_PER_100KM = 2.77
CO2_DEFAULT_TRAIN_PER_100KM = 0.90
CO2_AIR_PER_KM = 0.1008

TRAIN = "train"
AIR = "avion"


def route_text(short_name, long_name, desc) -> Column:
    """Route names and description joined by single spaces, nulls skipped."""
    return F.concat_ws(" ", col_of(short_name), col_of(long_name), col_of(desc))


def train_label(text) -> Column:
    """Service label of a train from its route text; the text itself, else ``Train``."""
    low = F.lower(col_of(text))
    expr = None
    for needle, label in TRAIN_LABELS:
        cond = low.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.coalesce(blank_to_null(text), F.lit("Train")))


def air_label(text) -> Column:
    """Trimmed text, else ``Avion``."""
    return F.coalesce(blank_to_null(text), F.lit("Avion"))


def has_night_word(text) -> Column:
    return contains_any(col_of(text), NIGHT_WORDS)


def rail_co2_rate(label, train_type) -> Column:
    """Train CO2 in kg per 100 km: label or route type, first match wins."""
    low = F.lower(col_of(label))
    tt = col_of(train_type)

    def hit(words, types):
        c = contains_any(low, words)
        return c | F.coalesce(tt.isin(*types), F.lit(False))

    return (
        F.when(hit(("tgv",), (101,)), F.lit(CO2_HIGH_SPEED_PER_100KM))
        .when(hit(("intercite", "intercity"), (102, 103)), F.lit(CO2_INTERCITY_PER_100KM))
        .when(hit(("rer",), (109,)), F.lit(CO2_SUBURBAN_PER_100KM))
        .otherwise(F.lit(CO2_DEFAULT_TRAIN_PER_100KM))
    )


def co2_kg(mode, label, train_type, distance_km, supplied) -> Column:
    """Supplied CO2 wins; else trains by label rate per 100 km, air by 0.1008 kg per km."""
    km = col_of(distance_km)
    computed = F.when(col_of(mode) == TRAIN, km * rail_co2_rate(label, train_type) / 100).when(
        col_of(mode) == AIR, km * F.lit(CO2_AIR_PER_KM)
    )
    return F.coalesce(col_of(supplied), computed)
