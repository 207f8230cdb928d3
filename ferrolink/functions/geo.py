"""Coordinate expressions: great-circle distance, validity checks, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferrolink.functions.text import col_of

# Mean Earth radius in kilometres used for every great-circle distance.
EARTH_RADIUS_KM = 6371.0
# Rail tracks are longer than the straight line; trains use this factor.
RAIL_FACTOR = 1.3
# Trips shorter than this many kilometres are not long-distance trips.
MIN_TRIP_KM = 100.0
# A point with both |lat| and |lon| under this is treated as a placeholder near (0, 0).
NEAR_ORIGIN_DEG = 10.0


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in kilometres on a sphere of radius 6371 km."""
    p1, p2 = F.radians(col_of(lat1)), F.radians(col_of(lat2))
    dlat = p2 - p1
    dlon = F.radians(col_of(lon2)) - F.radians(col_of(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(EARTH_RADIUS_KM) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def point_in_range(lat, lon) -> Column:
    """Non-null, latitude in [-90, 90], longitude in [-180, 180], neither equal to 0."""
    la, lo = col_of(lat), col_of(lon)
    return F.coalesce(
        la.isNotNull()
        & lo.isNotNull()
        & la.between(-90, 90)
        & lo.between(-180, 180)
        & (la != 0)
        & (lo != 0),
        F.lit(False),
    )


def point_valid_far(lat, lon, limit: float = NEAR_ORIGIN_DEG) -> Column:
    """``point_in_range`` and not both coordinates under ``limit`` in absolute value."""
    la, lo = col_of(lat), col_of(lon)
    return point_in_range(la, lo) & ~((F.abs(la) < limit) & (F.abs(lo) < limit))


def round4(c) -> Column:
    """Round half away from zero to 4 decimal places."""
    return F.round(col_of(c), 4)
