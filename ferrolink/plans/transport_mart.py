"""Rail and air trips to the transport mart: stations, vehicles and the trip fact.

The filtered trips are the one wide input; stations and vehicles are small
dimensions derived from it, and the fact is one row per vehicle and unordered
station pair. All keys are dense integers assigned without a single-partition
window (see :mod:`ferrolink.operators.keys`).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolink.functions.geo import MIN_TRIP_KM, RAIL_FACTOR, haversine_km, point_in_range, round4
from ferrolink.functions.transport import TRAIN, co2_kg
from ferrolink.operators.keys import asc, with_dense_key
from ferrolink.session import materialize

# Vehicle labels are stored in at most this many characters.
LABEL_MAX_CHARS = 256
# What tells vehicles, stations and trips of the mart apart.
VEHICLE_KEY = ("type_transport", "specificite", "train_type")
STATION_KEY = ("k_name", "latitude", "longitude", "pays")
FACT_KEY = ("vehicule_id", "departure_station_id", "arrival_station_id")

TRIP_COLUMNS = (
    "source",
    "feed_id",
    "source_id",
    "transport_type",
    "specificite",
    "train_type",
    "is_night",
    "distance_km",
    "co2_kg",
    "departure_stop_id",
    "departure_station",
    "departure_lat",
    "departure_lon",
    "departure_country",
    "arrival_stop_id",
    "arrival_station",
    "arrival_lat",
    "arrival_lon",
    "arrival_country",
)


def union_sources(gtfs: DataFrame | None, flight_list: DataFrame | None, flight_legs: DataFrame | None) -> DataFrame:
    """Stack rail and air trips by column name, tagged with their source."""
    frames = []
    if gtfs is not None:
        frames.append(
            gtfs.withColumn("source", F.lit("gtfs")).withColumn("source_id", F.col("trip_id").cast("string"))
        )
    if flight_list is not None:
        frames.append(
            flight_list.withColumn("source", F.lit("flight_list"))
            .withColumn("feed_id", F.lit(None).cast("string"))
            .withColumn("source_id", F.col("flight_id").cast("string"))
            .withColumn("departure_stop_id", F.col("departure_code"))
            .withColumn("arrival_stop_id", F.col("arrival_code"))
        )
    if flight_legs is not None:
        frames.append(
            flight_legs.withColumn("source", F.lit("flight_legs"))
            .withColumn("feed_id", F.lit(None).cast("string"))
            .withColumn("source_id", F.lit(None).cast("string"))
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def measure_trips(trips: DataFrame, min_km: float = MIN_TRIP_KM, rail_factor: float = RAIL_FACTOR) -> DataFrame:
    """Keep trips with valid ends and at least ``min_km``; add distance and CO2.

    A supplied distance wins; otherwise the great-circle distance, times the
    rail factor for trains.
    """
    for c in ("supplied_distance_km", "supplied_co2_kg", "departure_stop_id", "arrival_stop_id"):
        if c not in trips.columns:
            trips = trips.withColumn(c, F.lit(None).cast("double" if c.startswith("supplied") else "string"))
    valid = point_in_range("departure_lat", "departure_lon") & point_in_range("arrival_lat", "arrival_lon")
    gc = haversine_km("departure_lat", "departure_lon", "arrival_lat", "arrival_lon")
    factor = F.when(F.col("transport_type") == TRAIN, F.lit(rail_factor)).otherwise(F.lit(1.0))
    km = F.coalesce(F.col("supplied_distance_km"), gc * factor)
    measured = trips.filter(valid).withColumn("distance_km", km)
    measured = measured.filter((F.col("distance_km") > 0) & (F.col("distance_km") >= min_km))
    measured = measured.withColumn(
        "co2_kg", co2_kg("transport_type", "specificite", "train_type", "distance_km", "supplied_co2_kg")
    )
    return measured.select(*TRIP_COLUMNS)


def station_key(prefix: str) -> list[Column]:
    """Station key of one trip end: lower-cased name, 4-place coordinates, upper country."""
    return [
        F.lower(F.trim(F.col(f"{prefix}_station"))),
        round4(f"{prefix}_lat"),
        round4(f"{prefix}_lon"),
        F.upper(F.trim(F.col(f"{prefix}_country"))),
    ]


def trip_ends(trips: DataFrame) -> DataFrame:
    """Both ends of every trip as rows with their station key."""
    cols = ["stop_id", "station", "lat", "lon", "country"]
    both = F.array(
        *[F.struct(*[F.col(f"{side}_{c}").alias(c) for c in cols]) for side in ("departure", "arrival")]
    )
    ends = trips.select(F.inline(both))
    return ends.select(
        "stop_id",
        F.trim("station").alias("name_trim"),
        F.lower(F.trim("station")).alias("k_name"),
        round4("lat").alias("k_lat"),
        round4("lon").alias("k_lon"),
        F.upper(F.trim("country")).alias("k_country"),
    )


def distinct_stations(trips: DataFrame) -> DataFrame:
    """One station per distinct key over both trip ends."""
    pick = F.min(F.struct(F.col("stop_id").isNull().alias("no_id"), "stop_id", "name_trim")).alias("p")
    stations = trip_ends(trips).groupBy("k_name", "k_lat", "k_lon", "k_country").agg(pick)
    return stations.select(
        F.col("p.stop_id").alias("stop_id"),
        F.col("p.name_trim").alias("station_name"),
        F.col("k_lat").alias("latitude"),
        F.col("k_lon").alias("longitude"),
        F.col("k_country").alias("pays"),
        "k_name",
    )


def station_table(trips: DataFrame) -> DataFrame:
    """The distinct stations with dense ids in key order."""
    return with_dense_key(distinct_stations(trips), "station_id", asc(*STATION_KEY))


def vehicle_label(c: str = "specificite") -> Column:
    return F.substring(F.col(c), 1, LABEL_MAX_CHARS)


def distinct_vehicles(trips: DataFrame) -> DataFrame:
    """Distinct mode, label (cut to 256 characters) and train type."""
    return trips.select(F.col("transport_type").alias("type_transport"), vehicle_label().alias("specificite"), "train_type").distinct()


def vehicle_table(trips: DataFrame) -> DataFrame:
    """The distinct vehicles with dense ids in key order."""
    return with_dense_key(distinct_vehicles(trips), "vehicule_id", asc(*VEHICLE_KEY))


def same_values(left: DataFrame, right: DataFrame, pairs) -> Column:
    """Join condition under which null equals null, for (left column, right column) pairs."""
    return reduce(and_, [left[a].eqNullSafe(right[b]) for a, b in pairs])


def with_key_name(stations: DataFrame) -> DataFrame:
    """Published stations with the lower-case name that is part of their key."""
    return stations.withColumn("k_name", F.lower("station_name"))


def trip_fact(trips: DataFrame, stations: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One row per vehicle and unordered station pair; the smaller station id departs.

    Trips collapse on their own values first, so only one row per pair looks up its
    ids and a hub's many trips never meet on its station key.
    """
    ends = [
        F.struct(*[e.alias(n) for e, n in zip(station_key(side), STATION_KEY, strict=True)])
        for side in ("departure", "arrival")
    ]
    pairs = (
        trips.select(
            F.col("transport_type").alias("type_transport"),
            vehicle_label().alias("specificite"),
            "train_type",
            F.sort_array(F.array(*ends)).alias("ends"),
            F.struct("is_night", "distance_km", "co2_kg").alias("m"),
        )
        .groupBy(*VEHICLE_KEY, "ends")
        .agg(F.min("m").alias("m"))
        .select(*VEHICLE_KEY, "m.*", *[F.col("ends")[i][n].alias(f"{n}_{i}") for i in (0, 1) for n in STATION_KEY])
    )
    found = pairs.join(vehicles, same_values(pairs, vehicles, zip(VEHICLE_KEY, VEHICLE_KEY, strict=True)))
    for i in (0, 1):
        end = stations.select(F.col("station_id").alias(f"id_{i}"), *[F.col(n).alias(f"key_{n}_{i}") for n in STATION_KEY])
        found = found.join(end, same_values(found, end, [(f"{n}_{i}", f"key_{n}_{i}") for n in STATION_KEY]))
    return found.select(
        F.col("vehicule_id").cast("int"),
        "is_night",
        F.least("id_0", "id_1").cast("int").alias("departure_station_id"),
        F.greatest("id_0", "id_1").cast("int").alias("arrival_station_id"),
        "distance_km",
        "co2_kg",
    )


@dataclass(repr=False)
class TransportMart:
    """The three tables of the transport mart."""

    stations: DataFrame
    vehicles: DataFrame
    trips: DataFrame

    @classmethod
    def build(cls, filtered: DataFrame) -> TransportMart:
        """The mart of filtered trips, which are written once for all three tables."""
        return BuiltMart(materialize(filtered, "filtered_trips"))

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> TransportMart:
        """A published mart: the folder holds ``station``, ``vehicule`` and ``trajet``."""
        return cls(*[spark.read.parquet(f"{root.rstrip('/')}/{name}") for name in ("station", "vehicule", "trajet")])

    def tables(self) -> list[tuple[str, DataFrame]]:
        """Names and tables in the order in which they are published."""
        return [("station", self.stations), ("vehicule", self.vehicles), ("trajet", self.trips)]

    def enriched(self, mode: str | None = None) -> DataFrame:
        """Fact rows with vehicle and both stations by left lookup."""
        v = self.vehicles
        d = self.stations.select(
            F.col("station_id").alias("departure_station_id"),
            F.col("station_name").alias("departure_station"),
            F.col("pays").alias("departure_country"),
        )
        a = self.stations.select(
            F.col("station_id").alias("arrival_station_id"),
            F.col("station_name").alias("arrival_station"),
            F.col("pays").alias("arrival_country"),
        )
        out = (
            self.trips.join(v, "vehicule_id", "left")
            .join(d, "departure_station_id", "left")
            .join(a, "arrival_station_id", "left")
        )
        if mode is not None:
            out = out.filter(F.col("type_transport") == mode)
        return out


class BuiltMart(TransportMart):
    """A mart whose tables are built when first used."""

    def __init__(self, filtered: DataFrame):
        self.filtered = filtered

    @cached_property
    def stations(self) -> DataFrame:
        return station_table(self.filtered).drop("k_name")

    @cached_property
    def vehicles(self) -> DataFrame:
        return vehicle_table(self.filtered)

    @cached_property
    def trips(self) -> DataFrame:
        fact = trip_fact(self.filtered, with_key_name(self.stations), self.vehicles)
        return with_dense_key(fact, "trajet_id", asc(*FACT_KEY), key_type="bigint")
