"""Refresh of a published transport mart: things that stay keep their ids.

A mart is published as numbered releases. Each is a folder of its own, and its
table of last given ids is written at the end, so a refresh that stops half-way
leaves the release before it in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolink.operators.keys import asc, with_dense_key
from ferrolink.plans import transport_mart as tm
from ferrolink.session import materialize
from ferrolink.sinks import files

LAST_IDS = "last_ids"
ID_COLUMNS = {"station": "station_id", "vehicule": "vehicule_id", "trajet": "trajet_id"}


def releases(spark: SparkSession, root: str) -> list[str]:
    """Folders of the complete releases under ``root``, oldest first."""
    found = [p for p in files.subfolders(spark, root) if files.path_exists(spark, f"{p}/{LAST_IDS}/_SUCCESS")]
    return sorted(found, key=lambda p: int(p.rsplit("/", 1)[-1]))


def publish_release(mart: tm.TransportMart, root: str, before: dict[str, int] | None = None) -> str:
    """Write ``mart`` as the next release and give its folder.

    ``before`` has the highest id of each table given by earlier releases; those
    of withdrawn rows are in none of the tables any more.
    """
    spark = mart.vehicles.sparkSession
    taken = [int(p.rsplit("/", 1)[-1]) for p in files.subfolders(spark, root)]
    folder = f"{root.rstrip('/')}/{max(taken, default=0) + 1:06d}"
    files.publish_tables(mart.tables(), folder)
    highest = {
        name: spark.read.parquet(f"{folder}/{name}").agg(F.max(c)).first()[0] or 0 for name, c in ID_COLUMNS.items()
    }
    rows = [(name, max(n, (before or {}).get(name, 0))) for name, n in highest.items()]
    spark.createDataFrame(rows, "name string, last_id long").write.parquet(f"{folder}/{LAST_IDS}")
    return folder


def keep_ids(new: DataFrame, old: DataFrame, id_col: str, key: tuple[str, ...], last_id: int) -> DataFrame:
    """``new`` with the ids that ``old`` gives to the same ``key``, and higher ones for the rest.

    Rows that ``old`` lacks are numbered on from ``last_id`` in the order of their key.
    """
    known = old.select(F.col(id_col).alias("kept_id"), *[F.col(c).alias(f"old_{c}") for c in key])
    fresh = new.drop(id_col)
    joined = fresh.join(known, tm.same_values(fresh, known, [(c, f"old_{c}") for c in key]), "left")
    matched = materialize(joined.select("kept_id", *fresh.columns), f"kept_{id_col}")
    id_type = old.schema[id_col].dataType
    kept = matched.filter("kept_id IS NOT NULL").withColumnRenamed("kept_id", id_col)
    added = with_dense_key(matched.filter("kept_id IS NULL").drop("kept_id"), id_col, asc(*key), key_type="bigint")
    added = added.withColumn(id_col, (F.col(id_col) + last_id).cast(id_type))
    return kept.unionByName(added)


def refresh(old: tm.TransportMart, filtered: DataFrame, last_ids: dict[str, int]) -> tm.TransportMart:
    """The mart of a new delivery's filtered trips, with the ids of ``old`` where things are the same."""
    filtered = materialize(filtered, "filtered_trips")
    vehicles = keep_ids(tm.distinct_vehicles(filtered), old.vehicles, "vehicule_id", tm.VEHICLE_KEY, last_ids["vehicule"])
    stations = keep_ids(
        tm.distinct_stations(filtered), tm.with_key_name(old.stations), "station_id", tm.STATION_KEY, last_ids["station"]
    )
    fact = tm.trip_fact(filtered, stations, vehicles)
    trips = keep_ids(fact, old.trips, "trajet_id", tm.FACT_KEY, last_ids["trajet"])
    return tm.TransportMart(stations.drop("k_name"), vehicles, trips.select(*old.trips.columns))


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every trip of either release with ``status``: kept, new or withdrawn."""
    columns = ["trajet_id", *tm.FACT_KEY]
    both = old.select(*columns, F.lit(1).alias("side")).union(new.select(*columns, F.lit(2).alias("side")))
    status = F.when(F.count(F.lit(1)) == 2, "kept").when(F.max("side") == 2, "new").otherwise("withdrawn")
    return both.groupBy(*columns).agg(status.alias("status"))


def refresh_release(spark: SparkSession, root: str, filtered: DataFrame) -> DataFrame:
    """Publish the next release under ``root`` from a new delivery; gives what changed.

    The first delivery has nothing before it: all its trips are new.
    """
    before = releases(spark, root)
    if not before:
        trips = tm.TransportMart.load(spark, publish_release(tm.TransportMart.build(filtered), root)).trips
        return changes(trips.limit(0), trips)
    old = tm.TransportMart.load(spark, before[-1])
    last_ids = {r["name"]: r["last_id"] for r in spark.read.parquet(f"{before[-1]}/{LAST_IDS}").collect()}
    folder = publish_release(refresh(old, filtered, last_ids), root, last_ids)
    return changes(old.trips, tm.TransportMart.load(spark, folder).trips)
