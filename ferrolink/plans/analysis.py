"""Analytical reports over the trips and marts: flows, CO2 comparison, night
offer, cross-border links and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrolink.functions.geo import round4
from ferrolink.plans.transport_mart import TransportMart


def country_pair_flows(trips: DataFrame) -> DataFrame:
    """Trips, distance and CO2 per ordered pair of end countries and mode."""
    t = trips.select(
        F.upper(F.trim("departure_country")).alias("departure_country"),
        F.upper(F.trim("arrival_country")).alias("arrival_country"),
        "transport_type",
        "distance_km",
        "co2_kg",
    ).filter(F.col("departure_country").isNotNull() & F.col("arrival_country").isNotNull())
    agg = t.groupBy("departure_country", "arrival_country", "transport_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("distance_km").alias("total_km"),
        F.sum("co2_kg").alias("total_co2_kg"),
    )
    return agg.withColumn(
        "co2_per_km", F.when(F.col("total_km") != 0, F.col("total_co2_kg") / F.col("total_km"))
    )


def rail_air_co2_comparison(mart: TransportMart) -> DataFrame:
    """Country pairs served by both rail and air: mean CO2 per trip and per km."""
    t = mart.enriched().filter(F.col("departure_country").isNotNull() & F.col("arrival_country").isNotNull())
    t = t.select(
        F.least("departure_country", "arrival_country").alias("country_a"),
        F.greatest("departure_country", "arrival_country").alias("country_b"),
        "type_transport",
        "co2_kg",
        "distance_km",
    )

    def mode(name: str, prefix: str):
        m = F.col("type_transport") == name
        return [
            F.count_if(m).alias(f"{prefix}_trips"),
            F.avg(F.when(m, F.col("co2_kg"))).alias(f"{prefix}_mean_co2_kg"),
            (F.sum(F.when(m, F.col("co2_kg"))) / F.sum(F.when(m, F.col("distance_km")))).alias(f"{prefix}_co2_per_km"),
        ]

    agg = t.groupBy("country_a", "country_b").agg(*mode("train", "rail"), *mode("avion", "air"))
    agg = agg.filter((F.col("rail_trips") > 0) & (F.col("air_trips") > 0))
    saving = F.when(F.col("air_co2_per_km") != 0, 1 - F.col("rail_co2_per_km") / F.col("air_co2_per_km"))
    return agg.select(
        "country_a",
        "country_b",
        "rail_trips",
        "air_trips",
        "rail_mean_co2_kg",
        "air_mean_co2_kg",
        "rail_co2_per_km",
        "air_co2_per_km",
        saving.alias("saving_ratio"),
    )


def night_network_summary(trips: DataFrame) -> DataFrame:
    """Night trains per country and label: trips, stations served and mean distance."""
    night = trips.filter(F.coalesce(F.col("is_night"), F.lit(False)) & (F.col("transport_type") == "train"))
    ends = F.array(
        *[
            F.struct(
                F.upper(F.trim(F.col(f"{s}_country"))).alias("c"),
                F.lower(F.trim(F.col(f"{s}_station"))).alias("n"),
                round4(f"{s}_lat").alias("la"),
                round4(f"{s}_lon").alias("lo"),
            )
            for s in ("departure", "arrival")
        ]
    )
    rows = night.select("specificite", "distance_km", ends.alias("ends"))
    per_country = rows.select(
        "specificite",
        "distance_km",
        "ends",
        F.explode(F.array_distinct(F.filter(F.transform("ends", lambda e: e["c"]), lambda c: c.isNotNull()))).alias("country"),
    )
    stations = per_country.select(
        "country",
        "specificite",
        F.filter("ends", lambda e: e["c"] == F.col("country")).alias("mine"),
    ).select("country", "specificite", F.explode("mine").alias("e"))
    station_counts = stations.groupBy("country", "specificite").agg(
        F.count_distinct(F.struct(F.col("e.n"), F.col("e.la"), F.col("e.lo"))).alias("stations")
    )
    trip_counts = per_country.groupBy("country", "specificite").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("distance_km").alias("mean_km")
    )
    return trip_counts.join(station_counts, ["country", "specificite"], "left").select(
        "country", "specificite", "trips", F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"), "mean_km"
    )


def cross_border_links(segments: DataFrame) -> DataFrame:
    """Station pairs linked by cross-border segments, ends ordered by (country, station)."""
    cb = segments.filter(F.coalesce(F.col("is_cross_border"), F.lit(False)))
    d = F.struct(F.col("departure_country").alias("c"), F.col("departure_station").alias("s"))
    a = F.struct(F.col("arrival_country").alias("c"), F.col("arrival_station").alias("s"))
    first = F.least(d, a)
    second = F.greatest(d, a)
    pairs = cb.select(
        first["c"].alias("country_a"),
        first["s"].alias("station_a"),
        second["c"].alias("country_b"),
        second["s"].alias("station_b"),
        "operator",
        "distance_km",
    )
    return pairs.groupBy("country_a", "station_a", "country_b", "station_b").agg(
        F.count(F.lit(1)).alias("segments"),
        F.array_sort(F.collect_set("operator")).alias("operators"),
        F.min("distance_km").alias("min_km"),
        F.max("distance_km").alias("max_km"),
    )


def end_station_keys(trips: DataFrame) -> DataFrame:
    """Both trip ends as (country, station key) rows."""
    both = F.array(
        *[
            F.struct(
                F.upper(F.trim(F.col(f"{s}_country"))).alias("country"),
                F.concat_ws(
                    "|",
                    F.lower(F.trim(F.col(f"{s}_station"))),
                    round4(f"{s}_lat").cast("string"),
                    round4(f"{s}_lon").cast("string"),
                    F.upper(F.trim(F.col(f"{s}_country"))),
                ).alias("key"),
            )
            for s in ("departure", "arrival")
        ]
    )
    return trips.select(F.inline(both))


def approx_distinct_stations_per_country(trips: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct station keys per country, with exact end counts.

    By default the distinct count is exact: keys are first reduced per
    (country, key) on each task, so the shuffle carries one row per station and
    task, bounded by the number of stations. With ``rsd`` the count is a
    HyperLogLog estimate of that relative error instead.
    """
    ends = end_station_keys(trips).filter(F.col("country").isNotNull())
    if rsd is not None:
        return ends.groupBy("country").agg(
            F.approx_count_distinct("key", rsd).alias("stations_estimate"),
            F.count(F.lit(1)).alias("endpoints_exact"),
        )
    per_key = ends.groupBy("country", "key").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("country").agg(
        F.count(F.lit(1)).alias("stations_estimate"), F.sum("n").cast("bigint").alias("endpoints_exact")
    )


def approx_distance_quantiles(trips: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile distance per mode; n exact."""
    q = F.percentile_approx("distance_km", [0.5, 0.9, 0.99], accuracy)
    return trips.groupBy("transport_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "transport_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def busiest_station_pairs(trips: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent unordered station pairs, each written name|latitude|longitude|country.

    Pairs are counted exactly by full station key (map-side combined, so a hot
    pair costs one row per task); exact counts satisfy any error bound.
    """

    def key(s: str):
        return F.struct(
            F.lower(F.trim(F.col(f"{s}_station"))).alias("name"),
            round4(f"{s}_lat").alias("lat"),
            round4(f"{s}_lon").alias("lon"),
            F.upper(F.trim(F.col(f"{s}_country"))).alias("country"),
        )

    d, a = key("departure"), key("arrival")
    pairs = trips.select(F.least(d, a).alias("a"), F.greatest(d, a).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("count_estimate"))
    top = counts.orderBy(F.col("count_estimate").desc(), "a", "b").limit(k)

    def written(s: str):
        # Adding zero takes the sign from a negative zero.
        degrees = [F.format_string("%.4f", F.col(f"{s}.{c}") + F.lit(0.0)) for c in ("lat", "lon")]
        parts = [F.col(f"{s}.name"), *degrees, F.col(f"{s}.country")]
        return F.concat_ws("|", *[F.coalesce(p, F.lit("null")) for p in parts])

    return top.select(written("a").alias("station_a"), written("b").alias("station_b"), "count_estimate")


def operator_night_share(segments: DataFrame) -> DataFrame:
    """Per country and operator: cleaned rail segments, how many run at night, and the share."""
    agg = segments.groupBy("country", "operator").agg(
        F.count(F.lit(1)).alias("segments"),
        F.count_if(F.coalesce(F.col("is_night"), F.lit(False))).alias("night_segments"),
    )
    return agg.withColumn("night_share", F.round(F.col("night_segments") / F.col("segments"), 4))


def trip_cube(trips: DataFrame) -> DataFrame:
    """Trips, distance and CO2 for every choice of mode, country and label, up to the grand total.

    A dimension that a row does not tell apart is null, and its flag (``all_modes``,
    ``all_countries``, ``all_labels``) is true, so a total is no missing value. Trips are added
    up once by all three before the totals are made.
    """
    flags = {"transport_type": "all_modes", "departure_country": "all_countries", "specificite": "all_labels"}
    sums = ("trips", "distance_km", "co2_kg")
    single = trips.groupBy(*flags).agg(F.count(F.lit(1)).alias("trips"), *[F.sum(c).alias(c) for c in sums[1:]])
    totals = single.cube(*flags).agg(*[(F.grouping(c) == 1).alias(flag) for c, flag in flags.items()], *[F.sum(c).alias(c) for c in sums])
    return totals.select(*flags, *flags.values(), *sums)
