"""Rail star schema: six dimensions, the segment fact and the trip-stop detail.

Dimensions come from the cleaned segments and the reference lists; every key is
a dense integer in natural-key order. The fact resolves its eight keys with left
lookups, so an unmatched value gives a null key rather than a lost row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrolink.functions.geo import point_valid_far
from ferrolink.functions.text import parse_int, upper_trim
from ferrolink.functions.times import normalize_time
from ferrolink.operators.keys import asc, with_dense_key
from ferrolink.plans import gtfs
from ferrolink.plans.segments import service_dates, valid_stops
from ferrolink.session import materialize

# Time values that mean "no time" in the time dimension, compared trimmed and lower-cased.
MISSING_TIME_WORDS = ("", "na", "nan", "none")


def dim_country(countries: DataFrame) -> DataFrame:
    """Country list keyed by code; ``UK`` folds into GB (ISO3 GBR), ``EL`` stays."""
    code = upper_trim("cntr_id")
    is_uk = code == "UK"
    rows = countries.select(
        F.when(is_uk, F.lit("GB")).otherwise(code).alias("country_code"),
        F.trim("name_engl").alias("country_name_en"),
        F.trim("name_fren").alias("country_name_fr"),
        F.when(is_uk, F.lit("GBR")).otherwise(F.trim("iso3_code")).alias("iso3_code"),
        F.trim("eu_stat").alias("eu_member"),
        F.trim("efta_stat").alias("efta_member"),
        F.trim("cc_stat").alias("candidate_member"),
    )
    attrs = ("country_name_en", "country_name_fr", "iso3_code", "eu_member", "efta_member", "candidate_member")
    one = rows.groupBy("country_code").agg(F.min(F.struct(*attrs)).alias("c")).select("country_code", "c.*")
    return with_dense_key(one, "country_key", asc("country_code"))


def dim_country_fallback(segments: DataFrame) -> DataFrame:
    """Country dimension from segment countries alone, with blank names and null flags."""
    codes = segments.select(upper_trim("country").alias("country_code")).filter(
        F.col("country_code").isNotNull() & (F.col("country_code") != "")
    ).distinct()
    out = codes.select(
        "country_code",
        F.lit("").alias("country_name_en"),
        F.lit("").alias("country_name_fr"),
        *[F.lit(None).cast("string").alias(c) for c in ("iso3_code", "eu_member", "efta_member", "candidate_member")],
    )
    return with_dense_key(out, "country_key", asc("country_code"))


def country_code_mapping(values: DataFrame, countries_dim: DataFrame) -> DataFrame:
    """Free-text country values to codes via code, ISO3, English or French name.

    ``values`` has one column ``raw_value``. Several matching countries give the
    smallest code; an unmatched value is trimmed and upper-cased.
    """
    aliases = countries_dim.select(
        "country_code",
        F.explode(
            F.array(
                F.lower("country_code"), F.lower("iso3_code"), F.lower("country_name_en"), F.lower("country_name_fr")
            )
        ).alias("alias"),
    ).filter(F.col("alias").isNotNull())
    # The country list holds one row per country in the world: small and bounded.
    lookup = F.broadcast(aliases.groupBy("alias").agg(F.min("country_code").alias("match")))
    distinct = values.select("raw_value").distinct()
    joined = distinct.join(lookup, F.lower(F.trim(distinct["raw_value"])) == lookup["alias"], "left")
    return joined.select(
        "raw_value",
        F.coalesce(F.col("match"), upper_trim("raw_value")).alias("country_code"),
        F.col("match").isNotNull().alias("matched"),
    )


def segment_country_values(segments: DataFrame) -> DataFrame:
    """Distinct raw country values of segments: segment country and both stop countries."""
    cols = [c for c in ("country", "departure_country_raw", "arrival_country_raw") if c in segments.columns]
    return segments.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("raw_value")).distinct()


def map_segment_country(segments: DataFrame, mapping: DataFrame) -> DataFrame:
    m = mapping.select(F.col("raw_value").alias("country"), F.col("country_code").alias("mapped_country"))
    return segments.join(m, segments["country"].eqNullSafe(m["country"]), "left").drop(m["country"])


def night_operator_list(night_operators: DataFrame) -> DataFrame:
    """Hand-kept night-train operators as distinct operator rows flagged night."""
    return night_operators.select(
        F.col("agency_id").alias("operator_id"),
        F.col("agency_name").alias("operator_name"),
        upper_trim("agency_state").alias("operator_country"),
        F.col("agency_url").alias("operator_url"),
        F.lit(True).alias("is_night_operator"),
    ).distinct()


def dim_operator(segments: DataFrame, night_list: DataFrame) -> DataFrame:
    """Segment operators and listed night operators; per id the smallest name and country."""
    from_segments = segments.select(
        F.col("operator").alias("operator_id"),
        F.lit(None).cast("string").alias("operator_name"),
        F.col("country").alias("operator_country"),
        F.lit(False).alias("is_night_operator"),
    )
    listed = night_list.select("operator_id", "operator_name", "operator_country", "is_night_operator")
    pooled = from_segments.unionByName(listed)
    one = pooled.groupBy("operator_id").agg(
        F.min("operator_name").alias("operator_name"),
        F.min("operator_country").alias("operator_country"),
        F.coalesce(F.bool_or("is_night_operator"), F.lit(False)).alias("is_night_operator"),
    )
    return with_dense_key(one, "operator_key", asc("operator_id"))


def _first_non_null(value: str, order: Column) -> Column:
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), order))


def dim_station(segments_mapped: DataFrame) -> DataFrame:
    """One station per (stop id, mapped country) over both segment ends.

    Each attribute comes from the end with the smallest (feed_id, trip_id) among
    those where it is non-null; stations with unusable chosen coordinates drop.
    """
    cols = ("stop_id", "station", "lat", "lon")
    both = F.array(
        *[
            F.struct(F.lit(i).alias("side"), *[F.col(f"{s}_{c}").alias(c) for c in cols])
            for i, s in enumerate(("departure", "arrival"))
        ]
    )
    ends = segments_mapped.select("feed_id", "trip_id", F.col("mapped_country").alias("country_code"), F.inline(both))
    ends = ends.filter(F.col("stop_id").isNotNull())
    order = F.struct("feed_id", "trip_id", "side")
    one = ends.groupBy("stop_id", "country_code").agg(
        _first_non_null("station", order).alias("station_name"),
        _first_non_null("lat", order).alias("station_lat"),
        _first_non_null("lon", order).alias("station_lon"),
    ).filter(point_valid_far("station_lat", "station_lon"))
    keyed = with_dense_key(one, "station_key", asc("stop_id", "country_code"))
    return keyed.select("station_key", "stop_id", "station_name", "station_lat", "station_lon", "country_code")


def dim_route(segments: DataFrame) -> DataFrame:
    routes = segments.select(
        "route_id",
        F.col("operator").alias("operator_id"),
        F.col("country").alias("country_code"),
        parse_int("route_type").alias("route_type"),
    ).filter(F.col("route_id").isNotNull()).distinct()
    return with_dense_key(routes, "route_key", asc("route_id", "operator_id", "country_code", "route_type"))


def dim_time(segments: DataFrame) -> DataFrame:
    times = segments.select(F.explode(F.array("departure_time", "arrival_time")).alias("time_value"))
    times = times.filter(
        F.col("time_value").isNotNull() & ~F.lower(F.trim("time_value")).isin(*MISSING_TIME_WORDS)
    ).distinct()
    parts = F.split("time_value", ":")

    def part(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i)).try_cast("int")

    hour = part(1)
    out = times.select(
        "time_value",
        hour.alias("hour"),
        part(2).alias("minute"),
        part(3).alias("second"),
        F.coalesce((hour >= 20) | (hour < 6), F.lit(False)).alias("is_night"),
    )
    return with_dense_key(out, "time_key", asc("time_value"))


def dim_date(segments: DataFrame, load_date: dt.date) -> DataFrame:
    """Distinct service dates; the load date alone when no segment has a date."""
    dates = segments.select(F.col("service_date").alias("date_value")).filter(F.col("date_value").isNotNull()).distinct()
    spark = segments.sparkSession
    load = spark.createDataFrame([(load_date, 1)], "date_value date, _k int")
    any_date = dates.select(F.lit(1).alias("_k")).limit(1)
    fallback = load.join(any_date, "_k", "left_anti").select("date_value")
    pooled = dates.unionByName(fallback)
    return pooled.select(
        F.date_format("date_value", "yyyyMMdd").cast("int").alias("date_key"),
        "date_value",
        F.year("date_value").alias("year"),
        F.month("date_value").alias("month"),
        F.dayofmonth("date_value").alias("day"),
    )


def fact_trip_segment(segments_mapped: DataFrame, dims: "StarDimensions") -> DataFrame:
    """Each cleaned segment with its eight dimension keys, by left lookup."""
    s = segments_mapped.withColumn("_route_type_int", parse_int("route_type"))
    country = dims.country.select(F.col("country_code").alias("_cc"), "country_key")
    s = s.join(country, s["mapped_country"].eqNullSafe(country["_cc"]), "left").drop("_cc")
    op = dims.operator.select(F.col("operator_id").alias("operator"), "operator_key")
    s = s.join(op, "operator", "left")
    r = dims.route.select(
        F.col("route_id").alias("_rid"),
        F.col("operator_id").alias("_rop"),
        F.col("country_code").alias("_rcc"),
        F.col("route_type").alias("_rtype"),
        "route_key",
    )
    cond = (
        s["route_id"].eqNullSafe(r["_rid"])
        & s["operator"].eqNullSafe(r["_rop"])
        & s["country"].eqNullSafe(r["_rcc"])
        & s["_route_type_int"].eqNullSafe(r["_rtype"])
    )
    s = s.join(r, cond, "left").drop("_rid", "_rop", "_rcc", "_rtype")
    for side in ("departure", "arrival"):
        st = dims.station.select(
            F.col("stop_id").alias("_sid"), F.col("country_code").alias("_scc"), F.col("station_key").alias(f"{side}_station_key")
        )
        s = s.join(
            st, (s[f"{side}_stop_id"] == st["_sid"]) & s["mapped_country"].eqNullSafe(st["_scc"]), "left"
        ).drop("_sid", "_scc")
        tm = dims.time.select(F.col("time_value").alias(f"{side}_time"), F.col("time_key").alias(f"{side}_time_key"))
        s = s.join(tm, f"{side}_time", "left")
    dd = dims.date.select(F.col("date_value").alias("service_date"), "date_key")
    s = s.join(dd, "service_date", "left")
    keyed = with_dense_key(
        s.select(
            "feed_id",
            "trip_id",
            "country_key",
            "operator_key",
            "route_key",
            "departure_station_key",
            "arrival_station_key",
            "departure_time_key",
            "arrival_time_key",
            "date_key",
            "is_night",
            "is_cross_border",
            "distance_km",
        ),
        "fact_trip_key",
        asc("feed_id", "trip_id"),
        key_type="bigint",
    )
    return keyed.select(
        "fact_trip_key",
        "country_key",
        "operator_key",
        "route_key",
        "departure_station_key",
        "arrival_station_key",
        "departure_time_key",
        "arrival_time_key",
        "date_key",
        F.col("trip_id").alias("trip_business_id"),
        "is_night",
        "is_cross_border",
        "distance_km",
    )


def trip_stop_detail(
    trips: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    calendar: DataFrame,
    calendar_dates: DataFrame,
    catalog: DataFrame,
    accepted: DataFrame | None = None,
) -> DataFrame:
    """Every usable stop call of every trip with name, coordinates, times and date.

    Calls whose stop lacks usable coordinates are dropped first; a repeated
    (trip, date, sequence) then keeps the call with the smallest stop id.
    """
    st = stop_times
    tr = trips
    if accepted is not None:
        accepted = gtfs.feed_list(accepted)
        st = st.join(accepted, "feed_id", "left_semi")
        tr = tr.join(accepted, "feed_id", "left_semi")
    calls = st.select(
        "feed_id", "trip_id", parse_int("stop_sequence").alias("stop_sequence"), "stop_id", "arrival_time", "departure_time"
    ).filter(F.col("stop_sequence").isNotNull())
    services = tr.select("feed_id", "trip_id", "service_id").distinct()
    dates = service_dates(calendar, calendar_dates).select(
        "feed_id", "service_id", F.col("service_date").alias("date_value")
    )
    trip_dates = services.join(dates, ["feed_id", "service_id"], "left").select("feed_id", "trip_id", "date_value")
    usable = valid_stops(gtfs.resolve_parent_stops(stops)).select(
        "feed_id", "stop_id", F.trim("stop_name").alias("stop_name"), "stop_lat", "stop_lon"
    )
    joined = calls.join(usable, ["feed_id", "stop_id"]).join(trip_dates, ["feed_id", "trip_id"], "left")
    best = F.min(F.struct("stop_id", "arrival_time", "departure_time", "stop_name", "stop_lat", "stop_lon")).alias("c")
    one = joined.groupBy("feed_id", "trip_id", "date_value", "stop_sequence").agg(best).select(
        "feed_id", "trip_id", "date_value", "stop_sequence", "c.*"
    )
    one = one.join(gtfs.feed_countries(catalog), "feed_id", "left")
    shaped = one.select(
        "feed_id",
        F.col("feed_country").alias("country_code"),
        F.col("feed_id").alias("operator_id"),
        "trip_id",
        "stop_sequence",
        "stop_id",
        "stop_name",
        "stop_lat",
        "stop_lon",
        normalize_time("arrival_time").alias("arrival_time"),
        normalize_time("departure_time").alias("departure_time"),
        "date_value",
    )
    # Written first: the order of the keys is found in a sample, for which all of it would be worked out once more.
    return with_dense_key(
        materialize(shaped, "trip_stops"), "trip_stop_key", asc("feed_id", "trip_id", "date_value", "stop_sequence"), key_type="bigint"
    )


@dataclass
class StarDimensions:
    country: DataFrame
    operator: DataFrame
    station: DataFrame
    route: DataFrame
    time: DataFrame
    date: DataFrame


@dataclass
class StarMart:
    """Lazily built rail star over cleaned segments; each table is written once when built."""

    segments: DataFrame
    countries: DataFrame | None
    night_operators: DataFrame
    load_date: dt.date
    persist: bool = True
    _cache: dict = field(default_factory=dict)

    def _keep(self, name: str, df: DataFrame, write: bool = False) -> DataFrame:
        """Build a table once per mart; keyed tables already read from written rows."""
        if name not in self._cache:
            self._cache[name] = materialize(df, name) if (write and self.persist) else df
        return self._cache[name]

    @property
    def country(self) -> DataFrame:
        if self.countries is None:
            return self._keep("dim_country", dim_country_fallback(self.segments))
        return self._keep("dim_country", dim_country(self.countries))

    @property
    def mapping(self) -> DataFrame:
        return self._keep(
            "country_mapping", country_code_mapping(segment_country_values(self.segments), self.country), write=True
        )

    @property
    def segments_mapped(self) -> DataFrame:
        return map_segment_country(self.segments, self.mapping)

    @property
    def operator(self) -> DataFrame:
        return self._keep("dim_operator", dim_operator(self.segments, night_operator_list(self.night_operators)))

    @property
    def station(self) -> DataFrame:
        return self._keep("dim_station", dim_station(self.segments_mapped))

    @property
    def route(self) -> DataFrame:
        return self._keep("dim_route", dim_route(self.segments))

    @property
    def time(self) -> DataFrame:
        return self._keep("dim_time", dim_time(self.segments))

    @property
    def date(self) -> DataFrame:
        return self._keep("dim_date", dim_date(self.segments, self.load_date), write=True)

    @property
    def dims(self) -> StarDimensions:
        return StarDimensions(self.country, self.operator, self.station, self.route, self.time, self.date)

    @property
    def fact(self) -> DataFrame:
        if "fact" not in self._cache:
            self._keep("fact", fact_trip_segment(self.segments_mapped, self.dims))
        return self._cache["fact"]
