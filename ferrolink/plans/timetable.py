"""How dense the timetable is: trains under way at once, and gaps between departures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrolink.functions.geo import point_in_range
from ferrolink.functions.transport import TRAIN
from ferrolink.plans.traffic import clock_minutes, on_days, trip_services

DAY_SECONDS = 86_400
#: Columns of the trip endpoints that the times below are read from.
TIMES = ("departure_time_raw", "_first_arrival_raw", "arrival_time_raw", "_last_departure_raw")


def timed_trains(canonical: DataFrame, trips: DataFrame) -> DataFrame:
    """Trains of the canonical trips (kept with ``TIMES``) with services and times.

    ``leaves`` and ``comes`` are seconds after midnight of the service day; hours past 24
    stay, and times that cannot be read are null.
    """
    seconds = lambda first, second: F.round(clock_minutes(first, second) * 60).cast("int")
    return (
        canonical.filter(F.col("transport_type") == TRAIN)
        .withColumns({"leaves": seconds(*TIMES[:2]), "comes": seconds(*TIMES[2:])})
        .join(trip_services(trips), ["feed_id", "trip_id"])
    )


def trains_under_way(trains: DataFrame, calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Per calendar day and country of departure the most trains under way at one moment.

    A run past midnight is cut there, so every day stands by itself: it has a row for each
    second at which the number of trains changes, however many trains a country has. Those
    changes are summed up for each set of services before the days come in, so a service with
    very many trains is multiplied by its days only once for each second.
    """
    later = F.explode(F.sequence(F.floor(F.col("leaves") / DAY_SECONDS), F.floor((F.col("comes") - 1) / DAY_SECONDS)))
    cut = trains.filter("comes > leaves").withColumn("later", later).withColumns(
        {
            "begin": F.greatest(F.col("leaves") - F.col("later") * DAY_SECONDS, F.lit(0)).cast("int"),
            "end": F.least(F.col("comes") - F.col("later") * DAY_SECONDS, F.lit(DAY_SECONDS)).cast("int"),
        }
    )
    changes = F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begun")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begun")),
    )
    summed = [F.sum(c).alias(c) for c in ("change", "begun")]
    of_services = cut.select("feed_id", "services", "departure_country", "later", F.inline(changes)).groupBy("feed_id", "services", "departure_country", "later", "at").agg(*summed)
    runs = on_days(of_services, calendar, calendar_dates).withColumn("day", F.date_add("day", F.col("later").cast("int")))
    by_second = runs.groupBy("day", "departure_country", "at").agg(*summed)
    so_far = Window.partitionBy("day", "departure_country").orderBy("at")
    busiest = F.max(F.struct("running", (-F.col("at")).alias("early")))
    return (
        by_second.withColumn("running", F.sum("change").over(so_far))
        .groupBy("day", "departure_country")
        .agg(F.sum("begun").alias("trains"), busiest.alias("b"))
        .select("day", "departure_country", "trains", F.col("b.running").alias("peak"), F.date_format(F.timestamp_seconds(-F.col("b.early")), "HH:mm:ss").alias("peak_from"))
    )


def service_gaps(trains: DataFrame, calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Per service day and pair of places the longest time between two successive departures.

    Places are the ends' coordinates at two decimals of a degree; the direction counts.
    """
    pair = {f"{to}_{c}2": F.round(f"{side}_{c}", 2) for side, to in (("departure", "from"), ("arrival", "to")) for c in ("lat", "lon")}
    placed = trains.filter(point_in_range("departure_lat", "departure_lon") & point_in_range("arrival_lat", "arrival_lon") & F.col("leaves").isNotNull())
    counted = placed.withColumns(pair).groupBy("feed_id", "services", *pair, "leaves").agg(F.count(F.lit(1)).alias("n"))
    departures = on_days(counted, calendar, calendar_dates).groupBy("day", *pair, "leaves").agg(F.sum("n").alias("n"))
    before = F.lag("leaves").over(Window.partitionBy("day", *pair).orderBy("leaves"))
    # Trains that leave together have a gap of nothing between them.
    gap = F.when(before.isNotNull(), F.struct((F.col("leaves") - before).alias("gap"), (-before).alias("early"))).when(
        F.col("n") > 1, F.struct(F.lit(0).alias("gap"), (-F.col("leaves")).alias("early"))
    )
    return (
        departures.withColumn("g", gap)
        .groupBy("day", *pair)
        .agg(F.sum("n").alias("trains"), F.max("g").alias("g"))
        .select("day", *pair, "trains", (F.col("g.gap") / 60.0).alias("gap_minutes"), (-F.col("g.early") / 60.0).alias("gap_from_minutes"))
    )
