"""Streaming jobs stopped and restarted over files dropped into a folder."""

from __future__ import annotations

import datetime as dt
import random
import re

from ferrolink.plans.gtfs import trip_endpoints
from ferrolink.streaming.connections import connections, run_connections
from ferrolink.streaming.flights import flight_source, run_hourly_lag
from ferrolink.streaming.silences import NO_FLIGHT, run_silences, silences

ST = "feed_id string, trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence string"


def test_hourly_lag_counts_every_row_once(spark, tmp_path):
    t0 = dt.datetime(2026, 3, 1, 10, 15)
    rows = [
        (1, t0, t0 - dt.timedelta(hours=2)),
        (2, t0 + dt.timedelta(minutes=30), t0 - dt.timedelta(days=3)),
        (3, t0 + dt.timedelta(hours=1), None),
        (4, t0 + dt.timedelta(hours=1, minutes=5), t0),
    ]
    df = spark.createDataFrame(rows, "flight_id long, received_at timestamp, actual_arrival_time timestamp")
    src, ckpt, out = str(tmp_path / "src"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    df.filter("flight_id <= 2").write.mode("append").parquet(src)
    run_hourly_lag(spark, flight_source(spark, src, df.schema), out, ckpt)
    df.filter("flight_id > 2").write.mode("append").parquet(src)
    got = run_hourly_lag(spark, flight_source(spark, src, df.schema), out, ckpt).orderBy("window_start").collect()
    assert [(r.received, r.late, r.no_arrival) for r in got] == [(2, 1, 0), (2, 0, 1)]
    assert got[0].window_start == dt.datetime(2026, 3, 1, 10, 0)
    assert sum(r.received for r in got) == 4


FLIGHTS = (
    "flight_id long, adep string, ades string, icao_operator string, icao_aircraft_class string, "
    "filed_off_block_time timestamp, actual_arrival_time timestamp, received_at timestamp"
)
DAY = dt.timedelta(days=1)


def made_up_flights(seed: int) -> list[tuple]:
    """Flights between four airports in the order they were received, some of them 20 days late."""
    rng, rows = random.Random(seed), []
    for i in range(260):
        leaves = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=rng.randrange(60 * 24 * 60))
        comes = leaves + dt.timedelta(minutes=rng.randrange(40, 300)) if rng.random() < 0.9 else None
        adep, ades = rng.sample(["LFPG", "EDDF", "LEMD", "EGLL"], 2)
        late = dt.timedelta(hours=rng.randrange(6, 20)) + (20 * DAY if rng.random() < 0.1 else 0 * DAY)
        rows.append((i, adep, ades, "AFR", "H2T" if rng.random() < 0.1 else "L2J", leaves, comes, leaves + late))
    rows.append((999, "ZZZZ", "EGLL", "AFR", "L2J", dt.datetime(2026, 3, 9), None, dt.datetime(2026, 3, 20)))
    return sorted(rows, key=lambda r: r[-1])


def in_batches(spark, folder: str, rows: list[tuple], cuts: list[int], run) -> list[tuple]:
    """Drops the rows as one file for each stretch and starts the job anew after every second file."""
    got, schema = None, spark.createDataFrame([], FLIGHTS).schema
    for k, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)], strict=True)):
        spark.createDataFrame(rows[a:b], FLIGHTS).coalesce(1).write.mode("append").parquet(folder)
        if k % 2 or b == len(rows):
            got = run(lambda: flight_source(spark, folder, schema))
    return sorted(map(tuple, got.collect()), key=str)


def european_airports(spark):
    rows = [(c, c, 1.0 + i, 1.0, "FR") for i, c in enumerate(["LFPG", "EDDF", "LEMD", "EGLL"])]
    return spark.createDataFrame(rows, "icao_code string, airport_name string, lat double, lon double, country string")


def test_connections_are_found_once_in_any_order(spark, tmp_path):
    rows, airports = made_up_flights(1), european_airports(spark)
    kept = [r for r in rows if r[4] == "L2J" and r[0] != 999]
    want = []
    for a in kept:
        for b in kept:
            if a[6] and a[2] == b[1] and dt.timedelta(hours=1) <= b[5] - a[6] <= dt.timedelta(hours=4):
                want.append((a[0], b[0], a[2], (b[5] - a[6]).total_seconds() / 60))
    for name, cuts in (("a", [90, 170, 200]), ("b", [5])):
        out, checkpoint = str(tmp_path / f"{name}-out"), str(tmp_path / f"{name}-checkpoint")
        run = lambda source, out=out, checkpoint=checkpoint: run_connections(spark, source(), source(), airports, out, checkpoint)
        assert in_batches(spark, str(tmp_path / name), rows, cuts, run) == sorted(want, key=str)
    assert len(want) > 20


def test_flights_only_meet_those_of_a_few_hours(spark):
    at = lambda h, m=0: dt.datetime(2026, 3, 1, h, m)
    rows = [(1, "LFPG", "EDDF", "AFR", "L2J", at(5), at(7), at(8)), (2, "EDDF", "LEMD", "AFR", "L2J", at(8), None, at(9)), (3, "EDDF", "LEMD", "AFR", "L2J", at(11), None, at(12)), (4, "EDDF", "LEMD", "AFR", "L2J", at(11, 1), None, at(12))]
    flights = spark.createDataFrame(rows, FLIGHTS)
    found = connections(flights, flights, european_airports(spark))
    assert sorted(map(tuple, found.collect())) == [(1, 2, "EDDF", 60.0), (1, 3, "EDDF", 240.0)]
    assert re.search(r"Join \[airport#\d+, stretch#\d+L?\]", found._jdf.queryExecution().executedPlan().toString())


def test_silences_are_the_same_for_any_batches(spark, tmp_path):
    rows, airports = made_up_flights(2), european_airports(spark)
    now, routes = max(r[-1] for r in rows), {}
    for r in rows:
        if r[4] == "L2J" and r[0] != 999:
            routes.setdefault(r[1:3], set()).add(r[5])
    want = []
    for route, times in routes.items():
        for t, after in zip(sorted(times), [*sorted(times)[1:], None], strict=True):
            if (after or now) - t > 7 * DAY:
                want.append((*route, t, after))
    for name, cuts in (("a", [60, 150, 230]), ("b", [250])):
        out, checkpoint = str(tmp_path / f"{name}-out"), str(tmp_path / f"{name}-checkpoint")
        run = lambda source, out=out, checkpoint=checkpoint: run_silences(spark, source(), airports, out, checkpoint)
        assert in_batches(spark, str(tmp_path / name), rows, cuts, run) == sorted(want, key=str)
    assert any(w[3] is None for w in want) and any(w[3] for w in want)


def test_a_silence_needs_more_than_its_days(spark):
    day = 86_400_000_000

    def found(times: list[int], now: int) -> dict:
        flown = spark.createDataFrame([("A", "B", t) for t in times], "departure_code string, arrival_code string, flew long")
        return {r.flew: None if r.ended == NO_FLIGHT else r.ended for r in silences(flown, now).filter("ended IS NOT NULL").collect()}

    assert found([0, 7 * day, 14 * day + 1], 21 * day + 1) == {7 * day: 14 * day + 1}
    assert found([0], 7 * day + 1) == {0: None}
