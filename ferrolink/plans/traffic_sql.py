"""DuckDB statements of the daily traffic and the replaceable-flights reports."""

from __future__ import annotations

from ferrolink.plans.transport_sql import CANONICAL_TRIPS_CTE, FLIGHTS_CTE

_DAY = "CASE WHEN regexp_full_match(trim({0}), '[0-9]{{8}}') THEN CAST(try_strptime(trim({0}), '%Y%m%d') AS DATE) END"

DAILY_RAIL_AIR_TRAFFIC_SQL = f"""
WITH {CANONICAL_TRIPS_CTE},
{FLIGHTS_CTE},
exceptions AS (
    SELECT feed_id, service_id, {_DAY.format('date')} AS day, trim(exception_type) AS kind FROM gtfs_calendar_dates
),
periods AS (
    SELECT *, {_DAY.format('start_date')} AS first_day, {_DAY.format('end_date')} AS last_day FROM gtfs_calendar
),
pattern AS (
    SELECT p.feed_id, p.service_id, CAST(d.day AS DATE) AS day
    FROM periods p, (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2027-12-31', INTERVAL 1 DAY)) AS day) d
    WHERE d.day BETWEEN p.first_day AND p.last_day
      AND trim([monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(d.day)]) = '1'
),
running AS (
    SELECT feed_id, service_id, day FROM pattern p
    WHERE NOT EXISTS (SELECT 1 FROM exceptions e WHERE e.kind = '2' AND e.feed_id = p.feed_id
                      AND e.service_id = p.service_id AND e.day = p.day)
    UNION
    SELECT feed_id, service_id, day FROM exceptions WHERE kind = '1' AND day IS NOT NULL
),
train_days AS (
    SELECT DISTINCT c.feed_id, c.trip_id, c.departure_country, c.is_night, r.day
    FROM gtfs_canonical_trips c JOIN gtfs_trips t ON t.feed_id = c.feed_id AND t.trip_id = c.trip_id
    JOIN running r ON r.feed_id = t.feed_id AND r.service_id = t.service_id
    WHERE c.transport_type = 'train'
),
stacked AS (
    SELECT day, departure_country, 1 AS trains, CAST(is_night AS INTEGER) AS night_trains, 0 AS flights FROM train_days
    UNION ALL
    SELECT CAST(f.filed_off_block_time AS DATE), t.departure_country, 0, 0, 1
    FROM flight_list_trips t JOIN flight_list f ON f.flight_id = t.flight_id
)
SELECT day, departure_country, CAST(sum(trains) AS BIGINT) AS trains, CAST(sum(night_trains) AS BIGINT) AS night_trains,
       CAST(sum(flights) AS BIGINT) AS flights
FROM stacked GROUP BY day, departure_country"""

_TIME = (
    "CASE WHEN regexp_full_match({0}, '[0-9]{{1,4}}:[0-9]{{2}}(:[0-9]{{2}})?') THEN CAST(split_part({0}, ':', 1) AS INT) * 60.0"
    " + CAST(split_part({0}, ':', 2) AS INT) + coalesce(TRY_CAST(split_part({0}, ':', 3) AS INT), 0) / 60.0 END"
)
_KM = (
    "6371.0 * 2 * asin(sqrt(pow(sin(radians({2} - {0}) / 2), 2)"
    " + cos(radians({0})) * cos(radians({2})) * pow(sin(radians({3} - {1}) / 2), 2)))"
)

REPLACEABLE_FLIGHTS_SQL = f"""
WITH {CANONICAL_TRIPS_CTE},
{FLIGHTS_CTE},
air AS (
    SELECT departure_code, arrival_code, count(*) AS flights, any_value(departure_lat) AS la1, any_value(departure_lon) AS lo1,
           any_value(arrival_lat) AS la2, any_value(arrival_lon) AS lo2
    FROM flight_list_trips WHERE departure_code <> arrival_code GROUP BY ALL
),
ports AS (SELECT departure_code AS code, la1 AS lat, lo1 AS lon FROM air UNION SELECT arrival_code, la2, lo2 FROM air),
near AS (
    SELECT s.feed_id, s.stop_id, p.code FROM resolved_stops s JOIN ports p
    ON {_KM.format('s.stop_lat', 's.stop_lon', 'p.lat', 'p.lon')} <= 50
    WHERE s.stop_lat BETWEEN -90 AND 90 AND s.stop_lon BETWEEN -180 AND 180 AND s.stop_lat <> 0 AND s.stop_lon <> 0
),
times AS (
    SELECT feed_id, trip_id, stop_id, TRY_CAST(trim(stop_sequence) AS INT) AS seq,
           coalesce(nullif(trim(departure_time), ''), trim(arrival_time)) AS dep,
           coalesce(nullif(trim(arrival_time), ''), trim(departure_time)) AS arr
    FROM gtfs_stop_times WHERE regexp_full_match(trim(stop_sequence), '-?[0-9]+')
),
near_calls AS (
    SELECT t.feed_id, t.trip_id, t.seq, n.code, {_TIME.format('t.dep')} AS leaves, {_TIME.format('t.arr')} AS comes
    FROM times t JOIN near n ON n.feed_id = t.feed_id AND n.stop_id = t.stop_id
    WHERE EXISTS (SELECT 1 FROM gtfs_canonical_trips c
                  WHERE c.feed_id = t.feed_id AND c.trip_id = t.trip_id AND c.transport_type = 'train')
),
rides AS (
    SELECT a.code AS departure_code, b.code AS arrival_code, a.feed_id, a.trip_id,
           min(CASE WHEN b.comes >= a.leaves THEN b.comes - a.leaves END) AS minutes
    FROM near_calls a JOIN near_calls b ON a.feed_id = b.feed_id AND a.trip_id = b.trip_id AND a.seq < b.seq GROUP BY ALL
),
linked AS (SELECT departure_code, arrival_code, count(*) AS trains, min(minutes) AS fastest_minutes FROM rides GROUP BY ALL)
SELECT departure_code, arrival_code, flights, {_KM.format('la1', 'lo1', 'la2', 'lo2')} AS distance_km,
       flights * {_KM.format('la1', 'lo1', 'la2', 'lo2')} * 0.1008 AS co2_kg, coalesce(trains, 0) AS trains, fastest_minutes
FROM air LEFT JOIN linked USING (departure_code, arrival_code)"""
