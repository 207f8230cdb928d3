"""Plain SQL statements of the rail star jobs, used to check them.

Complete DuckDB queries over the input tables registered under their names.
The load timestamp is not part of any statement.
"""

from __future__ import annotations

from ferrolink.plans.transport_sql import RESOLVED_STOPS_CTE, TRIP_ENDPOINTS_CTE, _int


def _initcap(c: str) -> str:
    return (
        f"array_to_string(list_transform(string_split(lower(trim({c})), ' '),"
        f" lambda w: upper(w[1]) || w[2:]), ' ')"
    )


def _time(c: str) -> str:
    t = f"trim({c})"
    p = f"string_split({t}, ':')"
    return (
        f"(CASE WHEN {t} IS NULL OR {t} = '' THEN NULL WHEN len({p}) < 2 THEN {t} ELSE concat_ws(':',"
        f" lpad(CAST(TRY_CAST({p}[1] AS INTEGER) % 24 AS VARCHAR), 2, '0'), lpad({p}[2], 2, '0'),"
        f" lpad(coalesce({p}[3], '00'), 2, '0')) END)"
    )


def _date(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '[0-9]{{8}}') THEN TRY_CAST(strptime(trim({c}), '%Y%m%d') AS DATE) END)"


def _far(lat: str, lon: str) -> str:
    return (
        f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180"
        f" AND {lat} <> 0 AND {lon} <> 0 AND NOT (abs({lat}) < 10 AND abs({lon}) < 10))"
    )


def _hav(a: str, b: str) -> str:
    la1, lo1, la2, lo2 = f"{a}_lat", f"{a}_lon", f"{b}_lat", f"{b}_lon"
    h = (
        f"(pow(sin(radians({la2} - {la1}) / 2), 2) + cos(radians({la1})) * cos(radians({la2}))"
        f" * pow(sin(radians({lo2} - {lo1}) / 2), 2))"
    )
    return f"(6371.0 * 2 * atan2(sqrt({h}), sqrt(1 - {h})))"


SERVICE_DATES_CTE = f"""
service_keys AS (
    SELECT feed_id, service_id FROM gtfs_calendar UNION SELECT feed_id, service_id FROM gtfs_calendar_dates
),
added_dates AS (
    SELECT feed_id, service_id, min({_date('date')}) AS added FROM gtfs_calendar_dates
    WHERE trim(exception_type) = '1' GROUP BY ALL
),
start_dates AS (
    SELECT feed_id, service_id, min({_date('start_date')}) AS started FROM gtfs_calendar GROUP BY ALL
),
service_dates AS (
    SELECT k.feed_id, k.service_id, coalesce(a.added, s.started) AS service_date,
           CAST(strftime(coalesce(a.added, s.started), '%Y%m%d') AS INTEGER) AS date_key
    FROM service_keys k
    LEFT JOIN added_dates a ON k.feed_id = a.feed_id AND k.service_id IS NOT DISTINCT FROM a.service_id
    LEFT JOIN start_dates s ON k.feed_id = s.feed_id AND k.service_id IS NOT DISTINCT FROM s.service_id
)"""

SERVICE_DATES_SQL = f"WITH {SERVICE_DATES_CTE} SELECT * FROM service_dates"

SEGMENTS_CTE = f"""
{TRIP_ENDPOINTS_CTE},
{RESOLVED_STOPS_CTE},
{SERVICE_DATES_CTE},
accepted AS (
    SELECT DISTINCT feed_id FROM gtfs_routes
    INTERSECT SELECT DISTINCT feed_id FROM gtfs_trips
    INTERSECT SELECT DISTINCT feed_id FROM gtfs_stop_times
    INTERSECT SELECT DISTINCT feed_id FROM gtfs_stops
),
seg_trips AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT feed_id, trip_id, route_id, service_id,
               row_number() OVER (PARTITION BY feed_id, trip_id
                   ORDER BY route_id, service_id, trip_short_name, distance, emissions) AS rn
        FROM gtfs_trips WHERE feed_id IN (SELECT feed_id FROM accepted)) WHERE rn = 1
),
route_type_one AS (SELECT feed_id, route_id, min(route_type) AS route_type FROM gtfs_routes GROUP BY ALL),
usable_stops AS (SELECT * FROM resolved_stops WHERE {_far('stop_lat', 'stop_lon')}),
rail_segments_full AS (
    SELECT e.feed_id, upper(trim(c.location_country_code)) AS country, e.feed_id AS operator, e.trip_id,
           t.route_id, r.route_type, e.departure_stop_id,
           {_time("CASE WHEN nullif(trim(e.first_arrival_raw), '') IS NOT NULL THEN e.first_arrival_raw ELSE e.departure_time_raw END")} AS departure_time,
           {_initcap('d.stop_name')} AS departure_station, d.stop_lat AS departure_lat, d.stop_lon AS departure_lon,
           e.arrival_stop_id,
           {_time("CASE WHEN nullif(trim(e.arrival_time_raw), '') IS NOT NULL THEN e.arrival_time_raw ELSE e.last_departure_raw END")} AS arrival_time,
           {_initcap('a.stop_name')} AS arrival_station, a.stop_lat AS arrival_lat, a.stop_lon AS arrival_lon,
           coalesce(upper(trim(d.stop_country)) <> upper(trim(a.stop_country)), false) AS is_cross_border,
           sd.service_date,
           upper(trim(d.stop_country)) AS departure_country, upper(trim(a.stop_country)) AS arrival_country
    FROM trip_endpoints e
    JOIN seg_trips t ON e.feed_id = t.feed_id AND e.trip_id = t.trip_id
    LEFT JOIN route_type_one r ON t.feed_id = r.feed_id AND t.route_id = r.route_id
    LEFT JOIN usable_stops d ON e.feed_id = d.feed_id AND e.departure_stop_id = d.stop_id
    LEFT JOIN usable_stops a ON e.feed_id = a.feed_id AND e.arrival_stop_id = a.stop_id
    LEFT JOIN feed_catalog c ON e.feed_id = c.id
    LEFT JOIN service_dates sd ON t.feed_id = sd.feed_id AND t.service_id = sd.service_id
)"""

RAIL_SEGMENTS_SQL = f"""WITH {SEGMENTS_CTE}
SELECT * EXCLUDE (departure_country, arrival_country) FROM rail_segments_full"""


def _names_cte(src: str, prefix: str) -> str:
    """Canonical name per 4-place coordinate over the ends of ``src``."""
    return f"""
{prefix}_ends AS (
    SELECT round(departure_lat, 4) AS lat4, round(departure_lon, 4) AS lon4, trim(departure_station) AS name FROM {src}
    UNION ALL SELECT round(arrival_lat, 4), round(arrival_lon, 4), trim(arrival_station) FROM {src}
),
{prefix}_counts AS (
    SELECT lat4, lon4, name, count(*) AS n FROM {prefix}_ends
    WHERE name IS NOT NULL AND lat4 IS NOT NULL AND lon4 IS NOT NULL GROUP BY ALL
),
{prefix}_names AS (
    SELECT lat4, lon4, name AS canonical_name, n_names, n_endpoints FROM (
        SELECT *, row_number() OVER (PARTITION BY lat4, lon4 ORDER BY n DESC, length(name) DESC, name) AS rn,
               count(*) OVER (PARTITION BY lat4, lon4) AS n_names, sum(n) OVER (PARTITION BY lat4, lon4) AS n_endpoints
        FROM {prefix}_counts) WHERE rn = 1
),
{prefix}_named AS (
    SELECT s.* REPLACE (coalesce(dn.canonical_name, s.departure_station) AS departure_station,
                        coalesce(an.canonical_name, s.arrival_station) AS arrival_station)
    FROM {src} s
    LEFT JOIN {prefix}_names dn ON round(s.departure_lat, 4) = dn.lat4 AND round(s.departure_lon, 4) = dn.lon4
    LEFT JOIN {prefix}_names an ON round(s.arrival_lat, 4) = an.lat4 AND round(s.arrival_lon, 4) = an.lon4
),
{prefix}_cends AS (
    SELECT trim(departure_station) AS station_name, round(departure_lat, 4) AS lat4, round(departure_lon, 4) AS lon4,
           1 AS dep FROM {prefix}_named
    UNION ALL SELECT trim(arrival_station), round(arrival_lat, 4), round(arrival_lon, 4), 0 FROM {prefix}_named
),
{prefix}_ccounts AS (
    SELECT station_name, lat4, lon4, count(*) AS n, sum(dep) AS n_dep FROM {prefix}_cends
    WHERE station_name IS NOT NULL AND lat4 IS NOT NULL AND lon4 IS NOT NULL GROUP BY ALL
),
{prefix}_coords AS (
    SELECT station_name, lat4, lon4, n_endpoints FROM (
        SELECT *, row_number() OVER (PARTITION BY station_name ORDER BY n DESC, n_dep DESC, lat4, lon4) AS rn,
               sum(n) OVER (PARTITION BY station_name) AS n_endpoints FROM {prefix}_ccounts) WHERE rn = 1
),
{prefix}_canon AS (
    SELECT s.* REPLACE (coalesce(dc.lat4, s.departure_lat) AS departure_lat, coalesce(dc.lon4, s.departure_lon) AS departure_lon,
                        coalesce(ac.lat4, s.arrival_lat) AS arrival_lat, coalesce(ac.lon4, s.arrival_lon) AS arrival_lon)
    FROM {prefix}_named s
    LEFT JOIN {prefix}_coords dc ON trim(s.departure_station) = dc.station_name
    LEFT JOIN {prefix}_coords ac ON trim(s.arrival_station) = ac.station_name
)"""


CANONICAL_STATION_NAMES_SQL = f"""WITH {SEGMENTS_CTE}, {_names_cte('rail_segments_full', 'rs')}
SELECT * FROM rs_names"""

CANONICAL_STATION_COORDS_SQL = f"""WITH {SEGMENTS_CTE}, {_names_cte('rail_segments_full', 'rs')}
SELECT * FROM rs_coords"""

CLEAN_CTE = f"""
{SEGMENTS_CTE},
timed AS (
    SELECT * REPLACE (coalesce(nullif(trim(departure_time), ''), nullif(trim(arrival_time), '')) AS departure_time,
                      nullif(trim(arrival_time), '') AS arrival_time)
    FROM rail_segments_full
),
step4 AS (
    SELECT *, coalesce(TRY_CAST(string_split(trim(departure_time), ':')[1] AS INTEGER) % 24 >= 20
                       OR TRY_CAST(string_split(trim(departure_time), ':')[1] AS INTEGER) % 24 < 6, false) AS is_night
    FROM timed
    WHERE departure_stop_id IS NOT NULL AND arrival_stop_id IS NOT NULL AND departure_time IS NOT NULL
      AND arrival_time IS NOT NULL
      AND departure_lat IS NOT NULL AND departure_lon IS NOT NULL AND departure_lat BETWEEN -90 AND 90
      AND departure_lon BETWEEN -180 AND 180 AND departure_lat <> 0 AND departure_lon <> 0
      AND arrival_lat IS NOT NULL AND arrival_lon IS NOT NULL AND arrival_lat BETWEEN -90 AND 90
      AND arrival_lon BETWEEN -180 AND 180 AND arrival_lat <> 0 AND arrival_lon <> 0
),
{_names_cte('step4', 'cs')},
step8 AS (
    SELECT * FROM (SELECT *, CAST(round({_hav('departure', 'arrival')} * 1.3) AS INTEGER) AS distance_km FROM cs_canon)
    WHERE distance_km >= 100
),
clean_segments AS (
    SELECT * EXCLUDE (rn, lo, hi) FROM (
        SELECT *, row_number() OVER (PARTITION BY country, operator, lo, hi ORDER BY feed_id, trip_id) AS rn FROM (
            SELECT *, CASE WHEN departure_station IS NULL OR arrival_station IS NULL THEN NULL
                           ELSE least(lower(departure_station), lower(arrival_station)) END AS lo,
                      CASE WHEN departure_station IS NULL OR arrival_station IS NULL
                           THEN coalesce(lower(departure_station), lower(arrival_station))
                           ELSE greatest(lower(departure_station), lower(arrival_station)) END AS hi
            FROM step8)) WHERE rn = 1
)"""

CLEAN_SEGMENTS_SQL = f"""WITH {CLEAN_CTE}
SELECT feed_id, country, operator, trip_id, route_id, route_type, departure_stop_id, departure_time,
       departure_station, departure_lat, departure_lon, arrival_stop_id, arrival_time, arrival_station,
       arrival_lat, arrival_lon, is_cross_border, is_night, distance_km, service_date FROM clean_segments"""

DIM_COUNTRY_CTE = """
country_rows AS (
    SELECT CASE WHEN upper(trim(cntr_id)) = 'UK' THEN 'GB' ELSE upper(trim(cntr_id)) END AS country_code,
           trim(name_engl) AS country_name_en, trim(name_fren) AS country_name_fr,
           CASE WHEN upper(trim(cntr_id)) = 'UK' THEN 'GBR' ELSE trim(iso3_code) END AS iso3_code,
           trim(eu_stat) AS eu_member, trim(efta_stat) AS efta_member, trim(cc_stat) AS candidate_member
    FROM countries
),
dim_country AS (
    SELECT CAST(row_number() OVER (ORDER BY country_code NULLS FIRST) AS INTEGER) AS country_key, * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY country_name_en, country_name_fr,
                 iso3_code, eu_member, efta_member, candidate_member) AS rn FROM country_rows) WHERE rn = 1
)"""

DIM_COUNTRY_SQL = f"WITH {DIM_COUNTRY_CTE} SELECT * FROM dim_country"

STAR_CTE = f"""
{CLEAN_CTE},
{DIM_COUNTRY_CTE},
country_alias AS (
    SELECT a AS alias, min(country_code) AS match FROM (
        SELECT country_code, lower(country_code) AS a FROM dim_country
        UNION ALL SELECT country_code, lower(iso3_code) FROM dim_country
        UNION ALL SELECT country_code, lower(country_name_en) FROM dim_country
        UNION ALL SELECT country_code, lower(country_name_fr) FROM dim_country) WHERE a IS NOT NULL GROUP BY a
),
mapped AS (
    SELECT s.*, coalesce(ca.match, upper(trim(s.country))) AS mapped_country FROM clean_segments s
    LEFT JOIN country_alias ca ON lower(trim(s.country)) = ca.alias
),
night_list AS (
    SELECT DISTINCT agency_id AS operator_id, agency_name AS operator_name,
           upper(trim(agency_state)) AS operator_country, agency_url AS operator_url FROM night_operators
),
dim_operator AS (
    SELECT CAST(row_number() OVER (ORDER BY operator_id NULLS FIRST) AS INTEGER) AS operator_key, * FROM (
        SELECT operator_id, min(operator_name) AS operator_name, min(operator_country) AS operator_country,
               coalesce(bool_or(night), false) AS is_night_operator FROM (
            SELECT operator AS operator_id, CAST(NULL AS VARCHAR) AS operator_name, country AS operator_country,
                   false AS night FROM clean_segments
            UNION ALL SELECT operator_id, operator_name, operator_country, true FROM night_list) GROUP BY ALL)
),
station_ends AS (
    SELECT feed_id, trip_id, 0 AS side, mapped_country AS country_code, departure_stop_id AS stop_id,
           departure_station AS station, departure_lat AS lat, departure_lon AS lon FROM mapped
    UNION ALL SELECT feed_id, trip_id, 1, mapped_country, arrival_stop_id, arrival_station, arrival_lat, arrival_lon
    FROM mapped
),
station_pick AS (
    SELECT stop_id, country_code,
           arg_min(station, (feed_id, trip_id, side)) FILTER (WHERE station IS NOT NULL) AS station_name,
           arg_min(lat, (feed_id, trip_id, side)) FILTER (WHERE lat IS NOT NULL) AS station_lat,
           arg_min(lon, (feed_id, trip_id, side)) FILTER (WHERE lon IS NOT NULL) AS station_lon
    FROM station_ends WHERE stop_id IS NOT NULL GROUP BY ALL
),
dim_station AS (
    SELECT CAST(row_number() OVER (ORDER BY stop_id NULLS FIRST, country_code NULLS FIRST) AS INTEGER) AS station_key,
           stop_id, station_name, station_lat, station_lon, country_code
    FROM station_pick WHERE {_far('station_lat', 'station_lon')}
),
dim_route AS (
    SELECT CAST(row_number() OVER (ORDER BY route_id NULLS FIRST, operator_id NULLS FIRST, country_code NULLS FIRST,
               route_type NULLS FIRST) AS INTEGER) AS route_key, * FROM (
        SELECT DISTINCT route_id, operator AS operator_id, country AS country_code, {_int('route_type')} AS route_type
        FROM clean_segments WHERE route_id IS NOT NULL)
),
dim_time AS (
    SELECT CAST(row_number() OVER (ORDER BY time_value) AS INTEGER) AS time_key, time_value,
           TRY_CAST(string_split(time_value, ':')[1] AS INTEGER) AS hour,
           TRY_CAST(string_split(time_value, ':')[2] AS INTEGER) AS minute,
           TRY_CAST(string_split(time_value, ':')[3] AS INTEGER) AS second,
           coalesce(TRY_CAST(string_split(time_value, ':')[1] AS INTEGER) >= 20
                    OR TRY_CAST(string_split(time_value, ':')[1] AS INTEGER) < 6, false) AS is_night
    FROM (SELECT DISTINCT t AS time_value FROM (
        SELECT departure_time AS t FROM clean_segments UNION ALL SELECT arrival_time FROM clean_segments)
        WHERE t IS NOT NULL AND lower(trim(t)) NOT IN ('', 'na', 'nan', 'none'))
),
dim_date AS (
    SELECT CAST(strftime(service_date, '%Y%m%d') AS INTEGER) AS date_key, service_date AS date_value,
           year(service_date) AS year, month(service_date) AS month, day(service_date) AS day
    FROM (SELECT DISTINCT service_date FROM clean_segments WHERE service_date IS NOT NULL)
),
fact_trip_segment AS (
    SELECT CAST(row_number() OVER (ORDER BY m.feed_id, m.trip_id) AS BIGINT) AS fact_trip_key,
           c.country_key, o.operator_key, r.route_key, ds.station_key AS departure_station_key,
           ars.station_key AS arrival_station_key, dtm.time_key AS departure_time_key, atm.time_key AS arrival_time_key,
           dd.date_key, m.trip_id AS trip_business_id, m.is_night, m.is_cross_border, m.distance_km
    FROM mapped m
    LEFT JOIN dim_country c ON m.mapped_country = c.country_code
    LEFT JOIN dim_operator o ON m.operator = o.operator_id
    LEFT JOIN dim_route r ON m.route_id IS NOT DISTINCT FROM r.route_id AND m.operator IS NOT DISTINCT FROM r.operator_id
        AND m.country IS NOT DISTINCT FROM r.country_code AND {_int('m.route_type')} IS NOT DISTINCT FROM r.route_type
    LEFT JOIN dim_station ds ON m.departure_stop_id = ds.stop_id AND m.mapped_country IS NOT DISTINCT FROM ds.country_code
    LEFT JOIN dim_station ars ON m.arrival_stop_id = ars.stop_id AND m.mapped_country IS NOT DISTINCT FROM ars.country_code
    LEFT JOIN dim_time dtm ON m.departure_time = dtm.time_value
    LEFT JOIN dim_time atm ON m.arrival_time = atm.time_value
    LEFT JOIN dim_date dd ON m.service_date = dd.date_value
)"""

DIM_OPERATOR_SQL = f"WITH {STAR_CTE} SELECT * FROM dim_operator"
DIM_STATION_SQL = f"WITH {STAR_CTE} SELECT * FROM dim_station"
DIM_ROUTE_SQL = f"WITH {STAR_CTE} SELECT * FROM dim_route"
DIM_TIME_SQL = f"WITH {STAR_CTE} SELECT * FROM dim_time"
DIM_DATE_SQL = f"WITH {STAR_CTE} SELECT * FROM dim_date"
FACT_TRIP_SEGMENT_SQL = f"WITH {STAR_CTE} SELECT * FROM fact_trip_segment"

STAR_COVERAGE_SQL = f"""WITH {STAR_CTE}
SELECT c.country_code, c.country_name_en, count(f.fact_trip_key) AS trips
FROM dim_country c LEFT JOIN fact_trip_segment f ON f.country_key = c.country_key
WHERE c.eu_member = 'T' OR c.efta_member = 'T' OR c.candidate_member = 'T'
GROUP BY ALL ORDER BY trips DESC, c.country_code"""

STAR_COVERAGE_STATS_SQL = f"""WITH {STAR_CTE}
SELECT count(*) AS total, count(*) FILTER (WHERE is_night) AS night,
       count(*) FILTER (WHERE is_cross_border) AS cross_border,
       coalesce(round(count(*) FILTER (WHERE is_night) / nullif(count(*), 0), 4), 0) AS night_ratio,
       coalesce(round(count(*) FILTER (WHERE is_cross_border) / nullif(count(*), 0), 4), 0) AS cross_border_ratio
FROM fact_trip_segment"""

TRIP_STOP_DETAIL_SQL = f"""WITH {RESOLVED_STOPS_CTE}, {SERVICE_DATES_CTE},
calls AS (
    SELECT feed_id, trip_id, {_int('stop_sequence')} AS stop_sequence, stop_id, arrival_time, departure_time
    FROM gtfs_stop_times
),
trip_dates AS (
    SELECT DISTINCT t.feed_id, t.trip_id, sd.service_date AS date_value
    FROM (SELECT DISTINCT feed_id, trip_id, service_id FROM gtfs_trips) t
    LEFT JOIN service_dates sd ON t.feed_id = sd.feed_id AND t.service_id = sd.service_id
),
joined AS (
    SELECT c.feed_id, c.trip_id, td.date_value, c.stop_sequence, c.stop_id, c.arrival_time, c.departure_time,
           trim(s.stop_name) AS stop_name, s.stop_lat, s.stop_lon
    FROM calls c JOIN resolved_stops s ON c.feed_id = s.feed_id AND c.stop_id = s.stop_id
    LEFT JOIN trip_dates td ON c.feed_id = td.feed_id AND c.trip_id = td.trip_id
    WHERE c.stop_sequence IS NOT NULL AND {_far('s.stop_lat', 's.stop_lon')}
),
one AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, trip_id, date_value, stop_sequence
        ORDER BY stop_id, arrival_time NULLS FIRST, departure_time NULLS FIRST) AS rn FROM joined) WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY o.feed_id NULLS FIRST, o.trip_id NULLS FIRST, o.date_value NULLS FIRST,
           o.stop_sequence NULLS FIRST) AS BIGINT) AS trip_stop_key,
       o.feed_id, upper(trim(fc.location_country_code)) AS country_code, o.feed_id AS operator_id, o.trip_id,
       o.stop_sequence, o.stop_id, o.stop_name, o.stop_lat, o.stop_lon,
       {_time('o.arrival_time')} AS arrival_time, {_time('o.departure_time')} AS departure_time, o.date_value
FROM one o LEFT JOIN feed_catalog fc ON o.feed_id = fc.id"""

OPERATOR_NIGHT_SHARE_SQL = f"""WITH {CLEAN_CTE}
SELECT country, operator, count(*) AS segments, count(*) FILTER (WHERE is_night) AS night_segments,
       round(count(*) FILTER (WHERE is_night) / count(*), 4) AS night_share
FROM clean_segments GROUP BY ALL"""
