"""Plain SQL statements of the transport jobs, used to check them.

Each constant is a complete DuckDB query over the input tables registered as
views under their table names. They restate what the Spark jobs compute in the
simplest possible relational form (windows and joins, no performance concern),
so tests can compare the two results row by row.
"""

from __future__ import annotations

def _num(c: str) -> str:
    """SQL of the decimal-text parser: trimmed, comma read as dot, plain decimals only."""
    t = f"regexp_replace(trim({c}), ',', '.')"
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END)"


def _int(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END)"


def _night_words(c: str) -> str:
    words = ("night", "nuit", "noct", "overnight", "sleeper", "sleeping", "nightjet", "couchette")
    return "(" + " OR ".join(f"coalesce(contains(lower({c}), '{w}'), false)" for w in words) + ")"


def _train_label(b: str) -> str:
    labels = (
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
    whens = " ".join(f"WHEN contains(lower({b}), '{n}') THEN '{lbl}'" for n, lbl in labels)
    return f"(CASE {whens} ELSE coalesce(nullif(trim({b}), ''), 'Train') END)"


def _country(c: str, default: str) -> str:
    u = f"upper(trim({c}))"
    return f"(CASE WHEN {u} IS NULL OR {u} IN ('', 'NAN', 'NULL') THEN {default} ELSE {u} END)"


ROUTE_MODES_CTE = f"""
route_typed AS (
    SELECT *, {_int('route_type')} AS rt,
           concat_ws(' ', route_short_name, route_long_name, route_desc) AS blob
    FROM gtfs_routes
),
route_classified AS (
    SELECT feed_id, route_id,
           CASE WHEN rt = 2 OR rt BETWEEN 100 AND 117 THEN 'train'
                WHEN rt BETWEEN 1100 AND 1107 THEN 'avion' END AS transport_type,
           rt, blob, distance AS route_distance, emissions AS route_emissions
    FROM route_typed
),
route_modes_all AS (
    SELECT feed_id, route_id, transport_type,
           CASE WHEN transport_type = 'train' THEN {_train_label('blob')}
                ELSE coalesce(nullif(trim(blob), ''), 'Avion') END AS specificite,
           CASE WHEN transport_type = 'train' THEN rt END AS train_type,
           (transport_type = 'train' AND (rt = 105 OR {_night_words('blob')})) AS night_hint,
           route_distance, route_emissions
    FROM route_classified WHERE transport_type IS NOT NULL
),
route_modes AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY feed_id, route_id
            ORDER BY transport_type, specificite, train_type, night_hint, route_distance, route_emissions) AS rn
        FROM route_modes_all) WHERE rn = 1
)"""

ROUTE_MODES_SQL = f"""WITH {ROUTE_MODES_CTE}
SELECT feed_id, route_id, transport_type, specificite, train_type, night_hint FROM route_modes"""

TRIP_ENDPOINTS_CTE = f"""
calls AS (
    SELECT feed_id, trip_id, {_int('stop_sequence')} AS seq, stop_id, departure_time, arrival_time
    FROM gtfs_stop_times
),
calls_ok AS (SELECT * FROM calls WHERE seq IS NOT NULL),
first_calls AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, trip_id
        ORDER BY seq, stop_id NULLS FIRST, departure_time NULLS FIRST, arrival_time NULLS FIRST) AS rn FROM calls_ok)
    WHERE rn = 1
),
last_calls AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, trip_id
        ORDER BY seq DESC, stop_id NULLS FIRST, departure_time NULLS FIRST, arrival_time NULLS FIRST) AS rn FROM calls_ok)
    WHERE rn = 1
),
call_counts AS (
    SELECT feed_id, trip_id, count(DISTINCT seq) AS n_calls FROM calls_ok GROUP BY feed_id, trip_id
),
trip_endpoints AS (
    SELECT f.feed_id, f.trip_id, f.seq AS first_sequence, l.seq AS last_sequence,
           f.stop_id AS departure_stop_id, l.stop_id AS arrival_stop_id,
           f.departure_time AS departure_time_raw, l.arrival_time AS arrival_time_raw,
           f.arrival_time AS first_arrival_raw, l.departure_time AS last_departure_raw,
           c.n_calls
    FROM first_calls f
    JOIN last_calls l ON f.feed_id = l.feed_id AND f.trip_id IS NOT DISTINCT FROM l.trip_id
    JOIN call_counts c ON f.feed_id = c.feed_id AND f.trip_id IS NOT DISTINCT FROM c.trip_id
)"""

TRIP_ENDPOINTS_SQL = f"""WITH {TRIP_ENDPOINTS_CTE}
SELECT feed_id, trip_id, first_sequence, last_sequence, departure_stop_id, arrival_stop_id,
       departure_time_raw, arrival_time_raw, n_calls FROM trip_endpoints"""

RESOLVED_STOPS_CTE = f"""
stops_one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT feed_id, stop_id, stop_name, stop_lat, stop_lon, stop_country, parent_station,
               row_number() OVER (PARTITION BY feed_id, stop_id ORDER BY stop_name, stop_lat, stop_lon,
                                  stop_country, parent_station) AS rn
        FROM gtfs_stops) WHERE rn = 1
),
resolved_stops AS (
    SELECT c.feed_id, c.stop_id,
           coalesce(p.stop_name, c.stop_name) AS stop_name,
           {_num('coalesce(p.stop_lat, c.stop_lat)')} AS stop_lat,
           {_num('coalesce(p.stop_lon, c.stop_lon)')} AS stop_lon,
           coalesce(p.stop_country, c.stop_country) AS stop_country,
           p.stop_id IS NOT NULL AS has_parent
    FROM stops_one c LEFT JOIN stops_one p ON c.feed_id = p.feed_id AND c.parent_station = p.stop_id
)"""

RESOLVE_PARENT_STOPS_SQL = f"WITH {RESOLVED_STOPS_CTE} SELECT * FROM resolved_stops"

CANONICAL_TRIPS_CTE = f"""
{ROUTE_MODES_CTE},
{TRIP_ENDPOINTS_CTE},
{RESOLVED_STOPS_CTE},
accepted AS (
    SELECT DISTINCT feed_id FROM gtfs_routes
    INTERSECT SELECT DISTINCT feed_id FROM gtfs_trips
    INTERSECT SELECT DISTINCT feed_id FROM gtfs_stop_times
    INTERSECT SELECT DISTINCT feed_id FROM gtfs_stops
),
trips_one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT feed_id, trip_id, route_id, trip_short_name, distance, emissions,
               row_number() OVER (PARTITION BY feed_id, trip_id
                   ORDER BY route_id, service_id, trip_short_name, distance, emissions) AS rn
        FROM gtfs_trips WHERE feed_id IN (SELECT feed_id FROM accepted)) WHERE rn = 1
),
feed_country AS (
    SELECT id AS feed_id, upper(trim(location_country_code)) AS feed_country FROM feed_catalog
),
gtfs_canonical_trips AS (
    SELECT e.feed_id, e.trip_id, m.transport_type, m.specificite, m.train_type,
           (m.night_hint OR coalesce({_night_words('t.trip_short_name')}, false)) AS is_night,
           coalesce({_num('t.distance')}, {_num('m.route_distance')}) AS supplied_distance_km,
           coalesce({_num('t.emissions')}, {_num('m.route_emissions')}) AS supplied_co2_kg,
           e.departure_stop_id, trim(d.stop_name) AS departure_station, d.stop_lat AS departure_lat,
           d.stop_lon AS departure_lon, {_country('d.stop_country', 'fc.feed_country')} AS departure_country,
           e.arrival_stop_id, trim(a.stop_name) AS arrival_station, a.stop_lat AS arrival_lat,
           a.stop_lon AS arrival_lon, {_country('a.stop_country', 'fc.feed_country')} AS arrival_country
    FROM trip_endpoints e
    JOIN trips_one t ON e.feed_id = t.feed_id AND e.trip_id = t.trip_id
    JOIN route_modes m ON t.feed_id = m.feed_id AND t.route_id = m.route_id
    LEFT JOIN resolved_stops d ON e.feed_id = d.feed_id AND e.departure_stop_id = d.stop_id
    LEFT JOIN resolved_stops a ON e.feed_id = a.feed_id AND e.arrival_stop_id = a.stop_id
    LEFT JOIN feed_country fc ON e.feed_id = fc.feed_id
)"""

GTFS_CANONICAL_TRIPS_SQL = f"WITH {CANONICAL_TRIPS_CTE} SELECT * FROM gtfs_canonical_trips"

_EU = "AT BE BG HR CY CZ DK EE FI FR DE GR HU IE IT LV LT LU MT NL PL PT RO SK SI ES SE NO IS CH GB LI".split()
_EU_LIST = ", ".join(f"'{c}'" for c in _EU)


def _plain(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(trim({c}) AS DOUBLE) END)"


AIRPORTS_CTE = f"""
airport_clean AS (
    SELECT id, upper(trim(ident)) AS icao_code,
           coalesce(nullif(trim(name), ''), upper(trim(ident))) AS airport_name,
           {_plain('latitude_deg')} AS lat, {_plain('longitude_deg')} AS lon,
           upper(trim(iso_country)) AS country
    FROM airports
),
airport_reference AS (
    SELECT icao_code, airport_name, lat, lon, country FROM (
        SELECT *, row_number() OVER (PARTITION BY icao_code ORDER BY id) AS rn
        FROM airport_clean WHERE length(icao_code) = 4 AND lat IS NOT NULL AND lon IS NOT NULL)
    WHERE rn = 1
)"""

AIRPORT_REFERENCE_SQL = f"WITH {AIRPORTS_CTE} SELECT * FROM airport_reference"

FLIGHTS_CTE = f"""
{AIRPORTS_CTE},
flight_list_trips AS (
    SELECT CAST(f.flight_id AS BIGINT) AS flight_id, 'avion' AS transport_type, f.icao_operator AS specificite,
           CAST(NULL AS INTEGER) AS train_type, false AS is_night,
           d.icao_code AS departure_code, d.airport_name AS departure_station, d.lat AS departure_lat,
           d.lon AS departure_lon, d.country AS departure_country,
           a.icao_code AS arrival_code, a.airport_name AS arrival_station, a.lat AS arrival_lat,
           a.lon AS arrival_lon, a.country AS arrival_country
    FROM flight_list f
    JOIN airport_reference d ON upper(trim(f.adep)) = d.icao_code
    JOIN airport_reference a ON upper(trim(f.ades)) = a.icao_code
    WHERE nullif(trim(f.icao_operator), '') IS NOT NULL
      AND coalesce(regexp_matches(f.icao_aircraft_class, '^[Ll][0-9][JT]$'), false)
      AND d.country IN ({_EU_LIST}) AND a.country IN ({_EU_LIST})
),
flight_legs_trips AS (
    SELECT 'avion' AS transport_type, coalesce(nullif(trim(airline), ''), 'Avion') AS specificite,
           CAST(NULL AS INTEGER) AS train_type, false AS is_night,
           coalesce(nullif(trim(origin_name), ''), 'Unknown') AS departure_station,
           {_num('origin_lat')} AS departure_lat, {_num('origin_lon')} AS departure_lon,
           {_country('origin_country', 'CAST(NULL AS VARCHAR)')} AS departure_country,
           coalesce(nullif(trim(destination_name), ''), 'Unknown') AS arrival_station,
           {_num('destination_lat')} AS arrival_lat, {_num('destination_lon')} AS arrival_lon,
           {_country('destination_country', 'CAST(NULL AS VARCHAR)')} AS arrival_country
    FROM flight_legs
    WHERE {_num('origin_lat')} IS NOT NULL AND {_num('origin_lon')} IS NOT NULL
      AND {_num('destination_lat')} IS NOT NULL AND {_num('destination_lon')} IS NOT NULL
)"""

FLIGHT_LIST_TRIPS_SQL = f"WITH {FLIGHTS_CTE} SELECT * FROM flight_list_trips"
FLIGHT_LEGS_TRIPS_SQL = f"WITH {FLIGHTS_CTE} SELECT * FROM flight_legs_trips"


def _ok(lat: str, lon: str) -> str:
    return (
        f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180"
        f" AND {lat} <> 0 AND {lon} <> 0)"
    )


_HAV = (
    "6371.0 * 2 * atan2(sqrt(pow(sin(radians(arrival_lat - departure_lat) / 2), 2)"
    " + cos(radians(departure_lat)) * cos(radians(arrival_lat)) * pow(sin(radians(arrival_lon - departure_lon) / 2), 2)),"
    " sqrt(1 - (pow(sin(radians(arrival_lat - departure_lat) / 2), 2)"
    " + cos(radians(departure_lat)) * cos(radians(arrival_lat)) * pow(sin(radians(arrival_lon - departure_lon) / 2), 2))))"
)

FILTERED_TRIPS_CTE = f"""
{CANONICAL_TRIPS_CTE},
{FLIGHTS_CTE},
united AS (
    SELECT 'gtfs' AS source, feed_id, trip_id AS source_id, transport_type, specificite, train_type, is_night,
           supplied_distance_km, supplied_co2_kg, departure_stop_id, departure_station, departure_lat,
           departure_lon, departure_country, arrival_stop_id, arrival_station, arrival_lat, arrival_lon,
           arrival_country
    FROM gtfs_canonical_trips
    UNION ALL
    SELECT 'flight_list', NULL, CAST(flight_id AS VARCHAR), transport_type, specificite, train_type, is_night,
           NULL, NULL, departure_code, departure_station, departure_lat, departure_lon, departure_country,
           arrival_code, arrival_station, arrival_lat, arrival_lon, arrival_country
    FROM flight_list_trips
    UNION ALL
    SELECT 'flight_legs', NULL, NULL, transport_type, specificite, train_type, is_night,
           NULL, NULL, NULL, departure_station, departure_lat, departure_lon, departure_country,
           NULL, arrival_station, arrival_lat, arrival_lon, arrival_country
    FROM flight_legs_trips
),
measured AS (
    SELECT *, coalesce(supplied_distance_km,
                       {_HAV} * CASE WHEN transport_type = 'train' THEN 1.3 ELSE 1.0 END) AS distance_km
    FROM united
    WHERE {_ok('departure_lat', 'departure_lon')} AND {_ok('arrival_lat', 'arrival_lon')}
),
filtered_trips AS (
    SELECT source, feed_id, source_id, transport_type, specificite, train_type, is_night, distance_km,
           coalesce(supplied_co2_kg,
             CASE WHEN transport_type = 'train' THEN distance_km * (CASE
                    WHEN contains(lower(specificite), 'tgv') OR train_type = 101 THEN 0.29
                    WHEN contains(lower(specificite), 'intercite') OR contains(lower(specificite), 'intercity')
                         OR train_type IN (102, 103) THEN 0.90
                    WHEN contains(lower(specificite), 'rer') OR train_type = 109 THEN 2.77
                    ELSE 0.90 END) / 100
                  WHEN transport_type = 'avion' THEN 0.1008 * distance_km END) AS co2_kg,
           departure_stop_id, departure_station, departure_lat, departure_lon, departure_country,
           arrival_stop_id, arrival_station, arrival_lat, arrival_lon, arrival_country
    FROM measured WHERE distance_km > 0 AND distance_km >= 100
)"""

FILTERED_TRIPS_SQL = f"WITH {FILTERED_TRIPS_CTE} SELECT * FROM filtered_trips"

MART_CTE = f"""
{FILTERED_TRIPS_CTE},
trip_end_rows AS (
    SELECT departure_stop_id AS stop_id, departure_station AS station, departure_lat AS lat,
           departure_lon AS lon, departure_country AS country FROM filtered_trips
    UNION ALL
    SELECT arrival_stop_id, arrival_station, arrival_lat, arrival_lon, arrival_country FROM filtered_trips
),
keyed_ends AS (
    SELECT stop_id, trim(station) AS name_trim, lower(trim(station)) AS k_name, round(lat, 4) AS k_lat,
           round(lon, 4) AS k_lon, upper(trim(country)) AS k_country FROM trip_end_rows
),
station_pick AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k_name, k_lat, k_lon, k_country
        ORDER BY stop_id NULLS LAST, name_trim NULLS LAST) AS rn FROM keyed_ends) WHERE rn = 1
),
station AS (
    SELECT CAST(row_number() OVER (ORDER BY k_name NULLS FIRST, k_lat NULLS FIRST, k_lon NULLS FIRST,
               k_country NULLS FIRST) AS INTEGER) AS station_id,
           stop_id, name_trim AS station_name, k_lat AS latitude, k_lon AS longitude, k_country AS pays, k_name
    FROM station_pick
),
vehicule AS (
    SELECT CAST(row_number() OVER (ORDER BY type_transport NULLS FIRST, specificite NULLS FIRST,
               train_type NULLS FIRST) AS INTEGER) AS vehicule_id, *
    FROM (SELECT DISTINCT transport_type AS type_transport, substr(specificite, 1, 256) AS specificite, train_type
          FROM filtered_trips)
),
trip_keys AS (
    SELECT v.vehicule_id, d.station_id AS d_id, a.station_id AS a_id, t.is_night, t.distance_km, t.co2_kg
    FROM filtered_trips t
    JOIN vehicule v ON t.transport_type IS NOT DISTINCT FROM v.type_transport
        AND substr(t.specificite, 1, 256) IS NOT DISTINCT FROM v.specificite
        AND t.train_type IS NOT DISTINCT FROM v.train_type
    JOIN station d ON lower(trim(t.departure_station)) IS NOT DISTINCT FROM d.k_name
        AND round(t.departure_lat, 4) IS NOT DISTINCT FROM d.latitude
        AND round(t.departure_lon, 4) IS NOT DISTINCT FROM d.longitude
        AND upper(trim(t.departure_country)) IS NOT DISTINCT FROM d.pays
    JOIN station a ON lower(trim(t.arrival_station)) IS NOT DISTINCT FROM a.k_name
        AND round(t.arrival_lat, 4) IS NOT DISTINCT FROM a.latitude
        AND round(t.arrival_lon, 4) IS NOT DISTINCT FROM a.longitude
        AND upper(trim(t.arrival_country)) IS NOT DISTINCT FROM a.pays
),
trajet AS (
    SELECT CAST(row_number() OVER (ORDER BY vehicule_id, departure_station_id, arrival_station_id) AS BIGINT)
               AS trajet_id, vehicule_id, m.n AS is_night, departure_station_id, arrival_station_id,
           m.d AS distance_km, m.c AS co2_kg
    FROM (SELECT vehicule_id, least(d_id, a_id) AS departure_station_id, greatest(d_id, a_id) AS arrival_station_id,
                 min(struct_pack(n := is_night, d := distance_km, c := co2_kg)) AS m
          FROM trip_keys GROUP BY ALL)
),
trips_enriched AS (
    SELECT t.*, v.type_transport, v.specificite, v.train_type,
           d.station_name AS departure_station, d.pays AS departure_country,
           a.station_name AS arrival_station, a.pays AS arrival_country
    FROM trajet t LEFT JOIN vehicule v USING (vehicule_id)
    LEFT JOIN station d ON t.departure_station_id = d.station_id
    LEFT JOIN station a ON t.arrival_station_id = a.station_id
)"""

STATION_TABLE_SQL = f"WITH {MART_CTE} SELECT station_id, stop_id, station_name, latitude, longitude, pays FROM station"
VEHICLE_TABLE_SQL = f"WITH {MART_CTE} SELECT * FROM vehicule"
TRIP_FACT_SQL = f"WITH {MART_CTE} SELECT * FROM trajet"

COUNTRY_COVERAGE_SQL = f"""WITH {MART_CTE},
trip_countries AS (
    SELECT DISTINCT trajet_id, c AS country FROM (
        SELECT trajet_id, departure_country AS c FROM trips_enriched
        UNION ALL SELECT trajet_id, arrival_country FROM trips_enriched) WHERE c IS NOT NULL
)
SELECT country, count(*) AS trips FROM trip_countries GROUP BY country ORDER BY trips DESC, country"""

MART_TOTALS_SQL = f"""WITH {MART_CTE}
SELECT (SELECT count(*) FROM trajet) AS trips, (SELECT count(*) FROM vehicule) AS vehicles,
       (SELECT count(*) FROM station) AS stations,
       (SELECT count(*) FROM trajet WHERE is_night) AS night_trips"""

LIST_VEHICLES_SQL = f"WITH {MART_CTE} SELECT * FROM vehicule ORDER BY vehicule_id LIMIT 5000"

LIST_STATIONS_SQL = f"""WITH {MART_CTE}
SELECT station_id, stop_id, station_name, latitude, longitude, pays FROM station
ORDER BY station_name NULLS LAST, station_id LIMIT 5000"""

LIST_OPERATORS_SQL = f"""WITH {MART_CTE}
SELECT CASE WHEN nullif(trim(specificite), '') IS NOT NULL THEN specificite ELSE type_transport END AS operator,
       type_transport, coalesce(bool_or(train_type = 105), false) AS is_night, count(*) AS n_vehicles
FROM vehicule GROUP BY ALL ORDER BY operator, type_transport"""

COVERAGE_STATS_SQL = f"""WITH {MART_CTE},
flags AS (
    SELECT coalesce(is_night, false) AS night,
           coalesce(upper(departure_country) <> upper(arrival_country), false) AS cross_border
    FROM trips_enriched
)
SELECT count(*) AS total, count(*) FILTER (WHERE night) AS night, count(*) FILTER (WHERE cross_border) AS cross_border,
       coalesce(round(count(*) FILTER (WHERE night) / nullif(count(*), 0), 4), 0) AS night_ratio,
       coalesce(round(count(*) FILTER (WHERE cross_border) / nullif(count(*), 0), 4), 0) AS cross_border_ratio
FROM flags"""
