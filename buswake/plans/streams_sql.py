"""DuckDB reference queries for the final results of the plans in `buswake.plans.streams`."""

from buswake.plans.shared_sql import (
    ARRIVAL_DATE,
    VIOLATION_COUNTS,
    HAS_GPS_FIX,
    WITHIN_BBOX,
    RAW_CTE,
    SERVICE_DATE,
    cleaning_ctes,
    ping_decoding_ctes,
    stop_decoding_ctes,
    enriched_trips_sql,
)

_BOTH_FEEDS = "(SELECT 'breadcrumb' AS feed, * FROM breadcrumb_message UNION ALL SELECT 'stop', * FROM stop_message)"

_POSITIONS = f"""{RAW_CTE},
positions AS (
    SELECT vehicle_id, {SERVICE_DATE} + to_seconds(act_time) AS tstamp, ingest_seq, event_no_trip AS trip_id,
           gps_latitude AS latitude, gps_longitude AS longitude
    FROM (SELECT * REPLACE (CASE WHEN act_time BETWEEN 0 AND 97200 THEN act_time END AS act_time) FROM raw)
    WHERE year(tstamp) <= 9999 AND latitude IS NOT NULL AND longitude IS NOT NULL)"""


def _sessionise_sql(source: str, key: str) -> str:
    """Return a subquery that sessionises ``source`` by ``key``, adding the session number as ``batch``."""
    return f"""(
    SELECT *, count(*) FILTER (pause > INTERVAL 180 SECOND) OVER (PARTITION BY {key} ORDER BY arrival_ts) AS batch
    FROM (SELECT *, arrival_ts - lag(arrival_ts) OVER (PARTITION BY {key} ORDER BY arrival_ts) AS pause
          FROM {source}))"""


STREAM_BREADCRUMBS = f"""
WITH {ping_decoding_ctes("breadcrumb_message")}, {cleaning_ctes(_sessionise_sql("decoded WHERE accepted", "accepted"))}
SELECT * FROM stored_breadcrumb UNION ALL FROM new_pings"""

STREAM_STOP_EVENTS = f"WITH {stop_decoding_ctes('stop_message')} {enriched_trips_sql('stored_trip', 'merged_stops')}"

STREAM_IDLE_SESSIONS = f"""
SELECT event_no_trip AS trip_id, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival, count(*) AS pings,
       min(ingest_seq) AS first_seq
FROM {_sessionise_sql("raw_breadcrumb WHERE event_no_trip IS NOT NULL", "event_no_trip")} GROUP BY trip_id, batch"""

STREAM_IDLE_FLUSHES = f"""
SELECT feed, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival, count(*) AS messages,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM {_sessionise_sql(_BOTH_FEEDS, "feed")} GROUP BY feed, batch"""

STREAM_MESSAGE_COUNTS = f"""
SELECT feed, count(*) AS messages, max(arrival_ts) AS last_arrival FROM {_BOTH_FEEDS} GROUP BY feed"""

STREAM_VALIDATION_COUNTS = f"""
SELECT date_trunc('minute', arrival_ts) AS window_start, {VIOLATION_COUNTS} FROM raw_breadcrumb GROUP BY window_start"""

STREAM_FIRST_DELIVERIES = f"""
SELECT * FROM breadcrumb_message WHERE payload IS NOT NULL
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY payload, {ARRIVAL_DATE})"""

STREAM_TRIP_MATCHING = f"""
WITH {stop_decoding_ctes("stop_message")},
seen AS (
    SELECT event_no_trip AS trip_id, count(*) AS pings, min(arrival_ts) AS first_ping_arrival
    FROM raw_breadcrumb WHERE event_no_trip IS NOT NULL GROUP BY ALL)
SELECT seen.*, route_number, service_key, direction, arrival_ts AS stop_arrival
FROM seen LEFT JOIN first_stops USING (trip_id)"""

STREAM_LAST_POSITIONS = f"""
WITH {_POSITIONS}
SELECT * FROM positions WHERE vehicle_id IS NOT NULL AND {HAS_GPS_FIX}
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY tstamp DESC, ingest_seq) = 1"""

STREAM_ZONE_COUNTS = f"""
WITH {_POSITIONS}
SELECT zone_id, time_bucket(INTERVAL 15 MINUTE, tstamp) AS window_start, count(*) AS pings
FROM positions JOIN map_zone ON {WITHIN_BBOX} GROUP BY ALL"""
