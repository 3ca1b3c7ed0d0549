"""DuckDB SQL equivalents of the plans in `buswake.plans.loads`."""

from buswake.plans.shared_sql import (
    CLEANED_RAW_CTES,
    ELEMENTS_CTES,
    ROSTER_CTE,
    SECTIONS_CTES,
    cleaning_ctes,
    ping_decoding_ctes,
    stop_decoding_ctes,
    enriched_trips_sql,
)

TABLE_LOAD = """
SELECT 'breadcrumb' AS table_name, tstamp::DATE AS ping_date, count(*) AS row_count, count(DISTINCT trip_id) AS trips,
       4 * count(*) - count(latitude) - count(longitude) - count(speed) - count(trip_id) AS null_cells,
       min(tstamp) AS first_tstamp, max(tstamp) AS last_tstamp
FROM stored_breadcrumb GROUP BY ping_date
UNION ALL
SELECT 'trip', NULL, count(*), count(DISTINCT trip_id),
       4 * count(*) - count(route_id) - count(vehicle_id) - count(service_key) - count(direction), NULL, NULL
FROM stored_trip
UNION ALL
SELECT 'stop_event', NULL, count(*), count(DISTINCT trip_id),
       4 * count(*) - count(vehicle_number) - count(route_number) - count(service_key) - count(direction), NULL, NULL
FROM stored_stop_event"""

LOAD_BREADCRUMBS = (
    f"WITH {CLEANED_RAW_CTES} SELECT * FROM stored_breadcrumb UNION ALL FROM new_pings"
)

LOAD_STOP_EVENTS = (
    f"WITH {stop_decoding_ctes('stop_message')} SELECT * FROM merged_stops"
)

DAILY_FEED_RUN = f"""
WITH {ROSTER_CTE}, {ELEMENTS_CTES}, {SECTIONS_CTES},
ping_topic AS (
    SELECT run_date AS batch, row_number() OVER (ORDER BY fetch_id, element_no) AS ingest_seq, payload
    FROM elements JOIN roster USING (vehicle_id)),
stop_topic AS (
    SELECT row_number() OVER (ORDER BY run_date, fetch_id, section_no) AS ingest_seq, payload
    FROM sections JOIN roster USING (vehicle_id) WHERE outcome = 'ok'),
{ping_decoding_ctes("ping_topic")}, {cleaning_ctes("decoded WHERE accepted")}, {stop_decoding_ctes("stop_topic")},
all_pings AS (FROM stored_breadcrumb UNION ALL FROM new_pings)
SELECT *, (SELECT count(*) FROM all_pings WHERE all_pings.trip_id = trips.trip_id) AS pings
FROM ({enriched_trips_sql("merged_trips", "merged_stops")}) trips"""

REFRESH_SERVICE_REPORT = f"""
WITH {CLEANED_RAW_CTES}, {stop_decoding_ctes("stop_message")},
moves AS (
    SELECT *, tstamp::DATE AS ping_date,
           lag(tstamp, 1, tstamp) OVER (PARTITION BY trip_id, ping_date ORDER BY tstamp) AS earlier,
           date_diff('second', earlier, tstamp) AS s
    FROM (FROM stored_breadcrumb UNION ALL FROM new_pings)),
report AS (
    SELECT route_id, ping_date, count(*) AS pings, count(DISTINCT trip_id) AS trips, sum(s)::BIGINT AS service_s,
           sum(s * greatest(speed, 0)) AS distance_m
    FROM moves JOIN ({enriched_trips_sql("merged_trips", "merged_stops")}) USING (trip_id) GROUP BY ALL)
SELECT *, (SELECT count(*) FROM stored_breadcrumb JOIN stored_trip t USING (trip_id)
           WHERE t.route_id IS NOT DISTINCT FROM report.route_id AND tstamp::DATE = ping_date) AS pings_before
FROM report"""

MERGE_NEW_TRIPS = f"WITH {CLEANED_RAW_CTES} SELECT * FROM merged_trips"

MERGE_NEW_BREADCRUMBS = f"WITH {CLEANED_RAW_CTES} SELECT * FROM new_pings"

MERGE_NEW_STOP_EVENTS = (
    f"WITH {stop_decoding_ctes('stop_message')} SELECT * FROM new_stops"
)

ENRICH_TRIPS = enriched_trips_sql("stored_trip", "stored_stop_event")

PINGS_WITH_KNOWN_TRIP = (
    "SELECT * FROM stored_breadcrumb SEMI JOIN stored_trip USING (trip_id)"
)

PINGS_WITH_TRIP = "SELECT * FROM stored_breadcrumb JOIN stored_trip USING (trip_id)"

FEED_RECONCILIATION = """
WITH ids AS (
    SELECT trip_id FROM stored_trip UNION SELECT trip_id FROM stored_stop_event
    UNION SELECT trip_id FROM stored_breadcrumb)
SELECT ids.trip_id,
       CASE WHEN t.trip_id IS NULL THEN 'no_trip' WHEN e.trip_id IS NULL THEN 'no_stop_event'
            WHEN vehicle_id <> vehicle_number THEN 'vehicle_mismatch'
            WHEN route_id IS DISTINCT FROM route_number OR t.service_key IS DISTINCT FROM e.service_key
                 OR t.direction IS DISTINCT FROM e.direction::VARCHAR THEN 'stale'
            ELSE 'ok' END AS status,
       (SELECT count(*) FROM stored_breadcrumb b WHERE b.trip_id = ids.trip_id) AS pings, vehicle_id, vehicle_number
FROM ids LEFT JOIN stored_trip t ON t.trip_id = ids.trip_id LEFT JOIN stored_stop_event e ON e.trip_id = ids.trip_id"""
