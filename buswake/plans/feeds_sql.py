"""DuckDB SQL equivalents of the plans in `buswake.plans.feeds`."""

from buswake.plans.shared_sql import (
    ELEMENTS_CTES,
    IS_JSON_ARRAY,
    ROSTER_CTE,
    ROSTER_ID,
    SECTIONS_CTES,
    ping_decoding_ctes,
    stop_decoding_ctes,
)

_RESPONSES_CTE = """answers AS (
    SELECT DISTINCT 'breadcrumb' AS feed, * FROM breadcrumb_response
    UNION ALL SELECT DISTINCT 'stop' AS feed, * FROM stop_page)"""

FLEET_ROSTER = f"""
SELECT line_no, {ROSTER_ID} AS vehicle_id, count(*) OVER (PARTITION BY {ROSTER_ID}) AS times_listed FROM roster_line"""

FETCH_BY_VEHICLE = f"""
WITH {ROSTER_CTE}, {_RESPONSES_CTE},
requests AS (FROM (SELECT DISTINCT feed, run_date FROM answers), roster),
latest AS (FROM answers QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY feed, run_date, vehicle_id))
SELECT feed, run_date, vehicle_id,
       CASE WHEN fetch_id IS NULL THEN 'missing' WHEN fetch_error IS NOT NULL THEN 'failed' ELSE 'ok' END AS status,
       fetch_id, fetch_error, CASE WHEN status = 'ok' THEN coalesce(strlen(body), 0) END AS body_bytes
FROM requests LEFT JOIN latest USING (feed, run_date, vehicle_id)"""

FETCH_FAILURES = f"""
WITH {_RESPONSES_CTE},
judged AS (
    SELECT feed, fetch_id, run_date, vehicle_id,
           CASE WHEN fetch_error IS NOT NULL THEN 'fetch'
                WHEN feed = 'breadcrumb' AND NOT {IS_JSON_ARRAY} THEN 'parse' END AS reason
    FROM answers)
SELECT *, EXISTS (FROM judged later
                  WHERE later.feed = failed.feed AND later.run_date = failed.run_date
                    AND later.vehicle_id = failed.vehicle_id AND later.fetch_id > failed.fetch_id
                    AND later.reason IS NULL) AS recovered
FROM judged failed WHERE reason IS NOT NULL"""

STOP_PAGE_SECTIONS = f"WITH {SECTIONS_CTES} SELECT fetch_id, section_no, trip_id, data_rows, outcome FROM sections"

STOP_FIRST_ROW = f"""
WITH {SECTIONS_CTES} SELECT fetch_id, section_no, trip_id, width, payload FROM sections WHERE outcome = 'ok'"""

PUBLISH_STOP_EVENTS = f"""
WITH {ROSTER_CTE}, {SECTIONS_CTES}
SELECT fetch_id, section_no, run_date, vehicle_id, payload FROM sections JOIN roster USING (vehicle_id)
WHERE outcome = 'ok'"""

BREADCRUMB_DECODE = f"WITH {ping_decoding_ctes('breadcrumb_message')} SELECT * EXCLUDE (arrival_ts) FROM decoded"

STOP_EVENT_DECODE = f"""
WITH {stop_decoding_ctes("stop_message")}
SELECT ingest_seq,
       CASE WHEN payload IS NULL OR len(cells) < 7 THEN 'too_few_cells'
            WHEN trip_id IS NULL THEN 'bad_trip_id' END AS reject_reason,
       trip_id, vehicle_number, route_number, service_key, direction
FROM stop_cells LEFT JOIN stops USING (ingest_seq)"""

MESSAGE_COUNTS = f"""
WITH {ROSTER_CTE},
feeds(feed) AS (VALUES ('breadcrumb'), ('stop')),
sent AS (
    SELECT 'breadcrumb' AS sent_on, vehicle_id::VARCHAR AS sender FROM raw_breadcrumb
    UNION ALL SELECT 'stop', split_part(payload, chr(9), 1) FROM stop_message)
SELECT feed, 'vehicle' AS scope, vehicle_id,
       (SELECT count(*) FROM sent WHERE sent_on = feed AND sender = vehicle_id) AS messages
FROM feeds, roster
UNION ALL
SELECT feed, 'unlisted', NULL,
       (SELECT count(*) FROM sent ANTI JOIN roster ON sender = vehicle_id WHERE sent_on = feed)
FROM feeds
UNION ALL
SELECT feed, 'total', NULL, (SELECT count(*) FROM sent WHERE sent_on = feed) FROM feeds"""

RETRY_FAILED_FETCHES = f"""
WITH {ROSTER_CTE}, {_RESPONSES_CTE}, {ELEMENTS_CTES}, {SECTIONS_CTES},
tries AS (
    SELECT feed, run_date, vehicle_id, fetch_id,
           row_number() OVER (PARTITION BY feed, run_date, vehicle_id ORDER BY fetch_id) - 1 AS retry,
           CASE WHEN fetch_error IS NOT NULL THEN 'fetch'
                WHEN feed = 'breadcrumb' AND NOT {IS_JSON_ARRAY} THEN 'parse' ELSE 'ok' END AS outcome
    FROM answers),
requests AS (
    SELECT feed, run_date, vehicle_id, coalesce(min(outcome) FILTER (retry = 0), 'missing') AS first_outcome,
           coalesce(min(retry) FILTER (outcome = 'ok'), greatest(count(retry), 1))::INTEGER AS retries,
           count(*) FILTER (outcome = 'ok') > 0 AS recovered, min(fetch_id) FILTER (outcome = 'ok') AS fetch_id
    FROM (FROM (SELECT DISTINCT feed, run_date FROM answers), roster) LEFT JOIN tries USING (feed, run_date, vehicle_id)
    GROUP BY feed, run_date, vehicle_id),
published AS (
    SELECT 'breadcrumb' AS topic, fetch_id AS answer FROM elements
    UNION ALL SELECT 'stop', fetch_id FROM sections WHERE outcome = 'ok')
SELECT *, (SELECT count(*) FROM published WHERE topic = feed AND answer = fetch_id) AS messages
FROM requests WHERE first_outcome <> 'ok'"""
