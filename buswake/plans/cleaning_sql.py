"""DuckDB reference queries for the plans in `buswake.plans.cleaning`."""

from buswake.plans.shared_sql import CLEANED_RAW_CTES, DAY_TYPE, RAW_CTE, SERVICE_DATE

PARSE_SERVICE_DATE = (
    f"SELECT ingest_seq, opd_date, {SERVICE_DATE} AS parsed_date FROM raw_breadcrumb"
)

FILL_SERVICE_DATE = (
    f"WITH {CLEANED_RAW_CTES} SELECT ingest_seq, parsed_date, service_date FROM dated"
)

FILL_SERVICE_DATE_BY_TRIP = f"""
WITH candidates AS (
    SELECT *, last_value(own IGNORE NULLS) OVER (PARTITION BY trip_id, loner ORDER BY ingest_seq) AS earlier,
           last_value(own IGNORE NULLS) OVER (PARTITION BY trip_id, loner ORDER BY ingest_seq DESC) AS later
    FROM (SELECT ingest_seq, event_no_trip AS trip_id, {SERVICE_DATE} AS own,
                 CASE WHEN event_no_trip IS NULL THEN ingest_seq END AS loner
          FROM raw_breadcrumb))
SELECT ingest_seq, trip_id, coalesce(earlier, later) AS service_date,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN earlier IS NOT NULL THEN 'earlier'
            WHEN later IS NOT NULL THEN 'later' ELSE 'none' END AS origin
FROM candidates"""

EVENT_TIMESTAMP = f"WITH {CLEANED_RAW_CTES} SELECT ingest_seq, tstamp, {DAY_TYPE} AS service_key FROM timed"

SERVICE_KEY = f"""
WITH {CLEANED_RAW_CTES} SELECT service_date, {DAY_TYPE} AS service_key, count(*) AS pings FROM timed GROUP BY ALL"""

TRIP_SPEED = f"""
WITH {CLEANED_RAW_CTES}
SELECT ingest_seq, trip_id, tstamp, speed FROM measured WHERE trip_id IS NOT NULL AND tstamp IS NOT NULL"""

SPEED_LIMIT = f"{TRIP_SPEED} AND speed <= 80"

DROP_NULL_GPS = f"""
WITH {RAW_CTE} SELECT * EXCLUDE (arrival_ts, batch) FROM raw WHERE gps_latitude IS NOT NULL AND gps_longitude IS NOT NULL"""

BREADCRUMB_FACT = f"WITH {CLEANED_RAW_CTES} SELECT tstamp, latitude, longitude, speed, trip_id FROM kept"

TRIP_DIMENSION = f"WITH {CLEANED_RAW_CTES} SELECT * FROM placeholders"

DROPPED_PINGS = f"""
WITH {CLEANED_RAW_CTES} SELECT ingest_seq, reason, trip_id, tstamp, speed FROM cleaned WHERE reason IS NOT NULL"""

LOAD_AUDIT = f"""
WITH {CLEANED_RAW_CTES}
SELECT count(*) AS rows_in,
       count(*) FILTER (reason IN ('no_trip', 'no_timestamp')) AS rejected,
       count(*) FILTER (reason IN ('null_speed', 'too_fast')) AS removed_speed,
       count(*) FILTER (reason = 'null_gps') AS removed_gps,
       count(*) FILTER (reason = 'repeat') AS removed_repeats,
       (SELECT count(*) FROM kept) AS pings_staged,
       (SELECT count(*) FROM new_pings) AS pings_inserted,
       (SELECT count(*) FROM placeholders) AS trips_staged,
       (SELECT count(*) FROM placeholders ANTI JOIN stored_trip USING (trip_id)) AS trips_inserted
FROM cleaned"""

MERGE_CONFLICTS = f"""
WITH {CLEANED_RAW_CTES}
SELECT trip_id, tstamp, ingest_seq, kept.speed AS new_speed, old.speed AS stored_speed,
       kept.latitude <> old.latitude OR kept.longitude <> old.longitude AS moved
FROM kept JOIN stored_breadcrumb old USING (trip_id, tstamp)"""
