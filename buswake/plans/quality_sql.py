"""DuckDB SQL equivalents of the plans in `buswake.plans.quality`."""

from buswake.plans.shared_sql import (
    ARRIVAL_DATE,
    VIOLATION_COUNTS,
    RAW_CTE,
    SERVICE_DATE,
)


def _row_findings_sql(rule: str, field: str | None, violation_condition: str) -> str:
    return f"""
SELECT '{rule}' AS rule, event_no_trip AS trip_id, ingest_seq,
       {f"'{field}'" if field else "NULL"}::VARCHAR AS field, {field or "NULL"}::DOUBLE AS value
FROM raw_breadcrumb WHERE {violation_condition}"""


CHECK_ACT_TIME = _row_findings_sql(
    "act_time", "act_time", "act_time NOT BETWEEN 0 AND 97200"
)
CHECK_METERS = _row_findings_sql("meters", "meters", "meters < 0")
CHECK_HDOP = _row_findings_sql("hdop", "gps_hdop", "gps_hdop <= 0")
CHECK_ZERO_GPS = _row_findings_sql(
    "zero_gps", None, "gps_latitude = 0 AND gps_longitude = 0"
)

CHECK_REQUIRED_FIELDS = " UNION ALL ".join(
    f"""
SELECT {ARRIVAL_DATE} AS arrival_date, '{field}' AS field, count(*) AS pings,
       count(*) - count({field}) AS null_rows, count(*) > count({field}) AS flagged
FROM raw_breadcrumb GROUP BY arrival_date"""
    for field in ("event_no_trip", "vehicle_id", "act_time", "opd_date")
)

CHECK_MONOTONIC_METERS = f"""
WITH {RAW_CTE},
steps AS (
    SELECT *, lag(meters) OVER (PARTITION BY event_no_trip ORDER BY act_time NULLS LAST, ingest_seq) - meters AS fall
    FROM raw WHERE event_no_trip IS NOT NULL)
SELECT event_no_trip AS trip_id, count(*) AS pings, count(*) FILTER (fall > 0) AS falls,
       count(*) - count(meters) AS null_readings, max(fall) FILTER (fall > 0) AS largest_fall
FROM steps GROUP BY trip_id HAVING falls > 0 OR null_readings > 0"""

CHECK_VEHICLE_CONSISTENCY = """
SELECT event_no_trip AS trip_id, vehicle_id, count(*) AS pings, min(ingest_seq) AS first_seq,
       count(*) OVER (PARTITION BY event_no_trip) AS vehicles
FROM raw_breadcrumb WHERE event_no_trip IS NOT NULL AND vehicle_id IS NOT NULL
GROUP BY event_no_trip, vehicle_id QUALIFY vehicles > 1"""

VALIDATION_REPORT = " UNION ALL BY NAME ".join(
    [
        CHECK_ACT_TIME,
        CHECK_METERS,
        CHECK_HDOP,
        CHECK_ZERO_GPS,
        f"SELECT 'monotonic_meters' AS rule, trip_id FROM ({CHECK_MONOTONIC_METERS})",
        f"SELECT DISTINCT 'vehicle_consistency' AS rule, trip_id FROM ({CHECK_VEHICLE_CONSISTENCY})",
        f"SELECT DISTINCT 'required_field' AS rule, field FROM ({CHECK_REQUIRED_FIELDS}) WHERE flagged",
    ]
)

CHECK_TIME_UNIFORMITY = """
WITH bins AS (
    SELECT bin::INTEGER AS bin, count(act_time) AS pings
    FROM range(24) hours(bin)
    LEFT JOIN raw_breadcrumb ON act_time >= 3600 * bin AND act_time < 3600 * (bin + 1) + (bin = 23)::INTEGER
    GROUP BY bin)
SELECT *, avg(pings) OVER () AS mean_pings, stddev_pop(pings) OVER () AS stddev_pings,
       stddev_pings > 0.2 * mean_pings AS skewed
FROM bins"""

CHECK_TRIP_TRANSITIONS = " UNION ALL ".join(
    f"""
SELECT '{ordering}' AS ordering, count(*) FILTER (trip IS DISTINCT FROM trip_before) AS runs,
       count(DISTINCT trip) AS trips, runs <> trips AS flagged
FROM (SELECT {trip_col} AS trip, lag({trip_col}) OVER (ORDER BY {order_by}) AS trip_before
      FROM {table} WHERE {trip_col} IS NOT NULL)"""
    for ordering, table, trip_col, order_by in (
        ("time", "stored_breadcrumb", "trip_id", "tstamp, trip_id"),
        ("arrival", "raw_breadcrumb", "event_no_trip", "ingest_seq"),
    )
)

VEHICLE_FAULT_COUNTS = f"""
WITH {RAW_CTE}
SELECT vehicle_id, {VIOLATION_COUNTS},
       count(*) FILTER (gps_latitude IS NULL OR gps_longitude IS NULL) AS null_gps,
       count(*) FILTER (event_no_trip IS NULL OR vehicle_id IS NULL OR act_time IS NULL OR opd_date IS NULL
                        OR act_time NOT BETWEEN 0 AND 97200 OR meters < 0 OR gps_hdop <= 0
                        OR (gps_latitude = 0 AND gps_longitude = 0) OR gps_latitude IS NULL OR gps_longitude IS NULL)
           / count(*) AS faulty_share
FROM raw GROUP BY vehicle_id"""

REPEATED_PINGS = f"""
WITH {RAW_CTE}
SELECT event_no_trip AS trip_id, vehicle_id, {SERVICE_DATE} AS service_date, act_time, count(*) AS deliveries,
       count(DISTINCT [meters, gps_latitude, gps_longitude, gps_hdop]) AS versions,
       min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq
FROM raw WHERE trip_id IS NOT NULL AND vehicle_id IS NOT NULL AND service_date IS NOT NULL AND act_time IS NOT NULL
GROUP BY ALL HAVING deliveries > 1"""

LATE_DELIVERIES = f"""
WITH days AS (
    SELECT {SERVICE_DATE} AS service_date, {ARRIVAL_DATE} AS arrival_date, count(*) AS pings,
           count(DISTINCT event_no_trip) AS trips
    FROM raw_breadcrumb WHERE service_date IS NOT NULL GROUP BY ALL)
SELECT service_date, arrival_date, (arrival_date - service_date)::INTEGER AS days_after, pings, trips,
       sum(pings) OVER (PARTITION BY service_date ORDER BY arrival_date)
           / sum(pings) OVER (PARTITION BY service_date) AS share_so_far
FROM days"""
