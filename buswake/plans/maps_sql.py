"""DuckDB SQL equivalents of the plans in `buswake.plans.maps`."""

from buswake.plans.shared_sql import distance_sql

_MAP_WEEK = "tstamp::DATE BETWEEN DATE '2023-01-15' AND DATE '2023-01-21'"
_EVENING_RUSH = "strftime(tstamp, '%H%M%S') BETWEEN '160000' AND '180000'"
_DOWNTOWN = "latitude BETWEEN 45.50 AND 45.52 AND longitude BETWEEN -122.69 AND -122.67"
_NEAR_POINT = f"""abs(latitude) <= 90 AND abs(longitude) <= 180
    AND {distance_sql("latitude", "longitude", "45.508537", "-122.649434")} <= 1000"""
_WEEKDAY_TRIP = "trip_id IN (SELECT trip_id FROM stored_trip WHERE service_key = 'W')"

CALENDAR_FILTER = f"SELECT * FROM stored_breadcrumb WHERE {_MAP_WEEK}"
TIME_OF_DAY_FILTER = f"SELECT * FROM stored_breadcrumb WHERE {_EVENING_RUSH}"
BBOX_FILTER = f"SELECT * FROM stored_breadcrumb WHERE {_DOWNTOWN}"
RADIUS_FILTER = f"SELECT * FROM stored_breadcrumb WHERE {_NEAR_POINT}"

TRIP_TRACE = "SELECT tstamp, longitude, latitude, speed FROM stored_breadcrumb WHERE trip_id = 234279603"

ROUTE_TRIP_WINDOW = f"""
SELECT tstamp, longitude, latitude, speed FROM ({TIME_OF_DAY_FILTER})
WHERE trip_id = (SELECT trip_id FROM stored_trip WHERE trip_id = 235074028 AND route_id = 20)"""

TRIPS_THROUGH_ZONE = f"""
SELECT * FROM stored_breadcrumb
WHERE tstamp BETWEEN TIMESTAMP '2023-01-09 09:00:00' AND TIMESTAMP '2023-01-09 11:00:00' AND {_WEEKDAY_TRIP}
QUALIFY bool_or(latitude BETWEEN 45.5095 AND 45.5115 AND longitude BETWEEN -122.6850 AND -122.6820)
    OVER (PARTITION BY trip_id)"""

PINGS_NEAR_POINT = f"{RADIUS_FILTER} AND tstamp >= DATE '2023-01-10' AND tstamp < TIMESTAMP '2023-01-10 11:00:00'"

WEATHER_LABELLED_PINGS = """
SELECT * EXCLUDE (day) FROM stored_breadcrumb
JOIN (VALUES (DATE '2023-01-12', 'rainy'), (DATE '2023-01-19', 'non-rainy')) days(day, weather)
    ON tstamp BETWEEN day + INTERVAL 10 HOUR AND day + INTERVAL 13 HOUR"""

WEATHER_DAY_PINGS = (
    f"SELECT latitude, longitude, speed, weather FROM ({WEATHER_LABELLED_PINGS})"
)

ZONE_BY_SERVICE_KEY = f"""
SELECT pings.*, service_key FROM ({CALENDAR_FILTER} AND {_DOWNTOWN}) pings JOIN stored_trip USING (trip_id)
WHERE strftime(tstamp, '%H%M%S') BETWEEN '070000' AND '090000' AND service_key IN ('W', 'S', 'U')"""

WEEKDAY_RUSH_HOUR = (
    f"{TIME_OF_DAY_FILTER} AND tstamp >= DATE '2023-01-09' AND {_WEEKDAY_TRIP}"
)

SPEED_BANDS = """
SELECT *, CASE WHEN speed >= 25 THEN 'green' WHEN speed >= 15 THEN 'yellow' WHEN speed >= 10 THEN 'orange'
               ELSE 'red' END AS speed_band
FROM stored_breadcrumb"""

BUILD_MAP_LAYERS = f"""
SELECT layer, round(longitude, 6) AS longitude, round(latitude, 6) AS latitude, trunc(speed)::BIGINT AS speed,
       tstamp::VARCHAR AS tstamp, trip_id::VARCHAR AS trip_id, service_key, weather
FROM (SELECT 1 AS layer, * EXCLUDE (tstamp) FROM ({TRIP_TRACE})
      UNION ALL BY NAME SELECT 2 AS layer, * EXCLUDE (tstamp) FROM ({ROUTE_TRIP_WINDOW})
      UNION ALL BY NAME SELECT 3 AS layer, * FROM ({TRIPS_THROUGH_ZONE})
      UNION ALL BY NAME SELECT 4 AS layer, * FROM ({PINGS_NEAR_POINT})
      UNION ALL BY NAME SELECT 5 AS layer, * FROM ({WEATHER_DAY_PINGS})
      UNION ALL BY NAME SELECT 6 AS layer, * FROM ({ZONE_BY_SERVICE_KEY})
      UNION ALL BY NAME SELECT 7 AS layer, * FROM ({WEEKDAY_RUSH_HOUR}))"""

MAP_LAYER_MANIFEST = f"""
WITH features AS (SELECT *, IF(layer = 3, trip_id::BIGINT, 0) AS trip_order FROM ({BUILD_MAP_LAYERS}))
SELECT layer::INTEGER AS layer, 'data' || layer AS layer_name, count(speed) AS features,
       coalesce(sum(speed), 0)::BIGINT AS speed_sum, min(longitude) AS min_longitude, min(latitude) AS min_latitude,
       max(longitude) AS max_longitude, max(latitude) AS max_latitude,
       first(tstamp ORDER BY trip_order, tstamp) FILTER (layer IN (3, 6, 7)) AS first_tstamp,
       last(tstamp ORDER BY trip_order, tstamp) FILTER (layer IN (3, 6, 7)) AS last_tstamp
FROM range(1, 8) AS layers(layer) LEFT JOIN features USING (layer) GROUP BY layers.layer"""

COHORT_SPLIT = f"""
SELECT weather, count(*) AS pings, count(DISTINCT trip_id) AS trips, min(tstamp) AS first_tstamp,
       max(tstamp) AS last_tstamp
FROM ({WEATHER_LABELLED_PINGS}) GROUP BY weather"""

TSV_EXPORT = """
SELECT tstamp::VARCHAR AS tstamp, latitude, longitude, speed, trip_id, direction, service_key
FROM stored_breadcrumb JOIN stored_trip USING (trip_id)"""
