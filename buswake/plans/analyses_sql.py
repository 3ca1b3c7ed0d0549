"""DuckDB reference queries for the plans in `buswake.plans.analyses`."""

from buswake.plans.maps_sql import WEATHER_LABELLED_PINGS, WEEKDAY_RUSH_HOUR
from buswake.plans.shared_sql import HAS_GPS_FIX, WITHIN_BBOX, cell, distance_sql

_STEPS_CTE = """steps AS (
    SELECT *, lag(tstamp) OVER trip AS time_before, date_diff('second', lag(tstamp) OVER trip, tstamp) AS step_s,
           lag(latitude) OVER trip AS lat_before, lag(longitude) OVER trip AS lon_before,
           lag(speed) OVER trip AS speed_before
    FROM stored_breadcrumb WINDOW trip AS (PARTITION BY trip_id ORDER BY tstamp))"""

_ZONE_ENTRIES_CTE = f"""entries AS (
    SELECT zone_id, trip_id, min(tstamp) AS passed_at FROM stored_breadcrumb JOIN map_zone ON {WITHIN_BBOX} GROUP BY ALL)"""

TRIP_SUMMARY = f"""
WITH {_STEPS_CTE}
SELECT trip_id, route_id, vehicle_id, count(*) AS pings, min(tstamp) AS started, max(tstamp) AS ended,
       date_diff('second', min(tstamp), max(tstamp)) AS duration_s,
       coalesce(sum(speed * step_s) FILTER (speed > 0), 0) AS distance_m, max(speed) AS max_speed
FROM steps LEFT JOIN stored_trip USING (trip_id) GROUP BY ALL"""

TRIP_DWELLS = f"""
WITH {_STEPS_CTE},
numbered AS (
    SELECT *, count(*) FILTER ((speed_before = 0 AND step_s <= 180) IS NOT TRUE)
                  OVER (PARTITION BY trip_id ORDER BY tstamp) AS dwell_no
    FROM steps WHERE speed = 0)
SELECT trip_id, min(tstamp) AS started, max(tstamp) AS ended, date_diff('second', min(tstamp), max(tstamp)) AS dwell_s,
       count(*) AS pings, arg_min(latitude, tstamp) AS latitude, arg_min(longitude, tstamp) AS longitude
FROM numbered GROUP BY trip_id, dwell_no HAVING count(*) > 1"""

REPORTING_GAPS = f"""
WITH {_STEPS_CTE}
SELECT trip_id, time_before AS lost_at, tstamp AS back_at, step_s AS gap_s, lat_before AS latitude,
       lon_before AS longitude, vehicle_id
FROM steps LEFT JOIN stored_trip USING (trip_id) WHERE step_s > 180"""

GPS_JUMPS = f"""
WITH {_STEPS_CTE}
SELECT trip_id, tstamp, {distance_sql("latitude", "longitude", "lat_before", "lon_before")} AS distance_m,
       distance_m / step_s AS gps_speed, speed
FROM steps WHERE gps_speed > 80"""

ROUTE_HOUR_SPEEDS = """
SELECT route_id, direction, service_key, hour(tstamp)::INTEGER AS clock_hour, count(*) AS pings,
       count(DISTINCT trip_id) AS trips, avg(speed) AS mean_speed, median(speed) AS median_speed,
       avg((speed < 10)::INTEGER) AS red_share
FROM stored_breadcrumb JOIN stored_trip USING (trip_id) WHERE speed >= 0 GROUP BY ALL"""

WEATHER_SPEED_COMPARISON = f"""
SELECT route_id, count(*) FILTER (weather = 'rainy') AS rainy_pings, count(*) FILTER (weather <> 'rainy') AS dry_pings,
       avg(speed) FILTER (weather = 'rainy') AS rainy_speed, avg(speed) FILTER (weather <> 'rainy') AS dry_speed,
       rainy_speed / nullif(dry_speed, 0) AS speed_ratio
FROM ({WEATHER_LABELLED_PINGS}) JOIN stored_trip USING (trip_id) WHERE speed >= 0 GROUP BY route_id"""

RUSH_HOUR_BOTTLENECKS = f"""
WITH cells AS (
    SELECT route_id, {cell(500)}, count(*) AS pings, count(*) FILTER (speed < 4) AS slow_pings, avg(speed) AS mean_speed
    FROM ({WEEKDAY_RUSH_HOUR}) JOIN stored_trip USING (trip_id)
    WHERE speed >= 0 AND {HAS_GPS_FIX} AND route_id <> -1 GROUP BY ALL)
SELECT route_id,
       (row_number() OVER (PARTITION BY route_id ORDER BY slow_pings DESC, cell_row, cell_col))::INTEGER AS place,
       * EXCLUDE (route_id)
FROM cells WHERE slow_pings > 0 QUALIFY place <= 5"""

VEHICLE_LAYOVERS = """
WITH spans AS (
    SELECT trip_id, vehicle_id, min(tstamp)::DATE AS trip_date, min(tstamp) AS started, max(tstamp) AS ended
    FROM stored_breadcrumb JOIN stored_trip USING (trip_id) WHERE vehicle_id IS NOT NULL GROUP BY ALL)
SELECT trip_id, vehicle_id, trip_date, (row_number() OVER shift)::INTEGER AS trip_no, started, ended,
       lag(trip_id) OVER shift AS previous_trip_id, date_diff('second', lag(ended) OVER shift, started) AS layover_s
FROM spans WINDOW shift AS (PARTITION BY vehicle_id, trip_date ORDER BY started, trip_id)"""

FLEET_IN_SERVICE = """
SELECT route_id, time_bucket(INTERVAL 15 MINUTE, tstamp) AS slot_start, count(DISTINCT trip_id) AS trips,
       count(DISTINCT vehicle_id) AS vehicles, count(*) AS pings
FROM stored_breadcrumb JOIN stored_trip USING (trip_id) GROUP BY ALL"""

BUS_BUNCHING = f"""
WITH used AS (
    SELECT *, epoch(tstamp)::BIGINT AS moment FROM stored_breadcrumb JOIN stored_trip USING (trip_id)
    WHERE {HAS_GPS_FIX} AND direction IS NOT NULL AND route_id <> -1),
bunched AS (
    SELECT DISTINCT a.trip_id, a.tstamp, a.tstamp AS bunched_at
    FROM (SELECT *, unnest(range(moment - 30, moment + 31)) AS near_moment FROM used) a
    JOIN used b ON a.route_id = b.route_id AND a.direction = b.direction AND a.near_moment = b.moment
    WHERE a.trip_id <> b.trip_id AND {distance_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} <= 200)
SELECT trip_id, route_id, direction, count(*) AS pings, count(bunched_at) AS bunched_pings,
       min(bunched_at) AS first_bunched
FROM used LEFT JOIN bunched USING (trip_id, tstamp) GROUP BY ALL HAVING bunched_pings > 0"""

ZONE_TRAFFIC = f"""
SELECT zone_id, tstamp::DATE AS ping_date, service_key, count(*) AS pings, count(DISTINCT trip_id) AS trips,
       avg(speed) FILTER (speed >= 0) AS mean_speed
FROM stored_breadcrumb JOIN stored_trip USING (trip_id) JOIN map_zone ON {WITHIN_BBOX} GROUP BY ALL"""

PLACE_TRAFFIC = f"""
SELECT zone_id, trip_id, count(*) AS pings, min(tstamp) AS first_seen, max(tstamp) AS last_seen,
       min(metres) AS nearest_m
FROM (SELECT *, {distance_sql("latitude", "longitude", "center_lat", "center_lon")} AS metres
      FROM stored_breadcrumb, map_zone)
WHERE metres <= radius_m GROUP BY ALL"""

TRANSFER_WAITS = f"""
WITH calls AS (FROM ({PLACE_TRAFFIC}) JOIN stored_trip USING (trip_id) WHERE route_id <> -1 AND direction IS NOT NULL),
waits AS (
    SELECT zone_id, a.trip_id, a.route_id AS from_route, a.direction AS from_direction, b.route_id AS to_route,
           b.direction AS to_direction,
           min(date_diff('second', a.first_seen, b.last_seen))
               FILTER (b.last_seen BETWEEN a.first_seen AND a.first_seen + INTERVAL 1 HOUR) AS wait
    FROM calls a JOIN calls b USING (zone_id) WHERE a.route_id <> b.route_id GROUP BY ALL)
SELECT zone_id, from_route, from_direction, to_route, to_direction, count(*) AS arrivals, count(wait) AS connections,
       median(wait::DOUBLE) AS median_wait_s
FROM waits GROUP BY ALL"""

ZONE_VISITS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER trip AS ping_no, lead(tstamp) OVER trip AS time_after
    FROM stored_breadcrumb WHERE {HAS_GPS_FIX} WINDOW trip AS (PARTITION BY trip_id ORDER BY tstamp)),
inside AS (
    SELECT *, ping_no - row_number() OVER (PARTITION BY zone_id, trip_id ORDER BY tstamp) AS visit
    FROM numbered JOIN map_zone ON {WITHIN_BBOX})
SELECT zone_id, trip_id, min(tstamp) AS entered, max(tstamp) AS last_inside, count(*) AS pings,
       last(time_after ORDER BY tstamp) AS left_at
FROM inside GROUP BY zone_id, trip_id, visit"""

ZONE_HEADWAYS = f"""
WITH {_ZONE_ENTRIES_CTE}
SELECT zone_id, trip_id, route_id, direction, passed_at, lag(trip_id) OVER line AS previous_trip_id,
       date_diff('second', lag(passed_at) OVER line, passed_at) AS headway_s
FROM entries JOIN stored_trip USING (trip_id) WHERE direction IS NOT NULL AND route_id <> -1
WINDOW line AS (PARTITION BY zone_id, route_id, direction, passed_at::DATE ORDER BY passed_at, trip_id)"""

ZONE_WAITING_TIMES = f"""
SELECT zone_id, route_id, direction, count(*) AS headways, avg(headway_s) AS mean_headway_s,
       max(headway_s) AS longest_headway_s,
       mean_headway_s / 2 + var_pop(headway_s) / nullif(2 * mean_headway_s, 0) AS mean_wait_s,
       var_pop(headway_s) / nullif(2 * mean_headway_s, 0) AS excess_wait_s
FROM ({ZONE_HEADWAYS}) WHERE headway_s IS NOT NULL GROUP BY zone_id, route_id, direction"""

ZONE_TRAVEL_TIMES = f"""
WITH {_ZONE_ENTRIES_CTE},
legs AS (
    SELECT a.zone_id AS from_zone, b.zone_id AS to_zone, date_diff('second', a.passed_at, b.passed_at) AS taken
    FROM entries a JOIN entries b ON a.trip_id = b.trip_id AND a.passed_at < b.passed_at)
SELECT from_zone, to_zone, count(*) AS trips, min(taken) AS min_s, median(taken::DOUBLE) AS median_s,
       max(taken) AS max_s
FROM legs GROUP BY ALL"""

SPEED_GRID = f"""
SELECT cells_per_degree, {cell("cells_per_degree")}, count(*) AS pings, avg(speed) AS mean_speed,
       count(*) FILTER (speed < 10) AS red, count(*) FILTER (speed >= 10 AND speed < 15) AS orange,
       count(*) FILTER (speed >= 15 AND speed < 25) AS yellow, count(*) FILTER (speed >= 25) AS green
FROM stored_breadcrumb, (VALUES (100), (500), (2500)) levels(cells_per_degree)
WHERE speed >= 0 AND {HAS_GPS_FIX} GROUP BY ALL"""

CONGESTION_REGIONS = f"""
WITH RECURSIVE slow AS (
    SELECT {cell(500)}, count(*) AS pings FROM stored_breadcrumb WHERE speed >= 0 AND {HAS_GPS_FIX}
    GROUP BY ALL HAVING count(*) >= 5 AND 4 * count(*) FILTER (speed < 10) > 3 * count(*)),
touching AS (
    SELECT [a.cell_row, a.cell_col] AS here, [b.cell_row, b.cell_col] AS there
    FROM slow a JOIN slow b ON abs(a.cell_row - b.cell_row) <= 1 AND abs(a.cell_col - b.cell_col) <= 1),
reached(source, target) AS (
    FROM touching UNION SELECT source, there FROM reached JOIN touching ON here = target)
SELECT cell_row, cell_col, pings, min(target)[1] AS region_row, min(target)[2] AS region_col, count(*) AS region_cells
FROM slow JOIN reached ON source = [cell_row, cell_col] GROUP BY ALL"""

TRAVEL_TIME_REACH = f"""
WITH RECURSIVE placed AS (
    SELECT trip_id, tstamp, [cell_row, cell_col] AS here
    FROM (SELECT *, {cell(200)} FROM stored_breadcrumb WHERE {HAS_GPS_FIX})),
stays AS (FROM placed QUALIFY here IS DISTINCT FROM lag(here) OVER (PARTITION BY trip_id ORDER BY tstamp)),
moves AS (
    SELECT here, lead(here) OVER trip AS there, date_diff('second', tstamp, lead(tstamp) OVER trip) AS taken
    FROM stays WINDOW trip AS (PARTITION BY trip_id ORDER BY tstamp)),
costs AS (
    SELECT here, there, quantile_disc(taken, 0.5) AS taken FROM moves
    WHERE abs(here[1] - there[1]) <= 1 AND abs(here[2] - there[2]) <= 1 GROUP BY ALL),
best(place, path) USING KEY (place) AS (
    SELECT [floor(45.511212e0 * 200), floor(-122.683083e0 * 200)]::BIGINT[], [0, 0]::BIGINT[]
    UNION ALL
    SELECT there, min([best.path[1] + taken, best.path[2] + 1])
    FROM best JOIN costs ON here = best.place LEFT JOIN recurring.best known ON known.place = there
    WHERE known.path IS NULL OR [best.path[1] + taken, best.path[2] + 1] < known.path GROUP BY there)
SELECT place[1] AS cell_row, place[2] AS cell_col, path[1] AS travel_s, path[2]::INTEGER AS links FROM best"""
