"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL favours simplicity, using whole-table windows and nested loops, and shares no code with the
Spark jobs, so it serves as an independent reference implementation.
"""

SERVICE_DATE = """CASE WHEN regexp_matches(opd_date, '^[0-9]{1,2}[A-Za-z]{3}[0-9]{4}:')
                            AND NOT split_part(opd_date, ':', 1) LIKE '%0000'
                       THEN try_strptime(split_part(opd_date, ':', 1), '%d%b%Y')::DATE END"""

_NAN_AS_NULL = ", ".join(
    f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"
    for name in ("meters", "gps_latitude", "gps_longitude", "gps_hdop")
)
RAW_CTE = f"raw AS (SELECT * REPLACE ({_NAN_AS_NULL}), 0 AS batch FROM raw_breadcrumb)"

ROSTER_ID = r"regexp_replace(line_text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')"
ROSTER_CTE = f"roster AS (SELECT DISTINCT {ROSTER_ID} AS vehicle_id FROM roster_line WHERE {ROSTER_ID} <> '')"

ARRIVAL_DATE = "(arrival_ts AT TIME ZONE 'UTC')::DATE"
HAS_GPS_FIX = "NOT (latitude = 0 AND longitude = 0)"
WITHIN_BBOX = (
    "latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lon AND max_lon"
)
DAY_TYPE = """CASE WHEN isodow(tstamp) = 6 THEN 'Saturday' WHEN isodow(tstamp) = 7 THEN 'Sunday'
                   WHEN tstamp IS NOT NULL THEN 'Weekday' END"""

VIOLATION_COUNTS = """count(*) AS pings,
    count(*) FILTER (event_no_trip IS NULL OR vehicle_id IS NULL OR act_time IS NULL OR opd_date IS NULL)
        AS missing_required,
    count(*) FILTER (act_time NOT BETWEEN 0 AND 97200) AS bad_act_time,
    count(*) FILTER (meters < 0) AS bad_meters,
    count(*) FILTER (gps_hdop <= 0) AS bad_hdop,
    count(*) FILTER (gps_latitude = 0 AND gps_longitude = 0) AS zero_gps"""


def cell(cells_per_degree: int | str) -> str:
    """Return the select expressions for the grid columns ``cell_row`` and ``cell_col``."""
    return (
        f"floor(latitude * {cells_per_degree})::BIGINT AS cell_row, "
        f"floor(longitude * {cells_per_degree})::BIGINT AS cell_col"
    )


def distance_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the chord distance in metres between two points on the WGS84 ellipsoid."""

    def to_ecef(lat: str, lon: str) -> list[str]:
        radius = (
            f"6378137 / sqrt(1 - 0.0066943799901413165e0 * pow(sin(radians({lat})), 2))"
        )
        return [
            f"{radius} * cos(radians({lat})) * cos(radians({lon}))",
            f"{radius} * cos(radians({lat})) * sin(radians({lon}))",
            f"{radius} * (1 - 0.0066943799901413165e0) * sin(radians({lat}))",
        ]

    squared_diffs = [
        f"pow({a} - {b}, 2)" for a, b in zip(to_ecef(lat1, lon1), to_ecef(lat2, lon2))
    ]
    return f"sqrt({' + '.join(squared_diffs)})"


def cleaning_ctes(source: str) -> str:
    """Return the CTEs from ``parsed`` to ``new_pings`` and ``merged_trips`` for raw pings with a ``batch`` column."""
    return f"""
parsed AS (SELECT *, event_no_trip AS trip_id, {SERVICE_DATE} AS parsed_date FROM {source}),
dated AS (
    SELECT *, coalesce(
        last_value(parsed_date IGNORE NULLS) OVER (PARTITION BY batch ORDER BY ingest_seq),
        last_value(parsed_date IGNORE NULLS) OVER (PARTITION BY batch ORDER BY ingest_seq DESC)) AS service_date
    FROM parsed),
timed AS (
    SELECT *, CASE WHEN epoch(service_date) + act_time BETWEEN -62135596800 AND 253402300799
                   THEN service_date + to_seconds(act_time) END AS tstamp
    FROM dated),
stepped AS (
    SELECT *, row_number() OVER trip AS ping_no,
           CASE WHEN act_time > lag(act_time) OVER trip
                THEN (meters - lag(meters) OVER trip) / (act_time - lag(act_time) OVER trip) ELSE 0 END AS step_speed
    FROM timed WHERE trip_id IS NOT NULL AND tstamp IS NOT NULL
    WINDOW trip AS (PARTITION BY batch, trip_id ORDER BY tstamp, ingest_seq)),
measured AS (
    SELECT *, CASE WHEN ping_no = 1 THEN lead(step_speed, 1, 0) OVER (PARTITION BY batch, trip_id ORDER BY ping_no)
                   ELSE step_speed END AS speed
    FROM stepped
    UNION ALL BY NAME
    SELECT * FROM timed WHERE trip_id IS NULL OR tstamp IS NULL),
judged AS (
    SELECT *, CASE WHEN trip_id IS NULL THEN 'no_trip' WHEN tstamp IS NULL THEN 'no_timestamp'
                   WHEN speed IS NULL THEN 'null_speed' WHEN speed > 80 THEN 'too_fast'
                   WHEN gps_latitude IS NULL OR gps_longitude IS NULL THEN 'null_gps' END AS fault
    FROM measured),
cleaned AS (
    SELECT *, coalesce(fault, CASE WHEN ingest_seq > min(ingest_seq) OVER (PARTITION BY batch, trip_id, tstamp, fault)
                                   THEN 'repeat' END) AS reason
    FROM judged),
kept AS (SELECT *, gps_latitude AS latitude, gps_longitude AS longitude FROM cleaned WHERE reason IS NULL),
new_pings AS (
    SELECT tstamp, latitude, longitude, speed, trip_id FROM kept ANTI JOIN stored_breadcrumb USING (trip_id, tstamp)
    QUALIFY row_number() OVER (PARTITION BY trip_id, tstamp ORDER BY batch) = 1),
placeholders AS (
    SELECT trip_id, -1 AS route_id, vehicle_id, {DAY_TYPE} AS service_key, '0' AS direction FROM kept
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY batch, tstamp) = 1),
merged_trips AS (FROM stored_trip UNION ALL FROM placeholders ANTI JOIN stored_trip USING (trip_id))"""


CLEANED_RAW_CTES = f"{RAW_CTE}, {cleaning_ctes('raw')}"


def ping_decoding_ctes(source: str) -> str:
    """Return the CTEs that parse each message's JSON ``payload`` into ``decoded``."""

    def extract_field(name: str, field_type: str) -> str:
        path = f"'$.{name.upper()}'"
        number = f"nullif(TRY_CAST(object ->> {path} AS DOUBLE), 'NaN')"
        integer = f"TRY_CAST(object ->> {path} AS BIGINT)"
        is_number = f"json_type(object, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
        return {
            "text": f"CASE WHEN json_type(object, {path}) = 'VARCHAR' THEN object ->> {path} END AS {name}",
            "real": f"CASE WHEN {is_number} THEN {number} END AS {name}",
            "whole": f"CASE WHEN {is_number} AND {number} % 1 = 0 THEN {integer} END AS {name}",
        }[field_type]

    return f"""
objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS object
    FROM {source}),
decoded AS (
    SELECT * EXCLUDE (payload, object), object IS NOT NULL AS accepted,
           {extract_field("event_no_trip", "whole")}, {extract_field("vehicle_id", "whole")}, {extract_field("opd_date", "text")},
           {extract_field("act_time", "whole")}, {extract_field("meters", "real")}, {extract_field("gps_latitude", "real")},
           {extract_field("gps_longitude", "real")}, {extract_field("gps_hdop", "real")}
    FROM objects)"""


def stop_decoding_ctes(source: str) -> str:
    """Return the ``stops``, ``first_stops``, ``new_stops`` and ``merged_stops`` CTEs for tab-separated messages."""

    def parse_integer(index: int, sql_type: str) -> str:
        text = f"cells[{index}]"
        return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({text} AS {sql_type}) END"

    return f"""
stop_cells AS (SELECT *, string_split(rtrim(payload, chr(13) || chr(10)), chr(9)) AS cells FROM {source}),
stops AS (
    SELECT * EXCLUDE (payload, cells), {parse_integer(-1, "BIGINT")} AS trip_id, {parse_integer(1, "BIGINT")} AS vehicle_number,
           {parse_integer(4, "INTEGER")} AS route_number, nullif(cells[6], '') AS service_key,
           {parse_integer(5, "INTEGER")} AS direction
    FROM stop_cells WHERE len(cells) >= 7 AND trip_id IS NOT NULL),
first_stops AS (FROM stops QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingest_seq) = 1),
new_stops AS (
    SELECT trip_id, vehicle_number, route_number, service_key, direction
    FROM first_stops ANTI JOIN stored_stop_event USING (trip_id)),
merged_stops AS (FROM stored_stop_event UNION ALL FROM new_stops)"""


def enriched_trips_sql(trips: str, stop_events: str) -> str:
    """Return a query that enriches trips with the attributes of their stop events."""
    return f"""
SELECT trip_id, route_number AS route_id, vehicle_id, e.service_key, e.direction::VARCHAR AS direction
FROM {trips} JOIN {stop_events} e USING (trip_id)
UNION ALL
FROM {trips} ANTI JOIN {stop_events} USING (trip_id)"""


IS_JSON_ARRAY = (
    "coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false)"
)

ELEMENTS_CTES = f"""
arrays AS (
    SELECT *, json_extract(CASE WHEN {IS_JSON_ARRAY} THEN body END, '$[*]') AS items
    FROM (SELECT DISTINCT * FROM breadcrumb_response) WHERE fetch_error IS NULL),
items AS (
    SELECT fetch_id, run_date, vehicle_id, generate_subscripts(items, 1) AS place, unnest(items) AS item FROM arrays),
elements AS (
    SELECT fetch_id, (place - 1)::INTEGER AS element_no, run_date, vehicle_id,
           CASE WHEN json_type(item) = 'OBJECT' THEN len(list_distinct(json_keys(item)))::INTEGER END AS field_count,
           coalesce(item::VARCHAR, 'null') AS payload
    FROM items)"""

# Decodes decimal HTML entities and the three named entities that the feed service uses.
_UNESCAPED_PIECE = """array_to_string(list_transform(regexp_extract_all(piece, '&#?[0-9a-z]+;|[^&]+|&'), lambda part:
    CASE WHEN regexp_full_match(part, '&#[0-9]+;') THEN chr(TRY_CAST(part[3:-2] AS INTEGER))
         WHEN part = '&amp;' THEN '&' WHEN part = '&lt;' THEN '<'
         WHEN part = '&nbsp;' THEN chr(160) ELSE part END), '')"""

SECTIONS_CTES = rf"""
pages AS (
    SELECT *, regexp_extract_all(body, '(?is)<h2\b[^>]*>(.*?)</h2>', 1) AS headings,
           regexp_extract_all(body, '(?is)<table\b[^>]*>(.*?)</table>', 1) AS grids
    FROM (SELECT DISTINCT * FROM stop_page) WHERE fetch_error IS NULL),
pairs AS (
    SELECT fetch_id, run_date, vehicle_id, n::INTEGER AS section_no,
           nullif(regexp_extract(regexp_replace(headings[n + 1], '<[^>]*>', '', 'g'), 'TRIP ([0-9]+)', 1), '')
               AS trip_id,
           regexp_extract_all(grids[n + 1], '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS lines,
           len(regexp_extract_all(lines[1], '(?i)<th\b'))::INTEGER AS width,
           regexp_extract_all(lines[2], '(?is)<td\b[^>]*>(.*?)</td>', 1) AS cells
    FROM pages, unnest(range(least(len(headings), len(grids)))) AS numbers(n)),
sections AS (
    SELECT * EXCLUDE (lines, cells), greatest(len(lines) - 1, 0)::INTEGER AS data_rows,
           CASE WHEN trip_id IS NULL THEN 'no_trip' WHEN len(lines) < 2 THEN 'no_data_row'
                WHEN len(cells) <> width THEN 'width_mismatch' ELSE 'ok' END AS outcome,
           array_to_string(list_append(list_transform(cells, lambda cell: array_to_string(
               list_transform(regexp_split_to_array(cell, '<[^>]*>'), lambda piece:
                   regexp_replace(coalesce({_UNESCAPED_PIECE}, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '')),
               trip_id), chr(9)) AS payload
    FROM pairs)"""
