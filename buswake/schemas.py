"""Schema definitions for the feeds and the stored tables.

``timestamp`` is an instant. ``timestamp_ntz`` is the bus's wall-clock time: it has no time zone and no
daylight saving, so nothing derived from it depends on the session's time zone.
"""

ROSTER_LINE_SCHEMA = "line_no bigint, line_text string"

# One response from the feed service to the daily request for one vehicle.
RESPONSE_SCHEMA = (
    "fetch_id bigint, run_date date, vehicle_id string, body string, fetch_error string"
)

# One message on a topic. ``ingest_seq`` is unique and defines the arrival order.
MESSAGE_SCHEMA = "ingest_seq bigint, arrival_ts timestamp, payload string"

# Fields reported by a bus. Message payloads use these names in upper case as keys.
PING_FIELDS = {
    "event_no_trip": "bigint",
    "vehicle_id": "bigint",
    "opd_date": "string",
    "act_time": "bigint",
    "meters": "double",
    "gps_latitude": "double",
    "gps_longitude": "double",
    "gps_hdop": "double",
}

RAW_PING_SCHEMA = "ingest_seq bigint, arrival_ts timestamp, " + ", ".join(
    map(" ".join, PING_FIELDS.items())
)

BREADCRUMB_SCHEMA = "tstamp timestamp_ntz, latitude double, longitude double, speed double, trip_id bigint"

TRIP = "trip_id bigint, route_id int, vehicle_id bigint, service_key string, direction string"

STOP_EVENT_SCHEMA = "trip_id bigint, vehicle_number bigint, route_number int, service_key string, direction int"

FINDING_SCHEMA = (
    "rule string, trip_id bigint, ingest_seq bigint, field string, value double"
)

POINT_FILE_SCHEMA = "file_id bigint, body string"

MAP_ZONE_SCHEMA = (
    "zone_id bigint, zone_name string, min_lat double, max_lat double, min_lon double, max_lon double, "
    "center_lat double, center_lon double, radius_m double"
)


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema string into a mapping of column name to type."""
    return dict(column.split() for column in schema.split(","))


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string, in order."""
    return list(parse_column_types(schema))
