"""Queries for the seven standard map layers. Default arguments match the published maps."""

from collections.abc import Mapping, Sequence
from datetime import date, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from buswake import schemas
from buswake.functions.geo import BoundingBox, Point
from buswake.operators import filters
from buswake.operators.joins import join_summary
from buswake.operators.trips import filter_by_trips, with_trip_attributes

# Service keys as they appear in stop events. Placeholder keys such as "Weekday" match none of these.
WEEKDAY, SATURDAY, SUNDAY = "W", "S", "U"

# Trips, locations, dates and time ranges used by the published maps.
TRACED_TRIP = 234279603
RUSH_HOUR_TRIP, RUSH_HOUR_ROUTE = 235074028, 20

CENTRAL_BLOCK = BoundingBox(45.5095, 45.5115, -122.6850, -122.6820)
DOWNTOWN = BoundingBox(45.50, 45.52, -122.69, -122.67)
EAST_SIDE = Point(45.508537, -122.649434)
EAST_SIDE_RADIUS_M = 1000.0

MAPPED_MONDAY = date(2023, 1, 9)
MAPPED_TUESDAY = date(2023, 1, 10)
DOWNTOWN_WEEK = (date(2023, 1, 15), date(2023, 1, 21))
RAINY, DRY = "rainy", "non-rainy"
WEATHER_DAYS = {date(2023, 1, 12): RAINY, date(2023, 1, 19): DRY}

Hours = tuple[time, time]
MORNING_RUSH = (time(7), time(9))
LATE_MORNING = (time(9), time(11))
MIDDAY = (time(10), time(13))
EVENING_RUSH = (time(16), time(18))

_PING_COLUMNS = schemas.column_names(schemas.BREADCRUMB_SCHEMA)


def trip_trace(pings: DataFrame, trip_id: int = TRACED_TRIP) -> DataFrame:
    """Return the positions and speeds of one trip, ordered by timestamp."""
    return (
        pings.where(col("trip_id") == trip_id)
        .select("tstamp", "longitude", "latitude", "speed")
        .orderBy("tstamp")
    )


def route_trip_window(
    pings: DataFrame,
    trips: DataFrame,
    trip_id: int = RUSH_HOUR_TRIP,
    route_id: int = RUSH_HOUR_ROUTE,
    hours: Hours = EVENING_RUSH,
) -> DataFrame:
    """Return the trace of one trip during ``hours``, provided that it ran on the given route."""
    route_trips = trips.where(col("route_id") == route_id)
    return trip_trace(
        filter_by_trips(filters.filter_by_time_range(pings, *hours), route_trips),
        trip_id,
    )


def filter_trips_through_zone(
    pings: DataFrame,
    trips: DataFrame,
    bbox: BoundingBox = CENTRAL_BLOCK,
    day: date = MAPPED_MONDAY,
    hours: Hours = LATE_MORNING,
    service_key: str = WEEKDAY,
) -> DataFrame:
    """Return all pings during ``hours`` for trips that were inside ``bbox`` in that range, ordered by trip and time."""
    pings_in_range = filters.filter_by_time_range(
        filters.filter_by_dates(pings, [day]), *hours
    )
    zone_trip_ids = (
        filters.filter_by_bbox(pings_in_range, bbox).select("trip_id").distinct()
    )
    matching_trip_ids = filter_by_trips(
        trips.where(col("service_key") == service_key), zone_trip_ids
    ).select("trip_id")
    return (
        join_summary(pings_in_range, matching_trip_ids, ["trip_id"], "left_semi")
        .select(_PING_COLUMNS)
        .orderBy("trip_id", "tstamp")
    )


def filter_pings_near_point(
    pings: DataFrame,
    centre: Point = EAST_SIDE,
    radius_m: float = EAST_SIDE_RADIUS_M,
    day: date = MAPPED_TUESDAY,
    cutoff_time: time = time(11),
) -> DataFrame:
    """Return pings within ``radius_m`` of ``centre`` on ``day``, strictly before ``cutoff_time``."""
    pings_before_cutoff = filters.filter_before_time(
        filters.filter_by_dates(pings, [day]), cutoff_time
    )
    return filters.filter_by_radius(pings_before_cutoff, centre, radius_m).select(
        _PING_COLUMNS
    )


def filter_weather_day_pings(
    pings: DataFrame,
    weather_by_date: Mapping[date, str] = WEATHER_DAYS,
    hours: Hours = MIDDAY,
) -> DataFrame:
    """Return pings during ``hours`` on the given dates, with each date's label in a ``weather`` column."""
    weather_lookup = create_map(
        *[
            lit(item)
            for date_and_label in weather_by_date.items()
            for item in date_and_label
        ]
    )
    filtered_pings = filters.filter_by_time_range(
        filters.filter_by_dates(pings, weather_by_date), *hours
    )
    return filtered_pings.select(
        *_PING_COLUMNS, weather_lookup[filters.ping_date(pings)].alias("weather")
    )


def zone_by_service_key(
    pings: DataFrame,
    trips: DataFrame,
    bbox: BoundingBox = DOWNTOWN,
    date_range: tuple[date, date] = DOWNTOWN_WEEK,
    hours: Hours = MORNING_RUSH,
    service_keys: Sequence[str] = (WEEKDAY, SATURDAY, SUNDAY),
) -> DataFrame:
    """Return pings within ``bbox``, ``date_range`` and ``hours`` with their trip's service key, ordered by time."""
    filtered_pings = filters.filter_by_bbox(
        filters.filter_by_time_range(
            filters.filter_by_date_range(pings, *date_range), *hours
        ),
        bbox,
    )
    matching_trips = trips.where(col("service_key").isin(list(service_keys)))
    return with_trip_attributes(
        filtered_pings.select(_PING_COLUMNS), matching_trips, "service_key"
    ).orderBy("tstamp", "trip_id")


def filter_rush_hour_pings(
    pings: DataFrame,
    trips: DataFrame,
    first_day: date = MAPPED_MONDAY,
    hours: Hours = EVENING_RUSH,
    service_key: str = WEEKDAY,
) -> DataFrame:
    """Return pings for ``service_key`` during ``hours`` from ``first_day`` onwards, with their ``route_id``."""
    filtered_pings = filters.filter_by_time_range(
        filters.filter_by_date_range(pings, first_day), *hours
    )
    return with_trip_attributes(
        filtered_pings.select(_PING_COLUMNS),
        trips.where(col("service_key") == service_key),
        "route_id",
    )


def weekday_rush_hour(pings: DataFrame, trips: DataFrame, **kwargs) -> DataFrame:
    """Return rush-hour pings ordered by timestamp. Keyword arguments are passed to `filter_rush_hour_pings`."""
    return (
        filter_rush_hour_pings(pings, trips, **kwargs)
        .select(_PING_COLUMNS)
        .orderBy("tstamp", "trip_id")
    )


def build_standard_layers(pings: DataFrame, trips: DataFrame) -> dict[int, DataFrame]:
    """Build all seven layers, keyed by map number, each with the columns its map displays."""
    return {
        1: trip_trace(pings).drop("tstamp"),
        2: route_trip_window(pings, trips).drop("tstamp"),
        3: filter_trips_through_zone(pings, trips),
        4: filter_pings_near_point(pings),
        5: filter_weather_day_pings(pings).drop("tstamp", "trip_id"),
        6: zone_by_service_key(pings, trips),
        7: weekday_rush_hour(pings, trips),
    }
