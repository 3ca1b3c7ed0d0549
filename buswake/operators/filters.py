"""Filter stored pings by date, time of day and location."""

import math
from collections.abc import Iterable
from datetime import date, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from buswake.functions import clock, geo


def ping_date(pings: DataFrame) -> Column:
    """Return each ping's calendar date, using the partition column if present to enable partition pruning."""
    return (
        col("ping_date") if "ping_date" in pings.columns else col("tstamp").cast("date")
    )


def filter_by_dates(pings: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Return pings on any of the given calendar dates."""
    dates = list(dates)
    if not dates:
        return pings.limit(0)
    # The range predicate lets Parquet skip row groups, which the IN list alone does not.
    return filter_by_date_range(pings, min(dates), max(dates)).where(
        ping_date(pings).isin(dates)
    )


def filter_by_date_range(
    pings: DataFrame, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Return pings in an inclusive date range, with no upper bound if ``end_date`` is omitted."""
    date_col = ping_date(pings)
    return pings.where(
        date_col >= start_date
        if end_date is None
        else date_col.between(start_date, end_date)
    )


def filter_by_time_range(pings: DataFrame, start: time, end: time) -> DataFrame:
    """Return pings in an inclusive time-of-day range, on any date."""
    return pings.where(
        clock.time_of_day().between(
            clock.time_to_interval(start), clock.time_to_interval(end)
        )
    )


def filter_before_time(pings: DataFrame, end: time) -> DataFrame:
    """Return pings strictly before a time of day, on any date."""
    return pings.where(clock.time_of_day() < clock.time_to_interval(end))


def filter_by_bbox(pings: DataFrame, bbox: geo.BoundingBox) -> DataFrame:
    """Return pings within a bounding box, including its boundary."""
    return pings.where(
        col("latitude").between(bbox.min_lat, bbox.max_lat)
        & col("longitude").between(bbox.min_lon, bbox.max_lon)
    )


def filter_by_radius(pings: DataFrame, centre: geo.Point, radius_m: float) -> DataFrame:
    """Return pings at most ``radius_m`` from ``centre``. A bounding-box prefilter is pushed down to the scan."""
    distance = geo.distance_m(
        geo.to_ecef(), geo.to_ecef(f"{centre.latitude}D", f"{centre.longitude}D")
    )
    return filter_by_bbox(pings, _bounding_box(centre, radius_m)).where(
        distance <= radius_m
    )


def _bounding_box(centre: geo.Point, radius_m: float) -> geo.BoundingBox:
    """Return a valid bounding box for a circle, spanning all longitudes if it reaches a pole or the antimeridian."""
    angular_radius = 2 * math.asin(
        min(1.0, 1.01 * radius_m / (2 * geo.MIN_CURVATURE_RADIUS_M))
    )
    south = centre.latitude - math.degrees(angular_radius)
    north = centre.latitude + math.degrees(angular_radius)
    if south > -90 and north < 90:
        lon_delta = math.degrees(
            math.asin(
                min(
                    1.0,
                    math.sin(angular_radius) / math.cos(math.radians(centre.latitude)),
                )
            )
        )
        if abs(centre.longitude) + lon_delta < 180:
            return geo.BoundingBox(
                south, north, centre.longitude - lon_delta, centre.longitude + lon_delta
            )
    return geo.BoundingBox(max(south, -90.0), min(north, 90.0), -180.0, 180.0)
