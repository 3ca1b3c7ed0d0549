"""Estimate one representative polyline per route and direction from noisy GPS traces.

Each full-length trip is resampled at the same evenly spaced stations along its length. The polyline
uses the median position at each station, making it robust to detours, GPS outliers and trips labelled
with the wrong direction.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from buswake.analytics.traces import MAX_PING_GAP_S, compute_gps_steps
from buswake.functions import geo
from buswake.operators.joins import join_summary
from buswake.operators.medians import compute_medians
from buswake.operators.sequences import with_running_total
from buswake.operators.slicing import TripHourSlicing
from buswake.operators.trips import (
    select_trips_with_route_and_direction,
    with_trip_attributes,
)
from buswake.session import checkpoint

# Movement faster than this, in metres per second, is treated as a GPS jump.
MAX_PLAUSIBLE_SPEED = 35.0

# A trip is full-length if it deviates from the route's median length by at most this fraction.
LENGTH_TOLERANCE = 0.02

_ROUTE_KEYS = ["route_id", "direction"]


def route_shapes(
    pings: DataFrame, trips: DataFrame, spacing_m: float = 50.0
) -> DataFrame:
    """Return each shape's points: ``point_no`` (zero-based, in travel order), position, ``along_m`` and ``trips`` count."""
    steps = _compute_step_distances(pings)
    cumulative_steps = with_running_total(
        steps, TripHourSlicing(), col("step_cm"), "done_cm"
    )
    first_station = (
        "IF(done_cm = step_cm, 0, (done_cm - step_cm) * stretches DIV length_cm + 1)"
    )
    last_station = "done_cm * stretches DIV length_cm"
    fraction = "(station * length_cm / stretches - done_cm + step_cm) / step_cm"
    stations = (
        with_trip_attributes(
            cumulative_steps.where("step_cm > 0 AND followed"),
            _select_full_length_trips(steps, trips, spacing_m),
        )
        .where(f"{first_station} <= {last_station}")
        .withColumn(
            "station", expr(f"explode(sequence({first_station}, {last_station}))")
        )
        .groupBy(*_ROUTE_KEYS, "station")
        .agg(
            # Round to about a metre to limit the distinct values the median holds in memory.
            *[
                expr(
                    f"median(rint((prev_{axis} + {fraction} * ({axis} - prev_{axis})) * 1e5)) / 1e5 AS {axis}"
                )
                for axis in ("latitude", "longitude")
            ],
            expr("round(max(station * typical_cm / stretches) / 100, 1) AS along_m"),
            expr("count(*) AS trips"),
        )
    )
    point_no = expr(
        f"row_number() OVER (PARTITION BY {', '.join(_ROUTE_KEYS)} ORDER BY station) - 1 AS point_no"
    )
    return stations.select(
        *_ROUTE_KEYS, point_no, "latitude", "longitude", "along_m", "trips"
    )


def _compute_step_distances(pings: DataFrame) -> DataFrame:
    """Compute distances between consecutive GPS fixes and flag reliably tracked steps as ``followed``.

    GPS jumps fall back to the odometer distance. Stationary steps have zero distance.
    """
    is_plausible = f"gps_speed <= {MAX_PLAUSIBLE_SPEED}D"
    odometer_distance = f"least(greatest(speed, 0), {MAX_PLAUSIBLE_SPEED}D) * step_s"
    return checkpoint(
        compute_gps_steps(
            pings.where(geo.has_gps_fix() & geo.has_valid_coordinates())
        ).selectExpr(
            "trip_id",
            "tstamp",
            "prev_latitude",
            "prev_longitude",
            "latitude",
            "longitude",
            f"bigint(100 * CASE WHEN step_s IS NULL THEN 0 WHEN speed = 0 AND gps_speed < 2 THEN 0 "
            f"WHEN {is_plausible} THEN distance_m ELSE {odometer_distance} END) AS step_cm",
            f"{is_plausible} AND step_s <= {MAX_PING_GAP_S} AS followed",
        )
    )


def _select_full_length_trips(
    steps: DataFrame, trips: DataFrame, spacing_m: float
) -> DataFrame:
    """Return trips close to their route's median length, with that median and the segment count for resampling."""
    per_trip = (
        steps.groupBy("trip_id")
        .agg(expr("sum(step_cm) AS length_cm"))
        .where("length_cm > 0")
    )
    trip_lengths = checkpoint(
        with_trip_attributes(per_trip, select_trips_with_route_and_direction(trips))
    )
    median_lengths = compute_medians(trip_lengths, _ROUTE_KEYS, "length_cm").selectExpr(
        *_ROUTE_KEYS, "lower AS typical_cm"
    )
    return (
        join_summary(trip_lengths, median_lengths, _ROUTE_KEYS)
        .where(f"abs(length_cm - typical_cm) <= {LENGTH_TOLERANCE}D * typical_cm")
        .withColumn("stretches", expr(f"ceil(typical_cm / {100 * spacing_m}D)"))
    )
