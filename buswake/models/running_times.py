"""Estimate running times between consecutive stops per route and direction, as input for timetabling.

No feed lists the stops, so they are inferred from stationary pings and sequenced by arrival order.
Pings are matched to stops only through joins on grid cells.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    percent_rank,
    row_number,
    struct,
)

from buswake.analytics.traces import steps
from buswake.functions import clock, geo
from buswake.models.stops import find_density_peaks
from buswake.operators.cell_graph import explode_to_neighbours
from buswake.operators.joins import lookup_table
from buswake.operators.medians import compute_percentiles
from buswake.operators.trips import (
    select_trips_with_route_and_direction,
    with_trip_attributes,
)
from buswake.session import checkpoint

# Minimum number and percentage of trips, per route and direction, that must dwell within the radius of a stop.
MIN_TRIPS = 3
MIN_PERCENT = 5
STATIONARY_RADIUS_M = 30.0

MIN_SPACING_M = 100.0
ARRIVAL_RADIUS_M = 50.0

_PEAK_CELL_M = 15.0

# Each step is joined to stops on the finest grid whose cell size exceeds the step length. The coarsest spans the globe.
_STEP_CELL_SIZES_M = [256.0 * 4**level for level in range(10)]

_ROUTE_KEYS = ["route_id", "direction"]
_STOP_KEYS = [*_ROUTE_KEYS, "stop_x", "stop_y"]
_ROUTE_CELL_KEYS = [*_ROUTE_KEYS, "cell_row", "cell_col"]


def running_times(
    pings: DataFrame, trips: DataFrame, plane: geo.LocalProjection = geo.CITY_PROJECTION
) -> DataFrame:
    """Return the count, median and 85th percentile of running times per route, direction, ``stop_no`` and hour.

    Each row has the coordinates of both stops. Running time is measured from arrival to arrival, so it includes
    the dwell time at the first stop.
    """
    projected_pings = pings.where(
        geo.has_gps_fix() & geo.has_valid_coordinates()
    ).withColumns(
        {
            "x": col("longitude") * plane.metres_per_longitude,
            "y": col("latitude") * plane.metres_per_latitude,
        }
    )
    trip_routes = select_trips_with_route_and_direction(trips)
    arrivals = checkpoint(
        _compute_stop_arrivals(
            with_trip_attributes(steps(projected_pings, "x", "y"), trip_routes),
            infer_route_stops(projected_pings, trip_routes),
        )
    )
    trip_window = Window.partitionBy("trip_id").orderBy("stop_no")
    segment_times = checkpoint(
        arrivals.join(lookup_table(_assign_stop_sequence(arrivals)), _STOP_KEYS)
        .withColumn(
            "next",
            lead(struct("stop_no", "stop_x", "stop_y", "second", "after")).over(
                trip_window
            ),
        )
        .withColumn("seconds", expr("(next.second - second) + (next.after - after)"))
        .where("next.stop_no = stop_no + 1 AND seconds > 0")
        .selectExpr(
            *_ROUTE_KEYS,
            "stop_no",
            f"int(pmod(second + floor(after), {clock.SECONDS_PER_DAY}) DIV {clock.SECONDS_PER_HOUR}) AS clock_hour",
            f"stop_y / {plane.metres_per_latitude}D AS from_latitude",
            f"stop_x / {plane.metres_per_longitude}D AS from_longitude",
            f"next.stop_y / {plane.metres_per_latitude}D AS to_latitude",
            f"next.stop_x / {plane.metres_per_longitude}D AS to_longitude",
            "seconds",
        )
    )
    group_cols = segment_times.columns[:-1]
    summary = compute_percentiles(segment_times, group_cols, "seconds", [50, 85])
    return summary.selectExpr(
        *group_cols, "size AS trips", "p50 AS median_s", "p85 AS p85_s"
    )


def infer_route_stops(projected_pings: DataFrame, trip_routes: DataFrame) -> DataFrame:
    """Infer stops (``stop_x``, ``stop_y``) per route and direction, keeping the most used of nearby candidates."""
    stationary_pings = checkpoint(
        with_trip_attributes(
            projected_pings.where("speed = 0").select("trip_id", "x", "y"), trip_routes
        )
    )
    gridded_pings = _with_grid_cell(stationary_pings, _PEAK_CELL_M)
    # Sum integer centimetres so that the result does not depend on row order.
    centroids = (
        gridded_pings.join(
            lookup_table(
                explode_to_neighbours(find_density_peaks(gridded_pings, _ROUTE_KEYS), 1)
            ),
            _ROUTE_CELL_KEYS,
        )
        .groupBy(*_ROUTE_KEYS, "peak_row", "peak_col")
        .agg(
            *[
                expr(f"sum(bigint(rint(100 * {axis}))) / count(*) / 100 AS stop_{axis}")
                for axis in "xy"
            ]
        )
    )
    route_trip_counts = (
        trip_routes.join(projected_pings, "trip_id", "left_semi")
        .groupBy(_ROUTE_KEYS)
        .agg(expr("count(*) AS running"))
    )
    candidate_stops = checkpoint(
        _with_grid_cell(stationary_pings, STATIONARY_RADIUS_M)
        .join(
            lookup_table(_explode_stops_to_cells(centroids, STATIONARY_RADIUS_M)),
            _ROUTE_CELL_KEYS,
        )
        .where(f"hypot(x - stop_x, y - stop_y) <= {STATIONARY_RADIUS_M}")
        .groupBy(_STOP_KEYS)
        .agg(expr("count(DISTINCT trip_id) AS stood"))
        .join(route_trip_counts, _ROUTE_KEYS)
        .where(f"stood >= {MIN_TRIPS} AND 100 * stood >= {MIN_PERCENT} * running")
        .selectExpr(*_STOP_KEYS, "struct(stood, stop_x, stop_y) AS claim")
    )
    neighbours = _with_grid_cell(
        candidate_stops.withColumnsRenamed({"stop_x": "x", "stop_y": "y"}),
        MIN_SPACING_M,
    )
    return (
        neighbours.join(
            _explode_stops_to_cells(candidate_stops, MIN_SPACING_M), _ROUTE_CELL_KEYS
        )
        .where(f"hypot(x - stop_x, y - stop_y) <= {MIN_SPACING_M}")
        .groupBy(_STOP_KEYS)
        .agg(F.max("claim").alias("best"))
        .where("best.stop_x = stop_x AND best.stop_y = stop_y")
        .select(_STOP_KEYS)
    )


def _compute_stop_arrivals(trip_steps: DataFrame, stops: DataFrame) -> DataFrame:
    """Interpolate each trip's first entry into each stop's radius, as an epoch ``second`` plus ``after`` seconds."""
    stops_per_grid = stops.withColumn("cell_m", explode(lit(_STEP_CELL_SIZES_M)))
    stop_cells = explode_to_neighbours(
        _with_grid_cell(stops_per_grid, "cell_m", "stop_x", "stop_y"), 1
    ).select(*_STOP_KEYS, "cell_m", "cell_row", "cell_col")
    cell_size_cases = " ".join(
        f"WHEN hypot(dx, dy) + {ARRIVAL_RADIUS_M} <= {cell_size}D THEN {cell_size}D"
        for cell_size in _STEP_CELL_SIZES_M
    )
    step_vectors = trip_steps.selectExpr(
        "trip_id",
        *_ROUTE_KEYS,
        "coalesce(prev_tstamp, tstamp) AS left_at",
        "coalesce(step_s, 0) AS step_s",
        *[f"coalesce(prev_{axis}, {axis}) AS from_{axis}" for axis in "xy"],
        *[f"coalesce({axis} - prev_{axis}, 0) AS d{axis}" for axis in "xy"],
    ).withColumn("cell_m", expr(f"CASE {cell_size_cases} END"))
    # Line-circle intersection: a step enters the arrival radius at the smaller root of a * share^2 + 2 * b * share + c.
    return (
        _with_grid_cell(step_vectors, "cell_m", "from_x", "from_y")
        .join(lookup_table(stop_cells), [*_ROUTE_CELL_KEYS, "cell_m"])
        .selectExpr(
            "*",
            "dx * dx + dy * dy AS a",
            "(from_x - stop_x) * dx + (from_y - stop_y) * dy AS b",
            f"pow(from_x - stop_x, 2) + pow(from_y - stop_y, 2) - {ARRIVAL_RADIUS_M**2}D AS c",
            "IF(c <= 0, 0, try_divide(-b - sqrt(b * b - a * c), a)) AS share",
        )
        .where("share BETWEEN 0 AND 1")
        .groupBy("trip_id", *_STOP_KEYS)
        .agg(
            clock.to_epoch_seconds("min(left_at)").alias("second"),
            expr("min_by(share * step_s, left_at) AS after"),
        )
    )


def _assign_stop_sequence(arrivals: DataFrame) -> DataFrame:
    """Number stops per route and direction by median percent rank within trips, weighted towards complete trips."""
    trip_window = Window.partitionBy("trip_id")
    # Rounding limits the number of distinct values that the median aggregation holds in memory.
    progress = F.round(percent_rank().over(trip_window.orderBy("second", "after")), 4)
    return (
        arrivals.withColumns(
            {
                "progress": progress,
                "weight": F.pow(count("*").over(trip_window), 2).cast("bigint"),
            }
        )
        .groupBy(_STOP_KEYS)
        .agg(expr("percentile(progress, 0.5, weight) AS progress"))
        .select(
            *_STOP_KEYS,
            row_number()
            .over(Window.partitionBy(_ROUTE_KEYS).orderBy("progress", *_STOP_KEYS))
            .alias("stop_no"),
        )
    )


def _with_grid_cell(
    df: DataFrame, cell_size: float | str, x_col: str = "x", y_col: str = "y"
) -> DataFrame:
    return df.withColumns(
        {
            "cell_row": expr(f"floor({y_col} / {cell_size})"),
            "cell_col": expr(f"floor({x_col} / {cell_size})"),
        }
    )


def _explode_stops_to_cells(stops: DataFrame, radius: float) -> DataFrame:
    """Explode each stop to its own and adjacent cells of size ``radius``, covering all points within that radius."""
    return explode_to_neighbours(
        _with_grid_cell(stops.select(_STOP_KEYS), radius, "stop_x", "stop_y"), 1
    ).select(*_STOP_KEYS, "cell_row", "cell_col")
