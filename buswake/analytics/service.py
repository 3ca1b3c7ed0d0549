"""Service performance metrics: active vehicles, layovers and bus bunching."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from buswake.functions import clock, geo
from buswake.operators.sequences import with_lag_and_lead, with_running_total
from buswake.operators.slicing import SLICE_COLUMN, EvenSlices
from buswake.operators.trips import (
    select_trips_with_route_and_direction,
    with_trip_attributes,
)
from buswake.session import checkpoint

# Cell width for the proximity join, as a multiple of the threshold on each axis.
_SEARCH_CELL_FACTOR = 8


def fleet_in_service(pings: DataFrame, trips: DataFrame) -> DataFrame:
    """Count active trips, vehicles and pings per route and 15-minute interval."""
    ping_counts = pings.groupBy(
        "trip_id",
        clock.floor_to_quarter_hour(clock.to_epoch_seconds("tstamp")).alias("slot"),
    ).count()
    return (
        with_trip_attributes(ping_counts, trips, "route_id", "vehicle_id")
        .groupBy("route_id", clock.from_epoch_seconds(col("slot")).alias("slot_start"))
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("count(DISTINCT vehicle_id) AS vehicles"),
            F.expr("sum(count) AS pings"),
        )
    )


def layovers(pings: DataFrame, trips: DataFrame) -> DataFrame:
    """Number each vehicle's daily trips and compute the seconds since the previous one ended (negative on overlap)."""
    trip_spans = pings.groupBy("trip_id").agg(
        F.expr("min(tstamp) AS started"), F.expr("max(tstamp) AS ended")
    )
    vehicle_trips = with_trip_attributes(
        trip_spans, trips.where("vehicle_id IS NOT NULL"), "vehicle_id"
    )
    vehicle_trips = checkpoint(
        vehicle_trips.withColumn("trip_date", col("started").cast("date"))
    )
    vehicle_day_slicing = EvenSlices.of(
        vehicle_trips, ["vehicle_id", "trip_date"], ["started", "trip_id"]
    )
    lagged_trips = with_lag_and_lead(
        vehicle_trips, vehicle_day_slicing, ["trip_id", "ended"]
    ).drop(SLICE_COLUMN)
    return with_running_total(
        lagged_trips, vehicle_day_slicing, lit(1), "trip_no"
    ).select(
        "trip_id",
        "vehicle_id",
        "trip_date",
        col("trip_no").cast("int"),
        "started",
        "ended",
        col("prev_trip_id").alias("previous_trip_id"),
        clock.seconds_between("prev_ended", "started").alias("layover_s"),
    )


def bunching(
    pings: DataFrame, trips: DataFrame, within_m: float = 200.0, within_s: int = 30
) -> DataFrame:
    """Find trips that came within ``within_m`` and ``within_s`` of another trip on the same route and direction.

    Pairwise comparison of nearby pings would be quadratic in dense traffic. Instead, pings are first
    bucketed into cells small enough that any two pings in a cell are within both thresholds. If a cell
    contains multiple trips, all its pings count as bunched without a comparison. Only pings in single-trip
    cells need a proximity search. A trip has at most one ping per second, so the number of such pings near
    any ping is bounded and the cost stays linear regardless of traffic density.
    """
    route_keys = ["route_id", "direction"]
    thresholds = {"second": within_s, **dict.fromkeys("xyz", within_m)}
    cell_sizes = {
        "second": within_s,
        **dict.fromkeys("xyz", 0.999 * within_m / math.sqrt(3)),
    }
    cell_columns = {
        f"cell_{axis}": F.expr(f"floor({axis} / {size}D)")
        for axis, size in cell_sizes.items()
    }
    gridded_pings = (
        with_trip_attributes(
            pings.where(geo.has_gps_fix()), select_trips_with_route_and_direction(trips)
        )
        .withColumns({**geo.to_ecef(), "second": clock.to_epoch_seconds("tstamp")})
        .withColumns(cell_columns)
    )
    single_trip_cells = (
        gridded_pings.groupBy(*route_keys, *cell_columns)
        .agg(
            F.expr("min(trip_id) AS trip_id"),
            F.expr("min(trip_id) = max(trip_id) AS alone"),
        )
        .where("alone")
        .drop(*route_keys)
    )
    flagged_pings = checkpoint(
        gridded_pings.join(
            single_trip_cells, [*cell_columns, "trip_id"], "left"
        ).select("trip_id", "tstamp", "alone", *route_keys, *thresholds)
    )
    same_cell_results = flagged_pings.selectExpr(
        "trip_id",
        *route_keys,
        "1 AS ping",
        "IF(alone OR isnan(x), NULL, tstamp) AS bunched_at",
    )
    proximity_matches = _filter_with_nearby_trip(
        flagged_pings.where("alone"), flagged_pings, route_keys, thresholds
    ).selectExpr("trip_id", *route_keys, "0", "tstamp")
    return (
        same_cell_results.union(proximity_matches)
        .groupBy("trip_id", *route_keys)
        .agg(
            F.expr("sum(ping) AS pings"),
            F.expr("count(bunched_at) AS bunched_pings"),
            F.expr("min(bunched_at) AS first_bunched"),
        )
        .where("bunched_pings > 0")
    )


def _filter_with_nearby_trip(
    query_pings: DataFrame,
    candidate_pings: DataFrame,
    route_keys: list[str],
    thresholds: dict[str, float],
) -> DataFrame:
    """Return the distinct query pings that have another trip's ping within the time and distance thresholds."""

    def build_cell_expr(axis: str, offset: int = 0) -> str:
        return f"floor(({axis} + {offset * thresholds[axis]}D) / {_SEARCH_CELL_FACTOR * thresholds[axis]}D)"

    for axis in thresholds:
        query_pings = query_pings.withColumn(
            f"cell_{axis}",
            F.expr(
                f"explode(sequence({build_cell_expr(axis, -1)}, {build_cell_expr(axis, 1)}))"
            ),
        )
    join_keys = {
        **{name: name for name in route_keys},
        **{f"cell_{axis}": build_cell_expr(axis) for axis in thresholds},
    }
    keyed_candidates = candidate_pings.selectExpr(
        *[f"{expr} AS other_{name}" for name, expr in join_keys.items()],
        *[f"{name} AS other_{name}" for name in ("trip_id", "second", "x", "y", "z")],
    )
    keys_match = " AND ".join(f"{name} = other_{name}" for name in join_keys)
    join_condition = F.expr(
        f"{keys_match} AND trip_id <> other_trip_id AND abs(second - other_second) <= {thresholds['second']}"
    )
    within_distance = (
        geo.distance_m(geo.ecef_columns(), geo.ecef_columns("other_"))
        <= thresholds["x"]
    )
    # Deduplicate: a ping near a cell boundary is exploded into several cells and may match in more than one.
    return (
        query_pings.join(
            keyed_candidates, join_condition & within_distance, "left_semi"
        )
        .select("trip_id", *route_keys, "tstamp")
        .distinct()
    )
