"""Score trips by their deviation from the route baseline and flag outliers for manual review."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from buswake.analytics.traces import compute_gps_steps
from buswake.functions import geo
from buswake.functions.clock import seconds_between
from buswake.functions.speed import MAX_VALID_SPEED
from buswake.operators.cell_graph import explode_to_neighbours
from buswake.operators.joins import join_summary, lookup_table
from buswake.operators.trips import has_route, with_trip_attributes
from buswake.session import checkpoint

# Minimum number of trips needed to establish a route baseline.
MIN_ROUTE_TRIPS = 5

# A grid cell is on a route if it or an adjacent cell is visited by this share of the route's trips (minimum two).
ON_ROUTE_SHARE = 0.1

# Conventional outlier threshold for a robust z-score.
Z_SCORE_THRESHOLD = 3.5

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349


@dataclass(frozen=True)
class Measure:
    """A per-trip metric used for outlier scoring.

    ``min_spread`` is a floor on the route's spread, so negligible differences are not flagged when
    variance is near zero. For a ``one_sided`` measure, only high values count as outliers.
    """

    name: str
    aspect: str
    min_spread: float
    one_sided: bool


MEASURES = (
    Measure("off_route_share", "path", 0.03, one_sided=True),
    Measure("extent_m", "path", 300.0, one_sided=False),
    Measure("mean_speed", "speed", 0.5, one_sided=False),
    Measure("duration_s", "speed", 60.0, one_sided=False),
    Measure("longest_gap_s", "reporting", 45.0, one_sided=True),
    Measure("faulty_share", "reporting", 0.02, one_sided=True),
)


def score_trips(
    pings: DataFrame, trips: DataFrame, flag_score: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Return the measures, per-aspect scores and maximum ``score`` of each trip that has a route and pings.

    Scores are robust z-scores: the deviation from the route's median divided by the route's spread. Both are
    estimated from quartiles to prevent outlier masking. ``reason`` names the highest-scoring measure.
    Scores are null for routes with too few trips.
    """
    trip_routes = trips.where(has_route()).select("trip_id", "route_id")
    trace_measures = with_trip_attributes(_compute_trace_measures(pings), trip_routes)
    trip_measures = checkpoint(
        trace_measures.join(
            _compute_off_route_share(pings, trip_routes), "trip_id", "left"
        ).fillna(0.0, "off_route_share")
    )
    route_baselines = trip_measures.groupBy("route_id").agg(
        expr("count(*) AS route_trips"),
        *[
            expr(
                f"percentile_approx({measure.name}, array(0.25, 0.5, 0.75)) AS usual_{measure.name}"
            )
            for measure in MEASURES
        ],
    )
    aspects = dict.fromkeys(measure.aspect for measure in MEASURES)
    score_structs_sql = ", ".join(
        f"struct(z_{measure.name} AS score, '{measure.name}' AS reason)"
        for measure in MEASURES
    )
    return (
        join_summary(trip_measures, route_baselines, ["route_id"])
        .withColumns(
            {f"z_{measure.name}": expr(_z_score(measure)) for measure in MEASURES}
        )
        .withColumn("worst", expr(f"greatest({score_structs_sql})"))
        .selectExpr(
            "trip_id",
            "route_id",
            "worst.score",
            f"coalesce(worst.score > {flag_score}D, false) AS flagged",
            "IF(worst.score > 0, worst.reason, NULL) AS reason",
            *[
                f"greatest({', '.join(f'z_{m.name}' for m in MEASURES if m.aspect == aspect)}) AS {aspect}_score"
                for aspect in aspects
            ],
            "started",
            "pings",
            *[measure.name for measure in MEASURES],
            "route_trips",
        )
    )


def _z_score(measure: Measure) -> str:
    quartiles_col = f"usual_{measure.name}"
    spread = f"greatest(({quartiles_col}[2] - {quartiles_col}[0]) / {_IQR_PER_SIGMA}D, {measure.min_spread}D)"
    deviation = f"{measure.name} - {quartiles_col}[1]"
    distance = f"greatest({deviation}, 0)" if measure.one_sided else f"abs({deviation})"
    return (
        f"IF(route_trips >= {MIN_ROUTE_TRIPS}, round({distance} / {spread}, 3), NULL)"
    )


def _compute_trace_measures(pings: DataFrame) -> DataFrame:
    """Aggregate pings per trip. ``extent_m``, the bounding box diagonal of valid fixes, is smaller for short runs."""
    is_gps_jump = expr(f"coalesce(gps_speed > {MAX_VALID_SPEED}D, false)")
    squared_extents = [
        f"pow(max({axis}) FILTER (WHERE located) - min({axis}) FILTER (WHERE located), 2)"
        for axis in "xyz"
    ]
    return (
        compute_gps_steps(pings)
        .withColumn(
            "located", geo.has_gps_fix() & geo.has_valid_coordinates() & ~is_gps_jump
        )
        .groupBy("trip_id")
        .agg(
            expr("min(tstamp) AS started"),
            expr("count(*) AS pings"),
            expr(f"sqrt({' + '.join(squared_extents)}) AS extent_m"),
            expr("round(avg(speed) FILTER (WHERE speed >= 0), 6) AS mean_speed"),
            seconds_between("min(tstamp)", "max(tstamp)").alias("duration_s"),
            expr("coalesce(max(step_s), 0) AS longest_gap_s"),
            expr("count_if(NOT located OR speed < 0) / count(*) AS faulty_share"),
        )
    )


def _compute_off_route_share(pings: DataFrame, trip_routes: DataFrame) -> DataFrame:
    """Compute the share of each trip's GPS fixes that fall outside its route's corridor."""
    route_cell_keys = ["route_id", "cell_row", "cell_col"]
    gridded_pings = pings.where(
        geo.has_gps_fix() & geo.has_valid_coordinates()
    ).withColumns(geo.to_grid_cell())
    visits = checkpoint(
        with_trip_attributes(
            gridded_pings.groupBy("trip_id", "cell_row", "cell_col").count(),
            trip_routes,
        )
    )
    route_trip_counts = visits.groupBy("route_id").agg(
        expr("count(DISTINCT trip_id) AS route_trips")
    )
    frequent_cells = join_summary(
        visits.groupBy(route_cell_keys).agg(expr("count(*) AS trips")),
        route_trip_counts,
        ["route_id"],
    ).where(f"trips >= greatest(2, {ON_ROUTE_SHARE}D * route_trips)")
    corridor = lookup_table(
        explode_to_neighbours(frequent_cells, 1)
        .selectExpr(*route_cell_keys, "true AS on_route")
        .distinct()
    )
    return (
        visits.join(corridor, route_cell_keys, "left")
        .groupBy("trip_id")
        .agg(expr("sum(IF(on_route, 0, count)) / sum(count) AS off_route_share"))
    )
