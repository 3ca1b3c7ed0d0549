"""Infer routes from GPS traces for trips with a missing stop event.

Uses naive Bayes with a trip's visited grid cells as features. Scoring joins on the grid cell,
so each trip is only compared with routes that share a cell with it.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when

from buswake.functions import geo
from buswake.operators.joins import join_summary, lookup_table
from buswake.operators.trips import has_route, with_trip_attributes
from buswake.session import checkpoint, run_in_parallel

# Smoothing term: the assumed share of a route's visits for a cell where the route was never observed.
UNSEEN_CELL_SHARE = 1e-4

# Log-likelihoods are summed as fixed-point integers, so predictions do not depend on summation order.
_LOG_LIKELIHOOD_SCALE = 1_000_000

_CELL_COLUMNS = ["cell_row", "cell_col"]


def get_visited_cells(pings: DataFrame) -> DataFrame:
    """Return the grid cells visited by each trip, with the first entry time as ``entered``."""
    gridded_pings = pings.where(geo.has_gps_fix()).withColumns(geo.to_grid_cell())
    return gridded_pings.groupBy("trip_id", *_CELL_COLUMNS).agg(
        expr("min(tstamp) AS entered")
    )


@dataclass(frozen=True)
class RouteModel:
    """Log-likelihood scores (``evidence``) per cell and route, with a fallback route for trips matching no cell."""

    cells: DataFrame
    commonest_route: int | None

    @classmethod
    def fit(cls, visits: DataFrame, labels: DataFrame) -> "RouteModel":
        """Fit on the `get_visited_cells` output for the trips in ``labels`` (``trip_id``, ``route_id``)."""
        cell_counts = (
            with_trip_attributes(visits, labels, "route_id")
            .groupBy("route_id", *_CELL_COLUMNS)
            .count()
        )
        route_totals = cell_counts.groupBy("route_id").agg(expr("sum(count) AS visits"))
        log_likelihoods = join_summary(
            cell_counts, route_totals, ["route_id"]
        ).selectExpr(
            *_CELL_COLUMNS,
            "route_id",
            f"bigint(log1p(count / visits / {UNSEEN_CELL_SHARE}D) * {_LOG_LIKELIHOOD_SCALE}) AS evidence",
        )
        routes_by_frequency = (
            labels.groupBy("route_id").count().orderBy(desc("count"), "route_id")
        )
        cells, most_common = run_in_parallel(
            visits.sparkSession,
            lambda: lookup_table(log_likelihoods),
            routes_by_frequency.first,
        )
        return cls(cells, most_common and most_common.route_id)

    def predict(self, visits: DataFrame) -> DataFrame:
        """Return each trip's ``predicted_route`` from `get_visited_cells` output. Ties go to the lowest route id."""
        best_route = expr("max_by(route_id, struct(evidence, ~route_id))")
        return (
            visits.join(self.cells, _CELL_COLUMNS, "left")
            .groupBy("trip_id", "route_id")
            .agg(expr("sum(evidence) AS evidence"))
            .groupBy("trip_id")
            .agg(
                coalesce(best_route, lit(self.commonest_route)).alias("predicted_route")
            )
        )


def infer_routes(pings: DataFrame, trips: DataFrame, first_test_day: date) -> DataFrame:
    """Train on labelled trips started before ``first_test_day`` and predict routes for all other trips.

    ``kind`` is ``unlabelled`` for trips without a route and ``test`` for held-out trips, whose
    ``known_route`` is the ground truth for evaluation.
    """
    visits = checkpoint(get_visited_cells(pings))
    start_dates = visits.groupBy("trip_id").agg(
        expr("CAST(min(entered) AS date) AS day")
    )
    eligible_trips = checkpoint(with_trip_attributes(start_dates, trips, "route_id"))
    is_training = has_route() & (col("day") < first_test_day)
    trips_to_predict = eligible_trips.where(~is_training).select(
        "trip_id",
        when(has_route(), "test").otherwise("unlabelled").alias("kind"),
        when(has_route(), col("route_id")).alias("known_route"),
    )
    model = RouteModel.fit(visits, eligible_trips.where(is_training))
    return trips_to_predict.join(
        model.predict(visits.join(trips_to_predict, "trip_id", "left_semi")), "trip_id"
    )
