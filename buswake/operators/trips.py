"""Joins between pings, trips and stop events.

The trip table grows with the data, so nothing here forces a broadcast. Spark broadcasts it while it is
small; beyond that it shuffles, and adaptive query execution splits a skewed trip's pings across tasks.
"""

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from buswake.operators.cleaning import PLACEHOLDER_ROUTE

# Maps each trip attribute set by a stop event to its source expression.
_STOP_EVENT_ATTRIBUTE_EXPRS = {
    "route_id": "route_number",
    "service_key": "service_key",
    "direction": "CAST(direction AS string)",
}

# Resolution of the log-scale trip id bins. About 260,000 bins cover the full 64-bit range.
_BINS_PER_LOG_UNIT = 3000


def build_trip_id_range_filter(df: DataFrame, max_ranges: int = 32) -> str:
    """Build a SQL predicate covering every ``trip_id`` in ``df`` with a few ranges, split at the largest gaps.

    Stored files are sorted by trip and ids increase over time, so a scan with this predicate can use
    Parquet statistics to skip historical data.
    """
    log_bin = expr(
        f"floor(sign(trip_id) * log1p(abs(double(trip_id))) * {_BINS_PER_LOG_UNIT})"
    )
    bins = (
        df.where("trip_id IS NOT NULL")
        .groupBy(log_bin)
        .agg(F.min("trip_id"), F.max("trip_id"))
    )
    id_ranges = sorted(row[1:] for row in bins.collect())
    split_indices = nlargest(
        max_ranges - 1,
        range(1, len(id_ranges)),
        key=lambda i: id_ranges[i][0] - id_ranges[i - 1][1],
    )
    index_ranges = pairwise(
        [0, *sorted(split_indices), len(id_ranges)] if id_ranges else []
    )
    predicates = [
        f"trip_id BETWEEN {id_ranges[start][0]}L AND {id_ranges[end - 1][1]}L"
        for start, end in index_ranges
    ]
    return " OR ".join(predicates) or "false"


def has_route() -> Column:
    """Return a predicate that is true if the trip's route is neither null nor the placeholder."""
    return expr(f"coalesce(route_id, {PLACEHOLDER_ROUTE}) <> {PLACEHOLDER_ROUTE}")


def select_trips_with_route_and_direction(trips: DataFrame) -> DataFrame:
    """Select the id, route and direction of trips with a known route and direction."""
    return (
        trips.where(has_route())
        .where("direction IS NOT NULL")
        .select("trip_id", "route_id", "direction")
    )


def with_trip_attributes(
    df: DataFrame, trips: DataFrame, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Join the given trip attributes (all by default) to ``df`` on ``trip_id``."""
    columns = attributes or [name for name in trips.columns if name != "trip_id"]
    return df.join(trips.select("trip_id", *columns), "trip_id", how).select(
        *df.columns, *columns
    )


def filter_by_trips(pings: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the pings that have a matching trip in ``trips``."""
    return pings.join(trips.select("trip_id"), "trip_id", "left_semi").select(
        pings.columns
    )


def find_orphan_pings(pings: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the pings that have no matching trip in ``trips``."""
    return pings.join(trips.select("trip_id"), "trip_id", "left_anti").select(
        pings.columns
    )


def select_reported_attributes(stop_events: DataFrame) -> DataFrame:
    """Select each stop event's trip and vehicle, plus a ``reported`` struct of the trip attributes it sets."""
    fields = ", ".join(
        f"{source} AS {name}" for name, source in _STOP_EVENT_ATTRIBUTE_EXPRS.items()
    )
    return stop_events.selectExpr(
        "trip_id", "vehicle_number", f"struct({fields}) AS reported"
    )


def is_stale() -> Column:
    """Return a predicate that is true if a trip differs from `select_reported_attributes` (null-safe per field)."""
    return expr(f"reported <> struct({', '.join(_STOP_EVENT_ATTRIBUTE_EXPRS)})")


def enrich_with_stop_events(trips: DataFrame, stop_events: DataFrame) -> DataFrame:
    """Return all trips. A matching stop event overwrites route, service key and direction, even with nulls."""
    return _apply_updates(
        trips.join(select_reported_attributes(stop_events), "trip_id", "left"),
        trips.columns,
    )


def find_pending_updates(trips: DataFrame, stop_events: DataFrame) -> DataFrame:
    """Return only the rows of `enrich_with_stop_events` that differ from ``trips``."""
    return _apply_updates(
        trips.join(select_reported_attributes(stop_events), "trip_id").where(
            is_stale()
        ),
        trips.columns,
    )


def _apply_updates(joined: DataFrame, columns: list[str]) -> DataFrame:
    update_exprs = {
        name: expr(f"IF(reported IS NULL, {name}, reported.{name})")
        for name in _STOP_EVENT_ATTRIBUTE_EXPRS
    }
    return joined.withColumns(update_exprs).select(columns)
