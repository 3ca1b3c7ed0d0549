"""Predict trip duration from features available at the start of the trip."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from buswake.functions.clock import seconds_between
from buswake.models.typical import ModelSpec, TypicalValues, weekend_and_hour_exprs
from buswake.operators.trips import has_route, with_trip_attributes
from buswake.session import checkpoint

# The start location, binned to about 500 metres, distinguishes full-length trips from short runs.
DESIGN = ModelSpec(
    groups=[
        ["route_id"],
        ["route_id", "direction", "floor(latitude * 200)", "floor(longitude * 200)"],
    ],
    period=weekend_and_hour_exprs("started"),
    prior_rows=5,
)


def build_observations(pings: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the start time, start location and ``duration_s`` of each trip with a route and at least two pings."""
    trip_stats = pings.groupBy("trip_id").agg(
        expr("count(*) AS pings"),
        expr("min(tstamp) AS started"),
        expr("min_by(latitude, tstamp) AS latitude"),
        expr("min_by(longitude, tstamp) AS longitude"),
        seconds_between("min(tstamp)", "max(tstamp)").alias("duration_s"),
    )
    return with_trip_attributes(
        trip_stats.where("pings > 1"), trips.where(has_route()), "route_id", "direction"
    )


def fit(observations: DataFrame) -> TypicalValues:
    """Fit the duration model on the output of `build_observations`."""
    return TypicalValues.fit(observations, "duration_s", DESIGN)


def backtest(pings: DataFrame, trips: DataFrame, first_test_day: date) -> DataFrame:
    """Train on trips started before ``first_test_day`` and return actual and predicted durations for the rest."""
    observations = checkpoint(build_observations(pings, trips))
    is_test = col("started").cast("date") >= first_test_day
    predictions = fit(observations.where(~is_test)).predict(
        observations.where(is_test), "predicted_s"
    )
    return predictions.select(
        "trip_id", "route_id", "started", "duration_s", "predicted_s"
    )
