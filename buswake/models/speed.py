"""Predict bus speed by location and time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from buswake.functions import geo
from buswake.functions.speed import MAX_VALID_SPEED, is_non_negative_speed
from buswake.models.typical import ModelSpec, TypicalValues, weekend_and_hour_exprs
from buswake.operators.filters import ping_date
from buswake.operators.trips import with_trip_attributes


def _grid_cell_exprs(cells_per_degree: int) -> list[str]:
    return [f"floor({axis} * {cells_per_degree})" for axis in ("latitude", "longitude")]


# Grid levels range from district scale to stop scale (about 40 metres). The last level adds route and direction.
MODEL_SPEC = ModelSpec(
    groups=[
        _grid_cell_exprs(100),
        _grid_cell_exprs(500),
        _grid_cell_exprs(2500),
        [*_grid_cell_exprs(2500), "route_id", "direction"],
    ],
    period=weekend_and_hour_exprs("tstamp"),
    prior_rows=2,
)


def build_observations(pings: DataFrame, trips: DataFrame) -> DataFrame:
    """Return pings usable for training or prediction, with their trip's route and direction if known."""
    return with_trip_attributes(
        pings.where(is_non_negative_speed() & geo.has_gps_fix()),
        trips,
        "route_id",
        "direction",
        how="left",
    )


def fit(observations: DataFrame) -> TypicalValues:
    """Fit the speed model on the output of `build_observations`."""
    return TypicalValues.fit(observations, "speed", MODEL_SPEC)


def predict(model: TypicalValues, observations: DataFrame) -> DataFrame:
    """Add ``predicted_speed`` using only position, time, route and direction."""
    predicted_speed = col("predicted_speed")
    capped_speed = when(predicted_speed > MAX_VALID_SPEED, MAX_VALID_SPEED).otherwise(
        predicted_speed
    )
    return model.predict(observations, "predicted_speed").withColumn(
        "predicted_speed", capped_speed
    )


def backtest(pings: DataFrame, trips: DataFrame, first_test_day: date) -> DataFrame:
    """Train on pings before ``first_test_day`` and return actual and predicted speeds from that day onward."""
    observations = build_observations(pings, trips)
    is_test = ping_date(pings) >= first_test_day
    model = fit(observations.where(~is_test))
    return predict(model, observations.where(is_test)).select(
        "trip_id", "tstamp", "speed", "predicted_speed"
    )
