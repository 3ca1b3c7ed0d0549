"""Plans that fit models to the stored history. Predictive models are evaluated on held-out days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from buswake.models import (
    duration,
    outliers,
    routes,
    running_times,
    shapes,
    speed,
    stops,
)
from buswake.plans.workspace import read_pings_and_trips

FIRST_TEST_DAY = date(2023, 1, 19)


def speed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted speed of every ping in the test period."""
    return speed.backtest(*read_pings_and_trips(spark, data_dir), FIRST_TEST_DAY)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted duration of every trip in the test period."""
    return duration.backtest(*read_pings_and_trips(spark, data_dir), FIRST_TEST_DAY)


def route_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer routes from GPS traces for trips with no route and for all trips in the test period."""
    return routes.infer_routes(*read_pings_and_trips(spark, data_dir), FIRST_TEST_DAY)


def stop_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer bus stops from locations where many trips are stationary."""
    return stops.discover_stops(*read_pings_and_trips(spark, data_dir))


def stop_to_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running times between each line's consecutive stops by hour, as a basis for timetables."""
    return running_times.running_times(*read_pings_and_trips(spark, data_dir))


def route_shape_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one representative polyline per route and direction."""
    return shapes.route_shapes(*read_pings_and_trips(spark, data_dir))


def unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip by how far its path, speeds and reporting deviate from its route's baseline."""
    return outliers.score_trips(*read_pings_and_trips(spark, data_dir))
