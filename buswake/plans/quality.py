"""Data quality checks for the raw ping feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from buswake import schemas
from buswake.analytics import deliveries
from buswake.operators import quality
from buswake.plans.workspace import (
    create_empty_store,
    read_raw_pings,
    read_stored_pings,
)
from buswake.session import run_in_parallel


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven warning rules over the raw pings, write the findings, and return them."""
    table = create_empty_store(spark).finding
    table.insert_new(
        quality.validate(read_raw_pings(spark, data_dir)).findings.withColumn(
            "batch", lit(0)
        ),
        [0],
    )
    return table.read().select(schemas.column_names(schemas.FINDING_SCHEMA))


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pings missing each required field, per arrival date."""
    return deliveries.count_missing_fields_per_day(read_raw_pings(spark, data_dir))


def check_act_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a finding for each ping whose time falls outside the service day."""
    return quality.findings(read_raw_pings(spark, data_dir), [quality.ACT_TIME])


def check_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a finding for each negative odometer reading."""
    return quality.findings(read_raw_pings(spark, data_dir), [quality.METERS])


def check_hdop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a finding for each non-positive horizontal dilution of precision (HDOP)."""
    return quality.findings(read_raw_pings(spark, data_dir), [quality.HDOP])


def check_zero_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a finding for each ping with coordinates (0, 0)."""
    return quality.findings(read_raw_pings(spark, data_dir), [quality.ZERO_GPS])


def check_monotonic_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips with decreasing or null odometer readings."""
    return quality.find_odometer_faults(read_raw_pings(spark, data_dir))


def check_vehicle_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips reported by multiple vehicles, with each vehicle's ping count."""
    return quality.find_multi_vehicle_trips(read_raw_pings(spark, data_dir))


def check_time_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings per hour of day and flag a skewed distribution."""
    summary_df = quality.time_uniformity(read_raw_pings(spark, data_dir))
    return summary_df.selectExpr(
        "posexplode(hourly) AS (bin, pings)", "mean_pings", "stddev_pings", "skewed"
    )


def check_trip_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each trip's pings are contiguous, ordering stored pings by time and raw pings by arrival."""
    stored_df = read_stored_pings(spark, data_dir)
    raw_df = (
        read_raw_pings(spark, data_dir)
        .withColumnRenamed("event_no_trip", "trip_id")
        .where("trip_id IS NOT NULL")
    )
    by_time_df, by_arrival_df = run_in_parallel(
        spark,
        lambda: quality.trip_transitions(stored_df, ["tstamp", "trip_id"]).selectExpr(
            "'time' AS ordering", "*"
        ),
        lambda: quality.trip_transitions(raw_df, ["ingest_seq"]).selectExpr(
            "'arrival' AS ordering", "*"
        ),
    )
    return by_time_df.union(by_arrival_df)


def vehicle_fault_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count row-level rule violations per vehicle, to identify units that need repair."""
    return deliveries.count_violations_per_vehicle(read_raw_pings(spark, data_dir))


def repeated_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate pings and report whether their readings match."""
    return deliveries.repeated_pings(read_raw_pings(spark, data_dir))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the arrival lag of each service day's pings, to tell when a day is complete."""
    return deliveries.late_deliveries(read_raw_pings(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: trip IDs and vehicles that account for a large share of the feed."""
    return deliveries.find_heavy_hitters(read_raw_pings(spark, data_dir))
