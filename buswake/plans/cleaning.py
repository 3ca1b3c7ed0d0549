"""Plans for the individual cleaning steps, treating all raw pings as one batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from buswake.analytics import deliveries
from buswake.functions import clock
from buswake.operators import cleaning
from buswake.plans.workspace import (
    create_empty_store,
    read_pings_and_trips,
    read_raw_pings,
    read_stored_pings,
)
from buswake.session import checkpoint


def _read_cleaned_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(read_raw_pings(spark, data_dir))


def _read_timestamped_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_pings = read_raw_pings(spark, data_dir).select(
        "ingest_seq", "opd_date", "act_time"
    )
    return cleaning.with_timestamp(cleaning.with_service_date(raw_pings)).withColumn(
        "service_key", clock.day_type()
    )


def parse_service_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping's raw service date and its parsed value, which is null if parsing fails."""
    return read_raw_pings(spark, data_dir).select(
        "ingest_seq", "opd_date", clock.service_date().alias("parsed_date")
    )


def fill_service_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping's service date before and after filling nulls from neighbouring rows in the batch."""
    dated_pings = cleaning.with_service_date(
        read_raw_pings(spark, data_dir).select("ingest_seq", "opd_date")
    )
    return dated_pings.selectExpr(
        "ingest_seq",
        "IF(origin = 'own', service_date, NULL) AS parsed_date",
        "service_date",
    )


def fill_service_date_by_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping's service date and its origin, filling nulls only from the same trip."""
    dated_pings = cleaning.with_service_date_from_trip(
        read_raw_pings(spark, data_dir).select(
            "ingest_seq", "event_no_trip", "opd_date"
        )
    )
    return dated_pings.selectExpr(
        "ingest_seq", "event_no_trip AS trip_id", "service_date", "origin"
    )


def event_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ping's local timestamp and service key (day type)."""
    return _read_timestamped_pings(spark, data_dir).select(
        "ingest_seq", "tstamp", "service_key"
    )


def service_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings per service date and service key. Pings after midnight get the next day's key."""
    return (
        _read_timestamped_pings(spark, data_dir)
        .groupBy("service_date", "service_key")
        .agg(expr("count(*) AS pings"))
    )


def trip_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfiltered odometer speed of every ping that has a trip and a timestamp."""
    return (
        _read_cleaned_pings(spark, data_dir)
        .select("ingest_seq", "trip_id", "tstamp", "speed")
        .dropna(subset=["trip_id", "tstamp"])
    )


def speed_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pings whose speed is non-null and at most the maximum valid speed."""
    return trip_speed(spark, data_dir).where(cleaning.within_speed_limit())


def drop_null_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw pings that have both coordinates."""
    return (
        cleaning.nan_as_null(read_raw_pings(spark, data_dir))
        .where(cleaning.has_position())
        .drop("arrival_ts")
    )


def breadcrumb_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows staged for the breadcrumb table, deduplicated by trip and second."""
    return cleaning.to_breadcrumbs(_read_cleaned_pings(spark, data_dir))


def trip_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placeholder rows staged for the trip table."""
    return cleaning.build_placeholder_trips(_read_cleaned_pings(spark, data_dir))


def dropped_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the pings dropped by cleaning, keeping their raw values, and return them with the drop reason."""
    quarantine_table = create_empty_store(spark).dropped_ping
    quarantine_table.insert_new(
        cleaning.dropped(_read_cleaned_pings(spark, data_dir)).withColumn(
            "batch", lit(0)
        ),
        [0],
    )
    return quarantine_table.read().selectExpr(
        "ingest_seq", "reason", "event_no_trip AS trip_id", "tstamp", "speed"
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw pings as rejected, removed, duplicate or staged, and count the rows a load would insert."""
    outcomes = checkpoint(
        _read_cleaned_pings(spark, data_dir).select("trip_id", "tstamp", "reason")
    )
    return deliveries.audit_load(outcomes, *read_pings_and_trips(spark, data_dir))


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned pings that a merge skips because their key already exists, with the stored speed."""
    return deliveries.find_ignored_updates(
        _read_cleaned_pings(spark, data_dir), read_stored_pings(spark, data_dir)
    )
