"""Plans that load data into a copy of the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from buswake.analytics import inventory
from buswake.jobs import daily, load
from buswake.jobs.service_report import ServiceReport
from buswake.operators import cleaning, messages, trips
from buswake.operators.joins import join_summary
from buswake.plans.workspace import (
    create_empty_feeds,
    create_empty_store,
    read_pings_and_trips,
    read_raw_pings,
    read_roster_from_file,
    create_seeded_store,
    read_stored_pings,
)
from buswake.session import run_in_parallel, make_work_path
from buswake.sources.capture import read_table


def table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the three stored tables into a new store, and summarize its contents."""
    return inventory.summarize_tables(
        create_seeded_store(spark, data_dir, "trip", "breadcrumb", "stop_event")
    )


def load_breadcrumbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, clean and load the raw pings as one batch, and return the whole breadcrumb table."""
    store = create_seeded_store(spark, data_dir, "trip", "breadcrumb")
    load.load_pings(store, load.as_single_batch(read_raw_pings(spark, data_dir)))
    return store.breadcrumb.read().drop("ping_date")


def load_stop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stop messages as one batch, update the trips, and return the whole stop-event table."""
    store = create_seeded_store(spark, data_dir, "trip", "stop_event")
    load.load_stop_events(
        store, load.as_single_batch(read_table(spark, data_dir, "stop_message"))
    )
    return store.stop_event.read()


def daily_feed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds' captured responses for all days, and return every trip with its ping count."""
    store, roster = run_in_parallel(
        spark,
        lambda: create_seeded_store(
            spark, data_dir, "trip", "breadcrumb", "stop_event"
        ),
        lambda: read_roster_from_file(spark, data_dir),
    )
    daily.run_days(
        store,
        create_empty_feeds(spark),
        roster,
        read_table(spark, data_dir, "breadcrumb_response"),
        read_table(spark, data_dir, "stop_page"),
    )
    ping_counts_df = (
        store.breadcrumb.read().groupBy("trip_id").agg(expr("count(*) AS pings"))
    )
    return store.trips().join(ping_counts_df, "trip_id", "left").fillna(0, "pings")


def refresh_service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the route/day service report, load both feeds, and return the refreshed report with pre-load counts."""
    store = create_seeded_store(spark, data_dir, "trip", "breadcrumb", "stop_event")
    report = ServiceReport(store, make_work_path(spark, "report"))
    report.refresh()
    previous_counts_df = report.read().selectExpr(
        "route_id", "ping_date", "pings AS pings_before"
    )
    run_in_parallel(
        spark,
        lambda: load.load_pings(
            store, load.as_single_batch(read_raw_pings(spark, data_dir))
        ),
        lambda: load.insert_stop_events(
            store, load.as_single_batch(read_table(spark, data_dir, "stop_message"))
        ),
    )
    store.update_trips()
    report.refresh()
    return join_summary(
        report.read(), previous_counts_df, ["route_id", "ping_date"], "left"
    ).fillna(0, "pings_before")


def merge_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a placeholder for each new trip in the raw pings, and return the whole trip table."""
    store = create_seeded_store(spark, data_dir, "trip")
    load.insert_trips(
        store,
        cleaning.clean(read_raw_pings(spark, data_dir)).withColumn("batch", lit(0)),
    )
    return store.trips()


def merge_new_breadcrumbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ping load and return the rows it would insert into the breadcrumb table."""
    staged_df = cleaning.to_breadcrumbs(cleaning.clean(read_raw_pings(spark, data_dir)))
    return staged_df.join(
        read_stored_pings(spark, data_dir), ["trip_id", "tstamp"], "left_anti"
    ).select(staged_df.columns)


def merge_new_stop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the stop-event load and return the rows it would insert into the stop-event table."""
    staged_df = messages.deduplicate_stop_events(
        messages.decode_stop_events(read_table(spark, data_dir, "stop_message"))
    )
    return staged_df.join(
        read_table(spark, data_dir, "stored_stop_event"), "trip_id", "left_anti"
    )


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the trips from all stored stop events, and return the trip table as downstream queries see it."""
    store = create_seeded_store(spark, data_dir, "trip", "stop_event")
    store.update_trips()
    return store.trips()


def pings_with_known_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored pings that match a stored trip. Orphan pings are quarantined in a separate table."""
    return load.quarantine_orphan_pings(
        create_empty_store(spark), *read_pings_and_trips(spark, data_dir)
    )


def pings_with_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored pings to their trip's route, vehicle, service key and direction."""
    return trips.with_trip_attributes(*read_pings_and_trips(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each trip is present in both feeds, consistent across them, and enriched from its stop event."""
    return inventory.reconciliation(
        *read_pings_and_trips(spark, data_dir),
        read_table(spark, data_dir, "stored_stop_event")
    )
