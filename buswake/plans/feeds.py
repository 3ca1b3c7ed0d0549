"""Plans that fetch, publish and decode the ping and stop-event feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from buswake import schemas
from buswake.analytics import ridership
from buswake.analytics.deliveries import profile_fields, count_messages_per_vehicle
from buswake.jobs import fetch, load, publish, retry
from buswake.operators import messages, responses
from buswake.plans.workspace import (
    create_empty_feeds,
    create_empty_store,
    read_raw_pings,
    read_roster_from_file,
)
from buswake.session import (
    checkpoint,
    run_in_parallel,
    repartition_if_small,
    make_work_path,
)
from buswake.sources import roster
from buswake.sources.capture import read_table
from buswake.sources.feeds import PING_FEED, STOP_FEED
from buswake.sources.service import ReplayService, LatestResponseService


def fleet_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster line with its vehicle ID's occurrence count, to detect blanks and duplicates."""
    return roster.count_roster_entries(read_table(spark, data_dir, "roster_line"))


def fetch_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch both feeds for every vehicle and captured day, land the responses, and return each outcome."""
    feeds = create_empty_feeds(spark)
    vehicles = roster.vehicles(read_table(spark, data_dir, "roster_line"))

    def fetch_captured_feed(feed: str, table: str) -> DataFrame:
        responses_df = read_table(spark, data_dir, table)
        run_dates = [
            row.run_date for row in responses_df.select("run_date").distinct().collect()
        ]
        return fetch.fetch_feed(
            feeds, feed, LatestResponseService(responses_df), vehicles, run_dates
        )

    pings_df, stops_df = run_in_parallel(
        spark,
        partial(fetch_captured_feed, PING_FEED, "breadcrumb_response"),
        partial(fetch_captured_feed, STOP_FEED, "stop_page"),
    )
    return pings_df.union(stops_df)


def fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's list of failed vehicles, and return every failed fetch with whether a retry succeeded."""
    feeds = create_empty_feeds(spark)
    responses_df = repartition_if_small(
        read_table(spark, data_dir, "breadcrumb_response")
    )

    def report_failures(feed: str, outcomes_df: DataFrame) -> DataFrame:
        deduplicated_df = checkpoint(outcomes_df.distinct())
        fetch.record_failures(feeds, feed, deduplicated_df.where("failure IS NOT NULL"))
        return responses.find_failed_fetches(deduplicated_df).select(
            lit(feed).alias("feed"), "*"
        )

    pings_df, stops_df = run_in_parallel(
        spark,
        partial(report_failures, PING_FEED, responses.ping_outcomes(responses_df)),
        partial(
            report_failures,
            STOP_FEED,
            responses.page_outcomes(read_table(spark, data_dir, "stop_page")),
        ),
    )
    return pings_df.union(stops_df)


def retry_failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and publish both feeds, retry the failed vehicles, and return their retry outcomes."""
    feeds = create_empty_feeds(spark)
    vehicles = read_roster_from_file(spark, data_dir)

    def run_feed_with_retries(feed: str, table: str) -> DataFrame:
        responses_df = read_table(spark, data_dir, table)
        landing_table = feeds.landed(feed)
        service = ReplayService(responses_df, landing_table)
        run_dates = landing_table.partitions_of(responses_df)
        fetch.fetch_feed(feeds, feed, service, vehicles, run_dates)
        retry.PUBLISHERS[feed](
            feeds, vehicles, landing_table.read(run_dates), run_dates
        )
        return retry.retry_failures(feeds, feed, service, vehicles, run_dates)

    pings_df, stops_df = run_in_parallel(
        spark,
        partial(run_feed_with_retries, PING_FEED, "breadcrumb_response"),
        partial(run_feed_with_retries, STOP_FEED, "stop_page"),
    )
    return pings_df.union(stops_df)


def breadcrumb_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the captured ping responses into one JSON line per element, including vehicles not on the roster."""
    responses_df = responses.deduplicate_fetches(
        read_table(spark, data_dir, "breadcrumb_response")
    )
    return responses.explode_ping_elements(responses.parse_ping_responses(responses_df))


def stop_page_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each heading/table pair in the captured pages, with the reason if it produces no message."""
    return _read_page_sections(spark, data_dir).select(
        "fetch_id", "section_no", "trip_id", "data_rows", "outcome"
    )


def stop_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid table's first data row, tab-joined with its trip ID, including vehicles not on the roster."""
    return (
        _read_page_sections(spark, data_dir)
        .where("outcome = 'ok'")
        .select("fetch_id", "section_no", "trip_id", "width", "payload")
    )


def stop_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate boardings, alightings and dwell time by route and stop, using all rows of the captured pages."""
    return ridership.aggregate_stop_boardings(read_table(spark, data_dir, "stop_page"))


def _read_page_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_page_sections(
        responses.deduplicate_fetches(read_table(spark, data_dir, "stop_page"))
    )


def publish_breadcrumbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ping publisher over all captured days and return the published messages."""
    feeds = create_empty_feeds(spark)
    publish.publish_pings(
        feeds,
        read_roster_from_file(spark, data_dir),
        read_table(spark, data_dir, "breadcrumb_response"),
    )
    return feeds.ping_topic.read().select(
        "fetch_id", "element_no", "run_date", "vehicle_id", "field_count", "payload"
    )


def publish_stop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stop-event publisher over all captured days and return the published messages."""
    feeds = create_empty_feeds(spark)
    publish.publish_stop_events(
        feeds,
        read_roster_from_file(spark, data_dir),
        read_table(spark, data_dir, "stop_page"),
    )
    return feeds.stop_topic.read().select(
        "fetch_id", "section_no", "run_date", "vehicle_id", "payload"
    )


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw pings to a topic as JSON, and return each message with its decoded fields."""
    topic_path = make_work_path(spark, "topic")
    publish.replay_pings(read_raw_pings(spark, data_dir), topic_path)
    published_df = spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(topic_path)
    return messages.decode_pings(published_df).select(
        "ingest_seq", "payload", *schemas.PING_FIELDS
    )


def breadcrumb_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every ping message into a typed row. Messages that are not JSON objects are also quarantined."""
    batch_df = repartition_if_small(
        read_table(spark, data_dir, "breadcrumb_message")
    ).withColumn("batch", lit(0))
    return load.decode_ping_messages(create_empty_store(spark), batch_df).drop(
        "arrival_ts", "batch"
    )


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ping message keys and value types per day, reporting missing, mistyped and unknown fields."""
    return profile_fields(
        repartition_if_small(read_table(spark, data_dir, "breadcrumb_message"))
    )


def stop_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every stop message into a typed row or a reject reason. Rejected messages are also quarantined."""
    decoded_df = messages.decode_stop_events(
        read_table(spark, data_dir, "stop_message")
    )
    load.quarantine_stop_messages(
        create_empty_store(spark), decoded_df.withColumn("batch", lit(0)), [0]
    )
    return decoded_df.drop("arrival_ts", "payload")


def message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's messages per roster vehicle, from unlisted vehicles, and in total."""
    vehicles = roster.vehicles(read_table(spark, data_dir, "roster_line"))
    vehicle_ids_by_feed = {
        PING_FEED: read_raw_pings(spark, data_dir).select(
            col("vehicle_id").cast("string")
        ),
        STOP_FEED: read_table(spark, data_dir, "stop_message").select(
            substring_index("payload", "\t", 1).alias("vehicle_id")
        ),
    }
    pings_df, stops_df = (
        count_messages_per_vehicle(df, vehicles).select(lit(feed).alias("feed"), "*")
        for feed, df in vehicle_ids_by_feed.items()
    )
    return pings_df.union(stops_df)
