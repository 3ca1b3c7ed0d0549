"""Plans that run the streaming jobs until the captured feeds are fully consumed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from buswake.plans.workspace import create_seeded_store
from buswake.session import run_in_parallel, make_work_path
from buswake.sources.capture import read_table, stream_table
from buswake.sources.feeds import PING_FEED, STOP_FEED
from buswake.streaming import monitors, sessions
from buswake.streaming.redeliveries import FirstDeliveries
from buswake.streaming.subscribers import PingSubscriber, StopEventSubscriber

_TOPICS = {PING_FEED: "breadcrumb_message", STOP_FEED: "stop_message"}


def stream_breadcrumbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ping subscriber over the ping topic, and return the full breadcrumb table."""
    store = create_seeded_store(spark, data_dir, "trip", "breadcrumb")
    topic = stream_table(spark, data_dir, "breadcrumb_message")
    PingSubscriber(topic, store, make_work_path(spark, "subscriber")).run()
    return store.breadcrumb.read().drop("ping_date")


def stream_stop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stop-event subscriber over the stop topic, and return the updated trip table."""
    store = create_seeded_store(spark, data_dir, "trip", "stop_event")
    topic = stream_table(spark, data_dir, "stop_message", at_once=True)
    StopEventSubscriber(topic, store, make_work_path(spark, "subscriber")).run()
    return store.trips()


def stream_idle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each trip's raw pings with a three-minute inactivity gap."""
    raw_pings = stream_table(spark, data_dir, "raw_breadcrumb")
    return sessions.trip_sessions(
        raw_pings, make_work_path(spark, "sessions")
    ).catch_up()


def stream_idle_flushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each burst of messages that a subscriber would buffer and flush after three idle minutes."""

    def sessionise_feed(feed: str) -> DataFrame:
        topic = stream_table(spark, data_dir, _TOPICS[feed])
        return sessions.build_burst_sessionizer(
            feed, topic, make_work_path(spark, "bursts")
        ).catch_up()

    ping_bursts, stop_bursts = run_in_parallel(
        spark, *[partial(sessionise_feed, feed) for feed in _TOPICS]
    )
    return ping_bursts.union(stop_bursts)


def stream_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running message count for each feed."""
    feeds = {
        feed: stream_table(spark, data_dir, table) for feed, table in _TOPICS.items()
    }
    return monitors.message_counts(feeds, make_work_path(spark, "counts")).catch_up()


def stream_validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ping feed's violations of each row-level rule per minute of arrival time."""
    raw_pings = stream_table(spark, data_dir, "raw_breadcrumb")
    return monitors.validation_counts(
        raw_pings, make_work_path(spark, "health")
    ).catch_up()


def stream_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ping topic by dropping redelivered messages."""
    topic = stream_table(spark, data_dir, "breadcrumb_message", at_once=True)
    return FirstDeliveries(topic, make_work_path(spark, "deliveries")).catch_up()


def stream_trip_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trip in the ping stream to its route from the stop-event stream."""
    raw_pings = stream_table(spark, data_dir, "raw_breadcrumb")
    stop_messages = stream_table(spark, data_dir, "stop_message")
    return monitors.trip_matches(
        raw_pings, stop_messages, make_work_path(spark, "matches")
    ).catch_up()


def stream_last_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's last known position."""
    raw_pings = stream_table(spark, data_dir, "raw_breadcrumb")
    return monitors.last_positions(
        raw_pings, make_work_path(spark, "positions")
    ).catch_up()


def stream_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed pings per zone bounding box and 15-minute event-time window."""
    raw_pings = stream_table(spark, data_dir, "raw_breadcrumb")
    zones = read_table(spark, data_dir, "map_zone")
    return monitors.zone_counts(
        raw_pings, zones, make_work_path(spark, "zones")
    ).catch_up()
