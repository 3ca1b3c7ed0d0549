"""Running aggregates over the live feeds.

Each is a streaming aggregation. Spark partially aggregates each task to one row per key before the shuffle, so a
high-volume trip or vehicle causes no skew, and only changed keys are written.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from buswake.functions import clock, geo
from buswake.operators import cleaning, messages, quality
from buswake.operators.zones import join_boxes
from buswake.sources import files
from buswake.streaming.runner import BatchLog, start_stream

log = logging.getLogger(__name__)

MICRO_BATCHES_PER_SNAPSHOT = 100


class LiveTable:
    """A table under ``folder`` that a streaming aggregation keeps up to date.

    Each micro-batch writes its changed rows. A full snapshot is written periodically, so readers
    only need the latest snapshot and the changes since.

    ``read_filter`` is the SQL predicate that selects the result rows. ``on_change`` is called with the
    rows changed by each micro-batch.
    """

    def __init__(
        self,
        aggregate: DataFrame,
        key: Sequence[str],
        folder: str,
        read_filter: str = "true",
        on_change: Callable[[DataFrame], None] | None = None,
    ):
        self._spark = aggregate.sparkSession
        self._aggregate = aggregate
        self._folder = folder
        self._shown = read_filter
        self._on_change = on_change
        self._changes = BatchLog(aggregate, f"{folder}/changes", key)
        self._snapshot_mark = f"{folder}/last_snapshot"

    def start(self, follow: bool = True) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint."""
        return start_stream(
            self._aggregate, self._folder, self._record, follow, "update"
        )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the table."""
        self.start(follow=False).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the table as of the latest micro-batch."""
        return self._all_rows().where(self._shown)

    def _all_rows(self) -> DataFrame:
        has_snapshot = files.matches(self._spark, self._snapshot_mark)
        snapshot_id = (
            int(files.read_text(self._spark, self._snapshot_mark))
            if has_snapshot
            else 0
        )
        return self._changes.latest(
            list(range(snapshot_id, snapshot_id + MICRO_BATCHES_PER_SNAPSHOT + 1))
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._changes.write(batch_df, batch_id) and self._on_change:
            self._on_change(self._changes.table.read([batch_id]))
        if batch_id > 0 and batch_id % MICRO_BATCHES_PER_SNAPSHOT == 0:
            self._changes.write(self._all_rows(), batch_id)
            files.write_text(self._spark, self._snapshot_mark, str(batch_id))


def message_counts(feeds: Mapping[str, DataFrame], folder: str) -> LiveTable:
    """Track the message count and latest arrival time of each named feed, logging counts as they change."""

    def log_counts(changes: DataFrame) -> None:
        for row in changes.collect():
            log.info("Feed %s: %d messages received", row.feed, row.messages)

    arrivals = [
        stream.select(lit(feed).alias("feed"), "arrival_ts")
        for feed, stream in feeds.items()
    ]
    counts = (
        reduce(DataFrame.union, arrivals)
        .groupBy("feed")
        .agg(expr("count(*) AS messages"), expr("max(arrival_ts) AS last_arrival"))
    )
    return LiveTable(counts, ["feed"], folder, on_change=log_counts)


def validation_counts(raw: DataFrame, folder: str) -> LiveTable:
    """Count violations of each row-level rule per minute of arrival time.

    There is no watermark, so late rows always update their window. State is one row per minute, regardless of volume.
    """
    minute = expr(
        "timestamp_micros(unix_micros(arrival_ts) - pmod(unix_micros(arrival_ts), 60000000))"
    )
    counts = raw.groupBy(minute.alias("window_start")).agg(
        *quality.violation_counters(quality.row_violation_conditions())
    )
    return LiveTable(counts, ["window_start"], folder)


def zone_counts(raw: DataFrame, zones: DataFrame, folder: str) -> LiveTable:
    """Count pings per zone bounding box and 15-minute event-time window.

    Buses can upload days late, so there is no watermark and late pings always update their window. State is one
    counter per zone and window, regardless of volume.
    """
    counts = (
        join_boxes(_extract_timestamped_positions(raw), zones)
        .groupBy("zone_id", clock.floor_to_quarter_hour(col("second")).alias("slot"))
        .agg(expr("count(*) AS pings"))
        .select(
            "zone_id",
            clock.from_epoch_seconds(col("slot")).alias("window_start"),
            "pings",
        )
    )
    return LiveTable(counts, ["zone_id", "window_start"], folder)


def last_positions(raw: DataFrame, folder: str) -> LiveTable:
    """Track each vehicle's latest position by event time. Late or redelivered pings never overwrite a newer one."""
    ordering_key = "struct(second, ~ingest_seq)"
    latest = (
        _extract_timestamped_positions(raw.where("vehicle_id IS NOT NULL"))
        .where(geo.has_gps_fix())
        .groupBy("vehicle_id")
        .agg(
            expr(
                f"max_by(struct(tstamp, ingest_seq, trip_id, latitude, longitude), {ordering_key}) AS ping"
            )
        )
    )
    return LiveTable(latest.select("vehicle_id", "ping.*"), ["vehicle_id"], folder)


def trip_matches(raw: DataFrame, stop_messages: DataFrame, folder: str) -> LiveTable:
    """Match each trip in the ping stream to its first stop event, regardless of which feed arrives first.

    A stream-stream join would buffer every ping until its stop event arrived. Aggregating the union of both
    feeds needs only one small state row per trip.
    """
    pings = raw.selectExpr("event_no_trip AS trip_id", "arrival_ts AS ping_arrival")
    stops = messages.decode_stop_events(stop_messages).selectExpr(
        "trip_id",
        "ingest_seq AS stop_seq",
        "struct(route_number, service_key, direction, arrival_ts AS stop_arrival) AS stop",
    )
    matched = (
        pings.unionByName(stops, allowMissingColumns=True)
        .where("trip_id IS NOT NULL")
        .groupBy("trip_id")
        .agg(
            expr("count(ping_arrival) AS pings"),
            expr("min(ping_arrival) AS first_ping_arrival"),
            expr("min_by(stop, stop_seq) AS stop"),
        )
    )
    return LiveTable(
        matched.select("trip_id", "pings", "first_ping_arrival", "stop.*"),
        ["trip_id"],
        folder,
        "pings > 0",
    )


def _extract_timestamped_positions(raw: DataFrame) -> DataFrame:
    """Return the pings that have a position and an event time without imputation from other pings."""
    positioned = cleaning.nan_as_null(
        raw.where(col("act_time").between(0, quality.MAX_ACT_TIME))
    )
    timestamped = cleaning.with_timestamp(
        cleaning.with_parsed_service_date(positioned.where(cleaning.has_position()))
    )
    return timestamped.where("second IS NOT NULL").withColumnsRenamed(
        {
            "event_no_trip": "trip_id",
            "gps_latitude": "latitude",
            "gps_longitude": "longitude",
        }
    )
