"""The data store: tables written by load jobs and read by maps and analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buswake import schemas
from buswake.operators import trips as trip_links
from buswake.sources.table import Table

_DATED_BREADCRUMB_SCHEMA = f"{schemas.BREADCRUMB_SCHEMA}, ping_date date"
_DROPPED_PING_SCHEMA = (
    f"{schemas.RAW_PING_SCHEMA}, reason string, tstamp timestamp_ntz, speed double"
)
_REJECTED_MESSAGE_SCHEMA = f"{schemas.MESSAGE_SCHEMA}, reject_reason string"


class Store:
    """The tables under a single root folder.

    The ping feed writes ``trip`` and ``breadcrumb``; the stop-event feed writes ``stop_event`` and
    ``trip_update``. Each table has a single writer, so both feeds can run concurrently. Trips are merge-on-read:
    a row in ``trip_update`` supersedes the matching row in ``trip``, so an update writes only changed trips.
    `trips` returns the merged view.
    """

    def __init__(self, spark: SparkSession, path: str):
        def make_table(name: str, schema: str, *key: str, **options) -> Table:
            return Table(spark, f"{path}/{name}", schema, key, **options)

        def make_batch_table(name: str, schema: str, *key: str, **options) -> Table:
            return make_table(
                name,
                f"{schema}, batch bigint",
                *key,
                "batch",
                partition="batch",
                **options,
            )

        self.spark = spark
        self.path = path
        self.trip = make_table("trip", schemas.TRIP, "trip_id")
        self.trip_update = make_table("trip_update", schemas.TRIP, "trip_id")
        self.breadcrumb = make_table(
            "breadcrumb",
            _DATED_BREADCRUMB_SCHEMA,
            "trip_id",
            "tstamp",
            partition="ping_date",
        )
        self.stop_event = make_table("stop_event", schemas.STOP_EVENT_SCHEMA, "trip_id")

        self.finding = make_batch_table(
            "finding",
            schemas.FINDING_SCHEMA,
            "ingest_seq",
            "trip_id",
            "rule",
            "field",
            null_keys=True,
        )
        self.dropped_ping = make_batch_table(
            "quarantine/dropped_ping", _DROPPED_PING_SCHEMA, "ingest_seq"
        )
        self.bad_ping_message = make_batch_table(
            "quarantine/ping_message", schemas.MESSAGE_SCHEMA, "ingest_seq"
        )
        self.bad_stop_message = make_batch_table(
            "quarantine/stop_message", _REJECTED_MESSAGE_SCHEMA, "ingest_seq"
        )
        self.orphan_ping = make_table(
            "quarantine/orphan_ping", schemas.BREADCRUMB_SCHEMA, "trip_id", "tstamp"
        )

    def trips(self, within: str = "true") -> DataFrame:
        """Return the current trips with all updates applied. ``within`` is a SQL predicate on ``trip_id``."""
        updates = self.trip_update.read().where(within)
        return (
            self.trip.read()
            .where(within)
            .join(updates, "trip_id", "left_anti")
            .unionByName(updates)
        )

    def update_trips(self, within: str = "true") -> int:
        """Update trips with the attributes of their stored stop events and return the number of trips changed."""
        stop_events = self.stop_event.read().where(within)
        return self.trip_update.append(
            trip_links.find_pending_updates(self.trips(within), stop_events)
        )


def with_ping_date(pings: DataFrame) -> DataFrame:
    """Add the partition column of the breadcrumb table."""
    return pings.withColumn("ping_date", col("tstamp").cast("date"))
