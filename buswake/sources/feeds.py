"""Feed tables for the publishers' fetched responses, published messages and reports."""

from pyspark.sql import SparkSession

from buswake import schemas
from buswake.sources.table import Table

PING_FEED = "breadcrumb"
STOP_FEED = "stop"

_REQUEST_SCHEMA = "fetch_id bigint, run_date date, vehicle_id string"
_PING_MESSAGE_SCHEMA = (
    f"{schemas.MESSAGE_SCHEMA}, {_REQUEST_SCHEMA}, element_no int, field_count int"
)
_STOP_MESSAGE_SCHEMA = f"{schemas.MESSAGE_SCHEMA}, {_REQUEST_SCHEMA}, section_no int"
_PAGE_WARNING_SCHEMA = f"{_REQUEST_SCHEMA}, section_no int, warning string"


class Feeds:
    """The feed tables under one directory, each partitioned by request date.

    Either topic can be streamed with `buswake.sources.topic.read_topic`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.ping_topic = self._by_day(
            f"topic/{PING_FEED}",
            _PING_MESSAGE_SCHEMA,
            "fetch_id",
            "element_no",
            gather=False,
        )
        self.stop_topic = self._by_day(
            f"topic/{STOP_FEED}",
            _STOP_MESSAGE_SCHEMA,
            "fetch_id",
            "section_no",
            gather=False,
        )
        self.page_warning = self._by_day(
            "page_warning",
            _PAGE_WARNING_SCHEMA,
            "fetch_id",
            "section_no",
            null_keys=True,
        )

    def topic(self, feed: str) -> Table:
        """Return the table of messages published for a feed."""
        return {PING_FEED: self.ping_topic, STOP_FEED: self.stop_topic}[feed]

    def issued(self, feed: str) -> Table:
        """Return the table of sequence ranges permanently reserved for each response's messages.

        A range starts at ``first_seq`` and has length ``numbers``.
        """
        schema = "fetch_id bigint, first_seq bigint, numbers bigint, run_date date"
        return self._by_day(f"issued/{feed}", schema, "fetch_id", gather=False)

    def retry_lists(self, feed: str) -> str:
        """Return the export path for vehicles to retry, with one partition per day, e.g. ``run_date=2023-02-05``."""
        return f"{self.path}/retry/{feed}"

    def landed(self, feed: str) -> Table:
        """Return the landing table of all service responses for a feed."""
        return self._by_day(f"landed/{feed}", schemas.RESPONSE_SCHEMA, "fetch_id")

    def failed_vehicles(self, feed: str) -> Table:
        """Return the table of vehicles with a failed fetch on each day."""
        return self._by_day(
            f"failed/{feed}",
            "vehicle_id string, run_date date",
            "vehicle_id",
            "run_date",
        )

    def _by_day(self, name: str, schema: str, *key_cols: str, **options) -> Table:
        return Table(
            self.spark, f"{self.path}/{name}", schema, key_cols, "run_date", **options
        )
