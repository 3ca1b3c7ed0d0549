"""Streaming deduplication of redelivered topic messages."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, sha2, unhex
from pyspark.sql.streaming import StreamingQuery

from buswake import schemas
from buswake.functions import clock
from buswake.session import checkpoint
from buswake.sources.table import Table
from buswake.streaming.runner import start_stream

# The state store retains digests for this many days before the latest arrival date.
STATE_RETENTION_DAYS = 2

# Watermarks start at 1970, so offset the dates to put every date from year 1 onwards after the epoch.
_WATERMARK_TIME_EXPR = "timestamp_seconds((unix_date(arrival_date) + 1000000L) * 86400)"

_DEDUP_KEY = ("digest", "arrival_date")


class FirstDeliveries:
    """Writes a deduplicated stream to the topic under ``folder``. Expects micro-batches in ``ingest_seq`` order.

    A duplicate has the same payload as an earlier message on the same UTC day. Seen digests are kept in keyed
    state, so the cost of a micro-batch does not grow with history. The state is only used to identify new digests,
    since it keeps an arbitrary duplicate within a micro-batch; the earliest is then selected by ``ingest_seq``.

    Deduplication falls back to an anti-join against the output topic for late messages whose day has been evicted
    from state, and for the first micro-batch after a start, which may already have been written.
    """

    def __init__(self, messages: DataFrame, folder: str):
        self._messages, self._folder = messages, folder
        schema = f"{schemas.MESSAGE_SCHEMA}, digest binary, arrival_date date"
        self.topic = Table(
            messages.sparkSession,
            f"{folder}/topic",
            schema,
            _DEDUP_KEY,
            "arrival_date",
            gather=False,
        )
        self._newest_day = None

    def start(self, follow: bool = True) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint."""
        keyed = self._messages.where("payload IS NOT NULL").withColumns(
            {
                "arrival_date": clock.utc_date("arrival_ts"),
                "digest": unhex(sha2("payload", 256)),
            }
        )
        unseen_keys = (
            keyed.selectExpr(*_DEDUP_KEY, f"{_WATERMARK_TIME_EXPR} AS day")
            .withWatermark("day", f"{STATE_RETENTION_DAYS} days")
            .dropDuplicates()
            .selectExpr(*_DEDUP_KEY, "true AS unseen")
        )
        self._newest_day = None
        return start_stream(
            keyed.unionByName(unseen_keys, allowMissingColumns=True),
            self._folder,
            self._forward,
            follow,
        )

    def catch_up(self) -> DataFrame:
        """Process all available input and return all messages in the output topic."""
        self.start(follow=False).awaitTermination()
        return self.topic.read().select(schemas.column_names(schemas.MESSAGE_SCHEMA))

    def _forward(self, batch_df: DataFrame, _batch_id: int) -> None:
        agg_exprs = [
            expr(f"min_by({name}, ingest_seq) AS {name}")
            for name in schemas.column_names(schemas.MESSAGE_SCHEMA)
        ]
        deduplicated = checkpoint(
            batch_df.groupBy(*_DEDUP_KEY).agg(
                *agg_exprs, expr("bool_or(unseen) AS unseen")
            )
        )
        days = self.topic.partitions_of(deduplicated)
        if self._newest_day is None:
            days_to_check = days
            self._newest_day = max(
                [
                    date.min,
                    *days,
                    *map(date.fromisoformat, self.topic.stored_partitions()),
                ]
            )
        else:
            days_to_check = [
                day
                for day in days
                if (self._newest_day - day).days >= STATE_RETENTION_DAYS
            ]
            self._newest_day = max([self._newest_day, *days])
        candidates = deduplicated.where(
            col("unseen") | col("arrival_date").isin(days_to_check)
        )
        if days:
            self.topic.insert_new(candidates, days_to_check)
