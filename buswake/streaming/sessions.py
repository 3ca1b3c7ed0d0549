"""Sessionization of streams based on an idle timeout."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from buswake.session import checkpoint
from buswake.streaming.runner import (
    IDLE_TIMEOUT_S,
    BatchLog,
    ProgressStore,
    start_stream,
)


@dataclass(frozen=True)
class SessionProgress:
    """The last fully written micro-batch, and whether the stream ended with it."""

    micro_batch: int = -1
    ended: bool = False


class Sessionizer:
    """Groups a stream into sessions per ``key``, emitting each session once when it closes.

    A session closes when stream time advances more than ``idle_s`` past its last row, or when the stream ends.
    Each micro-batch is merged with the open sessions of the previous one; older output is not read.

    Spark's built-in session windows require a watermark, which drops late rows and any before 1970. This class keeps
    them: a row that arrives after its session closed is written as a partial session, which `read` merges back in.

    ``measures`` maps input columns to their aggregate function: ``sum``, ``min`` or ``max``.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        measures: Mapping[str, str],
        folder: str,
        idle_s: int = IDLE_TIMEOUT_S,
    ):
        self._key = key
        self._folder = folder
        self._idle_us = idle_s * 1_000_000
        self._measures = {"first_arrival": "min", "last_arrival": "max", **measures}
        self._rows = df.where(col(key).isNotNull()).selectExpr(
            key, "arrival_ts AS first_arrival", "arrival_ts AS last_arrival", *measures
        )
        self._log = BatchLog(
            self._rows.withColumn("open", lit(True)),
            f"{folder}/sessions",
            [key, "first_arrival"],
        )
        self._marks = ProgressStore(df.sparkSession, folder)

    def start(self, follow: bool = True) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint."""
        return start_stream(self._rows, self._folder, self._record, follow)

    def catch_up(self, end: bool = True) -> DataFrame:
        """Process all available input and return all closed sessions. With ``end``, close any open sessions first."""
        self.start(follow=False).awaitTermination()
        if end:
            self._marks.record(replace(self._marks.recall(SessionProgress), ended=True))
        return self.read()

    def read(self) -> DataFrame:
        """Return the sessions that have closed so far."""
        progress = self._marks.recall(SessionProgress)
        committed = self._log.table.read().where(
            f"micro_batch <= {progress.micro_batch}"
        )
        return self._joined(
            committed.where(
                f"NOT open OR ({progress.ended} AND micro_batch = {progress.micro_batch})"
            )
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        # Rows in one timeout-sized bucket share a session, so pre-aggregate to reduce hot keys to a few rows per task.
        bucket = expr(
            f"unix_micros(first_arrival) - pmod(unix_micros(first_arrival), {self._idle_us}) AS piece"
        )
        open_sessions = (
            self._log.table.read([batch_id - 1]).where("open").select(batch_df.columns)
        )
        sessions = checkpoint(
            self._joined(
                self._summed(batch_df.select("*", bucket)).union(open_sessions)
            )
        )
        stream_time_us = (
            sessions.agg(unix_micros(F.max("last_arrival"))).first()[0] or 0
        )
        is_open = unix_micros("last_arrival") >= stream_time_us - self._idle_us
        self._log.write(sessions.withColumn("open", is_open), batch_id)
        self._marks.record(SessionProgress(batch_id))

    def _joined(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge each key's partial sessions that overlap or are within the idle timeout of each other."""
        window = Window.partitionBy(self._key).orderBy("first_arrival", "last_arrival")
        prev_end = F.max("last_arrival").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = partial_sessions.withColumn(
            "starts",
            unix_micros("first_arrival") - unix_micros(prev_end) > self._idle_us,
        )
        return self._summed(
            flagged.withColumn("piece", count_if("starts").over(window))
        )

    def _summed(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in self._measures.items()
        ]
        return df.groupBy(self._key, "piece").agg(*agg_exprs).drop("piece")


def trip_sessions(
    raw: DataFrame, folder: str, idle_s: int = IDLE_TIMEOUT_S
) -> Sessionizer:
    """Build a sessionizer that groups each trip's pings until the trip goes idle."""
    pings = raw.selectExpr(
        "event_no_trip AS trip_id",
        "arrival_ts",
        "1L AS pings",
        "ingest_seq AS first_seq",
    )
    return Sessionizer(
        pings, "trip_id", {"pings": "sum", "first_seq": "min"}, folder, idle_s
    )


def build_burst_sessionizer(
    feed: str, messages: DataFrame, folder: str, idle_s: int = IDLE_TIMEOUT_S
) -> Sessionizer:
    """Build a sessionizer that counts messages and bytes per feed burst, the unit a subscriber buffers and loads."""
    sizes = messages.withColumn("feed", lit(feed)).selectExpr(
        "feed",
        "arrival_ts",
        "1L AS messages",
        "coalesce(octet_length(payload), 0L) AS payload_bytes",
    )
    return Sessionizer(
        sizes, "feed", {"messages": "sum", "payload_bytes": "sum"}, folder, idle_s
    )
