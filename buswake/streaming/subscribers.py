"""The ping and stop-event subscribers, which consume the topics and keep the store up to date."""

import logging
import threading
import time
from abc import ABC, abstractmethod
from contextlib import suppress
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from buswake import schemas
from buswake.jobs import load
from buswake.operators.joins import with_join_hint
from buswake.operators.messages import decode_pings, nullify_accepted_payloads
from buswake.operators.trips import build_trip_id_range_filter
from buswake.session import repartition_if_small
from buswake.sources import files
from buswake.sources.store import Store
from buswake.streaming.runner import (
    IDLE_TIMEOUT_S,
    BatchLog,
    ProgressStore,
    start_stream,
)

log = logging.getLogger(__name__)

POLL_INTERVAL_S = 60


@dataclass(frozen=True)
class IngestProgress:
    """The last fully ingested micro-batch and the cumulative message count."""

    micro_batch: int = -1
    messages: int = 0


class ArrivalWindow(NamedTuple):
    """A tumbling window, one idle timeout long, with the arrival time and micro-batch ranges of its buffered pings."""

    start_us: int
    first_us: int
    last_us: int
    first_micro_batch: int
    last_micro_batch: int


@dataclass(frozen=True)
class BufferState:
    """The `ArrivalWindow` values of all pings buffered in the inbox, as of a micro-batch. At most 480 per day."""

    micro_batch: int = -1
    spans: list = field(default_factory=list)


class Subscriber(ABC):
    """Ingests a message stream in micro-batches and periodically flushes pending changes to the store.

    All state is persisted under ``folder``, so a new subscriber on the same folder resumes where the previous
    one stopped, even after a crash.
    """

    def __init__(
        self,
        messages: DataFrame,
        store: Store,
        folder: str,
        idle_s: float = IDLE_TIMEOUT_S,
    ):
        self.messages = messages
        self.store = store
        self.folder = folder
        self.idle_s = idle_s
        self.marks = ProgressStore(store.spark, folder)
        self.received = self.marks.recall(IngestProgress)
        self._drained_at: IngestProgress | None = None
        self._busy = threading.Lock()
        self._stopping = threading.Event()
        self._last_intake = time.monotonic()

    def run(
        self, follow: bool = False, end: bool = True, poll_s: float = POLL_INTERVAL_S
    ) -> int:
        """Consume what is on the topic, or with ``follow`` go on until `stop`. Returns all messages received.

        ``end`` says that the stream is over, so that whatever is still held gets loaded. Leave it off for a
        restart in the middle of a burst.
        """
        query = start_stream(self.messages, self.folder, self._receive, follow)
        self._drained_at = None
        if follow:
            threading.Thread(
                target=self._note_drains, args=[query], daemon=True
            ).start()
        try:
            self._watch(query, poll_s)
            caught_up = not query.isActive or self._is_drained(query)
        finally:
            query.stop()
        if end or caught_up:
            with self._busy:
                self.settle(everything=end)
        return self.received.messages

    def stop(self) -> None:
        """Request a graceful shutdown of `run`. Safe to call from another thread or a signal handler."""
        self._stopping.set()

    @abstractmethod
    def take(self, messages: DataFrame, batch_id: int) -> int:
        """Persist a micro-batch and return its message count. The micro-batch may be replayed after a restart."""

    @abstractmethod
    def settle(self, everything: bool) -> None:
        """Flush pending changes to the store. ``everything`` is true once the feed is idle or has ended."""

    def inputs(self) -> object:
        """Return a token that changes whenever there is new data to flush."""
        return self.received

    def _watch(self, query: StreamingQuery, poll_s: float) -> None:
        """Flush at every poll while the query runs, unless nothing has changed since the feed went idle.

        Backlog files are read in arbitrary order, so flushing is deferred until the backlog is drained.
        """
        next_poll = time.monotonic() + poll_s
        flushed_token = None
        while not self._stopping.is_set() and not query.awaitTermination(1):
            with self._busy:
                input_token, now = self.inputs(), time.monotonic()
                if (
                    now >= next_poll
                    and input_token != flushed_token
                    and self._is_drained(query)
                ):
                    is_idle = now - self._last_intake > self.idle_s
                    self.settle(everything=is_idle)
                    next_poll, flushed_token = now + poll_s, (
                        input_token if is_idle else None
                    )

    def _is_drained(self, query: StreamingQuery) -> bool:
        """Return whether the backlog is drained. Query status alone also reports no data between micro-batches."""
        return self._drained_at == self.received and not query.status["isDataAvailable"]

    def _note_drains(self, query: StreamingQuery) -> None:
        """Record ingest progress whenever the query runs out of input. Query failures are raised by `_watch`."""
        with suppress(StreamingQueryException):
            while query.isActive:
                progress = self.received
                query.processAllAvailable()
                if query.isActive:
                    self._drained_at = progress

    def _receive(self, messages: DataFrame, batch_id: int) -> None:
        with self._busy:
            if batch_id > self.received.micro_batch:
                total = self.received.messages + self.take(messages, batch_id)
                self._last_intake = time.monotonic()
                self.received = self.marks.record(IngestProgress(batch_id, total))
                log.info("%d messages received", total)


class StopEventSubscriber(Subscriber):
    """Stores each trip's first stop event from micro-batches in ``ingest_seq`` order, and updates the trips.

    The first flush after a start updates all trips. Later flushes read only the trip id ranges of newly added files.
    """

    def __init__(
        self,
        messages: DataFrame,
        store: Store,
        folder: str,
        idle_s: float = IDLE_TIMEOUT_S,
    ):
        super().__init__(messages, store, folder, idle_s)
        self._settled_files: set[str] | None = None

    def take(self, messages: DataFrame, batch_id: int) -> int:
        reports = load.insert_stop_events(
            self.store, messages.withColumn("batch", lit(batch_id))
        )
        return sum(report.messages for report in reports)

    def settle(self, everything: bool) -> None:
        spark = self.store.spark
        folders = (self.store.trip.path, self.store.stop_event.path)
        stored_files = {
            f"{folder}/{name}"
            for folder in folders
            for name in files.list_names(spark, f"{folder}/*.parquet")
        }
        if self._settled_files is None:
            log.info("%d trips updated", self.store.update_trips())
        elif new_files := stored_files - self._settled_files:
            trip_filter = build_trip_id_range_filter(
                spark.read.schema("trip_id bigint").parquet(*new_files)
            )
            log.info("%d trips updated", self.store.update_trips(trip_filter))
        self._settled_files = stored_files

    def inputs(self) -> object:
        """Include the trip file count in the token, since trips stored after their stop events also need updating."""
        return self.received, files.count(
            self.store.spark, f"{self.store.trip.path}/*.parquet"
        )


class PingSubscriber(Subscriber):
    """Loads the ping stream one burst at a time.

    Speeds and imputed dates depend on which pings are cleaned together, and micro-batch boundaries are
    arbitrary. Decoded pings are therefore buffered in an inbox table until a gap of more than ``idle_s``
    between arrivals ends their burst. Each burst is then loaded as one batch, regardless of micro-batch
    size limits or subscriber restarts.

    Each micro-batch is summarised once into windows one idle timeout long. A burst can only end between windows,
    so polling needs only that summary, and the inbox is read only when loading.
    """

    def __init__(
        self,
        messages: DataFrame,
        store: Store,
        folder: str,
        idle_s: float = IDLE_TIMEOUT_S,
    ):
        super().__init__(messages, store, folder, idle_s)
        self._inbox = BatchLog(
            decode_pings(messages), f"{folder}/inbox", ["ingest_seq"]
        )
        self._idle_us = round(idle_s * 1_000_000)
        self._span_start = expr(
            f"unix_micros(arrival_ts) - pmod(unix_micros(arrival_ts), {self._idle_us})"
        )

    def take(self, messages: DataFrame, batch_id: int) -> int:
        self._inbox.write(
            nullify_accepted_payloads(decode_pings(repartition_if_small(messages))),
            batch_id,
        )
        ingested = self._inbox.table.read([batch_id])
        window_stats = (
            ingested.groupBy(when(col("accepted"), self._span_start))
            .agg(
                unix_micros(F.min("arrival_ts")),
                unix_micros(F.max("arrival_ts")),
                count("*").alias("messages"),
            )
            .collect()
        )
        new_windows = [
            ArrivalWindow(*row[:3], batch_id, batch_id)
            for row in window_stats
            if row[0] is not None
        ]
        if len(new_windows) < len(window_stats):
            rejected = ingested.where("NOT accepted").withColumnRenamed(
                "micro_batch", "batch"
            )
            self.store.bad_ping_message.insert_new(rejected, [batch_id])
        state = self.marks.recall(BufferState)
        if batch_id > state.micro_batch:
            self.marks.record(
                BufferState(
                    batch_id,
                    _merge_windows(
                        [*map(ArrivalWindow._make, state.spans), *new_windows]
                    ),
                )
            )
        return sum(row.messages for row in window_stats)

    def settle(self, everything: bool) -> None:
        state, bursts = self.marks.recall(BufferState), []
        for window in map(ArrivalWindow._make, state.spans):
            if not bursts or window.first_us - bursts[-1][-1].last_us > self._idle_us:
                bursts.append([])
            bursts[-1].append(window)
        open_burst = bursts.pop() if bursts and not everything else []
        if not bursts:
            return
        windows = [
            {**window._asdict(), "batch": burst[0].first_us}
            for burst in bursts
            for window in burst
        ]
        min_batch_id = min(w["first_micro_batch"] for w in windows)
        max_batch_id = max(w["last_micro_batch"] for w in windows)
        pings_to_load = (
            self._inbox.table.read(list(range(min_batch_id, max_batch_id + 1)))
            .withColumn("start_us", self._span_start)
            .join(
                with_join_hint(
                    self.store.spark.createDataFrame(pa.Table.from_pylist(windows)),
                    len(windows),
                ),
                "start_us",
            )
            .where(
                "accepted AND micro_batch BETWEEN first_micro_batch AND last_micro_batch"
            )
        )
        load.load_pings(
            self.store,
            pings_to_load.select(
                *schemas.column_names(schemas.RAW_PING_SCHEMA), "batch"
            ),
        )
        self.marks.record(BufferState(state.micro_batch, open_burst))


def _merge_windows(windows: list[ArrivalWindow]) -> list[ArrivalWindow]:
    """Merge windows with the same start time and return them in start order."""
    merged = {}
    for window in sorted(windows):
        pairs = zip(window, merged.get(window.start_us, window))
        merged[window.start_us] = ArrivalWindow(
            *(
                agg_func(pair)
                for agg_func, pair in zip((min, min, max, min, max), pairs)
            )
        )
    return list(merged.values())
