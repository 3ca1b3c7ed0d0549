"""Test that streaming jobs match an uninterrupted run despite uneven micro-batches, restarts and crashes."""

import json
import logging
import os
import threading
import time
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from buswake import schemas
from buswake.plans import streams_sql
from buswake.plans.workspace import create_seeded_store
from buswake.sources.capture import TABLE_SCHEMAS, read_table
from buswake.sources.table import Table
from buswake.sources.topic import read_topic
from buswake.streaming import monitors, sessions
from buswake.streaming.redeliveries import FirstDeliveries
from buswake.streaming.subscribers import PingSubscriber, StopEventSubscriber
from tests.support import (
    arrival,
    make_arrow_table,
    assert_same_rows,
    at,
    make_df,
    make_raw_ping,
    collect_rows,
    run_sql,
)


class Feed:
    """A file-backed topic that tests publish rows to incrementally."""

    def __init__(self, spark, folder, name, capture_dir=None):
        self.folder = Path(folder) / name
        self.schema = TABLE_SCHEMAS[name]
        self.sent = 0
        self.stream = read_topic(
            spark, str(self.folder), self.schema, files_per_batch=1
        )
        self.captured = capture_dir and run_sql(
            capture_dir, f"FROM {name} ORDER BY ingest_seq"
        )

    def send(self, rows):
        staging_path = self.folder / ".draft"
        pq.write_table(make_arrow_table(self.schema, rows), staging_path)
        staging_path.rename(self.folder / f"{time.time_ns()}.parquet")
        time.sleep(0.02)

    def deliver_up_to(self, fraction):
        end_offset = int(fraction * len(self.captured))
        if end_offset > self.sent:
            self.send(
                collect_rows(self.captured.slice(self.sent, end_offset - self.sent))
            )
        self.sent = end_offset


def crash_after_next_write(monkeypatch, run_job):
    """Crash a job after it writes a micro-batch but before the batch is committed to the checkpoint."""
    original_append = Table.append

    def append_and_crash(self, *args):
        original_append(self, *args)
        raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the machine is gone"
    ):
        patch.setattr(Table, "append", append_and_crash)
        run_job()


JOBS = {
    "STREAM_MESSAGE_COUNTS": (
        ["breadcrumb_message", "stop_message"],
        lambda pings_df, stops_df, folder, zones_df: monitors.message_counts(
            {"breadcrumb": pings_df, "stop": stops_df}, folder
        ),
    ),
    "STREAM_TRIP_MATCHING": (
        ["raw_breadcrumb", "stop_message"],
        lambda raw_df, stops_df, folder, zones_df: monitors.trip_matches(
            raw_df, stops_df, folder
        ),
    ),
    "STREAM_VALIDATION_COUNTS": (
        ["raw_breadcrumb"],
        lambda raw_df, folder, zones_df: monitors.validation_counts(raw_df, folder),
    ),
    "STREAM_LAST_POSITIONS": (
        ["raw_breadcrumb"],
        lambda raw_df, folder, zones_df: monitors.last_positions(raw_df, folder),
    ),
    "STREAM_ZONE_COUNTS": (
        ["raw_breadcrumb"],
        lambda raw_df, folder, zones_df: monitors.zone_counts(raw_df, zones_df, folder),
    ),
    "STREAM_FIRST_DELIVERIES": (
        ["breadcrumb_message"],
        lambda pings_df, folder, zones_df: FirstDeliveries(pings_df, folder),
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_streaming_results_survive_restarts(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    tables, build_job = JOBS[name]
    topics = [Feed(spark, tmp_path, table, awkward_dir) for table in tables]

    def catch_up():
        zones_df = read_table(spark, awkward_dir, "map_zone")
        return build_job(
            *[topic.stream for topic in topics], str(tmp_path / "job"), zones_df
        ).catch_up()

    topics[-1].deliver_up_to(0.3)
    catch_up()
    topics[0].deliver_up_to(0.6)
    crash_after_next_write(monkeypatch, catch_up)
    for topic in topics:
        topic.deliver_up_to(1)
    assert_same_rows(catch_up(), run_sql(awkward_dir, getattr(streams_sql, name)))


def test_live_table_skips_micro_batches_before_latest_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(monitors, "MICRO_BATCHES_PER_SNAPSHOT", 2)
    topic = Feed(spark, tmp_path, "raw_breadcrumb")
    for seq, vehicle_id in enumerate([1, 2, 3, 2, 3, 4]):
        topic.send([make_raw_ping(seq, seq, vehicle=vehicle_id)])
    live_table = monitors.last_positions(topic.stream, str(tmp_path / "job"))
    positions_df = live_table.catch_up()
    assert sorted(collect_rows(positions_df.select("vehicle_id", "ingest_seq"))) == [
        (1, 0),
        (2, 3),
        (3, 4),
        (4, 5),
    ]
    assert {Path(file).parent.name for file in positions_df.inputFiles()} == {
        "micro_batch=4",
        "micro_batch=5",
    }


def test_cumulative_message_counts_are_logged_per_micro_batch(spark, tmp_path, caplog):
    topic = Feed(spark, tmp_path, "stop_message")
    topic.send([(1, arrival(0), None), (2, arrival(0), "")])
    topic.send([(3, arrival(1), "x")])
    with caplog.at_level(logging.INFO, "buswake"):
        monitors.message_counts(
            {"stop": topic.stream}, str(tmp_path / "job")
        ).catch_up()
    assert caplog.messages == [
        "Feed stop: 2 messages received",
        "Feed stop: 3 messages received",
    ]


def test_sessions_survive_restarts(spark, awkward_dir, tmp_path, monkeypatch):
    topic = Feed(spark, tmp_path, "raw_breadcrumb", awkward_dir)

    def catch_up(end=False):
        return sessions.trip_sessions(topic.stream, str(tmp_path / "job")).catch_up(end)

    expected = collect_rows(run_sql(awkward_dir, streams_sql.STREAM_IDLE_SESSIONS))
    topic.deliver_up_to(0.4)
    assert set() < set(collect_rows(catch_up())) < set(expected)
    topic.deliver_up_to(1)
    crash_after_next_write(monkeypatch, catch_up)
    assert set(collect_rows(catch_up())) < set(expected)
    assert_same_rows(catch_up(end=True), expected)


def test_session_stays_open_at_exact_idle_timeout_and_resumes_after_end_of_stream(
    spark, tmp_path
):
    topic = Feed(spark, tmp_path, "raw_breadcrumb")
    job = sessions.trip_sessions(topic.stream, str(tmp_path / "job"))
    topic.send([make_raw_ping(0, 0, trip=0), make_raw_ping(180, 0, trip=2)])
    topic.send([(181, *make_raw_ping(180, 0, trip=0)[1:])])
    closed_sessions = [
        (0, arrival(0), arrival(180), 2, 0),
        (2, arrival(180), arrival(180), 1, 180),
    ]
    assert_same_rows(job.catch_up(), closed_sessions)
    assert_same_rows(job.catch_up(), closed_sessions)
    topic.send([make_raw_ping(182, 0, trip=0)])
    assert_same_rows(
        job.catch_up(), [(0, arrival(0), arrival(182), 3, 0), closed_sessions[1]]
    )


@pytest.mark.parametrize(
    ("kind", "table", "result", "sql"),
    [
        (
            PingSubscriber,
            "breadcrumb_message",
            lambda store: store.breadcrumb.read().drop("ping_date"),
            "STREAM_BREADCRUMBS",
        ),
        (
            StopEventSubscriber,
            "stop_message",
            lambda store: store.trips(),
            "STREAM_STOP_EVENTS",
        ),
    ],
)
def test_subscribers_survive_restarts(
    spark, awkward_dir, tmp_path, monkeypatch, kind, table, result, sql
):
    topic = Feed(spark, tmp_path, table, awkward_dir)
    store = create_seeded_store(spark, awkward_dir, "trip", "breadcrumb", "stop_event")

    def run_subscriber(end=False):
        return kind(topic.stream, store, str(tmp_path / "job")).run(end=end)

    topic.deliver_up_to(0.2)
    topic.deliver_up_to(0.45)
    assert run_subscriber() == topic.sent
    topic.deliver_up_to(0.7)
    crash_after_next_write(monkeypatch, run_subscriber)
    topic.deliver_up_to(1)
    assert run_subscriber(end=True) == len(topic.captured)
    assert_same_rows(result(store), run_sql(awkward_dir, getattr(streams_sql, sql)))
    rejected_df = (
        store.bad_ping_message if kind is PingSubscriber else store.bad_stop_message
    ).read()
    assert (
        0 < rejected_df.count() == rejected_df.select("ingest_seq").distinct().count()
    )


def ping_message(seq, arrival_s, act_time, meters):
    fields = dict(
        zip(
            map(str.upper, schemas.PING_FIELDS),
            make_raw_ping(seq, act_time, meters)[2:],
        )
    )
    return (seq, arrival(arrival_s), json.dumps(fields))


@contextmanager
def following(subscriber):
    """Run a subscriber in the background, and yield a function that waits for a condition."""
    thread = threading.Thread(
        target=subscriber.run, kwargs={"follow": True, "end": False, "poll_s": 1}
    )
    thread.start()

    def wait_until(condition):
        deadline = time.monotonic() + 180
        while not condition():
            assert thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.5)

    try:
        yield wait_until
    finally:
        subscriber.stop()
        thread.join()


def test_late_arriving_trip_is_updated_while_stop_feed_is_idle(spark, store, tmp_path):
    topic = Feed(spark, tmp_path, "stop_message")
    topic.send([(1, arrival(0), "7\ta\tb\t20\t1\tW\t11")])
    with following(
        StopEventSubscriber(topic.stream, store, str(tmp_path / "job"), idle_s=0.1)
    ) as wait_until:
        wait_until(store.stop_event.has_files)
        time.sleep(4)
        store.trip.insert_new(
            make_df(spark, schemas.TRIP, [(11, -1, 7, "Weekday", "0")])
        )
        wait_until(lambda: collect_rows(store.trips()) == [(11, 20, 7, "W", "1")])


def test_subscriber_flushes_on_idle_timeout_and_keeps_late_pings(
    spark, store, tmp_path
):
    topic = Feed(spark, tmp_path, "breadcrumb_message")
    topic.send([ping_message(1, 100, 0, 0.0), ping_message(2, 101, 5, 50.0)])
    with following(
        PingSubscriber(topic.stream, store, str(tmp_path / "job"), idle_s=2)
    ) as wait_until:
        wait_until(lambda: store.breadcrumb.read().count() == 2)

    topic.send([ping_message(3, 0, 10, 999.0)])
    assert (
        PingSubscriber(topic.stream, store, str(tmp_path / "job"), idle_s=2).run() == 3
    )
    stored_df = store.breadcrumb.read().select("tstamp", "speed")
    assert sorted(collect_rows(stored_df)) == [
        (at(0), 10.0),
        (at(5), 10.0),
        (at(10), 0.0),
    ]


def test_backlog_file_order_does_not_affect_speeds(spark, store, tmp_path, monkeypatch):
    # Make every poll return the status a query reports between micro-batches.
    monkeypatch.setattr(StreamingQuery, "status", {"isDataAvailable": False})
    topic = Feed(spark, tmp_path, "breadcrumb_message")
    for message in (
        ping_message(1, 0, 0, 0.0),
        ping_message(3, 300, 10, 150.0),
        ping_message(2, 150, 5, 50.0),
    ):
        topic.send([message])
    PingSubscriber(topic.stream, store, str(tmp_path / "job")).run(poll_s=0)
    assert [
        row.speed for row in store.breadcrumb.read().orderBy("tstamp").collect()
    ] == [10.0, 10.0, 20.0]


def test_rows_are_processed_regardless_of_arrival_time_or_file_age(spark, tmp_path):
    topic = Feed(spark, tmp_path, "raw_breadcrumb")
    day_s = 86_400
    pre_epoch_s = -1_680_000_000
    job_builders = sessions.trip_sessions, monitors.validation_counts
    jobs = [
        build_job(topic.stream, str(tmp_path / build_job.__name__))
        for build_job in job_builders
    ]
    topic.send(
        [make_raw_ping(arrival_s, 0) for arrival_s in (pre_epoch_s, 0, 200, 2 * day_s)]
    )
    for job in jobs:
        job.catch_up()
    topic.send([make_raw_ping(30, 0)])
    os.utime(max(topic.folder.glob("*.parquet")), (0, time.time() - 400 * day_s))
    session_rows, minute_counts = (sorted(collect_rows(job.catch_up())) for job in jobs)
    expected_sessions = [
        (pre_epoch_s, pre_epoch_s, 1),
        (0, 200, 3),
        (2 * day_s, 2 * day_s, 1),
    ]
    assert session_rows == [
        (1, arrival(start), arrival(end), count, start)
        for start, end, count in expected_sessions
    ]
    assert [row[:2] for row in minute_counts] == [
        (arrival(s), n) for s, n in ((pre_epoch_s, 1), (0, 2), (180, 1), (2 * day_s, 1))
    ]
