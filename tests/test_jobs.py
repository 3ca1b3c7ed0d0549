"""Tests for the fetch, publish and load jobs: outputs, reports and idempotency."""

from datetime import date

import pytest
from pyspark.sql.functions import count

from buswake import schemas
from buswake.jobs import daily, fetch, load, publish
from buswake.jobs.service_report import ServiceReport
from buswake.plans import loads_sql
from buswake.plans.workspace import create_seeded_store
from buswake.sources import roster
from buswake.sources.capture import read_table
from buswake.sources.feeds import PING_FEED, STOP_FEED
from buswake.sources.files import get_current_version_dir
from buswake.sources.service import UrlService
from buswake.sources.table import Table
from buswake.sources.tsv import read_tsv
from tests.support import (
    arrival,
    assert_same_rows,
    at,
    make_df,
    make_raw_ping,
    collect_rows,
    run_sql,
)

SUNDAY = date(2023, 2, 5)
MONDAY = date(2023, 2, 6)
TUESDAY = date(2023, 2, 7)


def fleet(spark, *vehicle_ids):
    return make_df(
        spark, "vehicle_id string", [(vehicle_id,) for vehicle_id in vehicle_ids]
    )


def fail_writes_to(monkeypatch, table):
    original_append = Table.append

    def failing_append(self, *args):
        if self.path == table.path:
            raise OSError("storage is gone")
        return original_append(self, *args)

    monkeypatch.setattr(Table, "append", failing_append)


def test_read_roster_trims_and_deduplicates_vehicle_ids(spark, tmp_path):
    (tmp_path / "fleet.txt").write_bytes(b"7\r\n  08\t\r\n\r\n7\nspare-1")
    assert sorted(
        collect_rows(roster.read_roster(spark, str(tmp_path / "fleet.txt")))
    ) == [("08",), ("7",), ("spare-1",)]


def test_fetch_continues_after_failed_request(spark, feeds, tmp_path):
    (tmp_path / f"{SUNDAY}-a b").write_text("[é]", encoding="utf-8")
    (tmp_path / f"{SUNDAY}-binary").write_bytes(b"\xff")
    service = UrlService(tmp_path.as_uri() + "/{run_date}-{vehicle_id}", connections=2)
    outcomes_df = fetch.fetch_feed(
        feeds, PING_FEED, service, fleet(spark, "a b", "absent", "binary"), [SUNDAY]
    )
    assert sorted(
        collect_rows(outcomes_df.select("vehicle_id", "status", "body_bytes"))
    ) == [
        ("a b", "ok", 4),
        ("absent", "failed", None),
        ("binary", "failed", None),
    ]
    landed_df = feeds.landed(PING_FEED).read([SUNDAY])
    assert landed_df.select("fetch_id").distinct().count() == 3
    assert collect_rows(landed_df.where("fetch_error IS NULL").select("body")) == [
        ("[é]",)
    ]


def test_publish_pings_is_incremental_and_sends_no_duplicates(spark, feeds):
    response_rows = [
        (9, SUNDAY, "1", "[3]", None),
        (5, SUNDAY, "2", "[1, 2]", None),
        (5, SUNDAY, "2", "[1, 2]", None),
        (4, SUNDAY, "late", "[0]", None),
        (6, SUNDAY, "1", "[4", None),
        (1, MONDAY, "1", "[4]", None),
        (2, MONDAY, "2", "[5]", "timeout"),
    ]
    responses_df = make_df(spark, schemas.RESPONSE_SCHEMA, response_rows)
    assert publish.publish_pings(
        feeds, fleet(spark, "1", "2"), responses_df, [SUNDAY]
    ) == publish.PublishReport({SUNDAY: 3}, 3)
    report = publish.publish_pings(feeds, fleet(spark, "1", "2", "late"), responses_df)
    assert (report.total, report.sent) == (5, 2)
    published = dict(
        collect_rows(feeds.ping_topic.read().select("ingest_seq", "payload"))
    )
    # The late response has the lowest fetch_id, but the earlier ingest_seq values are already assigned.
    assert [published[seq] for seq in sorted(published)] == ["1", "2", "3", "0", "4"]
    assert sorted(collect_rows(feeds.failed_vehicles(PING_FEED).read())) == [
        ("1", SUNDAY),
        ("2", MONDAY),
    ]


def test_responses_from_unlisted_vehicles_are_not_parsed(spark, feeds, monkeypatch):
    monkeypatch.setattr("buswake.functions.json_text._split_array", None)
    responses_df = make_df(
        spark,
        schemas.RESPONSE_SCHEMA,
        [(1, SUNDAY, "1", "[1]", None), (2, SUNDAY, "2", "[[[[[2]]]]]", None)],
    )
    assert publish.publish_pings(feeds, fleet(spark, "1"), responses_df).total == 1
    with pytest.raises(Exception, match="not callable"):
        publish.publish_pings(feeds, fleet(spark, "2"), responses_df)


def test_refresh_recomputes_only_changed_days(spark, store, tmp_path):
    def make_pings_df(*rows):
        return make_df(
            spark,
            schemas.BREADCRUMB_SCHEMA,
            [(at(second), 1.0, 2.0, speed, trip_id) for trip_id, second, speed in rows],
        )

    days = [date(2023, 1, day) for day in (9, 10, 11, 12)]
    report = ServiceReport(store, str(tmp_path / "report"))
    trips_df = make_df(
        spark,
        schemas.TRIP,
        [(1, -1, 7, "Weekday", "0"), (2, 5, 7, "W", "0"), (3, None, 7, "W", "0")],
    )
    history_df = make_pings_df(
        (1, 86_380, 9.0),
        (1, 86_390, 2.0),
        (1, 86_410, 3.0),
        (2, 180_000, 1.0),
        (3, 270_000, 1.0),
    )
    load.import_history(
        store, trip=trips_df.where("trip_id < 3"), breadcrumb=history_df
    )
    assert (report.refresh(), report.refresh()) == (days, [])
    load.import_history(
        store,
        stop_event=make_df(spark, schemas.STOP_EVENT_SCHEMA, [(1, 7, 20, "W", 0)]),
    )
    store.update_trips()
    assert report.refresh() == days[:2]
    load.import_history(
        store,
        trip=trips_df,
        breadcrumb=make_pings_df((2, 180_004, -1.0), (2, 179_990, 7.0)),
    )
    assert report.refresh() == days[2:]
    expected = [
        (20, 2, 1, 10, 20.0),
        (20, 1, 1, 0, 0.0),
        (5, 3, 1, 14, 10.0),
        (None, 1, 1, 0, 0.0),
    ]
    assert_same_rows(
        report.read(), [(row[0], day, *row[1:]) for day, row in zip(days, expected)]
    )


def test_publish_stop_events_records_warnings_and_counts(spark, feeds):
    valid_page = "<h2>TRIP 1</h2><table><tr><th>a</th></tr><tr><td>x</td></tr></table>"
    mismatched_section = "<h2>TRIP 2</h2><table><tr><th>a</th></tr><tr></tr></table>"
    response_rows = [
        (1, SUNDAY, "1", valid_page + mismatched_section, None),
        (2, SUNDAY, "2", " ", None),
        (3, SUNDAY, "3", valid_page, "timeout"),
    ]
    report = publish.publish_stop_events(
        feeds,
        fleet(spark, "1", "2", "3"),
        make_df(spark, schemas.RESPONSE_SCHEMA, response_rows),
    )
    assert report.total == 1
    warnings_df = feeds.page_warning.read().select(
        "vehicle_id", "section_no", "warning"
    )
    assert sorted(collect_rows(warnings_df)) == [
        ("1", 1, "width_mismatch"),
        ("2", None, "empty_page"),
    ]
    assert collect_rows(feeds.failed_vehicles(STOP_FEED).read()) == [("3", SUNDAY)]
    export_dir = get_current_version_dir(
        spark, f"{feeds.path}/{publish.STOP_COUNTS_EXPORT}"
    )
    assert_same_rows(
        read_tsv(spark, export_dir, "scope string, vehicle_id string, messages bigint"),
        [
            ("vehicle", "1", 1),
            ("vehicle", "2", 0),
            ("vehicle", "3", 0),
            ("unlisted", None, 0),
            ("total", None, 1),
        ],
    )


def test_load_pings_reconciles_row_counts_and_recovers_from_write_failure(
    spark, store, monkeypatch
):
    load.import_history(
        store,
        trip=make_df(spark, schemas.TRIP, [(1, 20, 9, "W", "1")]),
        breadcrumb=make_df(
            spark, schemas.BREADCRUMB_SCHEMA, [(at(0), 1.0, 2.0, 3.0, 1)]
        ),
    )
    pings = [
        make_raw_ping(10, 0, 0.0),
        make_raw_ping(11, 5, 50.0),
        make_raw_ping(12, 5, 50.0),
        make_raw_ping(13, 10, 5000.0, hdop=0.0),
        make_raw_ping(14, 15, 5050.0, lat=None),
        make_raw_ping(15, 3, trip=2),
        make_raw_ping(16, 3, trip=None),
    ]
    batch_df = load.as_single_batch(make_df(spark, schemas.RAW_PING_SCHEMA, pings))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_writes_to(patch, store.breadcrumb)
        load.load_pings(store, batch_df)
    assert (store.trips().count(), store.breadcrumb.read().count()) == (2, 1)

    assert load.load_pings(store, batch_df) == [
        load.PingLoadReport(10, 7, 1, 1, 1, 1, 3, 2, 2, 0)
    ]
    assert load.load_pings(store, batch_df)[0].pings_inserted == 0
    stored_df = store.breadcrumb.read().select("trip_id", "tstamp", "speed")
    assert sorted(collect_rows(stored_df)) == [
        (1, at(0), 3.0),
        (1, at(5), 10.0),
        (2, at(3), 0.0),
    ]
    assert sorted(collect_rows(store.trips())) == [
        (1, 20, 9, "W", "1"),
        (2, -1, 7, "Weekday", "0"),
    ]
    assert sorted(
        collect_rows(store.dropped_ping.read().select("ingest_seq", "reason", "meters"))
    ) == [
        (12, "repeat", 50.0),
        (13, "too_fast", 5000.0),
        (14, "null_gps", 5050.0),
        (16, "no_trip", 0.0),
    ]
    rules = sorted(row.rule for row in store.finding.read().collect())
    assert rules == ["hdop", "required_field", "time_uniformity", "trip_transitions"]


def test_batches_are_cleaned_independently_and_earliest_takes_precedence(spark, store):
    pings = [
        (*make_raw_ping(1, 0), 2),
        (*make_raw_ping(2, 5, 50.0), 2),
        (*make_raw_ping(3, 5, 99.0, vehicle=8), 1),
        (*make_raw_ping(4, 9, day=None), 3),
    ]
    reports = load.load_pings(
        store, make_df(spark, f"{schemas.RAW_PING_SCHEMA}, batch bigint", pings)
    )
    assert [
        (r.batch, r.rejected, r.pings_staged, r.pings_inserted, r.trips_inserted)
        for r in reports
    ] == [
        (1, 0, 1, 1, 1),
        (2, 0, 2, 1, 0),
        (3, 1, 0, 0, 0),
    ]
    assert sorted(collect_rows(store.breadcrumb.read().select("tstamp", "speed"))) == [
        (at(0), 10.0),
        (at(5), 0.0),
    ]
    assert store.trips().first().vehicle_id == 8


def test_insert_does_not_commit_temporary_files_from_aborted_write(spark, store):
    trips_df = make_df(spark, schemas.TRIP, [(1, 20, 9, "W", "1")])
    trips_df.write.parquet(
        f"{store.trip.path}/_temporary/0/task_202301090000_0001_m_000000"
    )
    assert store.trip.insert_new(trips_df) == store.trip.read().count() == 1


def test_empty_batches_only_create_tables(spark, store, tmp_path):
    assert (
        load.load_pings(
            store, load.as_single_batch(make_df(spark, schemas.RAW_PING_SCHEMA, []))
        )
        == []
    )
    assert (
        load.load_stop_events(
            store, load.as_single_batch(make_df(spark, schemas.MESSAGE_SCHEMA, []))
        )
        == []
    )
    table_schemas = {
        path.parent.name: path.read_text()
        for path in (tmp_path / "store").glob("*/[!.]*")
    }
    assert table_schemas == {
        "breadcrumb": store.breadcrumb.schema,
        "stop_event": schemas.STOP_EVENT_SCHEMA,
        "trip": schemas.TRIP,
    }
    with pytest.raises(ValueError, match="holds"):
        Table(spark, store.trip.path, schemas.STOP_EVENT_SCHEMA, ("trip_id",)).create()


def test_load_stop_events_updates_trips_idempotently(spark, store):
    trips_df = make_df(
        spark, schemas.TRIP, [(trip_id, -1, 7, "Weekday", "0") for trip_id in (1, 2, 3)]
    )
    history = {
        "trip": trips_df,
        "stop_event": make_df(spark, schemas.STOP_EVENT_SCHEMA, [(1, 7, 20, "W", 1)]),
    }
    load.import_history(store, **history)
    load.import_history(store, **history)
    payloads = [
        "7\ta\tb\t99\t0\tS\t1",
        "8\ta\tb\t\t1\tU\t2",
        "7\ta\tb\t5\t0\tW\t2",
        "7\ta\tb\t5\t0\tW\t4",
        "short",
    ]
    batch_df = load.as_single_batch(
        make_df(
            spark,
            schemas.MESSAGE_SCHEMA,
            [(seq, arrival(0), payload) for seq, payload in enumerate(payloads)],
        )
    )
    assert load.load_stop_events(store, batch_df) == [
        load.StopEventLoadReport(0, 5, 1, 3, 2)
    ]
    assert load.load_stop_events(store, batch_df) == [
        load.StopEventLoadReport(0, 5, 1, 3, 0)
    ]
    assert sorted(collect_rows(store.trips())) == [
        (1, 20, 7, "W", "1"),
        (2, None, 7, "U", "1"),
        (3, -1, 7, "Weekday", "0"),
    ]
    assert collect_rows(
        store.bad_stop_message.read().select("payload", "reject_reason")
    ) == [("short", "too_few_cells")]


def test_daily_run_recovers_from_write_failure_and_is_idempotent(
    spark, data_dir, feeds, monkeypatch
):
    store = create_seeded_store(spark, data_dir, "trip", "breadcrumb", "stop_event")
    input_dfs = [
        read_table(spark, data_dir, name)
        for name in ("roster_line", "breadcrumb_response", "stop_page")
    ]

    def run_daily(*days):
        return daily.run_days(
            store, feeds, roster.vehicles(input_dfs[0]), *input_dfs[1:], list(days)
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_writes_to(patch, store.trip)
        run_daily(SUNDAY)
    (first_report,) = run_daily(SUNDAY)
    rerun_report, *later_reports = run_daily(SUNDAY, MONDAY, TUESDAY)

    assert rerun_report.pings_published == first_report.pings_published > 0
    assert (
        first_report.pings.pings_inserted > 0
        and rerun_report.pings.pings_inserted == rerun_report.stop_events.inserted == 0
    )
    assert all(
        report.pings.pings_inserted > 0 and report.stop_events.inserted > 0
        for report in later_reports
    )
    ping_counts_df = (
        store.breadcrumb.read().groupBy("trip_id").agg(count("*").alias("pings"))
    )
    assert_same_rows(
        store.trips().join(ping_counts_df, "trip_id", "left").fillna(0, "pings"),
        run_sql(data_dir, loads_sql.DAILY_FEED_RUN),
    )
    for table in (
        store.finding,
        store.dropped_ping,
        store.bad_stop_message,
        feeds.ping_topic,
    ):
        assert (
            0
            < table.read().count()
            == table.read().select(*table.key).distinct().count()
        )
