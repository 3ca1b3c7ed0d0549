"""Check how many rows each job scans, using metrics from the Spark event log."""

import json
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from buswake import schemas
from buswake.jobs import load
from buswake.plans.workspace import read_raw_pings
from buswake.streaming.redeliveries import FirstDeliveries
from buswake.streaming.subscribers import PingSubscriber, StopEventSubscriber
from tests.support import arrival, make_df, collect_rows
from tests.test_streams import Feed, ping_message


class Scan(NamedTuple):
    columns: str
    rows: int


@contextmanager
def scans_of(spark):
    """Yield a list that is populated on exit with every Parquet scan executed in the block."""

    def wait_for_event_log():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("[!.]*")
        return log_path

    def find_parquet_scans(node):
        if node["nodeName"].startswith("Scan parquet"):
            (row_count_metric,) = (
                metric
                for metric in node["metrics"]
                if metric["name"] == "number of output rows"
            )
            yield row_count_metric["accumulatorId"], node["simpleString"].partition(
                "]"
            )[0]
        for child in node["children"]:
            yield from find_parquet_scans(child)

    scans = []
    start_offset = wait_for_event_log().stat().st_size
    yield scans
    with wait_for_event_log().open("rb") as log_file:
        log_file.seek(start_offset)
        events = list(map(json.loads, log_file))
    plans = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    columns_by_acc_id = dict(
        scan for plan in plans for scan in find_parquet_scans(plan)
    )
    stages = [
        event["Stage Info"]
        for event in events
        if event["Event"] == "SparkListenerStageCompleted"
    ]
    accumulators = [
        acc
        for stage in stages
        for acc in stage["Accumulables"]
        if acc["ID"] in columns_by_acc_id
    ]
    scans += [
        Scan(columns_by_acc_id[acc["ID"]], int(acc["Value"])) for acc in accumulators
    ]


def test_load_scans_raw_pings_five_times_and_cleaned_pings_four_times(
    spark, store, data_dir
):
    with scans_of(spark) as scans:
        (report,) = load.load_pings(
            store, load.as_single_batch(read_raw_pings(spark, data_dir))
        )
    assert [scan.rows for scan in scans if "dropped" not in scan.columns] == [
        report.rows_in
    ] * 5
    staged_count = report.pings_staged
    dropped_count = report.rows_in - report.pings_staged
    assert sorted(scan.rows for scan in scans if "dropped" in scan.columns) == [
        dropped_count,
        staged_count,
        staged_count,
        report.rows_in,
    ]


def test_stop_subscriber_does_not_scan_history(spark, store, tmp_path):
    ids_df = spark.range(50_000).selectExpr(
        "IF(id % 2 = 0, id, id + 5000000000) AS trip_id"
    )
    for history_df in (
        ids_df.where("trip_id < 50000"),
        ids_df.where("trip_id > 50000"),
    ):
        trips_df = history_df.selectExpr(
            "*",
            "20 AS route_id",
            "7 AS vehicle_id",
            "'W' AS service_key",
            "0 AS direction",
        )
        events_df = trips_df.withColumnsRenamed(
            {"route_id": "route_number", "vehicle_id": "vehicle_number"}
        )
        load.import_history(store, trip=trips_df, stop_event=events_df)
    subscriber = StopEventSubscriber(
        Feed(spark, tmp_path, "stop_message").stream, store, str(tmp_path / "job")
    )
    subscriber.settle(everything=False)

    new_trip_ids = (900_000, 9_000_000_000)
    store.trip.insert_new(
        make_df(
            spark,
            schemas.TRIP,
            [(trip_id, -1, 7, "Weekday", "0") for trip_id in new_trip_ids],
        )
    )
    with scans_of(spark) as scans:
        subscriber.take(
            make_df(
                spark,
                schemas.MESSAGE_SCHEMA,
                [
                    (trip_id, arrival(0), f"7\ta\tb\t5\t1\tW\t{trip_id}")
                    for trip_id in new_trip_ids
                ],
            ),
            0,
        )
        subscriber.settle(everything=False)
    assert 0 < sum(scan.rows for scan in scans) < 20
    assert sorted(
        collect_rows(store.trips().where("route_id = 5").select("trip_id"))
    ) == [(trip_id,) for trip_id in new_trip_ids]


def test_poll_does_not_scan_buffered_pings(spark, store, tmp_path):
    topic = Feed(spark, tmp_path, "breadcrumb_message")
    topic.send([ping_message(1, 0, 0, 0.0)])
    subscriber = PingSubscriber(topic.stream, store, str(tmp_path / "job"))
    subscriber.run(end=False)
    with scans_of(spark) as scans:
        subscriber.settle(everything=False)
    assert scans == []


def test_deduplicates_on_time_messages_against_state_and_late_messages_against_topic(
    spark, tmp_path
):
    topic = Feed(spark, tmp_path, "breadcrumb_message")
    recent_ts = arrival(5 * 86_400)
    topic.send(
        [
            (0, arrival(0), "old"),
            *[(seq, recent_ts, str(seq)) for seq in range(1, 5000)],
        ]
    )
    deduplicator = FirstDeliveries(topic.stream, str(tmp_path / "job"))
    query = deduplicator.start()
    try:
        query.processAllAvailable()
        with scans_of(spark) as scans:
            topic.send(
                [
                    (5002, recent_ts, "new"),
                    (5001, recent_ts, "new"),
                    (5003, recent_ts, "7"),
                ]
            )
            query.processAllAvailable()
        topic.send(
            [
                (5004, arrival(0), "old"),
                (5005, arrival(0), "straggler"),
                (5006, arrival(-2 * 10**9), "1959"),
            ]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(scan.rows for scan in scans) < 20
    assert sorted(row.ingest_seq for row in deduplicator.topic.read().collect()) == [
        *range(5000),
        5001,
        5005,
        5006,
    ]
