from collections import Counter

import pytest

from buswake import schemas
from buswake.analytics import deliveries
from buswake.jobs import load
from buswake.operators import cleaning, quality
from buswake.plans.quality import approx_heavy_senders
from buswake.plans.workspace import read_raw_pings
from buswake.session import checkpoint
from tests.support import (
    NAN,
    assert_same_rows,
    make_df,
    make_raw_ping,
    collect_rows,
    run_sql,
)


def test_each_rule_fires_at_its_boundary(spark):
    pings = [
        make_raw_ping(1, -1, -1.0, trip=1, hdop=0.0),
        make_raw_ping(2, 0, 0.0, trip=1, lat=0.0, hdop=NAN),
        make_raw_ping(3, 97_200, 0.0, trip=1, vehicle=None),
        make_raw_ping(4, 97_201, 5.0, trip=2, lat=0.0, lon=0.0),
        make_raw_ping(5, 10, 6.0, trip=2, vehicle=8),
        make_raw_ping(6, 10, NAN, trip=3),
    ]
    assert_same_rows(
        quality.validate(make_df(spark, schemas.RAW_PING_SCHEMA, pings)).findings,
        [
            ("act_time", 1, 1, "act_time", -1.0),
            ("meters", 1, 1, "meters", -1.0),
            ("hdop", 1, 1, "gps_hdop", 0.0),
            ("act_time", 2, 4, "act_time", 97_201.0),
            ("zero_gps", 2, 4, None, None),
            ("monotonic_meters", 2, None, None, None),
            ("monotonic_meters", 3, None, None, None),
            ("vehicle_consistency", 2, None, None, None),
            ("required_field", None, None, "vehicle_id", None),
        ],
    )


def test_missing_columns_are_reported_or_skipped(spark):
    raw_df = make_df(spark, schemas.RAW_PING_SCHEMA, [make_raw_ping(1, -5, -1.0)]).drop(
        "event_no_trip", "opd_date", "meters"
    )
    assert_same_rows(
        quality.findings(raw_df),
        [
            ("required_field", None, None, "event_no_trip", None),
            ("required_field", None, None, "opd_date", None),
            ("act_time", None, 1, "act_time", -5.0),
        ],
    )


def test_validation_continues_after_rule_error(spark, caplog):
    analysis_error_rule = quality.RowRule(
        "unplannable", "a", ("meters",), "no_such_function(meters)"
    )
    runtime_error_rule = quality.RowRule(
        "unrunnable", "b", ("meters",), "1 / (meters + 1) > 0"
    )
    raw_df = make_df(spark, schemas.RAW_PING_SCHEMA, [make_raw_ping(1, 5, -1.0)])
    findings_df, failed_rules = quality.validate(
        raw_df, [analysis_error_rule, quality.METERS, runtime_error_rule]
    )
    assert collect_rows(findings_df) == [
        ("meters", 1, 1, "meters", -1.0)
    ] and failed_rules == ("unplannable", "unrunnable")
    assert "unplannable" in caplog.text and "unrunnable" in caplog.text


def test_load_reports_rule_errors_but_raises_storage_errors(spark, store, tmp_path):
    batch_df = load.as_single_batch(
        make_df(spark, schemas.RAW_PING_SCHEMA, [make_raw_ping(1, 5)])
    )
    (tmp_path / "lost.parquet").write_text("made up for the test, and no Parquet file")
    unreadable_df = spark.read.schema("batch bigint").parquet(
        str(tmp_path / "lost.parquet")
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load.load_pings(
            store,
            batch_df,
            [quality.METERS, quality.BatchRule("lookup", (), lambda *_: unreadable_df)],
        )
    assert not store.breadcrumb.has_files()
    (report,) = load.load_pings(
        store, batch_df, [quality.RowRule("typo", "typos", ("meters",), "metres < 0")]
    )
    assert (report.pings_inserted, report.failed_rules) == (1, ("typo",))


def test_checks_on_aggregated_pings_match_row_level_results(spark, awkward_dir):
    cleaned_df = checkpoint(cleaning.clean(read_raw_pings(spark, awkward_dir)))
    hourly_stats = quality.time_uniformity(cleaning.kept(cleaned_df)).first()
    transition_stats = quality.trip_transitions(
        cleaning.kept(cleaned_df), ["second", "trip_id"]
    ).first()
    assert_same_rows(
        quality.findings(
            cleaning.summarise_cleaned_pings(cleaned_df), quality.RULES_AFTER_CLEANING
        ).select("rule", "value"),
        [
            ("time_uniformity", hourly_stats.stddev_pings / hourly_stats.mean_pings),
            ("trip_transitions", transition_stats.runs - transition_stats.trips),
        ],
    )


@pytest.mark.parametrize(
    ("times", "last_hour", "skewed"),
    [
        ([*range(0, 86_400, 3600), 86_400, 86_401, -1, None], 2, False),
        (range(3600, 86_400, 3600), 1, True),
    ],
)
def test_time_uniformity(spark, times, last_hour, skewed):
    summary = quality.time_uniformity(
        make_df(spark, "act_time bigint", [(time,) for time in times])
    ).first()
    assert (summary.hourly[23], summary.skewed) == (last_hour, skewed)
    assert summary.stddev_pings == pytest.approx(0.1998, abs=1e-4)


@pytest.mark.parametrize(
    ("trips", "expected"),
    [([1, 1, 2], (2, 2, False)), ([1, 2, 1], (3, 2, True)), ([], (0, 0, False))],
)
def test_trip_transitions(spark, trips, expected):
    pings_df = make_df(
        spark, "ingest_seq bigint, trip_id bigint", list(enumerate(trips))
    )
    assert collect_rows(quality.trip_transitions(pings_df, ["ingest_seq"])) == [
        expected
    ]


def assert_heavy_senders(result_df, senders):
    total = len(senders)
    exact_counts = Counter(
        pair
        for row in senders
        for pair in zip(("event_no_trip", "vehicle_id"), row)
        if pair[1] is not None
    )
    approx_counts = {
        (field, sender): count for field, sender, count in collect_rows(result_df)
    }
    assert {
        sender for sender, count in exact_counts.items() if count > 0.002 * total
    } <= set(approx_counts)
    for sender, count in approx_counts.items():
        assert (
            exact_counts[sender] >= 0.001 * total
            and abs(count - exact_counts[sender]) <= 0.001 * total
        )


def test_heavy_hitters_on_sample_data(spark, data_dir):
    senders = collect_rows(
        run_sql(data_dir, "SELECT event_no_trip, vehicle_id FROM raw_breadcrumb")
    )
    assert_heavy_senders(approx_heavy_senders(spark, data_dir), senders)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "SKETCHES_PER_MERGE", 2)
    raw_df = spark.range(200_000, numPartitions=3).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 450 = 1 THEN -2 WHEN id % 1101 = 2 THEN -3 ELSE id END"
        " AS event_no_trip",
        "IF(id < 0, id, NULL) AS vehicle_id",
    )
    assert_heavy_senders(deliveries.find_heavy_hitters(raw_df), collect_rows(raw_df))
