"""End-to-end CLI tests that run commands in the order an operator would."""

import json
from pathlib import Path

import pytest

from buswake import cli
from buswake.plans import analyses_sql
from buswake.plans.workspace import create_seeded_store
from buswake.sources.roster import read_roster
from buswake.sources.store import Store
from tests.support import assert_same_rows, collect_rows, run_sql
from tests.test_streams import Feed, ping_message

STOP_PAGE_HTML = (
    "<h2>TRIP 11</h2><table><tr>"
    + "<th>c</th>" * 6
    + "</tr><tr><td>7<td>a<td>b<td>20<td>1<td>W</tr></table>"
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command):
        cli.main(command.replace("~", str(tmp_path)).split())
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_feed_fetch_to_map_export(spark, run, tmp_path):
    ping = {
        "EVENT_NO_TRIP": 11,
        "VEHICLE_ID": 7,
        "OPD_DATE": "09JAN2023:0",
        "GPS_LATITUDE": 45.5,
        "GPS_LONGITUDE": -122.6,
    }
    (tmp_path / "fleet.txt").write_text("7\r\n8\r\n")
    (tmp_path / "breadcrumb-7").write_text(
        json.dumps(
            [{**ping, "ACT_TIME": 61_200 + n, "METERS": 9.5 * n} for n in (0, 5)]
        )
    )
    (tmp_path / "stop-7").write_text(STOP_PAGE_HTML)
    common_args = "--roster ~/fleet.txt --feeds ~/feeds --day 2023-01-10"

    for feed in ("breadcrumb", "stop"):
        assert "failed" in run(
            f"fetch-feed --feed {feed} --url file://~/{feed}-{{vehicle_id}} {common_args}"
        )
    assert (
        run(f"publish-pings {common_args}")
        == "2 messages published, 2 of them by this run\n"
    )
    assert (
        run(f"publish-stops {common_args}")
        == "1 messages published, 1 of them by this run\n"
    )
    for feed, count in (("breadcrumb", 2), ("stop", 1)):
        command = f"subscribe --feed {feed} --topic ~/feeds/topic/{feed} --store ~/streamed --state ~/state/{feed}"
        assert run(command) == f"{count} messages received\n"
    run(
        "monitor --result trip-matches --feeds ~/feeds --state ~/state/matches --output ~/matches"
    )
    matches_df = spark.read.parquet(str(tmp_path / "matches"))
    assert collect_rows(matches_df.select("trip_id", "pings", "route_number")) == [
        (11, 2, 20)
    ]
    assert "pings_inserted=2" in run(
        f"daily-run --store ~/batched {common_args} --until 2023-01-11"
    )
    for name in ("streamed", "batched"):
        assert collect_rows(Store(spark, str(tmp_path / name)).trips()) == [
            (11, 20, 7, "W", "1")
        ]

    assert "1 days refreshed" in run(
        "refresh-report --store ~/batched --report ~/report"
    )
    assert "GPS_HDOP" in run("profile-messages --messages ~/feeds/topic/breadcrumb")
    run("build-maps --store ~/streamed --export ~/maps")
    (layer_path,) = (
        tmp_path / "maps" / file
        for file in json.loads((tmp_path / "maps/data7.json").read_text())["files"]
    )
    assert [
        feature["properties"]["speed"]
        for feature in json.loads(layer_path.read_text())["features"]
    ] == [9, 9]
    tsv_dir = run("export-tsv --store ~/batched --export ~/text").strip()
    geojson_parts = Path(
        run(f"convert --source {tsv_dir} --export ~/converted").strip()
    ).glob("*.geojson")
    assert (
        sum(len(json.loads(part.read_text())["features"]) for part in geojson_parts)
        == 2
    )
    assert list(
        Path(run("export-geojson --store ~/batched --export ~/trips").strip()).glob(
            "part-*"
        )
    )


def test_retries_only_failed_vehicles_without_publishing_duplicates(
    spark, run, feeds, tmp_path
):
    (tmp_path / "fleet.txt").write_text("7\n8\n9\n")
    (tmp_path / "answer-7").write_text("[7]")
    (tmp_path / "answer-8").write_text("[8")
    common_args = "--roster ~/fleet.txt --feeds ~/feeds --day 2023-01-10"
    fetch_args = f"--feed breadcrumb --url file://~/answer-{{vehicle_id}} --connections 2 {common_args}"
    run(f"fetch-feed {fetch_args}")
    run(f"publish-pings {common_args}")
    (tmp_path / "answer-8").write_text("[8]")
    for _ in range(2):
        failed_roster_dir = (
            run(f"retry-feed {fetch_args} --retries 1")
            .rpartition("Still failing: ")[2]
            .strip()
        )
        assert collect_rows(
            read_roster(spark, f"{failed_roster_dir}/run_date=2023-01-10")
        ) == [("9",)]
        assert sorted(collect_rows(feeds.ping_topic.read().select("payload"))) == [
            ("7",),
            ("8",),
        ]
    assert dict(
        feeds.landed("breadcrumb").read().groupBy("vehicle_id").count().collect()
    ) == {"7": 1, "8": 2, "9": 3}


def test_pausing_mid_burst_does_not_affect_speeds(spark, run, store, tmp_path):
    topic = Feed(spark, tmp_path, "breadcrumb_message")
    command = f"subscribe --feed breadcrumb --topic {topic.folder} --store {store.path} --state ~/state"
    topic.send([ping_message(1, 0, 0, 0.0), ping_message(2, 1, 5, 50.0)])
    run(f"{command} --pause")
    topic.send([ping_message(3, 2, 10, 150.0)])
    run(command)
    assert [
        row.speed for row in store.breadcrumb.read().orderBy("tstamp").collect()
    ] == [10.0, 10.0, 20.0]


def test_batch_loads(run, awkward_dir):
    table_args = f"--trip {awkward_dir}/stored_trip.parquet --breadcrumb {awkward_dir}/stored_breadcrumb.parquet"
    assert "breadcrumb" in run(f"import-history --store ~/store {table_args}")
    assert "rows_in=2400" in run(
        f"load-pings --store ~/store --raw {awkward_dir}/raw_breadcrumb.parquet"
    )
    assert "messages=120" in run(
        f"load-stops --store ~/store --messages {awkward_dir}/stop_message.parquet"
    )
    assert (
        run(f"replay-pings --raw {awkward_dir}/raw_breadcrumb.parquet --topic ~/topic")
        == "2400 messages published\n"
    )


def test_analyses_read_from_store(spark, run, awkward_dir, tmp_path):
    store = create_seeded_store(spark, awkward_dir, "trip", "breadcrumb")
    run(
        f"analyse --analysis box-traffic --store {store.path} --zones {awkward_dir}/map_zone.parquet --output ~/result"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_sql(awkward_dir, analyses_sql.ZONE_TRAFFIC),
    )


@pytest.mark.parametrize("result", cli.MONITORS)
def test_every_monitor_starts_on_empty_topics(run, awkward_dir, result):
    assert "+--" in run(
        f"monitor --result {result} --feeds ~ --state ~/state --zones {awkward_dir}/map_zone.parquet"
    )


@pytest.mark.parametrize("analysis", cli.ANALYSES)
def test_every_analysis_runs_on_an_empty_store(run, awkward_dir, analysis):
    assert "+--" in run(
        f"analyse --analysis {analysis} --store ~ --zones {awkward_dir}/map_zone.parquet"
    )


def test_lists_and_runs_plans(spark, run, awkward_dir, tmp_path):
    assert "fleet_roster" in run("plans")
    run(f"run-plan --name fleet_roster --data {awkward_dir} --output ~/result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 8


@pytest.mark.parametrize(
    "line",
    [
        "run-plan --name nothing --data ~",
        "analyse --analysis headways --store ~",
        "publish-pings --roster ~ --feeds ~ --until 2023-01-01",
    ],
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)
