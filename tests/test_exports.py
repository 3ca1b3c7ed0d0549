"""Verify map exports by parsing the files with the standard library."""

import csv
import io
import json
import math
import random
import re
from itertools import groupby
from pathlib import Path

import pytest

from buswake.analytics import map_layers
from buswake.jobs import export
from buswake.plans import maps
from buswake.plans.workspace import read_pings_and_trips
from buswake.sources.files import get_current_version_dir
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    collect_rows,
    run_sql,
    write_capture,
)

PROPERTIES = ("tstamp", "trip_id", "direction", "service_key", "weather")


def parse_points(body):
    """Parse a point file with the csv module, yielding each point's longitude, latitude, speed and properties."""
    text = (body or "").removeprefix("\ufeff")
    header, *rows = list(csv.reader(io.StringIO(text, newline=""), delimiter="\t")) or [
        []
    ]
    if {"latitude", "longitude", "speed"} <= set(header):
        columns = header
    elif {"x", "y", "speed"} <= set(header):
        columns = [
            {"x": "longitude", "y": "latitude", "speed": "speed"}.get(name)
            for name in header
        ]
    else:
        columns, rows = ["latitude", "longitude", "speed", "weather"], [
            row for row in rows if len(row) <= len(header) == 4
        ]
    for row in rows:
        record = dict(zip(columns, row + [None] * len(columns)))
        numbers = [record[name] or "" for name in ("longitude", "latitude", "speed")]
        if all(
            re.fullmatch(r"\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*", n)
            and math.isfinite(float(n))
            for n in numbers
        ):
            yield *map(float, numbers), *map(record.get, PROPERTIES)


def assert_converted(spark, capture_dir):
    files = collect_rows(run_sql(capture_dir, "FROM point_file"))
    expected = [
        (file_id, n, *point)
        for file_id, body in files
        for n, point in enumerate(parse_points(body))
    ]
    assert expected
    assert_same_rows(
        maps.tsv_to_geojson(spark, capture_dir),
        [
            (file_id, n, round(x, 6), round(y, 6), int(speed), *rest)
            for file_id, n, x, y, speed, *rest in expected
        ],
    )
    points_df = maps.tsv_points_read(spark, capture_dir).select(
        "file_id", "longitude", "latitude", "speed", *PROPERTIES
    )
    assert_same_rows(points_df, [(row[0], *row[2:]) for row in expected])


def test_converts_sample_point_files(spark, data_dir):
    assert_converted(spark, data_dir)


@pytest.fixture(params=["whole", "in blocks"])
def either_reading(request, monkeypatch):
    """Run a test with the default part size, then with one small enough to split its files into many parts."""
    if request.param == "in blocks":
        monkeypatch.setattr(
            "buswake.sources.documents.PART_BYTES",
            400 if "long" in request.node.name else 20,
        )


def test_long_file_preserves_line_order(spark, tmp_path, either_reading):
    lines = "".join(f'{n}\t{-n}\t{n % 80}\t"say ""{n}"""\r\n' for n in range(3000))
    assert_converted(
        spark,
        write_capture(
            tmp_path, point_file=[(1, lines), (2, f'{lines}1\t2\t3\t"a\nb"\n{lines}')]
        ),
    )


def test_converts_point_files_with_quoting_edge_cases(spark, tmp_path, either_reading):
    # These files are synthetic and deliberately malformed.
    rng = random.Random(3)
    headers = [
        "latitude\tlongitude\tspeed\tweather\ttrip_id",
        'speed\t"longitude"\tlatitude\tweather\tweather',
        "x\ty\tspeed\tweather",
        "a\tb\tc\td",
        "\ufefflatitude\tlongitude\tspeed",
        '\ufeff"a\nb"\tx\ty\tspeed',
        "Latitude\tLongitude\tSpeed",
        "",
    ]
    numbers = ["1", "-2.7", " 9.9 ", "1.25e1", ".5", "5.", '"3"', "45.12345678"] * 4 + [
        "",
        "NaN",
        "1e999",
        "4,5",
        "1d",
        "0x1p3",
    ]
    texts = [
        "",
        "é",
        '""',
        '"a\tb"',
        '"a\r\nb"',
        '"say ""hi"""',
        'in"side',
        '"a"b"c',
        " x ",
        '"\n1\t2\t3\n"',
        '"open',
    ]

    def random_body():
        lines = [
            "\t".join(
                [*rng.choices(numbers, k=3), *rng.choices(texts, k=3)][
                    : rng.randrange(7)
                ]
            )
            for _ in range(20)
        ]
        return rng.choice(["\n", "\r\n"]).join(
            [rng.choice(headers), *lines]
        ) + rng.choice(["", "\n"])

    assert_converted(
        spark,
        write_capture(
            tmp_path,
            point_file=[
                (-1, None),
                (0, ""),
                *[(n, random_body()) for n in range(1, 120)],
            ],
        ),
    )


def test_converter_writes_one_collection_per_file(spark, tmp_path, either_reading):
    source_dir = tmp_path / "point files"
    (source_dir / "day 2").mkdir(parents=True)
    (source_dir / "a+b 100%.tsv").write_text(
        "x\ty\tspeed\n-122.68\t45.51\t9.9\n1\t2\t-2.7\n"
    )
    (source_dir / "day 2" / "é.tsv").write_text("x\ty\tspeed\n")
    (source_dir / "empty.tsv").write_text("")
    (source_dir / "_b.tsv").write_text("x\ty\tspeed\n1\t2\t3")
    (source_dir / "notes.txt").write_text("not a point file")
    output_dir = Path(
        export.convert_point_files(spark, str(source_dir), str(tmp_path / "out"))
    )

    def make_feature(x, y, speed):
        return {
            "type": "Feature",
            "geometry": {"type": "Point", "coordinates": [x, y]},
            "properties": {"speed": speed},
        }

    actual = {
        str(path.relative_to(output_dir)): json.loads(path.read_text())
        for path in output_dir.rglob("*")
        if path.is_file()
    }
    assert actual == {
        "a+b 100%.geojson": {
            "type": "FeatureCollection",
            "features": [make_feature(-122.68, 45.51, 9), make_feature(1, 2, -2)],
        },
        "day 2/é.geojson": {"type": "FeatureCollection", "features": []},
        "_b.geojson": {
            "type": "FeatureCollection",
            "features": [make_feature(1, 2, 3)],
        },
        "empty.geojson": {"type": "FeatureCollection", "features": []},
    }


def test_layer_export_preserves_order_across_parts_and_handles_empty_layers(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("buswake.sources.tsv.MAX_LINES_PER_FILE", 40)
    layers = map_layers.build_standard_layers(*read_pings_and_trips(spark, data_dir))
    export.export_map_layers(spark, {2: layers[2]}, str(tmp_path))
    output_dir = Path(
        export.export_map_layers(
            spark, {**layers, 2: layers[2].where("speed > 1000")}, str(tmp_path)
        )
    )

    def read_features(layer):
        parts = [
            tmp_path / file
            for file in json.loads((tmp_path / f"data{layer}.json").read_text())[
                "files"
            ]
        ]
        assert parts and parts == sorted(
            (output_dir / f"geojson/layer-{layer}").glob("*.geojson")
        )
        return [
            feature
            for part in parts
            for feature in json.loads(part.read_text())["features"]
        ]

    assert read_features(2) == []
    assert [
        part.read_text() for part in (output_dir / "tsv/layer-2").glob("*.tsv")
    ] == ["longitude\tlatitude\tspeed\n"]
    expected_coordinates = run_sql(
        data_dir,
        "SELECT longitude, latitude FROM stored_breadcrumb WHERE trip_id = 234279603 ORDER BY tstamp",
    )
    assert [
        tuple(feature["geometry"]["coordinates"]) for feature in read_features(1)
    ] == collect_rows(expected_coordinates)
    for layer, sort_columns in {
        3: ("trip_id", "tstamp"),
        6: ("tstamp",),
        7: ("tstamp",),
    }.items():
        keys = [
            [feature["properties"][name] for name in sort_columns]
            for feature in read_features(layer)
        ]
        assert keys and keys == sorted(keys)


def test_rerun_replaces_export_only_on_success(spark, tmp_path):
    def export_labels(*labels):
        df = make_df(spark, "n bigint, weather string", list(enumerate(labels)))
        export.export_partitioned(
            df.selectExpr("assert_true(n < 2) IS NULL AS fine", "weather"),
            "weather",
            str(tmp_path),
        )

    def list_partitions():
        return sorted(
            path.name
            for path in Path(get_current_version_dir(spark, str(tmp_path))).glob(
                "weather=*"
            )
        )

    export_labels("rainy", "dry")
    assert list_partitions() == ["weather=dry", "weather=rainy"]
    export_labels("snowy")
    with pytest.raises(Exception, match="is not true"):
        export_labels("a", "b", "c")
    assert list_partitions() == ["weather=snowy"]
    assert (
        spark.read.parquet(
            f"{get_current_version_dir(spark, str(tmp_path))}/weather=snowy"
        ).count()
        == 1
    )


def make_expected_feature(tstamp, latitude, longitude, speed, trip_id):
    return {
        "type": "Feature",
        "geometry": {
            "type": "Point",
            "coordinates": [round(longitude, 6), round(latitude, 6)],
        },
        "properties": {
            "speed": int(speed),
            "tstamp": str(tstamp),
            "trip_id": str(trip_id),
        },
    }


@pytest.mark.parametrize("capture", ["data_dir", "awkward_dir"])
def test_builds_one_collection_per_trip_and_day(spark, request, capture):
    capture_dir = request.getfixturevalue(capture)
    pings = collect_rows(
        run_sql(capture_dir, "FROM stored_breadcrumb ORDER BY trip_id, tstamp")
    )
    expected = {}
    for key, group in groupby(pings, lambda ping: (ping[4], ping[0].date())):
        day_pings = list(group)
        collection = {
            "type": "FeatureCollection",
            "features": [make_expected_feature(*ping) for ping in day_pings],
        }
        expected[key] = (
            len(day_pings),
            sum(int(ping[3]) for ping in day_pings),
            str(day_pings[0][0]),
            str(day_pings[-1][0]),
            collection,
        )
    actual = collect_rows(maps.geojson_collection(spark, capture_dir))
    assert len(actual) == len(expected)
    assert {row[:2]: (*row[2:-1], json.loads(row[-1])) for row in actual} == expected


def test_converts_pings_to_geojson_features(spark, tmp_path):
    pings = [
        (at(1), 45.12345678, -122.00000049, -2.7, 2**40),
        (at(2), 0.0, 0.0000012, 9.9, 1),
    ]
    actual = collect_rows(
        maps.geojson_features(
            spark, write_capture(tmp_path, stored_breadcrumb=pings)
        ).orderBy("tstamp")
    )
    assert [json.loads(row[2]) for row in actual] == [
        make_expected_feature(*ping) for ping in pings
    ]
