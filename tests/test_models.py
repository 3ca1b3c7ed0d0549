"""Tests for the models: accuracy on held-out sample days and recovery of known patterns in synthetic data."""

import math
import random
import statistics
from datetime import date
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import expr

from buswake import schemas
from buswake.models import duration, outliers, routes, shapes, speed, stops
from buswake.operators.trips import with_trip_attributes
from buswake.plans import learning
from buswake.plans.shared_sql import HAS_GPS_FIX
from buswake.plans.workspace import read_pings_and_trips
from tests.support import at, make_df, collect_rows, run_sql

# Synthetic routes in metres east (real) and north (imaginary). Route 1 has a turn and three stops; route 2 is straight.
STREETS = {1: [0j, 2000 + 0j, 2000 + 1500j], 2: [0j, -3000j]}
STOP_DISTANCES_M = {1: [600, 1800, 2900], 2: [1500]}
DETOUR = 3
CRAWL = 5
BLACKOUT = 7
SHORT_RUN = 9
PARKED = 999


def to_degrees(position):
    return 45.5 + position.imag / 111_140, -122.6 + position.real / 78_130


def to_metres(latitude, longitude):
    return (longitude + 122.6) * 78_130 + (latitude - 45.5) * 111_140j


def along(route_id, distance_m):
    for start, end in pairwise(STREETS[route_id]):
        if distance_m <= abs(end - start):
            return start + (end - start) * distance_m / abs(end - start)
        distance_m -= abs(end - start)
    return None


@pytest.fixture(scope="module")
def town(spark):
    rng = random.Random(6)
    pings = []
    trips = [(PARKED, -1, 9, "Weekday", "0")]
    for trip_id in range(60):
        route_id, second, distance_m = 2 - trip_id % 2, trip_id * 7000, 0
        trips.append((trip_id, route_id, trip_id % 5, "W", "0"))
        while (position := along(route_id, distance_m)) is not None and not (
            trip_id == SHORT_RUN and distance_m > 900
        ):
            position += 900j if trip_id == DETOUR and 400 < distance_m < 1500 else 0
            step_s = 40 if trip_id == CRAWL else 10
            for ping_speed in [100 / step_s] + [0.0] * 2 * (
                distance_m in STOP_DISTANCES_M[route_id] or rng.random() < 0.02
            ):
                if not (trip_id == BLACKOUT and 300 < distance_m < 3000):
                    gps_fix = position + complex(rng.gauss(0, 4), rng.gauss(0, 4))
                    pings.append(
                        (at(second), *to_degrees(gps_fix), ping_speed, trip_id)
                    )
                second += step_s
            distance_m += 100
    pings += [
        (at(second), *to_degrees(5000 + 5000j), 0.0, PARKED) for second in range(500)
    ]
    pings += [(at(1), 0.0, 0.0, 0.0, 0)]
    return make_df(spark, schemas.BREADCRUMB_SCHEMA, pings), make_df(
        spark, schemas.TRIP, trips
    )


def test_discover_stops_finds_stops_and_ignores_random_halts_and_parked_bus(town):
    discovered_stops = stops.discover_stops(*town).collect()
    assert len(discovered_stops) == 4
    for route_id, distances_m in STOP_DISTANCES_M.items():
        for distance_m in distances_m:
            (stop,) = [
                row
                for row in discovered_stops
                if abs(
                    to_metres(row.latitude, row.longitude) - along(route_id, distance_m)
                )
                < 5
            ]
            assert (
                stop.main_route == route_id
                and stop.stop_share > 0.9
                and stop.spread_m < 10
            )


def test_route_shapes_match_full_route_geometry(town):
    points = shapes.route_shapes(*town).orderBy("point_no").collect()
    for route_id, vertices in STREETS.items():
        polyline = [
            to_metres(row.latitude, row.longitude)
            for row in points
            if row.route_id == route_id
        ]
        true_path = [
            position
            for distance_m in range(4000)
            if (position := along(route_id, distance_m)) is not None
        ]
        assert (
            abs(polyline[0] - vertices[0]) < 10
            and abs(polyline[-1] - vertices[-1]) < 10
        )
        assert all(
            min(abs(point - position) for position in true_path) < 10
            for point in polyline
        )
        assert all(25 < abs(end - start) < 75 for start, end in pairwise(polyline))


def test_route_shapes_fit_held_out_pings(spark, large_dir):
    pings_df, trips_df = read_pings_and_trips(spark, large_dir)
    shapes_pdf = (
        shapes.route_shapes(pings_df.where("tstamp < '2023-01-19'"), trips_df)
        .toPandas()
        .sort_values("point_no")
    )
    holdout_pdf = with_trip_attributes(
        pings_df.where("tstamp >= '2023-01-19'"), trips_df
    ).toPandas()
    offsets_m = []
    for (route_id, direction), shape_pdf in shapes_pdf.groupby(
        ["route_id", "direction"]
    ):
        vertices = to_metres(
            shape_pdf.latitude.to_numpy(), shape_pdf.longitude.to_numpy()
        )
        route_pings_pdf = holdout_pdf[
            (holdout_pdf.route_id == route_id) & (holdout_pdf.direction == direction)
        ]
        from_start = (
            to_metres(
                route_pings_pdf.latitude.to_numpy(),
                route_pings_pdf.longitude.to_numpy(),
            )[:, None]
            - vertices[:-1]
        )
        segments = np.diff(vertices) + 1e-9
        offsets_m.extend(
            np.abs(
                from_start - np.clip((from_start / segments).real, 0, 1) * segments
            ).min(axis=1)
        )
    assert len(offsets_m) > 20_000 and np.percentile(offsets_m, 95) < 15


def test_outlier_trips_are_flagged_with_expected_reason(town):
    flagged = {
        row.trip_id: row.reason
        for row in outliers.score_trips(*town).where("flagged").collect()
    }
    assert flagged == {
        DETOUR: "off_route_share",
        CRAWL: "duration_s",
        BLACKOUT: "longest_gap_s",
        SHORT_RUN: "extent_m",
    }


def test_route_is_predicted_for_trip_in_unseen_location(town):
    inferred = {
        row[0]: row[1:]
        for row in collect_rows(routes.infer_routes(*town, date(2023, 1, 12)))
    }
    assert inferred.pop(PARKED) in [("unlabelled", None, 1), ("unlabelled", None, 2)]
    assert inferred and all(
        kind == "test" and known == predicted
        for kind, known, predicted in inferred.values()
    )


@pytest.mark.parametrize(
    "backtest", [speed.backtest, duration.backtest, routes.infer_routes]
)
def test_predictions_are_null_without_training_data(town, backtest):
    predictions = [row[-1] for row in collect_rows(backtest(*town, date(2020, 1, 1)))]
    assert predictions and set(predictions) == {None}


def compute_relative_mae(predictions_df, training_labels):
    """Return the MAE of (..., label, prediction) rows divided by the MAE of a training-median baseline."""
    rows = collect_rows(predictions_df)
    median = statistics.median(value for (value,) in collect_rows(training_labels))
    assert all(math.isfinite(row[-1]) and row[-1] >= 0 for row in rows)
    return sum(abs(row[-2] - row[-1]) for row in rows) / sum(
        abs(row[-2] - median) for row in rows
    )


def test_speed_model_outperforms_median_baseline(spark, large_dir):
    training_labels = run_sql(
        large_dir,
        f"SELECT speed FROM stored_breadcrumb WHERE speed >= 0 AND {HAS_GPS_FIX} AND tstamp < '2023-01-19'",
    )
    assert (
        compute_relative_mae(learning.speed_model(spark, large_dir), training_labels)
        < 0.65
    )


def test_duration_model_outperforms_median_baseline(spark, large_dir):
    training_labels = run_sql(
        large_dir,
        """SELECT date_diff('second', min(tstamp), max(tstamp)) FROM stored_breadcrumb JOIN stored_trip USING (trip_id)
           WHERE route_id <> -1 GROUP BY trip_id HAVING count(*) > 1 AND min(tstamp) < '2023-01-19'""",
    )
    assert (
        compute_relative_mae(
            learning.trip_duration_model(spark, large_dir), training_labels
        )
        < 0.65
    )


def test_route_inference_accuracy(spark, large_dir):
    holdout_df = learning.route_inference(spark, large_dir).where("kind = 'test'")
    assert (
        holdout_df.agg(expr("avg(int(known_route = predicted_route))")).first()[0]
        > 0.97
    )


def test_speed_predictions_ignore_test_speeds_and_partitioning(spark, awkward_dir):
    pings_df, trips_df = read_pings_and_trips(spark, awkward_dir)
    perturbed_df = pings_df.withColumn(
        "speed", expr("IF(tstamp >= '2023-01-19' AND speed >= 0, 1, speed)")
    ).repartition(7)
    original_rows, perturbed_rows = (
        sorted(
            collect_rows(
                speed.backtest(df, trips_df, learning.FIRST_TEST_DAY).drop("speed")
            )
        )
        for df in (pings_df, perturbed_df)
    )
    assert original_rows == perturbed_rows and all(
        0 <= row[-1] <= 80 for row in original_rows
    )


@pytest.mark.parametrize(
    ("plan", "key"),
    [
        (learning.trip_duration_model, ["trip_id"]),
        (learning.route_inference, ["trip_id"]),
        (learning.stop_discovery, ["stop_id"]),
        (learning.route_shape_inference, ["route_id", "direction", "point_no"]),
        (learning.unusual_trips, ["trip_id"]),
    ],
)
def test_output_keys_are_unique_on_edge_case_data(spark, awkward_dir, plan, key):
    keys = collect_rows(plan(spark, awkward_dir).select(key))
    assert keys and len(keys) == len(set(keys))
