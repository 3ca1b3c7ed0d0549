"""Tests for filters, zone joins, cell graphs, and map operations that have no exact SQL reference result."""

import heapq
import math
import random
from collections import Counter, defaultdict
from datetime import time
from itertools import groupby, pairwise, product

import pytest

from buswake import schemas
from buswake.analytics import service
from buswake.functions.geo import Point
from buswake.operators import cell_graph, filters, zones
from buswake.operators.simplify import simplify_traces
from buswake.plans import analyses, maps
from buswake.plans.shared_sql import HAS_GPS_FIX, cell
from buswake.sources.capture import read_table
from tests.support import NAN, assert_same_rows, at, make_df, collect_rows, run_sql


def make_pings_df(spark, positions):
    return make_df(
        spark,
        schemas.BREADCRUMB_SCHEMA,
        [(at(0), *position, 0.0, n) for n, position in enumerate(positions)],
    )


@pytest.mark.parametrize(
    ("centre", "inside", "outside"),
    [
        # The first outside point is 1001.8 m away; a spherical model would wrongly place it within 1 km.
        (
            Point(45.508537, -122.649434),
            [(45.508537, -122.636734), (45.517437, -122.649434)],
            [
                (45.508537, -122.636614),
                (45.517637, -122.649434),
                (45.508537, 237.350566),
                (NAN, NAN),
            ],
        ),
        (Point(0.0, 179.999), [(0.0, -179.999)], [(0.0, 180.001), (0.0, 0.0)]),
        (Point(89.999, 0.0), [(89.999, 180.0)], [(90.001, 0.0), (89.9, 0.0)]),
    ],
)
def test_radius_filter_uses_ellipsoidal_distance(spark, centre, inside, outside):
    nearby_df = filters.filter_by_radius(
        make_pings_df(spark, inside + outside), centre, 1000
    )
    assert_same_rows(nearby_df.select("latitude", "longitude"), inside)


def test_time_of_day_filter_boundaries(spark):
    seconds = [16 * 3600 - 1, 16 * 3600, 18 * 3600, 18 * 3600 + 1]
    pings_df = make_df(
        spark, "tstamp timestamp_ntz", [(at(second),) for second in seconds]
    )
    assert collect_rows(filters.filter_by_time_range(pings_df, time(16), time(18))) == [
        (at(second),) for second in seconds[1:3]
    ]
    assert collect_rows(filters.filter_before_time(pings_df, time(16))) == [
        (at(seconds[0]),)
    ]


@pytest.mark.parametrize(
    "name",
    ["trip_trace", "route_trip_window", "zone_by_service_key", "weekday_rush_hour"],
)
def test_map_queries_are_sorted_by_timestamp(spark, data_dir, name):
    timestamps = [row[0] for row in collect_rows(getattr(maps, name)(spark, data_dir))]
    assert timestamps == sorted(timestamps)


@pytest.mark.parametrize("join", [zones.join_boxes, zones.join_circles])
def test_zone_joins_match_with_and_without_broadcast(spark, awkward_dir, join):
    pings_df = read_table(spark, awkward_dir, "stored_breadcrumb")
    zones_df = read_table(spark, awkward_dir, "map_zone")
    broadcast_df = join(pings_df, zones_df)
    assert_same_rows(
        join(pings_df, zones_df, max_broadcast_cells=0).select(broadcast_df.columns),
        broadcast_df,
    )


def test_bunching_thresholds_are_inclusive(spark):
    def make_ping_pair(trip_id, gap_s, lat_offset):
        start = 1000 * trip_id
        return [
            (at(start), 45.5, -122.6, 1.0, trip_id),
            (at(start + gap_s), 45.5 + lat_offset, -122.6, 1.0, trip_id + 1),
        ]

    pings_df = make_df(
        spark,
        schemas.BREADCRUMB_SCHEMA,
        [
            *make_ping_pair(10, 30, 0.001799),
            *make_ping_pair(20, 31, 0.0),
            *make_ping_pair(30, 0, 0.0018),
        ],
    )
    trips_df = pings_df.selectExpr("trip_id", "20 AS route_id", "'0' AS direction")
    assert sorted(
        row.trip_id for row in service.bunching(pings_df, trips_df).collect()
    ) == [10, 11]


def test_bunching_avoids_pairwise_comparison_of_colocated_buses(spark):
    pings_df = spark.range(200_000).selectExpr(
        "TIMESTAMP_NTZ '2023-01-09 08:00:00' AS tstamp",
        "45.5D AS latitude",
        "-122.6D AS longitude",
        "id AS trip_id",
    )
    assert (
        service.bunching(
            pings_df,
            pings_df.selectExpr("trip_id", "20 AS route_id", "'0' AS direction"),
        ).count()
        == 200_000
    )


def test_connected_components_across_many_tiles(spark):
    rng = random.Random(4)
    cells = {node for node in product(range(-20, 20), repeat=2) if rng.random() < 0.4}
    cells |= {(100 + step, -step) for step in range(300)} | {(2**63 - 1, -(2**63))}
    expected, unvisited = [], set(cells)
    while unvisited:
        component = [unvisited.pop()]
        for row, col in component:
            neighbours = unvisited & {
                (row + d_row, col + d_col)
                for d_row, d_col in product((-1, 0, 1), repeat=2)
            }
            component += neighbours
            unvisited -= neighbours
        expected += [(*node, *min(component), len(component)) for node in component]
    cells_df = make_df(spark, "cell_row bigint, cell_col bigint", list(cells))
    assert_same_rows(
        cell_graph.with_connected_components(cells_df, tile_bits=2), expected
    )


def test_shortest_paths_across_many_tiles(spark):
    rng = random.Random(5)
    edges = [
        (row, col, row + d_row, col + d_col, rng.randrange(4))
        for row, col, d_row, d_col in product(
            range(-6, 7), range(-6, 7), (-1, 0, 1), (-1, 0, 1)
        )
        if (d_row or d_col) and rng.random() < 0.5
    ]
    expected, queue = {}, [(0, 0, (1, 1))]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in expected:
            expected[node] = (*node, cost, hops)
            for edge in edges:
                if edge[:2] == node:
                    heapq.heappush(queue, (cost + edge[4], hops + 1, edge[2:4]))
    edges_df = make_df(
        spark,
        "cell_row bigint, cell_col bigint, to_row bigint, to_col bigint, cost bigint",
        edges,
    )
    assert len(expected) > 150
    assert_same_rows(
        cell_graph.shortest_paths(edges_df, (1, 1), tile_bits=2),
        list(expected.values()),
    )


def offset(ping, start, end):
    """Return the distance in metres from a ping (trip, time, latitude, longitude) to the start-end segment."""
    p, a, b = (
        complex(point[3] * 78130, point[2] * 111140) for point in (ping, start, end)
    )
    return (
        abs(p - a)
        if a == b
        else abs(p - a - min(1, max(0, ((p - a) / (b - a)).real)) * (b - a))
    )


def count_douglas_peucker_points(trace):
    retained_indices = {0, len(trace) - 1}
    segments = [(0, len(trace) - 1)]
    for first, last in segments:
        max_distance, split_index = max(
            (
                (offset(trace[n], trace[first], trace[last]), n)
                for n in range(first + 1, last)
            ),
            default=(0, 0),
        )
        if max_distance > 25:
            retained_indices.add(split_index)
            segments += [(first, split_index), (split_index, last)]
    return len(retained_indices)


def assert_simplified(result, pings):
    retained_pings = collect_rows(result)
    retained_set = set(retained_pings)
    reference_count = 0
    assert len(retained_set) == len(retained_pings) and retained_set <= set(pings)
    for _, group in groupby(sorted(pings), lambda ping: ping[0]):
        trace = list(group)
        indices = [n for n, ping in enumerate(trace) if ping in retained_set]
        assert (indices[0], indices[-1]) == (0, len(trace) - 1)
        assert all(
            offset(trace[n], trace[a], trace[b]) <= 25 + 1e-6
            for a, b in pairwise(indices)
            for n in range(a, b)
        )
        reference_count += count_douglas_peucker_points(trace)
    assert len(retained_pings) <= 1.05 * reference_count


@pytest.mark.parametrize("capture", ["data_dir", "awkward_dir"])
def test_simplified_traces_stay_within_25_metres(spark, request, capture):
    capture_dir = request.getfixturevalue(capture)
    pings = collect_rows(
        run_sql(
            capture_dir,
            f"SELECT trip_id, tstamp, latitude, longitude FROM stored_breadcrumb WHERE {HAS_GPS_FIX}",
        )
    )
    assert_simplified(maps.trace_simplify(spark, capture_dir), pings)


TRACE_SCHEMA = "trip_id bigint, tstamp timestamp_ntz, latitude double, longitude double"


def test_distributed_simplification_matches_single_task(spark):
    pings = [
        (1, at(n), 45.5 + 0.002 * math.sin(n / 90), -122.6 + 0.002 * math.cos(n / 140))
        for n in range(45_000)
    ]
    distributed_result = simplify_traces(
        make_df(spark, TRACE_SCHEMA, pings), task_points=20_000
    ).toArrow()
    assert_simplified(distributed_result, pings)
    assert sorted(collect_rows(distributed_result)) == sorted(
        collect_rows(simplify_traces(make_df(spark, TRACE_SCHEMA, pings)))
    )


def test_long_straight_trace_simplifies_to_endpoints(spark):
    pings = [(1, at(n), 45.5 + n * 1e-6, -122.6) for n in range(60_000)]
    assert sorted(
        collect_rows(simplify_traces(make_df(spark, TRACE_SCHEMA, pings)))
    ) == [pings[0], pings[-1]]


@pytest.mark.parametrize("capture", ["data_dir", "awkward_dir"])
def test_point_sample_is_uniform_and_deterministic(spark, request, capture):
    capture_dir = request.getfixturevalue(capture)
    pings_by_cell = defaultdict(list)
    for row in collect_rows(
        run_sql(
            capture_dir,
            f"SELECT {cell(500)}, * FROM stored_breadcrumb WHERE {HAS_GPS_FIX} ORDER BY tstamp, trip_id",
        )
    ):
        pings_by_cell[row[:2]].append(row[2:])
    sample = sorted(collect_rows(analyses.map_point_sample(spark, capture_dir)))
    assert sample == sorted(collect_rows(analyses.map_point_sample(spark, capture_dir)))
    assert [row[:4] for row in sample] == [
        (*cell_key, n + 1, len(pings))
        for cell_key, pings in sorted(pings_by_cell.items())
        for n in range(min(20, len(pings)))
    ]
    assert max(Counter(row[4:] for row in sample).values()) == 1
    ranks = [
        (pings_by_cell[row[:2]].index(row[4:]) + 0.5) / row[3]
        for row in sample
        if row[3] > 20
    ]
    assert abs(sum(ranks) / len(ranks) - 0.5) <= 2 / math.sqrt(len(ranks))


@pytest.mark.parametrize("capture", ["large_dir", "awkward_dir"])
def test_approx_distinct_counts_per_cell_are_within_tolerance(spark, request, capture):
    capture_dir = request.getfixturevalue(capture)
    exact_sql = f"""SELECT {cell(500)}, count(*), count(DISTINCT trip_id), count(DISTINCT vehicle_id)
                FROM stored_breadcrumb LEFT JOIN stored_trip USING (trip_id) WHERE {HAS_GPS_FIX}
                GROUP BY ALL ORDER BY ALL"""
    estimates = sorted(collect_rows(analyses.approx_trips_per_cell(spark, capture_dir)))
    for estimate, expected in zip(
        estimates, collect_rows(run_sql(capture_dir, exact_sql)), strict=True
    ):
        assert estimate[:3] == expected[:3] and estimate[3:] == pytest.approx(
            expected[3:], rel=0.05
        )


@pytest.mark.parametrize("capture", ["large_dir", "awkward_dir"])
def test_approx_speed_percentiles_are_within_tolerance(spark, request, capture):
    capture_dir = request.getfixturevalue(capture)
    exact_sql = """SELECT route_id, hour(tstamp), list(speed)
               FROM stored_breadcrumb JOIN stored_trip USING (trip_id) WHERE speed >= 0 GROUP BY ALL"""
    speeds_by_route_hour = {
        row[:2]: row[2] for row in collect_rows(run_sql(capture_dir, exact_sql))
    }
    for route_id, hour, ping_count, *estimates in collect_rows(
        analyses.approx_speed_percentiles(spark, capture_dir)
    ):
        speeds = speeds_by_route_hour.pop((route_id, hour))
        assert ping_count == len(speeds) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.15, 0.5, 0.85), estimates):
            assert estimate in speeds
            assert (
                sum(speed < estimate for speed in speeds)
                <= (quantile + 0.01) * ping_count
            )
            assert (
                sum(speed <= estimate for speed in speeds)
                >= (quantile - 0.01) * ping_count
            )
    assert not speeds_by_route_hour
