"""Edge case tests for each analysis, with expected results calculated by hand."""

from datetime import date

import pytest

from buswake.plans.catalog import discover_plans
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    make_raw_ping,
    collect_rows,
    write_capture,
)

HOUR, DAY = 3600, 86_400
MONDAY = date(2023, 1, 9)
TUESDAY = date(2023, 1, 10)
INSIDE = (45.5, -122.5)
EDGE = (46.0, -122.0)
NEXT_BOX = (47.5, -122.5)
OUTSIDE = (50.0, -122.5)
ZONES = [
    (1, "box", 45.0, 46.0, -123.0, -122.0, None, None, None),
    (2, "next box", 47.0, 48.0, -123.0, -122.0, None, None, None),
    (3, "reversed", 46.0, 45.0, -123.0, -122.0, None, None, None),
    (4, "circle", None, None, None, None, 0.0, 10.0, 112.0),
    (5, "no radius", None, None, None, None, 0.0, 10.0, None),
]
IN_CIRCLE = (0.0, 10.0)

# Length in metres of 0.001 degrees of longitude at the equator.
STEP_M = 111.3194908


def ping(trip_id, second, speed=5.0, place=INSIDE):
    return (at(second), *place, speed, trip_id)


def trip(trip_id, route=20, vehicle=7, key="W", direction="0"):
    return (trip_id, route, vehicle, key, direction)


@pytest.fixture
def result_of(spark, tmp_path):
    def run_plan(plan_name, pings=(), trips=(), **tables):
        capture_dir = write_capture(
            tmp_path / plan_name,
            stored_breadcrumb=pings,
            stored_trip=trips,
            map_zone=ZONES,
            **tables,
        )
        return collect_rows(discover_plans()[plan_name](spark, capture_dir))

    return run_plan


def test_trip_summary_crosses_midnight_and_ignores_negative_speeds(result_of):
    pings = [
        ping(1, DAY - 10, 70.0),
        ping(1, DAY + 10, 3.0),
        ping(1, DAY + 15, -4.0),
        ping(2, 0, -1.0),
    ]
    assert_same_rows(
        result_of("trip_summary", pings, [trip(1)]),
        [
            (1, 20, 7, 3, at(DAY - 10), at(DAY + 15), 25, 60.0, 70.0),
            (2, None, None, 1, at(0), at(0), 0, 0.0, -1.0),
        ],
    )


def test_dwells_span_hours_and_split_on_gaps_over_three_minutes(result_of):
    stationary_pings = [
        ping(1, second, 0.0) for second in range(180, 3 * HOUR + 1, 180)
    ]
    later_pings = [
        ping(1, 3 * HOUR + offset_s, speed, EDGE)
        for offset_s, speed in ((181, 0.0), (190, 0.0), (195, 0.1), (200, 0.0))
    ]
    assert_same_rows(
        result_of(
            "trip_dwells",
            [ping(1, 0, 0.0, (0.0, 0.0)), *stationary_pings, *later_pings],
        ),
        [
            (1, at(0), at(3 * HOUR), 3 * HOUR, 61, 0.0, 0.0),
            (1, at(3 * HOUR + 181), at(3 * HOUR + 190), 9, 2, *EDGE),
        ],
    )


def test_reporting_gaps_exceed_three_minutes_and_can_span_midnight(result_of):
    pings = [
        ping(1, DAY - 280),
        ping(1, DAY - 100, place=EDGE),
        ping(1, DAY + 81),
        ping(2, 0),
        ping(2, 5 * HOUR),
    ]
    assert_same_rows(
        result_of("reporting_gaps", pings, [trip(1)]),
        [
            (1, at(DAY - 100), at(DAY + 81), 181, *EDGE, 7),
            (2, at(0), at(5 * HOUR), 5 * HOUR, *INSIDE, None),
        ],
    )


def test_gps_jumps_require_high_implied_speed(result_of):
    pings = [
        ping(1, HOUR - 1, 1.0, IN_CIRCLE),
        ping(1, HOUR, 2.0, (0.0, 10.001)),
        ping(1, HOUR + 2, 3.0, IN_CIRCLE),
    ]
    assert_same_rows(
        result_of("gps_jumps", pings), [(1, at(HOUR), STEP_M, STEP_M, 2.0)]
    )


def test_route_hour_speeds_interpolate_median_for_even_counts(result_of):
    pings = [
        ping(1, 0, 0.0),
        ping(1, 1, 10.0),
        ping(1, 2, -1.0),
        ping(2, 3, 9.0),
        ping(2, DAY + 4, 21.0),
    ]
    pings += [ping(2, HOUR, 4.0), ping(3, 0, 6.0), ping(4, 0)]
    assert_same_rows(
        result_of(
            "route_hour_speeds", pings, [trip(1), trip(2), trip(3, None, key="w")]
        ),
        [
            (20, "0", "W", 0, 4, 2, 10.0, 9.5, 0.5),
            (20, "0", "W", 1, 1, 1, 4.0, 4.0, 1.0),
            (None, "0", "w", 0, 1, 1, 6.0, 6.0, 1.0),
        ],
    )


def test_weather_comparison_midday_bounds_are_inclusive(result_of):
    rainy_day, dry_day = 3 * DAY, 10 * DAY
    pings = [
        ping(1, rainy_day + 10 * HOUR, 2.0),
        ping(1, rainy_day + 13 * HOUR, 4.0),
        ping(1, rainy_day + 13 * HOUR + 1, 50.0),
    ]
    pings += [
        ping(1, dry_day + 11 * HOUR, 6.0),
        ping(2, rainy_day + 11 * HOUR, 1.0),
        ping(2, dry_day + 11 * HOUR, 0.0),
    ]
    pings += [ping(3, dry_day + 11 * HOUR, 8.0), ping(3, rainy_day + 11 * HOUR, -1.0)]
    assert_same_rows(
        result_of(
            "weather_speed_comparison", pings, [trip(1), trip(2, -1), trip(3, None)]
        ),
        [
            (20, 2, 1, 3.0, 6.0, 0.5),
            (-1, 1, 1, 1.0, 0.0, None),
            (None, 0, 1, None, 8.0, None),
        ],
    )


def test_bottlenecks_break_ties_by_cell_and_keep_top_five(result_of):
    pings = [ping(1, 16 * HOUR + n, 3.0, (40.0 + n, -122.5)) for n in range(7)]
    pings += [
        ping(1, 18 * HOUR + offset_s, speed, (46.0, -122.5))
        for offset_s, speed in ((-1, 4.0), (0, 2.0), (1, 0.0))
    ]
    assert_same_rows(
        result_of(
            "rush_hour_bottlenecks",
            [*pings, ping(2, 17 * HOUR, 0.0)],
            [trip(1), trip(2, key="w")],
        ),
        [
            (20, 1, 23_000, -61_250, 3, 2, 3.0),
            *[(20, 2 + n, 20_000 + 500 * n, -61_250, 1, 1, 3.0) for n in range(4)],
        ],
    )


def test_layovers_can_be_negative_and_reset_daily(result_of):
    pings = [
        ping(1, 0),
        ping(1, 100),
        ping(2, 0),
        ping(3, 160),
        ping(3, DAY + 9),
        ping(4, DAY),
        ping(5, 0),
    ]
    assert_same_rows(
        result_of(
            "vehicle_layovers", pings, [*map(trip, (1, 2, 3, 4)), trip(5, vehicle=None)]
        ),
        [
            (1, 7, MONDAY, 1, at(0), at(100), None, None),
            (2, 7, MONDAY, 2, at(0), at(0), 1, -100),
            (3, 7, MONDAY, 3, at(160), at(DAY + 9), 2, 160),
            (4, 7, TUESDAY, 1, at(DAY), at(DAY), None, None),
        ],
    )


def test_trips_are_in_service_only_in_15_minute_windows_with_pings(result_of):
    pings = [
        ping(1, 0),
        ping(1, 899),
        ping(1, 1800),
        ping(2, 5),
        ping(3, 6),
        ping(9, 7),
    ]
    assert_same_rows(
        result_of("fleet_in_service", pings, [trip(1), trip(2), trip(3, vehicle=None)]),
        [(20, at(0), 3, 1, 4), (20, at(1800), 1, 1, 1)],
    )


def test_bounding_boxes_are_inclusive_and_inverted_boxes_match_nothing(result_of):
    pings = [
        ping(1, 0, 2.0),
        ping(1, 1, 4.0, EDGE),
        ping(1, 2, 9.0, (46.000001, -122.0)),
        ping(2, 3, -1.0),
    ]
    assert_same_rows(
        result_of(
            "zone_traffic",
            [*pings, ping(3, DAY, -1.0), ping(9, 0)],
            [trip(1), trip(2), trip(3, key=None)],
        ),
        [(1, MONDAY, "W", 3, 2, 3.0), (1, TUESDAY, None, 1, 1, None)],
    )


def test_place_traffic_uses_ellipsoidal_distance(result_of):
    pings = [
        ping(1, 0, place=(0.0, 10.001)),
        ping(1, 5, place=(0.0, 10.00101)),
        ping(1, 9, place=(0.0, 9.999)),
    ]
    assert_same_rows(
        result_of("place_traffic", pings), [(4, 1, 2, at(0), at(9), STEP_M)]
    )


def test_visits_span_hours_and_missing_gps_fixes_until_zone_exit(result_of):
    pings = [
        ping(1, 10),
        ping(1, HOUR, place=(0.0, 0.0)),
        ping(1, 2 * HOUR, place=EDGE),
        ping(1, 5 * HOUR),
    ]
    assert_same_rows(
        result_of(
            "zone_visits",
            [*pings, ping(1, 6 * HOUR, place=OUTSIDE), ping(1, 6 * HOUR + 1)],
        ),
        [
            (1, 1, at(10), at(5 * HOUR), 3, at(6 * HOUR)),
            (1, 1, at(6 * HOUR + 1), at(6 * HOUR + 1), 1, None),
        ],
    )


def test_tied_arrivals_have_zero_headway_and_uneven_headways_increase_wait(result_of):
    pings = [
        ping(2, 0),
        ping(1, 0),
        ping(1, 50),
        ping(3, 600),
        ping(4, DAY),
        ping(5, 300),
    ]
    trips = [*map(trip, (1, 2, 3, 4)), trip(5, -1)]
    expected_headways = [
        (1, at(0), None, None),
        (2, at(0), 1, 0),
        (3, at(600), 2, 600),
        (4, at(DAY), None, None),
    ]
    assert_same_rows(
        result_of("zone_headways", pings, trips),
        [(1, row[0], 20, "0", *row[1:]) for row in expected_headways],
    )
    assert_same_rows(
        result_of("zone_waiting_times", pings, trips),
        [(1, 20, "0", 2, 300.0, 600, 300.0, 150.0)],
    )


def test_travel_times_are_measured_between_first_zone_entries(result_of):
    pings = [
        ping(1, 0),
        ping(1, 5),
        ping(1, 10, place=NEXT_BOX),
        ping(1, 20),
        ping(2, 0),
        ping(2, 15, place=NEXT_BOX),
    ]
    assert_same_rows(
        result_of(
            "zone_travel_times",
            [*pings, ping(3, DAY - 1, place=NEXT_BOX), ping(3, DAY + 1)],
        ),
        [(1, 2, 2, 10, 12.5, 15), (2, 1, 1, 2, 2.0, 2)],
    )


def test_transfer_window_is_zero_to_one_hour_inclusive(result_of):
    seconds_by_trip = {
        1: [DAY - 1801],
        2: [DAY - 1800],
        3: [DAY + 1800],
        4: [DAY + 1700, DAY + 1800],
        5: [0],
    }
    pings = [
        ping(trip_id, second, place=IN_CIRCLE)
        for trip_id, seconds in seconds_by_trip.items()
        for second in seconds
    ]
    assert_same_rows(
        result_of(
            "transfer_waits",
            pings,
            [trip(1), trip(2), trip(3), trip(4, 9), trip(5, 9, direction="1")],
        ),
        [
            (4, 20, "0", 9, "0", 3, 2, 1800.0),
            (4, 20, "0", 9, "1", 3, 0, None),
            (4, 9, "0", 20, "0", 1, 1, 100.0),
            (4, 9, "1", 20, "0", 1, 0, None),
        ],
    )


def test_speed_grid_bands_include_lower_bound(result_of):
    pings = [
        ping(1, n, speed, (45.5, -0.0001))
        for n, speed in enumerate([0.0, 10.0, 15.0, 25.0, -1.0])
    ]
    assert_same_rows(
        result_of("speed_grid", [*pings, ping(2, 0, place=(0.0, 0.0))]),
        [
            (level, row, -1, 4, 12.5, 1, 1, 1, 1)
            for level, row in ((100, 4550), (500, 22_750), (2500, 113_750))
        ],
    )


def test_reconciliation_returns_first_matching_status(result_of):
    trips = [trip(2), trip(3, -1), trip(4, key="W "), trip(5, None, None)]
    events = [
        (1, 7, 20, "W", 0),
        (3, 8, 20, "W", 0),
        (4, 7, 20, "W", 0),
        (5, 7, None, "W", 0),
    ]
    pings = [ping(0, 0), ping(5, 0), ping(5, 1)]
    assert sorted(
        result_of("feed_reconciliation", pings, trips, stored_stop_event=events)
    ) == [
        (0, "no_trip", 1, None, None),
        (1, "no_trip", 0, None, 7),
        (2, "no_stop_event", 0, 7, None),
        (3, "vehicle_mismatch", 0, 7, 8),
        (4, "stale", 0, 7, 7),
        (5, "ok", 2, None, 7),
    ]


def test_delivery_dates_use_utc(result_of):
    # Arrival offsets start at 17:00 UTC, so midnight is seven hours later.
    pings = [
        make_raw_ping(-2 * DAY, 0),
        make_raw_ping(0, 0, trip=None),
        make_raw_ping(7 * HOUR - 1, 0),
    ]
    pings += [make_raw_ping(7 * HOUR, 0, day="9jan2023:")]
    assert sorted(
        result_of(
            "late_deliveries",
            raw_breadcrumb=[*pings, make_raw_ping(1, 0, day="09JAN2023")],
        )
    ) == [
        (MONDAY, date(2023, 1, 8), -1, 1, 1, 0.25),
        (MONDAY, TUESDAY, 1, 2, 1, 0.75),
        (MONDAY, date(2023, 1, 11), 2, 1, 1, 1.0),
    ]


def test_duplicate_pings_treat_nan_and_null_as_equal(result_of):
    pings = [
        make_raw_ping(1, 5, NAN),
        make_raw_ping(2, 5, None, day="9jan2023:x"),
        make_raw_ping(3, 6),
        make_raw_ping(4, 6, hdop=2.0),
    ]
    pings += [
        make_raw_ping(5, 6),
        make_raw_ping(6, 6, vehicle=8),
        make_raw_ping(7, 7, vehicle=None),
        make_raw_ping(8, 7, vehicle=None),
    ]
    assert_same_rows(
        result_of("repeated_pings", raw_breadcrumb=pings),
        [(1, 7, MONDAY, 5, 2, 1, 1, 2), (1, 7, MONDAY, 6, 3, 2, 3, 5)],
    )


def test_ping_with_multiple_faults_counts_as_one_faulty_ping(result_of):
    pings = [
        make_raw_ping(1, 97_200, NAN, lat=0.0, hdop=None),
        make_raw_ping(2, 97_201, -1.0, lat=0.0, lon=0.0, hdop=0.0),
    ]
    assert_same_rows(
        result_of(
            "vehicle_fault_counts",
            raw_breadcrumb=[*pings, make_raw_ping(3, 0, vehicle=None, lon=NAN)],
        ),
        [(7, 2, 0, 1, 1, 1, 1, 0, 0.5), (None, 1, 1, 0, 0, 0, 0, 1, 1.0)],
    )


def test_merge_conflicts_exclude_pings_dropped_by_cleaning(result_of):
    raw_pings = [
        make_raw_ping(1, 0, 0.0, lon=-122.5),
        make_raw_ping(2, 5, 50.0),
        make_raw_ping(3, 5, 50.0),
        make_raw_ping(4, 6, 999.0),
    ]
    assert_same_rows(
        result_of(
            "merge_conflicts",
            [ping(1, 0, 1.0), ping(1, 5, 2.0), ping(1, 6), ping(2, 0)],
            raw_breadcrumb=raw_pings,
        ),
        [(1, at(0), 1, 10.0, 1.0, False), (1, at(5), 2, 10.0, 2.0, True)],
    )


def test_stop_to_stop_times_interpolate_between_pings_and_include_dwell(result_of):
    def make_westbound_pings(trip_id, start_s, dwell_s):
        """Build zero-speed pings at 0, 300 and 600 metres, timed for travel at 10 m/s between stops."""
        waypoints = [(0, 0), (dwell_s, 0), (dwell_s + 30, 300), (dwell_s + 60, 600)]
        return [
            ping(trip_id, start_s + second, 0.0, (45.5, -122.5 - metres / 78_130))
            for second, metres in waypoints
        ]

    pings = [
        row
        for trip_id, dwell_s in enumerate([10, 20, 30, 50])
        for row in make_westbound_pings(trip_id, HOUR - 1, dwell_s)
    ]
    pings += [ping(8, 0, 0.0, (45.6, -122.5)), *make_westbound_pings(9, 0, 10)]
    stops = [(45.5, -122.5 - metres / 78_130) for metres in (0, 300, 600)]
    assert_same_rows(
        result_of(
            "stop_to_stop_times",
            pings,
            [*map(trip, (0, 1, 2, 3, 8)), trip(9, direction="1")],
        ),
        [
            (20, "0", 1, 0, *stops[0], *stops[1], 4, 50.0, 66.0),
            (20, "0", 2, 1, *stops[1], *stops[2], 4, 30.0, 30.0),
        ],
    )
