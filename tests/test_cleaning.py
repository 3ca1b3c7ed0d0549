from datetime import date, datetime

from buswake import schemas
from buswake.functions import clock
from buswake.operators import cleaning
from tests.support import NAN, assert_same_rows, make_df, make_raw_ping, collect_rows


def cleaned(spark, pings, *columns):
    return collect_rows(
        cleaning.clean(make_df(spark, schemas.RAW_PING_SCHEMA, pings))
        .orderBy("ingest_seq")
        .select(*columns)
    )


def test_parses_service_dates(spark):
    cases = {
        "09JAN2023:00:00:00": date(2023, 1, 9),
        "9jan2023:x\ny": date(2023, 1, 9),
        "29Feb2024:": date(2024, 2, 29),
        "31DEC9999:0": date(9999, 12, 31),
        "1JAN0001:0": date(1, 1, 1),
    }
    invalid = [
        "09JAN2023",
        "29FEB2023:0",
        " 09JAN2023:0",
        "09JAN2023 :0",
        "009JAN2023:0",
        "09ANF2023:0",
        "09JAN23:0",
        "",
    ]
    invalid += [
        "01JAN0000:0",
        "٠٩JAN2023:0",
        " 9JAN2023:0",
        "9 JAN2023:0",
        "9TJAN2023:0",
        "+9JAN2023:0",
        " JAN2023:0",
    ]
    cases |= dict.fromkeys(
        [
            *invalid,
            "09JAN 023:0",
            "09JAN+023:0",
            "09JAN202 :0",
            "TJAN2023:0",
            "T9JAN2023:0",
            None,
        ]
    )
    raw_df = make_df(spark, "opd_date string", [(text,) for text in cases])
    assert dict(collect_rows(raw_df.withColumn("day", clock.service_date()))) == cases


def test_fills_missing_dates_across_batch_or_within_trip(spark):
    trip_dates = [
        (1, None),
        (1, "09JAN2023:0"),
        (2, None),
        (2, "10JAN2023:0"),
        (None, None),
        (3, "bad"),
        (2, None),
    ]
    raw_df = make_df(
        spark,
        schemas.RAW_PING_SCHEMA,
        [
            make_raw_ping(seq, 0, trip=trip, day=day)
            for seq, (trip, day) in enumerate(trip_dates)
        ],
    )

    def collect_day_and_origin(df):
        return collect_rows(
            df.orderBy("ingest_seq").selectExpr("day(service_date)", "origin")
        )

    assert [
        day for day, _ in collect_day_and_origin(cleaning.with_service_date(raw_df))
    ] == [9, 9, 9, 10, 10, 10, 10]
    assert collect_day_and_origin(cleaning.with_service_date_from_trip(raw_df)) == [
        (9, "later"),
        (9, "own"),
        (10, "later"),
        (10, "own"),
        (None, "none"),
        (None, "none"),
        (10, "earlier"),
    ]


def test_timestamps_roll_over_and_ignore_daylight_saving(spark):
    cases = [
        ("13JAN2023:0", 90_000, datetime(2023, 1, 14, 1), "Saturday"),
        ("12MAR2023:0", 9_000, datetime(2023, 3, 12, 2, 30), "Sunday"),
        ("09JAN2023:0", -1, datetime(2023, 1, 8, 23, 59, 59), "Sunday"),
        ("31DEC9999:0", 86_399, datetime(9999, 12, 31, 23, 59, 59), "Weekday"),
        ("01JAN0001:0", 0, datetime(1, 1, 1), "Weekday"),
        ("31DEC9999:0", 86_400, None, None),
        ("01JAN0001:0", -1, None, None),
        ("09JAN2023:0", 2**63 - 1, None, None),
    ]
    pings = [
        make_raw_ping(seq, act_time, day=day)
        for seq, (day, act_time, *_) in enumerate(cases)
    ]
    assert cleaned(spark, pings, "tstamp", clock.day_type()) == [
        case[2:] for case in cases
    ]


def test_computes_speeds_before_filtering(spark):
    trips = [
        [(0, 0.0, 10.0, None), (5, 50.0, 10.0, None), (10, 150.0, 20.0, None)],
        [(0, None, 0.0, None)],
        [(0, 0.0, 0.0, None), (0, 0.0, 0.0, "repeat"), (5, 50.0, 10.0, None)],
        [(0, 100.0, -10.0, None), (5, 50.0, -10.0, None)],
        [(0, 0.0, 80.0, None), (5, 400.0, 80.0, None), (10, 805.0, 81.0, "too_fast")],
        [
            (0, 0.0, None, "null_speed"),
            (5, NAN, None, "null_speed"),
            (10, 9.0, None, "null_speed"),
            (15, 59.0, 10.0, None),
        ],
        [
            (0, 0.0, 10.0, None),
            (5, 50.0, 10.0, None),
            (10, 1050.0, 200.0, "too_fast"),
            (10, 1050.0, 0.0, None),
        ],
    ]
    cases = [
        (trip, case) for trip, trip_cases in enumerate(trips) for case in trip_cases
    ]
    pings = [
        make_raw_ping(seq, *case[:2], trip=trip)
        for seq, (trip, case) in enumerate(cases)
    ]
    assert cleaned(spark, pings, "speed", "reason") == [case[2:] for _, case in cases]


def test_excludes_pings_without_timestamp_or_trip_from_speed_calculation(spark):
    pings = [
        make_raw_ping(1, 0),
        make_raw_ping(2, None, 999.0),
        make_raw_ping(3, 5, 999.0, trip=None),
        make_raw_ping(4, 10, 100.0, lat=NAN),
    ]
    assert cleaned(spark, pings, "speed", "reason") == [
        (10.0, None),
        (None, "no_timestamp"),
        (None, "no_trip"),
        (10.0, "null_gps"),
    ]


def test_treats_missing_columns_as_null(spark):
    raw_df = make_df(spark, schemas.RAW_PING_SCHEMA, [make_raw_ping(1, 0)]).drop(
        "opd_date", "gps_hdop"
    )
    assert collect_rows(cleaning.clean(raw_df).select("reason")) == [("no_timestamp",)]


def test_deduplication_keeps_first_valid_ping(spark):
    duplicates = [
        make_raw_ping(seq, 50, lat=None if seq < 1500 else 45.5) for seq in range(3000)
    ]
    assert [
        seq
        for seq, reason in cleaned(spark, duplicates, "ingest_seq", "reason")
        if reason is None
    ] == [1500]


def test_placeholder_trip_uses_vehicle_from_first_valid_ping(spark):
    pings = [
        make_raw_ping(1, 0, vehicle=1, lat=None),
        make_raw_ping(2, 10, vehicle=3),
        make_raw_ping(3, 5, vehicle=2),
        make_raw_ping(4, 0, trip=2, vehicle=None, day="14JAN2023:0"),
        make_raw_ping(5, 5, trip=2, vehicle=4, day="14JAN2023:0"),
        make_raw_ping(6, 0, trip=3, lon=None),
    ]
    trips_df = cleaning.build_placeholder_trips(
        cleaning.clean(make_df(spark, schemas.RAW_PING_SCHEMA, pings))
    )
    assert_same_rows(
        trips_df, [(1, -1, 2, "Weekday", "0"), (2, -1, None, "Saturday", "0")]
    )
