"""Generate a small capture with far more bad data and skew than a real one.

All data is synthetic, including the malformed JSON and HTML. One trip has a third of the pings, one
ping has hundreds of duplicates, timestamps tie, and the dates include both daylight-saving transitions.
"""

import json
import random
from datetime import date, datetime, timedelta

from buswake import schemas
from tests.support import NAN, arrival, write_capture

HOT_TRIP_ID = 230000001
TRIP_IDS = [0, -5, 2**40, 234279603, 235074028, *range(100, 125)]
DAYS = [datetime(2023, 1, day) for day in (9, 10, 12, 16, 19, 20)] + [
    datetime(2023, 3, 12),
    datetime(2023, 11, 5),
]
OPERATING_DATES = ["09JAN2023:00:00:00", "10jan2023:x", "12Mar2023:", "5NOV2023:00:00"]
INVALID_DATES = [
    None,
    "",
    "09JAN2023",
    " 09JAN2023:00",
    "31FEB2023:00",
    "00JAN2023:0",
    "09XYZ2023:0",
    "01JAN0000:0",
]


def write_edge_case_capture(output_dir, seed=0):
    draw = random.Random(seed)
    raw_pings = _generate_raw_pings(draw, 2400)
    stored_pings = _generate_stored_pings(draw)
    return write_capture(
        output_dir,
        roster_line=list(
            enumerate(["1\r", " 2\t\r", "2", "", " \r", "03", "spare-4", "5"])
        ),
        raw_breadcrumb=draw.sample(raw_pings, len(raw_pings)),
        breadcrumb_message=[
            (*ping[:2], _generate_ping_payload(draw, ping))
            for ping in _generate_raw_pings(draw, 1200)
        ],
        stop_message=[
            (seq, arrival_time, _generate_stop_payload(draw))
            for seq, arrival_time in _generate_arrivals(draw, 120)
        ],
        breadcrumb_response=_generate_responses(draw, _generate_ping_response),
        stop_page=_generate_responses(draw, _generate_stop_page),
        stored_breadcrumb=draw.sample(stored_pings, len(stored_pings)),
        stored_trip=[
            _generate_trip(draw, trip_id)
            for trip_id in [HOT_TRIP_ID, *TRIP_IDS[:24], 999]
        ],
        stored_stop_event=[
            (
                trip_id,
                draw.choice([1, 2, None]),
                draw.choice([20, 7, None]),
                draw.choice(["W", "", None]),
                draw.choice([0, 1, None]),
            )
            for trip_id in [*TRIP_IDS[::3], 998]
        ],
        point_file=[(1, "x\ty\tspeed\n1\t2\t3\n"), (2, None), (-3, "")],
        map_zone=[
            (1, "city", 45.3, 45.7, -122.95, -122.4, None, None, None),
            (2, "block", 45.5095, 45.5115, -122.685, -122.682, None, None, None),
            (3, "both", 45.505, 45.511, -122.69, -122.683, 45.5105, -122.6835, 250.0),
            (4, "reversed", 45.52, 45.5, -122.69, -122.67, None, None, None),
            (5, "world", -90.0, 90.0, -180.0, 180.0, 90.0, 0.0, 2e7),
            (6, None, 45.5, None, -122.7, -122.6, 45.51, -122.68, None),
            (7, "point", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
            (8, "negative", 45.511, 45.52, -122.683, -122.6, 45.51, -122.68, -1.0),
        ],
    )


def _generate_arrivals(draw, count):
    seq, elapsed_seconds = -(2**62), 0
    for _ in range(count):
        seq += draw.choice([1, 1, 7, 2**45])
        elapsed_seconds += draw.choices(
            [0, 0.001, 1, 180, 180.001, 30_000], [300, 300, 300, 4, 3, 2]
        )[0]
        yield seq, arrival(round(elapsed_seconds, 3))


def _generate_raw_pings(draw, count):
    def maybe_replace(value, *edge_cases):
        return draw.choice(edge_cases) if draw.random() < 0.12 else value

    pings = []
    for index, (seq, arrival_time) in enumerate(_generate_arrivals(draw, count)):
        if draw.random() < 0.2:
            pings.append(
                (
                    seq,
                    arrival_time,
                    HOT_TRIP_ID,
                    1,
                    OPERATING_DATES[0],
                    9000,
                    45_000.0,
                    maybe_replace(45.51, None),
                    -122.683,
                    1.0,
                )
            )
            continue
        act_time = 5 * draw.randrange(1790, 1830) + draw.choice([0, 0, 86_400])
        pings.append(
            (
                seq,
                arrival_time,
                maybe_replace(
                    HOT_TRIP_ID if draw.random() < 0.25 else draw.choice(TRIP_IDS),
                    None,
                    500 + index,
                ),
                maybe_replace(draw.randrange(1, 5), None),
                (
                    draw.choice(INVALID_DATES)
                    if index < 5 or 300 < index < 520
                    else maybe_replace(draw.choice(OPERATING_DATES), *INVALID_DATES)
                ),
                maybe_replace(
                    act_time, None, -1, 0, 86_400, 97_200, 97_201, 2**62, -(2**62)
                ),
                maybe_replace(
                    5.0 * act_time + draw.randrange(20), None, NAN, -3.0, 1e7
                ),
                maybe_replace(
                    draw.choice([45.51, 45.5115, 45.6]), None, NAN, 0.0, -0.0
                ),
                maybe_replace(-122.683, None, NAN, 0.0, 0.0),
                maybe_replace(1.0, None, NAN, 0.0, -1.0),
            )
        )
    return pings


def _generate_ping_payload(draw, ping):
    fields = dict(zip(map(str.upper, schemas.PING_FIELDS), ping[2:]))
    if draw.random() < 0.9:
        return json.dumps(fields)
    return draw.choice(
        [
            None,
            "",
            "{}",
            "7",
            json.dumps([fields]),
            json.dumps(fields)[:-1],
            json.dumps({**fields, "METERS": "9"}),
        ]
    )


def _generate_stop_cells(draw):
    route = draw.choice(["20", " 7 ", "+3", "", "2.5", "99999999999"])
    return [
        draw.choice(["1", "2", "", " 2", "x"]),
        "a",
        "b",
        route,
        draw.choice(["0", "1", "-1", "out"]),
        draw.choice(["W", "W ", ""]),
    ]


def _generate_stop_payload(draw):
    trip_id = draw.choice([*map(str, TRIP_IDS), "n/a", "", "9" * 20])
    payload = "\t".join([*_generate_stop_cells(draw), trip_id]) + draw.choice(
        ["", "\n", "\r\n"]
    )
    return draw.choices([payload, None, "", payload.split("\t", 1)[1]], [12, 1, 1, 1])[
        0
    ]


def _generate_ping_response(draw):
    payloads = [
        _generate_ping_payload(draw, ping) or "null"
        for ping in _generate_raw_pings(draw, draw.randrange(40))
    ]
    return "[" + ",\n ".join(payloads) + "]"


def _generate_stop_page(draw):
    def generate_section():
        cells = [
            draw.choice([cell, f" <b>{cell}</b>&nbsp;"])
            for cell in _generate_stop_cells(draw)
        ][: draw.choice([6, 6, 6, 5])]
        row = "<tr>" + "".join(f"<TD class='n'>{cell}</TD>" for cell in cells) + "</tr>"
        heading = f"<h2>{draw.choice(['TRIP', 'TRIP', 'TRIP', 'trip'])} {draw.choice(TRIP_IDS)}</h2>"
        return (
            heading * draw.choice([1, 1, 1, 2])
            + f"<table><tr>{'<th>c</th>' * 6}</tr>{row * draw.randrange(3)}</table>"
        )

    return "".join(generate_section() for _ in range(draw.randrange(5)))


def _generate_responses(draw, generate_body):
    rows = []
    for fetch_id in draw.sample(range(-(2**61), 2**61), 40):
        day = date(2023, 2, draw.randrange(5, 8))
        vehicle_id = draw.choice(["1", "2", "03", "3"])
        body = draw.choices([generate_body(draw), None, "", "{}"], [9, 1, 1, 1])[0]
        rows += [
            (
                fetch_id,
                day,
                vehicle_id,
                body,
                draw.choices([None, "timeout", ""], [8, 1, 1])[0],
            )
        ] * draw.choice([1, 1, 3])
    return rows


def _generate_trip(draw, trip_id):
    if trip_id in (HOT_TRIP_ID, 235074028):
        return (trip_id, 20, 1, "W", "0")
    service_key = draw.choices(
        ["W", "S", "W ", "", "Weekday", 'a\t"b"\r\nc\\', None], [8, 1, 1, 1, 1, 1, 1]
    )[0]
    return (
        trip_id,
        draw.choice([20, 20, 20, 7, -1, None]),
        draw.choice([1, 1, 2, None]),
        service_key,
        draw.choice(["0", "0", "0", "1", None]),
    )


def _generate_stored_pings(draw):
    pings = {}
    for trip_id in [HOT_TRIP_ID] * 60 + TRIP_IDS[:12] * 8 + TRIP_IDS[12:]:
        timestamp = draw.choice(DAYS) + timedelta(
            hours=draw.choice([1, 2, 8, 10, 16, 17, 23]), minutes=draw.choice([29, 57])
        )
        row = draw.randrange(-4, 5)
        col = draw.choice([0, 1, 2, 68])
        for _ in range(draw.randrange(1, 40)):
            position = (
                round(45.511 + row * 0.0005, 6),
                round(-122.683 + col * 0.0005, 6),
            )
            speed = draw.choice(
                [
                    0.0,
                    0.0,
                    0.0,
                    -0.0,
                    -2.7,
                    3.5,
                    9.9,
                    10.0,
                    15.0,
                    25.0,
                    80.0,
                    draw.uniform(0, 9),
                ]
            )
            pings[trip_id, timestamp] = (
                timestamp,
                *((0.0, 0.0) if draw.random() < 0.03 else position),
                speed,
                trip_id,
            )
            timestamp += timedelta(seconds=draw.choice([1, 5, 5, 30, 30, 31, 180, 181]))
            row = row + draw.randrange(-2, 3)
            col = col + draw.randrange(-2, 3)
    return list(pings.values())
