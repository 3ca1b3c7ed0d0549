"""Tests for the wire formats. The malformed messages and pages are synthetic test data."""

import html
import json
import math
import random
import re
from collections import defaultdict
from datetime import date
from decimal import Decimal
from html.parser import HTMLParser

import pytest

from buswake import schemas
from buswake.analytics import deliveries, ridership
from buswake.functions import markup
from buswake.operators import messages, responses
from buswake.plans import feeds as plans
from tests.support import (
    NAN,
    arrival,
    assert_same_rows,
    make_df,
    make_raw_ping,
    collect_rows,
    run_sql,
    write_capture,
)


def topic(spark, payloads):
    return make_df(
        spark,
        schemas.MESSAGE_SCHEMA,
        [(seq, arrival(0), payload) for seq, payload in enumerate(payloads)],
    )


def answers(spark, bodies):
    return make_df(
        spark,
        schemas.RESPONSE_SCHEMA,
        [
            (fetch_id, date(2023, 2, 5), "1", body, None)
            for fetch_id, body in enumerate(bodies)
        ],
    )


def test_decode_pings_accepts_only_a_single_complete_json_object(spark):
    valid = [
        "{}",
        ' {"METERS": NaN}\r\n',
        '{"seal": "x", "A": {"b": 1, "b": 2}}',
        '{"METERS": {"b": 1, "b": 2}}',
    ]
    invalid = [
        None,
        "",
        "null",
        "7",
        '"{}"',
        "[]",
        "[{}]",
        "{",
        "{} x",
        "{}]",
        "{}}",
        "{},{}",
        "{}{}",
        "{'A': 1}",
        '{"A": 1,}',
    ]
    valid += ['{"A": "+INF \\" -INF", "B": 1e+5, "C": -Infinity}']
    invalid += [
        f'{{"{key}": {token}}}'
        for key in ("METERS", "A")
        for token in ("+INF", "-INF", "INF", "+Infinity")
    ]
    decoded_df = messages.decode_pings(
        topic(spark, [*valid, *invalid, '{},{"seal": 1}]'])
    )
    assert [
        payload
        for payload, accepted in collect_rows(decoded_df.select("payload", "accepted"))
        if accepted
    ] == valid


@pytest.mark.parametrize(
    ("field", "cases"),
    [
        (
            "act_time",
            {
                "7": 7,
                "34200.0": 34200,
                "-0.0": 0,
                "3e2": 300,
                str(2**63 - 1): 2**63 - 1,
                "9007199254740993.0": 2**53 + 1,
            }
            | dict.fromkeys(
                [
                    "7.5",
                    "1e-30",
                    "1e30",
                    str(2**63),
                    '"7"',
                    "true",
                    "null",
                    "NaN",
                    "[7]",
                    "9007199254740993.5",
                ]
            )
            | {"Infinity": None},
        ),
        (
            "meters",
            {"7": 7.0, "-1.25e1": -12.5, "45.511718": 45.511718, "1" + "0" * 40: 1e40}
            | {"Infinity": math.inf, "-Infinity": -math.inf, "1e999": math.inf}
            | dict.fromkeys(
                [
                    '"7"',
                    '"NaN"',
                    '"Infinity"',
                    '"+INF"',
                    "NaN",
                    "false",
                    '{"METERS": 1}',
                ]
            ),
        ),
        (
            "opd_date",
            {'" a\\"\\u00e9 "': ' a"é ', '""': "", '"NaN"': "NaN"}
            | dict.fromkeys(["7", "NaN", "null", '["a"]']),
        ),
    ],
)
def test_type_mismatch_nulls_only_the_affected_field(spark, field, cases):
    payloads = [
        f'{{"{field.upper()}": {value}, "VEHICLE_ID": 5, "gps_hdop": 1}}'
        for value in cases
    ]
    decoded_df = messages.decode_pings(topic(spark, payloads)).select(
        field, "vehicle_id", "gps_hdop"
    )
    assert collect_rows(decoded_df) == [(value, 5, None) for value in cases.values()]


def test_decode_pings_matches_json_parser_on_fuzzed_payloads(spark):
    rng = random.Random(7)
    valid_record = {
        **dict(
            zip(map(str.upper, schemas.PING_FIELDS), make_raw_ping(0, 34200, 1200)[2:])
        ),
        "GPS_FIXES": 9,
    }
    fuzz_tokens = [
        '"',
        ",",
        " ",
        "}",
        "0",
        ".",
        "-",
        "e",
        "\\",
        "\n",
        "null",
        "9" * 19,
        ', "METERS": 3',
        "",
    ]

    def make_fuzzed_payload():
        text = json.dumps(
            valid_record, separators=rng.choice([(",", ":"), (", ", ": ")])
        )
        index = rng.randrange(len(text) + 1)
        return (
            text[:index]
            + rng.choice(fuzz_tokens)
            + text[index + rng.choice([0, 0, 1, 2]) :]
        )

    def cast_or_none(value, data_type):
        if data_type == "string" or type(value) not in (int, Decimal):
            return value if data_type == "string" and type(value) is str else None
        if data_type == "double":
            return float(value)
        return int(value) if -(2**63) <= value < 2**63 and value == int(value) else None

    def build_expected_row(payload):
        try:
            fields = json.loads(payload, parse_float=Decimal)
        except ValueError:
            return (payload, False, *[None] * 8)
        return (
            payload,
            True,
            *[
                cast_or_none(fields.get(name.upper()), data_type)
                for name, data_type in schemas.PING_FIELDS.items()
            ],
        )

    payloads = [make_fuzzed_payload() for _ in range(20_000)]
    decoded_df = messages.decode_pings(topic(spark, payloads)).drop(
        "ingest_seq", "arrival_ts"
    )
    assert_same_rows(decoded_df, list(map(build_expected_row, payloads)))


def test_decode_stop_events_parses_fields_and_rejects_invalid_messages(spark):
    null_fields = (None,) * 5
    cases = {
        "2902\tx\ty\t20\t1\tW\t11\r\n": (None, 11, 2902, 20, "W", 1),
        "\tx\ty\t +20 \t-1\t\tmore\t 011": (None, 11, None, 20, None, -1),
        "1.0\tx\ty\t2147483648\t1\n\tw \t4294967296": (
            None,
            2**32,
            None,
            None,
            "w ",
            None,
        ),
        "2902\tx\ty\t20\t1\t11": ("too_few_cells", *null_fields),
        None: ("too_few_cells", *null_fields),
        "2902\tx\ty\t20\t1\tW\t11\t": ("bad_trip_id", *null_fields),
        "2902\tx\ty\t20\t1\tW\t١١": ("bad_trip_id", *null_fields),
    }
    decoded_df = messages.decode_stop_events(topic(spark, cases))
    assert {row[2]: row[3:] for row in collect_rows(decoded_df)} == cases


def test_replayed_pings_round_trip(spark, tmp_path):
    pings = [
        make_raw_ping(
            1,
            2**63 - 1,
            0.1 + 0.2,
            trip=-(2**63),
            day='a"\\\n\u2028é',
            lat=5e-324,
            lon=1.7976931348623157e308,
        ),
        make_raw_ping(
            2,
            None,
            NAN,
            trip=None,
            vehicle=None,
            day=None,
            lat=math.inf,
            lon=-math.inf,
            hdop=None,
        ),
    ]
    published = sorted(
        collect_rows(
            plans.publish_messages(spark, write_capture(tmp_path, raw_breadcrumb=pings))
        )
    )
    assert [row[2:] for row in published] == [pings[0][2:], (None,) * 8]
    for _, payload, *values in published:
        assert "\n" not in payload and json.loads(payload) == dict(
            zip(map(str.upper, schemas.PING_FIELDS), values)
        )


def test_array_elements_preserve_raw_json_text(spark):
    elements = [
        '{"a":NaN,"b":null,"c":{"d":"},{"}}',
        '"7"',
        "7",
        "null",
        "[1,[2]]",
        '"{}"',
        "34200.0",
        '"\\ud800"',
    ]
    elements += ["1e999", "9007199254740993.0", "-Infinity"]
    bodies = [
        "[\n" + ",\n".join(elements) + "]",
        '[{"a":1,"a":2}]',
        "[]",
        "[1] 2",
        "[1,",
        "{}",
        "",
        None,
    ]
    parsed_df = responses.parse_ping_responses(answers(spark, bodies))
    assert [row.failure for row in parsed_df.orderBy("fetch_id").collect()] == [
        None
    ] * 3 + ["parse"] * 5
    expected = [
        (0, n, None if n else 3, element) for n, element in enumerate(elements)
    ] + [(1, 0, 1, '{"a":1,"a":2}')]
    assert_same_rows(
        responses.explode_ping_elements(parsed_df).drop("run_date", "vehicle_id"),
        expected,
    )


def test_array_splitting_matches_json_parser_on_fuzzed_and_nested_arrays(spark):
    rng = random.Random(5)
    items = [
        '{"a": 1.50, "b": "x,]"}',
        '{"a": NaN, "\\u0061": {"c": [1e999]}}',
        "[[[[2]]]]",
    ]
    items += ["{ }", '"\\"\\n"', "-0", "[]"]
    fuzz_tokens = [
        ",",
        "]",
        "[",
        "}",
        '"',
        "\n",
        "\\",
        "0",
        " ",
        "+INF",
        ":",
        "",
        "",
        "",
    ]

    def make_fuzzed_array():
        text = f"[{',\r\n '.join(rng.choices(items, k=rng.randrange(4)))}]\n"
        index = rng.randrange(len(text))
        return (
            text[:index]
            + rng.choice(fuzz_tokens)
            + text[index + rng.choice([0, 0, 1]) :]
        )

    def try_parse_json(text):
        try:
            return json.loads(
                text,
                parse_float=lambda number: (number,),
                parse_constant=lambda token: (token,),
            )
        except ValueError:
            return None

    bodies = [make_fuzzed_array() for _ in range(6000)]
    parsed_df = responses.parse_ping_responses(answers(spark, bodies))
    actual = {row.fetch_id: [] for row in parsed_df.where("failure IS NULL").collect()}
    for row in (
        responses.explode_ping_elements(parsed_df)
        .orderBy("fetch_id", "element_no")
        .collect()
    ):
        assert "\n" not in row.payload
        actual[row.fetch_id].append((try_parse_json(row.payload), row.field_count))
    arrays = {
        n: value
        for n, value in enumerate(map(try_parse_json, bodies))
        if isinstance(value, list)
    }
    assert actual == {
        n: [(item, len(item) if type(item) is dict else None) for item in arrays[n]]
        for n in arrays
    }


def test_typical_arrays_do_not_use_python_fallback(spark, monkeypatch):
    monkeypatch.setattr("buswake.functions.json_text._split_array", None)
    bodies = [
        "[" + ",".join(['{"a": 1, "b": {"c": NaN}, "d": "\\u00e9"}'] * 50_000) + "]",
        '[{"a": 1',
        "<html>",
    ]
    assert (
        responses.explode_ping_elements(
            responses.parse_ping_responses(answers(spark, bodies))
        ).count()
        == 50_000
    )


def test_field_profile(spark):
    payloads = [
        '{"METERS": "7", "M\\u0045TERS": NaN, "meters": {"OPD_DATE": 1, "b": 1, "b": 2}, "OPD_DATE": 5}',
        '{"METERS": "true", "": [], "flag": false, "OPD_DATE": null}',
        '{"OPD_DATE": "{\\"a\\": 1}", "METERS": -Infinity}',
        "{}",
        '{"METERS": +INF}',
        None,
    ]
    profile_df = deliveries.profile_fields(topic(spark, payloads))
    absent_fields = {name.upper() for name in schemas.PING_FIELDS} - {
        "METERS",
        "OPD_DATE",
    }
    seen_once = [
        ("METERS", "string", 1, "mistyped"),
        ("METERS", "absent", 3, "missing"),
        ("meters", "object", 0, "unknown"),
    ]
    seen_once += [
        ("", "array", 1, "unknown"),
        ("flag", "boolean", 1, "unknown"),
        ("OPD_DATE", "number", 0, "mistyped"),
    ]
    seen_once += [
        ("OPD_DATE", "null", 1, "missing"),
        ("OPD_DATE", "string", 2, "ok"),
        ("OPD_DATE", "absent", 3, "missing"),
    ]
    expected = [
        ("METERS", "number", 2, 0.5, 0, "ok"),
        *[(*row[:2], 1, 0.25, *row[2:]) for row in seen_once],
    ]
    expected += [(field, "absent", 4, 1.0, 0, "missing") for field in absent_fields]
    assert_same_rows(profile_df, [(date(2023, 1, 10), *row) for row in expected])


@pytest.mark.parametrize("capture", ["data_dir", "awkward_dir"])
def test_published_pings_match_response_array_elements(spark, request, capture):
    capture_dir = request.getfixturevalue(capture)
    roster = {
        line.strip()
        for (line,) in collect_rows(
            run_sql(capture_dir, "SELECT line_text FROM roster_line")
        )
    }
    expected = []
    for fetch_id, run_date, vehicle_id, body, error in set(
        collect_rows(run_sql(capture_dir, "FROM breadcrumb_response"))
    ):
        try:
            items = json.loads(body or "")
        except ValueError:
            continue
        if error is None and isinstance(items, list):
            field_counts = [
                len(item) if isinstance(item, dict) else None for item in items
            ]
            expected += [
                (fetch_id, n, run_date, vehicle_id, field_counts[n], json.dumps(item))
                for n, item in enumerate(items)
            ]

    def collect_normalised_rows(df):
        rows = collect_rows(
            df.select(
                "fetch_id",
                "element_no",
                "run_date",
                "vehicle_id",
                "field_count",
                "payload",
            )
        )
        return [(*row[:-1], json.dumps(json.loads(row[-1]))) for row in rows]

    assert_same_rows(
        collect_normalised_rows(plans.breadcrumb_explode(spark, capture_dir)), expected
    )
    assert_same_rows(
        collect_normalised_rows(plans.publish_breadcrumbs(spark, capture_dir)),
        [row for row in expected if row[3] in roster],
    )


def test_parse_page_sections(spark):
    header = "<thead><tr><th>a</th><TH scope=col>b</TH></tr></thead>"
    page = f"""<!-- <h2>TRIP 99</h2> --><script>let a = "<table>"</script>
        <H2 class="x">BUS_TRIP <span>01</span>&#50; (after TRIP 3)</H2>
        <table title="a > b">{header}<tbody><tr><td>&nbsp;a &amp; <i> b </i></td><td></td></tr>
        <tr><td>z</td></tr></table>
        <h2>TRIP -1</h2><table>{header}<tr><td>1</td><td>2</td></tr></table>
        <h2>TRIP 4</h2><table>{header}</table>
        <h2>TRIP 5</h2><table>{header}<tr><td>1</td></tr><tr><td>1</td><td>2</td></tr></table>
        <h2>TRIP&nbsp;6</h2><table></table>
        <h2>TRIP 7</h2><table><tr><th>a<th>b<tr><td>1 < 2<td>&lt;b&gt;\u2003</table>
        <h2>TRIP 8</h2>"""
    sections_df = responses.parse_page_sections(answers(spark, [page, None, ""]))
    assert sorted(
        collect_rows(
            sections_df.select(
                "section_no", "trip_id", "data_rows", "outcome", "payload"
            )
        )
    ) == [
        (0, "012", 2, "ok", "a &b\t\t012"),
        (1, None, 1, "no_trip", None),
        (2, "4", 0, "no_data_row", None),
        (3, "5", 2, "width_mismatch", None),
        (4, None, 0, "no_trip", None),
        (5, "7", 1, "ok", "1 < 2\t<b>\t7"),
    ]


def test_nested_table_is_parsed_as_separate_table(spark):
    inner = "<table><tr><th>a</th></tr><tr><td>inner</td></tr></table>"
    outer = f"<table><tr><th>a</th></tr><tr><td>outer</td></tr><tr><td>{inner}</td></tr><tr></tr></table>"
    sections_df = responses.parse_page_sections(
        answers(spark, [f"<h2>TRIP 1</h2>{outer}<h2>TRIP 2</h2>"])
    )
    assert sorted(collect_rows(sections_df.select("payload", "data_rows"))) == [
        ("inner\t2", 1),
        ("outer\t1", 5),
    ]


def test_rows_after_deeply_nested_tables_are_not_truncated(spark):
    row = "<tr><td>1</td></tr>"
    nested = "<table><tr><td>" * 10 + "</td></tr></table>" * 10
    page = f"<h2>TRIP 1</h2><table><tr><th>a</th></tr>{row}<tr><td>{nested}</td></tr>{row * 20_000}</table>"
    assert collect_rows(
        responses.parse_page_sections(answers(spark, [page])).select(
            "payload", "data_rows"
        )
    ) == [("1\t1", 20_012)]


def test_element_extraction_matches_stack_based_parser(spark):
    def extract_inner_html(tags):
        end_by_start, stack = {}, []
        for index, tag in enumerate(tags):
            if not tag.startswith("</"):
                stack.append(index)
                end_by_start[index] = index + 1
            elif stack:
                end_by_start[stack.pop()] = index
        return [
            "".join(tags[start:end]).partition(">")[2]
            for start, end in end_by_start.items()
        ]

    rng = random.Random(6)
    tag_variants = ["<b>", "<B x=1>", "</b>", "</b >"]
    cases = [
        [f"{rng.choice(tag_variants)}{k}<br>" for k in range(n % 25)]
        for n in range(1000)
    ]
    pages_df = make_df(spark, "page string", [("".join(tags),) for tags in cases])
    elements_df = pages_df.select(markup.elements("page", "b"))
    assert collect_rows(elements_df) == [(extract_inner_html(tags),) for tags in cases]


def test_entity_decoding_matches_html_unescape(spark):
    code_points = [
        *range(300),
        0xD800,
        0xFDD0,
        0xFFFE,
        0x1F68C,
        0x10FFFF,
        0x110000,
        10**30,
    ]
    texts = [f"&{name}x" for name in html.entities.html5] + [
        f"a&#00{code};b&#X{code:x} " for code in code_points
    ]
    texts += [
        "&",
        "&;",
        "&#",
        "&#;",
        "&#x;",
        "&#xg",
        "&#12a",
        "&unknown;",
        "&notit;",
        "&amp;lt;",
        "a && b",
    ]
    texts += ["\u3000&nbsp;"]
    decoded_df = make_df(spark, "cell string", [(text,) for text in texts]).select(
        markup.texts("array(cell)", True)
    )
    assert collect_rows(decoded_df) == [
        ([html.unescape(text).strip()],) for text in texts
    ]


def test_large_page_is_not_truncated(spark):
    table = "<table><tr><th>a</th></tr>" + "<tr><td>1</td></tr>" * 50_000 + "</table>"
    sections_df = responses.parse_page_sections(
        answers(spark, [f"<h2>TRIP 1</h2>{table}<h2>TRIP 2</h2>{table}"])
    )
    assert sorted(collect_rows(sections_df.select("payload", "data_rows"))) == [
        ("1\t1", 50_000),
        ("1\t2", 50_000),
    ]


class ReferencePageParser(HTMLParser):
    """Extract a page's headings and tables (as rows of cell text) using the standard library's HTML parser."""

    def __init__(self, page_html):
        super().__init__()
        self.headings = []
        self.tables = []
        self._inside = None
        self.feed(page_html or "")

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in ("h2", "th", "td"):
            (self.headings if tag == "h2" else self.tables[-1][-1]).append("")
            self._inside = tag

    def handle_endtag(self, tag):
        if tag == self._inside:
            self._inside = None

    def handle_data(self, data):
        if self._inside == "h2":
            self.headings[-1] += data
        elif self._inside:
            self.tables[-1][-1][-1] += data.strip()


@pytest.fixture(scope="module")
def pages(data_dir):
    fetched_pages = run_sql(
        data_dir,
        "SELECT fetch_id, body FROM stop_page WHERE fetch_error IS NULL ORDER BY fetch_id",
    )
    return {
        fetch_id: ReferencePageParser(body)
        for fetch_id, body in collect_rows(fetched_pages)
    }


def test_cell_text_matches_html_parser(spark, data_dir, pages):
    actual = collect_rows(plans.stop_first_row(spark, data_dir))
    assert actual
    for fetch_id, section_no, trip_id, _, payload in actual:
        assert payload.split("\t") == [*pages[fetch_id].tables[section_no][1], trip_id]


def test_boardings_match_html_parser(spark, data_dir, pages):
    required_columns = (
        "route",
        "direction",
        "stop_no",
        "on",
        "off",
        "arrive_s",
        "depart_s",
    )
    seen_trip_ids = set()
    visits_by_stop = defaultdict(list)
    for page in pages.values():
        for heading, (header, *rows) in zip(page.headings, page.tables):
            trip_match = re.search("TRIP ([0-9]+)", heading)
            if (
                trip_match
                and trip_match[1] not in seen_trip_ids
                and rows
                and set(required_columns) <= set(header)
            ):
                seen_trip_ids.add(trip_match[1])
                for row in [row for row in rows if len(row) == len(header)]:
                    cells = [row[header.index(name)] for name in required_columns]
                    *stop_key, on, off, arrive_s, depart_s = (
                        int(cell) if cell else None for cell in cells
                    )
                    visits_by_stop[tuple(stop_key)].append(
                        (on, off, depart_s - arrive_s)
                    )
    totals = {
        stop_key: [sum(values) for values in zip(*visits)]
        for stop_key, visits in visits_by_stop.items()
    }
    expected = [
        (
            *stop_key,
            len(visits_by_stop[stop_key]),
            on,
            off,
            dwell_s / len(visits_by_stop[stop_key]),
        )
        for stop_key, (on, off, dwell_s) in totals.items()
    ]
    assert expected
    assert_same_rows(plans.stop_boardings(spark, data_dir), expected)


def test_boardings_resolve_columns_by_header_and_deduplicate_trips(spark, caplog):
    def make_page(trip_id, *rows):
        header = "".join(
            f"<th>{name}"
            for name in (
                "off",
                "on",
                "stop_no",
                "route",
                "direction",
                "arrive_s",
                "depart_s",
            )
        )
        rows_html = "".join(
            "<tr>" + "".join(f"<td>{cell}" for cell in row) for row in rows
        )
        return f"<h2>TRIP {trip_id}</h2><table><tr>{header}{rows_html}</table>"

    bodies = [
        make_page(1),
        make_page(1, (1, 2, 5, 20, 0, 10, 40), (9, 9), (9, 9, "", 20, 0, 0, 0)),
        make_page(1, (9, 9, 5, 20, 0, 0, 0)),
        make_page(2, ("n/a", "&nbsp;3", 5, 20, 0, 50, 0)),
        make_page(3, (9, 9, 5, 20, 0, 0, 0)).replace("stop_no", "stop"),
        None,
    ]
    assert collect_rows(ridership.aggregate_stop_boardings(answers(spark, bodies))) == [
        (20, 0, 5, 2, 5, 1, 30.0)
    ]
    assert "1 tables were passed over" in caplog.text
