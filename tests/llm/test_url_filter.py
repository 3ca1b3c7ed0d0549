"""All URLs in this module are synthetic test data."""

import random

from buswake.llm.url_filter import (
    VERDICT_COLUMNS,
    apply_blocklists,
    build_validity_intervals,
)
from tests.llm.support import with_conflicting_columns
from tests.support import arrival, assert_same_rows, make_df, collect_rows

FILTER_ENTRY_SCHEMA = "list_name string, pattern string, action string, dated_at timestamp, expires_at timestamp"
CAPTURE_SCHEMA = "url string, fetched_at timestamp"
SECONDS_PER_DAY = 86_400


def instant(second):
    return None if second is None else arrival(second)


def entries(spark, rows):
    return make_df(
        spark, FILTER_ENTRY_SCHEMA, [(*row[:3], *map(instant, row[3:])) for row in rows]
    )


def make_captures_df(spark, rows):
    return make_df(
        spark, CAPTURE_SCHEMA, [(url, instant(second)) for url, second in rows]
    )


def test_builds_validity_intervals_from_entries(spark):
    entry_rows = [
        ("a", "HTTP://Shop.example./x/", "block", 0, None),
        ("a", "shop.example/x", "remove", 0, None),
        ("a", "shop.example/x", "allow", 10, 50),
        ("a", "shop.example/x", "block", 60, None),
        ("a", "shop.example/x", "remove", 9 * SECONDS_PER_DAY, None),
        (None, "shop.example/x", "BLOCK", 5, None),
        (None, "shop.example/x", "block", 5, 6),
        ("a", None, "block", 0, None),
        ("a", "undated.example", "block", None, None),
        ("a", "expired.example", "block", 5, 5),
        ("a", "unknown.example", "maybe", 0, None),
    ]
    expected = [
        ("a", "block", 0, 10),
        ("a", "allow", 10, 50),
        ("a", "block", 60, 9 * SECONDS_PER_DAY),
        ("", "block", 5, None),
    ]
    assert_same_rows(
        build_validity_intervals(entries(spark, entry_rows)),
        [
            (name, "shop.example/x", action, instant(start), instant(end))
            for name, action, start, end in expected
        ],
    )


def test_matches_whole_host_labels_and_path_segments_within_validity_interval(spark):
    entries_df = entries(
        spark,
        [
            ("a", "bad.example", "block", 10, 20),
            ("b", "bad.example/ok", "allow", 0, None),
        ],
    )
    cases = {
        ("https://bad.example", 9): False,
        ("https://bad.example", 10): True,
        ("https://bad.example", 20): False,
        (" http://user@WWW.Bad.Example.:8080/okay?x=/ok", 15): True,
        ("//bad.example//ok/page#top", 15): False,
        ("https://notbad.example/bad.example", 15): False,
        ("https://bad.example@good.example/", 15): False,
        ("https://" + "a." * 20_000 + "bad.example" + "/b" * 20_000, 15): True,
        ("", 15): False,
        (None, 15): False,
        ("bad.example", None): False,
    }
    captures_df = with_conflicting_columns(
        make_captures_df(spark, [*cases, *cases])
    ).selectExpr("*", "1 AS labels", "2 AS pattern")
    result_df = apply_blocklists(captures_df, entries_df)
    assert result_df.columns == [*captures_df.columns[:-1], *VERDICT_COLUMNS]
    expected = [
        (url, instant(second), blocked) for (url, second), blocked in cases.items()
    ] * 2
    assert_same_rows(result_df.select("url", "fetched_at", "blocked"), expected)
    assert (
        collect_rows(
            apply_blocklists(
                captures_df, entries_df.limit(0).drop("expires_at")
            ).select("blocked")
        )
        == [(False,)] * 22
    )


def test_verdicts_match_reference_implementation(spark):
    rng = random.Random(3)
    patterns = ["example", "h.example", "h.example/a", "w.h.example", "w.h.example/a/b"]

    def random_time():
        return rng.randrange(120) * SECONDS_PER_DAY // 4

    def random_entry(dated_at):
        action = rng.choice(["block", "allow", "remove", "remove"])
        return (
            rng.choice("xy"),
            rng.choice(patterns),
            action,
            dated_at,
            rng.choice([None, dated_at + SECONDS_PER_DAY // 2]),
        )

    def get_expected_verdict(url, fetched_at):
        host, _, path = url.partition("/")
        latest = {}
        for name, pattern, action, dated_at, expires_at in entry_rows:
            suffix, _, prefix = pattern.partition("/")
            if (
                dated_at <= fetched_at
                and host.endswith(suffix)
                and path.startswith(prefix)
            ):
                state = (
                    dated_at,
                    ["remove", "allow", "block"].index(action),
                    expires_at or 10**9,
                )
                latest[name, pattern] = max(state, latest.get((name, pattern), state))
        active_rules = [
            (patterns.index(key[1]), state[1])
            for key, state in latest.items()
            if state[1] and fetched_at < state[2]
        ]
        return (
            (patterns[max(active_rules)[0]], max(active_rules)[1] == 2)
            if active_rules
            else (None, False)
        )

    entry_rows = [random_entry(random_time()) for _ in range(250)]
    captures = [
        (rng.choice([*patterns, "w.h.example/a", "h.example/a/b/c"]), random_time())
        for _ in range(1500)
    ]
    result_df = apply_blocklists(
        make_captures_df(spark, captures), entries(spark, entry_rows)
    )
    expected = [
        (url, instant(fetched_at), *get_expected_verdict(url, fetched_at))
        for url, fetched_at in captures
    ]
    assert_same_rows(
        result_df.select("url", "fetched_at", "pattern", "blocked"), expected
    )


def test_handles_skewed_host_with_many_entries_and_captures(spark):
    ids_df = spark.range(100_000)
    entries_df = ids_df.selectExpr(
        "'a' AS list_name",
        "'busy.example' AS pattern",
        "IF(id % 3 = 0, 'block', 'remove') AS action",
        "timestamp_millis(10 * id) AS dated_at",
    )
    captures_df = ids_df.selectExpr(
        "id",
        "concat('busy.example/', id) AS url",
        "timestamp_millis(7 * id) AS fetched_at",
    )
    result_df = apply_blocklists(captures_df, entries_df)
    assert result_df.where("blocked = (7 * id DIV 10 % 3 = 0)").count() == 100_000
