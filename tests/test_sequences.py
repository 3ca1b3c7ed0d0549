"""Test sliced window operators against plain Python and check that hot keys are split across slices."""

import random
import statistics
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from buswake.operators.medians import compute_medians
from buswake.operators.sequences import (
    impute_null_rows,
    with_lag_and_lead,
    with_lag,
    with_running_total,
)
from buswake.operators.slicing import EvenSlices
from tests.support import assert_same_rows, make_df, collect_rows

SCHEMA = "key string, major bigint, minor bigint, value bigint"


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows: about half share a key, and most of those also tie on the first sort column."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", "hot", "hot", None, "blank", f"k{rng.randrange(200)}"]),
            rng.choice([5, 5, 5, None, rng.randrange(-50, 50)]),
            minor,
            None if 500 < minor < 2500 or rng.random() < 0.5 else rng.randrange(100),
        )
        for minor in range(4000)
    ]


def group_into_sequences(rows, keys):
    def get_partition_key(row):
        return str(row[0]) if keys else ""

    sorted_rows = sorted(
        rows,
        key=lambda row: (
            get_partition_key(row),
            row[1] is not None,
            row[1] or 0,
            row[2],
        ),
    )
    return [list(group) for _, group in groupby(sorted_rows, get_partition_key)]


def make_even_slices(spark, rows, keys):
    df = make_df(spark, SCHEMA, rows).repartition(5)
    return df, EvenSlices.of(df, keys, ["major", "minor"])


@pytest.mark.parametrize("keys", [["key"], []])
def test_slice_size_is_bounded(spark, rows, keys):
    df, slicing = make_even_slices(spark, rows, keys)
    assert (
        slicing.apply(df).groupBy(*keys, "slice").count().agg(F.max("count")).first()[0]
        < len(rows) / 8
    )


def test_short_sequences_are_not_split(spark):
    df = spark.range(20_000).selectExpr("id DIV 10 AS key", "id")
    assert EvenSlices.of(df, ["key"], ["id"]).cuts == ()


@pytest.mark.parametrize("keys", [["key"], []])
def test_lag_and_lead(spark, rows, keys):
    df, slicing = make_even_slices(spark, rows, keys)
    expected = [
        (row[2], prev_row and prev_row[3], next_row and next_row[3])
        for group in group_into_sequences(rows, keys)
        for prev_row, row, next_row in zip([None, *group], group, [*group[1:], None])
    ]
    result_df = with_lag_and_lead(df, slicing, ["value"], ahead=True)
    assert_same_rows(result_df.select("minor", "prev_value", "next_value"), expected)
    result_df = with_lag(df, keys, ["major", "minor"], ["value"])
    assert_same_rows(
        result_df.select("minor", "prev_value"), [row[:2] for row in expected]
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_total(spark, rows, keys):
    df, slicing = make_even_slices(spark, rows, keys)
    expected = [
        (row[2], total)
        for group in group_into_sequences(rows, keys)
        for row, total in zip(group, accumulate(r[2] for r in group))
    ]
    assert_same_rows(
        with_running_total(df, slicing, col("minor"), "total").select("minor", "total"),
        expected,
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_imputation_forward_fills_and_backfills_leading_nulls(spark, rows, keys):
    rows = [
        (*row[:3], None) if row[0] == "blank" or row[1] is None else row for row in rows
    ]
    imputed_df = impute_null_rows(
        make_df(spark, SCHEMA, rows).repartition(5), keys, ["major", "minor"], "value"
    )
    expected = []
    for group in group_into_sequences(rows, keys):
        first_non_null = next((row[3] for row in group if row[3] is not None), None)
        expected_fill = (first_non_null, "none" if first_non_null is None else "later")
        for row in group:
            if row[3] is None:
                expected.append((row[2], *expected_fill))
            else:
                expected_fill = (row[3], "earlier")
    assert_same_rows(imputed_df.select("minor", "value", "origin"), expected)


def test_medians_are_exact(spark):
    rng = random.Random(2)
    groups = {
        None: [1.0, 1000.0],
        "one": [-3.5],
        "same": [7.0] * 10,
        "narrow": [5 + rng.random() * 1e-6 for _ in range(500)],
        "wide": [rng.gauss(0, 1) * 10 ** rng.randrange(-5, 9) for _ in range(1001)],
    }
    df = make_df(
        spark,
        "key string, x double",
        [(key, x) for key, values in groups.items() for x in [*values, None]],
    )
    result_df = compute_medians(df, ["key"], "x").select(
        "key", "lower", "upper", "median", "size", "least", "greatest"
    )
    assert {row[0]: row[1:] for row in collect_rows(result_df)} == {
        key: (
            statistics.median_low(xs),
            statistics.median_high(xs),
            statistics.median(xs),
            len(xs),
            min(xs),
            max(xs),
        )
        for key, xs in groups.items()
    }
