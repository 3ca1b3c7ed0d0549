"""Data quality rules for raw pings. Rules report violations but never drop rows.

As in the cleaning module, ``by`` lists the columns that identify a batch.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from buswake import schemas
from buswake.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    from_epoch_seconds,
)
from buswake.operators.cleaning import nan_as_null, add_missing_fields
from buswake.operators.joins import join_summary
from buswake.operators.sequences import with_lag_and_lead, with_lag
from buswake.operators.slicing import Sample, TripHourSlicing
from buswake.session import checkpoint

log = logging.getLogger(__name__)

REQUIRED_FIELDS = ("event_no_trip", "vehicle_id", "act_time", "opd_date")

# An operating day runs until 03:00 of the next calendar day.
MAX_ACT_TIME = 97_200

# Hourly counts are skewed if their coefficient of variation (stddev / mean) exceeds this threshold.
UNIFORMITY_TOLERANCE = 0.2
HOURS_PER_DAY = 24

# SQLSTATE classes caused by the query rather than the infrastructure: invalid data, invalid SQL and raised errors.
_RULE_ERROR_STATES = ("22", "42", "P0")
_PATH_NOT_FOUND_STATE = "42K03"


@dataclass(frozen=True)
class RowRule:
    """A row-level rule, violated by any ping for which the SQL condition ``breach`` is true.

    ``counter`` names the violation count column. A rule on a single column reports that
    column's name and value.
    """

    name: str
    counter: str
    columns: tuple[str, ...]
    breach: str


@dataclass(frozen=True)
class BatchRule:
    """A batch-level rule. ``find(pings, by)`` returns the ``by`` columns and any subset of the finding columns."""

    name: str
    columns: tuple[str, ...]
    find: Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class TripRule:
    """A trip-level rule, violated when the trip's aggregates (``facts``) satisfy the SQL condition ``breach``.

    Each aggregate is the ``min`` or ``max`` of a SQL expression, which can use the lagged reading ``prev_meters``.
    """

    name: str
    columns: tuple[str, ...]
    facts: Mapping[str, tuple[str, str]]
    breach: str


@dataclass(frozen=True)
class RequiredFieldsRule:
    """A rule that reports one violation per batch for each of ``fields`` that is missing or contains nulls."""

    name: str
    fields: tuple[str, ...]
    columns: tuple[str, ...] = ()

    @property
    def facts(self) -> Mapping[str, tuple[str, str]]:
        return {f"lacks_{field}": ("max", f"{field} IS NULL") for field in self.fields}


Rule = RowRule | TripRule | RequiredFieldsRule | BatchRule


class Validation(NamedTuple):
    """Validation findings and the names of any rules that failed to run."""

    findings: DataFrame
    failed_rules: tuple[str, ...] = ()


def count_required_field_nulls(pings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``pings`` and ``null_rows`` per batch and required ``field``. A missing column counts as all null."""
    null_counts = {
        name: f"count_if({name} IS NULL)" if name in pings.columns else "count(*)"
        for name in REQUIRED_FIELDS
    }
    counts = pings.groupBy(*by).agg(
        F.expr("count(*) AS pings"),
        *[
            F.expr(f"{count_expr} AS {name}")
            for name, count_expr in null_counts.items()
        ],
    )
    return counts.unpivot([*by, "pings"], list(REQUIRED_FIELDS), "field", "null_rows")


def find_odometer_faults(pings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return trips with null or decreasing odometer readings, with a count of each and the largest decrease."""
    return (
        _with_previous_reading(pings.where("event_no_trip IS NOT NULL"), by)
        .withColumn(
            "fall", F.expr("IF(meters < prev_meters, prev_meters - meters, NULL)")
        )
        .groupBy("trip_id", *by)
        .agg(
            F.expr("count(*) AS pings"),
            F.expr("count(fall) AS falls"),
            F.expr("count_if(meters IS NULL) AS null_readings"),
            F.expr("max(fall) AS largest_fall"),
        )
        .where("falls > 0 OR null_readings > 0")
    )


def find_multi_vehicle_trips(pings: DataFrame) -> DataFrame:
    """Return each vehicle's ping count and first ``ingest_seq`` for trips reported by multiple vehicles."""
    trip_vehicles = (
        pings.where("event_no_trip IS NOT NULL AND vehicle_id IS NOT NULL")
        .groupBy(col("event_no_trip").alias("trip_id"), "vehicle_id")
        .agg(F.expr("count(*) AS pings"), F.expr("min(ingest_seq) AS first_seq"))
    )
    multi_vehicle_trips = (
        trip_vehicles.groupBy("trip_id")
        .agg(F.expr("count(*) AS vehicles"))
        .where("vehicles > 1")
    )
    return join_summary(trip_vehicles, multi_vehicle_trips, ["trip_id"])


def _with_previous_reading(
    pings: DataFrame, by: Sequence[str], sample: Sample | None = None
) -> DataFrame:
    """Add ``trip_id`` and ``prev_meters``, ordering each trip by ``act_time`` with nulls last."""
    window_cols = {
        "trip_id": col("event_no_trip"),
        "untimed": F.expr("int(act_time IS NULL)"),
    }
    keyed_pings = nan_as_null(pings).withColumns(window_cols)
    return with_lag(
        keyed_pings,
        ["trip_id", *by],
        ["untimed", "act_time", "ingest_seq"],
        ["meters"],
        sample,
    )


ACT_TIME = RowRule(
    "act_time",
    "bad_act_time",
    ("act_time",),
    f"act_time < 0 OR act_time > {MAX_ACT_TIME}",
)
METERS = RowRule("meters", "bad_meters", ("meters",), "meters < 0")
HDOP = RowRule("hdop", "bad_hdop", ("gps_hdop",), "gps_hdop <= 0")
ZERO_GPS = RowRule(
    "zero_gps",
    "zero_gps",
    ("gps_latitude", "gps_longitude"),
    "gps_latitude = 0 AND gps_longitude = 0",
)

ROW_RULES = (ACT_TIME, METERS, HDOP, ZERO_GPS)
RULES: tuple[Rule, ...] = (
    RequiredFieldsRule("required_field", REQUIRED_FIELDS),
    *ROW_RULES,
    TripRule(
        "monotonic_meters",
        ("event_no_trip", "act_time", "meters"),
        {"odometer_fault": ("max", "meters IS NULL OR meters < prev_meters")},
        "odometer_fault",
    ),
    TripRule(
        "vehicle_consistency",
        ("event_no_trip", "vehicle_id"),
        {"first_vehicle": ("min", "vehicle_id"), "last_vehicle": ("max", "vehicle_id")},
        "first_vehicle < last_vehicle",
    ),
)


def findings(
    pings: DataFrame,
    rules: Sequence[Rule] = RULES,
    by: Sequence[str] = (),
    sample: Sample | None = None,
) -> DataFrame:
    """Return rule violations, skipping rules whose columns are missing. All non-batch rules share one pass.

    ``sample`` is an optional precomputed `buswake.operators.cleaning.sample_pings` result for the same rows.
    """
    applicable = [rule for rule in rules if set(rule.columns) <= set(pings.columns)]
    row_rules, trip_rules, field_rules, batch_rules = (
        [rule for rule in applicable if isinstance(rule, rule_type)]
        for rule_type in (RowRule, TripRule, RequiredFieldsRule, BatchRule)
    )
    results = [
        rule.find(pings, by).withColumn("rule", lit(rule.name)) for rule in batch_rules
    ]
    if row_rules or trip_rules or field_rules:
        derived_cols = {
            "breaches": _evaluate_row_rules(row_rules),
            "trip_id": col("event_no_trip"),
        }
        evaluated = add_missing_fields(pings).withColumns(derived_cols)
        if agg_specs := {
            name: spec
            for rule in [*trip_rules, *field_rules]
            for name, spec in rule.facts.items()
        }:
            agg_input = (
                _with_previous_reading(evaluated, by, sample)
                if trip_rules
                else evaluated
            )
            agg_exprs = [
                F.expr(f"{agg_func}({expr}) AS {name}")
                for name, (agg_func, expr) in agg_specs.items()
            ]
            # One row per trip, plus one for each ping that violates a row rule.
            evaluated = checkpoint(
                agg_input.groupBy(*by, "trip_id", "breaches").agg(*agg_exprs)
            )
        results.append(
            evaluated.selectExpr(*by, "trip_id", "inline(breaches)").where("broken")
        )
        results += [_trip_findings(evaluated, rule, by) for rule in trip_rules]
        results += [
            _missing_field_findings(evaluated, rule, by, pings.columns)
            for rule in field_rules
        ]
    return reduce(
        DataFrame.union, [_as_findings(df, by) for df in results or [pings.limit(0)]]
    )


def validate(
    pings: DataFrame,
    rules: Sequence[Rule] = RULES,
    by: Sequence[str] = (),
    sample: Sample | None = None,
) -> Validation:
    """Compute `findings` eagerly, isolating faulty rules so that the others still run.

    The rules run together first. On a rule error they are retried individually, and those that still fail are
    skipped and listed in ``failed_rules``. Other errors, such as storage or executor failures, are re-raised.
    """
    try:
        return Validation(checkpoint(findings(pings, rules, by, sample)))
    except Exception as error:
        if not _is_rule_error(error):
            raise
        if len(rules) > 1:
            results, failed_rules = zip(
                *[validate(pings, [rule], by, sample) for rule in rules]
            )
            return Validation(reduce(DataFrame.union, results), sum(failed_rules, ()))
        log.exception("Validation rule failed and was left out: %s", rules[0].name)
        return Validation(findings(pings, [], by), (rules[0].name,))


def _is_rule_error(error: Exception) -> bool:
    if isinstance(error, PySparkException) and (sql_state := error.getSqlState()):
        return (
            sql_state.startswith(_RULE_ERROR_STATES)
            and sql_state != _PATH_NOT_FOUND_STATE
        )
    return isinstance(
        error,
        (
            ArithmeticError,
            AttributeError,
            LookupError,
            NameError,
            TypeError,
            ValueError,
        ),
    )


def _evaluate_row_rules(rules: Sequence[RowRule]) -> Column:
    """Return an array of rule results per ping. Pings with no violations get null, which keeps the shuffle small."""

    def build_result_expr(rule: RowRule) -> str:
        field, value = (
            (f"'{rule.columns[0]}'", rule.columns[0])
            if len(rule.columns) == 1
            else ("NULL", "NULL")
        )
        return (
            f"struct('{rule.name}' AS rule, ingest_seq, string({field}) AS field, "
            f"try_cast({value} AS double) AS value, ({rule.breach}) AS broken)"
        )

    if not rules:
        return lit(None).cast("array<struct<broken: boolean>>")
    any_violation = " OR ".join(f"({rule.breach})" for rule in rules)
    return F.expr(
        f"IF({any_violation}, array({', '.join(map(build_result_expr, rules))}), NULL)"
    )


def _trip_findings(summary: DataFrame, rule: TripRule, by: Sequence[str]) -> DataFrame:
    agg_exprs = [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (agg_func, _) in rule.facts.items()
    ]
    trips = summary.where("trip_id IS NOT NULL").groupBy(*by, "trip_id").agg(*agg_exprs)
    return trips.where(rule.breach).withColumn("rule", lit(rule.name))


def _missing_field_findings(
    summary: DataFrame,
    rule: RequiredFieldsRule,
    by: Sequence[str],
    input_cols: list[str],
) -> DataFrame:
    batches = summary.groupBy(*by).agg(
        *[F.max(f"lacks_{field}").alias(field) for field in rule.fields]
    )
    fields = batches.unpivot(list(by), list(rule.fields), "field", "lacking")
    return fields.where(col("lacking") | ~col("field").isin(input_cols)).withColumn(
        "rule", lit(rule.name)
    )


def _as_findings(df: DataFrame, by: Sequence[str]) -> DataFrame:
    input_cols = df.columns
    column_types = schemas.parse_column_types(schemas.FINDING_SCHEMA).items()
    return df.selectExpr(
        *by,
        *[
            f"CAST({name if name in input_cols else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in column_types
        ],
    )


def row_violation_conditions() -> dict[str, str]:
    """Map each violation counter name to its SQL condition."""
    missing_required = " OR ".join(f"{name} IS NULL" for name in REQUIRED_FIELDS)
    return {
        "missing_required": missing_required,
        **{rule.counter: rule.breach for rule in ROW_RULES},
    }


def violation_counters(conditions: dict[str, str]) -> list[Column]:
    """Build aggregates that count all ``pings`` and those matching each condition."""
    return [
        F.expr("count(*) AS pings"),
        *[
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        ],
    ]


def time_uniformity(
    pings: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute each batch's 24 ``hourly`` counts by ``act_time``, their mean and stddev, and a ``skewed`` flag.

    Midnight at the end of the day counts towards the last hour. Later and negative times are ignored.
    ``weight`` is a SQL expression for the number of pings that each row represents.
    """
    hour_expr = f"IF(act_time BETWEEN 0 AND {SECONDS_PER_DAY}, least(act_time DIV {SECONDS_PER_HOUR}, {HOURS_PER_DAY - 1}), NULL)"
    hourly_counts = ", ".join(
        f"coalesce(sum(count) FILTER (WHERE hour = {hour}), 0)"
        for hour in range(HOURS_PER_DAY)
    )
    sum_of_squares = (
        "aggregate(hourly, 0D, (total, count) -> total + pow(count - mean_pings, 2))"
    )
    return (
        pings.groupBy(*by, F.expr(hour_expr).alias("hour"))
        .agg(F.expr(f"sum({weight}) AS count"))
        .groupBy(*by)
        .agg(F.expr(f"array({hourly_counts}) AS hourly"))
        .withColumn(
            "mean_pings",
            F.expr(
                f"aggregate(hourly, 0L, (total, count) -> total + count) / {HOURS_PER_DAY}"
            ),
        )
        .withColumn("stddev_pings", F.expr(f"sqrt({sum_of_squares} / {HOURS_PER_DAY})"))
        .withColumn(
            "skewed", col("stddev_pings") > UNIFORMITY_TOLERANCE * col("mean_pings")
        )
    )


def trip_transitions(
    pings: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``runs`` of equal ``trip_id`` in ``order`` and distinct ``trips`` per batch, flagging any mismatch."""
    return (
        with_lag(pings, by, order, ["trip_id"])
        .where("trip_id IS DISTINCT FROM prev_trip_id")
        .groupBy(*by)
        .agg(F.expr("count(*) AS runs"), F.expr("count(DISTINCT trip_id) AS trips"))
        .withColumn("flagged", F.expr("runs <> trips"))
    )


def _find_hourly_skew(tally: DataFrame, by: Sequence[str]) -> DataFrame:
    skewed = time_uniformity(tally, by, "pings").where("skewed")
    return skewed.selectExpr(
        *by, "'act_time' AS field", "stddev_pings / mean_pings AS value"
    )


def _find_interleaved_trips(tally: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run the equivalent of `trip_transitions` ordered by time and trip, without sorting the pings.

    After cleaning, a trip has at most one ping per second. Every ping therefore starts a run, unless it is the
    first in its second and belongs to the same trip as the last ping of the preceding second.
    """
    per_second = (
        tally.where("second IS NOT NULL")
        .groupBy(*by, from_epoch_seconds(col("second")).alias("tstamp"))
        .agg(
            F.sum("pings").alias("pings"),
            F.min("first_trip").alias("first"),
            F.max("last_trip").alias("last"),
        )
    )
    lagged = with_lag_and_lead(per_second, TripHourSlicing(keys=tuple(by)), ["last"])
    run_counts = lagged.selectExpr(*by, "pings - int(first <=> prev_last) AS n")
    trip_decrements = tally.where("second IS NULL AND reason IS NULL").selectExpr(
        *by, "-1"
    )
    return (
        run_counts.union(trip_decrements)
        .groupBy(*by)
        .agg(F.sum("n").alias("value"))
        .where("value <> 0")
    )


# Rules that run on the output of `buswake.operators.cleaning.summarise_cleaned_pings`. They report the
# coefficient of variation and the number of excess runs, respectively.
RULES_AFTER_CLEANING = (
    BatchRule("time_uniformity", ("act_time",), _find_hourly_skew),
    BatchRule("trip_transitions", ("second", "trip_id"), _find_interleaved_trips),
)
