"""Clean raw pings and transform them into rows for the breadcrumb and trip tables.

Cleaning operates on a *batch* of pings that arrived together. ``batch_keys`` lists the columns that identify
a batch, so multiple batches can be cleaned in one pass. If omitted, all rows form one batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    min_by,
    nanvl,
    when,
)

from buswake import schemas
from buswake.functions import clock
from buswake.functions.planning import with_pushdown_barrier
from buswake.functions.speed import MAX_VALID_SPEED
from buswake.operators.sequences import drop_overlap_rows, impute_null_rows
from buswake.operators.slicing import SLICE_COLUMN, EvenSlices, Sample

# Placeholder values used until a trip's stop event arrives.
PLACEHOLDER_ROUTE = -1
PLACEHOLDER_DIRECTION = "0"

# Pings that need an imputed date have no sort key in a raw sample. Resample if they exceed this fraction.
_MAX_UNKEYED_FRACTION = 0.03


def nan_as_null(raw_pings: DataFrame) -> DataFrame:
    """Replace NaN readings with null. Spark would otherwise treat them as larger than any number."""
    double_cols = [
        name
        for name, dtype in schemas.PING_FIELDS.items()
        if dtype == "double" and name in raw_pings.columns
    ]
    return raw_pings.withColumns(
        {name: expr(f"nanvl({name}, NULL)") for name in double_cols}
    )


def with_service_date(
    raw_pings: DataFrame, group_cols: Sequence[str] = (), sample: Sample | None = None
) -> DataFrame:
    """Add ``service_date`` and its ``origin``: ``own``, ``earlier``, ``later`` or ``none``.

    Missing or unparseable operating dates are forward-filled in arrival order within each group,
    falling back to a backward fill. Only the few affected rows are imputed and checkpointed; all
    other rows pass through without a shuffle, so the result is cheap to read more than once.
    """
    parsed = raw_pings.withColumn("service_date", clock.service_date())
    imputed = impute_null_rows(
        parsed, group_cols, ["ingest_seq"], "service_date", sample
    )
    return (
        with_parsed_service_date(raw_pings)
        .withColumn("origin", lit("own"))
        .unionByName(imputed)
    )


def with_parsed_service_date(raw_pings: DataFrame) -> DataFrame:
    """Parse the operating date into ``service_date``, dropping pings without a valid date."""
    return raw_pings.withColumn(
        "service_date", with_pushdown_barrier(clock.service_date())
    ).where("service_date IS NOT NULL")


def with_service_date_from_trip(raw_pings: DataFrame) -> DataFrame:
    """Apply `with_service_date` within each trip. Dates are not imputed for pings without a trip ID."""
    pings_without_trip = (
        raw_pings.where("event_no_trip IS NULL")
        .withColumn("service_date", clock.service_date())
        .withColumn("origin", expr("IF(service_date IS NULL, 'none', 'own')"))
    )
    return with_service_date(
        raw_pings.where("event_no_trip IS NOT NULL"), ["event_no_trip"]
    ).unionByName(pings_without_trip)


def with_epoch_second(pings: DataFrame) -> DataFrame:
    """Add ``second``: the service date plus ``act_time``, in epoch seconds."""
    return pings.withColumn(
        "second",
        clock.service_time_to_epoch_seconds(col("service_date"), col("act_time")),
    )


def with_timestamp(pings: DataFrame) -> DataFrame:
    """Add ``second`` and the equivalent local timestamp, ``tstamp``."""
    return with_epoch_second(pings).withColumn(
        "tstamp", clock.from_epoch_seconds(col("second"))
    )


def within_speed_limit(max_speed: float = MAX_VALID_SPEED) -> Column:
    """Return true for speeds at or below ``max_speed``, including negative ones, and null for a null speed."""
    return col("speed") <= max_speed


def has_position() -> Column:
    """Return true if both coordinates are non-null, even if they are zero."""
    return expr("gps_latitude IS NOT NULL AND gps_longitude IS NOT NULL")


def sample_pings(raw_pings: DataFrame, batch_keys: Sequence[str] = ()) -> Sample:
    """Draw one reusable sample for slicing raw pings by arrival order, by trip and time, and by trip and ``act_time``."""
    keyed = _with_sequence_keys(
        add_missing_fields(raw_pings).withColumn("service_date", clock.service_date())
    )
    key_exprs = [
        "ingest_seq",
        "trip_id",
        "stray",
        "second",
        "act_time",
        "int(act_time IS NULL) AS untimed",
    ]
    return Sample.of(
        keyed.selectExpr(*batch_keys, *key_exprs, "service_date IS NULL AS borrows")
    )


def add_missing_fields(raw_pings: DataFrame) -> DataFrame:
    """Add any missing ping fields as typed null columns."""
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in schemas.PING_FIELDS.items()
        if name not in raw_pings.columns
    }
    return raw_pings.withColumns(missing_cols)


def clean(
    raw_pings: DataFrame,
    batch_keys: Sequence[str] = (),
    max_speed: float = MAX_VALID_SPEED,
    sample: Sample | None = None,
) -> DataFrame:
    """Return every raw ping with its ``trip_id``, ``tstamp``, ``speed`` and drop ``reason``, if any.

    The reason is the first match among ``no_trip``, ``no_timestamp``, ``null_speed``, ``too_fast``,
    ``null_gps`` and ``repeat``. Speeds are derived before the last four checks, so a ping that fails
    one is still used to compute the next ping's speed. Missing fields are treated as null.
    Pass ``sample`` to reuse an existing `sample_pings` result for the same rows.
    """
    sample = sample or sample_pings(raw_pings, batch_keys)
    keyed = _with_sequence_keys(
        with_service_date(
            nan_as_null(add_missing_fields(raw_pings)), batch_keys, sample
        )
    ).drop("origin", "service_date")
    trip_order = ["trip_id", "stray", *batch_keys], ["second", "ingest_seq"]
    can_reuse_sample = sum(
        row.borrows for row in sample.rows
    ) <= _MAX_UNKEYED_FRACTION * len(sample.rows)
    slicing = (
        sample.slices(*trip_order)
        if can_reuse_sample
        else EvenSlices.of(keyed, *trip_order)
    )
    drop_reason = (
        when(col("trip_id").isNull(), "no_trip")
        .when(col("second").isNull(), "no_timestamp")
        .when(col("speed").isNull(), "null_speed")
        .when(~within_speed_limit(max_speed), "too_fast")
        .when(~has_position(), "null_gps")
    )
    validated = _with_speed(keyed, slicing).withColumn("reason", drop_reason)
    return (
        _flag_duplicates(validated, slicing)
        .drop("stray", SLICE_COLUMN)
        .withColumn("tstamp", clock.from_epoch_seconds(col("second")))
    )


def _with_sequence_keys(pings: DataFrame) -> DataFrame:
    """Add ``trip_id`` and ``second``. A ping missing either gets a unique ``stray`` key and forms its own sequence."""
    timestamped = with_epoch_second(pings).withColumn("trip_id", col("event_no_trip"))
    return timestamped.withColumn(
        "stray", expr("IF(trip_id IS NULL OR second IS NULL, ingest_seq, NULL)")
    )


def _with_speed(pings: DataFrame, slicing: EvenSlices) -> DataFrame:
    """Add ``speed`` from the odometer and time deltas since the previous ping. A trip's first ping uses the next one."""
    speed = expr("""CASE WHEN stray IS NOT NULL THEN NULL
                WHEN act_time > prev_act_time THEN (meters - prev_meters) / (act_time - prev_act_time)
                WHEN prev_act_time IS NULL AND next_act_time > act_time
                     THEN (next_meters - meters) / (next_act_time - act_time)
                ELSE 0D END""")
    trip_window = slicing.within()
    lag_lead_cols = {
        f"{prefix}_{name}": offset_fn(name).over(trip_window)
        for prefix, offset_fn in (("prev", lag), ("next", lead))
        for name in ("act_time", "meters")
    }
    windowed = drop_overlap_rows(slicing.overlapping(pings).withColumns(lag_lead_cols))
    return windowed.select(
        *pings.columns, SLICE_COLUMN, nanvl(speed, lit(None)).alias("speed")
    )


def _flag_duplicates(validated: DataFrame, slicing: EvenSlices) -> DataFrame:
    """Flag valid pings with the same trip and second as ``repeat``, except for the first to arrive."""

    def flag_in_window(df: DataFrame, window: WindowSpec) -> DataFrame:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        last_valid_second = expr("max(IF(reason IS NULL, second, NULL))").over(
            preceding_window
        )
        return df.withColumn(
            "reason",
            coalesce("reason", when(last_valid_second == col("second"), "repeat")),
        )

    flagged = flag_in_window(validated, slicing.within())
    if not slicing.splits_ties_in("second"):
        return flagged
    # A hot second spans slices, so deduplicate its remaining valid rows across them. Other rows stay distributed to avoid skew.
    cross_slice_window = Window.partitionBy(
        *slicing.keys, "second", expr("IF(reason IS NULL, NULL, ingest_seq)")
    )
    return flag_in_window(flagged, cross_slice_window.orderBy("ingest_seq"))


def kept(cleaned: DataFrame) -> DataFrame:
    """Return the cleaned pings with no drop reason: one per batch, trip and second."""
    return cleaned.where("reason IS NULL")


def dropped(cleaned: DataFrame) -> DataFrame:
    """Return the cleaned pings that have a drop reason (the complement of `kept`)."""
    return cleaned.where("reason IS NOT NULL")


def to_breadcrumbs(cleaned: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Project valid pings to the breadcrumb schema, followed by ``extra_cols``."""
    renamed = kept(cleaned).withColumnsRenamed(
        {"gps_latitude": "latitude", "gps_longitude": "longitude"}
    )
    return renamed.select(*schemas.column_names(schemas.BREADCRUMB_SCHEMA), *extra_cols)


def build_placeholder_trips(
    cleaned: DataFrame, batch_keys: Sequence[str] = ()
) -> DataFrame:
    """Build one placeholder row per batch and trip, using the vehicle and day type of its earliest valid ping."""
    return (
        kept(cleaned)
        .groupBy(*batch_keys, "trip_id")
        .agg(
            min_by("vehicle_id", "tstamp").alias("vehicle_id"),
            F.min("tstamp").alias("tstamp"),
        )
        .select(
            "trip_id",
            lit(PLACEHOLDER_ROUTE).alias("route_id"),
            "vehicle_id",
            clock.day_type().alias("service_key"),
            lit(PLACEHOLDER_DIRECTION).alias("direction"),
            *batch_keys,
        )
    )


def summarise_cleaned_pings(
    cleaned: DataFrame, batch_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate cleaned pings into a compact summary for reports and checks, with a ``pings`` count per row.

    Rows with a null ``second`` are grouped by trip and ``reason``, with the earliest ``tstamp`` and that ping's
    vehicle. The other rows group valid pings by ``second`` and ``act_time``, with the minimum and maximum trip IDs.
    """
    per_trip = cleaned.groupBy(*batch_keys, "trip_id", "reason").agg(
        expr("count(*) AS pings"),
        expr("min(tstamp) AS tstamp"),
        expr("min_by(vehicle_id, tstamp) AS vehicle_id"),
    )
    per_second = (
        kept(cleaned)
        .groupBy(*batch_keys, "second", "act_time")
        .agg(
            expr("count(*) AS pings"),
            expr("min(trip_id) AS first_trip"),
            expr("max(trip_id) AS last_trip"),
        )
    )
    return per_trip.unionByName(per_second, allowMissingColumns=True)


def outcome_counters(count_expr: str) -> list[Column]:
    """Return aggregates counting input pings and their five outcomes, weighting each row by ``count_expr``."""
    outcomes = {
        "rows_in": "true",
        "rejected": "reason IN ('no_trip', 'no_timestamp')",
        "removed_speed": "reason IN ('null_speed', 'too_fast')",
        "removed_gps": "reason = 'null_gps'",
        "removed_repeats": "reason = 'repeat'",
        "pings_staged": "reason IS NULL",
    }
    return [
        expr(f"coalesce(sum({count_expr}) FILTER (WHERE {condition}), 0) AS {name}")
        for name, condition in outcomes.items()
    ]
