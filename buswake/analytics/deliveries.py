"""Feed delivery metrics: message volume, duplicates, late arrivals and data quality."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lit

from buswake import schemas
from buswake.functions import clock, json_text
from buswake.operators import cleaning, quality
from buswake.operators.messages import decode_pings
from buswake.session import checkpoint

# Share of all rows above which a sender is a heavy hitter. The estimation error is at most a quarter of this share.
FLOOD_SHARE = 0.002
SKETCHES_PER_MERGE = 256


def count_messages_per_vehicle(messages: DataFrame, roster: DataFrame) -> DataFrame:
    """Count messages by ``vehicle_id``: per roster ``vehicle``, for all ``unlisted`` senders, and in ``total``."""
    message_counts = messages.groupBy("vehicle_id").count()
    senders = roster.withColumn("listed", lit(True)).join(
        message_counts, "vehicle_id", "full"
    )
    per_vehicle = senders.where("listed").selectExpr(
        "'vehicle' AS scope", "vehicle_id", "coalesce(count, 0) AS messages"
    )
    totals = senders.selectExpr(
        "coalesce(sum(count) FILTER (WHERE listed IS NULL), 0) AS unlisted",
        "coalesce(sum(count), 0) AS total",
    )
    return per_vehicle.unionByName(
        totals.unpivot([], None, "scope", "messages"), allowMissingColumns=True
    )


def count_missing_fields_per_day(raw: DataFrame) -> DataFrame:
    """Count the pings missing each required field, per UTC arrival date."""
    null_counts = quality.count_required_field_nulls(
        raw.withColumn("arrival_date", clock.utc_date("arrival_ts")), ["arrival_date"]
    )
    return null_counts.selectExpr(
        "arrival_date", "field", "pings", "null_rows", "null_rows > 0 AS flagged"
    )


def profile_fields(ping_messages: DataFrame) -> DataFrame:
    """Count accepted messages per UTC arrival date, top-level key and JSON type to detect schema drift.

    An expected key missing from a message gets the type ``absent``. ``status`` is ``unknown`` for a key that the
    load ignores, otherwise ``missing``, ``mistyped`` or ``ok``. Nearly all messages share a few schemas, so they
    are aggregated by schema before being exploded into one row per key.
    """
    expected_types = ", ".join(
        f"'{name.upper()}', '{data_type if data_type == 'string' else 'number'}'"
        for name, data_type in schemas.PING_FIELDS.items()
    )
    absent_fields = f"transform(array_except(map_keys(map({expected_types})), fields.field), field -> (field, 'absent' AS json_type))"
    status = f"""CASE WHEN map({expected_types})[field] IS NULL THEN 'unknown'
                      WHEN json_type IN ('absent', 'null') THEN 'missing'
                      WHEN json_type <> map({expected_types})[field] THEN 'mistyped' ELSE 'ok' END"""
    schema_counts = checkpoint(
        decode_pings(ping_messages)
        .where("accepted")
        .groupBy(
            clock.utc_date("arrival_ts").alias("arrival_date"),
            json_text.field_types("payload").alias("fields"),
        )
        .agg(expr("count(*) AS messages"), expr("min(ingest_seq) AS first_seq"))
    )
    group_keys = ["arrival_date", "field", "json_type"]
    return (
        schema_counts.selectExpr("*", f"inline(concat(fields, {absent_fields}))")
        .groupBy(group_keys)
        .agg(expr("sum(messages) AS messages"), expr("min(first_seq) AS first_seq"))
        .join(
            schema_counts.groupBy("arrival_date").agg(expr("sum(messages) AS total")),
            "arrival_date",
        )
        .selectExpr(
            *group_keys,
            "messages",
            "messages / total AS share",
            "first_seq",
            f"{status} AS status",
        )
    )


def count_violations_per_vehicle(raw: DataFrame) -> DataFrame:
    """Count row-level rule violations per vehicle and compute the share of its pings with any violation."""
    conditions = {
        **quality.row_violation_conditions(),
        "null_gps": "gps_latitude IS NULL OR gps_longitude IS NULL",
    }
    any_violation = " OR ".join(f"({condition})" for condition in conditions.values())
    return (
        cleaning.nan_as_null(raw)
        .groupBy("vehicle_id")
        .agg(
            *quality.violation_counters(conditions),
            expr(f"count_if({any_violation}) / count(*) AS faulty_share"),
        )
    )


def repeated_pings(raw: DataFrame) -> DataFrame:
    """Find pings with duplicate deliveries. ``versions`` greater than 1 means the readings conflict."""
    ping_keys = ["trip_id", "vehicle_id", "service_date", "act_time"]
    keyed_pings = raw.withColumnRenamed("event_no_trip", "trip_id").dropna(
        subset=["trip_id", "vehicle_id", "act_time"]
    )
    return (
        cleaning.with_parsed_service_date(cleaning.nan_as_null(keyed_pings))
        .groupBy(*ping_keys, "meters", "gps_latitude", "gps_longitude", "gps_hdop")
        .agg(
            expr("count(*) AS copies"),
            expr("min(ingest_seq) AS first_seq"),
            expr("max(ingest_seq) AS last_seq"),
        )
        .groupBy(*ping_keys)
        .agg(
            expr("sum(copies) AS deliveries"),
            expr("count(*) AS versions"),
            expr("min(first_seq) AS first_seq"),
            expr("max(last_seq) AS last_seq"),
        )
        .where("deliveries > 1")
    )


def late_deliveries(raw: DataFrame) -> DataFrame:
    """Count pings and trips per service date and UTC arrival date, with the service date's cumulative ping share."""
    service_date_window = Window.partitionBy("service_date")
    cumulative_share = F.sum("pings").over(
        service_date_window.orderBy("arrival_date")
    ) / F.sum("pings").over(service_date_window)
    return (
        cleaning.with_parsed_service_date(raw)
        .groupBy("service_date", clock.utc_date("arrival_ts").alias("arrival_date"))
        .agg(expr("count(*) AS pings"), expr("count(DISTINCT event_no_trip) AS trips"))
        .select(
            "service_date",
            "arrival_date",
            datediff("arrival_date", "service_date").alias("days_after"),
            "pings",
            "trips",
            cumulative_share.alias("share_so_far"),
        )
    )


def find_heavy_hitters(raw: DataFrame, min_share: float = FLOOD_SHARE) -> DataFrame:
    """Find trip numbers and vehicles that occur in more than ``min_share`` of the rows, with estimated ``pings``.

    A single scan builds a fixed-size frequent-items sketch per field. The result may include senders with as
    little as half of ``min_share``. Per-task sketches are merged in two stages so that no task receives them all.
    """
    fields = ("event_no_trip", "vehicle_id")
    max_items_tracked = round(20 / min_share)
    top_k = round(2 / min_share)
    return (
        raw.groupBy(expr(f"spark_partition_id() DIV {SKETCHES_PER_MERGE}"))
        .agg(
            expr("count(*) AS rows"),
            *[
                expr(f"approx_top_k_accumulate({name}, {max_items_tracked}) AS {name}")
                for name in fields
            ],
        )
        .groupBy(lit("all"))
        .agg(
            expr("sum(rows) AS rows"),
            *[
                expr(f"approx_top_k_combine({name}, {max_items_tracked}) AS {name}")
                for name in fields
            ],
        )
        .selectExpr(
            "rows",
            *[f"approx_top_k_estimate({name}, {top_k}) AS {name}" for name in fields],
        )
        .unpivot("rows", list(fields), "field", "frequent")
        .selectExpr("rows", "field", "inline(frequent) AS (sender_id, pings)")
        .where(f"sender_id IS NOT NULL AND pings >= {0.75 * min_share}D * rows")
        .drop("rows")
    )


def audit_load(
    cleaned: DataFrame, stored_pings: DataFrame, stored_trips: DataFrame
) -> DataFrame:
    """Return one row with a cleaned batch's ping counts by outcome and the row counts a load would insert."""
    staged = cleaning.kept(cleaned)
    new_ping_count = staged.join(
        stored_pings, ["trip_id", "tstamp"], "left_anti"
    ).selectExpr("count(*) AS pings_inserted")
    trip_counts = (
        staged.select("trip_id")
        .distinct()
        .join(stored_trips.selectExpr("trip_id", "true AS stored"), "trip_id", "left")
        .selectExpr(
            "count(*) AS trips_staged", "count_if(stored IS NULL) AS trips_inserted"
        )
    )
    summaries = [
        cleaned.agg(*cleaning.outcome_counters("1")),
        new_ping_count,
        trip_counts,
    ]
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), summaries
    )
    return combined.selectExpr(*[f"sum({name}) AS {name}" for name in combined.columns])


def find_ignored_updates(cleaned: DataFrame, stored_pings: DataFrame) -> DataFrame:
    """Find valid pings whose key is already stored, with both speeds and a ``moved`` flag for position changes."""
    incoming = cleaning.to_breadcrumbs(cleaned, ["ingest_seq"])
    return (
        incoming.alias("new")
        .join(stored_pings.alias("stored"), ["trip_id", "tstamp"])
        .selectExpr(
            "trip_id",
            "tstamp",
            "ingest_seq",
            "new.speed AS new_speed",
            "stored.speed AS stored_speed",
            "new.latitude <> stored.latitude OR new.longitude <> stored.longitude AS moved",
        )
    )
