"""Summary statistics and cross-table reconciliation for the stored tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from buswake.operators.trips import is_stale, select_reported_attributes
from buswake.sources.store import Store


def summarize_tables(store: Store) -> DataFrame:
    """Count rows, distinct trips and null values in the three main tables, with pings broken down by date."""

    def build_summary_columns(table_name: str, df: DataFrame) -> list[Column]:
        null_count_expr = " + ".join(
            f"count_if({column} IS NULL)" for column in df.columns
        )
        return [
            lit(table_name).alias("table_name"),
            expr("count(*) AS row_count"),
            expr("count(DISTINCT trip_id) AS trips"),
            expr(f"{null_count_expr} AS null_cells"),
        ]

    pings = store.breadcrumb.read()
    trips = store.trips()
    stop_events = store.stop_event.read()
    timestamp_bounds = expr("min(tstamp) AS first_tstamp"), expr(
        "max(tstamp) AS last_tstamp"
    )
    summaries = [
        pings.groupBy("ping_date").agg(
            *build_summary_columns("breadcrumb", pings), *timestamp_bounds
        ),
        trips.agg(*build_summary_columns("trip", trips)),
        stop_events.agg(*build_summary_columns("stop_event", stop_events)),
    ]
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), summaries
    ).select(
        "table_name",
        "ping_date",
        "row_count",
        "trips",
        "null_cells",
        "first_tstamp",
        "last_tstamp",
    )


def reconciliation(
    pings: DataFrame, trips: DataFrame, stop_events: DataFrame
) -> DataFrame:
    """Return the reconciliation ``status`` of every trip ID in any of the three tables.

    The status is the first match among ``no_trip``, ``no_stop_event``, ``vehicle_mismatch``, ``stale`` (not yet
    updated from its stop event) and ``ok``.
    """
    status = (
        when(col("stored").isNull(), "no_trip")
        .when(col("reported").isNull(), "no_stop_event")
        .when(col("vehicle_id") != col("vehicle_number"), "vehicle_mismatch")
        .when(is_stale(), "stale")
        .otherwise("ok")
    )
    return (
        trips.withColumn("stored", lit(True))
        .join(select_reported_attributes(stop_events), "trip_id", "full")
        .join(pings.groupBy("trip_id").count(), "trip_id", "full")
        .select(
            "trip_id",
            status.alias("status"),
            expr("coalesce(count, 0) AS pings"),
            "vehicle_id",
            "vehicle_number",
        )
    )
