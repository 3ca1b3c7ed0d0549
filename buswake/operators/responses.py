"""Parse feed service responses: JSON arrays of pings and HTML pages of stop events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    expr,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    size,
    when,
)

from buswake.functions import json_text, markup
from buswake.functions.planning import with_pushdown_barrier
from buswake.operators.joins import join_summary
from buswake.session import get_target_parallelism

REQUEST_COLUMNS = ("fetch_id", "run_date", "vehicle_id")

# Extracts the trip ID from a table's heading.
TRIP_HEADING_PATTERN = "TRIP ([0-9]+)"


def deduplicate_fetches(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``fetch_id``, repartitioning them to parallelise downstream parsing."""
    return responses.repartition(
        get_target_parallelism(responses.sparkSession), "fetch_id"
    ).dropDuplicates(["fetch_id"])


def parse_ping_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into one row with either an ``elements`` array or a ``failure`` reason.

    The reason is ``fetch`` if the request failed and ``parse`` if the body is not one complete JSON array.
    """
    parsed = json_text.with_array_elements(
        responses, expr("IF(fetch_error IS NULL, body, NULL)")
    )
    return parsed.select(
        *REQUEST_COLUMNS, "elements", _failure_reason(col("elements").isNotNull())
    )


def explode_ping_elements(parsed: DataFrame) -> DataFrame:
    """Explode `parse_ping_responses` elements into rows with ``element_no``, ``field_count`` and ``payload``."""
    passthrough_cols = [
        name for name in parsed.columns if name not in ("elements", "failure")
    ]
    exploded = parsed.selectExpr(
        *passthrough_cols, "posexplode(elements) AS (element_no, element)"
    )
    element = col("element")
    derived_cols = {
        "field_count": json_text.field_count(element),
        "payload": json_text.to_single_line(element),
    }
    return exploded.withColumns(derived_cols).drop("element")


def extract_page_tables(pages: DataFrame) -> DataFrame:
    """Pair each fetched page's headings and tables by position and return one row per pair.

    ``trip_id`` is extracted from the heading as a string, and ``table_rows`` holds the HTML of each table row.
    """
    headings = markup.elements("page", "h2").alias("heading")
    tables = markup.elements("page", "table").alias("table")
    return (
        pages.where("fetch_error IS NULL")
        .select(*REQUEST_COLUMNS, markup.strip_non_content("body").alias("page"))
        .select(
            *REQUEST_COLUMNS,
            posexplode(arrays_zip(headings, tables)).alias("section_no", "section"),
        )
        .where("section.heading IS NOT NULL AND section.table IS NOT NULL")
        .withColumn(
            "heading",
            explode(markup.texts("array(section.heading)", strip_pieces=False)),
        )
        .select(
            *REQUEST_COLUMNS,
            "section_no",
            nullif(regexp_extract("heading", TRIP_HEADING_PATTERN, 1), lit("")).alias(
                "trip_id"
            ),
            with_pushdown_barrier(markup.elements("section.table", "tr")).alias(
                "table_rows"
            ),
        )
    )


def parse_page_sections(pages: DataFrame) -> DataFrame:
    """Build a stop event message from each table returned by `extract_page_tables`.

    ``outcome`` is ``ok`` or the reason no message was built: ``no_trip``, ``no_data_row`` or ``width_mismatch``.
    Every row of a table repeats the trip's attributes, so only the first data row is used. ``payload`` holds
    that row's cell values and the trip ID, separated by tabs.
    """
    outcome = expr(
        """CASE WHEN trip_id IS NULL THEN 'no_trip' WHEN data_rows = 0 THEN 'no_data_row'
                WHEN size(cells) <> width THEN 'width_mismatch' ELSE 'ok' END"""
    )
    return (
        extract_page_tables(pages)
        .withColumns(
            {
                "data_rows": expr("greatest(size(table_rows) - 1, 0)"),
                "width": size(markup.elements("get(table_rows, 0)", "th")),
                "cells": markup.elements("get(table_rows, 1)", "td"),
            }
        )
        .withColumns(
            {"outcome": outcome, "texts": markup.texts("cells", strip_pieces=True)}
        )
        .withColumn(
            "payload",
            expr("IF(outcome = 'ok', concat_ws('\\t', texts, trip_id), NULL)"),
        )
        .drop("table_rows", "cells", "texts")
    )


def find_failed_fetches(outcomes: DataFrame) -> DataFrame:
    """Return failed fetches with their ``reason`` and a ``recovered`` flag, true if a later retry succeeded."""
    request_keys = ["run_date", "vehicle_id"]
    failed = outcomes.where("failure IS NOT NULL").selectExpr(
        *REQUEST_COLUMNS, "failure AS reason"
    )
    latest_successes = (
        outcomes.where("failure IS NULL")
        .groupBy(*request_keys)
        .agg(F.max("fetch_id").alias("last_success"))
    )
    return join_summary(failed, latest_successes, request_keys, "left").selectExpr(
        *REQUEST_COLUMNS,
        "reason",
        "coalesce(last_success > fetch_id, false) AS recovered",
    )


def ping_outcomes(responses: DataFrame) -> DataFrame:
    """Return each response's ``failure`` reason from `parse_ping_responses`, without the parsed elements."""
    return parse_ping_responses(responses).drop("elements")


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Return each page's ``failure`` reason. Only the request can fail: a page without stop events is still valid."""
    return pages.select(*REQUEST_COLUMNS, _failure_reason(lit(True)))


def _failure_reason(is_parseable: Column) -> Column:
    return (
        when(col("fetch_error").isNotNull(), "fetch")
        .when(~is_parseable, "parse")
        .alias("failure")
    )
