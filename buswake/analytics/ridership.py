"""Boardings and alightings per stop, parsed from the stop-event page rows that the publisher skips."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array_except, expr, get, lit, size

from buswake.functions import markup, text
from buswake.functions.planning import with_pushdown_barrier
from buswake.operators.joins import first_per_key
from buswake.operators.responses import extract_page_tables
from buswake.session import checkpoint, repartition_if_small

log = logging.getLogger(__name__)

# Maps each output column to its header in the HTML tables.
HEADER_COLUMNS = {
    "route_number": "route",
    "direction": "direction",
    "stop_no": "stop_no",
    "arrive_s": "arrive_s",
    "depart_s": "depart_s",
    "boardings": "on",
    "alightings": "off",
}


def extract_stop_visits(pages: DataFrame) -> DataFrame:
    """Extract one row per trip and stop visit, parsing the `HEADER_COLUMNS` values as integers.

    A trip can appear on several pages, so only its first table with all required headers and a data row is read.
    Tables missing a header are counted in a warning. Rows whose cell count differs from the header's are dropped.
    """
    observation = Observation()
    tables = checkpoint(
        extract_page_tables(repartition_if_small(pages))
        .where("trip_id IS NOT NULL AND size(table_rows) > 1")
        .withColumn("header", markup.elements("table_rows[0]", "th"))
        .withColumn(
            "header", with_pushdown_barrier(markup.texts("header", strip_pieces=True))
        )
        .withColumn(
            "complete",
            size(array_except(lit(list(HEADER_COLUMNS.values())), "header")) == 0,
        )
        .observe(observation, expr("count_if(NOT complete) AS skipped"))
    )
    if skipped_count := observation.get["skipped"]:
        log.warning(
            "%d tables were passed over for lacking one of the headings %s",
            skipped_count,
            list(HEADER_COLUMNS.values()),
        )
    valid_tables = tables.where("complete").selectExpr(
        "trip_id", "header", "table_rows", "(fetch_id, section_no) AS place"
    )
    cell_exprs = ", ".join(
        f"get(cells, int(array_position(header, '{name}')) - 1)"
        for name in HEADER_COLUMNS.values()
    )
    parsed_columns = {
        name: text.to_integer(get("texts", index), "int")
        for index, name in enumerate(HEADER_COLUMNS)
    }
    return (
        first_per_key(valid_tables, ["trip_id"], "place")
        .selectExpr(
            "trip_id",
            "header",
            "explode(slice(table_rows, 2, size(table_rows))) AS table_row",
        )
        .withColumn("cells", with_pushdown_barrier(markup.elements("table_row", "td")))
        .where("size(cells) = size(header)")
        .withColumn("texts", markup.texts(f"array({cell_exprs})", strip_pieces=True))
        .withColumns(parsed_columns)
        .select("trip_id", *parsed_columns)
    )


def aggregate_stop_boardings(pages: DataFrame) -> DataFrame:
    """Aggregate visit counts, boardings, alightings and mean dwell time per route, direction and stop."""
    return (
        extract_stop_visits(pages)
        .where("stop_no IS NOT NULL")
        .groupBy("route_number", "direction", "stop_no")
        .agg(
            expr("count(*) AS calls"),
            expr("sum(boardings) AS boardings"),
            expr("sum(alightings) AS alightings"),
            expr(
                "avg(bigint(depart_s) - arrive_s) FILTER (WHERE depart_s >= arrive_s) AS mean_dwell_s"
            ),
        )
    )
