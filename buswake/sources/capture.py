"""Readers for a capture: a directory with one Parquet table per feed, stored table or manually maintained list."""

from pyspark.sql import DataFrame, SparkSession

from buswake import schemas
from buswake.session import get_total_cores
from buswake.sources import topic

TABLE_SCHEMAS = {
    "roster_line": schemas.ROSTER_LINE_SCHEMA,
    "breadcrumb_response": schemas.RESPONSE_SCHEMA,
    "stop_page": schemas.RESPONSE_SCHEMA,
    "breadcrumb_message": schemas.MESSAGE_SCHEMA,
    "stop_message": schemas.MESSAGE_SCHEMA,
    "raw_breadcrumb": schemas.RAW_PING_SCHEMA,
    "stored_breadcrumb": schemas.BREADCRUMB_SCHEMA,
    "stored_trip": schemas.TRIP,
    "stored_stop_event": schemas.STOP_EVENT_SCHEMA,
    "point_file": schemas.POINT_FILE_SCHEMA,
    "map_zone": schemas.MAP_ZONE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a captured table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, at_once: bool = False
) -> DataFrame:
    """Stream a captured table in place, with one file per core in each micro-batch.

    Files are unordered, so consumers that need ordered micro-batches should set ``at_once`` to read a single batch.
    """
    # Using a glob allows the path to be either a single file or a directory.
    return topic.stream_files(
        spark,
        f"{data_dir}/{{{name}.parquet}}",
        TABLE_SCHEMAS[name],
        None if at_once else get_total_cores(spark),
    )
