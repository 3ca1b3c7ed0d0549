"""The fleet roster: a text file with one vehicle ID per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from buswake.functions import text
from buswake.operators.joins import join_summary
from buswake.session import checkpoint


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct vehicle IDs from a text file. The read is eager, so a job sees a consistent snapshot."""
    return checkpoint(vehicles(spark.read.text(path, lineSep="\n").toDF("line_text")))


def vehicles(lines: DataFrame) -> DataFrame:
    """Return the distinct non-empty IDs in the roster lines as a ``vehicle_id`` string column."""
    return (
        _with_vehicle_id(lines)
        .select("vehicle_id")
        .where("vehicle_id <> ''")
        .distinct()
    )


def count_roster_entries(lines: DataFrame) -> DataFrame:
    """Return each line's ``vehicle_id`` with its ``times_listed`` count, to detect blank and duplicate entries."""
    entries = _with_vehicle_id(lines).drop("line_text")
    return join_summary(
        entries,
        entries.groupBy("vehicle_id").agg(expr("count(*) AS times_listed")),
        ["vehicle_id"],
    )


def _with_vehicle_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn("vehicle_id", text.strip(col("line_text")))
