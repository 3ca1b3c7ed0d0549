"""Tab-separated files with a header line and CSV quoting."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# Keeps each file small enough for a single task to read and for a browser to render.
MAX_LINES_PER_FILE = 200_000

_TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_tsv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as TSV files to a new folder. Sort order is preserved when the files are read in name order.

    Nulls are written as empty fields and empty strings as ``""``. Empty input produces one header-only file.
    """
    timestamp_casts = {
        name: col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    writer = df.withColumns(timestamp_casts).write
    writer.options(
        extension="tsv", maxRecordsPerFile=MAX_LINES_PER_FILE, **_TSV_OPTIONS
    ).csv(folder)


def read_tsv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read TSV files written by `write_tsv`."""
    # The default nullValue is the empty string, which would also parse quoted empty fields as null.
    return (
        spark.read.schema(schema)
        .options(multiLine=True, nullValue=uuid.uuid4().hex, **_TSV_OPTIONS)
        .csv(folder)
    )
