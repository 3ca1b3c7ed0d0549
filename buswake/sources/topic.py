"""Topics: folders of messages that publishers append to and streams read.

A publisher writes files in parallel, so file order is not guaranteed. Message order is defined by the
``ingest_seq`` and ``arrival_ts`` columns.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from buswake import schemas
from buswake.sources import files

MAX_MESSAGES_PER_FILE = 2_000_000

# By default the file source ignores files over a week older than the newest, which can skip copied files.
_MAX_FILE_AGE = "365000d"


def read_topic(
    spark: SparkSession,
    topic: str,
    schema: str = schemas.MESSAGE_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a topic as a stream. Each micro-batch reads all available files, up to ``files_per_batch`` if set."""
    files.ensure_dir(spark, topic)
    return stream_files(spark, topic, schema, files_per_batch)


def stream_files(
    spark: SparkSession, pattern: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Recursively read the Parquet files under a glob pattern as a stream."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(pattern)


def write_topic(messages: DataFrame, topic: str) -> int:
    """Write messages to a new topic without a shuffle and return the message count."""
    observation = Observation()
    observed = messages.observe(observation, expr("count(*) AS rows"))
    observed.write.option("maxRecordsPerFile", MAX_MESSAGES_PER_FILE).parquet(topic)
    return observation.get["rows"]
