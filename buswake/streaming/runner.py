"""Helpers for starting streaming queries and persisting their micro-batch output."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from buswake.sources import files
from buswake.sources.table import PartitionValues, Table

# A feed or trip with no updates for longer than this is considered idle.
IDLE_TIMEOUT_S = 180


def get_checkpoint_path(job_dir: str) -> str:
    """Return the checkpoint location (offsets and state) for the job under ``job_dir``."""
    return f"{job_dir}/checkpoint"


def start_stream(
    stream_df: DataFrame,
    job_dir: str,
    batch_handler: Callable[[DataFrame, int], object],
    follow: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``batch_handler``.

    The query resumes from the checkpoint under ``job_dir``. If ``follow`` is false, it stops after
    processing the currently available data. The last micro-batch may be replayed after a restart,
    so ``batch_handler`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", get_checkpoint_path(job_dir)
    )
    return (
        (writer if follow else writer.trigger(availableNow=True))
        .foreachBatch(batch_handler)
        .start()
    )


@dataclass(frozen=True)
class ProgressStore:
    """Stores a job's progress markers under its folder, as one JSON file per dataclass type."""

    spark: SparkSession
    folder: str

    def record[Mark](self, marker: Mark) -> Mark:
        files.write_text(
            self.spark, self._path_of(type(marker)), json.dumps(asdict(marker))
        )
        return marker

    def recall[Mark](self, marker_type: type[Mark]) -> Mark:
        """Load the last saved marker of this type, or return a default instance if none exists."""
        path = self._path_of(marker_type)
        return (
            marker_type(**json.loads(files.read_text(self.spark, path)))
            if files.matches(self.spark, path)
            else marker_type()
        )

    def _path_of(self, marker_type: type) -> str:
        return f"{self.folder}/{marker_type.__name__.lower()}.json"


class BatchLog:
    """A table of stream output, partitioned by micro-batch ID, with idempotent writes."""

    def __init__(self, stream_df: DataFrame, path: str, key: Sequence[str]):
        self._columns = stream_df.columns
        self._key = tuple(key)
        schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in [*stream_df.dtypes, ("micro_batch", "bigint")]
        )
        self.table = Table(
            stream_df.sparkSession, path, schema, self._key, "micro_batch", gather=False
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> int:
        """Insert the micro-batch rows that are not already stored and return the number inserted."""
        return self.table.insert_new(
            batch_df.withColumn("micro_batch", lit(batch_id)), [batch_id]
        )

    def latest(self, batch_ids: PartitionValues = None) -> DataFrame:
        """Return the latest row for each key across the given micro-batches (all by default)."""
        agg_exprs = [
            expr(f"max_by({name}, micro_batch) AS {name}")
            for name in self._columns
            if name not in self._key
        ]
        return (
            self.table.read(batch_ids)
            .groupBy(*self._key)
            .agg(*agg_exprs)
            .select(self._columns)
        )
