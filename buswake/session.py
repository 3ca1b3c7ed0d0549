"""Spark session setup, parallelism helpers and the shared directory for intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split join partitions skewed by a large trip, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use RocksDB because per-trip streaming state outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A load runs dozens of queries for every burst. These settings reduce the planning overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}

_SMALL_SPLIT_BYTES = 4 << 20

_checkpoint_lock = threading.Lock()


def build_session(
    app_name: str = "buswake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended defaults, which only ``settings`` can override.

    Results do not depend on these defaults, so a custom session also works.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="buswake-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table is compressed, has a known size, and supports column pruning and filter pushdown.
    """
    return _write_and_reload(df, make_work_path(df.sparkSession, label))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like `stage_to_parquet` that also takes partition columns after the label.

    The staged tables are deleted when the context exits.
    """
    staging_dir = make_work_path(spark, "staging")
    try:
        yield lambda df, label, *partition_cols: _write_and_reload(
            df, f"{staging_dir}/{label}", *partition_cols
        )
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _write_and_reload(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    df.write.partitionBy(*partition_cols).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the target tasks per stage. The shuffle partition count accounts for executors not yet started."""
    return max(
        get_total_cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan of many small files into fewer tasks. By default, Spark starts one task per 32 files."""
    return df.coalesce(2 * get_target_parallelism(df.sparkSession))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are unchanged.

    Spark would otherwise process a file of a few megabytes, which has a single row group, in a single task.
    """
    num_cores = get_total_cores(df.sparkSession)
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )
    return (
        df.repartition(num_cores)
        if input_bytes < num_cores * _SMALL_SPLIT_BYTES
        else df
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle.

    Returns their results in order. Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
