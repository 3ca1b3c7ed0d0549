"""File and directory helpers for any Hadoop-compatible file system. This module never deletes files."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

CURRENT = "CURRENT"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    return count(spark, pattern) > 0


def count(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or [])


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the base names of all paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including scheme and authority."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file, so readers see either the old or the complete new contents."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, temp_path = _resolve_hadoop_path(
        spark, f"{path}.{uuid.uuid4().hex}.draft"
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    ).rename(temp_path, hadoop.Path(path), options)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a text file written by `write_text`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def new_edition(spark: SparkSession, export: str) -> Iterator[str]:
    """Yield the directory for a new export version, and make it current if the block succeeds.

    The ``CURRENT`` file in ``export`` points to the current version, so readers never see a partially
    written export or a mix of two runs, and a failed run leaves the previous version current.
    """
    version = f"edition-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    yield f"{export}/{version}"
    write_text(spark, f"{export}/{CURRENT}", version)


def get_current_version_dir(spark: SparkSession, export: str) -> str:
    """Return the directory of the export's current version."""
    return f"{export}/{read_text(spark, f'{export}/{CURRENT}')}"
