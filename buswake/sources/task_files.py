"""Direct file I/O from Spark tasks, for formats and file names that Spark's writers do not support."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import dirname

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import SparkSession

from buswake.sources import files


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Spark-style URI."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class TaskFolder:
    """A shared folder accessible from tasks. Connects lazily, so it can be serialised and sent to executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.uri = files.uri(spark, path)
        self._connection = None

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, must_be_empty: bool = False
    ) -> "TaskFolder":
        """Return the folder at ``path``, creating it if it does not exist."""
        if must_be_empty and files.matches(spark, f"{path}/*"):
            raise FileExistsError(f"{path} is not empty")
        files.ensure_dir(spark, path)
        return cls(spark, path)

    @contextmanager
    def writing(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream to a hidden temporary file that is renamed on success, so task retries are safe."""
        file_system, target_path = self._path(name)
        temp_path = f"{dirname(target_path)}/.{uuid.uuid4().hex}"
        file_system.create_dir(dirname(target_path))
        with file_system.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
            yield stream
        file_system.move(temp_path, target_path)

    def reading(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        file_system, path = self._path(name)
        return file_system.open_input_file(path)

    def walk(self, prefix: str = "") -> Iterator[dict[str, int]]:
        """Recursively yield one mapping of relative file path to file size per folder."""
        file_system, path = self._path(prefix)
        entries = file_system.get_file_info(FileSelector(path))
        yield {
            prefix + entry.base_name: entry.size for entry in entries if entry.is_file
        }
        for entry in entries:
            if entry.type == FileType.Directory:
                yield from self.walk(f"{prefix}{entry.base_name}/")

    def _path(self, name: str) -> tuple[FileSystem, str]:
        self._connection = self._connection or resolve_filesystem(self.uri)
        file_system, base_path = self._connection
        return file_system, f"{base_path}/{name}"
