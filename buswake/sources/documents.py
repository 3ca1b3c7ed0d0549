"""Read and write directories that hold one named document per file.

Spark's writers generate their own file names, and its readers skip empty files and names that start with an
underscore or a dot, so tasks list, read and write the files directly. Documents of any size are processed as
line-aligned *parts*, and a task holds only a few parts in memory at a time.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    row_number,
)

from buswake.functions.text import TSV_LINE
from buswake.session import checkpoint, get_target_parallelism
from buswake.sources.task_files import TaskFolder

PART_BYTES = 8 << 20
FRAGMENT_SUFFIX = ".fragment"

_LINE_PATTERN = re.compile(rf"{TSV_LINE}(?:\r\n|\n|\r)".encode())
_LINES_PATTERN = re.compile(b"(?:%b)*+" % _LINE_PATTERN.pattern)
_PROBE_BYTES = 1 << 12


class DocumentDelimiters(NamedTuple):
    """Text written before, between and after the pieces of a document."""

    opening: str = ""
    separator: str = ""
    closing: str = ""


class DocumentSet:
    """A point-in-time, recursive listing of the files ending in ``suffix``, named by relative path without it.

    ``parts`` has one row per part: the document ``name``, the zero-based ``part`` index, the ``start`` and ``end``
    byte offsets, and whether it covers the ``whole`` document. Parts end on line boundaries, never inside a quoted
    TSV field. ``any_cut`` indicates whether any document may have multiple parts.
    """

    def __init__(self, spark: SparkSession, folder: str, suffix: str):
        self._folder = TaskFolder(spark, folder)
        self._suffix = suffix
        observation = Observation()
        name_expr = f"left(file, length(file) - {len(suffix)}) AS name"
        file_sizes = list_files(spark, self._folder, suffix).selectExpr(
            name_expr, "bytes"
        )
        listing = checkpoint(
            file_sizes.observe(observation, F.max("bytes").alias("largest"))
        )
        self.any_cut = (observation.get["largest"] or 0) > PART_BYTES
        self.parts = listing.selectExpr(
            "name", "0 AS part", "0L AS start", "bytes AS end", "true AS whole"
        )
        if self.any_cut:
            large_file_parts = _split_documents(
                listing.where(col("bytes") > PART_BYTES),
                self._folder,
                suffix,
                PART_BYTES,
            )
            self.parts = self.parts.where(col("end") <= PART_BYTES).union(
                large_file_parts
            )

    def read(self, parts: DataFrame, with_header: bool = False) -> DataFrame:
        """Read parts as ``name``, ``part`` and ``body``. If ``with_header``, each starts with its file's first line."""
        folder = self._folder
        suffix = self._suffix
        batch_bytes = PART_BYTES

        def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows, buffered_bytes = [], 0
            for part in _rows(batches):
                with folder.reading(part["name"] + suffix) as file:
                    header = (
                        _read_first_line(file) if with_header and part["start"] else b""
                    )
                    body = header + file.read_at(
                        part["end"] - part["start"], part["start"]
                    )
                rows.append(
                    {
                        "name": part["name"],
                        "part": part["part"],
                        "body": body.decode(errors="replace"),
                    }
                )
                if (buffered_bytes := buffered_bytes + len(body)) >= batch_bytes:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

        return parts.mapInArrow(read_parts, "name string, part bigint, body string")


def write_documents(
    pieces: DataFrame,
    folder: str,
    suffix: str,
    delimiters: DocumentDelimiters = DocumentDelimiters(),
) -> int:
    """Write one file per ``name`` from its ``piece`` values, skipping nulls. Returns the number of files.

    Rows with the same name must be adjacent within one partition. Documents are streamed rather than fully buffered.
    """
    target = TaskFolder.create(pieces.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_count = 0
        for name, groups in groupby(_iter_name_groups(batches), key=itemgetter(0)):
            chunks = (
                delimiters.separator.join(values).encode()
                for _, values in groups
                if len(values)
            )
            _write_document(target, f"{name}{suffix}", chunks, delimiters)
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    return sum(
        row.files
        for row in pieces.select("name", "piece")
        .mapInArrow(write_partition, "files bigint")
        .collect()
    )


def concat_fragments(
    documents: DataFrame,
    fragments_dir: str,
    folder: str,
    suffix: str,
    delimiters: DocumentDelimiters,
) -> int:
    """Concatenate fragments ``NAME.0``, ``NAME.1``, etc. into one file per ``name``, given their count in ``parts``."""
    spark = documents.sparkSession
    source = TaskFolder(spark, fragments_dir)
    target = TaskFolder.create(spark, folder)

    def read_fragments(name: str, parts: int) -> Iterator[bytes]:
        for part in range(parts):
            with source.reading(f"{name}.{part}{FRAGMENT_SUFFIX}") as fragment:
                yield fragment.read()

    def concat_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for document in batch.to_pylist():
                _write_document(
                    target,
                    document["name"] + suffix,
                    filter(None, read_fragments(**document)),
                    delimiters,
                )
            yield pa.record_batch({"files": [batch.num_rows]})

    repartitioned = documents.select("name", "parts").repartition(
        get_target_parallelism(spark)
    )
    return sum(
        row.files
        for row in repartitioned.mapInArrow(concat_partition, "files bigint").collect()
    )


def list_files(spark: SparkSession, folder: TaskFolder, *suffixes: str) -> DataFrame:
    """List files matching any suffix as ``file`` (relative path) and ``bytes``, repartitioned across all tasks."""

    def walk(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in folder.walk():
            if sizes := {
                path: size for path, size in entries.items() if path.endswith(suffixes)
            }:
                yield pa.record_batch(
                    {"file": list(sizes), "bytes": list(sizes.values())}
                )

    listing = spark.range(1, numPartitions=1).mapInArrow(
        walk, "file string, bytes bigint"
    )
    return listing.repartition(get_target_parallelism(spark))


def _split_documents(
    listing: DataFrame, folder: TaskFolder, suffix: str, block_bytes: int
) -> DataFrame:
    """Split documents into parts, scanning blocks in parallel from both a quoted and an unquoted initial state.

    Each block either resets the quote state to a known value, preserves it or flips it, so a running sum over a
    file's blocks determines the actual initial state of each one.
    """

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            with folder.reading(block["name"] + suffix) as file:
                start, end = (
                    _find_line_start(file, block["at"] + length)
                    for length in (0, block_bytes)
                )
                lines = file.read_at(end - start, start)
            quoted_match = _LINE_PATTERN.match(b'"' + lines)
            scan_result = {
                "plain_start": start if lines else -1,
                "quoted_start": (
                    start + quoted_match.end() - 1
                    if quoted_match and quoted_match.end() <= len(lines)
                    else -1
                ),
                "after_plain": int(
                    not _LINES_PATTERN.fullmatch(
                        lines if start else lines.removeprefix(BOM_UTF8)
                    )
                ),
                "after_quoted": int(
                    not quoted_match
                    or not _LINES_PATTERN.fullmatch(lines, quoted_match.end() - 1)
                ),
            }
            yield pa.RecordBatch.from_pylist([block | scan_result])

    num_partitions = get_target_parallelism(listing.sparkSession)
    file_window = Window.partitionBy("name").orderBy("at")
    parity_offset = last(
        expr("IF(after_plain = after_quoted, after_plain + flips, NULL)"), True
    ).over(file_window)
    bigint_cols = (
        "bytes",
        "at",
        "plain_start",
        "quoted_start",
        "after_plain",
        "after_quoted",
    )
    return checkpoint(
        listing.selectExpr(
            "*", f"explode(sequence(0L, bytes - 1, {block_bytes}L)) AS at"
        )
        .repartition(num_partitions)
        .mapInArrow(
            scan_blocks,
            ", ".join(["name string", *(f"{name} bigint" for name in bigint_cols)]),
        )
        .withColumn(
            "flips",
            count_if(col("after_plain") > col("after_quoted")).over(file_window),
        )
        .withColumn(
            "ends_quoted", (coalesce(parity_offset, lit(0)) + col("flips")) % 2 == 1
        )
        .withColumn("quoted", lag("ends_quoted").over(file_window))
        .withColumn("start", expr("IF(quoted, quoted_start, plain_start)"))
        .where("start >= 0")
        .withColumns(
            {
                "part": row_number().over(file_window) - 1,
                "end": lead("start").over(file_window),
            }
        )
        .selectExpr(
            "name",
            "part",
            "start",
            "coalesce(end, bytes) AS end",
            "part = 0 AND end IS NULL AS whole",
        )
        .repartition(num_partitions)
    )


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first position at or after ``offset`` that is the file start, follows a line feed or is EOF."""
    if not offset:
        return 0
    for start in range(offset - 1, file.size(), _PROBE_BYTES):
        if (newline_index := file.read_at(_PROBE_BYTES, start).find(b"\n")) >= 0:
            return start + newline_index + 1
    return file.size()


def _read_first_line(file: pa.NativeFile) -> bytes:
    length = _PROBE_BYTES
    while (
        not (
            line := _LINE_PATTERN.match(file.read_at(length, 0).removeprefix(BOM_UTF8))
        )
        and length < file.size()
    ):
        length *= 2
    return line[0]


def _write_document(
    target: TaskFolder,
    name: str,
    chunks: Iterator[bytes],
    delimiters: DocumentDelimiters,
) -> None:
    with target.writing(name) as stream:
        stream.write(delimiters.opening.encode())
        for index, chunk in enumerate(chunks):
            stream.write(delimiters.separator.encode() + chunk if index else chunk)
        stream.write(delimiters.closing.encode())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _iter_name_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield the name and non-null pieces for each run of consecutive equal names within a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["name"])
        ends = runs.run_ends.to_pylist()
        for name, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield name, batch["piece"][start:end].drop_null().to_numpy(
                zero_copy_only=False
            )
