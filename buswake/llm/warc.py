"""Write pages to WARC archives with revisit records for duplicates, and recover records from corrupt archives."""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, sha2, struct, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from buswake.llm import warc_format
from buswake.llm.ragged import SLICE_BYTES
from buswake.operators.joins import lookup_table
from buswake.session import repartition_if_small
from buswake.sources.documents import list_files
from buswake.sources.task_files import TaskFolder

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
SUFFIXES = (".warc", ".warc.gz")

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_PAGES_PER_BATCH = 256

# Maps output columns to WARC header fields.
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "captured_at": "warc-date",
    "url": "warc-target-uri",
    "page_id": "page-id",
}
_SCAN_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        **dict.fromkeys(_FIELD_COLUMNS, pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> int:
    """Write one record per page (``page_id``, ``url``, ``html``) and return the record count.

    The output directory must be empty or not exist. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id becomes the ``response`` and the rest become ``revisit`` records.
    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and spaces and control characters in
    URLs are percent-encoded. A page with a null id is always a response. Duplicate rows produce duplicate records.
    Other columns are ignored, and empty input writes no files.
    """
    target = TaskFolder.create(pages.sparkSession, output_dir, must_be_empty=True)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payloads = pages.selectExpr(
        "CAST(page_id AS bigint) AS page_id",
        "coalesce(CAST(url AS string), 'about:blank') AS url",
        "coalesce(CAST(html AS binary), X'') AS payload",
    ).withColumn("content_key", unhex(sha2("payload", 256)))
    responses = lookup_table(
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("content_key")
        .agg(F.max("page_id").alias("response_id"), F.min("page_id").alias("first_id"))
        .where("first_id != response_id")
        .drop("first_id")
    )
    is_revisit = col("page_id") != col("response_id")
    records = repartition_if_small(payloads).join(responses, "content_key", "left")
    records = records.withColumn("response_id", when(is_revisit, col("response_id")))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _PAGES_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), _PAGES_PER_BATCH)
        )
        members = (
            _serialize_page(date, **page)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for file_index, first_member in enumerate(members):
            bytes_written = record_count = 0
            with target.writing(
                f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            ) as stream:
                for member in chain([first_member], members):
                    bytes_written, record_count = (
                        bytes_written + stream.write(member),
                        record_count + 1,
                    )
                    if bytes_written >= file_bytes:
                        break
            yield pa.record_batch({"records": [record_count]})

    # Sort deterministically so that a retried task writes identical files.
    sorted_records = records.sortWithinPartitions("page_id", "content_key", "url")
    return (
        sorted_records.mapInArrow(write_partition, "records bigint")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def read_archives(
    spark: SparkSession, input_dir: str, suffixes: tuple[str, ...] = SUFFIXES
) -> DataFrame:
    """Recursively read the archives in a directory, returning one row per valid record or gap (corrupt byte range).

    Every row has ``file``, ``offset`` and ``length``. Beyond those, gaps only populate ``damage``. Records have a
    null ``damage`` and populate ``record_type``, ``record_id``, ``refers_to``, ``captured_at``, ``url``, ``page_id``
    and ``payload``; missing or unparseable fields are null. Empty files and directories produce no rows. File paths
    are relative to the directory, and names starting with an underscore or a dot are included. Each task streams
    one file at a time.
    """
    source = TaskFolder(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            with source.reading(file) as stream:
                yield from _to_record_batches(file, warc_format.scan(stream))

    return (
        list_files(spark, source, *suffixes)
        .mapInArrow(read_partition, from_arrow_schema(_SCAN_SCHEMA))
        .withColumn("captured_at", col("captured_at").try_cast("timestamp"))
        .withColumn("page_id", col("page_id").try_cast("long"))
    )


def recover_archives(
    spark: SparkSession, input_dir: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load archives into a new Parquet table in one pass, and return the valid records and the quarantined gaps."""
    scanned = read_archives(spark, input_dir).withColumn(
        "kind", expr("IF(damage IS NULL, 'record', 'gap')")
    )
    scanned.write.partitionBy("kind").parquet(output_dir)
    stored = spark.read.schema(scanned.schema).parquet(output_dir)
    gaps = stored.where("kind = 'gap'").select("file", "offset", "length", "damage")
    return stored.where("kind = 'record'").drop("kind", "damage"), gaps


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Copy ``inherited_cols`` to each revisit from its response, whose page id is added as ``response_page_id``.

    These columns are null if the response is missing. Other records are unchanged, with a null ``response_page_id``.
    """
    responses = records.where("record_type = 'response'").dropDuplicates(["record_id"])
    # Wrapping the join key in a struct forces a separate shuffle, which lets AQE split skew from heavily revisited pages.
    response_lookup = responses.selectExpr(
        "struct(record_id) AS key", "page_id AS response_page_id", *inherited_cols
    )
    revisits = records.where("record_type = 'revisit'").drop(*inherited_cols)
    resolved = revisits.withColumn(
        "key", struct(col("refers_to").alias("record_id"))
    ).join(response_lookup, "key", "left")
    return records.where("NOT record_type <=> 'revisit'").unionByName(
        resolved.drop("key"), allowMissingColumns=True
    )


def _serialize_page(
    date: str,
    content_key: bytes,
    page_id: int,
    url: str,
    payload: bytes,
    response_id: int | None,
) -> bytes:
    def build_record_id(record_page_id: int | None) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{record_page_id}/{content_key.hex()}')}>"

    is_revisit = response_id is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: f"%{ord(match[0]):02X}", url
        ),
        "WARC-Payload-Digest": warc_format.format_sha1_digest(
            hashlib.sha1(payload).digest()
        ),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(response_id),
        }
    return warc_format.build_gzip_member(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _to_record_batches(
    file: str, items: Iterable[warc_format.Record | warc_format.Gap]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for item in items:
        row = {"file": file, "offset": item.offset, "length": item.length}
        if isinstance(item, warc_format.Gap):
            row["damage"] = item.damage
        else:
            row |= {
                column: item.fields.get(field)
                for column, field in _FIELD_COLUMNS.items()
            }
            row["payload"] = warc_format.get_payload(item)
            batch_bytes += len(item.block)
        rows.append(row)
        if batch_bytes >= SLICE_BYTES or len(rows) >= 16 * _PAGES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
