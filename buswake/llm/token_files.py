"""Read and write token ids as entropy-coded binary files that support parallel decoding.

A corpus is a directory of token files, whose names sort in ascending ``doc_id`` order, plus a manifest that is
written last. All integers are little-endian. File layout:

    header       magic bytes, the sizes of the next three sections, and one CRC-32 over those sections
    symbols      the frequency table shared by the file's blocks, built from all of its tokens
    checkpoints  per block: byte offset and size, token count, and CRC-32s of the encoded bytes and decoded ids
    documents    per document: id and token count
    blocks       independently encoded; see `buswake.llm.rans`

Per-file frequency tables let the corpus be tokenized in a single pass and make each file self-contained.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from buswake.llm import rans
from buswake.llm.ragged import Ragged, lengths_to_offsets, rebatch_by_text_size
from buswake.llm.tokens import TextEncoder
from buswake.llm.words import select_id_and_text, map_texts
from buswake.operators.joins import with_join_hint
from buswake.session import get_target_parallelism, stage_to_parquet
from buswake.sources.task_files import TaskFolder

MANIFEST = "manifest.parquet"
BLOCK_TOKENS = 1 << 20
FILE_TOKENS = 8 * BLOCK_TOKENS

# The encoder scans its whole cache for every batch of text, so larger batches amortize that cost.
_SLICE_BYTES = 6 << 20

_MAGIC = b"RANSTOK1"
_HEADER = "<8sQQQI"
_HEADER_BYTES = struct.calcsize(_HEADER)
_CHECKPOINT_DTYPE = np.dtype(
    [
        ("at", "<i8"),
        ("bytes", "<i8"),
        ("tokens", "<i8"),
        ("crc", "<u4"),
        ("ids_crc", "<u4"),
    ]
)
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("id_is_null", "?"), ("tokens", "<i8")])


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated, has an invalid header or fails a checksum."""


def write_token_files(
    docs: DataFrame,
    path: str,
    eos_id: int = 2,
    tokenizer_file: str | None = None,
    file_tokens: int = FILE_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text in full, append ``eos_id``, and write the ids to a new or empty directory.

    Files roll over soon after ``file_tokens`` tokens, always at a document boundary. A null or empty text is
    encoded as just ``eos_id``. Null ids sort first, and rows with duplicate ids are all written, ordered by text.
    Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    target = TaskFolder.create(spark, path, must_be_empty=True)
    encoder = TextEncoder(spark, tokenizer_file)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        rebatched = rebatch_by_text_size(batches, _SLICE_BYTES)
        encoded = (
            (batch["doc_id"], encoder.encode(batch["text"], eos_id))
            for batch in rebatched
        )
        for file_idx, (documents, tokens) in enumerate(
            _group_into_files(encoded, file_tokens)
        ):
            filename = f"tokens-{partition_id:06d}-{file_idx:06d}.rans"
            with target.writing(filename) as stream:
                stream.writelines(_serialize_file(documents, tokens, block_tokens))
            yield pa.record_batch(
                {
                    "file": [filename],
                    "task": [partition_id],
                    "before": [tokens_written],
                    "n_tokens": [len(tokens)],
                }
            )
            tokens_written += len(tokens)

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(get_target_parallelism(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    files_df = stage_to_parquet(
        map_texts(
            sorted_docs,
            write_partition,
            "file string, task bigint, before bigint, n_tokens bigint",
        ),
        "files",
    )
    totals = np.array(
        sorted(files_df.groupBy("task").sum("n_tokens").collect()), np.int64
    ).reshape(-1, 2)
    partition_offsets = spark.createDataFrame(
        pa.table(
            {"task": totals[:, 0], "earlier": lengths_to_offsets(totals[:, 1])[:-1]}
        )
    )
    manifest = files_df.join(with_join_hint(partition_offsets, len(totals)), "task")
    manifest.selectExpr("file", "earlier + before AS start", "n_tokens").write.parquet(
        f"{path}/{MANIFEST}"
    )


def read_token_files(
    spark: SparkSession, path: str, span_tokens: int = 4 * BLOCK_TOKENS
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``token_ids``.

    Files are split across tasks in spans of ``span_tokens``. A task decodes only the blocks covering documents
    that start in its span, and raises `CorruptTokenFileError` rather than returning corrupt ids.
    """
    source = TaskFolder(spark, path)

    def read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for span in (span for batch in batches for span in batch.to_pylist()):
            with source.reading(span["file"]) as stream:
                file = TokenFile(stream)
                first_doc, end_doc = np.searchsorted(
                    file.starts[:-1], [span["begin"], span["begin"] + span_tokens]
                )
                if first_doc == end_doc:
                    continue
                documents, offsets = (
                    file.documents[first_doc:end_doc],
                    file.starts[first_doc : end_doc + 1],
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["id"].copy(), mask=documents["id_is_null"].copy()
                        ),
                        "start": span["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": Ragged(
                            file.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                        ).to_binary(),
                    }
                )

    return (
        spark.read.parquet(f"{path}/{MANIFEST}")
        .selectExpr(
            "file",
            "start",
            f"explode(sequence(0L, n_tokens - 1, {span_tokens}L)) AS begin",
        )
        .repartition(get_target_parallelism(spark))
        .mapInArrow(
            read_spans, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
        )
    )


class TokenFile:
    """Random-access reader for an open token file. ``starts`` holds the token offsets of its ``documents``."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        magic, *sizes, crc = struct.unpack(
            _HEADER, stream.read_at(_HEADER_BYTES, 0).ljust(_HEADER_BYTES, b"\0")
        )
        self._blocks_at = _HEADER_BYTES + sum(sizes)
        if magic != _MAGIC or self._blocks_at > stream.size():
            raise CorruptTokenFileError("The header is damaged")
        index = np.frombuffer(
            _verify_checksum(
                stream.read_at(sum(sizes), _HEADER_BYTES), crc, "The index"
            ),
            np.uint8,
        )
        symbols, checkpoints, documents = np.split(index, np.cumsum(sizes[:-1]))
        self._coder = rans.RansCodec(symbols.view(rans.SYMBOL_DTYPE))
        self._checkpoints = checkpoints.view(_CHECKPOINT_DTYPE)
        self.documents = documents.view(_DOCUMENT_DTYPE)
        self.starts = lengths_to_offsets(self.documents["tokens"])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, decoding only the blocks that overlap that range."""
        block_offsets = lengths_to_offsets(self._checkpoints["tokens"])
        blocks = range(
            np.searchsorted(block_offsets, start, "right") - 1,
            np.searchsorted(block_offsets, end),
        )
        decoded = np.concatenate([self._block(block) for block in blocks])
        return decoded[
            start - block_offsets[blocks.start] : end - block_offsets[blocks.start]
        ]

    def _block(self, block_idx: int) -> np.ndarray:
        offset, size, num_tokens, crc, ids_crc = self._checkpoints[block_idx].tolist()
        if self._blocks_at + offset + size > self._stream.size():
            raise CorruptTokenFileError(f"Block {block_idx} is cut short")
        encoded = _verify_checksum(
            self._stream.read_at(size, self._blocks_at + offset),
            crc,
            f"Block {block_idx}",
        )
        return _verify_checksum(
            self._coder.decode(encoded, num_tokens),
            ids_crc,
            f"The decoding of block {block_idx}",
        )


def _verify_checksum(content, expected_crc: int, description: str):
    if zlib.crc32(content) != expected_crc:
        raise CorruptTokenFileError(f"{description} fails its checksum")
    return content


def _group_into_files(
    encoded: Iterable[tuple[pa.Array, Ragged]], file_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buffer encoded batches and yield a (document table, tokens) pair for each output file."""
    documents, tokens = [], []
    for doc_ids, token_ids in encoded:
        is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
        documents.append(
            np.rec.fromarrays(
                [doc_ids.fill_null(0).to_numpy(), is_null, token_ids.lengths],
                _DOCUMENT_DTYPE,
            )
        )
        tokens.append(token_ids.values)
        if sum(map(len, tokens)) >= file_tokens:
            contents = (np.concatenate(documents), np.concatenate(tokens))
            documents = []
            tokens = []
            yield contents
    if tokens:
        yield np.concatenate(documents), np.concatenate(tokens)


def _serialize_file(
    documents: np.ndarray, tokens: np.ndarray, block_tokens: int
) -> list[bytes]:
    symbols = rans.build_frequency_table(*np.unique(tokens, return_counts=True))
    codec = rans.RansCodec(symbols)
    blocks, checkpoints, offset = [], [], 0
    for start in range(0, len(tokens), block_tokens):
        ids = tokens[start : start + block_tokens]
        blocks.append(codec.encode(ids))
        checkpoints.append(
            (offset, len(blocks[-1]), len(ids), zlib.crc32(blocks[-1]), zlib.crc32(ids))
        )
        offset += len(blocks[-1])
    index = [
        symbols.tobytes(),
        np.array(checkpoints, _CHECKPOINT_DTYPE).tobytes(),
        documents.tobytes(),
    ]
    return [
        struct.pack(_HEADER, _MAGIC, *map(len, index), zlib.crc32(b"".join(index))),
        *index,
        *blocks,
    ]
