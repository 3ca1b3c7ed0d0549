"""Stupid-backoff scores (Brants et al., 2007) from the n-gram counts of a whole corpus.

No task loads the full model. It is a count table partitioned by n-gram hash, and scoring is a join:

1. Documents are batched into blocks. Each block is exploded into n-grams and pre-aggregated, so even the
   most frequent word produces only one entry per block.
2. The entries are shuffled by hash. Each partition sums them into its part of the count table and joins
   the totals back to the entries.
3. The joined counts are shuffled back to their block, where word scores are computed and summed per document.

A corpus has about two distinct n-grams per word, so one Spark row per n-gram would shuffle ten times the text
size. Instead, the entries from one block to one partition are packed into a single row: a sorted run stored
as two compressed columns. To keep those runs long, no shuffle splits its input more than `FAN_OUT` ways. If
the table has more partitions, step 2 adds intermediate stages, in which each group sums the runs of a subset
of blocks over a wider hash range and repartitions the result.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length

from buswake.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    mark_run_starts,
    rebatch_by_text_size,
)
from buswake.llm.words import (
    assign_hash_ranges,
    hash_words,
    select_id_and_text,
    hash_ngrams,
    sort_hashes,
)
from buswake.session import repartition_if_small, get_target_parallelism

# Bytes of text per block and per count table partition, so both fit in a task at any scale.
BLOCK_BYTES = 6 << 20

# A single shuffle handles 25 GB of text; one intermediate stage raises that to 100 TB.
FAN_OUT = 4096

# Hash of the empty n-gram, whose count is the total number of words.
_EMPTY_NGRAM = np.zeros(1, np.uint64)

_ENTRIES_SCHEMA = "receiver bigint, sender bigint, ngrams binary, counts binary"
_RESPONSES_SCHEMA = "receiver bigint, sender bigint, counts binary"
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_unknown bigint, n_full_order bigint, log10_score double"


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score each document using n-gram counts from ``training``, or leave-one-out counts from ``docs`` if omitted.

    Text is split on ASCII whitespace and A-Z is lowercased; n-grams are identified by 64-bit hashes.
    A word's score is the count of the longest observed n-gram ending in it, divided by the count of that
    n-gram's context, times ``backoff`` for each context word dropped. An out-of-vocabulary word backs off once
    more, to ``1 / (counted words + 1)``. Contexts do not cross document boundaries.

    Returns ``doc_id``, ``n_words``, ``n_unknown``, ``n_full_order`` (words scored at ``order``), the summed
    ``log10_score`` and ``perplexity``. Null or empty text scores 0 and has null perplexity. Each row is a
    separate document regardless of its id, so duplicate rows contribute to each other's counts. Long texts
    enlarge their block and are never split. Other columns are ignored, and empty input returns no rows.
    """
    corpora = [
        select_id_and_text(corpus) for corpus in (docs, training) if corpus is not None
    ]
    text_bytes = sum(
        corpus.agg(F.sum(octet_length("text"))).first()[0] or 0 for corpus in corpora
    )
    first_stage, *remaining_stages = _plan_shuffle_stages(
        text_bytes // block_bytes + 1, fan_out
    )
    explode = partial(_explode_blocks, order=order, hop=first_stage)

    # Both consumers of the blocks reuse this shuffle.
    blocks = _build_blocks(corpora[0], block_bytes).repartition(
        get_target_parallelism(docs.sparkSession), "block"
    )
    entries = blocks.mapInArrow(explode, _ENTRIES_SCHEMA)
    if training is not None:
        training_entries = (
            _build_blocks(corpora[1], block_bytes)
            .mapInArrow(explode, _ENTRIES_SCHEMA)
            .drop("sender")
        )
        entries = entries.drop("counts").unionByName(
            training_entries, allowMissingColumns=True
        )
    leave_one_out = training is None

    def score_group(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(block, responses, order, backoff, leave_one_out)

    return (
        blocks.groupBy("block")
        .cogroup(_joined(entries, remaining_stages).groupBy("sender"))
        .applyInArrow(score_group, _SCORES_SCHEMA)
        .withColumn("perplexity", expr("power(10, -try_divide(log10_score, n_words))"))
    )


class _ShuffleStage(NamedTuple):
    """A shuffle into ``ranges`` hash ranges with ``receivers`` groups each. The final stage has one group per range."""

    ranges: int
    receivers: int

    def send(self, sender: int, ngrams: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Partition distinct, ascending n-gram hashes and their counts into one compressed row per receiver."""
        receiver = (
            assign_hash_ranges(ngrams, self.ranges) * self.receivers
            + sender % self.receivers
        )
        starts = np.flatnonzero(mark_run_starts(receiver))
        runs = [slice(*run) for run in pairwise([*starts, len(ngrams)])]
        return pa.table(
            {
                "receiver": receiver[starts],
                "sender": pa.repeat(sender, len(runs)),
                "ngrams": [
                    _compress(np.diff(ngrams[run], prepend=np.uint64(0)))
                    for run in runs
                ],
                "counts": [_compress(counts[run]) for run in runs],
            }
        )


def _plan_shuffle_stages(min_partitions: int, fan_out: int) -> list[_ShuffleStage]:
    """Return the fewest shuffle stages needed to produce at least ``min_partitions`` partitions."""
    n_stages = max(ceil(log(min_partitions, fan_out)), 1)
    n_splits = ceil(min_partitions ** (1 / n_stages))
    return [
        _ShuffleStage(n_splits**stage, n_splits ** (n_stages - stage))
        for stage in range(1, n_stages + 1)
    ]


def _joined(entries: DataFrame, stages: list[_ShuffleStage]) -> DataFrame:
    """Look up the corpus-wide n-gram counts for each run of entries with a non-null sender."""
    if not stages:
        return entries.groupBy("receiver").applyInArrow(
            lambda runs: _CountTable(runs).answers(), _RESPONSES_SCHEMA
        )

    def aggregate_and_forward(runs: pa.Table) -> pa.Table:
        table = _CountTable(runs)
        return stages[0].send(runs["receiver"][0].as_py(), table.ngrams, table.counts)

    grouped = entries.repartition(
        get_target_parallelism(entries.sparkSession), "receiver"
    ).groupBy("receiver")
    responses = _joined(
        grouped.applyInArrow(aggregate_and_forward, _ENTRIES_SCHEMA), stages[1:]
    ).groupBy("sender")
    return grouped.cogroup(responses).applyInArrow(
        lambda runs, totals: _CountTable(runs).answers(_merge_response_counts(totals)),
        _RESPONSES_SCHEMA,
    )


class _CountTable:
    """The distinct ``ngrams`` in a group of runs, with ``counts`` summed over the runs that have non-null counts."""

    def __init__(self, entries: pa.Table):
        self._entries = entries
        runs = [np.cumsum(_decompress(deltas.as_py())) for deltas in entries["ngrams"]]
        ngrams, sort_indices = sort_hashes(np.concatenate(runs))
        is_first = mark_run_starts(ngrams)
        row_indices = np.empty_like(sort_indices)
        row_indices[sort_indices] = np.cumsum(is_first) - 1
        self._rows = list(
            Ragged(row_indices, lengths_to_offsets([len(run) for run in runs])).rows()
        )
        self.ngrams = ngrams[is_first]
        self.counts = np.zeros_like(self.ngrams)
        for row_indices, counts in zip(self._rows, entries["counts"].to_pylist()):
            if counts is not None:
                np.add.at(self.counts, row_indices, _decompress(counts))

    def answers(self, totals: np.ndarray | None = None) -> pa.Table:
        """Join each run with a non-null sender to this table's counts, or to per-n-gram ``totals`` if given."""
        totals, has_sender = self.counts if totals is None else totals, self._entries[
            "sender"
        ].is_valid()
        counts = [
            _compress(totals[idx])
            for idx, is_request in zip(self._rows, has_sender.to_pylist())
            if is_request
        ]
        routing_keys = self._entries.select(["receiver", "sender"]).filter(has_sender)
        return routing_keys.append_column("counts", pa.array(counts, pa.binary()))


def _merge_response_counts(responses: pa.Table) -> np.ndarray:
    """Concatenate the counts returned to one sender, in the order it sent its n-grams."""
    return np.concatenate(
        [
            _decompress(run)
            for run in responses.sort_by("receiver")["counts"].to_pylist()
        ]
    )


def _build_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Serialize documents into compressed Arrow batches, sorting first so task retries produce the same blocks."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 3), use_threads=False
        )
        for batch_idx, batch in enumerate(rebatch_by_text_size(batches, block_bytes)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            documents = sink.getvalue().to_pybytes()
            block_id = (
                xxhash.xxh3_64_intdigest(
                    documents, seed=TaskContext.get().partitionId() << 32 | batch_idx
                )
                >> 1
            )
            yield pa.record_batch({"block": [block_id], "documents": [documents]})

    return (
        repartition_if_small(texts)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(serialize_blocks, "block bigint, documents binary")
    )


def _extract_ngrams(
    documents: bytes, order: int
) -> tuple[pa.Array, Ragged, list[np.ndarray], np.ndarray]:
    """Return a block's document ids, word hashes, per-order masks of n-gram end positions, and n-gram hashes."""
    batch = pa.ipc.open_stream(documents).read_next_batch()
    words = hash_words(batch["text"])
    positions = words.places
    end_masks = [positions >= context_length for context_length in range(order)]
    hashes = np.concatenate(
        [hashes[mask] for hashes, mask in zip(hash_ngrams(words, order), end_masks)]
    )
    return batch["doc_id"], words, end_masks, hashes


def _explode_blocks(
    batches: Iterator[pa.RecordBatch], order: int, hop: _ShuffleStage
) -> Iterator[pa.RecordBatch]:
    for block_id, documents in (
        row for batch in batches for row in zip(batch["block"], batch["documents"])
    ):
        _, words, _, hashes = _extract_ngrams(documents.as_py(), order)
        ngrams, counts = np.unique(hashes, return_counts=True)
        entries = hop.send(
            block_id.as_py(),
            np.append(_EMPTY_NGRAM, ngrams),
            np.append(len(words.values), counts),
        )
        yield from entries.to_batches()


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    order: int,
    backoff: float,
    leave_one_out: bool,
) -> pa.Table:
    if block.num_rows != 1 or not responses.num_rows:
        raise RuntimeError("The documents changed while they were being scored")
    doc_ids, words, end_masks, hashes = _extract_ngrams(
        block["documents"][0].as_py(), order
    )
    doc_indices = words.owners.astype(np.int32)
    totals = _merge_response_counts(responses)
    ngrams, sort_indices = sort_hashes(hashes)
    sorted_counts = totals[np.cumsum(mark_run_starts(ngrams))].astype(float)
    if leave_one_out:
        first_in_doc = mark_run_starts(
            ngrams,
            np.concatenate([doc_indices[mask] for mask in end_masks])[sort_indices],
        )
        doc_counts = np.diff(np.flatnonzero(first_in_doc), append=len(ngrams))
        sorted_counts -= np.repeat(doc_counts, doc_counts)
    counts = np.empty_like(sorted_counts)
    counts[sort_indices] = sorted_counts

    context_counts = (
        np.full(len(doc_indices), float(totals[0]))
        - leave_one_out * words.lengths[doc_indices]
    )
    scores, seen_masks = 1 / (context_counts + 1), []
    for mask, order_counts in zip(
        end_masks,
        Ragged(counts, lengths_to_offsets([m.sum() for m in end_masks])).rows(),
    ):
        ngram_counts = np.zeros(len(doc_indices))
        ngram_counts[mask] = order_counts
        np.multiply(scores, backoff, out=scores, where=mask)
        seen_masks.append(ngram_counts > 0)
        np.divide(ngram_counts, context_counts, out=scores, where=seen_masks[-1])
        context_counts = np.roll(ngram_counts, 1)

    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": words.lengths,
            "n_unknown": np.bincount(
                doc_indices[~seen_masks[0]], minlength=len(doc_ids)
            ),
            "n_full_order": np.bincount(
                doc_indices[seen_masks[-1]], minlength=len(doc_ids)
            ),
            "log10_score": np.bincount(
                doc_indices, np.log10(scores), len(doc_ids)
            ).astype(float),
        }
    )


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers, lowest byte plane first. The high bytes are nearly all zero."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.copy()
    stream = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    parts = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*parts, stream.flush()])


def _decompress(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(8, -1)
    return planes.T.copy().view("<u8").ravel()
