"""Shingle sets and MinHash LSH buckets, using one-permutation hashing with optimal densification.

Each shingle is hashed once for the whole signature (Li et al., 2012): the hash range is split into bins and
each bin keeps its minimum. An empty bin copies a filled bin chosen by its own random probe sequence
(Shrivastava, 2017), so the probability that two sets collide in a bin equals their Jaccard similarity.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from buswake.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    mark_run_starts,
    rebatch_by_text_size,
)
from buswake.llm.words import (
    assign_hash_ranges,
    hash_words,
    map_texts,
    mix64,
    hash_ngrams,
)


def build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``doc_id`` with the 64-bit hashes of its distinct ``shingles``."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            hashes, offsets = shingles(batch["text"], shingle_words)
            shingle_sets = Ragged(hashes.view(np.int64), offsets)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": shingle_sets.to_lists()}
            )

    return map_texts(texts, compute_shingles, "doc_id bigint, shingles array<bigint>")


def sketches(
    texts: DataFrame, shingle_words: int, bands: int, band_rows: int
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, ``set_digest`` and ``buckets`` (one per band, empty if no words)."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingle_sets = shingles(batch["text"], shingle_words)
            non_empty_sets = Ragged(
                shingle_sets.values, np.unique(shingle_sets.offsets)
            )
            buckets = _hash_bands(
                compute_signatures(non_empty_sets, bands * band_rows), bands
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_sets.lengths,
                    "set_digest": [
                        xxhash.xxh3_128_digest(row) for row in shingle_sets.rows()
                    ],
                    "buckets": Ragged(
                        buckets.ravel(),
                        lengths_to_offsets((shingle_sets.lengths > 0) * bands),
                    ).to_lists(),
                }
            )

    return map_texts(
        texts,
        compute_sketches,
        "doc_id bigint, n_shingles bigint, set_digest binary, buckets array<bigint>",
    )


def shingles(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's sorted, distinct shingle hashes. A text of 1 to ``shingle_words`` words is one shingle."""
    words = hash_words(texts)
    *_, hashes = hash_ngrams(words, shingle_words)
    first_shingle_end = np.repeat(
        np.minimum(words.lengths, shingle_words) - 1, words.lengths
    )
    shingle_hashes = Ragged(hashes, words.offsets).where(
        words.places >= first_shingle_end
    )
    for row in shingle_hashes.rows():
        row.sort()
    return shingle_hashes.where(
        mark_run_starts(shingle_hashes.values, shingle_hashes.owners)
    )


def compute_signatures(shingle_sets: Ragged, n_bins: int) -> np.ndarray:
    """Compute a MinHash signature of ``n_bins`` values per set. Each set must be sorted and non-empty."""
    set_indices = shingle_sets.owners
    bin_indices = assign_hash_ranges(shingle_sets.values, n_bins)
    is_bin_min = mark_run_starts(set_indices, bin_indices)
    signatures = np.zeros((len(shingle_sets.lengths), n_bins), np.uint64)
    is_filled = np.zeros(signatures.shape, bool)
    signatures[set_indices[is_bin_min], bin_indices[is_bin_min]] = shingle_sets.values[
        is_bin_min
    ]
    is_filled[set_indices[is_bin_min], bin_indices[is_bin_min]] = True

    rows, empty_bins = np.nonzero(~is_filled)
    for attempt in count():
        if not len(rows):
            return signatures
        probed_bins = assign_hash_ranges(
            mix64(np.arange(attempt * n_bins, (attempt + 1) * n_bins, dtype=np.uint64)),
            n_bins,
        )[empty_bins]
        hit = is_filled[rows, probed_bins]
        signatures[rows[hit], empty_bins[hit]] = signatures[rows[hit], probed_bins[hit]]
        rows, empty_bins = rows[~hit], empty_bins[~hit]


def _hash_bands(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each band's index and signature values into an LSH bucket id."""
    buckets = mix64(np.arange(bands, dtype=np.uint64))
    for start in range(0, signatures.shape[1], bands):
        buckets = mix64(buckets + signatures[:, start : start + bands])
    return buckets.view(np.int64)
