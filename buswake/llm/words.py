"""Tokenize batches of texts and encode their words and word n-grams as integers."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from buswake.llm.ragged import SLICE_BYTES, Ragged

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_id_and_text(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the columns that text operators need, cast to the expected types. Null text becomes an empty string."""
    return docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id",
        "coalesce(CAST(text AS string), '') AS text",
        *extra_exprs
    )


def map_texts(texts: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``mapInArrow`` after capping the session's Arrow batch size at `SLICE_BYTES`, unless already configured.

    Otherwise, Spark's default batch of 10,000 documents would be held in several off-heap buffers.
    """
    conf = texts.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES)
    return texts.mapInArrow(func, schema)


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split texts on ASCII whitespace and return the vocabulary and each text's indices into it.

    Dictionary encoding lets expensive per-word operations run once per distinct word.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = Ragged(encoded.indices.to_numpy(), word_lists.offsets.to_numpy())
    return encoded.dictionary, word_ids.where(
        word_ids.values != pc.index(encoded.dictionary, "").as_py()
    )


def hash_words(texts: pa.Array) -> Ragged:
    """Return a 64-bit hash of each word after ASCII lowercasing."""
    vocabulary, word_ids = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    return Ragged(hashes[word_ids.values], word_ids.offsets)


def hash_ngrams(words: Ragged, order: int) -> Iterator[np.ndarray]:
    """For n from 1 to ``order``, yield hashes of the n-grams ending at each word, truncated at the start of a text."""
    text_starts = words.offsets[:-1][words.lengths > 0]
    hashes = np.zeros(len(words.values), np.uint64)
    for _ in range(order):
        context = np.roll(hashes, 1)
        context[text_starts] = 0
        hashes = mix64(context + words.values)
        yield hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def assign_hash_ranges(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Assign each hash to one of ``num_ranges`` equal-width ranges. The mapping preserves sort order."""
    shift = np.uint64(32)
    return ((hashes >> shift) * np.uint64(num_ranges) >> shift).astype(np.int64)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort hashes in ascending order and return them with their original indices.

    Sorting values is several times faster than argsort, so the indices are packed into the low bits. A second,
    cheap sort of the nearly sorted result fixes the few hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    indices = hashes & ~index_mask
    indices |= np.arange(len(hashes), dtype=np.uint64)
    indices.sort()
    indices = (indices & index_mask).view(np.int64)
    nearly_sorted = hashes[indices]
    final_order = np.argsort(nearly_sorted, kind="stable")
    return nearly_sorted[final_order], indices[final_order]
