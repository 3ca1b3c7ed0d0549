"""Encode texts as token ids, without truncation, using a tokenizer file from the ``tokenizers`` library."""

import os
import string
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from buswake.llm.ragged import Ragged
from buswake.llm.words import split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Columns named ``token_ids`` are binary and hold little-endian unsigned 32-bit integers.
TOKEN = np.dtype("<u4")

# Each worker's word-to-ids cache stops growing once it reaches this size.
_CACHE_BYTES = 32 << 20

# A "plain" word consists of these letters, optionally followed by these punctuation marks.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_MARKS = '!"#$%&()*+,-./:;=>?@[\\]^_`{|}~'

_WORDS_PER_CALL = 256
_PROBE = " ".join(
    [
        " It's 42,\tsaid  <|endoftext|> Zoë.\r\n(Twice)\x0b\x0cso",
        _LETTERS + _MARKS,
        *(f"Ab{mark}" for mark in _MARKS),
    ]
)


class TextEncoder:
    """Produces exactly the same ids as the tokenizer, without its automatically added special tokens.

    Word-level tokenizers, which ignore case, drop whitespace and encode letters separately from trailing
    punctuation, use a fast path: only words missing from the worker's cache are tokenized, and plain words go
    directly to the model. This is over 10x faster than encoding full texts, the fallback for other tokenizers.

    ``tokenizer_file`` defaults to `DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR`` and only needs to exist on the driver.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str | None = None):
        tokenizer = Tokenizer.from_file(
            tokenizer_file
            or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        # Each worker keeps its own copy of a broadcast value across tasks, so it can serve as a per-worker cache.
        empty_cache = {
            "words": pa.array([], pa.string()),
            "ids": pa.array([], pa.binary()),
        }
        self._cache = spark.sparkContext.broadcast(empty_cache)
        self._by_word = self._set_up_word_level(tokenizer)

    def encode(self, texts: pa.Array, eos_id: int) -> Ragged:
        """Return the token ids of each text with ``eos_id`` appended."""
        ids = (
            self._encode_by_word(texts)
            if self._by_word
            else Ragged.from_binary(self._encode_whole(texts), TOKEN)
        )
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], eos_id),
            ids.offsets + np.arange(len(ids.offsets)),
        )

    def _set_up_word_level(self, tokenizer: Tokenizer) -> bool:
        """Build the letter normalization and end-of-word tables for the fast path.

        Returns True if the tokenizer supports the fast path and both paths encode the probe text identically.
        """
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        has_ambiguous_tokens = any(
            not token.strip(_LETTERS + _MARKS) or token.split() != [token]
            for token in added_tokens
        )
        if has_ambiguous_tokens or not (
            suffix and tokenizer.normalizer and tokenizer.pre_tokenizer
        ):
            return False
        pieces = (
            tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(c)
            )
            for c in _LETTERS
        )
        self._spelling = {
            ord(letter): "".join(text for text, _ in piece)
            for letter, piece in zip(_LETTERS, pieces)
        }
        self._ends_word = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
        ] = True
        probe = pa.array([_PROBE])
        return self._encode_by_word(probe).to_binary() == self._encode_whole(probe)

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        words, codes = split_words(texts.cast(pa.string()))
        letters = pc.ascii_rtrim(words, _MARKS)
        punctuation = pc.utf8_ltrim(words, _LETTERS)
        is_plain = pc.equal(
            pc.add(pc.binary_length(letters), pc.binary_length(punctuation)),
            pc.binary_length(words),
        )
        word_parts = pa.concat_arrays(
            [
                pc.if_else(is_plain, pc.utf8_lower(letters), words),
                pc.if_else(is_plain, punctuation, ""),
            ]
        )
        distinct_parts = word_parts.dictionary_encode()
        ids = self._look_up(distinct_parts.dictionary).take(distinct_parts.indices)
        ids_by_word = pc.binary_join_element_wise(
            ids[: len(words)], ids[len(words) :], b""
        )
        ordered_ids = Ragged.from_binary(ids_by_word.take(codes.values), TOKEN)
        return Ragged(ordered_ids.values, ordered_ids.offsets[codes.offsets])

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, encoding only the cache misses."""
        cache = self._cache.value
        matches = pc.index_in(cache["words"], words)
        cache_hits = matches.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[cache_hits] = False
        is_alpha = np.asarray(
            pc.and_(
                pc.equal(pc.utf8_ltrim(words, _LETTERS), ""), pc.not_equal(words, "")
            )
        )
        alpha_misses = np.flatnonzero(is_miss & is_alpha)
        other_misses = np.flatnonzero(is_miss & ~is_alpha)
        new_ids = [
            self._encode_letters(words.take(alpha_misses)),
            self._encode_whole(words.take(other_misses)),
        ]
        ids = pa.concat_arrays([cache["ids"].filter(matches.is_valid()), *new_ids])
        if cache["words"].nbytes + cache["ids"].nbytes < _CACHE_BYTES:
            cache["words"] = pa.concat_arrays(
                [cache["words"], words.take(alpha_misses), words.take(other_misses)]
            )
            cache["ids"] = pa.concat_arrays([cache["ids"], *new_ids])
        return ids.take(
            np.argsort(np.concatenate([cache_hits, alpha_misses, other_misses]))
        )

    def _encode_letters(self, words: pa.Array) -> pa.Array:
        normalized_words = (
            " ".join(words.to_numpy(zero_copy_only=False))
            .translate(self._spelling)
            .split()
        )
        model = Tokenizer(self._tokenizer.value.model)
        batches = batched(normalized_words, _WORDS_PER_CALL)
        encodings = (
            model.encode_batch_fast([batch], is_pretokenized=True) for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in encodings), TOKEN
        )
        return Ragged(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        ).to_binary()

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.value.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, TOKEN).tobytes() for encoding in encodings],
            pa.binary(),
        )
