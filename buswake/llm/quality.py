"""Document quality classifier that combines a text score with host and path priors.

The text score comes from a logistic regression over style features (symbols, capitalization, repetition) and
a lexicon of low-quality terms learned from the labels. `buswake.llm.site_priors` then adjusts that score
using the other documents on the same host and path.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    desc,
    lit,
    log,
    try_divide,
    xxhash64,
)

from buswake.llm.ragged import Ragged, mark_run_starts, rebatch_by_text_size
from buswake.llm.site_priors import with_site_posteriors
from buswake.llm.words import select_id_and_text, map_texts, hash_ngrams, split_words
from buswake.operators.joins import lookup_table, with_join_hint
from buswake.session import repartition_if_small, stage_to_parquet

MAX_TRAINING_ROWS = 20_000

# A lexicon term needs this fraction of its documents to be bad, and a log-likelihood ratio unlikely to arise by chance.
_LEXICON_BAD_SHARE = 0.8
_LEXICON_LOG_LIKELIHOOD = 9.0
_LEXICON_TERMS = 10_000

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Word types whose ratios are style features: contains symbols, has no letters, contains digits, ends a sentence.
_WORD_TYPE_PATTERNS = (r"[^\pL\pN.,'-]", r"^\PL+$", r"\pN", r"[.?]$")

_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class TextModel:
    """A lexicon of low-quality terms and one weight per feature from `extract_text_features`."""

    lexicon: tuple[str, ...]
    weights: tuple[float, ...]


def fit_text_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> TextModel:
    """Fit the model on a hash-based sample of up to ``max_training_rows`` ``labels`` (``doc_id``, boolean ``good``).

    Null labels and labels with no matching document are ignored. Texts are deduplicated, and conflicting
    labels resolve to bad. With no labels, the model predicts 0.5 for every text.
    """
    deduped_labels = (
        labels.where("good IS NOT NULL")
        .groupBy("doc_id")
        .agg(bool_and("good").alias("good"))
    )
    # Pre-filter so that tasks do not each send a full top-N to the single task that applies the limit.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    prefiltered = deduped_labels.where(
        sample_key * deduped_labels.count() <= 2 * max_training_rows
    )
    sampled_labels = with_join_hint(
        prefiltered.orderBy(sample_key).limit(max_training_rows), max_training_rows
    )
    labelled = (
        select_id_and_text(docs)
        .join(sampled_labels, "doc_id")
        .groupBy("text")
        .agg(bool_and("good").alias("good"))
    )
    training_df = repartition_if_small(stage_to_parquet(labelled, "training"))
    lexicon = _learn_lexicon(training_df)

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield pa.record_batch(
                {
                    "good": batch["good"],
                    "features": list(extract_text_features(batch["text"], lexicon)),
                }
            )

    rows = sorted(
        map_texts(
            training_df, featurize_batches, "good boolean, features array<double>"
        ).collect()
    )
    num_features = extract_text_features(pa.array([""]), ()).shape[1]
    features = np.array([row.features for row in rows]).reshape(-1, num_features)
    return TextModel(
        lexicon,
        tuple(
            _fit_logistic(
                features, np.array([row.good for row in rows], float)
            ).tolist()
        ),
    )


def classify(
    docs: DataFrame,
    model: TextModel,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Score every document, given expressions for its ``host`` and its ``path`` within that host.

    Returns ``doc_id`` and four probabilities of being good: ``text_score`` from the text alone, ``host_posterior``
    and ``path_posterior`` from the site's other documents, and the combined ``score``. ``kept`` is true when
    ``score >= threshold``. Null or blank texts score 0. A null host or path is treated as a regular grouping
    key. Every row is scored and counted, even with a null or duplicate id. Other columns are ignored, and
    empty input returns no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            logits = extract_text_features(batch["text"], model.lexicon) @ np.array(
                model.weights
            )
            has_words = (
                pc.binary_length(pc.ascii_trim_whitespace(batch["text"])).to_numpy() > 0
            )
            yield batch.drop_columns("text").append_column(
                "text_score", pa.array(_sigmoid(logits) * has_words)
            )

    docs_with_site = docs.select("doc_id", "text", host, path).toDF(
        "doc_id", "text", "host", "path"
    )
    texts = repartition_if_small(
        select_id_and_text(
            docs_with_site, "CAST(host AS string)", "CAST(path AS string)"
        )
    )
    scored = stage_to_parquet(
        map_texts(
            texts,
            score_batches,
            "doc_id bigint, host string, path string, text_score double",
        ),
        "scores",
    )
    return with_site_posteriors(scored).select(
        "doc_id",
        "text_score",
        "host_posterior",
        "path_posterior",
        "score",
        (col("score") >= threshold).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, model: TextModel, host: Column | str, path: Column | str, **options
) -> DataFrame:
    """Drop every row whose id `classify` rejects, preserving all columns. Rows with a null id are kept."""
    rejected = lookup_table(
        classify(docs, model, host, path, **options).where("NOT kept").select("doc_id")
    )
    return docs.join(rejected, docs["doc_id"] == rejected["doc_id"], "left_anti")


def extract_text_features(texts: pa.Array, lexicon: tuple[str, ...]) -> np.ndarray:
    """Return one feature row per text: intercept, log word count, word-type and repetition ratios, lexicon matches."""
    vocabulary, codes = split_words(texts)
    text_indices = codes.owners
    word_counts = np.maximum(codes.lengths, 1)

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[mask], minlength=len(texts)) / word_counts

    def expand_to_words(vocab_values: pa.Array) -> np.ndarray:
        return vocab_values.to_numpy(zero_copy_only=False)[codes.values]

    type_masks = [
        pc.match_substring_regex(vocabulary, pattern) for pattern in _WORD_TYPE_PATTERNS
    ]
    type_masks += [pc.utf8_is_upper(vocabulary), pc.utf8_is_title(vocabulary)]
    ratios = [word_ratio(expand_to_words(mask)) for mask in type_masks] + [
        word_ratio(~mark_run_starts(codes.values, text_indices))
    ]
    *_, trigrams = hash_ngrams(Ragged(codes.values.astype(np.uint64), codes.offsets), 3)
    for values in (codes.values, trigrams):
        ratios.append(
            (
                codes.lengths
                - np.bincount(
                    _distinct_pairs(text_indices, values)[0], minlength=len(texts)
                )
            )
            / word_counts
        )

    term_ids = expand_to_words(
        pc.index_in(
            _normalize_terms(vocabulary), pa.array(lexicon, vocabulary.type)
        ).fill_null(-1)
    )
    in_lexicon = term_ids >= 0
    distinct_matches = np.bincount(
        _distinct_pairs(text_indices[in_lexicon], term_ids[in_lexicon])[0],
        minlength=len(texts),
    )
    lexicon_features = [
        distinct_matches > 0,
        distinct_matches > 1,
        np.log1p(distinct_matches),
        np.log1p(1000 * word_ratio(in_lexicon)),
    ]
    return np.column_stack(
        [
            np.ones(len(texts)),
            np.log10(word_counts),
            *(4 * np.array(ratios)),
            *lexicon_features,
        ]
    )


def _normalize_terms(vocabulary: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.ascii_trim(vocabulary, _PUNCTUATION))


def _distinct_pairs(
    text_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, low 32 bits of value) pairs."""
    pairs = np.sort(text_indices << 32 | values.astype(np.uint32))
    return np.divmod(pairs[mark_run_starts(pairs)], 1 << 32)


def _learn_lexicon(training_df: DataFrame) -> tuple[str, ...]:
    """Return the terms that are strongly overrepresented in bad documents relative to the base rate."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            vocabulary, codes = split_words(batch["text"])
            terms = _normalize_terms(vocabulary).dictionary_encode()
            text_indices, term_ids = _distinct_pairs(
                codes.owners, terms.indices.to_numpy()[codes.values]
            )
            is_good = batch["good"].to_numpy(zero_copy_only=False)[text_indices]
            num_terms = len(terms.dictionary)
            counts = {
                "good": np.bincount(term_ids[is_good], minlength=num_terms),
                "bad": np.bincount(term_ids[~is_good], minlength=num_terms),
            }
            yield pa.record_batch({"term": terms.dictionary, **counts})

    base_rate = training_df.selectExpr(
        "(count_if(NOT good) + 1) / (count(*) + 2)"
    ).first()[0]
    num_bad, num_good = F.sum("bad"), F.sum("good")
    bad_rate = try_divide(num_bad, num_bad + num_good)
    log_likelihood_ratio = num_bad * log(bad_rate / base_rate) + coalesce(
        num_good * log((1 - bad_rate) / (1 - base_rate)), lit(0)
    )
    ranked_terms = (
        map_texts(training_df, count_terms, "term string, good bigint, bad bigint")
        .where("term != ''")
        .groupBy("term")
        .agg(bad_rate.alias("share"), log_likelihood_ratio.alias("likelihood"))
        .where(
            (col("share") >= max(base_rate, _LEXICON_BAD_SHARE))
            & (col("likelihood") >= _LEXICON_LOG_LIKELIHOOD)
        )
        .orderBy(desc("likelihood"), "term")
    )
    return tuple(row.term for row in ranked_terms.take(_LEXICON_TERMS))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized (ridge) logistic regression using Newton's method."""
    weights = np.zeros(features.shape[1])
    penalty = _RIDGE_PENALTY * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(features @ weights)
        hessian = (features.T * (predicted * (1 - predicted))) @ features + penalty
        weights += np.linalg.solve(
            hessian, features.T @ (labels - predicted) - penalty @ weights
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
