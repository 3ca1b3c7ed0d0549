import math
from collections import Counter

import numpy as np
import pytest

from buswake.llm.language_model import score_documents
from buswake.llm.words import sort_hashes
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_same_rows, collect_rows

CORPUS = [
    *EDGE_CASE_DOCUMENTS,
    *[(100 + n, generate_text(n, n % 40, vocabulary=12)) for n in range(300)],
]


def split_words(text):
    return (text or "").encode().lower().split()


def ngrams(text, order):
    words = split_words(text)
    return Counter(
        tuple(words[end - n : end])
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def compute_expected_row(doc_id, text, counts, order):
    def score_ngram(gram):
        if not gram:
            return 1 / (counts[()] + 1)
        return (
            counts[gram] / counts[gram[:-1]]
            if counts[gram]
            else 0.4 * score_ngram(gram[1:])
        )

    words = split_words(text)
    grams = [
        tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
    ]
    log_score = float(sum(math.log10(score_ngram(gram)) for gram in grams))
    oov_count = sum(not counts[gram[-1:]] for gram in grams)
    full_order_matches = sum(len(gram) == order and counts[gram] > 0 for gram in grams)
    return (
        doc_id,
        len(words),
        oov_count,
        full_order_matches,
        log_score,
        10 ** (-log_score / len(words)) if words else None,
    )


def test_score_matches_hand_computed_example(spark):
    scores = score_documents(
        documents(spark, [(1, "A b c x")]), documents(spark, [(9, "a b d b c")])
    )
    (row,) = collect_rows(scores)
    a, b, c, x = 1 / 5, 1 / 1, 0.4 * 1 / 2, 0.4**3 / 6
    assert row[:5] == (1, 4, 1, 0, pytest.approx(math.log10(a * b * c * x)))


@pytest.mark.parametrize(("order", "fan_out"), [(1, 100), (4, 100), (3, 3)])
def test_leave_one_out_scores_match_reference_across_blocks_partitions_and_fan_outs(
    spark, order, fan_out
):
    corpus_counts = sum(
        (ngrams(text, order) for _, text in reversed(CORPUS)), Counter()
    )
    expected = []
    for doc_id, text in CORPUS:
        leave_one_out_counts = Counter(
            {
                gram: corpus_counts[gram] - count
                for gram, count in ngrams(text, order).items()
            }
        )
        expected.append(compute_expected_row(doc_id, text, leave_one_out_counts, order))
    scores = score_documents(
        documents(spark, CORPUS), order=order, block_bytes=9000, fan_out=fan_out
    )
    assert_same_rows(scores, expected)


@pytest.mark.parametrize("training", [CORPUS[100:], []])
def test_scores_against_separate_training_corpus(spark, training):
    counts = sum((ngrams(text, 3) for _, text in training), Counter())
    scores = score_documents(
        documents(spark, CORPUS[:100]),
        documents(spark, training),
        block_bytes=9000,
        fan_out=8,
    )
    assert_same_rows(
        scores, [compute_expected_row(*row, counts, 3) for row in CORPUS[:100]]
    )


def test_handles_corpus_without_words(spark):
    assert collect_rows(score_documents(documents(spark, [(1, None)]))) == [
        (1, 0, 0, 0, 0.0, None)
    ]


def test_sorts_hashes_that_differ_only_in_low_bits():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 8, 5000, np.uint64) << np.uint64(61) | rng.integers(
        0, 50, 5000, np.uint64
    )
    sorted_hashes, indices = sort_hashes(hashes)
    assert np.array_equal(
        indices, np.argsort(hashes, kind="stable")
    ) and np.array_equal(sorted_hashes, hashes[indices])
