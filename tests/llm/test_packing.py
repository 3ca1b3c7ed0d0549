import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from buswake.llm import packing
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    token_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def brute_force_best_fit(lengths, capacity):
    """Return the sorted sequence lengths from best-fit decreasing, checking every sequence for each piece."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            index
            for index, num_tokens in enumerate(sequence_lengths)
            if num_tokens + length <= capacity
        ]
        if candidates:
            sequence_lengths[
                max(candidates, key=sequence_lengths.__getitem__)
            ] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def get_sequence_lengths(placements):
    """Return sorted sequence lengths from ``(sequence_id, offset, length)`` tuples, asserting there are no gaps."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_plan_matches_sequential_best_fit(capacity):
    rng = random.Random(capacity)
    for _ in range(60):
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=rng.randint(1, 30)),
            k=rng.randint(0, 200),
        )
        placements = [
            (
                first_sequence + n // per_sequence,
                offset + n % per_sequence * length,
                length,
            )
            for length, _, num_pieces, per_sequence, first_sequence, offset in packing.plan_packing(
                Counter(lengths), capacity
            )
            for n in range(num_pieces)
        ]
        assert get_sequence_lengths(placements) == brute_force_best_fit(
            lengths, capacity
        )


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**9) for length in range(1, 2049)}
    plan = packing.plan_packing(histogram, 2048)
    assert len(plan) < 20_000 and sum(run.pieces for run in plan) == sum(
        histogram.values()
    )


def test_splits_only_oversized_documents_and_preserves_tokens_in_sequences(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (9, "a " * 63),
        (10, "a " * 64),
        *[(100 + n, generate_text(n, n % 17)) for n in range(200)],
    ]
    expected = [
        (
            doc_id,
            start // 64,
            start,
            len(ids[start : start + 64]),
            np.array(ids[start : start + 64], "<u4").tobytes(),
        )
        for (doc_id, _), ids in zip(rows, token_ids([text for _, text in rows], 0))
        for start in range(0, len(ids), 64)
    ]
    packed_df = packing.pack_best_fit(
        packing.tokenize_into_pieces(documents(spark, rows), capacity=64), capacity=64
    )
    pieces = collect_rows(packed_df)
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert get_sequence_lengths(
        [(*piece[5:], piece[3]) for piece in pieces]
    ) == brute_force_best_fit([piece[3] for piece in expected], 64)
    sequences = dict(
        collect_rows(
            packing.assemble_sequences(packed_df).select("sequence_id", "token_ids")
        )
    )
    assert all(
        sequences[sequence_id][4 * offset :].startswith(ids)
        for *_, ids, sequence_id, offset in pieces
    )


def test_leaves_invalid_lengths_unassigned_and_preserves_other_columns(spark):
    pieces_df = with_conflicting_columns(
        make_df(
            spark, PIECE_SCHEMA, [(1, 0, None), (2, 0, 0), (3, 0, 9), (None, None, 8)]
        )
    )
    packed_df = packing.pack_best_fit(
        pieces_df.selectExpr("*", "-1 AS offset"), capacity=8
    )
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    expected = [(None, None, None), (0, None, None), (9, None, None), (8, 0, 0)]
    assert_same_rows(packed_df.select("length", "sequence_id", "offset"), expected)
