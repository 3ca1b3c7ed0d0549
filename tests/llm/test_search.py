import math

import numpy as np
import pytest

from buswake.llm import search
from buswake.llm.ragged import Ragged
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows


def vectors(spark, rows):
    return search.quantize(
        with_conflicting_columns(
            spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
        )
    )


def generate_random_walks(count, dimensions=50):
    return np.random.default_rng(1).integers(-9, 10, (count, dimensions)).cumsum(axis=1)


@pytest.mark.parametrize("by_distance", [False, True])
def test_top_k_matches_brute_force_across_tiles(spark, by_distance):
    matrix = generate_random_walks(900)
    matrix[::3] = matrix[0]
    vectors_df = vectors(spark, list(enumerate((matrix / 256).tolist())))
    expected = []
    for query_id in range(0, 900, 5):
        scores = (
            -((matrix - matrix[query_id]) ** 2).sum(axis=1)
            if by_distance
            else matrix @ matrix[query_id]
        )
        top_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:7]
        expected += [
            (query_id, rank, vec_id, int(scores[vec_id]))
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert_same_rows(
        search.find_top_k(
            vectors_df.where("vec_id % 5 = 0"),
            vectors_df,
            7,
            by_distance,
            block_vectors=100,
        ),
        expected,
    )


def test_distance_bounds_prune_most_pairs_without_false_negatives():
    matrix = generate_random_walks(400)
    block = search.Block.of(
        np.arange(400), Ragged(matrix.ravel(), np.arange(401) * 50), 50
    )
    distances = ((matrix[:, None] - matrix) ** 2).sum(axis=2)
    assert search.compute_candidate_mask(block, block, distances).sum() == 400 * 399
    assert (
        search.compute_candidate_mask(block, block, np.sort(distances)[:, [5]]).mean()
        < 0.03
    )


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan]),
        (13, [-math.inf]),
        (14, [1e30]),
        (None, [1.0]),
    ]
    vectors_df = vectors(
        spark,
        [
            (0, [1.0, -0.001]),
            (1, []),
            (2, [0.5]),
            (2, [0.5]),
            (3, [0.0, 2.0, 9.0]),
            *invalid_rows,
        ],
    )
    top_k_df = search.find_top_k(vectors_df.where("vec_id = 0"), vectors_df)
    assert_same_rows(top_k_df, [(0, 1, 2, 256 * 128), (0, 2, 1, 0), (0, 3, 3, -512)])
    assert (
        search.find_top_k(vectors_df, vectors_df.limit(0)).isEmpty()
        and search.find_top_k(vectors_df.limit(0), vectors_df).isEmpty()
    )
