import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from buswake.llm import minhash
from buswake.llm.components import find_connected_components
from buswake.llm.near_duplicates import find_near_duplicates
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_same_rows, make_df


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
    } - {()}


def brute_force_near_duplicates(rows, shingle_size):
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    cluster_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (a, set_a), (b, set_b) in combinations(shingle_sets, 2):
        if (
            None not in (a, b)
            and set_a
            and 100 * len(set_a & set_b)
            >= 80 * (len(set_a) + len(set_b) - len(set_a & set_b))
        ):
            low, high = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = {
                node: low if cluster_id == high else cluster_id
                for node, cluster_id in cluster_ids.items()
            }
    return [
        (doc_id, len(shingle_set), cluster_ids[doc_id], cluster_ids[doc_id] == doc_id)
        for doc_id, shingle_set in shingle_sets
    ]


def apply_random_edits(text, rng, num_edits, spare_words=10**6):
    words = text.split()
    for index in rng.sample(range(0, len(words), 6), num_edits):
        words[index] = f"x{rng.randrange(spare_words)}"
    return " ".join(words)


@pytest.mark.parametrize(("words", "shared"), [(3, 2), (40, 30), (2000, 1000)])
def test_minhash_signatures_estimate_jaccard_similarity(words, shared):
    texts = [
        " ".join(f"{n}-{k}" for k in range(start, start + words))
        for n in range(300)
        for start in (0, words - shared)
    ]
    signatures = minhash.compute_signatures(minhash.shingles(pa.array(texts), 1), 160)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        shared / (2 * words - shared), abs=0.015
    )


def test_handles_edge_cases_threshold_boundary_and_transitive_matches(spark):
    chain = [(50 + n, " ".join(f"c{k}" for k in range(n, n + 10))) for n in range(12)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *chain,
        (20, "ONE\n"),
        (21, ""),
        (22, "é b"),
        (23, "É b"),
        (24, generate_text(1, 29_000)),
    ]
    rows += [
        (30, "a b c d e f"),
        (31, "a b c d e"),
        (32, "a b c d"),
        *[(100 + n, "no id") for n in range(300)],
    ]
    expected = brute_force_near_duplicates(rows, 2)
    assert {
        (31, 4, 30, False),
        (32, 3, 32, True),
        (61, 9, 50, False),
        (20, 1, 3, False),
    } <= set(expected)
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), shingle_words=2), expected
    )


def test_finds_pairs_missed_by_bucket_representatives_across_tiles(spark):
    """Variants of one text share LSH buckets, but most are near-duplicates of few or no other variants."""
    rng, text = random.Random(4), generate_text(2, 70)
    rows = [
        (n, apply_random_edits(text, rng, rng.choice([2, 3]), spare_words=2))
        for n in range(250)
    ]
    rows += [(300 + n, apply_random_edits(text, rng, 4)) for n in range(60)]
    expected = brute_force_near_duplicates(rows, 5)
    assert 60 < len({row[2] for row in expected}) < 200
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), chunk_shingles=1500), expected
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_finds_connected_components_of_shuffled_path_and_star_graphs(
    spark, max_broadcast_rows
):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *pairwise(path),
        *[(500, n) for n in range(100, 400)],
        (7, 7),
        (None, 3),
        (900, 900),
    ]
    components_df = find_connected_components(
        make_df(spark, "a bigint, b bigint", edges), max_broadcast_rows
    )
    assert_same_rows(
        components_df,
        [*[(n, 0) for n in range(1, 40)], *[(n, 100) for n in [*range(101, 400), 500]]],
    )
