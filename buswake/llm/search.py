"""Exact nearest-neighbour search, pruned by segment means and standard deviations (Hwang et al., 2012).

For two vectors split into segments of length l, a lower bound on the squared distance is l times the sum, over
the segments, of the squared differences in mean and standard deviation. Shorter segments give tighter but more
expensive bounds, so pairs are pruned from coarse to fine and exact distances are computed only for the rest.
The same bounds apply to inner products, since ``dot(a, b) = (|a|^2 + |b|^2 - |a - b|^2) / 2``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    lit,
    row_number,
    transform,
)

from buswake.functions.planning import with_pushdown_barrier
from buswake.llm.ragged import Ragged, mark_run_starts
from buswake.session import get_total_cores

BLOCK_VECTORS = 8192

# Below this squared norm, every score and distance fits in 64 bits.
_MAX_SQUARED_NORM = 2.0**60

# Maximum number of queries, and of candidates, per batch when computing bounds within a tile.
_STEP_VECTORS = 1024
_EXACT_PAIRS = 8192

# Bounds are computed in floating point, so they are relaxed by a margin well above the rounding error.
_TOLERANCE = 1e-9


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` to an integer ``vector`` of ``floor(scale * x)``, keeping its ``vec_id``.

    Rows are dropped if the id, the embedding or a component is null, if a component is not finite, or if the
    scaled norm is so large (about a billion) that scores would overflow 64 bits.
    """
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    return (
        embeddings.select(
            col("vec_id").cast("long"), with_pushdown_barrier(scaled).alias("scaled")
        )
        .where(col("vec_id").isNotNull())
        .where(
            aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x)
            < _MAX_SQUARED_NORM
        )
        .select("vec_id", transform("scaled", lambda x: floor(x)).alias("vector"))
    )


def find_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    by_distance: bool = False,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query, excluding the query's own id.

    Both inputs must be in the format returned by `quantize`. The score is the inner product, or the negative
    squared distance if ``by_distance`` is set. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``;
    ties go to the smaller id. Vectors of different lengths are zero-padded. Rows are deduplicated by id, keeping
    the lexicographically smallest vector. Other columns are ignored. The result is empty if either input is.

    Both inputs are hash-partitioned into blocks. Each tile (one query block and one candidate block) is searched
    independently, and only its top ``k`` results per query are merged.
    """
    num_query_blocks, num_candidate_blocks = (
        df.count() // block_vectors + 1 for df in (queries, candidates)
    )
    num_candidate_blocks = max(
        num_candidate_blocks, get_total_cores(queries.sparkSession) // num_query_blocks
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        return df.selectExpr(
            "vec_id",
            "vector",
            f"CAST(pmod(xxhash64(vec_id), {num_blocks}) AS int) AS {block_col}",
            f"explode(sequence(0, {num_other_blocks - 1})) AS {other_block_col}",
        ).groupBy("query_block", "candidate_block")

    def search_cogroup(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        matches = np.concatenate(
            [
                np.empty((3, 0), np.int64),
                *_search_tile(query_table, candidate_table, k, by_distance),
            ],
            axis=1,
        )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), matches)))

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        group_by_tile(
            queries,
            "query_block",
            num_query_blocks,
            "candidate_block",
            num_candidate_blocks,
        )
        .cogroup(
            group_by_tile(
                candidates,
                "candidate_block",
                num_candidate_blocks,
                "query_block",
                num_query_blocks,
            )
        )
        .applyInArrow(search_cogroup, "query_id bigint, vec_id bigint, score bigint")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
    )


class Block(NamedTuple):
    """Vectors sorted by ascending id, with their squared norms and coarse-to-fine segment statistics."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, vectors: Ragged, dimensions: int) -> "Block":
        segment_lengths = [2]
        while 4 * segment_lengths[0] < dimensions:
            segment_lengths.insert(0, 4 * segment_lengths[0])
        rows = np.zeros(
            (len(ids), 1 + dimensions + -dimensions % segment_lengths[0]), np.int64
        )
        rows[:, 0] = ids
        rows[vectors.owners, 1 + vectors.places] = vectors.values
        rows = np.unique(rows, axis=0)
        rows = rows[mark_run_starts(rows[:, 0])]
        padded = rows[:, 1:]
        segments_by_level = [
            padded.reshape(len(padded), -1, length) for length in segment_lengths
        ]
        levels = [
            np.hstack([segments.mean(axis=2), segments.std(axis=2)])
            * np.sqrt(segments.shape[2])
            for segments in segments_by_level
        ]
        return cls(rows[:, 0], padded, (padded * padded).sum(axis=1), levels)

    def part(self, start: int, end: int) -> "Block":
        rows = slice(start, end)
        return Block(
            self.ids[rows],
            self.vectors[rows],
            self.norms[rows],
            [level[rows] for level in self.levels],
        )


def compute_candidate_mask(
    queries: Block, candidates: Block, max_sq_distance: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs with different ids whose lower bound is within ``max_sq_distance`` at every level."""
    mask = queries.ids[:, None] != candidates.ids
    # Segment statistics preserve the vector norm, so their squared distance is |q|^2 + |c|^2 minus twice their dot product.
    min_dot_product = (
        (queries.norms[:, None] + candidates.norms) * (1 - _TOLERANCE) - max_sq_distance
    ) / 2
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        active_rows = np.flatnonzero(mask.any(axis=1))
        mask[active_rows] &= (
            query_stats[active_rows] @ candidate_stats.T >= min_dot_product[active_rows]
        )
    return mask


def _search_tile(
    query_table: pa.Table, candidate_table: pa.Table, k: int, by_distance: bool
) -> Iterator[np.ndarray]:
    if not query_table.num_rows or not candidate_table.num_rows:
        return
    inputs = [
        (table["vec_id"].to_numpy(), Ragged.from_lists(table["vector"]))
        for table in (query_table, candidate_table)
    ]
    dimensions = max(1, *(int(vectors.lengths.max()) for _, vectors in inputs))
    queries, candidates = (
        Block.of(ids, vectors, dimensions) for ids, vectors in inputs
    )
    for start in range(0, len(queries.ids), _STEP_VECTORS):
        yield _scan_candidates(
            queries.part(start, start + _STEP_VECTORS), candidates, k, by_distance
        )


def _scan_candidates(
    queries: Block, candidates: Block, k: int, by_distance: bool
) -> np.ndarray:
    """Return the top ``k`` matches per query as three rows: query ids, candidate ids and scores.

    Batches start small to establish a pruning threshold early. Candidates are scanned in ascending id order,
    so a later one must beat the k-th best score by at least 1. This also prunes duplicates of a frequent vector.
    """
    top_k, start = np.empty((3, 0), np.int64), 0
    min_scores = np.full((len(queries.ids), 1), -np.inf)
    while start < len(candidates.ids):
        batch = candidates.part(start, start + min(start + 2 * k, _STEP_VECTORS))
        start += len(batch.ids)
        max_sq_distance = (
            -min_scores
            if by_distance
            else queries.norms[:, None] + batch.norms - 2 * min_scores
        )
        query_idx, candidate_idx = np.nonzero(
            compute_candidate_mask(queries, batch, max_sq_distance)
        )
        distances = _squared_distances(
            queries.vectors, query_idx, batch.vectors, candidate_idx
        )
        scores = (
            -distances
            if by_distance
            else (queries.norms[query_idx] + batch.norms[candidate_idx] - distances)
            // 2
        )
        top_k = np.hstack(
            [
                top_k,
                np.stack([query_idx, batch.ids[candidate_idx], scores])[
                    :, scores >= min_scores[query_idx, 0]
                ],
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        min_scores[top_k[0, rank == k - 1], 0] = top_k[2, rank == k - 1] + 1
        top_k = top_k[:, rank < k]
    return np.stack([queries.ids[top_k[0]], top_k[1], top_k[2]])


def _squared_distances(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(left_idx), np.int64)
    for start in range(0, len(left_idx), _EXACT_PAIRS):
        pairs = slice(start, start + _EXACT_PAIRS)
        diffs = left[left_idx[pairs]] - right[right_idx[pairs]]
        distances[pairs] = np.einsum("ij,ij->i", diffs, diffs)
    return distances
