"""Near-duplicate detection using MinHash LSH buckets, star-graph candidate pairs and exact verification.

1. Documents with identical shingle sets are deduplicated to their smallest id, regardless of group size.
2. Each bucket forms a star graph: members are compared only with its smallest id (the hub), so the number of
   candidate pairs is linear rather than quadratic in bucket size. This connects nearly all near duplicates.
3. A star misses the edge between two members that both differ from the hub. Buckets that still span several
   connected components are searched further, in tiles of bounded size, for cross-component edges only.

The resulting components match those of an all-pairs comparison within each bucket. Bucket size is not capped.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    max_by,
    size,
    xxhash64,
)

from buswake.llm import minhash
from buswake.llm.components import find_connected_components
from buswake.llm.ragged import Ragged
from buswake.llm.words import select_id_and_text
from buswake.operators.joins import first_per_key, join_summary, lookup_table
from buswake.session import repartition_if_small, stage_to_parquet

# Approximate number of shingles per chunk. A tile compares two chunks of a bucket.
CHUNK_SHINGLES = 100_000

# Fixed per-document overhead, in shingles, so that chunks of tiny documents are also bounded.
_MEMBER_SHINGLES = 50


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = 32,
    band_rows: int = 5,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace and A-Z is lowercased. Every match is verified on the full shingle sets.
    With the default bands, LSH misses a pair at exactly 80 percent about three times in a million.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component)
    and ``kept`` (true for that smallest id). A text shorter than ``shingle_words`` is a single shingle. Rows
    with a null id, null text or no words never match and are kept. Rows with the same id share a component
    and their edges. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    sketches = stage_to_parquet(
        minhash.sketches(repartition_if_small(texts), shingle_words, bands, band_rows),
        "sketches",
    )
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    exact_duplicates = _find_exact_duplicates(valid_sketches)
    star_edges = _build_star_edges(
        valid_sketches.join(exact_duplicates, ["doc_id", "set_digest"], "left_anti")
    )

    candidate_ids = lookup_table(
        star_edges.select(explode(array("doc_id", "hub")).alias("doc_id")).distinct()
    )
    shingle_sets = stage_to_parquet(
        minhash.build_shingle_sets(
            texts.join(candidate_ids, "doc_id", "left_semi"), shingle_words
        ),
        "sets",
    )
    star_components = find_connected_components(
        _verify_candidate_pairs(
            star_edges.select("doc_id", "hub").distinct(), shingle_sets, percent
        )
    )
    members = _relabel_components(
        star_edges.selectExpr(
            "bucket", "doc_id", "n_shingles", "doc_id AS component_id"
        ),
        star_components,
    )
    merged_components = find_connected_components(
        _find_cross_component_edges(members, shingle_sets, percent, chunk_shingles)
    )

    components = sketches.selectExpr("doc_id", "n_shingles", "doc_id AS component_id")
    for roots in (
        exact_duplicates.groupBy("doc_id").agg(F.min("original")),
        star_components,
        merged_components,
    ):
        components = _relabel_components(components, roots)
    return components.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Drop the documents that `find_near_duplicates` does not mark as kept, preserving all columns.

    Rows with the same kept id and text are deduplicated to one. All rows with a null id are kept.
    """
    id_counts = find_near_duplicates(docs, **options).groupBy("doc_id", "kept").count()
    duplicate_ids = lookup_table(id_counts.where("NOT kept OR count > 1"))
    join_condition = docs["doc_id"] == duplicate_ids["doc_id"]
    repeated_kept_ids = duplicate_ids.where("kept")
    unique_docs = docs.join(duplicate_ids, join_condition, "left_anti")
    if repeated_kept_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(repeated_kept_ids, join_condition, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _meets_jaccard_threshold(intersection_size, size_sum, percent: int):
    """Check whether two sets have a Jaccard similarity of at least ``percent``. Accepts columns or arrays."""
    return (100 + percent) * intersection_size >= percent * size_sum


def _relabel_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Remap ``component_id`` using the (old id, new id) pairs in ``roots``, leaving unmatched ids unchanged."""
    joined = join_summary(
        df, roots.toDF("component_id", "root"), ["component_id"], "left"
    )
    return joined.withColumn("component_id", coalesce("root", "component_id")).drop(
        "root"
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as a smaller id, with the smallest such id as ``original``."""
    digests = sketches.select("doc_id", "set_digest")
    id_ranges = digests.groupBy("set_digest").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    originals = id_ranges.where("original != last").drop("last")
    return lookup_table(
        join_summary(digests, originals, ["set_digest"]).where("doc_id != original")
    )


def _build_star_edges(sketches: DataFrame) -> DataFrame:
    """Pair the smallest id in each ``bucket`` (the ``hub``) with every other member of that bucket."""
    members = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    id_ranges = members.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
    )
    hubs = lookup_table(id_ranges.where("hub != last").drop("last"))
    return stage_to_parquet(
        members.join(hubs, "bucket").where("doc_id != hub"), "spokes"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    intersection_size = size(array_intersect("shingles", "hub_shingles")).cast("long")
    size_sum = size("shingles").cast("long") + size("hub_shingles")
    joined = pairs.join(shingle_sets, "doc_id").join(
        shingle_sets.toDF("hub", "hub_shingles"), "hub"
    )
    return joined.where(
        _meets_jaccard_threshold(intersection_size, size_sum, percent)
    ).select("doc_id", "hub")


def _find_cross_component_edges(
    members: DataFrame, shingle_sets: DataFrame, percent: int, chunk_shingles: int
) -> DataFrame:
    """Find pairs of components that have matching members in a bucket but were not connected by star edges.

    Each bucket is split into chunks, with members outside its largest component in the first chunks and that
    component in the rest. A tile pairs an outside chunk with itself or any later chunk, so the largest
    component is never compared with itself.
    """
    unresolved = stage_to_parquet(
        members.join(_find_multi_component_buckets(members), "bucket", "left_semi"),
        "unsettled",
    )
    candidates = unresolved.join(
        _find_unmatchable_docs(
            shingle_sets.join(unresolved, "doc_id", "left_semi"), percent
        ),
        "doc_id",
        "left_anti",
    )
    chunked = (
        candidates.join(_find_multi_component_buckets(candidates), "bucket")
        .withColumns(
            {
                f"{side}_chunks": ceil(col(side) / chunk_shingles)
                for side in ("inside", "outside")
            }
        )
        .withColumn("inside", expr("component_id = largest"))
        .withColumn(
            "chunk",
            expr("pmod(xxhash64(doc_id), IF(inside, inside_chunks, outside_chunks))"),
        )
        .selectExpr(
            "bucket",
            "doc_id",
            "component_id",
            "chunk + IF(inside, outside_chunks, 0) AS chunk",
            "explode(sequence(0, outside_chunks + IF(inside, 0, inside_chunks) - 1)) AS partner",
        )
        .withColumns(
            {"first": least("chunk", "partner"), "second": greatest("chunk", "partner")}
        )
    )
    tiles = chunked.join(shingle_sets, "doc_id").groupBy("bucket", "first", "second")
    return tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, percent), "one bigint, other bigint"
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return multi-component buckets with their ``largest`` component and the weight ``inside`` and ``outside`` it.

    The same documents often collide in many bands, so buckets with identical members are deduplicated.
    """
    components = members.groupBy("bucket", "component_id").agg(
        F.sum(col("n_shingles") + _MEMBER_SHINGLES).alias("weight"),
        F.sum(xxhash64("doc_id").cast("decimal(20)")).alias("roll"),
    )
    buckets = components.groupBy("bucket").agg(
        max_by("component_id", "weight").alias("largest"),
        F.max("weight").alias("inside"),
        (F.sum("weight") - F.max("weight")).alias("outside"),
        F.sum("roll").alias("roll"),
    )
    return lookup_table(
        first_per_key(buckets.where("outside > 0"), ["roll"], "bucket").drop("roll")
    )


def _find_unmatchable_docs(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return documents with too many unshared shingles to reach the Jaccard threshold with any other document.

    This prunes, in linear time, the large buckets of unrelated pages that only share boilerplate.
    """
    return (
        shingle_sets.select(
            "doc_id",
            size("shingles").cast("long").alias("size"),
            explode("shingles").alias("shingle"),
        )
        .groupBy("shingle")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
            count("*").alias("holders"),
        )
        .where("holders = 1")
        .groupBy("doc_id", "size")
        .count()
        .where(f"100 * (size - count) < {percent} * size")
        .select("doc_id")
        .transform(lookup_table)
    )


def _find_tile_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Find edges by comparing each first-chunk document with the second-chunk documents in other components."""
    shingle_sets = Ragged.from_lists(tile["shingles"])
    distinct_shingles, codes = np.unique(shingle_sets.values, return_inverse=True)
    shingle_sets = Ragged(codes, shingle_sets.offsets)
    chunk, first, second = (
        tile[name].to_numpy() for name in ("chunk", "first", "second")
    )
    components = tile["component_id"].to_numpy().copy()
    targets = np.flatnonzero(chunk == second)
    target_sets = shingle_sets.take(targets)
    in_hub = np.zeros(len(distinct_shingles), bool)
    edges = []
    for hub, shingles in enumerate(shingle_sets.rows()):
        in_other_component = components[targets] != components[hub]
        if chunk[hub] != first[hub] or not in_other_component.any():
            continue
        in_hub[shingles] = True
        intersection_sizes = np.add.reduceat(
            in_hub[target_sets.values], target_sets.offsets[:-1], dtype=np.int64
        )
        in_hub[shingles] = False
        matched_components = np.unique(
            components[
                targets[
                    in_other_component
                    & _meets_jaccard_threshold(
                        intersection_sizes, len(shingles) + target_sets.lengths, percent
                    )
                ]
            ]
        )
        edges += [(components[hub], dst) for dst in matched_components]
        components[np.isin(components, matched_components)] = components[hub]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"one": src, "other": dst})
