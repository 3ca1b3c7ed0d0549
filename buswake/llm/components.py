"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from buswake.operators.joins import MAX_BROADCAST_ROWS, join_summary, with_join_hint
from buswake.session import stage_to_parquet


def find_connected_components(
    input_edges: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest id in its component.

    Edges point from the larger id to the smaller. In each iteration, a node with multiple parents keeps the
    smallest and relinks the others to it, and every edge skips to its parent's smallest parent (pointer jumping).
    This halves path lengths and converges to one star per component. The edge count never grows and edges are
    never grouped by parent, so even a very large component stays distributed across partitions.
    """
    edges = stage_to_parquet(_orient_edges(input_edges).distinct(), "edges")
    max_edges = num_changed = edges.count()
    while num_changed:
        min_parents = with_join_hint(
            edges.groupBy("node").agg(F.min("root")), max_edges, max_broadcast_rows
        )
        joined = join_summary(edges, min_parents.toDF("node", "kept"), ["node"])
        joined = join_summary(
            joined, min_parents.toDF("root", "beyond"), ["root"], "left"
        )
        relinked = joined.selectExpr(
            "IF(root = kept, node, kept)",
            "coalesce(beyond, root)",
            "root != kept OR beyond IS NOT NULL AS moved",
        )
        observation = Observation()
        deduplicated = (
            _orient_edges(relinked)
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        edges = stage_to_parquet(
            deduplicated.observe(observation, count_if("moved").alias("moved")).drop(
                "moved"
            ),
            "edges",
        )
        num_changed = observation.get["moved"]
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    extra_cols = edges.columns[2:]
    return (
        edges.toDF("one", "other", *extra_cols)
        .where("one != other")
        .selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root", *extra_cols
        )
    )
