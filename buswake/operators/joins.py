"""Join helpers that preserve parallelism when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from buswake.session import checkpoint

# At this row count, a table with a few narrow columns takes tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def lookup_table(
    rows: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint a narrow lookup table and choose a join hint from its row count.

    Small tables are broadcast. Larger ones use a shuffle join, where adaptive query execution splits hot keys.
    """
    table = checkpoint(rows)
    return with_join_hint(table, table.count(), max_broadcast_rows)


def with_join_hint(
    table: DataFrame, max_row_count: int, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Hint a broadcast join if a narrow table's ``max_row_count`` is within the limit, otherwise a sort-merge join."""
    return (
        broadcast(table) if max_row_count <= max_broadcast_rows else table.hint("merge")
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``summary`` aggregated by ``keys``, using null-safe equality.

    Adaptive query execution splits a hot key only if both sides of the join read directly from a shuffle,
    which an aggregate on the join key prevents. Packing the join keys into one struct forces a separate
    shuffle of the summary.
    """
    join_key = struct(*keys)
    return (
        rows.withColumn("packed_key", join_key)
        .join(summary.withColumn("packed_key", join_key).drop(*keys), "packed_key", how)
        .drop("packed_key")
    )


def first_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order``, which must be unique per key.

    Using an aggregate instead of a window lets each task reduce a hot key to one row before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    return (
        rows.groupBy(*keys)
        .agg(*[expr(f"min_by({name}, {order}) AS {name}") for name in value_cols])
        .select(rows.columns)
    )
