"""Exact medians and percentiles for groups of any size.

Spark's built-in ``median`` holds all distinct values of a group in one task's memory. This module
uses a histogram to find the narrow bin containing the target rank, then sorts only that bin's values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from buswake.operators.joins import join_summary

# Log-scale bins have a relative width of about 0.1%, regardless of the unit.
BINS_PER_LOG_UNIT = 1000


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's ``median`` as the mean of its ``lower`` and ``upper`` middle values, ignoring nulls.

    The result also includes the group's ``size``, ``least`` and ``greatest`` value. Null keys form their own groups.
    """
    bounds = _compute_percentile_bounds(df, keys, value_col, [50]).withColumnsRenamed(
        {"lower_50": "lower", "upper_50": "upper"}
    )
    return bounds.withColumn("median", expr("lower / 2 + upper / 2"))


def compute_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute each group's ``size`` and linearly interpolated percentiles, in columns such as ``p85``."""
    return _compute_percentile_bounds(df, keys, value_col, percentiles).selectExpr(
        *keys,
        "size",
        *[
            f"lower_{p} + (upper_{p} - lower_{p}) * ((size - 1) * {p} % 100) / 100 AS p{p}"
            for p in percentiles
        ],
    )


def _compute_percentile_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the values bounding each percentile, in columns such as ``lower_85`` and ``upper_85``."""
    rank_exprs = {
        f"{bound}_{percentile}": f"((size - 1) * {percentile} + {rounding_offset}) DIV 100"
        for percentile in percentiles
        for bound, rounding_offset in (("lower", 0), ("upper", 99))
    }
    value_counts = (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, col(value_col).alias("value"))
        .count()
        .withColumn(
            "bin", expr(f"floor(sign(value) * log1p(abs(value)) * {BINS_PER_LOG_UNIT})")
        )
        .withColumn("bin", expr(f"IF(isnan(value), {2**63 - 1}, bin)"))
    )
    group_window = Window.partitionBy(*keys)
    target_bins = (
        value_counts.groupBy(*keys, "bin")
        .agg(
            expr("sum(count) AS in_bin"),
            expr("min(value) AS least"),
            expr("max(value) AS greatest"),
        )
        .withColumns(
            {
                "below": F.sum("in_bin").over(group_window.orderBy("bin"))
                - col("in_bin"),
                "size": F.sum("in_bin").over(group_window),
                "least": F.min("least").over(group_window),
                "greatest": F.max("greatest").over(group_window),
            }
        )
        .where(
            " OR ".join(
                f"{rank} BETWEEN below AND below + in_bin - 1"
                for rank in rank_exprs.values()
            )
        )
    )
    cumulative_count = col("below") + F.sum("count").over(
        Window.partitionBy(*keys, "bin").orderBy("value")
    )
    return (
        join_summary(value_counts, target_bins, [*keys, "bin"])
        .repartition(*keys)
        .withColumn("through", cumulative_count)
        .groupBy(*keys, "size", "least", "greatest")
        .agg(
            *[
                expr(f"min(value) FILTER (WHERE through > {rank}) AS {name}")
                for name, rank in rank_exprs.items()
            ]
        )
    )
