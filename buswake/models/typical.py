"""Hierarchical median model with a time-of-day correction, shared by the speed and duration models.

Medians minimise absolute error and are robust to outliers in the feed. They are computed from integer
histograms, so fitting takes two passes, uses bounded memory per group, and gives the same result
regardless of partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when

from buswake.operators.joins import MAX_BROADCAST_ROWS, lookup_table, with_join_hint
from buswake.session import checkpoint

# The model uses log(1 + value) in one-percent bins, so effects are multiplicative.
BINS_PER_LOG_UNIT = 100


@dataclass(frozen=True)
class ModelSpec:
    """Grouping and smoothing configuration. Each group is a list of SQL expressions.

    ``groups`` are ordered from coarse to fine. Each group's median is shrunk towards the coarser estimate,
    which has a weight of ``prior_rows`` rows, so sparse and unseen groups fall back to coarser levels.
    ``period`` defines the grouping for the time-of-day correction applied afterwards.
    """

    groups: Sequence[Sequence[str]]
    period: Sequence[str]
    prior_rows: int


@dataclass(frozen=True)
class TypicalValues:
    """A fitted model: the ``overall`` median, and the ``size`` and ``median`` of groups and periods by hashed ``key``.

    Each grouping level has its own table, so the coarse levels, which have the hottest keys, can still be
    broadcast when the finest level exceeds the broadcast threshold.
    """

    design: ModelSpec
    overall: float | None
    levels: Sequence[DataFrame]
    periods: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target_col: str,
        spec: ModelSpec,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ) -> "TypicalValues":
        """Fit the model to ``target_col``, whose values must be non-negative."""
        log_scaled = df.withColumn(
            "observed", F.expr(f"log1p({target_col}) * {BINS_PER_LOG_UNIT}")
        )
        key_exprs = ", ".join([*map(_key, spec.groups), "0L"])
        keyed = log_scaled.selectExpr(
            f"posexplode(array({key_exprs})) AS (level, key)", "observed AS value"
        )
        group_medians = checkpoint(_compute_group_medians(keyed))
        level_stats = {
            row.level: row
            for row in group_medians.groupBy("level")
            .agg(count("*"), F.max("median"))
            .collect()
        }
        global_median = level_stats[len(spec.groups)][2] if level_stats else None
        levels = [
            with_join_hint(
                group_medians.where(f"level = {level}").drop("level"),
                level_stats[level][1] if level_stats else 0,
                max_broadcast_rows,
            )
            for level in range(len(spec.groups))
        ]
        residuals = _with_estimate(log_scaled, spec, global_median, levels).selectExpr(
            f"{_key(spec.period)} AS key", "observed - estimate AS value"
        )
        return cls(
            spec,
            global_median,
            levels,
            lookup_table(_compute_group_medians(residuals), max_broadcast_rows),
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. It is null only if the model was fitted on no rows."""
        correction = f"coalesce(median * size / (size + {self.design.prior_rows}), 0)"
        prediction = F.expr(f"expm1((estimate + {correction}) / {BINS_PER_LOG_UNIT})")
        estimates = _with_estimate(df, self.design, self.overall, self.levels)
        joined = _look_up(estimates, _key(self.design.period), self.periods)
        return joined.select(
            *df.columns,
            when(prediction < 0, 0.0).otherwise(prediction).alias(output_col),
        )


def weekend_and_hour_exprs(timestamp_col: str) -> list[str]:
    """Return SQL expressions for the standard period: a weekend flag and the hour of day."""
    return [f"weekday({timestamp_col}) >= 5", f"hour({timestamp_col})"]


def _key(expressions: Sequence[str]) -> str:
    """Build a hash key expression. ``xxhash64`` skips nulls, so each value is followed by a null indicator."""
    return f"xxhash64({', '.join(f'{expr}, ({expr}) IS NULL' for expr in expressions)})"


def _compute_group_medians(df: DataFrame) -> DataFrame:
    """Compute the ``size`` and ``median`` of ``value``, grouped by all other columns."""
    keys = df.drop("value").columns
    histogram = (
        df.groupBy(*keys, F.expr("try_cast(rint(value) AS int) AS step"))
        .count()
        .where("step IS NOT NULL")
    )
    return histogram.groupBy(keys).agg(
        F.expr("sum(count) AS size"), F.expr("percentile(step, 0.5, count) AS median")
    )


def _look_up(df: DataFrame, key_expr: str, medians: DataFrame) -> DataFrame:
    return df.withColumn("key", F.expr(key_expr)).join(medians, "key", "left")


def _with_estimate(
    df: DataFrame,
    spec: ModelSpec,
    global_median: float | None,
    levels: Sequence[DataFrame],
) -> DataFrame:
    shrinkage_expr = (
        f"(median * size + estimate * {spec.prior_rows}) / (size + {spec.prior_rows})"
    )
    estimates = df.withColumn("estimate", lit(global_median).cast("double"))
    for group_exprs, medians in zip(spec.groups, levels):
        joined = _look_up(estimates, _key(group_exprs), medians)
        estimates = joined.selectExpr(
            *df.columns, f"coalesce({shrinkage_expr}, estimate) AS estimate"
        )
    return estimates
