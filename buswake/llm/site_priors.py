"""Hierarchical empirical Bayes model of quality at the corpus, host and path levels.

Host quality is distributed around the corpus mean, path quality around its host's, and document quality around
its path's. The three variance components are estimated from the corpus by the method of moments (nested ANOVA)
and give the linear Bayes posteriors. Sites with few documents shrink toward their parent level, and scores are
unchanged when there is no between-site variance.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit

from buswake.operators.joins import join_summary
from buswake.session import stage_to_parquet

# Clips probabilities away from 0 and 1 so that a text score can always outweigh the site prior.
_PROBABILITY_EPSILON = 0.001


class Prior(NamedTuple):
    """The corpus mean and the weight of one document relative to the host and path priors."""

    mean: float
    host_weight: float
    path_weight: float


def with_site_posteriors(scored: DataFrame) -> DataFrame:
    """Add ``host_posterior``, ``path_posterior`` and ``score`` to rows with ``host``, ``path`` and ``text_score``.

    Posteriors are leave-one-out to avoid double-counting the row's own score. ``score`` multiplies the odds of
    ``text_score`` by the path-to-corpus odds ratio. Sites are only aggregated and joined, so the data may be
    arbitrarily skewed toward one host.
    """
    path_stats = scored.groupBy("host", "path").agg(
        count("*").cast("double").alias("size"),
        F.sum("text_score").alias("total"),
        F.sum(col("text_score") ** 2).alias("squares"),
    )
    path_stats = stage_to_parquet(path_stats, "paths")
    prior = estimate_prior(path_stats)

    def discount_path_stats(size: Column, total: Column) -> tuple[Column, Column]:
        """Return a path's effective size and total. However large, a path is only one sample of its host's paths."""
        discount = 1 + prior.path_weight * size
        return size / discount, total / discount

    size = col("size")
    total = col("total")
    text_score = col("text_score")
    path_size, path_total = discount_path_stats(size, total)
    loo_size, loo_total = discount_path_stats(size - 1, total - text_score)
    host_stats = path_stats.groupBy("host").agg(
        F.sum(path_size).alias("host_size"), F.sum(path_total).alias("host_total")
    )
    host_size = col("host_size") - path_size + loo_size
    host_total = col("host_total") - path_total + loo_total
    host_posterior = (prior.mean + prior.host_weight * host_total) / (
        1 + prior.host_weight * host_size
    )
    path_posterior = (
        col("host_posterior") + prior.path_weight * (total - text_score)
    ) / (1 + prior.path_weight * (size - 1))
    weighted_score = text_score * _odds(col("path_posterior")) / _odds(lit(prior.mean))
    return (
        join_summary(
            scored, join_summary(path_stats, host_stats, ["host"]), ["host", "path"]
        )
        .withColumn("host_posterior", host_posterior)
        .withColumn("path_posterior", path_posterior)
        .select(
            *scored.columns,
            "host_posterior",
            "path_posterior",
            (weighted_score / (weighted_score + (1 - text_score))).alias("score"),
        )
    )


def estimate_prior(path_stats: DataFrame) -> Prior:
    """Fit the prior from each path's ``host``, score count (``size``), sum (``total``) and sum of ``squares``."""
    host_stats = path_stats.groupBy("host").agg(
        count("*").alias("paths"),
        *(F.sum(name).alias(name) for name in ("size", "total", "squares")),
        expr("sum(total * total / size) AS by_path"),
        expr("sum(size * size) AS path_pairs"),
    )
    sums = host_stats.selectExpr(
        "count(*) AS hosts",
        *(f"sum({name}) AS {name}" for name in host_stats.columns[1:]),
        "sum(total * total / size) AS by_host",
        "sum(path_pairs / size) AS nested",
        "sum(size * size) AS host_pairs",
    ).first()
    if not sums.hosts:
        return Prior(0.5, 0.0, 0.0)

    mean = sums.total / sums.size
    within_var = _variance(sums.squares - sums.by_path, sums.size - sums.paths)
    path_var = _variance(
        sums.by_path - sums.by_host - (sums.paths - sums.hosts) * within_var,
        sums.size - sums.nested,
    )
    explained = (sums.hosts - 1) * within_var + (
        sums.nested - sums.path_pairs / sums.size
    ) * path_var
    host_var = _variance(
        sums.by_host - sums.total * mean - explained,
        sums.size - sums.host_pairs / sums.size,
    )
    # Cap the weights at 1 so that a prior always counts as at least one document.
    noise_var = max(within_var, path_var, host_var, _PROBABILITY_EPSILON)
    return Prior(mean, host_var / noise_var, path_var / noise_var)


def _variance(sum_of_squares: float, degrees_of_freedom: float) -> float:
    return (
        max(sum_of_squares, 0.0) / degrees_of_freedom
        if degrees_of_freedom > 0.5
        else 0.0
    )


def _odds(probability: Column) -> Column:
    clipped = least(
        greatest(probability, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
    return clipped / (1 - clipped)
