"""Simplify each trip's path to the points needed to draw it on a map."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from buswake.functions import clock, geo
from buswake.operators.joins import lookup_table, with_join_hint
from buswake.session import checkpoint

# Longer paths are split in a distributed step, at the same points that a single task would choose.
MAX_POINTS_PER_TASK = 50_000

# Each split removes only one turn of a spiral, so bisect a long path after this many consecutive unbalanced splits.
_MAX_UNBALANCED_SPLITS = 8

_OUTPUT_COLUMNS = ["trip_id", "tstamp", "latitude", "longitude"]

# A path is a contiguous part of a trip. ``cut_at`` is the epoch second at which it was split from the previous path.
_PATH_KEYS = ["trip_id", "cut_at"]

_OFFSET_EXPRS = {
    "dx": "last.x - first.x",
    "dy": "last.y - first.y",
    "along": "least(greatest(try_divide((x - first.x) * dx + (y - first.y) * dy, dx * dx + dy * dy), 0), 1)",
    "offset": "nanvl(hypot(x - first.x - along * dx, y - first.y - along * dy), double('inf'))",
    "centrality": "-abs(2 * second - first.second - last.second)",
}


def simplify_traces(
    pings: DataFrame,
    tolerance_m: float = 25.0,
    plane: geo.LocalProjection = geo.CITY_PROJECTION,
    task_points: int = MAX_POINTS_PER_TASK,
) -> DataFrame:
    """Simplify each trip with Douglas-Peucker. Dropped points lie within the tolerance of the simplified line.

    Very long trips are first split using distributed aggregations. Once the paths are short enough, each task
    streams through them in order and processes all paths in an Arrow batch at once.
    """
    gps_fixes = pings.where(geo.has_gps_fix()).select(_OUTPUT_COLUMNS)
    paths = gps_fixes.withColumns(
        {
            "second": clock.to_epoch_seconds("tstamp"),
            "x": col("longitude") * plane.metres_per_longitude,
            "y": col("latitude") * plane.metres_per_latitude,
            "cut_at": lit(-(2**63)),
            "lopsided": lit(0),
        }
    )
    endpoint_exprs = F.expr("min(struct(second, x, y)) AS first"), F.expr(
        "max(struct(second, x, y)) AS last"
    )
    short_paths = []
    while True:
        long_path_keys = checkpoint(
            paths.groupBy(_PATH_KEYS)
            .count()
            .where(col("count") > task_points)
            .drop("count")
        )
        if not (num_long_paths := long_path_keys.count()):
            break
        short_paths.append(
            paths.join(
                with_join_hint(long_path_keys, num_long_paths), _PATH_KEYS, "left_anti"
            )
        )
        paths = paths.join(with_join_hint(long_path_keys, num_long_paths), _PATH_KEYS)
        paths = checkpoint(
            _split_paths(
                paths,
                lookup_table(paths.groupBy(_PATH_KEYS).agg(*endpoint_exprs)),
                tolerance_m,
            )
        )
    sorted_paths = (
        reduce(DataFrame.unionByName, short_paths, paths)
        .repartition(*_PATH_KEYS)
        .sortWithinPartitions(*_PATH_KEYS, "second")
    )
    return sorted_paths.mapInArrow(
        partial(_simplify_partition, tolerance=tolerance_m), gps_fixes.schema
    )


def _split_paths(paths: DataFrame, endpoints: DataFrame, tolerance: float) -> DataFrame:
    """Split each path into two that share the pivot, or keep only its endpoints if it is within tolerance."""
    interior_points = paths.join(endpoints, _PATH_KEYS).where(
        "second > first.second AND second < last.second"
    )
    split_decisions = (
        interior_points.selectExpr(
            "*", *[f"{expr} AS {name}" for name, expr in _OFFSET_EXPRS.items()]
        )
        .groupBy(
            *_PATH_KEYS,
            col("first.second").alias("began"),
            col("last.second").alias("ended"),
        )
        .agg(
            (F.max("offset") > tolerance).alias("bends"),
            F.expr(
                f"max_by(second, (IF(lopsided < {_MAX_UNBALANCED_SPLITS}, offset, 0), centrality, -second)) AS pivot"
            ),
        )
    )
    left_key = "IF(second <= pivot OR NOT bends, cut_at, NULL)"
    right_key = "IF(bends AND second >= pivot, pivot, NULL)"
    subpath_keys = f"array_compact(array({left_key}, {right_key}))"
    return (
        paths.join(lookup_table(split_decisions), _PATH_KEYS)
        .where("bends OR second IN (began, ended)")
        .withColumn("cut_at", explode(F.expr(subpath_keys)))
        .withColumn("shed", F.expr("IF(cut_at = pivot, pivot - began, ended - pivot)"))
        .withColumn(
            "lopsided", F.expr("IF(10 * shed < ended - began, lopsided + 1, 0)")
        )
        .select(paths.columns)
    )


def _simplify_partition(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    def simplify_paths(points: pa.Table) -> list[pa.RecordBatch]:
        x, y, seconds, cut_at = (
            points[name].to_numpy() for name in ("x", "y", "second", "cut_at")
        )
        start_mask = _path_start_mask(points)
        keep_mask = _douglas_peucker(
            x, y, seconds, start_mask | np.roll(start_mask, -1), tolerance
        )
        return (
            points.filter(keep_mask & (seconds != cut_at))
            .select(_OUTPUT_COLUMNS)
            .to_batches()
        )

    buffered_batches: list[pa.RecordBatch] = []
    for batch in batches:
        points = pa.Table.from_batches([*buffered_batches, batch])
        last_start = np.flatnonzero(_path_start_mask(points))[-1]
        buffered_batches = points.slice(last_start).to_batches()
        if last_start:
            yield from simplify_paths(points.slice(0, last_start))
    if buffered_batches:
        yield from simplify_paths(pa.Table.from_batches(buffered_batches))


def _path_start_mask(points: pa.Table) -> np.ndarray:
    trip_id, cut_at = (points[name].to_numpy() for name in _PATH_KEYS)
    return np.r_[True, (trip_id[1:] != trip_id[:-1]) | (cut_at[1:] != cut_at[:-1])]


def _douglas_peucker(
    x: np.ndarray,
    y: np.ndarray,
    seconds: np.ndarray,
    endpoint_mask: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return a boolean mask of the points to keep. Each iteration splits all segments that exceed the tolerance."""
    keep_mask = endpoint_mask.copy()
    endpoints = np.flatnonzero(keep_mask)
    candidates = np.flatnonzero(~keep_mask)
    next_endpoint = np.searchsorted(endpoints, candidates)
    left = endpoints[next_endpoint - 1]
    right = endpoints[next_endpoint]
    while len(candidates):
        distance = _segment_distance(x, y, candidates, left, right)
        is_segment_start = np.r_[True, left[1:] != left[:-1]]
        segment_ids = np.cumsum(is_segment_start) - 1
        max_distance = np.maximum.reduceat(distance, np.flatnonzero(is_segment_start))
        # Break ties by taking the most central point; otherwise a regular zigzag would need one iteration per point.
        tied = np.flatnonzero(distance == max_distance[segment_ids])
        midpoint_offset = np.abs(
            2 * seconds[candidates[tied]] - seconds[left[tied]] - seconds[right[tied]]
        )
        tied = tied[np.lexsort((midpoint_offset, segment_ids[tied]))]
        pivots = candidates[
            tied[np.searchsorted(segment_ids[tied], np.arange(len(max_distance)))]
        ]
        keep_mask[pivots[max_distance > tolerance]] = True
        pivot = pivots[segment_ids]
        left = np.where(candidates > pivot, pivot, left)
        right = np.where(candidates < pivot, pivot, right)
        remaining = (max_distance[segment_ids] > tolerance) & (candidates != pivot)
        candidates = candidates[remaining]
        left = left[remaining]
        right = right[remaining]
    return keep_mask


def _segment_distance(
    x: np.ndarray, y: np.ndarray, point: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the distance from each ``point`` to segment ``a``-``b`` (all indices), or inf for non-finite coordinates."""
    with np.errstate(all="ignore"):
        dx = x[b] - x[a]
        dy = y[b] - y[a]
        px = x[point] - x[a]
        py = y[point] - y[a]
        length_sq = dx * dx + dy * dy
        projection = np.where(
            length_sq == 0, 0, np.clip((px * dx + py * dy) / length_sq, 0, 1)
        )
        return np.nan_to_num(
            np.hypot(px - projection * dx, py - projection * dy),
            nan=np.inf,
            posinf=np.inf,
        )
