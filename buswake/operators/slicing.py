"""Split ordered sequences into slices to mitigate data skew from hot keys.

Every bus that is not signed in reports the same trip number, so one "trip" can hold a third of the
feed, and some steps sort a whole batch. A plain window would process such a sequence in a single task.
A `Slicing` defines how to partition it; `buswake.operators.sequences` then processes each slice.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    from_json,
    get,
    lit,
    struct,
    when,
    xxhash64,
)

from buswake.functions import clock
from buswake.functions.planning import with_pushdown_barrier
from buswake.session import get_target_parallelism

SLICE_COLUMN = "slice"
OVERLAP_COLUMN = "is_guest"

# Slices are hash-partitioned across tasks, so several slices per task balance the load.
SLICES_PER_TASK = 4
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16

# Below this size, the per-slice overhead outweighs the gain in parallelism.
MIN_SLICE_ROWS = 2_000


@dataclass(frozen=True)
class Slicing(ABC):
    """Base slicing strategy. Rows with equal ``keys`` form a sequence, sorted ascending by ``order`` with no ties."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @abstractmethod
    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ``slice`` column, which is non-decreasing within a sequence."""

    def is_cut(self) -> Column:
        """Return a predicate on sliced rows that is false if the sequence is known to be a single slice."""
        return lit(True)

    def within(self) -> WindowSpec:
        """Return the window over the rows of one slice."""
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    def across(self) -> WindowSpec:
        """Return the window over a sequence's slices, for a DataFrame with one row per slice."""
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)


@dataclass(frozen=True)
class TripHourSlicing(Slicing):
    """Partition stored pings by trip and hour.

    A trip has at most one stored ping per second, so a slice holds at most 3,600 rows and no
    sampling is needed.
    """

    keys: tuple[str, ...] = ("trip_id",)
    order: tuple[str, ...] = ("tstamp",)

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            SLICE_COLUMN,
            floor(clock.to_epoch_seconds("tstamp") / clock.SECONDS_PER_HOUR),
        )


@dataclass(frozen=True)
class EvenSlices(Slicing):
    """Range-partition long sequences into similarly sized slices regardless of skew. Short ones are not split.

    Each boundary in ``cuts`` holds one row's key values and a prefix of its order values. ``position`` is
    the SQL type of a struct of the key and order columns.
    """

    position: str
    cuts: tuple[tuple, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "EvenSlices":
        """Eagerly sample ``df`` and compute the slice boundaries."""
        return Sample.of(df.select(*keys, *order)).slices(keys, order)

    def splits_ties_in(self, column: str) -> bool:
        """Return whether rows tied on the keys and the order columns up to ``column`` can be in different slices."""
        return any(
            len(boundary) > len(self.keys) + self.order.index(column) + 1
            for boundary in self.cuts
        )

    def apply(self, df: DataFrame) -> DataFrame:
        if not self.cuts:
            return df.withColumn(SLICE_COLUMN, lit(0))
        return self._with_cuts_reached(df).select(
            *df.columns, with_pushdown_barrier(col("reached")).alias(SLICE_COLUMN)
        )

    def overlapping(self, df: DataFrame) -> DataFrame:
        """Assign slices that overlap by one row. ``df`` must hold the same rows that were sampled.

        Boundary rows end one slice and are duplicated, flagged ``is_guest``, at the start of the next. A
        sequence is never split at its first row, so its first slice also holds its second row.
        """
        if not self.cuts:
            return df.withColumns({SLICE_COLUMN: lit(0), OVERLAP_COLUMN: lit(False)})
        columns = [*self.keys, *self.order]
        on_boundary = " AND ".join(
            f"(cut.size <= {i} OR cut.position.{name} <=> {name})"
            for i, name in enumerate(columns)
        )
        slice_ids = f"IF(reached > 0 AND {on_boundary}, array(reached - 1, reached), array(reached))"
        return (
            self._with_cuts_reached(df)
            .withColumn("cut", get(self._cut_table(), col("reached") - 1))
            .selectExpr(
                *df.columns, f"posexplode({slice_ids}) AS (copy, {SLICE_COLUMN})"
            )
            .selectExpr(*df.columns, SLICE_COLUMN, f"copy > 0 AS {OVERLAP_COLUMN}")
        )

    def is_cut(self) -> Column:
        if not self.cuts or not self.keys:
            return lit(bool(self.cuts))
        boundaries = self._cut_table()
        key = struct(*self.keys)
        lower_key, upper_key = (
            get(boundaries, col(SLICE_COLUMN) - offset)["position"].dropFields(
                *self.order
            )
            for offset in (1, 0)
        )
        return key.eqNullSafe(lower_key) | key.eqNullSafe(upper_key)

    def _cut_table(self) -> Column:
        boundaries = [
            {
                "position": dict(zip([*self.keys, *self.order], boundary)),
                "size": len(boundary),
            }
            for boundary in self.cuts
        ]
        return from_json(
            lit(json.dumps(boundaries, default=str)),
            f"array<struct<position: {self.position}, size: int>>",
        )

    def _with_cuts_reached(self, df: DataFrame) -> DataFrame:
        """Add ``reached``, the number of boundaries at or before each row.

        Uses a binary search with one projection per step, so the generated code compiles and stays small.
        """
        boundaries = self._cut_table()["position"]
        num_steps = len(self.cuts).bit_length()
        search_exprs = [
            expr(
                f"CAST(struct({', '.join([*self.keys, *self.order])}) AS {self.position}) AS position"
            ),
            expr(f"-1 AS last_{num_steps}"),
        ]
        for step in reversed(range(num_steps)):
            probe_idx = expr(f"last_{step + 1} + {2**step}")
            last_idx = when(
                get(boundaries, probe_idx) <= col("position"), probe_idx
            ).otherwise(col(f"last_{step + 1}"))
            search_exprs.append(last_idx.alias(f"last_{step}"))
        return df.select("*", *search_exprs, expr("last_0 + 1 AS reached"))


@dataclass(frozen=True)
class Sample:
    """A bounded uniform sample, reusable for several slicings of a DataFrame after a single scan."""

    rows: list[Row]
    total: int
    types: dict[str, str]

    @classmethod
    def of(cls, df: DataFrame) -> "Sample":
        """Sample the row with the lowest hash from each of a fixed number of buckets."""
        num_buckets = (
            min(get_target_parallelism(df.sparkSession) * SLICES_PER_TASK, MAX_SLICES)
            * SAMPLES_PER_SLICE
        )
        sampled_rows = (
            df.withColumn("draw", xxhash64(*df.columns))
            .groupBy(expr(f"pmod(draw, {num_buckets})"))
            .agg(
                expr("count(*) AS rows"),
                *[expr(f"min_by({name}, draw) AS {name}") for name in df.columns],
            )
            .collect()
        )
        return cls(sampled_rows, sum(row.rows for row in sampled_rows), dict(df.dtypes))

    def slices(self, keys: Sequence[str], order: Sequence[str]) -> EvenSlices:
        """Build a slicing on the given sampled columns, with boundaries at least about `MIN_SLICE_ROWS` rows apart."""
        columns = [*keys, *order]
        positions = sorted(
            (tuple(row[name] for name in columns) for row in self.rows),
            key=lambda position: [(value is not None, value) for value in position],
        )
        stride = max(
            SAMPLES_PER_SLICE, MIN_SLICE_ROWS * len(positions) // max(self.total, 1)
        )
        fields = ", ".join(f"{name}: {self.types[name]}" for name in columns)
        return EvenSlices(
            tuple(keys),
            tuple(order),
            f"struct<{fields}>",
            _compute_slice_boundaries(positions, stride, len(keys)),
        )


def _compute_slice_boundaries(
    sample: list[tuple], stride: int, key_length: int
) -> tuple[tuple, ...]:
    """Return every ``stride``-th position that has the same key as the position one stride earlier.

    Each is truncated to the shortest prefix that distinguishes it from the positions one stride away, so
    rows with a common prefix stay together unless they fill a slice on their own.
    """

    def common_prefix_length(a: tuple, b: tuple) -> int:
        return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))

    boundaries = []
    for idx in range(stride, len(sample) - 1, stride):
        position = sample[idx]
        prev_prefix_length = common_prefix_length(position, sample[idx - stride])
        next_prefix_length = common_prefix_length(
            position, sample[min(idx + stride, len(sample) - 1)]
        )
        if prev_prefix_length >= key_length:
            boundaries.append(
                position[: max(prev_prefix_length, next_prefix_length) + 1]
            )
    return tuple(boundaries)
