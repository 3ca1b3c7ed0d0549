"""Exact window operations over sequences of any length.

A regular window runs within each slice, and the rows are shuffled once. A slice needs only a row or
two of context from other slices, usually supplied as *overlap rows*, which are included in its window
and then dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    explode,
    expr,
    lag,
    lead,
    struct,
    when,
)

from buswake.operators.slicing import (
    OVERLAP_COLUMN,
    SLICE_COLUMN,
    EvenSlices,
    Sample,
    Slicing,
)
from buswake.session import checkpoint

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    sample: Sample | None = None,
) -> DataFrame:
    """Add ``prev_<column>`` from the previous row. Overlapping slices avoid an extra pass to find boundary rows.

    Pass a ``sample`` of the same rows to skip the sampling scan.
    """
    slicing = sample.slices(keys, order) if sample else EvenSlices.of(df, keys, order)
    lag_cols = {f"prev_{name}": lag(name).over(slicing.within()) for name in columns}
    return drop_overlap_rows(slicing.overlapping(df).withColumns(lag_cols)).drop(
        SLICE_COLUMN
    )


def with_lag_and_lead(
    df: DataFrame, slicing: Slicing, columns: Sequence[str], ahead: bool = False
) -> DataFrame:
    """Add ``prev_<column>`` from the previous row and, if ``ahead`` is true, ``next_<column>`` from the next row.

    The result keeps the ``slice`` column, so further windows over `Slicing.within` need no shuffle.
    """
    boundary_cols = list(dict.fromkeys([*slicing.order, *columns]))
    directions = {
        "prev": (lag, "max_by"),
        **({"next": (lead, "min_by")} if ahead else {}),
    }
    sliced = slicing.apply(df)
    boundary_exprs = [
        _boundary_row(agg_func, slicing.order, boundary_cols).alias(prefix)
        for prefix, (_, agg_func) in directions.items()
    ]
    boundaries = _aggregate_per_slice(sliced, slicing, *boundary_exprs)
    across_slices = slicing.across()
    within_slice = slicing.within()
    adjacent_boundaries = array(
        *[
            shift(prefix).over(across_slices)
            for prefix, (shift, _) in directions.items()
        ]
    )
    overlaps = boundaries.withColumn("guests", adjacent_boundaries).withColumn(
        "guest", explode("guests")
    )
    shifted_cols = {
        f"{prefix}_{name}": shift(name).over(within_slice)
        for prefix, (shift, _) in directions.items()
        for name in columns
    }
    return drop_overlap_rows(
        _add_overlap_rows(sliced, overlaps, slicing).withColumns(shifted_cols)
    )


def with_running_total(
    df: DataFrame, slicing: Slicing, amount: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the cumulative sum of ``amount`` in each sequence, including the current row."""
    sliced = slicing.apply(df).withColumn(name, amount.cast("bigint"))
    preceding_total = F.sum(name).over(slicing.across().rowsBetween(*_PRECEDING_FRAME))
    overlaps = _aggregate_per_slice(
        sliced, slicing, F.sum(name).alias(name)
    ).withColumn("guest", struct(preceding_total.alias(name)))
    running_window = (
        slicing.within()
        .orderBy(desc_nulls_last(OVERLAP_COLUMN), *slicing.order)
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    return drop_overlap_rows(
        _add_overlap_rows(sliced, overlaps, slicing).withColumn(
            name, F.sum(name).over(running_window)
        )
    ).drop(SLICE_COLUMN)


def impute_null_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    sample: Sample | None = None,
) -> DataFrame:
    """Return the rows where ``column`` is null, imputed by forward fill with backward fill as the fallback.

    ``origin`` records the source: ``earlier``, ``later`` or ``none``. Non-null rows are not returned, and only
    their key, order and value columns are shuffled. Nulls are filled eagerly within each slice and checkpointed
    along with each slice's last row. Those last rows are then used to fill across slice boundaries.
    """
    slicing = sample.slices(keys, order) if sample else EvenSlices.of(df, keys, order)
    passthrough_cols = [name for name in df.columns if name != column]
    null_row = when(col(column).isNull(), struct(*passthrough_cols)).alias("gap")

    def build_fill_exprs(
        window: WindowSpec, ffill_col: str, bfill_col: str
    ) -> list[Column]:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return [
            F.last(ffill_col, True).over(window.rowsBetween(*_PRECEDING_FRAME)),
            F.first(bfill_col, True).over(full_window),
        ]

    sliced = slicing.apply(df.select(*keys, *order, column, null_row))
    is_last = lead(SLICE_COLUMN).over(slicing.within()).isNull()
    slice_fills = checkpoint(
        sliced.withColumns(
            dict(
                zip(
                    ("earlier", "later"),
                    build_fill_exprs(slicing.within(), column, column),
                )
            )
        )
        .withColumn("ends_slice", is_last & slicing.is_cut())
        .where("gap IS NOT NULL OR ends_slice")
        .withColumn("sequence", struct(*keys))
    )
    # One row per slice of a split sequence, so the row count is at most twice the number of split points.
    cross_slice_fills = (
        slice_fills.where("ends_slice")
        .withColumn("latest", coalesce(column, "earlier"))
        .select(
            "sequence",
            SLICE_COLUMN,
            *build_fill_exprs(
                Window.partitionBy("sequence").orderBy(SLICE_COLUMN), "latest", "later"
            ),
        )
        .toDF("sequence", SLICE_COLUMN, "before_slice", "first_of_all")
    )
    return (
        slice_fills.where("gap IS NOT NULL")
        .join(broadcast(cross_slice_fills), ["sequence", SLICE_COLUMN], "left")
        .selectExpr(
            "gap",
            "coalesce(earlier, before_slice) AS earlier",
            "coalesce(later, first_of_all) AS later",
        )
        .selectExpr(
            "gap.*",
            f"coalesce(earlier, later) AS {column}",
            "IF(earlier IS NOT NULL, 'earlier', IF(later IS NOT NULL, 'later', 'none')) AS origin",
        )
    )


def runs(
    df: DataFrame,
    keys: Sequence[str],
    is_run_start: Column,
    first: Sequence[str] = (),
    last: Sequence[str] = (),
) -> DataFrame:
    """Aggregate consecutive pings into one row per run with ``started``, ``ended`` and ``pings``.

    ``df`` is the output of `with_lag_and_lead`, filtered to rows that belong to a run. ``is_run_start`` marks each
    run's first ping. The ``first`` and ``last`` columns are taken from its first and last ping. Runs are
    aggregated within each slice; only a slice's first and last partial runs are merged across slices.
    """
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN)
    latest_start = F.max(when(is_run_start, col("tstamp"))).over(
        slice_window.orderBy("tstamp").rowsBetween(*_CUMULATIVE_FRAME)
    )

    def build_aggs(time_col: str, count_expr: str) -> list[Column]:
        return [
            expr(f"max({time_col}) AS ended"),
            expr(f"{count_expr} AS pings"),
            *[expr(f"min_by({name}, {time_col}) AS {name}") for name in first],
            *[expr(f"max_by({name}, {time_col}) AS {name}") for name in last],
        ]

    partial_runs = (
        df.withColumn("started", latest_start)
        .groupBy(*keys, SLICE_COLUMN, "started")
        .agg(*build_aggs("tstamp", "count(*)"))
    )
    is_complete = col("started") < F.max("started").over(slice_window)
    merge_window = (
        Window.partitionBy(*keys, "whole_in")
        .orderBy("ended")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    return (
        partial_runs.withColumn("whole_in", when(is_complete, col(SLICE_COLUMN)))
        .withColumn("started", F.max("started").over(merge_window))
        .groupBy(*keys, "whole_in", "started")
        .agg(*build_aggs("ended", "sum(pings)"))
        .drop("whole_in")
    )


def drop_overlap_rows(df: DataFrame) -> DataFrame:
    """Drop overlap rows and their marker column, keeping only each slice's own rows."""
    return df.where(f"{OVERLAP_COLUMN} IS NOT TRUE").drop(OVERLAP_COLUMN)


def _aggregate_per_slice(
    sliced: DataFrame, slicing: Slicing, *agg_exprs: Column
) -> DataFrame:
    return (
        sliced.where(slicing.is_cut())
        .groupBy(*slicing.keys, SLICE_COLUMN)
        .agg(*agg_exprs)
    )


def _boundary_row(
    agg_func: str, order: Sequence[str], columns: Sequence[str]
) -> Column:
    """Return a slice's first (``min_by``) or last (``max_by``) row as a struct.

    Each column is aggregated separately so that Spark can use hash aggregation when ordering by a single column.
    """
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    return struct(
        *[expr(f"{agg_func}({name}, {sort_key}) AS {name}") for name in columns]
    )


def _add_overlap_rows(
    sliced: DataFrame, overlaps: DataFrame, slicing: Slicing
) -> DataFrame:
    overlap_rows = overlaps.where("guest IS NOT NULL").selectExpr(
        *slicing.keys, SLICE_COLUMN, "guest.*", f"true AS {OVERLAP_COLUMN}"
    )
    return sliced.unionByName(overlap_rows, allowMissingColumns=True)
