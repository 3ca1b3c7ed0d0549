"""Ping aggregations by grid cell: heat maps, coverage, sampling, congestion and reachability.

Pings at (0, 0) have no GPS fix and are excluded throughout.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    row_number,
    xxhash64,
)

from buswake import schemas
from buswake.analytics.traces import steps
from buswake.functions import geo
from buswake.functions.clock import seconds_between
from buswake.functions.speed import (
    FASTEST_BAND,
    SPEED_BANDS,
    is_non_negative_speed,
    is_slowest_band,
    speed_band,
)
from buswake.operators import cell_graph
from buswake.operators.medians import compute_medians
from buswake.operators.sequences import runs
from buswake.operators.trips import with_trip_attributes

CELL_COLUMNS = ("cell_row", "cell_col")

ZOOM_LEVELS = (100, 500, 2500)
REACHABILITY_CELLS_PER_DEGREE = 200

# HyperLogLog sketches with 2^13 registers estimate distinct counts with a standard error of about 1%.
SKETCH_BITS = 13


def speed_grid(pings: DataFrame, levels: Sequence[int] = ZOOM_LEVELS) -> DataFrame:
    """Compute mean non-negative speed and ping counts by speed band, per zoom level (cells per degree) and cell."""
    return (
        pings.where(is_non_negative_speed() & geo.has_gps_fix())
        .withColumn("band", speed_band())
        .withColumn("cells_per_degree", explode(lit(list(levels))))
        .withColumns(geo.to_grid_cell("cells_per_degree"))
        .groupBy("cells_per_degree", *CELL_COLUMNS)
        .agg(
            expr("count(*) AS pings"),
            expr("avg(speed) AS mean_speed"),
            *[
                expr(f"count_if(band = '{band}') AS {band}")
                for band in (*SPEED_BANDS, FASTEST_BAND)
            ],
        )
    )


def coverage(pings: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute the ping count and approximate distinct trip and vehicle counts per cell."""
    return (
        with_trip_attributes(
            pings.where(geo.has_gps_fix()), trips, "vehicle_id", how="left"
        )
        .withColumns(geo.to_grid_cell())
        .groupBy(*CELL_COLUMNS)
        .agg(
            expr("count(*) AS pings"),
            hll_sketch_estimate(hll_sketch_agg("trip_id", SKETCH_BITS)).alias("trips"),
            hll_sketch_estimate(hll_sketch_agg("vehicle_id", SKETCH_BITS)).alias(
                "vehicles"
            ),
        )
    )


def point_sample(pings: DataFrame, per_cell: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to ``per_cell`` random pings from each cell, with the cell's total count for weighting.

    Pings are ranked by a hash of their key, so the sample is deterministic. Spark keeps only the top-ranked
    rows of each cell before the shuffle, so dense cells do not cause skew.
    """
    gridded_pings = pings.where(geo.has_gps_fix()).withColumns(geo.to_grid_cell())
    sample_window = Window.partitionBy(*CELL_COLUMNS).orderBy(
        xxhash64(lit(seed), "trip_id", "tstamp"), "trip_id", "tstamp"
    )
    sampled_pings = gridded_pings.withColumn(
        "sample_no", row_number().over(sample_window)
    ).where(col("sample_no") <= per_cell)
    cell_counts = gridded_pings.groupBy(*CELL_COLUMNS).agg(
        expr("count(*) AS cell_pings")
    )
    return sampled_pings.join(cell_counts, list(CELL_COLUMNS)).select(
        *CELL_COLUMNS,
        "sample_no",
        "cell_pings",
        *schemas.column_names(schemas.BREADCRUMB_SCHEMA),
    )


def congestion_regions(
    pings: DataFrame, min_pings: int = 5, red_share: float = 0.75
) -> DataFrame:
    """Group cells with more than ``red_share`` of their pings in the slowest band into connected components."""
    congested_cells = (
        pings.where(is_non_negative_speed() & geo.has_gps_fix())
        .withColumns(geo.to_grid_cell())
        .groupBy(*CELL_COLUMNS)
        .agg(expr("count(*) AS pings"), count_if(is_slowest_band()).alias("red"))
        .where((col("pings") >= min_pings) & (col("red") > red_share * col("pings")))
    )
    return cell_graph.with_connected_components(congested_cells.drop("red"))


def build_cell_edges(
    pings: DataFrame, cells_per_degree: int = REACHABILITY_CELLS_PER_DEGREE
) -> DataFrame:
    """Build edges from observed transitions between adjacent cells. ``cost`` is the median entry-to-entry seconds."""
    ping_steps = steps(
        pings.where(geo.has_gps_fix()).withColumns(geo.to_grid_cell(cells_per_degree)),
        *CELL_COLUMNS,
        ahead=True,
    )
    is_cell_entry = expr(
        "(cell_row = prev_cell_row AND cell_col = prev_cell_col) IS NOT TRUE"
    )
    is_adjacent = " AND ".join(
        f"try_subtract(next_{axis}, {axis}) BETWEEN -1 AND 1" for axis in CELL_COLUMNS
    )
    edge_keys = [*CELL_COLUMNS, "next_cell_row", "next_cell_col"]
    transitions = (
        runs(ping_steps, ["trip_id"], is_cell_entry, last=[*edge_keys, "next_tstamp"])
        .where(is_adjacent)
        .withColumn("seconds", seconds_between("started", "next_tstamp"))
    )
    return (
        compute_medians(transitions, edge_keys, "seconds")
        .select(*edge_keys, "lower")
        .toDF(*CELL_COLUMNS, "to_row", "to_col", "cost")
    )


def travel_time_reach(
    pings: DataFrame,
    origin: geo.Point = geo.CITY_CENTRE,
    cells_per_degree: int = REACHABILITY_CELLS_PER_DEGREE,
) -> DataFrame:
    """Compute the shortest travel time from ``origin`` to every reachable cell in the `build_cell_edges` graph."""
    origin_cell = (
        math.floor(origin.latitude * cells_per_degree),
        math.floor(origin.longitude * cells_per_degree),
    )
    return cell_graph.shortest_paths(
        build_cell_edges(pings, cells_per_degree), origin_cell
    ).withColumnRenamed("cost", "travel_s")
