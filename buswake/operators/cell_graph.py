"""Graph algorithms on a grid of map cells (``cell_row``, ``cell_col``).

Cell-by-cell label propagation would take one Spark job per hop of the longest path. Instead, the
grid is partitioned into square tiles. Each tile is processed in memory by one task, which is safe because
tile size is independent of data volume, and Spark iterates only to propagate results across tiles.
"""

import heapq
from collections import defaultdict
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from buswake.operators.joins import join_summary
from buswake.session import checkpoint

# A tile is 2^6 = 64 cells on a side.
TILE_BITS = 6

_CELL_KEYS = ["cell_row", "cell_col"]
_TILE_KEYS = ["tile_row", "tile_col"]


def explode_to_neighbours(cells: DataFrame, radius: int) -> DataFrame:
    """Replicate each row to every cell within ``radius``, including its own, adding ``row_offset`` and ``col_offset``."""
    for axis, offset in zip(_CELL_KEYS, ("row_offset", "col_offset")):
        cells = cells.withColumn(
            offset, expr(f"explode(sequence(-{radius}, {radius}))")
        )
        cells = cells.withColumn(axis, expr(f"{axis} + {offset}"))
    return cells


def with_connected_components(
    cells: DataFrame, tile_bits: int = TILE_BITS
) -> DataFrame:
    """Label each cell with its connected component, using 8-connectivity (sides and corners).

    ``region_row`` and ``region_col`` identify the component's minimum cell, and ``region_cells`` is its size.
    """
    cells = checkpoint(cells)
    max_offset = 2**tile_bits - 1
    # Tiles overlap by one row and column, so any two adjacent cells share a tile.
    tiled = cells.select(_CELL_KEYS)
    for tile_key, axis in zip(_TILE_KEYS, _CELL_KEYS):
        tile_index = f"shiftright({axis}, {tile_bits})"
        tiled = tiled.withColumn(
            tile_key,
            expr(
                f"explode(sequence({tile_index}, {tile_index} + int({axis} & {max_offset} = {max_offset})))"
            ),
        )
    local_components = checkpoint(
        tiled.groupBy(_TILE_KEYS)
        .applyInPandas(
            _label_tile_components,
            "cell_row bigint, cell_col bigint, region_row bigint, region_col bigint",
        )
        .groupBy(_CELL_KEYS)
        .agg(expr("sort_array(collect_set(struct(region_row, region_col))) AS patches"))
    )
    overlap_edges = local_components.selectExpr(
        "explode(patches) AS node", "patches[0] AS parent"
    ).where("node <> parent")
    labelled = (
        local_components.selectExpr(*_CELL_KEYS, "patches[0] AS node")
        .join(_find_connected_components(overlap_edges), "node", "left")
        .selectExpr(*_CELL_KEYS, "inline(array(coalesce(parent, node)))")
    )
    component_keys = ["region_row", "region_col"]
    component_sizes = labelled.groupBy(component_keys).agg(
        expr("count(*) AS region_cells")
    )
    return cells.join(
        join_summary(labelled, component_sizes, component_keys), _CELL_KEYS
    )


def _label_tile_components(tile: pd.DataFrame) -> pd.DataFrame:
    """Label each cell with the minimum cell of its connected component within the tile."""
    unvisited = set(zip(tile["cell_row"].tolist(), tile["cell_col"].tolist()))
    labelled = []
    for seed in sorted(unvisited):
        stack = [seed] if seed in unvisited else []
        unvisited.discard(seed)
        while stack:
            row, col = stack.pop()
            labelled.append((row, col, *seed))
            neighbours = unvisited.intersection(
                product((row - 1, row, row + 1), (col - 1, col, col + 1))
            )
            unvisited -= neighbours
            stack.extend(neighbours)
    return pd.DataFrame(labelled)


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges (``node`` > ``parent``) until each node points to the minimum node of its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so the number of iterations grows only logarithmically.
    """

    def with_min_neighbour(pairs: DataFrame) -> DataFrame:
        return join_summary(
            pairs,
            pairs.groupBy("node").agg(expr("least(min(parent), node) AS lowest")),
            ["node"],
        )

    while True:
        edges = checkpoint(edges.distinct())
        symmetric_edges = edges.union(edges.select("parent", "node"))
        if (
            symmetric_edges.groupBy("node")
            .agg(expr("count(*) > 1 AND min(parent) < node AS open"))
            .where("open")
            .isEmpty()
        ):
            return edges
        large_star = (
            with_min_neighbour(symmetric_edges)
            .where("parent > node")
            .selectExpr("parent AS node", "lowest AS parent")
        )
        small_star = with_min_neighbour(large_star).selectExpr(
            "explode(array(node, parent)) AS member", "lowest"
        )
        edges = small_star.where("member <> lowest").toDF("node", "parent")


def shortest_paths(
    links: DataFrame, origin: tuple[int, int], tile_bits: int = TILE_BITS
) -> DataFrame:
    """Return each cell reachable from ``origin``, with its minimum total ``cost`` and the fewest ``links`` at that cost.

    A link is a directed edge to an adjacent cell (``to_row``, ``to_col``) with a non-negative cost. Each iteration
    runs Dijkstra's algorithm in the tiles that have just received an improved incoming path.
    """
    links = checkpoint(links)
    tile_cols = {
        name: _centred_tile_index(axis, centre, tile_bits)
        for name, axis, centre in zip(_TILE_KEYS, _CELL_KEYS, origin)
    }
    best_paths = links.sparkSession.range(1).selectExpr(
        f"{origin[0]}L AS cell_row",
        f"{origin[1]}L AS cell_col",
        "0L AS cost",
        "0 AS links",
        "true AS entering",
    )
    while True:
        frontier = best_paths.where("entering").withColumns(tile_cols)
        relaxed_paths = (
            links.withColumns(tile_cols)
            .join(frontier.select(_TILE_KEYS), _TILE_KEYS, "left_semi")
            .groupBy(_TILE_KEYS)
            .cogroup(frontier.groupBy(_TILE_KEYS))
            .applyInPandas(
                _relax_tile_edges,
                "cell_row bigint, cell_col bigint, cost bigint, links int, entering boolean",
            )
        )
        best_paths = checkpoint(
            best_paths.withColumn("entering", lit(False))
            .union(relaxed_paths)
            .groupBy(_CELL_KEYS)
            .agg(expr("min(struct(cost, links, entering)) AS path"))
            .select(*_CELL_KEYS, "path.*")
        )
        if best_paths.where("entering").join(links, _CELL_KEYS, "left_semi").isEmpty():
            return best_paths.drop("entering")


def _centred_tile_index(axis: str, centre: int, tile_bits: int) -> Column:
    """Return a cell's tile index along one axis, with tile 0 centred on the origin."""
    return expr(f"floor(({axis} - {centre}D) / {2**tile_bits} + 0.5D)")


def _relax_tile_edges(links: pd.DataFrame, entering: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra's algorithm over one tile's edges, starting from the frontier cells in ``entering``.

    A cell with no outgoing edges in this tile may have some in another, so it is flagged as ``entering``.
    """
    adjacency = defaultdict(list)
    for row, col, to_row, to_col, cost in links[
        [*_CELL_KEYS, "to_row", "to_col", "cost"]
    ].itertuples(index=False):
        adjacency[row, col].append((cost, (to_row, to_col)))
    queue = sorted(
        zip(
            entering["cost"],
            entering["links"],
            zip(entering["cell_row"], entering["cell_col"]),
        )
    )
    settled = {}
    while queue:
        total_cost, hops, cell = heapq.heappop(queue)
        if cell not in settled:
            settled[cell] = (*cell, total_cost, hops, cell not in adjacency)
            for cost, target in adjacency.get(cell, ()):
                heapq.heappush(queue, (total_cost + cost, hops + 1, target))
    return pd.DataFrame(settled.values())
