"""Spatial joins between pings and their containing zones, implemented as equi-joins on grid cells.

Zones range from a street corner to the whole city, so the grid index has several levels. Each zone
is indexed at the finest level at which it covers a bounded number of cells. Each ping probes its
cell at every level in use, and an exact containment check then filters the few candidate zones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit, pmod

from buswake.functions import geo

# Ratio of cell widths between consecutive grid levels.
LEVEL_FACTOR = 8
MAX_CELLS_PER_SIDE = 16

FINEST_CELL_DEGREES = 1 / 256
FINEST_CELL_M = 512.0

# Broadcast the grid index up to this many cells. Above that, use a shuffle join with every cell salted.
MAX_BROADCAST_CELLS = 500_000
NUM_SALT_BUCKETS = 16

_BBOX_COLUMNS = ("min_lat", "max_lat", "min_lon", "max_lon")


def within_bbox(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Return a predicate that is true if the position is within the row's bounding box, inclusive."""
    return expr(
        f"{latitude} BETWEEN min_lat AND max_lat AND {longitude} BETWEEN min_lon AND max_lon"
    )


def join_boxes(
    pings: DataFrame, zones: DataFrame, max_broadcast_cells: int = MAX_BROADCAST_CELLS
) -> DataFrame:
    """Join each ping to every box containing it, adding ``zone_id`` and the bounds. ``pings`` may be a stream."""
    boxes = (
        zones.select("zone_id", *_BBOX_COLUMNS)
        .dropna()
        .where("min_lat <= max_lat AND min_lon <= max_lon")
        .selectExpr(
            "*", "min_lat AS u0", "max_lat AS u1", "min_lon AS v0", "max_lon AS v1"
        )
    )
    candidates = _join_rectangles(
        pings,
        "latitude",
        "longitude",
        boxes,
        FINEST_CELL_DEGREES,
        180.0,
        max_broadcast_cells,
    )
    return candidates.where(within_bbox())


def join_circles(
    pings: DataFrame, zones: DataFrame, max_broadcast_cells: int = MAX_BROADCAST_CELLS
) -> DataFrame:
    """Join each ping to every circle containing it, adding ``zone_id`` and the ``distance_m`` to its centre.

    The grid lies in the equatorial plane, so the poles and the antimeridian need no special handling.
    """
    centre = {
        f"centre_{axis}": value
        for axis, value in geo.to_ecef("center_lat", "center_lon").items()
    }
    circles = (
        zones.withColumns(centre)
        .select("zone_id", "radius_m", *centre)
        .dropna()
        .where("radius_m >= 0")
        .withColumn("reach", col("radius_m") + 1)
        .selectExpr(
            "*",
            "centre_x - reach AS u0",
            "centre_x + reach AS u1",
            "centre_y - reach AS v0",
            "centre_y + reach AS v1",
        )
    )
    ecef_pings = pings.withColumns(geo.to_ecef())
    return (
        _join_rectangles(
            ecef_pings,
            "x",
            "y",
            circles,
            FINEST_CELL_M,
            geo.EQUATOR_RADIUS_M,
            max_broadcast_cells,
        )
        .withColumn(
            "distance_m",
            geo.distance_m(geo.ecef_columns(), geo.ecef_columns("centre_")),
        )
        .where("distance_m <= radius_m")
        .select(*pings.columns, "zone_id", "distance_m")
    )


def _join_rectangles(
    points: DataFrame,
    u: str,
    v: str,
    rectangles: DataFrame,
    min_cell_size: float,
    extent: float,
    max_broadcast_cells: int,
) -> DataFrame:
    """Join each point once to every rectangle (``u0``, ``u1``, ``v0``, ``v1``) that intersects its grid cell."""

    def clamp_sql(coordinate: str) -> str:
        return f"greatest(least({coordinate}, {extent}D), -{extent}D)"

    def cell_sql(coordinate: str) -> str:
        return f"floor({clamp_sql(coordinate)} / cell_size)"

    longest_side = f"greatest({clamp_sql('u1')} - {clamp_sql('u0')}, {clamp_sql('v1')} - {clamp_sql('v0')})"
    level = f"ceil(log({LEVEL_FACTOR}, greatest({longest_side} / {min_cell_size * MAX_CELLS_PER_SIDE}D, 1)))"
    grid_index = (
        rectangles.withColumn(
            "cell_size", expr(f"{min_cell_size}D * pow({LEVEL_FACTOR}, {level})")
        )
        .withColumn(
            "cell_u", expr(f"explode(sequence({cell_sql('u0')}, {cell_sql('u1')}))")
        )
        .withColumn(
            "cell_v", expr(f"explode(sequence({cell_sql('v0')}, {cell_sql('v1')}))")
        )
        .drop("u0", "u1", "v0", "v1")
    )
    cells_per_level = dict(grid_index.groupBy("cell_size").count().collect())
    probes = points.withColumn(
        "cell_size", explode(lit(sorted(cells_per_level) or [min_cell_size]))
    ).withColumns({"cell_u": expr(cell_sql(u)), "cell_v": expr(cell_sql(v))})
    join_keys = ["cell_size", "cell_u", "cell_v"]
    if sum(cells_per_level.values()) <= max_broadcast_cells:
        return probes.join(broadcast(grid_index), join_keys).drop(*join_keys)
    salted_probes = probes.withColumn(
        "salt", pmod(F.hash(*points.columns), lit(NUM_SALT_BUCKETS))
    )
    salted_index = grid_index.withColumn(
        "salt", expr(f"explode(sequence(0, {NUM_SALT_BUCKETS - 1}))")
    )
    return salted_probes.join(salted_index.hint("merge"), [*join_keys, "salt"]).drop(
        *join_keys, "salt"
    )
