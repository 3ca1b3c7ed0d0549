"""Infer bus stops, which no feed provides, from locations where many trips are stationary.

Stationary trips are counted on a fine grid. A stop is the 3x3 block of cells around a density peak, so
cell boundaries do not split or duplicate it. Every step is an aggregation or a join on cell keys,
which avoids pairwise comparison of pings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, floor

from buswake.functions import geo
from buswake.operators.cell_graph import explode_to_neighbours
from buswake.operators.joins import lookup_table
from buswake.operators.trips import has_route, with_trip_attributes

# Speeds below this threshold, in metres per second, are odometer rounding noise.
STATIONARY_SPEED_THRESHOLD = 0.1

_CELL_KEYS = ["cell_row", "cell_col"]
_PEAK_KEYS = ["peak_row", "peak_col"]


def discover_stops(
    pings: DataFrame,
    trips: DataFrame,
    min_trips: int = 3,
    min_share: float = 0.15,
    cell_m: float = 15.0,
    plane: geo.LocalProjection = geo.CITY_PROJECTION,
) -> DataFrame:
    """Return one row per stop, with its position, usage statistics and the routes that serve it.

    At least ``min_trips`` distinct trips must have stopped there, which excludes a single bus parked for
    hours. They must also make up at least ``min_share`` of the trips seen there, which excludes incidental
    stops that accumulate on busy streets over time. Each trip contributes equally to the position, and
    ``spread_m`` is the standard deviation of their stopping positions.
    """
    gridded_pings = pings.where(
        geo.has_gps_fix() & geo.has_valid_coordinates()
    ).withColumns(
        {
            "cell_row": floor(col("latitude") * (plane.metres_per_latitude / cell_m)),
            "cell_col": floor(col("longitude") * (plane.metres_per_longitude / cell_m)),
            "standing": F.abs("speed") < STATIONARY_SPEED_THRESHOLD,
        }
    )
    peak_blocks = lookup_table(
        explode_to_neighbours(find_density_peaks(gridded_pings.where("standing")), 1)
    )
    trip_visits = (
        gridded_pings.join(peak_blocks, _CELL_KEYS)
        .groupBy(*_PEAK_KEYS, "trip_id")
        .agg(
            *[
                expr(f"avg({axis}) FILTER (WHERE standing) AS {axis}")
                for axis in ("latitude", "longitude")
            ]
        )
    )
    variance = f"var_pop(latitude * {plane.metres_per_latitude}D) + var_pop(longitude * {plane.metres_per_longitude}D)"
    serving_route = "IF(latitude IS NULL, NULL, route_id)"
    return (
        with_trip_attributes(
            trip_visits, trips.where(has_route()), "route_id", how="left"
        )
        .groupBy(concat_ws(":", *_PEAK_KEYS).alias("stop_id"))
        .agg(
            expr("round(avg(latitude), 6) AS latitude"),
            expr("round(avg(longitude), 6) AS longitude"),
            expr(f"round(sqrt({variance}), 1) AS spread_m"),
            expr("count(latitude) AS trips_stopped"),
            expr("count(*) AS trips_seen"),
            expr("count(latitude) / count(*) AS stop_share"),
            expr(f"mode({serving_route}, true) AS main_route"),
            expr(
                f"array_join(sort_array(collect_set({serving_route})), ',') AS routes"
            ),
        )
        .where((col("trips_stopped") >= min_trips) & (col("stop_share") >= min_share))
    )


def find_density_peaks(
    stationary_pings: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return, per group, the cells whose block has the highest stationary-trip density among overlapping blocks."""
    cell_keys = [*group_cols, *_CELL_KEYS]
    trip_counts = stationary_pings.groupBy(cell_keys).agg(
        expr("count(DISTINCT trip_id) AS trips")
    )
    # Weight the middle cell most to centre the block on the stop. An unweighted sum would tie with adjacent blocks.
    weight = "(2 - abs(row_offset)) * (2 - abs(col_offset))"
    blocks = (
        explode_to_neighbours(trip_counts, 1)
        .groupBy(cell_keys)
        .agg(expr(f"sum(trips * {weight}) AS height"))
    )
    candidates = explode_to_neighbours(
        blocks.selectExpr(
            *cell_keys,
            "struct(height, cell_row AS peak_row, cell_col AS peak_col) AS block",
        ),
        2,
    )
    return (
        candidates.groupBy(cell_keys)
        .agg(expr("max(block) AS highest"))
        .select(*cell_keys, "highest.peak_row", "highest.peak_col")
        .where("cell_row = peak_row AND cell_col = peak_col")
    )
