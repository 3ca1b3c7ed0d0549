"""Column expressions for coordinates, distances and grid cells.

Distances are Euclidean (chord) distances between points on the WGS84 ellipsoid. The chord is
shorter than the geodesic by a micrometre at 1 km and by a metre at 100 km, whereas a
spherical formula is off by up to half a percent at any range.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, sqrt

# WGS84 ellipsoid parameters.
EQUATOR_RADIUS_M = 6_378_137.0
FLATTENING = 1 / 298.257223563
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)

# The ellipsoid's minimum radius of curvature is the meridional radius at the equator.
MIN_CURVATURE_RADIUS_M = EQUATOR_RADIUS_M * (1 - ECCENTRICITY_SQUARED)

# Grid resolution for street-level maps, giving cells of roughly 220 by 160 metres.
STREET_CELLS_PER_DEGREE = 500


class Point(NamedTuple):
    """A position in degrees."""

    latitude: float
    longitude: float


class BoundingBox(NamedTuple):
    """A latitude and longitude range with inclusive bounds."""

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float


class LocalProjection(NamedTuple):
    """An equirectangular projection for one city, defined by its local metres per degree."""

    metres_per_latitude: float
    metres_per_longitude: float


CITY_CENTRE = Point(45.511212, -122.683083)
CITY_PROJECTION = LocalProjection(111_140.0, 78_130.0)


def to_ecef(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Convert latitude and longitude SQL expressions to Earth-centred (ECEF) ``x``, ``y`` and ``z`` in metres."""
    lat = f"radians({latitude})"
    lon = f"radians({longitude})"
    radius = f"{EQUATOR_RADIUS_M}D / sqrt(1 - {ECCENTRICITY_SQUARED}D * sin({lat}) * sin({lat}))"
    return {
        "x": expr(f"{radius} * cos({lat}) * cos({lon})"),
        "y": expr(f"{radius} * cos({lat}) * sin({lon})"),
        "z": expr(f"{radius} * (1 - {ECCENTRICITY_SQUARED}D) * sin({lat})"),
    }


def ecef_columns(prefix: str = "") -> dict[str, Column]:
    """Return the existing ``x``, ``y`` and ``z`` columns from `to_ecef`, looked up with an optional prefix."""
    return {axis: col(prefix + axis) for axis in "xyz"}


def distance_m(a: dict[str, Column], b: dict[str, Column]) -> Column:
    """Return the Euclidean distance in metres between two ECEF positions."""
    dx, dy, dz = (a[axis] - b[axis] for axis in "xyz")
    return sqrt(dx * dx + dy * dy + dz * dz)


def has_gps_fix() -> Column:
    """Return false for a ping at (0, 0), which receivers report when they have no GPS fix."""
    return expr("latitude <> 0 OR longitude <> 0")


def has_valid_coordinates() -> Column:
    """Return false for coordinates that are out of range or NaN."""
    return expr("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def to_grid_cell(
    cells_per_degree: int | str = STREET_CELLS_PER_DEGREE,
    latitude: str = "latitude",
    longitude: str = "longitude",
) -> dict[str, Column]:
    """Return a position's ``cell_row`` and ``cell_col``. The grid resolution is a number or a column name."""
    return {
        "cell_row": expr(f"floor({latitude} * {cells_per_degree})"),
        "cell_col": expr(f"floor({longitude} * {cells_per_degree})"),
    }
