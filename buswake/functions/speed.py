"""Speed thresholds, bands and predicates. All speeds are in metres per second."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# Higher speeds are implausible for a bus and indicate a faulty odometer.
MAX_VALID_SPEED = 80.0

# Map colour and exclusive upper bound of each speed band.
SPEED_BANDS = {"red": 10, "orange": 15, "yellow": 25}
FASTEST_BAND = "green"


def speed_band(speed: str = "speed") -> Column:
    """Return the map colour for a speed."""
    when_clauses = " ".join(
        f"WHEN {speed} < {upper_bound} THEN '{colour}'"
        for colour, upper_bound in SPEED_BANDS.items()
    )
    return expr(f"CASE {when_clauses} ELSE '{FASTEST_BAND}' END")


def is_slowest_band() -> Column:
    """Return true for a ping in the slowest speed band."""
    return col("speed") < SPEED_BANDS["red"]


def is_non_negative_speed() -> Column:
    """Return false for negative speeds, which result from decreasing odometer readings."""
    return col("speed") >= 0
