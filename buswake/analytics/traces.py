"""Analysis of each trip's time-ordered pings: summaries, dwells, reporting gaps and GPS jumps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, try_divide

from buswake.functions import geo
from buswake.functions.clock import seconds_between
from buswake.functions.speed import MAX_VALID_SPEED
from buswake.operators.sequences import runs, with_lag_and_lead
from buswake.operators.slicing import TripHourSlicing
from buswake.operators.trips import with_trip_attributes

# A gap between pings longer than this is treated as signal loss.
MAX_PING_GAP_S = 180


def steps(pings: DataFrame, *columns: str, ahead: bool = False) -> DataFrame:
    """Add ``step_s``, the seconds since the trip's previous ping, and lags of ``columns`` (plus leads if ``ahead``)."""
    lagged_pings = with_lag_and_lead(
        pings, TripHourSlicing(), ["tstamp", *columns], ahead
    )
    return lagged_pings.withColumn("step_s", seconds_between("prev_tstamp", "tstamp"))


def trip_summary(pings: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute each trip's time span, distance and maximum speed. Distance uses only non-negative odometer speeds."""
    summary = (
        steps(pings)
        .groupBy("trip_id")
        .agg(
            expr("count(*) AS pings"),
            expr("min(tstamp) AS started"),
            expr("max(tstamp) AS ended"),
            seconds_between("min(tstamp)", "max(tstamp)").alias("duration_s"),
            expr("coalesce(sum(greatest(speed, 0) * step_s), 0) AS distance_m"),
            expr("max(speed) AS max_speed"),
        )
    )
    attributes = ("route_id", "vehicle_id")
    return with_trip_attributes(summary, trips, *attributes, how="left").select(
        "trip_id", *attributes, *summary.columns[1:]
    )


def aggregate_trip_days(pings: DataFrame) -> DataFrame:
    """Aggregate ping count, service time and distance per trip and date. Steps spanning midnight add no time or distance."""
    same_day_step_s = "IF(date(prev_tstamp) = date(tstamp), step_s, 0)"
    return (
        steps(pings.select("trip_id", "tstamp", "speed"))
        .groupBy("trip_id", col("tstamp").cast("date").alias("ping_date"))
        .agg(
            expr("count(*) AS pings"),
            expr(f"sum({same_day_step_s}) AS service_s"),
            expr(f"sum(greatest(speed, 0) * {same_day_step_s}) AS distance_m"),
        )
    )


def dwells(pings: DataFrame, max_silence_s: int = MAX_PING_GAP_S) -> DataFrame:
    """Return the location and duration of each dwell: two or more consecutive zero-speed pings without signal loss."""
    stationary_pings = steps(pings, "speed").where("speed = 0")
    is_dwell_start = expr(f"(prev_speed = 0 AND step_s <= {max_silence_s}) IS NOT TRUE")
    duration = seconds_between("started", "ended").alias("dwell_s")
    return (
        runs(
            stationary_pings,
            ["trip_id"],
            is_dwell_start,
            first=["latitude", "longitude"],
        )
        .where("pings > 1")
        .select(
            "trip_id", "started", "ended", duration, "pings", "latitude", "longitude"
        )
    )


def reporting_gaps(
    pings: DataFrame, trips: DataFrame, max_silence_s: int = MAX_PING_GAP_S
) -> DataFrame:
    """Find ping gaps longer than ``max_silence_s``, each with the last known position and the trip's vehicle."""
    gaps = (
        steps(pings, "latitude", "longitude")
        .where(col("step_s") > max_silence_s)
        .selectExpr(
            "trip_id",
            "prev_tstamp AS lost_at",
            "tstamp AS back_at",
            "step_s AS gap_s",
            "prev_latitude AS latitude",
            "prev_longitude AS longitude",
        )
    )
    return with_trip_attributes(gaps, trips, "vehicle_id", how="left")


def compute_gps_steps(pings: DataFrame, ahead: bool = False) -> DataFrame:
    """Extend `steps` with ``distance_m`` from the previous position and the implied ``gps_speed``."""
    prev_ecef = {
        f"prev_{axis}": value
        for axis, value in geo.to_ecef("prev_latitude", "prev_longitude").items()
    }
    return (
        steps(pings, "latitude", "longitude", ahead=ahead)
        .withColumns({**geo.to_ecef(), **prev_ecef})
        .withColumn(
            "distance_m", geo.distance_m(geo.ecef_columns(), geo.ecef_columns("prev_"))
        )
        .withColumn("gps_speed", try_divide("distance_m", "step_s"))
    )


def gps_jumps(pings: DataFrame, max_speed: float = MAX_VALID_SPEED) -> DataFrame:
    """Find pings whose GPS-derived speed exceeds ``max_speed`` even though their odometer speed passed validation."""
    return (
        compute_gps_steps(pings)
        .where(col("gps_speed") > max_speed)
        .select("trip_id", "tstamp", "distance_m", "gps_speed", "speed")
    )
