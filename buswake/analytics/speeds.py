"""Speed statistics per route. Negative speeds, caused by decreasing odometer readings, are excluded."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    hour,
    percentile_approx,
    row_number,
    try_divide,
)

from buswake.analytics import map_layers
from buswake.functions import geo
from buswake.functions.speed import is_non_negative_speed, is_slowest_band
from buswake.operators.joins import join_summary
from buswake.operators.medians import compute_medians
from buswake.operators.trips import has_route, with_trip_attributes

SLOW_SPEED_THRESHOLD = 4.0

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def route_hour_profile(pings: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute mean speed, exact median speed and slowest-band share per route, direction, service key and hour."""
    attributes = ["route_id", "direction", "service_key"]
    group_keys = [*attributes, "clock_hour"]
    pings_with_hour = pings.where(is_non_negative_speed()).withColumn(
        "clock_hour", hour("tstamp")
    )
    per_trip = pings_with_hour.groupBy("trip_id", "clock_hour").agg(
        expr("count(*) AS n"),
        expr("sum(speed) AS speeds"),
        count_if(is_slowest_band()).alias("red"),
    )
    totals = (
        with_trip_attributes(per_trip, trips, *attributes)
        .groupBy(*group_keys)
        .agg(
            expr("sum(n) AS pings"),
            expr("count(*) AS trips"),
            expr("sum(speeds) / sum(n) AS mean_speed"),
            expr("sum(red) / sum(n) AS red_share"),
        )
    )
    medians = compute_medians(
        with_trip_attributes(pings_with_hour, trips, *attributes), group_keys, "speed"
    )
    return join_summary(totals, medians, group_keys).selectExpr(
        *group_keys,
        "pings",
        "trips",
        "mean_speed",
        "median AS median_speed",
        "red_share",
    )


def route_hour_percentiles(pings: DataFrame, trips: DataFrame) -> DataFrame:
    """Estimate the 15th, 50th and 85th speed percentiles per route and hour in one pass using mergeable sketches."""
    return (
        with_trip_attributes(pings.where(is_non_negative_speed()), trips, "route_id")
        .groupBy("route_id", hour("tstamp").alias("clock_hour"))
        .agg(
            expr("count(*) AS pings"),
            percentile_approx("speed", [0.15, 0.5, 0.85], PERCENTILE_ACCURACY).alias(
                "p"
            ),
        )
        .selectExpr(
            "route_id",
            "clock_hour",
            "pings",
            "p[0] AS p15",
            "p[1] AS p50",
            "p[2] AS p85",
        )
    )


def compare_speeds_by_weather(
    pings: DataFrame,
    trips: DataFrame,
    weather_by_date: dict[date, str] = map_layers.WEATHER_DAYS,
) -> DataFrame:
    """Compute each route's mean midday speed on rainy and dry days, and the rainy-to-dry ratio."""
    labelled_pings = with_trip_attributes(
        map_layers.filter_weather_day_pings(
            pings.where(is_non_negative_speed()), weather_by_date
        ),
        trips,
        "route_id",
    )
    labels_by_prefix = {"rainy": map_layers.RAINY, "dry": map_layers.DRY}
    return (
        labelled_pings.groupBy("route_id")
        .agg(
            *[
                expr(f"count_if(weather = '{label}') AS {prefix}_pings")
                for prefix, label in labels_by_prefix.items()
            ],
            *[
                expr(f"avg(speed) FILTER (WHERE weather = '{label}') AS {prefix}_speed")
                for prefix, label in labels_by_prefix.items()
            ],
        )
        .withColumn("speed_ratio", try_divide("rainy_speed", "dry_speed"))
    )


def bottlenecks(
    pings: DataFrame,
    trips: DataFrame,
    places: int = 5,
    crawl_speed: float = SLOW_SPEED_THRESHOLD,
) -> DataFrame:
    """Return each route's top grid cells by number of pings below ``crawl_speed`` in the weekday evening rush hour."""
    rush_hour_pings = map_layers.filter_rush_hour_pings(
        pings.where(is_non_negative_speed() & geo.has_gps_fix()),
        trips.where(has_route()),
    )
    rank_window = Window.partitionBy("route_id").orderBy(
        desc("slow_pings"), "cell_row", "cell_col"
    )
    return (
        rush_hour_pings.withColumns(geo.to_grid_cell())
        .groupBy("route_id", "cell_row", "cell_col")
        .agg(
            expr("count(*) AS pings"),
            count_if(col("speed") < crawl_speed).alias("slow_pings"),
            expr("avg(speed) AS mean_speed"),
        )
        .where("slow_pings > 0")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
        .select(
            "route_id",
            "place",
            "cell_row",
            "cell_col",
            "pings",
            "slow_pings",
            "mean_speed",
        )
    )
