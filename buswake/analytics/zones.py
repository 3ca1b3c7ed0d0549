"""Traffic metrics for all manually maintained zones at once. A ping counts in every zone that contains it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct

from buswake.analytics.traces import steps
from buswake.functions import clock, geo
from buswake.operators.filters import ping_date
from buswake.operators.medians import compute_medians
from buswake.operators.sequences import runs, with_lag
from buswake.operators.trips import (
    select_trips_with_route_and_direction,
    with_trip_attributes,
)
from buswake.operators.zones import within_bbox, join_boxes, join_circles
from buswake.session import checkpoint


def box_traffic(pings: DataFrame, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute ping count, trip count and mean non-negative speed per box zone, date and service key."""
    per_trip = (
        join_boxes(pings, zones)
        .groupBy("zone_id", ping_date(pings).alias("ping_date"), "trip_id")
        .agg(
            expr("count(*) AS pings"),
            expr("count_if(speed >= 0) AS forward"),
            expr("sum(speed) FILTER (WHERE speed >= 0) AS speeds"),
        )
    )
    return (
        with_trip_attributes(per_trip, trips, "service_key")
        .groupBy("zone_id", "ping_date", "service_key")
        .agg(
            expr("sum(pings) AS pings"),
            expr("count(*) AS trips"),
            expr("try_divide(sum(speeds), sum(forward)) AS mean_speed"),
        )
    )


def circle_traffic(pings: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute ping count, first and last timestamp, and minimum distance to the centre per circle zone and trip."""
    return (
        join_circles(pings, zones)
        .groupBy("zone_id", "trip_id")
        .agg(
            expr("count(*) AS pings"),
            expr("min(tstamp) AS first_seen"),
            expr("max(tstamp) AS last_seen"),
            expr("min(distance_m) AS nearest_m"),
        )
    )


def visits(pings: DataFrame, zones: DataFrame) -> DataFrame:
    """Sessionize pings into box zone visits. ``left_at`` is the next ping's time, or null if the trip ended inside."""
    zone_pings = join_boxes(
        steps(pings.where(geo.has_gps_fix()), "latitude", "longitude", ahead=True),
        zones,
    )
    is_zone_entry = ~within_bbox("prev_latitude", "prev_longitude").eqNullSafe(True)
    return runs(
        zone_pings, ["trip_id", "zone_id"], is_zone_entry, last=["next_tstamp"]
    ).selectExpr(
        "zone_id",
        "trip_id",
        "started AS entered",
        "ended AS last_inside",
        "pings",
        "next_tstamp AS left_at",
    )


def entries(pings: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each trip's first timestamp inside each box zone as ``passed_at``."""
    return (
        join_boxes(pings, zones)
        .groupBy("zone_id", "trip_id")
        .agg(expr("min(tstamp) AS passed_at"))
    )


def headways(pings: DataFrame, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the seconds between consecutive buses at each box zone, per route, direction and day."""
    zone_entries = checkpoint(
        with_trip_attributes(
            entries(pings, zones), select_trips_with_route_and_direction(trips)
        ).withColumn("day", col("passed_at").cast("date"))
    )
    order_columns = ["passed_at", "trip_id"]
    return with_lag(
        zone_entries,
        ["zone_id", "route_id", "direction", "day"],
        order_columns,
        order_columns,
    ).select(
        "zone_id",
        "trip_id",
        "route_id",
        "direction",
        "passed_at",
        col("prev_trip_id").alias("previous_trip_id"),
        clock.seconds_between("prev_passed_at", "passed_at").alias("headway_s"),
    )


def waiting_times(pings: DataFrame, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the expected wait of a randomly arriving rider from `headways`, per box zone, route and direction.

    More riders arrive during long headways than short ones, so the mean wait is half the mean headway only if
    buses are evenly spaced. ``excess_wait_s`` is the additional wait caused by irregular headways.
    """
    return (
        headways(pings, trips, zones)
        .where("headway_s IS NOT NULL")
        .groupBy("zone_id", "route_id", "direction")
        .agg(
            expr("count(*) AS headways"),
            expr("avg(headway_s) AS mean_headway_s"),
            expr("max(headway_s) AS longest_headway_s"),
            expr(
                "try_divide(sum(headway_s * headway_s), 2 * sum(headway_s)) AS mean_wait_s"
            ),
        )
        .withColumn("excess_wait_s", expr("mean_wait_s - mean_headway_s / 2"))
    )


def transfer_waits(
    pings: DataFrame, trips: DataFrame, zones: DataFrame, max_wait_s: int = 3600
) -> DataFrame:
    """Compute arrivals, connections and median wait for each transfer between two routes at each circle zone.

    A trip arrives at its first ping in the zone and departs at its last. To avoid a pairwise join of trips,
    arrivals are counted per second, replicated for every possible onward service, and sorted with that service's
    departures in time buckets of ``max_wait_s``. Each departure is also replicated into the preceding bucket.
    """
    zone_visits = checkpoint(
        with_trip_attributes(
            circle_traffic(pings, zones), select_trips_with_route_and_direction(trips)
        ).select(
            "zone_id",
            struct("route_id", "direction").alias("service"),
            clock.to_epoch_seconds("first_seen").alias("arrived"),
            clock.to_epoch_seconds("last_seen").alias("left"),
        )
    )
    time_bucket = f"floor(second / {max_wait_s})"
    departures = zone_visits.selectExpr(
        "zone_id", "service AS onward", "left AS second"
    ).distinct()
    transfer_candidates = (
        zone_visits.groupBy("zone_id", "service", col("arrived").alias("second"))
        .count()
        .join(departures.select("zone_id", "onward").distinct(), "zone_id")
        .where("service.route_id <> onward.route_id")
        .withColumn("period", expr(time_bucket))
    )
    bucketed_departures = departures.selectExpr(
        "*",
        "second AS leaves",
        f"explode(array({time_bucket} - 1, {time_bucket})) AS period",
    )
    next_departure_window = Window.partitionBy("zone_id", "onward", "period").orderBy(
        desc("second")
    )
    return (
        transfer_candidates.unionByName(bucketed_departures, allowMissingColumns=True)
        .withColumn("wait", F.min("leaves").over(next_departure_window) - col("second"))
        .where("leaves IS NULL")
        .groupBy(
            "zone_id",
            col("service.route_id").alias("from_route"),
            col("service.direction").alias("from_direction"),
            col("onward.route_id").alias("to_route"),
            col("onward.direction").alias("to_direction"),
        )
        .agg(
            expr("sum(count) AS arrivals"),
            expr(f"sum(IF(wait <= {max_wait_s}, count, 0)) AS connections"),
            # Waits are whole seconds up to max_wait_s, which bounds the exact median's aggregation buffer.
            expr(
                f"percentile(IF(wait <= {max_wait_s}, wait, NULL), 0.5, count) AS median_wait_s"
            ),
        )
    )


def travel_times(pings: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute minimum, median and maximum entry-to-entry time between two box zones, over trips that entered both.

    Pings are first aggregated to one entry per trip and zone, so each trip contributes at most one
    observation to each result row, regardless of its length.
    """
    itineraries = (
        entries(pings, zones)
        .groupBy("trip_id")
        .agg(expr("sort_array(collect_list(struct(passed_at, zone_id))) AS itinerary"))
    )
    legs = (
        itineraries.selectExpr("itinerary", "explode(itinerary) AS origin")
        .selectExpr(
            "origin",
            "explode(filter(itinerary, entry -> entry.passed_at > origin.passed_at)) AS target",
        )
        .select(
            expr("origin.zone_id AS from_zone"),
            expr("target.zone_id AS to_zone"),
            clock.seconds_between("origin.passed_at", "target.passed_at").alias(
                "seconds"
            ),
        )
    )
    return compute_medians(legs, ["from_zone", "to_zone"], "seconds").selectExpr(
        "from_zone",
        "to_zone",
        "size AS trips",
        "least AS min_s",
        "median AS median_s",
        "greatest AS max_s",
    )
