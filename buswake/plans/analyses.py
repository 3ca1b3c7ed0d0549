"""Analyses of the stored history: trips, speeds, zones and grid cells."""

from pyspark.sql import DataFrame, SparkSession

from buswake.analytics import grids, service, speeds, traces, zones
from buswake.plans.workspace import read_pings_and_trips, read_stored_pings
from buswake.sources.capture import read_table


def _read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "map_zone")


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each trip's start and end times, distance and speed."""
    return traces.trip_summary(*read_pings_and_trips(spark, data_dir))


def trip_dwells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and duration of each stationary period within a trip."""
    return traces.dwells(read_stored_pings(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the GPS traces, with the last known position before each."""
    return traces.reporting_gaps(*read_pings_and_trips(spark, data_dir))


def gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored pings whose change in position implies an implausible speed."""
    return traces.gps_jumps(read_stored_pings(spark, data_dir))


def route_hour_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed profile of each route by direction, service key and hour."""
    return speeds.route_hour_profile(*read_pings_and_trips(spark, data_dir))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed percentiles per route and hour."""
    return speeds.route_hour_percentiles(*read_pings_and_trips(spark, data_dir))


def weather_speed_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's midday speed on the rainy day and the dry day."""
    return speeds.compare_speeds_by_weather(*read_pings_and_trips(spark, data_dir))


def rush_hour_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five grid cells per route with the most slow pings in the evening rush hour."""
    return speeds.bottlenecks(*read_pings_and_trips(spark, data_dir))


def vehicle_layovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vehicle's trips per day, with the layovers and overlaps between them."""
    return service.layovers(*read_pings_and_trips(spark, data_dir))


def fleet_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trips and vehicles per route and 15-minute window."""
    return service.fleet_in_service(*read_pings_and_trips(spark, data_dir))


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that ran close to another bus with the same route and direction."""
    return service.bunching(*read_pings_and_trips(spark, data_dir))


def zone_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pings, trips and speed per bounding box, day and service key."""
    return zones.box_traffic(
        *read_pings_and_trips(spark, data_dir), _read_zones(spark, data_dir)
    )


def place_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips in each circular zone, with first and last seen times and minimum distance to the centre."""
    return zones.circle_traffic(
        read_stored_pings(spark, data_dir), _read_zones(spark, data_dir)
    )


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's entry and exit times for each bounding box."""
    return zones.visits(
        read_stored_pings(spark, data_dir), _read_zones(spark, data_dir)
    )


def zone_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between consecutive buses per bounding box, route and direction."""
    return zones.headways(
        *read_pings_and_trips(spark, data_dir), _read_zones(spark, data_dir)
    )


def zone_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rider wait per route and bounding box, and the excess wait due to irregular headways."""
    return zones.waiting_times(
        *read_pings_and_trips(spark, data_dir), _read_zones(spark, data_dir)
    )


def transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute connection counts and transfer wait times between routes in each circular zone."""
    return zones.transfer_waits(
        *read_pings_and_trips(spark, data_dir), _read_zones(spark, data_dir)
    )


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of observed travel times between bounding boxes."""
    return zones.travel_times(
        read_stored_pings(spark, data_dir), _read_zones(spark, data_dir)
    )


def speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a speed heat map at three zoom levels."""
    return grids.speed_grid(read_stored_pings(spark, data_dir))


def approx_trips_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of trips and vehicles per grid cell."""
    return grids.coverage(*read_pings_and_trips(spark, data_dir))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly downsample pings for plotting while still covering every street."""
    return grids.point_sample(read_stored_pings(spark, data_dir))


def congestion_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group congested grid cells into connected components."""
    return grids.congestion_regions(read_stored_pings(spark, data_dir))


def travel_time_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path from the city centre to every cell, weighted by observed travel time."""
    return grids.travel_time_reach(read_stored_pings(spark, data_dir))
