"""Plans for the map queries, their underlying filters, and the map data exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_extract

from buswake import schemas
from buswake.analytics import map_layers
from buswake.functions.speed import speed_band
from buswake.jobs import export
from buswake.operators import filters, geojson, points
from buswake.operators.simplify import simplify_traces
from buswake.operators.trips import with_trip_attributes
from buswake.plans.workspace import read_pings_and_trips, read_stored_pings
from buswake.session import repartition_if_small, make_work_path
from buswake.sources.capture import read_table
from buswake.sources.documents import write_documents
from buswake.sources.tsv import read_tsv


def calendar_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored pings to the week shown on the downtown map."""
    return filters.filter_by_date_range(
        read_stored_pings(spark, data_dir), *map_layers.DOWNTOWN_WEEK
    )


def time_of_day_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored pings to each day's evening rush hour."""
    return filters.filter_by_time_range(
        read_stored_pings(spark, data_dir), *map_layers.EVENING_RUSH
    )


def bbox_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored pings to the downtown bounding box."""
    return filters.filter_by_bbox(
        read_stored_pings(spark, data_dir), map_layers.DOWNTOWN
    )


def radius_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored pings to those within 1 km of the east-side point."""
    return filters.filter_by_radius(
        read_stored_pings(spark, data_dir),
        map_layers.EAST_SIDE,
        map_layers.EAST_SIDE_RADIUS_M,
    )


def trip_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map 1: the path and speeds of one trip."""
    return map_layers.trip_trace(read_stored_pings(spark, data_dir))


def route_trip_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map 2: one trip on route 20 in the evening rush hour."""
    return map_layers.route_trip_window(*read_pings_and_trips(spark, data_dir))


def trips_through_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map 3: the morning paths of the weekday trips that passed through the central block."""
    return map_layers.filter_trips_through_zone(*read_pings_and_trips(spark, data_dir))


def pings_near_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map 4: one morning's pings within 1 km of a point."""
    return map_layers.filter_pings_near_point(read_stored_pings(spark, data_dir))


def weather_day_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map 5: midday pings on one rainy day and one dry day."""
    return map_layers.filter_weather_day_pings(read_stored_pings(spark, data_dir)).drop(
        "tstamp", "trip_id"
    )


def zone_by_service_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map 6: a week of morning pings downtown, by service key."""
    return map_layers.zone_by_service_key(*read_pings_and_trips(spark, data_dir))


def weekday_rush_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map 7: all evening rush-hour pings of weekday trips."""
    return map_layers.weekday_rush_hour(*read_pings_and_trips(spark, data_dir))


def speed_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the map's speed band color to every stored ping."""
    return read_stored_pings(spark, data_dir).withColumn("speed_band", speed_band())


def trace_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trip's GPS trace with a 25 m tolerance and return the retained pings."""
    return simplify_traces(read_stored_pings(spark, data_dir))


def build_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all seven map layers as TSV and GeoJSON, and read back the features."""
    layers = map_layers.build_standard_layers(*read_pings_and_trips(spark, data_dir))
    output_dir = export.export_map_layers(spark, layers, make_work_path(spark, "maps"))
    layer_col = regexp_extract("name", "^layer-([0-9]+)/", 1).cast("int").alias("layer")
    return export.read_features(spark, f"{output_dir}/geojson").select(
        layer_col,
        "longitude",
        "latitude",
        "speed",
        "tstamp",
        "trip_id",
        "service_key",
        "weather",
    )


def map_layer_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all seven map layers, and summarize the data a map page loads through each layer's manifest."""
    layers = map_layers.build_standard_layers(*read_pings_and_trips(spark, data_dir))
    output_dir = make_work_path(spark, "maps")
    export.export_map_layers(spark, layers, output_dir)
    # Map 4 has timestamps but is unordered, so its first and last features are arbitrary.
    timestamp_cols = {
        name: expr(f"IF(layer = 4, NULL, {name})")
        for name in ("first_tstamp", "last_tstamp")
    }
    return export.describe_layers(spark, output_dir, layers).withColumns(timestamp_cols)


def cohort_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the weather-labeled pings partitioned by label, and summarize each written partition."""
    labeled_df = map_layers.filter_weather_day_pings(read_stored_pings(spark, data_dir))
    output_dir = export.export_partitioned(
        labeled_df, "weather", make_work_path(spark, "cohorts")
    )
    return (
        spark.read.schema(f"{schemas.BREADCRUMB_SCHEMA}, weather string")
        .parquet(output_dir)
        .groupBy("weather")
        .agg(
            expr("count(*) AS pings"),
            expr("count(DISTINCT trip_id) AS trips"),
            expr("min(tstamp) AS first_tstamp"),
            expr("max(tstamp) AS last_tstamp"),
        )
    )


def tsv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all pings with their trip's direction and service key as TSV, and read back the rows."""
    pings_df, trips_df = read_pings_and_trips(spark, data_dir)
    enriched_df = with_trip_attributes(
        repartition_if_small(pings_df), trips_df, "direction", "service_key"
    )
    output_dir = export.export_tsv(enriched_df, make_work_path(spark, "tsv"))
    return read_tsv(
        spark,
        output_dir,
        enriched_df.withColumn("tstamp", col("tstamp").cast("string")).schema.toDDL(),
    )


def tsv_points_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the captured point files into full-precision points with their line numbers."""
    files_df = read_table(spark, data_dir, "point_file").toDF("name", "body")
    return points.points(files_df).withColumnRenamed("name", "file_id")


def tsv_to_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the captured point files to a directory, convert them to GeoJSON, and read back the features."""
    source_dir = make_work_path(spark, "points")
    write_documents(
        read_table(spark, data_dir, "point_file").toDF("name", "piece"),
        source_dir,
        export.TSV_SUFFIX,
    )
    features_df = export.read_features(
        spark,
        export.convert_point_files(spark, source_dir, make_work_path(spark, "geojson")),
    )
    return features_df.select(
        col("name").cast("bigint").alias("file_id"), *features_df.columns[1:]
    )


def geojson_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize every stored ping as a GeoJSON Point feature."""
    return geojson.with_feature(
        repartition_if_small(read_stored_pings(spark, data_dir))
    ).select("trip_id", "tstamp", "feature")


def geojson_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one FeatureCollection per trip and day, and read each back with a summary of its contents."""
    output_dir = export.export_trip_days(
        read_stored_pings(spark, data_dir), make_work_path(spark, "collections")
    )
    return geojson.summarise_trip_day_collections(
        spark.read.text(output_dir).toDF("geojson")
    )
