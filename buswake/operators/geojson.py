"""Serialise points to GeoJSON and parse GeoJSON back into rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, from_json, lit, posexplode, split

from buswake.functions.planning import with_pushdown_barrier
from buswake.operators.filters import ping_date

# Columns included as string properties of a feature, alongside speed.
OPTIONAL_PROPERTIES = ("tstamp", "trip_id", "direction", "service_key", "weather")

# Six decimal places give a precision of about ten centimetres.
COORDINATE_DECIMALS = 6

COLLECTION_OPENING = '{"type":"FeatureCollection","features":['
COLLECTION_CLOSING = "]}"

_PROPERTIES = ", ".join(
    ["speed: bigint", *[f"{name}: string" for name in OPTIONAL_PROPERTIES]]
)
_FEATURE_SCHEMA = (
    f"geometry struct<coordinates: array<double>>, properties struct<{_PROPERTIES}>"
)


def point_feature(properties: Sequence[str] = ()) -> Column:
    """Serialise a row as a GeoJSON Point feature, with longitude first and speed truncated to an integer."""
    property_exprs = "".join(
        f", CAST({name} AS string) AS {name}" for name in properties
    )
    coordinate_exprs = ", ".join(
        f"round({axis}, {COORDINATE_DECIMALS})" for axis in ("longitude", "latitude")
    )
    return expr(
        f"""to_json(struct(
            'Feature' AS type,
            struct('Point' AS type, array({coordinate_exprs}) AS coordinates) AS geometry,
            struct(try_cast(speed AS bigint) AS speed{property_exprs}) AS properties), map('ignoreNullFields', 'true'))"""
    )


def with_feature(points: DataFrame) -> DataFrame:
    """Add a GeoJSON ``feature`` column, including any optional properties present in ``points``."""
    return points.withColumn(
        "feature",
        point_feature([name for name in OPTIONAL_PROPERTIES if name in points.columns]),
    )


def build_trip_day_collections(pings: DataFrame) -> DataFrame:
    """Build one ``geojson`` FeatureCollection per trip and calendar day, with features ordered by timestamp.

    A trip has at most one stored ping per second, so no collection exceeds 86,400 features.
    """
    sorted_features = expr(
        "array_join(sort_array(collect_list(struct(tstamp, feature))).feature, ',')"
    )
    # Repartition before serialising to JSON so that only the five narrow columns are shuffled.
    repartitioned = pings.withColumn("ping_date", ping_date(pings)).repartition(
        "trip_id", "ping_date"
    )
    return (
        repartitioned.withColumn("feature", point_feature(["tstamp", "trip_id"]))
        .groupBy("trip_id", "ping_date")
        .agg(
            concat(
                lit(COLLECTION_OPENING), sorted_features, lit(COLLECTION_CLOSING)
            ).alias("geojson")
        )
    )


def summarise_trip_day_collections(collections: DataFrame) -> DataFrame:
    """Summarise each collection from `build_trip_day_collections` using only its ``geojson`` string."""
    schema = "features array<struct<properties: struct<speed: bigint, tstamp: string, trip_id: string>>>"
    return collections.withColumn(
        "held", from_json("geojson", schema)["features"]["properties"]
    ).selectExpr(
        "CAST(held[0].trip_id AS bigint) AS trip_id",
        "CAST(held[0].tstamp AS date) AS ping_date",
        "CAST(size(held) AS bigint) AS features",
        "aggregate(held.speed, 0L, (total, speed) -> try_add(total, coalesce(speed, 0L))) AS speed_sum",
        "held[0].tstamp AS first_tstamp",
        "element_at(held, -1).tstamp AS last_tstamp",
        "geojson",
    )


def extract_feature_lines(body_col: str = "body") -> Column:
    """Extract feature strings from a full or partial collection formatted with one feature per line."""
    return F.filter(
        split(body_col, "\n"), lambda line: line.startswith('{"type":"Feature",')
    )


def explode_features(collections: DataFrame) -> DataFrame:
    """Parse each line from `extract_feature_lines` into a row, indexed from 0, with the collection's other columns first."""
    passthrough_cols = collections.drop("body").columns
    return (
        collections.select(
            *passthrough_cols,
            posexplode(extract_feature_lines()).alias("feature_no", "line"),
        )
        .withColumn(
            "feature",
            with_pushdown_barrier(
                from_json("line", _FEATURE_SCHEMA, {"mode": "FAILFAST"})
            ),
        )
        .selectExpr(
            *passthrough_cols,
            "feature_no",
            "feature.geometry.coordinates[0] AS longitude",
            "feature.geometry.coordinates[1] AS latitude",
            "feature.properties.*",
        )
    )
