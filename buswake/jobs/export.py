"""Export jobs for maps: TSV, GeoJSON, and Parquet partitioned by label.

Each job writes a new version of its ``export_dir``, which replaces the previous version once it is
complete, and returns the new version's path. See `buswake.sources.files.new_edition`.
"""

import json
import logging
from collections.abc import Iterable, Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, size, when

from buswake.operators import geojson, points
from buswake.session import (
    coalesce_small_files,
    checkpoint,
    run_in_parallel,
    make_work_path,
)
from buswake.sources import files, tsv
from buswake.sources.documents import (
    FRAGMENT_SUFFIX,
    DocumentSet,
    DocumentDelimiters,
    concat_fragments,
    write_documents,
)
from buswake.sources.files import new_edition

log = logging.getLogger(__name__)

TSV_SUFFIX = ".tsv"
GEOJSON_SUFFIX = ".geojson"

# Write one feature per line so that a collection can be read in splits.
_COLLECTION_FRAMING = DocumentDelimiters(
    f"{geojson.COLLECTION_OPENING}\n", ",\n", f"\n{geojson.COLLECTION_CLOSING}\n"
)

_EXTENT_AGGREGATES = [
    (agg, axis) for agg in ("min", "max") for axis in ("longitude", "latitude")
]


def export_tsv(df: DataFrame, export_dir: str) -> str:
    """Write a DataFrame as TSV files, each with a header line."""
    with new_edition(df.sparkSession, export_dir) as output_dir:
        tsv.write_tsv(df, output_dir)
    return output_dir


def export_partitioned(df: DataFrame, partition_col: str, export_dir: str) -> str:
    """Write one Parquet data set per value of ``label``, in folders like ``weather=rainy``."""
    with new_edition(df.sparkSession, export_dir) as output_dir:
        df.write.partitionBy(partition_col).parquet(output_dir)
    return output_dir


def export_trip_days(pings: DataFrame, export_dir: str) -> str:
    """Write one FeatureCollection per trip and day as newline-delimited JSON."""
    with new_edition(pings.sparkSession, export_dir) as output_dir:
        geojson.build_trip_day_collections(pings).select("geojson").write.text(
            output_dir
        )
    return output_dir


def convert_point_files(spark: SparkSession, source_path: str, export_dir: str) -> str:
    """Convert every ``NAME.tsv`` at or below ``source_path`` to a FeatureCollection ``NAME.geojson``.

    Each file split is processed by a single task, without shuffling its lines. Files with multiple
    splits are written as fragments in parallel and then concatenated.
    """
    point_files = DocumentSet(spark, source_path, TSV_SUFFIX)

    def build_features(splits: DataFrame) -> DataFrame:
        feature = when(
            col("is_point"), geojson.point_feature(geojson.OPTIONAL_PROPERTIES)
        )
        return points.parse_file_lines(
            point_files.read(splits, with_header=True)
        ).withColumn("piece", feature)

    with new_edition(spark, export_dir) as output_dir:
        num_written = write_documents(
            build_features(point_files.parts.where("whole")),
            output_dir,
            GEOJSON_SUFFIX,
            _COLLECTION_FRAMING,
        )
        if point_files.any_cut:
            partial_splits = point_files.parts.where("NOT whole")
            fragment_dir = make_work_path(spark, "fragments")
            fragments = build_features(partial_splits).withColumn(
                "name", expr("concat(name, '.', part)")
            )
            write_documents(
                fragments,
                fragment_dir,
                FRAGMENT_SUFFIX,
                DocumentDelimiters(separator=_COLLECTION_FRAMING.separator),
            )
            split_counts = partial_splits.groupBy("name").agg(expr("count(*) AS parts"))
            num_written += concat_fragments(
                split_counts,
                fragment_dir,
                output_dir,
                GEOJSON_SUFFIX,
                _COLLECTION_FRAMING,
            )
    log.info("%d collections written to %s", num_written, output_dir)
    return output_dir


def export_map_layers(
    spark: SparkSession, layers: Mapping[int, DataFrame], export_dir: str
) -> str:
    """Write layer N as text under ``tsv/layer-N`` and as FeatureCollections under ``geojson/layer-N``.

    A large layer comes in several files, whose names sort in the layer's order. The manifest ``dataN.json``,
    which lies in ``export`` itself and so never moves, lists those of the edition in force for a map page.
    """

    def write_tsv_and_build_features(layer_id: int, layer_df: DataFrame) -> DataFrame:
        checkpointed = checkpoint(layer_df)
        tsv.write_tsv(checkpointed, f"{output_dir}/tsv/layer-{layer_id}")
        file_index_sql = f"(monotonically_increasing_id() & {2**33 - 1}) DIV {tsv.MAX_LINES_PER_FILE}"
        name_sql = f"format_string('layer-{layer_id}/part-%06d-%05d', spark_partition_id(), {file_index_sql})"
        return geojson.with_feature(checkpointed).selectExpr(
            f"{name_sql} AS name", "feature AS piece"
        )

    def prepare_manifest(layer_id: int) -> dict:
        layer_dir = f"{output_dir}/geojson/layer-{layer_id}"
        if not files.matches(spark, f"{layer_dir}/*{GEOJSON_SUFFIX}"):
            files.write_text(
                spark,
                f"{layer_dir}/empty{GEOJSON_SUFFIX}",
                _COLLECTION_FRAMING.opening + _COLLECTION_FRAMING.closing,
            )
        file_names = sorted(files.list_names(spark, f"{layer_dir}/*{GEOJSON_SUFFIX}"))
        return {
            "layer": layer_id,
            "files": [
                f"{layer_dir.removeprefix(f'{export_dir}/')}/{name}"
                for name in file_names
            ],
        }

    with new_edition(spark, export_dir) as output_dir:
        feature_dfs = run_in_parallel(
            spark,
            *[
                partial(write_tsv_and_build_features, *layer)
                for layer in layers.items()
            ],
        )
        write_documents(
            reduce(DataFrame.union, feature_dfs),
            f"{output_dir}/geojson",
            GEOJSON_SUFFIX,
            _COLLECTION_FRAMING,
        )
        manifests = {
            manifest_path(export_dir, layer_id): json.dumps(
                prepare_manifest(layer_id), indent=2
            )
            for layer_id in layers
        }
    run_in_parallel(
        spark,
        *[partial(files.write_text, spark, *entry) for entry in manifests.items()],
    )
    return output_dir


def manifest_path(export_dir: str, layer_id: int) -> str:
    """Return the stable path of a layer's manifest. Paths in its ``files`` list are relative to the manifest."""
    return f"{export_dir}/data{layer_id}.json"


def describe_layers(
    spark: SparkSession, export_dir: str, layer_ids: Iterable[int]
) -> DataFrame:
    """Summarize the files in each layer's manifest: feature count, speed sum, extent, and first and last timestamp."""
    manifest_entries = [
        {"layer": layer_id, "place": position, "file": path}
        for layer_id in layer_ids
        for position, path in enumerate(
            json.loads(files.read_text(spark, manifest_path(export_dir, layer_id)))[
                "files"
            ]
        )
    ]
    # Layer files are small enough to read whole, as a browser does.
    collections = spark.read.text(
        [f"{export_dir}/{entry['file']}" for entry in manifest_entries], wholetext=True
    ).selectExpr(
        "substring_index(_metadata.file_path, '/', -4) AS file", "value AS body"
    )
    return (
        spark.createDataFrame(pa.Table.from_pylist(manifest_entries))
        .join(
            _summarize_per_file(
                geojson.explode_features(coalesce_small_files(collections))
            ),
            "file",
            "left",
        )
        .groupBy(
            col("layer").cast("int"), concat(lit("data"), "layer").alias("layer_name")
        )
        .agg(
            *[
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("features", "speed_sum")
            ],
            *[
                expr(f"{agg}({agg}_{axis}) AS {agg}_{axis}")
                for agg, axis in _EXTENT_AGGREGATES
            ],
            expr("min_by(first_tstamp, place) AS first_tstamp"),
            expr("max_by(last_tstamp, place) AS last_tstamp"),
        )
    )


def _summarize_per_file(features: DataFrame) -> DataFrame:
    return features.groupBy("file").agg(
        expr("count(*) AS features"),
        expr("sum(speed) AS speed_sum"),
        *[expr(f"{agg}({axis}) AS {agg}_{axis}") for agg, axis in _EXTENT_AGGREGATES],
        expr("min_by(tstamp, feature_no) AS first_tstamp"),
        expr("max_by(tstamp, feature_no) AS last_tstamp"),
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the GeoJSON exports at or below ``path`` as one row per feature, with its file's ``name``."""
    collections = DocumentSet(spark, path, GEOJSON_SUFFIX)
    features = geojson.explode_features(collections.read(collections.parts))
    if not collections.any_cut:
        return features.drop("part")
    preceding_window = (
        Window.partitionBy("name")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_offsets = (
        collections.read(collections.parts.where("NOT whole"))
        .select("name", "part", size(geojson.extract_feature_lines()).alias("features"))
        .select(
            "name", "part", F.sum("features").over(preceding_window).alias("earlier")
        )
    )
    file_feature_no = expr("CAST(feature_no + coalesce(earlier, 0) AS int)")
    return (
        features.join(split_offsets, ["name", "part"], "left")
        .withColumn("feature_no", file_feature_no)
        .drop("part", "earlier")
    )
