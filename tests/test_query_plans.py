"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re
from types import SimpleNamespace

import pytest

from buswake import session
from buswake.analytics import map_layers, traces, zones
from buswake.models.typical import ModelSpec, TypicalValues
from buswake.operators import cleaning, messages, responses
from buswake.operators.joins import join_summary, lookup_table
from buswake.operators.trips import with_trip_attributes
from buswake.plans import analyses
from buswake.plans.workspace import (
    read_raw_pings,
    create_seeded_store,
    read_stored_pings,
)
from buswake.sources.capture import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables by disabling automatic broadcast joins and lowering the AQE skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_map_layers_prune_partitions_and_push_down_filters(spark, data_dir, plan_of):
    store = create_seeded_store(spark, data_dir, "trip", "breadcrumb")
    layers = map_layers.build_standard_layers(store.breadcrumb.read(), store.trips())
    for layer_id in range(3, 8):
        assert re.search(r"PartitionFilters: \[.*ping_date", plan_of(layers[layer_id]))
    assert "EqualTo(trip_id,234279603)" in plan_of(layers[1])
    assert "GreaterThanOrEqual(latitude" in plan_of(layers[4])


def test_decoding_and_cleaning_avoid_python_udfs(spark, data_dir, plan_of):
    decoded_df = messages.decode_pings(
        read_table(spark, data_dir, "breadcrumb_message")
    )
    decode_plan = plan_of(decoded_df.where("accepted"))
    assert sum("from_json" in line for line in decode_plan.splitlines()) == 1
    assert not re.search(
        "Python|Pandas|Arrow|SinglePartition",
        decode_plan + plan_of(cleaning.clean(read_raw_pings(spark, data_dir))),
    )


def test_trip_summary_partitions_windows_by_slice_and_prunes_columns(
    spark, data_dir, plan_of
):
    plan = plan_of(
        traces.trip_summary(
            read_stored_pings(spark, data_dir),
            read_table(spark, data_dir, "stored_trip"),
        )
    )
    assert (
        re.search(r"hashpartitioning\(trip_id#\w+, slice#", plan)
        and "latitude" not in plan
    )


@pytest.mark.parametrize(
    "question", [zones.visits, zones.circle_traffic, zones.travel_times]
)
def test_zone_queries_use_broadcast_hash_join(spark, data_dir, plan_of, question):
    plan = plan_of(
        question(
            read_stored_pings(spark, data_dir), read_table(spark, data_dir, "map_zone")
        )
    )
    assert "BroadcastHashJoin" in plan and not re.search("NestedLoop|Cartesian", plan)


def test_point_sample_applies_window_limit_before_shuffle(spark, data_dir, plan_of):
    assert re.search(
        r"row_number\(\), 20, Partial",
        plan_of(analyses.map_point_sample(spark, data_dir)),
    )


def test_page_parsing_avoids_python_udfs(spark, data_dir, plan_of):
    plan = plan_of(
        responses.parse_page_sections(read_table(spark, data_dir, "stop_page"))
    )
    assert not re.search("EvalPython|InPandas|InArrow", plan)


def test_trip_attribute_join_splits_skewed_partitions(spark, plan_of, as_if_large):
    ids_df = spark.range(200_000, numPartitions=8)
    pings_df = ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id) AS trip_id", "xxhash64(id) AS noise"
    )
    trips_df = spark.range(200_000).selectExpr(
        "id AS trip_id", "id % 24 + 1 AS route_id"
    )
    joined_df = with_trip_attributes(pings_df, trips_df).selectExpr(
        "max(noise % route_id)"
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_coarse_model_levels_are_broadcast_when_finest_exceeds_limit(
    spark, plan_of, as_if_large
):
    df = spark.range(1000).selectExpr("id", "double(id % 7) AS speed")
    model = TypicalValues.fit(
        df,
        "speed",
        ModelSpec([["id % 5"], ["id % 500"]], ["id % 2"], 3),
        max_broadcast_rows=100,
    )
    joins = re.findall(
        r"^\(\d+\) (\w+Join)", plan_of(model.predict(df, "predicted")), re.MULTILINE
    )
    assert joins == ["BroadcastHashJoin", "SortMergeJoin", "BroadcastHashJoin"]


def test_join_summary_splits_skewed_partitions(spark, plan_of, as_if_large):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS noise"
    )
    joined_df = join_summary(df, df.groupBy("key").count(), ["key"]).selectExpr(
        "max(noise % count)"
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_lookup_table_is_broadcast_only_within_row_limit(spark, plan_of):
    for max_rows, expected_join in ((10, "BroadcastHashJoin"), (9, "SortMergeJoin")):
        assert expected_join in plan_of(
            spark.range(100).join(lookup_table(spark.range(10), max_rows), "id")
        )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(cluster_session)
