from collections import Counter

import pytest

from buswake.llm import sharding
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_same_rows, collect_rows


def test_slot_table_is_balanced_and_independent_of_shard_order():
    slot_table = sharding.build_slot_table(range(50))
    assert set(Counter(slot_table).values()) == {1310, 1311}
    assert slot_table == sharding.build_slot_table([*reversed(range(50)), 7])


@pytest.mark.parametrize(
    ("shards", "slots"),
    [([1], 65_536), ([1], 1), ([], 7), (range(8), 7), ([1], 2**31 - 1)],
)
def test_build_slot_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        sharding.build_slot_table(shards, slots)


def test_distributes_rows_evenly_without_shuffle(spark, capsys):
    sharded_df = sharding.assign_shards(spark.range(100_000), range(10), key="id")
    sharded_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert all(
        9_500 < row_count < 10_500
        for _, row_count in sharded_df.groupBy("shard").count().collect()
    )


def test_removing_a_shard_reassigns_its_rows_and_few_others(spark):
    moved_df = sharding.find_moved_rows(
        spark.range(100_000), range(20), range(1, 20), key="id"
    )
    counts_by_old_shard = dict(moved_df.groupBy("old_shard").count().collect())
    assert (
        4_500 < counts_by_old_shard.pop(0) < 5_500
        and sum(counts_by_old_shard.values()) < 1_000
    )


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_DOCUMENTS).selectExpr("*", "'stale' AS shard")
    sharding.write_shards(docs, str(tmp_path / "shards"), [3, 5], slots=7)
    stored_df = sharding.read_shards(spark, str(tmp_path / "shards"), DOCUMENT_SCHEMA)
    assert_same_rows(stored_df.drop("shard"), EDGE_CASE_DOCUMENTS)
    assignments = set(collect_rows(stored_df.select("doc_id", "shard")))
    assert len(assignments) == len(dict(EDGE_CASE_DOCUMENTS)) and {
        shard for _, shard in assignments
    } == {3, 5}
