"""End-to-end tests of the plans and the pipeline on full sample tables and on empty tables."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from buswake.llm import plans, plans_sql
from buswake.session import stage_to_parquet
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, token_ids
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.llm.test_packing import get_sequence_lengths
from tests.support import assert_same_rows, collect_rows

TABLES = ("documents", "labels", "benchmark", "embeddings", "pages")
PLANS_WITH_SQL = (
    "backoff_scores",
    "near_duplicate_classes",
    "nearest_vectors",
    "benchmark_overlap",
    "archived_pages",
)
PLANS_WITHOUT_SQL = (
    "packed_pieces",
    "sharded_documents",
    "token_file_index",
    "quality_scores",
)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, data_dir, name):
    result = getattr(plans, name)(spark, data_dir)
    expected = run_sql(data_dir, getattr(plans_sql, name.upper()))
    assert result.columns == expected.column_names and expected.num_rows
    assert_same_rows(result, expected)


def test_token_checksums_match_reference_tokenizer(spark, data_dir):
    doc_ids, texts = zip(
        *collect_rows(
            run_sql(data_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
        )
    )
    ids = token_ids(texts, 2)
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert_same_rows(plans.token_file_index(spark, data_dir), list(expected))

    pieces = collect_rows(plans.packed_pieces(spark, data_dir))
    tokens_by_doc = {doc_id: [*tokens[:-1], 0] for doc_id, tokens in zip(doc_ids, ids)}
    chunks = [
        (doc_id, start, tokens[start : start + 2048])
        for doc_id, tokens in tokens_by_doc.items()
        for start in range(0, len(tokens), 2048)
    ]
    expected = [
        (doc_id, start // 2048, start, len(chunk), checksum(chunk))
        for doc_id, start, chunk in chunks
    ]
    assert_same_rows([row[:5] for row in pieces], expected)
    sequence_lengths = get_sequence_lengths([(*row[5:], row[3]) for row in pieces])
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.99 * 2048 * len(
        sequence_lengths
    )


def test_every_pipeline_stage_takes_effect(spark, data_dir):
    tables = [plans.read_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(stage_to_parquet(stage(spark, tables[-1], data_dir), name))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    raw_ids, filtered_ids, deduped_ids, clean_ids, packed_ids = (
        {row[0] for row in collect_rows(table.select("doc_id"))} for table in tables
    )
    assert raw_ids > filtered_ids > deduped_ids > clean_ids == packed_ids
    assert deduped_ids == {
        row[0]
        for row in brute_force_near_duplicates(
            collect_rows(tables[1].select("doc_id", "text")), 5
        )
        if row[-1]
    }
    assert clean_ids == deduped_ids - {
        row[0]
        for row in collect_rows(run_sql(data_dir, plans_sql.BENCHMARK_OVERLAP))
        if row[-1]
    }


def test_each_stage_handles_edge_case_rows(spark, data_dir):
    docs = documents(spark, EDGE_CASE_DOCUMENTS).selectExpr(
        "*", "string(NULL) AS source", "string(NULL) AS lang"
    )
    docs = stage_to_parquet(
        docs.withColumn("doc_id", docs.doc_id + 10**6).withColumn(
            "tags", expr("map('a', 1)")
        ),
        "odd",
    )
    with ThreadPoolExecutor(4) as pool:
        results = list(
            pool.map(
                lambda stage: stage[1](spark, docs, data_dir).toArrow(),
                corpus_pipeline.STAGES,
            )
        )
    assert all(result.column_names == docs.columns for result in results[:-1])
    filtered_counts, deduped_counts, clean_counts, packed_counts = (
        Counter(result["doc_id"].to_pylist()) for result in results
    )
    input_counts = Counter(row.doc_id for row in docs.collect())
    assert filtered_counts == input_counts - Counter([10**6 - 5, 10**6 + 1, 10**6 + 2])
    assert deduped_counts == input_counts - Counter([10**6 + 8])
    assert (
        clean_counts == input_counts
        and set(packed_counts - input_counts) == {10**6 + 7}
        and packed_counts >= input_counts
    )


def test_empty_tables_produce_empty_results(spark, data_dir, tmp_path):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    jobs = [
        corpus_pipeline.run,
        *(getattr(plans, name) for name in PLANS_WITH_SQL + PLANS_WITHOUT_SQL),
    ]
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs)
        ) == [[]] * len(jobs)
