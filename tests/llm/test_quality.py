import random

import pytest
from pyspark.sql.functions import array_join, expr, get

from buswake.llm import plans, quality, site_priors, url_filter
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import make_df, collect_rows

SCORED_PAGE_SCHEMA = "host string, path string, text_score double"


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, good boolean")


def test_rejects_low_quality_and_toxic_documents_and_keeps_clean_ones_in_holdout(
    spark, large_dir
):
    docs, labels_df = (
        plans.read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    predictions_df = quality.classify(
        docs,
        plans.fit_quality_model(docs, labels_df.where("doc_id % 4 > 0")),
        **plans.SITE
    )
    holdout_df = predictions_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id")
    keep_rates = {
        row[:2]: row[2]
        for row in holdout_df.groupBy("quality", "toxic")
        .agg(expr("avg(int(kept))"))
        .collect()
    }
    assert (
        keep_rates[1, 0] > 0.98 and keep_rates[0, 0] < 0.05 and keep_rates[1, 1] < 0.2
    )


def test_estimate_prior_recovers_host_and_path_variance_ratios(spark):
    rng, path_stats = random.Random(1), []
    for host in range(400):
        host_mean = rng.gauss(0.5, 0.04)
        for _ in range(rng.randint(1, 8)):
            path_mean = rng.gauss(host_mean, 0.06)
            scores = [rng.gauss(path_mean, 0.1) for _ in range(rng.randint(1, 30))]
            path_stats.append(
                (
                    host,
                    float(len(scores)),
                    sum(scores),
                    sum(score**2 for score in scores),
                )
            )
    prior = site_priors.estimate_prior(
        make_df(
            spark, "host bigint, size double, total double, squares double", path_stats
        )
    )
    assert prior == pytest.approx((0.5, 0.4**2, 0.6**2), rel=0.2)


def test_site_priors_resolve_borderline_documents_and_shrink_sparse_sites_toward_mean(
    spark,
):
    rng = random.Random(2)
    sites = {
        ("good", "a"): 0.9,
        ("good", "spam"): 0.15,
        ("good", "b"): 0.9,
        ("good", "c"): 0.9,
    }
    sites |= {("bad", path): 0.1 for path in "abcd"}
    rows = [
        (*site, float(rng.random() < rate))
        for site, rate in sites.items()
        for _ in range(200)
    ]
    borderline_pages = [
        ("good", "a"),
        ("good", "new"),
        ("good", "spam"),
        ("bad", "a"),
        ("tiny", "a"),
        (None, None),
    ]
    scored_df = make_df(
        spark,
        SCORED_PAGE_SCHEMA,
        [*rows, ("tiny", "a", 0.0), *[(*site, 0.5) for site in borderline_pages]],
    )
    posteriors = {
        row[:2]: row[-1]
        for row in collect_rows(
            site_priors.with_site_posteriors(scored_df).where("text_score = 0.5")
        )
    }
    assert posteriors[None, None] == pytest.approx(0.5)
    assert posteriors["good", "a"] > posteriors["good", "new"] > 0.55
    assert (
        posteriors["good", "spam"] < 0.3
        and posteriors["bad", "a"] < posteriors["tiny", "a"] < 0.5
    )


def test_handles_edge_case_rows_with_sites_parsed_from_urls(spark):
    # "grrr" is a synthetic marker word for the negative examples.
    rows = [
        (100 + n, generate_text(n, 50, 300) + " grrr" * (n % 4 == 0))
        for n in range(200)
    ]
    docs = documents(
        spark, [*rows, *EDGE_CASE_DOCUMENTS, (99, "Grrr! " + generate_text(0, 40))]
    )
    labels_df = labels(
        spark,
        [
            *[(doc_id, doc_id % 4 > 0) for doc_id, _ in rows],
            (3, None),
            (None, True),
            (404, True),
        ],
    )
    model = quality.fit_text_model(docs, labels_df, max_training_rows=150)
    assert model.lexicon == ("grrr",)
    docs = docs.withColumn(
        "url", expr("concat('https://h', doc_id % 3, '.example/p/', doc_id)")
    )
    site_cols = array_join(url_filter.host_labels("url"), "."), get(
        url_filter.path_segments("url"), 0
    )
    filtered_df = quality.drop_low_quality(docs, model, *site_cols)
    ids = [row.doc_id for row in filtered_df.select("doc_id").collect()]
    assert (
        filtered_df.columns == docs.columns
        and not {-5, 1, 2, 99} & set(ids)
        and None in ids
    )
    assert set(ids) & set(range(100, 300)) == {
        doc_id for doc_id, _ in rows if doc_id % 4
    }


def test_keeps_documents_with_neutral_score_when_labels_are_empty(spark):
    docs = documents(spark, [(1, "some words"), (1, "some words")])
    predictions_df = quality.classify(
        docs, quality.fit_text_model(docs, labels(spark, [])), "kept", "score"
    )
    assert (
        collect_rows(predictions_df.select("doc_id", "score", "kept"))
        == [(1, 0.5, True)] * 2
    )
