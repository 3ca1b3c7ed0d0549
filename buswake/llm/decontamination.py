"""Detect benchmark text in training documents by winnowing (Schleimer et al., 2003), using only built-in functions.

A window of words contains several k-grams, and its fingerprint is their minimum hash. Identical windows select
the same k-gram, so joining both sides on fingerprint finds every shared window, even though adjacent windows
usually select the same k-gram and fewer than a third of the k-grams enter the join. Each match is then expanded
to the surrounding candidate windows, which are verified word for word.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    arrays_zip,
    col,
    collect_set,
    explode_outer,
    expr,
    inline,
    least,
    lit,
    size,
    split,
    translate,
    xxhash64,
)

from buswake.functions.planning import with_pushdown_barrier
from buswake.llm.words import select_id_and_text
from buswake.operators.joins import lookup_table
from buswake.session import repartition_if_small, stage_to_parquet

# All ASCII characters except lowercase letters and digits.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Find every occurrence of ``window_words`` consecutive words from a benchmark item (``item_id``, ``text``).

    A shorter, non-empty item is treated as a single window. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A to Z lowercased. ``gram_words`` affects only performance. Short items also add cost: each
    distinct window length needs another round of hashing within the same scan.

    Returns one row per ``doc_id`` with its word count ``n_words``, matched word count ``n_hit``, merged match
    ``spans`` (0-based ``start``, exclusive ``end``), and matched ``item_ids`` as sorted strings. Null or empty
    text has no words. Rows sharing an id are aggregated into one result row, as are all rows with a null id.
    Items sharing an id count once; an item with a null id produces matches but is not listed. Other columns are
    ignored. Empty ``docs`` yields no rows, and an empty ``benchmark`` yields no matches.
    """
    texts = select_id_and_text(docs)
    items = _with_words(
        benchmark.selectExpr("CAST(item_id AS string) AS item_id", "text")
    ).where("size(words) > 0")
    windows = _fingerprint_windows(
        items.withColumn("span", least(size("words"), lit(window_words))), gram_words
    )
    passages = stage_to_parquet(
        windows.groupBy(_passage_column(), "span", "fingerprint", "shift").agg(
            collect_set("item_id").alias("item_ids")
        ),
        "passages",
    )
    candidates = stage_to_parquet(
        _find_candidates(repartition_if_small(texts), passages, gram_words), "suspects"
    )
    matches = _extract_candidate_passages(
        texts, candidates.where("size(places) > 0")
    ).join(passages.select("passage", "item_ids"), "passage")
    matched_spans = _merge_spans(matches).withColumnRenamed("doc_id", "found_in")
    return candidates.join(
        matched_spans, expr("doc_id <=> found_in"), "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(aggregate(spans, 0L, (total, span) -> total + span.end - span.start), 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop every document whose id has a match in `find_contamination`, preserving all columns."""
    contaminated_ids = lookup_table(
        find_contamination(docs, benchmark, **options)
        .where("n_hit > 0")
        .select("doc_id")
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _with_words(df: DataFrame) -> DataFrame:
    lowercased = translate(
        col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    return df.withColumn(
        "words", with_pushdown_barrier(array_remove(split(lowercased, _SEPARATORS), ""))
    ).drop("text")


def _passage_column() -> Column:
    return expr("array_join(slice(words, start + 1, span), ' ') AS passage")


def _fingerprint_windows(df: DataFrame, gram_words: int) -> DataFrame:
    """Explode ``words`` into sliding windows of length ``span``, or one row with a null ``start`` if none fits.

    ``fingerprint`` identifies the window's leftmost minimum-hash k-gram, which is at word offset ``shift``.
    ``fresh`` is false if the previous window selected the same k-gram.
    """
    # xxhash64 skips nulls, so k-grams are simply truncated for short windows.
    gram_sql = ", ".join(
        f"IF(span > {offset}, words[at + {offset}], NULL)"
        for offset in range(gram_words)
    )
    hashes_sql = f"transform(sequence(0, size(words) - least(span, {gram_words})), at -> xxhash64({gram_sql}))"
    return (
        df.withColumn(
            "grams",
            with_pushdown_barrier(expr(f"IF(size(words) >= span, {hashes_sql}, NULL)")),
        )
        .withColumn("width", expr(f"greatest(span - {gram_words}, 0) + 1"))
        .withColumn(
            "start",
            expr(
                "explode_outer(IF(grams IS NULL, NULL, sequence(0, size(grams) - width)))"
            ),
        )
        .withColumn("choices", expr("slice(grams, start + 1, width)"))
        .withColumn("least", array_min("choices"))
        .withColumn("shift", expr("CAST(array_position(choices, least) - 1 AS int)"))
        .withColumn("fingerprint", xxhash64("least", "span"))
        .withColumn(
            "fresh",
            expr("start = 0 OR shift = width - 1 OR get(grams, start - 1) <= least"),
        )
    )


def _find_candidates(
    texts: DataFrame, passages: DataFrame, gram_words: int
) -> DataFrame:
    """Return each document's ``n_words`` and candidate passage positions (``places``) from fingerprint matches."""
    window_lengths = [row.span for row in passages.select("span").distinct().collect()]
    benchmark_fingerprints = lookup_table(
        passages.groupBy("fingerprint").agg(collect_set("shift").alias("shifts"))
    )
    tokenized = _with_words(texts).withColumn("n_words", size("words").cast("long"))
    return (
        _fingerprint_windows(
            tokenized.withColumn(
                "span", explode_outer(lit(window_lengths).cast("array<int>"))
            ),
            gram_words,
        )
        .where("start IS NULL OR fresh")
        .select("doc_id", "n_words", "span", "start", "shift", "fingerprint")
        .join(benchmark_fingerprints, "fingerprint", "left")
        # Keep each document's first row even without a match, to preserve its word count.
        .where("shifts IS NOT NULL OR coalesce(start, 0) = 0")
        .withColumn("back", explode_outer("shifts"))
        .withColumn("start", expr("start + shift - back"))
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            expr(
                "collect_set(IF(start BETWEEN 0 AND n_words - span, struct(start, span), NULL)) AS places"
            ),
        )
    )


def _extract_candidate_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract each candidate ``passage`` from ``start`` to ``end``. Only candidate documents are re-tokenized."""
    candidates = candidates.selectExpr("doc_id AS suspect", "places")
    join_condition = expr("doc_id <=> suspect")
    return (
        _with_words(
            texts.join(
                lookup_table(candidates.select("suspect")), join_condition, "left_semi"
            ).join(candidates, join_condition)
        )
        .select("doc_id", "words", inline("places"))
        .where("start + span <= size(words)")
        .select("doc_id", "start", expr("start + span AS end"), _passage_column())
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into ``spans`` and collect their ``item_ids``."""
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("reached", F.max("end").over(preceding_window))
        .groupBy("doc_id")
        .agg(
            expr(
                "sort_array(collect_list(IF(start <= reached, NULL, start))) AS start"
            ),
            expr(
                "sort_array(array_append(collect_list(IF(start > reached, reached, NULL)), max(end))) AS end"
            ),
            expr(
                "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
            ),
        )
        .select("doc_id", arrays_zip("start", "end").alias("spans"), "item_ids")
    )
