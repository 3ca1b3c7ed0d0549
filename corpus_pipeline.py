"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables, and
processes the full output of the previous stage. Texts are never truncated, empty input produces empty output,
and the first three stages pass all columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from buswake.llm import decontamination, near_duplicates, packing, plans, quality
from buswake.session import stage_to_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents using a classifier trained on the labelled documents.

    Texts that are null or have no words are dropped. A score of exactly 0.5 passes, and null ids are allowed. A null
    source or language is treated as a separate site, and duplicate rows are kept or dropped together.
    """
    model = plans.fit_quality_model(docs, plans.read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model, **plans.SITE)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (Jaccard similarity >= 0.8 on five-word shingles).

    Duplicate rows are reduced to one. Rows with no words or a null id never match and are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item or contain a shorter item in full.

    Null and empty texts are kept. Rows with the same id, including a null id, are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, plans.read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids, their checksum and its position in a 2048-token sequence.

    A null or empty text yields only the EOS token. Every row is packed regardless of id; other columns are dropped.
    """
    return packing.pack_best_fit(
        packing.tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("token_ids"))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_class),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, staging each result as Parquet in the shared directory."""
    docs = plans.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
