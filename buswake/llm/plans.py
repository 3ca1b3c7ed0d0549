"""Plans that run each corpus operator on full tables with production settings, given ``(spark, data_dir)``.

The data directory holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as Parquet. When
an operator's output is large or written to files, the plan returns checksums that can be used to audit it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from buswake.llm import (
    decontamination,
    language_model,
    near_duplicates,
    packing,
    quality,
    search,
    sharding,
    warc,
)
from buswake.llm.token_files import read_token_files, write_token_files
from buswake.session import stage_to_parquet, make_work_path

SHARDS = range(64)
QUERY_ID_STEP = 50

# Documents have no URL, so use the source as the host and the language as the path.
SITE = {"host": "source", "path": "lang"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> quality.TextModel:
    """Fit a binary classifier whose positive class is documents labelled as high quality and not as toxic."""
    label_expr = "CASE WHEN toxic = 1 THEN false ELSE quality = 1 END AS good"
    return quality.fit_text_model(docs, labels.selectExpr("doc_id", label_expr))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = packing.tokenize_into_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack_best_fit(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards, read them back, and return each one's shard, text size and checksum."""
    docs = read_table(spark, data_dir, "documents").drop("shard")
    output_dir = make_work_path(spark, "shards")
    sharding.write_shards(docs, output_dir, SHARDS)
    return sharding.read_shards(spark, output_dir, docs.schema.toDDL()).selectExpr(
        "doc_id",
        "shard",
        "CAST(octet_length(text) AS bigint) AS text_bytes",
        "crc32(text) AS text_crc32",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, read them back, and return each one's offset, token count and checksum."""
    output_dir = make_work_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), output_dir)
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return language_model.score_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component using two-word shingles."""
    return near_duplicates.find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and non-toxic, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    return quality.classify(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels")), **SITE
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches by inner product among all vectors, using every fiftieth vector as a query."""
    vectors = search.quantize(read_table(spark, data_dir, "embeddings"))
    return search.find_top_k(vectors.where(col("vec_id") % QUERY_ID_STEP == 0), vectors)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark text, with a digest of the matched item ids."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_contamination(*tables).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files and read them back, resolving each revisit record to its response's payload."""
    output_dir = make_work_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    records = warc.read_archives(spark, output_dir).selectExpr(
        "IF(damage IS NULL, page_id, raise_error(concat(file, ': ', damage))) AS page_id",
        "CAST(length(payload) AS bigint) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "record_id",
        "refers_to",
    )
    return warc.resolve_revisits(
        stage_to_parquet(records, "records"), "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "response_page_id AS refers_to",
    )
