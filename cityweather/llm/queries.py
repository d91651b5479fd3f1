"""The operators applied to whole corpus tables, one function of (spark, tables folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityweather.llm import (
    centroids,
    decontamination,
    jaccard_join,
    katz,
    language,
    mixing,
    near_vectors,
    packing,
    quality,
    sharding,
    token_files,
    vector_search,
)
from cityweather.session import new_run_dir

SEQUENCE_TOKENS = 2048
SHARDS = 16
#: wanted share of tokens by language
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}


def bpe_path() -> str:
    """The byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every token of the corpus lies in training sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    placed = packing.place_tokens(packing.tokenize(docs, bpe_path(), end_id=1))
    return packing.cut_pieces(placed, SEQUENCE_TOKENS, vocab_size=50_257, with_ids=False)


def token_file_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as binary token files and describe each document as read back."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    manifest = token_files.write_token_files(docs, new_run_dir(spark, "token-files"), bpe_path(), end_id=0)
    return token_files.read_token_files(manifest)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and slot of every document, and its shard once there is one more."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.assign_shards(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score and decision for every document."""
    return quality.score_quality(spark.read.parquet(f"{tables}/documents.parquet"))


def mixing_rates(spark: SparkSession, tables: str) -> DataFrame:
    """How often to use each document so that the languages meet their wanted shares of tokens.

    The classifier learns from the languages declared for reviewed documents of good quality.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    reviewed = spark.read.parquet(f"{tables}/labels.parquet").where("quality = 1").select("doc_id").distinct()
    labelled = docs.select("doc_id", F.col("lang").alias("domain")).join(reviewed, "doc_id")
    return mixing.document_rates(docs, labelled, LANGUAGE_WEIGHTS, key="doc_id")


def document_records(docs: DataFrame) -> DataFrame:
    """Documents as language records: the source stands for the host, and there is no address."""
    return docs.select("doc_id", "text", language.declared_code(F.col("lang")).alias("declared"), F.col("source").alias("host"), F.lit(None).alias("suffix"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document from its text, its declared language and its source."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return language.identify_language(document_records(docs), "doc_id", list(LANGUAGE_WEIGHTS))


def page_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every web page from its text, html tag, host and address suffix."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    return language.identify_language(language.page_records(pages), "page_id", list(LANGUAGE_WEIGHTS))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest other embeddings, by inner product, of every 20th embedding."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    return vector_search.search(rows, rows.where("vec_id % 20 = 0"), "vec_id", "embedding", k=20)


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and components of embeddings with equal labels and a cosine of 0.93 or more."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    return near_vectors.link_vectors(rows, "vec_id", "embedding", "label", cosine=0.93)


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents whose five-word shingles overlap by 80 % or more."""
    return jaccard_join.link_texts(spark.read.parquet(f"{tables}/documents.parquet"))


def text_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document; about a seventh of the ids is held out of the training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return katz.score_texts(spark.read.parquet(f"{tables}/documents.parquet"), fold == 2)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document stands in benchmark items, in passages of ten words or more, and in which items."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    items = spark.read.parquet(f"{tables}/benchmark.parquet")
    return decontamination.mark_overlaps(docs, items, window=10, with_text=False).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every embedding of 64 components after three rounds of k-means with 16 centroids."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    return centroids.cluster_vectors(rows, "vec_id", "embedding", dimensions=64, clusters=16, rounds=3, scale=64, seed=1)
