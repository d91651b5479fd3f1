"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the stage before it kept. ``STAGES`` lists them in order;
``run`` applies them to the table ``documents``, and stores and rereads the result of each.

The first three stages keep or drop whole documents. Mixing repeats or drops documents at random, by fixed
hashes, so that languages meet their target weights. Packing turns texts into token sequences.
Documents without an id are never taken for copies of others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityweather.llm import jaccard_join, language, mixing, packing, quality
from cityweather.llm.queries import LANGUAGE_WEIGHTS, SEQUENCE_TOKENS, bpe_path, document_records
from cityweather.llm.storage import broadcast_if_small, stored
from cityweather.session import new_run_dir

_KEY = "_pipeline_key"
_RATE = "_pipeline_rate"


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with a key of their id and text: equal rows have equal keys, and decisions hold for both."""
    return docs.withColumn(_KEY, F.xxhash64("doc_id", "text"))


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Null and blank texts have nothing to judge and go. Repeated rows are judged alike.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return quality.score_quality(rows, "row").where("keep").select("row.*")


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language is identified as one of the wanted ones.

    Null and empty texts stay if they declare such a language. Repeated rows are judged alike.
    """
    records = document_records(docs).withColumn(_KEY, F.xxhash64("doc_id", "text"))
    # stored before the filter, which would otherwise be planned into every step of the evidence
    named = stored(language.identify_language(records, _KEY, list(LANGUAGE_WEIGHTS)).select(_KEY, "language"), "languages")
    wanted = named.where("language is not null").select(_KEY).distinct()
    return _keyed(docs).join(broadcast_if_small(wanted), _KEY, "left_semi").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Null and empty texts have no copies and stay. Of rows that repeat an id and its text, one stays.
    """
    joined = jaccard_join.link_texts(docs)
    copies = joined.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(broadcast_if_small(copies), "doc_id", "left_anti")
    # rows that repeat an id are copies if their texts agree; only they are gathered
    repeated = broadcast_if_small(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows")).where("doc_id is not null and _rows > 1").select("doc_id"))
    single = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(single).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated or left out so that the languages meet their shares of token ids, as estimated from their texts.

    Null and empty texts take no share and stay about as often as others. Repeated rows get the same number of copies.
    """
    keyed = _keyed(docs)
    reviewed = spark.read.parquet(f"{tables}/labels.parquet").where("quality = 1").select("doc_id").distinct()
    labelled = keyed.select("doc_id", _KEY, F.col("lang").alias("domain")).join(reviewed, "doc_id")
    rates = mixing.document_rates(keyed, labelled, LANGUAGE_WEIGHTS, key=_KEY, size=mixing.subword_size(F.col("text"))).select(_KEY, F.col("rate").alias(_RATE))
    rated = keyed.join(broadcast_if_small(rates.dropDuplicates([_KEY])), _KEY)
    return mixing.apply_rates(rated, _KEY, _RATE).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Training sequences of 2048 token ids: sequence_id, n_tokens and ids.

    Null and empty texts are just the id that ends a document. Repeated rows are packed once each.
    """
    placed = packing.place_tokens(packing.tokenize(docs, bpe_path(), end_id=1))
    return packing.pack_sequences(placed, SEQUENCE_TOKENS, vocab_size=50_257, pad_id=0)


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; each result is written and reread as the next stage's input."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"stage-{name}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
