"""The stages of the corpus pipeline on documents with odd rows, made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cityweather.llm.queries import LANGUAGE_WEIGHTS


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def docs(spark, tables):
    """Given documents with an extra column, and null, empty and repeated texts."""
    given = spark.read.parquet(f"{tables}/documents.parquet").withColumn("rate", F.lit("extra"))
    row = given.where("length(text) > 500 and lang = 'en'").orderBy("doc_id").limit(1)
    odd = [(-1, None), (-2, ""), (-3, "  ")]
    blank = [row.withColumn("doc_id", F.lit(i).cast("bigint")).withColumn("text", F.lit(t).cast("string")) for i, t in odd]
    out = given.unionByName(row)
    for rows in blank:
        out = out.unionByName(rows)
    return out


def _ids(rows):
    return [r.doc_id for r in rows.select("doc_id").collect()]


def test_quality_drops_blank_texts_and_keeps_the_columns(spark, docs, tables):
    kept = corpus_pipeline.good_quality(spark, docs, tables)
    assert kept.columns == docs.columns
    ids = _ids(kept)
    assert not {-1, -2, -3} & set(ids) and len(ids) > 0.7 * docs.count()


def test_language_keeps_declared_rows(spark, docs, tables):
    kept = corpus_pipeline.known_language(spark, docs, tables)
    assert kept.columns == docs.columns
    assert len(_ids(kept)) > 0.98 * docs.count()


def test_one_row_of_each_group_of_copies_stays(spark, docs, tables):
    kept = corpus_pipeline.one_of_each(spark, docs, tables)
    ids = _ids(kept)
    assert kept.columns == docs.columns and len(ids) == len(set(ids))
    assert {-1, -2, -3} <= set(ids)
    exact = docs.where("length(trim(text)) > 0").select(F.lower("text").alias("text")).distinct().count()
    assert len(ids) <= exact + 3


def test_mixed_languages_meet_their_share_of_packed_ids(spark, docs, tables):
    kept = corpus_pipeline.mixed(spark, docs.where("lang in ('en', 'de', 'fr', 'es')"), tables)
    assert kept.columns == docs.columns
    sizes = corpus_pipeline.packing.tokenize(kept.withColumn("l", F.col("lang")), corpus_pipeline.bpe_path(), end_id=1, id_column="l")
    found = {r.l: r.n for r in sizes.groupBy("l").agg(F.sum("doc_tokens").alias("n")).collect()}
    share = {k: n / sum(found.values()) for k, n in found.items()}
    # whole documents of a small table are dropped or repeated, so shares vary a little
    assert all(abs(share[k] - w) < 0.03 for k, w in LANGUAGE_WEIGHTS.items()), share


def test_packed_sequences_are_whole(spark, docs, tables):
    rows = corpus_pipeline.packed(spark, docs, tables).toPandas().sort_values("sequence_id")
    assert rows.sequence_id.tolist() == list(range(len(rows))) and set(map(len, rows.ids)) == {2 * 2048}
    ids = np.frombuffer(b"".join(rows.ids), "<u2")[: rows.n_tokens.sum()]
    assert (ids == 1).sum() >= docs.count()
