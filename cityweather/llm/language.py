"""Identify the language of texts and web pages by fusing several pieces of evidence.

For each record the posterior over languages combines, by Bayes' rule:

- the text: hashed byte-pair likelihoods, learned from all records and the
  language each declares;
- the declared language of the record (page markup or a column), weighted by how often
  declarations of that kind agree with the texts;
- a prior of its host, smoothed towards its address suffix and that towards
  the whole corpus. The record's own text is left out of its prior.

Languages outside the list form one more class. A text belongs there if its byte pairs are
less likely in its best language than ``FOREIGN`` of the way from that language's own texts to
those of the nearest other one. Declarations of unlisted languages speak for that class.

A null or blank text has no text evidence, and missing declarations, hosts or
suffixes say nothing. The language is null when nothing speaks for one, or when it is unlisted. Repeated rows get
equal results. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityweather.llm.storage import broadcast_if_small, stored
from cityweather.llm.text import LOWER, lean, text_chunks

FEATURES = 1 << 12
#: byte pairs a text's evidence counts for at most, as neighbours depend on each other
EVIDENCE_PAIRS = 200
#: records that a host's suffix, or a suffix's corpus, counts for in its prior
PRIOR_RECORDS = 5.0
#: hosts or suffixes whose counts may be broadcast, about 100 bytes each
BROADCAST_COUNTS = 500_000
#: nearer the other languages than halfway, as capitals and noise make a language's own texts less likely too
FOREIGN = 2 / 3
#: least prior of the unlisted languages together
OTHER_PRIOR = 0.01
#: posterior from which a language counts as identified
SURE = 0.5


def declared_code(text: Column) -> Column:
    """Primary language code of a declaration such as ``en-GB``; null if there is none."""
    return F.nullif(F.regexp_extract(F.lower(F.trim(text)), r"^([a-z]{2,3})(?:$|[-_])", 1), F.lit(""))


def page_records(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """Records of web pages: visible text, language of the html tag, host and address suffix."""
    hidden = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>"
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.select(
        id_column,
        F.regexp_replace("html", hidden, " ").alias("text"),
        declared_code(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z_-]+)", 1)).alias("declared"),
        F.nullif(host, F.lit("")).alias("host"),
        F.nullif(F.regexp_extract(host, r"\.([a-z]+)$", 1), F.lit("")).alias("suffix"),
    )


def _pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte pairs of letters, and the document of each; digits and signs are skipped."""
    low = LOWER[data]
    solid = ((low >= 97) & (low <= 122)) | (low >= 128) | (low == 32)
    docs = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keep = solid[:-1] & solid[1:] & (docs[1:] == docs[:-1]) & ((low[:-1] != 32) | (low[1:] != 32))
    codes = (low[:-1].astype(np.uint32) * np.uint32(257) + low[1:]) * np.uint32(2654435761) >> np.uint32(32 - 12)
    return codes[keep], docs[1:][keep]


def text_profiles(records: DataFrame, languages: list[str]) -> np.ndarray:
    """Log probability of each byte pair in each language, from all texts that declare one of them."""
    place = {language: i for i, language in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * FEATURES, dtype=np.int64)
        for batch in batches:
            declared = np.array([place[x] for x in batch.column(1).to_pylist()], dtype=np.int64)
            for first, data, offsets in text_chunks(batch.column(0)):
                codes, docs = _pairs(data, offsets)
                total += np.bincount(declared[first + docs] * FEATURES + codes, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["slot", "n"])

    labelled = records.select("text", "declared").where(F.col("declared").isin(languages))
    slots = labelled.mapInArrow(lean(count), "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    # one number per language and feature, whatever the input
    table = slots.toArrow()
    counts = np.full(len(languages) * FEATURES, 0.5)
    counts[table["slot"].to_numpy()] += table["n"].to_numpy()
    counts = counts.reshape(len(languages), FEATURES)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def least_likelihoods(profiles: np.ndarray) -> np.ndarray:
    """Mean log probability of a byte pair below which a text is foreign to each language, at its best."""
    shares = np.exp(profiles)
    # texts of each language (columns) in each profile (rows); even shares stand for texts like none of them
    across = profiles @ shares.T
    own = np.diag(across).copy()
    np.fill_diagonal(across, -np.inf)
    nearest = np.maximum(across.max(axis=1), -np.log(FEATURES))
    # a language without texts to learn from recognises none
    return np.where(np.ptp(profiles, axis=1) > 0, own + FOREIGN * (np.minimum(nearest, own) - own), 0.0)


def identify_language(records: DataFrame, id_column: str, languages: list[str]) -> DataFrame:
    """Language of each record (id_column, text, declared, host, suffix) among ``languages``.

    Output: id_column, declared, host, language (null if unsure), confidence, and
    posterior, an array in the order of ``languages``; what it lacks to 1 is for unlisted ones.
    """
    records = records.select(id_column, *[F.col(c).cast("string") for c in ("text", "declared", "host", "suffix")])
    profiles = text_profiles(records, languages)
    least = least_likelihoods(profiles)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                codes, docs = _pairs(data, offsets)
                size = len(offsets) - 1
                found = np.bincount(docs, minlength=size)
                scale = np.minimum(1.0, EVIDENCE_PAIRS / np.maximum(1, found))
                logs = np.stack([np.bincount(docs, weights=p[codes], minlength=size) * scale for p in profiles], axis=1)
                logs = np.column_stack([logs, least[logs.argmax(axis=1)] * found * scale])
                logs -= logs.max(axis=1, keepdims=True)
                others = [batch.column(i).slice(first, size) for i in (0, 2, 3, 4)]
                yield pa.RecordBatch.from_arrays(
                    [*others, pa.array(list(logs), pa.list_(pa.float64())), pa.array(found)],
                    names=[id_column, "declared", "host", "suffix", "logs", "pairs"],
                )

    kind = records.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, declared string, host string, suffix string, logs array<double>, pairs bigint"
    scored = stored(records.mapInArrow(lean(score), schema), "language-evidence")

    # the last class is for unlisted languages
    each = range(len(languages) + 1)

    def shares(values: Column) -> Column:
        return F.transform(values, lambda x: x / F.aggregate(values, F.lit(0.0), lambda a, b: a + b))

    # what each text says by itself; a text without letters says nothing
    scored = scored.withColumn(
        "own", F.when(F.col("pairs") > 0, shares(F.transform("logs", F.exp))).otherwise(F.array(*[F.lit(0.0) for _ in each]))
    )
    sums = [F.sum(F.col("own")[i]).alias(f"n{i}") for i in each]

    # reliability of declarations: texts of language i that declare each language, one row per declared language
    listed = F.when(F.col("declared").isin(languages), F.col("declared"))
    said = scored.where("declared is not null").groupBy(listed.alias("listed")).agg(*sums).collect()
    table = np.full((len(each), len(each)), 0.5)
    for row in said:
        table[languages.index(row["listed"]) if row["listed"] else -1] += [row[f"n{i}"] for i in each]
    agrees = np.log(table / table.sum(axis=0, keepdims=True))
    declaration = F.when(F.col("declared").isNotNull(), F.array(*[F.lit(float(x)) for x in agrees[-1]]))
    for i, language in enumerate(languages):
        declaration = F.when(F.col("declared") == language, F.array(*[F.lit(float(x)) for x in agrees[i]])).otherwise(declaration)

    whole = scored.agg(*sums).first()
    corpus = np.array([float(whole[f"n{i}"] or 0.0) for i in each]) + 1.0
    corpus /= corpus.sum()
    by_suffix = scored.where("suffix is not null").groupBy("suffix").agg(F.array(*[F.sum(F.col("own")[i]) for i in each]).alias("suffix_n"))
    by_host = scored.where("host is not null").groupBy("host").agg(F.array(*[F.sum(F.col("own")[i]) for i in each]).alias("host_n"))

    def smoothed(counts: Column, above: list[Column]) -> list[Column]:
        """Shares of the counts without the record's own text, leaning to the level above."""
        left = [F.greatest(F.coalesce(counts[i] - F.col("own")[i], F.lit(0.0)), F.lit(0.0)) for i in each]
        total = sum(left[1:], left[0]) + PRIOR_RECORDS
        return [(n + PRIOR_RECORDS * p) / total for n, p in zip(left, above, strict=True)]

    # a common host or suffix must not gather its records in one task
    by_suffix, by_host = (broadcast_if_small(counts, BROADCAST_COUNTS) for counts in (by_suffix, by_host))
    fused = scored.join(by_suffix, "suffix", "left").join(by_host, "host", "left")
    fused = fused.withColumn("_prior", F.array(*smoothed(F.col("suffix_n"), [F.lit(float(p)) for p in corpus])))
    fused = fused.withColumn("_prior", F.array(*smoothed(F.col("host_n"), [F.col("_prior")[i] for i in each])))
    fused = fused.withColumn("_prior", F.array(*[F.col("_prior")[i] for i in each[:-1]], F.greatest(F.col("_prior")[each[-1]], F.lit(OTHER_PRIOR))))
    log_odds = F.array(*[F.col("logs")[i] + F.log(F.col("_prior")[i]) + F.coalesce(F.col("_said")[i], F.lit(0.0)) for i in each])
    fused = fused.withColumn("_said", declaration).withColumn("_odds", log_odds)
    fused = fused.withColumn("posterior", F.slice(shares(F.transform("_odds", lambda x: F.exp(x - F.array_max("_odds")))), 1, len(languages)))
    best = F.array_max("posterior")
    any_evidence = (F.col("pairs") > 0) | F.col("_said").isNotNull()
    named = F.element_at(F.array(*[F.lit(x) for x in languages]), F.array_position("posterior", best).cast("int"))
    return fused.select(
        id_column, "declared", "host", F.when(any_evidence & (best >= SURE), named).alias("language"), best.alias("confidence"), "posterior"
    )
