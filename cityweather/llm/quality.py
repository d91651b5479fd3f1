"""Judge document quality from weak heuristics, without hand-made labels.

1. Six heuristic labellers vote good, bad or nothing on every document.
2. Expectation-maximisation on the counts of all vote patterns estimates how
   reliable each labeller is, and so the probability that a pattern is good.
3. These posteriors train a hashed linear scorer on the texts of at most
   ``FIT_ROWS`` documents. It scores every whole text.

A null or blank text has nothing to judge; its score is 0 and it is rejected.
Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityweather.llm.storage import schema_with
from cityweather.llm.text import IS_SPACE, LOWER, lean, mix, span_hashes, text_chunks, word_spans

#: documents, chosen by a hash of their text, whose features fit the linear scorer
FIT_ROWS = 3000
FEATURES = 1 << 12
#: documents with fewer words give the repetition labellers nothing to go by
MIN_WORDS = 30
#: texts below this size lean to the score of the average document, as their shares say little
SURE_BYTES = 200

_KIND = np.zeros(256, dtype=np.uint8)
_KIND[list(b"abcdefghijklmnopqrstuvwxyz")] = 1
_KIND[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 2
_KIND[list(b"0123456789")] = 3
_KIND[list(b".,;:?-'\"()")] = 4
_KIND[list(b"!#$%&*+/<=>@[]^_`{|}~\\")] = 5
_KIND[128:] = 1


class Measures:
    """Counts per document of one chunk that labellers and features share."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.docs = len(offsets) - 1
        starts, ends, self.word_doc = word_spans(data, offsets)
        self.words = np.bincount(self.word_doc, minlength=self.docs)
        kinds = _KIND[data]
        sums = [np.concatenate([[0], np.cumsum(kinds == k)]) for k in (1, 2, 3, 5)]
        self.lower, self.upper, self.digits, self.signs = (s[offsets[1:]] - s[offsets[:-1]] for s in sums)
        spaces = np.concatenate([[0], np.cumsum(IS_SPACE[data])])
        self.solid = np.maximum(1, np.diff(offsets) - (spaces[offsets[1:]] - spaces[offsets[:-1]]))
        self.hashes = span_hashes(LOWER[data], starts, ends)
        same = (self.hashes[1:] == self.hashes[:-1]) & (self.word_doc[1:] == self.word_doc[:-1])
        self.again = np.concatenate([[False], same])[: len(self.hashes)]
        self.doubled = np.bincount(self.word_doc[self.again], minlength=self.docs)
        _, first = np.unique(self.hashes ^ mix(self.word_doc.astype(np.uint64)), return_index=True)
        self.distinct = np.bincount(self.word_doc[first], minlength=self.docs)
        single = (ends - starts == 1) & (kinds[starts] == 5) if len(starts) else np.zeros(0, bool)
        self.marks = np.bincount(self.word_doc[single], minlength=self.docs)
        sign_words = kinds[ends - 1] == 5 if len(starts) else np.zeros(0, bool)
        self.sign_ends = np.bincount(self.word_doc[sign_words & ~single], minlength=self.docs)

    def votes(self) -> np.ndarray:
        """One row per document, one column per labeller: 1 good, 0 bad, 2 no vote."""
        words = np.maximum(1, self.words)
        letters = np.maximum(1, self.lower + self.upper)

        def vote(value: np.ndarray, good: float, bad: float, known: np.ndarray) -> np.ndarray:
            return np.where(~known, 2, np.where(value <= good, 1, np.where(value >= bad, 0, 2)))

        any_word, enough = self.words > 0, self.words >= MIN_WORDS
        return np.stack(
            [
                vote(self.signs / self.solid, 0.02, 0.08, any_word),  # signs instead of letters
                vote(self.upper / letters, 0.2, 0.5, self.words >= 5),  # shouting
                vote(self.doubled / words, 0.05, 0.3, enough),  # one word over and over
                vote(-self.distinct / words * np.sqrt(words), -3.0, -1.2, enough),  # few different words for the length
                vote(self.marks / words, 0.05, 0.25, self.words >= 5),  # menus of separators
                vote(self.sign_ends / words, 0.05, 0.25, self.words >= 5),  # words that end in signs
            ],
            axis=1,
        ).astype(np.int64)


LABELLERS = 6


def byte_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed feature of every pair of neighbouring bytes, and the document it lies in (-1 across documents)."""
    pairs = (data[:-1].astype(np.uint32) * np.uint32(257) + data[1:]) * np.uint32(2654435761) >> np.uint32(32 - 12)
    docs = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return pairs, np.where(docs[1:] == docs[:-1], docs[1:], -1)


def text_shares(facts: Measures) -> np.ndarray:
    """Whole-text features: repetition, separators, words ending in signs, capitals."""
    words = np.maximum(1, facts.words)
    parts = [facts.doubled / words, facts.marks / words, facts.sign_ends / words, facts.upper / facts.solid, facts.distinct / words]
    return np.stack(parts, axis=1)


def features(data: np.ndarray, offsets: np.ndarray, facts: Measures) -> np.ndarray:
    """One row of feature shares per document: hashed byte pairs, then whole-text shares."""
    pairs, docs = byte_pairs(data, offsets)
    flat = docs[docs >= 0] * FEATURES + pairs[docs >= 0]
    counts = np.bincount(flat, minlength=facts.docs * FEATURES).reshape(facts.docs, FEATURES)
    return np.hstack([counts / np.maximum(1, counts.sum(axis=1, keepdims=True)), text_shares(facts)]).astype(np.float32)


def linear_scores(data: np.ndarray, offsets: np.ndarray, facts: Measures, weights: np.ndarray, bias: float, usual: float) -> np.ndarray:
    """``features @ weights + bias`` without building the rows; short texts lean to the ``usual`` score."""
    pairs, docs = byte_pairs(data, offsets)
    inside = docs >= 0
    sums = np.bincount(docs[inside], weights=weights[pairs[inside]], minlength=facts.docs)
    counts = np.bincount(docs[inside], minlength=facts.docs)
    value = sums / np.maximum(1, counts) + text_shares(facts) @ weights[FEATURES:] + bias
    return usual + (value - usual) * np.minimum(1.0, counts / SURE_BYTES)


def pattern_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability of good for each vote pattern, and each labeller's accuracy on (bad, good) documents.

    Each labeller looks for another defect, so the estimate starts from the
    suspicion that one vote for bad is enough. Votes are taken as independent
    given the class; a missing vote says nothing.
    """
    voted = patterns != 2
    good = 0.9 * 0.2 ** (patterns == 0).sum(1)
    right = np.full((2, patterns.shape[1]), 0.7)
    for _ in range(rounds):
        weight = np.stack([(1 - good) * counts, good * counts])
        for label in (0, 1):
            agree = ((patterns == label) * weight[label][:, None]).sum(0)
            right[label] = (agree + 2.0) / ((voted * weight[label][:, None]).sum(0) + 3.0)
        share = np.clip(weight.sum(1) / max(1.0, counts.sum()), 1e-3, 1.0)
        logs = np.log(share)[:, None] + np.stack(
            [np.where(voted, np.log(np.where(patterns == label, right[label], 1 - right[label])), 0).sum(1) for label in (0, 1)]
        )
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
    return good, right.T


def fit_scorer(rows: np.ndarray, good: np.ndarray, steps: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels: gradient descent with momentum on standardised features.

    ``rows`` is standardised in place, so the driver holds it once.
    """
    middle = rows.mean(axis=0)
    rows -= middle
    spread = np.sqrt(np.einsum("ij,ij->j", rows, rows) / len(rows)) + 1e-4
    rows /= spread
    weights, speed, bias, push = np.zeros(rows.shape[1], dtype=np.float32), 0.0, 0.0, 0.0
    rate = 1.0 / rows.shape[1] ** 0.5
    for _ in range(steps):
        error = ((1 / (1 + np.exp(-np.clip(rows @ weights + bias, -30, 30))) - good) / len(good)).astype(np.float32)
        speed = 0.9 * speed - rate * (rows.T @ error + 0.01 * weights)
        push = 0.9 * push - rate * float(error.sum())
        weights, bias = weights + speed, bias + push
    weights = weights / spread
    return weights.astype(np.float64), float(bias - middle @ weights)


def score_quality(docs: DataFrame, id_column: str = "doc_id", threshold: float = 0.5) -> DataFrame:
    """id_column, weak_label (posterior of the labellers), score (linear scorer, 0 to 1) and keep."""
    texts = docs.select(id_column, F.col("text").cast("string"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 3 ** np.arange(LABELLERS)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(1)):
                facts = Measures(data, offsets)
                yield pa.RecordBatch.from_arrays([pa.array(facts.votes() @ powers)], names=["pattern"])

    votes = texts.mapInArrow(lean(vote), "pattern bigint")
    # at most 3 ** LABELLERS patterns
    counted = votes.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).orderBy("pattern").collect()
    if not counted:
        return texts.select(id_column, F.lit(None).cast("double").alias("weak_label"), F.lit(None).cast("double").alias("score"), F.lit(False).alias("keep"))
    codes = np.array([r["pattern"] for r in counted])
    patterns = codes[:, None] // 3 ** np.arange(LABELLERS) % 3
    sizes = np.array([r["n"] for r in counted], dtype=float)
    good, _ = pattern_posteriors(patterns, sizes)
    share = float(np.clip((good * sizes).sum() / sizes.sum(), 0.01, 0.99))
    usual = float(np.log(share / (1 - share)))

    total = sum(r["n"] for r in counted)
    limit = int(min(1.0, FIT_ROWS / total) * (2**63 - 1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(1)):
                draw = span_hashes(data, offsets[:-1], offsets[1:]) >> np.uint64(1)
                chosen = np.flatnonzero(draw <= limit)
                if not len(chosen):
                    continue
                part = np.concatenate([data[offsets[i] : offsets[i + 1]] for i in chosen])
                cuts = np.concatenate([[0], np.cumsum(np.diff(offsets)[chosen])])
                facts = Measures(part, cuts)
                rows = features(part, cuts, facts).astype(np.float16)
                label = good[np.searchsorted(codes, facts.votes() @ 3 ** np.arange(LABELLERS))]
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()), pa.array(label)], names=["row", "good"])

    # equal texts are drawn together: the limit after the draw keeps a hot text from filling the driver
    sample = texts.mapInArrow(lean(read), "row binary, good double").limit(2 * FIT_ROWS).toArrow()
    if sample.num_rows:
        rows = np.empty((sample.num_rows, FEATURES + 5), dtype=np.float32)
        for i, row in enumerate(sample["row"]):
            rows[i] = np.frombuffer(row.as_buffer(), dtype=np.float16)
        weights, bias = fit_scorer(rows, sample["good"].to_numpy())
    else:
        weights, bias = np.zeros(FEATURES + 5), 0.0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                facts = Measures(data, offsets)
                label = good[np.searchsorted(codes, facts.votes() @ 3 ** np.arange(LABELLERS))]
                value = linear_scores(data, offsets, facts, weights, bias, usual)
                value = np.where(facts.words > 0, 1 / (1 + np.exp(-np.clip(value, -30, 30))), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, facts.docs), pa.array(label), pa.array(value.astype(np.float64)), pa.array(value >= threshold)],
                    names=[id_column, "weak_label", "score", "keep"],
                )

    return texts.mapInArrow(lean(score), schema_with(texts.schema[id_column], "weak_label double, score double, keep boolean"))
