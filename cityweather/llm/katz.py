"""Score texts with a Katz backoff word model that is counted on the corpus itself.

    p(w | h) = discounted count(h w) / count(h)    if h w was seen in training
             = alpha(h) * p(w)                     otherwise
    p(w)     = (count(w) + 1) / (N + V + 1)

Counts up to ``DISCOUNTED`` are discounted by Good-Turing. ``alpha`` makes each context's
probabilities sum to 1. Words are lower-cased; each document ends with an
end token, which is also the context of its first word.

All counts are exact for every word, however many there are. The most frequent ones, at most
``FREQUENT``, have short numbers, and their counts are known to every task. Rarer words travel as 64-bit
hashes. Their counts come from the bucket that holds all their occurrences, or from a join.

Pairs travel as packed arrays to the bucket that sums them. There every document's pairs
are looked up in the finished counts, so the pair table is never sent back to the texts.
Pairs that end in a rare word go to that word's bucket, others to that of their context, but
the most frequent contexts are spread over all buckets by the following word. Number and
size of arrays follow the input; no step holds more than a bucket.

Null and empty texts are just the end token. Without training tokens all counts are 0.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityweather.llm.storage import schema_with, stored
from cityweather.llm.text import lean, lower_words, mix, text_chunks

#: words with a short number and a count that every task knows; this bounds memory, not the model
FREQUENT = (1 << 20) - 1
#: marks the hash of a rarer word
RARE = np.uint64(1 << 63)
DISCOUNTED = 5
#: what a larger count gives up to unseen words
GIVEN_UP = 0.5
#: pairs that one bucket sums at a time
BUCKET_PAIRS = 700_000
#: text whose pairs are packed together
PACK_BYTES = 1 << 22
#: contexts, by frequency, that are spread over the buckets
SPREAD = 512
END = np.uint64(0x0123456789ABCDEF)

_CODE = np.dtype("<u8")
#: a document's pairs in a packed row: distance from the document before, and number of pairs with the mark of held-out ones
_RUN = np.dtype([("step", "<u4"), ("length", "<u4")])
_HELD = np.uint32(1 << 31)
_PARTIAL = np.dtype([("doc", "<u4"), ("logs", "<f4"), *[(f"r{r}", "<u4") for r in range(1, DISCOUNTED + 1)]])


@dataclass
class Words:
    """The frequent words as arrays: sorted hashes with their numbers, and by number the counts and log10 p(w)."""

    hashes: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    logs: np.ndarray
    end: int
    space: float

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each frequent word, and the marked hash of each other one."""
        distinct, inverse = np.unique(hashes, return_inverse=True)
        if not len(self.hashes):
            return (distinct | RARE)[inverse]
        place = np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)
        return np.where(self.hashes[place] == distinct, self.ids[place].astype(np.uint64), distinct | RARE)[inverse]


def squeeze(values: np.ndarray) -> bytes:
    """Fixed-width values compressed by byte planes, of which the upper ones are mostly empty."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return len(values).to_bytes(4, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unsqueeze(data: bytes, dtype: np.dtype) -> np.ndarray:
    """The values that :func:`squeeze` packed."""
    size = int.from_bytes(data[:4], "little")
    planes = np.frombuffer(pa.decompress(data[4:], decompressed_size=size * dtype.itemsize, codec="zstd"), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(dtype.itemsize, -1).T).view(dtype).ravel()


def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time, as those of a batch together may be large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def tokens_with_end(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each document, and the document of each."""
    hashes, docs = lower_words(data, offsets)
    size = len(offsets) - 1
    stops = np.cumsum(np.bincount(docs, minlength=size)).astype(np.int64)
    return np.insert(hashes, stops, END), np.insert(docs, stops, np.arange(size))


def count_words(texts: DataFrame) -> DataFrame:
    """Exact count of every word and of the end token: (word, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> pa.RecordBatch:
            words, inverse = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
            n = np.bincount(inverse, weights=np.concatenate([n for _, n in held])).astype(np.int64)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                held.append(np.unique(tokens_with_end(data, offsets)[0], return_counts=True))
                if sum(len(w) for w, _ in held) > 4_000_000:
                    yield merged()
        if held:
            yield merged()

    return texts.select("text").mapInArrow(lean(count), "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(words: DataFrame, most: int = FREQUENT) -> tuple[Words, int]:
    """The frequent words and the number of training tokens."""
    # one row per distinct count: few, as N bounds the sum of the counts
    sizes = words.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).toArrow()
    n, of = sizes["n"].to_numpy(), sizes["words"].to_numpy()
    tokens, distinct = int((n * of).sum()), int(of.sum())
    fit = np.flatnonzero(np.cumsum(of) <= most)
    least = int(n[fit[-1]]) if len(fit) else (int(n[0]) + 1 if len(n) else 1)
    known = words.where((F.col("n") >= least) | (F.col("word") == int(END))).toArrow()
    hashes, counts = known["word"].to_numpy().astype(np.int64).view(np.uint64), known["n"].to_numpy().astype(np.int64)
    order = np.lexsort((hashes, -counts))
    ids = np.empty(len(hashes), dtype=np.int64)
    ids[order] = np.arange(1, len(hashes) + 1)
    by_id = np.concatenate([[0], counts[order]])
    space = tokens + distinct + 1.0
    place = np.argsort(hashes)
    end = ids[hashes == END]
    return Words(hashes[place], ids[place], by_id, np.log10((by_id + 1.0) / space), int(end[0]) if len(end) else 0, space), tokens


def _pairs(docs: DataFrame, words: Words, buckets: int) -> DataFrame:
    """Word pairs of every chunk of documents, packed per bucket and sorted by document.

    The row of bucket -1 lists the chunk's documents.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1), PACK_BYTES, 1 << 20):
                chunk, size = uuid.uuid4().bytes, len(offsets) - 1
                hashes, doc = tokens_with_end(data, offsets)
                word = words.find(hashes)
                context = np.empty_like(word)
                context[1:] = word[:-1]
                context[np.flatnonzero(np.diff(doc, prepend=-1))] = words.end
                spread = (context <= SPREAD) | (context == words.end)
                home = np.where(word >= RARE, word, np.where(spread, context + (word << np.uint64(20)), context))
                bucket = mix(home) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                context, word = context[order], word[order]
                doc, cuts = doc[order].astype("<u4"), np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
                held = batch.column(2).slice(first, size).to_numpy(zero_copy_only=False).astype(bool)
                keys = batch.column(0).slice(first, size).to_numpy().astype("<i8")
                rows = [(-1, chunk, keys.tobytes(), b"")]
                for b in np.flatnonzero(np.diff(cuts)).tolist():
                    part = slice(cuts[b], cuts[b + 1])
                    runs = np.flatnonzero(np.diff(doc[part], prepend=np.uint32(0xFFFFFFFF)))
                    own, who = np.zeros(len(runs), dtype=_RUN), doc[part][runs]
                    own["step"] = np.diff(who, prepend=np.uint32(0))
                    own["length"] = np.diff(runs, append=cuts[b + 1] - cuts[b]) | np.where(held[who], _HELD, 0)
                    rows.append((b, chunk, squeeze(own), squeeze(np.concatenate([context[part], word[part]]))))
                kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["bucket", "chunk", "docs", "codes"])

    return docs.select("key", "text", "held_out").mapInArrow(lean(pack), "bucket int, chunk binary, docs binary, codes binary")


def _look_up(pairs: DataFrame, words: Words) -> DataFrame:
    """Sum each bucket's pairs over the training documents and look up every document's pairs.

    Rows with a chunk hold, per document, the sum of log10 parts known so far and how many pairs have each
    discounted count (sums), then the documents and contexts of unseen pairs (docs, backed). Rows with a context hold, for its seen
    continuations, how many have each count from 1 to DISCOUNTED + 1, the mass of
    larger counts, and the sum of p(w). The count of a rare context is left out of the parts.
    """

    def bucket_rows(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        runs = [unsqueeze(r["docs"], _RUN) for r in rows]
        context, word = np.concatenate([unsqueeze(r["codes"], _CODE).reshape(2, -1) for r in rows], axis=1)
        who, length = np.concatenate([np.cumsum(r["step"], dtype=np.uint32) for r in runs]), np.concatenate([r["length"] for r in runs])
        run = np.repeat(np.arange(len(who)), length & ~_HELD)
        held = length >= _HELD
        _, first, inverse = np.unique(mix(context + np.uint64(1)) ^ word, return_index=True, return_inverse=True)
        total = np.bincount(inverse, weights=~held[run], minlength=len(first)).astype(np.int64)
        # distinct pairs, by context
        order = np.argsort(context[first], kind="stable")
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        first, total, inverse = first[order], total[order], place[inverse]
        context, word = context[first], word[first]
        # all occurrences of a rare word are in this bucket
        rare = np.flatnonzero(word >= RARE)
        _, same = np.unique(word[rare], return_inverse=True)
        logs = words.logs[np.where(word >= RARE, 0, word).astype(np.int64)]
        logs[rare] = np.log10((np.bincount(same, weights=total[rare])[same] + 1.0) / words.space) if len(rare) else 0
        context_count = np.where(context >= RARE, 1, words.counts[np.where(context >= RARE, 0, context).astype(np.int64)])
        seen = total > 0
        kept = np.where(total > DISCOUNTED, total - GIVEN_UP, total)
        value = np.where(seen, np.log10(np.maximum(kept, 1e-9) / np.maximum(context_count, 1)), logs)
        partial = np.zeros(len(who), dtype=_PARTIAL)
        partial["doc"] = who
        partial["logs"] = np.bincount(run, weights=value[inverse], minlength=len(who))
        count = total[inverse]
        for r in range(1, DISCOUNTED + 1):
            partial[f"r{r}"] = np.bincount(run[count == r], minlength=len(who))
        unseen = np.flatnonzero(count == 0)
        lost, left = partial["doc"][run[unseen]].astype("<u4"), context[inverse[unseen]]
        of_row = np.searchsorted(np.cumsum([len(r) for r in runs]), run[unseen], side="right")
        cuts, ends = np.searchsorted(of_row, np.arange(len(rows) + 1)), np.cumsum([0, *[len(r) for r in runs]])
        sums = [squeeze(partial[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        backed = [squeeze(left[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        yield answer([r["chunk"] for r in rows], sums, backed, docs=[squeeze(lost[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
        if seen.any():
            h, start = np.unique(context[seen], return_index=True)
            c = total[seen]
            parts = [*[c == r for r in range(1, DISCOUNTED + 2)], np.where(c > DISCOUNTED, kept[seen], 0), 10 ** logs[seen]]
            table = np.stack([np.add.reduceat(p.astype(np.float64), start) for p in parts], axis=1)
            for part in range(0, len(h), 50_000):
                yield answer(None, None, None, h[part : part + 50_000].view(np.int64), table[part : part + 50_000])

    def answer(chunk, sums, backed, context=None, seen=None, docs=None) -> pa.RecordBatch:
        size = len(chunk) if chunk is not None else len(context)
        columns = [(chunk, pa.binary()), (docs, pa.binary()), (sums, pa.binary()), (backed, pa.binary()), (context, pa.int64())]
        arrays = [pa.nulls(size, k) if v is None else pa.array(v, k) for v, k in columns]
        arrays.append(pa.nulls(size, pa.list_(pa.float64())) if seen is None else pa.array(list(seen), pa.list_(pa.float64())))
        return pa.RecordBatch.from_arrays(arrays, names=["chunk", "docs", "sums", "backed", "context", "seen"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = -1, []
        for row in each_row(batches):
            if row["bucket"] < 0:
                yield answer([row["chunk"]], None, None, docs=[row["docs"]])
                continue
            if row["bucket"] != current and rows:
                yield from bucket_rows(rows)
                rows = []
            current = row["bucket"]
            rows.append(row)
        if rows:
            yield from bucket_rows(rows)

    schema = "chunk binary, docs binary, sums binary, backed binary, context bigint, seen array<double>"
    return pairs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(lean(look_up), schema)


def discounts(counts: np.ndarray) -> np.ndarray:
    """Good-Turing discount of counts 1 to DISCOUNTED from the numbers of pairs seen 1, 2, ... times.

    Where these numbers are too few to give discounts between 0 and 1, each count
    gives up half an occurrence instead.
    """
    r = np.arange(1, DISCOUNTED + 1)
    plain = (r - GIVEN_UP) / r
    if (counts <= 0).any():
        return plain
    common = (DISCOUNTED + 1) * counts[DISCOUNTED] / counts[0]
    ratio = (r + 1) * counts[1:] / (r * counts[:-1])
    if common >= 1:
        return plain
    turned = (ratio - common) / (1 - common)
    return np.where((turned > 0) & (turned < 1), turned, plain)


def backoff_weights(contexts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Log10 backoff weight of every context, as a stored table (context, weight), and log10 of the discounts.

    For a rare context the weight includes its count, which the parts of its pairs leave out.
    """
    s = [F.col(f"s{i}") for i in range(DISCOUNTED + 3)]
    sums = contexts.groupBy("context").agg(*[F.sum(F.col("seen")[i]).alias(f"s{i}") for i in range(DISCOUNTED + 3)])
    sums = stored(sums, "contexts")
    totals = sums.agg(*[F.coalesce(F.sum(c), F.lit(0.0)) for c in s[: DISCOUNTED + 1]]).first()
    cut = discounts(np.array(totals, dtype=np.float64))
    times = [s[r - 1] * r for r in range(1, DISCOUNTED + 1)]
    count = sum(times, s[DISCOUNTED] * GIVEN_UP + s[DISCOUNTED + 1])
    used = sum([t * float(c) for t, c in zip(times, cut, strict=True)], s[DISCOUNTED + 1])
    weight = F.log10(F.greatest(1 - used / count, F.lit(1e-12))) - F.log10(F.greatest(1 - s[DISCOUNTED + 2], F.lit(1e-12)))
    weight += F.when(F.col("context") < 0, F.log10(count)).otherwise(0.0)
    return stored(sums.select("context", weight.alias("weight")), "backoff-weights"), np.log10(cut)


def score_texts(docs: DataFrame, held_out: Column, most_frequent: int = FREQUENT) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every text.

    The model learns from the rows for which ``held_out`` is false. ``base_score`` uses p(w) alone.
    ``most_frequent`` changes how counts travel, not the scores.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    counted = stored(count_words(docs.where(~F.col("held_out"))), "word-counts")
    words, tokens = frequent_words(counted, most_frequent)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                size = len(offsets) - 1
                hashes, doc = tokens_with_end(data, offsets)
                word = words.find(hashes)
                known = word < RARE
                other, of = hashes[~known].view(np.int64), np.searchsorted(doc[~known], np.arange(size + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        *[batch.column(i).slice(first, size) for i in (0, 2, 3)],
                        pa.array(np.bincount(doc, minlength=size)),
                        pa.array(np.bincount(doc[known], minlength=size)),
                        pa.array(np.bincount(doc[known], weights=words.logs[word[known].astype(np.int64)], minlength=size)),
                        pa.ListArray.from_arrays(pa.array(of, pa.int32()), pa.array(other)),
                    ],
                    names=["doc_id", "held_out", "key", "n_tokens", "n_known", "base_score", "others"],
                )

    facts = docs.select("doc_id", "text", "held_out", "key").mapInArrow(
        lean(measure),
        schema_with(docs.schema["doc_id"], "held_out boolean, key bigint, n_tokens bigint, n_known bigint, base_score double, others array<bigint>"),
    )
    facts = stored(facts, "text-facts")
    # rare words get their exact counts by a join
    rare = facts.dropDuplicates(["key"]).select("key", F.explode("others").alias("word")).groupBy("key", "word").agg(F.count(F.lit(1)).alias("times"))
    count = F.coalesce("n", F.lit(0))
    rare = rare.join(counted, "word", "left").groupBy("key").agg(
        F.sum(F.when(count > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10((count + 1) / F.lit(words.space))).alias("rare_logs"),
        # what rare contexts divide the counts of their pairs by
        F.sum(F.when(count > 0, F.col("times") * F.log10(count)).otherwise(0.0)).alias("rare_contexts"),
    )

    # a document pair is scored once, however often its row is repeated
    found = stored(_look_up(_pairs(docs, words, max(1, -(-tokens // BUCKET_PAIRS))), words), "pair-sums")
    weights, cut = backoff_weights(found.where("context is not null").select("context", "seen"))
    # at most one row per frequent word
    frequent = weights.where("context >= 0").toArrow()
    alpha = np.zeros(len(words.counts))
    alpha[frequent["context"].to_numpy()] = frequent["weight"].to_numpy()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, keys, score = None, np.zeros(0, "<i8"), np.zeros(0)

        def result(keys: np.ndarray, score: np.ndarray | None, context: np.ndarray | None) -> pa.RecordBatch:
            columns = [pa.array(keys.astype(np.int64))]
            columns.append(pa.nulls(len(keys), pa.float64()) if score is None else pa.array(score))
            columns.append(pa.nulls(len(keys), pa.int64()) if context is None else pa.array(context.view(np.int64)))
            return pa.RecordBatch.from_arrays(columns, names=["key", "pairs_score", "context"])

        for row in each_row(batches):
            if row["chunk"] != current:
                if current is not None:
                    yield result(keys, score, None)
                current, keys = row["chunk"], np.frombuffer(row["docs"], dtype="<i8")
                score = np.zeros(len(keys))
                continue
            part = unsqueeze(row["sums"], _PARTIAL)
            value = part["logs"].astype(np.float64)
            for r in range(1, DISCOUNTED + 1):
                value += part[f"r{r}"] * cut[r - 1]
            score += np.bincount(part["doc"], weights=value, minlength=len(score))
            doc, context = unsqueeze(row["docs"], np.dtype("<u4")), unsqueeze(row["backed"], _CODE)
            known = context < RARE
            score += np.bincount(doc[known], weights=alpha[context[known].astype(np.int64)], minlength=len(score))
            if not known.all():
                yield result(keys[doc[~known]], None, context[~known])
        if current is not None:
            yield result(keys, score, None)

    chunks = found.where("chunk is not null").select("chunk", "docs", "sums", "backed")
    ordered = chunks.repartition("chunk").sortWithinPartitions("chunk", F.col("sums").isNotNull())
    parts = stored(ordered.mapInArrow(lean(add_up), "key bigint, pairs_score double, context bigint"), "text-parts")
    unseen = parts.where("context is not null").join(weights.where("context < 0"), "context").select("key", F.lit(None).cast("double").alias("pairs_score"), "weight")
    scores = parts.where("context is null").select("key", "pairs_score", F.lit(None).cast("double").alias("weight")).unionByName(unseen)
    # each copy of a row has sent the same weights
    scores = scores.groupBy("key").agg(
        (F.max("pairs_score") + F.coalesce(F.sum("weight"), F.lit(0.0)) / F.count("pairs_score")).alias("pairs_score")
    )
    none = F.lit(0)
    return facts.drop("others").join(rare, "key", "left").join(scores, "key").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", none)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_logs", none)).alias("base_score"),
        (F.col("pairs_score") - F.coalesce("rare_contexts", none)).alias("score"),
    )
