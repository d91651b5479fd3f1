"""Similarity join of texts on word n-grams: documents link at a Jaccard similarity of ``threshold`` or more.

1. Each text becomes a set of hashed n-grams. Equal sets are folded into one node.
2. Nodes that share a band of minimum hashes are candidates. Their sizes must lie in
   one size band (the ratio of sizes is at least the threshold).
3. Every node has a bitmap signature as wide as its set needs, with one bit flipped per
   n-gram. Each bit that differs between two bitmaps proves an n-gram that only
   one set has, so the count of such bits bounds the overlap from above.
4. Candidates that pass the bound are checked exactly by intersecting the sorted n-gram
   arrays of their whole texts.

Large groups of near copies are not expanded into all pairs. First each node is checked
against the best representative of its groups. Then only candidates in different
components are left, and they are checked until none remains.

A pair at the threshold shares no band with a probability below 1e-9; that is the only way to
miss a link. Null texts and texts without words have no n-grams and link with nothing. Texts with fewer than
``words`` words are one n-gram. Rows that share an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityweather.llm.storage import broadcast_if_small, stored
from cityweather.llm.text import lean, lower_words, mix, text_chunks
from cityweather.llm.vectors import self_tiles
from cityweather.operators.components import bipartite_components

#: bands of minimum hashes and hashes per band
BANDS, BAND_HASHES = 42, 4
#: rows of a key's block; a tile holds two blocks at most
TILE_ROWS = 2000
#: rows of set names and component ids, 32 bytes each, that may be broadcast
BROADCAST_SETS = 1_000_000
_FACTORS = np.random.default_rng(41).integers(1, 1 << 31, (BANDS * BAND_HASHES, 2), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def ngrams(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each document: (document index, hash), sorted by both."""
    hashes, docs = lower_words(data, offsets)
    if not len(hashes):
        return docs, hashes
    counts = np.bincount(docs, minlength=len(offsets) - 1)
    starts = np.cumsum(counts) - counts
    factor = np.uint64(0x9E3779B97F4A7C15)
    grams = np.zeros(len(hashes), dtype=np.uint64)
    for step in range(min(words, len(hashes))):
        grams[: len(hashes) - step] = grams[: len(hashes) - step] * factor + hashes[step:]
    left = counts[docs] - (np.arange(len(hashes)) - starts[docs])
    whole = left >= words
    grams, owner = mix(grams[whole]), docs[whole]
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        tails = []
        for doc in short.tolist():
            value = int(counts[doc])
            for word in hashes[starts[doc] : starts[doc] + counts[doc]].tolist():
                value = (value * 0x9E3779B97F4A7C15 + word) % (1 << 64)
            tails.append(value)
        grams = np.concatenate([grams, mix(np.array(tails, dtype=np.uint64) ^ np.uint64(0x5851F42D4C957F2D))])
        owner = np.concatenate([owner, short])
    order = np.lexsort((grams, owner))
    owner, grams = owner[order], grams[order]
    first = np.ones(len(grams), dtype=bool)
    first[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return owner[first], grams[first]


def band_keys(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 64-bit key per band for each set; sets begin at ``starts`` and are not empty."""
    narrow = (grams >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(starts), BANDS), dtype=np.uint64)
    for i, (factor, shift) in enumerate(_FACTORS):
        low = np.minimum.reduceat(narrow * factor + shift, starts)
        keys[:, i // BAND_HASHES] = keys[:, i // BAND_HASHES] * np.uint64(0x9E3779B97F4A7C15) + low
    return mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def signature(grams: np.ndarray) -> bytes:
    """Parity bitmap of a set, with about four bits per n-gram."""
    width = 1 << max(6, (4 * len(grams) - 1).bit_length())
    flips = np.bincount((grams & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()


def differing_bits(one: bytes, two: bytes) -> int:
    """N-grams that surely lie in only one of two sets; the wider bitmap is folded to the narrower."""
    if len(one) > len(two):
        one, two = two, one
    left, right = int.from_bytes(one, "little"), int.from_bytes(two, "little")
    size = len(two)
    while size > len(one):
        size //= 2
        right = (right >> (8 * size)) ^ (right & ((1 << (8 * size)) - 1))
    return (left ^ right).bit_count()


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                size = len(offsets) - 1
                owner, grams = ngrams(data, offsets, words)
                counts = np.bincount(owner, minlength=size)
                full = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[full]
                sums, marks = np.zeros((2, size), dtype=np.uint64)
                keys: list[np.ndarray | None] = [None] * size
                bitmaps: list[bytes | None] = [None] * size
                if len(full):
                    sums[full] = np.add.reduceat(grams, starts)
                    marks[full] = np.add.reduceat(mix(grams), starts)
                    for doc, start, row in zip(full.tolist(), starts.tolist(), band_keys(grams, starts), strict=True):
                        keys[doc], bitmaps[doc] = row, signature(grams[start : start + counts[doc]])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, size),
                        pa.array(counts),
                        pa.array(sums.view(np.int64)),
                        pa.array(marks.view(np.int64)),
                        pa.array(keys, pa.list_(pa.int64())),
                        pa.array(bitmaps, pa.binary()),
                    ],
                    names=["id", "n", "sum1", "sum2", "keys", "bitmap"],
                )

    return docs.mapInArrow(lean(build), "id bigint, n bigint, sum1 bigint, sum2 bigint, keys array<bigint>, bitmap binary")


def _bounded(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, ...) whose bitmaps leave room for the wanted overlap."""
    rest = [c for c in pairs.columns if c not in ("a", "b")]
    sides = pairs
    for side in ("a", "b"):
        sides = sides.join(nodes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("bitmap").alias(f"bits_{side}")), side)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            differ = np.array(
                [differing_bits(x, y) for x, y in zip(batch.column("bits_a").to_pylist(), batch.column("bits_b").to_pylist(), strict=True)], dtype=np.int64
            )
            most = (total - differ) // 2
            yield batch.select(["a", "b", *rest]).filter(pa.array(100 * most >= percent * (total - most)))

    kinds = ", ".join(f"{c} bigint" for c in ["a", "b", *rest])
    return sides.select("a", "b", *rest, "n_a", "n_b", "bits_a", "bits_b").mapInArrow(lean(test), kinds)


def compatible_pairs(n: np.ndarray, bitmaps: list[bytes], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows whose sizes and bitmaps leave room for the wanted overlap; rows are sorted by size."""
    width = np.array([len(b) for b in bitmaps])
    for size in np.unique(width).tolist():
        own, wide = np.flatnonzero(width == size), np.flatnonzero(width == 2 * size)
        bits = np.frombuffer(b"".join(bitmaps[i] for i in own), dtype="<u8").reshape(len(own), -1)
        halves = np.frombuffer(b"".join(bitmaps[i] for i in wide), dtype="<u8").reshape(len(wide), 2, size // 8)
        # sets of compatible sizes have equal widths, or one is double and folds to the other
        other, theirs = np.concatenate([own, wide]), np.concatenate([bits, halves[:, 0] ^ halves[:, 1]]) if len(wide) else bits
        for begin in range(0, len(own), 64):
            left = own[begin : begin + 64]
            # the size band of these rows
            last = np.searchsorted(n[other], 100 * n[left[-1]] // percent, side="right")
            right = other[begin:last]
            both = n[left][:, None] + n[right][None, :]
            differ = np.zeros(both.shape, dtype=np.int64)
            for word in range(bits.shape[1]):
                differ += np.bitwise_count(bits[begin : begin + 64, word][:, None] ^ theirs[begin:last, word][None, :])
            most = (both - differ) // 2
            i, j = np.nonzero((100 * most >= percent * (both - most)) & (left[:, None] < right[None, :]))
            yield left[i], right[j]


def _tile_pairs(rows: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Candidates (a, b, shared) among rows (key, node, component_id) that lie in different components.

    The rows of a key are compared in tiles of bounded size; only pairs within the bounds leave a tile.
    """
    tiles = self_tiles(rows, ["key"], "node", TILE_ROWS).join(nodes.select("node", "n", "bitmap"), "node")

    def compare(tile: pa.Table) -> pa.Table:
        order = np.argsort(tile["n"].to_numpy(), kind="stable")
        node, component, block, n = (tile[c].to_numpy()[order] for c in ("node", "component_id", "block", "n"))
        bitmaps = tile["bitmap"].to_pylist()
        across = tile["low"][0].as_py() != tile["high"][0].as_py()
        found = []
        for i, j in compatible_pairs(n, [bitmaps[k] for k in order.tolist()], percent):
            keep = component[i] != component[j]
            if across:
                keep &= block[i] != block[j]
            found.append(np.stack([np.minimum(node[i], node[j])[keep], np.maximum(node[i], node[j])[keep]]))
        pairs = np.concatenate(found, axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    pairs = tiles.groupBy("key", "low", "high").applyInArrow(compare, "a bigint, b bigint")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))


def _linked(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose n-gram sets reach the threshold, by exact intersection."""
    sides = pairs.select("a", "b")
    for side in ("a", "b"):
        sides = sides.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(2)):
                size = len(offsets) - 1
                left, sets = ngrams(data, offsets, words)
                one = np.sort(sets ^ mix(left.astype(np.uint64)))
                others, both = [], np.zeros(size, dtype=np.int64)
                count = np.bincount(left, minlength=size)
                for start, data2, offsets2 in text_chunks(batch.column(3).slice(first, size)):
                    right, sets2 = ngrams(data2, offsets2, words)
                    right = right + start
                    marked = sets2 ^ mix(right.astype(np.uint64))
                    place = np.minimum(np.searchsorted(one, marked), max(0, len(one) - 1))
                    both += np.bincount(right[one[place] == marked], minlength=size) if len(one) else 0
                    others.append(np.bincount(right, minlength=size))
                union = count + sum(others) - both
                keep = pa.array(100 * both >= percent * union)
                yield pa.RecordBatch.from_arrays([batch.column(i).slice(first, size).filter(keep) for i in (0, 1)], names=["a", "b"])

    return sides.select("a", "b", "text_a", "text_b").mapInArrow(lean(intersect), "a bigint, b bigint")


def link_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """id_column, n_shingles and component_id (smallest linked id) of every document."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    sets = stored(_sets(docs, words), "ngram-sets")
    same = ["n", "sum1", "sum2"]
    # one node per distinct set, named by the smallest id that has it
    nodes = sets.where("n > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("node"))
    nodes = nodes.groupBy("node").agg(*[F.min_by(c, F.struct(*same)).alias(c) for c in same])
    signed = sets.withColumnRenamed("id", "node").join(nodes, ["node", *same], "left_semi").dropDuplicates(["node"])
    signed = stored(signed.select("node", "n", "keys", "bitmap"), "ngram-nodes")

    # a node's best representative is the smallest node it shares most bands with
    rows = signed.select("node", F.explode("keys").alias("key"))
    band = Window.partitionBy("key")
    rows = rows.select("node", "key", F.min("node").over(band).alias("head"), F.count(F.lit(1)).over(band).alias("_size"))
    rows = stored(rows.where("_size > 1").drop("_size"), "ngram-bands")
    pairs = rows.where("head < node").groupBy(F.col("head").alias("a"), F.col("node").alias("b")).agg(F.count(F.lit(1)).alias("shared"))

    involved = broadcast_if_small(rows.select(F.col("node").alias("id")).distinct())
    texts = stored(docs.join(involved, "id", "left_semi").dropDuplicates(["id"]).withColumnRenamed("id", "node"), "ngram-texts")

    def best(candidates: DataFrame, most: int) -> DataFrame:
        order = Window.partitionBy("b").orderBy(F.desc("shared"), "a")
        return candidates.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most).drop("_rank")

    links = stored(_linked(_bounded(best(pairs, 1), signed, percent), texts, words, percent), "ngram-links")

    def components(links: DataFrame) -> DataFrame:
        edges = links.select(F.col("a").alias("node"), F.col("a").alias("via")).union(links.select("b", "a"))
        return bipartite_components(spark, edges, "node", "via")

    labels = components(links)
    # what is left: candidates of compatible sizes in different components
    labelled = rows.select("node", "key").join(labels, "node", "left").withColumn("component_id", F.coalesce("component_id", "node"))
    mixed = labelled.groupBy("key").agg(F.min("component_id").alias("_low"), F.max("component_id").alias("_high")).where("_low < _high").select("key")
    labelled = stored(labelled.join(mixed, "key", "left_semi"), "ngram-mixed")
    rest = stored(_tile_pairs(labelled, signed, percent), "ngram-rest")
    most = 2
    while rest.limit(1).count():
        tried = stored(best(rest, most), "ngram-tried")
        links = stored(links.union(_linked(tried, texts, words, percent)), "ngram-links")
        labels = components(links)
        rest = rest.join(tried.select("a", "b"), ["a", "b"], "left_anti")
        for side in ("a", "b"):
            rest = rest.join(labels.select(F.col("node").alias(side), F.col("component_id").alias(f"of_{side}")), side, "left")
        apart = F.coalesce("of_a", "a") != F.coalesce("of_b", "b")
        rest = stored(rest.where(apart).select("a", "b", "shared"), "ngram-rest")
        most *= 16

    # only sets that several texts have, or that are linked, give a text another id than its own
    named = sets.where("n > 0").groupBy(*same).agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("_texts")).where("node is not null")
    named = named.join(labels, "node", "left").withColumn("component_id", F.coalesce("component_id", "node"))
    named = broadcast_if_small(named.where("_texts > 1 or component_id != node").select(*same, "component_id"), BROADCAST_SETS)
    # texts without words would all meet in one task, and are linked with nothing
    found = sets.where("n > 0").select("id", *same).join(named, same, "left").select("id", "n", F.coalesce("component_id", "id").alias("component_id"))
    return found.union(sets.where("n = 0").select("id", "n", "id")).select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id"
    )
