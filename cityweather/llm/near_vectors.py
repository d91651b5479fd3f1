"""Near-duplicate embeddings: cross-polytope hashing, multiprobe buckets, verified links.

Vectors are compared only within a group column. Equal vectors are first folded
into one with a weight. Each distinct vector is turned by fast Hadamard
rotations. The largest coordinate and its sign name its bucket, and the second largest
one names another (the probe). Vectors that share a bucket are compared in
double precision in tiles of bounded size.

The number of coordinates in a bucket's name grows with the logarithm of the table,
so buckets stay small. The number of rotations follows from the collision rate, simulated at the
threshold, so that a link is missed with a probability of ``miss`` at most.

Vectors that are null, zero or hold null or non-finite components, and rows
with a null group, link with nothing. Rows with a repeated id count as several vectors
and get one output row each.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityweather.llm.storage import stored
from cityweather.llm.vectors import matrix, self_tiles, usable
from cityweather.operators.components import bipartite_components

#: rows of a group's block; a tile holds two blocks at most
BLOCK_ROWS = 2000
#: size that an average bucket may reach before its name takes one more coordinate
BUCKET_ROWS = 1000


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    size, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(size, -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(size, width)
        step *= 2
    return rows / width**0.5


def rotated(rows: np.ndarray, seed: int) -> np.ndarray:
    """A pseudo-random rotation: three rounds of random signs and Hadamard transforms."""
    width = 1 << max(1, (rows.shape[1] - 1).bit_length())
    rows = np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(3, width))
    for sign in signs:
        rows = hadamard(rows * sign)
    return rows


def bucket_codes(rows: np.ndarray, tables: int, parts: int) -> np.ndarray:
    """Codes of shape (rows, tables, parts + 1): the bucket of each vector and its probes.

    A code joins ``parts`` nearest axes. Each probe takes the second nearest axis in one place.
    """
    size = len(rows)
    codes = np.zeros((size, tables, parts + 1), dtype=np.int64)
    for table in range(tables):
        for part in range(parts):
            turned = rotated(rows, table * 1000 + part)
            width = turned.shape[1]
            top = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            weight = np.take_along_axis(turned, top, axis=1)
            swap = np.abs(weight[:, 0]) < np.abs(weight[:, 1])
            axes = top + width * (weight < 0)
            axes[swap] = axes[swap][:, ::-1]
            codes[:, table] *= 2 * width
            for probe in range(parts + 1):
                codes[:, table, probe] += axes[:, 1 if probe == part + 1 else 0]
    return codes


def first_shared(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of code arrays: the first table with a common code (-1: none), and its smallest common code."""
    same = left[:, :, :, None] == right[:, :, None, :]
    hit = same.any(axis=(2, 3))
    table = np.where(hit.any(axis=1), hit.argmax(axis=1), -1)
    each = np.arange(len(left))
    common = np.where(same[each, table].any(axis=2), left[each, table], np.iinfo(np.int64).max).min(axis=1)
    return table, common


def tables_needed(width: int, cosine: float, parts: int, miss: float) -> int:
    """Rotations after which a pair at the threshold shares a bucket, but for a probability of ``miss``."""
    rng = np.random.default_rng(7)
    one = rng.normal(size=(2000, width))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    side = rng.normal(size=one.shape)
    side -= (side * one).sum(1, keepdims=True) * one
    side /= np.linalg.norm(side, axis=1, keepdims=True) + 1e-300
    two = cosine * one + (1 - cosine**2) ** 0.5 * side
    table, _ = first_shared(bucket_codes(one, 1, parts), bucket_codes(two, 1, parts))
    rate = min(0.999, max(0.01, float((table >= 0).mean())))
    return ceil(log(miss) / log(1 - rate))


def _roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest row index that each row reaches through the pairs."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link_vectors(
    rows: DataFrame, id_column: str, vector: str, group: str, cosine: float, miss: float = 1e-4
) -> DataFrame:
    """id_column, n_links, component_id (smallest linked id) and kept (is it the row's own) of every row."""
    spark = rows.sparkSession
    valid = usable(F.col(vector)) & F.col(group).isNotNull()
    rows = rows.select(
        F.col(id_column).alias("id"),
        F.col(group).alias("grp"),
        F.when(valid, F.col(vector).cast("array<double>")).alias("vector"),
    ).withColumns({"twin": F.xxhash64("vector"), "twin2": F.xxhash64(F.lit(1), F.col("vector"))})
    same = ["grp", "twin", "twin2"]
    distinct = rows.where("vector is not null").groupBy(*same).agg(F.min_by("vector", "id").alias("vector"), F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    first, total = distinct.select(F.size("vector")).first(), distinct.count()
    if first is None:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    width = first[0]
    names = 2 << max(1, (width - 1).bit_length())
    groups = distinct.agg(F.count_distinct("grp")).first()[0]
    parts = max(1, ceil(log(max(1.0, 2 * total / groups / BUCKET_ROWS)) / log(names)))
    tables = tables_needed(width, cosine, parts, miss)

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = matrix(batch.column("vector"))
            # scaled first, so that squares neither overflow nor vanish
            unit = unit / np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            codes = bucket_codes(unit, tables, parts).reshape(len(unit), -1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("grp"), batch.column("node"), batch.column("copies"), pa.array(list(unit), pa.list_(pa.float64())), pa.array(list(codes), pa.list_(pa.int64()))],
                names=["grp", "node", "copies", "unit", "codes"],
            )

    kind = distinct.schema["grp"].dataType.simpleString()
    hashed = stored(
        distinct.select("grp", "node", "copies", "vector").mapInArrow(hash_rows, f"grp {kind}, node bigint, copies bigint, unit array<double>, codes array<bigint>"), "vector-codes"
    )
    buckets = hashed.select("grp", "node", F.posexplode("codes").alias("place", "code")).select(
        "grp", "node", F.floor(F.col("place") / F.lit(parts + 1)).cast("int").alias("turn"), "code"
    )
    tiles = self_tiles(buckets, ["grp", "turn", "code"], "node", BLOCK_ROWS).join(hashed.drop("grp"), "node")

    def compare(tile: pa.Table) -> pa.Table:
        order = np.argsort(tile["node"].to_numpy())
        tile = tile.take(pa.array(order))
        unit, codes = matrix(tile["unit"]), matrix(tile["codes"], np.int64).reshape(len(order), tables, parts + 1)
        node, copies, block = (tile[c].to_numpy() for c in ("node", "copies", "block"))
        turn, code = tile["turn"][0].as_py(), tile["code"][0].as_py()
        across = tile["low"][0].as_py() != tile["high"][0].as_py()
        links, lefts, rights = np.zeros(len(node), dtype=np.int64), [], []
        for begin in range(0, len(node), 256):
            left, right = np.nonzero(unit[begin : begin + 256] @ unit[begin:].T >= cosine)
            left, right = left + begin, right + begin
            wanted = left < right
            if across:
                wanted &= block[left] != block[right]
            left, right = left[wanted], right[wanted]
            lefts.append(left)
            rights.append(right)
            for part in range(0, len(left), 100_000):
                a, b = left[part : part + 100_000], right[part : part + 100_000]
                table, common = first_shared(codes[a], codes[b])
                # a pair that meets in several buckets counts in the first
                here = (table == turn) & (common == code)
                links += np.bincount(a[here], weights=copies[b[here]], minlength=len(node)).astype(np.int64)
                links += np.bincount(b[here], weights=copies[a[here]], minlength=len(node)).astype(np.int64)
        left, right = np.concatenate(lefts), np.concatenate(rights)
        root = node[_roots(len(node), left, right)]
        linked = np.zeros(len(node), dtype=bool)
        linked[left] = linked[right] = True
        return pa.table({"node": node[linked], "links": links[linked], "root": root[linked]})

    found = stored(tiles.groupBy("grp", "turn", "code", "low", "high").applyInArrow(compare, "node bigint, links bigint, root bigint"), "vector-links")
    ids = distinct.select("node", "rep")
    # nodes are named by their smallest row id, so that components carry it
    edges = found.select("node", "root").distinct().join(ids, "node").select("rep", "root")
    components = bipartite_components(spark, edges, "rep", "root")
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.join(counted, "node", "left").join(components, "rep", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "rep").alias("component_id")
    )
    return rows.drop("vector").join(known, same, "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )
