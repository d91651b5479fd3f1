"""K-means on integer vectors, with a vector-approximation file that spares most distances.

Each vector is stored with a small code: per dimension the cell, out of ``CELLS``, that its component lies in.
Cells are equally wide over all but the outermost thousandths of the rows. For a set of centroids, two small tables give the
least and greatest squared distance from every cell to every centroid coordinate.
Summed over a code's cells they bound the distance of its vector to every centroid. Only where the
intervals of several centroids overlap are distances taken from the full vectors,
and just to those centroids. The assignment is exact.

A component x counts as floor(scale * x). Everything after that is integer arithmetic, so results don't
depend on how rows are dealt over tasks. Vectors that are null, have another number of
components, hold null or non-finite ones, or any beyond ``LIMIT`` after scaling, take no part.
Repeated rows count as vectors of their own. Ties go to the smaller centroid number. With fewer
vectors than clusters each starts one; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityweather.llm.storage import schema_with, stored
from cityweather.llm.text import lean
from cityweather.llm.vectors import matrix

CELLS = 64
#: greatest size of a scaled component: squared distances then fit 64 bits
LIMIT = 1 << 27


def scaled_vectors(rows: DataFrame, id_column: str, vector_column: str, dimensions: int, scale: int) -> DataFrame:
    """The vectors that take part, as integers: id_column and vector."""
    scaled = F.transform(F.col(vector_column).cast("array<double>"), lambda x: F.floor(x * scale))
    fits = F.forall(F.col(vector_column).cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) <= LIMIT))
    good = (F.size(vector_column) == dimensions) & fits
    return rows.where(F.coalesce(good, F.lit(False))).select(id_column, scaled.cast("array<int>").alias("vector"))


def cell_bounds(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Edges of the cells of each dimension, from the least to the greatest component: dimensions x (CELLS + 1)."""
    parts = vectors.select(F.posexplode("vector").alias("dim", "x")).groupBy("dim")
    found = parts.agg(F.min("x").alias("low"), F.percentile_approx("x", [0.001, 0.999], 10_000).alias("inner"), F.max("x").alias("high")).collect()
    bounds = np.zeros((dimensions, CELLS + 1), dtype=np.int64)
    for row in found:
        bounds[row["dim"]] = [row["low"], *np.linspace(*row["inner"], CELLS - 1).astype(np.int64), row["high"]]
    return bounds


def encode(vectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The cell of every component: cell c holds the values above edge c, up to edge c + 1."""
    return np.stack([np.searchsorted(edges[1:-1], column, side="left") for edges, column in zip(bounds, vectors.T, strict=True)], axis=1).astype(np.uint8)


def distance_tables(bounds: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance of each cell to each centroid coordinate: dimensions x CELLS x centroids."""
    high, at = bounds[:, 1:, None], centroids.T[:, None, :]
    # above its first edge, a cell starts at the next integer
    low = np.minimum(np.hstack([bounds[:, :1], bounds[:, 1:-1] + 1])[:, :, None], high)
    gap = np.maximum(0, np.maximum(low - at, at - high))
    return gap**2, np.maximum(np.abs(low - at), np.abs(high - at)) ** 2


def nearest(codes: np.ndarray, vectors: np.ndarray, centroids: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, int]:
    """Nearest centroid of every row, and the number of distances that the intervals left to take."""
    least, most = (np.zeros((len(codes), len(centroids)), dtype=np.int64) for _ in range(2))
    for dim, cells in enumerate(codes.T):
        least += tables[0][dim][cells]
        most += tables[1][dim][cells]
    possible = least <= most.min(axis=1, keepdims=True)
    open_rows = np.flatnonzero(possible.sum(axis=1) > 1)
    exact = np.full((len(open_rows), len(centroids)), np.iinfo(np.int64).max)
    taken = 0
    for i, centroid in enumerate(centroids):
        near = np.flatnonzero(possible[open_rows, i])
        exact[near, i] = ((vectors[open_rows[near]] - centroid) ** 2).sum(axis=1)
        taken += len(near)
    cluster = possible.argmax(axis=1)
    cluster[open_rows] = exact.argmin(axis=1)
    return cluster, taken


def cluster_vectors(
    rows: DataFrame, id_column: str, vector_column: str, dimensions: int, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1
) -> DataFrame:
    """Cluster of every vector after ``rounds`` rounds of k-means.

    The first centroids are the vectors whose ``seed:id`` has the smallest SHA-256. An empty cluster keeps
    its centroid. Output: id_column, cluster, distance (squared, to the centroid), cluster_inertia
    and inertia (its sums over the cluster and over all), centroid_sha256 and centroid.
    """
    id_field = rows.schema[id_column]
    vectors = stored(scaled_vectors(rows, id_column, vector_column, dimensions, scale), "scaled-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], dtype=np.int64).reshape(-1, dimensions)
    bounds = cell_bounds(vectors, dimensions)

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = encode(matrix(batch.column(1), np.int64), bounds)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([code.tobytes() for code in codes], pa.binary())], names=[id_column, "vector", "code"])

    coded = vectors.mapInArrow(lean(approximate), schema_with(id_field, "vector array<int>, code binary"))
    coded = stored(coded, "vector-cells")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), dtype=np.uint8).reshape(-1, dimensions)
        vectors = matrix(batch.column("vector"), np.int64)
        return nearest(codes, vectors, centroids, tables)[0], vectors

    def sums(centroids: np.ndarray):
        tables = distance_tables(bounds, centroids)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
            for batch in batches:
                if batch.num_rows:
                    cluster, vectors = assigned(batch, centroids, tables)
                    count += np.bincount(cluster, minlength=len(count))
                    np.add.at(total, cluster, vectors)
            part = np.hstack([count[:, None], total])
            place = np.indices(part.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(v.astype(np.int64)) for v in (*place, part.ravel())], names=["cluster", "slot", "total"])

        return run

    for _ in range(rounds if len(centroids) else 0):
        parts = coded.select("vector", "code").mapInArrow(lean(sums(centroids)), "cluster bigint, slot bigint, total bigint")
        # one row per cluster and dimension, whatever the input
        table = np.zeros((len(centroids), dimensions + 1), dtype=np.int64)
        for row in parts.groupBy("cluster", "slot").agg(F.sum("total").alias("total")).collect():
            table[row["cluster"], row["slot"]] = row["total"]
        moved = table[:, 0] > 0
        centroids[moved] = table[moved, 1:] // table[moved, :1]

    last, tables = centroids, distance_tables(bounds, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, vectors = assigned(batch, last, tables)
                distance = ((vectors - last[cluster]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=[id_column, "cluster", "distance"])

    found = stored(coded.mapInArrow(lean(assign), schema_with(id_field, "cluster int, distance bigint")), "clusters")
    # one row per cluster
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [
        (i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest(), centroid)
        for i, centroid in enumerate(last.tolist())
    ]
    schema = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string, centroid array<bigint>"
    return found.join(F.broadcast(rows.sparkSession.createDataFrame(facts, schema)), "cluster").select(
        id_column, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256", "centroid"
    )
