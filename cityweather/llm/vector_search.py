"""Nearest neighbours by inner product: probed lists, scanned with early abandoning.

Vectors are dealt to lists around centres. Each query probes the lists whose
centres suit it best. Within a list the candidates' randomly rotated vectors are read in blocks of
columns. After each block a hypothesis test on the partial inner product
abandons the candidates that cannot be expected to reach the query's present k-th best.
Survivors are scored in double precision on the original vectors.

Centres and the number of probed lists are fitted on at most ``FIT_ROWS`` rows: the
smallest number that holds ``recall`` of the true neighbours there. Every row is indexed, and
results come from the probed lists only. A query whose lists hold too few rows probes more of them.

Null, zero and non-finite vectors take no part. A query never returns itself;
ties go to the smaller id. With fewer than k candidates found, all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityweather.llm.storage import stored
from cityweather.llm.vectors import matrix, usable

FIT_ROWS = 20_000
#: average rows of a list
LIST_ROWS = 1000
MAX_LISTS = 4096
#: rows and queries of a list that one task scans at a time
BLOCK_ROWS, BLOCK_QUERIES = 4000, 2000
COLUMNS = 16
#: standard deviations by which an estimate must fall short before a candidate is abandoned
DOUBT = 3.0


def fit_centres(rows: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """k-means centres of the fitted rows."""
    rng = np.random.default_rng(3)
    centres = rows[rng.choice(len(rows), min(lists, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = assign(rows, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(1, sizes)[:, None], centres)
    return centres


def assign(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the nearest centre of each row."""
    return np.concatenate([np.argmin((centres**2).sum(1) - 2 * part @ centres.T, axis=1) for part in np.array_split(rows, max(1, len(rows) // 4096))])


def probes_needed(rows: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """Lists to probe so that the share ``recall`` of the fitted rows' true neighbours lies in them."""
    own = np.arange(0, len(rows), max(1, len(rows) // 500))
    queries, k = rows[own], min(k, len(rows) - 1)
    if not k:
        return 1
    scores = queries @ rows.T
    scores[np.arange(len(own)), own] = -np.inf
    near = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    order = np.argsort(np.argsort(-(queries @ centres.T), axis=1), axis=1)
    ranks = np.take_along_axis(order, assign(rows, centres)[near], axis=1)
    return int(np.quantile(ranks, recall, method="higher")) + 1


def choose_lists(queries: np.ndarray, centres: np.ndarray, sizes: np.ndarray, probes: int, k: int) -> np.ndarray:
    """Whether each query probes each list: the ``probes`` best ones, and more until they hold k rows besides itself."""
    order = np.argsort(-(queries @ centres.T), axis=1, kind="stable")
    enough = (np.cumsum(sizes[order], axis=1) <= k).sum(axis=1) + 1
    chosen = np.zeros(order.shape, dtype=bool)
    np.put_along_axis(chosen, order, np.arange(len(centres)) < np.maximum(probes, enough)[:, None], axis=1)
    return chosen


def safe_floors(ids: np.ndarray, queries: np.ndarray, chosen: np.ndarray, known_ids: np.ndarray, known: np.ndarray, known_lists: np.ndarray, k: int) -> np.ndarray:
    """A score that 2 k fitted rows in each query's own lists reach, so that k are left if some are abandoned."""
    if len(known) < 2 * k:
        return np.full(len(queries), -np.inf)
    scores = np.where(chosen[:, known_lists] & (ids[:, None] != known_ids), queries @ known.T, -np.inf)
    return np.partition(scores, -2 * k, axis=1)[:, -2 * k]


def scan(queries: np.ndarray, rows: np.ndarray, floor: np.ndarray, turn: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) that survive the column-wise scan: every query's likely k best above its floor."""
    q, x = queries @ turn, rows @ turn
    width = q.shape[1]
    sizes = np.linalg.norm(q, axis=1), np.linalg.norm(x, axis=1)
    # the 2 k-th best of the first rows is a floor for the k-th best of all, even if some are abandoned
    start = q @ x[: max(8 * k, 128)].T
    if start.shape[1] >= 2 * k:
        floor = np.maximum(floor, np.partition(start, -2 * k, axis=1)[:, -2 * k])
    left, right = np.divmod(np.arange(len(q) * len(x)), max(1, len(x)))
    partial = np.zeros(len(left))
    for begin in range(0, width, COLUMNS):
        end = min(begin + COLUMNS, width)
        if begin == 0:
            partial = (q[:, :end] @ x[:, :end].T).ravel()
        else:
            partial = partial + np.einsum("ij,ij->i", q[left, begin:end], x[right, begin:end])
        doubt = DOUBT * sizes[0][left] * sizes[1][right] * ((width - end) / (width * end)) ** 0.5
        stay = partial * (width / end) + doubt >= floor[left] - 1e-9 * sizes[0][left] * sizes[1][right]
        left, right, partial = left[stay], right[stay], partial[stay]
    return left, right


def search(rows: DataFrame, queries: DataFrame, id_column: str, vector: str, k: int, recall: float = 0.97) -> DataFrame:
    """query_id, rank, id_column and score of the k best rows for each query."""

    def clean(df: DataFrame) -> DataFrame:
        return df.where(usable(F.col(vector))).select(F.col(id_column).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))

    rows, queries = clean(rows), clean(queries)
    total = rows.count()
    empty = rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_column), F.lit(0.0).alias("score")).limit(0)
    if not total:
        return empty
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) <= int(min(1.0, 0.9 * FIT_ROWS / total) * (1 << 40))).limit(FIT_ROWS).toArrow()
    sample = sample if sample.num_rows else rows.limit(100).toArrow()
    known, known_ids = matrix(sample["vector"]), sample["id"].to_numpy()
    centres = fit_centres(known, min(MAX_LISTS, max(1, total // LIST_ROWS)))
    probes, known_lists = probes_needed(known, centres, k, recall), assign(known, centres)
    turn = np.linalg.qr(np.random.default_rng(5).normal(size=(known.shape[1], known.shape[1])))[0]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = assign(matrix(batch.column("vector")), centres).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(lists), batch.column("id"), batch.column("vector")], names=["list", "id", "vector"])

    schema = "list int, id bigint, vector array<double>"
    dealt = stored(rows.mapInArrow(deal, schema), "vector-lists")
    # one row per list, at most MAX_LISTS
    held = dealt.groupBy("list").count().toArrow()
    sizes = np.zeros(len(centres), dtype=np.int64)
    sizes[held["list"].to_numpy()] = held["count"].to_numpy()

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 256):
                batch = whole.slice(begin, 256)
                ids, vectors = batch.column("id").to_numpy(), matrix(batch.column("vector"))
                chosen = choose_lists(vectors, centres, sizes, probes, k)
                floors = safe_floors(ids, vectors, chosen, known_ids, known, known_lists, k)
                row, lists = np.nonzero(chosen)
                columns = [pa.array(lists.astype(np.int32)), batch.column("id").take(pa.array(row)), batch.column("vector").take(pa.array(row)), pa.array(floors[row])]
                yield pa.RecordBatch.from_arrays(columns, names=["list", "id", "vector", "floor"])

    asked = stored(queries.mapInArrow(probe, schema + ", floor double"), "vector-probes")

    # lists and their queries are cut into blocks; each block of rows meets each block of queries
    def blocks(df: DataFrame, size: int, name: str) -> DataFrame:
        return df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / F.lit(size)).cast("int").alias(name))

    # one row per list, at most MAX_LISTS
    plan = F.broadcast(blocks(dealt, BLOCK_ROWS, "row_blocks").join(blocks(asked, BLOCK_QUERIES, "query_blocks"), "list"))

    def spread(df: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.col(own)).cast("int")
        return df.join(plan, "list").select("list", part.alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other), "id", "vector", F.col("floor") if asks else F.lit(None).cast("double").alias("floor"), F.lit(asks).alias("asks"))

    tiles = spread(dealt, "row_blocks", "query_blocks", False).unionByName(spread(asked, "query_blocks", "row_blocks", True))

    def best(tile: pa.Table) -> pa.Table:
        asks, ids, vectors = tile["asks"].to_numpy(), tile["id"].to_numpy(), matrix(tile["vector"])
        order = np.argsort(ids[~asks], kind="stable")
        row_ids, x = ids[~asks][order], vectors[~asks][order]
        query_ids, q, floor = ids[asks], vectors[asks], tile["floor"].to_numpy()[asks]
        out = []
        for begin in range(0, len(q) if len(x) else 0, 256):
            # one more than k, as a query may find itself
            left, right = scan(q[begin : begin + 256], x, floor[begin : begin + 256], turn, k + 1)
            left = left + begin
            other = query_ids[left] != row_ids[right]
            left, right = left[other], right[other]
            score = np.einsum("ij,ij->i", q[left], x[right])
            able = score >= floor[left] - 1e-9 * np.abs(floor[left])
            left, right, score = left[able], right[able], score[able]
            place = np.lexsort((row_ids[right], -score, left))
            left, right, score = left[place], right[place], score[place]
            rank = np.arange(len(left)) - np.searchsorted(left, left)
            top = rank < k
            out.append((query_ids[left[top]], row_ids[right[top]], score[top]))
        parts = [np.concatenate(p) for p in zip(*out, strict=True)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table({"query_id": parts[0], "id": parts[1], "score": parts[2]})

    found = tiles.groupBy("list", "row_blocks", "query_blocks").applyInArrow(best, "query_id bigint, id bigint, score double")
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
