"""Shared steps of the embedding operators: usable vectors, Arrow matrices, blocks of large groups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector with at least one component other than 0, and none null or not finite."""
    parts = vector.cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(parts, lambda x: x != 0.0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """Rows of an Arrow list column as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0), dtype=dtype)


def self_tiles(rows: DataFrame, group: list[str], id_column: str, block_rows: int) -> DataFrame:
    """Deal the rows of each group over tiles, so that every pair of a group meets in a tile.

    A group of up to ``block_rows`` rows is one tile. A larger one is split into blocks by a
    hash of the id, and each pair of blocks makes a tile, so no task holds
    the group. Groups of one row have no pairs and are left out. Adds ``low``
    and ``high``, the tile's blocks, and ``block``, the row's own.
    """
    counts = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    counts = counts.select(*group, F.ceil(F.col("_n") / F.lit(block_rows)).cast("int").alias("_blocks"))
    dealt = rows.join(counts, group).withColumn("block", F.pmod(F.xxhash64(id_column), F.col("_blocks")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return dealt.withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")}).drop("_other", "_blocks")
