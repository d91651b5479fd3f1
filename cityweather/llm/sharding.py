"""Deal rows over shards by jump consistent hashing of a stable key.

The shard follows from the key and the number of shards alone, with no table of
ring positions. Adding a shard moves about 1/(n+1) of the keys, all of them
into the new shard. Rows with a null key, like repeated rows, share one shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityweather.llm.storage import stored, with_run_offsets


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Jump consistent hash of 64-bit keys into ``range(shards)``."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), dtype=np.int64)
    ahead = np.zeros(len(keys), dtype=np.int64)
    live = np.arange(len(keys))
    while len(live):
        shard[live] = ahead[live]
        state[live] = state[live] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[live] >> np.uint64(33)).astype(np.float64) + 1.0)
        ahead[live] = ((shard[live] + 1) * step).astype(np.int64)
        live = live[ahead[live] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard of each key, an integer column from 0 to ``shards`` - 1."""

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_shards(hashes.to_numpy(), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard``.

    ``grown_shard`` is where the row goes once one more shard is added. Slots are
    counted within each task's output and shifted by the counts of earlier
    tasks, so no shard is gathered in one place. Columns of ``rows`` with these
    three names are replaced.
    """
    keep = [c for c in rows.columns if c.lower() not in ("shard", "slot", "grown_shard")]
    dealt = rows.select(
        *keep, shard_of(F.col(key), shards).alias("shard"), shard_of(F.col(key), shards + 1).alias("grown_shard")
    ).withColumns({"_run": F.spark_partition_id(), "_row": F.monotonically_increasing_id(), "_one": F.lit(1)})
    dealt = stored(dealt, "shards")
    order = Window.partitionBy("_run", "shard").orderBy("_row")
    slots = with_run_offsets(dealt.withColumn("slot", F.row_number().over(order).cast("bigint") - 1), "_run", "slot", "_one", ("shard",))
    return slots.select(*keep, "shard", "slot", "grown_shard")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder per shard, each row with its slot."""
    assigned.write.partitionBy("shard").parquet(path)
