"""1-based positions of rows in partition order, computed on the JVM side.

``monotonically_increasing_id`` is the partition index shifted left by 33
bits plus the row's index within the partition. Counting rows per partition
gives a table with one row per partition; a running sum over it gives each
partition's offset, and joining it back (broadcast: it has one row per
partition) turns the id into a global position. Rows are never moved or
collected, so the cost is one extra pass over the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityweather.session import new_run_dir

_SHIFT = 2**33


def with_positions(df: DataFrame, name: str = "position") -> DataFrame:
    """``df`` with a 1-based position following partition order, then row order within each.

    Call it on a DataFrame whose partitions are already in the wanted order
    (a sorted DataFrame, or a single file read split by split).
    """
    # stored once: rows keep their ids however often the table is read
    tagged = df.withColumn("_id", F.monotonically_increasing_id()).withColumn(
        "_part", F.floor(F.col("_id") / F.lit(_SHIFT)).cast("bigint")
    )
    path = new_run_dir(df.sparkSession, "positions")
    tagged.write.parquet(path)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(path)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    within = F.col("_id") - F.col("_part") * F.lit(_SHIFT)
    return tagged.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + within + 1).alias(name)
    )
