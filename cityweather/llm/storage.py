"""Intermediate tables on shared storage, and running totals over the tasks that wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cityweather.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the session's shared folder and read back.

    This cuts the lineage: a lost executor costs the tasks it was running, not
    the work before the table. Values that depend on how rows were dealt over
    tasks are fixed from here on.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_run_offsets(df: DataFrame, run: str, start: str, size: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Add to ``start``, a running total within each run, the totals of all earlier runs.

    A run is what one task wrote. The table of totals has one row per task (and
    value of ``by``), so it is small enough to broadcast whatever the input.
    """
    totals = df.groupBy(*by, run).agg(F.max(F.col(start) + F.col(size)).alias("_total"))
    before = Window.partitionBy(*by).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, run, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    return df.join(F.broadcast(offsets), [*by, run]).withColumn(start, F.col(start) + F.col("_before")).drop("_before")


#: rows of one id column that may be broadcast, about 64 MB
BROADCAST_ROWS = 4_000_000


def broadcast_if_small(ids: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Store a narrow table and mark it for a broadcast join if it has at most ``rows`` rows; else leave the join to shuffle."""
    ids = stored(ids, "keys")
    return F.broadcast(ids) if ids.count() <= rows else ids


def schema_with(field: StructField, rest: str) -> StructType:
    """A schema of one given field, whatever its type, and the columns of a DDL string."""
    return StructType([field, *StructType.fromDDL(rest).fields])
