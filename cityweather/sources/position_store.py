"""Readings stored by position, so that a regional study reads only its part of the feed.

Rows lie in folders of ten by ten degrees, which Spark skips by name. Inside a folder they follow a curve that keeps
neighbouring positions together, so each file and row group covers a small area and is skipped by its
smallest and largest coordinates. Rows without a position have a folder of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_DEGREES = 10
_LIMITS = {"latitude": 90.0, "longitude": 180.0}
_FOLDERS = {"latitude": "block_lat", "longitude": "block_lng"}


def _inside(axis: str, value: Column) -> Column:
    """The coordinate, or the end of its axis if it lies beyond (or is no number)."""
    return F.when(value.isNotNull(), F.greatest(F.lit(-_LIMITS[axis]), F.least(F.lit(_LIMITS[axis]), value)))


def _block(axis: str, value: Column) -> Column:
    return F.floor(_inside(axis, value) / BLOCK_DEGREES).cast("int")


def _spaced_bits(axis: str) -> Column:
    """The coordinate as a 16-bit number with a zero before each bit."""
    limit = _LIMITS[axis]
    x = F.floor((_inside(axis, F.col(axis)) + limit) / (2 * limit) * 65535).cast("bigint")
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        x = x.bitwiseOR(F.shiftleft(x, shift)).bitwiseAND(F.lit(mask))
    return x


def write_by_position(readings: DataFrame, path: str, rows_per_file: int = 5_000_000) -> None:
    """Write all typed readings to the new folder ``path``.

    Tasks take ranges of the curve. Rows of one position are told apart by date and report, so a busy station spreads over several tasks.
    """
    curve = _spaced_bits("latitude").bitwiseOR(F.shiftleft(_spaced_bits("longitude"), 1))
    order = [*_FOLDERS.values(), "_curve", "date", "report_id"]
    placed = readings.withColumns({folder: _block(axis, F.col(axis)) for axis, folder in _FOLDERS.items()}).withColumn("_curve", curve)
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_curve")
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(*_FOLDERS.values()).parquet(path)


def read_positioned(spark: SparkSession, path: str) -> DataFrame:
    """All stored readings."""
    return spark.read.parquet(path).drop(*_FOLDERS.values())


def read_region(spark: SparkSession, path: str, latitudes: tuple[float, float], longitudes: tuple[float, float]) -> DataFrame:
    """The stored readings between two latitudes and two longitudes, ends included."""
    rows = spark.read.parquet(path)
    for axis, (low, high) in (("latitude", latitudes), ("longitude", longitudes)):
        rows = rows.where(F.col(axis).between(low, high) & F.col(_FOLDERS[axis]).between(_block(axis, F.lit(low)), _block(axis, F.lit(high))))
    return rows.drop(*_FOLDERS.values())
