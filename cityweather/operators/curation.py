"""Curation of the feed: the latest version of each station reading, and batch upserts.

A reading is identified by (climate_id, observed_at). The kept version has the
highest revision, then the latest ingested_at, then the highest report_id.
Choosing it is a ``max`` over a struct that leads with those three fields, an
aggregate that merges map-side, so a busy station costs no skewed shuffle and
the choice is the same however the feed is split into batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cityweather.functions.parse import utc_day
from cityweather.session import read_if_present

READING_KEY = ["climate_id", "observed_at"]
_ORDER = ["revision", "ingested_at", "report_id"]


def latest_versions(observations: DataFrame) -> DataFrame:
    """One row per (climate_id, observed_at): the kept version with all its raw columns."""
    rest = [c for c in observations.columns if c not in READING_KEY + _ORDER]
    kept = observations.groupBy(*READING_KEY).agg(
        F.max(F.struct(*[F.col(c) for c in _ORDER + rest])).alias("_v")
    )
    return kept.select(*READING_KEY, *[F.col(f"_v.{c}").alias(c) for c in _ORDER + rest])


def reading_month(observed_at: str = "observed_at") -> Column:
    """The UTC month of a reading as text, such as 2021-03; ``none`` without a time."""
    return F.coalesce(F.date_format(utc_day(observed_at), "yyyy-MM"), F.lit("none"))


class UpsertTable:
    """A stored table of the latest version of each reading, merged batch by batch.

    Readings are stored by month. Layout under ``root``: ``data/<write>/month=<month>`` holds all readings of
    a month as one merge left them, and ``log/batch=<id>`` one commit record per merged batch, with the months
    it replaced and where it wrote them. A month's current rows are those of the last commit that lists it.

    A batch is merged by writing the months it touches to a fresh folder and then recording the commit, which makes
    them visible together. All other months keep their files. A stop at any point leaves the last committed
    state intact, and rerunning a committed batch is skipped. Folders that no current month uses
    can be expired by the caller once no reader needs them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> list[Row]:
        """Commits in order: one small row per merged batch."""
        # the schema keeps ids such as 20210105 as text
        log = read_if_present(self.spark, f"{self.root}/log", "version int, write string, months array<string>, batch string")
        return [] if log is None else sorted(log.collect(), key=lambda row: row["version"])

    def month_folders(self) -> dict[str, str]:
        """The folder of each month's current rows."""
        return {m: f"{self.root}/data/{row['write']}/month={m}" for row in self._log() for m in row["months"]}

    def read(self, months: list[str] | None = None) -> DataFrame | None:
        """The current rows, of all months or of those listed; None if there are none."""
        folders = [path for month, path in sorted(self.month_folders().items()) if months is None or month in months]
        return self.spark.read.parquet(*folders) if folders else None

    def merge(self, batch_id: str, batch: DataFrame) -> bool:
        """Merge one batch of raw feed rows; False when it was already committed."""
        log = self._log()
        if any(row["batch"] == batch_id for row in log):
            return False
        months = sorted(row["month"] for row in batch.select(reading_month().alias("month")).distinct().collect())
        current, write = self.read(months), uuid.uuid4().hex
        rows = batch if current is None else current.unionByName(batch.select(*current.columns))
        if months:
            latest_versions(rows).withColumn("month", reading_month()).write.partitionBy("month").parquet(f"{self.root}/data/{write}")
        version = log[-1]["version"] + 1 if log else 1
        record = self.spark.createDataFrame([(version, write, months)], "version int, write string, months array<string>")
        record.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/log/batch={batch_id}")
        return True

    def merge_all(self, batches: Iterable[tuple[str, DataFrame]]) -> int:
        """Merge batches in order, skipping committed ones; returns how many were merged."""
        return sum(1 for bid, df in batches if self.merge(bid, df))
