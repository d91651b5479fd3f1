"""National daily statistics kept current over the feed read as a stream.

Each micro-batch adds the value counts of its matched readings, stored by month, and then writes the new mean and
median of just the dates it changed, as one set of rows under its batch id. The current table is the last row of each
date, so reading it costs one small row per change and no recount. A replayed batch
replaces its own files and counts only itself and earlier batches, which changes nothing.

No reading is ever too late, and nothing is held in streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityweather.operators.area_stats import daily_counts
from cityweather.operators.observations import typed_readings
from cityweather.operators.places import urban_places
from cityweather.operators.summary import stats_from_histogram
from cityweather.streaming.feed import read_feed_stream

_COUNTS = "date date, value double, n bigint, batch_id bigint, month date"
_STATS = "date date, median double, mean double, batch_id bigint"


def start_national_stream(
    spark: SparkSession,
    places: DataFrame,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once the present files are consumed."""
    urban = urban_places(places)

    def fold(batch: DataFrame, batch_id: int) -> None:
        own = f"{output_dir}/counts/batch_id={batch_id}"
        found = daily_counts(urban, typed_readings(batch)).withColumn("month", F.trunc("date", "month"))
        found.write.mode("overwrite").partitionBy("month").parquet(own)
        counts = spark.read.schema(_COUNTS).parquet(f"{output_dir}/counts").where(F.col("batch_id") <= batch_id)
        # one value per calendar day
        days = counts.where(F.col("batch_id") == batch_id).select("month", "date").distinct().collect()
        changed = counts.where(F.col("month").isin({d["month"] for d in days}) & F.col("date").isin([d["date"] for d in days]))
        stats_from_histogram(changed, ["date"]).write.mode("overwrite").parquet(f"{output_dir}/stats/batch_id={batch_id}")

    writer = read_feed_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def national_stream_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current national table: median, mean, date."""
    changes = spark.read.schema(_STATS).parquet(f"{output_dir}/stats")
    last = changes.groupBy("date").agg(F.max_by(F.struct("median", "mean"), "batch_id").alias("last"))
    return last.select("last.median", "last.mean", "date")
