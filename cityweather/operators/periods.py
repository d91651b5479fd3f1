"""Medians over any period from summaries stored per day.

A day's readings are summed up in a KLL sketch, which has a bounded size and can be merged: the sketch of a month is
as accurate as one made from the month's readings. So a period costs one small row per day, and no period needs the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityweather.session import stored

#: size parameter of the sketches; ranks are off by about 0.3 % of the values, however many are merged
SKETCH_SIZE = 1000
PERIODS = ("week", "month", "year")


def daily_summaries(pairs: DataFrame) -> DataFrame:
    """One stored summary per day, nationally and per city: level, city, date, readings and sketch.

    The national summary merges those of all cities, unnamed ones included.
    """
    values = pairs.where(F.col("date").isNotNull() & F.col("mean_temperature").isNotNull())
    cities = stored(
        values.groupBy("city", "date").agg(
            F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double("mean_temperature", SKETCH_SIZE).alias("sketch")
        ),
        "city-summaries",
    )
    national = cities.groupBy("date").agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    both = national.select(F.lit("national").alias("level"), F.lit(None).cast("string").alias("city"), "date", "readings", "sketch")
    return stored(both.unionByName(cities.where(F.col("city").isNotNull()).withColumn("level", F.lit("city"))), "daily-summaries")


def period_medians(summaries: DataFrame) -> DataFrame:
    """Number and median of the readings of every week, month and year: level, city, period, start_date, readings, median."""
    spans = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("start_date")) for p in PERIODS]))
    dated = summaries.select("level", "city", "readings", "sketch", spans.alias("span")).select("level", "city", "span.*", "readings", "sketch")
    merged = dated.groupBy("level", "city", "period", "start_date").agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    return merged.withColumn("median", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5))).drop("sketch")
