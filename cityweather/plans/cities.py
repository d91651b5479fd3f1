"""City-level views of the daily statistics: smoothing, anomalies, months, records and spells.

Window functions here are partitioned by city over daily rows, so a partition
holds at most one row per day of one city name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityweather.functions.stats import exact_difference, exact_mean, lower_median
from cityweather.operators.periods import daily_summaries, period_medians
from cityweather.operators.runs import day_runs
from cityweather.plans.daily import city_stats
from cityweather.plans.inputs import urban_pairs


def _city_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_stats(urban_pairs(spark, base_dir))


def city_rolling_7day_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city's daily mean averaged over the seven calendar days ending on each date."""
    daily = _city_daily(spark, base_dir)
    w = Window.partitionBy("city").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return daily.select(
        "city",
        "date",
        "mean",
        F.avg("mean").over(w).alias("rolling_mean"),
        F.count("mean").over(w).cast("int").alias("days_used"),
    )


def city_daily_anomaly(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each city-day's mean departs from the city's mean over the whole period."""
    daily = _city_daily(spark, base_dir).where(F.col("mean").isNotNull())
    w = Window.partitionBy("city")
    out = daily.select(
        "city",
        "date",
        "mean",
        F.avg("mean").over(w).alias("_m"),
        F.stddev_samp("mean").over(w).alias("_sd"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    anomaly = F.col("mean") - F.col("_m")
    z = F.when((F.col("_n") >= 2) & (F.col("_sd") > 0), anomaly / F.col("_sd"))
    return out.select("city", "date", "mean", anomaly.alias("anomaly"), z.alias("z"))


def city_monthly(pairs: DataFrame) -> DataFrame:
    """Per (city, month): readings, exact mean, lower median, lowest and highest."""
    rows = pairs.where(F.col("date").isNotNull() & F.col("city").isNotNull())
    return rows.groupBy("city", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        exact_mean("mean_temperature").alias("mean"),
        lower_median("mean_temperature").alias("median"),
        F.min("mean_temperature").alias("lowest"),
        F.max("mean_temperature").alias("highest"),
    )


def city_monthly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly temperature summary per urban city name."""
    return city_monthly(urban_pairs(spark, base_dir))


def city_month_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per city with its mean temperature for each month, m01 to m12."""
    return month_pivot(urban_pairs(spark, base_dir))


def month_pivot(pairs: DataFrame) -> DataFrame:
    """Mean temperature per city and calendar month; the same month of several years pools."""
    dated = pairs.where(F.col("date").isNotNull() & F.col("city").isNotNull()).withColumn("m", F.month("date"))
    wide = dated.groupBy("city").pivot("m", list(range(1, 13))).agg(exact_mean("mean_temperature"))
    return wide.select("city", *[F.col(str(i)).alias(f"m{i:02d}") for i in range(1, 13)])


def daily_temperature_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city and date: lowest minimum, highest maximum and mean daily range."""
    pairs = urban_pairs(spark, base_dir).where(F.col("date").isNotNull() & F.col("city").isNotNull())
    spread = pairs.withColumn("_range", exact_difference("max_temp", "min_temp"))
    return spread.groupBy("city", "date").agg(
        F.min("min_temp").alias("lowest"),
        F.max("max_temp").alias("highest"),
        exact_mean("_range").alias("mean_range"),
    )


def coldest_cities_by_day(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """The coldest cities on each date by daily mean (five by default)."""
    daily = _city_daily(spark, base_dir).where(F.col("mean").isNotNull())
    w = Window.partitionBy("date").orderBy("mean", "city")
    # rank <= k lets Spark keep only the best rows per partition before the shuffle
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("date", F.col("rank").cast("int"), "city", "mean")
    )


def city_record_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city's warmest and coldest day by daily mean; ties to the earliest date."""
    daily = _city_daily(spark, base_dir).where(F.col("mean").isNotNull())
    best = daily.groupBy("city").agg(
        F.min(F.struct((-F.col("mean")).alias("k"), F.col("date"), F.col("mean"))).alias("warmest"),
        F.min(F.struct(F.col("mean").alias("k"), F.col("date"), F.col("mean"))).alias("coldest"),
    )
    return best.select(
        "city",
        F.explode(
            F.array(
                F.struct(F.lit("warmest").alias("kind"), F.col("warmest.date").alias("date"), F.col("warmest.mean").alias("mean")),
                F.struct(F.lit("coldest").alias("kind"), F.col("coldest.date").alias("date"), F.col("coldest.mean").alias("mean")),
            )
        ).alias("r"),
    ).select("city", "r.kind", "r.date", "r.mean")


def cold_spells(spark: SparkSession, base_dir: str, below: float = -20.0, min_days: int = 3) -> DataFrame:
    """Runs of at least three consecutive days with a city's daily mean below -20 degrees."""
    cold = _city_daily(spark, base_dir).where(F.col("mean") < below)
    runs = day_runs(cold.select("city", "date", "mean"), "city", extra=[F.min("mean").alias("coldest")])
    return runs.where(F.col("days") >= min_days).select("city", "start_date", "end_date", "days", "coldest")


def period_temperature_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median temperature of every week, month and year, nationally and per city, from stored daily summaries."""
    return period_medians(daily_summaries(urban_pairs(spark, base_dir)))
