"""Publishing the statistics: JSON records, display labels, CSV files and a partitioned table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityweather.functions.stats import celsius_label, exact_mean, lower_median
from cityweather.operators.summary import exact_mean_decimal
from cityweather.plans.daily import city_stats
from cityweather.plans.inputs import urban_pairs
from cityweather.session import new_run_dir, stored
from cityweather.sources.sinks import read_csv_lines, write_json_records, write_partitioned_table, write_single_csv

NATIONAL_SCHEMA = "median double, mean double, date date"
CITY_SCHEMA = "median double, mean double, date date, city string"
LEVELED_SCHEMA = "level string, city string, date date, median double, mean double"


def leveled_stats(pairs: DataFrame, *more: Column) -> DataFrame:
    """National and city statistics in one table: level, city, date, median, mean, and ``more`` named aggregates.

    Both come from one grouping-sets aggregate, so the pairs are computed once.
    """
    dated = pairs.where(F.col("date").isNotNull())
    national = F.grouping("city") == 1
    both = dated.groupingSets([["date"], ["date", "city"]], "date", "city").agg(
        lower_median("mean_temperature").alias("median"),
        exact_mean("mean_temperature").alias("mean"),
        F.when(national, "national").otherwise("city").alias("level"),
        *more,
    )
    named = both.where((F.col("level") == "national") | F.col("city").isNotNull())
    return named.select("level", "city", "date", "median", "mean", *both.columns[5:])


def json_records(stats: DataFrame) -> DataFrame:
    """One JSON object per statistics row with explicit nulls; city only on city rows."""
    base = [F.date_format("date", "yyyy-MM-dd").alias("date"), F.col("mean"), F.col("median")]
    opts = {"ignoreNullFields": "false"}
    record = F.when(
        F.col("level") == "city", F.to_json(F.struct(*base, F.col("city")), opts)
    ).otherwise(F.to_json(F.struct(*base), opts))
    return stats.select("level", "city", "date", record.alias("record"))


def export_json(stats: DataFrame, out_dir: str) -> DataFrame:
    """Write the rows and their records as JSON lines, with the table schema alongside; returns the records.

    The records are made from the stored rows, so the statistics are computed once.
    """
    write_json_records(stats, f"{out_dir}/rows")
    records = json_records(stats.sparkSession.read.schema(LEVELED_SCHEMA).json(f"{out_dir}/rows"))
    records.select("record").write.mode("overwrite").text(f"{out_dir}/records")
    return records


def stats_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export both statistics tables as JSON records with explicit nulls."""
    return export_json(leveled_stats(urban_pairs(spark, base_dir)), new_run_dir(spark, "json-export"))


def stats_metric_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each statistics row as two display entries (median, mean) with a degree label.

    Labels round the exact decimal statistic half away from zero, so they do
    not depend on the double representation of the mean.
    """
    pairs = urban_pairs(spark, base_dir)
    both = leveled_stats(pairs, exact_mean_decimal("mean_temperature").alias("_mean_dec"))
    entries = F.array(
        F.struct(
            F.lit("median").alias("metric"),
            F.col("median").alias("value"),
            celsius_label(F.col("median").try_cast("decimal(38,10)")).alias("label"),
        ),
        F.struct(
            F.lit("mean").alias("metric"),
            F.col("mean").alias("value"),
            F.coalesce(celsius_label(F.col("_mean_dec")), celsius_label(F.col("mean").try_cast("decimal(38,10)"))).alias("label"),
        ),
    )
    return both.select("level", "city", "date", F.explode(entries).alias("e")).select(
        "level", "city", "date", "e.metric", "e.value", "e.label"
    )


def export_csv(national: DataFrame, cities: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write each table as one header-first CSV file, national by date, city by date then city."""
    nat_path, city_path = f"{out_dir}/national", f"{out_dir}/city"
    write_single_csv(national.select("median", "mean", "date"), nat_path, ["date"])
    write_single_csv(cities.select("median", "mean", "date", "city"), city_path, ["date", "city"])
    return nat_path, city_path


def stats_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish both tables as single ordered CSV files and read them back with line numbers."""
    both = stored(leveled_stats(urban_pairs(spark, base_dir)), "leveled-stats")
    nat_path, city_path = export_csv(both.where("level = 'national'"), both.where("level = 'city'"), new_run_dir(spark, "csv-export"))
    nat = read_csv_lines(spark, nat_path, NATIONAL_SCHEMA).select(
        F.lit("national").alias("file"), "line", "median", "mean", "date", F.lit(None).cast("string").alias("city")
    )
    cit = read_csv_lines(spark, city_path, CITY_SCHEMA).select(
        F.lit("city").alias("file"), "line", "median", "mean", "date", "city"
    )
    return nat.unionByName(cit)


def store_city_stats(cities: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with the city statistics, partitioned by date."""
    write_partitioned_table(cities.select("median", "mean", "date", "city"), path, "date")


def read_city_stats(spark: SparkSession, path: str) -> DataFrame:
    """The stored city statistics; a filter on date reads only that partition."""
    return spark.read.schema(CITY_SCHEMA).parquet(path).select("median", "mean", "date", "city")


def city_stats_table_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store city daily statistics as a date-partitioned table and read it back."""
    path = f"{new_run_dir(spark, 'city-table')}/city_daily_stats"
    store_city_stats(city_stats(urban_pairs(spark, base_dir)), path)
    return read_city_stats(spark, path)
