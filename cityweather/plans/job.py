"""The batch job and the star schema for ad-hoc SQL.

The job reads places and the feed, matches readings to urban places, and
writes the national and city daily tables. Both tables come from one
count of values per cell, so the feed is scanned once; the small aggregated result is persisted across the two writes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityweather.operators.area_stats import leveled_mean_median
from cityweather.operators.observations import typed_readings
from cityweather.operators.places import classify_places, urban_places
from cityweather.operators.spatial import match_places
from cityweather.plans.exports import CITY_SCHEMA, NATIONAL_SCHEMA, export_csv
from cityweather.plans.ingest import read_observations_csv, read_places_csv
from cityweather.session import new_run_dir, stored
from cityweather.sources.csv_ingest import read_csv_by_header
from cityweather.sources.tables import read_observations, read_places

MATCHES_VIEW = "matched_pairs"


def run_daily_stats(
    places: DataFrame, observations: DataFrame, out_dir: str, view_name: str = MATCHES_VIEW
) -> tuple[str, str]:
    """Run the job: write ``<out_dir>/national`` and ``<out_dir>/city`` (replacing earlier runs).

    The matched pairs are registered as the temporary view ``view_name``.
    Returns the two table paths.
    """
    cities, feed = urban_places(places), typed_readings(observations)
    pairs = match_places(cities, feed).select("place_id", "city", "report_id", "climate_id", "date", "mean_temperature")
    pairs.createOrReplaceTempView(view_name)
    both = leveled_mean_median(cities, feed).persist(StorageLevel.MEMORY_AND_DISK)
    nat_path, city_path = f"{out_dir}/national", f"{out_dir}/city"
    try:
        both.where("level = 'national'").select("median", "mean", "date").write.mode("overwrite").parquet(nat_path)
        both.where("level = 'city'").select("median", "mean", "date", "city").write.mode("overwrite").parquet(city_path)
    finally:
        both.unpersist()
    return nat_path, city_path


def run_daily_stats_csv(spark: SparkSession, place_files: str | list[str], feed_files: str | list[str], out_dir: str) -> tuple[str, str]:
    """Run the job from CSV files to CSV files: one file each of national and city statistics, replacing earlier ones.

    Columns are found by header name in any case. A missing column that the statistics need
    raises an error. Returns the two output folders.
    """
    cities, feed = urban_places(read_places_csv(spark, place_files)), typed_readings(read_observations_csv(spark, feed_files))
    both = stored(leveled_mean_median(cities, feed), "daily-stats")
    return export_csv(both.where("level = 'national'"), both.where("level = 'city'"), out_dir)


def read_job_csv(spark: SparkSession, nat_path: str, city_path: str) -> DataFrame:
    """Both CSV outputs as one table, like :func:`read_job_output`. A large file is read in parts unless a city's name has a line break."""
    columns = {"date": "date", "median": "double", "mean": "double"}
    nat = read_csv_by_header(spark, nat_path, columns, tuple(columns))
    cities = read_csv_by_header(spark, city_path, {"city": "string", **columns}, ("city", *columns))
    return nat.select(F.lit("national").alias("level"), F.lit(None).cast("string").alias("city"), *columns).unionByName(
        cities.select(F.lit("city").alias("level"), "city", *columns)
    )


def read_job_output(spark: SparkSession, nat_path: str, city_path: str) -> DataFrame:
    """Both written tables as one: level, city, date, median, mean."""
    nat = spark.read.schema(NATIONAL_SCHEMA).parquet(nat_path).select(
        F.lit("national").alias("level"), F.lit(None).cast("string").alias("city"), "date", "median", "mean"
    )
    cit = spark.read.schema(CITY_SCHEMA).parquet(city_path).select(
        F.lit("city").alias("level"), "city", "date", "median", "mean"
    )
    return nat.unionByName(cit)


def daily_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole batch job, run into a fresh folder; returns the written tables."""
    out = new_run_dir(spark, "daily-stats")
    nat, city = run_daily_stats(read_places(spark, base_dir), read_observations(spark, base_dir), out)
    return read_job_output(spark, nat, city)


def build_star_schema(places: DataFrame, observations: DataFrame, out_dir: str, register: bool = True) -> dict[str, str]:
    """Write place, station and date dimensions, the reading fact table and the bridge.

    The bridge holds one row per (place_id, climate_id) with at least one
    matched reading (all places), with the number of matched rows and the
    first and last dated reading. Returns table name -> path; each table is
    also registered as a temporary view of that name.
    """
    spark = observations.sparkSession
    paths = {}

    def written(name: str, df: DataFrame) -> DataFrame:
        paths[name] = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
        table = spark.read.schema(df.schema).parquet(paths[name])
        if register:
            table.createOrReplaceTempView(name)
        return table

    facts = typed_readings(observations, keep=("observed_at", "ingested_at", "revision"))
    # the feed is read once; all that follows comes from the stored facts
    facts = written("fact_reading", facts)
    place_dim = written("dim_place", classify_places(places).withColumnsRenamed({"lat": "latitude", "lng": "longitude"}))
    station_dim = facts.groupBy("climate_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
    )
    date_dim = facts.where(F.col("date").isNotNull()).select("date").distinct().select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.dayofweek("date").alias("day_of_week"),
    )
    pairs = match_places(place_dim, facts, place_columns=("place_id",))
    bridge = pairs.groupBy("place_id", "climate_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    written("dim_station", station_dim)
    written("dim_date", date_dim)
    written("bridge_place_station", bridge)
    return paths


def star_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the star schema in a fresh folder; returns the place-station bridge."""
    paths = build_star_schema(
        read_places(spark, base_dir), read_observations(spark, base_dir), new_run_dir(spark, "star")
    )
    return spark.read.parquet(paths["bridge_place_station"]).select(
        "place_id", "climate_id", "readings", "first_date", "last_date"
    )
