"""Daily temperature statistics of readings matched to places.

A reading near two urban places counts once per place, and re-sent rows count
again, as the published tables always have: the national figure is a mean over
matched pairs, not a mean of city means and not weighted by population.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityweather.functions.parse import strip_ws, utc_day
from cityweather.operators.area_stats import area_mean_median
from cityweather.operators.observations import normalize_observations as _normalize
from cityweather.operators.places import classify_places as _classify
from cityweather.operators.places import urban_places as _urban
from cityweather.operators.spatial import bounded_broadcast, match_places, match_within_radius
from cityweather.operators.summary import approx_median, mean_median
from cityweather.plans.inputs import all_places, readings, urban, urban_pairs
from cityweather.sources.tables import read_observations, read_places, read_provinces

PAIR_COLUMNS = ["place_id", "city", "report_id", "date", "mean_temperature"]


def classify_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every place marked urban or not, with its parsed populations."""
    return _classify(read_places(spark, base_dir)).select(
        "place_id", "city", "population", "population_proper", "urban"
    )


def urban_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """The urban places: name, position and parsed populations."""
    return _urban(read_places(spark, base_dir))


def normalize_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed row typed: parsed date, position and the nine measures."""
    return _normalize(read_observations(spark, base_dir))


def proximity_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Urban place and reading pairs on the same or a neighbouring 0.1-degree cell."""
    return urban_pairs(spark, base_dir).select(*PAIR_COLUMNS)


def proximity_matches_float(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs under the floating-point adjacency test (a subset of the grid pairs)."""
    return urban_pairs(spark, base_dir, mode="float").select(*PAIR_COLUMNS)


def national_stats(pairs: DataFrame, value: str = "mean_temperature") -> DataFrame:
    """Per date: median, mean of matched pairs."""
    return mean_median(pairs, ["date"], value).select("median", "mean", "date")


def city_stats(pairs: DataFrame, value: str = "mean_temperature") -> DataFrame:
    """Per (city name as stored, date): median, mean of matched pairs."""
    return mean_median(pairs, ["city", "date"], value).select("median", "mean", "date", "city")


def national_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """National daily mean and lower median temperature over urban matches."""
    return national_stats(urban_pairs(spark, base_dir))


def city_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mean and lower median temperature per urban city name."""
    return city_stats(urban_pairs(spark, base_dir))


def place_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily statistics per urban place id, so same-named places are not pooled."""
    return mean_median(urban_pairs(spark, base_dir), ["place_id", "date"]).join(
        urban(spark, base_dir).select("place_id", "city"), "place_id"
    ).select("place_id", "city", "date", "median", "mean")


def national_daily_min_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """National daily mean and median of the minimum and maximum temperatures."""
    from cityweather.functions.stats import exact_mean, lower_median

    pairs = urban_pairs(spark, base_dir).where(F.col("date").isNotNull())
    return pairs.groupBy("date").agg(
        exact_mean("min_temp").alias("mean_min"),
        lower_median("min_temp").alias("median_min"),
        exact_mean("max_temp").alias("mean_max"),
        lower_median("max_temp").alias("median_max"),
    )


def national_daily_median_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """National daily median from a bounded-memory quantile summary; exact mean."""
    return approx_median(urban_pairs(spark, base_dir), ["date"]).select("date", "median", "mean")


def city_daily_median_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-city daily median from bounded-memory quantile summaries."""
    return approx_median(urban_pairs(spark, base_dir), ["city", "date"]).select("city", "date", "median")


def urban_rural_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily statistics of readings near urban places and, apart, near rural places."""
    places = all_places(spark, base_dir).withColumn("settlement", F.when(F.col("urban"), "urban").otherwise("rural"))
    return area_mean_median(places, readings(spark, base_dir), ["settlement"]).select("settlement", "date", "mean", "median")


def province_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily statistics per province over readings matched to any of its places."""
    places = all_places(spark, base_dir).withColumnRenamed("admin", "province").where(F.col("province").isNotNull())
    return area_mean_median(places, readings(spark, base_dir), ["province"]).select("province", "date", "mean", "median")


def province_city_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily statistics per province and urban city name, so same-named places of two provinces stay apart."""
    places = all_places(spark, base_dir).where("urban").withColumnRenamed("admin", "province")
    pairs = match_places(places, readings(spark, base_dir), place_columns=("province", "city"))
    return mean_median(pairs, ["province", "city", "date"]).select("province", "city", "date", "median", "mean")


def local_day_national_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """National daily statistics by the local day of each reading's province.

    The day comes from the time the reading refers to, so rows whose stated day
    is missing or malformed count too. Rows of an unknown province are left out.
    """
    provinces = read_provinces(spark, base_dir).select("province_code", "utc_offset_hours")
    rows = readings(spark, base_dir, keep=("province_code", "observed_at")).drop("date")
    rows = rows.withColumn("province_code", F.upper(strip_ws("province_code")))
    shift = F.round(F.col("utc_offset_hours") * 3_600_000_000).cast("bigint")
    local = utc_day(F.timestamp_micros(F.unix_micros("observed_at") + shift))
    dated = rows.join(bounded_broadcast(provinces), "province_code").withColumn("date", local)
    return national_stats(match_places(urban(spark, base_dir), dated))


def radius_matches(spark: SparkSession, base_dir: str, km: float = 11.0) -> DataFrame:
    """Urban place and reading pairs within a true great-circle distance."""
    return match_within_radius(urban(spark, base_dir), readings(spark, base_dir), km=km).select(
        "place_id", "report_id", "date", "mean_temperature", "distance_km"
    )


def radius_city_daily_stats(spark: SparkSession, base_dir: str, km: float = 11.0) -> DataFrame:
    """City daily statistics from the readings within the true radius."""
    pairs = match_within_radius(urban(spark, base_dir), readings(spark, base_dir), km=km)
    return city_stats(pairs)


def match_mode_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date (null included), pairs the grid rule finds and the float test loses.

    One join: every grid pair carries whether the float test also holds.
    """
    pairs = urban_pairs(spark, base_dir, mode="flagged")
    counts = pairs.groupBy("date").agg(
        F.count(F.lit(1)).alias("grid_pairs"), F.count_if("float_match").alias("float_pairs")
    )
    return counts.withColumn("lost", F.col("grid_pairs") - F.col("float_pairs"))


def national_daily_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date: pairs, distinct readings, stations and places behind the national figure.

    One join. The places matching a reading are exactly the places covering
    its cell, so the pair whose place is the smallest place id of that cell is
    one per reading; counting those pairs counts readings without a row id.
    """
    from pyspark.sql import Window

    from cityweather.operators.spatial import join_on_cells, neighbour_cells, with_cell

    cells = neighbour_cells(urban(spark, base_dir).select("place_id", "latitude", "longitude")).select(
        "place_id", "cell_lat", "cell_lng"
    )
    cells = cells.withColumn("_first", F.min("place_id").over(Window.partitionBy("cell_lat", "cell_lng")))
    located = with_cell(readings(spark, base_dir).select("climate_id", "latitude", "longitude", "date", "mean_temperature"))
    pairs = join_on_cells(located, cells).where(F.col("date").isNotNull())
    return pairs.groupBy("date").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("place_id") == F.col("_first")).alias("readings"),
        F.count_distinct("climate_id").alias("stations"),
        F.count_distinct("place_id").alias("places"),
        F.count("mean_temperature").alias("valued_pairs"),
    )
