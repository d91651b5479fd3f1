"""Weather by area: provinces, places and the whole country.

A reading belongs to an area when it matches at least one place in it, and
counts once there however many of the area's places it matches (so a snow
total is not inflated by dense places). Membership comes from a small
(cell, area) table built from places only; readings join it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityweather.functions.geo import has_position
from cityweather.functions.parse import strip_ws
from cityweather.functions.stats import exact_mean, exact_sum
from cityweather.operators.area_stats import CELL, area_sums, at_levels, mean, total
from cityweather.operators.models import least_squares, moments, pairwise_correlations
from cityweather.operators.spatial import area_cells, bounded_broadcast, join_on_cells, with_cell
from cityweather.operators.storms import find_snowstorms
from cityweather.plans.inputs import all_places, province_readings, readings, urban_pairs
from cityweather.session import new_run_dir, stored
from cityweather.sources.position_store import read_positioned, write_by_position
from cityweather.sources.tables import read_provinces


# a reading counts once per area of every level
AREA = ["level", "province", "city"]
CITY, PROVINCE, COUNTRY = ("city", ["province", "city"]), ("province", ["province"]), ("country", [])


def _area_sums(spark: SparkSession, base_dir: str, levels: list, by: Column, measures: list[str], once: bool = True) -> DataFrame:
    """Sums of dated readings per area of each level and ``by``, a named column."""
    places = at_levels(all_places(spark, base_dir).withColumnRenamed("admin", "province"), levels, AREA[1:])
    dated = readings(spark, base_dir).where(F.col("date").isNotNull()).select("latitude", "longitude", by.alias("_by"), *measures)
    return area_sums(places, dated, AREA, ["_by"], measures, once)


def snowfall_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snow per date for each place, province and the country; a reading once per area."""
    sums = _area_sums(spark, base_dir, [CITY, PROVINCE, COUNTRY], F.col("date"), ["snow"])
    return sums.select(*AREA, F.col("_by").alias("date"), "readings", total("snow").alias("total_snow"), mean("snow").alias("mean_snow"))


def province_humidity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean relative humidity per province and date, a reading once per province."""
    rows = province_readings(spark, base_dir).where(F.col("date").isNotNull())
    return rows.groupBy("province", "date").agg(
        F.count(F.lit(1)).alias("readings"), exact_mean("humidity").alias("mean_humidity")
    )


def _province_moments(spark: SparkSession, base_dir: str, measures: list[str], complete: bool = False) -> DataFrame:
    """Moments of the measures over the readings in each province, in one part per set of provinces that share a cell.

    A reading meets one row, that of its cell, which lists the cell's provinces. Cells with the same list are summed
    together, so each task passes on few sums. With ``complete`` only readings that have every measure count.
    """
    cells = area_cells(all_places(spark, base_dir).withColumnRenamed("admin", "province"), ["province"])
    # structs, as a list would leave out null
    lists = cells.groupBy(*CELL).agg(F.sort_array(F.collect_set(F.struct("province"))).alias("_provinces"))
    rows = readings(spark, base_dir)
    if complete:
        rows = rows.dropna(subset=measures)
    parts = stored(moments(join_on_cells(with_cell(rows), lists), ["_provinces"], measures), "province-moments")
    return parts.select(F.explode("_provinces").alias("_in"), "*").select("_in.province", *parts.columns[1:])


def _corr(spark: SparkSession, base_dir: str, x: str, y: str) -> DataFrame:
    return pairwise_correlations(_province_moments(spark, base_dir, [x, y]), "province", [x, y]).select("province", "n", "r")


def snow_humidity_corr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per province, Pearson correlation of snowfall and relative humidity."""
    return _corr(spark, base_dir, "snow", "humidity")


def wind_humidity_corr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per province, Pearson correlation of wind speed and relative humidity."""
    return _corr(spark, base_dir, "wind", "humidity")


# measures compared pairwise, in report order
CORRELATED_MEASURES = ["mean_temperature", "snow", "humidity", "wind", "precipitation"]


def measure_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per province, Pearson correlation of every pair of daily measures."""
    return pairwise_correlations(_province_moments(spark, base_dir, CORRELATED_MEASURES), "province", CORRELATED_MEASURES)


def extreme_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coldest, windiest and snowiest calendar month per province and per place."""
    sums = _area_sums(spark, base_dir, [PROVINCE, CITY], F.month("date"), ["mean_temperature", "wind", "snow"])
    monthly = sums.select(
        *AREA, F.col("_by").alias("month"), mean("mean_temperature").alias("coldest"), mean("wind").alias("windiest"), mean("snow").alias("snowiest")
    )
    long = monthly.unpivot(
        ["level", "province", "city", "month"], ["coldest", "windiest", "snowiest"], "metric", "value"
    ).where(F.col("value").isNotNull())
    # lowest mean for 'coldest', highest otherwise; earlier month on ties
    order_value = F.when(F.col("metric") == "coldest", F.col("value")).otherwise(-F.col("value"))
    best = long.groupBy("level", "province", "city", "metric").agg(
        F.min(F.struct(order_value.alias("o"), F.col("month"), F.col("value"))).alias("b")
    )
    return best.select("level", "province", "city", "metric", "b.month", "b.value")


def province_monthly_snow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snowfall per province and month: readings, snowy readings, total and mean."""
    rows = province_readings(spark, base_dir).where(F.col("date").isNotNull())
    return rows.groupBy("province", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("snow") > 0).alias("snow_readings"),
        exact_sum("snow").alias("total_snow"),
        exact_mean("snow").alias("mean_snow"),
    )


def province_temperature_deciles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of daily mean temperature per province and month."""
    rows = province_readings(spark, base_dir).where(
        F.col("date").isNotNull() & F.col("mean_temperature").isNotNull()
    )
    qs = [i / 10 for i in range(1, 10)]
    summary = rows.groupBy("province", F.trunc("date", "month").alias("month")).agg(
        F.percentile_approx("mean_temperature", qs, accuracy).alias("q")
    )
    return summary.select("province", "month", F.posexplode("q").alias("i", "value")).select(
        "province", "month", (F.col("i") + 1).cast("int").alias("decile"), "value"
    )


def stats_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily pairs and mean at (province, city), province and national level in one grouping."""
    sums = _area_sums(spark, base_dir, [CITY, PROVINCE, COUNTRY], F.col("date"), ["mean_temperature"], once=False)
    return sums.select("province", "city", F.col("_by").alias("date"), F.col("readings").alias("pairs"), mean("mean_temperature").alias("mean"))


def humidity_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per province, least squares of humidity on snow, wind and temperature."""
    y, xs = "humidity", ("snow", "wind", "mean_temperature")
    fit = least_squares(_province_moments(spark, base_dir, [y, *xs], complete=True), "province", y, xs)
    return fit.select(
        "province", "n", "intercept", "b_snow", "b_wind", F.col("b_mean_temperature").alias("b_temp"), "r2"
    )


def station_province_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily statistics per province by each station's own province code, without places."""
    provinces = read_provinces(spark, base_dir).select("province_code", "province_name")
    rows = readings(spark, base_dir, keep=("province_code",)).withColumn(
        "province_code", F.upper(strip_ws("province_code"))
    )
    joined = rows.join(bounded_broadcast(provinces), "province_code")
    stats = joined.where(F.col("date").isNotNull()).groupBy("province_name", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY mean_temperature)").alias("median"),
        exact_mean("mean_temperature").alias("mean"),
    )
    return stats.select("province_name", "date", "readings", "median", "mean")


def precipitation_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precipitation per date for each place, province and the country; a reading once per area."""
    sums = _area_sums(spark, base_dir, [CITY, PROVINCE, COUNTRY], F.col("date"), ["precipitation"])
    return sums.select(*AREA, F.col("_by").alias("date"), "readings", total("precipitation").alias("total_precipitation"), mean("precipitation").alias("mean_precipitation"))


def snow_depth_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snow on the ground per province and date: mean and deepest reading, a reading once per province."""
    rows = province_readings(spark, base_dir).where(F.col("date").isNotNull())
    return rows.groupBy("province", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        exact_mean("snow_on_ground").alias("mean_snow_depth"),
        F.max("snow_on_ground").alias("max_snow_depth"),
    )


def population_degree_days(spark: SparkSession, base_dir: str, base: float = 18.0) -> DataFrame:
    """Heating and cooling degree days per province and month, each place weighted by its population.

    Degrees are how far a place's daily mean lies below or above ``base``, in degrees Celsius.
    """
    daily = urban_pairs(spark, base_dir).where(F.col("date").isNotNull()).groupBy("place_id", "date").agg(exact_mean("mean_temperature").alias("mean"))
    people = all_places(spark, base_dir).select("place_id", F.col("admin").alias("province"), F.col("population_proper").alias("people"))
    weighted = daily.where(F.col("mean").isNotNull()).join(people, "place_id").groupBy("province", "date").agg(
        *[
            (F.sum(F.greatest(degrees, F.lit(0.0)) * F.col("people")) / F.sum("people")).alias(name)
            for name, degrees in (("heating", base - F.col("mean")), ("cooling", F.col("mean") - base))
        ]
    )
    return weighted.groupBy("province", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("heating").alias("heating"), F.sum("cooling").alias("cooling")
    )


def climate_grid(stored_readings: DataFrame) -> DataFrame:
    """Monthly climate per one-degree tile, every station weighing the same however often it reports."""
    measures = ["mean_temperature", "snow", "wind"]
    tile = ["latitude", "longitude", "month"]
    dated = stored_readings.where(has_position("latitude", "longitude") & F.col("date").isNotNull())
    tiles = dated.select(
        "climate_id", *[F.floor(axis).cast("int").alias(axis) for axis in tile[:2]], F.trunc("date", "month").alias("month"), *measures
    )
    per_station = tiles.groupBy(*tile, "climate_id").agg(F.count(F.lit(1)).alias("readings"), *[F.avg(m).alias(m) for m in measures])
    return per_station.groupBy(*tile).agg(
        F.sum("readings").alias("readings"), F.count("climate_id").alias("stations"), *[F.avg(m).alias(m) for m in measures]
    )


def monthly_climate_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the feed by position, then map its monthly climate in one-degree tiles."""
    path = new_run_dir(spark, "readings-by-position")
    write_by_position(readings(spark, base_dir), path)
    return climate_grid(read_positioned(spark, path))


def snowstorms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heavy snowfall close together in place and time, joined into storms."""
    return find_snowstorms(readings(spark, base_dir), all_places(spark, base_dir))
