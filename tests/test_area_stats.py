"""Statistics of areas from sums per cell equal those over all pairs, and areas that cover the same cells share theirs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import as_bag
from cityweather.operators.area_stats import (
    area_counts,
    area_covers,
    area_mean_median,
    area_sums,
    cell_weights,
    daily_counts,
    leveled_mean_median,
    mean,
    total,
)
from cityweather.operators.spatial import match_places, readings_by_area
from cityweather.operators.summary import mean_median, value_histogram
from cityweather.plans.exports import leveled_stats
from test_spatial import synthetic

DAY = dt.date(2021, 3, 4)


def _inputs(spark):
    places, readings = synthetic(spark)
    value = F.when(F.col("report_id") % 11 != 0, F.pmod(F.col("report_id") * 37, F.lit(91)) / 10 - 4)
    return places, readings.withColumns({"date": F.date_add(F.lit(DAY), F.pmod("report_id", F.lit(3)).cast("int")), "mean_temperature": value})


def test_area_statistics_equal_those_over_pairs(spark):
    places, readings = _inputs(spark)
    pairs = match_places(places, readings)
    got = area_mean_median(places, readings, ["city"]).collect()
    assert as_bag(got) == as_bag(mean_median(pairs, ["city", "date"]).select("city", "date", "median", "mean").collect())
    once = area_sums(places, readings, ["city"], ["date"], ["mean_temperature"], once=True)
    rows = readings_by_area(places, readings, ["city"]).groupBy("city", "date").agg(
        F.count(F.lit(1)), F.sum("mean_temperature"), F.avg("mean_temperature")
    )
    assert as_bag(once.select("city", "date", "readings", total("mean_temperature"), mean("mean_temperature")).collect()) == as_bag(rows.collect())


def test_places_of_one_cell_are_summed_once(spark):
    places = spark.createDataFrame([(f"P{i}", 50.0 + i / 10_000, 8.0) for i in range(300)] + [("far", 60.0, 8.0)], "city string, latitude double, longitude double")
    areas, covers = area_covers(places, ["city"])
    assert areas.count() == 301 and covers.count() == 18


def test_daily_counts_equal_those_over_pairs_and_form_none(spark):
    places, readings = _inputs(spark)
    assert as_bag(daily_counts(places, readings).collect()) == as_bag(value_histogram(match_places(places, readings), ["date"]).collect())
    crowded = spark.range(300).select((50 + F.col("id") / 10_000).alias("latitude"), F.lit(8.0).alias("longitude"))
    assert [r.weight for r in cell_weights(crowded).collect()] == [300] * 9


def test_counts_and_levels_equal_those_over_pairs(spark):
    places, readings = _inputs(spark)
    pairs = match_places(places, readings)
    for area in ([], ["city"]):
        assert as_bag(area_counts(places, readings, area).collect()) == as_bag(value_histogram(pairs, [*area, "date"]).collect())
    assert as_bag(leveled_mean_median(places, readings).collect()) == as_bag(leveled_stats(pairs).collect())
