"""The cell join against brute force, mode containment, the radius join and plan shape."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from cityweather.functions.geo import haversine_km
from cityweather.operators.spatial import match_places, match_within_radius
from cityweather.plans.daily import national_daily_stats, proximity_matches, proximity_matches_float


def synthetic(spark, seed=3, n_places=40, n_readings=3000):
    rnd = random.Random(seed)
    # positions on a 0.025-degree lattice put many coordinates on rounding ties
    places = [
        (i, f"P{i % 7}", round(45 + rnd.randint(0, 40) * 0.025, 3), round(-80 + rnd.randint(0, 40) * 0.025, 3))
        for i in range(n_places)
    ]
    places.append((999, "Nowhere", None, -80.0))
    readings = [
        (j, round(45 + rnd.randint(-4, 44) * 0.025, 3), round(-80 + rnd.randint(-4, 44) * 0.025, 3))
        for j in range(n_readings)
    ]
    readings += [(5000, None, -80.0), (5001, 45.5, None)]
    p = spark.createDataFrame(places, "place_id bigint, city string, latitude double, longitude double")
    r = spark.createDataFrame(readings, "report_id bigint, latitude double, longitude double")
    return p, r


def brute_force(p, r, cond):
    return (
        p.alias("p")
        .crossJoin(r.alias("r"))
        .where(cond)
        .select("p.place_id", "r.report_id")
    )


def cell(c):
    return F.round(F.round(c, 1) * 10).cast("int")


def as_set(df):
    return sorted(tuple(x) for x in df.collect())


def test_cell_join_equals_brute_force(spark):
    p, r = synthetic(spark)
    got = match_places(p, r).select("place_id", "report_id")
    cond = (F.abs(cell("p.latitude") - cell("r.latitude")) <= 1) & (F.abs(cell("p.longitude") - cell("r.longitude")) <= 1)
    assert as_set(got) == as_set(brute_force(p, r, cond))


def test_float_mode_is_a_subset_of_grid(spark):
    base = data_dir("odd")
    grid = proximity_matches(spark, base).groupBy("place_id", "report_id").count()
    flt = proximity_matches_float(spark, base).groupBy("place_id", "report_id").count()
    assert flt.join(grid, ["place_id", "report_id"], "left_anti").count() == 0
    assert flt.count() < grid.count()


@pytest.mark.parametrize("km", [11.0, 30.0])
def test_radius_join_equals_brute_force(spark, km):
    p, r = synthetic(spark, seed=5)
    got = match_within_radius(p, r, km=km).select("place_id", "report_id")
    dist = haversine_km("p.latitude", "p.longitude", "r.latitude", "r.longitude")
    assert as_set(got) == as_set(brute_force(p, r, dist <= km))


def test_radius_join_wraps_and_covers_poles(spark):
    places = spark.createDataFrame(
        [(1, "Dateline", 10.0, 179.98), (2, "Pole", 89.95, 0.0), (3, "Far north", 80.0, -100.0)],
        "place_id bigint, city string, latitude double, longitude double",
    )
    readings = spark.createDataFrame(
        [(10, 10.0, -179.98), (11, 89.96, 180.0), (12, 89.97, -90.0), (13, 80.0, -100.5), (14, 80.0, -99.0), (15, 10.0, 179.0)],
        "report_id bigint, latitude double, longitude double",
    )
    got = as_set(match_within_radius(places, readings, km=11.0).select("place_id", "report_id"))
    assert got == [(1, 10), (2, 11), (2, 12), (3, 13)]


def test_results_do_not_depend_on_partitioning(spark):
    base = data_dir("odd")
    first = sorted(tuple(x) for x in national_daily_stats(spark, base).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(tuple(x) for x in national_daily_stats(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_has_no_nested_loop_or_python(spark):
    base = data_dir("sf0.001")
    text = plan_text(national_daily_stats(spark, base))
    assert "NestedLoop" not in text and "CartesianProduct" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "BroadcastHashJoin" in text


def test_national_stats_use_one_aggregate_shuffle(spark):
    base = data_dir("sf0.001")
    df = national_daily_stats(spark, base)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 1


def test_scan_reads_only_used_columns(spark):
    base = data_dir("sf0.001")
    text = national_daily_stats(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "station_name" not in text and "rel_humidity" not in text


@pytest.mark.parametrize("salt", [0, 4])
def test_shuffle_join_paths_equal_broadcast(spark, salt):
    base = data_dir("odd")
    from cityweather.plans.inputs import readings, urban

    broadcast = match_places(urban(spark, base), readings(spark, base)).select("place_id", "report_id", "date")
    shuffled = match_places(
        urban(spark, base), readings(spark, base), broadcast_max_rows=0, salt_buckets=salt
    ).select("place_id", "report_id", "date")
    text = shuffled._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in text or "AdaptiveSparkPlan" in text
    assert as_set(shuffled) == as_set(broadcast)
