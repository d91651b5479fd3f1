"""Column functions: parsing, grid cells, adjacency, distance and statistics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cityweather.functions import (
    axis_adjacent_float,
    blank_missing,
    axis_adjacent_grid,
    celsius_label,
    exact_mean,
    grid_cell,
    haversine_km,
    lower_median,
    parse_count,
    parse_date_text,
    parse_measure,
    pearson_r,
    utc_day,
)
from cityweather.operators.places import is_urban


def one_column(spark, values, dtype, fn):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_date_text_forms(spark):
    values = [
        "2021-03-04 00:00:00",
        "2021-03-04",
        "2021-3-4",
        "2021-03-04T12:30:00",
        "2021/03/04",
        "03/04/2021",
        "unknown",
        "",
        None,
        "2021-02-30",
        "2021-13-01",
    ]
    got = one_column(spark, values, "string", parse_date_text)
    assert [str(d) if d else None for d in got] == [
        "2021-03-04",
        "2021-03-04",
        "2021-03-04",
        "2021-03-04",
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_measure_text(spark):
    values = ["-3.4", " 12.5 ", "7", "", None, "M", "T", "NaN", "<31", "1.2.3", " - 4"]
    got = one_column(spark, values, "string", parse_measure)
    assert got == [-3.4, 12.5, 7.0, None, None, None, None, None, None, None, None]


def test_count_text(spark):
    values = ["02500", " 12000 ", "12000.0", "n/a", "", None, "-5"]
    assert one_column(spark, values, "string", parse_count) == [2500, 12000, None, None, None, None, None]


def test_grid_cell_rounds_ties_away_from_zero(spark):
    values = [49.25, 44.65, -72.55, 45.0499996, 43.7, -0.05]
    assert one_column(spark, values, "double", grid_cell) == [493, 447, -726, 450, 437, -1]


@pytest.mark.parametrize(
    "proper,total,urban",
    [
        # a small place is urban only if all of its people live in the place proper
        (7300, 7300, True),
        (7300, 7301, False),
        (2500, 2500, True),
        (2499, 2499, False),
        # above 50,000 the total no longer matters
        (50000, 812000, False),
        (50001, 812000, True),
        # a missing number fails only the tests that use it
        (640000, None, True),
        (18000, None, False),
        (None, 18000, False),
        (None, None, False),
    ],
)
def test_urban_rule(spark, proper, total, urban):
    df = spark.createDataFrame([(proper, total)], "pp bigint, p bigint")
    assert df.select(is_urban("pp", "p")).first()[0] is urban


@pytest.mark.parametrize(
    "a,b,grid,flt",
    [
        (-71.3, -71.3, True, True),
        (0.0, 0.1, True, True),
        (0.1, 0.0, True, True),
        (43.7, 43.8, True, False),  # the doubles do not differ by exactly 0.1
        (51.0, 51.2, False, False),
        (-0.1, 0.1, False, False),
    ],
)
def test_axis_adjacency(spark, a, b, grid, flt):
    df = spark.createDataFrame([(a, b)], "a double, b double")
    row = df.select(
        axis_adjacent_grid(grid_cell("a"), grid_cell("b")),
        axis_adjacent_float(F.round("a", 1), F.round("b", 1)),
    ).first()
    assert (row[0], row[1]) == (grid, flt)


def test_haversine(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 1.0), (10.0, 179.95, 10.0, -179.95), (89.99, 0.0, 89.99, 180.0)],
        "a double, b double, c double, d double",
    )
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(6371.0 * math.radians(1.0))
    assert got[1] == pytest.approx(2 * 6371.0 * math.asin(math.cos(math.radians(10)) * math.sin(math.radians(0.05))))
    assert got[2] == pytest.approx(6371.0 * math.radians(0.02), rel=1e-6)


def test_lower_median_and_exact_mean(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("a", None), ("b", -1.0), ("b", -2.0), ("b", -3.0), ("b", -10.0), ("c", None)],
        "k string, x double",
    )
    got = {r["k"]: (r["median"], r["mean"]) for r in df.groupBy("k").agg(lower_median("x").alias("median"), exact_mean("x")).collect()}
    assert got == {"a": (2.0, 4.0), "b": (-3.0, -4.0), "c": (None, None)}


def test_exact_mean_is_exact(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.3,)] * 1000, "x double").repartition(7)
    assert df.agg(exact_mean("x")).first()[0] == 0.2


def test_pearson_null_for_constant_or_short(spark):
    df = spark.createDataFrame(
        [("const", 0.0, 1.0), ("const", 0.0, 2.0), ("one", 1.0, 2.0), ("ok", 1.0, 2.0), ("ok", 2.0, 4.0), ("ok", 3.0, 7.0)],
        "k string, x double, y double",
    )
    got = {r["k"]: r["r"] for r in df.groupBy("k").agg(pearson_r("x", "y").alias("r")).collect()}
    assert got["const"] is None and got["one"] is None
    assert got["ok"] == pytest.approx(0.9933992677987828)


def test_celsius_label(spark):
    got = one_column(spark, [-3.4, 0.0, None, 2.675, -0.004, 12.345], "double", celsius_label)
    assert got == ["-3.40 °C", "0.00 °C", None, "2.68 °C", "0.00 °C", "12.35 °C"]


def test_utc_day_ignores_session_zone(spark):
    df = spark.sql("SELECT TIMESTAMP '2021-03-04 23:30:00 UTC' AS ts")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert str(df.select(utc_day("ts")).first()[0]) == "2021-03-04"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_blank_missing(spark):
    assert one_column(spark, [1.5, None], "double", blank_missing) == ["1.5", ""]
