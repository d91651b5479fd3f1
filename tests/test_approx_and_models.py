"""Bounded-memory estimates within their stated error, and the fitted models."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from cityweather.operators.models import least_squares, moments, ols3, pairwise_correlations
from cityweather.plans import areas, cities, daily
from cityweather.plans.inputs import province_readings, urban_pairs
from cityweather.sources.tables import OBSERVATION_COLUMNS, PLACE_COLUMNS


def within_rank(values: list[float], v: float, target_rank: int) -> bool:
    """v is one of values and some position of v lies within ceil(1% n) of the target rank."""
    s = sorted(values)
    n = len(s)
    tol = math.ceil(0.01 * n)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return bool(ranks) and min(abs(r - target_rank) for r in ranks) <= tol


def test_approx_national_median(spark):
    base = data_dir("sf0.01")
    pairs = urban_pairs(spark, base).where(F.col("date").isNotNull())
    values = {}
    for r in pairs.select("date", "mean_temperature").collect():
        if r[1] is not None:
            values.setdefault(r[0], []).append(r[1])
    got = daily.national_daily_median_approx(spark, base).collect()
    assert len(got) == 365
    for r in got:
        vs = values.get(r["date"], [])
        if not vs:
            assert r["median"] is None
        else:
            assert within_rank(vs, r["median"], math.ceil(len(vs) / 2))


def test_approx_city_median(spark):
    base = data_dir("odd")
    pairs = urban_pairs(spark, base).where(F.col("date").isNotNull() & F.col("city").isNotNull())
    values = {}
    for r in pairs.select("city", "date", "mean_temperature").collect():
        values.setdefault((r[0], r[1]), [])
        if r[2] is not None:
            values[(r[0], r[1])].append(r[2])
    got = daily.city_daily_median_approx(spark, base).collect()
    assert len(got) == len(values)
    for r in got:
        vs = values[(r["city"], r["date"])]
        assert (r["median"] is None) if not vs else within_rank(vs, r["median"], math.ceil(len(vs) / 2))


def test_deciles_within_rank(spark):
    base = data_dir("sf0.001")
    rows = province_readings(spark, base).where(F.col("date").isNotNull() & F.col("mean_temperature").isNotNull())
    values = {}
    for r in rows.select("province", F.trunc("date", "month"), "mean_temperature").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    got = areas.province_temperature_deciles(spark, base).collect()
    assert len(got) == 9 * len(values)
    by_group = {}
    for r in got:
        vs = values[(r["province"], r["month"])]
        assert within_rank(vs, r["value"], math.ceil(r["decile"] * len(vs) / 10))
        by_group.setdefault((r["province"], r["month"]), []).append((r["decile"], r["value"]))
    for seq in by_group.values():
        vals = [v for _, v in sorted(seq)]
        assert vals == sorted(vals)


def close_count(est: int, exact: int) -> bool:
    return abs(est - exact) <= 1 if exact < 20 else abs(est - exact) <= 0.05 * exact


def test_ols_matches_numpy(spark):
    rnd = random.Random(1)
    rows = []
    for g in ("a", "b"):
        for _ in range(200):
            x1, x2, x3 = rnd.uniform(0, 5), rnd.uniform(0, 40), rnd.uniform(-30, 20)
            rows.append((g, 50 + 2 * x1 - 0.3 * x2 + 0.5 * x3 + rnd.gauss(0, 2), x1, x2, x3))
    # a group too small to fit and one whose snow never varies (rank deficient)
    rows += [("small", 1.0, 1.0, 2.0, 3.0)] * 3
    rows += [("flat", 60.0 + i, 0.0, float(i % 7), float(i)) for i in range(30)]
    df = spark.createDataFrame(rows, "g string, y double, x1 double, x2 double, x3 double")
    got = {r["g"]: r for r in ols3(df, "g", "y", ("x1", "x2", "x3")).collect()}
    assert set(got) == {"a", "b"}
    for g in ("a", "b"):
        sub = [r for r in rows if r[0] == g]
        X = np.array([[1.0, r[2], r[3], r[4]] for r in sub])
        y = np.array([r[1] for r in sub])
        coef, *_ = np.linalg.lstsq(X, y, rcond=None)
        pred = X @ coef
        r2 = 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        row = got[g]
        assert [row["intercept"], row["b_x1"], row["b_x2"], row["b_x3"]] == pytest.approx(list(coef), rel=1e-6)
        assert row["r2"] == pytest.approx(r2, rel=1e-9) and row["n"] == 200


def test_correlations_from_few_rows_per_part(spark):
    rows = [("a", i % 7, None if i % 5 == 0 else i * 37 % 101 / 10, i * 53 % 89 / 10 + i % 7, 0.1) for i in range(700)]
    df = spark.createDataFrame(rows, "g string, part int, x double, y double, flat double")
    parts = moments(df, ["g", "part"], ["x", "y", "flat"])
    # each part is one row with x and one without, however many rows it had
    assert parts.count() == 14
    got = {(r["x"], r["y"]): (r["n"], r["r"]) for r in pairwise_correlations(parts, "g", ["x", "y", "flat"]).collect()}
    both = np.array([r[2:4] for r in rows if r[2] is not None])
    assert got.pop(("x", "y")) == (560, pytest.approx(np.corrcoef(both.T)[0, 1], rel=1e-9))
    assert got == {("x", "flat"): (560, None), ("y", "flat"): (700, None)}


def test_least_squares_from_parts_equals_that_of_all_rows(spark):
    rows = [("a", i % 9, 3.0 + i % 7 - 2 * (i * 31 % 11) + i * 17 % 13, i % 7 + 0.5, i * 31 % 11 + 0.1, i * 53 % 19 - 9.0) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, part int, y double, x1 double, x2 double, x3 double")
    xs = ("x1", "x2", "x3")
    [whole] = ols3(df, "g", "y", xs).collect()
    [merged] = least_squares(moments(df, ["g", "part"], ["y", *xs]), "g", "y", xs).collect()
    assert tuple(merged)[1:] == pytest.approx(tuple(whole)[1:], rel=1e-9)


def test_cells_of_the_same_provinces_are_summed_together(spark, scratch):
    # 40 places far apart with one reading each, and two places of other provinces beside the first
    spots = spark.range(42).select(F.when(F.col("id") < 40, F.col("id")).otherwise(0).alias("at"), F.expr("CASE WHEN id < 40 THEN 'AB' WHEN id = 40 THEN 'BC' END").alias("admin"))
    at = {"lat": F.col("at") + 30.0, "lng": F.lit(-110.0)}
    feed = spark.range(40).withColumnRenamed("id", "at").withColumns({"rel_humidity": F.col("at").cast("string"), "wind_speed": F.when(F.col("at") != 7, "5")})
    for name, df, columns in (("places", spots, PLACE_COLUMNS), ("observations", feed, OBSERVATION_COLUMNS)):
        df = df.withColumns(at)
        df.select([(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()]).write.parquet(f"{scratch}/{name}.parquet")
    parts = areas._province_moments(spark, scratch, ["humidity", "wind"], complete=True)
    assert sorted(((r.province, r.n) for r in parts.collect()), key=str) == [("AB", 1), ("AB", 38), ("BC", 1), (None, 1)]
    assert areas._province_moments(spark, scratch, ["humidity", "wind"]).count() == 5


def test_humidity_regression_runs_on_provinces(spark):
    got = areas.humidity_regression(spark, data_dir("sf0.01")).collect()
    assert got and all(r["n"] > 4 and r["r2"] is not None for r in got)


def test_period_medians_within_rank(spark):
    base = data_dir("odd")
    values = {}
    for r in urban_pairs(spark, base).where("date is not null and mean_temperature is not null").select("city", "date", "mean_temperature").collect():
        starts = {"week": r.date - dt.timedelta(days=r.date.weekday()), "month": r.date.replace(day=1), "year": r.date.replace(month=1, day=1)}
        for period, start in starts.items():
            for key in [("national", None)] + ([("city", r.city)] if r.city is not None else []):
                values.setdefault((*key, period, start), []).append(r.mean_temperature)
    got = {(r.level, r.city, r.period, r.start_date): r for r in cities.period_temperature_medians(spark, base).collect()}
    assert got.keys() == values.keys()
    for key, seen in values.items():
        seen.sort()
        row, n = got[key], len(seen)
        assert row.readings == n and row.median in seen
        first, last = bisect.bisect_left(seen, row.median) + 1, bisect.bisect_right(seen, row.median)
        middle, off = math.ceil(n / 2), math.ceil(0.01 * n)
        assert first - off <= middle <= last + off, (key, n)
