"""Snowstorms, series breaks, similar names, silent stations and the feed stored by position, on rows made for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from cityweather.operators.series_breaks import strongest_break
from cityweather.operators.similar_names import nearest_names
from cityweather.operators.storms import find_snowstorms
from cityweather.plans.areas import climate_grid
from cityweather.sources.position_store import read_positioned, read_region, write_by_position

DAY = dt.date(2021, 1, 1)
READING = "report_id bigint, climate_id string, latitude double, longitude double, date date, mean_temperature double, snow double, wind double"


def distance_km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_storms_equal_a_search_over_all_pairs(spark):
    rnd = random.Random(5)
    # around the date line and near a pole, where degrees mislead
    spots = [(rnd.uniform(60, 64), rnd.choice([1, -1]) * rnd.uniform(177, 180)) for _ in range(120)]
    spots += [(rnd.uniform(89, 90), rnd.uniform(-180, 180)) for _ in range(30)]
    rows = [(i, f"S{i % 40}", *spot, DAY + dt.timedelta(rnd.randrange(12)), None, rnd.choice([9.9, 10.0, 25.0]), None) for i, spot in enumerate(spots)]
    heavy = [r for r in rows if r[6] >= 10]
    storm = {r[0]: r[0] for r in heavy}
    changed = True
    while changed:
        changed = False
        for a in heavy:
            for b in heavy:
                if storm[b[0]] < storm[a[0]] and abs((a[4] - b[4]).days) <= 1 and distance_km(a[2:4], b[2:4]) <= 50:
                    storm[a[0]], changed = storm[b[0]], True
    expected = {}
    for r in heavy:
        expected.setdefault(storm[r[0]], []).append(r)
    expected = {(s, min(r[4] for r in m), max(r[4] for r in m), len({r[1] for r in m}), max(r[6] for r in m)) for s, m in expected.items()}

    odd = [(900, "X", None, 0.0, DAY, None, 50.0, None), (901, "X", 60.0, math.nan, DAY, None, 50.0, None), (902, "X", 60.0, 178.0, None, None, 50.0, None)]
    places = spark.createDataFrame([(1, *heavy[0][2:4]), (2, None, 3.0)], "place_id bigint, latitude double, longitude double")
    found = find_snowstorms(spark.createDataFrame(rows + rows[:30] + odd, READING), places).collect()
    assert {tuple(r)[:5] for r in found} == expected
    assert len(found) == len(expected) > 10
    assert {r.storm_id: r.places for r in found}[storm[heavy[0][0]]] == 1


def test_no_heavy_snow_gives_no_storms(spark):
    places = spark.createDataFrame([(1, 60.0, 10.0)], "place_id bigint, latitude double, longitude double")
    assert find_snowstorms(spark.createDataFrame([], READING), places).count() == 0


def test_break_is_found_where_the_series_shifts(spark):
    rnd = np.random.default_rng(3)
    shifted = np.concatenate([rnd.normal(0, 0.5, 60), rnd.normal(3, 0.5, 30)])
    series = {"shifted": shifted.tolist(), "constant": [1.5] * 9, "single": [4.0], "tie": [0.0, 1.0, 0.0]}
    rows = [(name, DAY + dt.timedelta(i), float(v)) for name, values in series.items() for i, v in enumerate(values)]
    rnd.shuffle(rows)
    got = {r.name: r for r in strongest_break(spark.createDataFrame([(n, d, float(v)) for n, d, v in rows], "name string, date date, value double"), "name").collect()}
    assert set(got) == {"shifted", "tie"}
    assert got["shifted"].break_date == DAY + dt.timedelta(60)
    assert abs(got["shifted"]["shift"] - (shifted[60:].mean() - shifted[:60].mean())) < 1e-9
    # both splits of 0, 1, 0 are equally strong
    assert got["tie"].break_date == DAY + dt.timedelta(1)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_nearest_names_equal_a_comparison_of_all(spark):
    rnd = random.Random(11)
    words = {"".join(rnd.choice("abé") for _ in range(rnd.randrange(9))) for _ in range(260)}
    typed, known = sorted(words)[::2], sorted(words)[1::2]
    schema = "name string"
    for limit in (1, 2):
        got = {tuple(r) for r in nearest_names(spark.createDataFrame([(w,) for w in typed], schema), spark.createDataFrame([(w,) for w in known], schema), limit).collect()}
        expected = set()
        for t in typed:
            near = {k: edits(t.replace("é", "e"), k.replace("é", "e")) for k in known}
            least = min(near.values())
            expected |= {(t, k, d) for k, d in near.items() if d == least <= limit}
        assert got == expected


def test_a_region_reads_few_of_the_stored_rows(spark, scratch):
    rnd = random.Random(2)
    rows = [(i, f"S{i % 500}", rnd.uniform(42, 80), rnd.uniform(-140, -52), DAY, 1.0, None, None) for i in range(20_000)]
    # one busy station, and rows without a usable position
    rows += [(i, "busy", 45.5, -73.5, DAY, 1.0, None, None) for i in range(20_000, 30_000)]
    rows += [(30_000, "none", None, -80.0, None, None, None, None), (30_001, "nan", math.nan, 5.0, DAY, None, None, None), (30_002, "far", 1e6, 5.0, DAY, None, None, None)]
    write_by_position(spark.createDataFrame(rows, READING), f"{scratch}/store", rows_per_file=500)
    stored = read_positioned(spark, f"{scratch}/store")
    assert stored.count() == len(rows)
    assert sorted(stored.columns) == sorted(c.split()[0] for c in READING.split(", "))

    region = read_region(spark, f"{scratch}/store", (49.0, 52.0), (-116.0, -108.5))
    assert {r.report_id for r in region.collect()} == {r[0] for r in rows if r[2] is not None and 49 <= r[2] <= 52 and -116 <= r[3] <= -108.5}
    plan = region._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(block_lat" in plan and "GreaterThanOrEqual(latitude,49.0)" in plan
    # folders that the partition filters leave
    folders = {tuple(r) for r in spark.read.parquet(f"{scratch}/store").where("block_lat between 4 and 5 and block_lng between -12 and -11").selectExpr("_metadata.file_path").distinct().collect()}
    files = spark.read.parquet(f"{scratch}/store").selectExpr("_metadata.file_path").distinct().count()
    assert 0 < len(folders) < files / 5


def test_busy_stations_weigh_no_more_in_a_tile(spark):
    rows = [(i, "busy", -0.5, -139.55, DAY, 10.0, None, 1.0) for i in range(5)] + [(9, "calm", -0.1, -139.1, DAY, 20.0, None, None), (10, "calm", -0.1, -139.1, None, 99.0, None, None)]
    got = climate_grid(spark.createDataFrame(rows, READING)).collect()
    assert [tuple(r) for r in got] == [(-1, -140, DAY, 6, 2, 15.0, None, 1.0)]
