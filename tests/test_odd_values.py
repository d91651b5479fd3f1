"""Readings and files that are unusual but legal: tiny and huge values, positions that aren't numbers, line breaks in fields."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from cityweather.functions import parse_date_text
from cityweather.functions.stats import exact_difference, exact_mean, exact_sum
from cityweather.operators import nearest
from cityweather.operators.nearest import nearest_daily, nearest_sites, neighbour_comparison
from cityweather.operators.spatial import match_places
from cityweather.operators.summary import stats_from_histogram, value_histogram
from cityweather.plans.ingest import read_observations_csv, read_places_csv
from cityweather.plans.job import read_job_csv, run_daily_stats_csv
from cityweather.sources.csv_ingest import read_csv_by_header

DAY = dt.date(2021, 3, 4)


@pytest.mark.parametrize(
    "values,mean",
    [([0.00001, 0.00003], 0.00002), ([1e15, 3e15], 2e15), ([0.1, 0.2, None], 0.15), ([None], None)],
)
def test_means_of_any_size(spark, values, mean):
    rows = spark.createDataFrame([(DAY, v) for v in values], "date date, mean_temperature double")
    got = rows.agg(exact_mean("mean_temperature"), exact_sum("mean_temperature")).first()
    summed = stats_from_histogram(value_histogram(rows, ["date"]), ["date"]).first()
    total = None if mean is None else sum(v for v in values if v is not None)
    for found, wanted in ((got[0], mean), (got[1], total), (summed["mean"], mean)):
        assert found == (None if wanted is None else pytest.approx(wanted, rel=1e-12))


def test_differences_are_those_of_the_written_numbers(spark):
    rows = spark.createDataFrame([(0.3, 0.1), (1e15, 1.0), (0.00001, 0.0), (None, 1.0)], "a double, b double")
    assert [r[0] for r in rows.select(exact_difference("a", "b")).collect()] == [0.2, 1e15 - 1, 0.00001, None]


@pytest.mark.parametrize(
    "text,day",
    [
        ("2021-03-04 junk", None),
        ("2021-03-04T", None),
        ("2021-03-04 7:05", DAY),
        ("2021-3-4T23:59:59.123Z", DAY),
        ("2021-03-04 00:00:00+02:00", DAY),
    ],
)
def test_only_a_time_may_follow_a_day(spark, text, day):
    assert spark.range(1).select(parse_date_text(F.lit(text))).first()[0] == day


def _readings(spark, rows):
    return spark.createDataFrame(rows, "climate_id string, latitude double, longitude double, date date, mean_temperature double")


def test_positions_that_are_no_numbers_match_nothing(spark):
    bad = [(math.nan, 1.0), (1.0, math.inf), (None, 1.0), (1e300, 1.0)]
    places = spark.createDataFrame([(i, "x", a, b) for i, (a, b) in enumerate([*bad, (1.0, 1.0)])], "place_id bigint, city string, latitude double, longitude double")
    feed = _readings(spark, [("s", a, b, DAY, 1.0) for a, b in [*bad, (1.0, 1.0)]])
    assert [r.place_id for r in match_places(places, feed).collect()] == [4]
    assert [(r.latitude, r.readings) for r in nearest_daily(places, feed).collect()] == [(1.0, 1)]


def test_nearest_stations_however_far(spark):
    # the date line, a pole, the far side of the earth, and stations at the same distance
    places = spark.createDataFrame([(0.0, 179.99), (89.9, 10.0), (-45.0, 20.0), (0.0, 179.99)], "latitude double, longitude double")
    rows = [("a", 0.0, -179.99, DAY, 1.0), ("b", 0.0, -179.99, DAY, 3.0), ("c", 0.0, 179.9, DAY, None), ("d", 89.9, -170.0, DAY, 7.0)]
    other = DAY + dt.timedelta(days=1)
    got = {(r.latitude, r.date): r for r in nearest_daily(places, _readings(spark, [*rows, ("d", 50.0, 0.0, other, 9.0)])).collect()}
    assert len(got) == 6
    assert (got[0.0, DAY].readings, got[0.0, DAY].mean) == (2, 2.0) and got[0.0, DAY].distance_km == pytest.approx(2.22, abs=0.01)
    assert got[89.9, DAY].mean == 7.0 and got[89.9, DAY].distance_km == pytest.approx(22.2, abs=0.1)
    assert {r.mean for (_, day), r in got.items() if day == other} == {9.0}
    assert nearest_daily(places, _readings(spark, [])).count() == 0


def test_a_place_reads_only_its_nearest_stations(spark):
    # 60 stations within 6 km; the nearest 50 are silent on the second day, all but the farthest on the third
    lats = [round(10 + i * 0.001, 3) for i in range(1, 61)]
    days = [DAY + dt.timedelta(days=i) for i in range(3)]
    rows = [("s", lat, 20.0, day, float(i)) for i, lat in enumerate(lats) for day, first in zip(days, (0, 50, 59), strict=True) if i >= first]
    place = spark.createDataFrame([(10.0, 20.0)], "latitude double, longitude double")
    assert sorted((r.date, r.readings, r.mean) for r in nearest_daily(place, _readings(spark, rows)).collect()) == [(days[0], 1, 0.0), (days[1], 1, 50.0), (days[2], 1, 59.0)]
    sites = spark.createDataFrame([(lat, 20.0) for lat in lats], "site_lat double, site_lng double")
    near = nearest_sites(place, sites, 25.0, 8).collect()
    assert sorted(r.site_lat for r in near) == lats[:8] and all(r.more and 0.99 < r.reach_km < 1.01 for r in near)


def test_a_station_is_no_neighbour_of_itself(spark):
    rows = [("a", 50.0, 5.0, DAY, 1.0), ("a", 50.0, 5.0, DAY, 3.0), ("a", 50.1, 5.0, DAY, 9.0), ("b", 50.1, 5.1, DAY, 6.0), ("c", 51.0, 5.0, DAY, 0.0)]
    got = {(r.climate_id, r.latitude): (r.temperature, r.neighbours, r.neighbour_mean, r.deviation) for r in neighbour_comparison(_readings(spark, rows)).collect()}
    assert got == {("a", 50.0): (2.0, 1, 6.0, -4.0), ("a", 50.1): (9.0, 1, 6.0, 3.0), ("b", 50.1): (6.0, 2, 5.5, 0.5)}


def test_only_stations_that_moved_are_summed_one_by_one(spark, monkeypatch):
    summed, sums_around = [], nearest.sums_around

    def seen(stations, by, *names):
        summed.append((by, sorted(r.climate_id for r in stations.collect())))
        return sums_around(stations, by, *names)

    monkeypatch.setattr(nearest, "sums_around", seen)
    rows = [("still", 50.0, 5.0, DAY, 1.0), ("still", 50.0, 5.0, DAY, 3.0), ("moved", 50.1, 5.0, DAY, 9.0), ("moved", 50.0, 5.1, DAY, 7.0)]
    got = {(r.climate_id, r.latitude): (r.neighbours, r.neighbour_mean) for r in neighbour_comparison(_readings(spark, rows)).collect()}
    assert got == {("still", 50.0): (2, 8.0), ("moved", 50.1): (1, 2.0), ("moved", 50.0): (1, 2.0)}
    assert summed == [(["climate_id"], ["moved", "moved"]), ([], ["moved", "moved", "still"])]


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as out:
        out.write(text)


def test_csv_fields_with_line_breaks_and_headers_in_any_case(spark, scratch):
    # made-up exports
    _write(f"{scratch}/places/a.csv", '\ufeffCity,LAT,Lng,population,POPULATION_PROPER\r\n"Two\r\nlines, ""so"" ",50.0,-100.0,90000,80000\r\n')
    _write(f"{scratch}/places/b.csv", "lng,lat,population_proper,population,city\n-100.0,50.0,80000,90000, Alder\n")
    _write(f"{scratch}/feed/a.csv", "lng,lat,LOCAL_DATE,MEAN_TEMPERATURE\n-100.0,50.0,2021-03-04,1.5\n-100.0,50.0,2021-03-04,1.5\n")
    names = [r.city for r in read_places_csv(spark, f"{scratch}/places").collect()]
    assert sorted(names) == [" Alder", 'Two\nlines, "so" ']
    for _ in range(2):
        rows = read_job_csv(spark, *run_daily_stats_csv(spark, f"{scratch}/places", f"{scratch}/feed", f"{scratch}/out")).collect()
        assert sorted((r.level, r.city or "", r.mean) for r in rows) == [("city", " Alder", 1.5), ("city", names[0] if names[0] != " Alder" else names[1], 1.5), ("national", "", 1.5)]
    _write(f"{scratch}/feed/b.csv", "lng,lat,LOCAL_DATE\n-100.0,50.0,2021-03-04\n")
    with pytest.raises(ValueError, match="b.csv has no column mean_temperature"):
        read_observations_csv(spark, f"{scratch}/feed")


def test_many_small_files_are_read_together(spark, scratch):
    for i in range(300):
        header = ["a,b", "b,a", "B,x,A"][i % 3]
        _write(f"{scratch}/many/{i}.csv", f"{header}\n" + {"a,b": f"{i},0", "b,a": f"0,{i}", "B,x,A": f"0,9,{i}"}[header] + "\n")
    rows = read_csv_by_header(spark, f"{scratch}/many", {"a": "int", "b": "int", "c": "string"}, ("a",))
    assert rows.agg(F.sum("a"), F.sum("b"), F.count("c"), F.count(F.lit(1))).first()[:] == (300 * 299 // 2, 0, 0, 300)
