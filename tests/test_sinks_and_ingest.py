"""Writers and readers: CSV by header, single ordered CSV files, JSON records, partitioned tables."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from compare import data_dir
from cityweather.plans.exports import (
    export_csv,
    export_json,
    leveled_stats,
    read_city_stats,
    store_city_stats,
)
from cityweather.plans.ingest import read_observations_csv, read_places_csv
from cityweather.plans.inputs import urban_pairs
from cityweather.plans.job import MATCHES_VIEW, build_star_schema, read_job_csv, read_job_output, run_daily_stats
from cityweather.sources.csv_ingest import read_csv_by_header
from cityweather.sources.sinks import write_single_csv
from cityweather.plans.daily import city_stats, national_stats
from cityweather.sources.tables import read_observations, read_places


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_by_header_binds_names_not_positions(spark, scratch):
    # made-up drops: two files list the same columns in different orders, one has an extra flag column
    os.makedirs(f"{scratch}/drop")
    write(f"{scratch}/drop/a.csv", "id,name,temp\r\n1,Alpha ,-3.5\r\n2,\"Comma, Town\",\r\n")
    write(f"{scratch}/drop/b.csv", "temp,flag,name,id\r\n7.25,E,Île-d’Été,3\r\n,M,,4\r\n")
    got = read_csv_by_header(spark, f"{scratch}/drop", {"id": "bigint", "name": "string", "temp": "double"}, ("id", "name"))
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == [(1, "Alpha ", -3.5), (2, "Comma, Town", None), (3, "Île-d’Été", 7.25), (4, None, None)]


def test_only_csv_files_with_line_breaks_in_fields_stay_whole(spark, scratch):
    # made-up drops: the second has a line break in a field, and their columns differ in order
    os.makedirs(f"{scratch}/drop a")
    write(f"{scratch}/drop a/long.csv", "id,name\r\n" + "".join(f'{i},"say ""{i}"", twice"\r\n' for i in range(5000)))
    write(f"{scratch}/drop a/broken.csv", 'name,id\r\n"two\r\nlines",5000\r\nlast,5001\r\n')
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = read_csv_by_header(spark, f"{scratch}/drop a", {"id": "bigint", "name": "string"}, ("id", "name"))
        tasks = dict(got.groupBy(F.spark_partition_id()).count().collect())
        rows = {tuple(r) for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sum(tasks.values()) == 5002 and max(tasks.values()) < 1000
    assert rows == {(i, f'say "{i}", twice') for i in range(5000)} | {(5000, "two\nlines"), (5001, "last")}


def test_single_ordered_csv_files_and_overwrite(spark, scratch):
    base = data_dir("odd")
    pairs = urban_pairs(spark, base)
    nat, cit = national_stats(pairs), city_stats(pairs)
    for _ in range(2):
        nat_path, city_path = export_csv(nat, cit, scratch)
    files = glob.glob(f"{city_path}/*.csv")
    assert len(files) == 1 and len(glob.glob(f"{nat_path}/*.csv")) == 1
    with open(files[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "median,mean,date,city"
    keys = [(ln.split(",")[2], ln.split(",", 3)[3]) for ln in lines[1:]]
    assert len(keys) == cit.count()
    assert [k[0] for k in keys] == sorted(k[0] for k in keys)


def test_json_records_keep_nulls(spark, scratch):
    base = data_dir("odd")
    stats = leveled_stats(urban_pairs(spark, base))
    records = export_json(stats, scratch)
    rows = records.collect()
    assert len(rows) == stats.count()
    nulls = 0
    for r in rows:
        obj = json.loads(r["record"])
        assert set(obj) == ({"date", "mean", "median", "city"} if r["level"] == "city" else {"date", "mean", "median"})
        assert obj["date"] == r["date"].isoformat()
        nulls += obj["mean"] is None
    assert nulls > 0
    assert os.path.exists(f"{scratch}/rows/_schema.json")
    written = spark.read.json(f"{scratch}/records")
    assert written.count() == len(rows)


def test_partitioned_table_prunes_and_replaces(spark, scratch):
    base = data_dir("odd")
    cit = city_stats(urban_pairs(spark, base))
    path = f"{scratch}/city"
    store_city_stats(cit, path)
    store_city_stats(cit, path)
    stored = read_city_stats(spark, path)
    assert stored.count() == cit.count()
    one = stored.where(F.col("date") == F.lit("2021-03-14").cast("date"))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "2021-03-14" in plan
    assert one.count() == cit.where(F.col("date") == F.lit("2021-03-14").cast("date")).count()


def test_job_writes_both_tables_and_view(spark, scratch):
    base = data_dir("odd")
    places, obs = read_places(spark, base), read_observations(spark, base)
    nat_path, city_path = run_daily_stats(places, obs, scratch)
    first = sorted(tuple(r) for r in read_job_output(spark, nat_path, city_path).collect())
    run_daily_stats(places, obs, scratch)
    second = sorted(tuple(r) for r in read_job_output(spark, nat_path, city_path).collect())
    assert first == second
    assert spark.sql(f"SELECT count(*) FROM {MATCHES_VIEW}").first()[0] == urban_pairs(spark, base).count()


def test_from_csv_files_to_both_statistics_tables(spark, scratch):
    # made-up files with their own column names, without ids
    write(f"{scratch}/towns.csv", "city_ascii,lat,lng,population,population_proper\nAlder,50.0,-100.0,90000,80000\n")
    write(f"{scratch}/feed.csv", "x,y,LOCAL_DATE,MEAN_TEMPERATURE\n-100.0,50.0,2021-01-05 00:00:00,1.5\n-100.1,50.1,2021-01-05,2.5\n-90.0,50.0,2021-01-05,9.0\n")
    places = read_places_csv(spark, f"{scratch}/towns.csv", {"city": "city_ascii"})
    names = {"lng": "x", "lat": "y", "local_date": "LOCAL_DATE", "mean_temperature": "MEAN_TEMPERATURE"}
    feed = read_observations_csv(spark, f"{scratch}/feed.csv", names)
    rows = read_job_output(spark, *run_daily_stats(places, feed, f"{scratch}/out")).collect()
    assert sorted((r["level"], r["city"], str(r["date"]), r["median"], r["mean"]) for r in rows) == [
        ("city", "Alder", "2021-01-05", 1.5, 2.0),
        ("national", None, "2021-01-05", 1.5, 2.0),
    ]


def test_star_schema_tables_hold_the_whole_feed(spark, scratch):
    places, feed = read_places(spark, data_dir("odd")), read_observations(spark, data_dir("odd"))
    build_star_schema(places, feed, scratch)
    assert spark.table("fact_reading").count() == feed.count()
    assert spark.table("dim_place").count() == places.count()
    assert spark.table("dim_station").agg(F.sum("reports")).first()[0] == feed.count()
    days = spark.table("fact_reading").where("date is not null").select("date").distinct()
    assert spark.table("dim_date").count() == days.count() == spark.table("dim_date").join(days, "date").count()


def test_place_quarantine_splits_every_row(spark, scratch):
    from cityweather.plans.places import split_place_quarantine

    places = read_places(spark, data_dir("odd"))
    bad, good = split_place_quarantine(places, scratch)
    assert spark.read.parquet(bad).count() + spark.read.parquet(good).count() == places.count()


def test_published_csv_is_read_in_parts(spark, scratch):
    cities = spark.range(5000).selectExpr("id / 10 AS median", "id / 4 AS mean", "DATE'2022-01-01' AS date", "concat('City, ', id) AS city")
    write_single_csv(cities.drop("city").limit(1), f"{scratch}/national", ["date"])
    write_single_csv(cities, f"{scratch}/city", ["city"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_job_csv(spark, f"{scratch}/national", f"{scratch}/city").where("level = 'city'")
        parts = rows.groupBy(F.spark_partition_id()).count().collect()
        assert sum(p["count"] for p in parts) == 5000 and max(p["count"] for p in parts) <= 1000
        assert rows.select("median", "mean", "date", "city").exceptAll(cities).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
