"""Stored tables survive damage, batch ids stay text, and means, months and CSV headers are read in full."""

from __future__ import annotations

from pathlib import Path

import pytest
from cityweather.functions.stats import exact_mean
from cityweather.operators.curation import UpsertTable
from cityweather.plans.cities import month_pivot
from cityweather.plans.inputs import may_state_day
from cityweather.sources.csv_ingest import read_csv_by_header


def _batch(spark, station):
    return spark.sql(f"SELECT '{station}' climate_id, timestamp'2021-01-05' observed_at, 1 revision, timestamp'2021-01-06' ingested_at, 1L report_id, 'x' v")


@pytest.mark.parametrize("batch", ["20210105", "2021-01-05", "007"])
def test_finished_batches_are_skipped(spark, scratch, batch):
    table = UpsertTable(spark, scratch)
    assert table.merge(batch, _batch(spark, "a"))
    assert not table.merge(batch, _batch(spark, "a"))


def test_a_damaged_log_stops_the_merge(spark, scratch):
    table = UpsertTable(spark, scratch)
    table.merge("q1", _batch(spark, "a"))
    # deliberately corrupted for the test
    for part in Path(scratch, "log").rglob("*.parquet"):
        part.write_bytes(b"damaged")
        part.with_name(f".{part.name}.crc").unlink(missing_ok=True)
    with pytest.raises(Exception, match="(?i)parquet|footer|read"):
        table.merge("q2", _batch(spark, "b"))
    assert len(list(Path(scratch, "data").iterdir())) == 1


@pytest.mark.parametrize("text", ["2021-03-04", "2021-3-4", "2021-03-04 00:00:00"])
def test_a_lookup_reads_only_rows_that_may_state_its_day(spark, text):
    days = ["2021-03-04", "2021-3-4", "2021-03-4 01:00:00", "2021-3-04", "2021-04-03", "2021/03/04", "unknown", None]
    rows = spark.createDataFrame([(d,) for d in days], "local_date string")
    assert [r[0] for r in rows.where(may_state_day("local_date", text)).collect()] == days[:4]
    assert rows.where(may_state_day("local_date", "today")).count() == 0


@pytest.mark.parametrize(("values", "mean"), [([0.00001, 0.00003], 0.00002), ([1e15], 1e15), ([0.1, 0.2, None], 0.15), ([None], None)])
def test_mean_keeps_small_and_large_readings(spark, values, mean):
    got = spark.createDataFrame([(v,) for v in values], "x double").agg(exact_mean("x")).first()[0]
    assert got == (mean if mean is None else pytest.approx(mean, rel=1e-12))


def test_months_of_several_years_pool(spark):
    rows = spark.sql("SELECT 'A' city, date'2020-01-03' date, 0.0D mean_temperature UNION ALL SELECT 'A', date'2021-01-03', 10.0D")
    assert month_pivot(rows).first()["m01"] == 5.0


def test_csv_columns_are_found_by_name(spark, scratch):
    many = [f"c{i}" for i in range(100)]
    Path(scratch, "a.csv").write_text(",place_id,city,temp\n0,7,\"The \"\"Old\"\" Town\",1.5\n")
    Path(scratch, "b.csv").write_text(",".join(["temp", *many, "city", "place_id"]) + "\n" + ",".join(["2.5", *many, "Beta", "8"]) + "\n")
    columns = {"place_id": "bigint", "city": "string", "temp": "double"}
    rows = read_csv_by_header(spark, scratch, columns, ("place_id",)).orderBy("place_id").collect()
    assert [tuple(r) for r in rows] == [(7, 'The "Old" Town', 1.5), (8, "Beta", 2.5)]
    mapped = read_csv_by_header(spark, f"{scratch}/a.csv", columns, ("city",), names={"place_id": "id"})
    assert mapped.first()["place_id"] is None
    with pytest.raises(ValueError, match="no column id"):
        read_csv_by_header(spark, scratch, columns, ("place_id",), names={"place_id": "id"})
