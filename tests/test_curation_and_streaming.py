"""Latest-version upserts, the incremental job and the two streams, with stops and replays."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from cityweather.operators.curation import UpsertTable, latest_versions
from cityweather.plans.daily import national_stats
from cityweather.plans.inputs import urban_pairs
from cityweather.sources.tables import read_observations, read_places
from cityweather.streaming.national import national_stream_result, start_national_stream


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def batches_by_quarter(obs):
    q = F.quarter("ingested_at") + 4 * (F.year("ingested_at") - 2021)
    ids = sorted(r[0] for r in obs.select(q).distinct().collect())
    return [(f"q{i}", obs.where(q == i)) for i in ids]


def _files(root):
    return {str(p): p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def test_a_batch_leaves_other_months_as_they_are(spark, scratch):
    obs = read_observations(spark, data_dir("odd"))
    march = obs.where("month(observed_at) = 3").withColumns({"revision": F.lit(9), "station_name": F.lit("new")})
    table = UpsertTable(spark, f"{scratch}/upsert")
    table.merge("all", obs)
    before, files = table.month_folders(), _files(f"{scratch}/upsert/data")
    table.merge("march", march)
    after = table.month_folders()
    assert {m for m in after if after[m] != before.get(m)} == {"2021-03"}
    assert files.items() <= _files(f"{scratch}/upsert/data").items()
    assert table.read(["2021-03"]).where("station_name != 'new'").count() == 0
    assert rows(table.read()) == rows(latest_versions(obs.unionByName(march)).select(*table.read().columns))


def test_a_stop_before_the_commit_changes_nothing(spark, scratch, monkeypatch):
    obs = read_observations(spark, data_dir("sf0.001"))
    table = UpsertTable(spark, f"{scratch}/upsert")
    table.merge("first", obs.where("report_id % 2 = 0"))
    folders = table.month_folders()
    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "createDataFrame", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge("second", obs)
    assert table.month_folders() == folders
    assert table.merge("second", obs) and table.read().count() == latest_versions(obs).count()


def write_source(batches, folder):
    for bid, df in batches:
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{bid}")


def test_national_stream_restarts_without_loss(spark, scratch):
    base = data_dir("odd")
    places, obs = read_places(spark, base), read_observations(spark, base)
    batches = batches_by_quarter(obs)
    write_source(batches[:2], f"{scratch}/src")
    start_national_stream(spark, places, f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out").awaitTermination()
    write_source(batches[2:], f"{scratch}/src")
    start_national_stream(spark, places, f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out").awaitTermination()
    result = rows(national_stream_result(spark, f"{scratch}/out"))
    assert result == rows(national_stats(urban_pairs(spark, base)))
    # a batch writes only the dates it changed
    last = max(Path(scratch, "out", "stats").glob("batch_id=*"), key=lambda p: int(p.name.partition("=")[2]))
    assert spark.read.parquet(str(last)).count() < len(result)
