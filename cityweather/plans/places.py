"""Validation and name checks of the place list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityweather.operators import places as placeops
from cityweather.session import new_run_dir
from cityweather.sources.tables import read_places


def split_place_quarantine(places: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write flagged places (with reasons) apart from the clean list; returns both paths."""
    flagged = placeops.place_quarantine(places)
    bad, good = f"{out_dir}/flagged", f"{out_dir}/clean"
    flagged.write.mode("overwrite").parquet(bad)
    places.join(flagged.select("place_id"), "place_id", "left_anti").write.mode("overwrite").parquet(good)
    return bad, good


def place_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places whose position, populations or name would mislead the rule or lookups."""
    bad, _ = split_place_quarantine(read_places(spark, base_dir), new_run_dir(spark, "place-quarantine"))
    return spark.read.parquet(bad)


def duplicate_city_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names shared by several places, which name-keyed statistics merge."""
    return placeops.duplicate_city_names(read_places(spark, base_dir))
