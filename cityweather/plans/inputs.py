"""Shared inputs of the query plans: typed places, typed readings and matched pairs."""

from __future__ import annotations

import re
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityweather.operators.observations import typed_readings
from cityweather.operators.places import classify_places, urban_places
from cityweather.operators.spatial import match_places, readings_by_area
from cityweather.sources.tables import read_observations, read_places


def may_state_day(column: str, day_text: str) -> Column:
    """Whether a raw date text can state the day of ``day_text``: true for all that do, and for few others.

    Tests only how the text begins, which a Parquet scan can use to skip data.
    The parsed date still has to be compared.
    """
    parts = re.match(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?![0-9])", day_text)
    if not parts:
        return F.lit(False)
    months, days = ({str(int(p)), f"{int(p):02}"} for p in parts.groups()[1:])
    begins = [F.col(column).startswith(f"{parts[1]}-{m}-{d}") for m, d in product(sorted(months), sorted(days))]
    return reduce(Column.__or__, begins)


def readings(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = (), day_text: str | None = None) -> DataFrame:
    """All feed rows typed (see ``typed_readings``), or those that may be of one day."""
    feed = read_observations(spark, base_dir)
    return typed_readings(feed if day_text is None else feed.where(may_state_day("local_date", day_text)), keep)


def urban(spark: SparkSession, base_dir: str) -> DataFrame:
    return urban_places(read_places(spark, base_dir))


def all_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every place with its urban flag, positions named latitude and longitude."""
    return classify_places(read_places(spark, base_dir)).withColumnsRenamed(
        {"lat": "latitude", "lng": "longitude"}
    )


def urban_pairs(
    spark: SparkSession, base_dir: str, mode: str = "grid", keep: tuple[str, ...] = (), day_text: str | None = None
) -> DataFrame:
    """Urban places paired with the readings on their own or neighbouring cells."""
    return match_places(urban(spark, base_dir), readings(spark, base_dir, keep, day_text), mode=mode)


def province_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading once per province (admin) of any place it matches."""
    places = all_places(spark, base_dir).withColumnRenamed("admin", "province")
    return readings_by_area(places, readings(spark, base_dir), ["province"])
