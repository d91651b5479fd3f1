"""Ingest of CSV exports: the place list and station feed drops, bound by header name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityweather.functions.parse import parse_count
from cityweather.operators.observations import normalize_observations
from cityweather.sources.csv_ingest import read_csv_by_header
from cityweather.sources.tables import OBSERVATION_COLUMNS, PLACE_COLUMNS


def _as_text(columns: dict[str, str]) -> dict[str, str]:
    return {name: "string" for name in columns}


def _typed(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    return df.select([F.col(n).try_cast(t).alias(n) for n, t in columns.items()])


def _empty_as_null(df: DataFrame) -> DataFrame:
    return df.select([F.nullif(F.col(c), F.lit("")).alias(c) for c in df.columns])


def read_places_csv(spark: SparkSession, paths: str | list[str], names: dict[str, str] | None = None) -> DataFrame:
    """A place list CSV with the columns of the raw table ``places``, as the daily job takes it.

    ``names`` maps a column to its name in the files. The city, its position and its populations are required.
    """
    keys = ("city", "lat", "lng", "population", "population_proper")
    raw = read_csv_by_header(spark, paths, _as_text(PLACE_COLUMNS), keys, names)
    return _typed(_empty_as_null(raw), PLACE_COLUMNS)


def read_observations_csv(spark: SparkSession, paths: str | list[str], names: dict[str, str] | None = None) -> DataFrame:
    """Feed CSV drops with the columns of the raw table ``observations``; see ``read_places_csv``.

    Only the position, the day and the mean temperature are required.
    """
    keys = ("lat", "lng", "local_date", "mean_temperature")
    return _typed(_empty_as_null(read_csv_by_header(spark, paths, _as_text(OBSERVATION_COLUMNS), keys, names)), OBSERVATION_COLUMNS)


def ingest_places_csv(spark: SparkSession, paths: str | list[str], out_path: str) -> str:
    """Read a place list CSV by header, cast once, write it as Parquet at ``out_path``.

    Names keep accents, curly apostrophes and trailing spaces; an empty field
    is null; populations are parsed like the urban rule parses them.
    """
    raw = _empty_as_null(read_csv_by_header(spark, paths, _as_text(PLACE_COLUMNS), ("place_id", "city")))
    typed = raw.select(
        F.col("place_id").try_cast("bigint").alias("place_id"),
        "city",
        F.col("lat").try_cast("double").alias("lat"),
        F.col("lng").try_cast("double").alias("lng"),
        "admin",
        parse_count("population").alias("population"),
        parse_count("population_proper").alias("population_proper"),
    )
    typed.write.mode("overwrite").parquet(out_path)
    return out_path


def ingest_observations_csv(spark: SparkSession, paths: str | list[str], out_path: str) -> str:
    """Read feed CSV drops by header, cast once, write typed readings as Parquet."""
    raw = _empty_as_null(
        read_csv_by_header(spark, paths, _as_text(OBSERVATION_COLUMNS), ("report_id", "climate_id"))
    )
    normalize_observations(_typed(raw, OBSERVATION_COLUMNS)).write.mode("overwrite").parquet(out_path)
    return out_path
