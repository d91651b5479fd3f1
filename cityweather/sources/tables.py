"""Typed readers of the four raw tables.

Columns are bound by name and cast once on the way in, so a table whose
columns come in another order, or carry extra ones, reads the same. Only the
columns a query uses reach the scan (Catalyst prunes the rest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# name and type of every column of the place list
PLACE_COLUMNS = {
    "place_id": "bigint",
    "city": "string",
    "lat": "double",
    "lng": "double",
    "country": "string",
    "iso2": "string",
    "admin": "string",
    "capital": "string",
    "population": "string",
    "population_proper": "string",
}

# name and type of every column of the station feed; measures stay text
OBSERVATION_COLUMNS = {
    "report_id": "bigint",
    "climate_id": "string",
    "station_name": "string",
    "province_code": "string",
    "lng": "double",
    "lat": "double",
    "local_date": "string",
    "mean_temperature": "string",
    "mean_temperature_flag": "string",
    "min_temperature": "string",
    "max_temperature": "string",
    "total_snow": "string",
    "total_precipitation": "string",
    "snow_on_ground": "string",
    "rel_humidity": "string",
    "wind_speed": "string",
    "speed_max_gust": "string",
    "observed_at": "timestamp",
    "ingested_at": "timestamp",
    "revision": "int",
}

PROVINCE_COLUMNS = {
    "province_code": "string",
    "province_name": "string",
    "country": "string",
    "utc_offset_hours": "double",
}

REQUEST_COLUMNS = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "route": "string",
    "city_text": "string",
    "date_text": "string",
    "client_id": "bigint",
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def bind_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select ``columns`` by name and cast each to its declared type."""
    return df.select([F.col(f"`{n}`").cast(t).alias(n) for n, t in columns.items()])


def read_places(spark: SparkSession, base_dir: str) -> DataFrame:
    return bind_columns(read_table(spark, base_dir, "places"), PLACE_COLUMNS)


def read_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return bind_columns(read_table(spark, base_dir, "observations"), OBSERVATION_COLUMNS)


def read_provinces(spark: SparkSession, base_dir: str) -> DataFrame:
    return bind_columns(read_table(spark, base_dir, "provinces"), PROVINCE_COLUMNS)


def read_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return bind_columns(read_table(spark, base_dir, "stat_requests"), REQUEST_COLUMNS)
