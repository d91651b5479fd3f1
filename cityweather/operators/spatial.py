"""Matching station readings to places.

The adjacency rule (same or neighbouring 0.1-degree cell on both axes) has no
equality key, and a theta join on it plans as a nested loop over places times
readings. Instead every place is expanded to the 3 x 3 block of cells around
its own, and readings join that table on (cell_lat, cell_lng). A reading lies in
exactly one cell, so each (place, reading) pair arises once and no distinct is
needed. Only the place side is expanded; readings, the side that grows, are
never copied.

The expanded place table is broadcast only after its row count is checked
against a bound; above it the join is a shuffle join on the cell key, where
adaptive execution splits a hot cell (a busy station) across tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityweather.functions.geo import (
    KM_PER_DEGREE,
    axis_adjacent_float,
    grid_cell,
    has_position,
    haversine_km,
    snap_to_grid,
)

# largest number of rows a place-side table may have to be broadcast
BROADCAST_MAX_ROWS = 2_000_000



def _neighbours():
    """The nine (dy, dx) cell offsets of a 3 x 3 block."""
    return F.array(
        *[
            F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
            for dy in (-1, 0, 1)
            for dx in (-1, 0, 1)
        ]
    )


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check counts the rows of the (place-side) table, which the join reads
    anyway; a larger table is left to the planner, which then shuffles both
    sides on the join key.
    """
    if max_rows <= 0:
        return df
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def join_on_cells(
    readings: DataFrame,
    cells: DataFrame,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    salt_buckets: int = 0,
) -> DataFrame:
    """Join located readings to a place-side cell table on (cell_lat, cell_lng).

    A place side within ``broadcast_max_rows`` rows is broadcast. Otherwise
    both sides shuffle on the cell; with ``salt_buckets`` > 1 a hot cell (one
    busy station can hold a third of all readings) is split: each reading gets
    a deterministic salt from a hash of its columns and every place-side row is
    repeated once per salt value, so the cell's readings spread over that many
    tasks. Without salting, adaptive execution's skew-join handling splits it.
    """
    keys = ["cell_lat", "cell_lng"]
    if broadcast_max_rows > 0 and cells.count() <= broadcast_max_rows:
        return readings.join(F.broadcast(cells), keys)
    if salt_buckets > 1:
        salted = readings.withColumn(
            "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in readings.columns]), F.lit(salt_buckets))
        )
        spread = cells.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salt_buckets - 1).cast("bigint"))))
        return salted.join(spread, keys + ["_salt"]).drop("_salt")
    return readings.join(cells, keys)


def with_cell(readings: DataFrame, lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """Readings with a position, each with its own cell."""
    return readings.where(has_position(lat, lng)).withColumns(
        {"cell_lat": grid_cell(lat), "cell_lng": grid_cell(lng)}
    )


def neighbour_cells(places: DataFrame, lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """Each positioned place once per cell of the 3 x 3 block around its own cell.

    Keeps every place column and adds cell_lat, cell_lng.
    """
    keep = [c for c in places.columns]
    return (
        places.where(has_position(lat, lng))
        .select(*keep, grid_cell(lat).alias("_cy"), grid_cell(lng).alias("_cx"), F.explode(_neighbours()).alias("_o"))
        .select(
            *keep,
            (F.col("_cy") + F.col("_o.dy")).alias("cell_lat"),
            (F.col("_cx") + F.col("_o.dx")).alias("cell_lng"),
        )
    )


def match_places(
    places: DataFrame,
    readings: DataFrame,
    mode: str = "grid",
    place_columns: tuple[str, ...] = ("place_id", "city"),
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    salt_buckets: int = 0,
) -> DataFrame:
    """Pair each place with every reading on its own or a neighbouring cell.

    ``places`` has place columns plus ``latitude`` and ``longitude``;
    ``readings`` has ``latitude`` and ``longitude`` and any reading columns.
    ``mode='grid'`` compares integer cells (the stated rule); ``mode='float'``
    also requires the floating-point test on snapped coordinates per axis;
    ``mode='flagged'`` keeps every grid pair and adds the boolean column
    ``float_match`` (float pairs are a subset of grid pairs).
    Output: the place columns followed by every reading column.
    """
    if mode not in ("grid", "float", "flagged"):
        raise ValueError(f"unknown match mode {mode!r}")
    side = places.select(
        *place_columns,
        F.col("latitude").alias("_place_lat"),
        F.col("longitude").alias("_place_lng"),
    )
    cells = neighbour_cells(side, "_place_lat", "_place_lng")
    if mode == "grid":
        cells = cells.drop("_place_lat", "_place_lng")
    pairs = join_on_cells(with_cell(readings), cells, broadcast_max_rows, salt_buckets)
    float_test = axis_adjacent_float(snap_to_grid("_place_lat"), snap_to_grid("latitude")) & axis_adjacent_float(
        snap_to_grid("_place_lng"), snap_to_grid("longitude")
    )
    if mode == "float":
        pairs = pairs.where(float_test)
    if mode == "flagged":
        return pairs.select(*place_columns, *readings.columns, float_test.alias("float_match"))
    return pairs.select(*place_columns, *readings.columns)


def area_cells(places: DataFrame, area_columns: list[str]) -> DataFrame:
    """Distinct (cell, area) rows: the cells whose readings belong to each area.

    A reading belongs to an area when it matches at least one place in it, so
    joining readings to this table counts every reading exactly once per area,
    without needing a row identity. The table is built from places only and
    stays small.
    """
    cells = neighbour_cells(places.select(*area_columns, "latitude", "longitude"))
    return cells.select("cell_lat", "cell_lng", *area_columns).distinct()


def readings_by_area(
    places: DataFrame,
    readings: DataFrame,
    area_columns: list[str],
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    salt_buckets: int = 0,
) -> DataFrame:
    """Each reading once per area (set of ``area_columns`` values) it falls in.

    Output: the area columns followed by every reading column.
    """
    cells = area_cells(places, area_columns)
    return join_on_cells(with_cell(readings), cells, broadcast_max_rows, salt_buckets).select(
        *area_columns, *readings.columns
    )


def radius_cells_deg(km: float) -> float:
    """Angular radius in degrees of a circle of ``km`` on the Earth sphere."""
    return km / KM_PER_DEGREE


def match_within_radius(
    places: DataFrame,
    readings: DataFrame,
    km: float = 11.0,
    place_columns: tuple[str, ...] = ("place_id", "city"),
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Pair each place with every reading within ``km`` great-circle kilometres.

    Candidates come from an equi-join on a grid whose cells are as tall as the
    radius. A place covers the latitude bands its circle touches and, in
    longitude, the widest extent of its circle (asin(sin d / cos lat)), wrapped
    at +-180; a circle over a pole covers every longitude cell. The exact
    haversine distance then filters the candidates. Output: place columns,
    every reading column and distance_km.
    """
    delta = radius_cells_deg(km)
    # cells at least as wide as the radius that divide 360 degrees exactly,
    # so that wrapping a longitude cell index modulo n_lng is exact
    n_lng = max(1, int(math.floor(360.0 / max(delta, 1e-6))))
    size = 360.0 / n_lng
    d_rad = math.radians(delta)

    lat, lng = F.col("_place_lat"), F.col("_place_lng")
    # widest longitude half-extent of the circle, degrees; 180 covers everything
    cos_lat = F.cos(F.radians(lat))
    over_pole = (F.abs(lat) + F.lit(delta)) >= 90.0
    half = F.when(over_pole, F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(d_rad)) / cos_lat))) + F.lit(1e-9)
    )
    lat_lo = F.floor((lat + 90.0 - delta) / size)
    lat_hi = F.floor((lat + 90.0 + delta) / size)
    lng_lo = F.floor((lng + 180.0 - half) / size)
    lng_hi = F.floor((lng + 180.0 + half) / size)
    full = (lng_hi - lng_lo + 1) >= n_lng
    lng_cells = F.when(full, F.sequence(F.lit(0).cast("bigint"), F.lit(n_lng - 1).cast("bigint"))).otherwise(
        F.transform(F.sequence(lng_lo.cast("bigint"), lng_hi.cast("bigint")), lambda k: F.pmod(k, F.lit(n_lng)))
    )
    side = places.select(
        *place_columns,
        F.col("latitude").alias("_place_lat"),
        F.col("longitude").alias("_place_lng"),
    ).where(has_position(lat, lng))
    cells = (
        side.withColumn("band", F.explode(F.sequence(lat_lo.cast("bigint"), lat_hi.cast("bigint"))))
        .withColumn("slot", F.explode(F.array_distinct(lng_cells)))
    )
    cells = bounded_broadcast(cells, broadcast_max_rows)
    located = readings.where(has_position("latitude", "longitude")).withColumns(
        {
            "band": F.floor((F.col("latitude") + 90.0) / size).cast("bigint"),
            "slot": F.pmod(F.floor((F.col("longitude") + 180.0) / size).cast("bigint"), F.lit(n_lng)),
        }
    )
    dist = haversine_km("_place_lat", "_place_lng", "latitude", "longitude")
    return (
        located.join(cells, ["band", "slot"])
        .withColumn("distance_km", dist)
        .where(F.col("distance_km") <= km)
        .select(*place_columns, *readings.columns, "distance_km")
    )
