"""Grid cells, adjacency tests and great-circle distance."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# mean Earth radius used for great-circle distances, km
EARTH_RADIUS_KM = 6371.0
# km per degree of arc on that sphere
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_position(lat: Column | str, lng: Column | str) -> Column:
    """Both coordinates are given as numbers: not null, NaN, infinite or too large to have a cell."""
    lat, lng = _col(lat), _col(lng)
    return lat.isNotNull() & lng.isNotNull() & (F.abs(lat) < 1e8) & (F.abs(lng) < 1e8)


def snap_to_grid(c: Column | str) -> Column:
    """Round a coordinate to one decimal, ties away from zero.

    Spark rounds a double through its shortest decimal text, so 49.25 gives
    49.3 and 45.0499996 gives 45.0 (no double rounding).
    """
    return F.round(_col(c), 1)


def grid_cell(c: Column | str) -> Column:
    """The 0.1-degree cell of a coordinate: ten times its snapped value, as int."""
    return F.round(snap_to_grid(c) * 10).cast("int")


def axis_adjacent_grid(cell_a: Column | str, cell_b: Column | str) -> Column:
    """Two cells on one axis are the same or neighbours."""
    return F.abs(_col(cell_a) - _col(cell_b)) <= 1


def axis_adjacent_float(a: Column | str, b: Column | str) -> Column:
    """The floating-point adjacency test on snapped coordinates.

    True when a = b, or b + 0.1 = a, or a + 0.1 = b, compared exactly in IEEE
    double arithmetic, so 43.7 and 43.8 are not neighbours.
    """
    a, b = _col(a), _col(b)
    return (a == b) | ((b + F.lit(0.1)) == a) | ((a + F.lit(0.1)) == b)


def haversine_km(
    lat1: Column | str,
    lng1: Column | str,
    lat2: Column | str,
    lng2: Column | str,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance between two positions in degrees, in km."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lng2)) - F.radians(_col(lng1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))
