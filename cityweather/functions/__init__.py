"""Column-level building blocks: text parsing, grid cells, distances and statistics."""

from cityweather.functions.parse import (
    parse_count,
    parse_date_text,
    parse_measure,
    strip_ws,
    utc_day,
)
from cityweather.functions.geo import (
    EARTH_RADIUS_KM,
    axis_adjacent_float,
    axis_adjacent_grid,
    grid_cell,
    haversine_km,
    snap_to_grid,
)
from cityweather.functions.stats import (
    approx_lower_median,
    blank_missing,
    celsius_label,
    discrete_quantile,
    exact_mean,
    lower_median,
    pearson_r,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "approx_lower_median",
    "axis_adjacent_float",
    "axis_adjacent_grid",
    "blank_missing",
    "celsius_label",
    "discrete_quantile",
    "exact_mean",
    "grid_cell",
    "haversine_km",
    "lower_median",
    "parse_count",
    "parse_date_text",
    "parse_measure",
    "pearson_r",
    "snap_to_grid",
    "strip_ws",
    "utc_day",
]
