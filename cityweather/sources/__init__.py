"""Readers of the raw tables and CSV drops, and sinks for the published results."""

from cityweather.sources.tables import (
    OBSERVATION_COLUMNS,
    PLACE_COLUMNS,
    read_observations,
    read_places,
    read_provinces,
    read_requests,
    read_table,
)

__all__ = [
    "OBSERVATION_COLUMNS",
    "PLACE_COLUMNS",
    "read_observations",
    "read_places",
    "read_provinces",
    "read_requests",
    "read_table",
]
