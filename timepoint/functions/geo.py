"""Coordinate and distance expressions using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
CELLS_PER_DEGREE = 100


def has_valid_coordinates(lat: str, lon: str) -> Column:
    """Return whether coordinates are non-null, in range and not (0, 0), which feeds use for an unknown location."""
    in_range = F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)
    return F.coalesce(in_range & ((F.col(lat) != 0) | (F.col(lon) != 0)), F.lit(False))


def distance_m(
    lat: Column | str, lon: Column | str, to_lat: Column | str, to_lon: Column | str
) -> Column:
    """Return the great-circle distance in metres, or null if any coordinate is null."""
    lat_rad = F.radians(lat)
    to_lat_rad = F.radians(to_lat)
    lat_term = F.pow(F.sin((to_lat_rad - lat_rad) / 2), 2)
    lon_term = F.pow(F.sin((F.radians(to_lon) - F.radians(lon)) / 2), 2)
    haversine = lat_term + F.cos(lat_rad) * F.cos(to_lat_rad) * lon_term
    return F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine))) * (
        2 * EARTH_RADIUS_M
    )


def to_cartesian(lat: str, lon: str) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` in metres, avoiding edge cases at the poles and antimeridian."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_M
    return {
        "x": xy_radius * F.cos(lon_rad),
        "y": xy_radius * F.sin(lon_rad),
        "z": F.sin(lat_rad) * EARTH_RADIUS_M,
    }


def grid_cell(lat: str, lon: str) -> dict[str, Column]:
    """Return the ``cell_lat`` and ``cell_lon`` indices of the grid cell containing a point."""
    return {
        "cell_lat": F.floor(F.col(lat) * CELLS_PER_DEGREE).cast("int"),
        "cell_lon": F.floor(F.col(lon) * CELLS_PER_DEGREE).cast("int"),
    }


def cell_centre(cell_col: str) -> Column:
    """Convert a grid cell's row or column index to the latitude or longitude of its centre, in degrees."""
    return (F.col(cell_col) + 0.5) / CELLS_PER_DEGREE
