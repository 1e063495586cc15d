"""Coordinates, grid cells and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    regexp_extract,
    sin,
    when,
)

EARTH_RADIUS_KM = 6371.0


def _parse_signed_degrees(
    column: str, max_degrees: int, positive_suffix: str, negative_suffix: str
) -> Column:
    degrees = regexp_extract(
        column, rf"\A(\d+(?:\.\d+)?)[{positive_suffix}{negative_suffix}]\z", 1
    ).try_cast("double")
    signed_degrees = when(
        col(column).endswith(negative_suffix), 0.0 - degrees
    ).otherwise(degrees)
    return when(degrees <= max_degrees, signed_degrees)


def parse_coordinates() -> dict[str, Column]:
    """Parse strings such as ``48.76N`` into ``lat`` and ``lon`` in signed degrees; null if malformed or out of range."""
    return {
        "lat": _parse_signed_degrees("latitude", 90, "N", "S"),
        "lon": _parse_signed_degrees("longitude", 180, "E", "W"),
    }


def grid_cell(grid_degrees: int) -> dict[str, Column]:
    """Return ``cell_lat`` and ``cell_lon``, the south-west corner of the grid cell containing ``lat`` and ``lon``.

    The north pole is assigned to the northernmost row of cells, and longitude 180 wraps to -180.
    """
    if grid_degrees <= 0 or 90 % grid_degrees:
        raise ValueError(f"a cell size must divide 90 degrees, got {grid_degrees}")
    lat, lon = (
        (floor(col(name) / grid_degrees) * grid_degrees).cast("int")
        for name in ("lat", "lon")
    )
    return {
        "cell_lat": when(col("lat") == 90, 90 - grid_degrees).otherwise(lat),
        "cell_lon": when(col("lon") == 180, -180).otherwise(lon),
    }


def unit_vector(lat: Column, lon: Column) -> Column:
    """Convert a point to ``[x, y, z]`` on the unit sphere, where the poles and antimeridian need no special handling.

    Equivalent coordinates for the same location produce the same vector.
    """
    lat_rad = radians(lat)
    lon_rad = radians(
        when(F.abs(lat) == 90, 0.0).when(lon == 180, -180.0).otherwise(lon)
    )
    return array(cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad))


def km_to_chord(distance_km: float) -> float:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return 2 * math.sin(distance_km / (2 * EARTH_RADIUS_KM))


def chord_to_km(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance in kilometres; the inverse of :func:`km_to_chord`."""
    return 2 * EARTH_RADIUS_KM * asin(least(chord / 2, lit(1.0)))
