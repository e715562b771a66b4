"""Coordinate and distance expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_M = 6_371_000.0

_DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"


def coordinate(text: Column) -> Column:
    """Parse a plain decimal string as a double. Return null for anything else, such as exponents, spaces or ``NaN``."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), the source's sentinel for unknown. Never null."""
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return coalesce(in_range & ((latitude != 0) | (longitude != 0)), lit(False))


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres, which is exactly 0 for identical coordinates."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def to_cartesian_m(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z in metres, avoiding discontinuities at the poles and antimeridian."""
    xy_radius = EARTH_RADIUS_M * cos(radians(latitude))
    return {
        "x": xy_radius * cos(radians(longitude)),
        "y": xy_radius * sin(radians(longitude)),
        "z": EARTH_RADIUS_M * sin(radians(latitude)),
    }
