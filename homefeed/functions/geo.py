"""Geometry on a spherical Earth. Angles are in degrees and distances in metres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def haversine_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance between two points."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    clamped = F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(clamped))


def to_cartesian_m(
    latitude: Column | str, longitude: Column | str
) -> dict[str, Column]:
    """Convert a point to non-negative ``x``, ``y`` and ``z`` within the Earth's bounding cube.

    Two points never differ on any axis by more than their great-circle distance. Unlike latitude
    and longitude, these coordinates need no special handling at the poles or the antimeridian.
    """
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    unit_vector = {
        "x": F.cos(lat) * F.cos(lon),
        "y": F.cos(lat) * F.sin(lon),
        "z": F.sin(lat),
    }
    return {axis: EARTH_RADIUS_M * (1 + value) for axis, value in unit_vector.items()}
