"""Geospatial helpers for points stored as structs of ``lat`` and ``lng`` in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, expr, sqrt

EARTH_RADIUS_KM = 6371

# Two shipments match when both their pickups and their drops are within this distance.
SAME_LOCATION_THRESHOLD_KM = 0.1


def point(lat: str, lng: str) -> Column:
    """Build a point struct from latitude and longitude columns."""
    return expr(f"named_struct('lat', {lat}, 'lng', {lng})")


def distance_km(a: str, b: str) -> Column:
    """Return the great-circle distance between two point columns; null if any coordinate is null."""
    haversine = expr(
        f"pow(sin(radians({b}.lat - {a}.lat) / 2), 2)"
        f" + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lng - {a}.lng) / 2), 2)"
    )
    return asin(sqrt(haversine)) * (2 * EARTH_RADIUS_KM)


def is_same_location(a: str, b: str) -> Column:
    """Return whether two point columns are within 100 m of each other; null if any coordinate is null."""
    return distance_km(a, b) <= SAME_LOCATION_THRESHOLD_KM


def grid_line(coordinate: str) -> Column:
    """Convert a coordinate to integer thousandths of a degree, rounding half away from zero.

    An epsilon of 1e-9 makes ties such as 12.3455 round up even when their double representation is slightly smaller.
    """
    return expr(
        f"try_cast({coordinate} * 1000 + signum({coordinate}) * 0.500000001D AS BIGINT)"
    )
