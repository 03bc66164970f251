"""Geospatial column expressions. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

EARTH_RADIUS_KM = 6371


def is_valid_coordinate(lat: str, lng: str) -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return (F.abs(lat) <= 90) & (F.abs(lng) <= 180)


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance between two points in km, or null if any coordinate is null."""
    lat_a_rad = radians(lat_a)
    lat_b_rad = radians(lat_b)
    lat_term = sin((lat_b_rad - lat_a_rad) / 2) ** 2
    lng_term = sin((radians(lng_b) - radians(lng_a)) / 2) ** 2
    haversine = lat_term + cos(lat_a_rad) * cos(lat_b_rad) * lng_term
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))
