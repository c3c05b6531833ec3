"""Geospatial helpers for latitude and longitude in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3_958.8


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), which devices send without a GPS fix."""
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def great_circle_miles(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column
) -> Column:
    """Compute the haversine distance between two points, in miles."""

    def haversine(degrees: Column) -> Column:
        return F.sin(F.radians(degrees) / 2) ** 2

    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    half_chord = F.sqrt(
        haversine(lat2 - lat1) + cos_lat_product * haversine(lon2 - lon1)
    )
    return (
        2
        * EARTH_RADIUS_MILES
        * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
