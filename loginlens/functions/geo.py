"""Geospatial column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def nan_to_null(coordinate: Column) -> Column:
    """Replace NaN with null so that missing coordinates have a single representation."""
    return F.when(~F.isnan(coordinate), coordinate)


def great_circle_km(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the haversine distance between two points in degrees, or null if either is missing."""
    hav_angle = _haversine(to_lat - from_lat) + (
        F.cos(F.radians(from_lat))
        * F.cos(F.radians(to_lat))
        * _haversine(to_lon - from_lon)
    )
    # Clamp to 1, since rounding error can push the value just above it for antipodal points.
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(hav_angle, F.lit(1.0))))
    return F.when(
        nan_to_null(from_lat + from_lon + to_lat + to_lon).isNotNull(), distance
    )


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)
