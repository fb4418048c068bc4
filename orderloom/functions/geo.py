"""Geospatial helpers for a spherical Earth. Coordinate arguments name columns in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import atan2, expr, greatest, lit, sqrt

EARTH_RADIUS_KM = 6371.0


def unit_vector(lat: str, lng: str) -> dict[str, Column]:
    """Convert to x, y and z on the unit sphere, avoiding edge cases at the poles and date line."""
    return {
        "x": expr(f"cos(radians({lat})) * cos(radians({lng}))"),
        "y": expr(f"cos(radians({lat})) * sin(radians({lng}))"),
        "z": expr(f"sin(radians({lat}))"),
    }


def squared_chord_to_km(squared_chord: Column) -> Column:
    """Convert a squared chord length on the unit sphere to a great-circle distance in km."""
    cosine = sqrt(greatest(4 - squared_chord, lit(0.0)))
    return atan2(sqrt(squared_chord), cosine) * (2 * EARTH_RADIUS_KM)


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance in km, or null if any coordinate is null."""
    lat_term = f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
    lng_term = f"pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    haversine = (
        f"{lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lng_term}"
    )
    return squared_chord_to_km(expr(f"4 * ({haversine})"))
