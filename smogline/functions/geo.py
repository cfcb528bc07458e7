"""Geospatial functions using a spherical Earth model."""

import math

from pyspark.sql import Row

from smogline.functions.expressions import number

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Exceeds the floating-point error in a distance between unit vectors.
ROUNDING_MARGIN = 1e-12


def in_range(lat: str = "lat", lon: str = "lon") -> str:
    """Check that latitude and longitude are in range. Evaluates to null if either is null, and false for NaN."""
    return f"({lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180)"


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Compute the great-circle distance between two points using the haversine formula."""
    lat_term = f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
    lon_term = f"cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    return f"({2 * EARTH_RADIUS_KM}D * asin(least(1D, sqrt({lat_term} + {lon_term}))))"


def unit_vector(lat: str = "lat", lon: str = "lon") -> dict[str, str]:
    """Convert a point to x, y and z on the unit sphere, avoiding special cases at the poles and the antimeridian."""
    return {
        "x": f"cos(radians({lat})) * cos(radians({lon}))",
        "y": f"cos(radians({lat})) * sin(radians({lon}))",
        "z": f"sin(radians({lat}))",
    }


def chord_length(km: float) -> float:
    """Convert a great-circle distance of `km` to the corresponding chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def is_within_distance(prefix_a: str, prefix_b: str, km: float) -> str:
    """Check whether two points are at most `km` apart, given the prefixes of their lat, lon, x, y and z columns.

    Compares unit vectors to avoid trigonometry, falling back to haversine where rounding could affect the result.
    """
    squared_chord = " + ".join(
        f"({prefix_a}{axis} - {prefix_b}{axis}) * ({prefix_a}{axis} - {prefix_b}{axis})"
        for axis in AXES
    )
    return f"""CASE WHEN {squared_chord} > {number((chord_length(km) + ROUNDING_MARGIN) ** 2)} THEN false
        WHEN {squared_chord} < {number((chord_length(km) - ROUNDING_MARGIN) ** 2)} THEN true
        ELSE {distance_km(f"{prefix_a}lat", f"{prefix_a}lon", f"{prefix_b}lat", f"{prefix_b}lon")} <= {number(km)} END"""


def km_between(a: Row, b: Row) -> float:
    """Compute `distance_km` in Python for two collected rows with `lat` and `lon` fields."""
    lat_term = math.sin(math.radians(b.lat - a.lat) / 2) ** 2
    lon_term = math.sin(math.radians(b.lon - a.lon) / 2) ** 2
    cos_lat_product = math.cos(math.radians(a.lat)) * math.cos(math.radians(b.lat))
    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(min(1.0, math.sqrt(lat_term + cos_lat_product * lon_term)))
    )
