"""Distances and bounding boxes."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
# Flat-earth distance used for pond-station links: 111 km per degree, both axes.
KM_PER_DEGREE = 111.0
# Study box [min_lon, min_lat, max_lon, max_lat].
STUDY_BOX = (-75.56, 38.93, -73.89, 41.36)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def degree_distance_km(lat1, lon1, lat2, lon2) -> Column:
    """111 x Euclidean distance in degrees (ignores the shrinking of longitude)."""
    return F.lit(KM_PER_DEGREE) * F.sqrt(
        F.pow(_c(lat1) - _c(lat2), 2) + F.pow(_c(lon1) - _c(lon2), 2)
    )


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def lon_half_width_deg(lat: Column | str, radius_m: float) -> Column:
    """Longitude half-width of a spherical cap of ``radius_m`` around latitude ``lat``.

    Uses asin(sin(r/R) / cos(lat)); near a pole the cap wraps all longitudes.
    """
    ang = radius_m / EARTH_RADIUS_M
    ratio = F.lit(math.sin(ang)) / F.cos(F.radians(_c(lat)))
    return F.when(ratio < 1.0, F.degrees(F.asin(ratio))).otherwise(F.lit(180.0))


def validate_bbox(bbox) -> tuple[float, float, float, float]:
    """``bbox`` as [min_lon, min_lat, max_lon, max_lat] in numbers; ValueError if it spans no area on the globe."""
    west, south, east, north = map(float, bbox)
    for name, low, high, limit in (("longitude", west, east, 180.0), ("latitude", south, north, 90.0)):
        if not -limit <= low < high <= limit:
            raise ValueError(f"{name} must rise from {low} to {high} within ±{limit:g}")
    return west, south, east, north


def in_bbox(lat: Column | str, lon: Column | str, bbox=STUDY_BOX) -> Column:
    min_lon, min_lat, max_lon, max_lat = validate_bbox(bbox)
    return _c(lat).between(min_lat, max_lat) & _c(lon).between(min_lon, max_lon)
