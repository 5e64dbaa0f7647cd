"""Great-circle geometry on a sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6372.8  # the sphere radius the distance figures are defined on


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between points given in degrees.

    The haversine term is clamped to 1 before ``asin`` so nearly antipodal points cannot
    produce NaN, and a longitude step across ±180 is taken the short way automatically.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).when(a < 0, F.lit(0.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def unit_xyz(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Unit vector on the sphere; free of special cases at the poles and the date line."""
    p, l = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)
