"""Great-circle and planar distances as Column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _clamp01(c: Column) -> Column:
    # Keeps a null a null: greatest/least would turn it into a bound.
    return F.when(c < 0.0, F.lit(0.0)).when(c > 1.0, F.lit(1.0)).otherwise(c)


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in km, radius 6371, atan2 form, inner term clamped to [0, 1]."""
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dphi / 2.0), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2.0), 2)
    a = _clamp01(a)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def segment_distance_deg(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Planar distance from point p to segment ab, treating degrees as plane coordinates.

    The projection parameter is clamped to [0, 1]; a zero-length segment is its point.
    """
    dx = bx - ax
    dy = by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 == 0.0, F.lit(0.0)).otherwise(_clamp01(((px - ax) * dx + (py - ay) * dy) / len2))
    qx = ax + t * dx
    qy = ay + t * dy
    return F.hypot(px - qx, py - qy)
