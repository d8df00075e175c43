"""Great-circle geometry as Spark column expressions.

Coordinates are degrees everywhere; they are turned into radians once, inside
the distance expression. Everything here stays inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371 km.

    The haversine term is clamped to 1 before ``asin`` so that rounding can never
    produce NaN for antipodal points; ``when`` keeps NULL inputs NULL (``least``
    would turn them into 1).
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def unit_xyz_km(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Earth-centred Cartesian coordinates in km of a point given in degrees."""
    p, l = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_KM)
    return r * F.cos(p) * F.cos(l), r * F.cos(p) * F.sin(l), r * F.sin(p)
