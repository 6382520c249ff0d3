"""Coordinate parsing and hexagonal binning as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
LAT_LON_PATTERN = rf"^\s*({_NUMBER})\s*,\s*({_NUMBER})\s*$"


def parse_lat_lon(text: Column) -> Column:
    """struct<latitude, longitude> from '"lat,lon"' text, or null.

    Both numbers must parse and lie in range; they are kept or dropped as a pair.
    """
    lat = F.regexp_extract(text, LAT_LON_PATTERN, 1)
    lon = F.regexp_extract(text, LAT_LON_PATTERN, 2)
    lat_d = lat.try_cast("double")
    lon_d = lon.try_cast("double")
    ok = (text.rlike(LAT_LON_PATTERN) & lat_d.between(-90.0, 90.0) & lon_d.between(-180.0, 180.0))
    return F.when(ok, F.struct(lat_d.alias("latitude"), lon_d.alias("longitude")))


EARTH_RADIUS_KM = 6371.0


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance on a sphere between two structs of latitude and longitude in degrees (haversine formula)."""
    half_sine = lambda name: F.pow(F.sin(F.radians(b[name] - a[name]) / 2), 2)
    h = half_sine("latitude") + F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"])) * half_sine("longitude")
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


# Local tangent-plane origin and metres per degree used by the hexagon grid.
ORIGIN_LAT, ORIGIN_LON = 19.4, -99.1
METRES_PER_DEG_LON = 111320.0
METRES_PER_DEG_LAT = 110574.0


def local_xy(lat: Column, lon: Column) -> tuple[Column, Column]:
    x = (lon - F.lit(ORIGIN_LON)) * F.lit(METRES_PER_DEG_LON * math.cos(math.radians(ORIGIN_LAT)))
    y = (lat - F.lit(ORIGIN_LAT)) * F.lit(METRES_PER_DEG_LAT)
    return x, y


def hex_axial(x: Column, y: Column, radius: float) -> tuple[Column, Column]:
    """Pointy-top axial hexagon (q, r) of local coordinates, with cube rounding."""
    q = (F.lit(math.sqrt(3.0) / 3.0) * x - y / 3.0) / radius
    r = (F.lit(2.0 / 3.0) * y) / radius
    s = -q - r
    rq, rr, rs = F.round(q), F.round(r), F.round(s)
    dq, dr, ds = F.abs(rq - q), F.abs(rr - r), F.abs(rs - s)
    fix_q = (dq > dr) & (dq > ds)
    fix_r = ~fix_q & (dr > ds)
    hq = F.when(fix_q, -rr - rs).otherwise(rq)
    hr = F.when(fix_r, -rq - rs).otherwise(rr)
    return hq.cast("long"), hr.cast("long")
