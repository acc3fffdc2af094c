"""Distances between positions as Spark column expressions.

Two metrics are used on purpose:

* ``mercator_km`` - planar distance between the two points projected to Web
  Mercator (EPSG:3857).  Track metrics are defined on it; it overstates true
  distance away from the equator and across the antimeridian.
* ``haversine_km`` - great-circle distance on a sphere, used by the display
  track's speed filter and the leg comparison report.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 semi-major axis in metres, the Web Mercator sphere radius.
MERCATOR_RADIUS_M = 6378137.0
# Mean Earth radius in kilometres for great-circle distances.
EARTH_RADIUS_KM = 6371.0
# Knots per km/h.
KNOTS_PER_KMH = 0.539957


def _d(c) -> Column:
    return (c if isinstance(c, Column) else F.col(c)).cast("double")


def mercator_xy(lat, lon) -> tuple[Column, Column]:
    """Web Mercator (x, y) in metres; y is NULL at latitude +-90 where it is undefined."""
    lat_d, lon_d = _d(lat), _d(lon)
    x = F.lit(MERCATOR_RADIUS_M) * F.radians(lon_d)
    y = F.when(
        F.abs(lat_d) < 90.0,
        F.lit(MERCATOR_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat_d) / 2)),
    )
    return x, y


def mercator_km(lat1, lon1, lat2, lon2) -> Column:
    """Planar Web Mercator distance in km between two points (NULL if any input is NULL)."""
    x1, y1 = mercator_xy(lat1, lon1)
    x2, y2 = mercator_xy(lat2, lon2)
    return F.hypot(x2 - x1, y2 - y1) / 1000.0


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(_d(lat1)), F.radians(_d(lat2))
    dlat = p2 - p1
    dlon = F.radians(_d(lon2)) - F.radians(_d(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.least(a, F.lit(1.0))
    return 2 * F.lit(EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def point(lon, lat) -> Column:
    """A WGS84 point as ``struct<lon:double, lat:double>``."""
    return F.struct(_d(lon).alias("lon"), _d(lat).alias("lat"))
