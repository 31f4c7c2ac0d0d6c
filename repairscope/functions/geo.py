"""Great-circle distance, search boxes and grid cells."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for every distance.
EARTH_RADIUS_M = 6370986.0
# Relative padding of search boxes so rounding never loses a point on the edge.
BOX_PAD = 1e-6
METRES_PER_DEGREE = math.pi * EARTH_RADIUS_M / 180.0


def haversine_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle metres between two points in degrees; null if any is null."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    # Clamp with when, not least(): least(1, NULL) would turn a missing
    # coordinate into half the globe.
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def haversine_py(lat1: float, lng1: float, lat2: float, lng2: float) -> float:
    """The same distance in plain Python, for driver-side parameters."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp = p2 - p1
    dl = math.radians(lng2) - math.radians(lng1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2.0 * EARTH_RADIUS_M * math.asin(math.sqrt(min(a, 1.0)))


def box_half_lat(radius_m: Column) -> Column:
    """Half height in degrees of the box around a circle of ``radius_m``."""
    return F.degrees(radius_m / EARTH_RADIUS_M) * (1.0 + BOX_PAD) + 1e-9


def box_half_lng(lat: Column, radius_m: Column) -> Column:
    """Half width in degrees of the box around a circle; null when the circle
    reaches a pole, meaning every longitude."""
    a = radius_m / EARTH_RADIUS_M
    reaches_pole = F.abs(lat) + F.degrees(a) >= 89.9
    ratio = F.sin(a) / F.cos(F.radians(lat))
    half = F.degrees(F.asin(F.when(ratio < 1.0, ratio).otherwise(F.lit(1.0))))
    return F.when(~reaches_pole & (ratio < 1.0), half * (1.0 + BOX_PAD) + 1e-9)


def box_bounds_py(lat: float, lng: float, radius_m: float):
    """(min_lat, max_lat, min_lng, max_lng) of the search box, with None for an
    unbounded longitude range, computed once on the driver for a literal origin."""
    a = radius_m / EARTH_RADIUS_M
    dlat = math.degrees(a) * (1.0 + BOX_PAD) + 1e-9
    if abs(lat) + math.degrees(a) >= 89.9:
        return lat - dlat, lat + dlat, None, None
    ratio = math.sin(a) / math.cos(math.radians(lat))
    if ratio >= 1.0:
        return lat - dlat, lat + dlat, None, None
    dlng = math.degrees(math.asin(ratio)) * (1.0 + BOX_PAD) + 1e-9
    if lng - dlng < -180.0 or lng + dlng > 180.0:
        return lat - dlat, lat + dlat, None, None
    return lat - dlat, lat + dlat, lng - dlng, lng + dlng


def in_box(lat: Column, lng: Column, bounds) -> Column:
    """Range predicate that Parquet can push down to the scan."""
    min_lat, max_lat, min_lng, max_lng = bounds
    cond = lat.between(min_lat, max_lat)
    if min_lng is not None:
        cond = cond & lng.between(min_lng, max_lng)
    return cond


def cell_index(deg: Column, cell_deg: float) -> Column:
    """Grid row or column of a coordinate."""
    return F.floor(deg / F.lit(cell_deg)).cast("long")
