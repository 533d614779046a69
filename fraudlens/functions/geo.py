"""Coordinates in location text and great-circle distance."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
COORDINATE_PATTERN = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*,\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$"


def coordinates(location: Column) -> tuple[Column, Column]:
    """(latitude, longitude) when the text is two decimal numbers in range, else nulls."""
    match = location.rlike(COORDINATE_PATTERN)
    lat = F.regexp_extract(location, COORDINATE_PATTERN, 1).try_cast("double")
    lng = F.regexp_extract(location, COORDINATE_PATTERN, 2).try_cast("double")
    ok = match & lat.between(-90, 90) & lng.between(-180, 180)
    return F.when(ok, lat), F.when(ok, lng)


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    rad = math.pi / 180.0
    dlat = (lat2 - lat1) * rad
    dlng = (lng2 - lng1) * rad
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(lat1 * rad) * F.cos(lat2 * rad) * F.pow(F.sin(dlng / 2), 2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))
