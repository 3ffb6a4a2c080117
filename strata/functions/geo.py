"""Geospatial helpers for coordinate parsing, validation and distances."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.typed import as_double

EARTH_RADIUS_METERS = 6_371_000.0
MAX_LATITUDE = 90
MAX_LONGITUDE = 180


def parse_coordinate(
    text: Column | str, limit: float, out_of_range: float | None = 0.0
) -> Column:
    """Parse degrees with a decimal point or comma; values outside ``[-limit, limit]`` become ``out_of_range``."""
    degrees = as_double(F.replace(text, F.lit(","), F.lit(".")))
    return F.when(
        (degrees < -limit) | (degrees > limit), F.lit(out_of_range)
    ).otherwise(degrees)


def is_valid_position(lat: Column | str, lon: Column | str) -> Column:
    """Return true if both coordinates are in range; never true if either is null."""
    return (F.abs(lat) <= MAX_LATITUDE) & (F.abs(lon) <= MAX_LONGITUDE)


def has_gps_fix(lat: Column | str, lon: Column | str) -> Column:
    """Return true for a valid position other than (0, 0), which trackers report when they have no GPS fix."""
    return is_valid_position(lat, lon) & (F.abs(lat) + F.abs(lon) > 0)


def great_circle_meters(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column
) -> Column:
    """Return the haversine distance in meters between two positions given in degrees; null if any input is null."""
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    haversine = F.pow(sin_half_dlat, 2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * F.pow(sin_half_dlon, 2)
    # For antipodal points, floating-point error can push the value just above 1, where asin returns NaN.
    return (
        2 * EARTH_RADIUS_METERS * F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2))
    )
