"""Point parsing and great-circle distance as Spark column expressions.

Locations arrive as WKT text ``POINT(lon lat)``. Anything that is not exactly
that form with plain decimal numbers, or that lies outside the valid
longitude/latitude ranges, parses to NULL, so every distance derived from it is
NULL too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius in metres used for all distances.
EARTH_RADIUS_M = 6371008.8
# Miles per metre used by the nearest-supplier family of jobs.
MILES_PER_METRE = 0.000621371
# Metres per mile used by the hub-distance family of jobs.
METRES_PER_MILE = 1609

# WKT point with two plain decimal numbers separated by one space.
POINT_PATTERN = r"^POINT\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$"


def _number(wkt: Column, group: int) -> Column:
    text = F.regexp_extract(wkt, POINT_PATTERN, group)
    return F.when(text != "", text.try_cast("double"))


def point_valid(lon: Column, lat: Column) -> Column:
    """True when both coordinates are present and inside their ranges."""
    return (
        lon.isNotNull() & lat.isNotNull()
        & lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)
    )


def parse_point(wkt: Column) -> tuple[Column, Column]:
    """Return ``(lon, lat)`` columns; both NULL unless the point is valid."""
    lon, lat = _number(wkt, 1), _number(wkt, 2)
    ok = point_valid(lon, lat)
    return F.when(ok, lon), F.when(ok, lat)


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column,
                radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres; NULL when any coordinate is NULL.

    The haversine term is clamped with ``when`` rather than ``least`` because
    ``least(1, NULL)`` is 1 and would turn a missing point into half the globe.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    h = (
        F.pow(F.sin((p2 - p1) / 2), 2)
        + F.cos(p1) * F.cos(p2) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    )
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(h))


def miles_2dp(metres: Column, precision: int = 6) -> Column:
    """Metres to miles (x 0.000621371), rounded half-up to hundredths.

    The result is ``decimal(precision, 2)``; a value that does not fit raises an
    error instead of silently becoming NULL, whatever the session's ANSI mode.
    """
    miles = F.round(metres * F.lit(MILES_PER_METRE), 2)
    limit = 10 ** (precision - 2)
    return F.when(
        miles >= limit,
        F.raise_error(F.concat(F.lit(f"distance of {limit} miles or more: "), miles.cast("string"))),
    ).otherwise(miles).cast(f"decimal({precision},2)")


def whole_miles(metres: Column) -> Column:
    """Metres / 1609, rounded half away from zero to a whole number."""
    return F.round(metres / F.lit(float(METRES_PER_MILE)), 0).cast("long")

