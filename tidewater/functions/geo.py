"""Index geo-point fields: parse ``'lat, lon'`` text, range-check it and render it.

A point is two plain decimals (optional minus, digits, optional fraction)
joined by a comma with optional spaces around it, latitude first. The regex
runs before any numeric cast because ``try_cast`` also accepts forms such as
``'1d'``, ``'NaN'`` and exponents, which an index rejects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.columns import as_column

POINT_REGEX = r"^(-?[0-9]+(?:\.[0-9]+)?) *, *(-?[0-9]+(?:\.[0-9]+)?)\z"
EARTH_RADIUS_KM = 6371.0


def point_lat(text) -> Column:
    """Latitude of a valid point text, else NULL."""
    c = as_column(text)
    lat = _coordinate(c, 1)
    return F.when(point_is_valid(c), lat)


def point_lon(text) -> Column:
    """Longitude of a valid point text, else NULL."""
    c = as_column(text)
    return F.when(point_is_valid(c), _coordinate(c, 2))


def point_is_valid(text) -> Column:
    """True when the text is a well-formed point inside the coordinate ranges.

    NULL text gives NULL, so callers can tell a missing value from a bad one.
    """
    c = as_column(text)
    lat, lon = _coordinate(c, 1), _coordinate(c, 2)
    shaped = c.rlike(POINT_REGEX)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(
        shaped & F.coalesce(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0), F.lit(False))
    )


def point_is_bad(text) -> Column:
    """True for non-NULL text that is not a valid point."""
    c = as_column(text)
    return c.isNotNull() & ~point_is_valid(c)


def render_point(lat, lon) -> Column:
    """``'lat,lon'`` with six decimals each, rounded half away from zero, never in exponent form.

    Going through ``decimal(9,6)`` avoids the ``1.0E-4`` form that a double
    prints for small values.
    """
    la, lo = as_column(lat), as_column(lon)
    return F.when(
        la.isNotNull() & lo.isNotNull(),
        F.concat(la.cast("decimal(9,6)").cast("string"), F.lit(","), lo.cast("decimal(9,6)").cast("string")),
    )


def normalise_point(text) -> Column:
    """The index form of a point text, NULL when missing or invalid."""
    c = as_column(text)
    return render_point(point_lat(c), point_lon(c))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere, from built-in trigonometry."""
    la1, lo1, la2, lo2 = (F.radians(as_column(x)) for x in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _coordinate(c: Column, group: int) -> Column:
    return F.when(c.rlike(POINT_REGEX), F.regexp_extract(c, POINT_REGEX, group).cast("double"))
