"""Longitude conventions, bounding boxes and the spherical Web Mercator projection."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    atan,
    degrees,
    least,
    lit,
    radians,
    rint,
    signum,
    sinh,
    tan,
    when,
)

from isopleth.functions import ColumnOrName, column
from isopleth.regions import BoundingBox

# Web Mercator: the sphere's radius in metres, and the latitude at which the map becomes square.
EARTH_RADIUS = 6378137.0
MERCATOR_LIMIT = 85.0511287798066

MERCATOR_WORLD = BoundingBox(-MERCATOR_LIMIT, MERCATOR_LIMIT, -180, 180)


def to_signed_longitude(longitude: ColumnOrName) -> Column:
    """Convert a 0..360 longitude to -180..180. Values far out of range remain invalid so they can be detected."""
    longitude = column(longitude)
    return when(longitude >= 180, longitude - 360).otherwise(longitude)


def wrap_longitude(longitude: ColumnOrName) -> Column:
    """Wrap a longitude into [-180, 180) without rounding error."""
    remainder = column(longitude) % 360
    return (
        when(remainder >= 180, remainder - 360)
        .when(remainder < -180, remainder + 360)
        .otherwise(remainder)
    )


def is_valid_latitude(latitude: ColumnOrName) -> Column:
    """Check whether a latitude is within the Web Mercator limits."""
    return column(latitude).between(-MERCATOR_LIMIT, MERCATOR_LIMIT)


def is_valid_longitude(longitude: ColumnOrName) -> Column:
    """Check whether a stored longitude follows the [-180, 180) or [0, 360) convention."""
    longitude = column(longitude)
    return (longitude >= -180) & (longitude < 360)


def has_valid_coordinates(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check whether a stored point's coordinates are valid for projection."""
    return is_valid_latitude(latitude) & is_valid_longitude(longitude)


def in_bbox(
    bbox: BoundingBox,
    latitude: ColumnOrName = "latitude",
    longitude: ColumnOrName = "longitude",
) -> Column:
    """Check whether a point lies in ``bbox``, based on its signed longitude.

    The filter uses ranges on the stored longitude to allow predicate pushdown.
    """
    longitude = column(longitude)
    in_signed_range = longitude.between(bbox.west, bbox.east) & (longitude < 180)
    in_unsigned_range = longitude.between(max(bbox.west + 360, 180), bbox.east + 360)
    return column(latitude).between(bbox.south, bbox.north) & (
        in_signed_range | in_unsigned_range
    )


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to ``low``..``high``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def mercator_x(longitude: ColumnOrName) -> Column:
    """Project a longitude to metres east of the prime meridian."""
    return radians(longitude) * EARTH_RADIUS


def mercator_y(latitude: ColumnOrName) -> Column:
    """Project a latitude to metres north of the equator, clamping it to the Mercator limit."""
    # Spark's asinh loses precision for negative arguments, so use the absolute latitude and restore the sign.
    angle = radians(least(F.abs(latitude), lit(MERCATOR_LIMIT)))
    return signum(latitude) * asinh(tan(angle)) * EARTH_RADIUS


def mercator_x_to_longitude(x: ColumnOrName) -> Column:
    """Invert ``mercator_x`` without wrapping the longitude."""
    return degrees(column(x) / EARTH_RADIUS)


def mercator_y_to_latitude(y: ColumnOrName) -> Column:
    """Invert ``mercator_y``."""
    return degrees(atan(sinh(column(y) / EARTH_RADIUS)))


def round_to_decimetre(metres: ColumnOrName) -> Column:
    """Round to the nearest 0.1, avoiding slow decimal arithmetic."""
    return rint(column(metres) * 10) / 10 + 0.0
