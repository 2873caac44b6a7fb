"""Geometry on a spherical Earth. Arguments are column names.

A *point* is a struct of ``x, y, z`` in kilometres from the Earth's centre, and a *box* is a struct
of two points, ``low`` and ``high``. Euclidean distance increases monotonically with great-circle
distance, so a 3D search is exact and needs no special case for the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371
AXES = ("x", "y", "z")


def has_valid_coordinates(latitude: str, longitude: str) -> Column:
    """Check that the coordinates are in range and not (0, 0), the placeholder for unknown. Never returns null."""
    in_range = f"abs({latitude}) <= 90 AND abs({longitude}) <= 180"
    return F.expr(f"({in_range} AND ({latitude} <> 0 OR {longitude} <> 0)) IS TRUE")


def canonical_longitude(latitude: str, longitude: str) -> Column:
    """Normalise the longitude so each location has only one: 0 at the poles, and 180 instead of -180."""
    return F.expr(
        f"CASE WHEN abs({latitude}) = 90 THEN 0 WHEN {longitude} = -180 THEN 180 ELSE {longitude} END"
    )


def great_circle_km(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> Column:
    """Return the haversine distance, which is exactly 0 for equal coordinates."""
    lat_term = f"pow(sin(radians({other_latitude} - {latitude}) / 2), 2)"
    lon_term = f"pow(sin(radians({other_longitude} - {longitude}) / 2), 2)"
    haversine = f"{lat_term} + cos(radians({latitude})) * cos(radians({other_latitude})) * {lon_term}"
    return F.expr(f"{2 * EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1)))")


def chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(distance_km / (2 * EARTH_RADIUS_KM))


def axis_struct_sql(template: str) -> str:
    """Build SQL for an ``x, y, z`` struct by substituting ``{axis}`` in the template for each field."""
    return f"struct({', '.join(f'{template.format(axis=axis)} AS {axis}' for axis in AXES)})"


def _euclidean_norm(template: str) -> Column:
    return F.expr(
        f"sqrt({' + '.join(f'pow({template.format(axis=axis)}, 2)' for axis in AXES)})"
    )


def to_point(latitude: str, longitude: str) -> Column:
    """Convert latitude and longitude to a Cartesian point."""
    xy_radius = f"{EARTH_RADIUS_KM} * cos(radians({latitude}))"
    return F.expr(
        f"struct({xy_radius} * cos(radians({longitude})) AS x, {xy_radius} * sin(radians({longitude})) AS y,"
        f" {EARTH_RADIUS_KM} * sin(radians({latitude})) AS z)"
    )


def bounding_box(point: str) -> Column:
    """Aggregate points into their axis-aligned bounding box."""
    low = axis_struct_sql(f"min({point}.{{axis}})")
    high = axis_struct_sql(f"max({point}.{{axis}})")
    return F.expr(f"struct({low} AS low, {high} AS high)")


def point_distance(point: str, other: str) -> Column:
    """Return the Euclidean distance between two points."""
    return _euclidean_norm(f"{point}.{{axis}} - {other}.{{axis}}")


def distance_to_box(point: str, box: str) -> Column:
    """Return the minimum distance from a point to a bounding box."""
    return _euclidean_norm(
        f"greatest({box}.low.{{axis}} - {point}.{{axis}}, {point}.{{axis}} - {box}.high.{{axis}}, 0)"
    )


def box_distance(box: str, other: str) -> Column:
    """Return the minimum distance between two bounding boxes."""
    return _euclidean_norm(
        f"greatest({box}.low.{{axis}} - {other}.high.{{axis}}, {other}.low.{{axis}} - {box}.high.{{axis}}, 0)"
    )


def z_order(latitude: str, longitude: str) -> Column:
    """Return a Z-order sort key that mostly preserves spatial locality, at a resolution of about two centimetres."""

    def spread_bits(degrees: str) -> str:
        # Parsing binary digits as base 4 interleaves them with zero bits.
        return (
            f"bigint(conv(bin(bigint(({degrees} + 180) / 360 * {2**31 - 1})), 4, 10))"
        )

    return F.expr(f"2 * {spread_bits(latitude)} + {spread_bits(longitude)}")
