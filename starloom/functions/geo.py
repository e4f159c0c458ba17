"""Geometry on a spherical Earth. Coordinates are in degrees and distances in meters."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not the (0, 0) sentinel for an unknown location."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude to an Earth-centered ``(x, y, z)`` struct.

    A 3D grid over these points has no discontinuity at the antimeridian or the poles.
    """
    xy_radius = EARTH_RADIUS_M * F.cos(F.radians(latitude))
    return F.struct(
        (xy_radius * F.cos(F.radians(longitude))).alias("x"),
        (xy_radius * F.sin(F.radians(longitude))).alias("y"),
        (EARTH_RADIUS_M * F.sin(F.radians(latitude))).alias("z"),
    )


def grid_cell(point: Column, cell_size: Column | float) -> Column:
    """Return the integer coordinates of the grid cell containing ``point``."""
    return F.struct(*[F.floor(point[axis] / cell_size).alias(axis) for axis in AXES])


def neighboring_grid_cells(
    point: Column, radius: Column | float, cell_size: Column | float
) -> Column:
    """Return an array of all grid cells within ``radius`` of ``point`` along every axis."""
    xs, ys, zs = [
        F.sequence(
            F.floor((point[axis] - radius) / cell_size),
            F.floor((point[axis] + radius) / cell_size),
        )
        for axis in AXES
    ]

    def z_cells(x: Column, y: Column) -> Column:
        return F.transform(
            zs, lambda z: F.struct(x.alias("x"), y.alias("y"), z.alias("z"))
        )

    return F.flatten(
        F.transform(xs, lambda x: F.flatten(F.transform(ys, lambda y: z_cells(x, y))))
    )


def squared_chord(a: Column, b: Column) -> Column:
    """Compute the squared Euclidean distance between two points."""
    return sum((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in AXES)


def chord_m(arc_length_m: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_length_m / (2 * EARTH_RADIUS_M))


def z_order(latitude: Column, longitude: Column) -> Column:
    """Compute the Z-order (Morton) code. Locations with close codes are usually near each other."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing a binary string as base 4 inserts a zero bit between adjacent bits.
        return F.conv(
            F.bin(F.floor((degrees + 180) / 360 * (2**31 - 1))), 4, 10
        ).cast("long")

    return spread_bits(latitude) * 2 + spread_bits(longitude)
