"""Column expressions for spherical geometry.

Positions are represented as unit vectors, so the antimeridian and the poles need no special cases.
Chord distance increases monotonically with great-circle distance and is cheaper to compute.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from toposift.functions.values import ColumnOrName, as_column, null_as_false

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")

# Distances are rounded to whole metres, so chords that differ by up to this much may still tie.
CHORD_TIE_TOLERANCE = 1.001 / EARTH_RADIUS_M


def is_in_range(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    return null_as_false((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180))


def has_valid_position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return whether the coordinates are in range and not the (0, 0) placeholder. Never null."""
    is_not_origin = (as_column(latitude) != 0) | (as_column(longitude) != 0)
    return is_in_range(latitude, longitude) & is_not_origin


def wrap_longitude(longitude: ColumnOrName = "longitude") -> Column:
    """Normalize longitude 180 to -180, so the antimeridian has a single representation."""
    longitude = as_column(longitude)
    return F.when(longitude == 180, -180.0).otherwise(longitude)


def axis_columns(prefix: str) -> list[str]:
    """Return the x, y and z column names for the given prefix."""
    return [prefix + axis for axis in AXES]


def unit_vector(
    prefix: str = "",
    latitude: ColumnOrName = "latitude",
    longitude: ColumnOrName = "longitude",
) -> list[Column]:
    """Convert a position to x, y and z columns, with axes through 0°N 0°E, 0°N 90°E and the north pole."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    components = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return [
        component.alias(name)
        for component, name in zip(components, axis_columns(prefix))
    ]


def vector_length(components: Sequence[str]) -> Column:
    """Return the Euclidean norm of a vector given as column names or SQL expressions."""
    return F.sqrt(
        F.expr(" + ".join(f"({component}) * ({component})" for component in components))
    )


def chord_distance(left_prefix: str, right_prefix: str) -> Column:
    """Return the Euclidean distance between the vectors with the given column prefixes."""
    return vector_length(
        [f"{left_prefix}{axis} - {right_prefix}{axis}" for axis in AXES]
    )


def box_distance(left_box: tuple[str, str], right_box: tuple[str, str]) -> Column:
    """Return the minimum distance between two boxes, each given as (low, high) column prefixes."""
    (left_low, left_high), (right_low, right_high) = left_box, right_box
    return vector_length(
        [
            f"greatest({left_low}{a} - {right_high}{a}, {right_low}{a} - {left_high}{a}, 0)"
            for a in AXES
        ]
    )


def chord_to_metres(chord_length: ColumnOrName) -> Column:
    """Convert a chord length to great-circle distance, rounded to whole metres."""
    half_chord = as_column(chord_length) / 2
    half_angle = F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    return F.floor(half_angle * (2 * EARTH_RADIUS_M) + 0.5)


def metres_to_chord(metres: float) -> float:
    return 2 * math.sin(min(metres / EARTH_RADIUS_M, math.pi) / 2)


def z_order(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return the Z-order (Morton) code, a sort key that keeps most nearby positions together."""

    def spread_bits(degrees: ColumnOrName) -> Column:
        # Parsing the binary digits as base 4 leaves every other bit free for interleaving.
        quantized = F.floor((as_column(degrees) + 180) * (2**30 / 360))
        return F.conv(F.bin(quantized), 4, 10).cast("bigint")

    return spread_bits(latitude) * 2 + spread_bits(longitude)
