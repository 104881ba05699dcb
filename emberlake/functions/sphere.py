"""Great-circle geometry using 3D Cartesian coordinates and chord distances.

Points are converted to Earth-centred (x, y, z) coordinates in kilometres. Chord length increases
monotonically with great-circle distance, so searches compare squared chords and use a cubic grid
index. This avoids per-pair trigonometry and special cases at the poles or the antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    expr,
    radians,
    sin,
    sqrt,
    when,
    xxhash64,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def position() -> dict[str, Column]:
    """Return Cartesian ``x``, ``y`` and ``z`` columns computed from ``latitude`` and ``longitude``."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    return {
        "x": EARTH_RADIUS_KM * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_KM * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def arc_km(squared_chord: Column | str) -> Column:
    """Convert a squared chord length to a great-circle distance."""
    sine = sqrt(squared_chord) / (2 * EARTH_RADIUS_KM)
    return 2 * EARTH_RADIUS_KM * asin(when(sine > 1, 1.0).otherwise(sine))


def alias_position(prefix: str) -> list[Column]:
    """Alias the position columns with ``prefix`` to avoid ambiguous names in a join."""
    return [col(axis).alias(prefix + axis) for axis in AXES]


def squared_chord_to(prefix: str) -> Column:
    """Return the squared distance between the position columns and their prefixed counterparts."""
    return expr(" + ".join(f"({a} - {prefix}{a}) * ({a} - {prefix}{a})" for a in AXES))


def bounding_box_aggregates() -> list[Column]:
    """Return aggregate expressions for a group's bounding box and a representative point (``member_*``)."""
    return [
        agg_func(axis).alias(f"{prefix}_{axis}")
        for prefix, agg_func in (("min", F.min), ("max", F.max), ("member", F.first))
        for axis in AXES
    ]


def squared_chord_to_box() -> Column:
    """Return the squared distance from the position to the box from :func:`bounding_box_aggregates`."""
    axis_distances = [f"greatest(min_{a} - {a}, {a} - max_{a}, 0D)" for a in AXES]
    return expr(" + ".join(f"{distance} * {distance}" for distance in axis_distances))


def cube_key(side_km: float) -> Column:
    """Return a join key for the grid cube containing the position. Hash collisions are possible but very rare."""
    return xxhash64(*[expr(f"floor({axis} / {side_km}D)") for axis in AXES])


def explode_nearby_cubes(
    points: DataFrame, key_column: str, radius_km: float, side_km: float
) -> DataFrame:
    """Explode each point into one row per cube within ``radius_km`` on each axis, keyed by ``key_column``."""
    radius_km *= 1 + 1e-9
    index_columns = [f"_cube_{axis}" for axis in AXES]
    for axis, index_column in zip(AXES, index_columns):
        first, last = (
            f"floor(({axis} {sign} {radius_km}D) / {side_km}D)" for sign in "-+"
        )
        points = points.withColumn(
            index_column, expr(f"explode(sequence({first}, {last}))")
        )
    return points.withColumn(key_column, xxhash64(*index_columns)).drop(*index_columns)
