"""Planar geometry on longitude (x) and latitude (y)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, sequence

# The study's two grid resolutions: about 3 km (town scale) and about 800 m (two pixels).
TOWN_CELLS_PER_DEGREE = 32
PIXEL_CELLS_PER_DEGREE = 128

POINT = ("latitude", "longitude")
CELL = ("cell_x", "cell_y")

# Coordinates are clamped to this many degrees so that cell indices cannot overflow.
_MAX_ABS_COORDINATE = 1024


def has_valid_point(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Check whether the latitude and longitude are within their valid ranges."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def cell_index(coordinate: str, cells_per_degree: float) -> Column:
    """Return the grid index of a coordinate SQL expression. Cells include their west and south edges."""
    return expr(f"""int(floor({cells_per_degree}D * CASE
            WHEN {coordinate} > {_MAX_ABS_COORDINATE} THEN {_MAX_ABS_COORDINATE}
            WHEN {coordinate} < -{_MAX_ABS_COORDINATE} THEN -{_MAX_ABS_COORDINATE}
            ELSE {coordinate} END))""")


def explode_cell_range(
    lower_bound: str, upper_bound: str, cells_per_degree: float
) -> Column:
    """Explode to one row per grid index between two coordinates, inclusive."""
    return explode(
        sequence(
            cell_index(lower_bound, cells_per_degree),
            cell_index(upper_bound, cells_per_degree),
        )
    )


def grid_cell(cells_per_degree: float) -> dict[str, Column]:
    """Return the ``cell_x`` and ``cell_y`` columns derived from ``longitude`` and ``latitude``."""
    return {
        "cell_x": cell_index("longitude", cells_per_degree),
        "cell_y": cell_index("latitude", cells_per_degree),
    }


def explode_neighbour_cells(df: DataFrame) -> DataFrame:
    """Explode each row into nine: one for its own cell and one for each of the eight neighbouring cells."""
    for name in CELL:
        df = df.withColumn(
            name, expr(f"explode(array({name} - 1, {name}, {name} + 1))")
        )
    return df


def ring_extent(ring: str) -> dict[str, Column]:
    """Return the bounding box of column ``ring`` as ``west``, ``south``, ``east`` and ``north`` columns."""
    bounds = {
        "west": ("min", 0),
        "south": ("min", 1),
        "east": ("max", 0),
        "north": ("max", 1),
    }
    return {
        side: expr(f"array_{agg_name}(transform({ring}, position -> position[{axis}]))")
        for side, (agg_name, axis) in bounds.items()
    }


def signed_ring_area(ring: str) -> Column:
    """Return the signed area of the closed ring in column ``ring``, positive if counterclockwise.

    Coordinates are taken relative to the first vertex to preserve precision for small rings far from (0, 0).
    """
    return expr(f"""aggregate(
            zip_with(slice({ring}, 1, size({ring}) - 1), slice({ring}, 2, size({ring}) - 1),
                (a, b) -> (a[0] - {ring}[0][0] + (b[0] - {ring}[0][0])) * (b[1] - a[1])),
            0D, (area, strip) -> area + strip) / 2""")
