"""Exact planar distance from points to the nearest polygon edge, with no maximum search radius.

Candidates are computed per occupied grid cell rather than per point, on successively finer grids.
The vertex nearest a cell's centre serves as a reference. If all four corners of the cell are closer
to it than to a candidate, so is every point in the cell, and the candidate is pruned. Ring chunks
are pruned by bounding box first, and only the remaining ones are checked edge by edge.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    inline,
    min_by,
    sort_array,
    sqrt,
    struct,
)

from emberlake.functions.planar import CELL, grid_cell, ring_extent
from emberlake.operators.polygons import polygon_rings, ring_edges
from emberlake.runtime import (
    repartition_across_cores,
    broadcast_if_small,
    checkpoint,
    with_join_hint,
    checkpoint_with_size,
)

# Cell widths in degrees. The first divides the world into four quadrants.
_CELL_WIDTHS = (256, 2, 1 / 8)
_EDGES_PER_CHUNK = 12

_PARENT_CELL_COLUMNS = ("parent_x", "parent_y")


def nearest_shape(
    points: DataFrame, shapes: DataFrame, label_columns: Sequence[str]
) -> DataFrame:
    """Add the ``distance_deg`` from each point to the nearest shape edge, and that shape's ``label_columns``.

    ``points`` must be distinct rows with a valid ``longitude`` and ``latitude``, and the first
    label column must uniquely identify the shape. The result is empty if there are no shapes.
    """
    finest_width = _CELL_WIDTHS[-1]
    shape_id = label_columns[0]
    indexed = checkpoint(points.withColumns(grid_cell(1 / finest_width)))
    occupied_cells = indexed.select(*CELL).distinct()
    chunk_key = [shape_id, "polygon_no", "ring_no", "start"]
    chunks, n_bytes = checkpoint_with_size(
        _split_rings(shapes.select(*label_columns, "polygons"))
    )

    candidates = chunks.drop("ring", *label_columns[1:])
    for name in CELL:
        candidates = candidates.withColumn(name, expr("explode(array(-1, 0))"))
    for coarse, fine in pairwise(_CELL_WIDTHS):
        cells = occupied_cells.selectExpr(
            *_coarser_cell_exprs(finest_width / coarse, _PARENT_CELL_COLUMNS),
            *_coarser_cell_exprs(finest_width / fine, CELL),
        ).distinct()
        child_candidates = candidates.withColumnsRenamed(
            dict(zip(CELL, _PARENT_CELL_COLUMNS))
        ).join(cells, list(_PARENT_CELL_COLUMNS))
        candidates = _prune_candidates(
            repartition_across_cores(
                child_candidates.drop(*_PARENT_CELL_COLUMNS), *CELL
            ),
            fine,
            _squared_distance_to_box,
        )

    chunk_vertices = with_join_hint(chunks.select(*chunk_key, "ring"), n_bytes)
    edges = _with_direction(
        ring_edges(candidates.select(*CELL, *chunk_key).join(chunk_vertices, chunk_key))
    )
    # Sort the edge lists so that ties between equidistant shapes are broken deterministically.
    edges_by_cell = (
        _prune_candidates(edges, finest_width, _squared_distance_to_edge)
        .groupBy(*CELL)
        .agg(sort_array(collect_list(struct(shape_id, "edge"))).alias("edges"))
    )
    squared_distance = expr(_squared_distance_to_edge("longitude", "latitude"))
    return (
        indexed.join(broadcast_if_small(edges_by_cell), list(CELL))
        .select(*points.columns, inline("edges"))
        .withColumn("_distance", squared_distance)
        .groupBy(*points.columns)
        .agg(
            sqrt(F.min("_distance")).alias("distance_deg"),
            min_by(shape_id, "_distance").alias(shape_id),
        )
        .join(broadcast_if_small(chunks.select(*label_columns).distinct()), shape_id)
        .select(*points.columns, "distance_deg", *label_columns)
    )


def _split_rings(shapes: DataFrame) -> DataFrame:
    """Split each ``ring`` into short chunks, each with its bounding box and first vertex (``x1``, ``y1``)."""
    return (
        polygon_rings(shapes)
        .withColumn(
            "start", expr(f"explode(sequence(1, size(ring) - 1, {_EDGES_PER_CHUNK}))")
        )
        .withColumn("ring", expr(f"slice(ring, start, {_EDGES_PER_CHUNK + 1})"))
        .withColumns(
            ring_extent("ring") | {"x1": expr("ring[0][0]"), "y1": expr("ring[0][1]")}
        )
    )


def _with_direction(edges: DataFrame) -> DataFrame:
    """Add an ``edge`` struct with the start vertex, half-length and unit direction vector."""
    return edges.selectExpr("*", "hypot(x2 - x1, y2 - y1) AS length").selectExpr(
        "*",
        """struct(x1, y1, length / 2 AS half,
            if(length > 0, (x2 - x1) / length, 1) AS dx, if(length > 0, (y2 - y1) / length, 0) AS dy) AS edge""",
    )


def _prune_candidates(
    candidates: DataFrame,
    cell_width: float,
    squared_distance: Callable[[str, str], str],
) -> DataFrame:
    """Keep only the candidates that could be nearest to some point in their cell."""

    def cell_point(x_offset: float, y_offset: float) -> tuple[str, str]:
        return (
            f"(cell_x + {x_offset}D) * {cell_width}D",
            f"(cell_y + {y_offset}D) * {cell_width}D",
        )

    def squared_distance_to_vertex(x: str, y: str, prefix: str = "") -> str:
        return f"pow({x} - {prefix}x1, 2) + pow({y} - {prefix}y1, 2)"

    reference_vertex = f"min(struct({squared_distance_to_vertex(*cell_point(0.5, 0.5))}, x1, y1)) OVER (PARTITION BY cell_x, cell_y)"
    corners = [
        cell_point(x_offset, y_offset)
        for x_offset, y_offset in product((0, 1), repeat=2)
    ]
    conditions = [
        f"sqrt({squared_distance(*corner)}) <= sqrt({squared_distance_to_vertex(*corner, 'yardstick.')}) + 1e-9"
        for corner in corners
    ]
    return (
        candidates.selectExpr("*", f"{reference_vertex} AS yardstick")
        .filter(" OR ".join(conditions))
        .drop("yardstick")
    )


def _coarser_cell_exprs(factor: float, aliases: Sequence[str]) -> list[str]:
    return [
        f"int(floor({index} * {factor}D)) AS {alias}"
        for index, alias in zip(CELL, aliases)
    ]


def _squared_distance_to_box(x: str, y: str) -> str:
    return f"pow(greatest(west - {x}, {x} - east, 0D), 2) + pow(greatest(south - {y}, {y} - north, 0D), 2)"


def _squared_distance_to_edge(x: str, y: str) -> str:
    projection = f"({x} - edge.x1) * edge.dx + ({y} - edge.y1) * edge.dy"
    perpendicular = f"({x} - edge.x1) * edge.dy - ({y} - edge.y1) * edge.dx"
    return f"pow(greatest(abs({projection} - edge.half) - edge.half, 0D), 2) + pow({perpendicular}, 2)"
