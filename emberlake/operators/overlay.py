"""Intersection areas between two sets of polygons, computed as a sum over edge pairs.

Along a horizontal line, a polygon is a signed sum of rays: an edge on its east side adds
everything to the west, and an edge on its west side subtracts it. Multiplying two such sums
gives the intersection length on that line, and integrating over latitude gives one closed-form
term per pair of edges that overlap in latitude. No clipping is involved, so concave rings, holes
and shared borders need no special handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    signum,
    struct,
    when,
)

from emberlake.functions.planar import explode_cell_range, ring_extent, signed_ring_area
from emberlake.operators.polygons import polygon_rings, ring_edges
from emberlake.runtime import broadcast_if_small

# Overlaps thinner than this many degrees are rounding error between polygons that only touch.
_MIN_THICKNESS = 1e-12


def shared_areas(
    shapes: DataFrame,
    shape_label_columns: Sequence[str],
    zones: DataFrame,
    zone_label_columns: Sequence[str],
    strips_per_degree: float = 64,
) -> DataFrame:
    """Return one row per shape and zone with a positive intersection ``area``, including both sets of labels.

    Both inputs need a ``polygons`` column; rings may have either winding order. Edges are joined by
    latitude strip. ``shapes`` can be arbitrarily large, while ``zones`` should have few edges per strip.
    """
    zone_strips = (
        ring_edges(_oriented_rings(zones, zone_label_columns))
        .filter("y1 != y2")
        .withColumn(
            "strip",
            explode_cell_range("least(y1, y2)", "greatest(y1, y2)", strips_per_degree),
        )
        .groupBy(*zone_label_columns, "strip")
        .agg(
            collect_list(struct("x1", "y1", "x2", "y2", "winding")).alias("zone_edges"),
            F.min(least("x1", "x2")).alias("zone_west"),
            F.max(greatest("x1", "x2")).alias("zone_east"),
        )
    )
    candidates = (
        _oriented_rings(shapes, shape_label_columns)
        .withColumns(ring_extent("ring"))
        .withColumn("strip", explode_cell_range("south", "north", strips_per_degree))
        .join(broadcast_if_small(zone_strips), "strip")
        .filter("west < zone_east AND east > zone_west")
        .select(
            *shape_label_columns,
            *zone_label_columns,
            "strip",
            "winding",
            "zone_edges",
            "ring",
        )
    )
    edge_pairs = (
        ring_edges(candidates)
        .withColumn("z", explode("zone_edges"))
        .withColumns(
            {
                "low": expr(
                    f"greatest(least(y1, y2), least(z.y1, z.y2), strip / {strips_per_degree}D)"
                ),
                "high": expr(
                    f"least(greatest(y1, y2), greatest(z.y1, z.y2), (strip + 1) / {strips_per_degree}D)"
                ),
            }
        )
        .filter("low < high")
    )

    # Eastward offset of the shape edge from the zone edge, at both ends of their shared latitude range.
    offset_template = "x1 - z.x1 + (x2 - x1) * ({y} - y1) / (y2 - y1) - (z.x2 - z.x1) * ({y} - z.y1) / (z.y2 - z.y1)"
    offsets = {
        "a": expr(offset_template.format(y="low")),
        "b": expr(offset_template.format(y="high")),
    }
    mean_positive_offset = expr("""CASE WHEN a >= 0 AND b >= 0 THEN (a + b) / 2
                WHEN a <= 0 AND b <= 0 THEN 0
                ELSE greatest(a, b) * greatest(a, b) / (2 * abs(a - b)) END""")
    sign = expr("-winding * signum(y2 - y1) * z.winding * signum(z.y2 - z.y1)")
    height = col("high") - col("low")
    return (
        edge_pairs.withColumns(offsets)
        .groupBy(*shape_label_columns, *zone_label_columns)
        .agg(
            F.sum(sign * mean_positive_offset * height).alias("area"),
            F.sum(height).alias("height"),
        )
        .filter(col("area") > _MIN_THICKNESS * col("height"))
        .drop("height")
    )


def _oriented_rings(shapes: DataFrame, label_columns: Sequence[str]) -> DataFrame:
    """Return rings with a ``winding`` of 1 if the polygon interior is on their left, otherwise -1."""
    rings = polygon_rings(shapes.select(*label_columns, "polygons"))
    winding = signum(signed_ring_area("ring")) * when(col("ring_no") == 0, 1).otherwise(
        -1
    )
    return rings.select(*label_columns, "ring", winding.alias("winding"))
