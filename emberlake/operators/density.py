"""Exact density-based clustering (DBSCAN) on a sphere, without enumerating point pairs in dense areas.

This follows the grid method of Gan and Tao, "DBSCAN Revisited" (SIGMOD 2015). Cells are sized so that
all points in a cell are within the radius of each other. A dense cell therefore contains only core
points of one cluster, neighbour counts are needed only for sparse cells, and clusters are the
connected components of a graph of cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, floor, lit, shiftleft

from emberlake.functions import sphere
from emberlake.functions.planar import POINT
from emberlake.functions.sphere import AXES
from emberlake.operators.components import with_component
from emberlake.operators.joins import join_lookup
from emberlake.operators.nearest import smallest_radius_with_target
from emberlake.runtime import (
    broadcast_if_small,
    checkpoint,
    with_join_hint,
    checkpoint_with_metrics,
    checkpoint_with_size,
)

# Three cell indexes are packed into one 64-bit id, which sets the minimum cell size and radius.
_BITS_PER_AXIS = 21
_MIN_RADIUS_KM = 0.011

# Maximum number of cubes a ball can intersect when their side is at least its radius.
_NEIGHBOUR_CUBE_COUNT = 27


def density_clusters(
    points: DataFrame, id_column: str, radius_km: float, min_points: int
) -> DataFrame:
    """Assign each point a ``point_role`` and a ``cluster_id``.

    A point is ``core`` if at least ``min_points`` lie within the radius, itself included. Core
    points transitively connected within the radius form a cluster, identified by their minimum
    ``id_column`` value. Any other point within the radius of a core point is ``border`` and takes
    the lowest such cluster id. All remaining points are ``noise``. Points must have a valid
    ``latitude`` and ``longitude``.
    """
    if radius_km < _MIN_RADIUS_KM:
        raise ValueError(f"the radius must be at least {_MIN_RADIUS_KM} km")
    chord_radius = sphere.chord_km(radius_km)
    points = checkpoint(points.select(id_column, *POINT))
    sites, site_bytes = checkpoint_with_size(
        points.groupBy(*POINT)
        .agg(count("*").alias("weight"), F.min(id_column).alias("lowest_id"))
        .withColumns(sphere.position())
        .withColumn("node", _cell_id(chord_radius / math.sqrt(3) * (1 - 1e-9)))
    )

    sparse_cells = (
        sites.groupBy("node")
        .agg(F.sum("weight").alias("n"))
        .filter(col("n") < min_points)
    )
    sparse_sites = sites.join(broadcast_if_small(sparse_cells), "node", "semi")
    neighbours = _near(
        sparse_sites, site_bytes, sites.select(*AXES, "weight"), chord_radius
    ).groupBy(*POINT)
    non_core, non_core_bytes = checkpoint_with_size(
        neighbours.agg(F.sum("weight").alias("n"))
        .filter(col("n") < min_points)
        .withColumns(sphere.position())
    )
    core = sites.join(with_join_hint(non_core, non_core_bytes), list(POINT), "anti")

    cells, cell_bytes = checkpoint_with_size(
        core.groupBy("node").agg(
            F.min("lowest_id").alias("lowest_id"), *sphere.bounding_box_aggregates()
        )
    )
    components = with_component(
        cells.select("node", "lowest_id"),
        _build_cell_edges(core, cells, cell_bytes, radius_km),
    )
    cluster_ids = components.groupBy("component").agg(
        F.min("lowest_id").alias("cluster_id")
    )
    clustered = join_lookup(
        core,
        join_lookup(components, cluster_ids, ["component"]).select(
            "node", "cluster_id"
        ),
        ["node"],
    )

    border = (
        _near(
            non_core,
            non_core_bytes,
            clustered.select(*AXES, "cluster_id"),
            chord_radius,
        )
        .groupBy(*POINT)
        .agg(lit("border").alias("point_role"), F.min("cluster_id").alias("cluster_id"))
    )
    roles = border.unionByName(
        clustered.selectExpr(*POINT, "'core' AS point_role", "cluster_id")
    )
    return (
        join_lookup(points, roles, POINT).fillna({"point_role": "noise"}).drop(*POINT)
    )


def _near(
    sparse_sites: DataFrame, sparse_bytes: int, targets: DataFrame, chord_radius: float
) -> DataFrame:
    """Join sites in sparse cells to the ``targets`` within the radius. Each target matches only a few sites."""
    probes = sphere.explode_nearby_cubes(
        sparse_sites, "cube", chord_radius, 2 * chord_radius
    )
    probes = with_join_hint(
        probes.select(*POINT, "cube", *sphere.alias_position("thin_")),
        _NEIGHBOUR_CUBE_COUNT * sparse_bytes,
    )
    pairs = targets.withColumn("cube", sphere.cube_key(2 * chord_radius)).join(
        probes, "cube"
    )
    return pairs.filter(sphere.squared_chord_to("thin_") <= chord_radius**2)


def _build_cell_edges(
    core: DataFrame, cells: DataFrame, cell_bytes: int, radius_km: float
) -> DataFrame:
    """Return the cell pairs (``src``, ``dst``) that have core sites within the radius of each other."""
    chord_radius = sphere.chord_km(radius_km)
    representatives = cells.withColumns({axis: col(f"member_{axis}") for axis in AXES})
    nearby_cubes = sphere.explode_nearby_cubes(
        representatives, "cube", 2 * chord_radius, 2 * chord_radius
    ).drop(*AXES, "lowest_id")
    candidates = (
        core.select(
            *AXES,
            col("node").alias("src"),
            sphere.cube_key(2 * chord_radius).alias("cube"),
        )
        .join(
            with_join_hint(
                nearby_cubes.withColumnRenamed("node", "dst"),
                _NEIGHBOUR_CUBE_COUNT * cell_bytes,
            ),
            "cube",
        )
        .filter(
            (col("src") < col("dst"))
            & (sphere.squared_chord_to_box() <= chord_radius**2)
        )
    )

    # Checking one representative of the other cell confirms nearly every pair. The rest need a full search.
    is_confirmed = bool_or(
        sphere.squared_chord_to("member_") <= chord_radius**2
    ).alias("settled")
    cell_pairs, metrics = checkpoint_with_metrics(
        candidates.groupBy("src", "dst").agg(is_confirmed),
        open=count_if(~col("settled")),
    )
    edges = cell_pairs.filter("settled").select("src", "dst")
    if not metrics["open"]:
        return edges
    unconfirmed = broadcast_if_small(cell_pairs.filter("NOT settled"))
    extra_edges = smallest_radius_with_target(
        core.selectExpr(*POINT, "node AS src").join(unconfirmed, "src"),
        core.selectExpr(*POINT, "node AS dst").join(unconfirmed, "dst", "semi"),
        [radius_km],
        key=["src", "dst", *POINT],
        on=["dst"],
    )
    return edges.unionByName(extra_edges.select("src", "dst").distinct())


def _cell_id(side_km: float) -> Column:
    indexes = [
        floor(col(axis) / side_km) + (1 << (_BITS_PER_AXIS - 1)) for axis in AXES
    ]
    return sum(shiftleft(index, _BITS_PER_AXIS * i) for i, index in enumerate(indexes))
