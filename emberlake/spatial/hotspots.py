"""Hotspot detection on a regular grid using the Getis-Ord Gi* statistic."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from emberlake.functions.numbers import total
from emberlake.functions.planar import CELL, grid_cell, explode_neighbour_cells
from emberlake.operators.joins import union_by_name, union_with_label
from emberlake.runtime import create_small_dataframe
from emberlake.settings import DEFAULTS, BoundingBox, Settings
from emberlake.workspace import Workspace

HEAT_MAP_CELLS_PER_DEGREE = 8


def score_hotspots(
    feeds: Mapping[str, DataFrame],
    bbox: BoundingBox,
    cells_per_degree: int = HEAT_MAP_CELLS_PER_DEGREE,
) -> DataFrame:
    """Compute the Gi* ``z_score`` per feed and grid cell in ``bbox``, using a 3 x 3 neighbourhood.

    Points are pre-aggregated by cell. The grid size depends only on the bounding box, so each
    feed's cells fit in one window partition regardless of the number of points.
    """
    columns = range(
        math.floor(bbox.west * cells_per_degree),
        math.ceil(bbox.east * cells_per_degree),
    )
    rows = range(
        math.floor(bbox.south * cells_per_degree),
        math.ceil(bbox.north * cells_per_degree),
    )
    extent = {
        name: (indexes[0], indexes[-1]) for name, indexes in zip(CELL, (columns, rows))
    }
    n_cells = len(columns) * len(rows)

    block_sides = [
        f"(least({i} + 1, {last}) - greatest({i} - 1, {first}) + 1)"
        for i, (first, last) in extent.items()
    ]
    block_size = expr(" * ".join(block_sides)).cast("bigint")
    mean, stddev = (
        aggregate("n_points").over(Window.partitionBy("feed"))
        for aggregate in (avg, stddev_pop)
    )
    standard_error = stddev * sqrt(
        try_divide(block_size * (n_cells - block_size), lit(n_cells - 1))
    )
    z_score = try_divide(col("local_points") - block_size * mean, standard_error)
    return _count_in_blocks(feeds, extent, cells_per_degree).withColumn(
        "z_score", z_score
    )


def hotspot_cells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute event and fire hotspot scores on a regular grid for side-by-side heat maps."""
    work = Workspace(spark, data_dir, settings)
    window = settings.window
    return score_hotspots(
        {"events": work.event_points(window), "detections": work.fire_points(window)},
        settings.box,
    )


def _count_in_blocks(
    feeds: Mapping[str, DataFrame],
    extent: Mapping[str, tuple[int, int]],
    cells_per_degree: int,
) -> DataFrame:
    """Count each feed's points per grid cell (``n_points``) and per 3 x 3 block (``local_points``)."""
    in_bounds = " AND ".join(
        f"{axis} BETWEEN {first} AND {last}" for axis, (first, last) in extent.items()
    )
    cell_columns = grid_cell(cells_per_degree)
    counts_by_feed = {
        feed: points.withColumns(cell_columns).groupBy(*CELL).count()
        for feed, points in feeds.items()
    }
    counts = union_with_label("feed", counts_by_feed).filter(in_bounds)
    grid = create_small_dataframe(
        counts.sparkSession, [(feed,) for feed in feeds], "feed string"
    )
    for axis, (first, last) in extent.items():
        grid = grid.withColumn(axis, expr(f"explode(sequence({first}, {last}))"))

    neighbour_counts = explode_neighbour_cells(
        counts.withColumn("home", array(*CELL))
    ).filter(in_bounds)
    cell_count = when(col("home") == array(*CELL), col("count"))
    aggregations = [
        total(cell_count).alias("n_points"),
        total("count").alias("local_points"),
    ]
    return (
        union_by_name([grid, neighbour_counts])
        .groupBy("feed", *CELL)
        .agg(*aggregations)
    )
