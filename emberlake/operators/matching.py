"""Maximal one-to-one matching of nearby points.

Points are matched greedily within cubic tiles, one task per tile. Tiles are as large as a task
can handle, so they are small only in dense areas. An unmatched point whose search radius lies
entirely within its tile has been compared with every candidate and is finalized. The others are
retried on a shifted grid, and within four shifts every point has been in the interior of a tile.

A minimum-size tile that still exceeds the task limit is salted across several tasks. Its unmatched
points have not all been compared, so they stay open while an exact search finds an unmatched candidate.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from emberlake.functions import sphere
from emberlake.functions.planar import POINT
from emberlake.functions.sphere import AXES
from emberlake.operators.joins import join_lookup, union_by_name
from emberlake.operators.nearest import smallest_radius_with_target
from emberlake.runtime import checkpoint_all, checkpoint_with_metrics

# Approximate maximum number of points per task, regardless of density.
POINTS_PER_TASK = 8192

_MIN_TILE_SIZE_IN_RADII = 12
_N_SHIFTS = 4

# Pads the search radius wherever rounding error could exclude a valid match.
_SAFETY_FACTOR = 1.001

# A tile at level k is 2^k minimum-size tiles wide.
_TILE_LEVELS = (12, 4, 2)
_TILE_COLUMNS = [f"_tile_{axis}" for axis in AXES]


def match_one_to_one(
    left: DataFrame, right: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Add the matched right row, as a ``partner`` struct, and its ``distance_km`` to each left row.

    Matched rows are within the radius and equal on the non-null ``on`` columns. Unmatched left rows
    get nulls. No row is used twice, and the matching is maximal: no unmatched left row could still
    match an unmatched right row. Both sides must contain distinct rows with a valid ``latitude``
    and ``longitude``. The result is deterministic and depends only on row values.
    """
    sides = [
        df.select(
            *on, *POINT, struct("*").alias(side), xxhash64(*df.columns).alias("_draw")
        )
        for df, side in ((left, "_left"), (right, "_right"))
    ]
    pending = union_by_name(checkpoint_all(*sides))
    finalized = []
    for attempt in count():
        result, status = _checkpoint_with_status(
            _match_in_tiles(pending, on, sphere.chord_km(radius_km), attempt)
        )
        if status["on_both_sides"] and status["dealt_out"]:
            result, status = _checkpoint_with_status(
                _close_unmatchable(result, on, radius_km)
            )
        if not status["on_both_sides"]:
            break
        finalized.append(result.filter("NOT _open"))
        pending = result.filter("_open").select(*pending.columns)
    return (
        union_by_name([*finalized, result])
        .filter("_left IS NOT NULL")
        .select(
            "_left.*",
            col("_right").alias("partner"),
            sphere.arc_km("_squared_chord").alias("distance_km"),
        )
    )


def _checkpoint_with_status(result: DataFrame) -> tuple[DataFrame, dict[str, bool]]:
    return checkpoint_with_metrics(
        result,
        on_both_sides=expr(
            "count_if(_open AND _left IS NULL) > 0 AND count_if(_open AND _left IS NOT NULL) > 0"
        ),
        dealt_out=expr("count_if(_open AND _n_tasks > 1) > 0"),
    )


def _match_in_tiles(
    pending: DataFrame, on: Sequence[str], chord_radius: float, attempt: int
) -> DataFrame:
    """Run one matching pass. Return all left points and the right points that are still ``_open``."""
    tiled = _assign_tiles(pending, on, chord_radius, attempt)
    schema = StructType([*tiled.schema]).add("_squared_chord", "double")
    return (
        tiled.groupBy(*on, "_tile", "_task")
        .applyInArrow(lambda points: _match_in_task(points, chord_radius), schema)
        .selectExpr(
            *pending.columns,
            "_squared_chord",
            "_n_tasks",
            "_squared_chord IS NULL AND NOT (_inner AND _n_tasks = 1) AS _open",
        )
        .filter("_open OR _left IS NOT NULL")
    )


def _assign_tiles(
    pending: DataFrame, on: Sequence[str], chord_radius: float, attempt: int
) -> DataFrame:
    """Assign each point a ``_tile`` and a ``_task`` out of ``_n_tasks``, and flag interior points as ``_inner``."""
    tile_size = _MIN_TILE_SIZE_IN_RADII * chord_radius
    origin = -sphere.EARTH_RADIUS_KM - tile_size * (1 + attempt % _N_SHIFTS / _N_SHIFTS)
    grid_coords = [f"(({axis} - {origin}D) / {tile_size}D)" for axis in AXES]
    indexed = pending.withColumns(sphere.position()).selectExpr(
        "*",
        *[
            f"floor({coord}) AS {index}"
            for coord, index in zip(grid_coords, _TILE_COLUMNS)
        ],
    )
    tile_indexes = ", ".join(f"shiftright({index}, _level)" for index in _TILE_COLUMNS)
    half_width = "pow(2, _level - 1)"
    boundary_distances = ", ".join(
        f"{half_width} - abs({coord} % (2 * {half_width}) - {half_width})"
        for coord in grid_coords
    )
    return join_lookup(
        indexed, _size_tiles(indexed, on), [*on, *_TILE_COLUMNS]
    ).selectExpr(
        *pending.columns,
        *AXES,
        "_n_tasks",
        f"xxhash64(_level, {tile_indexes}) AS _tile",
        f"pmod(xxhash64(_draw, {attempt}), _n_tasks) AS _task",
        f"least({boundary_distances}) > {_SAFETY_FACTOR / _MIN_TILE_SIZE_IN_RADII}D AS _inner",
    )


def _size_tiles(indexed: DataFrame, on: Sequence[str]) -> DataFrame:
    """For each minimum-size tile, find the highest ``_level`` that fits one task, or else the ``_n_tasks`` needed."""

    def level_if_within_limit(level: int) -> Column:
        tile_window = Window.partitionBy(
            *on, *[shiftright(index, level) for index in _TILE_COLUMNS]
        )
        return when(F.sum("count").over(tile_window) <= POINTS_PER_TASK, level)

    tile_counts = indexed.groupBy(*on, *_TILE_COLUMNS).count()
    return (tile_counts.repartition(*on) if on else tile_counts).select(
        *on,
        *_TILE_COLUMNS,
        coalesce(*map(level_if_within_limit, _TILE_LEVELS), lit(0)).alias("_level"),
        ceil(col("count") / POINTS_PER_TASK).alias("_n_tasks"),
    )


def _match_in_task(points: pa.Table, chord_radius: float) -> pa.Table:
    """Match one task's points, merging each matched right row into its left row."""
    points = points.sort_by("_draw")
    left, right = (
        points.filter(points[side].is_valid()) for side in ("_left", "_right")
    )
    coords = (
        np.stack([side[axis].to_numpy() for axis in AXES]) for side in (left, right)
    )
    match_indexes, squared_chord = _match_greedily(*coords, chord_radius)
    is_unmatched = match_indexes < 0

    matched_right = right["_right"].take(pa.array(match_indexes, mask=is_unmatched))
    left = left.set_column(left.column_names.index("_right"), "_right", matched_right)
    left = left.append_column(
        "_squared_chord", pa.array(squared_chord, mask=is_unmatched)
    )
    unmatched_right = right.take(np.setdiff1d(np.arange(len(right)), match_indexes))
    return pa.concat_tables([left, unmatched_right], promote_options="default")


def _match_greedily(
    left: np.ndarray, right: np.ndarray, chord_radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each left point's matched right index (-1 if unmatched) and squared distance.

    Left points are grouped by position, and each group in turn takes the nearest unmatched right points.
    """
    indexes_by_site: dict[tuple[float, ...], list[int]] = {}
    for index, site in enumerate(left.T.tolist()):
        indexes_by_site.setdefault(tuple(site), []).append(index)

    # Sort along the longest axis so that each left point's candidates form a contiguous slice.
    axis = np.ptp(np.hstack([left, right]), axis=1).argmax()
    order = np.argsort(right[axis], kind="stable")
    available = np.ascontiguousarray(right[:, order])
    starts, stops = (
        np.searchsorted(available[axis], left[axis] + offset * _SAFETY_FACTOR)
        for offset in (-chord_radius, chord_radius)
    )

    match_indexes = np.full(len(starts), -1)
    squared_chord = np.zeros(len(starts))
    for left_indexes in indexes_by_site.values():
        start = starts[left_indexes[0]]
        stop = stops[left_indexes[0]]
        distances = ((available[:, start:stop] - left[:, left_indexes[:1]]) ** 2).sum(
            axis=0
        )
        cutoff = (
            np.partition(distances, len(left_indexes))[len(left_indexes)]
            if len(left_indexes) < len(distances)
            else np.inf
        )
        candidates = np.flatnonzero(distances <= min(cutoff, chord_radius**2))
        selected = candidates[
            np.argsort(distances[candidates], kind="stable")[: len(left_indexes)]
        ]
        matched_left = left_indexes[: len(selected)]
        match_indexes[matched_left], squared_chord[matched_left] = (
            order[start + selected],
            distances[selected],
        )
        available[:, start + selected] = np.inf
    return match_indexes, squared_chord


def _close_unmatchable(
    result: DataFrame, on: Sequence[str], radius_km: float
) -> DataFrame:
    """Clear ``_open`` for points with no open point on the opposite side within the radius."""
    group_key = [*on, "_is_left"]
    site_key = [*group_key, *POINT]
    labelled, flipped = (
        result.selectExpr("*", f"_left {null_check} AS _is_left")
        for null_check in ("IS NOT NULL", "IS NULL")
    )
    open_sites = [
        df.filter("_open").select(*site_key).distinct() for df in (labelled, flipped)
    ]
    matchable = smallest_radius_with_target(
        *open_sites, [radius_km], key=site_key, on=group_key
    )
    updated = join_lookup(labelled, matchable, site_key).withColumn(
        "_open", expr("_open AND radius_km IS NOT NULL")
    )
    return updated.select(*result.columns)
