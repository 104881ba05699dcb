"""Aggregate dated points over many bounding boxes, in time near-linear in the number of points and boxes.

Each day's points are ranked along both axes and partitioned into strips of bounded size, once west
to east and once south to north. A box then splits into at most five pieces: two boundary strips per
axis, and an interior of whole cells formed by strip intersections. Boundary pieces are aggregated
strip by strip. Interiors are solved by repeating the process on cell totals instead of points.

Within a task, each box is decomposed into a logarithmic number of dyadic ranges with precomputed totals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from emberlake.functions.planar import POINT
from emberlake.operators.joins import join_lookup, union_by_name
from emberlake.operators.ranks import with_running_total
from emberlake.runtime import broadcast_if_small, checkpoint, checkpoint_with_metrics

# Maximum number of points per task, and the approximate maximum number of boxes.
LEAF_POINTS = 500_000

_BOUND_COLUMNS = ("west", "south", "east", "north")
_TOTAL_COLUMNS = ("n_points", "value_sum", "value_max")


def daily_totals_in_boxes(
    boxes: DataFrame, points: DataFrame, box_id: str, value: str, on: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_points``, ``value_sum`` and ``value_max`` for each box and ``day`` with matching points.

    A box has inclusive bounds ``west``, ``south``, ``east`` and ``north``, and covers
    ``total_days`` from ``start_date``. A point has ``longitude``, ``latitude`` and ``day``, and
    must match the box on the join keys ``on``. Rows with null or NaN in any of these never match.
    """
    join_key = struct(lit(0).alias("any"), *on).alias("kind")
    point_totals = points.dropna(subset=[*on, "day", *POINT]).select(
        struct(join_key, "day").alias("group"),
        col("longitude").alias("x"),
        col("latitude").alias("y"),
        lit(1).alias("n_points"),
        *[col(value).cast("double").alias(name) for name in _TOTAL_COLUMNS[1:]],
    )
    places = checkpoint(_merge_totals(point_totals, "group", "x", "y"))
    days_by_key = places.groupBy("group.kind").agg(
        collect_set("group.day").alias("days")
    )
    days_in_span = expr(
        "filter(days, day -> day >= start_date AND datediff(day, start_date) < total_days)"
    )
    valid_boxes = boxes.dropna(subset=list(_BOUND_COLUMNS)).filter(
        "west <= east AND south <= north"
    )
    box_spans = join_lookup(
        valid_boxes.select(
            col(box_id).alias("box"),
            join_key,
            *_BOUND_COLUMNS,
            "start_date",
            "total_days",
        ),
        days_by_key,
        ["kind"],
    )
    daily_boxes = box_spans.withColumn("day", explode(days_in_span)).select(
        struct("kind", "day").alias("group"), "box", *_BOUND_COLUMNS
    )
    partials = union_by_name(_partial_totals(places, daily_boxes)).select(
        col("box").alias(box_id), "group.day", *_TOTAL_COLUMNS
    )
    return _merge_totals(partials, box_id, "day")


def _partial_totals(places: DataFrame, boxes: DataFrame) -> Iterator[DataFrame]:
    """Yield partial aggregates per ``group`` and ``box``, over disjoint pieces that cover each box."""
    while (
        not places.groupBy("group").count().filter(col("count") > LEAF_POINTS).isEmpty()
    ):
        places, boxes = _to_rank_space(places, boxes)
        west, south, east, north = map(_strip_index, _BOUND_COLUMNS)
        x_strips = explode(array_distinct(array(west, east)))
        y_strips = array_distinct(array(south, north))
        inner_x_bounds = {
            "west": (west + 1) * LEAF_POINTS,
            "east": east * LEAF_POINTS - 1,
        }
        wide_boxes = boxes.filter(east - west > 1)
        # Negative ids distinguish y-axis strips from x-axis strips.
        y_boundaries = wide_boxes.withColumn("strip", explode(y_strips)).withColumns(
            inner_x_bounds | {"strip": -1 - col("strip")}
        )
        strip_points = places.withColumn(
            "strip", explode(array(_strip_index("x"), -1 - _strip_index("y")))
        )
        yield _answer(
            strip_points,
            union_by_name([boxes.withColumn("strip", x_strips), y_boundaries]),
        )

        interior_bounds = {
            "west": west + 1,
            "south": south + 1,
            "east": east - 1,
            "north": north - 1,
        }
        boxes, metrics = checkpoint_with_metrics(
            wide_boxes.filter(north - south > 1).withColumns(interior_bounds),
            n=count("*"),
        )
        if not metrics["n"]:
            return
        places = checkpoint(
            _merge_totals(
                places.withColumns({"x": _strip_index("x"), "y": _strip_index("y")}),
                "group",
                "x",
                "y",
            )
        )
    yield _answer(places.withColumn("strip", lit(0)), boxes.withColumn("strip", lit(0)))


def _strip_index(rank: str) -> Column:
    return expr(f"{rank} DIV {LEAF_POINTS}")


def _merge_totals(rows: DataFrame, *key: str) -> DataFrame:
    return rows.groupBy(*key).agg(
        *[
            agg_func(name).alias(name)
            for name, agg_func in zip(_TOTAL_COLUMNS, (F.sum, F.sum, F.max))
        ]
    )


def _to_rank_space(places: DataFrame, boxes: DataFrame) -> list[DataFrame]:
    """Map coordinates to unique ranks and box bounds to the first and last enclosed rank. Drop empty boxes."""
    combined = checkpoint(
        union_by_name([places, boxes]).withColumn("row", monotonically_increasing_id())
    )
    sort_specs = {
        "west": ("x", 0),
        "x": ("x", 1),
        "east": ("x", 2),
        "south": ("y", 0),
        "y": ("y", 1),
        "north": ("y", 2),
    }
    stack_args = ", ".join(
        f"'{name}', '{axis}', {tiebreaker}, double({name}) + 0"
        for name, (axis, tiebreaker) in sort_specs.items()
    )
    unpivoted = combined.selectExpr(
        "group",
        "row",
        f"stack({len(sort_specs)}, {stack_args}) AS (name, axis, turn, at)",
    ).dropna()
    with_point_flag = unpivoted.withColumn("n", col("turn") % 2)
    ranks = (
        with_running_total(
            with_point_flag, ["group", "axis"], ["at", "turn", "row"], "n"
        )
        .groupBy("row")
        .agg(
            *[
                expr(f"max(if(name = '{name}', below - turn DIV 2, NULL)) AS {name}")
                for name in sort_specs
            ]
        )
    )
    ranked = checkpoint(combined.drop(*sort_specs).join(ranks.hint("merge"), "row"))
    non_empty_boxes = ranked.filter("west <= east AND south <= north")
    return [
        ranked.filter("x IS NOT NULL").select(*places.columns),
        non_empty_boxes.select(*boxes.columns),
    ]


def _answer(places: DataFrame, boxes: DataFrame) -> DataFrame:
    """Aggregate points per box within each ``group`` and ``strip``, salting strips that have many boxes."""
    partition_keys = ["group", "strip"]
    boxes = checkpoint(boxes)
    salt_counts = broadcast_if_small(
        boxes.groupBy(*partition_keys).agg(
            ceil(count("*") / LEAF_POINTS).alias("n_shares")
        )
    )
    box_salt = array(pmod(xxhash64("box"), "n_shares"))
    all_salts = sequence(lit(0), col("n_shares") - 1)
    salt = explode(when(isnull("x"), box_salt).otherwise(all_salts))
    salted = (
        union_by_name([places, boxes])
        .join(salt_counts, partition_keys)
        .withColumn("share", salt)
    )
    schema = salted.select(
        "group",
        "box",
        *[lit(None).cast("double").alias(name) for name in _TOTAL_COLUMNS],
    ).schema
    totals = salted.groupBy(*partition_keys, "share").applyInArrow(
        _totals_in_task, schema
    )
    return totals.withColumn("n_points", col("n_points").cast("bigint"))


def _totals_in_task(rows: pa.Table) -> pa.Table:
    """Compute box totals with a range tree (points blocked by x, sorted by y), built and queried level by level."""
    places = rows.filter(rows["x"].is_valid()).sort_by("x")
    boxes = rows.filter(rows["x"].is_null())
    x = places["x"].to_numpy()
    y = places["y"].to_numpy()
    n = len(places)
    identities = (0, 0, -np.inf)
    point_totals = np.column_stack(
        [
            places[name].fill_null(identity).to_numpy()
            for name, identity in zip(_TOTAL_COLUMNS, identities)
        ]
    )
    west, south, east, north = (boxes[bound].to_numpy() for bound in _BOUND_COLUMNS)
    sorted_y = np.sort(y)
    y_rank = sorted_y.searchsorted(y)
    start_y = sorted_y.searchsorted(south)
    end_y = sorted_y.searchsorted(north, "right")
    totals = np.tile(identities, (len(boxes), 1))
    for level, box_indices, x_blocks in _dyadic_ranges(
        x.searchsorted(west), x.searchsorted(east, "right")
    ):
        keys = (np.arange(n) >> level) * n + y_rank
        order = keys.argsort(kind="stable")
        start, end = (
            keys[order].searchsorted(x_blocks * n + bound[box_indices])
            for bound in (start_y, end_y)
        )
        block_totals = point_totals[order]
        for _, range_indices, y_blocks in _dyadic_ranges(start, end):
            np.add.at(
                totals[:, :2], box_indices[range_indices], block_totals[y_blocks, :2]
            )
            np.maximum.at(
                totals[:, 2], box_indices[range_indices], block_totals[y_blocks, 2]
            )
            left = block_totals[: len(block_totals) - 1 : 2]
            right = block_totals[1::2]
            block_totals = np.column_stack(
                [left[:, :2] + right[:, :2], np.maximum(left[:, 2], right[:, 2])]
            )
    n_points, value_sum, value_max = totals.T
    values = [
        pa.array(column, mask=value_max == -np.inf) for column in (value_sum, value_max)
    ]
    return pa.table(
        [boxes["group"], boxes["box"], n_points, *values],
        ["group", "box", *_TOTAL_COLUMNS],
    ).filter(n_points > 0)


def _dyadic_ranges(
    start: np.ndarray, end: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split half-open ranges into aligned blocks of size 2^level, yielding (level, range indices, block indices)."""
    range_indices, level = np.arange(len(start)), 0
    while (is_non_empty := start < end).any():
        range_indices = range_indices[is_non_empty]
        start = start[is_non_empty]
        end = end[is_non_empty]
        odd_start, odd_end = start % 2 == 1, end % 2 == 1
        yield level, np.concatenate(
            [range_indices[odd_start], range_indices[odd_end]]
        ), np.concatenate([start[odd_start], end[odd_end] - 1])
        start = (start + 1) // 2
        end = end // 2
        level = level + 1
