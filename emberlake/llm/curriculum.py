"""Mix data sources using weights that change over the course of training.

Each source has a piecewise linear schedule, given as weights at evenly spaced times from the start
of training (0) to the end (1). The schedule's integral determines how many words the source
contributes in total, and its partial integral how many it has contributed by a given time. Each
source's documents are put in a seeded random order and assigned a time using the schedule's
inverse CDF. Sorting by that time gives the training order.

Planning uses only sizes and hashes. Text is shuffled only in :meth:`MixPlan.in_training_order`.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    exists,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    signum,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from emberlake.functions.arrays import bind_once, prefix_scan
from emberlake.functions.names import named, unique_column_name
from emberlake.llm.identity import content_key, deduplicate_by_key
from emberlake.llm.texts import word_count
from emberlake.operators.joins import join_lookup, join_null_safe
from emberlake.operators.ranks import with_running_total
from emberlake.runtime import (
    broadcast_if_small,
    checkpoint,
    with_join_hint,
    checkpoint_with_metrics,
    checkpoint_with_size,
)

# Keys with more draws than this are hot keys. Their rows are broadcast where possible to avoid join skew.
DRAWS_PER_KEY = 1000

_SAMPLING_ORDER = ["lot", "key", "row_no"]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan returned by :func:`plan_mix`.

    Attributes:
        documents: One row per input row: a unique ``row_no``, ``doc_id``, ``source``, ``size``, its
            source's ``source_size`` and ``target``, and the number of ``copies`` sampled.
        draws: One row per sampled copy: ``row_no``, ``doc_id``, ``source``, ``size``, ``epoch``, its
            scheduled ``time`` from 0 to 1, and ``position``, the total size of all preceding draws.
    """

    documents: DataFrame
    draws: DataFrame
    _rows: DataFrame
    _key: Column

    def in_training_order(self, position_column: str = "position") -> DataFrame:
        """Return the input rows, repeated once per draw, range-partitioned and sorted by position.

        The position overwrites any input column of the same name. Rows with the same ID, source
        and text are all represented by the one with the greatest values in the other columns.
        """
        key = unique_column_name(self._rows, "key")
        position = unique_column_name(self._rows, "drawn_at")
        draw_positions = self.draws.select(
            col("key").alias(key), col("position").alias(position)
        )
        sampled_rows = _join_draws_to_rows(
            self._rows.withColumn(key, self._key), draw_positions, key
        )
        return (
            sampled_rows.orderBy(position)
            .withColumn(position_column, col(position))
            .drop(key, position)
        )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    tolerance: float = 0.001,
    seed: int = 0,
    measure: Callable[[Column], Column] = word_count,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> MixPlan:
    """Plan how many times each document is sampled and when it appears in training.

    The total budget, ``share`` times the corpus size, is allocated to sources by mean weight. Each source
    is capped at ``max_epochs`` times its own size, and any shortfall is redistributed to the others by weight.
    Documents are never split, so a source misses its target by at most half a document. If that exceeds
    the tolerance, short documents are added to or removed from the source's last epoch to compensate.

    A null source is treated like any other, and a source without a schedule has zero weight. Null or
    empty texts have size 0 and are never sampled; long texts are measured in full. IDs may be null or
    duplicated, and each duplicate row counts as a separate document. Ties are broken by seeded hashes of
    ID, source and text, so results are deterministic under any partitioning. Empty input gives an empty mix.
    Other columns are passed through by :meth:`MixPlan.in_training_order` and otherwise ignored.

    Args:
        schedules: One row per ``source`` with a ``weights`` array. A single weight is a constant schedule.
        tolerance: Relative deviation from a source's target that is allowed without adjustment.
        measure: Function that computes a text's size, in the unit used for targets and positions.

    Raises:
        ValueError: If a source has multiple schedules, or a weight that is null, negative or not finite.
    """
    if share < 0 or tolerance < 0 or max_epochs < 1:
        raise ValueError(
            "share and tolerance must not be negative, and max_epochs must be at least 1"
        )
    doc_id = named(id_column)
    source = named(source_column)
    text = named(text_column)
    key = content_key(doc_id, source, text)
    doc_sizes = docs.select(
        monotonically_increasing_id().alias("row_no"),
        key.alias("key"),
        source.alias("source"),
        zeroifnull(measure(text)).cast("bigint").alias("size"),
    )
    doc_sizes = checkpoint(doc_sizes).withColumn("lot", xxhash64(lit(seed), "key"))
    targets = _source_targets(doc_sizes, schedules, share, max_epochs)
    doc_offsets = join_lookup(
        with_running_total(doc_sizes, ["source"], _SAMPLING_ORDER, "size"),
        targets,
        ["source"],
    )

    # Sample a copy if its midpoint falls within the source's target size.
    midpoint = col("below") + col("size") / 2
    copies = when(
        col("size") > 0, ceil((col("target") - midpoint) / col("source_size"))
    ).otherwise(0)
    initial_plan = checkpoint(
        doc_offsets.withColumns({"copies": copies, "doc_id": col("key.id")})
    )
    plan = _adjust_copies_to_targets(initial_plan, tolerance)
    doc_copies = plan.withColumn("epoch", explode(sequence(lit(0), "copies"))).filter(
        "epoch < copies"
    )
    quantile = least(
        try_divide(col("epoch") * col("source_size") + midpoint, "target"), lit(1.0)
    )
    scheduled_copies = doc_copies.select(
        "row_no",
        "doc_id",
        "key",
        "source",
        "size",
        "epoch",
        schedule_inverse_cdf(col("weights"), quantile).alias("time"),
    )
    draws = with_running_total(
        scheduled_copies, [], ["time", "key", "epoch", "row_no"], "size"
    )
    documents = plan.select(
        "row_no", "doc_id", "source", "size", "source_size", "target", "copies"
    )
    return MixPlan(
        documents, draws.withColumnRenamed("below", "position").drop("total"), docs, key
    )


def schedule_inverse_cdf(weights: Column, fraction: Column) -> Column:
    """Return the time when a schedule's integral reaches ``fraction`` of its total. Requires at least two weights."""

    def solve_for_time(areas: Column, target_area: Column, segment: Column) -> Column:
        residual = target_area - coalesce(get(areas, segment - 1), lit(0.0))
        w0 = weights[segment]
        slope = weights[segment + 1] - weights[segment]
        # Solve w0 * x + slope * x^2 / 2 = residual, using a form that is also valid for zero slope.
        offset = try_divide(
            2 * residual, w0 + sqrt(greatest(w0 * w0 + 2 * slope * residual, lit(0.0)))
        )
        return (segment + least(coalesce(offset, lit(0.0)), lit(1.0))) / F.size(areas)

    def invert_cdf(areas: Column) -> Column:
        target_area = fraction * element_at(areas, -1)
        segment = least(
            F.size(F.filter(areas, lambda area: area < target_area)), F.size(areas) - 1
        )
        return bind_once(
            segment, lambda segment: solve_for_time(areas, target_area, segment)
        )

    return bind_once(_cumulative_areas(weights), invert_cdf)


def _join_draws_to_rows(rows: DataFrame, draws: DataFrame, key: str) -> DataFrame:
    """Join draws to rows deduplicated by ``key``, handling hot keys separately to avoid skew."""
    hot_keys, n_bytes = checkpoint_with_size(
        draws.groupBy(key).count().filter(col("count") > DRAWS_PER_KEY).select(key)
    )
    if not n_bytes:
        return deduplicate_by_key(rows, key).join(draws.hint("merge"), key)
    hot_keys = with_join_hint(hot_keys, n_bytes)
    non_skewed_rows = deduplicate_by_key(rows, key).join(
        draws.join(hot_keys, key, "anti").hint("merge"), key
    )
    hot_key_rows = broadcast_if_small(
        deduplicate_by_key(rows.join(hot_keys, key, "semi"), key)
    )
    return non_skewed_rows.unionByName(draws.join(hot_key_rows, key))


def _cumulative_areas(weights: Column) -> Column:
    """Return a schedule's cumulative integral at the end of each unit-width segment."""
    knots = sequence(lit(1), F.size(weights) - 1)
    return prefix_scan(
        transform(knots, lambda knot: (weights[knot - 1] + weights[knot]) / 2),
        operator.add,
    )


def _adjust_copies_to_targets(plan: DataFrame, tolerance: float) -> DataFrame:
    """Add or remove one copy of the shortest documents while doing so moves their source closer to its target.

    Documents with sizes within the tolerance rank equally, so large sources aren't biased towards their shortest.
    """
    size, copies, target, gap = map(col, ("size", "copies", "target", "gap"))
    gaps = plan.groupBy("source", "target").agg(
        (target - F.sum(copies * size)).alias("gap")
    )
    off_target = join_lookup(
        plan, gaps.filter(F.abs(gap) > tolerance * target).drop("target"), ["source"]
    )
    in_last_epoch = copies * col("source_size") > target
    eligible = off_target.filter(
        (in_last_epoch == (gap < 0)) & (size > 0) & (size / 2 < F.abs(gap))
    )
    candidates = eligible.select(
        "source",
        *_SAMPLING_ORDER,
        size,
        gap,
        greatest(size, tolerance * target).alias("bulk"),
    )
    candidate_offsets = with_running_total(
        candidates, ["source"], ["bulk", *_SAMPLING_ORDER], "size"
    )
    selected = candidate_offsets.filter(col("below") + size / 2 < F.abs(gap))
    adjusted = join_lookup(
        plan,
        selected.select("row_no", signum(gap).cast("bigint").alias("change")),
        ["row_no"],
    )
    return adjusted.withColumn("copies", copies + zeroifnull("change")).drop("change")


def _source_targets(
    doc_sizes: DataFrame, schedules: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute the ``source_size``, ``weights`` (at least two) and ``target`` size for each ``source``."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_schedules = schedules.groupBy("source").agg(
        F.max(col("weights").cast("array<double>")).alias("weights"),
        count("*").alias("n_schedules"),
    )
    weights = when(F.size("weights") > 0, col("weights")).otherwise(array(lit(0.0)))
    sources = (
        join_null_safe(source_sizes, source_schedules, ["source"], "left")
        .withColumn(
            "weights",
            when(F.size(weights) == 1, concat(weights, weights)).otherwise(weights),
        )
        .withColumn(
            "weight",
            array_max(_cumulative_areas(col("weights"))) / (F.size("weights") - 1),
        )
        .withColumn("supply", col("source_size") * float(max_epochs))
    )
    is_invalid = exists(
        "weights", lambda weight: weight.isNull() | (weight < 0) | (weight >= math.inf)
    )
    sources, metrics = checkpoint_with_metrics(
        sources,
        size=zeroifnull(F.sum("source_size")),
        n_faulty=count_if(is_invalid | (col("n_schedules") > 1)),
    )
    if metrics["n_faulty"]:
        raise ValueError(
            "each source takes one schedule, whose weights are finite and not negative"
        )
    scale = _size_per_weight(sources.filter("weight > 0"), share * metrics["size"])
    target = when(col("weight") > 0, least("supply", col("weight") * scale)).otherwise(
        0.0
    )
    return sources.select("source", "source_size", "weights", target.alias("target"))


def _size_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the size per unit weight by water-filling: raise it until uncapped sources cover the remaining budget."""
    scale, n_uncapped = 0.0, None
    while True:
        is_uncapped = col("supply") > col("weight") * scale
        metrics = sources.agg(
            count_if(is_uncapped).alias("n_open"),
            F.sum(when(is_uncapped, col("weight"))).alias("open_weight"),
            zeroifnull(F.sum(when(~is_uncapped, col("supply")))).alias("used_up"),
        ).first()
        if metrics.n_open in (0, n_uncapped):
            return scale
        scale = max(scale, (budget - metrics.used_up) / metrics.open_weight)
        n_uncapped = metrics.n_open
