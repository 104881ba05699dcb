"""Exact nearest-neighbour distances between two large sets of points on a sphere.

A plain grid join pairs every probe with every nearby target, which is quadratic where both sides
are dense. Instead, each probe is joined to a *summary* of each cube of targets: its bounding box
and one representative member. The representative gives an upper bound on the nearest distance, and
the box gives a lower bound for pruning cubes. Of the remaining cubes, small ones are scanned point
by point and large ones are subdivided and summarized again. The work per probe therefore grows
logarithmically with density, and only in dense areas.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, least, lit, when

from emberlake.functions import sphere
from emberlake.functions.sphere import AXES
from emberlake.operators.joins import union_by_name
from emberlake.runtime import (
    broadcast_if_small,
    checkpoint,
    with_join_hint,
    checkpoint_with_metrics,
    checkpoint_with_size,
)

# A cube with at most this many targets is a leaf and is scanned directly.
LEAF_POINTS = 1024

_INITIAL_SIDE_IN_RADII = 4
_SPLITS_PER_SIDE = 8
_MIN_SIDE_KM = 1e-6


def nearest_within(
    probes: DataFrame,
    targets: DataFrame,
    radius_km: float,
    key: Sequence[str],
    on: Sequence[str] = (),
) -> DataFrame:
    """Return the ``distance_km`` to the nearest target for each probe ``key`` that has one within the radius.

    Both sides must have a valid ``latitude`` and ``longitude``. A probe is compared only with
    targets that match it on the non-null ``on`` columns. Deduplicate probes first: the key should
    identify a location, so that all rows at that location share one search.
    """
    nearest = _NearestNeighbourSearch([radius_km], exact=True, key=key, on=on).run(
        probes, targets, lit(True)
    )
    return nearest.select(*key, sphere.arc_km("_best").alias("distance_km"))


def smallest_radius_with_target(
    probes: DataFrame,
    targets: DataFrame,
    radii_km: Sequence[float],
    key: Sequence[str],
    on: Sequence[str] = (),
    tags: Sequence[str] = (),
    admits: Column | None = None,
) -> DataFrame:
    """For each probe ``key``, return the smallest of ``radii_km`` that contains a target, as ``radius_km``.

    This is cheaper than :func:`nearest_within`, whose other arguments it shares, because a search stops
    once no closer target could change the result. ``admits`` is an additional predicate on the probe's
    columns and the target's ``tags`` columns, which should have low cardinality in any one area.
    """
    search = _NearestNeighbourSearch(
        sorted(radii_km), exact=False, key=key, on=on, tags=tags
    )
    nearest = search.run(probes, targets, lit(True) if admits is None else admits)
    matching_radii = [
        when(col("_best") <= limit, radius)
        for radius, limit in zip(search.radii_km, search.limits)
    ]
    return nearest.select(*key, coalesce(*matching_radii).alias("radius_km"))


@dataclass(frozen=True)
class _NearestNeighbourSearch:
    """A branch-and-bound search. Distances are squared chords, and ``_best`` is a probe's running minimum.

    Unless ``exact`` is set, ``_best`` is only accurate enough to identify the smallest matching radius.
    """

    radii_km: Sequence[float]
    exact: bool
    key: Sequence[str]
    on: Sequence[str]
    tags: Sequence[str] = ()

    @property
    def reach(self) -> float:
        """The chord length of the largest radius."""
        return sphere.chord_km(self.radii_km[-1])

    @property
    def limits(self) -> list[float]:
        """The squared chord length of each radius."""
        return [sphere.chord_km(radius) ** 2 for radius in self.radii_km]

    @property
    def group(self) -> list[str]:
        """The columns by which targets are grouped within a cube."""
        return [*self.on, *self.tags]

    def run(
        self, probes: DataFrame, targets: DataFrame, predicate: Column
    ) -> DataFrame:
        """Return ``_best`` for each probe that has a target within the largest radius."""
        side = parent_side = _INITIAL_SIDE_IN_RADII * self.reach
        targets = targets.withColumns(sphere.position())
        frontier = sphere.explode_nearby_cubes(
            probes.withColumns(sphere.position()), "_parent", self.reach, side
        )
        frontier = frontier.withColumn("_best", lit(None).cast("double"))
        join_key, cube_key, results = [*self.on, "_parent"], [*self.group, "_cube"], []
        while True:
            targets, n_bytes = checkpoint_with_size(targets.select(*self.group, *AXES))
            targets = targets.withColumn("_cube", sphere.cube_key(side))
            summaries = broadcast_if_small(self._summarize(targets, side, parent_side))
            if self.tags or side < parent_side:
                candidates = frontier.join(summaries, join_key).filter(predicate)
                frontier = checkpoint(self._tighten(candidates, frontier.columns))
                results.append(frontier)
                frontier = frontier.filter(self._could_improve(col("_bound"))).drop(
                    "_bound"
                )
            candidates, metrics = checkpoint_with_metrics(
                self._weigh(frontier.join(summaries, join_key).filter(predicate)),
                to_split=expr("count_if(_open AND NOT _is_leaf)"),
            )
            members = with_join_hint(
                targets.toDF(*[f"to_{name}" for name in targets.columns]), n_bytes
            )
            results += [
                candidates,
                self._scan(candidates.filter("_open AND _is_leaf"), members),
            ]
            if not metrics["to_split"]:
                break

            to_split = candidates.filter("_open AND NOT _is_leaf")
            targets = targets.join(
                broadcast_if_small(to_split.select(*cube_key).distinct()),
                cube_key,
                "semi",
            )
            frontier = to_split.drop("_is_leaf", "_open", "_bound").withColumnRenamed(
                "_cube", "_parent"
            )
            join_key = [*self.group, "_parent"]
            predicate = lit(True)
            parent_side = side
            side = side / _SPLITS_PER_SIDE

        distances = union_by_name(
            df.select(*self.key, "_best").filter("_best IS NOT NULL") for df in results
        )
        return distances.groupBy(*self.key).agg(F.min("_best").alias("_best"))

    def _summarize(
        self, targets: DataFrame, side: float, parent_side: float
    ) -> DataFrame:
        """Compute each cube's parent, bounding box, representative member and leaf flag."""
        is_leaf = (count("*") <= LEAF_POINTS) | lit(side < _MIN_SIDE_KM)
        cubes = targets.groupBy(
            *self.group, "_cube", sphere.cube_key(parent_side).alias("_parent")
        )
        return cubes.agg(is_leaf.alias("_is_leaf"), *sphere.bounding_box_aggregates())

    def _tighten(
        self, candidates: DataFrame, frontier_columns: Sequence[str]
    ) -> DataFrame:
        """Aggregate each frontier row's candidate cubes to their minimum ``_best`` and ``_bound``.

        When a row has many candidates, this partial aggregation keeps most of them out of the shuffle.
        """
        lower_bound = sphere.squared_chord_to_box()
        grouped = candidates.filter(self._could_improve(lower_bound)).groupBy(
            *[name for name in frontier_columns if name != "_best"]
        )
        return grouped.agg(
            F.min(self._best_with_member()).alias("_best"),
            F.min(lower_bound).alias("_bound"),
        )

    def _weigh(self, candidates: DataFrame) -> DataFrame:
        """Update each probe's ``_best`` from the representatives and flag cubes that could improve it as ``_open``."""
        columns = dict.fromkeys([*self.key, *self.group, *AXES, "_cube", "_is_leaf"])
        lower_bound = sphere.squared_chord_to_box()
        return (
            candidates.filter(self._could_improve(lower_bound))
            .select(
                *columns,
                lower_bound.alias("_bound"),
                self._best_with_member().alias("_seen"),
            )
            .withColumn("_best", F.min("_seen").over(Window.partitionBy(*self.key)))
            .withColumn("_open", self._could_improve(col("_bound")))
            .filter("_open OR _seen = _best")
            .drop("_seen")
        )

    def _scan(self, leaves: DataFrame, members: DataFrame) -> DataFrame:
        """Scan the members of leaf cubes. If only a radius is needed, stop at the first match."""
        same_cube = [col(name) == col(f"to_{name}") for name in (*self.group, "_cube")]
        distance = sphere.squared_chord_to("to_")
        if self.exact:
            return leaves.join(
                members, [*same_cube, self._could_improve(distance)]
            ).withColumn("_best", distance)
        limit = col("_limit")
        return (
            leaves.withColumn("_limit", explode(lit(self.limits)))
            .filter((col("_bound") <= limit) & self._could_improve(limit))
            .join(members, [*same_cube, distance <= limit], "semi")
            .withColumn("_best", limit)
        )

    def _best_with_member(self) -> Column:
        distance = sphere.squared_chord_to("member_")
        return least("_best", when(distance <= self.reach**2, distance))

    def _could_improve(self, distance: Column) -> Column:
        """Return whether a target at this distance would change the probe's result."""
        if self.exact:
            return coalesce(distance < col("_best"), distance <= self.reach**2)
        when_clauses = " ".join(
            f"WHEN _best IS NULL OR _best > {limit}D THEN {limit}D"
            for limit in reversed(self.limits)
        )
        return distance <= expr(f"CASE {when_clauses} ELSE -1 END")
