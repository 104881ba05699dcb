"""Low-dimensional k-means with multiple initializations for the cost of one pass.

A single initialization can converge to a poor local optimum, and MLlib's estimator supports
neither restarts nor custom initial centroids. Rows are therefore first aggregated onto a bounded
grid in feature space, where restarts are cheap. The best result is then refined on all rows.
Only per-cell and per-cluster aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.random import Generator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asinh,
    avg,
    col,
    count,
    floor,
    lit,
    stddev_pop,
    struct,
    var_pop,
    when,
)

from emberlake.operators.correlation import has_variation
from emberlake.runtime import checkpoint_with_metrics

_N_INIT = 30
_CONVERGENCE_TOLERANCE = 1e-3

# The grid starts at 6 cells per standard deviation, widening exponentially away from the mean. It is
# refined while too few cells are occupied, and coarsened while there are too many to collect.
_RESOLUTIONS = [6.0 * 8**power for power in range(16)]
_TARGET_CELLS = 64
MOST_CELLS = 10_000


def k_means(
    rows: DataFrame, features: Sequence[str], k: int, name: str, seed: int = 0
) -> DataFrame:
    """Cluster rows on standardized features and add the cluster id, 0 to k - 1, as column ``name``.

    Constant features are ignored. Cluster ids follow the sort order of the centroids.
    """
    moments = {
        f: struct(avg(f), when(has_variation(f), stddev_pop(f))) for f in features
    }
    rows, stats = checkpoint_with_metrics(rows, **moments)
    scaled = [(col(f) - mean) / stddev for f, (mean, stddev) in stats.items() if stddev]
    if not scaled:
        return rows.withColumn(name, lit(0))

    def aggregate_to_grid(resolution: float) -> tuple[np.ndarray, np.ndarray, float]:
        return _group_means(
            rows,
            scaled,
            struct(*[floor(asinh(value) * resolution + 0.5) for value in scaled]),
        )

    for resolution in _RESOLUTIONS:
        cell_means, counts, cost = aggregate_to_grid(resolution)
        if len(cell_means) >= _TARGET_CELLS or cost == 0:
            break
    while len(cell_means) > MOST_CELLS:
        resolution /= 2
        cell_means, counts, cost = aggregate_to_grid(resolution)
    rng = np.random.default_rng(seed)
    _, centroids = min(
        (_run_k_means_once(cell_means, counts, k, rng) for _ in range(_N_INIT)),
        key=lambda run: run[0],
    )

    cost = np.inf
    while True:
        previous_cost = cost
        centroids, _, cost = _group_means(
            rows, scaled, _nearest_centroid(scaled, centroids)
        )
        if cost >= previous_cost * (1 - _CONVERGENCE_TOLERANCE):
            break
    return rows.withColumn(
        name, _nearest_centroid(scaled, np.unique(centroids, axis=0))
    )


def _group_means(
    rows: DataFrame, scaled: Sequence[Column], group_key: Column
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each group's mean and row count, and the total within-group sum of squares.

    A result with more than :data:`MOST_CELLS` groups may be truncated.
    """
    means = array(*map(avg, scaled))
    variance = sum(map(var_pop, scaled))
    stats = sorted(
        rows.groupBy(group_key).agg(means, count("*"), variance).take(MOST_CELLS + 1)
    )
    _, centroids, counts, variances = map(np.array, zip(*stats))
    return centroids, counts, float(counts @ variances)


def _nearest_centroid(scaled: Sequence[Column], centroids: np.ndarray) -> Column:
    distances = array(
        *[
            sum((value - coord) ** 2 for value, coord in zip(scaled, centroid))
            for centroid in centroids.tolist()
        ]
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _run_k_means_once(
    points: np.ndarray, weights: np.ndarray, k: int, rng: Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means with k-means++ initialization and return the cost and centroids."""

    def squared_distances_to(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (values[:, None] - coords) ** 2
            for values, coords in zip(points.T, centroids.T)
        )

    initial_centroids = []
    sampling_weights = weights.astype(float)
    while len(initial_centroids) < k and sampling_weights.any():
        initial_centroids.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances_to(
            np.array(initial_centroids)
        ).min(axis=1)
    centroids = np.array(initial_centroids)
    cost = np.inf
    while True:
        distances = squared_distances_to(centroids)
        previous_cost = cost
        cost = float(weights @ distances.min(axis=1))
        labels = distances.argmin(axis=1)
        if cost >= previous_cost * (1 - _CONVERGENCE_TOLERANCE / 10):
            return cost, centroids
        for cluster in np.unique(labels):
            centroids[cluster] = np.average(
                points[labels == cluster], axis=0, weights=weights[labels == cluster]
            )
