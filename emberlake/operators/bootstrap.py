"""Percentile bootstrap confidence interval for the Spearman correlation.

A resample is fully described by the frequency of each distinct pair, so it is a single multinomial
draw. This is intended for count data with many repeated values: k distinct pairs of counts sum to
at least roughly k^1.5, so the frequency table stays small regardless of the row count. Each task
gets a copy of that table and computes a subset of the resamples.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, percentile, sequence, when

from emberlake.functions.numbers import total
from emberlake.operators.correlation import count_pairs
from emberlake.runtime import checkpoint_with_metrics

_OBSERVED_SAMPLE_ID = -1

# Target number of weights drawn per task, and the setup cost of each resample in the same units.
_PAIRS_PER_TASK = 2_000_000
_PAIRS_PER_START = 500


def spearman_interval(
    rows: DataFrame,
    x: str,
    y: str,
    n_resamples: int = 5000,
    seed: int = 42,
    level: float = 0.95,
) -> DataFrame:
    """Return one row with ``n``, ``rho``, ``n_resamples``, ``n_used``, ``ci_low`` and ``ci_high``.

    Each resample draws n pairs with replacement and is re-ranked. Resamples with an undefined
    correlation are skipped; ``n_used`` counts the rest. The result is deterministic for the same
    pairs and seed, regardless of row order or partitioning.
    """
    pairs, metrics = checkpoint_with_metrics(
        count_pairs(rows, x, y), distinct=count("*"), n=total("n_pairs")
    )
    n_tasks = min(
        1 + n_resamples,
        1 + n_resamples * (metrics["distinct"] + _PAIRS_PER_START) // _PAIRS_PER_TASK,
    )
    samples = _resample_in_tasks(pairs, n_resamples, seed, n_tasks)
    resampled_rho = when(col("sample") != _OBSERVED_SAMPLE_ID, col("rho"))
    return samples.agg(
        lit(metrics["n"]).cast("bigint").alias("n"),
        F.max(when(col("sample") == _OBSERVED_SAMPLE_ID, col("rho"))).alias("rho"),
        lit(n_resamples).cast("bigint").alias("n_resamples"),
        count(resampled_rho).alias("n_used"),
        percentile(resampled_rho, (1 - level) / 2).alias("ci_low"),
        percentile(resampled_rho, (1 + level) / 2).alias("ci_high"),
    )


def _resample_in_tasks(
    pairs: DataFrame, n_resamples: int, seed: int, n_tasks: int
) -> DataFrame:
    """Compute resamples in parallel. Each is seeded separately, so results don't depend on ``n_tasks``."""

    def resample(pair_counts: pa.Table) -> pa.Table:
        pair_counts = pair_counts.sort_by([("x", "ascending"), ("y", "ascending")])
        x, y = (
            np.unique(pair_counts[side].to_numpy(), return_inverse=True)[1]
            for side in "xy"
        )
        observed = pair_counts["n_pairs"].to_numpy()
        n = observed.sum()
        sample_ids = range(
            _OBSERVED_SAMPLE_ID + pair_counts["task"][0].as_py(), n_resamples, n_tasks
        )
        draws = (
            (
                observed
                if sample_id == _OBSERVED_SAMPLE_ID
                else np.random.default_rng([seed, sample_id]).multinomial(
                    n, observed / n
                )
            )
            for sample_id in sample_ids
        )
        rhos = [_weighted_rho(x, y, weights) for weights in draws]
        return pa.table(
            {
                "sample": pa.array(sample_ids, pa.int64()),
                "rho": pa.array(rhos, pa.float64()),
            }
        )

    replicated_pairs = pairs.withColumn(
        "task", explode(sequence(lit(0), lit(n_tasks - 1)))
    )
    return (
        replicated_pairs.repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(resample, "sample bigint, rho double")
    )


def _weighted_rho(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float | None:
    """Compute the Spearman correlation of weighted pairs encoded as zero-based dense ranks."""
    ranks = []
    for values in (x, y):
        tie_counts = np.bincount(values, weights)
        ranks.append(
            (np.cumsum(tie_counts) - (tie_counts + tie_counts.sum()) / 2)[values]
        )
    denominator = np.sqrt(
        (weights * ranks[0] ** 2).sum() * (weights * ranks[1] ** 2).sum()
    )
    return (
        float(np.clip((weights * ranks[0] * ranks[1]).sum() / denominator, -1, 1))
        if denominator
        else None
    )
