"""Poisson regression that detects when no unique, finite estimate exists.

MLlib's generalized linear model returns coefficients even when features are collinear or a
coefficient diverges. Newton's method exposes both cases and needs one aggregation per iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

_MAX_PASSES = 100
_CONVERGENCE_TOLERANCE = 1e-7
_MAX_CONDITION_NUMBER = 1e12


def fit_poisson(
    grouped_df: DataFrame, features: Sequence[str], count: str, exposure: str
) -> list[float] | None:
    """Return the maximum-likelihood coefficients, or ``None`` if there is no unique finite maximum.

    Each row represents ``exposure`` observations with identical features, whose counts sum to
    ``count``. The first feature must be the constant 1. ``grouped_df`` is scanned once per iteration.

    Raises:
        ArithmeticError: If the iteration limit is reached without convergence or detected divergence.
    """
    total_count, n_observations = grouped_df.selectExpr(
        f"sum({count})", f"sum({exposure})"
    ).first()
    if not total_count:
        return None
    best_log_likelihood = -np.inf
    weights = np.zeros(len(features))
    step = np.zeros(len(features))
    weights[0] = np.log(total_count / n_observations)
    for _ in range(_MAX_PASSES):
        log_likelihood, gradient, neg_hessian = _log_likelihood_with_derivatives(
            grouped_df, features, count, exposure, weights + step
        )
        if not log_likelihood >= best_log_likelihood - 1e-10 * abs(best_log_likelihood):
            step /= 4
            continue
        if np.linalg.cond(neg_hessian) > _MAX_CONDITION_NUMBER:
            return None
        best_log_likelihood = log_likelihood
        weights = weights + step
        step = np.linalg.solve(neg_hessian, gradient)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return (weights + step).tolist()
    raise ArithmeticError(
        f"the fit has neither converged nor run off after {_MAX_PASSES} passes"
    )


def _log_likelihood_with_derivatives(
    grouped_df: DataFrame,
    features: Sequence[str],
    count: str,
    exposure: str,
    weights: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log-likelihood, its gradient and its negative Hessian at ``weights``."""
    linear_predictor = " + ".join(
        f"{float(weight)!r}D * {feature}" for weight, feature in zip(weights, features)
    )
    sum_exprs = [f"{count} * _linear - _mean"]
    sum_exprs += [f"({count} - _mean) * {feature}" for feature in features]
    sum_exprs += [f"_mean * {a} * {b}" for a in features for b in features]
    fitted_df = grouped_df.selectExpr(
        "*",
        f"{linear_predictor} AS _linear",
        f"{exposure} * exp({linear_predictor}) AS _mean",
    )
    sums = np.array(
        fitted_df.selectExpr(*[f"sum({expr})" for expr in sum_exprs]).first()
    )
    n = len(features)
    return sums[0], sums[1 : n + 1], sums[n + 1 :].reshape(n, n)
