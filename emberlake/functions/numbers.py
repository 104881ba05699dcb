"""Sums, ratios and tail probabilities with well-defined results for empty and degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    expr,
    greatest,
    java_method,
    lit,
    try_divide,
    when,
)

SMALLEST_P_VALUE = 1e-300

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def totals(*column_names: str) -> list[Column]:
    """Return the :func:`total` of each column, aliased to the column's name."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in column_names]


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return the exact ratio of two counts, rounded half to even, or null if undefined.

    Uses decimal division because doubles would shift an exact tie such as 3/200 slightly off the midpoint.
    """
    ratio = try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return bround(ratio, decimals).cast("double")


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return the two-sided p-value of a correlation ``r`` over ``n`` pairs, using Student's t-distribution.

    The p-value equals the regularized incomplete beta function I(1 - r^2; (n - 2) / 2, 1 / 2),
    computed by the Commons Math library that ships with Spark. Null for fewer than three pairs.
    """
    p_value = java_method(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        greatest((1 - r) * (1 + r), lit(0.0)),
        (n - 2) / 2,
        lit(0.5),
    ).cast("double")
    return when(
        r.isNotNull() & (n >= 3),
        when(p_value < SMALLEST_P_VALUE, 0.0).otherwise(p_value),
    )
