"""Grouped Pearson and Spearman correlation. Undefined coefficients return null instead of raising."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    covar_pop,
    desc,
    expr,
    lead,
    lit,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from emberlake.functions.numbers import total
from emberlake.operators.joins import join_null_safe
from emberlake.operators.ranks import frequencies, mean_rank
from emberlake.runtime import broadcast_if_small, checkpoint_with_metrics

# Maximum number of distinct pairs to rank with window functions, which process each group in one task.
FEW_PAIRS = 20_000

# Deviations from 1 or -1 smaller than this are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-14

_SIDES = ("x", "y")


def has_variation(values: Column | str) -> Column:
    """Return an aggregate that checks for non-constant values. Unlike a variance, it has no rounding error."""
    return F.min(values) < F.max(values)


def pearson_r(x: Column, y: Column) -> Column:
    """Return an aggregate for the Pearson correlation of complete pairs, null if either variable is constant."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    r = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(has_variation(x) & has_variation(y), _clamp_correlation(r))


def count_pairs(
    rows: DataFrame, x: str, y: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return the distinct complete pairs as doubles ``x`` and ``y``, with their frequency ``n_pairs``."""
    pair_columns = [
        expr(f"double({name}) AS {side}") for name, side in zip((x, y), _SIDES)
    ]
    count = F.sum(weight) if weight else F.count("*")
    return (
        rows.dropna(subset=[x, y])
        .groupBy(*by, *pair_columns)
        .agg(count.alias("n_pairs"))
    )


def spearman(
    rows: DataFrame, x: str, y: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute the number of complete pairs ``n`` and their Spearman correlation ``rho`` per group.

    Ties get their average rank. Groups may be of any size: identical pairs are aggregated first,
    and if many remain, ranks are computed on the distinct values and joined back. ``weight`` names
    an optional column of frequency weights.
    """
    pairs, metrics = checkpoint_with_metrics(
        count_pairs(rows, x, y, by, weight), n=F.count("*")
    )
    ranked = (
        _rank_by_window(pairs, by)
        if metrics["n"] <= FEW_PAIRS
        else _rank_by_lookup(pairs, by)
    )
    return ranked.groupBy(*by).agg(
        total("n_pairs").alias("n"), _rank_correlation().alias("rho")
    )


def cross_correlation(
    series: DataFrame,
    x: str,
    y: str,
    order: str,
    lags: Iterable[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the Spearman correlation ``rho`` of x with y ``lag`` rows later, per series and lag.

    The ``n_pairs`` overlapping rows are re-ranked for each lag, and lags with no overlap are omitted.
    Each series is sorted in a single task, so this is intended for daily or weekly series.
    """
    series_window = Window.partitionBy(*by).orderBy(order)
    shifts = [
        struct(lit(lag).alias("lag"), lead(y, lag).over(series_window).alias("y"))
        for lag in lags
    ]
    pairs = (
        series.select(*by, col(x).alias("x"), array(*shifts).alias("shifts"))
        .selectExpr(*by, "x", "inline(shifts)", "1 AS n_pairs")
        .dropna(subset=list(_SIDES))
    )
    ranked = _rank_by_window(pairs, [*by, "lag"])
    return ranked.groupBy(*by, "lag").agg(
        F.sum("n_pairs").alias("n_pairs"), _rank_correlation().alias("rho")
    )


def _rank_by_window(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add zero-centred ``rank_x`` and ``rank_y``, computed as (pairs below - pairs above) / 2."""
    group_window = Window.partitionBy(*by)
    weight_sum = F.sum("n_pairs")
    return pairs.withColumns(
        {
            f"rank_{side}": (
                weight_sum.over(group_window.orderBy(side))
                - weight_sum.over(group_window.orderBy(desc(side)))
            )
            / 2
            for side in _SIDES
        }
    )


def _rank_by_lookup(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the same ranks as :func:`_rank_by_window` without sorting a whole group in a single task."""
    values = pairs.unpivot([*by, "n_pairs"], list(_SIDES), "side", "value")
    centred_rank = (mean_rank() - (col("total") + 1) / 2).alias("rank")
    value_frequencies = frequencies(values, "value", [*by, "side"], "n_pairs")
    ranks = broadcast_if_small(
        value_frequencies.select(*by, "side", "value", centred_rank)
    )
    for side in _SIDES:
        side_ranks = ranks.filter(col("side") == side).selectExpr(
            *by, f"value AS {side}", f"rank AS rank_{side}"
        )
        pairs = join_null_safe(pairs, side_ranks, [*by, side])
    return pairs


def _rank_correlation() -> Column:
    denominator = (
        "sqrt(sum(n_pairs * rank_x * rank_x) * sum(n_pairs * rank_y * rank_y))"
    )
    return _clamp_correlation(
        expr(f"try_divide(sum(n_pairs * rank_x * rank_y), {denominator})")
    )


def _clamp_correlation(r: Column) -> Column:
    return when(F.abs(r) > 1 - _ROUNDING_TOLERANCE, signum(r)).otherwise(r)
