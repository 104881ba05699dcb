"""Exact significance test for the co-occurrence of event days and fire days.

A region with fires on 28 of 30 days corroborates nearly every report, whatever causes the fires.
The null model therefore fixes each region's event days and number of fire days, and assigns the
fire days at random. The overlap is then hypergeometric, so no simulation is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    expr,
    get,
    least,
    lit,
    sequence,
    transform,
)

from emberlake.functions.numbers import totals
from emberlake.operators.joins import union_by_name
from emberlake.runtime import checkpoint
from emberlake.settings import DEFAULTS, DateSpan, Settings
from emberlake.workspace import Workspace

_COUNTS = ("event_days", "fire_days", "observed", "expected")

# ``chances[k]`` is the probability of an overlap of ``fewest + k`` days. The PMF of the sum over
# independent regions is the convolution of their PMFs. Only one short array per region is collected.
_TOTAL_PMF_SQL = """
    aggregate(sort_array(collect_list(chances)), array(1D), (so_far, next) ->
        transform(sequence(0, size(so_far) + size(next) - 2), total ->
            aggregate(sequence(0, size(next) - 1), 0D, (chance, own) ->
                chance + next[own] * coalesce(get(so_far, total - own), 0D))))
"""
_UPPER_TAIL_PROBABILITY_SQL = """
    least(1D, aggregate(filter(chances, (chance, k) -> fewest + k >= observed), 0D, (tail, chance) -> tail + chance))
"""


def compute_corroboration_significance(mart: DataFrame, window: DateSpan) -> DataFrame:
    """Compute exact upper-tail p-values for corroborated days, per region and overall (null ``region_name``)."""
    by_region = mart.filter(window.contains("day")).groupBy("region_name")
    counts = by_region.agg(
        count_if("has_events").alias("event_days"),
        count_if("has_detections").alias("fire_days"),
        count_if("corroborated").alias("observed"),
    )
    min_overlap = expr(f"greatest(event_days + fire_days - {window.days}, 0)")
    max_overlap = least("event_days", "fire_days")
    null_model_columns = {
        "expected": col("event_days") * col("fire_days") / window.days,
        "fewest": min_overlap,
        "chances": transform(
            sequence(min_overlap, max_overlap),
            lambda overlap: _hypergeometric_pmf(overlap, window.days),
        ),
    }
    regions = checkpoint(counts.withColumns(null_model_columns))
    overall = regions.agg(
        *totals(*_COUNTS, "fewest"), expr(_TOTAL_PMF_SQL).alias("chances")
    )
    return union_by_name([regions, overall]).selectExpr(
        "region_name", *_COUNTS, f"{_UPPER_TAIL_PROBABILITY_SQL} AS p_value"
    )


def corroboration_chance_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test whether events and fires co-occur more than expected by chance, given each region's fire frequency."""
    return compute_corroboration_significance(
        Workspace(spark, data_dir, settings).mart(), settings.window
    )


def _hypergeometric_pmf(overlap: Column, n_days: int) -> Column:
    """Return the probability that ``fire_days`` days drawn from ``n_days`` include exactly ``overlap`` event days."""
    log_factorials = lit([math.lgamma(n + 1) for n in range(n_days + 1)])

    def log_choose(n: Column, k: Column) -> Column:
        log_fact_n, log_fact_k, log_fact_n_minus_k = (
            get(log_factorials, number.cast("int")) for number in (n, k, n - k)
        )
        return log_fact_n - log_fact_k - log_fact_n_minus_k

    event_days = col("event_days")
    fire_days = col("fire_days")
    log_numerator = log_choose(event_days, overlap) + log_choose(
        n_days - event_days, fire_days - overlap
    )
    return exp(log_numerator - log_choose(lit(n_days), fire_days))
