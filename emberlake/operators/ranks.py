"""Exact ranks and quantiles without sorting a whole group in one task.

Duplicate values are counted before the shuffle. The distinct values are then range-partitioned
evenly: each partition is summed independently, and only partition totals are combined per group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    spark_partition_id,
    when,
    zeroifnull,
)

from emberlake.operators.joins import join_null_safe
from emberlake.runtime import checkpoint


def with_cumulative_weight(
    df: DataFrame,
    by: Sequence[str],
    bucket_col: str,
    order_by: str | list[str],
    weight_col: str,
) -> DataFrame:
    """Add ``below``, the cumulative weight of the group's preceding rows, and ``total``, the group's total weight.

    Rows are ordered by ``bucket_col``, then ``order_by``. A task sorts one bucket, or one row per bucket.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*by)
    offsets_df = (
        df.groupBy(*by, bucket_col)
        .agg(F.sum(weight_col).alias("_weight"))
        .select(
            *by,
            bucket_col,
            F.sum("_weight")
            .over(group_window.orderBy(bucket_col).rowsBetween(*preceding_frame))
            .alias("_offset"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    bucket_window = (
        Window.partitionBy(*by, bucket_col)
        .orderBy(order_by)
        .rowsBetween(*preceding_frame)
    )
    cumulative_df = df.withColumn("_within", F.sum(weight_col).over(bucket_window))
    return (
        join_null_safe(cumulative_df, offsets_df, [*by, bucket_col])
        .withColumn("below", zeroifnull("_offset") + zeroifnull("_within"))
        .drop("_offset", "_within")
    )


def with_running_total(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], weight_col: str
) -> DataFrame:
    """Apply :func:`with_cumulative_weight` over even range partitions, so large groups are split across tasks."""
    # Range boundaries are sampled, so checkpoint to keep them consistent across both uses.
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    return with_cumulative_weight(
        partitioned_df, by, "_range", list(order_by), weight_col
    ).drop("_range")


def frequencies(
    df: DataFrame, value_col: str, by: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Build a frequency table with one row per group and distinct non-null value of ``value_col``.

    Within a group, ``n`` counts rows with that value, ``below`` rows with a smaller value and ``total``
    all non-null rows. If ``weight_col`` is given, weights are summed instead of counting rows.
    """
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg((F.sum(weight_col) if weight_col else count("*")).alias("n"))
    )
    return with_running_total(counts_df, by, [value_col], "n")


def mean_rank() -> Column:
    """Return the 1-based rank of a :func:`frequencies` row. Tied values share their mean rank."""
    return col("below") + (col("n") + 1) / 2


def quantile_aggregates(value_col: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return aggregate expressions for the named exact quantiles of a :func:`frequencies` group.

    Quantile p is interpolated linearly at position p * (n - 1) of the sorted values.
    """

    def value_at(position: Column) -> Column:
        return F.max(when(col("below") <= position, col(value_col).cast("double")))

    aggregates = []
    for name, p in quantiles.items():
        position = (col("total") - 1) * p
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        aggregates.append((lower + (upper - lower) * F.max(position % 1)).alias(name))
    return aggregates
