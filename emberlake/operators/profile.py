"""Data profiling for any table: shape, missing values, summary statistics and histograms."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    nanvl,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from emberlake.operators.correlation import has_variation
from emberlake.operators.joins import join_null_safe
from emberlake.operators.ranks import frequencies, quantile_aggregates
from emberlake.runtime import checkpoint, create_small_dataframe

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# HyperLogLog sketches use 2^14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], list[Column]],
) -> DataFrame:
    """Compute the aggregates for every column in a single pass, returning one row per ``column_name``."""
    column_stats = [
        struct(lit(name).alias("column_name"), *build_aggregates(name))
        for name in columns
    ]
    return df.agg(array(*column_stats).alias("found")).select(inline("found"))


def shape(df: DataFrame) -> DataFrame:
    """Return each column's type and non-null and null counts, with the table's dimensions. NaN counts as null."""
    dtypes = dict(df.dtypes)

    def build_aggregates(name: str) -> list[Column]:
        value = (
            nanvl(name, lit(None)) if dtypes[name] in ("double", "float") else col(name)
        )
        return [
            lit(dtypes[name]).alias("data_type"),
            lit(len(dtypes)).alias("n_columns"),
            count("*").alias("n_rows"),
            count(value).alias("n_non_null"),
            (count("*") - count(value)).alias("n_null"),
        ]

    return aggregate_per_column(df, df.columns, build_aggregates)


def distinct_sketch(hash_col: Column | str) -> Column:
    """Aggregate the non-null hashes into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(hash_col, SKETCH_BITS)


def approximate_cardinalities(df: DataFrame) -> DataFrame:
    """Return each column's exact null count and approximate count of distinct non-null values."""
    hashes = array(
        *[expr(f"nvl2({name}, xxhash64({name}), NULL)") for name in df.columns]
    )
    stats_df = (
        df.select(posexplode(hashes).alias("column_no", "hash"))
        .groupBy("column_no")
        .agg(
            count("*").alias("n_rows"),
            (count("*") - count("hash")).alias("n_null"),
            hll_sketch_estimate(distinct_sketch("hash")).alias("approx_distinct"),
        )
    )
    columns_df = create_small_dataframe(
        df.sparkSession,
        list(enumerate(df.columns)),
        "column_no int, column_name string",
    )
    return columns_df.join(stats_df, "column_no", "left").drop("column_no").fillna(0)


def skewness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's bias-corrected skewness: null for fewer than three values, 0 if constant."""

    def build_aggregates(name: str) -> list[Column]:
        n = count(name)
        corrected = F.skewness(name) * sqrt(n * (n - 1.0)) / (n - 2)
        return [
            n.alias("n"),
            when(n >= 3, when(has_variation(name), corrected).otherwise(0.0)).alias(
                "sample_skewness"
            ),
        ]

    return aggregate_per_column(df, columns, build_aggregates)


def melt(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns into rows of ``column_name`` and numeric ``value``. Dates become Unix epoch days.

    One null placeholder row is added per column, so every column appears even if the input is empty.
    """
    dtypes = dict(df.dtypes)
    numeric_cols = [
        (unix_date(c) if dtypes[c] == "date" else col(c)).cast("double").alias(c)
        for c in columns
    ]
    placeholders = create_small_dataframe(
        df.sparkSession,
        [(c, None) for c in columns],
        "column_name string, value double",
    )
    return (
        df.select(*numeric_cols)
        .unpivot([], list(columns), "column_name", "value")
        .unionByName(placeholders)
    )


def describe(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of ``value`` per group."""
    df = checkpoint(df)
    moments = df.groupBy(*by).agg(
        count("value").alias("n"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("stddev_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    quartiles = (
        frequencies(df, "value", by)
        .groupBy(*by)
        .agg(*quantile_aggregates("value", QUARTILES))
    )
    return join_null_safe(moments, quartiles, by, "left").select(
        *by, "n", "mean_value", "stddev_value", "min_value", *QUARTILES, "max_value"
    )


def histograms(df: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Count values in equal-width bins between each column's min and max, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. A constant
    column spans its value plus or minus 0.5. A column without finite values has no bins.
    Values are compared by their decimal representation, and the edges are exact fractions of those.
    """
    value = col("value")
    finite_df = checkpoint(melt(df, columns).filter(F.abs(value) < math.inf))
    bins, bin_no = [], lit(None).cast("int")
    for name, min_value, max_value in (
        finite_df.groupBy("column_name").agg(F.min(value), F.max(value)).collect()
    ):
        padding = Fraction(1, 2) if min_value == max_value else 0
        low, high = (
            Fraction(repr(min_value)) - padding,
            Fraction(repr(max_value)) + padding,
        )
        edges = [low + (high - low) * i / n_bins for i in range(n_bins + 1)]
        bins += [
            (name, i, float(a), float(b))
            for i, (a, b) in enumerate(pairwise(edges), start=1)
        ]
        lower_bounds = ", ".join(
            f"{_min_double_at_or_above(edge)!r}D" for edge in edges[:-1]
        )
        bin_expr = expr(f"size(filter(array({lower_bounds}), start -> value >= start))")
        bin_no = when(col("column_name") == name, bin_expr).otherwise(bin_no)
    counts_df = finite_df.groupBy("column_name", bin_no.alias("bin_no")).agg(
        count("*").alias("n_rows")
    )
    bins_df = create_small_dataframe(
        df.sparkSession,
        bins,
        "column_name string, bin_no int, bin_low double, bin_high double",
    )
    return bins_df.join(counts_df, ["column_name", "bin_no"], "left").withColumn(
        "n_rows", zeroifnull("n_rows")
    )


def _min_double_at_or_above(edge: Fraction) -> float:
    """Return the smallest double whose decimal representation is at least ``edge``."""
    nearest = float(edge)
    return (
        nearest
        if Fraction(repr(nearest)) >= edge
        else math.nextafter(nearest, math.inf)
    )
