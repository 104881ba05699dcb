"""Exploratory data profiling: row counts, missing values, ranges and distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from emberlake.layers import gold, silver
from emberlake.operators import profile
from emberlake.operators.joins import union_with_label
from emberlake.plans import builds
from emberlake.settings import DEFAULTS, Settings
from emberlake.workspace import Workspace

N_BINS = 40

_DAILY = "corroboration_mart"
_WEEKLY = "events_by_region_week"


def profile_mart(
    df: DataFrame, table_name: str, date_column: str, measures: Sequence[str]
) -> DataFrame:
    """Return one row with a mart's row count, date range, negative value count and distinct region count."""
    negative_counts = [
        count_if(col(name) < 0) for name in silver.existing_columns(df, measures)
    ]
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("n_rows"),
        F.min(date_column).alias("first_date"),
        F.max(date_column).alias("last_date"),
        sum(negative_counts, lit(0).cast("bigint")).alias("n_negative"),
        count_distinct("region_name").alias("n_regions"),
    )


def check_marts(mart: DataFrame, weekly: DataFrame) -> DataFrame:
    """Run :func:`profile_mart` on both marts and union the results."""
    daily_profile = profile_mart(mart, _DAILY, "day", gold.DAILY_MEASURES)
    return daily_profile.unionByName(
        profile_mart(weekly, _WEEKLY, "week_start", gold.WEEKLY_MEASURES)
    )


def describe_marts(mart: DataFrame, weekly: DataFrame) -> DataFrame:
    """Compute summary statistics for both marts. ``week_start`` is in epoch days, with a null standard deviation."""
    unpivoted = {
        _DAILY: profile.melt(mart, gold.DAILY_MEASURES),
        _WEEKLY: profile.melt(
            weekly, ["iso_year", "iso_week", "week_start", *gold.WEEKLY_MEASURES]
        ),
    }
    stats = profile.describe(
        union_with_label("table_name", unpivoted), ["table_name", "column_name"]
    )
    return stats.withColumn(
        "stddev_value", when(col("column_name") != "week_start", col("stddev_value"))
    )


def bin_measures(mart: DataFrame) -> DataFrame:
    """Compute a histogram of each measure in the corroboration mart."""
    return profile.histograms(mart, gold.DAILY_MEASURES, N_BINS).withColumnRenamed(
        "column_name", "measure"
    )


def measure_skewness(mart: DataFrame) -> DataFrame:
    """Compute the sample skewness of each measure in the corroboration mart."""
    return profile.skewness(mart, gold.DAILY_MEASURES).withColumnRenamed(
        "column_name", "measure"
    )


def table_shape(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each column of the stored silver and gold tables with its type and missing values."""
    workspace = Workspace(spark, data_dir, settings)
    builds.refresh_lake(workspace)
    tables = builds.stored_tables(workspace)
    return union_with_label(
        "table_name", {name: profile.shape(df) for name, df in tables.items()}
    )


def mart_quality_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report date coverage, negative measures and region counts for both marts. Findings do not fail the job."""
    workspace = Workspace(spark, data_dir, settings)
    return check_marts(workspace.mart(), workspace.weekly())


def mart_describe(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each numeric column of both marts with mean, standard deviation and exact quartiles."""
    workspace = Workspace(spark, data_dir, settings)
    return describe_marts(workspace.mart(), workspace.weekly())


def mart_histograms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a histogram with 40 equal-width bins for each measure in the corroboration mart."""
    return bin_measures(Workspace(spark, data_dir, settings).mart())


def mart_skewness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the skewness of the mart's measures, which motivates the use of rank correlation."""
    return measure_skewness(Workspace(spark, data_dir, settings).mart())
