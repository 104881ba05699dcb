"""Correlations between events and fire detections, with confidence intervals and lag analysis.

The mart has no row for a region-day without events or detections. These days are excluded unless
a function states that it fills them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    ln,
    regr_slope,
    struct,
    when,
)

from emberlake.analysis.summaries import national_series
from emberlake.functions.numbers import correlation_p_value
from emberlake.operators.bootstrap import spearman_interval
from emberlake.operators.correlation import (
    cross_correlation,
    pearson_r,
    spearman,
    has_variation,
)
from emberlake.operators.joins import union_by_name
from emberlake.operators.series import fill_missing_dates
from emberlake.runtime import checkpoint, create_small_dataframe
from emberlake.settings import DEFAULTS, DateSpan, Settings
from emberlake.workspace import Workspace

LAGS = range(-3, 4)
COUNTS = ("n_events", "n_detections")


def correlate_counts(mart: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations of event and detection counts, with two-sided p-values."""
    mart = checkpoint(mart.select(*COUNTS))
    pearson_df = mart.agg(
        lit("pearson").alias("method"),
        count("*").alias("n"),
        pearson_r(*map(col, COUNTS)).alias("coefficient"),
    )
    spearman_df = spearman(mart, *COUNTS).select(
        lit("spearman").alias("method"), "n", col("rho").alias("coefficient")
    )
    return union_by_name([pearson_df, spearman_df]).withColumn(
        "p_value", correlation_p_value(col("coefficient"), col("n"))
    )


def count_interval(mart: DataFrame) -> DataFrame:
    """Bootstrap a 95% confidence interval for the counts' Spearman correlation from 5,000 resamples."""
    return spearman_interval(mart, *COUNTS, n_resamples=5000, seed=42)


def correlate_measures(mart: DataFrame) -> DataFrame:
    """Compute the Spearman correlation for every ordered pair of the mart's four measures.

    Fire radiative power is rounded first, so floating-point summation order does not break ties.
    """
    measures = {
        name: col(name).cast("double")
        for name in ("n_events", "fatalities", "n_detections")
    }
    measures["total_frp"] = F.round("total_frp", 4)
    measure_pairs = [(a, b) for a in measures for b in measures]
    upper_triangle = [
        struct(
            lit(a).alias("low"),
            lit(b).alias("high"),
            measures[a].alias("a"),
            measures[b].alias("b"),
        )
        for a, b in measure_pairs
        if a <= b
    ]
    correlations = spearman(
        mart.select(inline(array(*upper_triangle))), "a", "b", by=["low", "high"]
    )
    matrix = create_small_dataframe(
        mart.sparkSession,
        [(a, b, min(a, b), max(a, b)) for a, b in measure_pairs],
        "measure_a string, measure_b string, low string, high string",
    )
    return (
        matrix.join(correlations, ["low", "high"], "left")
        .drop("low", "high")
        .fillna({"n": 0})
    )


def correlate_national_lags(mart: DataFrame) -> DataFrame:
    """Cross-correlate national daily events and detections. Lags count rows, so missing days are skipped."""
    correlations = cross_correlation(
        national_series(mart), "events", "detections", "day", LAGS
    )
    lags = create_small_dataframe(
        mart.sparkSession, [(lag,) for lag in LAGS], "lag int"
    )
    return _with_p_value(
        lags.join(correlations, "lag", "left").fillna({"n_pairs": 0})
    ).withColumnRenamed("lag", "lag_rows")


def correlate_regional_lags(mart: DataFrame, window: DateSpan) -> DataFrame:
    """Cross-correlate events and detections per region at daily lags, filling missing days in the window."""
    series = fill_missing_dates(mart, ["region_name"], "day", window.dates(), COUNTS)
    correlations = cross_correlation(series, *COUNTS, "day", LAGS, by=["region_name"])
    return _with_p_value(correlations).withColumnRenamed("lag", "lag_days")


def fit_power_law(mart: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log detections on log events, using rows that have both."""
    x, y = (when(col("corroborated"), ln(name)) for name in COUNTS)
    slope = when(
        has_variation(x), when(has_variation(y), regr_slope(y, x)).otherwise(0.0)
    )
    return mart.agg(
        count(x).alias("n"),
        count_if(~col("corroborated")).alias("n_excluded"),
        slope.alias("slope"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        (pearson_r(x, y) ** 2).alias("r_squared"),
    )


def event_detection_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test whether event and detection counts are correlated across region-days."""
    return correlate_counts(Workspace(spark, data_dir, settings).mart())


def bootstrap_spearman_ci(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the Spearman correlation of events and detections."""
    return count_interval(Workspace(spark, data_dir, settings).mart())


def spearman_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the Spearman correlation matrix of the mart's four measures."""
    return correlate_measures(Workspace(spark, data_dir, settings).mart())


def lagged_spearman(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-correlate events and detections nationwide. A positive lag means detections follow events."""
    return correlate_national_lags(Workspace(spark, data_dir, settings).mart())


def regional_lagged_spearman(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-correlate events and detections by calendar day within each region."""
    return correlate_regional_lags(
        Workspace(spark, data_dir, settings).mart(), settings.window
    )


def loglog_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a log-log regression to measure how much of the variance in detections is explained by events."""
    return fit_power_law(Workspace(spark, data_dir, settings).mart())


def _with_p_value(correlations: DataFrame) -> DataFrame:
    return correlations.withColumn(
        "p_value", correlation_p_value(col("rho"), col("n_pairs"))
    )
