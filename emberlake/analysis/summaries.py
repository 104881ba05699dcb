"""Aggregate the corroboration mart by corroboration state, by region and by day.

Here, the denominator of ``corroboration_rate`` is all of a region's days in the mart, including
detection-only days. It is therefore lower than the headline rate, which divides by event days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    log10,
    replace,
    row_number,
    try_divide,
    when,
)

from emberlake.functions.numbers import rounded_ratio, totals
from emberlake.runtime import checkpoint
from emberlake.settings import DEFAULTS, Settings
from emberlake.workspace import Workspace

# Below this many events, a region's detections per event are mostly noise.
MIN_EVENTS_TO_RANK = 50


def state_label() -> Column:
    """Which feeds a mart row has: ``both``, ``event only``, ``detection only`` or ``neither``."""
    return (
        when(col("has_events") & col("has_detections"), "both")
        .when(col("has_events"), "event only")
        .when(col("has_detections"), "detection only")
        .otherwise("neither")
    )


def count_states(mart: DataFrame) -> DataFrame:
    """Return the count and share of mart rows for each observed state."""
    state_counts = mart.groupBy(state_label().alias("state")).agg(
        count("*").alias("n_rows")
    )
    return state_counts.withColumn(
        "share",
        rounded_ratio(col("n_rows"), F.sum("n_rows").over(Window.partitionBy()), 3),
    )


def summarize_regions(mart: DataFrame) -> DataFrame:
    """Return each region's totals and ratios (rounded to two decimals), ranked by event volume."""
    return _region_totals(mart).select(
        "region_name",
        "events",
        "detections",
        "fatalities",
        "n_days",
        rounded_ratio(col("corroborated_days"), col("n_days"), 2).alias(
            "corroboration_rate"
        ),
        rounded_ratio(col("detections"), col("events"), 2).alias("det_per_event"),
        _row_number_by("events"),
    )


def rates_against_volume(mart: DataFrame, region_suffix: str) -> DataFrame:
    """Return each region's corroboration rate and log-scaled event volume, with a short plot label."""
    return _region_totals(mart).select(
        "region_name",
        replace("region_name", lit(region_suffix)).alias("short_label"),
        "events",
        log10("events").alias("log10_events"),
        "corroboration_rate",
        _row_number_by("events"),
    )


def rank_confounded(mart: DataFrame, min_events: int = MIN_EVENTS_TO_RANK) -> DataFrame:
    """Rank regions with at least ``min_events`` events by detections per event."""
    eligible = _region_totals(mart).filter(col("events") >= min_events)
    return eligible.withColumn(
        "det_per_event", try_divide("detections", "events")
    ).select(
        "region_name",
        "events",
        "detections",
        "det_per_event",
        "corroboration_rate",
        _row_number_by("det_per_event"),
    )


def national_series(mart: DataFrame) -> DataFrame:
    """Sum ``events`` and ``detections`` across all regions for each day in the mart."""
    return mart.groupBy("day").agg(
        F.sum("n_events").alias("events"), F.sum("n_detections").alias("detections")
    )


def days_with_grand_total(mart: DataFrame) -> DataFrame:
    """Return the national series plus a grand total row (null ``day``), even for empty input."""
    daily_series = checkpoint(
        national_series(mart).withColumn("n_days", lit(1).cast("bigint"))
    )
    grand_total = daily_series.agg(*totals("events", "detections", "n_days"))
    return daily_series.unionByName(grand_total, allowMissingColumns=True)


def state_composition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the mart's region-days with only events, only detections, both or neither."""
    return count_states(Workspace(spark, data_dir, settings).mart())


def region_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize events, detections, fatalities and corroboration per region, to surface outliers."""
    return summarize_regions(Workspace(spark, data_dir, settings).mart())


def rate_by_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return data for plotting each region's corroboration rate against its event volume."""
    return rates_against_volume(
        Workspace(spark, data_dir, settings).mart(), settings.region_suffix
    )


def confound_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank regions by detections per event, to flag where agricultural fires dominate the signal."""
    return rank_confounded(Workspace(spark, data_dir, settings).mart())


def daily_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return national daily event and detection counts, plus a grand total row (null ``day``)."""
    return days_with_grand_total(Workspace(spark, data_dir, settings).mart())


def _region_totals(mart: DataFrame) -> DataFrame:
    return mart.groupBy("region_name").agg(
        F.sum("n_events").alias("events"),
        F.sum("n_detections").alias("detections"),
        F.sum("fatalities").alias("fatalities"),
        count("*").alias("n_days"),
        count_if("corroborated").alias("corroborated_days"),
        (count_if("corroborated") / count("*")).alias("corroboration_rate"),
    )


def _row_number_by(measure: str) -> Column:
    """Number rows from 1 by descending ``measure``. The unpartitioned window is safe with one row per region."""
    return (
        row_number()
        .over(Window.orderBy(desc(measure), "region_name"))
        .cast("bigint")
        .alias("sort_position")
    )
