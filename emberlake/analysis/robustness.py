"""Robustness checks for the headline corroboration rate: sampling error, cloud cover and unrelated fires."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    median,
    sqrt,
    try_divide,
    when,
)

from emberlake.functions.numbers import Z_95, total, totals
from emberlake.functions.planar import CELL, PIXEL_CELLS_PER_DEGREE, grid_cell
from emberlake.layers import gold
from emberlake.operators.joins import join_lookup
from emberlake.operators.series import fill_missing_dates
from emberlake.settings import DEFAULTS, DateSpan, Settings
from emberlake.sources.schemas import DETECTIONS, EVENTS
from emberlake.spatial.clusters import find_persistent_heat_cells
from emberlake.spatial.land_use import build_region_and_parcel_indexes
from emberlake.workspace import Workspace

# Flag a day without detections as a gap if its probability at the region's median daily count is below this.
DETECTION_GAP_P_THRESHOLD = 0.01


def compute_rate_confidence_intervals(mart: DataFrame) -> DataFrame:
    """Compute a 95% confidence interval for the headline rate for each choice of independent sampling ``unit``.

    Rows are correlated by weather within a day and by land cover within a region. The standard error
    is that of a ratio estimator under cluster sampling; it is null if there is only one unit.
    """
    units_sql = """inline(array(
        struct('region-day' AS unit, region_name, day),
        struct('day' AS unit, NULL AS region_name, day),
        struct('region' AS unit, region_name, NULL AS day)))"""
    hits = col("hits")
    days = col("days")
    n_units = count("*")
    rate = F.sum(hits) / F.sum(days)
    squared_residuals = (
        F.sum(hits * hits)
        - 2 * rate * F.sum(hits * days)
        + rate * rate * F.sum(days * days)
    )
    standard_error = sqrt(
        greatest(squared_residuals, lit(0.0)) * try_divide(n_units, n_units - 1)
    ) / F.sum(days)
    return (
        mart.filter("has_events")
        .selectExpr(units_sql, "int(corroborated) AS hits", "1 AS days")
        .groupBy("unit", "region_name", "day")
        .agg(*totals("hits", "days"))
        .groupBy("unit")
        .agg(
            n_units.alias("n_units"),
            rate.alias("corroboration_rate"),
            standard_error.alias("standard_error"),
            when(n_units > 1, greatest(rate - Z_95 * standard_error, lit(0.0))).alias(
                "ci_low"
            ),
            when(n_units > 1, least(rate + Z_95 * standard_error, lit(1.0))).alias(
                "ci_high"
            ),
        )
    )


def find_anomalous_detection_gaps(mart: DataFrame, window: DateSpan) -> DataFrame:
    """Return region-days in the window that have no detections, where that is improbable for the region.

    ``chance_of_none`` is the Poisson probability of zero detections at the region's median daily count.
    """
    return (
        fill_missing_dates(
            mart, ["region_name"], "day", window.dates(), ["n_events", "n_detections"]
        )
        .withColumn(
            "usual_detections",
            median("n_detections").over(Window.partitionBy("region_name")),
        )
        .withColumn("chance_of_none", exp(-col("usual_detections")))
        .filter(
            (col("n_detections") == 0)
            & (col("chance_of_none") < DETECTION_GAP_P_THRESHOLD)
        )
        .drop("n_detections")
    )


def compute_rates_with_exclusions(
    events: DataFrame, detections: DataFrame, is_excluded: Column, window: DateSpan
) -> DataFrame:
    """Compute each region's share of event days with a detection, before and after dropping ``is_excluded`` detections."""
    mart = gold.corroboration_mart(
        window, place=["region_name", "left_out"], clip_detections=True
    ).build(
        {
            EVENTS: events.withColumn("left_out", lit(False)),
            DETECTIONS: detections.withColumn(
                "left_out", coalesce(is_excluded, lit(False))
            ),
        }
    )
    region_days = mart.groupBy("region_name", "day").agg(
        bool_or("has_events").alias("has_events"),
        F.sum("n_detections").alias("n_detections"),
        total(when(col("left_out"), col("n_detections"))).alias("n_left_out"),
    )
    region_totals = region_days.groupBy("region_name").agg(
        *totals("n_detections", "n_left_out"),
        count_if("has_events").alias("event_days"),
        expr("count_if(has_events AND n_detections > 0) AS corroborated_days"),
        expr("count_if(has_events AND n_detections > n_left_out) AS remaining_days"),
    )
    return region_totals.withColumns(
        {
            "rate_all": try_divide("corroborated_days", "event_days"),
            "rate_remaining": try_divide("remaining_days", "event_days"),
        }
    )


def corroboration_rate_interval(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute 95% confidence intervals for the headline rate, accounting for clustering by day or region."""
    return compute_rate_confidence_intervals(
        Workspace(spark, data_dir, settings).mart()
    )


def hidden_region_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the region-days on which cloud cover or an outage probably made corroboration impossible."""
    return find_anomalous_detection_gaps(
        Workspace(spark, data_dir, settings).mart(), settings.window
    )


def corroboration_without_cropland(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute each region's corroboration rate over the window, excluding detections on cropland.

    Detections with no matching parcel or with unknown land use are treated as non-cropland.
    """
    workspace = Workspace(spark, data_dir, settings)
    window = settings.window
    _, parcel_index = build_region_and_parcel_indexes(workspace)
    detections = parcel_index.locate(workspace.located(DETECTIONS, window))
    rates = compute_rates_with_exclusions(
        workspace.located(EVENTS, window),
        detections,
        col("land_use") == "cropland",
        window,
    )
    return rates.withColumnsRenamed(
        {
            "n_left_out": "n_cropland",
            "remaining_days": "non_crop_days",
            "rate_remaining": "rate_non_crop",
        }
    )


def corroboration_without_heat_sources(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute each region's corroboration rate over the window, excluding persistent heat sources."""
    workspace = Workspace(spark, data_dir, settings)
    window = settings.window
    gridded_detections = workspace.located(DETECTIONS, window).withColumns(
        grid_cell(PIXEL_CELLS_PER_DEGREE)
    )
    detections = join_lookup(
        gridded_detections,
        find_persistent_heat_cells(workspace.fire_points(measures=True)).select(
            *CELL, "n_days"
        ),
        CELL,
    )
    return compute_rates_with_exclusions(
        workspace.located(EVENTS, window), detections, col("n_days").isNotNull(), window
    )
