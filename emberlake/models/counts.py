"""Poisson regression of detection counts on event counts, controlling for prior-year fires."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, log1p, zeroifnull

from emberlake.functions.numbers import total
from emberlake.functions.planar import CELL, TOWN_CELLS_PER_DEGREE, grid_cell
from emberlake.operators.poisson import fit_poisson
from emberlake.operators.series import fill_missing_dates
from emberlake.runtime import checkpoint_with_metrics, create_small_dataframe
from emberlake.settings import DEFAULTS, DateSpan, Settings
from emberlake.spatial.grains import grid_mart
from emberlake.workspace import Workspace

# The model terms are an intercept and the log1p of each of these count columns.
COUNT_FEATURES = ("events_same_day", "events_day_before", "fires_year_before")


def build_observations(
    grid: DataFrame, prior_year_fires: DataFrame, window: DateSpan
) -> DataFrame:
    """Build one row of model counts per grid mart cell and day, excluding the window's first day."""
    prior_year_counts = (
        prior_year_fires.withColumns(grid_cell(TOWN_CELLS_PER_DEGREE))
        .groupBy(*CELL)
        .count()
    )
    return (
        fill_missing_dates(
            grid, CELL, "day", window.dates(), ["n_events", "n_detections"]
        )
        .withColumn(
            "events_day_before",
            lag("n_events").over(Window.partitionBy(*CELL).orderBy("day")),
        )
        .filter(col("day") > window.start)
        .join(prior_year_counts, list(CELL), "left")
        .withColumns(
            {
                "events_same_day": col("n_events"),
                "fires_year_before": zeroifnull("count"),
            }
        )
    )


def fit_detection_counts(cell_days: DataFrame) -> DataFrame:
    """Fit a Poisson model to :func:`build_observations` output. Coefficients are null if they cannot be estimated.

    Cell-days with identical features are aggregated first, so the fit iterates over a small table.
    """
    terms = {"intercept": lit(1.0)} | {name: log1p(name) for name in COUNT_FEATURES}
    aggregated = cell_days.groupBy(*COUNT_FEATURES).agg(
        F.sum("n_detections").alias("seen"), count("*").alias("n")
    )
    aggregated, metrics = checkpoint_with_metrics(
        aggregated.withColumns(terms), n=total("n")
    )
    coefficients = fit_poisson(aggregated, list(terms), count="seen", exposure="n")
    estimates = (
        [(coef, math.exp(coef)) for coef in coefficients]
        if coefficients
        else [(None, None)] * len(terms)
    )
    return create_small_dataframe(
        cell_days.sparkSession,
        [(term, metrics["n"], *estimate) for term, estimate in zip(terms, estimates)],
        "term string, n_observations bigint, coefficient double, rate_ratio double",
    )


def detection_count_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate how a cell's detection count varies with its same-day and previous-day event counts."""
    workspace = Workspace(spark, data_dir, settings)
    window = settings.window
    mart, source_df = grid_mart(workspace)
    return fit_detection_counts(
        build_observations(
            mart.build(source_df), workspace.fire_points(window.year_before()), window
        )
    )
