"""Corroboration at district and grid-cell grain, so that distant fires don't corroborate an event."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    floor,
    lit,
    try_divide,
    when,
)

from emberlake.functions.numbers import total, totals
from emberlake.functions.planar import (
    CELL,
    TOWN_CELLS_PER_DEGREE,
    grid_cell,
    has_valid_point,
)
from emberlake.layers import gold
from emberlake.operators.correlation import spearman
from emberlake.operators.joins import union_by_name
from emberlake.runtime import checkpoint, create_small_dataframe
from emberlake.settings import DEFAULTS, DateSpan, Settings
from emberlake.sources.schemas import FEEDS, Feed
from emberlake.workspace import Workspace

GRAINS_PER_DEGREE = (1, 8, 32, 128)
GRAINS_IN_DAYS = (1, 5, 30)

_GRAIN_COLUMNS = ["cells_per_degree", "period_days"]
_COUNT_COLUMNS = ("n_events", "n_detections")
_DISTRICT_COLUMN_MAPPING = {"feature_no": "district_no", "region_name": "district_name"}


def district_mart(workspace: Workspace) -> tuple[gold.Mart, dict[Feed, DataFrame]]:
    """Return the district corroboration mart and its input rows. Districts that share a name remain distinct."""
    district_index = workspace.boundary_index(workspace.settings.district_layer)
    window = workspace.settings.window
    mart = gold.corroboration_mart(
        window,
        "districts",
        list(_DISTRICT_COLUMN_MAPPING.values()),
        clip_detections=True,
    )
    return mart, {
        feed: district_index.locate(workspace.clean(feed, window)).withColumnsRenamed(
            _DISTRICT_COLUMN_MAPPING
        )
        for feed in FEEDS
    }


def grid_mart(workspace: Workspace) -> tuple[gold.Mart, dict[Feed, DataFrame]]:
    """Return the grid-cell corroboration mart and its input rows."""
    cell_columns = grid_cell(TOWN_CELLS_PER_DEGREE)
    window = workspace.settings.window
    mart = gold.corroboration_mart(window, "grid", CELL, clip_detections=True)
    return mart, {
        feed: workspace.clean(feed, window)
        .filter(has_valid_point())
        .withColumns(cell_columns)
        for feed in FEEDS
    }


def compare_grains(events: DataFrame, fires: DataFrame, window: DateSpan) -> DataFrame:
    """Compute the corroboration rate and rank correlation for each combination of cell size and period."""
    unit_counts = _aggregate_all_grains(events, fires, window)
    frequencies = checkpoint(
        unit_counts.groupBy(*_GRAIN_COLUMNS, *_COUNT_COLUMNS).agg(
            count("*").alias("units")
        )
    )
    grains = list(product(GRAINS_PER_DEGREE, GRAINS_IN_DAYS))
    rates = (
        union_by_name(
            [
                create_small_dataframe(
                    events.sparkSession, grains, "cells_per_degree int, period_days int"
                ),
                frequencies,
            ]
        )
        .transform(gold.with_flags)
        .groupBy(*_GRAIN_COLUMNS)
        .agg(
            total("units").alias("n_units"),
            total(when(col("has_events"), col("units"))).alias("event_units"),
            total(when(col("corroborated"), col("units"))).alias("corroborated_units"),
        )
        .withColumn(
            "corroboration_rate", try_divide("corroborated_units", "event_units")
        )
    )
    return rates.join(
        spearman(frequencies, *_COUNT_COLUMNS, by=_GRAIN_COLUMNS, weight="units").drop(
            "n"
        ),
        _GRAIN_COLUMNS,
        "left",
    )


def district_corroboration_mart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and return the corroboration mart per district and day of the window."""
    workspace = Workspace(spark, data_dir, settings)
    mart, rows_by_feed = district_mart(workspace)
    return mart.store(workspace.lake, rows_by_feed)


def grid_corroboration_mart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and return the corroboration mart per grid cell (about 3 km) and day of the window."""
    workspace = Workspace(spark, data_dir, settings)
    mart, rows_by_feed = grid_mart(workspace)
    return mart.store(workspace.lake, rows_by_feed)


def corroboration_by_grain(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how the corroboration rate and correlation vary with spatial and temporal resolution."""
    workspace = Workspace(spark, data_dir, settings)
    window = settings.window
    return compare_grains(
        workspace.event_points(window), workspace.fire_points(window), window
    )


def _aggregate_all_grains(
    events: DataFrame, fires: DataFrame, window: DateSpan
) -> DataFrame:
    """Count events and detections per cell and period once at the finest grain, then roll up to coarser grains."""
    max_resolution = max(GRAINS_PER_DEGREE)
    counts = union_by_name(
        df.withColumns(
            grid_cell(max_resolution)
            | {"period": datediff(date_column, lit(window.start))}
        )
        .groupBy(*CELL, "period")
        .agg(count("*").alias(count_column))
        for df, date_column, count_column in zip(
            (events, fires), ("event_date", "day"), _COUNT_COLUMNS
        )
    )
    coarse_cell_columns = {
        name: floor(col(name) * col("cells_per_degree") / max_resolution)
        for name in CELL
    }
    return (
        counts.withColumn("cells_per_degree", explode(lit(list(GRAINS_PER_DEGREE))))
        .withColumn("period_days", explode(lit(list(GRAINS_IN_DAYS))))
        .withColumns(coarse_cell_columns | {"period": expr("period DIV period_days")})
        .groupBy(*_GRAIN_COLUMNS, *CELL, "period")
        .agg(*totals(*_COUNT_COLUMNS))
    )
