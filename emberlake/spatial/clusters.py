"""Cluster points into persistent heat sources, fire complexes and conflict zones."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    unix_date,
)

from emberlake.functions.numbers import total
from emberlake.functions.planar import CELL, PIXEL_CELLS_PER_DEGREE, grid_cell
from emberlake.operators.components import with_component
from emberlake.operators.density import density_clusters
from emberlake.runtime import with_join_hint, checkpoint_with_metrics
from emberlake.settings import DEFAULTS, Settings
from emberlake.workspace import Workspace

PERSISTENT_MIN_DAYS = 10
ZONE_RADIUS_KM = 2
ZONE_MIN_EVENTS = 10

# Strides for packing x, y and day into one node ID, so that each neighbour's ID is at a fixed offset.
_X_STEP, _Y_STEP, _DAY_STEP = 1 << 42, 1 << 24, 1


def summarize_fire_history(fires: DataFrame) -> DataFrame:
    """Aggregate detections per cell of about 800 m: active days, night-time share and mean fire radiative power."""
    return (
        fires.withColumns(grid_cell(PIXEL_CELLS_PER_DEGREE))
        .groupBy(*CELL)
        .agg(
            count_distinct("day").alias("n_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("n_detections"),
            (count_if(col("daynight") == "N") / count("*")).alias("night_share"),
            avg("frp").alias("mean_frp"),
        )
    )


def find_persistent_heat_cells(
    fires: DataFrame, min_days: int = PERSISTENT_MIN_DAYS
) -> DataFrame:
    """Return the :func:`summarize_fire_history` rows for cells with detections on at least ``min_days`` days."""
    return summarize_fire_history(fires).filter(col("n_days") >= min_days)


def cluster_into_complexes(fires: DataFrame) -> DataFrame:
    """Return one row per fire complex: a connected component of active cell-days adjacent in space and time.

    A complex is identified by its first cell-day, ordered by day, ``cell_x`` and ``cell_y``.
    """
    node_id = (
        col("cell_x") * _X_STEP
        + col("cell_y").cast("bigint") * _Y_STEP
        + unix_date("day") * _DAY_STEP
    )
    nodes, metrics = checkpoint_with_metrics(
        fires.withColumns(grid_cell(PIXEL_CELLS_PER_DEGREE))
        .groupBy("day", *CELL)
        .agg(count("*").alias("n_detections"), F.sum("frp").alias("total_frp"))
        .withColumn("node", node_id),
        n_bytes=count("*") * 32,
    )
    offsets = (
        dx * _X_STEP + dy * _Y_STEP + days * _DAY_STEP
        for dx, dy, days in product((-1, 0, 1), repeat=3)
    )
    edges = (
        nodes.select(
            col("node").alias("src"),
            explode(lit([offset for offset in offsets if offset > 0])).alias("step"),
        )
        .withColumn("dst", col("src") + col("step"))
        .join(
            with_join_hint(nodes.select(col("node").alias("dst")), metrics["n_bytes"]),
            "dst",
            "semi",
        )
    )
    complexes = (
        with_component(nodes, edges)
        .groupBy("component")
        .agg(
            F.min(struct(col("day").alias("first_day"), *CELL)).alias("origin"),
            F.max("day").alias("last_day"),
            count_distinct(*CELL).alias("n_cells"),
            F.sum("n_detections").alias("n_detections"),
            total("total_frp").alias("total_frp"),
        )
    )
    return complexes.select(
        "origin.*", "last_day", "n_cells", "n_detections", "total_frp"
    )


def persistent_heat_sources(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find cells with detections on ten or more days, such as factories, which cause false corroboration."""
    return find_persistent_heat_cells(
        Workspace(spark, data_dir, settings).fire_points(measures=True)
    )


def fire_complexes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster detections adjacent in space and time into fire complexes, so that a large fire is counted once."""
    return cluster_into_complexes(
        Workspace(spark, data_dir, settings).fire_points(measures=True)
    )


def event_density_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster the window's events into conflict zones by density (ten or more within 2 km), ignoring boundaries."""
    events = Workspace(spark, data_dir, settings).event_points(settings.window)
    return density_clusters(events, "event_id_cnty", ZONE_RADIUS_KM, ZONE_MIN_EVENTS)
