"""Unsupervised clustering of grid cells into fire regimes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, ln

from emberlake.functions.planar import CELL
from emberlake.operators.kmeans import k_means
from emberlake.settings import DEFAULTS, Settings
from emberlake.spatial.clusters import summarize_fire_history
from emberlake.workspace import Workspace

N_REGIMES = 4
FEATURES = ("log_days", "night_share", "mean_log_frp")


def assign_regimes(fires: DataFrame, n_regimes: int = N_REGIMES) -> DataFrame:
    """Assign a ``regime`` to each cell with fires, using k-means on frequency, night share and intensity."""
    cells = summarize_fire_history(
        fires.filter(col("frp") > 0).withColumn("frp", ln("frp"))
    )
    features = cells.select(*CELL, ln("n_days"), "night_share", "mean_frp").toDF(
        *CELL, *FEATURES
    )
    return k_means(features, FEATURES, n_regimes, "regime")


def fire_regime_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster cells into four fire regimes, such as persistent night-time heat or one-off daytime fires."""
    return assign_regimes(
        Workspace(spark, data_dir, settings).fire_points(measures=True)
    )
