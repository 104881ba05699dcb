"""Exact ranks and quartiles of fire radiative power (FRP) across individual detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from emberlake.functions.numbers import total
from emberlake.operators.correlation import spearman
from emberlake.operators.joins import join_lookup, join_null_safe
from emberlake.operators.profile import QUARTILES
from emberlake.operators.ranks import frequencies, mean_rank, quantile_aggregates
from emberlake.runtime import checkpoint
from emberlake.settings import DEFAULTS, Settings
from emberlake.sources.schemas import DETECTIONS
from emberlake.workspace import Workspace


def rank_by_power(detections: DataFrame) -> DataFrame:
    """Rank detections by ascending FRP, overall and per sensor, dropping rows with null FRP.

    Ranks are computed on the distinct values; the detections are scanned three times but never sorted.
    """
    valid_detections = detections.select(*DETECTIONS.key, "frp").dropna(subset=["frp"])
    sensor_frequencies = frequencies(valid_detections, "frp", by=["sensor_source"])
    overall_ranks = frequencies(valid_detections, "frp").select(
        "frp", mean_rank().alias("power_rank")
    )
    ranks = overall_ranks.join(
        sensor_frequencies.select(
            "frp", "sensor_source", mean_rank().alias("sensor_rank")
        ),
        "frp",
    )
    return join_lookup(valid_detections, ranks, ["frp", "sensor_source"])


def describe_power(detections: DataFrame) -> DataFrame:
    """Compute FRP mean, quartiles and Spearman correlation with brightness, per sensor and time of day."""
    group_keys = ["sensor_source", "daynight"]
    value_counts = checkpoint(
        detections.groupBy(*group_keys, "frp", "bright_ti4").agg(
            count("*").alias("weight")
        )
    )
    n_frp = total(when(col("frp").isNotNull(), col("weight")))
    summary = value_counts.groupBy(*group_keys).agg(
        F.sum("weight").alias("n_rows"),
        n_frp.alias("n_frp"),
        try_divide(F.sum(col("frp") * col("weight")), n_frp).alias("mean_frp"),
    )
    quartile_exprs = quantile_aggregates(
        "frp", {f"{name}_frp": p for name, p in QUARTILES.items()}
    )
    quantiles = (
        frequencies(value_counts, "frp", group_keys, "weight")
        .groupBy(*group_keys)
        .agg(*quartile_exprs, F.max("frp").alias("max_frp"))
    )
    correlations = spearman(
        value_counts, "frp", "bright_ti4", group_keys, "weight"
    ).selectExpr(*group_keys, "rho AS brightness_rho")
    return join_null_safe(
        join_null_safe(summary, quantiles, group_keys, "left"),
        correlations,
        group_keys,
        "left",
    )


def detection_power_ranks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank detections by FRP, overall and per sensor. Ties get their average rank."""
    workspace = Workspace(spark, data_dir, settings)
    return rank_by_power(
        workspace.for_rereading(
            DETECTIONS, workspace.keyed_detections().select(*DETECTIONS.key, "frp")
        )
    )


def detection_power_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize FRP and its Spearman correlation with brightness, by sensor and time of day."""
    return describe_power(Workspace(spark, data_dir, settings).clean(DETECTIONS))
