"""Approximate aggregations using fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from emberlake.functions.dates import utc_date, week_start
from emberlake.functions.planar import PIXEL_CELLS_PER_DEGREE, grid_cell
from emberlake.operators.joins import union_with_label
from emberlake.operators.profile import approximate_cardinalities, distinct_sketch
from emberlake.settings import DEFAULTS, Settings
from emberlake.sources.schemas import DETECTIONS, EVENTS, FEEDS
from emberlake.workspace import Workspace

POWER_QUANTILES = {"p50_frp": 0.5, "p90_frp": 0.9, "p99_frp": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# With this many counters, the error of an estimated count is below 0.03% of the total row count.
_MAX_ITEMS_TRACKED = 10_000
_PARTIAL_SKETCHES = 64


def estimate_power_quantiles(detections: DataFrame) -> DataFrame:
    """Estimate fire radiative power quantiles per region and overall (null ``region_name``)."""
    estimates = percentile_approx(
        "frp", list(POWER_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        detections.dropna(subset=["region_name", "frp"])
        .rollup("region_name")
        .agg(
            count("*").alias("n"),
            *[estimates[i].alias(name) for i, name in enumerate(POWER_QUANTILES)],
        )
    )


def estimate_burning_cells(detections: DataFrame) -> DataFrame:
    """Estimate distinct grid cells with detections per region and week. Null grouping keys mark totals.

    Totals merge the weekly HyperLogLog sketches, so a cell detected in several weeks counts once.
    """
    cell_hash = xxhash64(*grid_cell(PIXEL_CELLS_PER_DEGREE).values())
    sketches = (
        detections.dropna(subset=["region_name", "acq_datetime"])
        .groupBy(
            "region_name", week_start(utc_date("acq_datetime")).alias("week_start")
        )
        .agg(count("*").alias("n"), distinct_sketch(cell_hash).alias("cells"))
    )
    return sketches.cube("region_name", "week_start").agg(
        F.sum("n").alias("n_detections"),
        hll_sketch_estimate(hll_union_agg("cells")).alias("approx_cells"),
    )


def estimate_frequent_locations(
    events: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return the locations estimated to account for at least ``min_share`` of the events.

    Sketches are merged in two stages, so no single task receives a sketch from every partition.
    """
    partial_sketches = (
        events.filter("event_id_cnty IS NOT NULL AND location != ''")
        .withColumn("merger", spark_partition_id() % _PARTIAL_SKETCHES)
        .groupBy("merger")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(location, {_MAX_ITEMS_TRACKED})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so empty input yields no rows; Spark can't estimate from an empty sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("n").alias("n_total"),
        expr(f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED})").alias("sketch"),
    )
    top_locations = merged.select(
        "n_total", inline(expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})"))
    )
    return top_locations.filter(col("count") >= min_share * col("n_total")).selectExpr(
        "item AS location", "count AS approx_events", "n_total"
    )


def approx_bronze_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile both bronze tables in one pass each: null counts and approximate cardinality per column."""
    workspace = Workspace(spark, data_dir, settings)
    profiles = {
        feed.bronze_input: approximate_cardinalities(workspace.bronze(feed))
        for feed in FEEDS
    }
    return union_with_label("table_name", profiles)


def approx_power_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate p50, p90 and p99 fire radiative power per region and overall."""
    return estimate_power_quantiles(
        Workspace(spark, data_dir, settings).located(DETECTIONS)
    )


def approx_burning_cells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct grid cells with detections per region and week, with subtotals and a grand total."""
    return estimate_burning_cells(
        Workspace(spark, data_dir, settings).located(DETECTIONS)
    )


def approx_frequent_locations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the most frequent locations: all with at least 0.5% of events, and none below 0.4%."""
    return estimate_frequent_locations(
        Workspace(spark, data_dir, settings).clean(EVENTS)
    )
