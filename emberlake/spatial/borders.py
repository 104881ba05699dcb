"""Boundary analyses: impact of new releases, nearest-region lookup and spatial lag correlation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, explode, expr, sort_array

from emberlake.functions.numbers import total
from emberlake.functions.planar import has_valid_point
from emberlake.operators.correlation import spearman
from emberlake.operators.joins import union_by_name, union_with_label
from emberlake.operators.nearest_edge import nearest_shape
from emberlake.operators.polygons import PolygonIndex, polygon_rings
from emberlake.runtime import (
    checkpoint,
    checkpoint_all,
    run_concurrently,
    create_small_dataframe,
)
from emberlake.settings import DEFAULTS, DateSpan, Settings
from emberlake.sources.schemas import DETECTIONS, EVENTS
from emberlake.spatial.grains import district_mart
from emberlake.workspace import Workspace


def count_reassignments(
    points: DataFrame, old_index: PolygonIndex, new_index: PolygonIndex
) -> DataFrame:
    """Count points by their assigned region under the old and the new boundaries."""
    for prefix, index in (("old", old_index), ("new", new_index)):
        column_mapping = {
            "region_name": f"{prefix}_name",
            "region_code": f"{prefix}_code",
        }
        points = (
            index.locate(points).drop("feature_no").withColumnsRenamed(column_mapping)
        )
    counts = points.groupBy("old_name", "old_code", "new_name", "new_code").agg(
        count("*").alias("n_rows")
    )
    return counts.withColumn(
        "changed", expr("NOT (old_name <=> new_name AND old_code <=> new_code)")
    )


def compute_border_hops(features: DataFrame, max_hops: int) -> DataFrame:
    """Compute the shortest path length, ``hops``, from each ``origin`` feature to each ``other`` within ``max_hops``.

    Two features are adjacent if their rings share an identical vertex.
    """
    rings = polygon_rings(features.select("feature_no", "polygons"))
    vertices = rings.select("feature_no", explode("ring").alias("corner"))
    features_by_vertex = vertices.groupBy("corner").agg(
        sort_array(collect_set("feature_no")).alias("features")
    )
    # The adjacency list includes self-loops, so each iteration retains the features already reached.
    adjacency = checkpoint(
        features_by_vertex.select("features")
        .distinct()
        .withColumn("other", explode("features"))
        .select("other", explode("features").alias("next"))
        .distinct()
    )
    distances = adjacency.filter("other = next").selectExpr(
        "other AS origin", "other", "0 AS hops"
    )
    for _ in range(max_hops):
        distances = (
            distances.join(adjacency, "other")
            .selectExpr("origin", "next AS other", "hops + int(next != other) AS hops")
            .groupBy("origin", "other")
            .agg(F.min("hops").alias("hops"))
        )
    return distances


def correlate_across_borders(
    mart: DataFrame, features: DataFrame, window: DateSpan, max_hops: int = 3
) -> DataFrame:
    """Correlate each district's daily event count with the mean detection count of districts at each hop distance."""
    mart, distances = checkpoint_all(mart, compute_border_hops(features, max_hops))
    group_keys = ["origin", "hops"]
    neighbour_counts = distances.groupBy(*group_keys).agg(count("*").alias("n_others"))
    fires = mart.selectExpr("district_no AS other", "day", "n_detections").join(
        distances, "other"
    )
    events = mart.selectExpr("district_no AS origin", "day", "n_events").join(
        neighbour_counts.select(*group_keys), "origin"
    )
    pairs = (
        union_by_name(
            [neighbour_counts.withColumn("day", explode(window.dates())), fires, events]
        )
        .groupBy(*group_keys, "day")
        .agg(
            total("n_events").alias("events"),
            (total("n_detections") / F.max("n_others")).alias("fires"),
        )
    )
    sample_sizes = (
        union_by_name(
            [
                create_small_dataframe(
                    mart.sparkSession,
                    [(hops,) for hops in range(max_hops + 1)],
                    "hops int",
                ),
                neighbour_counts,
            ]
        )
        .groupBy("hops")
        .agg(
            count("origin").alias("n_districts"),
            (count("origin") * window.days).alias("n_pairs"),
        )
    )
    return sample_sizes.join(
        spearman(pairs, "events", "fires", by=["hops"]).drop("n"), "hops", "left"
    )


def boundary_release_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how many events and detections would change region under the next boundary release."""
    workspace = Workspace(spark, data_dir, settings)
    layers = settings.region_layer, settings.next_region_layer
    old_index, new_index = run_concurrently(
        spark, [partial(workspace.boundary_index, layer) for layer in layers]
    )
    points = {
        EVENTS.name: workspace.clean(EVENTS),
        DETECTIONS.name: workspace.detection_keys(),
    }
    return union_with_label(
        "feed",
        {
            feed: count_reassignments(df, old_index, new_index)
            for feed, df in points.items()
        },
    )


def unmatched_nearest_region(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each detection outside all regions, find the nearest region and its distance in degrees.

    This distinguishes detections just outside a border or coastline from fires that are actually abroad.
    """
    workspace = Workspace(spark, data_dir, settings)
    located = workspace.regions.locate(
        workspace.detection_keys().filter(has_valid_point())
    )
    unmatched = located.filter("feature_no IS NULL").select(*DETECTIONS.key)
    return nearest_shape(
        unmatched,
        workspace.features(settings.region_layer),
        ["feature_no", "region_name"],
    )


def spatial_lag_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Correlate a district's events with fires in that district and in those one, two or three hops away."""
    workspace = Workspace(spark, data_dir, settings)
    mart, rows_by_feed = district_mart(workspace)
    return correlate_across_borders(
        mart.build(rows_by_feed),
        workspace.features(settings.district_layer),
        settings.window,
    )
