"""Ingest the raw feeds into bronze and store the boundary layers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode_outer, size, when

from emberlake.functions.planar import ring_extent, signed_ring_area
from emberlake.layers import bronze, silver
from emberlake.operators.joins import union_with_label
from emberlake.operators.polygons import polygon_rings
from emberlake.runtime import run_concurrently
from emberlake.settings import DEFAULTS, Settings
from emberlake.sources.boundaries import parse_boundary_features
from emberlake.sources.schemas import DETECTIONS, EVENTS, FEEDS, Feed
from emberlake.workspace import Workspace


def ingest_event_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append all reports from the JSON pages to the bronze table and return it.

    Values keep their source text, and records are not deduplicated. Truncated or otherwise
    unparseable pages produce no rows and are quarantined in ``rejected/events``.
    """
    work = Workspace(spark, data_dir, settings)
    work.land(EVENTS, work.responses(EVENTS))
    return bronze.read(work.lake, EVENTS)


def ingest_detection_chunks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append all records from every sensor's CSV chunks to the bronze table and return it.

    Each payload is parsed using its own header. Plain-text notices are quarantined in ``rejected/detections``.
    """
    work = Workspace(spark, data_dir, settings)
    work.land(DETECTIONS, work.responses(DETECTIONS))
    return bronze.read(work.lake, DETECTIONS)


def land_with_extra_fields(work: Workspace, feed: Feed) -> DataFrame:
    """Ingest a feed's responses, including extra fields, into ``bronze/<feed>_all_fields`` and return it."""
    target_table = work.lake.table("bronze", f"{feed.name}_all_fields")
    responses_df = work.responses(feed)
    bronze.land(target_table, feed, responses_df, keep_extra_fields=True)
    if target_table.exists():
        return target_table.read()
    reader = bronze.FORMATS[feed]
    return bronze.add_lineage_columns(
        reader.records_in(reader.parse(responses_df.limit(0), True), True), feed.source
    )


def land_all_feed_fields(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest both feeds with fields outside the bronze schema and return one row per record and extra field.

    Retaining these fields allows them to be used later without refetching. A record with no
    extra fields produces one row with a null field name.
    """
    work = Workspace(spark, data_dir, settings)
    bronze_dfs = run_concurrently(
        spark, [partial(land_with_extra_fields, work, feed) for feed in FEEDS]
    )
    extra_field = explode_outer("extra_fields").alias("field_name", "field_value")
    exploded_dfs = (
        df.select("response_id", "record_no", extra_field, "_ingested_at")
        for df in bronze_dfs
    )
    return union_with_label(
        "feed", {feed.name: df for feed, df in zip(FEEDS, exploded_dfs)}
    )


def boundary_regions_scan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write all boundary features and their geometry to silver and return a summary of each."""
    work = Workspace(spark, data_dir, settings)
    regions_table = work.lake.table("silver", "regions")
    regions_table.replace(
        silver.add_build_timestamp(parse_boundary_features(work.boundary_files()))
    )
    return measure_features(regions_table.read().drop("_built_at"))


def measure_features(features_df: DataFrame) -> DataFrame:
    """Replace ``polygons`` with its polygon, hole and position counts, bounding box and planar area."""
    is_hole = col("ring_no") > 0
    return (
        polygon_rings(features_df)
        .withColumns(ring_extent("ring"))
        .groupBy(*features_df.drop("polygons").columns)
        .agg(
            count_if(~is_hole).cast("int").alias("n_polygons"),
            count_if(is_hole).cast("int").alias("n_holes"),
            F.sum(size("ring")).cast("int").alias("n_positions"),
            F.min("west").alias("west"),
            F.min("south").alias("south"),
            F.max("east").alias("east"),
            F.max("north").alias("north"),
            F.sum(
                F.abs(signed_ring_area("ring")) * when(is_hole, -1).otherwise(1)
            ).alias("area_sq_deg"),
        )
    )
