"""Incremental silver and gold refreshes, with reports of the changes from new loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from emberlake.layers import gold, silver
from emberlake.operators.joins import compare_versions, union_by_name
from emberlake.plans import builds
from emberlake.runtime import run_concurrently
from emberlake.settings import DEFAULTS, Settings
from emberlake.sources.schemas import DETECTIONS, EVENTS, FEEDS, Feed
from emberlake.workspace import Workspace

# Days that refresh_stale_tables adds to the window, as (before, after).
_DAYS_ADDED_TO_WINDOW = (5, 8)


def take_in_responses(work: Workspace, feed: Feed) -> None:
    """Ingest a feed's raw responses and merge them into its silver table, one load at a time.

    Responses are written to bronze first so that a later rebuild includes them.
    """
    work.land(feed, work.responses(feed))
    work.refresh_silver(feed)


def silver_events_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert newly fetched reports into the silver events table and return it.

    The result matches a full rebuild from all loads. ``outcome`` indicates whether a report was
    ``inserted``, ``updated`` by a later load, or ``kept``.
    """
    merged_df = _upsert(Workspace(spark, data_dir, settings), EVENTS)
    return silver.select_published_columns(merged_df, EVENTS, "_ingested_at", "outcome")


def silver_detections_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert overlapping backfill chunks into the silver detections table and return it.

    The result matches a full rebuild from all loads. ``outcome`` indicates whether a detection was
    ``inserted``, ``updated`` by a later load, or ``kept``.
    """
    merged_df = _upsert(Workspace(spark, data_dir, settings), DETECTIONS)
    return silver.select_published_columns(
        merged_df, DETECTIONS, "acq_time", "_ingested_at", "outcome"
    )


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally refresh both marts with the new loads and return the region-weeks that changed.

    A corrected event is removed from its previous region and week. Weeks with no remaining events are deleted.
    """
    work = Workspace(spark, data_dir, settings)
    builds.refresh_lake(work)
    previous_weekly_df = work.weekly()
    run_concurrently(spark, [partial(take_in_responses, work, feed) for feed in FEEDS])
    builds.refresh_lake(work)
    return compare_versions(
        previous_weekly_df, work.weekly(), gold.WEEKLY_KEY, gold.WEEKLY_MEASURES
    )


def mart_restatement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the region-days changed by late-arriving and corrected records since ``settings.as_of``.

    Writes a point-in-time snapshot of the mart, overwrites it with current data and compares the
    two versions. A separate table is used so that readers of the live mart never see the old
    snapshot. Rows that differ only in fire power are excluded.
    """
    work = Workspace(spark, data_dir, settings)
    mart = gold.corroboration_mart(settings.window, name="corroboration_restated")
    previous_df = work.store_as_of(mart, settings.as_of)
    current_df = work.store(mart)
    return compare_versions(
        previous_df,
        current_df,
        mart.key,
        ["n_events", "fatalities", "n_detections"],
        shown=["corroborated"],
    )


def refresh_stale_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply a series of data and settings changes to one lake, refreshing only the stale tables after each.

    The six stages are: no change, ingest events, ingest detections, widen the window, switch to the
    next boundary release, and no change again. Each depends only on the settings and persisted
    state. Returns ``was_stale`` and the post-refresh control totals for each stage and table.
    """
    base_work = Workspace(spark, data_dir, settings)
    window_overrides = {"window": settings.window.widened(*_DAYS_ADDED_TO_WINDOW)}
    remap_overrides = window_overrides | {"region_layer": settings.next_region_layer}
    stages = [
        ({}, None),
        ({}, EVENTS),
        ({}, DETECTIONS),
        (window_overrides, None),
        (remap_overrides, None),
        (remap_overrides, None),
    ]
    reports = []
    for stage_no, (overrides, feed) in enumerate(stages, start=1):
        work = base_work.lasting(**overrides)
        if feed:
            work.land(feed, work.responses(feed))
        was_stale = col("table_name").isin(builds.refresh_lake(work)).alias("was_stale")
        totals_df = builds.control_totals(work)
        reports.append(
            totals_df.select(
                lit(stage_no).alias("stage_no"),
                "table_name",
                was_stale,
                *totals_df.columns[1:],
            )
        )
    return union_by_name(reports)


def _upsert(work: Workspace, feed: Feed) -> DataFrame:
    builds.refresh_silver(work, [feed])
    table = silver.table(work.lake, feed)
    start_version = table.version()
    take_in_responses(work, feed)
    return table.read_with_outcome(since=start_version)
