"""Build and write the silver and gold tables from bronze."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count, lit, size

from emberlake.functions.numbers import totals
from emberlake.layers import gold, silver
from emberlake.operators.joins import union_by_name
from emberlake.runtime import run_concurrently
from emberlake.settings import DEFAULTS, Settings
from emberlake.sources.schemas import DETECTIONS, EVENTS, FEEDS, Feed
from emberlake.workspace import Workspace


def build_silver(
    work: Workspace, feeds: Sequence[Feed] = FEEDS, token: str | None = None
) -> None:
    """Fully rebuild the silver tables from bronze, sharing one spatial index of the regions."""
    work.seed_bronze(*feeds)
    run_concurrently(
        work.spark,
        [
            partial(
                silver.rebuild, work.lake, feed, work.regions, work.map_identity, token
            )
            for feed in feeds
        ],
    )


def build_gold(work: Workspace, token: str | None = None) -> None:
    """Refresh the silver tables, then fully rebuild both marts from them."""
    refresh_silver(work)
    run_concurrently(
        work.spark, [partial(mart.rebuild, work.lake, token) for mart in work.marts]
    )


def refresh_silver(work: Workspace, feeds: Sequence[Feed] = FEEDS) -> None:
    """Like :func:`build_silver`, but incremental: skip up-to-date tables and apply only new loads to those behind."""
    work.seed_bronze(*feeds)
    run_concurrently(work.spark, [partial(work.refresh_silver, feed) for feed in feeds])


def refresh_lake(work: Workspace) -> list[str]:
    """Refresh the stale silver tables, then the stale marts, and return their names. Other tables are unchanged."""
    stale_tables = [
        name
        for name, definition in derived_tables(work).items()
        if not work.is_current(definition)
    ]
    refresh_silver(work)
    run_concurrently(
        work.spark,
        [
            partial(mart.refresh, work.lake)
            for mart in work.marts
            if not work.is_current(mart)
        ],
    )
    return stale_tables


def silver_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and return the cleaned events: the latest record per id, typed and enriched with its region."""
    work = Workspace(spark, data_dir, settings)
    build_silver(work, [EVENTS])
    return silver.select_published_columns(
        silver.table(work.lake, EVENTS).read(), EVENTS
    )


def silver_detections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and return the cleaned detections: the latest record per pixel, time and sensor.

    Each gets a UTC timestamp and its region. Detections of the same fire are not deduplicated across sensors.
    """
    work = Workspace(spark, data_dir, settings)
    build_silver(work, [DETECTIONS])
    return silver.select_published_columns(
        silver.table(work.lake, DETECTIONS).read(), DETECTIONS
    )


def silver_layer_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build both silver tables and count each one's bronze rows, silver rows and rows with no region."""
    work = Workspace(spark, data_dir, settings)
    build_silver(work)
    counts_df = union_by_name(
        df.withColumn("table_name", lit(feed.name))
        for feed in FEEDS
        for df in (
            work.bronze(feed).agg(count("*").alias("n_bronze")),
            silver.coverage(silver.table(work.lake, feed).read()),
        )
    )
    return counts_df.groupBy("table_name").agg(
        *totals("n_bronze", "n_rows", "n_unmatched")
    )


def events_by_region_week(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and return the weekly mart: events and fatalities per region and ISO week, over all dates."""
    work = Workspace(spark, data_dir, settings)
    return work.store(work.marts.weekly)


def corroboration_mart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and return the corroboration mart: reported events and fire detections per region and day.

    A region-day is ``corroborated`` if it has both. Events are filtered to the study window, but
    detections are not. Days with no data in either feed are omitted.
    """
    work = Workspace(spark, data_dir, settings)
    return work.store(work.marts.corroboration)


def gold_layer_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build both marts from the silver tables and return their row counts and the overall corroboration rate.

    Silver tables are refreshed only if they are missing or stale.
    """
    work = Workspace(spark, data_dir, settings)
    build_gold(work)
    return gold_summary(work.weekly(), work.mart())


def gold_summary(weekly_df: DataFrame, corroboration_df: DataFrame) -> DataFrame:
    """Return one row with both marts' row counts and the fraction of event days that have a fire detection."""
    return union_by_name([weekly_df.select("week_start"), corroboration_df]).agg(
        count("week_start").alias("weekly_rows"),
        count("day").alias("mart_rows"),
        *gold.corroboration_aggregates(),
    )


def derived_tables(work: Workspace) -> dict[str, Feed | gold.Mart]:
    """Return the silver and gold table definitions, keyed by the name of the job that builds each."""
    marts = {
        "events_by_region_week": work.marts.weekly,
        "corroboration_mart": work.marts.corroboration,
    }
    return {f"silver_{feed.name}": feed for feed in FEEDS} | marts


def stored_tables(work: Workspace) -> dict[str, DataFrame]:
    """Read the :func:`derived_tables` as currently stored, selecting only their published columns."""

    def read_table(definition: Feed | gold.Mart) -> DataFrame:
        df = work.stored(definition).read()
        return (
            silver.select_published_columns(df, definition)
            if isinstance(definition, Feed)
            else gold.drop_internal_columns(df)
        )

    return {
        name: read_table(definition)
        for name, definition in derived_tables(work).items()
    }


def control_totals(work: Workspace) -> DataFrame:
    """Return each table's row and region counts, fatalities, FRP and corroboration rate (null if not applicable)."""
    summaries = []
    for name, df in stored_tables(work).items():
        df = df.withColumnRenamed("frp", "total_frp")
        summaries.append(
            df.agg(
                lit(name).alias("table_name"),
                count("*").alias("n_rows"),
                size(collect_set("region_name")).cast("bigint").alias("n_regions"),
                *totals(*silver.existing_columns(df, ["fatalities", "total_frp"])),
                *(
                    gold.corroboration_aggregates()[-1:]
                    if "corroborated" in df.columns
                    else []
                ),
            )
        )
    return union_by_name(summaries)


def medallion_rebuild(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild all four derived tables from bronze alone, and return control totals for each.

    A total is null if the table lacks the corresponding column.
    """
    work = Workspace(spark, data_dir, settings)
    build_silver(work)
    build_gold(work)
    return control_totals(work).drop("corroboration_rate")
