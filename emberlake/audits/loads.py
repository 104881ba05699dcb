"""Audit the bronze tables for load history, record changes and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from emberlake.functions.coerce import to_date
from emberlake.functions.dates import utc_date, week_start
from emberlake.functions.numbers import total
from emberlake.layers import silver
from emberlake.operators.joins import union_with_label
from emberlake.operators.ranks import frequencies, quantile_aggregates
from emberlake.settings import DEFAULTS, Settings
from emberlake.sources.schemas import EVENTS, FEEDS, Feed
from emberlake.workspace import Workspace

LATE_AFTER_DAYS = 7


def number_loads(df: DataFrame) -> DataFrame:
    """Assign each load a zero-based version per ``table_name``, with its row count and the running total."""
    table_window = Window.partitionBy("table_name").orderBy("_ingested_at", "_source")
    loads = df.groupBy("table_name", "_ingested_at", "_source").agg(
        count("*").alias("n_rows")
    )
    return loads.select(
        "table_name",
        (row_number().over(table_window) - 1).cast("bigint").alias("version"),
        "_ingested_at",
        "_source",
        utc_date("_ingested_at").alias("ingest_date"),
        "n_rows",
        F.sum("n_rows").over(table_window).alias("total_rows"),
    )


def build_version_history(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Build the SCD Type 2 history of each record, with validity periods and changed columns.

    A load with unchanged values extends the current version; reverting to older values starts a
    new one. Each load is first deduplicated by key, which bounds the window partition size.
    """
    key_window = Window.partitionBy(*feed.key).orderBy("_ingested_at")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changed_cols = [
        when(~col(name).eqNullSafe(lag(name).over(key_window)), name)
        for name in feed.value_columns
    ]
    is_first_load = col("_load_no") == 1
    version_starts = (
        silver.latest_per_load(bronze, feed)
        .withColumns(
            {
                "_load_no": row_number().over(key_window),
                "_n_loads": count("*").over(unbounded_window),
                "_differing": concat_ws(",", *changed_cols),
            }
        )
        .filter(is_first_load | (col("_differing") != ""))
    )
    return version_starts.select(
        *feed.key,
        row_number().over(key_window).alias("version_no"),
        col("_ingested_at").alias("valid_from"),
        lead("_ingested_at").over(key_window).alias("valid_to"),
        (
            coalesce(lead("_load_no").over(key_window), col("_n_loads") + 1)
            - col("_load_no")
        ).alias("n_loads"),
        when(is_first_load, "").otherwise(col("_differing")).alias("changed_columns"),
        *feed.value_columns,
    )


def summarize_changes(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count the rows and keys in each load, and how many keys are new, changed or unchanged."""
    current_values = struct(*feed.value_columns)
    previous_values = lag(current_values).over(
        Window.partitionBy(*feed.key).orderBy("_ingested_at")
    )
    key_counts = (
        silver.latest_per_load(bronze, feed)
        .select("_ingested_at", (current_values == previous_values).alias("same"))
        .groupBy("_ingested_at")
        .agg(
            count("*").alias("n_keys"),
            count_if(col("same").isNull()).alias("n_new"),
            count_if(~col("same")).alias("n_changed"),
            count_if("same").alias("n_unchanged"),
        )
    )
    row_counts = bronze.groupBy("_ingested_at").agg(count("*").alias("n_rows"))
    return row_counts.join(key_counts, "_ingested_at")


def delays_by_week(bronze: DataFrame) -> DataFrame:
    """Summarize, per event week, the days from each event's latest reported date to its first ingestion.

    ``event_date`` is the first tiebreaker column, so no other value column needs to be read.
    """
    reports = (
        bronze.filter(col("event_id_cnty").isNotNull())
        .groupBy("event_id_cnty")
        .agg(
            F.min("_ingested_at").alias("first_load"),
            F.max(struct("_ingested_at", "event_date")).alias("latest"),
        )
    )
    event_date = to_date("latest.event_date")
    delay_days = datediff(utc_date("first_load"), event_date).cast("bigint")
    delays = reports.select(
        week_start(event_date).alias("week_start"), delay_days.alias("delay")
    )
    return (
        frequencies(delays, "delay", by=["week_start"])
        .groupBy("week_start")
        .agg(
            F.sum("n").alias("n_events"),
            total(when(col("delay") > LATE_AFTER_DAYS, col("n"))).alias("n_late"),
            *quantile_aggregates("delay", {"median_days": 0.5, "p90_days": 0.9}),
            F.max("delay").alias("max_days"),
        )
    )


def load_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the loads of both bronze tables as numbered versions, for audit and time travel."""
    workspace = Workspace(spark, data_dir, settings)
    load_metadata = {
        feed.bronze_input: workspace.bronze(feed).select("_ingested_at", "_source")
        for feed in FEEDS
    }
    return number_loads(union_with_label("table_name", load_metadata))


def event_revision_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the versions of each report that has an id, with the raw values of its main columns."""
    reports = (
        Workspace(spark, data_dir, settings)
        .bronze(EVENTS)
        .filter(col("event_id_cnty").isNotNull())
    )
    output_cols = {"event_date", "event_type", "latitude", "longitude", "fatalities"}
    return build_version_history(reports, EVENTS).drop(
        *set(EVENTS.value_columns) - output_cols
    )


def load_change_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the new, changed and unchanged records in each load of both feeds."""
    workspace = Workspace(spark, data_dir, settings)
    return union_with_label(
        "feed",
        {feed.name: summarize_changes(workspace.bronze(feed), feed) for feed in FEEDS},
    )


def reporting_delay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure reporting delay to determine when a week's figures become reliable."""
    return delays_by_week(Workspace(spark, data_dir, settings).bronze(EVENTS))
