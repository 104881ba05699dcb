"""Audit each source's date coverage to find a valid analysis window and the next date to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    lit,
    row_number,
    unix_date,
    when,
)

from emberlake.functions.coerce import to_utc_instant
from emberlake.functions.dates import utc_date
from emberlake.operators.joins import union_by_name, union_with_label
from emberlake.runtime import checkpoint
from emberlake.settings import DEFAULTS, DateSpan, Settings
from emberlake.sources.schemas import DETECTIONS, EVENTS
from emberlake.workspace import Workspace

OVERLAP = "overlap"


def find_coverage_intervals(
    events: DataFrame, detections: DataFrame, window: DateSpan
) -> DataFrame:
    """Return the contiguous date ranges covered by the events, each sensor, and the overlap of both feeds.

    Rows are aggregated by source and day first, so later steps scale with the number of days.
    """
    source_cols = ["feed", "sensor_source"]
    dates_by_feed = {
        EVENTS.name: events.select(col("event_date").alias("day")),
        DETECTIONS.name: detections.select(
            "sensor_source", utc_date("acq_datetime").alias("day")
        ),
    }
    daily_counts = checkpoint(
        union_with_label("feed", dates_by_feed)
        .filter("day IS NOT NULL")
        .groupBy(*source_cols, "day")
        .count()
    )
    daily_totals = daily_counts.groupBy("day").agg(
        F.sum("count").alias("count"), (F.min("feed") != F.max("feed")).alias("both")
    )
    source_window = Window.partitionBy(*source_cols).orderBy("day")
    intervals = (
        union_by_name(
            [
                daily_counts,
                daily_totals.filter("both").select(
                    lit(OVERLAP).alias("feed"), "day", "count"
                ),
            ]
        )
        .withColumn("run", unix_date("day") - row_number().over(source_window))
        .groupBy(*source_cols, "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("n_days"),
            count_if(window.contains("day")).cast("int").alias("window_days"),
            F.sum("count").alias("n_rows"),
        )
    )
    is_latest_interval = (col("feed") != OVERLAP) & (
        col("last_day") == F.max("last_day").over(Window.partitionBy(*source_cols))
    )
    return intervals.withColumn(
        "next_fetch_day", when(is_latest_interval, date_add("last_day", 1))
    ).drop("run")


def feed_coverage_spans(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the date ranges that each source covers and those where the feeds overlap."""
    workspace = Workspace(spark, data_dir, settings)
    detections = workspace.detection_keys().withColumn(
        "acq_datetime", to_utc_instant("acq_date", "acq_time")
    )
    return find_coverage_intervals(workspace.clean(EVENTS), detections, settings.window)
