"""Reconcile row counts across layers, and check assigned regions against reported regions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    replace,
    trim,
    when,
)

from emberlake.functions.numbers import total, totals
from emberlake.operators.joins import union_by_name
from emberlake.settings import DEFAULTS, DateSpan, Settings
from emberlake.sources.schemas import DETECTIONS, EVENTS, FEEDS, Feed
from emberlake.workspace import Workspace

_RECONCILIATION_CATEGORIES = (
    "n_no_region",
    "n_no_date",
    "n_outside_window",
    "n_no_id",
    "n_counted",
)


def reported_label() -> Column:
    """Return the reported region (``admin1``), trimmed and lowercased, or null if empty."""
    return nullif(lower(trim("admin1")), lit("")).alias("reported_label")


def label_agrees(region_suffix: str) -> Column:
    """Check whether ``reported_label`` matches the assigned region name with its suffix removed."""
    return col("reported_label").eqNullSafe(
        lower(replace("region_name", lit(region_suffix)))
    )


def compare_labels(events: DataFrame, region_suffix: str) -> DataFrame:
    """Count events by assigned region and reported label, with a ``verdict`` for each pair."""
    raw_label_counts = events.groupBy("region_name", "admin1").agg(
        count("*").alias("n_rows")
    )
    label_counts = raw_label_counts.groupBy("region_name", reported_label()).agg(
        F.sum("n_rows").alias("n_rows")
    )
    verdict = (
        when(col("region_name").isNull(), "no region")
        .when(col("reported_label").isNull(), "no label")
        .when(label_agrees(region_suffix), "agrees")
        .otherwise("differs")
    )
    return label_counts.withColumn("verdict", verdict)


def reconcile(
    bronze: Mapping[Feed, DataFrame],
    silver: Mapping[Feed, DataFrame],
    mart: DataFrame,
    window: DateSpan,
) -> DataFrame:
    """Count each feed's bronze rows by why they are included in or excluded from the corroboration mart.

    ``n_superseded`` is computed from bronze alone, so the categories sum to ``n_bronze`` only if silver
    lost no rows. Likewise, ``n_in_mart`` is summed from the mart as an independent check of ``n_counted``.
    """
    mart_totals = mart.agg(
        total("n_events").alias(EVENTS.name),
        total("n_detections").alias(DETECTIONS.name),
    )
    summaries = [
        mart_totals.unpivot([], [feed.name for feed in FEEDS], "feed", "n_in_mart")
    ]
    for feed in FEEDS:
        feed_col, category = lit(feed.name).alias("feed"), _reconciliation_category(
            feed, window
        )
        silver_aggs = [
            count_if(category == label).alias(label)
            for label in _RECONCILIATION_CATEGORIES
        ]
        n_versions = col("count")
        bronze_aggs = [
            total(n_versions).alias("n_bronze"),
            total(n_versions - 1).alias("n_superseded"),
        ]
        summaries += [
            bronze[feed].groupBy(*feed.key).count().agg(feed_col, *bronze_aggs),
            silver[feed].agg(feed_col, *silver_aggs),
        ]
    return (
        union_by_name(summaries)
        .groupBy("feed")
        .agg(
            *totals(
                "n_bronze", "n_superseded", *_RECONCILIATION_CATEGORIES, "n_in_mart"
            )
        )
    )


def admin_label_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the spatial join against each event's reported region."""
    return compare_labels(
        Workspace(spark, data_dir, settings).located(EVENTS), settings.region_suffix
    )


def totals_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile row counts from bronze through to the corroboration mart."""
    workspace = Workspace(spark, data_dir, settings)
    bronze, silver = (
        {feed: read_layer(feed) for feed in FEEDS}
        for read_layer in (workspace.bronze, workspace.located)
    )
    return reconcile(bronze, silver, workspace.mart(), settings.window)


def _reconciliation_category(feed: Feed, window: DateSpan) -> Column:
    """Return a silver row's first exclusion reason, or ``n_counted`` if none applies."""
    category = when(col("region_name").isNull(), "n_no_region")
    if feed is DETECTIONS:
        return category.when(col("acq_datetime").isNull(), "n_no_date").otherwise(
            "n_counted"
        )
    return (
        category.when(col("event_date").isNull(), "n_no_date")
        .when(~window.contains("event_date"), "n_outside_window")
        .when(col("event_id_cnty").isNull(), "n_no_id")
        .otherwise("n_counted")
    )
