"""Bronze queries: ad-hoc SQL, time travel and study scope filters."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberlake.functions.coerce import parse_date_prefix, to_date, whole_or_zero_sql
from emberlake.layers import bronze, silver
from emberlake.settings import DEFAULTS, Settings
from emberlake.sources.lake import Lake, Table
from emberlake.sources.schemas import DETECTIONS, EVENTS, FEEDS
from emberlake.streaming.episodes import EpisodeTable
from emberlake.workspace import Workspace

ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM t"

DEATHS_BY_EVENT_TYPE_SQL = f"""
    WITH types AS (
        SELECT event_type, count(*) AS n, sum({whole_or_zero_sql("fatalities")}) AS deaths
        FROM t
        GROUP BY event_type
    )
    SELECT *, bigint(row_number() OVER (ORDER BY n DESC, event_type NULLS LAST)) AS sort_position
    FROM types
"""


def find_table(lake: Lake, layer: str, name: str) -> Table:
    """Look up a table by layer and name, using the ``Table`` class required to read it."""
    keyed_tables = [*(silver.table(lake, feed) for feed in FEEDS), EpisodeTable(lake)]
    return next(
        (t for t in keyed_tables if (t.layer, t.name) == (layer, name)), None
    ) or lake.table(layer, name)


def run_sql(
    lake: Lake,
    layer: str,
    name: str,
    statement: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Run Spark SQL against a table aliased as ``t``, optionally at an earlier version. Defaults to a row count.

    The alias is scoped to the query, so it does not shadow a ``t`` defined by the caller or another call.
    """
    view_name = f"stored_{uuid.uuid4().hex}"
    query = (statement or ROW_COUNT_SQL).rstrip("; \t\r\n")
    find_table(lake, layer, name).read(version).createTempView(view_name)
    try:
        return lake.spark.sql(f"WITH t AS (SELECT * FROM {view_name}) (\n{query}\n)")
    finally:
        lake.spark.catalog.dropTempView(view_name)


def sql_over_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count raw reports and sum fatalities by event type using :func:`run_sql`."""
    work = Workspace(spark, data_dir, settings)
    work.seed_bronze(EVENTS)
    return run_sql(work.lake, "bronze", "events", DEATHS_BY_EVENT_TYPE_SQL)


def bronze_as_of(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the bronze events table as of ``settings.as_of``, including loads at that exact timestamp."""
    return bronze.as_of(
        Workspace(spark, data_dir, settings).bronze(EVENTS), settings.as_of
    )


def events_in_scope(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return raw reports for the configured countries with a valid date on or after ``settings.history_start``."""
    in_country = col("country").isin(*settings.countries)
    # Valid dates sort lexicographically, and a string comparison can be pushed down to the scan.
    in_date_range = (col("event_date") >= settings.history_start.isoformat()) & to_date(
        "event_date"
    ).isNotNull()
    return (
        Workspace(spark, data_dir, settings)
        .bronze(EVENTS)
        .filter(in_country & in_date_range)
    )


def detections_in_box(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return raw detections within the configured bounding box and date window, bounds inclusive."""
    in_box = settings.box.contains(col("longitude"), col("latitude"))
    in_date_range = (
        settings.window.may_contain("acq_date")
        & parse_date_prefix("acq_date").isNotNull()
    )
    return (
        Workspace(spark, data_dir, settings)
        .bronze(DETECTIONS)
        .filter(in_box & in_date_range)
    )
