"""Validate raw rows and quarantine those that would have missing values in silver."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import trim

from emberlake.functions.coerce import (
    is_valid_hhmm,
    parse_date_prefix,
    to_date,
    to_number,
)
from emberlake.functions.planar import has_valid_point
from emberlake.runtime import run_concurrently
from emberlake.settings import DEFAULTS, Settings
from emberlake.sources.schemas import DETECTIONS, EVENTS, Feed
from emberlake.workspace import Workspace


def event_rules() -> dict[str, Column]:
    """Return the conditions that a valid raw event must satisfy, keyed by failure flag."""
    fatalities = to_number("fatalities")
    return {
        "bad_id": trim("event_id_cnty") != "",
        "bad_date": to_date("event_date").isNotNull(),
        "bad_point": has_valid_point(to_number("latitude"), to_number("longitude")),
        "bad_fatalities": (fatalities >= 0) & (fatalities % 1 == 0),
    }


def detection_rules() -> dict[str, Column]:
    """Return the conditions that a valid raw detection must satisfy, keyed by failure flag."""
    return {
        "bad_point": has_valid_point(),
        "bad_date": parse_date_prefix("acq_date").isNotNull(),
        "bad_time": is_valid_hhmm("acq_time"),
        "bad_measure": (to_number("bright_ti4") >= 0) & (to_number("frp") >= 0),
    }


def split_by_rules(
    df: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, and the invalid rows with one flag per rule. A null result counts as a failure."""
    failure_flags = {flag: ~rule.eqNullSafe(True) for flag, rule in rules.items()}
    is_invalid = reduce(or_, failure_flags.values())
    return df.filter(~is_invalid), df.filter(is_invalid).withColumns(failure_flags)


def quarantine(
    workspace: Workspace, feed: Feed, rules: Mapping[str, Column]
) -> DataFrame:
    """Write a feed's bronze rows to ``accepted`` or ``quarantine``, and return the quarantined keys and flags."""
    valid_df, invalid_df = split_by_rules(workspace.bronze(feed), rules)
    accepted_table = workspace.lake.table("accepted", feed.name)
    quarantine_table = workspace.lake.table("quarantine", feed.name)
    run_concurrently(
        workspace.spark,
        [
            partial(accepted_table.replace, valid_df),
            partial(quarantine_table.replace, invalid_df),
        ],
    )
    return quarantine_table.read().select(*feed.key, "_ingested_at", *rules)


def event_quarantine(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine raw events with an invalid id, date, point or fatality count."""
    return quarantine(Workspace(spark, data_dir, settings), EVENTS, event_rules())


def detection_quarantine(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine raw detections with an invalid point, date, time or measurement."""
    return quarantine(
        Workspace(spark, data_dir, settings), DETECTIONS, detection_rules()
    )
