"""Emit a match as soon as an event and a fire in the same cell have both arrived, in either order.

A stream-stream join would suffer from data skew: all events for a besieged town would go to the
single task handling that cell. Instead, each micro-batch is joined to the stored rows within its
lag window, so the join can be broadcast or its skewed partitions split.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add
from pyspark.sql.streaming import StreamingQuery

from emberlake.functions.dates import utc_date
from emberlake.functions.planar import CELL
from emberlake.operators.joins import union_by_name
from emberlake.runtime import broadcast_if_small
from emberlake.settings import DEFAULTS, Settings
from emberlake.sources.lake import Lake, Table
from emberlake.sources.schemas import DETECTIONS, EVENTS
from emberlake.spatial.proximity import MAX_LAG_DAYS
from emberlake.streaming.core import StreamConfig, DeduplicationState, StreamedTable
from emberlake.streaming.points import read_point_stream
from emberlake.workspace import Workspace

# Each row in the sightings table is an event or, if the event ID is null, a cell-day with a fire.
_IS_FIRE = "event_id_cnty IS NULL"


def match_table(lake: Lake) -> Table:
    """Return the gold table of event-fire matches."""
    return lake.table("gold", "event_fire_matches")


def follow_matches(work: Workspace, channel: StreamConfig) -> StreamingQuery:
    """Match events to fires in the same 3 km cell that day or the next two, appending each match exactly once.

    Every version of an event counts, because emitted matches can't be retracted. Fires are first
    deduplicated by cell and day, so an event joins to at most one row per day regardless of the
    number of detections.
    """
    events = read_point_stream(work.spark, channel, EVENTS).selectExpr(
        *CELL, "event_date AS day", "event_id_cnty"
    )
    fires = read_point_stream(work.spark, channel, DETECTIONS).select(
        *CELL, utc_date("acq_datetime").alias("day")
    )
    observations = union_by_name([events.dropna(), fires.dropna()])
    return channel.for_each_batch(
        observations, lambda batch, token: _store_new_matches(work.lake, batch, token)
    )


MATCHES = StreamedTable(
    "event_fire_matches",
    (EVENTS.bronze_input, DETECTIONS.bronze_input),
    follow_matches,
    lambda work: match_table(work.lake).read(),
)


def stream_event_fire_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream both feeds and return the matches between events and fires in the same 3 km cell."""
    return MATCHES.catch_up(Workspace(spark, data_dir, settings))


def _store_new_matches(lake: Lake, batch: DataFrame, token: str) -> None:
    """Store a batch's new observations, then append the matches where at least one side is new."""
    dedup_state = DeduplicationState(lake, "sightings")
    commit, days = dedup_state.add(batch, token)
    ordinals = {
        day.toordinal() + lag
        for day in days
        for lag in range(-MAX_LAG_DAYS, MAX_LAG_DAYS + 1)
    }
    window_days = [
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    ]
    new_rows = dedup_state.added_by(commit)
    matches = _join_events_to_fires(
        new_rows,
        broadcast_if_small(
            dedup_state.on_days(window_days, commit.version).filter(_IS_FIRE)
        ),
    )
    if commit.version:
        existing_rows = dedup_state.on_days(window_days, commit.version - 1)
        matches = matches.union(
            _join_events_to_fires(
                existing_rows, broadcast_if_small(new_rows.filter(_IS_FIRE))
            )
        )
    match_table(lake).append(matches, token=token)


def _join_events_to_fires(observations: DataFrame, fires: DataFrame) -> DataFrame:
    return (
        observations.filter(f"NOT {_IS_FIRE}")
        .selectExpr(
            "event_id_cnty",
            "day AS event_date",
            *CELL,
            f"explode(sequence(0, {MAX_LAG_DAYS})) AS lag_days",
        )
        .withColumn("fire_day", date_add("event_date", "lag_days"))
        .join(fires.selectExpr(*CELL, "day AS fire_day"), [*CELL, "fire_day"], "semi")
        .select("event_id_cnty", "event_date", *CELL, "fire_day", "lag_days")
    )
