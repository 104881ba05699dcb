"""Sessionize detections into fire episodes to track how long each grid cell burns.

Without a watermark, Spark's session windows rewrite every session on each micro-batch. Here each
batch rewrites only the episodes it can affect, regardless of how late the data arrives.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, count, exists, expr
from pyspark.sql.streaming import StreamingQuery

from emberlake.functions.dates import utc_date
from emberlake.functions.planar import CELL
from emberlake.operators.joins import union_by_name
from emberlake.operators.series import merge_intervals
from emberlake.runtime import (
    broadcast_if_small,
    with_join_hint,
    checkpoint_with_metrics,
    estimate_total_bytes,
)
from emberlake.settings import DEFAULTS, Settings
from emberlake.sources.keyed_table import PartitionedTable
from emberlake.sources.lake import Lake
from emberlake.sources.schemas import DETECTIONS
from emberlake.streaming.core import StreamConfig, DeduplicationState, StreamedTable
from emberlake.streaming.points import read_point_stream
from emberlake.workspace import Workspace

# Session gap: an episode ends when its cell has no detections for longer than this.
EPISODE_GAP_HOURS = 36


class EpisodeTable(PartitionedTable):
    """Fire episodes, including open ones, partitioned by the UTC date of their last detection."""

    def __init__(self, lake: Lake) -> None:
        partition_expr = "string(date_from_unix_date(int(floor(unix_seconds(last_seen_at) / 86400))))"
        super().__init__(
            lake, "gold", "fire_episodes", partition_expr, order=["started_at"]
        )

    def add(
        self, detections: DataFrame, days: Collection[date], token: str | None = None
    ) -> None:
        """Merge new detections for ``days``. Late data can move an episode's start or merge two episodes.

        Only episodes within the session gap of a new detection change, and only the partitions
        containing them before or after the merge are rewritten.
        """
        new_intervals = detections.groupBy(
            *CELL, col("acq_datetime").alias("started_at")
        ).agg(
            F.max("acq_datetime").alias("last_seen_at"),
            count("*").alias("n_detections"),
        )
        if not self.exists():
            self.rewrite((), _merge_episodes(new_intervals), token)
        elif days:
            affected, partitions, n_bytes = self._near(new_intervals, days)
            partitions |= {day.isoformat() for day in days}
            join_key = [*CELL, "started_at"]
            unchanged = self.read(parts=partitions).join(
                with_join_hint(affected.select(*join_key), n_bytes), join_key, "anti"
            )
            self.rewrite(
                partitions,
                union_by_name(
                    [
                        unchanged,
                        _merge_episodes(union_by_name([affected, new_intervals])),
                    ]
                ),
                token,
            )

    def _near(
        self, new_intervals: DataFrame, days: Collection[date]
    ) -> tuple[DataFrame, set[str], int]:
        """Return stored episodes within the session gap of ``new_intervals``, their partitions and estimated bytes."""
        gap = expr(f"INTERVAL {EPISODE_GAP_HOURS} HOURS")
        min_partition = date.fromordinal(
            max(1, min(days).toordinal() - math.ceil(EPISODE_GAP_HOURS / 24))
        ).isoformat()
        candidates = self.read(
            parts={
                partition for partition in self.parts() if partition >= min_partition
            }
        )
        cell_timestamps = broadcast_if_small(
            new_intervals.groupBy(*CELL).agg(
                collect_list("started_at").alias("instants")
            )
        )
        within_gap = exists(
            "instants",
            lambda ts: ts.between(col("started_at") - gap, col("last_seen_at") + gap),
        )
        matched = (
            candidates.join(cell_timestamps, list(CELL))
            .filter(within_gap)
            .select(*candidates.columns)
        )
        affected, metrics = checkpoint_with_metrics(
            matched,
            parts=collect_set(expr(self.part)),
            n_bytes=estimate_total_bytes(matched),
        )
        return affected, set(metrics["parts"]), metrics["n_bytes"]


def follow_episodes(work: Workspace, channel: StreamConfig) -> StreamingQuery:
    """Start a stream that deduplicates detections and merges them into the episode table."""
    dedup_state = DeduplicationState(work.lake, "episode_detections")

    def process_batch(batch: DataFrame, token: str) -> None:
        commit, days = dedup_state.add(batch, token)
        EpisodeTable(work.lake).add(
            dedup_state.added_by(commit), days if commit.n_rows else (), token
        )

    detections = read_point_stream(work.spark, channel, DETECTIONS).filter(
        "acq_datetime IS NOT NULL"
    )
    day = utc_date("acq_datetime").alias("day")
    return channel.for_each_batch(
        detections.select(*DETECTIONS.key, *CELL, "acq_datetime", day), process_batch
    )


EPISODES = StreamedTable(
    "fire_episodes",
    (DETECTIONS.bronze_input,),
    follow_episodes,
    lambda work: EpisodeTable(work.lake).read(),
)


def stream_fire_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream all detections and return the fire episodes per 3 km cell, using a 36-hour session gap."""
    return EPISODES.catch_up(Workspace(spark, data_dir, settings))


def _merge_episodes(intervals: DataFrame) -> DataFrame:
    return merge_intervals(
        intervals,
        CELL,
        "started_at",
        "last_seen_at",
        "n_detections",
        EPISODE_GAP_HOURS * 3600,
    )
