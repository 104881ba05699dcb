"""Shared streaming utilities: file sources, size-limited micro-batches and exactly-once writes.

These jobs use neither watermarks nor Spark's state store. Events can arrive years late and must
still be counted, so state could never expire. State is persisted in lake tables instead, and each
micro-batch reads only the dates it affects.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, trunc
from pyspark.sql.streaming import StreamingQuery

from emberlake.operators.joins import join_null_safe
from emberlake.runtime import checkpoint_with_metrics
from emberlake.sources.files import Folder
from emberlake.sources.lake import Commit, Lake, Table
from emberlake.sources.schemas import INPUT_SCHEMAS
from emberlake.workspace import Workspace

MAX_BYTES_PER_BATCH = 64 << 30


@dataclass(frozen=True)
class StreamConfig:
    """Source, checkpoint and trigger configuration for a streaming job.

    Attributes:
        inbox: Source directory containing each input table as ``<name>`` or ``<name>.parquet``. Fully written
            Parquet files may be added at any depth under those paths; names starting with ``_`` or ``.`` are ignored.
        progress: Checkpoint location, unique to the job. Restarting with the same location resumes the job.
        interval: Trigger interval, such as ``"1 minute"``. If unset, the job processes all
            available files and stops, which suits scheduled runs.
        max_files_per_batch: Limits each micro-batch by file count instead of by size.
        max_bytes_per_batch: Maximum micro-batch size. A file above this limit is processed in its own batch.
    """

    inbox: str
    progress: str
    interval: str | None = None
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Stream an input table's files in place using its declared schema."""
        reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).option(
            "recursiveFileLookup", True
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        # By default, Spark skips files more than a week older than the newest file.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{self.inbox}/{{{table_name},{table_name}.parquet}}"
        )

    def for_each_batch(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and its idempotency token.

        After a failure, Spark replays the last batch. The token stays the same, so tables can
        skip writes that were already committed.
        """

        def write_with_token(batch: DataFrame, batch_id: int) -> None:
            query_id = json.loads(
                Folder(stream.sparkSession, self.progress).read("metadata")
            )["id"]
            write_batch(batch, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(write_with_token)
            .trigger(**trigger)
            .start(checkpointLocation=self.progress)
        )


StreamingJob = Callable[[Workspace, StreamConfig], StreamingQuery]


@dataclass(frozen=True)
class StreamedTable:
    """A table populated entirely by a streaming job.

    Attributes:
        name: Name of the isolated lake where :meth:`catch_up` stores the table.
        inputs: The input tables that the stream reads.
        follow: Starts the streaming query.
        read: Reads the table's documented columns.
    """

    name: str
    inputs: tuple[str, ...]
    follow: StreamingJob
    read: Callable[[Workspace], DataFrame]

    def catch_up(self, work: Workspace) -> DataFrame:
        """Stream all unprocessed input files in place and return the table.

        The table contains only streamed rows, so it is isolated from the tables that other jobs read.
        """
        isolated = work.apart(self.name)
        self.follow(
            isolated, StreamConfig(work.data_dir, f"{isolated.lake.root}/_progress")
        ).awaitTermination()
        return self.read(isolated)


class DeduplicationState:
    """The distinct rows a stream has processed, partitioned by month and sorted by ``day``."""

    def __init__(self, lake: Lake, name: str) -> None:
        self._table = Table(lake, "silver", name, order=["day"])

    def add(self, batch: DataFrame, token: str) -> tuple[Commit, set[date]]:
        """Deduplicate a batch and idempotently append its new rows. Return the commit and the batch's dates."""
        deduplicated, metrics = checkpoint_with_metrics(
            batch.distinct(), days=collect_set("day")
        )
        days = set(metrics["days"])
        if self._table.exists():
            deduplicated = join_null_safe(
                deduplicated, self.on_days(days), deduplicated.columns, "anti"
            )
        by_month = deduplicated.withColumn("month", trunc("day", "month")).hint(
            "rebalance", "month"
        )
        self._table.append(by_month, partition_by=["month"], token=token)
        return self._table.commit_with(token), days

    def added_by(self, commit: Commit) -> DataFrame:
        """Return the rows inserted by ``commit``."""
        return self._table.rows_of([commit]).drop("month")

    def on_days(self, days: Collection[date], version: int | None = None) -> DataFrame:
        """Read the rows for ``days`` as of ``version``, using partition pruning and row group skipping."""

        def build_in_filter(name: str, dates: Collection[date]) -> str:
            return (
                f"{name} IN ({', '.join(f"DATE'{day}'" for day in sorted(dates))})"
                if dates
                else "false"
            )

        months = {day.replace(day=1) for day in days}
        return (
            self._table.read(version)
            .filter(build_in_filter("month", months))
            .filter(build_in_filter("day", days))
            .drop("month")
        )
