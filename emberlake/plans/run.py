"""End-to-end pipeline runs that can be interrupted at any point and resumed."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from emberlake.layers import bronze, silver
from emberlake.operators.joins import union_by_name
from emberlake.plans import builds
from emberlake.settings import DEFAULTS, Settings
from emberlake.sources.files import Folder
from emberlake.sources.lake import Table, WriteHook
from emberlake.sources.schemas import DETECTIONS, EVENTS, FEEDS, Feed
from emberlake.workspace import Workspace

log = logging.getLogger(__name__)

STEPS = ("events", "detections", "silver", "gold")

# Fault injection points for the recovery drill: after the detection files are staged but before
# they are committed, and between the first and second silver table writes.
RECOVERY_DRILL_STOP_POINTS = (
    ("bronze/detections", "staged"),
    ("silver/detections", "starting"),
)


class RunStopped(RuntimeError):
    """Raised when a run is intentionally stopped."""


class PipelineRun:
    """A resumable pipeline run whose steps share data only through persisted tables.

    Reusing a ``run_id`` resumes that run. Completed steps are journaled and skipped, and writes use
    the ID as an idempotency token, so a partially completed step does not repeat them.

    An ``incremental`` run produces the same rows but merges only new loads into silver and
    gold. It rebuilds a table only if the boundary layer or date window has changed.
    """

    def __init__(
        self, work: Workspace, run_id: str | None = None, incremental: bool = False
    ) -> None:
        self.work = work
        self.incremental = incremental
        self.run_id = run_id or uuid.uuid4().hex
        if not re.fullmatch(r"[\w-]+", self.run_id):
            raise ValueError(
                f"a run id may hold only letters, digits, '_' and '-', got {run_id!r}"
            )
        self._journal = Folder(work.spark, f"{work.lake.root}/_runs/{self.run_id}")

    def finished_steps(self) -> dict[str, dict[str, Any]]:
        """Return the reports of completed steps, keyed by step name."""
        return {
            step: json.loads(self._journal.read(step))
            for step in STEPS
            if self._journal.has(step)
        }

    def execute(self, steps: Sequence[str] = STEPS) -> dict[str, dict[str, Any]]:
        """Run the given steps in order and return the reports of all completed steps."""
        unknown_steps = [step for step in steps if step not in STEPS]
        if unknown_steps:
            raise ValueError(
                f"unknown step {unknown_steps[0]!r}; choose from {', '.join(STEPS)}"
            )
        actions = {
            "events": lambda: self._land(EVENTS),
            "detections": lambda: self._land(DETECTIONS),
            "silver": self._silver,
            "gold": self._gold,
        }
        for step in steps:
            if self._journal.has(step):
                log.info("run %s: step %s is finished already", self.run_id, step)
                continue
            log.info("run %s: step %s starts", self.run_id, step)
            report = json.dumps(actions[step]())
            self._journal.publish(step, report)
            log.info("run %s: step %s finished with %s", self.run_id, step, report)
        return self.finished_steps()

    def _land(self, feed: Feed) -> dict[str, Any]:
        lake = self.work.lake
        self.work.seed_bronze(feed)
        self.work.land(feed, self.work.responses(feed), self.run_id)
        tables = {
            "n_landed": bronze.table(lake, feed),
            "n_rejected": bronze.rejected_table(lake, feed),
        }
        commits = {
            name: table.commit_with(self.run_id) for name, table in tables.items()
        }
        return {
            name: commit.n_rows if commit else 0 for name, commit in commits.items()
        }

    def _silver(self) -> dict[str, Any]:
        if self.incremental:
            builds.refresh_silver(self.work)
        else:
            builds.build_silver(self.work, token=self.run_id)
        return {
            feed.name: silver.coverage(self.work.located(feed)).first().asDict()
            for feed in FEEDS
        }

    def _gold(self) -> dict[str, Any]:
        if self.incremental:
            builds.refresh_lake(self.work)
        else:
            builds.build_gold(self.work, token=self.run_id)
        return (
            builds.gold_summary(self.work.weekly(), self.work.mart()).first().asDict()
        )


def make_stop_hook(table_name: str, phase: str) -> WriteHook:
    """Return a write hook that raises :class:`RunStopped` when a write to ``table_name`` reaches ``phase``."""

    def stop_hook(table: Table, current_phase: str) -> None:
        if (str(table), current_phase) == (table_name, phase):
            raise RunStopped(f"stopped with the write to {table} {phase}")

    return stop_hook


def full_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append both raw feeds to bronze, rebuild silver and gold, and return the main mart."""
    work = Workspace(spark, data_dir, settings)
    PipelineRun(work).execute()
    return work.mart()


def resume_after_stop(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a recovery drill: interrupt a full run twice, resume it, and return per-table counts.

    The counts must match an uninterrupted run, with every load ingested exactly once.
    Each restart depends only on the settings, the run ID and persisted state.
    """
    work = Workspace(spark, data_dir, settings).lasting()
    run_id = uuid.uuid4().hex
    for stop_point in RECOVERY_DRILL_STOP_POINTS:
        attempt_work = Workspace(
            spark, data_dir, work.settings, make_stop_hook(*stop_point)
        )
        try:
            PipelineRun(attempt_work, run_id).execute()
        except RunStopped as exc:
            log.info("run %s %s", run_id, exc)
    PipelineRun(work, run_id).execute()
    return summarize_tables(work)


def summarize_tables(work: Workspace) -> DataFrame:
    """Return row counts for all six tables and load counts for the bronze tables."""
    tables = [
        layer.table(work.lake, feed) for layer in (bronze, silver) for feed in FEEDS
    ]
    tables += [mart.table(work.lake) for mart in work.marts]
    return union_by_name(
        table.read().agg(
            lit(table.layer).alias("layer"),
            lit(table.name).alias("table_name"),
            count("*").alias("n_rows"),
            (
                count_distinct("_ingested_at") if table.layer == "bronze" else lit(None)
            ).alias("n_loads"),
        )
        for table in tables
    )
