"""Tests that streams handle late and duplicate rows and recover from a crash before or after a batch is published."""

import os
import uuid
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from emberlake.catalog import STREAMS
from emberlake.plans.builds import medallion_rebuild
from emberlake.plans.lookups import run_sql
from emberlake.plans.run import make_stop_hook
from emberlake.settings import Settings
from emberlake.sources.lake import Table
from emberlake.sources.schemas import INPUT_SCHEMAS
from emberlake.streaming.core import StreamConfig
from emberlake.workspace import Workspace
from tests.comparison import to_sorted_tuples
from tests.inputs import (
    ABROAD,
    IN_EAST,
    arrow_table,
    chunk,
    detection,
    page,
    report,
    write_inputs,
)


class StreamingHarness:
    """Test harness that writes input files to an inbox and starts a new streaming query for each run."""

    def __init__(self, spark, folder: Path, lake) -> None:
        self.spark = spark
        self.lake = lake
        self.data = write_inputs(folder / "data")
        self.channel = StreamConfig(str(folder / "inbox"), str(folder / "progress"))
        for name in INPUT_SCHEMAS:
            Path(self.channel.inbox, name).mkdir(parents=True)

    def deliver(self, **rows_by_source: list[dict]) -> None:
        for name, rows in rows_by_source.items():
            pq.write_table(
                arrow_table(name, rows),
                Path(self.channel.inbox, name, f"{uuid.uuid4().hex}.parquet"),
            )

    def run(
        self, stream: str, write_hook=None, **rows_by_source: list[dict]
    ) -> StreamingQuery:
        self.deliver(**rows_by_source)
        workspace = Workspace(
            self.spark, self.data, Settings(lake_root=self.lake.root), write_hook
        )
        query = STREAMS[stream](workspace, self.channel)
        query.awaitTermination()
        return query

    def crash_twice_then_run(self, stream: str, **rows_by_source: list[dict]) -> None:
        """Inject a failure just before the stream's table is published, another just after, then run to completion."""
        original_publish = Table._publish

        def publish_and_fail(table, *args):
            original_publish(table, *args)
            if str(table) == stream:
                raise ConnectionError("lost before Spark heard of the write")

        with pytest.raises(StreamingQueryException, match="stopped"):
            self.run(stream, make_stop_hook(stream, "staged"), **rows_by_source)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(Table, "_publish", publish_and_fail)
            self.run(stream)
        self.run(stream)

    def stored(self, table: str, columns: str) -> list[tuple]:
        return to_sorted_tuples(
            run_sql(self.lake, *table.split("/"), f"SELECT {columns} FROM t")
        )


@pytest.fixture
def site(spark, tmp_path, lake):
    return StreamingHarness(spark, tmp_path, lake)


def test_each_page_is_ingested_exactly_once(site):
    stream = "bronze/events"
    site.run(stream, event_pages=[page([report("A")])])
    site.crash_twice_then_run(
        stream, event_pages=[page([report("A"), report("B")]), page(None, 2)]
    )
    assert site.stored(stream, "event_id_cnty") == [("A",), ("A",), ("B",)]
    assert site.stored("rejected/events", "reason") == [("no body",)]


def test_keeps_latest_fetch_regardless_of_arrival_order(site):
    stream = "silver/detections"
    site.run(stream, detection_chunks=[chunk([detection(frp="1")], load=5)])
    site.run(
        stream,
        detection_chunks=[
            chunk([detection(frp="9"), detection(acq_time=6)]),
            chunk("Out of quota"),
        ],
    )
    assert site.stored(stream, "acq_time, frp, region_code") == [
        (5, 1.0, "K-2"),
        (6, 2.5, "K-2"),
    ]


def test_correction_clears_corroborated_flag_after_crash_recovery(site):
    stream = "gold/marts"
    columns = "n_events, n_detections, corroborated"
    site.run(stream, bronze_events=[report("A", load=1)])
    site.run(stream, bronze_detections=[detection()] * 2)
    assert site.stored("gold/corroboration", columns) == [(1, 1, True)]
    corrections = [report("A", load=2, at=ABROAD), report("A", at=IN_EAST)]
    with pytest.raises(StreamingQueryException, match="stopped"):
        site.run(
            stream,
            make_stop_hook("gold/corroboration", "staged"),
            bronze_events=corrections,
        )
    site.run(stream)
    assert site.stored("gold/corroboration", columns) == [(0, 1, False)]
    assert site.stored("gold/weekly", "n_events") == []


def test_match_is_emitted_once_regardless_of_arrival_order(site):
    stream = "gold/event_fire_matches"
    site.run(
        stream,
        bronze_events=[report("early")],
        bronze_detections=[detection(IN_EAST, acq_date="2025-06-11")],
    )
    assert site.stored(stream, "*") == []
    fires = [
        detection(acq_date=day, acq_time=t)
        for day in ("2025-06-09", "2025-06-12", "2025-06-13")
        for t in (1, 2)
    ]
    site.crash_twice_then_run(
        stream, bronze_events=[report("late", at=IN_EAST)], bronze_detections=fires
    )
    site.run(
        stream,
        bronze_events=[report("early", load=1), report("late", at=IN_EAST)],
        bronze_detections=fires,
    )
    assert site.stored(stream, "event_id_cnty, fire_day, lag_days") == [
        ("early", date(2025, 6, 12), 2),
        ("late", date(2025, 6, 11), 1),
    ]


def test_late_detection_merges_two_episodes(site):
    stream = "gold/fire_episodes"
    hours_and_count = (
        "(unix_seconds(last_seen_at) - unix_seconds(started_at)) / 3600, n_detections"
    )
    first, middle, last, isolated = (
        detection(acq_date=f"2025-06-{day}", acq_time=time)
        for day, time in ((10, 0), (11, 1200), (13, 0), (14, 1201))
    )
    site.run(stream, bronze_detections=[first, last, isolated])
    assert site.stored(stream, hours_and_count) == [(0, 1)] * 3
    site.crash_twice_then_run(stream, bronze_detections=[middle, first])
    site.run(stream, bronze_detections=[middle | {"frp": "9"}])
    assert site.stored(stream, hours_and_count) == [(0, 1), (72, 3)]


def test_hot_key_is_deduplicated_without_streaming_state(site):
    stream, site.channel = "gold/fire_episodes", replace(
        site.channel, max_files_per_batch=1
    )
    for zero in (0.0, -0.0, 0.0):
        site.deliver(bronze_detections=[detection(at=(zero, zero))] * 500)
    query = site.run(stream)
    assert [progress.stateOperators for progress in query.recentProgress] == [[]] * 3
    assert site.stored(stream, "n_detections") == [(1,)]
    assert [
        commit.n_rows
        for commit in site.lake.table("silver", "episode_detections").history()
    ] == [1, 0, 0]


def test_new_detection_rewrites_only_nearby_episodes(site):
    days = [date(2024, 1, 1) + timedelta(days=4 * i) for i in range(30)]
    site.run(
        "gold/fire_episodes",
        bronze_detections=[detection(acq_date=str(day)) for day in days],
    )
    site.run("gold/fire_episodes", bronze_detections=[detection(acq_date="2024-01-10")])
    last_commit = site.lake.table("gold", "fire_episodes").history()[-1]
    assert (last_commit.n_rows, last_commit.parts) == (
        1,
        {"2024-01-09": False, "2024-01-10": True},
    )
    assert site.stored("gold/fire_episodes", "count(*), sum(n_detections)") == [
        (30, 31)
    ]


def test_backlog_is_read_in_place_in_bounded_batches(site):
    site.channel = replace(site.channel, max_bytes_per_batch=1)
    for event_id in "ABC":
        site.deliver(event_pages=[page([report(event_id)])])
    files = set(Path(site.channel.inbox).rglob("*.parquet"))
    os.utime(min(files), (0, 0))
    assert len(site.run("bronze/events").recentProgress) == 3
    assert site.stored("bronze/events", "event_id_cnty") == [("A",), ("B",), ("C",)]
    assert set(Path(site.channel.inbox).rglob("*.parquet")) == files


def test_rebuild_preserves_streamed_rows(site):
    site.run("silver/detections", detection_chunks=[chunk([detection()])])
    site.channel = replace(site.channel, progress=f"{site.channel.progress}-marts")
    site.run("gold/marts", bronze_events=[report("A")])
    medallion_rebuild(site.spark, site.data, Settings(lake_root=site.lake.root))
    assert site.stored("gold/corroboration", "n_events, n_detections") == [(1, 1)]
