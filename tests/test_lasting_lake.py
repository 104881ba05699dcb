"""A persistent lake never serves stale rows and processes each load incrementally."""

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from emberlake.analysis.summaries import daily_totals
from emberlake.audits.reconciliation import reconcile, totals_reconciliation
from emberlake.layers import bronze, silver
from emberlake.plans import builds, exports
from emberlake.plans.incremental import refresh_stale_tables
from emberlake.plans.ingest import ingest_event_pages
from emberlake.settings import DateSpan, Settings
from emberlake.sources.keyed_table import PartitionedTable
from emberlake.sources.schemas import DETECTIONS, EVENTS, FEEDS
from emberlake.streaming.medallion import stream_chunks_to_silver
from emberlake.workspace import Workspace
from tests import inputs
from tests.comparison import to_sorted_tuples
from tests.inputs import (
    IN_EAST,
    chunk,
    detection,
    frame,
    load_timestamp,
    page,
    report,
    write_inputs,
)

ONE_REGION = inputs.feature_collection(
    inputs.feature([[inputs.rectangle(32, 49, 37, 52)]], shapeName="All", shapeISO="K")
)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Inputs with two event days in June (one with a detection) and one in May. Each pending response adds one row."""
    return write_inputs(
        tmp_path_factory.mktemp("data"),
        bronze_events=[
            report("K1"),
            report(
                f"K{silver.IDS_PER_PARTITION}",
                load=1,
                at=IN_EAST,
                event_date="2025-06-20",
            ),
            report("K2", event_date="2025-05-28"),
        ],
        bronze_detections=[detection()],
        event_pages=[page([report("K3", event_date="2025-06-11")], load=2)],
        detection_chunks=[chunk([detection(acq_date="2025-06-11")], load=2)],
        boundary_files=[
            {"layer_name": "adm1", "geojson": inputs.SAMPLE_BOUNDARIES},
            {"layer_name": "adm1_next", "geojson": ONE_REGION},
        ],
    )


@pytest.fixture
def settings(lake):
    return Settings(lake_root=lake.root)


@pytest.fixture
def built(spark, data, settings):
    workspace = Workspace(spark, data, settings)
    builds.refresh_lake(workspace)
    return workspace


def test_streamed_table_is_not_treated_as_complete_silver(spark, data, settings):
    for _ in range(2):
        assert to_sorted_tuples(
            stream_chunks_to_silver(spark, data, settings), "acq_date"
        ) == [("2025-06-11",)]
        assert to_sorted_tuples(builds.gold_layer_build(spark, data, settings)) == [
            (3, 2, 2, 1, 0.5)
        ]


def test_stored_mart_is_not_reused_for_different_window(spark, data, settings, built):
    narrow_settings = replace(settings, window=DateSpan(date(2025, 6, 18), 5))
    assert (
        max(row.events for row in daily_totals(spark, data, narrow_settings).collect())
        == 1
    )
    assert max(row.events for row in daily_totals(spark, data, settings).collect()) == 2


def test_reconciliation_counts_unrefreshed_loads_and_detects_missing_rows(
    spark, data, settings, built
):
    ingest_event_pages(spark, data, settings)
    assert to_sorted_tuples(totals_reconciliation(spark, data, settings))[1] == (
        "events",
        4,
        0,
        0,
        0,
        1,
        0,
        3,
        3,
    )
    bronze_dfs = {f: built.bronze(f) for f in FEEDS}
    stale_silver_dfs = {f: built.stored(f).read() for f in FEEDS}
    assert to_sorted_tuples(
        reconcile(bronze_dfs, stale_silver_dfs, built.mart(), settings.window)
    )[1] == ("events", 4, 0, 0, 0, 1, 0, 2, 3)


def test_editing_boundary_file_in_place_invalidates_all_tables(
    spark, data, settings, built, tmp_path
):
    (tmp_path / "maps").mkdir()
    for geojson, n_stale in ((inputs.SAMPLE_BOUNDARIES, 0), (ONE_REGION, 4)):
        (tmp_path / "maps/adm1.geojson").write_text(geojson)
        workspace = Workspace(
            spark, data, replace(settings, boundary_path=str(tmp_path / "maps"))
        )
        assert len(builds.refresh_lake(workspace)) == n_stale
    assert to_sorted_tuples(
        workspace.marts.weekly.read(workspace.lake).select("region_name").distinct()
    ) == [("All",)]


def test_each_change_refreshes_only_dependent_tables(spark, data, settings, lake):
    stages = refresh_stale_tables(spark, data, settings).collect()
    stages_by_table = {
        name: sorted(row for row in stages if row.table_name == name)
        for name in {r.table_name for r in stages}
    }
    assert {
        name: [row.stage_no for row in rows if row.was_stale]
        for name, rows in stages_by_table.items()
    } == {
        "silver_events": [1, 2, 5],
        "silver_detections": [1, 3, 5],
        "events_by_region_week": [1, 2, 5],
        "corroboration_mart": [1, 2, 3, 4, 5],
    }
    assert [tuple(row[3:]) for row in stages_by_table["corroboration_mart"]] == [
        (2, 2, 2, 2.5, 1 / 2),
        (3, 2, 3, 2.5, 1 / 3),
        (3, 2, 3, 5.0, 2 / 3),
        (4, 2, 4, 5.0, 2 / 4),
        *[(4, 1, 4, 5.0, 2 / 4)] * 2,
    ]
    assert [
        len(lake.table(*name).history())
        for name in (("silver", "events"), ("gold", "weekly"))
    ] == [3, 3]


@pytest.mark.parametrize("n_loads", [17, 40])
def test_long_backlog_creates_one_commit_per_load(spark, built, n_loads):
    loads = [
        report("K1", load=load, fatalities=str(load)) for load in range(1, n_loads + 1)
    ]
    bronze.append(
        bronze.table(built.lake, EVENTS), frame(spark, "bronze_events", loads)
    )
    built.refresh_silver(EVENTS)
    table = built.stored(EVENTS)
    assert [commit.operation for commit in table.history()] == ["replace"] + [
        "merge"
    ] * n_loads
    for version in (5, n_loads):
        assert to_sorted_tuples(
            table.read(version).filter("event_id_cnty = 'K1'"), "fatalities"
        ) == [(version,)]


@pytest.mark.parametrize(
    ("feed", "row", "part"),
    [
        (EVENTS, report(f"K{silver.IDS_PER_PARTITION}", load=3, fatalities="9"), "1"),
        (
            DETECTIONS,
            detection(load=3, acq_date="2025-06-20", at=IN_EAST),
            "2025-06-20",
        ),
    ],
    ids=["events", "detections"],
)
def test_single_row_load_reads_and_writes_only_its_partition(
    spark, built, monkeypatch, feed, row, part
):
    files_read = []
    original_read = PartitionedTable.read

    def spy_read(*args, **kwargs):
        df = original_read(*args, **kwargs)
        files_read.extend(df.inputFiles())
        return df

    bronze.append(
        bronze.table(built.lake, feed), frame(spark, feed.bronze_input, [row])
    )
    monkeypatch.setattr(PartitionedTable, "read", spy_read)
    builds.refresh_lake(built)
    assert (
        all(
            f"/silver/{feed.name}/" in path and f"/_part={part}/" in path
            for path in files_read
        )
        and files_read
    )
    merge_commit = built.stored(feed).history()[-1]
    assert (merge_commit.parts, merge_commit.n_rows) == ({part: True}, 1)
    refreshed = [to_sorted_tuples(mart.read(built.lake)) for mart in built.marts]
    builds.build_silver(built)
    builds.build_gold(built)
    assert refreshed == [
        to_sorted_tuples(mart.read(built.lake)) for mart in built.marts
    ]


def test_dashboard_folder_contains_only_latest_export(
    spark, data, settings, built, tmp_path
):
    folder = tmp_path / "for the dashboard"
    settings = replace(settings, export_folder=str(folder), as_of=load_timestamp(0))
    assert to_sorted_tuples(
        exports.publish_dashboard_folder(spark, data, settings)
    ) == [
        (1, "corroboration_mart.csv", 9, 1, 1, 1),
        (1, "events_by_region_week.csv", 7, 2, 2, 2),
        (2, "corroboration_mart.csv", 9, 2, 2, 2),
        (2, "events_by_region_week.csv", 7, 3, 3, 3),
    ]
    assert sorted(path.name for path in folder.rglob("*")) == [
        "corroboration_mart.csv",
        "events_by_region_week.csv",
    ]
    with (folder / "corroboration_mart.csv").open(newline="") as file:
        exported_rows = [
            (row["region_name"], row["corroborated"]) for row in csv.DictReader(file)
        ]
    assert exported_rows == [('East, "Far"', "False"), ("Velmora Oblast", "True")]
    assert [len(mart.table(built.lake).history()) for mart in built.marts] == [1, 1]


def test_empty_mart_exports_header_only(spark, tmp_path, settings):
    assert exports.export_weekly_csv(
        spark, write_inputs(tmp_path / "none"), settings
    ).isEmpty()
    text = Path(settings.lake_root, "exports", exports.WEEKLY_FILE).read_text()
    assert (
        text
        == "region_name,iso_year,iso_week,week_start,region_code,n_events,fatalities\n"
    )
