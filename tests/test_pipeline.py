"""End-to-end pipeline tests on a small lake: restarts, incremental refreshes, settings and the CLI."""

import json
import re
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from emberlake import cli
from emberlake.analysis.report import analysis_report
from emberlake.analysis.summaries import region_summary
from emberlake.audits.quarantine import event_quarantine
from emberlake.catalog import all_jobs
from emberlake.layers import silver
from emberlake.plans import builds, incremental
from emberlake.plans.ingest import ingest_event_pages
from emberlake.plans.run import (
    STEPS,
    PipelineRun,
    RunStopped,
    full_run,
    summarize_tables,
    make_stop_hook,
)
from emberlake.settings import DEFAULTS, DateSpan, Settings
from emberlake.sources.schemas import EVENTS, FEEDS
from emberlake.workspace import Workspace
from tests import inputs
from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.inputs import (
    ABROAD,
    IN_CAPITAL,
    chunk,
    detection,
    page,
    report,
    write_inputs,
)

MART_AFTER_RUN = [
    ("Velmora", date(2025, 6, 20), 1, 4, 1, 2.5, True, True, True),
    ("Velmora Oblast", date(2025, 6, 10), 0, 0, 1, 7.0, False, True, False),
]
TABLES_AFTER_RUN = [
    ("bronze", "detections", 3, 2),
    ("bronze", "events", 3, 2),
    ("gold", "corroboration", 2, None),
    ("gold", "weekly", 1, None),
    ("silver", "detections", 2, None),
    ("silver", "events", 2, None),
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Write inputs whose pending responses move event A to another day and region, update a detection and add one."""
    return write_inputs(
        tmp_path_factory.mktemp("data"),
        bronze_events=[report("A"), report("B", at=ABROAD, fatalities="-1")],
        bronze_detections=[detection()],
        event_pages=[
            page(
                [report("A", at=IN_CAPITAL, event_date="2025-06-20", fatalities="4")],
                load=1,
            ),
            page("", 2),
        ],
        detection_chunks=[
            chunk(
                [detection(frp="7"), detection(IN_CAPITAL, acq_date="2025-06-20")],
                load=1,
            )
        ],
    )


@pytest.fixture
def settings(lake):
    return Settings(lake_root=lake.root)


@pytest.fixture
def work(spark, data, settings):
    return Workspace(spark, data, settings)


def test_individual_steps_and_full_rerun_produce_same_mart(spark, data, settings, work):
    step_metrics = {
        step: PipelineRun(Workspace(spark, data, settings)).execute([step])[step]
        for step in STEPS
    }
    assert step_metrics["events"] == {"n_landed": 1, "n_rejected": 1}
    assert step_metrics["silver"]["events"] == {"n_rows": 2, "n_unmatched": 1}
    assert step_metrics["gold"]["corroboration_rate"] == 1.0
    assert to_sorted_tuples(work.mart()) == MART_AFTER_RUN
    assert to_sorted_tuples(full_run(spark, data, settings)) == MART_AFTER_RUN
    assert work.bronze(EVENTS).count() == 4


def test_unknown_step_raises_before_any_step_runs(work):
    with pytest.raises(ValueError, match="unknown step 'platinum'"):
        PipelineRun(work).execute(["events", "platinum"])
    assert not Path(work.lake.root).exists()


def test_interrupted_run_resumes_without_duplicate_writes(spark, data, settings, work):
    for table in (
        "rejected/events",
        "bronze/detections",
        "silver/events",
        "gold/weekly",
    ):
        for phase in ("starting", "staged"):
            with pytest.raises(RunStopped):
                PipelineRun(
                    Workspace(spark, data, settings, make_stop_hook(table, phase)),
                    "nightly",
                ).execute()
    assert list(PipelineRun(work, "nightly").finished_steps()) == [
        "events",
        "detections",
        "silver",
    ]
    PipelineRun(work, "nightly").execute()
    assert to_sorted_tuples(summarize_tables(work)) == TABLES_AFTER_RUN
    assert to_sorted_tuples(work.mart()) == MART_AFTER_RUN
    assert len(work.marts.corroboration.table(work.lake).history()) == 1


def test_incremental_refresh_retracts_superseded_rows(spark, data, settings, work):
    assert to_sorted_tuples(
        incremental.gold_incremental_refresh(spark, data, settings)
    ) == [
        ("Velmora", "K-9", date(2025, 6, 16), "added", None, 1, None, 4),
        ("Velmora Oblast", "K-2", date(2025, 6, 9), "removed", 1, None, 1, None),
    ]
    assert to_sorted_tuples(work.mart()) == MART_AFTER_RUN
    assert incremental.gold_incremental_refresh(spark, data, settings).isEmpty()
    assert to_sorted_tuples(work.mart()) == MART_AFTER_RUN


def test_incremental_run_merges_each_load_once_and_matches_rebuild(
    spark, data, settings, work
):
    PipelineRun(work).execute(["silver", "gold"])
    with pytest.raises(RunStopped):
        PipelineRun(
            Workspace(spark, data, settings, make_stop_hook("silver/events", "staged")),
            "daily",
            incremental=True,
        ).execute()
    PipelineRun(work, "daily", incremental=True).execute()
    PipelineRun(work, incremental=True).execute(["silver", "gold"])
    for feed in FEEDS:
        history = silver.table(work.lake, feed).history()
        assert [(commit.operation, commit.inputs["bronze"]) for commit in history] == [
            ("replace", 0),
            ("merge", 1),
        ]
    assert (
        to_sorted_tuples(summarize_tables(work)),
        to_sorted_tuples(work.mart()),
    ) == (TABLES_AFTER_RUN, MART_AFTER_RUN)
    PipelineRun(work).execute(["silver", "gold"])
    assert (
        to_sorted_tuples(summarize_tables(work)),
        to_sorted_tuples(work.mart()),
    ) == (TABLES_AFTER_RUN, MART_AFTER_RUN)


def test_ingest_into_persistent_lake_keeps_earlier_loads(spark, data, settings):
    assert ingest_event_pages(spark, data).count() == 1
    assert ingest_event_pages(spark, data, settings).count() == 3


def test_incremental_refresh_matches_full_run_on_sample(spark, sample, settings):
    incremental.gold_incremental_refresh(spark, sample.data_dir, settings)
    assert_same_rows(
        Workspace(spark, sample.data_dir, settings).mart(), sample.result("full_run")
    )


def test_rebuild_overwrites_existing_tables(spark, data, settings, work):
    for table in (
        work.lake.table("silver", "events"),
        work.marts.weekly.table(work.lake),
    ):
        table.replace(spark.range(9))
    assert to_sorted_tuples(builds.medallion_rebuild(spark, data, settings)) == [
        ("corroboration_mart", 1, 1, 1, 2.5),
        ("events_by_region_week", 1, 1, 1, None),
        ("silver_detections", 1, 1, None, 2.5),
        ("silver_events", 2, 1, 0, None),
    ]


def test_materialized_views_match_computed_views(spark, samples, settings):
    computed = Workspace(spark, samples / "sf0.001")
    builds.gold_layer_build(spark, computed.data_dir, settings)
    materialized = Workspace(spark, "no input tables are needed", settings)
    window = settings.window

    def get_views(work):
        located_dfs = [
            silver.select_published_columns(work.located(feed, span), feed)
            for feed in FEEDS
            for span in (None, window)
        ]
        return [
            *(df.drop("notes") for df in located_dfs),
            work.fire_points(window),
            work.mart(),
            work.weekly(),
        ]

    for actual, expected in zip(
        get_views(materialized), get_views(computed), strict=True
    ):
        assert_same_rows(actual, expected)


def test_report_persists_each_section_with_input_versions(
    spark, sample, settings, lake
):
    analysis_report(spark, sample.data_dir, settings)
    sections = [path.name for path in Path(lake.root, "report").iterdir()]
    assert len(sections) == 13 and set(sections) < set(all_jobs())
    for name in set(sections) - {"bootstrap_spearman_ci"}:
        table = lake.table("report", name)
        assert table.history()[-1].inputs == {"weekly": 0, "corroboration": 0}
        assert_same_rows(table.read().drop("_built_at"), sample.result(name))


def test_union_of_quarantined_and_accepted_rows_equals_bronze(
    spark, data, settings, work
):
    assert to_sorted_tuples(
        event_quarantine(spark, data, settings).drop("_ingested_at")
    ) == [("B", False, False, False, True)]
    accepted_df, quarantined_df = (
        work.lake.table(layer, "events").read() for layer in ("accepted", "quarantine")
    )
    assert_same_rows(
        accepted_df.union(quarantined_df.select(*accepted_df.columns)),
        work.bronze(EVENTS),
    )


def test_window_and_boundaries_come_from_settings(spark, data, tmp_path):
    merged_region = inputs.feature(
        [[inputs.rectangle(32, 50, 34, 52)]], shapeName="All"
    )
    (tmp_path / "merged.geojson").write_text(inputs.feature_collection(merged_region))
    settings = Settings(
        boundary_path=str(tmp_path),
        region_layer="merged",
        window=DateSpan(date(2025, 6, 11), 5),
    )
    assert to_sorted_tuples(
        region_summary(spark, data, settings), "region_name", "events", "detections"
    ) == [("All", 0, 1)]
    with pytest.raises(LookupError, match="choose from merged"):
        region_summary(spark, data, replace(settings, region_layer="adm1"))


def test_settings_are_read_from_toml():
    text = """
        countries = ["A", "B"]
        as_of = 2025-01-02T03:00:00
        window = { start = 2024-02-29, days = 2 }
    """
    settings = Settings.from_toml(text)
    assert (settings.countries, settings.as_of) == (
        ("A", "B"),
        datetime(2025, 1, 2, 3, tzinfo=UTC),
    )
    assert (settings.window.end, settings.window.year_before().start) == (
        date(2024, 3, 1),
        date(2023, 3, 1),
    )
    with pytest.raises(TypeError, match="windw"):
        Settings.from_toml("windw = 3")
    with pytest.raises(ValueError, match="at least one day"):
        Settings.from_toml("window = { start = 2025-06-01, days = 0 }")


def test_example_settings_match_defaults():
    assert (
        Settings.from_toml(
            (Path(__file__).parents[1] / "settings.example.toml").read_text()
        )
        == DEFAULTS
    )


def test_docs_list_all_jobs():
    documented_jobs = re.findall(
        r"^\| \[(\w+)\]",
        (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(),
        re.MULTILINE,
    )
    assert sorted(documented_jobs) == sorted(all_jobs())


def test_cli_ingests_builds_and_queries(spark, lake, tmp_path, capsys):
    def run_cli(*args):
        cli.main([*map(str, args), "--lake", lake.root])
        return capsys.readouterr().out

    input_files = {
        "pages/1.json": page([report("A")])["payload"],
        "chunks/sensor_source=A/1.csv": chunk([detection()])["payload"],
        "chunks/sensor_source=B/1.csv": "No data for this span",
        "maps/adm1.geojson": inputs.SAMPLE_BOUNDARIES,
        "settings.toml": f"boundary_path = '{tmp_path / 'maps'}'",
    }
    for name, text in input_files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    source_args = ("--data", tmp_path, "--settings", tmp_path / "settings.toml")

    for feed, directory in (
        ("events", "pages"),
        ("events", "pages"),
        ("detections", "chunks"),
    ):
        run_cli("land", feed, tmp_path / directory, "--load-id", "first", *source_args)
    assert json.loads(run_cli("history", "bronze", "events"))["n_rows"] == 1
    assert (
        json.loads(run_cli("run", "silver", "gold", *source_args))["gold"][
            "corroborated_days"
        ]
        == 1
    )
    assert "Velmora Oblast" in run_cli(
        "sql", "silver", "detections", "SELECT region_name FROM t"
    )
    run_cli("job", "state_composition", "--output", tmp_path / "states", *source_args)
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "states"))) == [
        ("both", 1, 1.0)
    ]
    weekly_path = Path(run_cli("export").splitlines()[1].removeprefix("file:"))
    assert weekly_path.read_text().splitlines()[1:] == [
        "Velmora Oblast,2025,24,2025-06-09,K-2,1,1"
    ]
    run_cli("land", "events", tmp_path / "pages", *source_args)
    with pytest.raises(SystemExit, match="stale"):
        run_cli("export")
    assert len(json.loads(run_cli("refresh", *source_args))["refreshed"]) == 3
    spark.sql("SELECT '33' AS x, 51 AS y").write.parquet(str(tmp_path / "points"))
    assert "Velmora Oblast" in run_cli(
        "locate",
        tmp_path / "points",
        "--longitude",
        "x",
        "--latitude",
        "y",
        *source_args,
    )
    assert len(run_cli("jobs").splitlines()) == len(all_jobs())


def test_cli_run_requires_lake(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--data", "anywhere"])
    assert "needs --lake" in capsys.readouterr().err
