"""Builds and merges shuffle few rows and still match the results of a naive per-key ranking."""

import random
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations_with_replacement
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from emberlake.layers import bronze, gold, silver
from emberlake.operators import latest
from emberlake.operators.key_filter import KeyBloomFilter
from emberlake.plans import builds
from emberlake.runtime import create_small_dataframe
from emberlake.sources import keyed_table
from emberlake.sources.keyed_table import KeyedTable
from emberlake.sources.lake import Table
from emberlake.sources.schemas import EVENTS
from emberlake.workspace import Workspace
from tests.comparison import to_sorted_tuples
from tests.inputs import (
    ABROAD,
    SAMPLE_BOUNDARIES,
    feature_collection,
    feature,
    frame,
    rectangle,
    report,
    write_inputs,
)

RECORD_SCHEMA = "id bigint, load int, value string"


@pytest.fixture
def things(spark, lake, monkeypatch):
    """A keyed table with 3,000 rows in three partitions and the small-file threshold disabled."""
    monkeypatch.setattr(keyed_table, "SMALL_FILE_BYTES", 0)
    table = KeyedTable(
        lake,
        "silver",
        "things",
        ["id"],
        ["load", "value"],
        part="string(coalesce(id, 0) DIV 1000)",
    )
    table.replace(spark.range(3000).selectExpr("id", "2 AS load", "'m' AS value"))
    return table


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrame passed to each subsequent table write."""
    staged_dfs, original_stage = [], Table._stage

    def spy_stage(table, df, *partition_by):
        staged_dfs.append(df)
        return original_stage(table, df, *partition_by)

    monkeypatch.setattr(Table, "_stage", spy_stage)
    return staged_dfs


@pytest.fixture
def n_shuffles(capsys):
    def count_shuffles(df):
        df.explain()
        return len(re.findall(r"\bExchange ", capsys.readouterr().out))

    return count_shuffles


def spy_on_first_argument(monkeypatch, module, name):
    """Patch a module's function and return a list that captures the first argument of each call."""
    captured_args = []
    original = getattr(module, name)

    def spy(first_arg, *args, **kwargs):
        captured_args.append(first_arg)
        return original(first_arg, *args, **kwargs)

    monkeypatch.setattr(module, name, spy)
    return captured_args


def test_backlog_merge_shuffles_only_affected_rows_once(
    spark, things, written, n_shuffles, monkeypatch
):
    rng = random.Random(5)
    ids = [None, *range(0, 4000, 200)]
    backlog = [
        (rng.choice(ids), rng.randrange(1, 5), rng.choice("amz")) for _ in range(60)
    ]
    initial_rows = to_sorted_tuples(things.read())
    ranking_inputs = spy_on_first_argument(monkeypatch, keyed_table, "greatest_so_far")
    things.merge(
        create_small_dataframe(spark, backlog, RECORD_SCHEMA), load=col("load")
    )
    assert [n_shuffles(df) for df in written] == [0] * 4
    assert len(ranking_inputs) == 1 and ranking_inputs[0].count() < 100
    for load in range(1, 5):
        cumulative_rows = sorted(
            [*initial_rows, *(row for row in backlog if row[1] <= load)],
            key=lambda row: row[1:],
        )
        latest_by_key = {row[0]: row for row in cumulative_rows}
        assert sorted(to_sorted_tuples(things.read(version=load)), key=repr) == sorted(
            latest_by_key.values(), key=repr
        )


def test_small_merges_do_not_accumulate_small_files(spark, things, monkeypatch):
    monkeypatch.undo()
    for load in range(3, 7):
        things.merge(create_small_dataframe(spark, [(load, load, "x")], RECORD_SCHEMA))
    assert (
        len(list(Path(things.parts()["0"]).glob("*.parquet")))
        <= spark.sparkContext.defaultParallelism
    )
    assert things.read().count() == 3000


def test_silver_build_uses_one_shuffle(spark, tmp_path, written, n_shuffles):
    events = [
        report("K1"),
        report("K1", load=1, fatalities="7"),
        report(f"K{silver.IDS_PER_PARTITION}", fatalities="2"),
    ]
    workspace = Workspace(spark, write_inputs(tmp_path / "data", bronze_events=events))
    builds.build_silver(workspace, [EVENTS])
    assert [n_shuffles(df) for df in written] == [1]
    assert to_sorted_tuples(workspace.stored(EVENTS).read(), "fatalities") == [
        (2,),
        (7,),
    ]


def test_hot_key_and_large_partition_do_not_cause_task_skew(spark):
    df = spark.range(3 * latest.HOT_KEY_ROW_THRESHOLD).selectExpr(
        "if(id < 3000, id, NULL) AS key", "id AS value"
    )
    partitioned_df, _ = latest._partition_for_window(df, ["key"], ["value"], lit("all"))
    assert (
        max(
            size
            for _, size in partitioned_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 2000
    )
    deduplicated_df = latest.greatest_per_key(
        df, ["key"], ["value"], together=lit("all")
    )
    assert dict(deduplicated_df.collect()) == {
        None: 3 * latest.HOT_KEY_ROW_THRESHOLD - 1,
        **{key: key for key in range(3000)},
    }


def test_bloom_filter_has_no_false_negatives_regardless_of_size(spark, either_join):
    keys = [(None,), (float("nan"),), *((float(number),) for number in range(1, 500))]
    bloom_filter = KeyBloomFilter(
        create_small_dataframe(spark, [(0.0,), *keys], "x double"), ["x"], len(keys) + 1
    )
    marked_df = bloom_filter.mark(
        create_small_dataframe(spark, [(-0.0,), *keys], "x double"), "passes"
    )
    assert to_sorted_tuples(marked_df, "passes") == [(True,)] * (len(keys) + 1)


@pytest.mark.parametrize(("late", "expected_shuffles"), [([], 0), (["K3"], 1)])
def test_boundary_change_shuffles_only_when_bronze_has_new_rows(
    spark, tmp_path, written, n_shuffles, late, expected_shuffles
):
    x, y = map(
        float, (report("K2", at=ABROAD)[name] for name in ("longitude", "latitude"))
    )
    abroad_geojson = feature_collection(
        feature(
            [[rectangle(x - 0.1, y - 0.1, x + 0.1, y + 0.1)]],
            shapeName="Abroad",
            shapeISO="A",
        )
    )
    boundary_files = [
        {"layer_name": "adm1", "geojson": SAMPLE_BOUNDARIES},
        {"layer_name": "abroad", "geojson": abroad_geojson},
    ]
    events = [report("K1"), report("K2"), report("K2", load=1, at=ABROAD)]
    initial_workspace = Workspace(
        spark,
        write_inputs(
            tmp_path / "data", bronze_events=events, boundary_files=boundary_files
        ),
    )
    builds.refresh_silver(initial_workspace, [EVENTS])
    bronze.append(
        initial_workspace.landing_table(EVENTS),
        frame(spark, "bronze_events", [report(event_id) for event_id in late]),
    )
    workspace = initial_workspace.lasting(region_layer="abroad")
    workspace.refresh_silver(EVENTS)
    silver_table = workspace.stored(EVENTS)
    assert n_shuffles(written[-1]) == expected_shuffles
    expected_regions = [
        ("K1", None),
        ("K2", "Abroad"),
        *((event_id, None) for event_id in late),
    ]
    assert (
        to_sorted_tuples(silver_table.read(), "event_id_cnty", "region_name")
        == expected_regions
    )
    assert (
        workspace.is_current(EVENTS)
        and silver_table.read().dtypes == silver_table.read(version=0).dtypes
    )


def test_read_with_outcome_joins_full_rows_only_for_changed_keys(
    spark, things, monkeypatch
):
    batch = [
        (5, 3, "a"),
        (1005, 1, "z"),
        (2005, 2, "z"),
        (None, 1, "a"),
        (3005, 1, "a"),
    ]
    things.merge(create_small_dataframe(spark, batch, RECORD_SCHEMA))
    join_inputs = spy_on_first_argument(monkeypatch, keyed_table, "join_null_safe")
    outcomes_df = things.read_with_outcome(since=0)
    assert sum(df.count() for df in join_inputs if "value" in df.columns) < 10
    changed_df = outcomes_df.filter("outcome != 'kept'").select("id", "outcome")
    assert dict(changed_df.collect()) == {
        5: "updated",
        None: "inserted",
        3005: "inserted",
    }
    assert to_sorted_tuples(
        outcomes_df.filter("outcome IS NOT NULL").drop("outcome")
    ) == to_sorted_tuples(things.read())


def test_micro_batch_commits_directly_after_one_shuffle(
    spark, things, written, n_shuffles, monkeypatch
):
    scratch_calls = spy_on_first_argument(monkeypatch, keyed_table, "scratch_table")
    things.merge(
        create_small_dataframe(
            spark,
            [(5, 3, "a"), (5, 4, "b"), (1005, 1, "z"), (3005, 1, "c")],
            RECORD_SCHEMA,
        )
    )
    assert ([n_shuffles(df) for df in written], len(scratch_calls)) == ([1], 1)
    assert to_sorted_tuples(things.read().filter("value != 'm'")) == [
        (5, 4, "b"),
        (3005, 1, "c"),
    ]
    assert things.read().count() == 3001


def test_backlog_merge_copies_unaffected_rows_only_once(spark, things, written):
    backlog = [
        (base_id + load, load, "x")
        for base_id in (0, 1000, 2000)
        for load in range(3, 7)
    ]
    initial_files = set(things.read().inputFiles())
    things.merge(
        create_small_dataframe(spark, backlog, RECORD_SCHEMA), load=col("load")
    )
    assert not any(initial_files.intersection(df.inputFiles()) for df in written)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(things.path).rglob("*.parquet")
        )
        < 2 * 3000 + 100
    )
    assert [things.read(version).count() for version in range(5)] == [3000] * 5


def test_merging_null_duplicate_and_late_rows_preserves_unchanged_rows(spark, things):
    backlogs = [
        [(None, 3, None), (None, 3, None), (5, 3, ""), (1005, 4, None), (3005, 4, "a")],
        [],
        [
            (5, 1, "z"),
            (None, 1, "z"),
            (6, 5, "a"),
            (6, 5, "a"),
            (None, 5, ""),
            (2005, 5, "a"),
        ],
    ]
    cumulative_rows, version = to_sorted_tuples(things.read()), 0
    for backlog in backlogs:
        things.merge(
            create_small_dataframe(spark, backlog, RECORD_SCHEMA), load=col("load")
        )
        for load in sorted({row[1] for row in backlog}):
            cumulative_rows, version = [
                *cumulative_rows,
                *(row for row in backlog if row[1] == load),
            ], version + 1
            latest_by_key = {
                row[0]: row for row in sorted(cumulative_rows, key=lambda row: row[1])
            }
            assert sorted(to_sorted_tuples(things.read(version)), key=repr) == sorted(
                latest_by_key.values(), key=repr
            )
    assert things.version() == 4
    things.rewrite(
        {"0", "1"}, create_small_dataframe(spark, [(7, 9, "a")], RECORD_SCHEMA)
    )
    assert to_sorted_tuples(things.read(parts={"0", "1"})) == [(7, 9, "a")]


@pytest.mark.parametrize("n_merges", [1, 2])
def test_mart_refresh_aggregates_only_rows_affected_by_merge(
    spark, tmp_path, monkeypatch, n_merges
):
    monkeypatch.setattr(keyed_table, "SMALL_FILE_BYTES", 0)
    undated_id, abroad_id = (
        f"K{silver.IDS_PER_PARTITION + number}" for number in range(2)
    )
    events = [report(f"K{number}") for number in range(1, 300)]
    events += [
        report("K0", event_date="2025-01-01"),
        report(None),
        report(undated_id),
        report(abroad_id),
    ]
    workspace = Workspace(spark, write_inputs(tmp_path / "data", bronze_events=events))
    builds.refresh_silver(workspace, [EVENTS])
    mart = workspace.marts.weekly
    aggregated_row_counts = []
    mart.refresh(workspace.lake)
    redated_report = report("K0", load=1, event_date="2025-02-01")
    backlogs = [
        [
            redated_report,
            redated_report,
            report(None, load=1, fatalities="9"),
            report(undated_id, load=2, event_date=None),
        ],
        [report(abroad_id, load=3, at=ABROAD)],
    ]
    for backlog in backlogs[:n_merges]:
        bronze.append(
            workspace.landing_table(EVENTS), frame(spark, "bronze_events", backlog)
        )
        workspace.refresh_silver(EVENTS)

    def spy_contribution(df):
        aggregated_row_counts.append(df.count())
        return mart.contributions[EVENTS](df)

    replace(mart, contributions={EVENTS: spy_contribution}).refresh(workspace.lake)
    assert sum(aggregated_row_counts) < 20
    assert to_sorted_tuples(mart.read(workspace.lake)) == to_sorted_tuples(
        gold.drop_internal_columns(
            mart.build({EVENTS: workspace.stored(EVENTS).read()})
        )
    )


def test_file_level_diff_captures_changes_between_any_two_versions(spark, things):
    for backlog in (
        [(5, 3, "a"), (None, 3, None), (1005, 4, "a"), (3005, 4, "a")],
        [(6, 5, "a"), (2005, 5, "a")],
    ):
        things.merge(
            create_small_dataframe(spark, backlog, RECORD_SCHEMA), load=col("load")
        )
    snapshots = [Counter(things.read(version).collect()) for version in range(4)]
    for old, new in combinations_with_replacement(range(4), 2):
        removed, added = (
            Counter(things.read(a, apart_from=b).collect())
            for a, b in ((old, new), (new, old))
        )
        assert (
            removed <= snapshots[old]
            and snapshots[old] - removed + added == snapshots[new]
        )


def test_read_with_outcome_compares_only_rows_affected_by_merge(
    spark, things, monkeypatch
):
    backlog = [
        (5, 3, None),
        (5, 3, None),
        (1005, 1, "z"),
        (2005, 2, "z"),
        (None, 1, ""),
        (None, 3, "a"),
    ]
    things.merge(
        create_small_dataframe(spark, backlog, RECORD_SCHEMA), load=col("load")
    )
    join_inputs = spy_on_first_argument(monkeypatch, keyed_table, "join_null_safe")
    expected = dict.fromkeys(range(3000), "kept") | {5: "updated", None: "inserted"}

    def count_outcomes(since):
        return Counter(
            to_sorted_tuples(things.read_with_outcome(since), "id", "outcome")
        )

    assert count_outcomes(0) == Counter(expected.items())
    assert sum(df.count() for df in join_inputs) < 20
    things.merge(
        create_small_dataframe(spark, [(6, 4, "a"), (3005, 4, "a")], RECORD_SCHEMA)
    )
    expected |= {6: "updated", 3005: "inserted"}
    assert count_outcomes(0) == Counter(expected.items())
    assert count_outcomes(things.version()) == Counter(
        (key, "kept") for key in expected
    )
