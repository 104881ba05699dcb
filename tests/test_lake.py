"""Test lake tables: atomic writes, schema enforcement, versioning, upserts and CSV exports."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from emberlake.plans.lookups import run_sql
from emberlake.plans.run import RunStopped, make_stop_hook
from emberlake.runtime import create_small_dataframe
from emberlake.sources.csv_export import with_row_number, write_csv
from emberlake.sources.keyed_table import KeyedTable
from emberlake.sources.lake import Lake, SchemaMismatch
from tests.comparison import to_sorted_tuples


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(
        spark, values, "id string, load int, value string"
    )


@pytest.fixture
def keyed(lake):
    partition_expr = "coalesce(left(id, 1), '-')"
    return KeyedTable(
        lake,
        "silver",
        "things",
        key=["id"],
        precedence=["load", "value"],
        part=partition_expr,
    )


def test_append_adds_rows_and_keeps_earlier_versions_readable(lake, rows):
    table = lake.table("bronze", "things")
    table.append(rows(("a", 1, "x")), partition_by=["load"])
    table.append(
        rows(("b", 2, None)).select("value", "id", "load"), partition_by=["load"]
    )
    assert to_sorted_tuples(table.read(), "id", "load", "value") == [
        ("a", 1, "x"),
        ("b", 2, None),
    ]
    assert to_sorted_tuples(table.read(version=0)) == [("a", 1, "x")]
    assert [(c.version, c.operation, c.n_rows) for c in table.history()] == [
        (0, "append", 1),
        (1, "append", 1),
    ]


@pytest.mark.parametrize(
    "columns", ["id, string(load) AS load, value", "id, load", "*, 1 AS extra"]
)
def test_append_rejects_schema_mismatch_before_writing(spark, lake, rows, columns):
    table = lake.table("bronze", "things")
    table.append(rows(("a", 1, "x")))
    files_before = set(Path(table.path).rglob("*"))
    with pytest.raises(SchemaMismatch):
        table.append(
            spark.sql(f"SELECT {columns} FROM {{rows}}", rows=rows(("b", 2, "y")))
        )
    assert set(Path(table.path).rglob("*")) == files_before


def test_replace_overwrites_data_and_schema_but_preserves_reader_snapshot(
    spark, lake, rows
):
    table = lake.table("gold", "things")
    table.replace(rows(("a", 1, "x")))
    snapshot_df = table.read()
    table.replace(spark.range(0))
    assert (table.read().columns, table.read().count()) == (["id"], 0)
    assert to_sorted_tuples(snapshot_df) == [("a", 1, "x")]


def test_interrupted_or_failed_write_leaves_table_unchanged(spark, lake):
    lake.table("gold", "things").replace(spark.range(2))
    with pytest.raises(RunStopped):
        Lake(spark, lake.root, make_stop_hook("gold/things", "staged")).table(
            "gold", "things"
        ).append(spark.range(5))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        lake.table("gold", "things").replace(
            spark.range(90, numPartitions=9).selectExpr("1 DIV (id - 89) AS id")
        )
    assert to_sorted_tuples(lake.table("gold", "things").read()) == [(0,), (1,)]


def test_append_with_token_is_idempotent(spark, lake):
    for token in ("monday", "monday", "tuesday"):
        Lake(spark, lake.root).table("bronze", "things").append(
            spark.range(1), token=token
        )
    assert lake.table("bronze", "things").read().count() == 2


def test_concurrent_write_conflict_fails_the_later_commit(spark, lake):
    def commit_concurrent_write(table, phase):
        if phase == "staged":
            lake.table("gold", "things").replace(spark.range(1))

    with pytest.raises(FileExistsError):
        Lake(spark, lake.root, commit_concurrent_write).table("gold", "things").replace(
            spark.range(5)
        )
    assert lake.table("gold", "things").read().count() == 1


def test_missing_table_missing_version_and_invalid_name_raise(spark, lake):
    with pytest.raises(FileNotFoundError):
        lake.table("gold", "things").read()
    lake.table("gold", "things").replace(spark.range(1))
    with pytest.raises(ValueError, match="no version 1"):
        lake.table("gold", "things").read(version=1)
    with pytest.raises(ValueError, match="plain names"):
        lake.table("..", "things")


def test_run_sql_aliases_table_as_t_and_defaults_to_row_count(spark, lake):
    for n_rows in (3, 5):
        lake.table("gold", "things").replace(spark.range(n_rows))
    assert to_sorted_tuples(run_sql(lake, "gold", "things")) == [(5,)]
    assert to_sorted_tuples(
        run_sql(lake, "gold", "things", "SELECT sum(id) FROM t", version=0)
    ) == [(3,)]
    assert not spark.catalog.tableExists("t")


def test_run_sql_preserves_existing_temp_view(spark, lake):
    lake.table("gold", "things").replace(spark.range(3))
    spark.range(9).createTempView("t")
    try:
        statement = (
            "WITH u AS (SELECT id FROM t) SELECT id, '{}' FROM u ORDER BY id DESC; "
        )
        assert [
            tuple(row) for row in run_sql(lake, "gold", "things", statement).collect()
        ][0] == (2, "{}")
        assert spark.table("t").count() == 9
    finally:
        spark.catalog.dropTempView("t")


def test_merge_upserts_rows_and_ignores_stale_updates(keyed, rows):
    keyed.replace(
        rows(
            ("alone", 1, "a"),
            ("newer", 5, "a"),
            ("older", 1, "a"),
            ("same", 1, "a"),
            (None, 1, "a"),
        )
    )
    keyed.merge(
        rows(
            ("newer", 2, "z"),
            ("older", 2, None),
            ("same", 1, "a"),
            (None, 2, "b"),
            ("fresh", 2, "a"),
        )
    )
    expected = [
        (None, 2, "b"),
        ("alone", 1, "a"),
        ("fresh", 2, "a"),
        ("newer", 5, "a"),
        ("older", 2, None),
    ]
    assert to_sorted_tuples(keyed.read()) == [*expected, ("same", 1, "a")]
    outcomes = [row[-1] for row in to_sorted_tuples(keyed.read_with_outcome(since=0))]
    assert outcomes == ["updated", "kept", "inserted", "kept", "updated", "kept"]
    assert keyed.changed_parts(0, 1) == {"-", "f", "n", "o", "s"}
    assert keyed.parts(0)["a"] == keyed.parts(1)["a"]


def test_merge_is_order_independent_and_avoids_full_table_rewrite(keyed, rows):
    rng = random.Random(3)
    batches = [
        [(key, rng.randrange(3), rng.choice("xyz")) for key in rng.sample("abcdef", 4)]
        for _ in range(6)
    ]
    for batch in [*batches, batches[2]]:
        keyed.merge(rows(*batch))
    assert to_sorted_tuples(keyed.read()) == [
        max(row for batch in batches for row in batch if row[0] == key)
        for key in "abcdef"
    ]
    assert [(commit.operation, commit.n_rows) for commit in keyed.history()] == [
        ("merge", 4)
    ] * 7


def test_backlog_merge_pushes_down_partition_filter_for_each_commit(
    keyed, rows, monkeypatch, capsys
):
    stage_calls = []
    original_stage = keyed._stage_instead_of

    def spy_on_stage(partitions, df):
        stage_calls.append((partitions, df))
        return original_stage(partitions, df)

    monkeypatch.setattr(keyed, "_stage_instead_of", spy_on_stage)
    backlog = rows(("a", 1, "x"), ("b", 2, "x"), ("c", 3, "x"))
    keyed.merge(backlog, load=backlog[1])
    assert sorted(partitions for partitions, _ in stage_calls) == [["a"], ["b"], ["c"]]
    for (partition,), df in stage_calls:
        df.explain("formatted")
        assert f"EqualTo(_part,{partition})" in capsys.readouterr().out
    assert to_sorted_tuples(keyed.read()) == to_sorted_tuples(backlog)


def test_rewrite_can_empty_a_partition(keyed, rows):
    keyed.replace(rows(("a", 1, "x"), ("b", 1, "x")))
    keyed.rewrite({"a"}, rows())
    assert (
        to_sorted_tuples(keyed.read(), "id"),
        to_sorted_tuples(keyed.read(version=0), "id"),
    ) == ([("b",)], [("a",), ("b",)])


def test_export_writes_standard_csv_that_round_trips(spark, tmp_path):
    names = [None, "", " padded ", 'Far, "East"', "Nørvesh\\", "two\nlines"]
    rows = [(i, name, date(2025, 6, 1), i == 0, i / 3) for i, name in enumerate(names)]
    df = create_small_dataframe(
        spark, rows, "i int, name string, day date, flag boolean, third double"
    )
    exported_df = write_csv(df, str(tmp_path), "things.csv")
    lines = (tmp_path / "things.csv").read_text(encoding="utf-8").splitlines()
    assert lines[:2] == ["i,name,day,flag,third", "0,,2025-06-01,True,0.0"]
    assert lines[4] == '3,"Far, ""East""",2025-06-01,False,1.0'
    assert to_sorted_tuples(exported_df) == rows


def test_export_concatenates_partitions_into_one_file_in_order(spark, tmp_path):
    partitioned_df = (
        spark.range(1, 501).repartitionByRange(7, "id").sortWithinPartitions("id")
    )
    exported_df = with_row_number(
        write_csv(partitioned_df, str(tmp_path), "things.csv"), "position"
    )
    assert [path.name for path in tmp_path.iterdir()] == ["things.csv"]
    assert exported_df.filter(col("position") == col("id")).count() == 500
