"""Tests for the query plan properties that jobs need in order to scale to large tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, lit, repeat, spark_partition_id

from emberlake import runtime
from emberlake.layers import bronze
from emberlake.operators.joins import join_lookup
from emberlake.operators.ranks import frequencies
from emberlake.plans import lookups
from emberlake.sources.schemas import EVENTS
from emberlake.workspace import Workspace
from tests.comparison import assert_same_rows
from tests.inputs import frame, load_timestamp, report


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_mart_shuffles_each_feed_once_without_python_udfs(spark, sample, plan_of):
    plan = plan_of(Workspace(spark, sample.data_dir).mart())
    shuffle_keys = re.findall(r"Arguments: hashpartitioning\((\w+)", plan)
    assert (
        sorted(shuffle_keys) == ["_key_hash"] * 2 + ["region_name"] * 2
    ), "all other shuffles carry sums"
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == len(
        shuffle_keys
    )
    assert not re.search("Python|Arrow|NestedLoop|Cartesian|SortMergeJoin", plan)
    assert (
        len(re.findall(r"row_number\(\), 1, Partial", plan)) == 2
    ), "versions are weeded out before the shuffle"
    assert "notes" not in plan


def test_mart_is_unchanged_when_boundaries_are_too_large_to_broadcast(
    spark, sample, plan_of, without_broadcasts
):
    mart_df = Workspace(spark, sample.data_dir).mart()
    assert "Broadcast" not in plan_of(mart_df)
    assert_same_rows(mart_df, sample.result("corroboration_mart"))


def test_scope_filters_are_pushed_down(spark, sample, plan_of):
    def get_pushed_filters(df) -> str:
        return re.search("PushedFilters: .*", plan_of(df))[0]

    work = Workspace(spark, sample.data_dir)
    assert "GreaterThanOrEqual(event_date,2022-02-24)" in get_pushed_filters(
        lookups.events_in_scope(spark, work.data_dir)
    )
    assert "LessThanOrEqual(longitude,40.5)" in get_pushed_filters(
        lookups.detections_in_box(spark, work.data_dir)
    )
    assert "LessThan(acq_date,2025-07-01)" in get_pushed_filters(
        work.fire_points(work.settings.window)
    )


def test_time_travel_prunes_later_partitions(spark, lake, plan_of):
    bronze.append(
        bronze.table(lake, EVENTS),
        frame(spark, "bronze_events", [report("A"), report("B", load=1)]),
    )
    snapshot_df = bronze.as_of(bronze.read(lake, EVENTS), load_timestamp(0))
    assert re.search("PartitionFilters: .*<= 2025-07-01", plan_of(snapshot_df))


def test_ranking_shuffles_only_range_totals_to_single_partition(spark, plan_of):
    plan = plan_of(frequencies(spark.range(100), "id"))
    single_partition_inputs = re.findall(
        r"Input \[\d+\]: \[(.*)\]\nArguments: SinglePartition", plan
    )
    assert [re.sub(r"#\w+", "", columns) for columns in single_partition_inputs] == [
        "_range, _weight"
    ]


def test_skewed_key_is_split_when_lookup_is_too_large_to_broadcast(
    spark, spark_conf, without_broadcasts
):
    spark_conf("spark.sql.shuffle.partitions", "40")
    spark_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k")
    spark_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    df = spark.range(120_000, numPartitions=20).selectExpr(
        "if(id % 3 = 0, NULL, id) AS k", "xxhash64(id) AS v"
    )
    joined = (
        join_lookup(df, df.groupBy("k").count(), ["k"])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    skewed_rows = joined[joined.k.isna()]
    assert set(skewed_rows["count"]) == {40_000}
    assert skewed_rows.task.value_counts().max() < 10_000


def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(
    spark, spark_conf, plan_of
):
    spark_conf(runtime.BROADCAST_LIMIT_KEY, "100000")
    for length, expected_join in ((10, "BroadcastHashJoin"), (10_000, "SortMergeJoin")):
        lookup_df = spark.range(100).withColumn(
            "texts", array(repeat(lit("x"), length))
        )
        assert expected_join in plan_of(join_lookup(spark.range(10), lookup_df, ["id"]))


def test_cluster_requires_checkpoint_dir_or_shared_warehouse():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )

    def resolve_shared_dir(warehouse: str) -> str:
        return runtime.shared_folder(
            SimpleNamespace(
                conf={"spark.sql.warehouse.dir": warehouse}, sparkContext=context
            )
        )

    assert (
        resolve_shared_dir("hdfs://store/warehouse")
        == "hdfs://store/warehouse/emberlake-scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_shared_dir("file:/home/me/spark-warehouse")


def test_workspace_forces_skew_join_optimization_unless_caller_disables_it(
    spark, spark_conf
):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    spark_conf(key, "false")
    assert Workspace(spark, "anywhere").spark.conf.get(key) == "false"
    spark.conf.unset(key)
    assert Workspace(spark, "anywhere").spark.conf.get(key) == "true"
