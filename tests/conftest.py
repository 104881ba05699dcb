"""Shared fixtures for the Spark session and the input datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from emberlake.runtime import BROADCAST_LIMIT_KEY, SESSION_SETTINGS
from emberlake.sources.lake import Lake
from tests.comparison import ReferenceResults
from tests.inputs import write_inputs
from tests.rough_inputs import read_tables, inject_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session with a large UTC offset, to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.buffer.pageSize", "256k")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.default.parallelism", "3")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "America/Anchorage")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> ReferenceResults:
    """The medium sample dataset and its reference SQL results."""
    return ReferenceResults(samples / "sf0.01")


@pytest.fixture(scope="session")
def large(samples) -> ReferenceResults:
    """The largest sample dataset, for tests that need many values."""
    return ReferenceResults(samples / "sf0.1")


@pytest.fixture(scope="session")
def rough(spark, samples, tmp_path_factory) -> ReferenceResults:
    """The smallest sample dataset plus nulls, duplicates, a hot key, a spatial hotspot and extreme values."""
    return ReferenceResults(
        write_inputs(
            tmp_path_factory.mktemp("rough"),
            **inject_edge_cases(read_tables(samples / "sf0.001"))
        )
    )


@pytest.fixture(scope="session")
def empty(spark, samples, tmp_path_factory) -> ReferenceResults:
    """The sample boundaries, with all other tables empty."""
    layers = read_tables(samples / "sf0.001")["boundary_files"]
    return ReferenceResults(
        write_inputs(tmp_path_factory.mktemp("empty"), boundary_files=layers)
    )


@pytest.fixture(params=["sample", "rough"])
def tables(request) -> ReferenceResults:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """An empty data lake."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def spark_conf(spark):
    """A function that overrides a Spark config value for the duration of one test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def without_broadcasts(spark_conf):
    """Disable size-based broadcast joins."""
    spark_conf(BROADCAST_LIMIT_KEY, "-1")
    spark_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Parametrize a test over broadcast and shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")
