"""Test that sketch estimates stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from emberlake.analysis import sketches
from emberlake.operators.profile import approximate_cardinalities
from emberlake.sources.schemas import FEEDS
from tests.comparison import ReferenceResults, to_sorted_tuples


@pytest.fixture(params=["large", "rough"])
def tables(request) -> ReferenceResults:
    """Use the large dataset in place of the sample, since sketches are exact on small inputs."""
    return request.getfixturevalue(request.param)


def test_bronze_profile_has_exact_null_counts_and_approximate_distinct_counts(
    spark, tables
):
    actual = to_sorted_tuples(sketches.approx_bronze_profile(spark, tables.data_dir))
    assert len(actual) == sum(
        len(tables.db.table(feed.bronze_input).columns) for feed in FEEDS
    )
    for table, column, *counts in actual:
        exact_counts_sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        [(n_rows, n_null, n_distinct)] = tables.db.sql(exact_counts_sql).fetchall()
        assert counts == [n_rows, n_null, pytest.approx(n_distinct, rel=0.05, abs=2)]


def test_empty_table_or_all_null_column_has_zero_cardinality(spark):
    df = spark.range(3).selectExpr("string(NULL) AS absent", "'' AS blank")
    assert to_sorted_tuples(approximate_cardinalities(df)) == [
        ("absent", 3, 3, 0),
        ("blank", 3, 0, 1),
    ]
    assert to_sorted_tuples(approximate_cardinalities(df.limit(0))) == [
        ("absent", 0, 0, 0),
        ("blank", 0, 0, 0),
    ]


def test_power_quantiles_are_within_rank_error_bounds(spark, tables):
    detections = tables.frame("silver_detections").dropna(subset=["region_name", "frp"])
    frp_by_region = {None: detections.frp} | dict(
        iter(detections.groupby("region_name").frp)
    )
    actual = to_sorted_tuples(sketches.approx_power_quantiles(spark, tables.data_dir))
    assert {row[0] for row in actual} == set(frp_by_region)
    for region, n, *estimates in actual:
        values = frp_by_region[region]
        assert n == len(values)
        for p, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values.to_numpy()
            assert (values < estimate).sum() <= (p + 0.005) * n + 1
            assert (values <= estimate).sum() >= (p - 0.005) * n - 1


def test_burning_cell_totals_count_distinct_cells_across_weeks(spark, tables):
    tables.result("located_detections")
    exact_counts = tables.db.sql(
        """SELECT region_name, date_trunc('week', day)::DATE AS week, count(*),
                  count(DISTINCT (floor(x * 128), floor(y * 128)))
           FROM located_detections WHERE region_name IS NOT NULL AND day IS NOT NULL
           GROUP BY CUBE (region_name, week) ORDER BY ALL NULLS FIRST"""
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2))
        for row in exact_counts.fetchall()
    ]
    assert (
        to_sorted_tuples(sketches.approx_burning_cells(spark, tables.data_dir))
        == expected
    )


def assert_frequency_estimates(actual: list[tuple], locations: pd.Series) -> None:
    frequencies = locations.value_counts(normalize=True)
    reported = {row[0] for row in actual}
    assert (
        set(frequencies.index[frequencies >= 0.005])
        <= reported
        <= set(frequencies.index[frequencies >= 0.004])
    )
    for location, estimate, n_total in actual:
        assert (n_total, estimate / n_total) == (
            len(locations),
            pytest.approx(frequencies[location], abs=0.001),
        )


def test_frequent_locations_are_within_error_bounds(spark, tables):
    events = tables.frame("silver_events").dropna(subset=["event_id_cnty", "location"])
    actual = to_sorted_tuples(
        sketches.approx_frequent_locations(spark, tables.data_dir)
    )
    assert_frequency_estimates(actual, events.location[events.location != ""])


def test_frequent_locations_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    locations = pd.Series(np.random.default_rng(0).zipf(1.1, 200_000)).astype(str)
    events = spark.createDataFrame(
        pd.DataFrame({"event_id_cnty": "any", "location": locations})
    ).repartition(70)
    assert_frequency_estimates(
        to_sorted_tuples(sketches.estimate_frequent_locations(events)), locations
    )
