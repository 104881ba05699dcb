"""Tests for ranks, correlations, profiling and resampling against hand-computed values and NumPy."""

import math
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from emberlake.analysis.association import bootstrap_spearman_ci
from emberlake.analysis.chance import (
    compute_corroboration_significance,
    corroboration_chance_test,
)
from emberlake.operators import bootstrap, correlation, profile, ranks
from emberlake.runtime import create_small_dataframe
from emberlake.settings import DateSpan
from tests.brute_force import rank_correlation
from tests.comparison import to_sorted_tuples


@pytest.fixture
def many_ranges(spark_conf):
    """Prevent AQE from coalescing a test's small range partitions into one."""
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark_conf("spark.sql.shuffle.partitions", "11")


@pytest.fixture(params=[0, 10_000], ids=["by lookup", "by window"])
def either_ranking(request, monkeypatch, many_ranges):
    monkeypatch.setattr(correlation, "FEW_PAIRS", request.param)


def counts(size: int) -> pd.DataFrame:
    rng = np.random.default_rng(size)
    x = rng.poisson(2, size)
    return pd.DataFrame(
        {"x": x, "y": rng.poisson(1 + x), "g": rng.integers(0, 3, size)}
    )


def test_ranks_and_quantiles_are_exact_across_range_partitions(spark, many_ranges):
    rng = np.random.default_rng(0)
    values = pd.Series(
        [
            *rng.normal(0, 5, 400).round(1),
            *[2.5] * 200,
            -1e300,
            1e300,
            5e-324,
            -5e-324,
            0.0,
            -0.0,
        ]
    )
    frequencies_df = ranks.frequencies(spark.createDataFrame(values.to_frame("v")), "v")
    assert dict(
        to_sorted_tuples(frequencies_df.select("v", ranks.mean_rank()))
    ) == dict(zip(values, values.rank()))
    probabilities = {f"q{i}": p for i, p in enumerate([0, 0.1, 0.333, 0.5, 0.99, 1])}
    assert to_sorted_tuples(
        frequencies_df.agg(*ranks.quantile_aggregates("v", probabilities))
    )[0] == pytest.approx(np.quantile(values, list(probabilities.values())))


def test_spearman_uses_mean_rank_for_ties(spark, either_ranking):
    rows = [
        *(
            ("ties", x, y)
            for x, y in zip([1, 2, 2, 4, 5, None, 9], [2, 1, 3, 3, 9, 0, None])
        ),
        *(("constant", 1, y) for y in range(3)),
        *((None, x, -(x**3)) for x in range(7)),
        ("single", 1, 1),
    ]
    result_df = correlation.spearman(
        create_small_dataframe(spark, rows, "g string, x int, y int"),
        "x",
        "y",
        by=["g"],
    )
    assert to_sorted_tuples(result_df) == [
        (None, 7, -1.0),
        ("constant", 3, None),
        ("single", 1, None),
        ("ties", 5, pytest.approx(0.763158, abs=1e-6)),
    ]


def test_spearman_treats_weights_as_pair_frequencies(spark, either_ranking):
    pairs = counts(500)
    result_df = correlation.spearman(
        spark.createDataFrame(pairs.value_counts().reset_index()),
        "x",
        "y",
        ["g"],
        "count",
    )
    expected = {
        group: rank_correlation(rows.x, rows.y) for group, rows in pairs.groupby("g")
    }
    assert dict(to_sorted_tuples(result_df, "g", "rho")) == pytest.approx(expected)


def test_pearson_is_null_for_constant_column(spark):
    constant = lit(0.1) + col("id") * 0
    increasing = col("id") / 3
    result_df = spark.range(10).agg(
        correlation.pearson_r(constant, increasing),
        correlation.pearson_r(increasing, increasing * 7),
    )
    assert to_sorted_tuples(result_df) == [(None, 1.0)]


def test_cross_correlation_of_shifted_series_is_one_at_its_lag(spark):
    values = np.random.default_rng(1).permutation(22).tolist()
    series_df = create_small_dataframe(
        spark, [(t, values[t + 2], values[t]) for t in range(20)], "t int, a int, b int"
    )
    actual = to_sorted_tuples(
        correlation.cross_correlation(series_df, "a", "b", "t", [-2, 0, 2, 30])
    )
    assert [(lag, n, rho == 1) for lag, n, rho in actual] == [
        (-2, 18, False),
        (0, 20, False),
        (2, 18, True),
    ]


def test_quartiles_are_interpolated_and_skewness_is_bias_corrected(spark):
    df = create_small_dataframe(
        spark, [(v, 7, None) for v in (1, 2, 3, 10)], "v int, same int, absent int"
    )
    assert to_sorted_tuples(
        profile.describe(profile.melt(df, ["v", "absent"]), ["column_name"])
    ) == [
        ("absent", 0, *[None] * 7),
        ("v", 4, 4.0, pytest.approx(4.082483), 1.0, 1.75, 2.5, 4.75, 10.0),
    ]
    assert to_sorted_tuples(profile.skewness(df, df.columns)) == [
        ("absent", 0, None),
        ("same", 4, 0.0),
        ("v", 4, pytest.approx(1.763633)),
    ]


def test_histogram_assigns_edge_values_to_upper_bin(spark):
    df = create_small_dataframe(
        spark, [(v, 7) for v in (0.0, 0.1, 0.3, 0.3, 0.4)], "v double, same int"
    )
    bins = to_sorted_tuples(profile.histograms(df, df.columns, n_bins=4))
    assert [row[-1] for row in bins] == [0, 0, 5, 0, 1, 1, 0, 3]
    assert (bins[0][2], bins[3][3], bins[4][2], bins[7][3]) == (6.5, 7.5, 0.0, 0.4)


def bootstrap_interval(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    resample_indices = np.random.default_rng(0).integers(0, len(x), (3000, len(x)))
    return np.percentile(
        [rank_correlation(x[idx], y[idx]) for idx in resample_indices], [2.5, 97.5]
    )


@pytest.mark.parametrize("step", ["0.000025", "0.025", "1e-200", "3e200"])
def test_histogram_assigns_edge_values_to_upper_bin_at_any_scale(spark, step):
    values = pd.DataFrame({"v": [float(Decimal(step) * i) for i in range(41)]})
    bins_df = profile.histograms(spark.createDataFrame(values), ["v"], 40)
    assert [n_rows for _, n_rows in to_sorted_tuples(bins_df, "bin_no", "n_rows")] == [
        1
    ] * 39 + [2]


def test_bootstrap_matches_numpy_regardless_of_row_and_resample_partitioning(
    spark, monkeypatch
):
    pairs = counts(80)
    actual = bootstrap.spearman_interval(
        spark.createDataFrame(pairs).repartition(1), "x", "y", 2000
    ).first()
    monkeypatch.setattr(bootstrap, "_PAIRS_PER_TASK", 150_000)
    repartitioned = bootstrap.spearman_interval(
        spark.createDataFrame(pairs).repartition(7), "x", "y", 2000
    ).first()
    low, high = bootstrap_interval(pairs.x.to_numpy(), pairs.y.to_numpy())
    assert actual == repartitioned
    assert actual[:4] == (
        80,
        pytest.approx(rank_correlation(pairs.x, pairs.y)),
        2000,
        2000,
    )
    assert (actual.ci_low, actual.ci_high) == pytest.approx(
        (low, high), abs=(high - low) / 10
    )


def test_bootstrap_skips_resamples_with_undefined_correlation(spark):
    actual = bootstrap.spearman_interval(
        spark.range(2).selectExpr("id AS x", "id AS y"), "x", "y", 400
    ).first()
    assert 150 < actual.n_used < 250 and (
        actual.rho,
        actual.ci_low,
        actual.ci_high,
    ) == (1, 1, 1)
    empty_input_result_df = bootstrap.spearman_interval(
        spark.range(0).selectExpr("id AS x", "id AS y"), "x", "y", 400
    )
    assert to_sorted_tuples(empty_input_result_df) == [(0, None, 400, 0, None, None)]


def test_mart_confidence_interval_matches_numpy_bootstrap(spark, tables):
    mart = tables.frame("corroboration_mart")
    actual = bootstrap_spearman_ci(spark, tables.data_dir).first()
    low, high = bootstrap_interval(
        mart.n_events.to_numpy(), mart.n_detections.to_numpy()
    )
    assert (actual.n, actual.n_used) == (len(mart), 5000)
    assert (actual.ci_low, actual.ci_high) == pytest.approx(
        (low, high), abs=(high - low) / 10
    )


def test_corroboration_p_values_match_exhaustive_enumeration(spark):
    week = DateSpan(date(2025, 6, 1), 7)
    regions = {
        "a": ({0, 1, 2}, {1, 2, 5}),
        "b": ({0, 1, 2, 3, 4}, {0, 1, 2, 3, 6}),
        "c": (set(), {3}),
        "d": ({6}, {6}),
    }
    rows = [
        (
            name,
            week.start + timedelta(day),
            day in events,
            day in fires,
            day in events & fires,
        )
        for name, (events, fires) in [
            *regions.items(),
            ("outside the window", ({7}, {7})),
        ]
        for day in events | fires
    ]
    schema = "region_name string, day date, has_events boolean, has_detections boolean, corroborated boolean"
    result_df = compute_corroboration_significance(
        create_small_dataframe(spark, rows, schema), week
    )

    def compute_p_value(*region_days):
        overlaps = [
            [len(events & set(c)) for c in combinations(range(7), len(fires))]
            for events, fires in region_days
        ]
        observed = sum(len(events & fires) for events, fires in region_days)
        return np.mean([sum(outcome) >= observed for outcome in product(*overlaps)])

    expected = {name: compute_p_value(days) for name, days in regions.items()} | {
        None: compute_p_value(*regions.values())
    }
    assert dict(to_sorted_tuples(result_df, "region_name", "p_value")) == pytest.approx(
        expected
    )
    assert to_sorted_tuples(result_df)[0][:5] == (None, 9, 10, 7, pytest.approx(35 / 7))


def test_overall_p_value_matches_hypergeometric_convolution(spark, tables):
    mart = tables.frame("corroboration_mart")
    june = mart[mart.day.between(date(2025, 6, 1), date(2025, 6, 30))]
    overall_pmf = np.ones(1)
    for event_days, fire_days in (
        june.groupby("region_name")[["has_events", "has_detections"]].sum().to_numpy()
    ):
        combination_counts = [
            math.comb(event_days, k) * math.comb(30 - event_days, fire_days - k)
            for k in range(fire_days + 1)
        ]
        overall_pmf = np.convolve(
            overall_pmf, np.divide(combination_counts, math.comb(30, fire_days))
        )
    total_row = (
        corroboration_chance_test(spark, tables.data_dir)
        .where("region_name IS NULL")
        .first()
    )
    assert total_row.observed == june.corroborated.sum()
    assert total_row.p_value == pytest.approx(
        overall_pmf[total_row.observed :].sum(), rel=1e-9, abs=0
    )
