"""Tests for the fitted models, using brute-force baselines, simulated effects and held-out data."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from emberlake.models import attribution, causes, counts, forecast, regimes
from emberlake.operators import kmeans, poisson
from emberlake.operators.kmeans import k_means
from emberlake.operators.poisson import fit_poisson
from emberlake.runtime import create_small_dataframe
from emberlake.settings import DEFAULTS, Settings
from emberlake.sources.schemas import DETECTIONS
from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.inputs import detection, write_inputs
from tests.rough_inputs import read_tables


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def test_regime_inertia_is_close_to_best_of_random_restarts(spark, tables):
    clusters_df = regimes.fire_regime_clusters(spark, tables.data_dir)
    assert_same_rows(clusters_df.drop("regime"), tables.result("burning_habits"))
    cells = clusters_df.toPandas()
    points = cells[list(regimes.FEATURES)].to_numpy()
    points, rng, inertias = points / points.std(axis=0), np.random.default_rng(0), []
    for _ in range(25):
        centroids = points[rng.choice(len(points), 4, replace=False)]
        for _ in range(25):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(within_cluster_sum_of_squares(points, labels))
    assert set(cells.regime) == {0, 1, 2, 3}
    assert within_cluster_sum_of_squares(points, cells.regime.to_numpy()) <= 1.05 * min(
        inertias
    )


@pytest.mark.parametrize(
    ("values", "n_groups"), [([0, 1e-7, 2e-7, 1000], 4), ([1, 1, 2], 2), ([5, 5], 1)]
)
def test_kmeans_uses_all_clusters_given_enough_distinct_rows(spark, values, n_groups):
    df = create_small_dataframe(
        spark, [(float(value), 0.1) for value in values], "v double, constant double"
    )
    assert set(to_sorted_tuples(k_means(df, df.columns, 4, "g"), "g")) == {
        (label,) for label in range(n_groups)
    }


@pytest.mark.parametrize(
    ("groups", "expected"),
    [
        ([(0, 10, 5), (1, 24, 4)], [np.log(2), np.log(3)]),
        ([(0, 1, 10**6), (1, 10**6, 1)], [np.log(1e-6), np.log(1e12)]),
        ([(0, 10, 5), (1, 0, 4)], None),
        ([(2, 10, 5), (2, 24, 4)], None),
        ([(0, 10, 5)], None),
        ([(0, 0, 5), (1, 0, 4)], None),
    ],
    ids=[
        "two rates",
        "far apart",
        "runs to infinity",
        "collinear",
        "term is always 0",
        "nothing counted",
    ],
)
def test_poisson_fit_requires_unique_finite_maximum(spark, groups, expected):
    df = create_small_dataframe(
        spark, groups, "x double, n bigint, days bigint"
    ).withColumn("one", lit(1.0))
    assert fit_poisson(df, ["one", "x"], "n", "days") == pytest.approx(expected)


def test_poisson_fit_raises_when_iteration_limit_is_reached(spark, monkeypatch):
    monkeypatch.setattr(poisson, "_MAX_PASSES", 2)
    df = spark.sql(
        "SELECT 1 AS one, * FROM VALUES (0, 1, 1), (1, 50, 1) AS groups(x, n, days)"
    )
    with pytest.raises(ArithmeticError, match="2 passes"):
        fit_poisson(df, ["one", "x"], "n", "days")


def test_kmeans_coarsens_oversized_grid_without_changing_clusters(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MOST_CELLS", 12)
    feature_exprs = ["id % 2 * 12 + randn(1) AS a", "id % 4 DIV 2 * 12 + randn(2) AS b"]
    df = spark.range(800).selectExpr("id % 4 AS planted", *feature_exprs)
    assert (
        to_sorted_tuples(
            k_means(df, ["a", "b"], 4, "g").groupBy("planted", "g").count(), "count"
        )
        == [(200,)] * 4
    )


def test_count_model_solves_likelihood_equations(spark, tables):
    observations = tables.frame("cell_day_terms")
    estimates = counts.detection_count_model(spark, tables.data_dir).toPandas()
    design_matrix = observations[estimates.term].to_numpy()
    observed_counts = observations.n_detections.to_numpy()
    assert list(estimates.n_observations) == [len(observations)] * 4
    assert np.exp(
        design_matrix @ estimates.coefficient
    ) @ design_matrix == pytest.approx(observed_counts @ design_matrix, rel=1e-9)
    assert np.allclose(estimates.rate_ratio, np.exp(estimates.coefficient))


def test_forecast_covers_every_week_of_known_regions(spark, tables):
    forecasts = forecast.weekly_event_forecast(spark, tables.data_dir).toArrow()
    assert_same_rows(
        forecasts.drop_columns("forecast_events"), tables.result("weeks_to_forecast")
    )
    assert (forecasts["forecast_events"].to_numpy() >= 0).all()


@pytest.mark.parametrize("tables", ["sample", "large"], indirect=True)
def test_forecast_beats_naive_baseline(spark, tables):
    forecasts = forecast.weekly_event_forecast(spark, tables.data_dir).toPandas()
    evaluation_weeks = forecasts[forecasts.week_start < date(2025, 5, 1)]
    mae = (
        evaluation_weeks[["forecast_events", "naive_events"]]
        .sub(evaluation_weeks.actual_events, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_events < mae.naive_events


def test_forecast_has_no_leakage_from_current_or_future_weeks(spark, sample):
    weekly_df = spark.createDataFrame(sample.result("events_by_region_week"))
    cutoff_week = date(2025, 3, 3)
    altered_df = weekly_df.withColumn(
        "n_events",
        when(col("week_start") >= cutoff_week, 999).otherwise(col("n_events")),
    )
    before_df, after_df = (
        forecast.backtest(df, DEFAULTS.backtest)
        .where(col("week_start") <= cutoff_week)
        .drop("actual_events")
        for df in (weekly_df, altered_df)
    )
    assert_same_rows(after_df, before_df)


def test_every_detection_with_timestamp_is_scored(spark, tables):
    scored_df = causes.fire_cause_classifier(spark, tables.data_dir)
    assert_same_rows(
        scored_df.drop("predicted_cause", "probability"),
        tables.result("reviewed_detections"),
    )
    assert scored_df.where("predicted_cause IS NULL OR probability IS NULL").isEmpty()


def test_cause_classifier_beats_majority_baseline_on_test_split(spark, large, lake):
    scored = causes.fire_cause_classifier(
        spark, large.data_dir, Settings(lake_root=lake.root)
    ).toPandas()
    train, test = (scored[scored.split == split] for split in ("train", "test"))
    accuracy = (test.predicted_cause == test.reviewed_cause).mean()
    baseline_accuracy = (test.reviewed_cause == train.reviewed_cause.mode()[0]).mean()
    assert accuracy >= baseline_accuracy + 0.2
    assert scored.probability.between(0, 1).all() and set(
        scored.predicted_cause
    ) <= set(train.reviewed_cause)
    reported = lake.table("report", "fire_cause_accuracy").read().first()
    assert (reported.test_accuracy, reported.commonest_accuracy) == pytest.approx(
        (accuracy, baseline_accuracy)
    )


def test_held_out_labels_do_not_affect_predictions(spark, sample, tmp_path):
    tables = read_tables(Path(sample.data_dir))
    for review in tables["fire_reviews"]:
        if (review["acq_date"] or "") >= "2025-06-21":
            review["cause"] = "unheard of"
    before_df, after_df = (
        causes.fire_cause_classifier(spark, data_dir).drop("split", "reviewed_cause")
        for data_dir in (sample.data_dir, write_inputs(tmp_path, **tables))
    )
    assert_same_rows(after_df, before_df)


def test_single_training_class_is_predicted_for_all_rows(spark, tmp_path):
    detections = [
        detection(acq_time=None),
        detection(at=(None, None)),
        detection(acq_time=2400),
    ]
    labels = ["wildfire", "farming", None]
    reviews = [
        detections[0] | {"review_id": review_id, "cause": cause}
        for review_id, cause in enumerate(labels)
    ]
    scored_df = causes.fire_cause_classifier(
        spark,
        write_inputs(tmp_path, bronze_detections=detections, fire_reviews=reviews),
    )
    assert to_sorted_tuples(
        scored_df, "split", "reviewed_cause", "predicted_cause", "probability"
    ) == [
        ("train", "farming", "farming", 1.0),
        ("unlabelled", None, "farming", 1.0),
    ]


def test_attribution_recovers_simulated_effect_despite_higher_background_rate(spark):
    """Cropland fires double year over year. Conflict adds ten fires a day in one region and none in the other."""
    rng = np.random.default_rng(0)
    window = DEFAULTS.window
    events, fires = [], []
    for day in (window.start + timedelta(offset) for offset in range(window.days)):
        for region, town_lon, n_conflict_fires in (
            ("front", 30.0, 10),
            ("quiet", 35.0, 0),
        ):
            events.append((48.0, town_lon, day))
            fires += [(region, None, 48.0, town_lon, day)] * n_conflict_fires
            for fire_date, rate in ((day, 16), (day.replace(year=2024), 8)):
                fires += [(region, "industrial", 48.0, town_lon, fire_date)] * 3
                for fire_lon in (town_lon, town_lon + 1):
                    fires += [
                        (region, "cropland", 48.0, fire_lon, fire_date)
                    ] * rng.poisson(rate)
    attribution_df = attribution.attribute_fires(
        create_small_dataframe(
            spark,
            fires,
            "region_name string, land_use string, latitude double, longitude double, day date",
        ),
        create_small_dataframe(
            spark, events, "latitude double, longitude double, event_date date"
        ),
        window,
    )
    front, quiet = attribution_df.orderBy("region_name").collect()
    assert 0 < front.ci_low < 300 < front.ci_high < front.n_near_fighting
    assert quiet.ci_low == 0 and quiet.attributed < quiet.n_near_fighting / 4


def test_attribution_agrees_with_held_out_analyst_labels(spark, large):
    reviews = large.frame("reviewed_detections").dropna(subset="reviewed_cause")
    reviews = reviews.merge(large.frame("located_detections"), on=list(DETECTIONS.key))
    reviews = reviews[reviews.day.between(DEFAULTS.window.start, DEFAULTS.window.end)]
    review_stats = (
        (reviews.reviewed_cause == "conflict")
        .groupby(reviews.region_name)
        .agg(["mean", "size"])
    )
    estimates = (
        attribution.conflict_fire_attribution(spark, large.data_dir)
        .toPandas()
        .set_index("region_name")
    )
    errors = estimates.attributed_share[review_stats.index] - review_stats["mean"]
    assert np.average(errors.abs(), weights=review_stats["size"]) < 0.1
