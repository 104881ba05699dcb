"""Tests for point search, matching and clustering against brute-force references.

Size thresholds are set very low so that a few hundred points exercise the code paths for dense areas.
"""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from emberlake.operators import box_totals, components, matching, nearest
from emberlake.operators.density import density_clusters
from emberlake.runtime import create_small_dataframe
from emberlake.sources.schemas import DETECTIONS
from emberlake.spatial.proximity import event_fire_pairing
from tests import brute_force
from tests.comparison import to_sorted_tuples


def generate_points(seed: int, count: int) -> pd.DataFrame:
    """Generate coincident, dense and sparse points, plus points across the antimeridian and near a pole."""
    rng = np.random.default_rng(seed)
    centres = np.array(
        [
            [48.0, 37.0, 0],
            [48.0, 37.01, 0.004],
            [48.0, 37.0, 0.15],
            [0, 180, 0.04],
            [89.99, 0, 0.02],
        ]
    )
    lat, lon, stddev = centres[rng.choice(5, count, p=[0.15, 0.3, 0.35, 0.15, 0.05])].T
    lon = np.where(lat > 89, rng.uniform(-180, 180, count), rng.normal(lon, stddev))
    return pd.DataFrame(
        {
            "id": np.arange(count),
            "latitude": np.minimum(rng.normal(lat, stddev), 90),
            "longitude": (lon + 180) % 360 - 180,
            "day": rng.integers(0, 2, count),
        }
    )


def same_day_distances_km(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    return np.where(
        a.day.to_numpy()[:, None] == b.day.to_numpy(),
        brute_force.great_circle_km(a, b),
        np.inf,
    )


def assert_maximal_matching(
    distance_matrix: np.ndarray, left_ids, right_ids, distances, radius_km: float
) -> None:
    assert len(set(left_ids)) == len(set(right_ids)) == len(left_ids) > 0
    assert (
        np.allclose(distance_matrix[left_ids, right_ids], distances, atol=1e-6)
        and max(distances) <= radius_km
    )
    assert not (
        np.delete(np.delete(distance_matrix, left_ids, axis=0), right_ids, axis=1)
        <= radius_km
    ).any()


def test_nearest_within_is_exact_in_dense_areas(spark, either_join, monkeypatch):
    monkeypatch.setattr(nearest, "LEAF_POINTS", 12)
    probes = generate_points(1, 300)
    targets = generate_points(2, 700)
    result_df = nearest.nearest_within(
        *map(spark.createDataFrame, (probes, targets)), 3, key=["id"], on=["day"]
    )
    expected = {
        i: km
        for i, km in enumerate(same_day_distances_km(probes, targets).min(axis=1))
        if km <= 3
    }
    assert 0 < len(expected) < len(probes)
    assert dict(to_sorted_tuples(result_df)) == pytest.approx(expected, abs=1e-6)


def test_smallest_radius_is_exact_in_dense_areas(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LEAF_POINTS", 12)
    probes = generate_points(3, 300)
    targets = generate_points(4, 700)
    radii = [0.05, 1.0, 4.0]
    result_df = nearest.smallest_radius_with_target(
        *map(spark.createDataFrame, (probes, targets)), radii, ["id"], ["day"]
    )
    nearest_km = same_day_distances_km(probes, targets).min(axis=1)
    assert dict(to_sorted_tuples(result_df)) == {
        i: min(r for r in radii if km <= r)
        for i, km in enumerate(nearest_km)
        if km <= 4
    }


@pytest.mark.parametrize("points_per_task", [40, 10_000])
def test_matching_is_one_to_one_maximal_and_deterministic(
    spark, monkeypatch, points_per_task
):
    monkeypatch.setattr(matching, "POINTS_PER_TASK", points_per_task)
    left = generate_points(5, 300)
    right = generate_points(6, 260)

    def collect_matches(*sides):
        matched_df = matching.match_one_to_one(
            *map(spark.createDataFrame, sides), 2, on=["day"]
        )
        return to_sorted_tuples(matched_df, "id", "partner.id", "distance_km")

    actual = collect_matches(left, right)
    assert [row[0] for row in actual] == list(left.id)
    left_ids, right_ids, distances = map(
        list, zip(*(row for row in actual if row[1] is not None))
    )
    assert_maximal_matching(
        same_day_distances_km(left, right), left_ids, right_ids, distances, 2
    )
    assert collect_matches(left[::-1], right.sample(frac=1, random_state=0)) == actual


def test_event_fire_pairing_is_maximal(spark, tables):
    events = tables.frame("window_events")
    fires = tables.frame("valid_fires")
    actual = event_fire_pairing(spark, tables.data_dir).toPandas()
    assert sorted(actual.event_id_cnty) == sorted(events.event_id_cnty)
    pairs = actual.dropna(subset="distance_km").merge(
        events.event_id_cnty.reset_index(), on="event_id_cnty"
    )
    pairs = pairs.merge(fires.reset_index(), on=list(DETECTIONS.key), how="left")
    distance_matrix = same_day_distances_km(
        events.assign(latitude=events.y, longitude=events.x), fires
    )
    assert_maximal_matching(
        distance_matrix, pairs.index_x, pairs.index_y, pairs.distance_km, 5
    )


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_handles_long_chains(spark, monkeypatch, edges_per_task):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    rng = np.random.default_rng(7)
    chain = rng.permutation(np.arange(-100, 100)).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(500, 560)),
        *rng.integers(900, 999, (40, 2)),
    ]
    actual = components.connected_components(
        create_small_dataframe(spark, edges, "src bigint, dst bigint")
    ).toPandas()
    assert actual.node.is_unique
    assert set(
        actual.groupby("component").node.agg(frozenset)
    ) == brute_force.connected_components(edges)


def test_connected_components_handles_more_range_partitions_than_requested(
    spark, monkeypatch
):
    edges_df = spark.range(60, numPartitions=4).selectExpr("id AS src", "id + 1 AS dst")
    original_repartition = type(edges_df).repartitionByRange
    monkeypatch.setattr(
        type(edges_df),
        "repartitionByRange",
        lambda df, n, *cols: original_repartition(df, n + 5, *cols),
    )
    assert to_sorted_tuples(
        components.connected_components(edges_df).groupBy("component").count(), "count"
    ) == [(61,)]


def test_density_clusters_match_reference_dbscan(spark, either_join):
    points = generate_points(8, 900)
    adjacency = brute_force.great_circle_km(points, points) <= 3
    is_core = adjacency.sum(axis=1) >= 8
    core_components = brute_force.connected_components(
        np.argwhere(adjacency & is_core & is_core[:, None]).tolist()
    )
    cluster_by_point = {
        member: min(component) for component in core_components for member in component
    }

    def get_expected_row(i):
        cluster = min(
            (cluster_by_point[j] for j in np.flatnonzero(adjacency[i] & is_core)),
            default=None,
        )
        return (
            i,
            "core" if is_core[i] else "noise" if cluster is None else "border",
            cluster,
        )

    actual = to_sorted_tuples(
        density_clusters(spark.createDataFrame(points), "id", radius_km=3, min_points=8)
    )
    assert actual == [get_expected_row(i) for i in points.id]
    assert {role for _, role, _ in actual} == {"core", "border", "noise"}


def test_box_totals_match_brute_force_scan(spark, either_join, monkeypatch):
    monkeypatch.setattr(box_totals, "LEAF_POINTS", 20)
    start_date = date(2025, 6, 1)
    points = generate_points(9, 600).assign(
        day=lambda p: [start_date + timedelta(d) for d in p.day],
        value=lambda p: p.id - 50.0,
    )
    bounds = np.sort(
        points[["longitude", "latitude"]].to_numpy()[:80].reshape(40, 2, 2), axis=1
    ).reshape(40, 4)
    boxes = pd.DataFrame(bounds, columns=["west", "south", "east", "north"])
    boxes = boxes.assign(
        box=boxes.index, start_date=start_date, total_days=boxes.index % 3
    )

    expected = []
    for box in boxes.itertuples():
        box_points = points[
            points.longitude.between(box.west, box.east)
            & points.latitude.between(box.south, box.north)
        ]
        for day, values in (
            box_points[box_points.day < start_date + timedelta(box.total_days)]
            .groupby("day")
            .value
        ):
            expected.append((box.box, day, len(values), values.sum(), values.max()))
    result_df = box_totals.daily_totals_in_boxes(
        *map(spark.createDataFrame, (boxes, points)), "box", "value"
    )
    assert to_sorted_tuples(result_df) == expected


def test_box_totals_shuffle_volume_scales_linearly(spark, monkeypatch):
    monkeypatch.setattr(box_totals, "LEAF_POINTS", 2500)
    row_counts = []
    original_answer = box_totals._answer
    monkeypatch.setattr(
        box_totals,
        "_answer",
        lambda *dfs: row_counts.extend(df.count() for df in dfs)
        or original_answer(*dfs),
    )

    def count_shuffled_rows(n: int) -> int:
        row_counts.clear()
        points_df = spark.range(n).selectExpr(
            "rand(1) AS longitude", "rand(2) AS latitude", "current_date() AS day", "id"
        )
        bounds = [
            "rand(3) / 3 AS west",
            "rand(4) / 3 AS south",
            "1 - rand(5) / 3 AS east",
            "1 - rand(6) / 3 AS north",
        ]
        boxes_df = spark.range(n).selectExpr(
            "id AS box", *bounds, "current_date() - 1 AS start_date", "3 AS total_days"
        )
        box_totals.daily_totals_in_boxes(boxes_df, points_df, "box", "id")
        return sum(row_counts)

    assert count_shuffled_rows(100_000) < 12 * count_shuffled_rows(10_000)
