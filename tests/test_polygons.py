"""Tests for point-in-polygon lookups, boundary distances and intersection areas against brute-force references."""

from collections import Counter
from math import inf, nan

import numpy as np
import pytest

from emberlake.operators import polygons
from emberlake.operators.nearest_edge import nearest_shape
from emberlake.operators.overlay import shared_areas
from emberlake.operators.polygons import PolygonIndex
from emberlake.runtime import create_small_dataframe
from emberlake.sources.schemas import DETECTIONS
from emberlake.spatial.borders import compute_border_hops, unmatched_nearest_region
from emberlake.spatial.land_use import region_land_use_area
from tests import brute_force
from tests.comparison import to_sorted_tuples
from tests.inputs import rectangle, write_inputs

TRIANGLE = [[10.0, 0.0], [14.0, 0.0], [12.0, 4.0], [10.0, 0.0]]
L_SHAPE = [
    [20.0, 0.0],
    [24.0, 0.0],
    [24.0, 2.0],
    [22.0, 2.0],
    [22.0, 4.0],
    [20.0, 4.0],
    [20.0, 0.0],
]
SAMPLE_SHAPES = [
    [[rectangle(0, 0, 4, 4), rectangle(1, 1, 2, 2)]],
    [[rectangle(4, 0, 8, 4)]],
    [[rectangle(1, 1, 2, 2)]],
    [[TRIANGLE], [L_SHAPE]],
]


def make_shapes_df(spark, shapes, id_col="feature_no"):
    return create_small_dataframe(
        spark,
        list(enumerate(shapes)),
        f"{id_col} int, polygons array<array<array<array<double>>>>",
    )


def make_points_df(spark, points):
    rows = [(i, *point) for i, point in enumerate(points)]
    return create_small_dataframe(
        spark, rows, "i int, longitude double, latitude double"
    )


def located(spark, shapes, points, cells_per_degree, **options):
    index = PolygonIndex(
        make_shapes_df(spark, shapes), ["feature_no"], cells_per_degree, **options
    )
    return [
        feature_no
        for _, feature_no in to_sorted_tuples(
            index.locate(make_points_df(spark, points)), "i", "feature_no"
        )
    ]


def generate_star_polygons(rng, count, corners=14):
    """Generate overlapping star polygons with a hole, random winding order and vertices snapped to a 1/8 grid."""
    stars = []
    for x, y in rng.integers(-3, 4, size=(count, 2)).tolist():
        angles = np.linspace(0, 2 * np.pi, corners, endpoint=False)
        vertices = np.stack([np.cos(angles), np.sin(angles)], axis=1) * rng.uniform(
            1, 3, (corners, 1)
        ) + [x, y]
        ring = (np.round(vertices * 8) / 8).tolist()[:: rng.choice([1, -1])]
        stars.append(
            [[*ring, ring[0]], rectangle(x - 0.25, y - 0.5, x + 0.375, y + 0.25)]
        )
    return stars


@pytest.mark.parametrize("cells_per_degree", [1 / 64, 0.5, 4])
def test_locate_includes_boundaries_and_returns_first_match(spark, cells_per_degree):
    cases = {
        "interior": ((3.0, 3.0), 0),
        "enclave in a hole": ((1.5, 1.5), 2),
        "shared edge": ((4.0, 2.0), 0),
        "edge of a hole": ((1.0, 1.5), 0),
        "corner": ((8.0, 4.0), 1),
        "slanted edge": ((11.0, 2.0), 3),
        "bounding box only": ((10.5, 3.0), None),
        "ray grazes an apex": ((10.5, 4.0), None),
        "ray runs along an edge": ((21.0, 2.0), 3),
        "concave notch": ((23.0, 3.0), None),
        "missing": ((None, 1.0), None),
        "not a number": ((nan, nan), None),
        "infinite": ((-inf, 1.0), None),
    }
    actual = located(
        spark,
        SAMPLE_SHAPES,
        [point for point, _ in cases.values()],
        cells_per_degree,
        from_one_file=True,
    )
    assert dict(zip(cases, actual, strict=True)) == {
        case: feature_no for case, (_, feature_no) in cases.items()
    }


@pytest.mark.parametrize(
    ("cells_per_degree", "pieces_per_cell"), [(0.5, 32), (8, 32), (1, 2)]
)
def test_containment_matches_exact_arithmetic(
    spark, either_join, monkeypatch, cells_per_degree, pieces_per_cell
):
    monkeypatch.setattr(polygons, "PIECES_PER_CELL", pieces_per_cell)
    rng = np.random.default_rng(pieces_per_cell)
    stars = generate_star_polygons(rng, 6)
    vertices = np.concatenate([star[0] for star in stars])
    points = [
        *(rng.integers(-48, 48, (400, 2)) / 8),
        *vertices,
        *((vertices[1:] + vertices[:-1]) / 2),
    ]
    expected = [
        next(
            (i for i, s in enumerate(stars) if brute_force.polygon_contains(s, *point)),
            None,
        )
        for point in points
    ]
    assert (
        located(spark, [[star] for star in stars], points, cells_per_degree) == expected
    )


def test_locate_handles_thousands_of_duplicate_shapes(spark):
    shapes = [*[[[TRIANGLE]]] * 3000, *[[[rectangle(10, 3, 11, 4)]]] * 3000]
    assert located(spark, shapes, [(12.0, 1.0), (10.5, 3.5), (13.5, 3.5)], 1 / 16) == [
        0,
        3000,
        None,
    ]


def test_nearest_edge_is_found_at_any_distance(spark, either_join):
    rng = np.random.default_rng(2)
    stars = generate_star_polygons(rng, 5, corners=90)
    points = [
        *rng.uniform(-8, 8, (300, 2)),
        *rng.uniform(-90, 90, (50, 2)),
        np.array([180.0, -90.0]),
    ]
    result_df = nearest_shape(
        make_points_df(spark, points),
        make_shapes_df(spark, [[star] for star in stars]),
        ["feature_no"],
    )
    for point, (_, distance, feature_no) in zip(
        points,
        to_sorted_tuples(result_df, "i", "distance_deg", "feature_no"),
        strict=True,
    ):
        distances = [
            min(brute_force.distance_to_ring(ring, point) for ring in star)
            for star in stars
        ]
        assert (distance, distances[feature_no]) == pytest.approx(
            (min(distances),) * 2, abs=1e-11
        )


def test_unmatched_detections_get_one_of_their_nearest_regions(spark, tables):
    key_cols = list(DETECTIONS.key)
    actual = unmatched_nearest_region(spark, tables.data_dir).toPandas()
    allowed = tables.frame("region_distances")
    joined = actual.merge(allowed, on=[*key_cols, "feature_no", "region_name"])
    assert len(joined) == len(actual) == len(allowed.drop_duplicates(key_cols)) > 0
    assert np.allclose(joined.distance_deg_x, joined.distance_deg_y, rtol=0, atol=1e-12)


def test_intersection_areas_match_polygon_clipping(spark, either_join):
    rng = np.random.default_rng(3)
    parcels = generate_star_polygons(rng, 6)
    zones = generate_star_polygons(rng, 3)
    parcels.append(zones[0])
    parcels_df = make_shapes_df(spark, [[p] for p in parcels], "field")
    zones_df = make_shapes_df(spark, [[z] for z in zones])
    result_df = shared_areas(parcels_df, ["field"], zones_df, ["feature_no"])
    areas = {
        (i, j): brute_force.intersection_area(p, z)
        for i, p in enumerate(parcels)
        for j, z in enumerate(zones)
    }
    expected = {pair: area for pair, area in areas.items() if area > 1e-9}
    assert {
        (parcel, zone): area for parcel, zone, area in to_sorted_tuples(result_df)
    } == pytest.approx(expected)


def test_land_use_by_region_matches_polygon_clipping(spark, tables):
    rings = (
        tables.frame("boundary_rings")
        .query("layer_name == 'adm1'")
        .sort_values("ring_no")
    )
    parcels = tables.db.sql(
        "SELECT land_use, rings FROM land_parcels WHERE len(rings) > 0"
    ).fetchall()
    areas = Counter()
    for (feature_no, _), polygon in rings.groupby(["feature_no", "polygon_no"]):
        region = [np.stack(ring) for ring in polygon.ring]
        for land_use, parcel in parcels:
            bbox_min, bbox_max = np.min(parcel[0], axis=0), np.max(parcel[0], axis=0)
            if (bbox_min < region[0].max(axis=0)).all() and (
                bbox_max > region[0].min(axis=0)
            ).all():
                translated_shapes = (
                    [(ring - bbox_min).tolist() for ring in shape]
                    for shape in (parcel, region)
                )
                areas[feature_no, land_use] += brute_force.intersection_area(
                    *translated_shapes
                )
    actual = to_sorted_tuples(
        region_land_use_area(spark, tables.data_dir),
        "feature_no",
        "land_use",
        "area_sq_deg",
    )
    expected = {key: area for key, area in areas.items() if area > 1e-16}
    assert {row[:2]: row[2] for row in actual} == pytest.approx(
        expected, rel=1e-9, abs=0
    )


def test_land_use_splits_parcels_at_boundaries_and_ignores_zero_area_overlaps(
    spark, tmp_path
):
    parcels = [
        ("cropland", [rectangle(33.7, 50.1, 34.1, 51.1)]),
        ("cropland", [rectangle(33.7, 50.1, 34.0, 50.6)[::-1]]),
        (None, [rectangle(31, 49, 32, 50), rectangle(31.1, 49.1, 31.6, 49.6)]),
        ("forest", [rectangle(30.9, 49.25, 31, 49.75)]),
        ("forest", [rectangle(10, 49, 11, 50)]),
        ("wetland", []),
        ("wetland", None),
    ]
    rows = [
        {"parcel_id": i, "land_use": land_use, "rings": rings}
        for i, (land_use, rings) in enumerate(parcels)
    ]
    result_df = region_land_use_area(spark, write_inputs(tmp_path, land_parcels=rows))
    assert to_sorted_tuples(
        result_df.selectExpr(
            "feature_no", "land_use", "round(area_sq_deg, 9)", "round(mapped_share, 9)"
        )
    ) == [
        (0, "cropland", 0.45, 0.9),
        (0, "forest", 0.05, 0.1),
        (1, "cropland", 0.1, 1.0),
        (2, None, 0.75, 1.0),
    ]


def test_border_hops_are_shortest_path_lengths(spark):
    squares = [[[rectangle(x, 0, x + 1, 1)]] for x in (0, 1, 2, 3, 9)]
    hops_df = compute_border_hops(make_shapes_df(spark, squares), max_hops=2)
    assert to_sorted_tuples(hops_df.where("origin IN (0, 4)")) == [
        (0, 0, 0),
        (0, 1, 1),
        (0, 2, 2),
        (4, 4, 0),
    ]


def test_locate_handles_mixed_size_parcels_in_dense_cells(spark, either_join):
    """Squares and points lie on a lattice around the corner of four grid cells, so many points fall on boundaries."""
    unit = 1 / 1024
    side_lengths = [1] * 600 + [3] * 200 + [17] * 12 + [45, 700]
    squares = [
        (i, (i * 37 % 101 - 50) * unit, (i * 53 % 97 - 48) * unit, side * unit)
        for i, side in enumerate(side_lengths)
    ]
    shape_rows = [
        (i, [[[[x, y], [x + d, y], [x + d, y + d], [x, y + d], [x, y]]]])
        for i, x, y, d in squares
    ]
    points = [
        (x * unit / 2, y * unit / 2)
        for x in range(-110, 110, 5)
        for y in range(-110, 110, 5)
    ]
    shapes_df = create_small_dataframe(
        spark, shape_rows, "shape_id int, polygons array<array<array<array<double>>>>"
    )
    points_df = create_small_dataframe(
        spark, points, "longitude double, latitude double"
    )
    expected = [
        (
            px,
            py,
            next(
                (i for i, x, y, d in squares if x <= px <= x + d and y <= py <= y + d),
                None,
            ),
        )
        for px, py in points
    ]
    assert (
        sorted(
            map(
                tuple,
                PolygonIndex(shapes_df, ["shape_id"], 1).locate(points_df).collect(),
            )
        )
        == expected
    )
