"""Brute-force reference implementations that share no code with the operators under test."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd


def polygon_contains(rings, x, y) -> bool:
    """Return whether a point is inside a polygon or on its boundary, using exact arithmetic."""
    x, y, inside = Fraction(x), Fraction(y), False
    for ring in rings:
        for (x1, y1), (x2, y2) in pairwise(
            [tuple(map(Fraction, position)) for position in ring]
        ):
            collinear = (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
            if collinear and (x - x1) * (x - x2) <= 0 and (y - y1) * (y - y2) <= 0:
                return True
            if (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1):
                inside = not inside
    return inside


def distance_to_ring(ring, point) -> float:
    starts = np.array(ring[:-1])
    edges = np.diff(ring, axis=0)
    projections = ((point - starts) * edges).sum(axis=1) / np.maximum(
        (edges**2).sum(axis=1), 1e-300
    )
    return np.linalg.norm(
        starts + np.clip(projections, 0, 1)[:, None] * edges - point, axis=1
    ).min()


def intersection_area(rings_a, rings_b) -> float:
    """Compute the intersection area by clipping the second polygon against a signed triangle fan of the first."""
    signs_b = [
        np.sign(_signed_area(ring)) * (-1 if ring_index else 1)
        for ring_index, ring in enumerate(rings_b)
    ]
    return sum(
        sign_a * sign_b * _signed_area(_clip_polygon(ring, triangle))
        for triangle, sign_a in _signed_triangles(rings_a)
        for ring, sign_b in zip(rings_b, signs_b)
    )


def great_circle_km(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Return the pairwise haversine distances between the points in ``a`` and ``b``."""
    (lat_a, lon_a), (lat_b, lon_b) = (
        np.radians(points[["latitude", "longitude"]].to_numpy().T) for points in (a, b)
    )
    lon_term = (
        np.cos(lat_a)[:, None]
        * np.cos(lat_b)
        * np.sin((lon_a[:, None] - lon_b) / 2) ** 2
    )
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(np.minimum(np.sin((lat_a[:, None] - lat_b) / 2) ** 2 + lon_term, 1))
        )
    )


def connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if a not in component_by_node or b not in component_by_node[a]:
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def rank_correlation(x, y) -> float:
    return pd.Series(x).rank().corr(pd.Series(y).rank())


def _signed_area(vertices) -> float:
    return (
        sum(
            x1 * y2 - x2 * y1
            for (x1, y1), (x2, y2) in pairwise([*vertices, *vertices[:1]])
        )
        / 2
    )


def _signed_triangles(rings):
    triangles = []
    for i, ring in enumerate(rings):
        for triangle in ([ring[0], *edge] for edge in pairwise(ring[1:-1])):
            sign = np.sign(_signed_area(triangle))
            if sign:
                triangles.append(
                    (
                        triangle[:: int(sign)],
                        sign * np.sign(_signed_area(ring)) * (-1 if i else 1),
                    )
                )
    return triangles


def _clip_polygon(vertices, clip_window):
    for (x1, y1), (x2, y2) in pairwise([*clip_window, clip_window[0]]):
        clipped = []
        sides = [
            (p, (x2 - x1) * (p[1] - y1) - (y2 - y1) * (p[0] - x1)) for p in vertices
        ]
        for (p, cross_p), (q, cross_q) in pairwise([*sides, *sides[:1]]):
            if cross_p >= 0:
                clipped.append(p)
            if cross_p * cross_q < 0:
                clipped.append(
                    [u + (v - u) * cross_p / (cross_p - cross_q) for u, v in zip(p, q)]
                )
        vertices = clipped
    return vertices
