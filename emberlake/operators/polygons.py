"""Exact point-in-polygon lookup as an equi-join on grid cells.

Uses ray casting: a point is inside a polygon if an eastward ray crosses an odd number of edges.
The index splits each polygon into one *piece* per grid cell. A piece stores the few edges that
intersect its cell and the parity of the crossings further east, so it can be tested on its own. A
piece without edges covers its whole cell, and most points are resolved by the join alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    sequence,
    sort_array,
)
from pyspark.sql.types import NumericType

from emberlake.functions.coerce import to_number
from emberlake.functions.names import named, quote_identifier
from emberlake.functions.planar import POINT, cell_index, explode_cell_range
from emberlake.operators.joins import join_lookup, join_null_safe
from emberlake.runtime import (
    repartition_across_cores,
    broadcast_if_small,
    broadcast_limit,
    with_join_hint,
    checkpoint_with_metrics,
)

# Maximum number of pieces per index row. Overflow pieces are tested through a separate join.
PIECES_PER_CELL = 32

# Padding, in degrees, on an edge's computed extent within a grid row, to absorb rounding error.
_MARGIN = 1e-9

# Subdivision factors for cells that reach the piece limit. Each piece uses the one that suits its size.
_ZOOM_FACTORS = [4**power for power in range(6)]

_CELL_KEY = ["_column", "_row"]
_SUBCELL_KEY = [*_CELL_KEY, "_zoom", "_x", "_y"]


def polygon_rings(shapes: DataFrame) -> DataFrame:
    """Explode ``polygons`` into one row per ``ring``. ``ring_no`` 0 is the exterior; others are holes."""
    return (
        shapes.selectExpr("*", "posexplode_outer(polygons) AS (polygon_no, rings)")
        .selectExpr("*", "posexplode(rings) AS (ring_no, ring)")
        .filter("size(ring) > 1")
        .drop("polygons", "rings")
    )


def ring_edges(rings: DataFrame) -> DataFrame:
    """Explode ``ring`` into one row per edge, from (``x1``, ``y1``) to (``x2``, ``y2``)."""
    endpoints = (
        "arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1))"
    )
    return rings.selectExpr(
        "* EXCEPT (ring)", f"inline({endpoints}) AS (_from, _to)"
    ).selectExpr(
        "* EXCEPT (_from, _to)",
        "_from[0] AS x1",
        "_from[1] AS y1",
        "_to[0] AS x2",
        "_to[1] AS y2",
    )


class PolygonIndex:
    """Spatial index that finds the first shape containing a point, including boundaries but not holes.

    The index is built and sized eagerly. It is broadcast if it is small, and otherwise uses a
    sort-merge join.

    Args:
        shapes: DataFrame with a ``polygons`` column of nested polygons, rings and [x, y] positions.
        label_cols: Shape columns to add to each matching point. The first must identify the shape,
            and its lowest value takes precedence where shapes overlap.
        cells_per_degree: Grid resolution, a power of two. Aim for a few edges per cell; the result
            is the same at any resolution.
        from_one_file: Whether all shapes come from one file. One task can then process all edges
            of a grid row, which saves a shuffle.

    Attributes:
        moves_points: Whether :meth:`locate` may shuffle the points. If false, partitioning is preserved.
    """

    def __init__(
        self,
        shapes: DataFrame,
        label_cols: Sequence[str],
        cells_per_degree: float,
        from_one_file: bool = False,
    ) -> None:
        self._label = list(label_cols)
        self._scale = float(cells_per_degree)
        self._shapes = shapes.select(*label_cols, "polygons")
        edges = self._edges_by_cell(self._shapes)
        edges = (
            repartition_across_cores(edges, "_row")
            if from_one_file
            else edges.repartition(label_cols[0], "_row")
        )
        self._pieces = self._cut(edges)
        cells, metrics = checkpoint_with_metrics(
            self._pack(self._pieces),
            n_bytes=F.sum("_n_bytes"),
            n_crowded=count_if("_crowded"),
        )
        self._cells = with_join_hint(cells, metrics["n_bytes"])
        self._has_crowded_cells = metrics["n_crowded"] > 0
        self.is_empty = not metrics["n_bytes"]
        self.moves_points = self._has_crowded_cells or (
            metrics["n_bytes"] or 0
        ) > broadcast_limit(cells.sparkSession)

    def locate(
        self,
        points: DataFrame,
        longitude: str = "longitude",
        latitude: str = "latitude",
        label_cols: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add the label columns, or a subset, to ``points``, replacing columns with the same names.

        The coordinate columns may be numeric or strings. Unparseable or unmatched points get null
        labels. No rows are added or dropped, and all other columns are unchanged.
        """
        label_cols = list(label_cols or self._label)
        # Alias the input columns by position to avoid collisions with internal column names.
        original_names = {
            f"_own_{i}": name
            for i, name in enumerate(points.columns)
            if name not in label_cols
        }
        coordinates = [
            _parse_coordinate(points, longitude).alias("longitude"),
            _parse_coordinate(points, latitude).alias("latitude"),
        ]
        aliased_df = points.select(
            *[named(name).alias(alias) for alias, name in original_names.items()],
            *coordinates,
        )
        cell_exprs = {
            "_column": cell_index("longitude", self._scale),
            "_row": cell_index("latitude", self._scale),
        }
        joined_df = aliased_df.withColumns(cell_exprs).join(
            self._cells, _CELL_KEY, "left"
        )
        match_expr = f"coalesce(get(filter(_pieces, piece -> {self._piece_holds_point()}), 0).label, _cover)"
        if self._has_crowded_cells:
            joined_df = self._search_remaining_pieces(
                joined_df.withColumn("_found", expr(match_expr)).drop("_pieces")
            )
            match_expr = "coalesce(_found, _found_later)"
        # Unlike a projection, a generator stops downstream filters from re-evaluating the containment test.
        labelled_df = joined_df.selectExpr(
            *original_names, f"inline_outer(array({match_expr}))"
        )
        return labelled_df.selectExpr(*original_names, *label_cols).toDF(
            *original_names.values(), *label_cols
        )

    def _edges_by_cell(self, shapes: DataFrame) -> DataFrame:
        """Explode each edge into one row per grid cell that it intersects.

        An edge that crosses the top of a grid row ``flips`` the parity of all cells west of it.
        """
        scale = self._scale
        entry_and_exit = {
            name: expr(
                f"""if(y1 = y2, {endpoint},
                    x1 + (x2 - x1) * greatest(0D, least(1D, ({grid_line} / {scale}D - y1) / (y2 - y1))))"""
            )
            for name, endpoint, grid_line in (
                ("_entry", "x1", "_row"),
                ("_exit", "x2", "(_row + 1)"),
            )
        }
        return (
            ring_edges(polygon_rings(shapes))
            .withColumn(
                "_row", explode_cell_range("least(y1, y2)", "greatest(y1, y2)", scale)
            )
            .withColumns(entry_and_exit)
            .withColumns(
                {
                    "_west": cell_index(f"least(_entry, _exit) - {_MARGIN}", scale),
                    "_east": cell_index(f"greatest(_entry, _exit) + {_MARGIN}", scale),
                }
            )
            .selectExpr("*", "explode(sequence(_west, _east)) AS _column")
            .selectExpr(
                "*",
                f"_column = _west AND greatest(y1, y2) * {scale}D >= _row + 1 AS flips",
            )
        )

    def _cut(self, edges: DataFrame) -> DataFrame:
        """Split each polygon into one ``piece`` row per grid cell that it intersects.

        Each grid row of a polygon is scanned from east to west. If the parity is odd after a
        boundary cell, the cells up to the next boundary cell are entirely inside the polygon.
        """
        scanline_key = [*self._label, "polygon_no", "_row"]
        scanline_window = Window.partitionBy(*scanline_key).orderBy(desc("border"))
        piece_expr = f"""struct(
            struct({", ".join(self._label)}) AS label,
            _column != border OR (flips_so_far - flips) % 2 = 1 AS odd,
            if(_column = border, edges, array()) AS edges)"""
        return (
            edges.groupBy(*scanline_key, expr("_column AS border"))
            .agg(
                expr("collect_list(struct(x1, y1, x2, y2)) AS edges"),
                expr("count_if(flips) AS flips"),
            )
            .withColumns(
                {
                    "flips_so_far": F.sum("flips").over(scanline_window),
                    "next": lead("border").over(scanline_window),
                }
            )
            .selectExpr(
                "*",
                "if(flips_so_far % 2 = 1, coalesce(next + 1, border), border) AS reach",
            )
            .selectExpr("*", "explode_outer(sequence(reach, border)) AS _column")
            .selectExpr(*_CELL_KEY, f"{piece_expr} AS piece")
        )

    def _pack(self, pieces: DataFrame) -> DataFrame:
        """Build one index row per cell, with the first shape that fully covers it and any higher-priority pieces."""
        shape_id = self._label[0]
        n_bytes = "96 + 48 * size(piece.edges) + octet_length(string(piece.label))"
        return (
            pieces.selectExpr(
                "*",
                f"row_number() OVER (PARTITION BY _column, _row ORDER BY piece.label.{shape_id}) AS place",
            )
            .filter(f"place <= {PIECES_PER_CELL}")
            .groupBy(*_CELL_KEY)
            .agg(
                expr("sort_array(collect_list(piece)) AS leading"),
                expr(f"sum({n_bytes}) AS _n_bytes"),
            )
            .selectExpr(
                "*",
                "get(filter(leading, piece -> size(piece.edges) = 0), 0).label AS _cover",
            )
            .selectExpr(
                "* EXCEPT (leading)",
                f"filter(leading, piece -> _cover IS NULL OR piece.label.{shape_id} < _cover.{shape_id}) AS _pieces",
                f"_cover IS NULL AND size(leading) = {PIECES_PER_CELL} AS _crowded",
            )
        )

    def _search_remaining_pieces(self, joined_df: DataFrame) -> DataFrame:
        """Test unmatched points against nearby pieces, in cells that reached the piece limit.

        Points and piece geometries are deduplicated first, so each is tested only once.
        """
        unmatched_df = (
            joined_df.filter("_crowded AND _found IS NULL")
            .select(*POINT, *_CELL_KEY)
            .distinct()
        )
        x, y = (
            floor(col(name) * self._scale * col("_zoom"))
            for name in ("longitude", "latitude")
        )
        exploded_df = unmatched_df.withColumn("_zoom", explode(lit(_ZOOM_FACTORS)))
        points_by_subcell = broadcast_if_small(
            exploded_df.withColumns({"_x": x, "_y": y})
        )
        candidate_pieces = (
            self._pieces.join(
                points_by_subcell.filter("_zoom = 1").select(*_CELL_KEY),
                _CELL_KEY,
                "semi",
            )
            .groupBy(*_CELL_KEY, "piece.odd", sort_array("piece.edges").alias("edges"))
            .agg(F.min("piece.label").alias("label"))
            .selectExpr(*_CELL_KEY, "struct(label, odd, edges) AS piece")
        )
        fallback_matches = (
            self._pieces_by_subcell(candidate_pieces)
            .join(points_by_subcell, _SUBCELL_KEY)
            .filter(self._piece_holds_point())
            .groupBy(*POINT)
            .agg(F.min("piece.label").alias("_found_later"))
        )
        return join_lookup(joined_df, fallback_matches, POINT)

    def _pieces_by_subcell(self, pieces: DataFrame) -> DataFrame:
        """Explode each piece into the subcells (at most nine) that its shape's bounding box intersects."""
        shape_id, zoom = self._label[0], col("_zoom")
        vertices = self._shapes.selectExpr(f"{shape_id} AS _shape", "polygons")
        vertices = polygon_rings(vertices).select("_shape", explode("ring").alias("at"))
        x, y = (get("at", axis) * self._scale for axis in (0, 1))
        bboxes = vertices.groupBy("_shape").agg(
            array(F.min(x), F.max(x), F.min(y), F.max(y)).alias("_box")
        )
        west, east, south, north = (
            least(greatest(col("_box")[side], col(cell_col)), col(cell_col) + 1)
            for side, cell_col in enumerate(["_column", "_column", "_row", "_row"])
        )
        valid_zooms = F.filter(
            lit(_ZOOM_FACTORS),
            lambda factor: factor * greatest(east - west, north - south) <= 2,
        )
        return (
            join_null_safe(
                pieces.withColumn("_shape", col("piece.label")[shape_id]),
                bboxes.hint("merge"),
                ["_shape"],
            )
            .withColumn("_zoom", array_max(valid_zooms))
            .withColumn("_x", explode(sequence(floor(west * zoom), floor(east * zoom))))
            .withColumn(
                "_y", explode(sequence(floor(south * zoom), floor(north * zoom)))
            )
            .select(*_SUBCELL_KEY, "piece")
        )

    def _piece_holds_point(self) -> str:
        """Return a SQL predicate for whether the point is inside or on the boundary of ``piece``'s polygon.

        The stored parity applies at the top of the grid row. Below that, it flips once for each vertex
        above the point and east of the cell where one of the piece's edges meets an edge outside it.
        """
        cross_product = (
            "((e.x2 - e.x1) * (latitude - e.y1) - (e.y2 - e.y1) * (longitude - e.x1))"
        )
        crosses_ray = f"(e.y1 > latitude) != (e.y2 > latitude) AND ({cross_product} > 0) = (e.y2 > e.y1)"
        parity_corrections = [
            f"e.x{endpoint} * {self._scale}D >= _column + 1"
            f" AND e.y{endpoint} > latitude AND e.y{endpoint} * {self._scale}D < _row + 1"
            for endpoint in (1, 2)
        ]
        on_edge = f"""{cross_product} = 0
            AND longitude >= least(e.x1, e.x2) AND longitude <= greatest(e.x1, e.x2)
            AND latitude >= least(e.y1, e.y2) AND latitude <= greatest(e.y1, e.y2)"""
        return f"""(
            aggregate(piece.edges, piece.odd, (odd, e) ->
                ((odd != ({crosses_ray})) != ({parity_corrections[0]})) != ({parity_corrections[1]}))
            OR exists(piece.edges, e -> {on_edge}))"""


def _parse_coordinate(points: DataFrame, name: str) -> Column:
    is_numeric = isinstance(points.schema[name].dataType, NumericType)
    return (
        named(name).cast("double") if is_numeric else to_number(quote_identifier(name))
    )
