"""Boundary layers: GeoJSON feature collections of Polygons and MultiPolygons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    posexplode,
    regexp_replace,
    when,
)

# The two geometry types have different nesting depths, so coordinates are first read as strings.
_COLLECTION_SCHEMA = """
    features array<struct<
        properties: struct<shapeName: string, shapeISO: string>,
        geometry: struct<type: string, coordinates: string>>>
"""
_POLYGONS_SCHEMA = "array<array<array<array<double>>>>"
_FAIL_FAST = {"mode": "FAILFAST"}


def read_boundary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each GeoJSON file as a row of ``layer_name`` (file name without extension) and ``geojson`` text."""
    return spark.read.text(path, wholetext=True).select(
        regexp_replace("_metadata.file_name", r"\.[^.]*$", "").alias("layer_name"),
        col("value").alias("geojson"),
    )


def parse_boundary_features(files_df: DataFrame) -> DataFrame:
    """Return one row per feature with its index in the file, name, code and geometry.

    ``polygons`` is an array of polygons, each an array of rings (exterior first), each an
    array of [longitude, latitude] pairs. A malformed file fails the job, because silently
    dropping its regions would leave every point unmatched.
    """
    collection = from_json("geojson", _COLLECTION_SCHEMA, _FAIL_FAST)
    features_df = files_df.select(
        "layer_name", posexplode(collection["features"]).alias("feature_no", "feature")
    )
    geometry_type = col("feature.geometry.type")
    coordinates = col("feature.geometry.coordinates")
    wrapped_coordinates = concat(lit("["), coordinates, lit("]"))
    polygons_json = when(geometry_type == "Polygon", wrapped_coordinates).when(
        geometry_type == "MultiPolygon", coordinates
    )
    return features_df.select(
        "layer_name",
        "feature_no",
        col("feature.properties.shapeName").alias("region_name"),
        col("feature.properties.shapeISO").alias("region_code"),
        geometry_type.alias("geometry_type"),
        from_json(polygons_json, _POLYGONS_SCHEMA, _FAIL_FAST).alias("polygons"),
    )
