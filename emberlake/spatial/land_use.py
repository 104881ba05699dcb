"""Distinguish agricultural fires from other fires using the land parcel layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from emberlake.operators.overlay import shared_areas
from emberlake.operators.polygons import PolygonIndex
from emberlake.runtime import run_concurrently
from emberlake.settings import DEFAULTS, Settings
from emberlake.workspace import Workspace

# Cells are about 400 m wide, slightly narrower than a typical field.
PARCEL_CELLS_PER_DEGREE = 256

_PARCEL_COLUMNS = ["parcel_id", "land_use"]


def build_parcel_index(parcels: DataFrame) -> PolygonIndex:
    """Build a point-in-polygon index that returns the lowest matching ``parcel_id`` and its ``land_use``."""
    return PolygonIndex(_as_shapes(parcels), _PARCEL_COLUMNS, PARCEL_CELLS_PER_DEGREE)


def build_region_and_parcel_indexes(work: Workspace) -> list[PolygonIndex]:
    """Build the region and parcel indexes concurrently."""
    return run_concurrently(
        work.spark, [lambda: work.regions, lambda: build_parcel_index(work.parcels())]
    )


def areas_by_use(parcels: DataFrame, features: DataFrame) -> DataFrame:
    """Compute the parcel area per feature and land use, and its share of the feature's mapped area.

    Parcels that cross a boundary are split. Overlapping parcels or features are each counted in full.
    """
    region_columns = ["feature_no", "region_name"]
    intersections = shared_areas(
        _as_shapes(parcels), _PARCEL_COLUMNS, features, region_columns
    )
    areas = intersections.groupBy(*region_columns, "land_use").agg(
        F.sum("area").alias("area_sq_deg")
    )
    total_mapped_area = F.sum("area_sq_deg").over(Window.partitionBy("feature_no"))
    return areas.withColumn("mapped_share", col("area_sq_deg") / total_mapped_area)


def detection_land_use(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each detection with its containing parcel and that parcel's land use."""
    work = Workspace(spark, data_dir, settings)
    return build_parcel_index(work.parcels()).locate(work.detection_keys())


def region_land_use_area(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overlay parcels on regions to measure each region's share of agricultural land."""
    work = Workspace(spark, data_dir, settings)
    return areas_by_use(work.parcels(), work.features(settings.region_layer))


def _as_shapes(parcels: DataFrame) -> DataFrame:
    return parcels.select(*_PARCEL_COLUMNS, array("rings").alias("polygons"))
