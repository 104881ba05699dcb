"""Read feeds as streams of points assigned to 3 km grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlake.functions.planar import TOWN_CELLS_PER_DEGREE, grid_cell, has_valid_point
from emberlake.layers import silver
from emberlake.sources.schemas import Feed
from emberlake.streaming.core import StreamConfig


def read_point_stream(
    spark: SparkSession, stream_config: StreamConfig, feed: Feed
) -> DataFrame:
    """Stream bronze rows with valid coordinates, cast to silver types and tagged with their grid cell."""
    conformed = silver.conform(stream_config.read(spark, feed.bronze_input), feed)
    return conformed.filter(has_valid_point()).withColumns(
        grid_cell(TOWN_CELLS_PER_DEGREE)
    )
