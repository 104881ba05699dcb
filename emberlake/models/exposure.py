"""Conflict exposure: the cells and days in which reported fighting could have caused a fire."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, date_add, explode

from emberlake.functions.planar import (
    CELL,
    TOWN_CELLS_PER_DEGREE,
    grid_cell,
    explode_neighbour_cells,
)
from emberlake.spatial.proximity import MAX_LAG_DAYS


def count_recent_events_nearby(events: DataFrame) -> DataFrame:
    """Count ``events_nearby`` per 3 km cell and ``day``, including adjacent cells and lags up to ``MAX_LAG_DAYS``."""
    counts = (
        events.withColumns(grid_cell(TOWN_CELLS_PER_DEGREE))
        .groupBy(*CELL, "event_date")
        .count()
    )
    days = explode(
        array(*[date_add("event_date", lag) for lag in range(MAX_LAG_DAYS + 1)])
    )
    exposed_cell_days = explode_neighbour_cells(counts).withColumn("day", days)
    return exposed_cell_days.groupBy(*CELL, "day").agg(
        F.sum("count").alias("events_nearby")
    )
