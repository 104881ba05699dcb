"""Conflict dynamics: drift of event centroids and fire activity around flare-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    count,
    date_add,
    datediff,
    degrees,
    explode,
    expr,
    hypot,
    lag,
    lit,
    sequence,
    sqrt,
    trunc,
    var_pop,
)

from emberlake.functions import sphere
from emberlake.functions.numbers import total
from emberlake.functions.planar import CELL, TOWN_CELLS_PER_DEGREE, grid_cell
from emberlake.functions.sphere import AXES
from emberlake.settings import DEFAULTS, DateSpan, Settings
from emberlake.sources.schemas import EVENTS
from emberlake.workspace import Workspace

# A flare-up follows at least QUIET_DAYS without events. Fires are measured for RESPONSE_DAYS before and after it.
QUIET_DAYS = 7
RESPONSE_DAYS = 3


def fires_around_flare_ups(
    events: DataFrame, fires: DataFrame, flare_up_span: DateSpan
) -> DataFrame:
    """Compute fire frequency and mean detections per ``lag_days`` for 3 km cells with a flare-up in ``flare_up_span``.

    Each cell is its own control: agricultural and industrial fires appear equally before and after a flare-up.
    ``events`` must include a lookback of ``QUIET_DAYS`` before the span.
    """
    cell_columns = grid_cell(TOWN_CELLS_PER_DEGREE)
    previous_date = lag("event_date").over(
        Window.partitionBy(*CELL).orderBy("event_date")
    )
    observation_days = (
        events.withColumns(cell_columns)
        .select(*CELL, "event_date")
        .distinct()
        .withColumn("pause", datediff("event_date", previous_date))
        .filter(
            flare_up_span.contains("event_date")
            & (col("pause").isNull() | (col("pause") > QUIET_DAYS))
        )
        .withColumn(
            "lag_days", explode(sequence(lit(-RESPONSE_DAYS), lit(RESPONSE_DAYS)))
        )
        .withColumn("day", date_add("event_date", "lag_days"))
    )
    daily_detections = (
        fires.withColumns(cell_columns)
        .groupBy(*CELL, "day")
        .agg(count("*").alias("n_detections"))
    )
    return (
        observation_days.join(daily_detections, [*CELL, "day"], "left")
        .groupBy("lag_days")
        .agg(
            count("*").alias("n_flare_ups"),
            count("n_detections").alias("n_burning"),
            (count("n_detections") / count("*")).alias("burning_share"),
            (total("n_detections") / count("*")).alias("mean_detections"),
        )
    )


def monthly_centroids(events: DataFrame) -> DataFrame:
    """Compute the event centroid, spread and centroid shift per region and month.

    ``spread_km`` is the root mean square distance from the centroid. ``shift_km`` is measured from
    the region's previous month with events.
    """
    region_window = Window.partitionBy("region_name").orderBy("month_start")
    surface_scale = expr(
        f"try_divide({sphere.EARTH_RADIUS_KM}D, sqrt(x * x + y * y + z * z))"
    )
    return (
        events.dropna(subset=["event_id_cnty", "event_date", "region_name"])
        .withColumns(sphere.position())
        .groupBy("region_name", trunc("event_date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_events"),
            sqrt(sum(map(var_pop, AXES))).alias("spread_km"),
            *[avg(axis).alias(axis) for axis in AXES],
        )
        .withColumns({axis: col(axis) * surface_scale for axis in AXES})
        .withColumns({f"before_{axis}": lag(axis).over(region_window) for axis in AXES})
        .select(
            "region_name",
            "month_start",
            "n_events",
            degrees(atan2("z", hypot("x", "y"))).alias("latitude"),
            degrees(atan2("y", "x")).alias("longitude"),
            "spread_km",
            sphere.arc_km(sphere.squared_chord_to("before_")).alias("shift_km"),
        )
    )


def fire_response_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile local fire activity from three days before a conflict flare-up to three days after."""
    workspace = Workspace(spark, data_dir, settings)
    window = settings.window
    flare_up_span = window.widened(-RESPONSE_DAYS, -RESPONSE_DAYS)
    return fires_around_flare_ups(
        workspace.event_points(flare_up_span.widened(before=QUIET_DAYS)),
        workspace.fire_points(window),
        flare_up_span,
    )


def fighting_centre_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track each region's event centroid from month to month to show front-line movement."""
    return monthly_centroids(Workspace(spark, data_dir, settings).located(EVENTS))
