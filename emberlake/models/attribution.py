"""Difference-in-differences estimate of the fire detections caused by conflict.

Fires near reported fighting also include agricultural and industrial sources. The counterfactual
baseline comes from the same cells on the same days of the previous year, which controls for
seasonality and persistent heat sources. It is scaled by the year-over-year change in the region's
other fires with the same land use, which controls for weather.

Where there was also fighting in the previous year, the baseline includes conflict fires, so the
estimate is biased low. It also misses fires from unreported incidents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    greatest,
    least,
    lit,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from emberlake.functions.numbers import Z_95
from emberlake.functions.planar import CELL, TOWN_CELLS_PER_DEGREE, grid_cell
from emberlake.models.exposure import count_recent_events_nearby
from emberlake.operators.joins import join_lookup
from emberlake.operators.series import fill_missing_dates
from emberlake.settings import DEFAULTS, DateSpan, Settings
from emberlake.spatial.land_use import build_region_and_parcel_indexes
from emberlake.spatial.proximity import MAX_LAG_DAYS
from emberlake.workspace import Workspace

# Land uses with distinct fire causes, whose trends are estimated separately.
SEPARATE_LAND_USES = ("cropland", "industrial")

# Pseudocount added to both years to shrink small-sample trends toward "no change".
_PRIOR_DETECTIONS = 20

_COUNT_COLUMNS = ("near_now", "near_before", "far_now", "far_before")


def attribute_fires(fires: DataFrame, events: DataFrame, window: DateSpan) -> DataFrame:
    """Estimate the detections in ``window`` ``attributed`` to conflict per region, with a 95% confidence interval.

    ``fires`` must cover the window and the previous year, with ``day``, ``region_name`` and
    ``land_use``. Same-day pixels are correlated through shared clouds and fires, so the interval uses a
    leave-one-day-out jackknife. The estimate and its bounds are clamped between 0 and ``n_near_fighting``.
    """
    baseline_window = window.year_before()
    is_current = window.contains("day")
    aligned_fires = (
        fires.filter(
            col("region_name").isNotNull()
            & (is_current | baseline_window.contains("day"))
        )
        .withColumns(grid_cell(TOWN_CELLS_PER_DEGREE))
        .withColumns(
            {
                "now": is_current,
                "day": when(is_current, col("day")).otherwise(
                    date_add("day", (window.start - baseline_window.start).days)
                ),
                "land": when(
                    col("land_use").isin(*SEPARATE_LAND_USES), col("land_use")
                ).otherwise("other"),
            }
        )
    )
    stratum_keys = ["region_name", "land"]
    is_near = col("events_nearby").isNotNull()
    is_current = col("now")
    conditions = dict(
        zip(
            _COUNT_COLUMNS,
            (
                is_near & is_current,
                is_near & ~is_current,
                ~is_near & is_current,
                ~is_near & ~is_current,
            ),
        )
    )
    observed_counts = (
        join_lookup(aligned_fires, count_recent_events_nearby(events), [*CELL, "day"])
        .groupBy(*stratum_keys, "day")
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
    )
    daily_counts = fill_missing_dates(
        observed_counts, stratum_keys, "day", window.dates(), _COUNT_COLUMNS
    )

    totals = {
        name: F.sum(name).over(Window.partitionBy(*stratum_keys))
        for name in _COUNT_COLUMNS
    }
    leave_one_out = {name: totals[name] - col(name) for name in _COUNT_COLUMNS}
    region_stats = (
        daily_counts.withColumns(
            {
                "background": _expected_background(totals),
                "other_days": leave_one_out["near_now"]
                - _expected_background(leave_one_out),
            }
        )
        .groupBy("region_name", "day")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("near_now", "far_now", "background", "other_days")
            ]
        )
        .groupBy("region_name")
        .agg(
            F.sum(col("near_now") + col("far_now")).alias("n_detections"),
            F.sum("near_now").alias("n_near_fighting"),
            F.max("background").alias("expected_background"),
            (stddev_samp("other_days") * window.days**0.5).alias("standard_error"),
        )
    )

    def estimate_excess(z_score: float) -> Column:
        excess = (
            col("n_near_fighting")
            - col("expected_background")
            + z_score * zeroifnull("standard_error")
        )
        return greatest(lit(0.0), least(excess, "n_near_fighting"))

    return region_stats.withColumns(
        {
            "attributed": estimate_excess(0),
            "ci_low": estimate_excess(-Z_95),
            "ci_high": estimate_excess(Z_95),
            "attributed_share": try_divide(estimate_excess(0), "n_detections"),
        }
    )


def conflict_fire_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate conflict-caused detections per region, controlling for farming, seasonality and industry."""
    workspace = Workspace(spark, data_dir, settings)
    region_index, parcel_index = build_region_and_parcel_indexes(workspace)
    fires = parcel_index.locate(region_index.locate(workspace.fire_points()))
    return attribute_fires(
        fires,
        workspace.event_points(settings.window.widened(before=MAX_LAG_DAYS)),
        settings.window,
    )


def _expected_background(counts: dict[str, Column]) -> Column:
    trend = (counts["far_now"] + _PRIOR_DETECTIONS) / (
        counts["far_before"] + _PRIOR_DETECTIONS
    )
    return counts["near_before"] * trend
