"""Forecast weekly event counts to cover the incident feed's reporting lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, lit, when, zeroifnull

from emberlake.operators.series import week_starts, fill_missing_dates
from emberlake.settings import DEFAULTS, DateSpan, Settings
from emberlake.workspace import Workspace

# The forecast is an ensemble of moving averages over these lookbacks, weighted by trailing six-month accuracy.
LOOKBACK_WEEKS = (1, 2, 4, 8, 16, 32, 64)
EVALUATION_WINDOW_WEEKS = 26


def backtest(weekly: DataFrame, weeks: DateSpan) -> DataFrame:
    """Forecast each week in ``weeks`` from earlier weeks, for regions with data before ``weeks.start``.

    Long moving averages smooth out noise, while short ones track level shifts. Each is weighted by
    the inverse square of its recent mean squared error, so the ensemble adapts to each region.
    ``naive_events``, the previous week's count, is the baseline.
    """
    first_week = F.min("week_start")
    calendar = when(first_week < weeks.start, week_starts(first_week, lit(weeks.end)))
    region_window = Window.partitionBy("region_name").orderBy("week_start")
    actual = col("actual_events")
    means = {
        f"mean_{n}": avg(actual).over(region_window.rowsBetween(-n, -1))
        for n in LOOKBACK_WEEKS
    }
    evaluation_window = region_window.rowsBetween(-EVALUATION_WINDOW_WEEKS, -1)
    errors = {
        name: zeroifnull(avg((col(name) - actual) ** 2).over(evaluation_window))
        for name in means
    }
    weights = {f"trust_{name}": (error + 1e-3) ** -2 for name, error in errors.items()}
    forecast = sum(
        col(mean) * col(weight) for mean, weight in zip(means, weights)
    ) / sum(map(col, weights))
    return (
        fill_missing_dates(
            weekly, ["region_name"], "week_start", calendar, ["n_events"]
        )
        .withColumnRenamed("n_events", "actual_events")
        .withColumns(means | {"naive_events": lag(actual).over(region_window)})
        .withColumns(weights)
        .filter(weeks.contains("week_start"))
        .select(
            "region_name",
            "week_start",
            actual,
            "naive_events",
            forecast.alias("forecast_events"),
        )
    )


def weekly_event_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each region's events one week ahead, for every week of ``settings.backtest``."""
    return backtest(Workspace(spark, data_dir, settings).weekly(), settings.backtest)
