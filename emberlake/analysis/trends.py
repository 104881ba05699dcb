"""Time series and dashboard aggregates: weekly intensity, recent activity, subtotals and seasonal baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    grouping,
    lag,
    posexplode,
    stddev_samp,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from emberlake.functions.numbers import total
from emberlake.layers.gold import WEEKLY_MEASURES
from emberlake.operators.joins import join_lookup
from emberlake.operators.series import week_starts, fill_missing_dates
from emberlake.settings import DEFAULTS, DateSpan, Settings
from emberlake.sources.schemas import EVENTS
from emberlake.workspace import Workspace

RECENT_DAYS = 30


def intensity_timeline(weekly: DataFrame) -> DataFrame:
    """Gap-fill each region's weeks and add weekly change, a four-week moving average and cumulative fatalities."""
    weeks = week_starts(F.min("week_start"), F.max("week_start"))
    region_window = Window.partitionBy("region_name").orderBy("week_start")
    return fill_missing_dates(
        weekly, ["region_name"], "week_start", weeks, WEEKLY_MEASURES
    ).withColumns(
        {
            "event_change": col("n_events") - lag("n_events").over(region_window),
            "mean_events_4w": avg("n_events").over(region_window.rowsBetween(-3, 0)),
            "cumulative_fatalities": F.sum("fatalities").over(region_window),
        }
    )


def with_recent_activity(
    events: DataFrame, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Enrich each event with its location's trailing event and fatality counts and days since the previous event.

    The window runs over one pre-aggregated row per location and day. The events are scanned twice.
    """
    location_day_keys = ["location", "region_name", "event_date"]
    valid_events = events.filter(
        "event_id_cnty IS NOT NULL AND event_date IS NOT NULL AND location != ''"
    )
    valid_events = valid_events.select(
        "event_id_cnty", *location_day_keys, "fatalities"
    )
    location_window = Window.partitionBy("location", "region_name").orderBy(
        unix_date("event_date")
    )
    lookback_window = location_window.rangeBetween(-lookback_days, -1)
    history = (
        valid_events.groupBy(*location_day_keys)
        .agg(count("*").alias("n_events"), F.sum("fatalities").alias("fatalities"))
        .select(
            *location_day_keys,
            zeroifnull(F.sum("n_events").over(lookback_window)).alias("prior_events"),
            zeroifnull(F.sum("fatalities").over(lookback_window)).alias(
                "prior_fatalities"
            ),
            datediff("event_date", lag("event_date").over(location_window)).alias(
                "days_since_previous"
            ),
        )
    )
    return join_lookup(valid_events.drop("fatalities"), history, location_day_keys)


def subtotals(events: DataFrame) -> DataFrame:
    """Aggregate events, fatalities and distinct actors over a cube of region, month and event type.

    The ``by_*`` flags distinguish subtotal rows from null dimension values. Events are
    pre-aggregated per actor, so the cube's eightfold expansion applies only to those aggregates.
    """
    dimensions = {
        "by_region": "region_name",
        "by_month": "month_start",
        "by_type": "event_type",
    }
    is_primary_actor = col("role") == 0
    per_actor = (
        events.dropna(subset=["region_name", "event_date"])
        .withColumn("month_start", trunc("event_date", "month"))
        .select("*", posexplode(array("actor1", "actor2")).alias("role", "actor"))
        .groupBy(*dimensions.values(), "actor")
        .agg(
            count(when(is_primary_actor, col("event_id_cnty"))).alias("n_events"),
            total(when(is_primary_actor, col("fatalities"))).alias("fatalities"),
        )
    )
    cube = per_actor.cube(*dimensions.values()).agg(
        *[(grouping(column) == 0).alias(flag) for flag, column in dimensions.items()],
        F.sum("n_events").alias("n_events"),
        F.sum("fatalities").alias("fatalities"),
        count_distinct(when(col("actor") != "", col("actor"))).alias("n_actors"),
    )
    return cube.select(
        *dimensions, *dimensions.values(), "n_events", "fatalities", "n_actors"
    )


def compare_year_over_year(mart: DataFrame, window: DateSpan) -> DataFrame:
    """Compare each region's daily detections in the window with its mean for the same period a year earlier."""
    baseline = window.year_before()
    date_spine = array_union(baseline.dates(), window.dates())
    baseline_detections = when(baseline.contains("day"), col("n_detections"))
    region_window = Window.partitionBy("region_name")
    excess = col("n_detections") - col("baseline_mean")
    return (
        fill_missing_dates(
            mart, ["region_name"], "day", date_spine, ["n_events", "n_detections"]
        )
        .withColumn("baseline_mean", avg(baseline_detections).over(region_window))
        .withColumn(
            "baseline_stddev", stddev_samp(baseline_detections).over(region_window)
        )
        .filter(window.contains("day"))
        .withColumns(
            {
                "excess": excess,
                "z_score": try_divide(excess, "baseline_stddev"),
                "corroborated_above_baseline": (col("n_events") > 0) & (excess > 0),
            }
        )
    )


def weekly_intensity_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each region's gap-filled weekly series with weekly change, moving average and cumulative fatalities."""
    return intensity_timeline(Workspace(spark, data_dir, settings).weekly())


def location_recent_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich each event with its location's prior 30 days of activity, to distinguish new from ongoing conflict."""
    workspace = Workspace(spark, data_dir, settings)
    events = workspace.located(EVENTS).select(
        "event_id_cnty", "location", "region_name", "event_date", "fatalities"
    )
    return with_recent_activity(workspace.for_rereading(EVENTS, events))


def event_breakdown_subtotals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Precompute dashboard aggregates of events and fatalities by region, month and type, with all subtotals."""
    return subtotals(Workspace(spark, data_dir, settings).located(EVENTS))


def seasonal_baseline_excess(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Control for seasonal burning: an event day is corroborated only if detections exceed the prior-year baseline."""
    return compare_year_over_year(
        Workspace(spark, data_dir, settings).mart(), settings.window
    )
