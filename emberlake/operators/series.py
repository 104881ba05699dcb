"""Gap filling and interval merging for time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_from_unix_date,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    unix_date,
    unix_seconds,
    when,
)

from emberlake.functions.numbers import totals


def fill_missing_dates(
    df: DataFrame,
    by: Sequence[str],
    date_col: str,
    date_spine: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Sum ``measures`` per group and date in ``date_spine``, filling missing dates with 0.

    ``date_spine`` is an array of dates, and may be an aggregate over the group. Rows are
    pre-aggregated by date, so a group collects at most one entry per date.
    """
    measures_by_date = map_from_entries(
        collect_list(struct(date_col, struct(*measures)))
    )
    return (
        df.groupBy(*by, date_col)
        .agg(*totals(*measures))
        .groupBy(*by)
        .agg(measures_by_date.alias("_by_time"), date_spine.alias("_calendar"))
        .withColumn(date_col, explode("_calendar"))
        .selectExpr(
            *by,
            date_col,
            *[
                f"coalesce(_by_time[{date_col}].{name}, 0) AS {name}"
                for name in measures
            ],
        )
    )


def week_starts(first_monday: Column, end_date: Column) -> Column:
    """Return an array of weekly dates from ``first_monday`` through ``end_date``."""
    return transform(
        sequence(unix_date(first_monday), unix_date(end_date), lit(7)),
        date_from_unix_date,
    )


def merge_intervals(
    intervals: DataFrame,
    by: Sequence[str],
    start_col: str,
    end_col: str,
    weight_col: str,
    gap_seconds: int,
) -> DataFrame:
    """Merge each group's time intervals that overlap or are at most ``gap_seconds`` apart.

    Weights are summed. The result can be merged again with new intervals, in any order. Intervals with
    the same start are combined before the shuffle, so a group has at most one row per start time.
    """
    aggregates = [F.max(end_col).alias(end_col), F.sum(weight_col).alias(weight_col)]
    window = Window.partitionBy(*by).orderBy(start_col)
    prev_max_end = F.max(unix_seconds(end_col)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = prev_max_end.isNull() | (
        unix_seconds(start_col) - prev_max_end > gap_seconds
    )
    return (
        intervals.groupBy(*by, start_col)
        .agg(*aggregates)
        .withColumn("_opening", when(is_new_interval, col(start_col)))
        .withColumn(start_col, F.max("_opening").over(window))
        .groupBy(*by, start_col)
        .agg(*aggregates)
    )
