"""Derive date keys from columns, independently of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday of the date's ISO week."""
    return trunc(date_col, "week")


def iso_year(date_col: str) -> Column:
    """Return the ISO week-numbering year, e.g. 2025 for 30 December 2024."""
    return expr(f"bigint(extract(YEAROFWEEK FROM {date_col}))")


def iso_week(date_col: str) -> Column:
    """Return the ISO week number, from 1 to 53."""
    return expr(f"bigint(weekofyear({date_col}))")
