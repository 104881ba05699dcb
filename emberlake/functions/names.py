"""Helpers for quoting column names and avoiding name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this literal name."""
    return col(quote_identifier(name))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
