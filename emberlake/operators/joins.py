"""Null-safe join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from emberlake.functions.names import named, unique_column_name
from emberlake.runtime import broadcast_if_small, run_concurrently


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_label(
    label_column: str, dfs: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Combine ``dfs`` with :func:`union_by_name`, prepending each one's mapping key as ``label_column``."""
    return union_by_name(
        df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the ``key`` columns using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {
        name: unique_column_name(left, f"right_key_{i}") for i, name in enumerate(key)
    }
    conditions = [named(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_lookup(df: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left join ``df`` to ``lookup``, which must have one row per key, using null-safe equality.

    Use this to join a per-key result back to rows whose keys may be skewed. ``lookup`` is
    broadcast if its measured size is small. Otherwise its checkpoint makes both sides plain
    shuffles, which adaptive query execution needs in order to split a hot key.
    """
    return join_null_safe(df, broadcast_if_small(lookup), key, "left")


def join_lookups(
    df: DataFrame, lookups_by_key: Mapping[tuple[str, ...], DataFrame]
) -> DataFrame:
    """Compute several lookup tables concurrently and join each as in :func:`join_lookup`."""
    lookups = run_concurrently(
        df.sparkSession,
        [partial(broadcast_if_small, table) for table in lookups_by_key.values()],
    )
    for key, lookup in zip(lookups_by_key, lookups):
        df = join_null_safe(df, lookup, key, "left")
    return df


def compare_versions(
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    compared: Sequence[str],
    shown: Sequence[str] = (),
) -> DataFrame:
    """Return the keys that were ``added``, ``removed`` or ``revised`` between two versions of a table.

    Each ``compared`` and ``shown`` column is output as ``old_<name>`` and ``new_<name>``, but only
    ``compared`` columns are used to detect revisions. Keys must be unique and non-null.
    """
    value_columns = [*compared, *shown]
    before = old.select(*key, struct(*value_columns).alias("old"))
    after = new.select(*key, struct(*value_columns).alias("new"))
    old_values, new_values = (
        struct(*[f"{side}.{name}" for name in compared]) for side in ("old", "new")
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(old_values != new_values, "revised")
    )
    diff_columns = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in value_columns
        for side in ("old", "new")
    ]
    changes = before.join(after, list(key), "full").select(
        *key, change_type.alias("change"), *diff_columns
    )
    return changes.filter("change IS NOT NULL")
