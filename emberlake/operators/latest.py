"""Deduplicate rows by key, keeping the highest-ranked row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, row_number, xxhash64

from emberlake.functions.names import named, unique_column_name

# Target row count per task, sized for an in-memory sort.
_ROWS_PER_TASK = 250_000
_MAX_TASKS = 100_000

# A hash bucket that exceeds the mean size by this many rows is treated as containing a hot key.
HOT_KEY_ROW_THRESHOLD = 20_000
_HASH_BUCKETS = 1024


def greatest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    together: Column | None = None,
) -> DataFrame:
    """Keep the top row per ``key``, ranked by ``order_by`` descending with nulls last.

    Null keys compare equal. Spark also applies the top-1 filter before the shuffle, so a hot key
    shuffles only one row per input partition. Sorting on the key hash first avoids full
    comparisons of ids that share a prefix.

    ``together`` must be functionally dependent on the key. Rows with the same value are co-located
    in the same or adjacent partitions, so a write partitioned by it needs no second shuffle.
    """
    rank_column = unique_column_name(df, "place")
    prepared, helper_columns = _partition_for_window(df, key, order_by, together)
    window = Window.partitionBy(*helper_columns, *map(named, key)).orderBy(
        *_descending(order_by or key)
    )
    return (
        prepared.withColumn(rank_column, row_number().over(window))
        .filter(col(rank_column) == 1)
        .drop(*helper_columns, rank_column)
    )


def greatest_so_far(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    valid_from: str,
    valid_to: str,
    together: Column,
) -> DataFrame:
    """Compute :func:`greatest_per_key` as of each value of the ``valid_from`` column, in one shuffle.

    Every row that ranks first at some point is kept once. The added ``valid_to`` column holds the
    value at which a higher-ranked row supersedes it, or null if none does.
    """
    prepared, helper_columns = _partition_for_window(
        df, key, order_by, together, apart=[valid_from]
    )
    window = Window.partitionBy(*helper_columns, *map(named, key)).orderBy(
        *_descending(order_by), named(valid_from)
    )
    superseded_at = F.min(named(valid_from)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_valid_interval = named(valid_to).isNull() | (
        named(valid_to) > named(valid_from)
    )
    return (
        prepared.withColumn(valid_to, superseded_at)
        .filter(has_valid_interval)
        .drop(*helper_columns)
    )


def _descending(columns: Sequence[str]) -> list[Column]:
    return [named(name).desc() for name in columns]


def _partition_for_window(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    together: Column | None,
    apart: Sequence[str] = (),
) -> tuple[DataFrame, list[str]]:
    """Add the helper columns that prefix the window's partition key. Return the DataFrame and their names.

    With ``together``, rows are range-partitioned evenly, which splits large groups and combines small
    ones. This prevents Spark's top-1 filter before the shuffle, so hot keys are detected first and
    reduced to their top row for each value of the ``apart`` columns.
    """
    hash_column = unique_column_name(df, "key_hash")
    group_column = unique_column_name(df, "group")
    key_hash = xxhash64(*map(named, key))
    if together is None:
        return df.withColumn(hash_column, key_hash), [hash_column]
    bucket = pmod(key_hash, _HASH_BUCKETS)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    n_rows = sum(bucket_sizes.values())
    if hot_buckets := [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > n_rows / _HASH_BUCKETS + HOT_KEY_ROW_THRESHOLD
    ]:
        deduplicated = greatest_per_key(
            df.filter(bucket.isin(hot_buckets)), [*key, *apart], order_by
        )
        df = df.filter(~bucket.isin(hot_buckets)).unionByName(deduplicated)
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        min(n_rows // _ROWS_PER_TASK, _MAX_TASKS),
    )
    partitioned = df.withColumns(
        {hash_column: key_hash, group_column: together}
    ).repartitionByRange(n_partitions, group_column, hash_column)
    return partitioned, [hash_column, group_column]
