"""Join keys that match results computed without the text back to their rows, even with null or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, xxhash64
from pyspark.sql.types import AtomicType, VariantType

from emberlake.functions.names import named, unique_column_name


def content_key(doc_id: Column, *content: Column) -> Column:
    """Build a struct of ``id`` and a ``content`` hash. It is never null, so no null-safe join is needed."""
    null_flags = [column.isNull() for column in content]
    return struct(doc_id.alias("id"), xxhash64(*content, *null_flags).alias("content"))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per ``key``, in descending order of all atomic, non-variant columns.

    Duplicates are also dropped map-side before the shuffle, and a join on the key can reuse that shuffle.
    """
    sort_columns = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, AtomicType) and f.dataType != VariantType()
    ]
    window = Window.partitionBy(key).orderBy(
        *[named(name).desc() for name in sort_columns]
    )
    rank_column = unique_column_name(df, "place")
    return (
        df.withColumn(rank_column, row_number().over(window))
        .filter(col(rank_column) == 1)
        .drop(rank_column)
    )
