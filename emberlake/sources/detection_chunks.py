"""Parser for the fire feed: one response per sensor and date chunk, either CSV or a plain-text notice.

Spark's CSV reader maps columns by position across all files, so a payload with reordered columns
would silently swap values. This module resolves columns from each payload's own header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    concat,
    explode_outer,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    struct,
    transform,
    trim,
    when,
)

from emberlake.functions.coerce import to_number
from emberlake.sources.schemas import DETECTIONS

RESPONSE_ID = "chunk_id"

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\n]*+"
_LINE_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one response per file from ``sensor_source=<name>`` partition directories."""
    return spark.read.text(folder, wholetext=True).selectExpr(
        "_metadata.file_path",
        "string(sensor_source) AS sensor_source",
        "_metadata.file_modification_time AS fetched_at",
        "value AS payload",
    )


def with_lines(chunks_df: DataFrame) -> DataFrame:
    """Add ``header`` (the payload's column names) and ``lines`` (its non-blank data lines).

    Both are null for a notice, defined as a payload that does not contain ``latitude`` (case-insensitive).
    """
    payload = col("payload")
    lines = when(
        payload.contains('"'), regexp_extract_all(payload, lit(_LINE_PATTERN), 0)
    )
    non_blank_lines = F.filter(
        lines.otherwise(split(payload, "\n")),
        lambda line: btrim(line, lit(" \t\r")) != "",
    )
    # Use a generator instead of a projection so that downstream filters don't split the payload again.
    return (
        chunks_df.withColumn(
            "_filled",
            explode_outer(array(when(payload.rlike("(?i)latitude"), non_blank_lines))),
        )
        .withColumns(
            {
                "header": _cells(get("_filled", 0)),
                "lines": F.slice("_filled", 2, array_size("_filled")),
            }
        )
        .drop("_filled")
    )


def parse(chunks_df: DataFrame, keep_extra_fields: bool = False) -> DataFrame:
    """Add the parsed ``content`` for :func:`records_in`, a ``has_records`` flag and any rejection ``reason``.

    ``content`` holds complete lines, so ``keep_extra_fields`` does not affect the result.
    """
    has_records = array_size("lines") > 0
    reason = (
        when(
            arrays_overlap("header", lit(list(DETECTIONS.columns))) | has_records, None
        )
        .when(coalesce(trim("payload"), lit("")) == "", "no body")
        .otherwise("notice")
    )
    parsed_cols = {
        "content": struct("header", "lines"),
        "has_records": has_records,
        "reason": reason,
    }
    return with_lines(chunks_df).withColumns(parsed_cols).drop("header", "lines")


def records_in(parsed_df: DataFrame, keep_extra_fields: bool = False) -> DataFrame:
    """Return one row per data line with the feed columns, ``sensor_source`` and ``fetched_at``.

    Numeric key columns are cast here so that ``48.100000`` and ``48.1`` compare equal.
    With ``keep_extra_fields``, rows also include ``response_id``, a per-response ``record_no`` and ``extra_fields``.
    """
    index_exprs = [
        f"int(array_position(header, '{name}')) - 1 AS _at_{name}"
        for name in DETECTIONS.columns
    ]
    select_exprs = [
        f"nullif(get(cells, _at_{name}), '') AS {name}" for name in DETECTIONS.columns
    ]
    select_exprs += ["sensor_source", "fetched_at"]
    if keep_extra_fields:
        extra_values = "transform(_extra, name -> get(cells, int(array_position(header, name)) - 1))"
        extra_fields = f"map_from_arrays(_extra, transform({extra_values}, cell -> if(cell = '', NULL, cell)))"
        select_exprs += [
            f"{RESPONSE_ID} AS response_id",
            "place + 1 AS record_no",
            f"{extra_fields} AS extra_fields",
        ]
    coordinate_casts = {name: to_number(name) for name in ("latitude", "longitude")}
    return (
        parsed_df.select("*", "content.*")
        .selectExpr("*", *index_exprs)
        .withColumn("_extra", array_except("header", lit([*DETECTIONS.columns, ""])))
        .select("*", posexplode("lines").alias("place", "line"))
        .withColumn("cells", _cells(col("line")))
        .selectExpr(*select_exprs)
        .withColumns(
            coordinate_casts | {"acq_time": col("acq_time").try_cast("bigint")}
        )
    )


def parse_records(chunks_df: DataFrame) -> DataFrame:
    """Parse raw chunks and extract their records with :func:`records_in`."""
    return records_in(parse(chunks_df))


def find_unparseable(chunks_df: DataFrame) -> DataFrame:
    """Return chunks that are empty or contain a notice instead of CSV, with the rejection ``reason``."""
    return (
        parse(chunks_df)
        .filter("reason IS NOT NULL")
        .select(*chunks_df.columns, "reason")
    )


def _cells(line: Column) -> Column:
    line = rtrim(line, lit("\r"))
    raw_cells = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, r'\A"((?:[^"]++|"")*+)"', "$1")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )
