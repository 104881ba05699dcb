"""Parser for the incident feed: JSON pages whose ``data`` array contains one object per report.

Spark's JSON parser ignores content after the first document, does not expose element types, and
normalizes values read as strings (48.10 becomes 48.1). This module works around all three limitations.
"""

from __future__ import annotations

import operator
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    explode_outer,
    from_json,
    get,
    json_object_keys,
    lit,
    map_from_arrays,
    map_keys,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    to_json,
    transform,
    trim,
    when,
    zip_with,
)

from emberlake.functions.arrays import bind_once, prefix_scan
from emberlake.sources.schemas import EVENTS

RESPONSE_ID = "page_id"

# Element schemas: feed columns only, all fields, or a presence check with no fields.
FEED_SCHEMA = f"struct<{EVENTS.schema}>"
MAP_SCHEMA = "map<string, string>"
EMPTY_SCHEMA = "struct<>"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Random key for the parsing envelope, so that it cannot collide with a payload field.
_SENTINEL = f"seal_{uuid.uuid4().hex}"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Match object members with numeric values that Spark would normalize, skipping string literals.
_LOSSY_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0)(?=[\s,}])"
)
_LOSSY_MEMBER_PATTERN = rf":\s*+{_LOSSY_NUMBER_PATTERN}"
_NEXT_LOSSY_MEMBER_PATTERN = rf'\G((?:[^":]++|{_STRING_PATTERN}|(?!{_LOSSY_MEMBER_PATTERN}):)*+:\s*+)({_LOSSY_NUMBER_PATTERN})'

# The data array accounts for one match, so reports can contain nested values only if a page has more.
_NESTED_MEMBER_PATTERN = r":\s*+[\[{]"
_BRACKET_OR_TEXT_PATTERN = rf'[\[\]{{}}]|(?:[^\[\]{{}}"]++|{_STRING_PATTERN})++'
_REPORT_NESTING_DEPTH = 3


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one page per file, using the file modification time as ``fetched_at``."""
    return spark.read.text(folder, wholetext=True).selectExpr(
        "_metadata.file_path",
        "_metadata.file_modification_time AS fetched_at",
        "value AS payload",
    )


def with_elements(
    pages_df: DataFrame, element_schema: str, as_written: bool = False
) -> DataFrame:
    """Add ``elements``: the page's parsed ``data`` array, with non-object elements set to null.

    The column is null unless the payload is a single well-formed JSON object with a ``data`` array.
    With ``as_written``, non-string values keep their exact source text.
    """

    def parse_elements(document: Column) -> Column:
        return coalesce(
            _parse_data_array(document, element_schema),
            _parse_mixed_array(document, element_schema),
        )

    payload = col("payload")
    document = (
        _with_quoted_numbers(_with_quoted_nesting(payload)) if as_written else payload
    )
    # Use a generator instead of a projection so that downstream filters don't parse the page again.
    return pages_df.withColumn(
        "elements", explode_outer(transform(array(document), parse_elements))
    )


def parse(pages_df: DataFrame, keep_extra_fields: bool = False) -> DataFrame:
    """Add the parsed ``content`` for :func:`records_in`, a ``has_records`` flag and any rejection ``reason``."""
    reason = (
        when(col("content").isNotNull(), None)
        .when(coalesce(trim("payload"), lit("")) == "", "no body")
        .when(json_object_keys("payload").isNull(), "no JSON object")
        .otherwise("no readable data array")
    )
    parsed_df = with_elements(
        pages_df, MAP_SCHEMA if keep_extra_fields else FEED_SCHEMA, as_written=True
    )
    has_records = exists("content", lambda element: element.isNotNull())
    return parsed_df.withColumnRenamed("elements", "content").withColumns(
        {"has_records": has_records, "reason": reason}
    )


def records_in(parsed_df: DataFrame, keep_extra_fields: bool = False) -> DataFrame:
    """Return one row per report with the feed columns as strings, plus ``fetched_at``.

    With ``keep_extra_fields``, rows also include ``response_id``, a per-response ``record_no`` and ``extra_fields``.
    """
    exploded_df = parsed_df.select(
        "*", posexplode(array_compact("content")).alias("place", "record")
    )
    select_exprs = [
        *(f"record['{name}'] AS {name}" for name in EVENTS.columns),
        "fetched_at",
    ]
    if not keep_extra_fields:
        return exploded_df.selectExpr(*select_exprs)
    extra_names = array_except(map_keys("record"), lit(list(EVENTS.columns)))
    extra_fields = map_from_arrays(
        extra_names, transform(extra_names, lambda name: col("record")[name])
    )
    lineage_exprs = [f"{RESPONSE_ID} AS response_id", "place + 1 AS record_no"]
    return exploded_df.withColumn("extra_fields", extra_fields).selectExpr(
        *select_exprs, *lineage_exprs, "extra_fields"
    )


def records(pages_df: DataFrame) -> DataFrame:
    """Parse raw pages and extract their records with :func:`records_in`."""
    return records_in(parse(pages_df))


def unreadable(pages_df: DataFrame) -> DataFrame:
    """Return pages without a parseable ``data`` array, with all input columns and the rejection ``reason``."""
    return (
        parse(pages_df).filter("reason IS NOT NULL").select(*pages_df.columns, "reason")
    )


def _parse_data_array(document: Column, element_schema: str) -> Column:
    """Parse the ``data`` array if the document is exactly one JSON object and all elements match the schema.

    The document is wrapped in an envelope array and followed by a sentinel. The sentinel parses as
    the second element only if the document is balanced and has no trailing content.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), document, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = f"{_SENTINEL} array<struct<data: array<{element_schema}>, {_SENTINEL}: boolean>>, unread string"
    parsed_envelope = from_json(
        envelope, schema, {**_STRICT_JSON, "columnNameOfCorruptRecord": "unread"}
    )

    def extract_if_valid(result: Column) -> Column:
        return when(
            get(result[_SENTINEL], 1)[_SENTINEL] & result["unread"].isNull(),
            result[_SENTINEL][0]["data"],
        )

    return bind_once(parsed_envelope, extract_if_valid)


def _parse_mixed_array(document: Column, element_schema: str) -> Column:
    """Parse elements individually, identifying objects from a copy in which brace-leading strings are prefixed."""
    tagged_elements = _parse_data_array(
        regexp_replace(document, r'"(?=\{|\\u007[bB])', '"_'), "string"
    )

    def parse_element(element: Column, tagged_element: Column) -> Column:
        return when(
            tagged_element.startswith("{"),
            from_json(element, element_schema, _STRICT_JSON),
        )

    return zip_with(
        _parse_data_array(document, "string"), tagged_elements, parse_element
    )


def _with_quoted_numbers(document: Column) -> Column:
    def quote_numbers(text: Column) -> Column:
        return when(
            text.rlike(_LOSSY_MEMBER_PATTERN),
            regexp_replace(text, _NEXT_LOSSY_MEMBER_PATTERN, '$1"$2"'),
        ).otherwise(text)

    return bind_once(document, quote_numbers)


def _with_quoted_nesting(payload: Column) -> Column:
    """Quote objects and arrays nested in reports to preserve their source text. Malformed pages are unchanged."""

    def quote_nested_values(tokens: Column) -> Column:
        def quote_token(token: Column, depth_after: Column) -> Column:
            escaped = regexp_replace(to_json(array(token)), r'\A\["|"\]\z', "")
            return (
                when(
                    token.isin("[", "{") & (depth_after == _REPORT_NESTING_DEPTH + 1),
                    concat(lit('"'), token),
                )
                .when(
                    token.isin("]", "}") & (depth_after == _REPORT_NESTING_DEPTH),
                    concat(token, lit('"')),
                )
                .when(depth_after > _REPORT_NESTING_DEPTH, escaped)
                .otherwise(token)
            )

        depth_deltas = transform(
            tokens,
            lambda token: token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int"),
        )
        return array_join(
            zip_with(tokens, prefix_scan(depth_deltas, operator.add), quote_token), ""
        )

    may_have_nesting = regexp_count(payload, lit(_NESTED_MEMBER_PATTERN)) > 1
    quoted_payload = bind_once(
        regexp_extract_all(payload, lit(_BRACKET_OR_TEXT_PATTERN), 0),
        quote_nested_values,
    )
    return when(
        may_have_nesting & _parse_data_array(payload, "string").isNotNull(),
        quoted_payload,
    ).otherwise(payload)
