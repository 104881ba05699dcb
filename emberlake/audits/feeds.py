"""Audit raw responses for incomplete downloads and schema drift before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    array_union,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    map_keys,
    posexplode,
    sort_array,
    struct,
    when,
)

from emberlake.functions.numbers import total
from emberlake.operators.joins import join_lookup, union_with_label
from emberlake.runtime import checkpoint
from emberlake.settings import DEFAULTS, Settings
from emberlake.sources.detection_chunks import with_lines
from emberlake.sources.event_pages import MAP_SCHEMA, EMPTY_SCHEMA, with_elements
from emberlake.sources.schemas import DETECTIONS, EVENTS, Feed
from emberlake.workspace import Workspace


def audit_fetches(pages: DataFrame) -> DataFrame:
    """Audit each paginated download from page 1 to its first partial or missing page.

    A partial page marks the download as complete; a missing page is the resume point. If a page
    has several valid responses, the latest is used. To avoid a sort, each page also emits the next
    page number, so a gap appears as an expected page with no response.
    """
    responses = with_elements(pages, EMPTY_SCHEMA).withColumn(
        "size", array_size("elements")
    )
    is_valid = col("size").isNotNull()
    page_number = col("page_no").cast("bigint")
    is_response = col("role") == 0
    expected_pages = checkpoint(
        responses.select(
            "*",
            posexplode(array(page_number, page_number + 1, lit(1))).alias(
                "role", "slot"
            ),
        )
        .groupBy("fetch_id", "slot")
        .agg(
            F.max(
                when(is_response & is_valid, struct("page_id", "size", "page_limit"))
            ).alias("page"),
            count_if(is_response).alias("n_responses"),
            count_if(is_response & ~is_valid).alias("n_unusable"),
        )
    )
    is_missing = col("page").isNull()
    is_partial = col("page.size") < greatest("page.page_limit", lit(1))
    end_pages = (
        expected_pages.filter((col("slot") >= 1) & (is_missing | is_partial))
        .groupBy("fetch_id")
        .agg(F.min("slot").alias("end"))
    )
    in_range_page_size = when(col("slot").between(1, col("end")), col("page.size"))
    resume_page = F.max(
        when((col("slot") == col("end")) & is_missing, col("slot").cast("int"))
    )
    return (
        join_lookup(expected_pages, end_pages, ["fetch_id"])
        .groupBy("fetch_id")
        .agg(
            resume_page.isNull().alias("complete"),
            resume_page.alias("resume_page"),
            count(in_range_page_size).alias("n_pages"),
            total(in_range_page_size).alias("n_records"),
            F.sum("n_responses").alias("n_responses"),
            F.sum("n_unusable").alias("n_unusable"),
        )
    )


def field_coverage(pages: DataFrame, chunks: DataFrame) -> DataFrame:
    """Count the records containing each field, per feed and load, and assign a ``status``.

    The status is ``unexpected`` for a field outside the bronze schema, otherwise ``complete``,
    ``partial`` or ``absent``. A field with an explicit null value counts as present.
    """
    event_records = (
        with_elements(pages, MAP_SCHEMA)
        .select("fetched_at", explode("elements").alias("record"))
        .dropna()
    )
    nonempty_chunks = with_lines(chunks).filter(array_size("lines") > 0)
    fields_by_feed = {
        EVENTS: event_records.select(
            "fetched_at", map_keys("record").alias("fields"), lit(1).alias("n")
        ),
        DETECTIONS: nonempty_chunks.select(
            "fetched_at", col("header").alias("fields"), array_size("lines").alias("n")
        ),
    }
    return union_with_label(
        "feed",
        {
            feed.name: _coverage(feed, records)
            for feed, records in fields_by_feed.items()
        },
    )


def event_fetch_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that each paginated download reached its last page, and find the page to resume from."""
    return audit_fetches(Workspace(spark, data_dir, settings).responses(EVENTS))


def feed_schema_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect added or missing fields in each load of the raw feeds."""
    workspace = Workspace(spark, data_dir, settings)
    return field_coverage(workspace.responses(EVENTS), workspace.responses(DETECTIONS))


def _coverage(feed: Feed, records: DataFrame) -> DataFrame:
    """Compute one feed's field coverage. Distinct schemas are few, so aggregate by schema before exploding."""
    schema_counts = records.groupBy(
        "fetched_at", sort_array("fields").alias("fields")
    ).agg(F.sum("n").alias("n"))
    present_count = when(array_contains("fields", col("field_name")), col("n"))
    field_counts = (
        schema_counts.withColumn(
            "field_name", explode(array_union("fields", lit(list(feed.columns))))
        )
        .groupBy("fetched_at", "field_name")
        .agg(F.sum("n").alias("n_checked"), total(present_count).alias("n_carrying"))
        .withColumn(
            "n_records", F.max("n_checked").over(Window.partitionBy("fetched_at"))
        )
    )
    status = (
        when(~col("field_name").isin(*feed.columns), "unexpected")
        .when(col("n_carrying") == col("n_records"), "complete")
        .when(col("n_carrying") == 0, "absent")
        .otherwise("partial")
    )
    return field_counts.select(
        "fetched_at", "field_name", "n_records", "n_carrying", status.alias("status")
    )
