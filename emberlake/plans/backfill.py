"""Plan backfills from the fire archive, find missing chunks, and serve requests from ingested data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    date_add,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from emberlake.functions.dates import utc_date
from emberlake.functions.numbers import total
from emberlake.operators.box_totals import daily_totals_in_boxes
from emberlake.operators.joins import union_by_name
from emberlake.runtime import checkpoint
from emberlake.settings import DEFAULTS, Settings
from emberlake.sources.detection_chunks import with_lines
from emberlake.sources.schemas import DETECTIONS
from emberlake.workspace import Workspace


def plan_chunks(requests: DataFrame) -> DataFrame:
    """Split each request's date range into chunks of ``chunk_days``. Only the last may be shorter.

    Requests with no start date, or with a duration or chunk size below 1, produce no chunks.
    """
    valid_df = requests.filter(
        "start_date IS NOT NULL AND total_days > 0 AND chunk_days > 0"
    )
    offsets = posexplode(sequence(lit(0), col("total_days") - 1, col("chunk_days")))
    n_days = least("chunk_days", col("total_days") - col("offset"))
    return valid_df.select("*", offsets.alias("chunk_no", "offset")).select(
        "request_id",
        "chunk_no",
        "sensor_source",
        date_add("start_date", "offset").alias("chunk_start"),
        date_add("start_date", col("offset") + n_days - 1).alias("chunk_end"),
        n_days.alias("n_days"),
    )


def with_progress(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Add response statistics and a ``status`` to each planned chunk.

    The status is ``missing`` with no responses, ``empty`` if they contain no records, otherwise ``landed``.
    """
    response_stats = (
        with_lines(responses)
        .groupBy("request_id", "chunk_start")
        .agg(
            count("*").alias("n_responses"),
            total(array_size("lines")).alias("n_records"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    status = (
        when(col("n_responses") == 0, "missing")
        .when(col("n_records") == 0, "empty")
        .otherwise("landed")
    )
    return (
        plan.join(response_stats, ["request_id", "chunk_start"], "left")
        .fillna(0, subset=["n_responses", "n_records"])
        .withColumn("status", status)
    )


def backfill_chunk_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each backfill request into the date chunks that the fire archive accepts."""
    return plan_chunks(Workspace(spark, data_dir, settings).read("backfill_requests"))


def backfill_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile planned chunks with the responses received.

    Missing chunks are written to ``backfill/missing_chunks`` so that the backfill can be resumed.
    """
    work = Workspace(spark, data_dir, settings)
    plan = plan_chunks(work.read("backfill_requests"))
    progress_df = checkpoint(with_progress(plan, work.responses(DETECTIONS)))
    missing_df = progress_df.filter(col("status") == "missing").select(*plan.columns)
    work.lake.table("backfill", "missing_chunks").replace(missing_df)
    return progress_df.drop("chunk_no", "sensor_source", "chunk_end")


def detections_per_request(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the cleaned detections that match each request's sensor, bounding box and date range.

    Every request gets a row. Requests with missing fields or reversed bounds match no detections.
    """
    work = Workspace(spark, data_dir, settings)
    requests = work.read("backfill_requests")
    detections = work.clean(DETECTIONS).withColumn("day", utc_date("acq_datetime"))
    daily_df = daily_totals_in_boxes(
        requests, detections, "request_id", "frp", on=["sensor_source"]
    )
    return (
        union_by_name([daily_df, requests.select("request_id")])
        .groupBy("request_id")
        .agg(
            total("n_points").alias("n_detections"),
            count("day").alias("n_active_days"),
            total("value_sum").alias("total_frp"),
            F.max("value_max").alias("max_frp"),
        )
    )
