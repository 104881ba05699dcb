"""Incrementally update the bronze, silver and gold layers from streams.

Each micro-batch follows the same code path as a scheduled load, so it always lands in bronze. A
batch job can take over at any time, and a rebuild loses no streamed data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from emberlake.functions.dates import utc_date
from emberlake.layers import bronze, gold, silver
from emberlake.operators.joins import union_by_name
from emberlake.runtime import run_concurrently
from emberlake.settings import DEFAULTS, Settings
from emberlake.sources.schemas import DETECTIONS, EVENTS, FEEDS, Feed
from emberlake.streaming.core import StreamConfig, StreamedTable
from emberlake.workspace import Workspace


def follow_into_bronze(
    feed: Feed, work: Workspace, channel: StreamConfig
) -> StreamingQuery:
    """Stream a feed's raw responses into bronze with exactly-once semantics."""
    responses = channel.read(work.spark, feed.responses_input)
    return channel.for_each_batch(responses, partial(work.land, feed))


def follow_into_silver(
    feed: Feed, work: Workspace, channel: StreamConfig
) -> StreamingQuery:
    """Stream raw responses into bronze and upsert into silver. Fetch time, not arrival order, resolves conflicts."""

    def process_batch(responses: DataFrame, token: str) -> None:
        work.land(feed, responses, token)
        _merge_batch(work, feed)

    return channel.for_each_batch(
        channel.read(work.spark, feed.responses_input), process_batch
    )


def stream_into_marts(
    marts: Sequence[gold.Mart], work: Workspace, channel: StreamConfig
) -> StreamingQuery:
    """Append incoming rows to bronze, merge them into silver, and apply the changes to the marts.

    All source feeds run through one query, so each table has a single writer and an idle feed
    doesn't block the other.
    """
    feeds = [feed for feed in FEEDS if any(feed in mart.feeds for mart in marts)]
    stream = union_by_name(
        channel.read(work.spark, f.bronze_input).select(struct("*").alias(f.name))
        for f in feeds
    )

    def ingest_feed(feed: Feed, batch: DataFrame, token: str) -> None:
        feed_rows = batch.filter(col(feed.name).isNotNull()).select(f"{feed.name}.*")
        bronze.append(
            work.landing_table(feed),
            feed_rows.withColumn("ingest_date", utc_date("_ingested_at")),
            token,
        )
        _merge_batch(work, feed)

    def process_batch(batch: DataFrame, token: str) -> None:
        run_concurrently(
            work.spark, [partial(ingest_feed, feed, batch, token) for feed in feeds]
        )
        run_concurrently(
            work.spark, [partial(mart.refresh, work.lake) for mart in marts]
        )

    return channel.for_each_batch(stream, process_batch)


LANDED_PAGES = StreamedTable(
    "landed_pages",
    (EVENTS.responses_input,),
    partial(follow_into_bronze, EVENTS),
    lambda work: bronze.read(work.lake, EVENTS),
)
CLEAN_CHUNKS = StreamedTable(
    "clean_chunks",
    (DETECTIONS.responses_input,),
    partial(follow_into_silver, DETECTIONS),
    lambda work: silver.select_published_columns(
        work.stored(DETECTIONS).read(), DETECTIONS, "acq_time"
    ),
)
WEEKLY_MART = StreamedTable(
    "weekly_mart",
    (EVENTS.bronze_input,),
    lambda work, channel: stream_into_marts([work.marts.weekly], work, channel),
    lambda work: work.marts.weekly.read(work.lake),
)
CORROBORATION_MART = StreamedTable(
    "corroboration_mart",
    (EVENTS.bronze_input, DETECTIONS.bronze_input),
    lambda work, channel: stream_into_marts([work.marts.corroboration], work, channel),
    lambda work: work.marts.corroboration.read(work.lake),
)


def stream_ingest_event_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream all JSON pages into an isolated bronze table and return it."""
    return LANDED_PAGES.catch_up(Workspace(spark, data_dir, settings))


def stream_chunks_to_silver(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream all CSV chunks into a cleaned, region-tagged detection table and return it."""
    return CLEAN_CHUNKS.catch_up(Workspace(spark, data_dir, settings))


def stream_weekly_mart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream all events into the weekly mart, retracting superseded versions, and return it."""
    return WEEKLY_MART.catch_up(Workspace(spark, data_dir, settings))


def stream_corroboration_mart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream both feeds into the corroboration mart and return it."""
    return CORROBORATION_MART.catch_up(Workspace(spark, data_dir, settings))


def _merge_batch(work: Workspace, feed: Feed) -> None:
    """Merge new bronze rows into silver in one commit. Create empty tables if the feed has no data yet."""
    bronze_table = bronze.table(work.lake, feed)
    if not bronze_table.exists():
        bronze_table.append(bronze.read(work.lake, feed), partition_by=["ingest_date"])
    work.refresh_silver(feed, by_load=False)
