"""Bronze layer: unmodified feed data in append-only tables partitioned by ingest date."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import UTC, datetime
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, struct, to_json, when

from emberlake.functions.dates import utc_date
from emberlake.runtime import run_concurrently, create_small_dataframe
from emberlake.sources import detection_chunks, event_pages
from emberlake.sources.lake import Lake, SchemaMismatch, Table
from emberlake.sources.schemas import DETECTIONS, EVENTS, INPUT_SCHEMAS, Feed

log = logging.getLogger(__name__)

# Reader module for each feed. Each provides ``read_files``, ``parse`` and ``records_in``.
FORMATS = {EVENTS: event_pages, DETECTIONS: detection_chunks}


def table(lake: Lake, feed: Feed) -> Table:
    """Return the feed's bronze table."""
    return lake.table("bronze", feed.name)


def rejected_table(lake: Lake, feed: Feed) -> Table:
    """Return the feed's quarantine table for responses that could not be parsed into records."""
    return lake.table("rejected", feed.name)


def read(lake: Lake, feed: Feed) -> DataFrame:
    """Read the feed's bronze table, or return an empty DataFrame if it doesn't exist yet."""
    source = table(lake, feed)
    return (
        source.read()
        if source.exists()
        else create_small_dataframe(lake.spark, [], INPUT_SCHEMAS[feed.bronze_input])
    )


def as_of(rows: DataFrame, timestamp: datetime) -> DataFrame:
    """Filter to bronze rows ingested at or before ``timestamp``, pruning later partitions."""
    cutoff_date = timestamp.astimezone(UTC).date()
    return rows.filter(
        (col("ingest_date") <= cutoff_date) & (col("_ingested_at") <= timestamp)
    )


def add_lineage_columns(records: DataFrame, source: str) -> DataFrame:
    """Replace ``fetched_at`` with lineage columns: source name, ingestion timestamp and UTC ingest date."""
    lineage = {
        "_source": lit(source),
        "_ingested_at": col("fetched_at"),
        "ingest_date": utc_date("fetched_at"),
    }
    return records.withColumns(lineage).drop("fetched_at")


def append(target: Table, rows: DataFrame, token: str | None = None) -> bool:
    """Atomically append rows that have lineage columns. Return ``False`` without committing if there are none."""
    if rows.isEmpty():
        return False
    target.append(rows, partition_by=["ingest_date"], token=token)
    return True


def land(
    target: Table,
    feed: Feed,
    responses: DataFrame,
    token: str | None = None,
    keep_extra_fields: bool = False,
) -> None:
    """Parse raw responses, append their records to a bronze table, and quarantine malformed responses.

    Each payload is parsed once for both outputs. Rejected responses keep their full payload, a
    ``reason``, and their other columns as ``origin``. With ``keep_extra_fields``, each record also
    gets its ``response_id``, its ``record_no`` in that response, and a map of fields outside the feed schema.
    """
    reader = FORMATS[feed]
    quarantine = rejected_table(target.lake, feed)
    is_rejected = col("reason").isNotNull()
    parsed = reader.parse(responses, keep_extra_fields).withColumn(
        "payload", when(is_rejected, col("payload"))
    )

    def write_records() -> None:
        rows = add_lineage_columns(
            reader.records_in(parsed, keep_extra_fields), feed.source
        )
        target.append(rows, partition_by=["ingest_date"], token=token)

    def write_rejected() -> None:
        origin = to_json(
            struct(*responses.drop("fetched_at", "payload").columns)
        ).alias("origin")
        quarantine.append(
            parsed.filter(is_rejected).select(
                origin, "fetched_at", "reason", "payload"
            ),
            token=token,
        )
        log.warning(
            "%d responses could not be read; see %s",
            quarantine.history()[-1].n_rows,
            quarantine.path,
        )

    parsed.persist()
    try:
        should_write = parsed.agg(bool_or("has_records"), bool_or(is_rejected)).first()
        run_concurrently(
            target.lake.spark, compress([write_records, write_rejected], should_write)
        )
    finally:
        parsed.unpersist()


def append_batches(
    target: Table, batches: Iterable[DataFrame], source: str
) -> DataFrame:
    """Add lineage columns to each batch, append it to a bronze table, and return a per-batch report.

    The ``outcome`` is ``appended``, ``empty``, or ``refused`` if the column names or types don't
    match the table schema. A schema mismatch doesn't block later batches.
    """
    report = []
    for batch_no, batch in enumerate(batches, start=1):
        bronze_rows = add_lineage_columns(
            batch.withColumn("fetched_at", lit(datetime.now(UTC))), source
        )
        try:
            outcome = "appended" if append(target, bronze_rows) else "empty"
        except SchemaMismatch as exc:
            log.warning("batch %d refused: %s", batch_no, exc)
            outcome = "refused"
        n_stored = target.read().count() if target.exists() else 0
        report.append(
            (batch_no, outcome, batch.count(), n_stored, len(target.history()))
        )
    schema = "batch_no int, outcome string, n_offered bigint, rows_after bigint, commits_after bigint"
    return create_small_dataframe(target.lake.spark, report, schema)
