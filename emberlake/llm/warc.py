"""Read and write web archives (WARC) with payload deduplication.

The first capture of a payload is a ``response`` record. Later captures are ``revisit`` records, which
contain only headers and reference that response. Records are passed as DataFrames with the columns
of :data:`RECORD_SCHEMA`. Deduplication shuffles only headers by digest, so even a payload shared by
a third of all pages only creates a skewed key of narrow rows, which is partially aggregated before
the shuffle and split in joins.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    conv,
    count,
    first,
    format_string,
    isnull,
    length,
    lit,
    lpad,
    md5,
    regexp_extract_all,
    regexp_replace,
    sha1,
    struct,
    transform,
    translate,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from emberlake.functions.names import named
from emberlake.llm.files import locate, resolve_new_folder, whole_file
from emberlake.llm.texts import BLOCK_BYTES, iter_blocks
from emberlake.llm.warc_format import (
    normalize_digest,
    build_gzip_member,
    parse_records,
    sha1_base32,
    split_http,
)
from emberlake.runtime import broadcast_if_small, scratch_table

# A revisit has an empty payload and null payload_bytes; its digest is that of the referenced payload.
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.timestamp("us", "UTC"),
        "content_type": pa.string(),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_id": pa.string(),
        "refers_to_url": pa.string(),
        "refers_to_date": pa.timestamp("us", "UTC"),
    }
)

# Maps column names to WARC header fields. Page-ID is an extension that other readers ignore.
_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "Page-ID",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_DATES = ("date", "refers_to_date")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: %s\r\nContent-Length: %d\r\n\r\n"
_UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)


def build_response_records(
    pages: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    date_column: str | None = None,
    media_type: str = "text/html; charset=utf-8",
) -> DataFrame:
    """Build one response record per page, with its full UTF-8 text or raw bytes as the payload.

    A null payload defaults to empty, a null URL to ``about:blank`` and a missing date to the Unix
    epoch; a null page id stays null. The record id is derived from these four values, so reruns are
    deterministic and duplicate rows produce identical records. Other columns are ignored.
    """
    payload = coalesce(named(payload_column).cast("binary"), lit(b""))
    date = named(date_column).cast("timestamp") if date_column else lit(None)
    captures = pages.select(
        named(id_column).cast("bigint").alias("page_id"),
        coalesce(named(url_column), lit("about:blank")).alias("url"),
        coalesce(date, lit(_UNKNOWN_DATE)).alias("date"),
        payload.alias("payload"),
        length(payload).cast("bigint").alias("payload_bytes"),
        payload_digest(payload).alias("payload_digest"),
    )
    capture_key = format_string(
        "%s %s %s %s", "page_id", "url", unix_micros("date"), "payload_digest"
    )
    derived_columns = {
        "record_id": _record_id(capture_key),
        "record_type": lit("response"),
        "content_type": lit("application/http; msgtype=response"),
        "http_headers": format_string(
            _HTTP_HEADERS, lit(media_type), "payload_bytes"
        ).cast("binary"),
    }
    return captures.withColumns(derived_columns).to(from_arrow_schema(RECORD_SCHEMA))


def payload_digest(payload: Column) -> Column:
    """Compute the SHA-1 of a binary value in uppercase base32, converting each ten hex digits to eight."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def deduplicate_payloads(records: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Convert responses with duplicate payloads into revisits of the first response with that payload.

    The first response is chosen by ascending page id (nulls last), date and record id. Duplicates
    of that record itself remain responses, as do responses with payloads smaller than
    ``min_payload_bytes``. Each new revisit gets a new record id. Existing revisits are updated to
    reference the first response, or left unchanged if no response has their payload. Empty input
    returns no records.
    """
    records = records.select(*RECORD_SCHEMA.names)
    headers = _with_original(scratch_table(records.drop("payload")))
    is_response = col("record_type") == "response"
    original = col("original")
    is_duplicate = (col("record_id") != original["record_id"]) & (
        col("payload_bytes") >= min_payload_bytes
    )
    duplicate_keys = headers.where(is_response & is_duplicate).select(
        "record_id", "payload_digest"
    )
    responses = records.where(is_response).join(
        broadcast_if_small(duplicate_keys), duplicate_keys.columns, "left_anti"
    )
    revisit_columns = {
        "record_id": when(is_response, _record_id(col("record_id"))).otherwise(
            col("record_id")
        ),
        "record_type": lit("revisit"),
        "payload": lit(b""),
        "payload_bytes": lit(None).cast("bigint"),
        "refers_to_id": coalesce(original["record_id"], "refers_to_id"),
        "refers_to_url": coalesce(original["url"], "refers_to_url"),
        "refers_to_date": coalesce(original["date"], "refers_to_date"),
    }
    revisits = headers.where(~is_response | is_duplicate).withColumns(revisit_columns)
    return responses.select(*RECORD_SCHEMA.names).union(
        revisits.select(*RECORD_SCHEMA.names)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the headers of all records, joining each revisit to the response that stores its payload.

    The response is chosen as in :func:`deduplicate_payloads` and added as the struct ``original``,
    with ``page_id``, ``date``, ``record_id``, ``url`` and ``payload_bytes``. The revisit inherits its
    ``payload_bytes``. ``original`` is null for responses and for revisits with no matching response.
    """
    headers = _with_original(
        scratch_table(records.select(*RECORD_SCHEMA.names).drop("payload"))
    )
    with_sizes = headers.withColumn(
        "payload_bytes", coalesce("payload_bytes", "original.payload_bytes")
    )
    return with_sizes.withColumn(
        "original", when(col("record_type") == "revisit", col("original"))
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Return all records, filling each revisit's ``payload`` from its response, or with null if unmatched."""
    records = records.select(*RECORD_SCHEMA.names)
    is_revisit = col("record_type") == "revisit"
    revisits = scratch_table(records.where(is_revisit).drop("payload"))
    responses = records.where(~is_revisit)
    revisit_digests = broadcast_if_small(revisits.select("payload_digest").distinct())
    referenced_responses = responses.join(revisit_digests, "payload_digest", "semi")
    payloads = broadcast_if_small(
        referenced_responses.groupBy("payload_digest").agg(
            first("payload").alias("payload")
        )
    )
    restored = revisits.join(payloads, "payload_digest", "left").withColumn(
        "payload_bytes", length("payload")
    )
    return responses.unionByName(restored)


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``.warc.gz`` files to a new ``folder`` and return a manifest of ``file``, ``n_records`` and ``n_bytes``.

    Each task streams its records to one file, which begins with a warcinfo record. The manifest is
    stored in the ``_manifest`` subfolder, whose ``_SUCCESS`` file marks the archives as complete.
    """
    spark = records.sparkSession
    folder = resolve_new_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for block in iter_blocks(batch["payload"])
            for row in batch[block].to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():08d}.warc.gz"
        with whole_file(folder, file_name) as stream:
            n_records, n_bytes = 0, stream.write(
                _build_warcinfo_record(folder, file_name, first_row["date"])
            )
            for row in chain([first_row], rows):
                n_records, n_bytes = n_records + 1, n_bytes + stream.write(
                    _serialize_record(row)
                )
        yield pa.record_batch(
            {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )

    filled = records.select(*RECORD_SCHEMA.names).withColumn(
        "payload", coalesce("payload", lit(b""))
    )
    filled.mapInArrow(
        write_partition, "file string, n_records bigint, n_bytes bigint"
    ).write.parquet(f"{folder}/_manifest")
    return spark.read.parquet(f"{folder}/_manifest/*.parquet")


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records from all ``.warc`` and ``.warc.gz`` files at ``path``.

    Files are streamed, so they can be of any size. A response's digest and size are computed from
    the stored payload. If ``with_payloads`` is false, payloads are then replaced with null. Other
    record types are skipped. A corrupt file fails the job with an error that names the file.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            for row in _rows_of(uri):
                n_bytes += 1000 + len(row["http_headers"]) + len(row["payload"])
                rows.append(row if with_payloads else row | {"payload": None})
                if n_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(str(path))
    )
    return files.select("path").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _with_original(headers: DataFrame) -> DataFrame:
    """Add the first response with the same digest as ``original``, for digests that occur more than once."""
    candidate = struct("page_id", "date", "record_id", "url", "payload_bytes").alias(
        "candidate"
    )
    first_response = F.min(
        when(col("record_type") == "response", struct(isnull("page_id"), candidate))
    )
    by_digest = headers.groupBy("payload_digest").agg(
        first_response["candidate"].alias("original"), count("*").alias("n")
    )
    return headers.join(
        broadcast_if_small(by_digest.where("n > 1").drop("n")), "payload_digest", "left"
    )


def _record_id(name: Column) -> Column:
    """Build a name-based UUID (version 3) formatted for WARC headers."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_warc_date(timestamp: datetime | None) -> str | None:
    return timestamp and timestamp.astimezone(UTC).isoformat().replace("+00:00", "Z")


def _build_warcinfo_record(folder: str, file_name: str, date: datetime | None) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid3(uuid.NAMESPACE_URL, f'{folder}/{file_name}').urn}>",
        "WARC-Date": _format_warc_date(date or _UNKNOWN_DATE),
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return build_gzip_member(
        fields, b"software: emberlake\r\nformat: WARC File Format 1.1\r\n"
    )


def _serialize_record(row: dict) -> bytes:
    digest = row["payload_digest"]
    values = row | {name: _format_warc_date(row[name]) for name in _DATES}
    values["payload_digest"] = (
        digest if digest is None or ":" in digest else f"sha1:{digest}"
    )
    fields = {field: values[column] for column, field in _FIELDS.items()}
    fields["WARC-Profile"] = (
        _REVISIT_PROFILE if row["record_type"] == "revisit" else None
    )
    return build_gzip_member(fields, (row["http_headers"] or b"") + row["payload"])


def _rows_of(uri: str) -> Iterator[dict]:
    file_system, path = locate(uri)
    try:
        with file_system.open_input_stream(path) as stream:
            for fields, block in parse_records(io.BufferedReader(stream, 1 << 20)):
                if fields.get("warc-type") in ("response", "revisit"):
                    yield _parse_record(fields, block)
    except (OSError, ValueError) as error:
        raise ValueError(f"can't read {uri}: {error}") from error


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    row = {column: fields.get(field.lower()) for column, field in _FIELDS.items()}
    row |= {
        name: datetime.fromisoformat(row[name]) if row[name] else None
        for name in _DATES
    }
    row["page_id"] = int(row["page_id"]) if row["page_id"] else None
    is_http = (row["content_type"] or "").startswith("application/http")
    row["http_headers"], payload = split_http(block) if is_http else (b"", block)
    if row["record_type"] == "revisit":
        return row | {
            "payload": b"",
            "payload_digest": normalize_digest(row["payload_digest"]),
        }
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": sha1_base32(payload),
    }
