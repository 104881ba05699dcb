"""Tests for WARC round trips, the on-disk format and compatibility with third-party archives."""

import base64
import gzip
import hashlib
import re
import zlib
from pathlib import Path

import duckdb
import pytest

from emberlake.llm import jobs, warc
from emberlake.runtime import create_small_dataframe
from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns

# Synthetic pages. One URL and one payload embed WARC syntax to test header and record injection.
PAGES = [
    (5, "http://example.com/a", "<p>same ä</p>"),
    (2, "http://example.com/b", "<p>same ä</p>"),
    (9, None, "<p>same ä</p>"),
    (
        3,
        "http://example.com/c\r\nWARC-Type: request",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (7, "http://example.com/d", None),
    (8, "", ""),
    (0, "http://example.com/long", LONG_TEXT),
]


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id bigint, url string, html string")
    )


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_gzip_members(folder: Path) -> list[tuple[dict, bytes]]:
    """Return the headers and content block of each gzip member, parsed independently of the code under test."""
    records = []
    for path in sorted(folder.glob("*.warc.gz")):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            raw_header, block = decompressor.decompress(remaining).split(b"\r\n\r\n", 1)
            version, *lines = raw_header.decode().split("\r\n")
            assert version == "WARC/1.1" and block.endswith(b"\r\n\r\n")
            records.append((dict(line.split(": ", 1) for line in lines), block[:-4]))
            remaining = decompressor.unused_data
    return records


@pytest.mark.parametrize("rows", [None, PAGES, []], ids=["sample", "odd", "empty"])
def test_round_trip_matches_reference_sql(spark, samples, tmp_path, rows):
    folder = samples / "sf0.01"
    file_pattern = "pages.parquet"
    if rows is not None:
        folder = tmp_path
        file_pattern = "pages.parquet/*.parquet"
        pages(spark, rows).write.parquet(str(folder / "pages.parquet"))
    db = duckdb.connect()
    db.execute(f"CREATE VIEW pages AS FROM '{folder / file_pattern}'")
    actual_df = jobs.archive_round_trip(
        spark, str(folder), str(tmp_path / "my archives")
    )
    assert_same_rows(actual_df, db.sql(jobs.ARCHIVED_PAGES_SQL).to_arrow_table())


def test_archives_have_deduplicated_payloads_and_valid_headers(
    spark, tmp_path, either_join
):
    manifest_df = warc.write_archives(
        warc.deduplicate_payloads(warc.build_response_records(pages(spark, PAGES))),
        tmp_path / "out",
    )
    assert sum(row.n_records for row in manifest_df.collect()) == len(PAGES)
    records = read_gzip_members(tmp_path / "out")
    for headers, block in records:
        assert (int(headers["Content-Length"]), headers["WARC-Block-Digest"]) == (
            len(block),
            f"sha1:{digest(block)}",
        )
        assert re.fullmatch(
            r"<urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>",
            headers["WARC-Record-ID"],
        )
    assert len({headers["WARC-Record-ID"] for headers, _ in records}) == len(records)
    assert sum(block.endswith("<p>same ä</p>".encode()) for _, block in records) == 1
    headers_by_page = {headers.get("Page-ID"): headers for headers, _ in records}
    for revisit, response in [("5", "2"), ("9", "2"), ("8", "7")]:
        assert (
            headers_by_page[revisit]["WARC-Refers-To"]
            == headers_by_page[response]["WARC-Record-ID"]
        )
        assert (
            headers_by_page[revisit]["WARC-Refers-To-Target-URI"]
            == headers_by_page[response]["WARC-Target-URI"]
        )
        assert headers_by_page[revisit]["WARC-Profile"].endswith(
            "identical-payload-digest"
        )
    payloads = dict(
        to_sorted_tuples(
            warc.read_archives(spark, tmp_path / "out"), "page_id", "payload"
        )
    )
    assert [payloads[page_id] for page_id in (0, 3, 5)] == [
        LONG_TEXT.encode(),
        PAGES[3][2].encode(),
        b"",
    ]
    restored_df = warc.restore_payloads(warc.read_archives(spark, tmp_path / "out"))
    assert to_sorted_tuples(restored_df, "page_id", "payload") == sorted(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES
    )


def test_deduplication_handles_short_payloads_null_ids_and_duplicate_rows(spark):
    rows = [
        (1, "a", "x"),
        (2, "b", "x"),
        (None, "c", "long"),
        (4, "d", "long"),
        (4, "d", "long"),
        (4, "e", "other"),
    ]
    resolved_df = warc.resolve_revisits(
        warc.deduplicate_payloads(
            warc.build_response_records(pages(spark, rows)), min_payload_bytes=2
        )
    )
    assert to_sorted_tuples(
        resolved_df, "url", "record_type", "original.url", "payload_bytes"
    ) == [
        ("a", "response", None, 1),
        ("b", "response", None, 1),
        ("c", "revisit", "d", 4),
        ("d", "response", None, 4),
        ("d", "response", None, 4),
        ("e", "response", None, 5),
    ]


def make_raw_warc_record(
    name: str, record_type: str, day: int, payload: bytes, extra_headers: str = ""
) -> bytes:
    block = b"HTTP/1.0 200 OK\n\n" + payload
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Target-URI: {name}\r\n{extra_headers}"
        f"WARC-Date: 2024-01-0{day}T00:00:00Z\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
    )
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_third_party_archives_are_resolved_and_rewritten(spark, tmp_path):
    (tmp_path / "in").mkdir()
    hex_digest_header = (
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(b'body').hexdigest()}\r\n"
    )
    uncompressed_records = [
        make_raw_warc_record("late", "response", 2, b"body"),
        make_raw_warc_record("again", "revisit", 3, b"", hex_digest_header),
    ]
    gzip_records = [
        make_raw_warc_record("early", "response", 1, b"body"),
        make_raw_warc_record(
            "lost",
            "revisit",
            3,
            b"",
            f"WARC-Payload-Digest: sha1:{digest(b'gone')}\r\n",
        ),
        make_raw_warc_record("skipped", "request", 1, b""),
    ]
    (tmp_path / "in/a.warc").write_bytes(b"".join(uncompressed_records))
    (tmp_path / "in/b.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    warc.write_archives(
        warc.deduplicate_payloads(warc.read_archives(spark, tmp_path / "in")),
        tmp_path / "out",
    )
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, tmp_path / "out"))
    assert to_sorted_tuples(
        resolved_df,
        "url",
        "record_type",
        "refers_to_id",
        "original.url",
        "payload_bytes",
    ) == [
        ("again", "revisit", "<urn:early>", "early", 4),
        ("early", "response", None, None, 4),
        ("late", "revisit", "<urn:early>", "early", 4),
        ("lost", "revisit", None, None, None),
    ]


def test_truncated_file_error_includes_filename(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_raw_warc_record("a", "response", 1, b"a long enough body")[:-10]
    )
    with pytest.raises(Exception, match="cut.warc: a record is cut off"):
        warc.read_archives(spark, tmp_path).collect()


def test_write_fails_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        warc.write_archives(
            warc.build_response_records(pages(spark, PAGES[:1])), tmp_path
        )
