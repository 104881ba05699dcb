"""Serialize and parse WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_HEX_SHA1 = re.compile(r"[0-9A-F]{40}")

_GZIP_LEVEL = 4
_GZIP_WBITS = 31


def sha1_base32(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest of ``data``, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def normalize_digest(labelled_digest: str | None) -> str | None:
    """Normalize a SHA-1 digest to upper-case base32 without its prefix. Other digests are returned unchanged."""
    if labelled_digest is None or not labelled_digest.lower().startswith("sha1:"):
        return labelled_digest
    digest = labelled_digest[len("sha1:") :].upper()
    return (
        base64.b32encode(bytes.fromhex(digest)).decode()
        if _HEX_SHA1.fullmatch(digest)
        else digest
    )


def build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, recomputing the length and digest of ``block``.

    Null fields are omitted. Control characters are percent-encoded to prevent header injection.
    """
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "".join(
        _CONTROL_CHARACTER.sub(lambda match: f"%{ord(match[0]):02X}", line) + "\r\n"
        for line in lines
    )
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block),
        _GZIP_LEVEL,
        _GZIP_WBITS,
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record in an uncompressed stream. Field names are lower-cased.

    Raises:
        ValueError: If the stream contains non-WARC data or a truncated record.
    """
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip(" \t")
        length = int(fields.get("content-length", "-1"))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError("a record is cut off")
        yield fields, block


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into headers (including the trailing blank line) and payload."""
    separator = _END_OF_HTTP_HEADERS.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )
