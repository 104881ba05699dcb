"""Fuzzy text fingerprints using context-triggered piecewise hashing (CTPH).

A rolling hash over the last seven bytes triggers a chunk boundary whenever it falls in the lowest
``1 / block size`` of its range. Each chunk contributes one signature character. Boundaries depend
only on nearby bytes, so an edit changes only the characters of the affected chunks. See Kornblum,
"Identifying almost identical files using context triggered piecewise hashing", 2006.

The fingerprint format is ``block size:signature:signature at twice that size``. The hash functions
are specific to this module, so fingerprints are not compatible with other tools.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    exists,
    get,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    regexp_replace,
    sequence,
    split,
    try_divide,
    when,
)

from emberlake.functions.arrays import bind_once
from emberlake.functions.names import named
from emberlake.llm.texts import WINDOW, map_texts

SIGNATURE_LENGTH = 64
SMALLEST_BLOCK = 3

# Signatures are compared only if they share a substring that is unlikely to match by chance: a third
# of the shorter signature's length, clamped to these bounds.
SHORTEST_RUN, LONGEST_RUN = 3, 7

_ROLLING_WINDOW_BYTES = 7
_BASE64_ALPHABET = np.frombuffer(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/").encode(),
    np.uint8,
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def piecewise_hash(text: Column) -> Column:
    """Return a fingerprint of the full text, up to about 140 characters. Null is treated as empty: ``3::``.

    The block size is halved until the signature reaches half its maximum length, then doubled while
    it is too long, so signatures are never truncated. A duplicate chunk is merged into the next new
    chunk's character, so every byte contributes but repeated content can't dominate the signature.
    """
    return map_texts(text, _fingerprint, pa.string())


def with_fingerprint(
    docs: DataFrame, text_column: str = "text", output_column: str = "fingerprint"
) -> DataFrame:
    """Add or replace ``output_column`` with each text's :func:`piecewise_hash`.

    Only the text column is read, so identical texts get the same fingerprint and other columns may be
    null. Empty input produces empty output.
    """
    return docs.withColumn(output_column, piecewise_hash(named(text_column)))


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Compute the similarity of two fingerprints, from 0 to 1, using built-in expressions.

    Identical fingerprints score 1. Otherwise, signatures with the same block size score 1 minus their
    normalised edit distance, taking the maximum if there are two such pairs. Returns 0 if the block
    sizes differ by more than a factor of two or no common substring is long enough, and null if
    either fingerprint is null.
    """

    def compare(a: Column, b: Column) -> Column:
        (size_a, fine_a, coarse_a), (size_b, fine_b, coarse_b) = (
            [get(x, i) for i in range(3)] for x in (a, b)
        )
        ratio = try_divide(size_a.try_cast("bigint"), size_b.try_cast("bigint"))
        return (
            when(a == b, 1.0)
            .when(
                ratio == 1,
                greatest(
                    _signature_similarity(fine_a, fine_b),
                    _signature_similarity(coarse_a, coarse_b),
                ),
            )
            .when(ratio == 2, _signature_similarity(fine_a, coarse_b))
            .when(ratio == 0.5, _signature_similarity(coarse_a, fine_b))
            .when(a.isNotNull() & b.isNotNull(), 0.0)
        )

    return bind_once(
        array(split(first, ":"), split(second, ":")),
        lambda pair: compare(pair[0], pair[1]),
    )


def _signature_similarity(first: Column, second: Column) -> Column:
    def compare(a: Column, b: Column) -> Column:
        min_length = least(length(a), length(b))
        max_length = greatest(length(a), length(b))
        ngram_size = least(
            greatest((min_length / 3).cast("int"), lit(SHORTEST_RUN)), lit(LONGEST_RUN)
        )
        has_common_ngram = exists(
            sequence(lit(1), length(a) - ngram_size + 1),
            lambda pos: b.contains(a.substr(pos, ngram_size)),
        )
        return (
            when(min_length < ngram_size, 0.0)
            .when(has_common_ngram, 1 - levenshtein(a, b) / max_length)
            .otherwise(0.0)
        )

    # Long runs of the same character carry little information, so collapse them to three.
    collapsed = [
        regexp_replace(signature, r"(.)\1{3,}", "$1$1$1")
        for signature in (first, second)
    ]
    return bind_once(array(*collapsed), lambda pair: compare(pair[0], pair[1]))


def _fingerprint(data: bytes) -> str:
    block_size = SMALLEST_BLOCK
    while block_size * SIGNATURE_LENGTH < len(data):
        block_size *= 2
    fine, coarse = _signatures(data, block_size)
    while len(fine) < SIGNATURE_LENGTH // 2 and block_size > SMALLEST_BLOCK:
        block_size //= 2
        fine, coarse = _signatures(data, block_size)
    while max(len(fine), len(coarse)) > SIGNATURE_LENGTH:
        block_size *= 2
        fine, coarse = _signatures(data, block_size)
    return f"{block_size}:{fine}:{coarse}"


def _signatures(data: bytes, block_size: int) -> list[str]:
    """Return the full signatures at ``block_size`` and twice that. A chunk's hash is the sum of its rolling hashes."""
    # Block size -> chunk hash -> prefix sum of the rolling hashes at the end of the chunk's first occurrence.
    boundary_sums_by_size: dict[int, dict[int, int]] = {
        block_size: {},
        2 * block_size: {},
    }
    last_boundary_sum, total = dict.fromkeys(boundary_sums_by_size, 0), 0
    for hashes in _rolling_hashes(data):
        prefix_sums = hashes.cumsum() + np.uint64(total)
        for size, boundary_sums in boundary_sums_by_size.items():
            for boundary_sum in prefix_sums[hashes < np.uint64(2**64 // size)].tolist():
                boundary_sums.setdefault(
                    (boundary_sum - last_boundary_sum[size]) % 2**64, boundary_sum
                )
                last_boundary_sum[size] = boundary_sum
        total = int(prefix_sums[-1])
    return [
        _encode_signature([0, *boundary_sums.values()], total)
        for boundary_sums in boundary_sums_by_size.values()
    ]


def _encode_signature(boundary_sums: list[int], total: int) -> str:
    prefix_sums = np.array(
        boundary_sums if boundary_sums[-1] == total else [*boundary_sums, total],
        np.uint64,
    )
    return (
        _BASE64_ALPHABET[_mix_bits(prefix_sums[1:] - prefix_sums[:-1]) >> np.uint64(58)]
        .tobytes()
        .decode()
    )


def _rolling_hashes(data: bytes) -> Iterator[np.ndarray]:
    """Yield, in batches, the hash of the sliding window ending at each byte, using overlapping 8-byte reads."""
    padded = bytes(7) + data
    for start in range(0, len(data), WINDOW):
        byte_windows = np.ndarray(
            (min(WINDOW, len(data) - start),), "<u8", padded, start, strides=(1,)
        )
        yield _mix_bits(
            (byte_windows >> np.uint64(8 * (8 - _ROLLING_WINDOW_BYTES))) + _MULTIPLIER
        )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    mixed = values * _MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MULTIPLIER
    return mixed
