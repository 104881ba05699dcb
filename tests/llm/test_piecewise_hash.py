"""Test piecewise hashes against a byte-by-byte reference implementation and check similarity after edits."""

import string

import pytest
from pyspark.sql.functions import col

from emberlake.llm.jobs import read_table
from emberlake.llm.piecewise_hash import (
    fingerprint_similarity,
    piecewise_hash,
    with_fingerprint,
)
from emberlake.runtime import create_small_dataframe
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import LONG_TEXT, collect_column_by_id, sort_rows, prose, texts

BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def mix_hash(value: int) -> int:
    value = value * GOLDEN_RATIO_64 % 2**64
    return (value ^ value >> 32) * GOLDEN_RATIO_64 % 2**64


def reference_fingerprint(text: str | None) -> str:
    window, hashes = 0, []
    for byte in (text or "").encode():
        window = window >> 8 | byte << 48
        hashes.append(mix_hash(window + GOLDEN_RATIO_64))

    def compute_signature(block_size: int) -> str:
        chunk_hashes = [0]
        boundary_threshold = 2**64 // block_size
        seen, sum_since_boundary = set(), 0
        for value in hashes:
            chunk_hashes[-1] += value
            sum_since_boundary += value
            if value < boundary_threshold:
                if sum_since_boundary not in seen:
                    chunk_hashes.append(0)
                seen.add(sum_since_boundary)
                sum_since_boundary = 0
        return "".join(
            BASE64_ALPHABET[mix_hash(chunk_hash) >> 58]
            for chunk_hash in chunk_hashes
            if chunk_hash
        )

    size = next(3 << power for power in range(40) if 64 * (3 << power) >= len(hashes))
    while size > 3 and len(compute_signature(size)) < 32:
        size //= 2
    while max(len(compute_signature(size)), len(compute_signature(2 * size))) > 64:
        size *= 2
    return f"{size}:{compute_signature(size)}:{compute_signature(2 * size)}"


def compute_similarities(spark, pairs: list[tuple], hashed: bool = True) -> list[float]:
    pairs_df = create_small_dataframe(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "doc_id int, a string, b string",
    )
    if hashed:
        pairs_df = pairs_df.withColumns(
            {name: piecewise_hash(col(name)) for name in "ab"}
        )
    return collect_column_by_id(
        pairs_df.withColumn("near", fingerprint_similarity(col("a"), col("b"))), "near"
    )


def test_fingerprints_match_reference_implementation(spark, corpus):
    actual_df = with_fingerprint(read_table(spark, corpus.folder, "documents"))
    expected = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in corpus.rows
    ]
    assert to_sorted_tuples(actual_df, "doc_id", "fingerprint") == sort_rows(expected)


def test_similarity_decreases_with_edit_size(spark):
    text, other_text = prose(1, 2000), prose(2, 2000)
    midpoint = len(text) // 2
    edits = [
        text,
        "new start " + text,
        text[:midpoint] + other_text[midpoint:],
        text + other_text,
        other_text,
    ]
    identical, shifted, replaced, doubled, unrelated = compute_similarities(
        spark, [(text, edited) for edited in edits]
    )
    assert (
        identical == 1 > shifted > 0.9
        and 0.3 < replaced < 0.75
        and 0.3 < doubled < 0.75
        and unrelated == 0
    )


def test_repetitive_prefix_does_not_dominate_similarity(spark):
    body, other_body = prose(1, 2000), prose(2, 2000)
    prefixes = [f"{prose(seed, 15)}\n" * 100 for seed in range(100, 130)]
    assert (
        max(
            compute_similarities(
                spark, [(prefix + body, prefix + other_body) for prefix in prefixes]
            )
        )
        == 0
    )
    assert (
        min(compute_similarities(spark, [(prefix + body, body) for prefix in prefixes]))
        > 0.7
    )


def test_prefix_with_many_distinct_chunks_does_not_saturate_signature(spark):
    body, other_body = prose(1, 2000), prose(2, 2000)
    prefixes = [
        "".join(f"{i} {prose(seed, 5)}\n" for i in range(100))
        for seed in range(100, 160)
    ]
    assert (
        max(
            compute_similarities(
                spark, [(prefix + body, prefix + other_body) for prefix in prefixes]
            )
        )
        < 0.5
    )


def test_last_character_of_long_text_affects_fingerprint(spark):
    first, second = collect_column_by_id(
        with_fingerprint(texts(spark, [LONG_TEXT + "a", LONG_TEXT + "b"])),
        "fingerprint",
    )
    assert first != second and first[:30] == second[:30]


def test_similarity_matches_hand_computed_values(spark):
    cases = {
        ("6:ABCDEFGHIJ:x", "6:ABCDEFGHZZ:y"): 0.8,
        ("6:x:ABCDEFGH", "12:ABCDEFGHIJ:y"): 0.8,
        ("12:ABCDEFGHIJ:y", "6:x:ABCDEFGH"): 0.8,
        ("6:ABCDEFGHIJ:x", "24:ABCDEFGHIJ:x"): 0.0,
        ("6:ABCDEFxGHIJKLxMNOPQRx:x", "6:ABCDEFyGHIJKLyMNOPQRy:x"): 0.0,
        ("6:ABCDEFxHIJ:x", "6:ABCDEFyHIJ:x"): 0.9,
        ("6:ABxDExGH:x", "6:AByDEyGH:x"): 0.0,
        ("6:AAAAAAAAAB:x", "6:AAAAAAAAAC:y"): 0.75,
        ("3::", "3::"): 1.0,
        ("3::", "3:A:A"): 0.0,
        ("no fingerprint", "3:A:A"): 0.0,
        (None, "3::"): None,
    }
    assert compute_similarities(spark, list(cases), hashed=False) == pytest.approx(
        list(cases.values())
    )
