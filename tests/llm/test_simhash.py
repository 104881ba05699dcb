"""Test SimHash grouping and the pigeonhole search against a brute-force all-pairs comparison."""

import random
from itertools import product

import numpy as np
import pytest

from emberlake.llm import jobs, pigeonhole
from emberlake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from emberlake.runtime import create_small_dataframe
from tests.comparison import to_sorted_tuples
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    sort_rows,
    prose,
    texts,
    with_conflicting_columns,
)


def make_clustered_codes() -> list[int]:
    """Generate sparse clusters of 64-bit codes, plus a dense cluster whose codes share their upper 52 bits."""
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(30)] + [0, 2**64 - 1]
    codes = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 4))
        for centre in centres
        for n in range(12)
    }
    codes |= {0xABCDEF0123456000 | rng.getrandbits(12) for _ in range(900)}
    return [code - 2**64 * (code >> 63) for code in codes]


def make_codes_df(spark, codes):
    return create_small_dataframe(spark, [(code,) for code in codes], "code bigint")


def test_groups_match_brute_force(spark, corpus):
    doc_hashes = [(doc_id, plain.simhash(text)) for doc_id, text, *_ in corpus.rows]
    group_by_code = plain.groups([code for _, code in doc_hashes], 2)
    min_id_by_group = {
        group_by_code[code]: doc_id
        for doc_id, code in reversed(sort_rows(doc_hashes))
        if doc_id is not None
    }
    expected = [
        (doc_id, f"{code:016x}", min_id_by_group.get(group_by_code[code]))
        for doc_id, code in doc_hashes
    ]
    assert to_sorted_tuples(jobs.simhash_groups(spark, corpus.folder)) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    ("max_distance", "n_partitions"),
    [(0, None), (2, None), (2, 2), (1, 1), (3, 6), (6, None)],
)
def test_hamming_pairs_match_brute_force(spark, max_distance, n_partitions):
    codes = make_clustered_codes()
    pairs_df = pigeonhole.find_hamming_pairs(
        make_codes_df(spark, codes), max_distance, n_partitions
    )
    assert to_sorted_tuples(pairs_df) == plain.close_pairs(codes, max_distance)


def test_splitting_oversized_buckets_preserves_all_pairs(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(pigeonhole, "CODES_PER_SLICE", 40)
    codes = make_clustered_codes()
    assert to_sorted_tuples(
        pigeonhole.find_hamming_pairs(make_codes_df(spark, codes), 2)
    ) == plain.close_pairs(codes, 2)


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_meet_in_the_middle_join_finds_all_pairs_in_dense_buckets(
    spark, monkeypatch, capsys, max_distance
):
    monkeypatch.setattr(pigeonhole, "CODES_PER_SLICE", 3)
    monkeypatch.setattr(pigeonhole, "largest_verified_bucket", lambda distance: 6)
    codes = make_clustered_codes()
    pairs_df = pigeonhole.find_hamming_pairs(make_codes_df(spark, codes), max_distance)
    pairs_df.explain()
    assert "halfway" in capsys.readouterr().out
    assert to_sorted_tuples(pairs_df) == plain.close_pairs(codes, max_distance)


def test_meet_in_the_middle_join_returns_only_pairs_within_distance(spark):
    codes = make_clustered_codes()
    codes_df = make_codes_df(spark, codes)
    pairs_df = pigeonhole.meet_in_the_middle_join(
        codes_df.toDF("src"), codes_df.toDF("dst"), 2
    )
    assert to_sorted_tuples(pairs_df.filter("src < dst")) == sorted(
        2 * plain.close_pairs(codes, 2)
    )


def test_threshold_allocation_is_valid_and_minimizes_cost():
    costs = [
        np.pad(
            np.random.default_rng(p).random((50, 4)).cumsum(axis=1), ((0, 0), (1, 0))
        )
        for p in range(3)
    ]
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for row, actual in enumerate(pigeonhole.allocate_thresholds(costs)):
        assert tuple(actual) == min(
            valid_allocations,
            key=lambda allocation: sum(
                costs[p][row, t + 1] for p, t in enumerate(allocation)
            ),
        )


def test_correlated_bits_are_grouped_and_not_probed(spark):
    rng = random.Random(2)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 3))
    unsigned_codes = [
        rng.getrandbits(64) & ~correlated_mask | correlated_mask * (i % 2)
        for i in range(20_000)
    ]
    codes = np.array(unsigned_codes, np.uint64).view(np.int64)
    codes_df = make_codes_df(spark, codes.tolist())
    partitions = pigeonhole.group_correlated_bits(
        pigeonhole.bit_correlation(codes_df)[1], 3
    )
    assert sorted(partitions[0]) == list(range(0, 64, 3))
    thresholds = pigeonhole.ProbePlanner.fit(codes_df, partitions, 2).thresholds(codes)
    assert {tuple(row) for row in thresholds.tolist()} == {(-1, 0, 1), (-1, 1, 0)}


def test_bit_partition_count_decreases_with_corpus_size():
    assert [
        pigeonhole.optimal_partition_count(n, 2) for n in (10**3, 10**7, 10**10)
    ] == [3, 3, 2]


def test_shingle_size_and_max_distance_are_configurable(spark, without_broadcasts):
    base_words = prose(1, 300).split(" ")
    values = [
        " ".join(base_words[:i] + ["changed"] + base_words[i + 1 :])
        for i in range(0, 250, 10)
    ] + [prose(2, 300), "a b"]
    codes = [plain.simhash(text, 5) for text in values]
    group_by_code = plain.groups(codes, 4)
    expected = [
        (i, min(j for j, other in enumerate(codes) if other in group_by_code[code]))
        for i, code in enumerate(codes)
    ]
    actual_df = near_duplicate_groups(
        texts(spark, values), shingle_words=5, max_distance=4
    )
    assert to_sorted_tuples(actual_df, "doc_id", "component_id") == expected
    assert 2 < len({component_id for _, component_id in expected}) < len(values)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = prose(1, 3000)
    second_text = prose(2, 50)
    third_text = prose(3, 50)
    rows = [
        (5, long_text + " more"),
        (4, long_text.upper()),
        (None, long_text),
        (6, second_text),
        (6, second_text),
        (6, "same id"),
    ]
    rows += [(None, third_text), (None, third_text), (8, None), (7, "")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        [rows[1], rows[3], rows[5], rows[6], rows[9]]
    )
