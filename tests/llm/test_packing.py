"""Test sequence packing: pieces against the reference tokenizer, and local search against all possible swaps."""

import math
import random
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberlake.llm import jobs, packing
from emberlake.llm.local_search import best_fit_decreasing, improve_packing
from emberlake.runtime import create_small_dataframe
from tests.llm import plain
from tests.llm.corpus import sort_rows, prose, texts, with_conflicting_columns


def test_packs_each_token_once_with_near_optimal_sequence_count(
    spark, corpus, plain_ids
):
    packed_rows = jobs.packed_pieces(spark, corpus.folder).collect()
    expected = [
        piece
        for i, text, *_ in corpus.rows
        for piece in plain.split_into_pieces(i, [*plain_ids(text), 0], 2048)
    ]
    assert sort_rows([tuple(row[:5]) for row in packed_rows]) == sort_rows(expected)
    seq_lengths = plain.validated_sequence_lengths(packed_rows, 2048)
    assert len(seq_lengths) <= math.ceil(sum(seq_lengths) / 2048) + 1


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=25), st.booleans())
def test_local_search_converges_to_local_optimum(lengths, from_best_fit):
    initial_bins = (
        best_fit_decreasing(lengths, 30)
        if from_best_fit
        else [[length] for length in lengths]
    )
    bins = improve_packing(initial_bins, 30)
    assert sorted(sum(bins, [])) == sorted(lengths)
    assert len(bins) <= len(initial_bins) and all(
        0 < sum(items) <= 30 for items in bins
    )
    for target_bin, source_bin in permutations(bins, 2):
        for n_out, n_in in [(0, 1), (1, 1), (1, 2), (2, 1)]:
            gains = {
                sum(s) - sum(t)
                for t in combinations(target_bin, n_out)
                for s in combinations(source_bin, n_in)
            }
            assert not any(
                gain > 0 and sum(source_bin) < sum(target_bin) + gain <= 30
                for gain in gains
            )


def test_swaps_reduce_bin_count_below_best_fit():
    initial_bins = best_fit_decreasing([5, 4, 3, 3, 3, 2], 10)
    assert initial_bins == [[5, 4], [3, 3, 3], [2]]
    assert sorted(map(sorted, improve_packing(initial_bins, 10))) == [
        [2, 3, 5],
        [3, 3, 4],
    ]


def test_distributed_packing_is_as_dense_as_single_task_packing(spark):
    rng = random.Random(3)
    lengths = [rng.randint(1, 60) for _ in range(1500)] + [33] * 750 + [100] * 5
    pieces = with_conflicting_columns(
        create_small_dataframe(spark, [(length,) for length in lengths], "n int")
    )
    packed_df = packing.pack(pieces, 100, length_column="n", pieces_per_task=100)
    assert set(packed_df.columns) == set(pieces.columns)
    seq_lengths = plain.validated_sequence_lengths(
        packed_df.selectExpr("sequence_id", "offset", "n AS length").collect(), 100
    )
    assert sum(seq_lengths) == sum(lengths) and len(seq_lengths) <= len(
        improve_packing(best_fit_decreasing(lengths, 100), 100)
    )


def test_packing_approximately_preserves_order(spark):
    pieces = spark.range(6000).selectExpr(
        "id AS doc_id", "1 + pmod(xxhash64(id), 60) AS length", "X'' AS ids"
    )
    packed_df = packing.pack(
        pieces.repartition(5), 100, order_column="doc_id", pieces_per_task=200
    )
    id_ranges = [
        max(row.doc_ids) - row.doc_id
        for row in packing.assemble_sequences(packed_df, "doc_id").collect()
    ]
    assert np.mean(np.array(id_ranges) < 200) > 0.95


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        packing.pack(create_small_dataframe(spark, [(3,), (length,)], "length int"), 10)


def test_assembled_sequences_contain_document_token_ids(spark, vocabulary, plain_ids):
    values = [prose(i, i % 5) for i in range(30)]
    packed_df = packing.pack(
        packing.tokenize_and_split(texts(spark, values), vocabulary, 32, end_id=9), 32
    )
    actual = {}
    for row in packing.assemble_sequences(packed_df).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == row.length <= 32
        actual |= {
            doc_id: piece.tolist()
            for doc_id, piece in zip(row.doc_ids, np.split(ids, row.offsets[1:]))
        }
    assert actual == {i: [*plain_ids(text), 9] for i, text in enumerate(values)}


def test_splits_only_documents_exceeding_capacity(spark, vocabulary):
    pieces = packing.tokenize_and_split(
        texts(spark, [" a" * n for n in (3, 4, 7)]), vocabulary, 4, end_id=0
    )
    expected = [(0, 0, 0, 4), (1, 0, 0, 1), (1, 1, 1, 4), (2, 0, 0, 4), (2, 1, 4, 4)]
    assert sorted(tuple(row[:4]) for row in pieces.collect()) == expected
