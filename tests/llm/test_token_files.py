"""Round-trip and random-access tests for directly addressable codes and token files."""

import random
from itertools import accumulate, product

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from emberlake.llm import jobs
from emberlake.llm.addressable_codes import (
    AddressableCodes,
    optimal_chunk_widths,
    encode,
)
from emberlake.llm.files import whole_file
from emberlake.llm.token_files import TokenFiles, write_token_files
from emberlake.runtime import create_small_dataframe
from tests.comparison import to_sorted_tuples
from tests.llm import plain
from tests.llm.corpus import sort_rows, prose, texts


def make_codes(
    values: np.ndarray, read_sizes: list[int] | None = None
) -> AddressableCodes:
    data = encode(values)

    def read(offset: int, n_bytes: int) -> bytes:
        if read_sizes is not None:
            read_sizes.append(n_bytes)
        return data[offset : offset + n_bytes]

    return AddressableCodes(read)


def skewed(n: int) -> np.ndarray:
    return (np.random.default_rng(n).zipf(1.2, n) % 200_000).astype(np.uint32)


def stream_order(row: tuple) -> tuple:
    doc_id, text, *_ = row
    text_hash = (
        42
        if text is None
        else int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)
    )
    return doc_id is not None, doc_id, text_hash


def test_round_trip_returns_documents_in_id_order(spark, corpus, plain_ids):
    encoded = [
        (doc_id, [*plain_ids(text), 2])
        for doc_id, text, *_ in sorted(corpus.rows, key=stream_order)
    ]
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, offset, len(ids), plain.ids_crc32(ids))
        for (doc_id, ids), offset in zip(encoded, offsets)
    ]
    assert to_sorted_tuples(
        jobs.token_file_round_trip(spark, corpus.folder)
    ) == sort_rows(expected)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1))
    | st.builds(skewed, st.integers(0, 3000))
)
def test_codes_round_trip_and_support_random_access(values):
    values = np.array(values, np.uint32)
    codes = make_codes(values)
    reversed_positions = np.arange(len(values))[::-1]
    assert codes.decode().tolist() == values.tolist()
    assert codes.at(reversed_positions).tolist() == values[reversed_positions].tolist()


def test_point_lookup_reads_bounded_number_of_pages():
    values, read_sizes = skewed(2_000_000), []
    codes = make_codes(values, read_sizes)
    for position in [0, 479, 480, len(values) - 1, int(values.argmax())]:
        read_sizes.clear()
        assert codes.at([position]) == values[position] and sum(read_sizes) <= 12 * 4096
    with pytest.raises(IndexError):
        codes.at([len(values)])


def test_encoded_size_is_close_to_entropy_bound():
    values = skewed(2_000_000)
    counts = np.unique(values, return_counts=True)[1]
    entropy_bytes = -(counts * np.log2(counts / len(values))).sum() / 8
    assert len(encode(values)) - 4 * len(counts) < 1.2 * entropy_bytes


def test_chunk_widths_minimize_encoded_size():
    counts = np.sort(np.unique(skewed(9000), return_counts=True)[1])[::-1]
    n_bits = (len(counts) - 1).bit_length()

    def compute_encoded_bits(widths) -> float:
        level_counts = [
            counts[1 << bit_offset :].sum() if bit_offset else counts.sum()
            for bit_offset in accumulate(widths[:-1], initial=0)
        ]
        return np.dot(level_counts, widths) + sum(level_counts[:-1]) * 512 / 480

    candidates = [
        widths
        for n in range(1, 5)
        for widths in product(range(1, 9), repeat=n)
        if sum(widths) == n_bits
    ]
    assert compute_encoded_bits(optimal_chunk_widths(counts)) == pytest.approx(
        min(map(compute_encoded_bits, candidates))
    )


def test_random_access_works_after_directory_is_moved(
    spark, vocabulary, plain_ids, tmp_path, spark_conf, either_join
):
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = [prose(i, 5 * (i % 20)) for i in range(100)]
    write_token_files(
        texts(spark, values).repartition(4),
        tmp_path / "first",
        vocabulary,
        2,
        segment_text_bytes=2000,
    )
    files = TokenFiles(spark, (tmp_path / "first").rename(tmp_path / "second place"))
    assert (
        len(list((tmp_path / "second place").glob("*.dac"))) == 3
        and files.index.count() > 10
    )
    stream = [token for text in values for token in [*plain_ids(text), 2]]
    valid_positions = sorted(
        {0, len(stream) - 1, *random.Random(0).sample(range(len(stream)), 2000)}
    )
    positions_df = create_small_dataframe(
        spark,
        [(p,) for p in [*valid_positions, 0, -1, len(stream), None]],
        "position bigint",
    )
    assert to_sorted_tuples(files.tokens_at(positions_df)) == [
        (position, stream[position]) for position in valid_positions
    ]


def test_duplicate_rows_are_spread_across_write_tasks(
    spark, vocabulary, plain_ids, tmp_path, spark_conf
):
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = spark.range(600, numPartitions=12).selectExpr(
        "if(id IN (0, 599), id, 7) AS doc_id", "'the same' AS text"
    )
    files = write_token_files(docs_df, tmp_path / "tokens", vocabulary, 2)
    n_tokens = len(plain_ids("the same")) + 1
    assert max(row.n_documents for row in files.index.collect()) <= 300
    expected = [(i * n_tokens, doc_id) for i, doc_id in enumerate([0, *[7] * 598, 599])]
    assert to_sorted_tuples(files.documents(), "start", "doc_id") == expected


def test_truncated_file_raises_error(spark, vocabulary, tmp_path):
    files = write_token_files(
        texts(spark, [prose(1, 50)]), tmp_path / "tokens", vocabulary, 2
    )
    (path,) = (tmp_path / "tokens").glob("*.dac")
    path.write_bytes(path.read_bytes()[:-5])
    with pytest.raises(Exception, match="no whole segment"):
        files.documents().collect()


def test_file_writes_are_atomic_and_idempotent(tmp_path):
    with pytest.raises(ConnectionError), whole_file(
        tmp_path.as_uri(), "part"
    ) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not list(tmp_path.glob("[!.]*"))
    for _ in range(2):
        with whole_file(tmp_path.as_uri(), "part") as stream:
            stream.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"whole"]
