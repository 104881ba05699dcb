"""SimHash near-duplicate detection: find texts whose 64-bit fingerprints have a small Hamming distance."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct

from emberlake.functions.names import named, unique_column_name
from emberlake.llm.identity import content_key, deduplicate_by_key
from emberlake.llm.pigeonhole import N_BITS, find_hamming_pairs
from emberlake.llm.texts import map_texts, iter_word_batches
from emberlake.operators.components import connected_components
from emberlake.runtime import checkpoint, apply_skew_settings

HASH_SEED = 42


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a bigint.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` consecutive words is joined
    with spaces and hashed with XXH64. A bit is set if it is set in more than half of those hashes,
    including duplicates. A text with fewer words is treated as a single shingle. Null texts and
    texts without words have the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, got {shingle_words}")
    return map_texts(text, partial(_simhash, shingle_words=shingle_words), pa.int64())


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (see :func:`simhash`) and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and each
    connected component is labeled with its smallest document id. Fingerprints are deduplicated
    before the search, so exact duplicates add nothing to its cost.

    Null and empty texts are duplicates of each other. Duplicate rows each produce an output row.
    Rows with null ids are matched like any others, and a component with only null ids has a null
    ``component_id``. Empty input returns no rows. Other columns are ignored.
    """
    fingerprint = simhash(named(text_column), shingle_words)
    hashed = checkpoint(
        docs.select(named(id_column).alias("doc_id"), fingerprint.alias("code"))
    )
    codes = _components_of_codes(hashed, col("doc_id"), max_distance)
    component_ids = codes.groupBy("component").agg(F.min("first").alias("component_id"))
    labeled_codes = _left_join_by_key(codes, component_ids, "component").select(
        "code", "component_id"
    )
    return _left_join_by_key(hashed, labeled_codes, "code").select(
        "doc_id", col("code").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text,
    then by the other columns. Duplicate rows therefore collapse to one row, as do all null and
    empty texts. Empty input returns no rows, and no column names are reserved.
    """
    key_column = unique_column_name(docs, "key")
    text = named(text_column)
    keyed = docs.withColumn(key_column, content_key(named(id_column), text))
    hashed = checkpoint(
        keyed.select(
            col(key_column).alias("key"), simhash(text, shingle_words).alias("code")
        )
    )
    codes = _components_of_codes(hashed, struct(isnull("key.id"), "key"), max_distance)
    canonical_keys = codes.groupBy("component").agg(
        F.min("first")["key"].alias(key_column)
    )
    return (
        deduplicate_by_key(keyed, key_column)
        .join(canonical_keys.hint("merge"), key_column, "left_semi")
        .drop(key_column)
    )


def _components_of_codes(
    hashed: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``code`` with its minimum ``sort_key`` as ``first`` and its connected ``component``."""
    codes = checkpoint(hashed.groupBy("code").agg(F.min(sort_key).alias("first")))
    components = connected_components(
        find_hamming_pairs(codes, max_distance)
    ).withColumnRenamed("node", "code")
    return _left_join_by_key(codes, components, "code").withColumn(
        "component", coalesce("component", "code")
    )


def _left_join_by_key(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Left join with a sort-merge hint so that fingerprints are never broadcast.

    The checkpoint lets Spark split skewed join keys.
    """
    apply_skew_settings(left.sparkSession)
    return left.join(checkpoint(right).hint("merge"), join_key, "left")


def _simhash(data: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles, words = np.zeros(N_BITS, np.int64), 0, []
    for batch in iter_word_batches(data.lower()):
        words = words[max(0, len(words) - shingle_words + 1) :] + batch
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, N_BITS)
            .sum(0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return int.from_bytes(
            xxhash.xxh64_digest(b" ".join(words), HASH_SEED), "big", signed=True
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes(),
        "little",
        signed=True,
    )
