"""Bloom filter that identifies rows of a large table that cannot match a set of keys, without shuffling it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from emberlake.functions.names import named, unique_column_name
from emberlake.runtime import broadcast_limit, checkpoint

_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32
_BYTES_PER_BLOCK = 128


class KeyBloomFilter:
    """A null-safe, split-block Bloom filter over the ``key`` columns of ``n_rows`` rows.

    Each key sets one bit in each word of its block. The filter size is capped at the broadcast limit:
    exceeding its capacity raises the false positive rate but never causes false negatives.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], n_rows: int) -> None:
        n_blocks = max(
            1,
            min(
                n_rows // _KEYS_PER_BLOCK,
                broadcast_limit(rows.sparkSession) // _BYTES_PER_BLOCK,
            ),
        )
        key_hash = xxhash64(*[named(name) for name in key])
        self._block = pmod(key_hash, n_blocks)
        self._bits = [
            pmod(F.hash(key_hash, lit(word_index)), 64)
            for word_index in range(_WORDS_PER_BLOCK)
        ]
        words = array(*[bit_or(_bit_mask(bit)) for bit in self._bits])
        self._blocks = checkpoint(
            rows.groupBy(self._block.alias("block")).agg(words.alias("words"))
        )

    def mark(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add ``output_column``, true if the row's key may be in the filter. Key types must match the filter's."""
        block_column = unique_column_name(rows, "block")
        words_column = unique_column_name(rows, "words")
        might_contain = col(words_column).isNotNull()
        for word_index, bit in enumerate(self._bits):
            might_contain &= bit_get(col(words_column)[word_index], bit) == 1
        joined = rows.join(
            self._blocks.toDF(block_column, words_column).hint("broadcast"),
            self._block == col(block_column),
            "left",
        )
        return joined.withColumn(output_column, might_contain).drop(
            block_column, words_column
        )


def _bit_mask(bit: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), bit)
