"""Word splitting and Python UDF helpers that process a text column in bounded-size blocks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)
from pyspark.sql.pandas.types import from_arrow_type

# A word is a run of characters other than ASCII whitespace, matching bytes.split().
WORD = r"[^\x20\x09-\x0D]+"

BLOCK_BYTES = 1 << 22

# Long texts are processed in windows of roughly this many bytes or characters.
WINDOW = 1 << 20

_WHITE_SPACE = re.compile(rb"\s")


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD)).cast("bigint")


def sanitize_utf8(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode ``text``."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_word_batches(data: bytes) -> Iterator[list[bytes]]:
    """Yield the words of a UTF-8 text in order, one batch per window."""
    start = 0
    while start < len(data):
        separator = _WHITE_SPACE.search(data, start + WINDOW)
        stop = separator.start() if separator else len(data)
        yield data[start:stop].split()
        start = stop


def iter_blocks(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES, max_rows: int = 1 << 16
) -> Iterator[slice]:
    """Yield slices that split ``texts`` into blocks within both limits. An oversized text gets its own block."""
    byte_offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + max_bytes, side="right"
                )
            )
            - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def map_text_blocks(
    text: Column,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: pa.DataType,
    **limits: int,
) -> Column:
    """Apply a function to blocks of texts, producing one value per text.

    Texts are cleaned with :func:`sanitize_utf8` and batched with :func:`iter_blocks`. Each task calls
    ``mapper_factory`` once to create the function.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = None
        for texts in batches:
            mapper = mapper or mapper_factory()
            for block in iter_blocks(texts, **limits):
                yield mapper(texts[block])

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into a filter and evaluate it twice.
    return arrow_udf(map_batches, from_arrow_type(return_type)).asNondeterministic()(
        sanitize_utf8(text)
    )


def map_texts(
    text: Column, func: Callable[[bytes], Any], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text, after :func:`sanitize_utf8`."""

    def map_block(texts: pa.Array) -> pa.Array:
        return pa.array(
            [func(data) for data in texts.cast(pa.binary()).to_pylist()], return_type
        )

    return map_text_blocks(text, lambda: map_block, return_type)
