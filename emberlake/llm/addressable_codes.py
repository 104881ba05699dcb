"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Values are replaced by their frequency rank and split into bit chunks. Level 0 holds the least
significant chunk of every value, level 1 the next chunk of values that need more bits, and so on.
A continuation bitmap flags those values, and the number of set bits before a value is its index in
the next level. A rank directory provides that count with one cache line read. See Brisaboa, Ladra
and Navarro, "DACs: Bringing direct access to variable-length codes", 2013.

Binary layout (little-endian)::

    number of symbols, number of levels       2 x uint32
    per level: chunk width, number of chunks  2 x uint32
    symbols, most frequent first              uint32 each
    per level: bit-packed chunks, LSB first, padded to a multiple of eight chunks
      then, except in the last level, one rank block per 480 chunks: preceding set bit count (uint32), bitmap
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_LEVELS = 4
MAX_WIDTH = 8

_UINT = np.dtype("<u4")
_BITMAP_BITS_PER_BLOCK = 480
_RANK_BLOCK_DTYPE = np.dtype(
    [("before", _UINT), ("marks", np.uint8, _BITMAP_BITS_PER_BLOCK // 8)]
)
_PAGE_BYTES = 4096

# If no value exceeds this limit, count frequencies in a direct-address table instead of sorting.
_TABLE_LIMIT = 1 << 22


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ``values`` as directly addressable codes."""
    symbols, counts, ranks = _rank_by_frequency(values)
    widths = optimal_chunk_widths(counts)
    header, levels = [len(symbols), len(widths)], []
    for level, width in enumerate(widths):
        header += [width, len(ranks)]
        levels.append(_pack_chunks(ranks.astype(np.uint8) & ((1 << width) - 1), width))
        if level < len(widths) - 1:
            ranks = ranks >> width
            has_next_chunk = ranks > 0
            levels.append(_build_rank_blocks(has_next_chunk))
            ranks = ranks.compress(has_next_chunk)
    return b"".join(
        [np.array(header, _UINT).tobytes(), symbols.astype(_UINT).tobytes(), *levels]
    )


def optimal_chunk_widths(counts: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize encoded size by dynamic programming. ``counts`` must be descending."""
    n_bits = max(1, (len(counts) - 1).bit_length())
    n_values_at = [int(counts[(1 << bit) * (bit > 0) :].sum()) for bit in range(n_bits)]
    overhead_bits = 8 * _RANK_BLOCK_DTYPE.itemsize / _BITMAP_BITS_PER_BLOCK
    # Maps each start bit to the best (cost, widths) for the remaining bits, within the current level limit.
    best: dict[int, tuple[float, list[int]]] = {n_bits: (0.0, [])}
    for _ in range(MAX_LEVELS):
        previous_best = dict(best)
        for end, (suffix_cost, widths) in previous_best.items():
            for start in range(max(0, end - MAX_WIDTH), end):
                candidate = (
                    n_values_at[start] * (end - start + overhead_bits * (end < n_bits))
                    + suffix_cost,
                    [end - start, *widths],
                )
                best[start] = min(candidate, best.get(start, candidate))
    return best[0][1]


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    start: int

    @property
    def lines_start(self) -> int:
        return self.start + -(-self.count // 8) * self.width

    @property
    def end(self) -> int:
        return (
            self.lines_start
            + -(-self.count // _BITMAP_BITS_PER_BLOCK) * _RANK_BLOCK_DTYPE.itemsize
        )


class AddressableCodes:
    """Random-access decoder backed by ``read(offset, n_bytes)``, which may return fewer bytes at EOF."""

    def __init__(self, read: Callable[[int, int], bytes]) -> None:
        self._read = read
        self._n_symbols, n_levels = np.frombuffer(read(0, 8), _UINT).tolist()
        self._symbols_start = 8 + 8 * n_levels
        self._levels, start = [], self._symbols_start + _UINT.itemsize * self._n_symbols
        for width, count in (
            np.frombuffer(read(8, 8 * n_levels), _UINT).reshape(-1, 2).tolist()
        ):
            self._levels.append(_Level(width, count, start))
            start = self._levels[-1].end

    def __len__(self) -> int:
        return self._levels[0].count

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at ``positions``. Each reads one chunk and rank block per level, plus its symbol."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError(f"positions must be from 0 to {len(self) - 1}")
        ranks = np.zeros(len(indices), np.int64)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            byte_offset, bit_offset = np.divmod(indices * level.width, 8)
            words = self._gather(level.start + byte_offset, np.dtype("<u2"))
            ranks[pending] |= (
                (words >> bit_offset) & ((1 << level.width) - 1)
            ) << shift
            if level is self._levels[-1]:
                break
            block_no, block_offset = np.divmod(indices, _BITMAP_BITS_PER_BLOCK)
            blocks = self._gather(
                level.lines_start + block_no * _RANK_BLOCK_DTYPE.itemsize,
                _RANK_BLOCK_DTYPE,
            )
            bitmap = np.unpackbits(blocks["marks"], axis=1, bitorder="little").view(
                bool
            )
            has_next_chunk = bitmap[np.arange(len(indices)), block_offset]
            indices = blocks["before"] + (
                bitmap & (np.arange(_BITMAP_BITS_PER_BLOCK) < block_offset[:, None])
            ).sum(axis=1)
            indices = indices[has_next_chunk]
            pending = pending[has_next_chunk]
            shift = shift + level.width
        return self._gather(self._symbols_start + ranks * _UINT.itemsize, _UINT)

    def decode(self) -> np.ndarray:
        """Decode all values in order. Each level is read sequentially, so the rank directory isn't needed."""
        high_bits = None
        for level in reversed(self._levels):
            chunks = _unpacked(
                self._read(level.start, level.lines_start - level.start), level.width
            )
            ranks = chunks[: level.count].astype(np.uint32)
            if high_bits is not None:
                blocks = np.frombuffer(
                    self._read(level.lines_start, level.end - level.lines_start),
                    _RANK_BLOCK_DTYPE,
                )
                continuation_indices = np.flatnonzero(
                    np.unpackbits(blocks["marks"], bitorder="little").view(bool)
                )
                ranks[continuation_indices] |= high_bits << level.width
            high_bits = ranks
        return np.frombuffer(
            self._read(self._symbols_start, _UINT.itemsize * self._n_symbols), _UINT
        ).take(high_bits)

    def _gather(self, offsets: np.ndarray, dtype: np.dtype) -> np.ndarray:
        """Read one ``dtype`` item at each byte offset, fetching only the required pages, once each."""
        page_no, page_offset = np.divmod(
            (offsets[:, None] + np.arange(dtype.itemsize)).ravel(), _PAGE_BYTES
        )
        page_ids, page_index = np.unique(page_no, return_inverse=True)
        pages = b"".join(
            self._read(page * _PAGE_BYTES, _PAGE_BYTES).ljust(_PAGE_BYTES)
            for page in page_ids.tolist()
        )
        return np.frombuffer(pages, np.uint8)[
            page_index * _PAGE_BYTES + page_offset
        ].view(dtype)


def _rank_by_frequency(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct values by descending frequency, their counts, and the rank of each input value."""
    if (max_value := int(values.max(initial=0))) > _TABLE_LIMIT:
        symbols, symbol_ids = np.unique(values, return_inverse=True)
    else:
        symbols = np.arange(max_value + 1)
        symbol_ids = values.astype(np.intp)
    counts = np.bincount(symbol_ids, minlength=len(symbols))
    order = np.argsort(-counts, kind="stable")
    rank_by_id = np.empty(len(order), np.uint32)
    rank_by_id[order] = np.arange(len(order))
    observed_ids = order[: np.count_nonzero(counts)]
    return symbols[observed_ids], counts[observed_ids], rank_by_id.take(symbol_ids)


def _pack_chunks(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack each group of eight ``width``-bit chunks into ``width`` bytes, using a 64-bit word."""
    groups = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8)
    words = np.zeros(len(groups), "<u8")
    for i in range(8):
        words |= groups[:, i].astype("<u8") << (i * width)
    return words.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpacked(data: bytes, width: int) -> np.ndarray:
    words = (
        np.pad(
            np.frombuffer(data, np.uint8).reshape(-1, width), ((0, 0), (0, 8 - width))
        )
        .ravel()
        .view("<u8")
    )
    groups = np.empty((len(words), 8), np.uint8)
    for i in range(8):
        groups[:, i] = words >> (i * width)
    return groups.ravel() & ((1 << width) - 1)


def _build_rank_blocks(has_next_chunk: np.ndarray) -> bytes:
    """Serialize the continuation bitmap into blocks, each prefixed with its rank directory entry."""
    blocks = np.zeros(
        -(-len(has_next_chunk) // _BITMAP_BITS_PER_BLOCK), _RANK_BLOCK_DTYPE
    )
    bitmap = np.packbits(
        np.pad(has_next_chunk, (0, -len(has_next_chunk) % _BITMAP_BITS_PER_BLOCK)),
        bitorder="little",
    )
    blocks["marks"] = bitmap.reshape(-1, _BITMAP_BITS_PER_BLOCK // 8)
    blocks["before"][1:] = np.bitwise_count(blocks["marks"]).sum(axis=1).cumsum()[:-1]
    return blocks.tobytes()
