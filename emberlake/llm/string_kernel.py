"""Blended-spectrum presence kernel: the number of distinct character n-grams shared by two texts.

All n-gram lengths from 1 up are weighted equally, and the count is normalized by the geometric mean
of the two texts' distinct n-gram counts. Texts are lowercased first, and each run of characters
other than letters and combining marks is collapsed to one space. See Ionescu, Popescu and Cahill,
"String Kernels for Native Language Identification", 2016.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from emberlake.llm.texts import WINDOW

# A key packs the n-gram hash into its high bits and the text's row index within the block into its low bits.
_ROW_BITS = 8
BLOCK_LIMITS = {"max_rows": 1 << _ROW_BITS, "max_bytes": 1 << 18}

_GRAMS_PER_PRODUCT = 1 << 13
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")


@dataclass(frozen=True)
class Spectrum:
    """N-gram presence features for a block of texts within :data:`BLOCK_LIMITS`.

    Attributes:
        grams: Sorted 56-bit hashes of all n-grams in the block.
        presence: Binary matrix with 1 where an n-gram (row) occurs in a text (column).
        scale: Inverse square root of each text's distinct n-gram count.
        has_letter: Whether each text contains at least one letter.
    """

    grams: np.ndarray
    presence: np.ndarray
    scale: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_gram_length: int) -> Spectrum:
        """Compute the spectrum of ``texts`` without truncating them."""
        characters, rows, has_letter = _normalize_texts(texts.to_pylist())
        keys = np.zeros(0, np.uint64)
        for start in range(0, len(characters), WINDOW):
            window = slice(start, start + WINDOW + max_gram_length - 1)
            keys = np.sort(
                np.concatenate(
                    [
                        keys,
                        *_gram_keys(characters[window], rows[window], max_gram_length),
                    ]
                )
            )
            keys = keys.compress(_run_start_mask(keys))
        hashes = keys >> np.uint64(_ROW_BITS)
        rows = keys.astype(np.uint8)
        is_new = _run_start_mask(hashes)
        presence = np.zeros((np.count_nonzero(is_new), len(texts)), np.uint8)
        presence[is_new.cumsum() - 1, rows] = 1
        return cls(
            hashes[is_new],
            presence,
            1 / np.sqrt(np.bincount(rows, minlength=len(texts))),
            has_letter,
        )

    def times(
        self, grams: np.ndarray, get_rows: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Multiply each text's scaled presence vector by a matrix with one row per entry in the sorted ``grams``."""
        indices = np.searchsorted(grams, self.grams).clip(max=len(grams) - 1)
        shared = np.flatnonzero(grams[indices] == self.grams)
        chunks = np.array_split(shared, 1 + len(shared) // _GRAMS_PER_PRODUCT)
        factors = ((self.presence[chunk], get_rows(indices[chunk])) for chunk in chunks)
        return (
            sum(left.astype(right.dtype).T @ right for left, right in factors)
            * self.scale[:, None]
        )


@dataclass(frozen=True)
class Landmarks:
    """Spectrum of the reference texts that all others are compared against, with ``presence`` bit-packed."""

    grams: np.ndarray
    presence: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(cls, spectra: list[Spectrum]) -> Landmarks:
        """Merge the spectra of several blocks into one set of landmarks."""
        grams = np.unique(np.concatenate([spectrum.grams for spectrum in spectra]))
        scale = np.concatenate([spectrum.scale for spectrum in spectra])
        presence = np.zeros((len(grams), len(scale)), np.uint8)
        start = 0
        for spectrum in spectra:
            presence[
                np.searchsorted(grams, spectrum.grams),
                start : start + len(spectrum.scale),
            ] = spectrum.presence
            start += len(spectrum.scale)
        return cls(grams, np.packbits(presence, axis=1), scale)

    def kernel(self, spectrum: Spectrum) -> np.ndarray:
        """Compute the kernel matrix between texts (rows) and landmarks (columns)."""
        return spectrum.times(self.grams, self._unpacked) * self.scale

    def weights_per_gram(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute the weight matrix W such that ``spectrum.times(W)`` equals ``kernel(spectrum) @ coefficients``."""
        chunks = np.array_split(
            np.arange(len(self.grams)), 1 + len(self.grams) // _GRAMS_PER_PRODUCT
        )
        return np.concatenate(
            [
                self._unpacked(chunk) @ (coefficients * self.scale[:, None])
                for chunk in chunks
            ]
        )

    def _unpacked(self, indices: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            self.presence[indices], axis=1, count=len(self.scale)
        ).astype(np.float32)


def _normalize_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize the texts and pad each with spaces.

    Returns the concatenated code points, the row index of each, and whether each text has a letter.
    """
    padded = [f" {text.lower()} " for text in texts]
    lengths = np.array([len(text) for text in padded])
    starts = lengths.cumsum() - lengths
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    is_present = np.bincount(code_points) > 0
    category = np.zeros(len(is_present), "S1")
    category[is_present] = [
        unicodedata.category(chr(code_point))[0]
        for code_point in np.flatnonzero(is_present)
    ]
    is_letter = category == b"L"
    characters = np.where(
        is_letter | (category == b"M"),
        np.arange(len(is_present), dtype=np.uint32),
        _SPACE,
    )[code_points]
    keep_mask = (characters != _SPACE) | _run_start_mask(characters)
    keep_mask[starts] = True
    rows = np.arange(len(texts)).astype(np.uint8).repeat(lengths)
    return (
        characters[keep_mask],
        rows[keep_mask],
        np.logical_or.reduceat(is_letter[code_points], starts),
    )


def _gram_keys(
    characters: np.ndarray, rows: np.ndarray, max_gram_length: int
) -> list[np.ndarray]:
    hashes = np.zeros(len(characters) + 1, np.uint64)
    keys = []
    for offset in range(min(max_gram_length, len(characters))):
        hashes = (hashes[:-1] + characters[offset:]) * _MULTIPLIER
        packed_keys = (hashes << np.uint64(_ROW_BITS)) | rows[offset:]
        keys.append(packed_keys[rows[: len(packed_keys)] == rows[offset:]])
    return keys


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])
