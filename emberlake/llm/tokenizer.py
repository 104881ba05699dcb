"""Tokenize text using a vocabulary file from the ``tokenizers`` library.

Token ids are packed into binary values as little-endian unsigned 32-bit integers. Spark can slice,
concatenate and checksum these without unpacking individual ids, and a data loader can read them
with ``numpy.frombuffer``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column

from emberlake.llm.texts import map_text_blocks

ID_TYPE = np.dtype("<u4")

# Each task clears its cache of encoded words once the cache exceeds this many bytes.
_MEMO_BYTES = 32 << 20

_WORDS_PER_CALL = 256


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class Vocabulary:
    """A ``tokenizers`` file, read once and serialized with the tasks so executors need no local copy.

    Special token strings in the input are encoded as ordinary text. Truncation and padding are disabled.
    """

    def __init__(self, path: str | Path) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = _encodes_words_independently(json.loads(self._definition))

    def encoder(self, end_id: int) -> Encoder:
        """Create a per-task encoder that appends ``end_id`` to every text."""
        return Encoder(self._definition, self._by_word, end_id)

    def token_ids(self, text: Column, end_id: int) -> Column:
        """Encode ``text`` as one binary value of token ids followed by ``end_id``. Null is treated as empty."""

        def create_mapper() -> Callable[[pa.Array], pa.Array]:
            encoder = self.encoder(end_id)
            return lambda texts: pack_token_ids(*encoder.encode(texts))

        return map_text_blocks(text, create_mapper, pa.binary())


def pack_token_ids(ids: np.ndarray, end_offsets: np.ndarray) -> pa.Array:
    """Pack concatenated token ids into one binary value per text, given each text's end offset."""
    offsets = pa.array(np.concatenate([[0], end_offsets]) * ID_TYPE.itemsize).cast(
        pa.int32()
    )
    values = pa.py_buffer(np.ascontiguousarray(ids, ID_TYPE))
    return pa.Array.from_buffers(
        pa.binary(), len(end_offsets), [None, offsets.buffers()[1], values]
    )


class Encoder:
    """Encodes blocks of texts, caching token ids per distinct word when that does not change the result."""

    def __init__(self, definition: str, by_word: bool, end_id: int) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word, self._end_id = by_word, end_id
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's end offset."""
        if self._by_word:
            words, word_end_indices = _split_into_words(texts)
            id_lists = self._look_up(words)
            end_offsets = id_lists.offsets.to_numpy()[word_end_indices]
        else:
            id_lists = self._encode_each(texts)
            end_offsets = id_lists.offsets.to_numpy()[1:]
        return np.insert(
            id_lists.values.to_numpy(), end_offsets, self._end_id
        ), end_offsets + np.arange(1, len(end_offsets) + 1)

    def _forget(self) -> None:
        self._known_words, self._known_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._known_words.nbytes + self._known_ids.nbytes > _MEMO_BYTES:
            self._forget()
        dict_encoded = words.dictionary_encode()
        cache_indices = (
            pc.index_in(dict_encoded.dictionary, self._known_words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        is_space_prefixed = pc.match_substring_regex(
            dict_encoded.dictionary, r"^ [^\s\pZ\pC]+$"
        ).to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_space_prefixed, self._encode_in_a_row),
            (~is_space_prefixed, self._encode_each),
        ):
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[cache_misses] = len(self._known_words) + np.arange(
                len(cache_misses)
            )
            new_words = dict_encoded.dictionary.take(cache_misses)
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, encode(new_words)])
        return self._known_ids.take(cache_indices[dict_encoded.indices.to_numpy()])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()))

    def _encode_in_a_row(self, words: pa.Array) -> pa.ListArray:
        """Encode space-prefixed words in concatenated batches, then split the ids per word by byte offset."""
        word_list = words.to_pylist()
        batches = (
            "".join(word_list[i : i + _WORDS_PER_CALL])
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), np.uint32)
        unique_ids, inverse_indices = np.unique(ids, return_inverse=True)
        token_bytes = np.array(
            [len(self._tokenizer.id_to_token(i)) for i in unique_ids.tolist()], np.int64
        )
        word_ends = np.cumsum(pc.binary_length(words).to_numpy())
        end_offsets = np.searchsorted(
            np.cumsum(token_bytes[inverse_indices]), word_ends, side="right"
        )
        return pa.ListArray.from_arrays(
            np.concatenate([[0], end_offsets]).astype(np.int32), ids
        )


def _encodes_words_independently(definition: dict) -> bool:
    """Check for plain byte-level BPE, whose pre-tokenizer prevents tokens from crossing word boundaries."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            char in model["vocab"]
            for char in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words and the cumulative word count at the end of each text.

    Splits occur only where the byte-level pre-tokenizer is guaranteed to split too: before whitespace
    that follows a non-whitespace character, and before punctuation that follows an ASCII letter.
    """
    texts = texts.cast(pa.string())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    lag1 = padded[2:-1]
    lag2 = padded[1:-2]
    lag3 = padded[:-3]
    # In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    after_non_whitespace = (
        (lag1 > 0x20) & (lag2 != 0xC2) & ((lag3 < 0xE1) | (lag3 > 0xE3))
    )
    after_letter = ((lag1 | 0x20) >= ord("a")) & ((lag1 | 0x20) <= ord("z"))
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data >= ord("!")) & (data <= ord("/"))
    is_boundary = np.append(
        (after_non_whitespace & is_whitespace) | (after_letter & is_punctuation), True
    )
    is_boundary[offsets - offsets[0]] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    return words, np.searchsorted(word_offsets, offsets[1:] - offsets[0])
