"""Test that word-by-word encoding produces exactly the same token IDs as the reference tokenizer."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from emberlake.llm import tokenizer
from emberlake.llm.texts import iter_blocks

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!'/-aZsé9 \u0085 　 ᠎​\x1c\x00\x7f世\U0001f600",
    "'ll",
    "<|endoftext|>",
]


def split(ids: np.ndarray, end_offsets: np.ndarray) -> list[list[int]]:
    return [part.tolist() for part in np.split(ids, end_offsets[:-1])]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return vocabulary.encoder(end_id=7)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_token_ids_match_reference_for_arbitrary_text(encoder, plain_ids, texts):
    sliced = pa.array(["before", *texts, "after"])[1:-1]
    assert split(*encoder.encode(sliced)) == [[*plain_ids(text), 7] for text in texts]


def test_word_cache_eviction_does_not_change_token_ids(
    vocabulary, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokenizer, "_MEMO_BYTES", 10)
    encoder = vocabulary.encoder(end_id=0)
    for text in ["one two three", "three four, one", ""]:
        assert split(*encoder.encode(pa.array([text]))) == [[*plain_ids(text), 0]]


def test_other_vocabulary_types_fall_back_to_full_text_encoding():
    path = tokenizer.vocabulary_path("word_bpe_49k.json")
    texts = ["Hello,  World's END.", ""]
    expected = [
        [*Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert (
        split(*tokenizer.Vocabulary(path).encoder(end_id=1).encode(pa.array(texts)))
        == expected
    )


def test_blocks_respect_byte_and_row_limits_and_cover_all_rows():
    texts = pa.array(["aa", "b", "cccccc", "", "", "", "dd"])
    assert [(block.start, block.stop) for block in iter_blocks(texts, 3, 2)] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 7),
    ]
