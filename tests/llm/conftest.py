"""Shared corpus and vocabulary fixtures for the text operator tests."""

from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from emberlake.llm.jobs import VOCABULARY_FILE
from emberlake.llm.tokenizer import Vocabulary, vocabulary_path
from emberlake.runtime import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


class Corpus(NamedTuple):
    """A data directory and its documents as ``(doc_id, text, lang, source)`` tuples."""

    folder: str
    rows: list[tuple]


def write_corpus(spark, data_dir: Path, rows: list[tuple]) -> Corpus:
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels = [(row[0], [1, 1, None][i % 3]) for i, row in enumerate(rows)]
    create_small_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return Corpus(str(data_dir), rows)


@pytest.fixture(scope="session")
def sample_corpus(samples) -> Corpus:
    table = pq.read_table(
        samples / "sf0.01" / "documents.parquet",
        columns=["doc_id", "text", "lang", "source"],
    )
    return Corpus(str(samples / "sf0.01"), list(zip(*table.to_pydict().values())))


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> Corpus:
    """Edge cases: nulls in every column, empty and very long texts, duplicate rows and IDs, and column name conflicts."""
    return write_corpus(spark, tmp_path_factory.mktemp("odd corpus"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> Corpus:
    return write_corpus(spark, tmp_path_factory.mktemp("empty corpus"), [])


@pytest.fixture(params=["sample_corpus", "odd_corpus", "empty_corpus"])
def corpus(request) -> Corpus:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary(vocabulary_path(VOCABULARY_FILE))


@pytest.fixture(scope="session")
def plain_ids():
    """A function that returns reference token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(str(vocabulary_path(VOCABULARY_FILE)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
