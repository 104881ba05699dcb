"""Test the string kernel against a brute-force reference, and the classifier on held-out documents."""

import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from emberlake.llm import jobs, string_kernel
from emberlake.llm.language import (
    solve_nystrom_ridge,
    train_language_model,
    with_language,
)
from emberlake.llm.string_kernel import Landmarks, Spectrum
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    SYLLABLES,
    collect_column_by_id,
    documents,
    sort_rows,
    prose,
    texts,
    with_conflicting_columns,
)

TEXTS = ["Kalo mitu, KALO!", "schung 12 kalo", "дора ни", "k", prose(1, 80)]


def reference_kernel(a: str, b: str) -> float:
    def get_ngrams(text: str) -> set[str]:
        text = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        return {text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}

    return len(get_ngrams(a) & get_ngrams(b)) / math.sqrt(
        len(get_ngrams(a)) * len(get_ngrams(b))
    )


@pytest.fixture(scope="module")
def labelled(spark):
    return documents(
        spark, [(i, prose(i, 40, lang), lang) for i in range(60) for lang in SYLLABLES]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


@pytest.mark.parametrize("window", [7, 1 << 20])
def test_kernel_counts_shared_ngrams_across_full_texts(monkeypatch, window):
    monkeypatch.setattr(string_kernel, "WINDOW", window)
    landmarks = Landmarks.of(
        [Spectrum.of(pa.array(batch), 3) for batch in (TEXTS[:1], TEXTS[1:3])]
    )
    spectrum = Spectrum.of(pa.array(TEXTS), 3)
    coefficients = np.array([[1.0, -2.0], [0.5, 3.0], [2.0, 0.0]])
    expected = np.array(
        [[reference_kernel(text, landmark) for landmark in TEXTS[:3]] for text in TEXTS]
    )
    assert np.allclose(landmarks.kernel(spectrum), expected)
    weights = landmarks.weights_per_gram(coefficients)
    assert np.allclose(
        spectrum.times(landmarks.grams, weights.__getitem__), expected @ coefficients
    )


def test_nystrom_matches_exact_kernel_ridge_when_all_texts_are_landmarks():
    train_texts = [*TEXTS, TEXTS[0]]
    kernel = np.array(
        [[reference_kernel(a, b) for b in train_texts] for a in train_texts]
    )
    targets = np.eye(6)[:, :2]
    coefficients = solve_nystrom_ridge(kernel, kernel @ kernel, kernel @ targets, 0.1)
    assert np.allclose(
        kernel @ coefficients,
        kernel @ np.linalg.solve(kernel + 0.1 * np.eye(6), targets),
    )


def test_predicts_known_language_or_undetermined_for_every_row(spark, corpus):
    rows = jobs.language_predictions(spark, corpus.folder).collect()
    expected = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2,
            any(map(str.isalpha, text or "")),
        )
        for doc_id, text, *_ in corpus.rows
    ]
    assert sort_rows(
        [(row.doc_id, row.held_out, row.lang_pred != "und") for row in rows]
    ) == sort_rows(expected)
    assert {row.lang_pred for row in rows} <= {
        "und",
        *(row[2] for row in corpus.rows),
    } - {None}
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_corpus, tmp_path
):
    predicted = to_sorted_tuples(jobs.language_predictions(spark, sample_corpus.folder))
    true_labels = {doc_id: lang for doc_id, _, lang, _ in sample_corpus.rows}
    held_out = {
        doc_id: lang == true_labels[doc_id]
        for doc_id, is_held_out, lang, _ in predicted
        if is_held_out
    }
    assert np.mean(list(held_out.values())) > 0.98
    corrupted_lang = when(col("doc_id").isin(*held_out), "xx").otherwise(col("lang"))
    docs = jobs.read_table(spark, sample_corpus.folder, "documents")
    docs.withColumns({"lang": corrupted_lang, "source": lit("s")}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_sorted_tuples(
        jobs.language_predictions(spark, str(tmp_path)).drop("score")
    ) == [row[:3] for row in predicted]


def test_scores_distinguish_monolingual_mixed_and_unknown_texts(spark, model):
    values = [prose(99, 40, "bb"), prose(99, 20, "aa") + " " + prose(99, 20, "cc")]
    values += ["这是 一段 没有 学过 的 文字", "42", None]
    predicted = with_language(with_conflicting_columns(texts(spark, values)), model)
    monolingual, mixed, unknown, *no_letters = collect_column_by_id(predicted, "score")
    assert (
        monolingual > 0.9
        and 0.3 < mixed < 0.7
        and unknown < 0.3
        and no_letters == [0, 0]
    )


def test_long_text_is_not_truncated(spark, model):
    text = "ka " * 500_000 + prose(5, 200, "cc")
    assert collect_column_by_id(
        with_language(texts(spark, [text]), model), "lang_pred"
    ) == ["cc"]


def test_duplicates_and_partitioning_do_not_change_model(labelled, model):
    retrained = train_language_model(
        labelled.union(labelled.filter("lang = 'aa'")).repartition(5)
    )
    assert retrained.languages == model.languages and np.allclose(
        retrained.weights, model.weights, atol=1e-6
    )


def test_rejects_more_languages_than_landmarks(labelled):
    with pytest.raises(ValueError, match="more languages"):
        train_language_model(labelled, n_landmarks=2)
