"""Language identification using one-vs-rest kernel ridge regression with a string kernel.

The Nyström method approximates the full kernel matrix: each training text is compared with only a
few hundred landmark passages. Tasks accumulate the normal equations, whose size is independent of the
number of texts. Scoring multiplies a block of texts by the landmarks and by their coefficients; the
second product is the same for all texts, so it is precomputed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    explode,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from emberlake.functions.names import named, unique_column_name
from emberlake.llm.string_kernel import BLOCK_LIMITS, Landmarks, Spectrum
from emberlake.llm.texts import iter_blocks, map_text_blocks, sanitize_utf8
from emberlake.llm.totals import sum_over_batches
from emberlake.runtime import checkpoint_with_metrics

UNDETERMINED = "und"

# Landmark passage lengths, assigned round-robin. They bound the model size regardless of text length.
_LANDMARK_CHARS = (16, 64, 256)

# Augment each training text with passages of these lengths so the model also handles short texts.
_PASSAGE_CHARS = (12, 60)

_TRAINING_TEXTS_PER_TASK = 1000

_PREDICTION = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """A model fitted by :func:`train_language_model`, with one weight per landmark n-gram and language."""

    languages: tuple[str, ...]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` for the whole text.

        Each language's regression target is 1 for its own texts and 0 for others. The score is the
        highest output, normalized if the positive outputs sum to more than 1. It ranges from 0 to 1
        and is low for mixed-language texts and unknown scripts. Ties are broken by language name.
        A text that is null or has no letters gets ``und`` with score 0, as do all texts if the
        model has no languages.
        """
        return map_text_blocks(
            text, lambda: self._predict_block, _PREDICTION, **BLOCK_LIMITS
        )

    def _predict_block(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return pa.repeat(pa.scalar((UNDETERMINED, 0.0), _PREDICTION), len(texts))
        spectrum = Spectrum.of(texts, self.longest_gram)
        outputs = spectrum.times(self.grams, self.weights.__getitem__)
        clipped = outputs.clip(min=0)
        scores = (clipped.max(axis=1) / clipped.sum(axis=1).clip(min=1)).round(
            6
        ) * spectrum.has_letter
        label_indices = np.where(
            spectrum.has_letter, outputs.round(6).argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], fields=list(_PREDICTION)
        )


def with_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns using :meth:`LanguageModel.predict`.

    Only the text is read, so duplicate rows get the same prediction and other columns may be null.
    Empty input yields empty output.
    """
    temp_column = unique_column_name(docs, "prediction")
    scored_df = docs.withColumn(temp_column, model.predict(named(text_column)))
    return scored_df.withColumns(
        {field.name: col(temp_column)[field.name] for field in _PREDICTION}
    ).drop(temp_column)


def train_language_model(
    docs: DataFrame,
    *,
    texts_per_language: int = 1000,
    n_landmarks: int = 384,
    max_ngram: int = 4,
    ridge: float = 0.05,
    seed: int = 0,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a language classifier on labelled rows whose text contains at least one letter.

    Texts are deduplicated. If no rows qualify, the model has no languages.

    Args:
        texts_per_language: Maximum sample size per language. Texts are sampled by a seeded hash of
            their content, so the sample is independent of ids and partitioning.
        n_landmarks: Total number of landmarks, split evenly across languages.
        max_ngram: The kernel combines character n-grams from length 1 up to this length.
        ridge: L2 penalty on the squared norm of each language's function.

    Raises:
        ValueError: If there are more languages than landmarks.
    """
    labelled_df = docs.select(
        named(label_column).cast("string").alias("lang"),
        named(text_column).alias("text"),
    )
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid_df = valid_df.withColumn(
        "lot", shiftrightunsigned(xxhash64(lit(seed), "text"), 1)
    )
    counts = dict(
        valid_df.groupBy("lang").agg(approx_count_distinct("lot")).take(n_landmarks + 1)
    )
    if len(counts) > n_landmarks:
        raise ValueError(f"there are more languages than the {n_landmarks} landmarks")
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel(
            languages, max_ngram, np.zeros(0, np.uint64), np.zeros((0, 0))
        )

    sample, metrics = checkpoint_with_metrics(
        _sample_per_language(valid_df, counts, texts_per_language), n=F.count("*")
    )
    length = lit(list(_LANDMARK_CHARS))[pmod(-col("place"), lit(len(_LANDMARK_CHARS)))]
    landmarks_df = sample.filter(col("place") <= n_landmarks // len(languages)).select(
        _sample_passage(length)
    )
    passages = pa.array(sorted(row[0] for row in landmarks_df.collect()))
    spectra = [
        Spectrum.of(passages[block], max_ngram)
        for block in iter_blocks(passages, **BLOCK_LIMITS)
    ]
    landmarks = Landmarks.of(spectra)

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        texts = batch["text"]
        batch_spectra = (
            Spectrum.of(texts[block], max_ngram)
            for block in iter_blocks(texts, **BLOCK_LIMITS)
        )
        kernel = np.concatenate(
            [landmarks.kernel(spectrum) for spectrum in batch_spectra]
        )
        targets = np.array(batch["lang"].to_pylist(), object)[:, None] == np.array(
            languages, object
        )
        return kernel.T @ np.hstack([kernel, targets])

    augmented = explode(
        array("text", *[_sample_passage(lit(n_chars)) for n_chars in _PASSAGE_CHARS])
    )
    examples = sample.repartition(1 + metrics["n"] // _TRAINING_TEXTS_PER_TASK).select(
        "lang", augmented.alias("text")
    )
    equations = sum_over_batches(
        examples,
        compute_normal_equations,
        (len(passages), len(passages) + len(languages)),
    )
    landmark_kernel = np.concatenate(
        [landmarks.kernel(spectrum) for spectrum in spectra]
    )
    coefficients = solve_nystrom_ridge(
        landmark_kernel, *np.hsplit(equations, [len(passages)]), ridge
    )
    return LanguageModel(
        languages, max_ngram, landmarks.grams, landmarks.weights_per_gram(coefficients)
    )


def solve_nystrom_ridge(
    landmark_kernel: np.ndarray, gram: np.ndarray, moments: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve ``(gram + ridge * landmark_kernel) @ x = moments``, even if the landmark kernel is rank-deficient."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    nonzero = eigenvalues > 1e-9 * eigenvalues[-1]
    whitener = eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero])
    return whitener @ np.linalg.solve(
        whitener.T @ gram @ whitener + ridge * np.eye(nonzero.sum()),
        whitener.T @ moments,
    )


def _sample_per_language(
    df: DataFrame, counts: dict[str, int], texts_per_language: int
) -> DataFrame:
    """Select each language's distinct texts with the lowest hashes (``lot``), ranked from 1 in ``place``.

    Pre-filters on a hash cutoff derived from ``counts`` so that only candidate texts are shuffled.
    """
    fractions = [
        min(1.0, (1.5 * texts_per_language + 50) / max(count, 1))
        for count in counts.values()
    ]
    fraction = map_from_arrays(lit(list(counts)), lit(fractions))[col("lang")]
    candidates_df = df.filter(col("lot") <= fraction * 2.0**63).distinct()
    ranked_df = candidates_df.withColumn(
        "place", row_number().over(Window.partitionBy("lang").orderBy("lot", "text"))
    )
    return ranked_df.filter(col("place") <= texts_per_language).withColumn(
        "text", sanitize_utf8(col("text"))
    )


def _sample_passage(n_chars: Column) -> Column:
    """Return a substring of up to ``n_chars`` characters at an offset derived from the text's hash (``lot``)."""
    start = pmod(
        xxhash64("lot", n_chars), greatest(F.length("text") - n_chars + 1, lit(1))
    )
    return substring("text", start.cast("int") + 1, n_chars)
