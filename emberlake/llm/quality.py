"""Filter documents with a decision list over text statistics: two fixed rules, then learned rules."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from emberlake.functions.names import named, unique_column_name
from emberlake.llm.decision_list import (
    MAX_TRAINING_ROWS,
    Rule,
    first_match,
    learn_rules,
)
from emberlake.llm.texts import map_texts, iter_word_batches
from emberlake.runtime import checkpoint

# The ASCII characters included in each count.
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "n_digits": b"0123456789",
    "n_stops": b".",
    "n_exclamations": b"!?",
}
_WHITE_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

COUNTS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)

# Ratio features for rule learning, as (numerator, denominator) count columns.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
}

BASE_RULES = ("n_words < 50", "100 * n_repeat_words > 50 * n_words")


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace the :data:`COUNTS` and :data:`FEATURES` columns, computed over each full text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by repeated word trigrams, including the first occurrence.

    Null text is treated as empty: its counts are 0, and features with a zero denominator are null.
    Rows are processed independently, so duplicate rows get the same statistics and empty input
    produces empty output.
    """
    counts_column = unique_column_name(docs, "counts")
    with_counts = docs.withColumn(
        counts_column,
        map_texts(
            named(text_column),
            _count_text_statistics,
            pa.struct(dict.fromkeys(COUNTS, pa.int64())),
        ),
    )
    flattened = with_counts.withColumns(
        {name: col(counts_column)[name] for name in COUNTS}
    ).drop(counts_column)
    return flattened.withColumns(
        {name: try_divide(*operands) for name, operands in FEATURES.items()}
    )


def learn_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    *,
    base_rules: Sequence[str] = BASE_RULES,
    max_training_rows: int = MAX_TRAINING_ROWS,
    id_column: str = "doc_id",
    label_column: str = "quality",
) -> list[Rule]:
    """Learn rules to reject low-quality documents (label 0) that pass ``base_rules``.

    The rules are fitted on at most ``max_training_rows`` labelled documents. Null labels, null ids
    and ids with conflicting labels are excluded. Returns no rules unless the training data contains
    both classes.
    """
    is_bad = named(label_column).cast("int") == 0
    labels_by_id = labels.groupBy(named(id_column).alias("id")).agg(
        F.min(is_bad).alias("is_bad"), F.max(is_bad).alias("any")
    )
    consistent_labels = checkpoint(
        labels_by_id.filter(col("is_bad") == col("any")).drop("any")
    ).hint("merge")
    passing_docs = statistics.filter(~_fails_any(base_rules)).select(
        named(id_column).alias("id"), *FEATURES
    )
    return learn_rules(
        passing_docs.join(consistent_labels, "id"),
        list(FEATURES),
        col("is_bad"),
        max_training_rows=max_training_rows,
    )


def with_verdicts(
    statistics: DataFrame, rules: Sequence[Rule], base_rules: Sequence[str] = BASE_RULES
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rejected_by`` (the text of the first matching rule).

    ``base_rules`` are SQL conditions and are evaluated first. A rule doesn't match if a feature it
    tests is null. Existing columns with the same names are replaced.
    """
    ordered_rules = [(rule, expr(rule)) for rule in base_rules] + [
        (str(rule), rule.condition()) for rule in rules
    ]
    rejection_reason = first_match(ordered_rules)
    verdicts = {
        "base_failed": _fails_any(base_rules),
        "kept": rejection_reason.isNull(),
        "rejected_by": rejection_reason,
    }
    return statistics.withColumns(verdicts)


def _fails_any(conditions: Sequence[str]) -> Column:
    return first_match(
        [(condition, expr(condition)) for condition in conditions]
    ).isNotNull()


def _count_text_statistics(data: bytes) -> dict[str, int]:
    vocabulary = defaultdict(count().__next__)
    word_ids = np.fromiter(
        map(vocabulary.__getitem__, chain.from_iterable(iter_word_batches(data))),
        np.int64,
    )
    line_counts = Counter(filter(bytes.strip, data.split(b"\n")))
    return {
        "n_words": len(word_ids),
        "word_chars": len(data.translate(None, _WHITE_SPACE_AND_CONTINUATION_BYTES)),
        "n_distinct_words": len(vocabulary),
        "n_repeat_words": _count_repeated_ngram_words(word_ids),
        "n_lines": line_counts.total(),
        "n_dup_lines": line_counts.total() - len(line_counts),
    } | {
        name: len(data) - len(data.translate(None, characters))
        for name, characters in _CHARACTER_CLASSES.items()
    }


def _count_repeated_ngram_words(word_ids: np.ndarray) -> int:
    """Count the words covered by repeated trigrams, given zero-based word ids.

    Bigrams are mapped to dense ids first, so trigram keys don't overflow and collide.
    """
    if len(word_ids) < 4:
        return 0
    bigram_ids = np.unique(
        word_ids[:-2] * len(word_ids) + word_ids[1:-1], return_inverse=True
    )[1]
    _, trigram_ids, trigram_counts = np.unique(
        bigram_ids * len(word_ids) + word_ids[2:],
        return_inverse=True,
        return_counts=True,
    )
    return np.count_nonzero(
        np.convolve(trigram_counts[trigram_ids] > 1, np.ones(3, np.int8))
    )
