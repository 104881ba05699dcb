"""Test text statistics against a brute-force reference and evaluate learned rules on held-out rows."""

import random

import pytest
from pyspark.sql.functions import avg, col, lit

from emberlake.llm import jobs, quality
from emberlake.llm.decision_list import Rule, Threshold, first_match, learn_rules
from emberlake.runtime import checkpoint, create_small_dataframe
from tests.comparison import to_sorted_tuples
from tests.llm import plain
from tests.llm.corpus import sort_rows, prose, texts, with_conflicting_columns

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_counts_and_base_rules_match_brute_force(spark, corpus):
    expected_counts = [
        (doc_id, *plain.text_counts(text)) for doc_id, text, *_ in corpus.rows
    ]
    actual_df = checkpoint(jobs.quality_verdicts(spark, corpus.folder))
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected_counts]
    assert to_sorted_tuples(
        actual_df, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == sort_rows(expected)
    assert actual_df.filter(
        "kept AND base_failed OR kept != (rejected_by IS NULL)"
    ).isEmpty()


def test_counts_match_hand_computed_values(spark):
    docs_df = with_conflicting_columns(
        texts(spark, ["a b c x a b c", "a a a a", "é# <\n \né# <\n \né# < \n", "a b"])
    )
    assert to_sorted_tuples(
        quality.with_statistics(docs_df), "doc_id", *COUNT_COLUMNS, "key"
    ) == [
        (0, 7, 7, 0, 0, 6, "extra"),
        (1, 4, 4, 0, 0, 4, "extra"),
        (2, 6, 9, 6, 1, 6, "extra"),
        (3, 1, 3, 0, 0, 0, "extra"),
    ]


def test_learned_rules_generalize_to_holdout_set(spark, samples):
    folder = str(samples / "sf0.1")
    stats_df = checkpoint(
        quality.with_statistics(jobs.read_table(spark, folder, "documents")).drop(
            "text"
        )
    )
    labels_df = jobs.read_table(spark, folder, "labels")
    rules = quality.learn_quality_rules(stats_df, labels_df.filter("doc_id % 2 = 0"))
    holdout_df = (
        quality.with_verdicts(stats_df, rules)
        .filter("NOT base_failed AND doc_id % 2 = 1")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        to_sorted_tuples(
            holdout_df.groupBy("quality").agg(avg(col("kept").cast("int")))
        )
    )
    assert 1 <= len(rules) <= 3 and pass_rates[1] > 0.99 and pass_rates[0] < 0.03


def planted(spark, seed: int, noise: float):
    rng = random.Random(seed)
    points = [
        (rng.random(), rng.random(), rng.random() if i % 9 else None)
        for i in range(4000)
    ]
    rows = [
        (
            *p,
            (p[0] > 0.7 and p[1] <= 0.4 or (p[2] or 0) > 0.9) != (rng.random() < noise),
        )
        for p in points
    ]
    return create_small_dataframe(
        spark, rows, "a double, `b b` double, c double, bad boolean"
    )


def test_recovers_ground_truth_rules_despite_label_noise(spark):
    rules = learn_rules(planted(spark, 1, noise=0.03), ["a", "b b", "c"], col("bad"))
    assert len(rules) <= 3 and all(len(rule.thresholds) <= 3 for rule in rules)
    predicted_bad = first_match(
        [(str(rule), rule.condition()) for rule in rules]
    ).isNotNull()
    assert planted(spark, 2, noise=0).filter(predicted_bad != col("bad")).count() < 40


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    repartitioned_dfs = (planted(spark, 1, noise=0).repartition(n) for n in (1, 5))
    first, second = (
        learn_rules(df, ["a", "b b"], col("bad"), max_training_rows=600)
        for df in repartitioned_dfs
    )
    assert first == second and 0 < sum(rule.n_covered for rule in first) < 150


@pytest.mark.parametrize(
    "labels",
    [[], [0], [1], [None], [0, 1]],
    ids=["none", "bad", "good", "null", "contradicting"],
)
def test_uninformative_labels_produce_no_rules(spark, labels):
    stats_df = quality.with_statistics(texts(spark, [prose(i, 60) for i in range(12)]))
    labels_df = create_small_dataframe(
        spark,
        [(i, label) for i in range(12) for label in labels],
        "doc_id bigint, quality int",
    )
    assert quality.learn_quality_rules(stats_df, labels_df) == []


def test_first_matching_rule_sets_rejection_reason(spark):
    rules = [
        Rule((Threshold("x", True, 0.5),), 9, 1.0),
        Rule((Threshold("x", True, 1e-07),), 9, 1.0),
    ]
    rows = [
        (0, 10, 0.9),
        (1, 60, 0.9),
        (2, 60, 0.5),
        (3, 60, None),
        (4, 60, float("nan")),
    ]
    stats_df = create_small_dataframe(
        spark, rows, "doc_id int, n_words int, x double"
    ).withColumn("n_repeat_words", lit(0))
    reasons = [
        reason
        for _, reason in to_sorted_tuples(
            quality.with_verdicts(stats_df, rules), "doc_id", "rejected_by"
        )
    ]
    assert reasons == ["n_words < 50", "x > 0.5", "x > 1e-07", None, None]
