"""Test source mixing: targets against a brute-force reference, and training order against the schedule integrals."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from emberlake.llm import curriculum, jobs
from emberlake.llm.curriculum import plan_mix, schedule_inverse_cdf
from emberlake.runtime import create_small_dataframe
from tests.comparison import to_sorted_tuples
from tests.llm import plain
from tests.llm.corpus import documents, sort_rows, prose, with_conflicting_columns


def make_schedules_df(spark, *rows):
    return create_small_dataframe(spark, rows, "source string, weights array<double>")


def test_each_source_is_sampled_to_its_target_size(spark, corpus):
    rows = jobs.curriculum_mix(spark, corpus.folder).collect()
    doc_sizes = [
        (doc_id, source, len(plain.words(text)))
        for doc_id, text, _, source in corpus.rows
    ]
    assert sort_rows([(row.doc_id, row.source, row.size) for row in rows]) == sort_rows(
        doc_sizes
    )
    sources = sorted(
        {source for _, source, _ in doc_sizes}, key=lambda name: (name is None, name)
    )
    sizes = {
        name: sum(size for _, source, size in doc_sizes if source == name)
        for name in sources
    }
    targets = plain.allocate_budget(
        sizes,
        {name: i % 3 + 1 for i, name in enumerate(sources)},
        sum(sizes.values()),
        3,
    )
    for name in sources:
        source_rows = [row for row in rows if row.source == name]
        assert all(
            row.source_size == sizes[name]
            and row.target == pytest.approx(targets[name])
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[name])
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken in (0, row.size, 2 * row.size, 3 * row.size)
            for row in source_rows
        )


def test_short_documents_correct_target_error_from_long_document(spark, either_join):
    sizes = [
        (f"s{source}", size) for source in range(12) for size in [300, 300] + [10] * 60
    ]
    docs = documents(
        spark,
        [(i, prose(i, size), None, source) for i, (source, size) in enumerate(sizes)],
    )
    weights = make_schedules_df(spark, *[(f"s{source}", [1.0]) for source in range(12)])

    def get_target_errors(mix):
        return dict(mix.draws.groupBy("source").agg(1800 - F.sum("size")).collect())

    mix = plan_mix(docs, weights, share=1.5)
    before = get_target_errors(plan_mix(docs, weights, share=1.5, tolerance=1.0))
    after = get_target_errors(mix)
    assert min(before.values()) < -10 and max(before.values()) > 10
    assert after == dict.fromkeys(before, 0)
    assert {row.copies for row in mix.documents.collect()} == {1, 2}
    draws = sorted(mix.draws.collect(), key=lambda row: row.position)
    assert [row.position for row in draws] == list(
        accumulate((row.size for row in draws[:-1]), initial=0)
    )
    for source in before:
        epochs = [row.epoch for row in draws if row.source == source]
        assert epochs == sorted(epochs)


def test_schedule_inverse_cdf_matches_analytic_values(spark):
    cases = [
        ([1.0, 1.0], 0.3, 0.3),
        ([0.0, 2.0], 0.25, 0.5),
        ([2.0, 0.0], 0.75, 0.5),
        ([2.0, 0.0], 1.0, 1.0),
        ([0.0, 0.0, 4.0], 0.25, 0.75),
        ([1.0, 0.0, 0.0, 1.0], 0.625, 2.5 / 3),
    ]
    cases_df = create_small_dataframe(
        spark, cases, "weights array<double>, fraction double, expected double"
    )
    for row in cases_df.withColumn(
        "time", schedule_inverse_cdf(col("weights"), col("fraction"))
    ).collect():
        assert row.time == pytest.approx(row.expected)


def test_mix_follows_schedules_throughout_training(spark, either_join):
    docs = documents(
        spark,
        [(i, prose(i, 10), None, "early" if i % 2 else "late") for i in range(400)],
    )
    mix = plan_mix(
        docs, make_schedules_df(spark, ("early", [1.0, 0.0]), ("late", [0.0, 1.0]))
    )
    ordered_rows = mix.in_training_order().collect()
    assert [row.position for row in ordered_rows] == list(range(0, 4000, 10))
    for n_seen, n_late in enumerate(
        accumulate(row.source == "late" for row in ordered_rows), start=1
    ):
        assert n_late == pytest.approx(200 * (n_seen / 400) ** 2, abs=1.5)


def test_small_source_is_capped_at_max_epochs_and_epochs_are_sequential(spark):
    sources = ["small"] * 2 + ["large"] * 30 + ["unlisted"] * 8
    docs = documents(
        spark, [(i, prose(i, 10), None, source) for i, source in enumerate(sources)]
    )
    draws = plan_mix(
        docs, make_schedules_df(spark, ("small", [9.0]), ("large", [1.0])), max_epochs=2
    ).draws.collect()
    assert Counter(row.source for row in draws) == {"small": 4, "large": 36}
    epochs = [
        row.epoch
        for row in sorted(draws, key=lambda row: row.position)
        if row.source == "large"
    ]
    assert epochs == [0] * 30 + [1] * 6


def test_oversized_budget_repeats_all_data_up_to_max_epochs(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, "c"), (3, None)])
    mix = plan_mix(
        with_conflicting_columns(docs),
        make_schedules_df(spark, (None, [1.0])),
        share=10,
        max_epochs=2,
    )
    rows = mix.in_training_order().collect()
    assert Counter((row.doc_id, row.text, row.key) for row in rows) == {
        (1, "a b", "extra"): 4,
        (None, "c", "extra"): 2,
    }


def test_hot_key_handling_does_not_change_results(spark, monkeypatch, either_join):
    rows = [
        (i, prose(i, 5), None, "s") if i % 3 else (None, "the same", None, None)
        for i in range(90)
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "count", lit("extra")
    )
    mix = plan_mix(docs, make_schedules_df(spark, ("s", [1.0]), (None, [1.0])))
    baseline = mix.in_training_order().collect()
    monkeypatch.setattr(curriculum, "DRAWS_PER_KEY", 10)
    assert sum(row.doc_id is None for row in baseline) == 90
    assert mix.in_training_order().collect() == baseline


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = documents(
        spark, [(i, prose(i, 5 + i % 7), None, f"s{i % 2}") for i in range(60)]
    )
    weights = make_schedules_df(spark, ("s0", [1.0, 2.0]), ("s1", [3.0]))

    def get_training_order(df, seed):
        return to_sorted_tuples(
            plan_mix(df, weights, seed=seed).draws, "position", "doc_id"
        )

    assert (
        get_training_order(docs.repartition(7), 0)
        == get_training_order(docs, 0)
        != get_training_order(docs, 1)
    )


@pytest.mark.parametrize(
    "weights", [[[-1.0]], [[1.0, float("nan")]], [[1.0, None]], [[1.0], [2.0]]]
)
def test_rejects_invalid_schedules(spark, weights):
    with pytest.raises(ValueError, match="schedule"):
        plan_mix(
            documents(spark, [(1, "a", None, "s")]),
            make_schedules_df(spark, *[("s", w) for w in weights]),
        )
