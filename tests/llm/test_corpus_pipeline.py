"""Test each stage of the corpus pipeline by validating its output against its input."""

from collections import Counter

import pytest

import corpus_pipeline
from emberlake.llm.jobs import read_table
from tests.comparison import to_sorted_tuples
from tests.llm import plain
from tests.llm.corpus import SYLLABLES, documents, sort_rows, prose


def test_each_stage_produces_expected_output(spark, corpus, plain_ids, tmp_path):
    packed_rows = corpus_pipeline.run(spark, corpus.folder, str(tmp_path)).collect()
    stage_outputs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        docs.dtypes == read_table(spark, corpus.folder, "documents").dtypes
        for docs in stage_outputs
    )
    identified, deduplicated, cleaned, mixed = (
        to_sorted_tuples(docs, "doc_id", "text") for docs in stage_outputs
    )

    with_letters = Counter(
        row[:2] for row in corpus.rows if any(map(str.isalpha, row[1] or ""))
    )
    assert Counter(identified) <= with_letters
    assert all(
        len(plain.words(text)) < 4 for _, text in with_letters - Counter(identified)
    )

    components = plain.groups([plain.simhash(text) for _, text in identified], 2)
    assert set(deduplicated) <= set(identified)
    assert Counter(
        components[plain.simhash(text)] for _, text in deduplicated
    ) == Counter(set(components.values()))

    assert [doc_id for doc_id, _ in cleaned] == [doc_id for doc_id, _ in deduplicated]
    assert {row for row in deduplicated if not plain.find_known_secrets(row[1])} == set(
        cleaned
    ) & set(deduplicated)
    assert not any(plain.find_known_secrets(text) for _, text in cleaned)
    assert stage_outputs[2].filter("n_chars != length(text)").isEmpty()

    assert set(mixed) <= set(cleaned) and set(Counter(mixed).values()) <= {1, 2, 3}

    expected = [
        piece
        for doc_id, text in mixed
        for piece in plain.split_into_pieces(doc_id, [*plain_ids(text), 0], 2048)
    ]
    assert sort_rows([tuple(row[:5]) for row in packed_rows]) == sort_rows(expected)
    assert sum(plain.validated_sequence_lengths(packed_rows, 2048)) == sum(
        len(row.ids) // 4 for row in packed_rows
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_handle_unfiltered_edge_cases(spark, odd_corpus, stage):
    docs = read_table(spark, odd_corpus.folder, "documents")
    result = stage(spark, docs, odd_corpus.folder)
    output_counts, input_counts = (
        Counter(row.doc_id for row in df.collect()) for df in (result, docs)
    )
    blank_doc_counts = [output_counts[doc_id] for doc_id in (1, 2, 3)]
    assert output_counts and set(output_counts) <= set(input_counts)
    assert blank_doc_counts == {
        corpus_pipeline.drop_near_duplicates: [1, 0, 0],
        corpus_pipeline.mix_sources: [0, 0, 0],
    }.get(stage, [1, 1, 1])


def test_drops_unknown_scripts_and_fills_missing_languages(spark):
    labelled = [
        (3 * i + n, prose(i, 40, lang), lang)
        for i in range(20)
        for n, lang in enumerate(SYLLABLES)
    ]
    docs = documents(
        spark,
        [*labelled, (100, prose(77, 30, "bb")), (101, "这是 一段 没有 学过 的 文字")],
    )
    actual = to_sorted_tuples(
        corpus_pipeline.identify_language(spark, docs, ""), "doc_id", "lang"
    )
    assert actual == [*((doc_id, lang) for doc_id, _, lang in labelled), (100, "bb")]


def test_unlabelled_corpus_keeps_all_texts_with_letters(spark):
    docs = documents(spark, [(1, "some words"), (2, "123"), (3, None)])
    assert to_sorted_tuples(
        corpus_pipeline.identify_language(spark, docs, ""), "doc_id"
    ) == [(1,)]


def test_packing_preserves_input_order(spark, tmp_path):
    docs = spark.range(40, numPartitions=4).selectExpr(
        "39 - id AS doc_id", "repeat(md5(string(id)), int(id)) AS text"
    )
    docs.write.parquet(str(tmp_path / "mixed"))
    for input_df in (docs, spark.read.parquet(str(tmp_path / "mixed"))):
        packed_df = corpus_pipeline.pack_sequences(spark, input_df, "")
        assert [
            doc_id
            for _, doc_id in to_sorted_tuples(packed_df, "training_order", "doc_id")
        ] == list(range(39, -1, -1))
