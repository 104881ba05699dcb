"""Tests for PII detection and masking. All addresses and numbers are synthetic or published examples."""

import random

from emberlake.llm import jobs
from emberlake.llm.personal_data import (
    Recognizer,
    mask_personal_data,
    with_personal_data,
)
from tests.comparison import to_sorted_tuples
from tests.llm import plain
from tests.llm.corpus import (
    collect_column_by_id,
    sort_rows,
    texts,
    with_conflicting_columns,
)

KINDS = ["email", "ip", "card", "phone"]


def detect_spans(spark, values: list[str], **options) -> list[list]:
    return collect_column_by_id(
        with_personal_data(texts(spark, values).repartition(2), **options),
        "personal_data",
    )


def test_findings_match_reference_patterns(spark, corpus):
    expected = [
        (doc_id, *plain.summarize_spans(plain.personal_data(text), KINDS))
        for doc_id, text, *_ in corpus.rows
    ]
    assert to_sorted_tuples(
        jobs.personal_data_findings(spark, corpus.folder).drop("spans")
    ) == sort_rows(expected)


def test_core_pii_types_match_reference_on_random_fragments(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b.c",
        "x@y.z",
        "0",
        "1.2",
        "255.",
        "256",
        "0007.",
        "4111",
        " 1111",
        "4111111111111111",
        "+49 30",
    ]
    fragments += [" version ", " order ", *"@@...--_+()  9\né\U0001f600٣"]
    values = [
        "".join(rng.choices(fragments, k=rng.randint(0, 50))) for _ in range(5000)
    ]
    actual = [
        [tuple(span[:3]) for span in spans if span.kind in KINDS]
        for spans in detect_spans(spark, values)
    ]
    assert actual == [plain.personal_data(text) for text in values]
    assert {span[0] for spans in actual for span in spans} == set(KINDS)


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        "4111 1111 1111 1111": [("card", 0.7)],
        "4111 1111 1111 1112": [],
        "Visa: 4111-1111-1111-1111": [("card", 1.0)],
        "4111111111111111 is the order": [("card", 0.5)],
        "cardigan 4111111111111111": [("card", 0.7)],
        "card" + " x" * 30 + " 4111111111111111": [("card", 0.7)],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.8)],
        "IBAN BE68 5390 0754 7034 BIC": [("iban", 1.0)],
        "DE89370400440532013001": [],
        "378282246310005": [],
        "amex 378282246310005": [("short_card", 0.6)],
        "(202) 555-0147": [],
        "TÉLÉPHONE (202) 555-0147": [("national_phone", 0.6)],
        "call +1 (202) 555-0147": [("phone", 1.0)],
        "SSN 123-45-6789": [("ssn", 0.6)],
        "SSN 666-45-6789": [],
        "version 1.2.3.4": [("ip", 0.5)],
    }
    actual = detect_spans(spark, list(cases))
    assert {
        text: [(span.kind, span.score) for span in spans]
        for text, spans in zip(cases, actual)
    } == cases


def test_context_keyword_applies_across_intervening_numbers(spark):
    cases = {
        "SSN: 123-45-6789, 234-56-7890": "SSN: [SSN], [SSN]",
        "SSN: 666-45-6789, 234-56-7890": "SSN: 666-45-6789, [SSN]",
        "123-45-6789, 234-56-7890 (SSN)": "[SSN], [SSN] (SSN)",
        "call 202-555-0147 or 202-555-0148": "call [NATIONAL_PHONE] or [NATIONAL_PHONE]",
        "Amex exp 12/25: 378282246310005": "Amex exp 12/25: [SHORT_CARD]",
    }
    assert collect_column_by_id(
        mask_personal_data(texts(spark, list(cases))), "text"
    ) == list(cases.values())


def test_context_window_is_forty_characters_per_side_at_any_offset(spark):
    cases = {}
    for prefix in ("\U0001f600" * n for n in (0, *range(965, 1030, 4))):
        for distance in (40, 41):
            filler = " 666-45-6789 ".center(distance - len("ssn"), "\n")
            cases[f"{prefix}ssn{filler}123-45-6789"] = cases[
                f"{prefix}123-45-6789{filler}ssn"
            ] = int(distance == 40)
    assert [len(spans) for spans in detect_spans(spark, list(cases))] == list(
        cases.values()
    )


def test_recognizers_and_min_score_are_configurable(spark):
    badge_recognizer = Recognizer("badge", "B-[A-Z]{3}", 0.5, supporting="badge")
    actual = detect_spans(
        spark,
        ["B-ABC a@b.c", "badge B-ABC"],
        recognizers=[badge_recognizer],
        min_score=0.7,
    )
    assert [[tuple(span) for span in spans] for spans in actual] == [
        [],
        [("badge", 6, 11, 0.8)],
    ]


def test_long_runs_and_many_spans_do_not_overflow_or_hang(spark):
    values = [
        "7" * 10**6,
        "a" * 10**6 + "@",
        "1 " * 10**5,
        "a@b" + ".c" * 10**5,
        "é a@b.c" * 30_000,
    ]
    *empty_results, long_email_spans, repeated_email_spans = detect_spans(spark, values)
    assert empty_results == [[], [], []] and [
        span.end for span in long_email_spans
    ] == [len(values[3])]
    assert [span.start for span in repeated_email_spans] == list(
        range(2, len(values[4]), 7)
    )


def test_masking_merges_overlapping_spans(spark):
    cases = {
        "\U0001f600 a@b.c, 10.0.0.1.": "\U0001f600 [EMAIL], [IP].",
        "root@10.0.0.1 +44 20 7946 0958": "[EMAIL] [PHONE]",
        "nothing 123": "nothing 123",
        None: None,
    }
    docs_df = with_conflicting_columns(texts(spark, list(cases)))
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns and collect_column_by_id(
        masked_df, "text"
    ) == list(cases.values())


def test_plan_has_no_python_udf_or_shuffle(spark, sample_corpus, capsys):
    jobs.personal_data_findings(spark, sample_corpus.folder).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
