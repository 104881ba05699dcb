"""Tests for secret scanning. All keys, passwords and digests are synthetic."""

import random
from string import ascii_letters, ascii_lowercase, digits

import pytest

from emberlake.llm import jobs
from emberlake.llm.secret_scan import SecretScanner, mask_secrets, with_secrets
from emberlake.llm.texts import BLOCK_BYTES
from emberlake.llm.tokenizer import vocabulary_path
from tests.comparison import to_sorted_tuples
from tests.llm import plain
from tests.llm.corpus import (
    LONG_TEXT,
    collect_column_by_id,
    sort_rows,
    texts,
    with_conflicting_columns,
)

KINDS = ["assign", "access", "hex"]
FAKE_SECRET_KEY = "q7Zx2LmV9pKd4RtB8wYc1NfH"
FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(vocabulary_path(jobs.RANKS_FILE))


def detect_spans(spark, scanner, values: list[str]) -> list[list[tuple]]:
    spans_per_doc = collect_column_by_id(
        with_secrets(texts(spark, values), scanner), "secrets"
    )
    return [
        [(span.kind, span.start, span.end) for span in spans] for spans in spans_per_doc
    ]


def test_findings_match_reference_patterns(spark, corpus):
    expected = [
        (doc_id, *plain.summarize_spans(plain.find_known_secrets(text), KINDS))
        for doc_id, text, *_ in corpus.rows
    ]
    actual_df = jobs.secret_findings(spark, corpus.folder)
    assert to_sorted_tuples(actual_df.drop("spans")) == sort_rows(expected)
    assert actual_df.filter(
        "sha2(spans, 256) != base_sha256"
    ).isEmpty(), "prose was taken for a secret"


def test_known_formats_match_reference_on_random_fragments(spark, scanner):
    rng = random.Random(1)
    fragments = [
        "token",
        "PASSWD",
        "Api_Key",
        "apikey",
        "ſecret",
        "toKen",
        "AKIA",
        "A1B2C3D4",
        "0123abcdef",
        "xyz",
    ]
    fragments += [*"==::\"'  \n.é\U0001f600"]
    values = [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(4000)
    ]
    actual = [
        [span for span in spans if span[0] in KINDS]
        for spans in detect_spans(spark, scanner, values)
    ]
    assert actual == [plain.find_known_secrets(text) for text in values]
    assert {span[0] for spans in actual for span in spans} == set(KINDS)


@pytest.mark.parametrize(
    "alphabet", [ascii_letters + digits + "+/", ascii_lowercase + digits, ascii_letters]
)
def test_detects_random_keys_of_unknown_format(spark, scanner, alphabet):
    rng = random.Random(2)
    actual = detect_spans(
        spark,
        scanner,
        [f"é use {''.join(rng.choices(alphabet, k=32))} here" for _ in range(300)],
    )
    assert sum(("random", 6, 38) in spans for spans in actual) >= 285


@pytest.mark.parametrize(
    ("symbols", "length"), [("", 16), ("", 19), ("!#$%&*?@^~", 16), ("!#$%&*?@^~", 32)]
)
def test_detects_full_span_of_short_keys_and_passwords_with_symbols(
    spark, scanner, symbols, length
):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(ascii_letters + digits + symbols, k=length))
        for _ in range(300)
    ]
    actual = detect_spans(spark, scanner, [f"é use {key} here" for key in keys])
    assert sum(spans == [("random", 6, 6 + length)] for spans in actual) >= 285


def test_password_masking_preserves_surrounding_text(spark, scanner):
    templates = [
        "use (%s).",
        "myToken=%s",
        "PASSWORD=%s",
        '{"pw":"%s"}',
        "login(%s)",
        "https://example.com/a?k=%s&page=2",
    ]
    values = [
        template % secret
        for secret in ("q7Z!x2'L#mV9;pK(d4R", FAKE_SECRET_KEY)
        for template in templates
    ]
    assert (
        collect_column_by_id(mask_secrets(texts(spark, values), scanner), "text")
        == [template % "[SECRET]" for template in templates] * 2
    )


def test_ignores_code_urls_emails_and_timestamps(spark, scanner):
    non_secrets = [
        "for(i=0;i<n2;i++){x1[i]=y2[i]*z3;}",
        "https://example.com/wiki/%C3%A9t%C3%A9?lang=fr&page2=3#top",
        "jane.doe42@mail2.example.com",
        "2025-06-23T06:00:00.000Z",
        "i18n.toLocaleString(x1,y1)",
        "{0x1d6a8:0x3b1,0x1d6a9:0x3b2}",
        r"b'\x1f\x8b\x08ϊ'",
        '{"id":"a1b2","n":3,"ok":["c3d4","e5f6"]}',
    ]
    assert detect_spans(spark, scanner, non_secrets) == [[] for _ in non_secrets]


def test_ignores_digests_identifiers_and_words(spark, scanner):
    non_secrets = [
        "id 123e4567-e89b-12d3-a456-426614174000",
        "/orders/123E4567-E89B-12D3-A456-426614174000/items",
        "9233A8ECF7C5B09FE5949719B6B82BC439E9329B",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        f"integrity sha256-{FAKE_SECRET_KEY}",
        f"WARC-Payload-Digest: sha1:{FAKE_SECRET_KEY.upper()}",
        f"data:image/png;base64,{FAKE_SECRET_KEY}",
        "getHTTPResponseCode2ForUser x86_64-pc-linux-gnu-gcc MAX_IO_TX_RX_Q_SZ_V2_X_Y",
        "Zupfschtzpfkeitzupftzpf 12345678901234567890123",
    ]
    assert detect_spans(spark, scanner, non_secrets) == [[] for _ in non_secrets]


def test_scans_every_block_of_large_batch(spark, scanner):
    n_chars = BLOCK_BYTES // 50
    text_expr = f"lpad('token=abcdef', {n_chars} + int(id)) AS text"
    docs_df = spark.range(200, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    actual = collect_column_by_id(with_secrets(docs_df, scanner), "secrets")
    assert [[span.end for span in spans] for spans in actual] == [
        [n_chars + i] for i in range(200)
    ]


def test_chars_per_token_threshold_controls_detection(spark, scanner):
    values = ["international2understanding3responsibility", FAKE_SECRET_KEY]
    strict_scanner = SecretScanner(
        vocabulary_path(jobs.RANKS_FILE), max_chars_per_token=20
    )
    assert [len(spans) for spans in detect_spans(spark, scanner, values)] == [0, 1]
    assert [len(spans) for spans in detect_spans(spark, strict_scanner, values)] == [
        1,
        1,
    ]


def test_masking_changes_only_secrets(spark, scanner):
    cases = {
        f'\U0001f600 token = "{"ab12" * 8}" end': '\U0001f600 token = "[SECRET]" end',
        f"{FAKE_ACCESS_KEY} and {FAKE_SECRET_KEY}": "[SECRET] and [SECRET]",
        f"{LONG_TEXT} passwd:hunter22 é": f"{LONG_TEXT} passwd:[SECRET] é",
        "\U0001f600 secret=abcdef\n" * 20_000: "\U0001f600 secret=[SECRET]\n" * 20_000,
        FAKE_SECRET_KEY * 50_000: "[SECRET]",
        "token: short": "token: short",
        "": "",
        None: None,
    }
    docs_df = with_conflicting_columns(texts(spark, list(cases)))
    masked_df = mask_secrets(docs_df, scanner)
    assert masked_df.columns == docs_df.columns and collect_column_by_id(
        masked_df, "text"
    ) == list(cases.values())
