"""Detect and mask personal data (PII) using only built-in expressions, without a shuffle.

A regex finds candidate spans, a validator such as Luhn or mod 97 checks them, and nearby keywords
raise or lower their score. Distinctive formats are detected in any context. Ambiguous numeric
formats are detected only with a supporting keyword nearby.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    conv,
    forall,
    format_string,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
)

from emberlake.functions.arrays import bind_once, prefix_scan
from emberlake.functions.names import named
from emberlake.llm.spans import between, mask_spans, split_into_pages

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
SUPPORT, OPPOSITION = 0.3, -0.2


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of personal data.

    Attributes:
        pattern: A Java regex that must not match the empty string. Its leftmost non-overlapping
            matches are the candidates; substrings of a rejected candidate are not retried.
        score: Base score of a validated match, before context adjustments.
        confirms: Predicate that validates the matched text.
        supporting: Space-separated keywords that add :data:`SUPPORT` when within :data:`CONTEXT_CHARS`.
        opposing: Keywords that add :data:`OPPOSITION`.
        needs: Prefilter, written as the body of a regex character class. Every match must contain
            one of these characters, so texts with none of them can be skipped.
    """

    kind: str
    pattern: str
    score: float
    confirms: Callable[[Column], Column] = isnotnull
    supporting: str = ""
    opposing: str = ""
    needs: str = r"\s\S"


def passes_luhn(digits: Column) -> Column:
    """Return whether a string of digits has a valid Luhn check digit."""
    doubled = translate(digits, "0123456789", "0246813579")

    def add_digit(total: Column, pos_from_end: Column) -> Column:
        return total + substring(
            when(pos_from_end % 2 == 0, doubled).otherwise(digits), -pos_from_end, 1
        ).cast("int")

    return aggregate(sequence(lit(1), F.length(digits)), lit(0), add_digit) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Return whether an IBAN of uppercase letters, digits and spaces has valid check digits (ISO 7064)."""
    characters = regexp_extract_all(
        concat(substr(iban, lit(5)), left(iban, lit(4))), lit(r"\S"), 0
    )

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    return aggregate(characters, lit(0), update_remainder) == 1


def _digit_validator(
    min_digits: int, max_digits: int, check: Callable[[Column], Column] = isnotnull
) -> Callable[[Column], Column]:
    def is_valid(digits: Column) -> Column:
        return when(
            F.length(digits).between(min_digits, max_digits), check(digits)
        ).otherwise(False)

    return lambda match: bind_once(regexp_replace(match, "[^0-9]", ""), is_valid)


def _has_valid_octets(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
_IBAN_PATTERN = "|".join(
    f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

_CARD_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard payment tarjeta visa"
)
_PHONE_WORDS = (
    "call cell fax mobile móvil phone portable tel telefon telephone teléfono téléphone"
)
_ORDER_WORDS = "ean imei invoice isbn order part reference serial sku tracking"

# Repeated groups are possessive so that Java iterates instead of recursing. A match that fails at
# the start of a run fails everywhere in it, so the lookbehinds skip those redundant attempts.
_DIGIT_GROUPS = "[0-9](?:[ -]?[0-9])++"

# These recognizers reach MIN_SCORE even with an opposing keyword nearby.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        supporting="contact correo courriel e-mail email mail mailto write",
        opposing="example git placeholder scp ssh",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        _has_valid_octets,
        supporting="address client host ip login server",
        opposing="build chapter release section version",
        needs="0-9",
    ),
    Recognizer(
        "card",
        _DIGIT_GROUPS,
        0.7,
        _digit_validator(16, 19, passes_luhn),
        _CARD_WORDS,
        _ORDER_WORDS,
        "0-9",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _digit_validator(8, 15),
        _PHONE_WORDS,
        _ORDER_WORDS,
        "0-9",
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        f"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{_IBAN_PATTERN})(?![A-Za-z0-9])",
        0.8,
        passes_mod_97,
        supporting="account bank bic compte cuenta iban konto transfer",
        needs="0-9",
    ),
    Recognizer(
        "short_card",
        _DIGIT_GROUPS,
        0.3,
        _digit_validator(13, 15, passes_luhn),
        _CARD_WORDS,
        _ORDER_WORDS,
        "0-9",
    ),
    Recognizer(
        "national_phone",
        r"(?=[(0-9])(?<![(0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        0.3,
        supporting=_PHONE_WORDS,
        opposing=_ORDER_WORDS,
        needs="0-9",
    ),
    Recognizer(
        "ssn",
        "[0-9]{3}(?<![0-9-]{4})-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.3,
        _is_valid_ssn,
        supporting="security social ssn taxpayer",
        opposing=_ORDER_WORDS,
        needs="0-9",
    ),
)


def find_personal_data_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the personal data spans in the full text, ordered by recognizer and then start offset.

    Each span has a ``kind``, a ``start`` and ``end`` in code points, and a ``score`` from
    ``min_score`` to 1. Spans of different kinds may overlap. Null or empty text yields an empty array.
    """
    spans = concat(
        *[_find_scored_spans(text, recognizer) for recognizer in recognizers]
    )
    passes_prefilter = text.rlike(
        f"[{''.join(sorted({recognizer.needs for recognizer in recognizers}))}]"
    )
    return when(
        passes_prefilter, F.filter(spans, lambda span: span["score"] >= min_score)
    ).otherwise(array())


def with_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
    output_column: str = "personal_data",
) -> DataFrame:
    """Add or replace ``output_column`` with the result of :func:`find_personal_data_spans`.

    Only the text column is read, so duplicate rows get the same spans and other columns may be null.
    Empty input produces empty output.
    """
    return docs.withColumn(
        output_column,
        find_personal_data_spans(named(text_column), recognizers, min_score),
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Replace each detected span with its kind, e.g. ``[EMAIL]``. Other data and null texts are unchanged."""
    text = named(text_column)
    spans = find_personal_data_spans(text, recognizers, min_score)
    return docs.withColumn(
        text_column, mask_spans(text, spans, lambda kind: format_string("[%S]", kind))
    )


def _find_scored_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return validated matches scored by their surrounding context, which may include other candidates."""

    def build_span(offsets: Column, pages: Column) -> Column:
        start, end = offsets["start"], offsets["end"]
        left_context = between(pages, greatest(start - CONTEXT_CHARS, lit(0)), start)
        context = concat_ws(" ", left_context, between(pages, end, end + CONTEXT_CHARS))
        return struct(
            lit(recognizer.kind).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            bind_once(context, lambda context: _score(context, recognizer)).alias(
                "score"
            ),
        )

    def score_if_any(match_offsets: Column) -> Column:
        scored_spans = bind_once(
            split_into_pages(text),
            lambda pages: transform(
                match_offsets, lambda offsets: build_span(offsets, pages)
            ),
        )
        return when(size(match_offsets) > 0, scored_spans).otherwise(array())

    return bind_once(_validated_match_offsets(text, recognizer), score_if_any)


def _validated_match_offsets(text: Column, recognizer: Recognizer) -> Column:
    """Return the ``start`` and ``end`` offsets of each match that passes validation.

    Spark returns the matches and the gaps between them, so offsets are prefix sums of their lengths.
    """

    def compute_offsets(matches: Column, gaps: Column) -> Column:
        def get_offsets_if_valid(end: Column, i: Column) -> Column:
            offsets = struct(
                (end - F.length(matches[i])).alias("start"), end.alias("end")
            )
            return when(recognizer.confirms(matches[i]), offsets)

        segment_lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.filter(
            transform(prefix_scan(segment_lengths, operator.add), get_offsets_if_valid),
            lambda offsets: offsets.isNotNull(),
        )

    def compute_offsets_if_any(matches: Column) -> Column:
        match_offsets = bind_once(
            split(text, recognizer.pattern), lambda gaps: compute_offsets(matches, gaps)
        )
        return when(size(matches) > 0, match_offsets).otherwise(array())

    return bind_once(
        regexp_extract_all(text, lit(recognizer.pattern), 0), compute_offsets_if_any
    )


def _score(context: Column, recognizer: Recognizer) -> Column:
    score = lit(recognizer.score)
    for keywords, adjustment in (
        (recognizer.supporting, SUPPORT),
        (recognizer.opposing, OPPOSITION),
    ):
        if keywords:
            keyword_pattern = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, keywords.split()))})(?!\p{{L}})"
            score += when(context.rlike(keyword_pattern), adjustment).otherwise(0.0)
    return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 6)
