"""Detect and mask secrets: known formats by regex, and unknown formats by low token efficiency.

A BPE vocabulary encodes common sequences in natural language and code as long tokens, while random
strings split into tokens of one or two characters. Digests and identifiers also have low token
efficiency but aren't secrets, so they are filtered out first.
"""

from __future__ import annotations

import base64
import math
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, transform

from emberlake.functions.names import named, unique_column_name
from emberlake.llm.spans import mask_spans
from emberlake.llm.texts import map_text_blocks

# Kind -> (pattern, minimum secret length). The secret is the last capture group, or else the whole match.
KNOWN_FORMATS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
}
RANDOM_KIND = "random"

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The standard and URL-safe base64 alphabets, which cover nearly all keys.
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"

# Passwords can also contain symbols, so allow all printable ASCII except space.
_PASSWORD_CHARACTER = "[!-~]"

# A digit next to a letter, or a lowercase-to-uppercase transition. Short candidates and passwords
# with neither are treated as natural language.
_MIXED_CHARACTER_PATTERN = "[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]"

# Random-looking strings that aren't secrets: UUIDs, hex digests from MD5 to SHA-512, ULIDs and hex numbers.
_PUBLIC_ID = re.compile(
    r"(?<![A-Za-z0-9])(?:"
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
    r"|(?i:(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}))"
    r"|[0-7][0-9A-HJKMNP-TV-Z]{25}"
    r"|0x[0-9a-fA-F]{1,8}"
    r")(?![A-Za-z0-9])"
)

# A digest prefixed with its algorithm, as in "sha256-..." and "md5: ...", or the payload of a data URI.
_DIGEST_NAME = r"(?:md5|sha-?(?:1|224|256|384|512)|checksum|digest|etag)"
_NAMED_DIGEST = re.compile(rf"(?i){_DIGEST_NAME}-")
_DIGEST_PREFIX = re.compile(rf"""(?i)(?:{_DIGEST_NAME}["']? ?[:=] ?["']?|;base64,)$""")
_PREFIX_CHARS = 16

# One segment of an identifier or path: a single-case word or camelCase words, with digits only at word boundaries.
_NAME_PART = re.compile(
    r"[0-9]*+(?:[A-Z]++|[a-z]*+(?:[A-Z]{1,6}+[a-z]{2,}+[0-9]{0,3}+)*+[A-Z]{0,4}+)[0-9]*+"
)
_NAME_SEPARATOR = re.compile(
    r"%[0-9A-F]{2}|\\(?i:x[0-9a-f]{2}|u[0-9a-f]{4})|[^A-Za-z0-9]"
)

# These symbols are separators only next to a word. Otherwise the short fragments between them would
# all be mistaken for identifiers.
_INNER_SYMBOL = re.compile("(?<![a-z]{4})(?!%[0-9A-F]{2})[!#$%&*?@^~](?![a-z]{4})")

# Punctuation, adjacent words and quoted keys are part of the sentence, URL or code surrounding a password.
_PUNCTUATION = ".,:;=|()[]{}<>\"'`"
_PUNCTUATION_CLASS = f"[{re.escape(_PUNCTUATION)}]"
_WORD = rf"(?:[a-z]*+(?:[A-Z][a-z]{{2,}}+)++|[a-z]{{3,}}+|[A-Z]{{3,}}+|(?i:{_DIGEST_NAME}|base64))"
_SURROUNDING_WORD = re.compile(
    rf"(?<![A-Za-z0-9]){_WORD}(?={_PUNCTUATION_CLASS})|(?<={_PUNCTUATION_CLASS}){_WORD}(?![A-Za-z0-9])|(?:^|[?&])[a-z]++(?==)"
    r"""|["']\w++["']:|["'],["']"""
)

# BPE merging is slow on very long strings, so they are tokenized in chunks.
_CHUNK_CHARS = 1024

_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "value_start": pa.int32(),
        }
    )
)

Span = tuple[str, int, int, int]


class SecretScanner:
    """Detects secrets in text.

    Args:
        ranks_path: Path to a tiktoken rank file. It is read once and serialized with the tasks.
        min_length: Shorter candidates are scored as if they had this length, so they need the same
            token count and therefore shorter tokens. The defaults require ten tokens, or 1.6
            characters per token for a 16-character candidate.
        max_chars_per_token: Maximum average token length for a candidate to be classified as random.
            Random base64 averages about 1.3, random hex about 1.7 and English about 4. Single-case
            alphabetic strings are always treated as words, since rare languages tokenize just as poorly.
    """

    def __init__(
        self,
        ranks_path: str | Path,
        min_length: int = 20,
        max_chars_per_token: float = 2.0,
    ) -> None:
        self._ranks = Path(ranks_path).read_bytes()
        self._min_length = min_length
        self._max_chars_per_token = max_chars_per_token
        self._formats = {
            kind: (re.compile(pattern, re.ASCII), n)
            for kind, (pattern, n) in KNOWN_FORMATS.items()
        }
        long_key_pattern = f"{_KEY_CHARACTER}{{{min_length},}}"
        # Each token has at least one character, so shorter strings can't reach the required token count.
        min_chars = math.ceil(min_length / max_chars_per_token)
        key_char = _KEY_CHARACTER
        password_char = _PASSWORD_CHARACTER
        self._key = re.compile(
            f"(?<!{key_char})(?={key_char}{{{min_chars}}})(?={long_key_pattern}|{key_char}*?(?:{_MIXED_CHARACTER_PATTERN})){key_char}+={{0,2}}"
        )
        self._password = re.compile(
            f"(?<!{password_char})(?={password_char}{{{min_chars}}}){password_char}*?(?:{_MIXED_CHARACTER_PATTERN}){password_char}*"
        )
        self._anything = "|".join(
            f"(?:{p})"
            for p in (
                long_key_pattern,
                _MIXED_CHARACTER_PATTERN,
                *(p for p, _ in KNOWN_FORMATS.values()),
            )
        )

    def spans(self, text: Column) -> Column:
        """Return the secret spans in the full text, ordered by start offset and then kind.

        Each span has a ``kind``, a ``start`` and ``end`` in code points, and a ``value_start`` that
        skips the name and operator of an assignment. Matches of the same :data:`KNOWN_FORMATS` entry
        don't overlap and are never filtered out. A ``random`` span is added unless those matches fully
        cover it. Null or empty text yields an empty array.
        """
        return map_text_blocks(text, self._block_scanner, _SPANS)

    def _block_scanner(self) -> Callable[[pa.Array], pa.Array]:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._ranks.splitlines())
        }
        encoding = tiktoken.Encoding(
            "secret scan",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

        def scan(texts: pa.Array) -> pa.Array:
            # A single-pass regex prefilter in Arrow avoids converting most texts to Python strings.
            prefilter_results = zip(
                texts, pc.match_substring_regex(texts, self._anything).to_pylist()
            )
            return pa.array(
                [
                    self._find(text.as_py(), encoding) if needs_scan else []
                    for text, needs_scan in prefilter_results
                ],
                _SPANS,
            )

        return scan

    def _find(self, text: str, encoding: tiktoken.Encoding) -> list[Span]:
        spans = list(self._known_formats(text))
        covered = bytearray(len(text))
        for _, start, end, _ in spans:
            covered[start:end] = b"\1" * (end - start)
        for start, end in self._candidates(text):
            candidate = text[start:end]
            if (
                0 in covered[start:end]
                and not _is_false_positive(text, start, end)
                and self._is_random(candidate, encoding)
            ):
                spans.append((RANDOM_KIND, start, end, start))
                covered[start:end] = b"\1" * len(candidate)
        return sorted(spans, key=lambda span: span[1])

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield candidate offsets. Passwords come first so they match in full, not as key-like substrings."""
        for match in self._password.finditer(text):
            for start, end in _split_candidate_spans(match):
                if self._password.match(text[start:end]) and not self._key.fullmatch(
                    text[start:end]
                ):
                    yield start, end
        yield from (match.span() for match in self._key.finditer(text))

    def _known_formats(self, text: str) -> Iterator[Span]:
        for kind, (pattern, min_length) in self._formats.items():
            for match in pattern.finditer(text):
                if len(match[pattern.groups]) >= min_length:
                    yield kind, match.start(), match.end(), match.start(pattern.groups)

    def _is_random(self, candidate: str, encoding: tiktoken.Encoding) -> bool:
        chunks = (
            candidate[i : i + _CHUNK_CHARS]
            for i in range(0, len(candidate), _CHUNK_CHARS)
        )
        n_tokens = sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)
        return (
            max(len(candidate), self._min_length)
            <= self._max_chars_per_token * n_tokens
        )


def with_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    text_column: str = "text",
    output_column: str = "secrets",
) -> DataFrame:
    """Add or replace ``output_column`` with the result of :meth:`SecretScanner.spans`.

    Only the text column is read, so duplicate rows get the same spans and other columns may be null.
    Empty input produces empty output.
    """
    return docs.withColumn(output_column, scanner.spans(named(text_column)))


def mask_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    text_column: str = "text",
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each detected secret with ``mask``, preserving the name and quotes of assignments.

    No rows are dropped. Other columns, null texts and texts without secrets are unchanged.
    """
    spans_column = unique_column_name(docs, "secrets")
    value_spans = transform(
        spans_column, lambda span: span.withField("start", span["value_start"])
    )
    masked_text = mask_spans(named(text_column), value_spans, lambda kind: lit(mask))
    return (
        with_secrets(docs, scanner, text_column, spans_column)
        .withColumn(text_column, masked_text)
        .drop(spans_column)
    )


def _split_candidate_spans(match: re.Match[str]) -> Iterator[tuple[int, int]]:
    """Split a match on surrounding words and yield each segment's offsets, trimming punctuation at both ends."""
    boundaries = [
        0,
        *(
            offset
            for word in _SURROUNDING_WORD.finditer(match[0])
            for offset in word.span()
        ),
        len(match[0]),
    ]
    for segment_start, segment_end in zip(boundaries[::2], boundaries[1::2]):
        segment = match[0][segment_start:segment_end].lstrip(_PUNCTUATION)
        start = match.start() + segment_end - len(segment)
        yield start, start + len(segment.rstrip(_PUNCTUATION))


def _is_false_positive(text: str, start: int, end: int) -> bool:
    """Return whether a candidate is a digest or consists only of public ids, words and numbers."""
    candidate = text[start:end]
    prefix = text[max(0, start - _PREFIX_CHARS) : start]
    if _NAMED_DIGEST.match(candidate) or _DIGEST_PREFIX.search(prefix):
        return True
    return all(
        map(
            _NAME_PART.fullmatch,
            _NAME_SEPARATOR.split(_INNER_SYMBOL.sub("", _PUBLIC_ID.sub("", candidate))),
        )
    )
