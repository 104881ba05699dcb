"""Unoptimized reference implementations of the operators in plain Python."""

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ids_crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def allocate_budget(sizes: dict, weights: dict, budget: float, max_epochs: int) -> dict:
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


def simhash(text: str | None, k: int = 3) -> int:
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(tokens[i : i + k]) for i in range(max(1, len(tokens) - k + 1))]
        if tokens
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def close_pairs(hashes: list[int], max_distance: int) -> list[tuple[int, int]]:
    return sorted(
        (a, b)
        for a in hashes
        for b in hashes
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def groups(hashes: list[int], max_distance: int) -> dict[int, frozenset]:
    components = {fingerprint: frozenset([fingerprint]) for fingerprint in hashes}
    for a, b in close_pairs(list(components), max_distance):
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return components


def text_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    patterns = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *m.span())
        for kind, p, g, n in patterns
        for m in re.finditer(p, text or "")
        if len(m[g]) >= n
    ]
    return sorted(spans, key=lambda span: span[1])


def is_luhn_valid(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: all(float(octet) <= 255 for octet in m.split(".")),
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(get_digits(m)) <= 19 and is_luhn_valid(get_digits(m)),
        ),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(get_digits(m)) <= 15),
    ]
    return [
        (kind, *m.span())
        for kind, p, is_valid in patterns
        for m in re.finditer(p, text or "")
        if is_valid(m[0])
    ]


def summarize_spans(spans: list[tuple[str, int, int]], kinds: list[str]) -> tuple:
    """Return the span count for each kind, followed by the SHA-256 digest of the serialized spans."""
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (
        *[sum(span[0] == kind for span in spans) for kind in kinds],
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def split_into_pieces(doc_id: int | None, ids: list[int], capacity: int) -> list[tuple]:
    """Split token IDs into ``(doc_id, piece, start, length, ids_crc32)`` tuples, with any partial piece first."""
    bounds = [0, *reversed(range(len(ids), 0, -capacity))]
    return [
        (doc_id, i, a, b - a, ids_crc32(ids[a:b]))
        for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
    ]


def validated_sequence_lengths(packed_rows: list, capacity: int) -> list[int]:
    """Return the sorted sequence lengths, asserting that each sequence is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return sorted(sequence_lengths.values())
