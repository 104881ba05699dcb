"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from emberlake.runtime import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne", "pa", "ri"],
    "bb": ["sch", "ung", "ver", "keit", "zö", "pf", "ach"],
    "cc": ["до", "ра", "ни", "ст", "ко", "ве", "лю"],
}

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    key _key _place place code first component component_id fingerprint size lot row_no position _drawn_at time
    below total _range weights target copies epoch ids piece start end length offset sequence_id share fill
    _prediction lang_pred score _counts n_words kept _secrets secrets personal_data payload record_id id y x0
    _training_position _right_key_0
""".split() + ["odd name", "a.b"]


def prose(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(f"{lang} {seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


# Exceeds the window size used to process long texts.
LONG_TEXT = prose(0, 200_000)

EDGE_CASE_ROWS = [
    *[
        (100 + i, prose(i, 60 + 7 * i, lang), lang, f"s{i % 3}")
        for i, lang in enumerate(["aa", "bb", "cc"] * 6)
    ],
    (1, None, "aa", "s0"),
    (2, "", "aa", "s0"),
    (3, " \t\r\n\v\f ", "bb", "s1"),
    (4, "12 345 !?", "bb", "s1"),
    (5, "kalo", None, None),
    (6, "Kalo  MITU", "aa", None),
    (
        7,
        "\U0001f600 ÄÖ é x  y\x00z\x1c<|endoftext|>\n\n  " + prose(40, 70),
        "aa",
        "s2",
    ),
    (8, LONG_TEXT, "aa", "s2"),
    (9, prose(41, 80), "aa", "s0"),
    (9, prose(41, 80), "aa", "s0"),
    (10, prose(42, 80), "aa", "s1"),
    (10, prose(43, 80), "aa", "s1"),
    (11, prose(41, 80), "aa", "s1"),
    (None, prose(44, 80), "aa", "s1"),
    (None, prose(41, 80), None, "s2"),
    (None, None, None, None),
    (-(2**63), prose(45, 55, "bb"), "bb", ""),
    (2**63 - 1, prose(46, 55, "cc"), "cc", "ß"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` tuples. The last two fields are optional."""
    padded_rows = [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    return create_small_dataframe(spark, padded_rows, DOCUMENTS_SCHEMA)


def texts(spark: SparkSession, values: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return documents(spark, list(enumerate(values)))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a string column for each name in :data:`CONFLICTING_COLUMNS`, plus a non-orderable map column."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return docs.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})


def collect_column_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return [
        row[column]
        for row in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row.doc_id
        )
    ]


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Return the rows sorted with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
