"""Jobs that run each operator on a full corpus and return a compact per-document report.

A job takes the directory containing ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``),
``labels.parquet`` (``doc_id``, ``quality``) and ``pages.parquet`` (``page_id``, ``url``, ``html``).
Vocabulary files are loaded from ``tokenizer_dir``, falling back to ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    format_string,
    isnull,
    lit,
    sha2,
    zeroifnull,
)

from emberlake.llm import (
    curriculum,
    language,
    packing,
    personal_data,
    quality,
    secret_scan,
    simhash,
    spans,
    warc,
)
from emberlake.llm.token_files import write_token_files
from emberlake.llm.tokenizer import Vocabulary, vocabulary_path
from emberlake.operators.ranks import with_running_total
from emberlake.runtime import scratch_folder, scratch_table, repartition_if_small

VOCABULARY_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"

SEQUENCE_LENGTH = 2048
PACKED_END_ID = 0
STREAM_END_ID = 2

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

# DuckDB SQL equivalent of archive_round_trip. Each base32 digit encodes five bits of the SHA-1.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           substr(
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
               1 + ((('0x' || substr(hex, 1 + i // 8 * 10, 10))::BIGINT >> (35 - i % 8 * 5)) & 31),
               1
           ) FOR i IN range(32)
       ], '') AS payload_digest,
       CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM payloads
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def build_ramp_schedules(docs: DataFrame) -> DataFrame:
    """Build weight schedules whose means cycle through 1, 2, 3 over the sources sorted by name, nulls last.

    Weights start halfway between their mean and a uniform mix, and end equally far on the other side of the mean.
    """
    sources = (
        docs.select("source")
        .distinct()
        .withColumns({"is_null": isnull("source"), "one": lit(1)})
    )
    mean = col("below") % 3 + 1.0
    delta = (mean - 2) / 2
    ranked_df = with_running_total(sources, [], ["is_null", "source"], "one")
    return ranked_df.select(
        "source", array(mean - delta, mean + delta).alias("weights")
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources using :func:`build_ramp_schedules`; return each document's words ``taken`` and first position."""
    docs = read_table(spark, data_dir, "documents")
    mix = curriculum.plan_mix(
        repartition_if_small(docs), build_ramp_schedules(docs), share=1.0, max_epochs=3
    )
    sampled_df = mix.draws.groupBy("row_no").agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    return mix.documents.join(sampled_df.hint("merge"), "row_no", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "source",
        "first_position",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component of near-duplicates."""
    docs = _read_documents(spark, data_dir)
    groups = simhash.near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC files, read them back, and resolve the revisit records."""
    folder = output_dir or scratch_folder(spark, "archives")
    warc.write_archives(
        warc.deduplicate_payloads(
            warc.build_response_records(read_table(spark, data_dir, "pages"))
        ),
        folder,
    )
    resolved_df = warc.resolve_revisits(
        warc.read_archives(spark, folder, with_payloads=False)
    )
    refers_to = col("original.page_id").alias("refers_to")
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, each with an ``ids_crc32`` checksum."""
    vocabulary = Vocabulary(vocabulary_path(VOCABULARY_FILE, tokenizer_dir))
    pieces = packing.tokenize_and_split(
        docs, vocabulary, SEQUENCE_LENGTH, PACKED_END_ID, keep=keep
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's placement."""
    return packing.pack(
        build_training_pieces(_read_documents(spark, data_dir), tokenizer_dir).drop(
            "ids"
        ),
        SEQUENCE_LENGTH,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and report whether each document is kept or which rule rejected it."""
    texts = _read_documents(spark, data_dir).select("doc_id", "text")
    statistics = scratch_table(quality.with_statistics(texts).drop("text"))
    rules = quality.learn_quality_rules(
        statistics, read_table(spark, data_dir, "labels")
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.with_verdicts(statistics, rules).select(
        "doc_id", *counts, "base_failed", "kept", "rejected_by"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training for evaluation."""
    held_out = coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2, lit(False)
    )
    model = language.train_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions_df = language.with_language(_read_documents(spark, data_dir), model)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Scan each document for secrets; return counts and a digest for known formats, plus all findings."""
    scanner = secret_scan.SecretScanner(vocabulary_path(RANKS_FILE, tokenizer_dir))
    scanned_df = secret_scan.with_secrets(
        read_table(spark, data_dir, "documents"), scanner
    )
    return scanned_df.select(
        "doc_id", *_finding_columns(col("secrets"), secret_scan.KNOWN_FORMATS)
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for PII; return counts and a digest for the four base kinds, plus all findings."""
    scanned_df = personal_data.with_personal_data(
        read_table(spark, data_dir, "documents")
    )
    kinds = [recognizer.kind for recognizer in personal_data.BASE_RECOGNIZERS]
    return scanned_df.select("doc_id", *_finding_columns(col("personal_data"), kinds))


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files and read back each document's offset, length and checksum."""
    vocabulary = Vocabulary(vocabulary_path(VOCABULARY_FILE, tokenizer_dir))
    folder = output_dir or scratch_folder(spark, "tokens")
    files = write_token_files(
        read_table(spark, data_dir, "documents"), folder, vocabulary, STREAM_END_ID
    )
    return files.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _finding_columns(findings: Column, base_kinds: Collection[str]) -> list[Column]:
    base = F.filter(findings, lambda span: span["kind"].isin(*base_kinds))
    counts = [
        spans.count_spans(findings, kind).alias(f"n_{kind}") for kind in base_kinds
    ]
    return [
        *counts,
        sha2(spans.format_spans(base), 256).alias("base_sha256"),
        spans.format_spans(findings).alias("spans"),
    ]
