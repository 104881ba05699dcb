"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Its result
is written to Parquet and read back by the next stage, so losing an executor recomputes at most part
of one stage. All stages except the last preserve their input columns, regardless of name, and return
empty output for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
    zeroifnull,
)

from emberlake.functions.names import unique_column_name
from emberlake.llm import curriculum, jobs, language, packing, secret_scan, simhash
from emberlake.llm.tokenizer import vocabulary_path
from emberlake.runtime import build_session, scratch_folder, repartition_if_small

# Texts in an unknown script score below this, and texts that mix several known languages above it.
MIN_LANGUAGE_SCORE = 0.2


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents in unknown languages.

    Null texts and texts without letters are also dropped. A null ``lang`` is filled with the
    prediction. If no document is labelled, every document containing a letter is kept. Duplicate
    rows are either all kept or all dropped.
    """
    model = language.train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    column_name = unique_column_name(docs, "prediction")
    predicted = repartition_if_small(docs).withColumn(
        column_name, model.predict(col("text"))
    )
    prediction = col(column_name)
    accepted = predicted.filter(prediction["score"] >= MIN_LANGUAGE_SCORE)
    return accepted.withColumn("lang", coalesce("lang", prediction["lang_pred"])).drop(
        column_name
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per group of exact or near duplicates.

    Null and empty texts form one group. A null id is kept only if its group has no non-null id.
    """
    return simhash.drop_near_duplicates(
        docs, shingle_words=jobs.SHINGLE_WORDS, max_distance=jobs.MAX_BIT_DISTANCE
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with ``[SECRET]`` and recompute ``n_chars``. All rows are kept; null texts stay null."""
    masked = secret_scan.mask_secrets(
        docs, secret_scan.SecretScanner(vocabulary_path(jobs.RANKS_FILE))
    )
    return masked.withColumns(
        {"n_chars": length("text").cast("bigint")} if "n_chars" in docs.columns else {}
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the curriculum, in training order.

    Copies keep their id. Null is treated as a separate source; texts without words are never sampled.
    """
    position_column = unique_column_name(docs, "training_position")
    mix = curriculum.plan_mix(
        docs, jobs.build_ramp_schedules(docs), share=1.0, max_epochs=3
    )
    return mix.in_training_order(position_column).drop(position_column)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a training sequence.

    Repeated documents are packed once per copy; a null or empty text yields only the end-of-text token.
    Only ``doc_id`` and ``text`` are read. Chunks are packed with their neighbours in curriculum order,
    given by ``training_order``. :func:`emberlake.llm.packing.assemble_sequences` concatenates them.
    """
    ordered = docs.select(
        "doc_id", "text", _row_order_key(docs).alias("training_order")
    )
    chunks = jobs.build_training_pieces(
        repartition_if_small(ordered), keep=["training_order"]
    )
    packed = packing.pack(chunks, jobs.SEQUENCE_LENGTH, order_column="training_order")
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "training_order",
        "ids",
    )


def _row_order_key(docs: DataFrame) -> Column:
    """Return a sort key that increases in write order, which a file scan does not preserve."""
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return monotonically_increasing_id()
    part_number = regexp_extract(
        file_metadata["file_name"], "^part-([0-9]+)", 1
    ).try_cast("bigint")
    return shiftleft(zeroifnull(part_number), 32) + file_metadata["row_index"]


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes to a new subdirectory of ``output_dir``, which defaults to shared scratch storage.
    """
    base_dir = output_dir or scratch_folder(spark, "corpus")
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the stages' results")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus, arguments.output)
