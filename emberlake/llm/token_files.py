"""Store a corpus as a single stream of token ids with random access to any token.

A folder contains an ``index`` and ``part-*.dac`` files, whose names sort in stream order. Each file
is a sequence of segments, each a few megabytes in size and containing only complete documents::

    "DAC1", document count (uint32), size of the codes in bytes (uint64)
    per document: id (int64), id validity flag (1 byte), end token offset within the segment (uint32)
    the tokens, encoded with :mod:`~emberlake.llm.addressable_codes`

The index is a Parquet table with one row per segment. It is written last, so it marks the folder
as complete.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from emberlake.functions.names import named
from emberlake.llm.addressable_codes import AddressableCodes, encode
from emberlake.llm.files import locate, resolve_new_folder, whole_file
from emberlake.llm.texts import BLOCK_BYTES, iter_blocks, sanitize_utf8
from emberlake.llm.tokenizer import Vocabulary, pack_token_ids
from emberlake.operators.ranks import with_running_total
from emberlake.runtime import broadcast_if_small, checkpoint
from emberlake.sources.files import Folder

_MAGIC = b"DAC1"
_HEADER = "<4sIQ"
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("end", "<u4")])

_SEGMENT_SCHEMA = (
    "file string, offset bigint, n_bytes bigint, n_documents bigint, n_tokens bigint"
)

_BYTES_PER_READER = 32 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    segment_text_bytes: int = BLOCK_BYTES,
) -> TokenFiles:
    """Tokenize each text in full, append ``end_id``, and write to a new ``folder`` by ascending document id.

    Texts are range-partitioned before tokenization because they are smaller than their token ids.
    Each task writes one file.

    A null or empty text produces only ``end_id``. Null document ids sort first. Duplicate rows are
    all written, and rows with the same id are ordered by a hash of their text. Empty input produces
    an empty index. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = resolve_new_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[block]
            for batch in batches
            for block in iter_blocks(batch["text"], segment_text_bytes)
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():08d}.dac"
        encoder = vocabulary.encoder(end_id)
        segments, offset = [], 0
        with whole_file(folder, file_name) as stream:
            for chunk in chain([first_chunk], chunks):
                token_ids, end_offsets = encoder.encode(chunk["text"])
                n_bytes = stream.write(
                    _serialize_segment(chunk["doc_id"], end_offsets, token_ids)
                )
                segments.append(
                    (file_name, offset, n_bytes, len(chunk), len(token_ids))
                )
                offset += n_bytes
        yield pa.record_batch(
            list(zip(*segments)),
            [column.split()[0] for column in _SEGMENT_SCHEMA.split(",")],
        )

    projected = docs.select(
        named(id_column).cast("bigint").alias("doc_id"),
        named(text_column).alias("text"),
    )
    sort_keys = ["doc_id", xxhash64("text")]
    # Salt with the source partition id so duplicate rows can span several range partitions.
    # Unlike a row number, it is stable across task retries.
    partitioned = projected.withColumn(
        "origin", spark_partition_id()
    ).repartitionByRange(*sort_keys, "origin")
    sorted_docs = partitioned.sortWithinPartitions(*sort_keys).select(
        "doc_id", sanitize_utf8(col("text")).alias("text")
    )
    segments = with_running_total(
        checkpoint(sorted_docs.mapInArrow(write_partition, _SEGMENT_SCHEMA)),
        [],
        ["file", "offset"],
        "n_tokens",
    )
    segments.withColumnRenamed("below", "start").drop("total").write.parquet(
        f"{folder}/index"
    )
    return TokenFiles(spark, folder)


class TokenFiles:
    """Reader for a folder written by :func:`write_token_files`. The folder can be moved after writing.

    Attributes:
        index: One row per segment, with ``file``, ``offset``, ``n_bytes``, ``n_documents``,
            ``n_tokens`` and ``start``, the segment's token offset in the stream.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = Folder(spark, str(folder)).uri
        self.index = spark.read.schema(f"{_SEGMENT_SCHEMA}, start bigint").parquet(
            f"{self._folder}/index"
        )

    def documents(self) -> DataFrame:
        """Return one row per document with ``doc_id``, token offset ``start``, ``n_tokens`` and binary ``ids``."""
        folder = self._folder

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in (
                segment for batch in batches for segment in batch.to_pylist()
            ):
                with _open_segment(folder, segment) as reader:
                    documents, token_ids = reader.documents(), reader.codes.decode()
                end_offsets = documents["end"].astype(np.int64)
                n_tokens = np.diff(end_offsets, prepend=0)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": segment["start"] + end_offsets - n_tokens,
                        "n_tokens": n_tokens,
                        "ids": pack_token_ids(token_ids, end_offsets),
                    }
                )

        n_segments, n_bytes = self.index.agg(
            F.count("*"), zeroifnull(F.sum("n_bytes"))
        ).first()
        n_cores = self.index.sparkSession.sparkContext.defaultParallelism
        partitioned_index = self.index.repartition(
            max(1, math.ceil(n_bytes / _BYTES_PER_READER), min(n_segments, n_cores))
        )
        return partitioned_index.mapInArrow(
            read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens_at(
        self, positions: DataFrame, position_column: str = "position"
    ) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position`` in the stream without decoding other tokens.

        Null and out-of-range positions are dropped.
        """
        folder = self._folder

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, first_indices, counts = np.unique(
                    batch["start"].to_numpy(), return_index=True, return_counts=True
                )
                for first_index, count in zip(first_indices, counts):
                    segment = batch.slice(first_index, 1).to_pylist()[0]
                    segment_positions = batch["position"].slice(first_index, count)
                    with _open_segment(folder, segment) as reader:
                        token_ids = reader.codes.at(
                            segment_positions.to_numpy() - segment["start"]
                        )
                    yield pa.record_batch(
                        {
                            "position": segment_positions,
                            "token_id": token_ids.astype(np.int64),
                        }
                    )

        # Match positions to segments with a binned range join, using the mean segment length as the bin size.
        bin_size = math.ceil(self.index.agg(avg("n_tokens")).first()[0] or 1)
        position = col("position")
        start = col("start")
        end = col("start") + col("n_tokens")

        def to_bin(token_offset: Column) -> Column:
            return call_function("div", token_offset, lit(bin_size))

        segment_bins = broadcast_if_small(
            self.index.withColumn(
                "cell", explode(sequence(to_bin(start), to_bin(end - 1)))
            )
        )
        distinct_positions = positions.select(
            named(position_column).cast("bigint").alias("position")
        ).distinct()
        matched = (
            distinct_positions.withColumn("cell", to_bin(position))
            .join(segment_bins, "cell")
            .filter(position.between(start, end - 1))
        )
        return matched.sortWithinPartitions("position").mapInArrow(
            read_partition, "position bigint, token_id bigint"
        )


def _serialize_segment(
    doc_ids: pa.Array, end_offsets: np.ndarray, token_ids: np.ndarray
) -> bytes:
    documents = np.zeros(len(end_offsets), _DOCUMENT_DTYPE)
    codes = encode(token_ids)
    documents["id"], documents["end"] = doc_ids.fill_null(0).to_numpy(), end_offsets
    documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    return (
        struct.pack(_HEADER, _MAGIC, len(documents), len(codes))
        + documents.tobytes()
        + codes
    )


class _SegmentReader:
    """Lazy reader for one segment of an open file. Only headers are read up front."""

    def __init__(self, file: pa.NativeFile, offset: int) -> None:
        self._file = file
        self._documents_start = offset + struct.calcsize(_HEADER)
        magic, n_documents, n_code_bytes = struct.unpack(
            _HEADER, file.read_at(struct.calcsize(_HEADER), offset)
        )
        self._codes_start = (
            self._documents_start + n_documents * _DOCUMENT_DTYPE.itemsize
        )
        if magic != _MAGIC or self._codes_start + n_code_bytes > file.size():
            raise ValueError(f"there is no whole segment at byte {offset}")
        self.codes = AddressableCodes(
            lambda start, n_bytes: file.read_at(n_bytes, self._codes_start + start)
        )

    def documents(self) -> np.ndarray:
        n_bytes = self._codes_start - self._documents_start
        return np.frombuffer(
            self._file.read_at(n_bytes, self._documents_start), _DOCUMENT_DTYPE
        )


@contextmanager
def _open_segment(folder: str, segment: dict) -> Iterator[_SegmentReader]:
    file_system, path = locate(f"{folder}/{segment['file']}")
    with file_system.open_input_file(path) as file:
        yield _SegmentReader(file, segment["offset"])
