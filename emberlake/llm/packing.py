"""Pack documents into fixed-length training sequences, splitting only documents that exceed that length.

Pieces are sorted, in training order or else randomly, and range-partitioned into partitions of bounded
size. One task packs each partition using :mod:`~emberlake.llm.local_search`. Sequences that remain
underfull are repartitioned into wider ranges so they can merge with their neighbours, and a final pass
repacks the emptiest ones together. The search uses only lengths; token ids are joined back at the end.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Sequence
from itertools import accumulate, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from emberlake.functions.names import named, unique_column_name
from emberlake.llm.local_search import best_fit_decreasing, improve_packing
from emberlake.llm.tokenizer import ID_TYPE, Vocabulary
from emberlake.operators.joins import union_by_name
from emberlake.operators.ranks import with_running_total
from emberlake.runtime import checkpoint_with_metrics, scratch_table

PIECES_PER_TASK = 20_000

# Stop iterating once a pass eliminates no more than this fraction of all sequences.
MIN_GAIN = 1e-5

# A sequence's id and anchor are the key and rank of its first piece (member 0).
_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        ["rank", "key", "length", "anchor", "sequence_id", "member", "offset", "fill"],
        pa.int64(),
    )
)


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the zero-based index ``piece``, the token offset ``start``
    within the document, ``length`` and binary ``ids``. Only a document's first piece can be short.

    A null or empty text yields one piece containing ``end_id``. Document ids may be null or duplicated:
    every row yields its own pieces. Empty input yields empty output. Columns listed in ``keep`` are
    passed through to each piece, unless their names collide with the five output columns.
    """
    if capacity < 1:
        raise ValueError(f"a sequence needs room for a token, got {capacity}")
    passthrough = [
        named(name)
        for name in keep
        if name not in ("doc_id", "piece", "start", "length", "ids")
    ]
    ids = vocabulary.token_ids(named(text_column), end_id)
    encoded_df = docs.select(
        struct(named(id_column).alias("doc_id"), *passthrough).alias("own"),
        ids.alias("ids"),
    )
    counted_df = encoded_df.withColumn(
        "n_tokens", (F.length("ids") / ID_TYPE.itemsize).cast("bigint")
    )
    ends = sequence(
        (col("n_tokens") - 1) % capacity + 1, "n_tokens", lit(capacity).cast("bigint")
    )
    start = greatest(col("end") - capacity, lit(0))
    length = col("end") - start
    token_ids = substring(
        "ids",
        (start * ID_TYPE.itemsize + 1).cast("int"),
        (length * ID_TYPE.itemsize).cast("int"),
    )
    pieces = counted_df.select("own", "ids", posexplode(ends).alias("piece", "end"))
    return pieces.select(
        "own.*",
        "piece",
        start.alias("start"),
        length.alias("length"),
        token_ids.alias("ids"),
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    *,
    length_column: str = "length",
    order_column: str | None = None,
    pieces_per_task: int = PIECES_PER_TASK,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, heuristically minimizing the number of sequences.

    Pieces in a sequence are contiguous from offset 0. Input columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows are separate pieces, and ties
    are broken by input order. Empty input yields empty output.

    Args:
        order_column: Pieces are packed with their neighbours in this order, nulls first, to preserve a
            curriculum; only leftover pieces move further. The order should be uncorrelated with length.
        pieces_per_task: Number of short pieces per search task, which also sets how near those neighbours are.

    Raises:
        ValueError: If a length is null or not between 1 and ``capacity``.
    """
    key = unique_column_name(pieces, "key")
    length = named(length_column).cast("bigint")
    keyed_df = scratch_table(
        pieces.drop("sequence_id", "offset").withColumn(
            key, monotonically_increasing_id()
        )
    )
    counts_df = keyed_df.agg(
        F.count("*"),
        count_if(length == capacity),
        count_if(length.between(1, capacity - 1)),
    )
    n_pieces, n_full, n_short = counts_df.first()
    if n_full + n_short < n_pieces:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    short_df = keyed_df.where(length < capacity)
    sort_key = named(order_column) if order_column else xxhash64(key)
    lengths_df = short_df.select(
        col(key).alias("key"), length.alias("length"), sort_key.alias("order")
    )
    ranked_df = _with_row_index(lengths_df, "order", "key").selectExpr(
        "below AS rank", "key", "length"
    )
    placements_df = _search_placements(ranked_df, n_short, capacity, pieces_per_task)
    packed_df = short_df.join(
        placements_df.select(col("key").alias(key), "sequence_id", "offset").hint(
            "merge"
        ),
        key,
    )
    full_df = keyed_df.where(length == capacity).withColumns(
        {"sequence_id": col(key), "offset": lit(0).cast("bigint")}
    )
    return full_df.unionByName(packed_df).drop(key)


def assemble_sequences(
    packed_df: DataFrame, order_column: str | None = None
) -> DataFrame:
    """Concatenate packed pieces into sequences: ``sequence_id``, ``length``, ``ids``, ``doc_ids`` and ``offsets``.

    The last two mark document boundaries for building attention masks. Sequences are not padded.
    If ``order_column`` is set, each sequence also gets the minimum value over its pieces as a sort key.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    order_aggs = (
        [F.min(named(order_column)).alias(order_column)] if order_column else []
    )
    sequences = packed_df.groupBy("sequence_id").agg(
        *order_aggs, F.sum("length").alias("length"), parts.alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    output_columns = {
        "ids": ids,
        "doc_ids": col("parts.doc_id"),
        "offsets": col("parts.offset"),
    }
    return sequences.withColumns(output_columns).drop("parts")


def _search_placements(
    ranked_df: DataFrame, n_open: int, capacity: int, pieces_per_task: int
) -> DataFrame:
    """Compute placements (:data:`_PLACEMENT_SCHEMA`) for ``n_open`` pieces with zero-based ranks."""
    pending_df = ranked_df.withColumns({"turn": col("rank"), "sequence_id": col("key")})
    completed_dfs = []
    n_open_sequences, n_full_sequences = n_open, 0
    is_open = col("fill") < capacity
    is_first = col("member") == 0
    for iteration in count():
        n_partitions = max(1, math.ceil(n_open / pieces_per_task))
        # Shift the boundaries by half a partition on alternate iterations.
        shift = iteration % 2 if n_partitions > 1 else 0
        partition_id = floor(col("turn") * n_partitions / max(n_open, 1) + shift / 2)
        packed_df, metrics = checkpoint_with_metrics(
            _pack_partitions(
                pending_df,
                partition_id,
                n_partitions + shift,
                capacity,
                from_scratch=iteration == 0,
            ),
            sequences=count_if(is_first),
            open_sequences=count_if(is_first & is_open),
            open_pieces=count_if(is_open),
        )
        if n_partitions == 1 or not metrics["open_pieces"]:
            return union_by_name([*completed_dfs, packed_df])
        completed_dfs.append(packed_df.where(~is_open))
        n_eliminated = n_open_sequences - metrics["sequences"]
        open_df = packed_df.where(is_open)
        n_open = metrics["open_pieces"]
        n_open_sequences = metrics["open_sequences"]
        n_full_sequences += metrics["sequences"] - n_open_sequences
        if n_eliminated <= MIN_GAIN * (n_full_sequences + n_open_sequences):
            break
        pending_df = _with_sequence_start_rank(open_df, "anchor")

    by_fill_df = _with_sequence_start_rank(open_df, "fill", "anchor")
    in_final_pass = col("turn") < pieces_per_task
    repacked_df = _pack_partitions(
        by_fill_df.where(in_final_pass), lit(0), 1, capacity, from_scratch=False
    )
    return union_by_name(
        [
            *completed_dfs,
            by_fill_df.where(~in_final_pass).select(*_PLACEMENT_SCHEMA.names),
            repacked_df,
        ]
    )


def _with_sequence_start_rank(packed_df: DataFrame, *order_by: str) -> DataFrame:
    """Add ``turn``, the number of pieces in all preceding sequences when sorted by ``order_by``."""
    return _with_row_index(packed_df, *order_by, "member").withColumn(
        "turn", col("below") - col("member")
    )


def _with_row_index(pieces: DataFrame, *order_by: str) -> DataFrame:
    """Add ``below``, the zero-based row index when sorted by ``order_by``, which must have no ties."""
    return with_running_total(
        pieces.withColumn("one", lit(1)), [], order_by, "one"
    ).drop("one", "total")


def _pack_partitions(
    pieces: DataFrame,
    partition_id: Column,
    n_partitions: int,
    capacity: int,
    from_scratch: bool,
) -> DataFrame:
    """Run local search in one task per partition, starting from best-fit decreasing or the existing sequences."""

    def pack_partition(table: pa.Table) -> pa.Table:
        by_length = defaultdict(deque)
        sequences = defaultdict(list)
        sorted_table = table.sort_by("rank").select(
            ["rank", "key", "length", "sequence_id"]
        )
        for rank, key, length, sequence_id in zip(*sorted_table.to_pydict().values()):
            by_length[length].append((rank, key, length))
            sequences[sequence_id].append(length)
        bins = (
            best_fit_decreasing(table["length"].to_pylist(), capacity)
            if from_scratch
            else sequences.values()
        )
        rows = []
        for lengths in improve_packing(bins, capacity):
            members, fill = sorted(
                by_length[length].popleft() for length in lengths
            ), sum(lengths)
            anchor, sequence_id, _ = members[0]
            offsets = list(accumulate((length for *_, length in members), initial=0))
            rows += [
                (*piece, anchor, sequence_id, i, offsets[i], fill)
                for i, piece in enumerate(members)
            ]
        return pa.table(list(zip(*rows)), _PLACEMENT_SCHEMA.names)

    partitioned_df = pieces.withColumn(
        "share", partition_id.cast("int")
    ).repartitionById(n_partitions, "share")
    return partitioned_df.groupBy("share").applyInArrow(
        pack_partition, from_arrow_schema(_PLACEMENT_SCHEMA)
    )
