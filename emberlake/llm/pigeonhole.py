"""Find all pairs of 64-bit codes within a Hamming distance, using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds
sum to ``distance - m + 1``. Two codes within the distance are then within the threshold of at least
one partition. Any such allocation finds every neighbour, so each code uses the one that minimises
its expected candidates: it skips partitions where its value is frequent (-1), and probes a larger
radius where it is rare. See Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018.

A large cluster of near-duplicates skews every partition, and verifying its buckets would take
quadratic time. These codes use a meet-in-the-middle join instead, whose cost per code depends only
on the distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    ceil,
    col,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    transform,
    xxhash64,
    zeroifnull,
)

from emberlake.llm.totals import sum_over_batches
from emberlake.runtime import (
    with_join_hint,
    checkpoint_with_metrics,
    estimate_total_bytes,
)

N_BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 10

# Larger buckets are salted into slices of about this size, with their probes replicated to every slice.
CODES_PER_SLICE = 2000

# Maximum number of bits covered by one histogram.
_BITS_PER_TABLE = 11

_PROBES_PER_BATCH = 1 << 18

_BUCKET = ["partition", "key"]


def find_hamming_pairs(
    codes: DataFrame, max_distance: int, n_partitions: int | None = None
) -> DataFrame:
    """Return all pairs of codes ``src`` < ``dst`` that differ in at most ``max_distance`` bits.

    Args:
        codes: Distinct non-null values in the bigint column ``code``. Scanned several times.
        n_partitions: Number of bit partitions. Defaults to the lowest-cost choice for the number of
            codes. Affects only performance, never the result.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {N_BITS - 1}, got {max_distance}"
        )
    codes = codes.select("code")
    n_codes, correlation = bit_correlation(codes)
    partitions = group_correlated_bits(
        correlation, n_partitions or optimal_partition_count(n_codes, max_distance)
    )
    planner = ProbePlanner.fit(codes, partitions, max_distance)

    keys = array(
        *[
            col("code").bitwiseAND(lit(int(_mask(bits))).cast("bigint"))
            for bits in partitions
        ]
    )
    index = codes.select(
        col("code").alias("dst"), posexplode(keys).alias("partition", "key")
    )
    probes = codes.mapInArrow(planner.probes, "src bigint, partition int, key bigint")

    bucket_sizes = (
        index.groupBy(*_BUCKET)
        .agg(F.count("*").alias("size"))
        .filter(col("size") > CODES_PER_SLICE)
    )
    bucket_sizes, metrics = checkpoint_with_metrics(
        bucket_sizes,
        n_bytes=estimate_total_bytes(bucket_sizes),
        largest=zeroifnull(F.max("size")),
    )
    skewed_buckets = with_join_hint(bucket_sizes, metrics["n_bytes"])
    max_bucket_size = largest_verified_bucket(max_distance)
    probes, index = (
        df.join(skewed_buckets, _BUCKET, "left").fillna({"size": 1})
        for df in (probes, index)
    )

    is_dense = col("size") > max_bucket_size
    candidates = _join_on_buckets(probes.filter(~is_dense), index.filter(~is_dense))
    if metrics["largest"] > max_bucket_size:
        candidates = candidates.union(
            meet_in_the_middle_join(
                probes.filter(is_dense), index.filter(is_dense), max_distance
            )
        )
    is_match = (col("src") < col("dst")) & (
        bit_count(col("src").bitwiseXOR(col("dst"))) <= max_distance
    )
    return candidates.filter(is_match).distinct()


def largest_verified_bucket(max_distance: int) -> int:
    """Return the bucket size above which :func:`meet_in_the_middle_join` is cheaper than pairwise verification."""
    n_probes = sum(
        _n_probes(N_BITS, n_flips) for n_flips in _split_evenly(max_distance, 2)
    )
    return min(max(CODES_PER_SLICE, PROBE_COST * n_probes), 2**63 - 1)


def meet_in_the_middle_join(
    queries: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    """Pair each ``src`` in ``queries`` with each ``dst`` in ``targets`` within ``max_distance``.

    Both sides are expanded to all codes within half the distance, which serve as the join key. Only
    true neighbours match, and at distance 2 no key has more than 65 rows on either side. The result
    may contain duplicate pairs.
    """

    def explode_neighbours(df: DataFrame, code_column: str, n_flips: int) -> DataFrame:
        return (
            df.select(code_column)
            .distinct()
            .select(
                code_column,
                explode(_within(col(code_column), n_flips)).alias("halfway"),
            )
        )

    src_radius, dst_radius = _split_evenly(max_distance, 2)
    joined = explode_neighbours(queries, "src", src_radius).join(
        explode_neighbours(targets, "dst", dst_radius).hint("merge"), "halfway"
    )
    return joined.select("src", "dst")


def bit_correlation(codes: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of codes and the absolute correlation (0 to 1) between each pair of bits.

    The signs are not centred, so near-constant bits also count as correlated: like bits that vary
    together, they do little to distinguish codes.
    """

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        signs = 2.0 * _bits(batch["code"].to_numpy(), np.arange(N_BITS)) - 1
        return signs.T @ signs

    gram_matrix = sum_over_batches(codes, compute_gram_matrix, (N_BITS, N_BITS))
    n_codes = int(gram_matrix[0, 0])
    return n_codes, np.abs(gram_matrix) / max(n_codes, 1)


def group_correlated_bits(
    correlation: np.ndarray, n_partitions: int
) -> list[np.ndarray]:
    """Split the bits into evenly sized partitions by greedily grouping the most correlated unassigned bits."""
    unassigned, partitions = list(range(N_BITS)), []
    for width in _split_evenly(N_BITS, n_partitions):
        selected: list[int] = []
        while len(selected) < width:
            affinity = correlation[np.ix_(unassigned, selected or unassigned)].sum(
                axis=1
            )
            selected.append(unassigned.pop(int(affinity.argmax())))
        partitions.append(np.array(selected))
    return partitions


def optimal_partition_count(n_codes: int, max_distance: int) -> int:
    """Return the lowest-cost partition count for uniformly distributed codes. More codes need fewer, wider partitions."""

    def estimate_cost(count: int) -> float:
        allocations = zip(
            _split_evenly(N_BITS, count), _split_evenly(max_distance + 1, count)
        )
        lookup_cost = sum(
            _n_probes(width, budget - 1) * (PROBE_COST + n_codes / 2**width)
            for width, budget in allocations
        )
        return count * PROBE_COST + lookup_cost

    return min(range(1, max_distance + 2), key=estimate_cost)


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the lowest-cost valid thresholds for each code (rows) and partition (columns).

    ``costs[p][c, t + 1]`` is the cost of threshold t for code c in partition p, for t from -1 to the
    distance. Thresholds start at -1, and dynamic programming allocates a budget of ``distance + 1``
    increments across the partitions.
    """
    n_codes, n_levels = costs[0].shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        total_costs = np.full((n_codes, n_levels, n_levels), np.inf)
        for level in range(n_levels):
            total_costs[:, level:, level] = (
                min_costs[:, : n_levels - level] + cost[:, [level]]
            )
        backpointers.append(total_costs.argmin(axis=2))
        min_costs = total_costs.min(axis=2)
    remaining = np.full(n_codes, n_levels - 1)
    allocations = []
    for best_levels in reversed(backpointers):
        allocations.append(best_levels[np.arange(n_codes), remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack([remaining, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class ProbePlanner:
    """Estimates candidate counts from lookup tables whose size is independent of the number of codes.

    Attributes:
        tables: The ``(bit group, table)`` pairs of each partition. Each table holds the fraction of
            all codes at each distance (columns) from each value (rows) of the bit group.
    """

    partitions: Sequence[np.ndarray]
    tables: Sequence[Sequence[tuple[np.ndarray, np.ndarray]]]
    n_codes: int
    max_distance: int

    @classmethod
    def fit(
        cls, codes: DataFrame, partitions: Sequence[np.ndarray], max_distance: int
    ) -> ProbePlanner:
        """Build a planner from the histogram of each bit group over all ``codes``."""
        groups_by_partition = [
            np.array_split(bits, math.ceil(len(bits) / _BITS_PER_TABLE))
            for bits in partitions
        ]
        groups = [
            group
            for partition_groups in groups_by_partition
            for group in partition_groups
        ]
        n_values = 1 << _BITS_PER_TABLE

        def count_values(batch: pa.RecordBatch) -> np.ndarray:
            values = (_bits_to_int(batch["code"].to_numpy(), group) for group in groups)
            return np.stack(
                [np.bincount(value, minlength=n_values) for value in values]
            )

        counts = sum_over_batches(codes, count_values, (len(groups), n_values))
        n_codes = int(counts[0].sum())
        frequencies = iter(counts / max(n_codes, 1))
        tables = [
            [
                (group, _distance_distribution(next(frequencies), max_distance))
                for group in partition_groups
            ]
            for partition_groups in groups_by_partition
        ]
        return cls(partitions, tables, n_codes, max_distance)

    def costs(self, codes: np.ndarray, partition: int) -> np.ndarray:
        """Return the expected candidate count plus probe cost for each code and threshold, starting at -1."""
        n_distances = self.max_distance + 1
        expected_counts = np.zeros((len(codes), n_distances))
        expected_counts[:, 0] = self.n_codes
        for group, table in self.tables[partition]:
            frequencies = table[_bits_to_int(codes, group)]
            previous_counts = expected_counts
            expected_counts = np.zeros_like(previous_counts)
            for distance in range(n_distances):
                expected_counts[:, distance:] += (
                    previous_counts[:, : n_distances - distance]
                    * frequencies[:, [distance]]
                )
        probe_costs = [
            float(PROBE_COST * _n_probes(len(self.partitions[partition]), t))
            for t in range(n_distances)
        ]
        return np.pad(expected_counts.cumsum(axis=1) + probe_costs, ((0, 0), (1, 0)))

    def thresholds(self, codes: np.ndarray) -> np.ndarray:
        """Return the thresholds that :func:`allocate_thresholds` selects for ``codes``."""
        return allocate_thresholds(
            [self.costs(codes, partition) for partition in range(len(self.partitions))]
        )

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the keys of all buckets within each code's threshold in each partition."""
        for batch in batches:
            codes = batch["code"].to_numpy()
            for partition, thresholds in enumerate(self.thresholds(codes).T):
                bits = self.partitions[partition]
                for n_flips in range(thresholds.max(initial=-1) + 1):
                    flip_masks = np.array(
                        [_mask(flipped) for flipped in combinations(bits, n_flips)],
                        np.int64,
                    )
                    query_codes = codes[thresholds >= n_flips]
                    for chunk in np.array_split(
                        query_codes,
                        1 + len(query_codes) * len(flip_masks) // _PROBES_PER_BATCH,
                    ):
                        keys = ((chunk & _mask(bits))[:, None] ^ flip_masks).ravel()
                        partition_ids = np.full(len(keys), partition, np.int32)
                        yield pa.record_batch(
                            {
                                "src": chunk.repeat(len(flip_masks)),
                                "partition": partition_ids,
                                "key": keys,
                            }
                        )


def _join_on_buckets(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join each probe's ``src`` to every ``dst`` in its bucket, salting the join key according to bucket ``size``."""
    n_slices = ceil(col("size") / CODES_PER_SLICE)
    index_salt = pmod(xxhash64("dst"), n_slices)
    probe_salts = explode(sequence(lit(0), n_slices - 1))
    index = index.select(*_BUCKET, "dst", index_salt.alias("slice"))
    probes = probes.select(*_BUCKET, "src", probe_salts.alias("slice"))
    return probes.join(index.hint("merge"), [*_BUCKET, "slice"]).select("src", "dst")


def _within(code: Column, n_flips: int) -> Column:
    """Return an array of all codes that differ from ``code`` in at most ``n_flips`` bits."""
    flip_masks = expr(
        f"array(0L, {', '.join(f'shiftleft(1L, {bit})' for bit in range(N_BITS))})"
    )
    neighbours = array(code)
    for _ in range(n_flips):
        neighbours = array_distinct(
            flatten(
                transform(
                    neighbours,
                    lambda neighbour: transform(flip_masks, neighbour.bitwiseXOR),
                )
            )
        )
    return neighbours


def _distance_distribution(frequencies: np.ndarray, max_distance: int) -> np.ndarray:
    """Compute the fraction of codes at each Hamming distance from each value, processing one bit at a time."""
    table = np.zeros((len(frequencies), max_distance + 1))
    table[:, 0] = frequencies
    for bit in range(_BITS_PER_TABLE):
        table[:, 1:] += table[np.arange(len(frequencies)) ^ (1 << bit), :-1]
    return table


def _bits(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (codes[:, None] >> positions) & 1


def _bits_to_int(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return _bits(codes, positions) @ (1 << np.arange(len(positions)))


def _mask(positions: Sequence[int]) -> np.int64:
    return np.uint64(sum(1 << int(position) for position in positions)).view(np.int64)


def _n_probes(width: int, threshold: int) -> int:
    return sum(math.comb(width, n_flips) for n_flips in range(threshold + 1))


def _split_evenly(total: int, count: int) -> list[int]:
    return [total // count + (i < total % count) for i in range(count)]
