"""Partitioned tables that apply changes by rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count, expr, isnull, lit, when

from emberlake.functions.names import named
from emberlake.operators.joins import join_null_safe, union_by_name
from emberlake.operators.key_filter import KeyBloomFilter
from emberlake.operators.latest import greatest_so_far
from emberlake.runtime import run_concurrently, scratch_table, create_small_dataframe
from emberlake.sources.files import Folder
from emberlake.sources.lake import Inputs, Lake, MergeSplit, StagedWrite, Table

_PART = "_part"
_LOAD = "_load"
_UNTIL = "_until"
_CONTESTED = "_contested"
_SIDE = "_side"
_SIDES = ("kept", "contested")

# A merge compacts files below this size, so that small files don't accumulate in a partition.
SMALL_FILE_BYTES = 128 << 10


class PartitionedTable(Table):
    """A table in which each partition is read from the latest commit that overwrote it.

    If that commit was a merge, the rows that it carried over are read from its :class:`MergeSplit`.

    Attributes:
        part: SQL expression for a row's partition value, which may contain letters, digits and hyphens.
    """

    def __init__(
        self, lake: Lake, layer: str, name: str, part: str, order: Sequence[str] = ()
    ) -> None:
        super().__init__(lake, layer, name, order)
        self.part = part

    def parts(self, version: int | None = None) -> dict[str, str]:
        """Map each non-empty partition at ``version`` (default: latest) to its most recently written directory."""
        latest_commits = {
            partition: commit
            for commit in self.live_commits(version)
            for partition in commit.parts
        }
        return {
            part: f"{self.path}/{c.folder}/{_PART}={part}"
            for part, c in latest_commits.items()
            if c.parts[part]
        }

    def changed_parts(self, since: int, until: int) -> set[str]:
        """Return the partitions that differ between two versions."""
        return {
            partition
            for partition, _ in self.parts(since).items() ^ self.parts(until).items()
        }

    def read(
        self,
        version: int | None = None,
        parts: Collection[str] | None = None,
        apart_from: int | None = None,
    ) -> DataFrame:
        """Read the table at ``version``, optionally pruned to ``parts``. Pruned partitions are never listed.

        If ``apart_from`` is given, files shared with that version are skipped. Diffing the remaining
        rows of the two versions gives the same result as diffing the full snapshots.
        """
        if apart_from is None:
            return self._scan(self._folders(version, parts), version)
        version = self.version() if version is None else version
        excluded_folders = self._folders(apart_from, parts, split_until=version)
        return self._scan(
            self._folders(version, parts, split_until=apart_from) - excluded_folders,
            version,
        )

    def replace(
        self,
        rows: DataFrame,
        token: str | None = None,
        inputs: Inputs | None = None,
        grouped: bool = False,
    ) -> None:
        """Overwrite the table with ``rows``, skipping the shuffle if they are already ``grouped`` by partition."""
        super().replace(rows if grouped else self._grouped(rows), token, inputs)

    def rewrite(
        self, parts: Collection[str], rows: DataFrame, token: str | None = None
    ) -> None:
        """Atomically overwrite the partitions in ``parts`` with ``rows``."""
        if not self.commit_with(token):
            self._publish(
                len(self.history()),
                "merge",
                self._stage_instead_of(parts, self._grouped(rows)),
                token,
            )

    def _folders(
        self,
        version: int | None,
        parts: Collection[str] | None = None,
        split_until: int = 0,
    ) -> set[str]:
        """Return the directories of ``parts`` at ``version``, preferring copies by a merge up to ``split_until``."""
        data_folders, kept_folders = self.parts(version), {}
        for commit in self.live_commits(version):
            kept_folders |= dict.fromkeys(commit.parts) | self._side(
                commit.split, "kept"
            )
        for commit in self.history()[: split_until + 1]:
            if commit.split and commit.split["version"] == version:
                data_folders |= dict.fromkeys(commit.parts) | self._side(
                    commit.split, "contested"
                )
                kept_folders |= dict.fromkeys(commit.parts) | self._side(
                    commit.split, "kept"
                )
        return {
            folder
            for part, folder in (*data_folders.items(), *kept_folders.items())
            if folder and (parts is None or part in parts)
        }

    def _side(self, split: MergeSplit | None, side: str) -> dict[str, str]:
        """Map each partition with rows on the given side of a merge split to its directory."""
        if not split:
            return {}
        return {
            part: f"{self.path}/{split['folder']}/{_SIDE}={side}/{_PART}={part}"
            for part in split[side]
        }

    def _scan(self, folders: Collection[str], version: int | None) -> DataFrame:
        schema = self.live_commits(version)[-1].schema
        if not folders:
            return create_small_dataframe(self.lake.spark, [], schema)
        return self.lake.spark.read.schema(schema).parquet(*sorted(folders))

    def _values_in(self, folder: str, column: str) -> list[str]:
        """List a partition column's values from the subdirectory names in ``folder``."""
        return [
            name.partition("=")[2]
            for name in Folder(self.lake.spark, f"{self.path}/{folder}").names(
                f"{column}="
            )
        ]

    def _grouped(self, rows: DataFrame) -> DataFrame:
        # Rebalancing writes a small partition to one file and spreads a large one over many tasks.
        return (
            rows.withColumn(_PART, expr(self.part)).hint("rebalance", _PART).drop(_PART)
        )

    def _stage_instead_of(self, parts: Collection[str], rows: DataFrame) -> StagedWrite:
        self.check_schema(rows)
        staged = self._stage(rows)
        return staged._replace(parts=dict.fromkeys(sorted(parts), False) | staged.parts)

    def _stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> StagedWrite:
        staged = super()._stage(rows.withColumn(_PART, expr(self.part)), [_PART])
        written_partitions = self._values_in(staged.folder, _PART)
        return staged._replace(
            columns=dict(rows.dtypes), parts=dict.fromkeys(written_partitions, True)
        )


class KeyedTable(PartitionedTable):
    """A table deduplicated on ``key``, keeping the merged row that ranks highest by ``precedence``.

    The partition must be derivable from the key. Because ranking depends only on column values,
    merges are idempotent and order-independent.
    """

    def __init__(
        self,
        lake: Lake,
        layer: str,
        name: str,
        key: Sequence[str],
        precedence: Sequence[str],
        part: str,
        order: Sequence[str] = (),
    ) -> None:
        super().__init__(lake, layer, name, part, order)
        self.key = list(key)
        self._precedence = list(precedence)

    def merge(
        self, rows: DataFrame, load: Column | None = None, inputs: Inputs | None = None
    ) -> None:
        """Upsert ``rows`` by precedence, with one commit per value of ``load`` in ascending order.

        Each commit covers the partitions affected by its load. Their content depends only on the existing
        rows and the loads up to that one, so commits are staged concurrently and then published in order.
        The last commit records ``inputs``.

        Affected partitions are read once and split into update candidates and unchanged rows.
        Only the candidates and incoming rows are shuffled, once for all loads. With multiple loads they are
        materialized sorted by partition, so each commit's scan can skip other partitions. Each commit writes
        its top-ranked rows from that result and shares the files of unchanged rows with the other commits.
        """
        self.check_schema(rows)
        partition_expr = expr(self.part)
        incoming = scratch_table(
            rows.withColumn(_LOAD, lit(0) if load is None else load)
        )
        loads = sorted(
            incoming.groupBy(_LOAD)
            .agg(collect_set(partition_expr), count("*"))
            .collect()
        )
        if not loads:
            return
        rank_columns = [name for name in self._precedence if name in rows.columns]
        first_version = len(self.history())
        previous_inputs = self.inputs()
        columns = (
            self.history()[first_version - 1].columns if first_version else rows.columns
        )
        existing_partitions = (
            self.parts(first_version - 1).keys() if first_version else set()
        )
        candidates, split = incoming, None
        if affected_partitions := existing_partitions & {
            name for _, parts, _ in loads for name in parts
        }:
            key_filter = KeyBloomFilter(
                incoming, self.key, sum(n_rows for *_, n_rows in loads)
            )
            split = self._split(first_version - 1, affected_partitions, key_filter)
            existing_candidates = self._scan(
                self._side(split, "contested").values(), first_version - 1
            )
            # Assign existing rows to the first load so that they are ranked against every load.
            candidates = union_by_name(
                [incoming, existing_candidates.withColumn(_LOAD, lit(loads[0][_LOAD]))]
            )
        ranked = greatest_so_far(
            candidates, self.key, rank_columns, _LOAD, _UNTIL, together=partition_expr
        ).withColumn(_PART, partition_expr)
        if len(loads) > 1:
            ranked = scratch_table(ranked.sortWithinPartitions(_PART, *self.order))

        def stage_load(load_id: object, parts: list[str]) -> StagedWrite:
            is_current = (col(_LOAD) <= load_id) & (
                col(_UNTIL).isNull() | (col(_UNTIL) > load_id)
            )
            current_rows = ranked.filter(col(_PART).isin(parts) & is_current).drop(
                _PART, _LOAD, _UNTIL
            )
            load_split = (
                split
                | {
                    side: sorted(set(parts).intersection(split[side]))
                    for side in _SIDES
                }
                if split
                else None
            )
            return self._stage_instead_of(
                parts, current_rows.select(*map(named, columns))
            )._replace(split=load_split)

        staged_writes = run_concurrently(
            self.lake.spark,
            [partial(stage_load, load_id, parts) for load_id, parts, _ in loads],
        )
        for version, staged in enumerate(staged_writes, first_version):
            self._publish(
                version,
                "merge",
                staged,
                None,
                inputs if staged is staged_writes[-1] else previous_inputs,
            )

    def read_with_outcome(self, since: int) -> DataFrame:
        """Read the current rows with an ``outcome`` column giving their change type after version ``since``.

        The outcome is ``inserted`` for a new key, ``updated`` if the first precedence column increased,
        and ``kept`` otherwise. Only files that the two versions don't share are compared, on the key
        and that column. Full rows are shuffled only if they may have been inserted or updated.
        """
        version = self.version()
        recency = col(self._precedence[0])
        changed_partitions = self.changed_parts(since, version)
        previous = self.read(since, changed_partitions, apart_from=version).select(
            *self.key, recency.alias("_held")
        )
        current = self.read(version, changed_partitions, apart_from=since)
        unchanged = self._scan(
            self._folders(version) & self._folders(since, split_until=version), version
        )
        outcome = (
            when(isnull("_held"), "inserted")
            .when(recency > col("_held"), "updated")
            .alias("outcome")
        )
        joined = join_null_safe(
            current.select(*self.key, recency), previous, self.key, "left"
        )
        outcomes = scratch_table(
            joined.select(*self.key, outcome).dropna(subset="outcome")
        )
        flagged = KeyBloomFilter(outcomes, self.key, outcomes.count()).mark(
            current, _CONTESTED
        )
        labelled = join_null_safe(
            flagged.filter(_CONTESTED), outcomes, self.key, "left"
        )
        rows = union_by_name([unchanged, flagged.filter(~col(_CONTESTED)), labelled])
        return rows.drop(_CONTESTED).fillna("kept", subset="outcome")

    def _split(
        self, version: int, parts: Collection[str], key_filter: KeyBloomFilter
    ) -> MergeSplit:
        """Copy ``parts`` without a shuffle, separating out rows that match ``key_filter`` or come from small files."""
        self.lake.gate(self, "starting")
        with_file_size = self.read(version, parts).withColumn(
            "_file_size", col("_metadata.file_size")
        )
        needs_rewrite = col(_CONTESTED) | (col("_file_size") < SMALL_FILE_BYTES)
        partition_columns = {
            _SIDE: when(needs_rewrite, "contested").otherwise("kept"),
            _PART: expr(self.part),
        }
        labelled = (
            key_filter.mark(with_file_size, _CONTESTED)
            .withColumns(partition_columns)
            .drop(_CONTESTED, "_file_size")
        )
        folder = self._write_folder(labelled, list(partition_columns))
        partitions_by_side = {
            side: self._values_in(f"{folder}/{_SIDE}={side}", _PART)
            for side in self._values_in(folder, _SIDE)
        }
        return (
            MergeSplit(version=version, folder=folder, kept=[], contested=[])
            | partitions_by_side
        )
