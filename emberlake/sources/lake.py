"""Versioned Parquet tables with staged writes and atomic commits.

Spark's built-in ``append`` and ``overwrite`` modes expose partial results when a job fails midway,
and don't enforce a schema. Each write here therefore goes to a new directory and becomes visible
only once a small commit file references it::

    <root>/<layer>/<table>/_write=<id>/part-*.parquet
    <root>/<layer>/<table>/_commits/0000000007.json

Files are never modified or deleted, so earlier versions stay readable. A table supports
one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple, TypedDict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from emberlake.sources.files import Folder

log = logging.getLogger(__name__)

# Operations that produce a full snapshot of the table, superseding all earlier commits.
_FULL_TABLE_OPERATIONS = ("adopt", "replace")

WriteHook = Callable[["Table", str], None]
Inputs = Mapping[str, int | str]


class SchemaMismatch(ValueError):
    """Raised when a batch's column names or types don't match the target table's schema."""


class MergeSplit(TypedDict):
    """Partitions copied by a merge and split into unchanged rows and update candidates.

    Attributes:
        version: The table version that the partitions were copied from.
        folder: Directory of the copy, relative to the table path.
        kept: Partitions with rows that the merge can't change. Its commits share these files.
        contested: Partitions with rows to rewrite. Each commit's own files replace these.
    """

    version: int
    folder: str
    kept: list[str]
    contested: list[str]


class StagedWrite(NamedTuple):
    """A completed but uncommitted write, not yet visible to readers. See :class:`Commit` for the fields."""

    folder: str
    columns: dict[str, str]
    n_rows: int | None
    parts: dict[str, bool] | None = None
    split: MergeSplit | None = None


@dataclass(frozen=True)
class Commit:
    """An entry in a table's commit log.

    Attributes:
        version: Zero-based position in the table's history.
        operation: ``adopt``, ``append``, ``replace`` or ``merge``.
        folder: Data directory, relative to the table path, or an absolute URI for ``adopt``.
        columns: Names and types of the written columns.
        n_rows: Number of rows written. Unknown for ``adopt``.
        committed_at: Commit timestamp in UTC, in ISO 8601 format.
        token: Idempotency token that lets a retry detect that the write is already committed.
        inputs: The upstream table versions and settings that the rows were derived from.
        parts: For a partitioned table, maps each overwritten partition to whether it still has rows.
        split: For a merge, the location of those partitions' carried-over rows, which ``n_rows`` excludes.
    """

    version: int
    operation: str
    folder: str
    columns: dict[str, str]
    n_rows: int | None
    committed_at: str
    token: str | None
    inputs: dict[str, int | str]
    parts: dict[str, bool] | None = None
    split: MergeSplit | None = None

    @property
    def schema(self) -> str:
        """The written columns as a DDL string."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())


class Lake:
    """The tables under one root directory, addressed by layer and name.

    Attributes:
        gate: Hook called with the table and ``"starting"`` before each write, and with ``"staged"``
            once the files are written but not yet committed. It can abort the write by raising.
        known_commits: Cache of commits by table path. Commits are immutable, so a long-running
            job only needs to read new ones.
    """

    def __init__(
        self, spark: SparkSession, root: str, write_hook: WriteHook | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.gate = write_hook or (lambda table, phase: None)
        self.known_commits: dict[str, tuple[Commit, ...]] = {}

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table, which need not exist yet."""
        return Table(self, layer, name)


class Table:
    """A versioned table and its commit log. Rows in each file are sorted by ``order`` to enable data skipping."""

    def __init__(
        self, lake: Lake, layer: str, name: str, order: Sequence[str] = ()
    ) -> None:
        if not re.fullmatch(r"\w+/\w+", f"{layer}/{name}"):
            raise ValueError(
                f"layer and table must be plain names, got {layer!r} and {name!r}"
            )
        self.lake = lake
        self.layer = layer
        self.name = name
        self.order = list(order)
        self.path = f"{lake.root}/{layer}/{name}"
        self._commit_files = Folder(lake.spark, f"{self.path}/_commits")

    def __str__(self) -> str:
        return f"{self.layer}/{self.name}"

    def history(self) -> list[Commit]:
        """Return all commits, oldest first, or an empty list if the table doesn't exist."""
        commits = list(self.lake.known_commits.get(self.path, ()))
        while self._commit_files.has(name := _commit_file(len(commits))):
            commits.append(Commit(**json.loads(self._commit_files.read(name))))
        self.lake.known_commits[self.path] = tuple(commits)
        return commits

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self.history())

    def version(self) -> int:
        """Return the latest version. The table must exist."""
        return self.live_commits()[-1].version

    def inputs(self) -> Inputs:
        """Return the latest commit's input lineage, or an empty mapping if the table doesn't exist."""
        history = self.history()
        return history[-1].inputs if history else {}

    def derives_from(self, inputs: Inputs) -> bool:
        """Return whether the table exists and its recorded lineage includes all of ``inputs``."""
        return self.exists() and inputs.items() <= self.inputs().items()

    def commit_with(self, token: str | None) -> Commit | None:
        """Return the commit with this idempotency token, if any."""
        return (
            next((c for c in self.history() if c.token == token), None)
            if token
            else None
        )

    def live_commits(self, version: int | None = None) -> list[Commit]:
        """Return the commits whose files make up the snapshot at ``version`` (default: latest)."""
        history = self.history()
        if not history:
            raise FileNotFoundError(f"there is no table {self} under {self.lake.root}")
        if version is not None:
            if not 0 <= version < len(history):
                raise ValueError(f"{self} has no version {version}")
            history = history[: version + 1]
        base_version = max(
            (c.version for c in history if c.operation in _FULL_TABLE_OPERATIONS),
            default=0,
        )
        return history[base_version:]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot at ``version`` (default: latest). Later writes don't affect the result."""
        return self.rows_of(self.live_commits(version))

    def rows_of(self, commits: Sequence[Commit]) -> DataFrame:
        """Read all rows written by the given commits."""
        latest = commits[-1]
        external_paths = [c.folder for c in commits if c.operation == "adopt"]
        managed_paths = [
            f"{self.path}/{c.folder}" for c in commits if c.operation != "adopt"
        ]
        scans = [
            self.lake.spark.read.schema(latest.schema).parquet(path)
            for path in external_paths
        ]
        if managed_paths:
            scans.append(
                self.lake.spark.read.load(
                    managed_paths, "parquet", latest.schema, basePath=self.path
                )
            )
        return reduce(DataFrame.union, (scan.select(*latest.columns) for scan in scans))

    def adopt(self, path: str, schema: str) -> None:
        """Register existing Parquet files as a new table without moving or modifying them."""
        columns = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromDDL(schema)
        }
        self._publish(
            0, "adopt", StagedWrite(Folder(self.lake.spark, path).uri, columns, None)
        )

    def append(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        token: str | None = None,
    ) -> None:
        """Atomically append ``rows``, which must match the table's schema."""
        self.check_schema(rows)
        self._write("append", rows, partition_by, token)

    def replace(
        self, rows: DataFrame, token: str | None = None, inputs: Inputs | None = None
    ) -> None:
        """Overwrite the table's data and schema with ``rows``."""
        self._write("replace", rows, (), token, inputs)

    def check_schema(self, rows: DataFrame) -> None:
        """Raise :class:`SchemaMismatch` unless column names and types match. Column order is ignored."""
        history = self.history()
        actual = set(rows.dtypes)
        expected = set(history[-1].columns.items()) if history else actual
        if actual != expected:
            raise SchemaMismatch(
                f"{self} expects {sorted(expected - actual)} but got {sorted(actual - expected)}"
            )

    def _write(
        self,
        operation: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        token: str | None = None,
        inputs: Inputs | None = None,
    ) -> None:
        if self.commit_with(token):
            log.info("%s: write %s is published already", self, token)
            return
        # Choose the version before staging, so that a concurrent commit is detected as a conflict.
        version = len(self.history())
        self._publish(
            version, operation, self._stage(rows, partition_by), token, inputs
        )

    def _stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> StagedWrite:
        self.lake.gate(self, "starting")
        observation = Observation()
        folder = self._write_folder(
            rows.observe(observation, expr("count(*) AS n_rows")), partition_by
        )
        self.lake.gate(self, "staged")
        return StagedWrite(folder, dict(rows.dtypes), observation.get["n_rows"])

    def _write_folder(self, rows: DataFrame, partition_by: Sequence[str]) -> str:
        folder = f"_write=w{uuid.uuid4().hex}"
        ordered = (
            rows.sortWithinPartitions(*partition_by, *self.order)
            if self.order
            else rows
        )
        ordered.write.parquet(
            f"{self.path}/{folder}", partitionBy=list(partition_by), compression="zstd"
        )
        return folder

    def _publish(
        self,
        version: int,
        operation: str,
        staged: StagedWrite,
        token: str | None = None,
        inputs: Inputs | None = None,
    ) -> None:
        metadata = {
            "committed_at": datetime.now(UTC).isoformat(),
            "token": token,
            "inputs": dict(inputs or {}),
        }
        commit = Commit(version, operation, **staged._asdict(), **metadata)
        self._commit_files.publish(_commit_file(version), json.dumps(asdict(commit)))
        summary = staged.folder if staged.n_rows is None else f"{staged.n_rows} rows"
        log.info("%s: version %d, %s %s", self, version, operation, summary)


def _commit_file(version: int) -> str:
    return f"{version:010d}.json"
