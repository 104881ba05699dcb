"""Session setup, reliable checkpoints and size-checked broadcasts."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from emberlake.functions.names import quote_identifier

T = TypeVar("T")

BROADCAST_LIMIT_KEY = "spark.emberlake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20

_MAX_CONCURRENT_ACTIONS = 8

# Let AQE split skewed partitions in sort-merge joins, even if that requires an extra shuffle.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

SESSION_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Listing a few months of daily partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # A single mart generates more classes than the default codegen cache holds, which would prevent reuse.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "emberlake") -> SparkSession:
    """Return the active session, or create one with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)
    return apply_skew_settings(SparkSession.getActiveSession() or builder.getOrCreate())


def apply_skew_settings(spark: SparkSession) -> SparkSession:
    """Apply :data:`SKEW_SETTINGS` without overriding values already set on the session."""
    for key, value in SKEW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``, or else one in the warehouse.

    On a cluster, a warehouse on the local disk would vanish with its machine, so that is an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        if urlsplit(warehouse_dir).scheme in ("", "file") and not re.fullmatch(
            r"local(\[.*\])?", sc.master
        ):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = f"{warehouse_dir.rstrip('/')}/emberlake-scratch"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint`, but as compressed Parquet to allow column pruning."""
    path = scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`checkpoint` on independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(checkpoint, df) for df in dfs]
    )


def checkpoint_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate the aggregate ``measures`` in the same pass."""
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    return checkpoint(rows.observe(observation, *metric_exprs)), observation.get


def estimate_total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression estimating the size of ``rows`` in a hash table, erring on the high side."""
    size_exprs = [f"{16 * len(rows.schema)}L"]
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(
                f"coalesce(octet_length({quote_identifier(field.name)}), 0)"
            )
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size_exprs.append(
                f"coalesce(4L * octet_length(string({quote_identifier(field.name)})), 0)"
            )
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def checkpoint_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and return the result with its size from :func:`estimate_total_bytes`."""
    rows, metrics = checkpoint_with_metrics(rows, n_bytes=estimate_total_bytes(rows))
    return rows, metrics["n_bytes"]


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast size threshold in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def with_join_hint(rows: DataFrame, n_bytes: int | None) -> DataFrame:
    """Add a broadcast join hint if ``n_bytes`` is within the threshold, or a sort-merge join hint otherwise.

    In a sort-merge join, AQE splits skewed partitions across tasks. It cannot do so if ``rows``
    comes directly from an aggregation on the join key; checkpoint such inputs first.
    """
    if (n_bytes or 0) <= broadcast_limit(rows.sparkSession):
        return rows.hint("broadcast")
    apply_skew_settings(rows.sparkSession)
    return rows.hint("merge")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, estimate its size and choose a join strategy with :func:`with_join_hint`."""
    return with_join_hint(*checkpoint_with_size(rows))


def repartition_across_cores(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small DataFrame to the default parallelism, by ``partition_cols`` if given.

    Spark sizes tasks by input bytes, so expensive work on a small input would otherwise run on one core.
    """
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )


def repartition_if_small(scan_df: DataFrame) -> DataFrame:
    """Apply :func:`repartition_across_cores` if a file scan has fewer partitions than the default parallelism."""
    is_small = (
        scan_df.rdd.getNumPartitions()
        < scan_df.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_across_cores(scan_df) if is_small else scan_df


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it requires no Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that short jobs don't leave the cluster idle.

    If an action fails, the others run to completion before its exception is raised.
    """
    shared_folder(spark)
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
