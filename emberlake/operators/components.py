"""Connected components by iterative partition-local contraction.

Each task finds the components of its own partition. Nodes that appear in several partitions link
those components into a much smaller graph, and the process repeats until no edges remain.
Edges are range-partitioned by node id, so if neighbouring nodes have similar ids, it converges in
one or two iterations regardless of the graph's diameter.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from emberlake.operators.joins import join_lookup
from emberlake.runtime import checkpoint, checkpoint_with_metrics

# Approximate maximum number of edges per task, which bounds task memory regardless of graph size.
EDGES_PER_TASK = 250_000

# Spread work to idle cores only if each task gets enough edges to justify another iteration.
_MIN_EDGES_PER_TASK = 20_000

Batches = Iterator[pa.RecordBatch]


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` in an edge list with bigint ``src`` and ``dst`` columns.

    The component id is the id of an arbitrary member node.
    """
    label_mappings = []
    n_cores = edges.sparkSession.sparkContext.defaultParallelism
    for iteration in count():
        edges, metrics = checkpoint_with_metrics(
            edges.select("src", "dst"), n=F.count("*")
        )
        n_tasks = max(
            1,
            math.ceil(metrics["n"] / EDGES_PER_TASK),
            min(n_cores, metrics["n"] // _MIN_EDGES_PER_TASK),
        )
        partitioned_edges = (
            edges.coalesce(1)
            if n_tasks == 1
            else edges.repartitionByRange(n_tasks, "src", "dst")
        )
        labels = checkpoint(
            partitioned_edges.mapInArrow(
                _make_contraction_task(iteration), "node bigint, component bigint"
            )
        )
        if n_tasks == 1:
            break
        min_labels = checkpoint(
            labels.groupBy("node").agg(F.min("component").alias("dst"))
        )
        label_mappings.append(min_labels)
        label_pairs = labels.withColumnRenamed("component", "src").join(
            min_labels.hint("merge"), "node"
        )
        edges = (
            label_pairs.filter(col("src") != col("dst")).select("src", "dst").distinct()
        )

    for mapping in reversed(label_mappings):
        merged = join_lookup(mapping, labels.withColumnRenamed("node", "dst"), ["dst"])
        labels = merged.select("node", coalesce("component", "dst").alias("component"))
    return labels


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to a DataFrame with a ``node`` column. An isolated node is its own component."""
    labelled = join_lookup(nodes, connected_components(edges), ["node"])
    return labelled.withColumn("component", coalesce("component", "node"))


def _make_contraction_task(iteration: int) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that labels each local component with its lowest-hash node.

    All tasks share the hash. It changes every iteration, so each one eliminates a steady fraction of the nodes.
    """
    hash_multiplier = np.random.default_rng(iteration).integers(
        2**63, dtype=np.uint64
    ) * np.uint64(2) + np.uint64(1)

    def contract(batches: Batches) -> Batches:
        endpoints = [
            np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
            for batch in batches
        ]
        if not endpoints:
            return
        ids = np.concatenate(endpoints, axis=1).ravel()
        _, first_indices, dense_ids = np.unique(
            ids.view(np.uint64) * hash_multiplier,
            return_index=True,
            return_inverse=True,
        )
        nodes = ids[first_indices]
        roots = _min_component_labels(*dense_ids.reshape(2, -1), len(nodes))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})

    return contract


def _min_component_labels(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node id in each node's component, for ids from 0 to ``n_nodes - 1``."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root
