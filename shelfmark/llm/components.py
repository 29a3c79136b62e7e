"""Distributed connected components for graphs that do not fit on a single machine.

Each round splits the edges into bounded partitions, finds the components within each partition, and contracts each
node into the minimum-rank node it is connected to in any partition. Ranks are rehashed every round, so even a long
path shrinks by a constant factor (Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local
contractions", 2018).
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.corpus import broadcast_if_small
from shelfmark.operators.joins import lookup_join
from shelfmark.sources.staging import checkpoint, stage

EDGES_PER_TASK = 1_000_000


def min_value_per_component(
    edges: DataFrame, values: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """For each node connected to another, return the minimum value in its component.

    ``edges`` has two long columns, ``a`` and ``b``. ``values`` has one ``(node, value)`` row per node.
    Returns ``(node, least)``.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    labels = stage(_label_components(edges, edges_per_task, parallelism, round_no=0))
    labelled_values = checkpoint(values.join(broadcast_if_small(labels), "node"))
    min_values = labelled_values.groupBy("label").agg(F.min("value").alias("least"))
    return lookup_join(
        labelled_values, min_values, ["label"], spread_by=["node"]
    ).select("node", "least")


def _label_components(
    edges: DataFrame, edges_per_task: int, min_partitions: int, round_no: int
) -> DataFrame:
    """Return ``(node, label)`` rows, where the label is an arbitrary representative node of the component."""
    symmetric_edges = stage(
        edges.filter("a != b").selectExpr("stack(2, a, b, b, a) AS (a, b)").distinct()
    )
    if not symmetric_edges.rows:
        return symmetric_edges.frame.toDF("node", "label")

    # Range partitioning on (a, b) co-locates a node's edges but still splits high-degree nodes to avoid skew.
    num_partitions = max(
        math.ceil(symmetric_edges.rows / edges_per_task), min_partitions
    )
    partitioned_edges = symmetric_edges.frame.repartitionByRange(
        num_partitions, "a", "b"
    )
    stars = partitioned_edges.mapInArrow(
        partial(_contract_to_stars, round_no), "node long, root long, rank long"
    )
    if num_partitions == 1:
        return stars.selectExpr("node", "root AS label")

    stars = checkpoint(stars)
    parents = stage(stars.groupBy("node").agg(F.min_by("root", "rank").alias("parent")))
    parent_to_root = (
        lookup_join(stars, parents, ["node"], spread_by=["root"])
        .selectExpr("parent AS a", "root AS node")
        .distinct()
    )
    contracted = lookup_join(
        parent_to_root, parents, ["node"], spread_by=["a"]
    ).selectExpr("a", "parent AS b")
    parent_labels = _label_components(contracted, edges_per_task, 1, round_no + 1).toDF(
        "parent", "label"
    )
    labelled = lookup_join(
        parents.frame, parent_labels, ["parent"], "left", spread_by=["node"]
    )
    return labelled.selectExpr("node", "coalesce(label, parent) AS label")


def _contract_to_stars(
    round_no: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (partition_batches := list(batches)):
        return
    edges = pa.Table.from_batches(partition_batches)
    nodes, component = local_components(edges["a"].to_numpy(), edges["b"].to_numpy())
    rank = mix64(mix64(nodes.view(np.uint64)) + np.uint64(round_no)).view(np.int64)
    sort_order = np.lexsort((rank, component))
    root = sort_order[np.searchsorted(component[sort_order], component)]
    yield pa.record_batch({"node": nodes, "root": nodes[root], "rank": rank[root]})


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and, for each, the index of the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = node_indices[: len(a)]
    right = node_indices[len(a) :]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return nodes, parent


def spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to a star forest with the same components and fewer edges than nodes."""
    nodes, component = local_components(a, b)
    is_leaf = component != np.arange(len(nodes))
    return nodes[is_leaf], nodes[component[is_leaf]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
