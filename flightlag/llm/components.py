"""Connected components of a graph stored as an edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from flightlag.llm.corpus import ship_package
from flightlag.llm.hot_groups import salted_join_totals
from flightlag.session import materialize

EDGE_SCHEMA = "a long, b long"
EDGES_PER_TASK = 2_000_000


def find_min_reachable_nodes(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each 0-indexed node, given edges from `a` to `b`."""
    labels = np.arange(n_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
        is_unmerged = labels[a] != labels[b]
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
    return labels


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated ``node`` of the edges ``a``, ``b`` with its component's minimum id.

    The graph is contracted in rounds, each merging about a quarter of the nodes into a neighbour,
    until at most `edges_per_task` edges remain for a single task to process.
    """
    ship_package(edges.sparkSession)
    roots = materialize(_find_roots(edges, edges_per_task, depth=0))
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("n")
    )
    return salted_join_totals(
        roots, components, ["root"], "n", spread_by="node"
    ).select("node", "component")


def _find_roots(edges: DataFrame, edges_per_task: int, depth: int) -> DataFrame:
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    edges = materialize(normalized.filter(col("a") != col("b")).distinct())
    if edges.count() <= edges_per_task:
        return edges.repartition(1).mapInArrow(
            _find_local_components, "node long, root long"
        )

    def is_leader(node: str):
        return xxhash64(node, lit(depth)) > 0

    symmetric_edges = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
    parent = F.min(when(~is_leader("node") & is_leader("neighbour"), col("neighbour")))
    parents = materialize(
        symmetric_edges.groupBy("node").agg(coalesce(parent, "node").alias("host"))
    )
    contracted = (
        edges.join(parents.toDF("a", "host_a"), "a")
        .join(parents.toDF("b", "host_b"), "b")
        .select(col("host_a").alias("a"), col("host_b").alias("b"))
    )
    parent_roots = _find_roots(contracted, edges_per_task, depth + 1).toDF(
        "host", "root"
    )
    with_roots = parents.join(parent_roots, "host", "left")
    return materialize(
        with_roots.select("node", coalesce("root", "host").alias("root"))
    )


def _find_local_components(batches):
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = nodes[find_min_reachable_nodes(*node_indices, len(nodes))]
        yield pa.record_batch({"node": nodes, "root": roots})
