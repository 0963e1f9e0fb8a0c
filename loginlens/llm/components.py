"""Distributed connected components for graphs that need not fit in a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.runtime import staged

EDGE_SCHEMA = "id long, root long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the smallest id in its connected component.

    ``edges`` point from an ``id`` to a smaller ``root``. They are partitioned by id, about
    ``links_per_task`` per task, and each task reduces its subgraph to stars. Pointer jumping then
    redirects every edge to its root's root. This repeats until the stars are disjoint.
    """
    edges = staged(edges)
    while (n_tasks := -(-edges.count() // links_per_task)) > 1:
        stars = staged(
            edges.repartition(n_tasks, "id").mapInArrow(
                _link_to_local_roots, EDGE_SCHEMA
            )
        )
        parents = staged(
            stars.groupBy(F.col("id").alias("root")).agg(F.min("root").alias("next"))
        )
        joined = stars.join(parents, "root", "left")
        edges = staged(
            joined.select("id", F.coalesce("next", "root").alias("root")).distinct()
        )
        if _is_star_forest(edges):
            return edges
    return staged(edges.coalesce(1).mapInArrow(_link_to_local_roots, EDGE_SCHEMA))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either is a root or points to exactly one root."""
    node_ids = edges.select("id").union(edges.select("root").distinct())
    return node_ids.groupBy("id").count().where(F.col("count") > 1).isEmpty()


def _link_to_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node directly to the smallest node reachable within its partition."""
    edges = [
        np.stack([batch["id"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not edges:
        return
    nodes, edges = np.unique(np.hstack(edges), return_inverse=True)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = nodes != nodes[parents]
    yield pa.record_batch({"id": nodes[is_leaf], "root": nodes[parents[is_leaf]]})
