"""Group near-duplicates into connected components without enumerating all pairs in a component."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bindledger.operators.components import connected_components
from bindledger.operators.relational import join_lookup


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges ``src[i]``-``dst[i]`` to one star graph per component, rooted at its minimum node.

    Connectivity is preserved, using fewer edges than there are nodes.
    """
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints.reshape(2, len(src))
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[root[is_leaf]], nodes[is_leaf]


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum id in each connected component, to ``nodes`` (node, least_id, ...)."""
    components = connected_components(edges)
    linked_nodes = nodes.select("node", "least_id").join(components, "node")
    min_ids = linked_nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    component_ids = join_lookup(components, min_ids, ["component"]).drop("component")
    labelled_nodes = nodes.join(component_ids, "node", "left")
    return labelled_nodes.withColumn(
        "component_id", F.coalesce("component_id", "least_id")
    )
