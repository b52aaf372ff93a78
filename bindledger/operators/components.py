"""Connected components by randomised contraction.

Each iteration assigns every node to the lowest-ranked node among itself and its neighbours, then
contracts each group into one node. A constant fraction of the nodes is eliminated per iteration, so
a chain of n nodes takes O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). No step collects an adjacency list or a component in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bindledger.operators.relational import join_lookup, min_row_per_key
from bindledger.sources.workspace import stage


def _assign_components(edges: DataFrame, iteration: int) -> DataFrame:
    candidates = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, component)"
    )
    # The first iteration ranks by id, which contracts stars onto their minimum node in one step. Each
    # later iteration ranks by a different hash, so the id ordering cannot slow convergence.
    hash_rank = (
        [F.xxhash64("component", F.lit(iteration)).alias("rank")] if iteration else []
    )
    return min_row_per_key(candidates, ["node"], [*hash_rank, "component"]).select(
        "node", "component"
    )


def _contract_edges(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = join_lookup(
            edges, assignments.toDF(endpoint, f"group_{endpoint}"), [endpoint], "inner"
        )
    cross_group_edges = edges.where("group_a != group_b")
    return cross_group_edges.selectExpr(
        "least(group_a, group_b) AS a", "greatest(group_a, group_b) AS b"
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) labels for the graph of undirected ``edges`` (a, b).

    Two nodes share a label if and only if a path connects them. The label is an arbitrary node of
    that component.
    """
    edges = stage(edges, "edges")
    assignment_history: list[DataFrame] = []
    while not assignment_history or not edges.isEmpty():
        assignment_history.append(
            stage(_assign_components(edges, len(assignment_history)), "groups")
        )
        edges = stage(_contract_edges(edges, assignment_history[-1]), "edges")

    labels = assignment_history.pop()
    for assignments in reversed(assignment_history):
        joined_df = join_lookup(
            assignments, labels.toDF("component", "merged_into"), ["component"]
        )
        labels = joined_df.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels
