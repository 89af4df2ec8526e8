"""Connected components of an edge list, for any orderable node type."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least

from tallystar.llm.frames import with_salt, with_group_aggregates
from tallystar.sources.scratch import Workspace

NODE_TYPE = "struct<doc: long, version: long>"


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return an edge (`node`, `other`) from each non-root node to its component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected components in
    MapReduce and beyond" (2014), which need O(log^2 n) iterations. Each iteration is materialised,
    and its joins are salted against skew, as one node may end up with most of the edges.
    """
    edges = workspace.materialize(_orient_edges(input_edges))
    while not _is_star_forest(edges):
        edges = workspace.materialize(_small_star(_large_star(edges)))
    return edges


def join_representative_results(members: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join salted rows to their representative's results, matching `original` to `node`."""
    salted_keys = members.select("original", "salt").distinct()
    salted_results = salted_keys.join(
        results.withColumnRenamed("node", "original"), "original"
    )
    return members.join(salted_results, ["original", "salt"], "left")


def spanning_edges(
    component_ids: np.ndarray, adjacency: Iterable[tuple[int, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return only the row-to-neighbour edges that merge two components within a task."""
    component_ids = component_ids.copy()
    edges = [np.empty((2, 0), np.int64)]
    for row, neighbours in adjacency:
        neighbours = neighbours[component_ids[neighbours] != component_ids[row]]
        if len(neighbours):
            merged_ids, first_indices = np.unique(
                component_ids[neighbours], return_index=True
            )
            component_ids[np.isin(component_ids, merged_ids)] = component_ids[row]
            edges.append(
                np.array([np.full(len(first_indices), row), neighbours[first_indices]])
            )
    return tuple(np.concatenate(edges, axis=1))


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from its larger node to its smaller, dropping self-loops and duplicates."""
    endpoints = [
        greatest("node", "other").alias("node"),
        least("node", "other").alias("other"),
    ]
    return edges.filter("node != other").select(*endpoints).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        with_salt(edges, "other"), ["node"], F.min("other").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_to_larger = _with_smallest_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return edges_to_larger.selectExpr("other AS node", "least(node, smallest) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edge_exprs = ["if(other = smallest, node, other) AS node", "smallest AS other"]
    return _orient_edges(_with_smallest_neighbour(edges).selectExpr(*edge_exprs))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    violates_star = (count("*") > 1) & bool_or(col("other") < col("node"))
    return (
        not _symmetrize_edges(edges)
        .groupBy("node")
        .agg(violates_star.alias("torn"))
        .filter("torn")
        .count()
    )
