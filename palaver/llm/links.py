"""Count links between similar rows and group the rows, without materializing all linked pairs.

A task that compares two blocks emits one row per linked ``node``, with its local link count
(``n_links``) and the smallest node in its local component (``root``). This is enough to sum the
counts and find the global connected components, and the output is linear in the number of nodes
regardless of link density.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.graph.networks import connected_components
from palaver.llm.tasks import (
    Batches,
    Results,
    concat_batches,
    map_batches,
    columns_to_numpy,
)
from palaver.operators.groups import look_up
from palaver.workspace import materialize, materialize_with_metrics

LINK_TALLY_SCHEMA = "node bigint, n_links bigint, root bigint"
# This many edges take 16 MB, and finding their components is faster in one task than with shuffles.
MAX_EDGES_PER_TASK = 1_000_000


def tally_links(
    nodes: np.ndarray, copies: np.ndarray, a: np.ndarray, b: np.ndarray
) -> list[np.ndarray]:
    """Build ``LINK_TALLY_SCHEMA`` columns for links between indices ``a`` and ``b``, each listed once."""
    n_links = np.bincount(a, copies[b], len(nodes)) + np.bincount(
        b, copies[a], len(nodes)
    )
    root_idx = _find_component_roots(len(nodes), a, b)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, root_idx, nodes)
    linked_idx = np.flatnonzero(n_links)
    return [
        nodes[linked_idx],
        n_links[linked_idx].astype(np.int64),
        min_nodes[root_idx[linked_idx]],
    ]


def merge_tallies(tallies: Results, max_buffered_rows: int = 1 << 19) -> Results:
    """Pre-aggregate ``LINK_TALLY_SCHEMA`` results into one row per node within a task."""

    def merge(parts: list[np.ndarray]) -> np.ndarray:
        node, n_links, root = np.concatenate(parts, axis=1)
        unique_nodes, node_idx = np.unique(node, return_inverse=True)
        # Every root also appears as a node, so the lookup always finds a match.
        root_idx = _find_component_roots(
            len(unique_nodes), node_idx, np.searchsorted(unique_nodes, root)
        )
        return np.stack(
            [
                unique_nodes,
                np.bincount(node_idx, n_links).astype(np.int64),
                unique_nodes[root_idx],
            ]
        )

    buffer, n_buffered = [], 0
    for tally in tallies:
        buffer.append(np.stack(tally))
        n_buffered += len(tally[0])
        if n_buffered > max_buffered_rows:
            buffer, n_buffered = [merge(buffer)], 0
    if buffer:
        yield merge(buffer)


def with_links(members_df: DataFrame, tallies_df: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``root``, the component's smallest node, to rows with a ``node`` column.

    ``copies`` must hold the number of duplicates sharing the node, which all link to each other.
    """
    roots_df = components(tallies_df.selectExpr("node AS a", "root AS b"))
    combined_df = tallies_df.select("node", "n_links").unionByName(
        roots_df, allowMissingColumns=True
    )
    node_stats_df = combined_df.groupBy("node").agg(
        F.expr("sum(n_links) AS n"), F.expr("min(root) AS root")
    )
    return look_up(members_df, node_stats_df, "node").selectExpr(
        "* EXCEPT (n, root)",
        "nvl(n, 0) + copies - 1 AS n_links",
        "nvl(root, node) AS root",
    )


def components(
    edges_df: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the undirected edges ``a, b`` to its component's smallest node, ``root``.

    Each batch of edges is first contracted to star graphs. If more than ``max_task_edges`` edges
    remain, the components are computed with distributed joins instead of in a single task.
    """

    def contract_to_stars(batches: Batches) -> Results:
        for batch in batches:
            nodes, endpoints = np.unique(
                np.concatenate(columns_to_numpy(batch, "a", "b")), return_inverse=True
            )
            yield nodes, nodes[
                _find_component_roots(len(nodes), *np.split(endpoints, 2))
            ]

    def contract_partition(batches: Batches) -> Results:
        if all_batches := list(batches):
            yield from contract_to_stars([concat_batches(all_batches)])

    contracted_df = map_batches(
        edges_df.select("a", "b"), contract_to_stars, "a bigint, b bigint"
    ).distinct()
    star_edges_df, metrics = materialize_with_metrics(contracted_df, edges=F.count("*"))
    if metrics["edges"] <= max_task_edges:
        return materialize(
            map_batches(
                star_edges_df.coalesce(1),
                contract_partition,
                "node bigint, root bigint",
            )
        )
    nodes_df = star_edges_df.selectExpr("a AS node").distinct()
    roots_df = nodes_df.join(connected_components(star_edges_df), "node", "left")
    return materialize(roots_df.selectExpr("node", "nvl(root, node) AS root"))


def _find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, using hooking and pointer jumping."""
    parent = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
        a, b = a[a != b], b[a != b]
    return parent
