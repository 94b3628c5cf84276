"""Resolve parent links to their roots and merge graph nodes by relabelling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.workspace import materialize_with_metrics

# The jumps in a pass reuse one shuffle of the links and together quadruple the distance covered.
JUMPS_PER_PASS = 3


def find_roots(links: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` in acyclic ``node, parent`` links.

    Uses pointer jumping: each node is repointed to its ancestor's ancestor, so the number of passes
    is logarithmic in the depth. Nodes that have reached their root are not updated again.
    """
    pending = links.selectExpr(
        "node", "parent AS root", "1L AS depth", "false AS is_final"
    )
    resolved: list[DataFrame] = []
    while True:
        ancestors = union_all([pending, *resolved]).selectExpr(
            "node AS root", "(root, depth, is_final) AS onward"
        )
        for _ in range(JUMPS_PER_PASS):
            pending = pending.join(ancestors, "root", "left").selectExpr(
                "node",
                "nvl(onward.root, root) AS root",
                "depth + nvl(onward.depth, 0) AS depth",
                "nvl(onward.is_final, true) AS is_final",
            )
        updated, metrics = materialize_with_metrics(
            pending, open=F.expr("count_if(NOT is_final)")
        )
        resolved.append(updated.filter("is_final"))
        if not metrics["open"]:
            return union_all(resolved).drop("is_final")
        pending = updated.filter("NOT is_final")


def relabel(df: DataFrame, roots: DataFrame, *columns: str) -> DataFrame:
    """Replace the node ids in ``columns`` with their ``root``, leaving unmatched ids unchanged."""
    for column in columns:
        root_lookup = roots.selectExpr(f"node AS {column}", "root AS _root")
        df = df.join(root_lookup, column, "left")
        df = df.withColumn(column, F.coalesce("_root", column)).drop("_root")
    return df


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
