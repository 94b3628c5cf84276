"""Detect communities of senders who mostly reply to each other, across all chats.

Uses greedy modularity clustering (Clauset, Newman and Moore, 2004) with many merges per iteration.
Communities only merge along an edge, so each one is connected. All choices depend only on the
data, so the result is deterministic.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.graph.forest import find_roots, relabel, union_all
from palaver.operators.groups import group_size, look_up, salt, with_group_totals
from palaver.operators.replies import feed_answers
from palaver.workspace import materialize, materialize_with_metrics


def sender_communities(feed: DataFrame) -> DataFrame:
    """Assign each sender in the reply graph to a community, identified by its smallest id."""
    edges = feed_answers(feed).selectExpr(
        "sender_id AS a", "to_sender_id AS b", "1 AS weight"
    )
    return find_communities(edges).withColumnRenamed("node", "sender_id")


def find_communities(edges: DataFrame) -> DataFrame:
    """Cluster undirected edges ``a, b, weight`` into ``node, community_id, community_size``.

    Merging continues until no merge of two communities would increase the modularity.
    """
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)", "weight")
    graph, metrics = materialize_with_metrics(
        _merge_parallel_edges(symmetric_edges), volume=F.sum("weight")
    )
    nodes = graph.selectExpr("a AS node", "a AS label").distinct()
    volume = metrics["volume"] or 1

    merges = [graph.selectExpr("a AS node", "b AS root").limit(0)]
    for step in count():
        proposals, metrics = materialize_with_metrics(
            _propose(graph, volume), n=F.count("*")
        )
        if not metrics["n"]:
            break
        merges.append(materialize(_select_compatible_merges(proposals, volume, step)))
        graph = materialize(_merge_parallel_edges(relabel(graph, merges[-1], "a", "b")))

    roots = find_roots(union_all(merges).withColumnRenamed("root", "parent"))
    labelled = materialize(relabel(nodes, roots, "label"))
    return with_group_totals(
        labelled,
        ["label"],
        salt(edges, "node"),
        community_id=(F.min, "node"),
        community_size=group_size(),
    ).drop("label")


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def _propose(graph: DataFrame, volume: int) -> DataFrame:
    """Return each community's highest-gain merge if the target ranks higher by (degree, hash)."""
    degrees = graph.groupBy("a").agg(F.sum("weight").cast("double").alias("degree"))
    # The tie-breaker is symmetric, so both endpoints always select the globally best edge.
    best_merges = (
        graph.filter("a != b")
        .transform(look_up, degrees, "a")
        .transform(look_up, degrees.toDF("b", "target_degree"), "b")
        .withColumn("gain", F.expr(f"weight - degree * target_degree / {volume}"))
        .filter("gain > 0")
        .groupBy("a", "degree")
        .agg(F.expr("max((gain, xxhash64(a ^ b), b, target_degree)) AS choice"))
    )
    proposals = best_merges.filter(
        "(degree, xxhash64(a)) < (choice.target_degree, xxhash64(choice.b))"
    )
    return proposals.selectExpr(
        "a AS node", "choice.b AS root", "choice.gain", "degree"
    )


def _select_compatible_merges(
    proposals: DataFrame, volume: int, step: int
) -> DataFrame:
    """Select merges that can be applied in parallel: stars whose center is not itself moving."""
    # Communities that merge into the same target also merge with each other, so each one's gain
    # must cover that modularity penalty. Proposals are hashed into buckets that double in size, and
    # each is penalized for all earlier buckets and half of its own. A target thus accepts as many
    # merges per iteration as it can, and its highest-gain proposal always passes this check.
    bucketed = proposals.withColumn(
        "lot", F.expr(f"length(bin(xxhash64(root, node, {step}) >>> 1))")
    )
    bucket_stats = bucketed.groupBy("root", "lot").agg(
        F.expr("sum(degree) AS crowd"), F.expr("max((gain, node)) AS keen")
    )
    bucket_stats = bucket_stats.selectExpr(
        "*",
        "sum(crowd) OVER (PARTITION BY root ORDER BY lot) - crowd AS ahead",
        "max(keen) OVER (PARTITION BY root) AS keenest",
    )
    candidates = (
        look_up(bucketed, bucket_stats, "root", "lot")
        .filter(
            f"node = keenest.node OR gain > degree * (ahead + (crowd - degree) / 2) / {volume}"
        )
        .join(
            proposals.selectExpr("node AS root", "true AS is_restless"), "root", "left"
        )
        # If the target also proposes a merge, use a hash-based coin flip to break up long chains.
        .filter(f"is_restless IS NULL OR xxhash64(node, {step}) > 0")
        .select("node", "root")
    )
    return candidates.join(candidates.selectExpr("node AS root"), "root", "left_anti")
