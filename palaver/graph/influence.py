"""Rank the senders in each chat by weighted PageRank over the reply graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.operators.feed import post_order, posts
from palaver.operators.groups import group_size, salt, with_group_totals
from palaver.workspace import materialize, materialize_with_metrics

_SENDER_KEY = ["chat_id", "sender_id"]


def sender_influence(
    feed: DataFrame,
    damping: float = 0.85,
    iterations: int = 20,
    max_task_edges: int = 200_000,
) -> DataFrame:
    """Compute each sender's ``influence`` within a chat. The values sum to 1 per chat.

    Each chat is an independent graph, and most have only a few edges. Chats with at most
    ``max_task_edges`` edges are computed within a single task, which takes one shuffle in total
    instead of two per iteration. Larger chats use iterative joins, which give the same result.
    """
    # Posts that are not replies have a null target but still add their sender as a node.
    edges = (
        post_order(feed)
        .with_neighbours(posts(feed), "sender_id")
        .groupBy(*_SENDER_KEY, F.expr("nullif(prev.sender_id, sender_id) AS target"))
        .agg(F.count("*").alias("weight"))
    )
    edges = materialize(edges)
    edges_with_counts, metrics = materialize_with_metrics(
        with_group_totals(
            edges, ["chat_id"], salt(edges, "sender_id"), n_edges=group_size()
        ),
        largest=F.max("n_edges"),
    )
    is_small = F.col("n_edges") <= max_task_edges
    ranks = _pagerank_in_tasks(edges_with_counts.filter(is_small), damping, iterations)
    if (metrics["largest"] or 0) > max_task_edges:
        ranks = ranks.unionByName(
            _pagerank_with_joins(
                edges_with_counts.filter(~is_small), damping, iterations
            )
        )
    return ranks


def _pagerank_in_tasks(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    def rank_chat(chat_edges: pa.Table) -> pa.Table:
        senders = np.unique(chat_edges["sender_id"].to_numpy())
        links, n = chat_edges.drop_null(), len(senders)
        source = senders.searchsorted(links["sender_id"].to_numpy())
        target = senders.searchsorted(links["target"].to_numpy())
        weight = links["weight"].to_numpy()
        out_weight = np.bincount(source, weight, n)
        transition_prob = weight / out_weight[source]
        is_dangling = out_weight == 0
        ranks = np.full(n, 1 / n)
        for _ in range(iterations):
            inflow = (
                np.bincount(target, ranks[source] * transition_prob, n)
                + ranks[is_dangling].sum() / n
            )
            ranks = (1 - damping) / n + damping * inflow
        chat_id = pa.repeat(chat_edges["chat_id"][0], n)
        return pa.table({"chat_id": chat_id, "sender_id": senders, "influence": ranks})

    by_chat = edges.select(*_SENDER_KEY, "target", "weight").groupBy("chat_id")
    return by_chat.applyInArrow(
        rank_chat, "chat_id bigint, sender_id bigint, influence double"
    )


def _pagerank_with_joins(
    edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    sender_salt = salt(edges, "sender_id")
    senders = edges.groupBy(*_SENDER_KEY).agg(
        F.expr("sum(weight) FILTER (WHERE target IS NOT NULL) AS outgoing")
    )
    senders_with_counts = with_group_totals(
        senders, ["chat_id"], sender_salt, n=group_size()
    )
    ranks = materialize(senders_with_counts.withColumn("influence", 1 / F.col("n")))
    links = materialize(
        edges.filter("target IS NOT NULL").select(*_SENDER_KEY, "target", "weight")
    )
    dangling_mass = F.expr("if(outgoing IS NULL, influence, 0)")
    new_rank = (1 - damping) / F.col("n") + damping * F.expr(
        "nvl(inflow, 0) + stranded / n"
    )
    for _ in range(iterations):
        inflows = (
            links.join(ranks, _SENDER_KEY)
            .groupBy("chat_id", F.col("target").alias("sender_id"))
            .agg(F.expr("sum(influence * weight / outgoing) AS inflow"))
        )
        ranks = materialize(
            with_group_totals(
                ranks, ["chat_id"], sender_salt, stranded=(F.sum, dangling_mass)
            )
            .join(inflows, _SENDER_KEY, "left")
            .select(*_SENDER_KEY, "outgoing", "n", new_rank.alias("influence"))
        )
    return ranks.select(*_SENDER_KEY, "influence")
