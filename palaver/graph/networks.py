"""Group chats into connected components based on shared senders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.graph.forest import find_roots, relabel, union_all
from palaver.operators.feed import filter_posts
from palaver.operators.groups import group_size, salt, with_group_totals
from palaver.workspace import materialize, materialize_with_metrics


def linked_chats(feed: DataFrame) -> DataFrame:
    """Return each chat's network, identified by its smallest chat id, with chat and sender counts.

    A network bounds how far a forwarded message can spread. Each of a sender's chats is linked only
    to the one with the smallest id, so a bot in a million chats adds a million edges rather than
    one for every pair.
    """
    members = filter_posts(feed).select("sender_id", "chat_id").distinct()
    chat_salt = salt(feed, "chat_id")
    members = materialize(
        with_group_totals(
            members, ["sender_id"], chat_salt, first_chat=(F.min, "chat_id")
        )
    )
    roots = connected_components(members.selectExpr("chat_id AS a", "first_chat AS b"))
    # Count each sender in exactly one of their chats to avoid double counting.
    chats = members.groupBy("chat_id").agg(
        F.expr("count_if(chat_id = first_chat) AS n_own")
    )
    labelled = relabel(
        chats.withColumn("network_id", F.col("chat_id")), roots, "network_id"
    )
    chats_with_counts = with_group_totals(
        labelled,
        ["network_id"],
        chat_salt,
        n_chats=group_size(),
        n_senders=(F.sum, "n_own"),
    )
    return chats_with_counts.select("chat_id", "network_id", "n_chats", "n_senders")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of undirected edges ``a, b`` to its component's smallest node, ``root``.

    The roots themselves are omitted. Each pass links every node to its smallest neighbour and
    contracts the resulting trees into their roots. A root that gains no children is linked in the
    next pass, so every two passes at least halve the node count, regardless of graph diameter.
    """
    merges = [edges.selectExpr("a AS node", "b AS parent").limit(0)]
    while True:
        oriented_edges = edges.filter("a != b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        edges, metrics = materialize_with_metrics(
            oriented_edges.distinct(), edges=F.count("*")
        )
        if not metrics["edges"]:
            return find_roots(union_all(merges))
        roots = find_roots(
            edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        )
        merges.append(roots.selectExpr("node", "root AS parent"))
        edges = relabel(edges, roots, "a", "b")
