"""Reconstruct reply threads by resolving each message to its root message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.graph.forest import find_roots
from palaver.operators.groups import look_up
from palaver.workspace import materialize


def reply_threads(feed: DataFrame) -> DataFrame:
    """Return each message's thread root, its depth in the thread and the thread size.

    A reply is valid only if it references an earlier message in the same chat, preventing cycles.
    """
    messages = materialize(
        feed.select("message_id", "chat_id", "sent_at", "reply_to").distinct()
    )
    parents = messages.selectExpr(
        "chat_id", "message_id AS reply_to", "sent_at AS quoted_at"
    )
    links = (
        messages.join(parents, ["chat_id", "reply_to"])
        .filter(
            "quoted_at < sent_at OR (quoted_at = sent_at AND reply_to < message_id)"
        )
        .selectExpr("message_id AS node", "reply_to AS parent")
    )
    roots = find_roots(materialize(links)).withColumnRenamed("node", "message_id")
    threaded = messages.join(roots, "message_id", "left").selectExpr(
        "message_id",
        "chat_id",
        "nvl(root, message_id) AS root_id",
        "nvl(depth, 0) AS depth",
    )
    reply_counts = roots.groupBy(F.col("root").alias("root_id")).agg(
        F.count("*").alias("n_replies")
    )
    return look_up(threaded, reply_counts, "root_id").selectExpr(
        *threaded.columns, "1 + nvl(n_replies, 0) AS thread_size"
    )
