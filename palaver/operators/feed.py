"""Helpers for the message feed from other chat apps.

Delivery is at-least-once: rows with the same ``message_id`` are duplicates. A *post* is a
non-system message with a known sender and timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palaver.operators.ordering import Ordering

POST_COLUMNS = ("message_id", "chat_id", "sender_id", "sent_at")


def filter_posts(feed: DataFrame) -> DataFrame:
    """Keep only posts, without deduplicating."""
    return feed.filter(
        "sender_id IS NOT NULL AND sent_at IS NOT NULL AND msg_type IS DISTINCT FROM 'system'"
    )


def filter_text_messages(feed: DataFrame) -> DataFrame:
    """Keep only text messages with a non-null body, without deduplicating."""
    return feed.filter("msg_type = 'text' AND body IS NOT NULL")


def posts(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated posts with their IDs, timestamp and the given columns.

    The columns are projected before deduplication, so the body is shuffled only if requested.
    """
    return (
        filter_posts(feed)
        .select(*POST_COLUMNS, *columns)
        .dropDuplicates(["message_id"])
    )


def post_order(feed: DataFrame) -> Ordering:
    """Return the ordering of a chat's posts: by timestamp, then message ID."""
    return Ordering.by_range(feed, ["chat_id"], ["sent_at", "message_id"])


def is_late() -> Column:
    """Return whether a message was first received more than 24 hours after it was sent."""
    return F.expr("received_at - sent_at > INTERVAL 24 HOURS")
