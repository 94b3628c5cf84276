"""Reply pairs and delays. A message is a reply if the previous one has a different sender."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palaver.functions.clock import seconds_between
from palaver.operators.assembly import timestamped_user_messages
from palaver.operators.feed import post_order, posts
from palaver.operators.groups import summarize_groups
from palaver.operators.ordering import Ordering
from palaver.operators.scopes import SCOPE_KEYS


def export_replies(messages: DataFrame) -> DataFrame:
    """Return replies in exported chats: ``chat_id, sender, sent_at`` and the delay in ``minutes``.

    Messages are ordered by line, so a clock moving back gives a negative delay. Such replies are
    dropped.
    """
    return find_replies(timestamped_user_messages(messages))


def find_replies(messages: DataFrame) -> DataFrame:
    """Like ``export_replies``, for input already filtered to user messages with a ``sent_at``."""
    timestamped = messages.select("chat_id", "seq", "sender", "sent_at")
    delay_minutes = seconds_between(F.col("prev.sent_at"), F.col("sent_at")) / 60
    return (
        Ordering.by_line("chat_id")
        .with_neighbours(timestamped, "sender", "sent_at")
        .filter("prev.sender != sender AND prev.sent_at <= sent_at")
        .select(*SCOPE_KEYS, "sent_at", delay_minutes.alias("minutes"))
    )


def message_gaps(messages: DataFrame) -> DataFrame:
    """Compute the reply count and the mean, median and max delay per exported chat and sender."""
    return summarize_groups(export_replies(messages), SCOPE_KEYS, "minutes").toDF(
        *SCOPE_KEYS, "n_replies", "avg_minutes", "median_minutes", "max_minutes"
    )


def feed_answers(feed: DataFrame) -> DataFrame:
    """Return the feed posts that are replies, with ``to_sender_id`` and the delay in ``seconds``."""
    return find_answers(posts(feed), post_order(feed))


def find_answers(
    chat_posts: DataFrame, ordering: Ordering, *extra_cols: str
) -> DataFrame:
    """Like ``feed_answers``; the ``prev`` struct also holds the previous post's ``extra_cols``."""
    delay_seconds = seconds_between(F.col("prev.sent_at"), F.col("sent_at"))
    return (
        ordering.with_neighbours(chat_posts, "sender_id", "sent_at", *extra_cols)
        .filter("prev.sender_id != sender_id")
        .withColumns(
            {"to_sender_id": F.col("prev.sender_id"), "seconds": delay_seconds}
        )
    )


def reply_pairs(feed: DataFrame) -> DataFrame:
    """Compute reply counts in both directions, share and median delay per chat and sender pair."""
    keys = ["chat_id", "sender_id", "to_sender_id"]
    n_replies = F.col("n")
    pair_window = Window.partitionBy(
        "chat_id", F.least(*keys[1:]), F.greatest(*keys[1:])
    )
    sender_window = Window.partitionBy("chat_id", "sender_id")
    return summarize_groups(feed_answers(feed), keys, "seconds").select(
        *keys,
        n_replies.alias("n_replies"),
        (F.sum(n_replies).over(pair_window) - n_replies).alias("n_back"),
        (n_replies / F.sum(n_replies).over(sender_window)).alias("share"),
        F.col("median").alias("median_seconds"),
    )
