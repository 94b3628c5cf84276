"""Sessionize chats and compute conversation metrics for each sender.

A session ends after an inactivity gap of more than ``gap_minutes``. A turn is a sequence of
consecutive posts by one sender within a session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palaver.functions.clock import HOUR_SECONDS, seconds_between, time_bucket
from palaver.functions.text import trim_whitespace
from palaver.operators.feed import filter_posts, post_order, posts

SESSION_GAP_MINUTES = 30


def session_time_bucket(gap_minutes: int) -> Column:
    """Bucket ``sent_at`` by the session gap, so that all posts in a bucket share a session."""
    return time_bucket(F.col("sent_at"), gap_minutes * 60)


def number_sessions(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Add ``session_no`` to activity intervals defined by ``started_at`` and ``ended_at``.

    Intervals may overlap. With about one per time bucket, the size of a chat's window partition is
    bounded by its time span.
    """
    time_window = Window.partitionBy("chat_id").orderBy("started_at", "ended_at")
    max_prev_end = F.max("ended_at").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens",
            _is_session_boundary(max_prev_end, F.col("started_at"), gap_minutes),
        )
        .withColumn("session_no", F.count_if("opens").over(time_window))
        .drop("opens")
    )


def conversation_sessions(
    feed: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return one row per session, numbered by time, with its size and first and last sender."""
    bucketed_posts = posts(feed).withColumn("slot", session_time_bucket(gap_minutes))
    bucket_intervals = (
        filter_posts(feed)
        .groupBy("chat_id", session_time_bucket(gap_minutes).alias("slot"))
        .agg(F.min("sent_at").alias("started_at"), F.max("sent_at").alias("ended_at"))
    )
    return (
        bucketed_posts.join(
            number_sessions(bucket_intervals, gap_minutes), ["chat_id", "slot"]
        )
        .groupBy("chat_id", "session_no")
        .agg(
            F.expr("min(sent_at) AS started_at"),
            F.expr("max(sent_at) AS ended_at"),
            F.expr("count(*) AS n_posts"),
            F.expr("count(DISTINCT sender_id) AS n_senders"),
            F.expr("min_by(sender_id, (sent_at, message_id)) AS first_sender_id"),
            F.expr("max_by(sender_id, (sent_at, message_id)) AS last_sender_id"),
        )
    )


def conversation_roles(
    feed: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Count turns and joined, started, ended and solo sessions for each chat and sender."""
    ordering = post_order(feed)
    sent_at = F.col("sent_at")
    is_session_start = _is_session_boundary(F.col("prev.sent_at"), sent_at, gap_minutes)
    with_boundaries = ordering.with_neighbours(
        posts(feed), "sender_id", "sent_at"
    ).select(
        *ordering.keys,
        *ordering.order,
        "sender_id",
        is_session_start.alias("opens"),
        _is_session_boundary(sent_at, F.col("next.sent_at"), gap_minutes).alias(
            "closes"
        ),
        F.expr("next.sender_id != sender_id AS hands_over"),
    )
    sessionized = ordering.with_earlier(
        with_boundaries,
        counts={"session": F.col("closes"), "turn": F.expr("closes OR hands_over")},
    )
    turns = sessionized.groupBy("chat_id", "sender_id", "session", "turn").agg(
        F.expr("count(*) AS n_posts"),
        F.expr("bool_or(opens) AS opens"),
        F.expr("bool_or(closes) AS closes"),
    )
    return turns.groupBy("chat_id", "sender_id").agg(
        F.expr("count(DISTINCT session) AS n_sessions"),
        F.expr("count_if(opens) AS n_started"),
        F.expr("count_if(closes) AS n_ended"),
        F.expr("count_if(opens AND closes) AS n_alone"),
        F.expr("count(*) AS n_turns"),
        F.expr("max(n_posts) AS longest_turn"),
    )


def question_wait_times(feed: DataFrame, timeout_hours: int = 24) -> DataFrame:
    """For each post ending in a question mark, find the next post by another sender and the wait.

    ``left_hanging`` is true if there is no such post within ``timeout_hours``.
    """
    ordering = post_order(feed)
    is_question = trim_whitespace("body").endswith("?").alias("is_question")
    # The answer is the first post after the next sender change, so other posts can be dropped.
    relevant_posts = (
        ordering.with_neighbours(
            posts(feed, is_question), "message_id", "sender_id", "sent_at"
        )
        .selectExpr(
            "* EXCEPT (prev, next)",
            "if(next.sender_id != sender_id, next, NULL) AS other",
        )
        .filter("is_question OR other IS NOT NULL")
    )
    questions = (
        ordering.reversed()
        .with_earlier(relevant_posts, latest={"later_other": F.col("other")})
        .filter("is_question")
        .withColumn("answer", F.coalesce("other", "later_other"))
    )
    wait_seconds = seconds_between(F.col("sent_at"), F.col("answer.sent_at"))
    return questions.select(
        "message_id",
        "chat_id",
        "sender_id",
        F.col("answer.message_id").alias("answer_id"),
        wait_seconds.alias("wait_seconds"),
        F.coalesce(wait_seconds > timeout_hours * HOUR_SECONDS, F.lit(True)).alias(
            "left_hanging"
        ),
    )


def _is_session_boundary(earlier: Column, later: Column, gap_minutes: int) -> Column:
    """Return whether two timestamps are more than the session gap apart, or either is null."""
    gap = F.expr(f"INTERVAL {gap_minutes:d} MINUTES")
    return F.coalesce(later - earlier > gap, F.lit(True))
