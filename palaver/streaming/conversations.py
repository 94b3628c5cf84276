"""Streaming conversation jobs: incremental sessionization and quoted-reply matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.functions.clock import seconds_between
from palaver.operators.conversations import (
    SESSION_GAP_MINUTES,
    number_sessions,
    session_time_bucket,
)
from palaver.operators.feed import POST_COLUMNS, filter_posts
from palaver.sinks.tables import Batch, Table
from palaver.streaming.base import LiveJob
from palaver.streaming.copies import drop_copies
from palaver.workspace import materialize


class LiveSessions(LiveJob):
    """Maintain the sessions of each chat, including open sessions.

    Spark's session windows emit a session only after the watermark closes it, and drop late data.
    This job merges each micro-batch into the stored sessions instead, so an arbitrarily late post
    can extend a session or merge two.
    """

    TABLES = {
        "sessions": Table(
            "chat_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, n_posts bigint, "
            "n_media bigint, ended_on date",
            key=("chat_id", "started_at"),
            order=("ended_on", "chat_id"),
        )
    }

    def __init__(
        self, spark: SparkSession, folder: str, gap_minutes: int = SESSION_GAP_MINUTES
    ):
        super().__init__(spark, folder)
        self.gap_minutes = gap_minutes

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_posts(stream, "msg_type = 'media' AS is_media")

    def update(self, rows: DataFrame, batch: Batch) -> None:
        partial_sessions = rows.groupBy(
            "chat_id", session_time_bucket(self.gap_minutes).alias("slot")
        ).agg(
            F.min("sent_at").alias("started_at"),
            F.max("sent_at").alias("ended_at"),
            F.count("*").alias("n_posts"),
            F.count_if("is_media").alias("n_media"),
        )
        incoming = materialize(partial_sessions, self.spark)
        stored = self._within_reach(incoming)
        # Stored sessions have a null slot. Those merged into an earlier session are deleted.
        merged = (
            number_sessions(
                incoming.unionByName(stored, allowMissingColumns=True), self.gap_minutes
            )
            .groupBy("chat_id", "session_no")
            .agg(
                F.expr("min(started_at) AS start"),
                F.expr("max(ended_at) AS ended_at"),
                F.expr("sum(n_posts) AS n_posts"),
                F.expr("sum(n_media) AS n_media"),
                F.expr("count(slot) > 0 AS is_changed"),
                F.expr(
                    "collect_list(started_at) FILTER (WHERE slot IS NULL) AS old_starts"
                ),
            )
            .filter("is_changed")
            .selectExpr(
                "* EXCEPT (old_starts)",
                "date(ended_at) AS ended_on",
                "explode(array_union(array(start), old_starts)) AS started_at",
            )
        )
        batch.write("sessions", merged, delete_if=F.expr("started_at != start"))

    def result(self) -> DataFrame:
        return self.tables.read("sessions").drop("ended_on")

    def _within_reach(self, incoming: DataFrame) -> DataFrame:
        """Return stored sessions within the session gap of each chat's incoming time range."""
        gap = F.expr(f"INTERVAL {self.gap_minutes:d} MINUTES")
        since = F.min("started_at") - gap
        until = F.max("ended_at") + gap
        time_ranges = incoming.groupBy("chat_id").agg(
            since.alias("since"), until.alias("until")
        )
        # A session's end time never decreases, so the scan can safely skip earlier end dates.
        is_recent = F.col("ended_on") >= incoming.select(since.cast("date")).first()[0]
        stored = self.tables.read("sessions", time_ranges.select("chat_id"), is_recent)
        overlapping = stored.join(time_ranges, "chat_id").filter(
            "ended_at >= since AND started_at <= until"
        )
        return overlapping.drop("since", "until", "ended_on")


class LiveQuotedReplies(LiveJob):
    """Match replies that quote another sender's post in the same chat within ``max_hours``.

    Either side may arrive first. Each pair is emitted once, in the micro-batch where its second
    side arrives. Posts are stored in a table rather than in stream-stream join state, because that
    join cannot split a skewed key (a heavily quoted post) across tasks.
    """

    TABLES = {
        "posts": Table(
            "message_id bigint, chat_id bigint, sender_id bigint, sent_at timestamp_ntz, "
            "reply_to bigint, sent_on date",
            order=("sent_on", "chat_id", "message_id"),
        ),
        "matches": Table(
            "message_id bigint, chat_id bigint, sender_id bigint, quoted_id bigint, "
            "quoted_sender_id bigint, delay_seconds double"
        ),
    }

    def __init__(self, spark: SparkSession, folder: str, max_hours: int = 24):
        super().__init__(spark, folder)
        self.reach = F.expr(f"INTERVAL {max_hours:d} HOURS")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_posts(stream, "reply_to")

    def update(self, rows: DataFrame, batch: Batch) -> None:
        new_posts = batch.write(
            "posts", rows.selectExpr("*", "date(sent_at) AS sent_on")
        )
        # The date predicate is pushed down to the scan, skipping files too old to contain a match.
        min_date = new_posts.select(
            (F.min("sent_at") - self.reach).cast("date")
        ).first()[0]
        old_posts = self.tables.read(
            "posts", new_posts.select("chat_id"), F.col("sent_on") >= min_date
        )
        matches = self._match(new_posts, old_posts.unionByName(new_posts)).unionByName(
            self._match(old_posts, new_posts)
        )
        batch.write("matches", matches)

    def result(self) -> DataFrame:
        return self.tables.read("matches")

    def _match(self, replies: DataFrame, candidates: DataFrame) -> DataFrame:
        quoted = candidates.selectExpr(
            "chat_id",
            "message_id AS quoted_id",
            "sender_id AS quoted_sender_id",
            "sent_at AS since",
        )
        sent_at = F.col("sent_at")
        quoted_sent_at = F.col("since")
        return (
            replies.withColumnRenamed("reply_to", "quoted_id")
            .join(quoted, ["chat_id", "quoted_id"])
            .filter("sender_id != quoted_sender_id")
            .filter(sent_at.between(quoted_sent_at, quoted_sent_at + self.reach))
            .withColumn("delay_seconds", seconds_between(quoted_sent_at, sent_at))
        )


def _deduplicate_posts(stream: DataFrame, extra_column: str) -> DataFrame:
    return drop_copies(
        filter_posts(stream).selectExpr(*POST_COLUMNS, extra_column), "message_id"
    )
