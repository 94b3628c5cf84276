"""Streaming activity metrics for the message feed: hourly counts and active-day streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.operators.feed import is_late, filter_posts
from palaver.operators.scopes import explode_scopes, with_scope
from palaver.operators.spans import summarize_spans
from palaver.sinks.tables import Batch, Table
from palaver.streaming.base import LiveJob
from palaver.streaming.copies import drop_copies

_HOUR_KEYS = ("chat_id", "hour_start")
_SCOPE_KEYS = ("chat_id", "sender_id")


class LiveHourlyActivity(LiveJob):
    """Counts messages, media and distinct senders per chat and hour, and late arrivals separately."""

    TABLES = {
        "hours": Table(
            "chat_id bigint, hour_start timestamp_ntz, n_messages bigint, n_media bigint, "
            "n_senders bigint, n_late bigint",
            key=_HOUR_KEYS,
        )
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Streams do not support distinct counts, and a per-hour set of senders would be unbounded.
        # Instead, unpivot each row into a message event and a sender event, deduplicate, and count.
        events = (
            stream.filter("sent_at IS NOT NULL")
            .withColumn("is_late", is_late())
            .selectExpr(
                "chat_id",
                "cast(date(sent_at) AS timestamp_ntz) + make_dt_interval(0, hour(sent_at))"
                " AS hour_start",
                "is_late",
                "msg_type = 'media' AS is_media",
                "stack(2, true, message_id, false, if(is_late, NULL, sender_id))"
                " AS (is_message, id)",
            )
            .filter("id IS NOT NULL")
            .transform(drop_copies, *_HOUR_KEYS, "is_message", "id")
        )
        return events.groupBy(*_HOUR_KEYS).agg(
            F.expr("count_if(is_message AND NOT is_late) AS n_messages"),
            F.expr("count_if(is_message AND NOT is_late AND is_media) AS n_media"),
            F.expr("count_if(NOT is_message) AS n_senders"),
            F.expr("count_if(is_message AND is_late) AS n_late"),
        )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        batch.write("hours", batch_df)

    def result(self) -> DataFrame:
        return self.tables.read("hours")


class LiveStreaks(LiveJob):
    """Tracks the longest streak, latest streak and longest inactivity gap per chat and sender.

    The state is each scope's set of active days, which grows by at most one entry per calendar day
    and is unaffected by duplicates. A late post may merge two streaks or shorten a gap, so each
    updated scope is recomputed in full.
    """

    TABLES = {
        "streaks": Table(
            "chat_id bigint, sender_id bigint, streak_days bigint, streak_from date, "
            "last_day date, latest_days bigint, silence_days bigint",
            key=_SCOPE_KEYS,
        )
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        days = filter_posts(stream).selectExpr(*_SCOPE_KEYS, "date(sent_at) AS day")
        scoped_days = explode_scopes(days, "sender_id")
        return scoped_days.groupBy(*_SCOPE_KEYS).agg(
            F.collect_set("day").alias("active_days")
        )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        days = batch_df.selectExpr(*_SCOPE_KEYS, "explode(active_days) AS day")
        streaks = summarize_spans(days, _SCOPE_KEYS).selectExpr(
            *_SCOPE_KEYS,
            "streak.days AS streak_days",
            "streak.from_day AS streak_from",
            "latest.to_day AS last_day",
            "latest.days AS latest_days",
            "silence.days AS silence_days",
        )
        batch.write("streaks", streaks)

    def result(self) -> DataFrame:
        return with_scope(self.tables.read("streaks"), "sender_id")
