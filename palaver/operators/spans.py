"""Gaps-and-islands analysis of active days: streaks and the silences between them.

Messages are first aggregated by day, so each window partition has at most one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palaver.operators.assembly import filter_user_messages
from palaver.operators.scopes import SCOPE_KEYS, explode_scopes, with_scope


def active_days(messages: DataFrame) -> DataFrame:
    """Count messages per scope and day. Notifications count toward the chat scope only."""
    dated_messages = messages.filter("day IS NOT NULL").select(
        *SCOPE_KEYS, "kind", "day"
    )
    return (
        explode_scopes(dated_messages)
        .filter("sender IS NULL OR kind != 'notification'")
        .groupBy(*SCOPE_KEYS, "day")
        .agg(F.count("*").alias("n_messages"))
    )


def summarize_spans(days: DataFrame, keys: Sequence[str] = SCOPE_KEYS) -> DataFrame:
    """Return each scope's longest ``streak``, longest ``silence`` and ``latest`` run.

    Expects one row per scope and active day. All three results are structs of ``days``,
    ``from_day`` and ``to_day``; ties go to the earliest span. A streak includes both endpoints.
    A silence is the date difference between the surrounding active days; if there are no gaps,
    its length is 1 and its dates are null.
    """
    summary = (
        _with_runs(days, keys)
        .groupBy(*keys)
        .agg(
            F.expr("min_by(run, struct(-run.days, day)) AS streak"),
            F.expr(
                "min_by(gap, struct(-gap.days, day)) FILTER (WHERE gap.days > 1) AS silence"
            ),
            F.expr("max_by(run, day) AS latest"),
        )
    )
    silence = F.expr(
        "struct(coalesce(silence.days, 1) AS days, silence.from_day, silence.to_day)"
    )
    return summary.withColumn("silence", silence)


def longest_streak(messages: DataFrame) -> DataFrame:
    """Return the longest run of consecutive active days per chat and sender."""
    return with_scope(
        summarize_spans(active_days(messages)).select(*SCOPE_KEYS, "streak.*")
    )


def longest_silence(messages: DataFrame) -> DataFrame:
    """Return the longest gap between successive active days per chat and sender."""
    return with_scope(
        summarize_spans(active_days(messages)).select(*SCOPE_KEYS, "silence.*")
    )


def streak_history(messages: DataFrame) -> DataFrame:
    """Return all streaks per chat and sender.

    ``is_record`` flags a streak longer than all earlier ones in its scope, and ``is_current``
    flags a streak that ends on the chat's latest active day.
    """
    runs = (
        _with_runs(active_days(messages), SCOPE_KEYS)
        .groupBy(*SCOPE_KEYS, F.col("run.from_day").alias("from_day"))
        .agg(
            F.max("day").alias("to_day"),
            F.count("*").alias("days"),
            F.sum("n_messages").alias("n_messages"),
        )
    )
    streak_window = Window.partitionBy(*SCOPE_KEYS).orderBy("from_day")
    prev_max_days = F.max("days").over(
        streak_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    last_days = messages.groupBy("chat_id").agg(
        F.max("day").alias("to_day"), F.lit(True).alias("is_last_day")
    )
    return with_scope(
        runs.withColumn(
            "is_record", F.col("days") > F.coalesce(prev_max_days, F.lit(0))
        )
        .join(last_days, ["chat_id", "to_day"], "left")
        .selectExpr(*runs.columns, "is_record", "is_last_day IS NOT NULL AS is_current")
    )


def silence_breakers(messages: DataFrame, min_days: int = 7) -> DataFrame:
    """Return gaps of at least ``min_days``, with the preceding sender and the next sender and text.

    Only user messages end a gap; notifications are ignored.
    """
    days = (
        filter_user_messages(messages)
        .filter("day IS NOT NULL")
        .groupBy("chat_id", "day")
        .agg(
            F.expr("max_by(sender, seq) AS last_sender"),
            F.expr("min_by(struct(sender, text), seq) AS opening"),
        )
    )
    day_window = Window.partitionBy("chat_id").orderBy("day")
    return (
        days.withColumn("prev", F.lag(F.struct("day", "last_sender")).over(day_window))
        .selectExpr(
            "chat_id",
            "prev.day AS from_day",
            "day AS to_day",
            "bigint(datediff(day, prev.day)) AS days",
            "prev.last_sender",
            "opening.sender AS first_sender",
            "opening.text AS first_text",
        )
        .filter(F.col("days") >= min_days)
    )


def _with_runs(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``gap`` since the previous active day and the ``run`` to date, as span structs."""
    day_window = Window.partitionBy(*keys).orderBy("day")
    run_start = F.expr("if(datediff(day, prev_day) = 1, NULL, day)")
    return (
        days.withColumn("prev_day", F.lag("day").over(day_window))
        .withColumn("since", F.max(run_start).over(day_window))
        .selectExpr(
            "* EXCEPT (prev_day, since)",
            "(bigint(datediff(day, prev_day)) AS days, prev_day AS from_day, day AS to_day) AS gap",
            "(bigint(datediff(day, since) + 1) AS days, since AS from_day, day AS to_day) AS run",
        )
    )
