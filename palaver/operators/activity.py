"""Chat and sender activity metrics by day, weekday and hour, month, and cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palaver.functions.clock import truncate_to_month
from palaver.operators.assembly import timestamped_user_messages
from palaver.operators.feed import filter_posts
from palaver.operators.scopes import SCOPE_KEYS, aggregate_scopes, with_scope


def daily_activity(
    messages: DataFrame, min_peak_messages: int = 10, peak_factor: int = 3
) -> DataFrame:
    """Build a daily time series for each chat, filling inactive days with zero counts.

    A day is a peak if it has at least ``min_peak_messages`` messages and more than ``peak_factor``
    times the average of the previous seven days.
    """
    count_columns = ("n_messages", "n_media", "n_senders")
    active_days = (
        messages.filter("day IS NOT NULL")
        .groupBy("chat_id", "day")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if("is_media").alias("n_media"),
            F.count_distinct("sender").alias("n_senders"),
        )
    )
    day_window = Window.partitionBy("chat_id").orderBy("day")
    # Fill date gaps by exploding each active day into itself and the inactive days that follow.
    timeline = (
        active_days.withColumn("next_day", F.lead("day").over(day_window))
        .selectExpr(
            "*", "explode(sequence(0, nvl(datediff(next_day, day), 1) - 1)) AS later"
        )
        .selectExpr(
            "chat_id",
            "date_add(day, later) AS day",
            *(f"if(later = 0, {name}, 0) AS {name}" for name in count_columns),
        )
    )
    n = F.col("n_messages")
    trailing_week = day_window.rowsBetween(-7, -1)
    # Use integer arithmetic so that a count exactly at the threshold is never a peak.
    exceeds_threshold = n * F.count(n).over(trailing_week) > peak_factor * F.sum(
        n
    ).over(trailing_week)
    return timeline.withColumns(
        {
            "running_total": F.sum(n).over(day_window),
            "avg_7d": F.avg(n).over(trailing_week),
            "is_peak": (n >= min_peak_messages)
            & F.coalesce(exceeds_threshold, F.lit(False)),
        }
    )


def weekday_hour_activity(messages: DataFrame) -> DataFrame:
    """Count messages by weekday (1 is Monday) and hour per chat and sender, and flag the peak."""
    bucketed = timestamped_user_messages(messages).selectExpr(
        *SCOPE_KEYS, "weekday(date(sent_at)) + 1 AS weekday", "hour(sent_at) AS hour"
    )
    counts = aggregate_scopes(bucketed, ["weekday", "hour"], F.count("*").alias("n"))
    rank_window = Window.partitionBy(*SCOPE_KEYS).orderBy(
        F.desc("n"), "weekday", "hour"
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    metrics = {
        "share": F.col("n") / F.sum("n").over(total_window),
        "is_peak": F.row_number().over(rank_window) == 1,
    }
    return with_scope(counts.withColumns(metrics))


def activity_rollup(feed: DataFrame, chats: DataFrame) -> DataFrame:
    """Count messages, media, chats and senders by app, chat type and month, with subtotals.

    ``level`` is the number of grouping columns for a row. It distinguishes a subtotal from a row
    for messages whose month is null.
    """
    month = truncate_to_month(F.col("sent_at")).alias("month")
    is_media = F.expr("msg_type = 'media' AS is_media")
    member_counts = (
        feed.select("message_id", "app", "chat_id", "sender_id", month, is_media)
        .distinct()
        .groupBy("app", "chat_id", "sender_id", "month")
        .agg(F.count("*").alias("n_messages"), F.count_if("is_media").alias("n_media"))
    )
    # A zero-count placeholder row ensures that an empty feed still produces a grand total.
    zero_row = feed.sparkSession.sql("SELECT 0L AS n_messages, 0L AS n_media")
    totals = (
        member_counts.join(chats, "chat_id", "left")
        .unionByName(zero_row, allowMissingColumns=True)
        .withColumn("chat_type", F.expr("if(is_group, 'group', 'direct')"))
        .rollup("app", "chat_type", "month")
        .agg(
            F.expr("3 - bit_count(grouping_id()) AS level"),
            F.expr("sum(n_messages) AS n_messages"),
            F.expr("sum(n_media) AS n_media"),
            F.expr("count(DISTINCT chat_id) AS n_chats"),
            F.expr("count(DISTINCT sender_id) AS n_senders"),
        )
    )
    return totals.filter("level = 0 OR n_messages > 0").selectExpr(
        "level", "* EXCEPT (level)"
    )


def sender_retention(feed: DataFrame) -> DataFrame:
    """Compute monthly retention, with cohorts defined by a sender's first post in each chat."""
    # collect_set stays small here: it holds at most one entry per calendar month.
    member_months = (
        filter_posts(feed)
        .groupBy("chat_id", "sender_id")
        .agg(F.collect_set(truncate_to_month(F.col("sent_at"))).alias("months"))
    )
    active_counts = (
        member_months.selectExpr(
            "array_min(months) AS cohort", "explode(months) AS month"
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("n_active"))
    )
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort"))
    return active_counts.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort",
        "12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS month_no",
        "n_active",
        "cohort_size",
        "n_active / cohort_size AS retention",
    )
