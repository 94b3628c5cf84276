"""Jobs that analyze chat and sender activity over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palaver.operators import activity, spans
from palaver.plans import inputs
from palaver.sources.tables import read_table


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily time series for each exported chat, with peaks flagged."""
    return activity.daily_activity(inputs.messages(spark, data_dir))


def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by weekday and hour for each exported chat and sender."""
    return activity.weekday_hour_activity(inputs.messages(spark, data_dir))


def streak_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily streaks, flagging record-length and current ones."""
    return spans.streak_history(inputs.messages(spark, data_dir))


def silence_breakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inactivity gaps of a week or more and the sender who ended each."""
    return spans.silence_breakers(inputs.messages(spark, data_dir))


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up feed totals by app, chat type and month, with subtotals."""
    chats = read_table(spark, data_dir, "chats")
    return activity.activity_rollup(inputs.feed(spark, data_dir), chats)


def sender_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sender retention within chats, cohorted by first active month."""
    return activity.sender_retention(inputs.feed(spark, data_dir))
