"""Jobs that analyze conversation sessions and reply patterns in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palaver.operators import conversations, replies
from palaver.plans import inputs


def conversation_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each chat, splitting on inactivity gaps longer than 30 minutes."""
    return conversations.conversation_sessions(inputs.feed(spark, data_dir))


def conversation_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which senders start sessions, end them, or are their only participant."""
    return conversations.conversation_roles(inputs.feed(spark, data_dir))


def question_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each question to the next message from another sender."""
    return conversations.question_wait_times(inputs.feed(spark, data_dir))


def reply_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply counts and response times per sender pair in each chat."""
    return replies.reply_pairs(inputs.feed(spark, data_dir))
