"""Jobs that use sketches to estimate distinct counts, quantiles and frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palaver.operators import sketches
from palaver.plans import inputs
from palaver.workspace import create_result_folder, store


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count per sender, per chat and across all chats."""
    return sketches.approx_vocabulary(inputs.messages(spark, data_dir))


def approx_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active senders per app from stored daily sketches."""
    daily_sketches = sketches.daily_sender_sketches(inputs.feed(spark, data_dir))
    return sketches.active_senders(
        store(daily_sketches, create_result_folder(spark, "daily-sketches"))
    )


def approx_reply_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reply delay quantiles per chat and across all chats."""
    return sketches.approx_reply_delay_quantiles(inputs.feed(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words in the feed for each month."""
    return sketches.approx_frequent_words(inputs.feed(spark, data_dir))
