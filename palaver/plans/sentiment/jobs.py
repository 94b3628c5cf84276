"""Sentiment analysis jobs based on smileys, words and reply delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palaver.operators import replies, sentiment
from palaver.plans import inputs
from palaver.sources.tables import read_table


def smiley_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smiley-based sentiment per chat and sender."""
    smiley_scores = read_table(spark, data_dir, "smiley_scores")
    return sentiment.smiley_sentiment(inputs.messages(spark, data_dir), smiley_scores)


def text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word-based sentiment per chat and sender."""
    word_scores = read_table(spark, data_dir, "word_scores")
    return sentiment.text_sentiment(inputs.messages(spark, data_dir), word_scores)


def message_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply delays for each sender in an exported chat."""
    return replies.message_gaps(inputs.messages(spark, data_dir))


def weekly_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment and reply delay per chat and week."""
    word_scores = read_table(spark, data_dir, "word_scores")
    smiley_scores = read_table(spark, data_dir, "smiley_scores")
    return sentiment.weekly_mood(
        inputs.messages(spark, data_dir), word_scores, smiley_scores
    )


def blended_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine words, smileys and reply speed into one sentiment rating per chat and sender."""
    word_scores = read_table(spark, data_dir, "word_scores")
    smiley_scores = read_table(spark, data_dir, "smiley_scores")
    return sentiment.blended_sentiment(
        inputs.messages(spark, data_dir), word_scores, smiley_scores
    )


def reply_delay_by_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether negative feed messages get slower replies and negative replies."""
    word_scores = read_table(spark, data_dir, "word_scores")
    return sentiment.reply_delay_by_tone(inputs.feed(spark, data_dir), word_scores)
