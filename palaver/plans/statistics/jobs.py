"""Jobs that compute the eleven statistics per chat and per sender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palaver.operators import formats, spans, statistics
from palaver.operators.assembly import assemble_messages
from palaver.plans import inputs
from palaver.sources.mapping import ColumnMapping, messages_from_table
from palaver.sources.tables import read_table


def chat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eleven statistics for each exported chat from raw lines, as a single table."""
    lines = inputs.lines(spark, data_dir)
    lexicon = inputs.lexicon(spark, data_dir)
    return statistics.chat_stats(
        assemble_messages(lines, for_counting=True), lexicon, lines=lines
    )


def regional_chat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chat statistics, parsing each export in its own regional format.

    This prevents exports from being dropped or their dates from being misparsed.
    """
    lines = inputs.lines(spark, data_dir)
    lexicon = inputs.lexicon(spark, data_dir)
    messages = formats.parse_regional_exports(lines, for_counting=True)
    return statistics.chat_stats(messages, lexicon, lines=lines)


def app_chat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chat statistics for the app feed by mapping it to the message schema."""
    feed = inputs.feed(spark, data_dir)
    users = read_table(spark, data_dir, "app_users")
    messages = messages_from_table(feed, inputs.FEED_MAPPING, users, for_counting=True)
    return statistics.chat_stats(messages, inputs.lexicon(spark, data_dir))


def undated_chat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics that do not require timestamps for a table of conversation turns."""
    mapping = ColumnMapping(
        "conv_id", message_id="turn", sender="role", text="text", strip=False
    )
    turns = read_table(spark, data_dir, "conversations")
    messages = messages_from_table(turns, mapping, for_counting=True)
    stats = statistics.chat_stats(
        messages, stats=["sender", "text", "word", "long_word"]
    )
    return stats.drop("from_day", "to_day")


def top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top senders by message count."""
    return statistics.top_items(inputs.messages(spark, data_dir), "sender")


def media_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the media files sent."""
    return statistics.media_count(inputs.messages(spark, data_dir))


def top_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates with the most messages, in the export's original format."""
    return statistics.top_items(inputs.messages(spark, data_dir), "date")


def top_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times of day with the most messages, in the export's original format."""
    return statistics.top_items(inputs.messages(spark, data_dir), "time")


def top_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent message texts, excluding media."""
    lines = inputs.lines(spark, data_dir)
    messages = assemble_messages(lines, for_counting=True)
    return statistics.top_items(messages, "text", lines=lines)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words."""
    lines = inputs.lines(spark, data_dir)
    messages = assemble_messages(lines, for_counting=True)
    return statistics.top_items(messages, "word", lines=lines)


def top_long_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent long words."""
    lines = inputs.lines(spark, data_dir)
    messages = assemble_messages(lines, for_counting=True)
    return statistics.top_items(messages, "long_word", lines=lines)


def top_flagged_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words from the flagged-word lexicon."""
    lexicon = inputs.lexicon(spark, data_dir)
    return statistics.top_items(
        inputs.messages(spark, data_dir), "flagged_word", lexicon
    )


def top_smileys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent smileys, counting only the last one in each consecutive run."""
    return statistics.top_items(inputs.messages(spark, data_dir), "smiley")


def longest_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest run of consecutive days with at least one message."""
    return spans.longest_streak(inputs.messages(spark, data_dir))


def longest_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest gap between two active days."""
    return spans.longest_silence(inputs.messages(spark, data_dir))
