"""Jobs that analyze the participants of exported chats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palaver.operators import assembly, participants
from palaver.plans import inputs
from palaver.sources.tables import read_table


def chat_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per chat, with a consistency check of its group flag."""
    chats = read_table(spark, data_dir, "chats")
    return participants.chat_overview(inputs.messages(spark, data_dir), chats)


def chat_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each chat's participants in report order, using only message headers."""
    return participants.participants(inputs.messages(spark, data_dir))


def participant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chat's senders in report order, with their totals."""
    lexicon = inputs.lexicon(spark, data_dir)
    return participants.participant_profiles(inputs.messages(spark, data_dir), lexicon)


def sender_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages of each chat's most active sender."""
    return participants.sender_messages(inputs.messages(spark, data_dir))


def membership_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return group membership intervals, with the member's message count in each."""
    return participants.membership_spans(
        assembly.parse_headers(inputs.lines(spark, data_dir))
    )
