"""Jobs that replay stored tables as a stream and return the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.plans import inputs
from palaver.sources.replay import StreamReplay, UploadReplay, split_by_range
from palaver.sources.tables import read_table
from palaver.streaming.activity import LiveHourlyActivity, LiveStreaks
from palaver.streaming.conversations import LiveQuotedReplies, LiveSessions
from palaver.streaming.exports import LiveMessages, LiveUploadStats
from palaver.streaming.ingest import LiveFeed
from palaver.streaming.words import LiveFlaggedAlerts, LiveSenderTotals, LiveTopWords
from palaver.workspace import create_result_folder

NUM_BATCHES = 3


def stream_assemble_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble messages from lines that arrive out of order."""
    line_batches = split_by_range(
        inputs.lines(spark, data_dir), F.hash("chat_id", "line_no"), NUM_BATCHES
    )
    return LiveMessages(spark, create_result_folder(spark, "messages")).backfill(
        StreamReplay(line_batches)
    )


def stream_upload_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for each chat's latest export as files arrive in a watched folder."""
    upload_batches = split_by_range(
        read_table(spark, data_dir, "export_files"), F.hash("upload_id"), NUM_BATCHES
    )
    job = LiveUploadStats(
        spark, create_result_folder(spark, "stats"), inputs.lexicon(spark, data_dir)
    )
    return job.backfill(UploadReplay(upload_batches))


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each feed message exactly once into either the message table or the quarantine."""
    job = LiveFeed(spark, create_result_folder(spark, "feed"))
    return job.backfill(_feed_replay(spark, data_dir)).drop(
        "app", "received_at", "reply_to"
    )


def stream_counts_with_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain message and word counts per sender as messages, edits and deletions arrive."""
    change_batches = split_by_range(
        read_table(spark, data_dir, "message_edits"), F.col("edit_id"), NUM_BATCHES
    )
    job = LiveSenderTotals(spark, create_result_folder(spark, "totals"))
    return job.backfill(_feed_replay(spark, data_dir), StreamReplay(change_batches))


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of the five most frequent words in each chat."""
    job = LiveTopWords(spark, create_result_folder(spark, "board"))
    return job.backfill(_feed_replay(spark, data_dir))


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts per chat by event time, tracking very late arrivals separately."""
    job = LiveHourlyActivity(spark, create_result_folder(spark, "hours"))
    return job.backfill(_feed_replay(spark, data_dir))


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize messages, extending and merging sessions as messages arrive out of order."""
    job = LiveSessions(spark, create_result_folder(spark, "sessions"))
    return job.backfill(_feed_replay(spark, data_dir))


def stream_flagged_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a sender uses three flagged words within an hour."""
    job = LiveFlaggedAlerts(
        spark, create_result_folder(spark, "alerts"), inputs.lexicon(spark, data_dir)
    )
    return job.backfill(_feed_replay(spark, data_dir))


def stream_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the longest streak, latest streak and longest inactivity gap per chat and sender."""
    job = LiveStreaks(spark, create_result_folder(spark, "streaks"))
    return job.backfill(_feed_replay(spark, data_dir))


def stream_quoted_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join replies to the messages they quote, regardless of arrival order."""
    job = LiveQuotedReplies(spark, create_result_folder(spark, "replies"))
    return job.backfill(_feed_replay(spark, data_dir))


def _feed_replay(spark: SparkSession, data_dir: str) -> StreamReplay:
    return StreamReplay(
        split_by_range(
            inputs.feed(spark, data_dir), inputs.arrival_order(), NUM_BATCHES
        )
    )
