"""Input loaders shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.functions.clock import time_bucket
from palaver.operators.assembly import assemble_messages
from palaver.sources.lexicon import clean_lexicon
from palaver.sources.mapping import ColumnMapping
from palaver.sources.tables import read_table
from palaver.sources.uploads import unpack_uploads
from palaver.workspace import create_scratch_folder

FEED_MAPPING = ColumnMapping(
    chat_id="chat_id",
    message_id="message_id",
    sender="sender_id",
    text="body",
    sent_at="sent_at",
    message_type="msg_type",
)


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of all exported chats."""
    return read_table(spark, data_dir, "export_lines")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all exported chats and parse their lines into messages."""
    return assemble_messages(lines(spark, data_dir))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message feed from other chat apps, including duplicates."""
    return read_table(spark, data_dir, "app_messages")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the flagged-word lexicon."""
    return clean_lexicon(read_table(spark, data_dir, "flagged_words"))


def create_upload_folder(spark: SparkSession, data_dir: str) -> str:
    """Write each uploaded export to a file in a new scratch folder and return the folder's path."""
    folder = create_scratch_folder(spark)
    unpack_uploads(read_table(spark, data_dir, "export_files"), folder)
    return folder


def arrival_order() -> Column:
    """Return a sort key that orders feed rows by arrival time."""
    return time_bucket(F.col("received_at"), 1)
