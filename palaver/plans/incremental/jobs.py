"""Jobs that load tables incrementally in batches and return the persisted results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.incremental.daily_counts import DailyCounts
from palaver.incremental.edits import EditedMessageStore
from palaver.incremental.erasure import RECORD_ID_COLUMNS, FeedStore
from palaver.incremental.ingest import ExportArchive
from palaver.incremental.reexports import ChatHistory
from palaver.operators.statistics import chat_stats
from palaver.plans import inputs
from palaver.sources.replay import split_by_range
from palaver.sources.tables import read_table
from palaver.workspace import create_result_folder


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a folder of uploads into a message table, quarantining malformed lines."""
    archive = ExportArchive(spark, create_result_folder(spark, "archive"))
    archive.load(inputs.create_upload_folder(spark, data_dir))
    return archive.messages().drop("source", "digest", "file")


def merge_reexports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping exports into one deduplicated message history."""
    return _build_history(spark, data_dir).messages()


def history_chat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eleven statistics over each chat's merged, deduplicated history."""
    return chat_stats(
        _build_history(spark, data_dir).as_chats(), inputs.lexicon(spark, data_dir)
    )


def apply_message_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all edits and deletions into the stored feed and return the result."""
    store = EditedMessageStore(spark, create_result_folder(spark, "messages"))
    store.load(inputs.feed(spark, data_dir), "messages")
    changes = read_table(spark, data_dir, "message_edits")
    for batch_id, batch in enumerate(split_by_range(changes, F.col("edit_id"), 2)):
        store.merge(batch, f"changes-{batch_id}")
    return store.messages()


def refresh_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily counts per chat and sender in arrival order."""
    daily_counts = DailyCounts(spark, create_result_folder(spark, "daily-counts"))
    for batch_id, batch in enumerate(
        split_by_range(inputs.feed(spark, data_dir), inputs.arrival_order(), 3)
    ):
        daily_counts.add(batch, batch_id)
    return daily_counts.counts()


def erase_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase senders missing from ``app_users`` and return the stored feed, edits and ratings."""
    store = FeedStore(spark, create_result_folder(spark, "feed"))
    store.load(
        **{name: read_table(spark, data_dir, name) for name in RECORD_ID_COLUMNS}
    )
    store.erase(store.unlisted_senders(read_table(spark, data_dir, "app_users")))
    tables = (
        store.tables.read(name).selectExpr(
            f"'{name}' AS source", f"{key} AS record_id", "*"
        )
        for name, key in RECORD_ID_COLUMNS.items()
    )
    records = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    common_columns = (
        "source",
        "record_id",
        "message_id",
        "chat_id",
        "sender_id",
        "reply_to",
    )
    return records.selectExpr(
        *common_columns, "coalesce(body, new_body, mood) AS content"
    )


def _build_history(spark: SparkSession, data_dir: str) -> ChatHistory:
    history = ChatHistory(spark, create_result_folder(spark, "history"))
    uploads = read_table(spark, data_dir, "export_files")
    for batch_id, batch in enumerate(split_by_range(uploads, F.col("upload_id"), 2)):
        history.merge(batch, batch_id)
    return history
