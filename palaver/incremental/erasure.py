"""Store a feed with its edits and mood labels, and permanently erase senders from all three.

The feed has at-least-once delivery, so erased rows may be redelivered. The store therefore keeps
tombstones (ids only) for erased senders and messages, and filters them out of every later load.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.graph.forest import union_all
from palaver.sinks.tables import Table, TableSet
from palaver.sources.tables import SCHEMAS
from palaver.workspace import materialize, scratch_scope

# The unique key column of each table.
RECORD_ID_COLUMNS = {
    "app_messages": "message_id",
    "message_edits": "edit_id",
    "mood_labels": "message_id",
}

TABLES = {
    **{name: Table(SCHEMAS[name], order=("message_id",)) for name in RECORD_ID_COLUMNS},
    "erased_senders": Table("sender_id bigint", order=("sender_id",)),
    "erased_messages": Table("message_id bigint", order=("message_id",)),
}


class FeedStore:
    """Deduplicated ``app_messages``, ``message_edits`` and ``mood_labels`` tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = TableSet(spark, folder, TABLES)

    def load(self, **tables: DataFrame) -> list[str]:
        """Append new, non-erased rows to the tables named by the keyword arguments.

        A late-arriving message from an erased sender also purges any edits, labels and reply
        references to it that were loaded earlier. In that case the return value is the same as for
        ``erase``; otherwise it is empty.
        """
        stale_folders = []
        if "app_messages" in tables and self.tables.versions("erased_senders"):
            if self._purge(self.tables.read("erased_senders"), tables["app_messages"]):
                stale_folders = self.tables.remove_own_unused()
        with self.tables.batch(uuid.uuid4()) as batch:
            for name, df in tables.items():
                existing = self.tables.read(name, df.select("message_id"))
                new_rows = df.distinct().join(
                    existing, RECORD_ID_COLUMNS[name], "left_anti"
                )
                if self.tables.versions("erased_messages"):
                    new_rows = _remove_erased_messages(
                        new_rows, self.tables.read("erased_messages")
                    )
                batch.write(name, new_rows)
        return stale_folders

    def unlisted_senders(self, users: DataFrame) -> DataFrame:
        """Return each ``sender_id`` with stored messages but no matching ``user_id`` in ``users``."""
        senders = (
            self.tables.read("app_messages").select("sender_id").dropna().distinct()
        )
        return senders.join(
            users.selectExpr("user_id AS sender_id"), "sender_id", "left_anti"
        )

    def erase(self, senders: DataFrame | Collection[int]) -> list[str]:
        """Erase the given senders' messages, along with their edits, labels and reply references.

        The three tables are rewritten and committed atomically. The superseded files are deleted
        if this instance wrote them. Data from these senders is excluded from all future loads.

        Args:
            senders: sender ids, or a DataFrame with a ``sender_id`` column.

        Returns:
            Folders from earlier runs that may still contain erased rows. No table references them,
            but this library only deletes what it created itself, so the caller must delete them.
        """
        if not isinstance(senders, DataFrame):
            senders = self.tables.spark.createDataFrame(
                zip(senders), "sender_id bigint"
            )
        self._purge(
            senders.select("sender_id").dropna(), self.tables.read("app_messages")
        )
        return self.tables.remove_own_unused()

    def _purge(self, senders: DataFrame, messages: DataFrame) -> bool:
        """Tombstone the senders and their ``messages``. Return whether stored rows were purged."""
        read = self.tables.read
        message_ids = messages.join(senders, "sender_id", "left_semi").select(
            "message_id"
        )
        with scratch_scope():
            new_senders = materialize(senders.subtract(read("erased_senders")))
            erased_ids = materialize(message_ids.subtract(read("erased_messages")))
            if new_senders.isEmpty() and erased_ids.isEmpty():
                return False
            reply_to_ids = read("app_messages").selectExpr("reply_to AS message_id")
            referenced_ids = union_all(
                [
                    reply_to_ids,
                    *(read(name).select("message_id") for name in RECORD_ID_COLUMNS),
                ]
            )
            needs_rewrite = not referenced_ids.join(
                erased_ids, "message_id", "left_semi"
            ).isEmpty()
            with self.tables.batch(uuid.uuid4()) as batch:
                batch.write("erased_senders", new_senders)
                batch.write("erased_messages", erased_ids)
                if needs_rewrite:
                    for name in RECORD_ID_COLUMNS:
                        batch.replace(
                            name, _remove_erased_messages(read(name), erased_ids)
                        )
        return needs_rewrite


def _remove_erased_messages(df: DataFrame, erased_ids: DataFrame) -> DataFrame:
    """Drop the rows of erased messages and set ``reply_to`` references to them to null."""
    remaining = df.join(erased_ids, "message_id", "left_anti")
    if "reply_to" not in df.columns:
        return remaining
    # Join only the replies: most messages have a null reply_to, which would skew the join.
    erased_targets = erased_ids.selectExpr("message_id AS reply_to", "true AS is_gone")
    replies = remaining.filter("reply_to IS NOT NULL").join(
        erased_targets, "reply_to", "left"
    )
    cleaned_replies = replies.withColumn(
        "reply_to", F.expr("if(is_gone, NULL, reply_to)")
    ).drop("is_gone")
    return remaining.filter("reply_to IS NULL").unionByName(cleaned_replies)
