"""Apply edits and deletions to stored feed messages.

Deletions are permanent. Otherwise the latest edit, by timestamp and then id, determines the body.
Each change is logged once, and a message is always recomputed from its full change log, so results
are independent of the order and batching of changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.sinks.tables import Table, TableSet
from palaver.sources.tables import SCHEMAS
from palaver.workspace import materialize

MESSAGE_COLUMNS = ("message_id", "chat_id", "sender_id", "sent_at", "body")

TABLES = {
    "messages": Table(
        "message_id bigint, chat_id bigint, sender_id bigint, sent_at timestamp_ntz, body string, "
        "n_edits bigint, edited_at timestamp_ntz, is_deleted boolean",
        key=("message_id",),
    ),
    "changes": Table(SCHEMAS["message_edits"], order=("message_id",)),
    "set_aside": Table(SCHEMAS["message_edits"], order=("message_id",)),
}


class EditedMessageStore:
    """A message table that accepts batches of messages and batches of changes in any order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = TableSet(spark, folder, TABLES)

    def load(self, feed: DataFrame, batch_id: object) -> None:
        """Insert new messages, applying any pending changes that arrived before them."""
        if self.tables.has_batch(batch_id):
            return
        message_ids = feed.select("message_id")
        new_messages = (
            feed.select(*MESSAGE_COLUMNS)
            .dropDuplicates(["message_id"])
            .join(self.tables.read("messages", message_ids), "message_id", "left_anti")
        )
        with self.tables.batch(batch_id) as batch:
            batch.write(
                "messages",
                apply_changes(new_messages, self.tables.read("set_aside", message_ids)),
            )

    def merge(self, changes: DataFrame, batch_id: object) -> None:
        """Apply edits and deletions. Unmatched changes stay pending until their message arrives."""
        if self.tables.has_batch(batch_id):
            return
        logged_changes = self.tables.read("changes", changes.select("message_id"))
        unseen_changes = changes.distinct().join(logged_changes, "edit_id", "left_anti")
        with self.tables.batch(batch_id) as batch:
            new_changes = batch.write("changes", unseen_changes)
            affected_ids = new_changes.select("message_id")
            targets = materialize(
                self.tables.read("messages", affected_ids).select(*MESSAGE_COLUMNS)
            )
            batch.write(
                "messages",
                apply_changes(targets, new_changes.unionByName(logged_changes)),
            )
            batch.write(
                "set_aside", new_changes.join(targets, "message_id", "left_anti")
            )

    def messages(self) -> DataFrame:
        """Return the non-deleted messages with their current body and edit metadata."""
        return self.tables.read("messages").filter("NOT is_deleted").drop("is_deleted")

    def unmatched_changes(self) -> DataFrame:
        """Return the changes whose message has not been loaded yet."""
        stored_messages = self.tables.read("messages")
        return self.tables.read("set_aside").join(
            stored_messages, "message_id", "left_anti"
        )


def apply_changes(
    messages: DataFrame, changes: DataFrame, body_col: str = "body"
) -> DataFrame:
    """Apply deduplicated changes to messages. Deleted ones remain as tombstones with a null body.

    Adds ``n_edits``, the ``edited_at`` of the latest edit, and ``is_deleted``.
    """
    change_summary = changes.groupBy("message_id").agg(
        F.expr("count_if(edit_type = 'edit') AS n_edits"),
        F.expr(
            "max((edited_at, edit_id, new_body)) FILTER (WHERE edit_type = 'edit') AS edit"
        ),
        F.expr("bool_or(edit_type = 'delete') AS is_deleted"),
    )
    return messages.join(change_summary, "message_id", "left").selectExpr(
        *(name for name in messages.columns if name != body_col),
        f"if(is_deleted, NULL, if(n_edits > 0, edit.new_body, {body_col})) AS {body_col}",
        "nvl(n_edits, 0) AS n_edits",
        "edit.edited_at",
        "is_deleted IS TRUE AS is_deleted",
    )
