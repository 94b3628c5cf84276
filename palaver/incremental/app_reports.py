"""Incrementally update the per-chat reports of a chat app as messages and changes arrive.

Messages and changes are deduplicated and appended to log tables. A batch affects the chats of its
new messages, edits and deletions. Reports for those chats are recomputed from their full logged
history, so results are independent of arrival order and batching. No other report is accessed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.files import write_text_files
from palaver.incremental.edits import apply_changes
from palaver.operators.statistics import chat_stats
from palaver.options import DEFAULT_OPTIONS, StatOptions
from palaver.sinks.reports import chat_report_file, report_sizes, write_reports
from palaver.sinks.tables import Batch, Table, TableSet
from palaver.sources.mapping import (
    ColumnMapping,
    apply_column_mapping,
    messages_from_table,
)
from palaver.sources.tables import SCHEMAS
from palaver.workspace import materialize


def refresh_reports(
    table: DataFrame,
    changes: DataFrame,
    mapping: ColumnMapping,
    state_folder: str,
    output_folder: str,
    lexicon: DataFrame | None = None,
    group_flags: DataFrame | bool = False,
    users: DataFrame | None = None,
    options: StatOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Ingest a batch and overwrite ``<chat_id>_output.txt`` for each affected chat.

    Previously ingested rows are skipped, so a batch can safely be replayed or retried after a
    failure. A change to an unknown message is applied once that message arrives. Deleted messages
    are excluded from all statistics, and the report of a chat with no messages left is emptied.

    Args:
        table: new messages from the app. Message ids must be unique across all chats; rows with a
            null message id or chat id are dropped.
        changes: new change records with ``edit_id``, ``message_id``, ``edited_at``, ``edit_type``
            and ``new_body``.
        mapping: maps the columns of ``table`` to message fields.
        state_folder: directory that persists the log tables between batches.
        output_folder: directory to write the reports to.
        lexicon: the flagged words.
        group_flags: a single flag for all chats, or a DataFrame of ``chat_id`` and ``is_group``.
        users: lookup table of ``user_id`` and ``display_name``, used to resolve sender ids.
        options: options for computing the statistics.

    Returns:
        One row per non-empty chat, with ``report_file`` and the columns of ``report_sizes``.
    """
    incoming = apply_column_mapping(table, mapping, users).dropna(
        subset=["chat_id", "message_id"]
    )
    tables = TableSet(
        table.sparkSession, state_folder, _define_tables(dict(incoming.dtypes))
    )
    # Write the reports before the batch commits, so they never lag behind the log tables.
    with tables.batch(uuid.uuid4()) as batch:
        affected_chats, current = _append_to_log(batch, incoming, changes)
        if not affected_chats.isEmpty():
            current = materialize(current)
            messages = messages_from_table(
                current, mapping.renamed(), users, for_counting=True
            )
            stats = chat_stats(messages, lexicon, options, stored=True)
            write_reports(stats, group_flags, chat_report_file(), output_folder)
            sizes = affected_chats.join(report_sizes(stats), "chat_id", "left")
            written = batch.write(
                "reports", sizes, delete_if=F.col("n_blocks").isNull()
            )
            empty_chats = tables.read("reports", affected_chats).join(
                written, "chat_id", "left_anti"
            )
            empty_reports = empty_chats.select(
                chat_report_file().alias("file"), F.lit("").alias("text")
            )
            write_text_files(empty_reports, output_folder)
    return tables.read("reports").withColumn("report_file", chat_report_file())


def _define_tables(column_types: dict[str, str]) -> dict[str, Table]:
    """Define the state tables. ``messages`` is sorted by chat; ``homes`` maps message to chat id."""
    chat_id_ddl = f"chat_id {column_types['chat_id']}"
    message_ddl = ", ".join(map(" ".join, column_types.items()))
    sizes_ddl = "n_messages bigint, n_blocks bigint, n_entries bigint"
    return {
        "messages": Table(message_ddl, order=("chat_id", "message_id")),
        "homes": Table(f"message_id bigint, {chat_id_ddl}", order=("message_id",)),
        "changes": Table(SCHEMAS["message_edits"], order=("message_id",)),
        "reports": Table(f"{chat_id_ddl}, {sizes_ddl}", key=("chat_id",)),
    }


def _append_to_log(
    batch: Batch, incoming: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append new messages and changes. Return the affected chats and their current messages."""
    read = batch.tables.read
    existing = read("homes", incoming.select("message_id"))
    # Join before deduplicating so that both steps share one shuffle.
    new_messages = batch.write(
        "messages", incoming.join(existing, "message_id", "left_anti").distinct()
    )
    batch.write("homes", new_messages.select("message_id", "chat_id"))

    logged_changes = read("changes", changes.select("message_id"))
    valid_changes = (
        changes.select(logged_changes.columns)
        .filter("edit_type IN ('edit', 'delete')")
        .distinct()
    )
    new_changes = batch.write(
        "changes", valid_changes.join(logged_changes, "edit_id", "left_anti")
    )

    changed_messages = read("homes", new_changes.select("message_id"))
    affected_chats = materialize(
        new_messages.select("chat_id")
        .union(changed_messages.select("chat_id"))
        .distinct()
    )
    history = read("messages", affected_chats).unionByName(new_messages)
    all_changes = read("changes", history.select("message_id")).unionByName(new_changes)
    current = apply_changes(history, all_changes, "text").filter("NOT is_deleted")
    return affected_chats, current.select(history.columns)
