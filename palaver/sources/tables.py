"""Schemas and reader for the input tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "export_lines": "chat_id bigint, line_no bigint, line string",
    "export_files": (
        "upload_id bigint, chat_id bigint, file_name string, uploaded_at timestamp_ntz, "
        "file_text string"
    ),
    "chats": "chat_id bigint, title string, is_group boolean",
    "app_messages": (
        "message_id bigint, chat_id bigint, app string, sender_id bigint, sent_at timestamp_ntz, "
        "received_at timestamp_ntz, msg_type string, body string, reply_to bigint"
    ),
    "message_edits": (
        "edit_id bigint, message_id bigint, edited_at timestamp_ntz, edit_type string, "
        "new_body string"
    ),
    "app_users": "user_id bigint, display_name string",
    "mood_labels": "message_id bigint, mood string, held_out boolean",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "flagged_words": "entry string",
    "word_scores": "word string, score int",
    "smiley_scores": "smiley string, polarity int",
    "stop_words": "word string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a Parquet file or directory, using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
