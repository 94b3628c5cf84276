"""Merge repeated, overlapping exports of a chat into a single deduplicated history.

Exports have no message ids, so a message is keyed by its content and its ``occurrence``: its row
number among the messages with identical content in the same upload. Sending "ok" twice in a minute
therefore yields two messages, and exporting them twice does not yield four.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.files import write_text_files
from palaver.operators.assembly import MESSAGE_COLUMNS, assemble_messages
from palaver.operators.ordering import Ordering
from palaver.sinks.tables import Table, TableSet
from palaver.sources.export_files import read_lines
from palaver.workspace import materialize, create_scratch_folder

CONTENT_COLUMNS = ("date_raw", "time_raw", "sender", "text")
MESSAGE_KEY = ("chat_id", *CONTENT_COLUMNS, "occurrence")

TABLES = {
    "uploads": Table(
        "upload_id bigint, chat_id bigint, uploaded_at timestamp_ntz",
        order=("upload_id",),
    ),
    "history": Table(
        "chat_id bigint, date_raw string, time_raw string, sender string, text string, "
        "occurrence bigint, n_uploads bigint, "
        "first_seen struct<uploaded_at: timestamp_ntz, upload_id: bigint, seq: bigint, "
        "day: date, kind: string, is_media: boolean>, "
        "last_seen struct<uploaded_at: timestamp_ntz, upload_id: bigint>",
        key=MESSAGE_KEY,
    ),
}


def upload_lines(uploads: DataFrame) -> DataFrame:
    """Split each upload's ``file_text`` into numbered lines and materialize the result.

    The texts are staged as files so that a large one is read in input splits rather than being
    split within a single row.
    """
    folder = create_scratch_folder(uploads.sparkSession)
    file_expr = "concat(pmod(upload_id, 256), '/', upload_id) AS file"
    texts = uploads.selectExpr(file_expr, "file_text AS text")
    write_text_files(texts, folder)
    lines = read_lines(
        texts.selectExpr("file", "bigint(octet_length(text)) AS size"), folder
    )
    upload_id_expr = "bigint(substring_index(file, '/', -1)) AS upload_id"
    return materialize(lines.selectExpr(upload_id_expr, "line_no", "line"))


class ChatHistory:
    """The merged history of all uploads so far, independent of their order and batching."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = TableSet(spark, folder, TABLES)

    def merge(self, uploads: DataFrame, batch_id: object) -> None:
        """Upsert the messages of the given uploads, skipping uploads that were already merged."""
        if self.tables.has_batch(batch_id):
            return
        merged_uploads = self.tables.read("uploads", uploads.select("upload_id"))
        new_uploads = uploads.filter("file_text IS NOT NULL").join(
            merged_uploads, "upload_id", "left_anti"
        )
        with self.tables.batch(batch_id) as batch:
            upload_metadata = batch.write("uploads", new_uploads)
            incoming = (
                _number_occurrences(new_uploads)
                .join(upload_metadata, "upload_id")
                .selectExpr(
                    *MESSAGE_KEY,
                    "1L AS n_uploads",
                    "(uploaded_at, upload_id, seq, day, kind, is_media) AS first_seen",
                    "(uploaded_at, upload_id) AS last_seen",
                    "true AS is_new",
                )
            )
            existing = self.tables.read("history", upload_metadata.select("chat_id"))
            merged_history = (
                incoming.unionByName(existing, allowMissingColumns=True)
                .groupBy(*MESSAGE_KEY)
                .agg(
                    F.sum("n_uploads").alias("n_uploads"),
                    F.min("first_seen").alias("first_seen"),
                    F.max("last_seen").alias("last_seen"),
                    F.bool_or("is_new").alias("is_changed"),
                )
            )
            batch.write("history", merged_history.filter("is_changed"))

    def messages(self) -> DataFrame:
        """Return one row per message, with its first and last upload and its upload count."""
        return self.tables.read("history").selectExpr(
            *MESSAGE_KEY,
            "first_seen.upload_id AS first_upload_id",
            "first_seen.seq AS first_seq",
            "last_seen.upload_id AS last_upload_id",
            "n_uploads",
        )

    def as_chats(self) -> DataFrame:
        """Return the histories in the common message schema, as input for statistics.

        Each message takes its values from the first upload that contains it. ``seq`` is relative to
        that ``upload_id``, so order a history by ``uploaded_at``, ``upload_id`` and ``seq``.
        """
        history = self.tables.read("history").select(
            "chat_id", *CONTENT_COLUMNS, "first_seen.*"
        )
        return history.select("chat_id", "uploaded_at", "upload_id", *MESSAGE_COLUMNS)


def _number_occurrences(uploads: DataFrame) -> DataFrame:
    messages = assemble_messages(upload_lines(uploads), key="upload_id")
    passthrough_cols = ("upload_id", "seq", "day", "kind", "is_media")
    # Struct comparison is null-safe, so null times compare as equal.
    contents = materialize(
        messages.select(*passthrough_cols, F.struct(*CONTENT_COLUMNS).alias("content"))
    )
    numbered = Ordering.by_line("upload_id", "content").with_number(
        contents, "occurrence"
    )
    return numbered.select(*passthrough_cols, "content.*", "occurrence")
