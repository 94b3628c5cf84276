"""Streaming jobs for chat exports, ingested line by line or as files in an upload folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palaver.files import list_files
from palaver.operators.assembly import assemble_messages, classify_lines
from palaver.operators.groups import top_k
from palaver.operators.ordering import line_block
from palaver.operators.statistics import chat_stats
from palaver.options import DEFAULT_OPTIONS, StatOptions
from palaver.schemas import MESSAGE_FIELDS, STAT_FIELDS
from palaver.sinks.tables import Batch, Table
from palaver.sources.export_files import (
    HIDDEN_PATH_PATTERN,
    filter_export_files,
    read_lines,
    get_watched_folder,
)
from palaver.sources.uploads import with_upload_columns
from palaver.streaming.base import LiveJob
from palaver.workspace import materialize, scratch_scope

_BLOCK_KEYS = ["chat_id", "block"]


class LiveMessages(LiveJob):
    """Assemble messages from a stream of ``chat_id, line_no, line`` that arrive once, in any order.

    A late line may extend a stored message, and a late header may truncate one. Each micro-batch
    reassembles only the affected blocks of lines, not whole chats.
    """

    TABLES = {
        "lines": Table(
            "chat_id bigint, block bigint, line_no bigint, line string",
            order=tuple(_BLOCK_KEYS),
        ),
        "blocks": Table(
            "chat_id bigint, block bigint, has_header boolean", order=tuple(_BLOCK_KEYS)
        ),
        "messages": Table(f"chat_id bigint, {MESSAGE_FIELDS}", key=("chat_id", "seq")),
    }

    def update(self, rows: DataFrame, batch: Batch) -> None:
        new_lines = batch.write(
            "lines", rows.withColumn("block", line_block("line_no"))
        )
        has_header = F.bool_or("is_header").alias("has_header")
        updated_blocks = batch.write(
            "blocks", classify_lines(new_lines).groupBy(*_BLOCK_KEYS).agg(has_header)
        )
        stored_blocks = self.tables.read("blocks", updated_blocks.select("chat_id"))
        affected_blocks = materialize(_affected_blocks(stored_blocks, updated_blocks))

        old_lines = self.tables.read("lines", affected_blocks.select(*_BLOCK_KEYS))
        messages = assemble_messages(new_lines.unionByName(old_lines))
        rebuilt_messages = messages.withColumn("block", line_block("seq")).join(
            affected_blocks.filter("is_rebuilt"), _BLOCK_KEYS, "left_semi"
        )
        batch.write("messages", rebuilt_messages)

    def result(self) -> DataFrame:
        return self.tables.read("messages")


def _affected_blocks(stored_blocks: DataFrame, updated_blocks: DataFrame) -> DataFrame:
    """Return the blocks needed for reassembly, flagging those whose messages may have changed.

    A block's messages depend on the range (``stretch``) from that block up to and including the
    next block with a header. They are rebuilt if any block in that range received a new line.
    """
    blocks = (
        updated_blocks.withColumn("is_touched", F.lit(True))
        .unionByName(stored_blocks, allowMissingColumns=True)
        .groupBy(*_BLOCK_KEYS)
        .agg(
            F.expr("bool_or(has_header) AS opens"),
            F.expr("bool_or(is_touched) AS is_touched"),
        )
    )
    chat_window = Window.partitionBy("chat_id").orderBy("block")
    block_range_window = Window.partitionBy("chat_id", "stretch")
    return (
        blocks.withColumn("own", F.count_if("opens").over(chat_window))
        .selectExpr(
            "*", "explode(if(opens, array(own - 1, own), array(own))) AS stretch"
        )
        .withColumn("is_affected", F.bool_or("is_touched").over(block_range_window))
        .filter("stretch > 0 AND is_affected")
        .selectExpr(*_BLOCK_KEYS, "opens AND stretch = own AS is_rebuilt")
    )


class LiveUploadStats(LiveJob):
    """Maintain each chat's statistics from its latest upload that contains a header line.

    Run it on ``stream_export_files`` of an upload folder. Uploads may arrive in any order; one that
    is older than the stored upload is never analysed. Invalid files are recorded in ``rejects``.

    Attributes:
        sweep_every: Number of micro-batches between scans for hidden files such as ``_chat.txt``,
            which Spark's file source ignores. A scan also runs at the end of ``catch_up``.
    """

    sweep_every = 10

    TABLES = {
        "uploads": Table(
            "chat_id bigint, upload_id bigint, uploaded_at timestamp_ntz, file string",
            key=("chat_id",),
        ),
        "stats": Table(
            f"chat_id bigint, upload_id bigint, {STAT_FIELDS}", key=("chat_id",)
        ),
        "rejects": Table("file string, reason string"),
        "swept": Table("file string"),
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lexicon: DataFrame | None = None,
        options: StatOptions = DEFAULT_OPTIONS,
    ):
        super().__init__(spark, folder)
        self.lexicon = lexicon
        self.options = options

    def prepare(self, stream: DataFrame) -> DataFrame:
        self._inbox = get_watched_folder(stream)
        return stream

    def catch_up(self, *streams: DataFrame) -> None:
        super().catch_up(*streams)
        self._sweep()

    def update(self, rows: DataFrame, batch: Batch) -> None:
        files = with_upload_columns(
            filter_export_files(materialize(rows, self.spark), self._inbox)
        )
        is_upload = F.expr(
            "NOT (upload_id IS NULL OR chat_id IS NULL OR uploaded_at IS NULL)"
        )
        lines = materialize(read_lines(files.filter(is_upload), self._inbox))
        files_with_header = (
            classify_lines(lines)
            .filter("is_header")
            .select("file", "is_header")
            .distinct()
        )
        files = materialize(files.drop("size").join(files_with_header, "file", "left"))
        reason = F.when(is_upload, "no_header").otherwise("not_in_an_upload_folder")
        batch.write(
            "rejects", files.filter("is_header IS NULL").withColumn("reason", reason)
        )

        valid_uploads = files.filter("is_header").drop("is_header")
        stored_uploads = self.tables.read("uploads", valid_uploads.select("chat_id"))
        candidates = valid_uploads.withColumn("is_new", F.lit(True)).unionByName(
            stored_uploads, True
        )
        newest_first = [
            F.desc("uploaded_at"),
            F.desc("upload_id"),
            F.asc_nulls_first("is_new"),
        ]
        latest_uploads = batch.write(
            "uploads", top_k(candidates, ["chat_id"], newest_first, 1).filter("is_new")
        )

        chat_lines = lines.join(latest_uploads.select("file", "chat_id"), "file")
        messages = assemble_messages(chat_lines, for_counting=True)
        stats = chat_stats(messages, self.lexicon, self.options, lines=chat_lines)
        batch.write(
            "stats",
            stats.join(latest_uploads.select("chat_id", "upload_id"), "chat_id"),
        )

    def result(self) -> DataFrame:
        return self.tables.read("stats")

    def rejects(self) -> DataFrame:
        """Return each rejected ``file`` and its ``reason``: no known chat, or no messages."""
        return self.tables.read("rejects")

    def _take(self, rows: DataFrame, batch_id: int) -> None:
        super()._take(rows, batch_id)
        if (batch_id + 1) % self.sweep_every == 0:
            self._sweep()

    def _sweep(self) -> None:
        """Scan for unprocessed hidden files and process them as a separate batch."""
        with scratch_scope():
            hidden_files = list_files(self.spark, self._inbox).filter(
                F.col("file").rlike(HIDDEN_PATH_PATTERN)
            )
            new_files = materialize(
                hidden_files.join(self.tables.read("swept"), "file", "left_anti")
            )
            if not new_files.isEmpty():
                with self.tables.batch(uuid.uuid4()) as batch:
                    batch.write("swept", new_files)
                    self.update(new_files, batch)
