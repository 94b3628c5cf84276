"""Ingest the live feed exactly once and quarantine invalid messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.operators.feed import is_late
from palaver.sinks.tables import Batch, Table
from palaver.sources.tables import SCHEMAS
from palaver.streaming.base import LiveJob
from palaver.streaming.copies import drop_copies

ACCEPTED_STATUSES = ("ok", "late")


class LiveFeed(LiveJob):
    """Deduplicate and validate messages, no matter how far apart duplicates arrive.

    ``status`` is the first match among ``no_time``, ``bad_type``, ``no_sender``, ``late`` and
    ``ok``. Messages with one of the first three statuses are quarantined.
    """

    TABLES = {
        "messages": Table(f"{SCHEMAS['app_messages']}, status string"),
        "quarantine": Table(f"{SCHEMAS['app_messages']}, status string"),
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        status = (
            F.when(F.expr("sent_at IS NULL"), "no_time")
            .when(
                F.expr("(msg_type IN ('text', 'media', 'system')) IS NOT TRUE"),
                "bad_type",
            )
            .when(F.expr("sender_id IS NULL AND msg_type != 'system'"), "no_sender")
            .when(is_late(), "late")
            .otherwise("ok")
        )
        return drop_copies(stream, "message_id").withColumn("status", status)

    def update(self, rows: DataFrame, batch: Batch) -> None:
        is_accepted = F.col("status").isin(*ACCEPTED_STATUSES)
        rows.persist()
        try:
            batch.write("messages", rows.filter(is_accepted))
            batch.write("quarantine", rows.filter(~is_accepted))
        finally:
            rows.unpersist()

    def result(self) -> DataFrame:
        """Return the union of both tables, with a ``quarantined`` flag on each message."""
        accepted = self.tables.read("messages").withColumn("quarantined", F.lit(False))
        rejected = self.tables.read("quarantine").withColumn("quarantined", F.lit(True))
        return accepted.unionByName(rejected)
