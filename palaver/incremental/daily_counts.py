"""Incrementally aggregate message, media and word counts per chat, sender and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.functions.text import word_count
from palaver.sinks.tables import Table, TableSet

_COUNTS_SCHEMA = "chat_id bigint, sender_id bigint, day date, n_messages bigint, n_media bigint, n_words bigint"

TABLES = {
    "counted": Table(
        f"message_id bigint, received_on date, {_COUNTS_SCHEMA}",
        order=("received_on", "message_id"),
    ),
    "counts": Table(_COUNTS_SCHEMA, key=("day", "chat_id", "sender_id")),
}


class DailyCounts:
    """Persisted daily counts. A late-arriving message updates the day it was sent, however old."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = TableSet(spark, folder, TABLES)

    def add(self, feed: DataFrame, batch_id: object) -> None:
        """Count the messages not seen in earlier batches and upsert the affected days."""
        if self.tables.has_batch(batch_id):
            return
        received_on = F.expr("date(received_at) AS received_on")
        incoming = feed.select(
            "message_id",
            received_on,
            "chat_id",
            "sender_id",
            F.expr("date(sent_at) AS day"),
            F.expr("1L AS n_messages"),
            F.expr("if(msg_type = 'media', 1L, 0L) AS n_media"),
            word_count("body").alias("n_words"),
        ).distinct()
        # Duplicates keep their original arrival time, so other days can be pruned from the scan.
        already_counted = self.tables.read(
            "counted", feed.select(received_on, "message_id")
        )
        with self.tables.batch(batch_id) as batch:
            new_messages = batch.write(
                "counted", incoming.join(already_counted, "message_id", "left_anti")
            )
            batch.add("counts", new_messages.drop("message_id", "received_on"))

    def counts(self) -> DataFrame:
        """Return the current counts. A null sender or day forms its own group."""
        return self.tables.read("counts")
