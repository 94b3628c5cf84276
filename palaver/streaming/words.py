"""Streaming word statistics: top words, edit-aware sender totals and flagged-word alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.functions.text import split_tokens, word_count, extract_words
from palaver.operators.feed import POST_COLUMNS, filter_posts, filter_text_messages
from palaver.operators.flagged import filter_lexicon_matches
from palaver.operators.groups import top_k
from palaver.options import DEFAULT_OPTIONS, StatOptions
from palaver.sinks.tables import Batch, Table
from palaver.streaming.base import LiveJob
from palaver.streaming.copies import drop_copies
from palaver.workspace import materialize


class LiveTopWords(LiveJob):
    """Maintain a leaderboard of each chat's most frequent words.

    The state store holds every word's running count. Counts only increase, so the new top k can be
    computed from the stored top k and the micro-batch, without re-ranking the whole vocabulary.
    """

    TABLES = {
        "board": Table(
            "chat_id bigint, rank int, word string, n bigint", key=("chat_id",)
        )
    }

    def __init__(
        self, spark: SparkSession, folder: str, options: StatOptions = DEFAULT_OPTIONS
    ):
        super().__init__(spark, folder)
        self.options = options

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            filter_text_messages(stream)
            .select("message_id", "chat_id", "body")
            .transform(drop_copies, "message_id")
            .select(
                "chat_id", F.explode(extract_words("body", self.options)).alias("word")
            )
            .groupBy("chat_id", "word")
            .agg(F.count("*").alias("n"))
        )

    def update(self, rows: DataFrame, batch: Batch) -> None:
        batch_top_words = materialize(self._best(rows).drop("rank"), self.spark)
        stored_top_words = self.tables.read(
            "board", batch_top_words.select("chat_id")
        ).drop("rank")
        counts = (
            batch_top_words.unionByName(stored_top_words)
            .groupBy("chat_id", "word")
            .agg(F.max("n").alias("n"))
        )
        batch.write("board", self._best(counts))

    def result(self) -> DataFrame:
        return self.tables.read("board")

    def _best(self, counts: DataFrame) -> DataFrame:
        return top_k(
            counts, ["chat_id"], [F.desc("n"), "word"], self.options.limit("word").chat
        )


class LiveSenderTotals(LiveJob):
    """Maintain message and word totals per chat and sender from message and change streams.

    All events for a message are merged into one compact state row. The merge is idempotent and
    order-independent. Each micro-batch retracts the previous state of its messages from the totals
    and adds the updated state.
    """

    TABLES = {
        "messages": Table(
            "message_id bigint, chat_id bigint, sender_id bigint, n_words bigint, "
            "edit struct<edited_at: timestamp_ntz, edit_id: bigint, n_words: bigint>, "
            "is_deleted boolean",
            key=("message_id",),
        ),
        "totals": Table(
            "chat_id bigint, sender_id bigint, n_messages bigint, n_edited bigint, n_words bigint",
            key=("chat_id", "sender_id"),
        ),
    }

    def prepare(self, messages: DataFrame, changes: DataFrame) -> DataFrame:
        message_events = messages.select(
            "message_id", "chat_id", "sender_id", word_count("body").alias("n_words")
        )
        change_events = changes.withColumn(
            "n_words", word_count("new_body")
        ).selectExpr(
            "message_id",
            "if(edit_type = 'edit', (edited_at, edit_id, n_words), NULL) AS edit",
            "edit_type = 'delete' AS is_deleted",
        )
        return message_events.unionByName(change_events, allowMissingColumns=True)

    def update(self, rows: DataFrame, batch: Batch) -> None:
        events = materialize(rows, self.spark)
        old_state = materialize(
            self.tables.read("messages", events.select("message_id"))
        )
        agg_exprs = (
            F.max(name).alias(name) for name in events.columns if name != "message_id"
        )
        new_state = batch.write(
            "messages",
            old_state.unionByName(events).groupBy("message_id").agg(*agg_exprs),
        )
        batch.add(
            "totals",
            _totals_delta(new_state, 1).unionByName(_totals_delta(old_state, -1)),
        )

    def result(self) -> DataFrame:
        return self.tables.read("totals").filter("n_messages > 0")


def _totals_delta(messages: DataFrame, sign: int) -> DataFrame:
    """Return each message's signed contribution to the totals.

    A message with only change events so far has a null ``chat_id`` and is excluded.
    """
    return messages.filter("chat_id IS NOT NULL AND is_deleted IS NOT TRUE").selectExpr(
        "chat_id",
        "sender_id",
        f"{sign} AS n_messages",
        f"if(edit IS NULL, 0, {sign}) AS n_edited",
        f"{sign} * nvl(edit.n_words, n_words) AS n_words",
    )


class LiveFlaggedAlerts(LiveJob):
    """Alert on each sliding window where a sender uses at least ``min_hits`` flagged words in a chat.

    Only posts with a hit enter the state store. A late post upserts the alerts for its windows.
    """

    TABLES = {
        "alerts": Table(
            "chat_id bigint, sender_id bigint, window_start timestamp_ntz, n_hits bigint, "
            "n_posts bigint",
            key=("chat_id", "sender_id", "window_start"),
        )
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lexicon: DataFrame,
        min_hits: int = 3,
        window: str = "60 minutes",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, folder)
        self.lexicon = lexicon
        self.min_hits = min_hits
        self.window = window
        self.slide = slide

    def prepare(self, stream: DataFrame) -> DataFrame:
        token = F.posexplode(split_tokens("body")).alias("pos", "token")
        hits = filter_lexicon_matches(
            filter_posts(stream).select(*POST_COLUMNS, token), self.lexicon
        )
        # To count posts, each hit also emits a sentinel at position -1. Deduplication keeps one per post.
        return (
            hits.selectExpr(*POST_COLUMNS, "explode(array(pos, -1)) AS pos")
            .transform(drop_copies, "message_id", "pos")
            .groupBy(
                "chat_id", "sender_id", F.window("sent_at", self.window, self.slide)
            )
            .agg(
                F.expr("count_if(pos >= 0) AS n_hits"),
                F.expr("count_if(pos < 0) AS n_posts"),
            )
        )

    def update(self, rows: DataFrame, batch: Batch) -> None:
        alerts = rows.filter(F.col("n_hits") >= self.min_hits)
        batch.write("alerts", alerts.withColumn("window_start", F.col("window.start")))

    def result(self) -> DataFrame:
        return self.tables.read("alerts")
