"""Match tokens against the flagged-word lexicon. Matching is whole-token and case-sensitive.

Lexicon joins use no hints: Spark broadcasts a lexicon that is below the broadcast threshold and
uses a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.functions.text import split_tokens
from palaver.operators.blocks import BLOCK_COLUMN, BLOCK_KEYS, message_order, with_block


def filter_lexicon_matches(
    tokens: DataFrame, lexicon: DataFrame, column: str = "token"
) -> DataFrame:
    """Keep the rows whose token is in the lexicon."""
    return tokens.join(lexicon.select(F.col("word").alias(column)), column, "left_semi")


def mark_flagged(
    tokens: DataFrame, lexicon: DataFrame | None, column: str = "token"
) -> DataFrame:
    """Add ``is_flagged``. The lexicon is deduplicated so that the join cannot duplicate rows."""
    if lexicon is None:
        return tokens.withColumn("is_flagged", F.lit(False))
    flagged_words = lexicon.selectExpr("word AS _listed").distinct()
    joined = tokens.join(flagged_words, F.col(column) == F.col("_listed"), "left")
    return joined.selectExpr("* EXCEPT (_listed)", "_listed IS NOT NULL AS is_flagged")


def flagged_messages_in_context(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each message that contains a flagged word, with the previous and next message."""
    message_keys = [*BLOCK_KEYS, "seq", "sender"]
    # Keep the text only on a message's first token, to avoid copying long texts for every token.
    tokens = (
        with_block(messages)
        .select(
            *message_keys,
            "text",
            F.posexplode(split_tokens("text")).alias("pos", "token"),
        )
        .withColumn("text", F.expr("if(pos = 0, text, NULL)"))
    )
    with_hits = (
        mark_flagged(tokens, lexicon)
        .filter("is_flagged OR pos = 0")
        .groupBy(*message_keys)
        .agg(
            F.expr("max(text) AS text"),
            F.expr("count_if(is_flagged) AS n_hits"),
            F.expr("min_by(token, pos) FILTER (WHERE is_flagged) AS first_word"),
        )
    )
    with_context = message_order().with_neighbours(with_hits, "sender", "text")
    return with_context.filter("n_hits > 0").selectExpr(
        f"* EXCEPT ({BLOCK_COLUMN}, prev, next)",
        "prev.sender AS prev_sender",
        "prev.text AS prev_text",
        "next.sender AS next_sender",
        "next.text AS next_text",
    )


def missed_flagged_variants(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count flagged-word variants missed due to case, punctuation or line breaks, across chats."""
    tokens = messages.select("chat_id", F.explode(split_tokens("text")).alias("token"))
    normalized_words = F.regexp_extract_all(
        F.lower("token"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return (
        tokens.join(lexicon.selectExpr("word AS token"), "token", "left_anti")
        .withColumn("word", F.explode(F.array_distinct(normalized_words)))
        .join(lexicon.selectExpr("lower(word) AS word"), "word", "left_semi")
        .groupBy("word", "token")
        .agg(F.count("*").alias("n"), F.count_distinct("chat_id").alias("n_chats"))
    )
