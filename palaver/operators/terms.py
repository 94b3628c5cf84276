"""Frequency-based keyword extraction and trending term detection.

A term is a sequence of three or more letters in the lowercased text that is not a stop word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palaver.functions.clock import truncate_to_week
from palaver.functions.text import extract_terms
from palaver.operators.assembly import filter_user_messages
from palaver.operators.groups import look_up, top_k
from palaver.workspace import materialize


def drop_stop_words(terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove the rows whose ``term`` is a stop word."""
    return terms.join(stop_words.selectExpr("word AS term"), "term", "left_anti")


def message_terms(
    messages: DataFrame, stop_words: DataFrame, *columns: Column | str
) -> DataFrame:
    """Explode non-media user messages into one row per ``term`` occurrence, keeping ``columns``."""
    text_messages = filter_user_messages(messages).filter("NOT is_media")
    return drop_stop_words(
        text_messages.select(*columns, F.explode(extract_terms("text")).alias("term")),
        stop_words,
    )


def chat_keywords(messages: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` terms per chat by TF-IDF, treating each chat as one document."""
    terms = message_terms(messages, stop_words, "chat_id")
    counts = materialize(terms.groupBy("chat_id", "term").agg(F.count("*").alias("n")))
    total_chats = counts.select(F.count_distinct("chat_id")).scalar()
    with_doc_freq = look_up(
        counts, counts.groupBy("term").agg(F.count("*").alias("n_chats")), "term"
    )
    scored = with_doc_freq.withColumn(
        "score", F.col("n") * F.ln(total_chats / F.col("n_chats"))
    )
    # Round scores so floating-point noise does not affect the ranking; break ties by term.
    ranked = top_k(scored, ["chat_id"], [F.round("score", 9).desc(), "term"], k)
    return ranked.select("chat_id", "rank", "term", "n", "n_chats", "score")


def trending_terms(
    messages: DataFrame, stop_words: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` terms per week by week-over-week lift in distinct chat count."""
    dated_messages = messages.filter("day IS NOT NULL")
    weekly_counts = (
        message_terms(dated_messages, stop_words, "chat_id", "day")
        .groupBy(truncate_to_week("day").alias("week"), "term")
        .agg(F.count_distinct("chat_id").alias("n_chats"))
    )
    week_window = Window.partitionBy("term").orderBy("week")
    trending = (
        weekly_counts.withColumn(
            "prev", F.lag(F.struct("week", "n_chats")).over(week_window)
        )
        .withColumn(
            "prev_chats", F.expr("if(datediff(week, prev.week) = 7, prev.n_chats, 0)")
        )
        .filter("n_chats >= 2 AND n_chats > prev_chats")
        .withColumn("lift", F.expr("(n_chats + 1) / (prev_chats + 1)"))
    )
    ranked = top_k(trending, ["week"], [F.desc("lift"), F.desc("n_chats"), "term"], k)
    return ranked.select("week", "rank", "term", "n_chats", "prev_chats", "lift")
