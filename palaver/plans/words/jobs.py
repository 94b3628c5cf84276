"""Jobs that analyze words, phrases and terms in exported chats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palaver.operators import flagged, terms, words
from palaver.plans import inputs
from palaver.sources.tables import read_table


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token with its position and whether it is long, a smiley or flagged."""
    return words.message_tokens(
        inputs.messages(spark, data_dir), inputs.lexicon(spark, data_dir)
    )


def scoped_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of every word per chat and sender."""
    return words.scoped_word_counts(inputs.messages(spark, data_dir))


def top_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent bigrams per chat and sender."""
    return words.top_word_pairs(inputs.messages(spark, data_dir))


def corpus_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent texts, words and smileys across all chats."""
    return words.corpus_top_items(
        inputs.messages(spark, data_dir), inputs.lexicon(spark, data_dir)
    )


def forwarded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long messages that were forwarded verbatim between chats."""
    return words.forwarded_texts(inputs.messages(spark, data_dir))


def flagged_messages_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages containing a flagged word, with adjacent messages, for moderator review."""
    lexicon = inputs.lexicon(spark, data_dir)
    return flagged.flagged_messages_in_context(
        inputs.messages(spark, data_dir), lexicon
    )


def missed_flagged_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of flagged words that exact matching misses."""
    lexicon = inputs.lexicon(spark, data_dir)
    return flagged.missed_flagged_variants(inputs.messages(spark, data_dir), lexicon)


def chat_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the keywords that distinguish each chat from the others."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return terms.chat_keywords(inputs.messages(spark, data_dir), stop_words)


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that spread fastest across chats each week."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return terms.trending_terms(inputs.messages(spark, data_dir), stop_words)
