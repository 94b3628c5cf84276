"""Token tables and word frequencies beyond the top-k rankings in a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palaver.functions.text import (
    is_long_word,
    is_word,
    extract_smiley,
    split_tokens,
    extract_words,
)
from palaver.operators.assembly import filter_user_messages
from palaver.operators.blocks import (
    BLOCK_KEYS,
    contenders,
    count_in_blocks,
    partition_and_mark_blocks,
)
from palaver.operators.counting import TOKEN_STATS, count_items, rank_items, rank_limit
from palaver.operators.flagged import mark_flagged
from palaver.operators.groups import look_up, top_k
from palaver.operators.scopes import (
    SCOPE_KEYS,
    aggregate_scopes,
    explode_scopes,
    with_scope,
)
from palaver.operators.sizing import spread
from palaver.options import DEFAULT_OPTIONS, StatOptions


def tokenize(messages: DataFrame, options: StatOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Return one row per token, including empty ones, with its zero-based position."""
    token = F.posexplode(split_tokens("text", options)).alias("pos", "token")
    tokens = messages.select("chat_id", "seq", "sender", token)
    return tokens.select("chat_id", "seq", "pos", "sender", "token")


def message_tokens(
    messages: DataFrame,
    lexicon: DataFrame | None = None,
    options: StatOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return one row per word, marked as long, smiley or flagged. Positions count dropped tokens."""
    token = F.col("token")
    annotations = {
        "is_long": is_long_word(token, options),
        "smiley": extract_smiley(token, options),
    }
    words = tokenize(messages, options).filter(is_word(token, options))
    return mark_flagged(words.withColumns(annotations), lexicon)


def scoped_word_counts(
    messages: DataFrame, options: StatOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each word's count, message count and relative frequency per chat and sender.

    Single-block chats are fully aggregated within one task. Only multi-block chats shuffle counts.
    """
    texts = partition_and_mark_blocks(messages, "text").withColumn(
        "words", extract_words("text", options)
    )
    # Append each message's distinct words so one explode yields both word and message counts.
    exploded = texts.selectExpr(
        "*",
        "size(words) AS size",
        "posexplode(words || array_distinct(words)) (pos, word)",
    )
    count_exprs = F.expr("count_if(pos < size) AS n"), F.expr(
        "count_if(pos >= size) AS n_messages"
    )
    sender_counts = exploded.groupBy(*BLOCK_KEYS, "is_whole", "sender", "word").agg(
        *count_exprs
    )
    sum_exprs = F.expr("sum(n) AS n"), F.expr("sum(n_messages) AS n_messages")
    single_block = (
        explode_scopes(sender_counts.filter("is_whole"))
        .groupBy(*BLOCK_KEYS, "sender", "word")
        .agg(*sum_exprs)
        .withColumn("total", F.sum("n").over(Window.partitionBy(*BLOCK_KEYS, "sender")))
    )
    totals = aggregate_scopes(
        texts.filter("NOT is_whole"), [], F.expr("sum(size(words)) AS total")
    )
    counts = aggregate_scopes(
        sender_counts.filter("NOT is_whole"), ["word"], *sum_exprs
    )
    multi_block = look_up(counts, totals, *SCOPE_KEYS)
    combined = multi_block.unionByName(single_block.select(multi_block.columns))
    return with_scope(combined.selectExpr("* EXCEPT (total)", "n / total AS share"))


def top_word_pairs(
    messages: DataFrame, options: StatOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the most frequent bigrams per chat and sender, using the ``word`` ranking limit."""
    limits = {"pair": options.limit("word")}
    bigrams_expr = "transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word))"
    pairs = (
        partition_and_mark_blocks(messages, "text")
        .withColumn("words", extract_words("text", options))
        .selectExpr("*", f"explode({bigrams_expr}) AS item", "1L AS n")
    )
    counts = (
        count_in_blocks(pairs, ["item"])
        .withColumn("stat", F.lit("pair"))
        .transform(contenders, rank_limit(limits), max(limits["pair"]))
        .transform(spread, *SCOPE_KEYS, "item")
        .groupBy(*SCOPE_KEYS, "stat", "item")
        .agg(F.sum("n").alias("n"))
    )
    return with_scope(rank_items(counts, limits).drop("stat"))


def corpus_top_items(
    messages: DataFrame,
    lexicon: DataFrame | None = None,
    options: StatOptions = DEFAULT_OPTIONS,
    k: int = 100,
) -> DataFrame:
    """Return the top ``k`` texts, words, long words, flagged words and smileys across all chats."""
    totals = (
        count_items(messages, ["text", *TOKEN_STATS], lexicon, options, by_sender=False)
        .groupBy("stat", "item")
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_chats"))
    )
    ranked = top_k(totals, ["stat"], [F.desc("n"), "item"], k)
    return ranked.select("stat", "rank", "item", "n", "n_chats")


def forwarded_texts(messages: DataFrame, min_length: int = 50) -> DataFrame:
    """Find long texts duplicated across chats, with their counts and first occurrence."""
    long_texts = filter_user_messages(messages).filter(
        ~F.col("is_media") & (F.length("text") >= min_length)
    )
    per_chat = long_texts.groupBy("text", "chat_id").agg(
        F.expr("count(*) AS n_messages"),
        F.expr("max(day) AS last_day"),
        F.expr("min(struct(day IS NULL, day, chat_id, seq, sender)) AS origin"),
    )
    return (
        per_chat.groupBy("text")
        .agg(
            F.expr("sum(n_messages) AS n_messages"),
            F.expr("count(*) AS n_chats"),
            F.expr("min(origin).day AS first_day"),
            F.expr("max(last_day) AS last_day"),
            F.expr("min(origin).chat_id AS first_chat_id"),
            F.expr("min(origin).sender AS first_sender"),
        )
        .filter("n_chats > 1")
    )
