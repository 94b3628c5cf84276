"""Approximate aggregations using bounded, mergeable sketches to avoid large shuffles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.functions.clock import truncate_to_month
from palaver.functions.text import extract_words
from palaver.operators.feed import filter_text_messages, posts
from palaver.operators.replies import feed_answers
from palaver.operators.scopes import SCOPE_KEYS
from palaver.options import DEFAULT_OPTIONS, StatOptions

# HyperLogLog sketches have 2 ** 14 registers: at most 16 KB, for a standard error of 0.8%.
HLL_BITS = 14
# Limits the relative rank error of approximate quantiles to 0.1%.
QUANTILE_ACCURACY = 1000
ACTIVITY_PERIODS = (1, 7, 30)


def approx_vocabulary(
    messages: DataFrame, options: StatOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return total and approximate distinct word counts per sender, per chat and overall."""
    words = messages.select(
        *SCOPE_KEYS, F.explode(extract_words("text", options)).alias("word")
    )
    per_sender = words.groupBy(*SCOPE_KEYS).agg(
        F.count("*").alias("n_words"),
        F.hll_sketch_agg("word", HLL_BITS).alias("sketch"),
    )
    return (
        per_sender.rollup(*SCOPE_KEYS)
        .agg(
            F.expr(
                "array('individual', 'combined', 'all')[bit_count(grouping_id())] AS scope"
            ),
            F.expr("sum(n_words) AS n_words"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_distinct"),
        )
        .select("chat_id", "scope", "sender", "n_words", "n_distinct")
    )


def daily_sender_sketches(feed: DataFrame) -> DataFrame:
    """Return the post count and a persistable HLL sketch of senders per app and day."""
    return (
        posts(feed, "app")
        .groupBy("app", F.expr("date(sent_at) AS day"))
        .agg(
            F.count("*").alias("n_posts"),
            F.hll_sketch_agg("sender_id", HLL_BITS).alias("sketch"),
        )
    )


def active_senders(sketches: DataFrame) -> DataFrame:
    """Estimate rolling 1, 7 and 30-day active senders per app and active day from daily sketches."""
    exploded = sketches.selectExpr(
        "*", f"explode(sequence(0, {max(ACTIVITY_PERIODS) - 1})) AS age"
    )
    estimates = (
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {days}))"
        ).alias(f"senders_{days}d")
        for days in ACTIVITY_PERIODS
    )
    return (
        exploded.groupBy("app", F.expr("date_add(day, age) AS day"))
        .agg(F.expr("sum(n_posts) FILTER (WHERE age = 0) AS n_posts"), *estimates)
        .filter("n_posts IS NOT NULL")
    )


def approx_reply_delay_quantiles(feed: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 reply delays per chat and overall (null ``chat_id``)."""
    quantiles = (
        f"percentile_approx(seconds, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS q"
    )
    return (
        feed_answers(feed)
        .rollup("chat_id")
        .agg(F.count("*").alias("n_replies"), F.expr(quantiles))
        .selectExpr("chat_id", "n_replies", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def approx_frequent_words(feed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return each month's frequent words with their estimated counts.

    Includes every word with a relative frequency of at least ``min_share``, and none below half
    that. Each task keeps one frequent-items sketch per month. A sketch that tracks ``m`` words has
    a count error of at most ``3.5 / m`` of the total, here below a quarter of ``min_share``.
    """
    threshold = 0.75 * min_share
    n_candidates = math.ceil(2 / min_share)
    max_tracked = math.ceil(16 / min_share)
    words = (
        filter_text_messages(feed)
        .filter("sent_at IS NOT NULL")
        .select(
            "message_id", truncate_to_month(F.col("sent_at")).alias("month"), "body"
        )
        .distinct()
        .select("month", F.explode(extract_words("body")).alias("word"))
    )
    return (
        words.groupBy("month")
        .agg(
            F.expr(f"approx_top_k(word, {n_candidates}, {max_tracked}) AS top"),
            F.expr("count(*) AS n"),
        )
        .selectExpr("month", "inline(top) AS (word, estimate)", "n AS n_words")
        .filter(F.col("estimate") >= threshold * F.col("n_words"))
    )
