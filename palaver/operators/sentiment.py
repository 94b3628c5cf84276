"""Sentiment of chats and senders, based on smileys, words and reply speed.

``word_scores`` has one row per ``word`` with its ``score``, and ``smiley_scores`` has one row per
``smiley`` with its ``polarity``. Null means unscored; zero is a valid score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palaver.functions.clock import truncate_to_week
from palaver.functions.text import extract_smiley, split_tokens
from palaver.operators.assembly import filter_user_messages
from palaver.operators.blocks import BLOCK_COLUMN, with_block
from palaver.operators.feed import POST_COLUMNS, post_order, posts
from palaver.operators.groups import summarize_groups
from palaver.operators.replies import find_answers, export_replies
from palaver.operators.scopes import SCOPE_KEYS, aggregate_scopes, with_scope
from palaver.options import DEFAULT_OPTIONS, StatOptions


@dataclass(frozen=True)
class SentimentBlendConfig:
    """Weights and thresholds for the three signals in ``blended_sentiment``.

    Attributes:
        words, smileys, pace: the weight of each signal.
        neutral_minutes: the reply delay that gives a pace score of 0.
        prior: the number of neutral pseudo-observations used to smooth each signal, so that a
            single word or smiley cannot flip the verdict.
        margin: how far from 0 the score must be for a positive or negative verdict.
    """

    words: float = 0.5
    smileys: float = 0.35
    pace: float = 0.15
    neutral_minutes: float = 5.0
    prior: float = 3.0
    margin: float = 0.15


DEFAULT_BLEND = SentimentBlendConfig()


def score_tokens(
    df: DataFrame,
    word_scores: DataFrame | None = None,
    smiley_scores: DataFrame | None = None,
    options: StatOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Explode ``text`` into one row per token, keeping at least one row even for a null text.

    Passing ``word_scores`` adds a ``score`` column, and passing ``smiley_scores`` adds ``smiley``
    and ``polarity``. Each is null where it does not apply.
    """
    tokens = df.withColumn("word", F.explode_outer(split_tokens("text", options))).drop(
        "text"
    )
    if word_scores is not None:
        word_lookup = word_scores.filter("word != ''").select("word", "score")
        tokens = tokens.join(word_lookup, "word", "left")
    if smiley_scores is not None:
        tokens = tokens.withColumn("smiley", extract_smiley(F.col("word"), options))
        tokens = tokens.join(
            smiley_scores.select("smiley", "polarity"), "smiley", "left"
        )
    return tokens


def smiley_sentiment(
    messages: DataFrame,
    smiley_scores: DataFrame,
    options: StatOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Count smileys per chat and sender, with the total and mean polarity of the scored ones."""
    tokens = score_tokens(
        messages.select(*SCOPE_KEYS, "text"), None, smiley_scores, options
    )
    totals = aggregate_scopes(
        tokens,
        [],
        F.expr("count(smiley) AS n_smileys"),
        F.expr("count(polarity) AS n_scored"),
        F.expr("nvl(sum(polarity), 0) AS score"),
    )
    return with_scope(
        totals.selectExpr("*", "try_divide(score, n_scored) AS mean_score")
    )


def text_sentiment(
    messages: DataFrame, word_scores: DataFrame, options: StatOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Aggregate word scores and count positive and negative messages per chat and sender."""
    # Assembled messages are already partitioned by block, so grouping by it too avoids a shuffle.
    texts = with_block(messages).select(*SCOPE_KEYS, BLOCK_COLUMN, "seq", "text")
    message_scores = (
        score_tokens(texts, word_scores, None, options)
        .groupBy(*SCOPE_KEYS, BLOCK_COLUMN, "seq")
        .agg(F.expr("count(score) AS n"), F.expr("nvl(sum(score), 0) AS total"))
    )
    totals = aggregate_scopes(
        message_scores,
        [],
        F.expr("sum(n) AS n_scored"),
        F.expr("sum(total) AS score"),
        F.expr("try_divide(sum(total), sum(n)) AS mean_score"),
        F.expr("count_if(total > 0) AS n_positive"),
        F.expr("count_if(total < 0) AS n_negative"),
    )
    return with_scope(totals)


def weekly_mood(
    messages: DataFrame, word_scores: DataFrame, smiley_scores: DataFrame
) -> DataFrame:
    """Compute each chat's weekly mood, the previous week's mood and the median reply delay.

    Mood is the sum of word and smiley scores divided by the number of messages.
    """
    keys = ["chat_id", "week"]
    texts = (
        filter_user_messages(with_block(messages))
        .filter("day IS NOT NULL")
        .withColumn("week", truncate_to_week("day"))
        .select(*keys, BLOCK_COLUMN, "seq", "text")
    )
    weekly_scores = (
        score_tokens(texts, word_scores, smiley_scores)
        .groupBy(*keys, BLOCK_COLUMN, "seq")
        .agg(F.sum("score").alias("score"), F.sum("polarity").alias("polarity"))
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr("nvl(sum(score), 0) AS word_score"),
            F.expr("nvl(sum(polarity), 0) AS smiley_score"),
        )
        .withColumn("mood", F.expr("(word_score + smiley_score) / n_messages"))
    )
    replies = export_replies(messages).withColumn(
        "week", truncate_to_week(F.col("sent_at").cast("date"))
    )
    delays = summarize_groups(replies, keys, "minutes").select(*keys, "median")
    chat_window = Window.partitionBy("chat_id").orderBy("week")
    return (
        weekly_scores.join(delays, keys, "left")
        .withColumn("prev", F.lag(F.struct("week", "mood")).over(chat_window))
        .selectExpr(
            "* EXCEPT (prev, median)",
            "if(datediff(week, prev.week) = 7, prev.mood, NULL) AS prev_mood",
            "median AS median_reply_minutes",
        )
    )


def blended_sentiment(
    messages: DataFrame,
    word_scores: DataFrame,
    smiley_scores: DataFrame,
    config: SentimentBlendConfig = DEFAULT_BLEND,
) -> DataFrame:
    """Classify sentiment per chat and sender by blending word, smiley and reply pace signals.

    Each signal is between -1 and 1. For words and smileys it is the net score divided by the sum of
    absolute scores, so it is independent of the lexicon's scale. For pace, an instant reply is 1, a
    reply after ``neutral_minutes`` is 0 and a very slow one approaches -1. Signals with few
    observations are shrunk towards 0. ``score`` is the weighted mean of the signals.
    """
    texts = filter_user_messages(messages).select(*SCOPE_KEYS, "text")
    tokens = score_tokens(texts, word_scores, smiley_scores)
    minutes = F.col("minutes")
    pace = (config.neutral_minutes - minutes) / (config.neutral_minutes + minutes)
    observations = tokens.select(*SCOPE_KEYS, "score", "polarity").unionByName(
        export_replies(messages).select(*SCOPE_KEYS, pace.alias("pace")),
        allowMissingColumns=True,
    )

    def compute_signal(score_col: str) -> Column:
        normalized = F.coalesce(
            F.try_divide(F.sum(score_col), F.sum(F.abs(score_col))), F.lit(0.0)
        )
        return normalized * F.count(score_col) / (F.count(score_col) + config.prior)

    signals = aggregate_scopes(
        observations,
        [],
        F.count("score").alias("n_scored_words"),
        F.count("polarity").alias("n_scored_smileys"),
        F.count("pace").alias("n_replies"),
        compute_signal("score").alias("word_signal"),
        compute_signal("polarity").alias("smiley_signal"),
        (F.expr("nvl(sum(pace), 0)") / (F.count("pace") + config.prior)).alias(
            "pace_signal"
        ),
    )
    score = (
        config.words * F.col("word_signal")
        + config.smileys * F.col("smiley_signal")
        + config.pace * F.col("pace_signal")
    ) / (config.words + config.smileys + config.pace)
    return with_scope(
        signals.withColumns(
            {"score": score, "verdict": _classify_tone(score, config.margin)}
        )
    )


def reply_delay_by_tone(feed: DataFrame, word_scores: DataFrame) -> DataFrame:
    """Compute the median reply delay and share of same-tone replies per chat and post tone."""
    posts_with_tone = (
        score_tokens(posts(feed, F.col("body").alias("text")), word_scores)
        .groupBy(*POST_COLUMNS)
        .agg(_classify_tone(F.sum("score")).alias("tone"))
    )
    replies = find_answers(posts_with_tone, post_order(feed), "tone").selectExpr(
        "chat_id", "prev.tone", "prev.tone = tone AS kept", "seconds"
    )
    return summarize_groups(
        replies, ["chat_id", "tone"], "seconds", n_kept=F.col("kept")
    ).selectExpr(
        "chat_id",
        "tone",
        "n AS n_answered",
        "n_kept / n AS same_tone_share",
        "median AS median_seconds",
    )


def _classify_tone(score: Column, margin: float = 0) -> Column:
    return (
        F.when(score > margin, "positive")
        .when(score < -margin, "negative")
        .otherwise("neutral")
    )
