"""Learn corpus-specific word lists from chats: sentiment scores and candidate terms for flagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palaver.functions.text import extract_terms
from palaver.operators.assembly import filter_user_messages
from palaver.operators.flagged import mark_flagged
from palaver.operators.groups import with_global_index
from palaver.operators.sentiment import score_tokens
from palaver.operators.terms import drop_stop_words
from palaver.options import SMILEYS
from palaver.workspace import materialize, materialize_with_metrics


def learn_word_scores_from_smileys(
    messages: DataFrame,
    smiley_scores: DataFrame,
    stop_words: DataFrame,
    min_texts: int = 5,
) -> DataFrame:
    """Compute a sentiment score for each term, using smileys as message labels.

    A message is labelled positive or negative by the sum of its smileys' polarities. ``score`` is
    the smoothed log ratio of a term's frequency in positive versus negative messages.
    """
    has_smiley = F.col("text").rlike(f"[{SMILEYS}]")
    texts = (
        filter_user_messages(messages)
        .filter(has_smiley)
        .select("chat_id", "seq", "text")
    )
    labels = (
        score_tokens(texts, smiley_scores=smiley_scores)
        .filter("polarity != 0")
        .groupBy("chat_id", "seq")
        .agg(F.sum("polarity").alias("lean"))
        .filter("lean != 0")
    )
    count_exprs = {
        "n_positive": F.expr("count_if(lean > 0)"),
        "n_negative": F.expr("count_if(lean < 0)"),
    }
    labelled, totals = materialize_with_metrics(
        texts.join(labels, ["chat_id", "seq"]).select("text", "lean"), **count_exprs
    )
    positive_rate, negative_rate = (
        (F.col(name) + 1) / (totals[name] + 2) for name in count_exprs
    )
    terms = labelled.select(
        "lean", F.explode(F.array_distinct(extract_terms("text"))).alias("term")
    )
    return (
        drop_stop_words(terms, stop_words)
        .groupBy("term")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .filter(F.expr("n_positive + n_negative") >= min_texts)
        .withColumn("score", F.ln(positive_rate / negative_rate))
    )


def suggest_lexicon_terms(
    messages: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    min_probability: float = 0.9,
) -> DataFrame:
    """Suggest new lexicon terms that are used like flagged terms, ranked by confidence.

    Flagged terms tend to co-occur. For flagged and unflagged terms separately, the job estimates
    the probability that a message of a given length also contains another flagged term. Each
    message containing an unflagged term then counts as evidence for one of the two classes, as in
    naive Bayes. Stratifying by length avoids false positives from long messages, which are more
    likely to contain a flagged term by chance.

    Returns:
        ``rank, term, n_texts, n_with_flagged``, the ``log_odds`` that the term is used like a
        flagged term, and the corresponding ``probability``.
    """
    cooccurrences = materialize(
        _count_flagged_cooccurrences(messages, lexicon, stop_words)
    )
    rate_template = "(nvl(sum(n_with) FILTER (WHERE {0}), 0) + 1) / (nvl(sum(n) FILTER (WHERE {0}), 0) + 2)"
    rates = cooccurrences.groupBy("length_class").agg(
        F.expr(rate_template.format("is_flagged")).alias("listed"),
        F.expr(rate_template.format("NOT is_flagged")).alias("usual"),
    )
    count_sql = "(count(DISTINCT term) FILTER (WHERE {}) + 1)".format
    prior = cooccurrences.selectExpr(
        f"ln({count_sql('is_flagged')} / {count_sql('NOT is_flagged')})"
    ).scalar()
    log_likelihood_ratio = (
        "n_with * ln(listed / usual) + (n - n_with) * ln((1 - listed) / (1 - usual))"
    )
    candidates = (
        cooccurrences.filter("NOT is_flagged")
        # Length classes are log2 buckets of a text's term count, so there are at most 32 rows to broadcast.
        .join(F.broadcast(rates), "length_class")
        .groupBy("term")
        .agg(
            F.sum("n").alias("n_texts"),
            F.sum("n_with").alias("n_with_flagged"),
            F.expr(f"sum(if(listed > usual, {log_likelihood_ratio}, 0)) AS log_odds"),
        )
        .withColumn("log_odds", F.col("log_odds") + prior)
        .withColumn("probability", F.expr("1 / (1 + exp(-log_odds))"))
        .filter(
            (F.col("probability") >= min_probability) & (F.col("n_with_flagged") > 1)
        )
    )
    ranked = with_global_index(candidates, "ahead", F.desc("log_odds"), "term")
    return ranked.selectExpr("int(ahead + 1) AS rank", *candidates.columns)


def _count_flagged_cooccurrences(
    messages: DataFrame, lexicon: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Count messages per term and length class, both in total and with another flagged term."""
    term = F.explode(F.array_distinct(extract_terms("text"))).alias("term")
    # Deduplicate by text so that a widely forwarded message counts as a single observation.
    texts = (
        filter_user_messages(messages)
        .filter("NOT is_media")
        .select(F.unhex(F.md5("text")).alias("digest"), "text")
        .dropDuplicates(["digest"])
    )
    terms = drop_stop_words(texts.select("digest", term), stop_words)
    flagged_words = lexicon.selectExpr("lower(word) AS word")
    message_window = Window.partitionBy("digest")
    n_other_flagged = F.count_if("is_flagged").over(message_window) - F.col(
        "is_flagged"
    ).cast("int")
    return (
        mark_flagged(terms, flagged_words, "term")
        .withColumns(
            {
                "length_class": F.ceil(F.log2(F.count("*").over(message_window))),
                "has_company": n_other_flagged > 0,
            }
        )
        .groupBy("term", "is_flagged", "length_class")
        .agg(F.count("*").alias("n"), F.count_if("has_company").alias("n_with"))
    )
