"""Tests for mood classification, style clustering, sentiment and lexicon suggestions.

All chats and slang are synthetic.
"""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from palaver.learning.mood import MoodModel, held_out_accuracy, get_labeled_texts
from palaver.learning.styles import sender_style_clusters
from palaver.learning.word_lists import suggest_lexicon_terms
from palaver.operators.sentiment import SentimentBlendConfig, blended_sentiment
from palaver.plans import inputs
from palaver.plans.definitions import build_reference_query
from palaver.plans.learning import jobs
from palaver.sources.tables import read_table
from tests.builders import (
    messages,
    make_post,
    collect_sorted,
    make_header_line,
    make_table,
    make_word_list,
)
from tests.compare import assert_same_rows, fetch_sql_rows


def test_mood_model_beats_baseline_on_held_out_messages(spark, medium_dir):
    predictions = jobs.mood_classifier(spark, medium_dir)
    text_ids_sql = "SELECT DISTINCT message_id FROM app_messages WHERE msg_type = 'text' AND body NOT NULL"
    assert collect_sorted(predictions, "message_id") == sorted(
        fetch_sql_rows(medium_dir, text_ids_sql)
    )
    labels = read_table(spark, medium_dir, "mood_labels").drop("held_out")
    metrics = held_out_accuracy(predictions.join(labels, "message_id")).first()
    assert metrics.accuracy >= metrics.baseline + 0.1

    held_out_df = predictions.join(labels, "message_id").filter(
        "held_out AND mood IS NOT NULL"
    )
    confusion = Counter(collect_sorted(held_out_df, "mood", "predicted"))
    label_counts = Counter(mood for mood, _ in confusion.elements())
    expected = [(*pair, n, n / label_counts[pair[0]]) for pair, n in confusion.items()]
    assert_same_rows(collect_sorted(jobs.mood_confusion(spark, medium_dir)), expected)
    assert (
        metrics.accuracy
        == sum(n for (a, b), n in confusion.items() if a == b) / confusion.total()
    )


def test_mood_model_does_not_train_on_held_out_labels(spark, tmp_path):
    bodies = ["yay 😂", "ugh 😭", "secret", "😂!", "UGH", "", "unseen", None]
    feed = make_table(
        spark,
        "app_messages",
        [make_post(n, body=body) for n, body in enumerate(bodies)] * 2,
    )
    labels = [(0, "positive", False), (1, "negative", False), (2, "negative", True)]
    texts = get_labeled_texts(
        feed, make_table(spark, "mood_labels", [*labels, (6, "odd", False)])
    )
    MoodModel.fit(texts).save(str(tmp_path))
    columns = ["message_id", "predicted", "p_negative", "p_neutral", "p_positive"]
    predictions = collect_sorted(MoodModel.load(str(tmp_path)).predict(texts), *columns)
    assert [row[0] for row in predictions] == list(range(7))
    assert [predictions[3][1], predictions[4][1]] == ["positive", "negative"]
    assert all(sum(row[2:]) == pytest.approx(1) for row in predictions)
    relabeled_df = texts.withColumn("mood", F.expr("if(held_out, 'positive', mood)"))
    assert (
        collect_sorted(MoodModel.fit(relabeled_df).predict(texts), *columns)
        == predictions
    )


def test_style_clusters_have_low_within_cluster_variance(spark, medium_dir):
    actual = collect_sorted(jobs.sender_style_clusters(spark, medium_dir))
    features_sql = f"""
        SELECT chat_id, sender, count(*) FILTER (is_word) / count(DISTINCT seq),
               count(smiley) / count(DISTINCT seq), avg(is_media::INT) FILTER (pos = 0)
        FROM ({build_reference_query("scoped_tokens")})
        JOIN ({build_reference_query("assemble_messages")}) USING (chat_id, sender, seq, kind)
        WHERE kind = 'message' GROUP BY chat_id, sender HAVING count(DISTINCT seq) >= 10"""
    assert_same_rows(
        [row[:5] for row in actual], fetch_sql_rows(medium_dir, features_sql)
    )

    points, clusters = np.array([row[2:5] for row in actual]), np.array(
        [row[5] for row in actual]
    )
    points[:, 0] = np.log1p(points[:, 0])
    points = (points - points.mean(0)) / points.std(0)
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array([points[clusters == cluster].mean(0) for cluster in range(4)])
    nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest == clusters).mean() >= 0.95
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize(
    ("n_messages", "expected"), [(9, []), (10, [("A", 0), ("B", 0)])]
)
def test_style_clusters_handle_few_and_identical_senders(spark, n_messages, expected):
    chat = messages(
        spark, [make_header_line(name, "so so") for name in "AB"] * n_messages
    )
    assert collect_sorted(sender_style_clusters(chat), "sender", "cluster") == expected


def test_suggests_cooccurring_terms_without_message_length_bias(spark):
    rng = random.Random(5)
    neutral_words = [f"plain{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
    lexicon_words = ["darn", "heck", "drat", "blast"]
    texts = [rng.sample(neutral_words, 4) for _ in range(400)]
    texts += [
        rng.sample([*lexicon_words, "Fiddle!"], 2) + rng.sample(neutral_words, 2)
        for _ in range(40)
    ]
    texts += [
        [*rng.sample(neutral_words, 40), "lengthy", rng.choice(lexicon_words)]
        for _ in range(30)
    ]
    chat = messages(
        spark, [make_header_line("Ann", " ".join([*words, "the"])) for words in texts]
    )
    suggestions = suggest_lexicon_terms(
        chat, make_word_list(spark, *lexicon_words), make_word_list(spark, "the")
    )
    assert collect_sorted(suggestions, "rank", "term") == [(1, "fiddle")]


def test_suggests_all_qualifying_terms_without_limit(spark):
    terms = ["".join(letters) for letters in product("abcdefghijk", repeat=3)]
    texts = [f"{term} darn {n}" for term in terms for n in range(12)]
    texts += [f"darn heck {n}" for n in range(30_000)] + [
        f"fine day {n}" for n in range(30_000)
    ]
    chat = messages(spark, [make_header_line("Ann", text) for text in texts])
    suggestions = suggest_lexicon_terms(
        chat, make_word_list(spark, "darn", "heck"), make_word_list(spark)
    )
    assert (
        collect_sorted(suggestions, "rank", "term") == list(enumerate(terms, 1))
        and len(terms) > 1000
    )


def test_suggestions_recover_words_removed_from_lexicon(spark, medium_dir):
    flagged_sql = f"SELECT item FROM ({build_reference_query('corpus_top_items')}) WHERE stat = 'flagged_word'"
    removed = [
        word
        for (word,) in fetch_sql_rows(
            medium_dir, f"{flagged_sql} AND n >= 8 ORDER BY rank"
        )[::3]
    ]
    lexicon = inputs.lexicon(spark, medium_dir).filter(~F.lower("word").isin(removed))
    chats = inputs.messages(spark, medium_dir)
    stop_words = make_word_list(spark)
    suggested = {
        row.term for row in suggest_lexicon_terms(chats, lexicon, stop_words).collect()
    }
    assert len(suggested & set(removed)) >= len(removed) / 2


def test_blended_sentiment_weights_word_smiley_and_pace_signals(spark):
    chat = messages(
        spark,
        [
            make_header_line("Ann", "good good bad 😂", time="12:00"),
            make_header_line("Bo", "bad", time="12:15"),
            make_header_line("Cy", "well", time="12:20"),
            "3/1/24, 12:21 - a good notification",
        ],
    )
    result = blended_sentiment(
        chat,
        make_table(spark, "word_scores", [("good", 3), ("bad", -2), ("well", None)]),
        make_table(spark, "smiley_scores", [("😂", 2)]),
        SentimentBlendConfig(
            words=2, smileys=1, pace=1, neutral_minutes=5, prior=1, margin=0.1
        ),
    )
    columns = [
        "sender",
        "word_signal",
        "smiley_signal",
        "pace_signal",
        "score",
        "verdict",
    ]
    expected = [
        (None, 0.16, 0.5, -0.5 / 3, (0.32 + 0.5 - 0.5 / 3) / 4, "positive"),
        ("Ann", 0.375, 0.5, 0.0, 0.3125, "positive"),
        ("Bo", -0.5, 0.0, -0.25, -0.3125, "negative"),
        ("Cy", 0.0, 0.0, 0.0, 0.0, "neutral"),
    ]
    assert_same_rows(collect_sorted(result, *columns), expected)
