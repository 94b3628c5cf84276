"""Test operator edge cases against hand-computed rows. All chats are synthetic."""

from __future__ import annotations

from datetime import date
from math import log

import pytest

from palaver.learning.word_lists import learn_word_scores_from_smileys
from palaver.operators import (
    activity,
    flagged,
    participants,
    sentiment,
    spans,
    terms,
    words,
)
from tests.builders import (
    messages,
    make_post,
    collect_sorted,
    make_header_line,
    make_table,
    make_word_list,
)
from tests.compare import assert_same_rows

MEDIA = "<Media omitted>"
MINUTES_PER_DAY = 24 * 60


def march_date(day: int) -> date:
    """Return a date in March 2024, where Mondays fall on the 4th, 11th, 18th and 25th."""
    return date(2024, 3, day)


def notice(text: str, day: str = "3/1/24") -> str:
    return f"{day}, 12:00 - {text}"


def assert_rows_equal(result_df, *expected: tuple) -> None:
    """Compare all columns except ``scope``, which is derived from the sender."""
    assert_same_rows(collect_sorted(result_df.drop("scope")), list(expected))


@pytest.fixture(scope="module")
def word_scores(spark):
    return make_table(
        spark, "word_scores", [("good", 3), ("bad", -3), ("meh", 0), ("odd", None)]
    )


@pytest.fixture(scope="module")
def smiley_scores(spark):
    return make_table(
        spark,
        "smiley_scores",
        [("😂", 2), ("😭", -2), ("😐", 0), ("😳", None), ("👍", 2)],
    )


def test_smiley_sentiment_includes_zero_scores_and_skips_unrated_or_unknown_smileys(
    spark, smiley_scores
):
    messages_df = messages(
        spark,
        [
            make_header_line("A", "😭😂 😐 😳 👍 ok😂"),
            make_header_line("B", "😳"),
            make_header_line("C", "none"),
        ],
    )
    assert_rows_equal(
        sentiment.smiley_sentiment(messages_df, smiley_scores),
        (1, None, 4, 2, 2, 1.0),
        (1, "A", 3, 2, 2, 1.0),
        (1, "B", 1, 0, 0, None),
        (1, "C", 0, 0, 0, None),
    )


def test_text_sentiment_uses_exact_matches_and_treats_zero_total_as_neutral(
    spark, word_scores
):
    lines = [
        make_header_line("A", "good bad"),
        make_header_line("A", "good meh Good good!"),
    ]
    lines += [make_header_line("B", "odd"), notice("bad")]
    assert_rows_equal(
        sentiment.text_sentiment(messages(spark, lines), word_scores),
        (1, None, 5, 0, 0.0, 1, 1),
        (1, "A", 4, 3, 0.75, 1, 0),
        (1, "B", 0, 0, None, 0, 0),
        (1, "Notification", 1, -3, -3.0, 0, 1),
    )


def test_weekly_mood_starts_weeks_on_monday_and_lags_one_calendar_week(
    spark, word_scores, smiley_scores
):
    lines = [
        make_header_line("A", "good 😂", "3/10/24", "23:58"),
        make_header_line("B", "bad", "3/11/24", "0:00"),
        make_header_line("A", MEDIA, "3/11/24", "0:05"),
        make_header_line("A", "meh", "3/25/24"),
    ]
    assert_rows_equal(
        sentiment.weekly_mood(messages(spark, lines), word_scores, smiley_scores),
        (1, march_date(4), 1, 3, 2, 5.0, None, None),
        (1, march_date(11), 2, -3, 0, -1.5, 5.0, 3.5),
        (1, march_date(25), 1, 0, 0, 0.0, None, None),
    )


def test_reply_delay_counts_only_last_post_of_turn_as_answered(spark, word_scores):
    posts = [
        (1, 0, "good"),
        (1, 1, "bad"),
        (2, 2, "bad"),
        (1, 5, None),
        (2, 5, "good bad"),
    ]
    feed_df = make_table(
        spark,
        "app_messages",
        [make_post(n, *fields) for n, fields in enumerate(posts)] * 2,
    )
    assert_rows_equal(
        sentiment.reply_delay_by_tone(feed_df, word_scores),
        (1, "negative", 2, 0.5, 120.0),
        (1, "neutral", 1, 1.0, 0.0),
    )


def test_learned_word_scores_require_at_least_five_messages(spark, smiley_scores):
    texts = ["Five five four the 😂"] * 4 + ["five the 😭", "four 😂 😭", "😭"]
    messages_df = messages(spark, [make_header_line("A", text) for text in texts])
    result_df = learn_word_scores_from_smileys(
        messages_df, smiley_scores, make_word_list(spark, "the")
    )
    assert_rows_equal(result_df, ("five", 4, 1, log((5 / 6) / (2 / 4))))


def test_participants_are_sorted_in_byte_order_with_totals(spark):
    lines = [
        make_header_line("ann", "darn  😂"),
        make_header_line("Zoe", MEDIA),
        make_header_line("ann", "x", "3/3/24"),
        "2/30/24, ?",
    ]
    messages_df = messages(spark, lines)
    expected_order = [(1, "Zoe", 1), (1, "ann", 2), (1, "unavailable", 3)]
    assert_rows_equal(participants.participants(messages_df), *expected_order)
    assert_rows_equal(
        participants.participant_profiles(messages_df, make_word_list(spark, "darn")),
        (1, "Zoe", 1, 1, 0.25, 1, 0, 0, 0, 1, march_date(1), march_date(1)),
        (1, "ann", 2, 2, 0.5, 0, 3, 1, 1, 2, march_date(1), march_date(3)),
        (1, "unavailable", 3, 1, 0.25, 0, 1, 0, 0, 0, None, None),
    )


def test_chat_overview_reports_mismatch_for_three_participants_without_group_flag(
    spark,
):
    two_sender_lines = [
        make_header_line("A", "x"),
        make_header_line("A", "x", "3/2/24"),
        make_header_line("B", "x"),
        notice("x"),
    ]
    messages_df = messages(
        spark,
        two_sender_lines,
        [*two_sender_lines, make_header_line("C", "x")],
        [notice("x", "2/30/24")],
    )
    chats_df = make_table(
        spark, "chats", [(1, "Pair", False), (3, None, True), (4, "Silent", True)]
    )
    assert_rows_equal(
        participants.chat_overview(messages_df, chats_df),
        (1, "Pair", False, 4, 2, 2 / 3, march_date(1), march_date(2), 2, False),
        (2, None, False, 5, 3, 0.5, march_date(1), march_date(2), 2, True),
        (3, None, True, 1, 0, None, None, None, 0, False),
    )


def test_word_counts_distinguish_occurrences_from_message_counts(spark):
    messages_df = messages(
        spark,
        [
            make_header_line("A", "x x  X"),
            make_header_line("B", "x"),
            make_header_line("C", MEDIA),
        ],
    )
    assert_rows_equal(
        words.scoped_word_counts(messages_df),
        (1, None, "x", 3, 2, 0.75),
        (1, None, "X", 1, 1, 0.25),
        (1, "A", "x", 2, 1, 2 / 3),
        (1, "A", "X", 1, 1, 1 / 3),
        (1, "B", "x", 1, 1, 1.0),
    )


def test_bigrams_overlap_skip_dropped_tokens_and_stay_within_messages(spark):
    messages_df = messages(
        spark,
        [make_header_line("A", "z z  <Media z"), make_header_line("A", "a b c d e f")],
    )
    ranked_bigrams = [
        ("z z", 2, 1),
        ("a b", 1, 2),
        ("b c", 1, 3),
        ("c d", 1, 4),
        ("d e", 1, 5),
    ]
    expected = [(1, None, *row) for row in ranked_bigrams] + [
        (1, "A", *row) for row in ranked_bigrams[:3]
    ]
    assert_rows_equal(words.top_word_pairs(messages_df), *expected)


def test_corpus_top_items_aggregates_across_chats(spark):
    first_export = [
        make_header_line("A", "darn darn 😊😂"),
        make_header_line("A", MEDIA),
    ]
    messages_df = messages(spark, first_export, [make_header_line("B", "hello darn")])
    assert_rows_equal(
        words.corpus_top_items(messages_df, make_word_list(spark, "darn"), k=1),
        ("text", 1, "darn darn 😊😂", 1, 1),
        ("word", 1, "darn", 3, 2),
        ("long_word", 1, "hello", 1, 1),
        ("flagged_word", 1, "darn", 3, 2),
        ("smiley", 1, "😂", 1, 1),
    )


def test_forwarded_texts_require_fifty_code_points_and_two_chats(spark):
    long_text = "é" * 50
    short_text = "😂" * 49
    single_chat_text = "x" * 60
    first_export = [
        make_header_line("A", long_text, "2/30/24"),
        make_header_line("A", long_text, "3/9/24"),
        make_header_line("A", short_text),
    ]
    second_export = [
        make_header_line("B", long_text, "3/2/24"),
        make_header_line("B", short_text),
        make_header_line("B", single_chat_text),
        make_header_line("B", single_chat_text),
    ]
    result_df = words.forwarded_texts(messages(spark, first_export, second_export))
    assert_rows_equal(
        result_df, (long_text, 3, 2, march_date(2), march_date(9), 2, "B")
    )


def test_flagged_message_context_is_null_at_chat_boundaries(spark):
    messages_df = messages(
        spark,
        [
            make_header_line("A", "oh heck darn heck"),
            notice("Darn"),
            make_header_line("B", "darn"),
        ],
    )
    assert_rows_equal(
        flagged.flagged_messages_in_context(
            messages_df, make_word_list(spark, "darn", "heck", "darn")
        ),
        (1, 1, "A", "oh heck darn heck", 3, "heck", None, None, "Notification", "Darn"),
        (1, 3, "B", "darn", 1, "darn", "Notification", "Darn", None, None),
    )


def test_flagged_variants_match_whole_words_and_exclude_exact_matches(spark):
    messages_df = messages(
        spark,
        [make_header_line("A", "darn Darn! darned darn-darn darn2")],
        [make_header_line("B", "Darn!")],
    )
    result_df = flagged.missed_flagged_variants(
        messages_df, make_word_list(spark, "darn")
    )
    assert_rows_equal(result_df, ("darn", "Darn!", 2, 2), ("darn", "darn-darn", 1, 1))


def test_keyword_present_in_every_chat_ranks_last(spark):
    messages_df = messages(
        spark,
        *(
            [make_header_line("A", text)]
            for text in ("Ski ski all the ok", "all", "no")
        ),
    )
    assert_rows_equal(
        terms.chat_keywords(messages_df, make_word_list(spark, "the")),
        (1, 1, "ski", 2, 1, 2 * log(2)),
        (1, 2, "all", 1, 2, 0.0),
        (2, 1, "all", 1, 2, 0.0),
    )


def test_trending_terms_require_two_chats_and_week_over_week_growth(spark):
    shared_lines = [
        make_header_line("A", "flat", "3/10/24"),
        make_header_line("A", "flat rise new", "3/11/24"),
    ]
    messages_df = messages(
        spark,
        shared_lines,
        [
            *shared_lines,
            make_header_line("B", "rise", "3/4/24"),
            make_header_line("B", "one", "3/17/24"),
        ],
    )
    assert_rows_equal(
        terms.trending_terms(messages_df, make_word_list(spark)),
        (march_date(4), 1, "flat", 2, 0, 3.0),
        (march_date(11), 1, "new", 2, 0, 3.0),
        (march_date(11), 2, "rise", 2, 1, 1.5),
    )


def test_peak_activity_breaks_ties_by_earliest_weekday_and_hour(spark):
    timestamps = [
        ("3/3/24", "12:30 AM"),
        *(("3/4/24", time) for time in ("12:30 PM", "23:59", "25:00")),
    ]
    messages_df = messages(
        spark, [make_header_line("A", "x", *timestamp) for timestamp in timestamps]
    )
    buckets = [
        (7, 0, 1, 1 / 3, False),
        (1, 12, 1, 1 / 3, True),
        (1, 23, 1, 1 / 3, False),
    ]
    expected = [(1, sender, *bucket) for sender in (None, "A") for bucket in buckets]
    assert_rows_equal(activity.weekday_hour_activity(messages_df), *expected)


def test_tied_streak_is_not_a_record_and_notifications_extend_only_chat_streaks(spark):
    lines = [make_header_line("A", "x", f"3/{day}/24") for day in (5, 1, 2, 2, 4)] + [
        notice("x", "3/6/24")
    ]
    assert_rows_equal(
        spans.streak_history(messages(spark, lines)),
        (1, None, march_date(1), march_date(2), 2, 3, True, False),
        (1, None, march_date(4), march_date(6), 3, 3, True, True),
        (1, "A", march_date(1), march_date(2), 2, 3, True, False),
        (1, "A", march_date(4), march_date(5), 2, 2, False, False),
    )


def test_silence_breakers_require_gap_of_at_least_seven_days(spark):
    lines = [
        make_header_line("A", "x"),
        make_header_line("B", "x"),
        notice("x", "3/4/24"),
        make_header_line("C", MEDIA, "3/8/24"),
    ]
    messages_df = messages(
        spark,
        [
            *lines,
            make_header_line("A", "x", "3/8/24"),
            make_header_line("A", "x", "3/14/24"),
        ],
    )
    assert_rows_equal(
        spans.silence_breakers(messages_df),
        (1, march_date(1), march_date(8), 7, "B", "C", MEDIA),
    )


def test_rollup_level_distinguishes_null_month_from_subtotal(spark):
    rows = [
        make_post(1),
        make_post(1),
        make_post(2, None, None),
        make_post(3, chat_id=2, msg_type="media"),
    ]
    feed_df = make_table(spark, "app_messages", rows)
    chats_df = make_table(spark, "chats", [(1, "", True)])
    assert_rows_equal(
        activity.activity_rollup(feed_df, chats_df),
        (0, None, None, None, 3, 1, 2, 1),
        (1, "app", None, None, 3, 1, 2, 1),
        (2, "app", "direct", None, 1, 1, 1, 1),
        (2, "app", "group", None, 2, 0, 1, 1),
        (3, "app", "direct", march_date(1), 1, 1, 1, 1),
        (3, "app", "group", march_date(1), 1, 0, 1, 1),
        (3, "app", "group", None, 1, 0, 1, 0),
    )


def test_retention_uses_calendar_months_and_counts_reactivated_senders(spark):
    # Day offsets 30, 31 and 61 are March 31, April 1 and May 1.
    rows = [
        make_post(1, 1, 30 * MINUTES_PER_DAY),
        make_post(2, 2, 0),
        make_post(3, 1, 61 * MINUTES_PER_DAY),
    ]
    rows += [
        make_post(4, 1, 31 * MINUTES_PER_DAY, chat_id=2),
        make_post(5, 2, 31 * MINUTES_PER_DAY, msg_type="system"),
    ]
    assert_rows_equal(
        activity.sender_retention(make_table(spark, "app_messages", rows)),
        (march_date(1), 0, 2, 2, 1.0),
        (march_date(1), 2, 1, 2, 0.5),
        (date(2024, 4, 1), 0, 1, 1, 1.0),
    )
