"""Boundary tests for sessions, turns, questions, replies and membership spans (synthetic data)."""

from __future__ import annotations

import pytest

from palaver.operators.activity import daily_activity
from palaver.operators.conversations import (
    conversation_roles,
    conversation_sessions,
    question_wait_times,
)
from palaver.operators.participants import membership_spans, sender_messages
from palaver.operators.replies import message_gaps, reply_pairs
from tests.builders import (
    at,
    messages,
    make_post,
    collect_sorted,
    make_header_line,
    make_table,
)

ANN, BO = 1, 2


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        make_post(1, ANN, 0, "anyone? \n"),
        make_post(2, ANN, 1, "hello?"),
        make_post(3, None, 2, "ignored?"),
        make_post(4, BO, 3, "ignored?", msg_type="system"),
        make_post(6, ANN, 31, "at last"),
        make_post(5, BO, 31, "yes"),
        make_post(7, BO, 61.5, "still there?"),
    ]
    return make_table(spark, "app_messages", rows * 2)


def test_gap_of_exactly_30_minutes_continues_session(feed):
    assert collect_sorted(conversation_sessions(feed)) == [
        (1, 1, at(0), at(31), 4, 2, ANN, ANN),
        (1, 2, at(61.5), at(61.5), 1, 1, BO, BO),
    ]
    assert conversation_sessions(feed, gap_minutes=31).count() == 1


def test_conversation_roles(feed):
    assert collect_sorted(conversation_roles(feed)) == [
        (1, ANN, 1, 1, 1, 0, 2, 2),
        (1, BO, 2, 1, 1, 1, 2, 1),
    ]


def test_one_post_answers_multiple_questions(feed):
    assert collect_sorted(question_wait_times(feed)) == [
        (1, 1, ANN, 5, 1860.0, False),
        (2, 1, ANN, 5, 1800.0, False),
        (7, 1, BO, None, None, True),
    ]


def test_reply_pairs_count_both_directions(feed):
    assert collect_sorted(reply_pairs(feed)) == [
        (1, ANN, BO, 1, 2, 1.0, 0.0),
        (1, BO, ANN, 2, 1, 1.0, 1815.0),
    ]


def test_reply_with_negative_gap_is_excluded_but_used_as_previous_message(spark):
    sender_times = [
        ("Ann", "12:10"),
        ("Bo", "12:00"),
        ("Cy", "no time"),
        ("Ann", "12:04:30 PM"),
    ]
    messages_df = messages(
        spark,
        [make_header_line(sender, "x", time=time) for sender, time in sender_times],
    )
    assert collect_sorted(message_gaps(messages_df)) == [(1, "Ann", 1, 4.5, 4.5, 4.5)]


def test_membership_spans_allow_open_start_or_end(spark):
    left_line = "3/1/24, 9:00 - Bo left"
    added_line = "3/2/24, 9:00 - Ann added Bo"
    message_line = make_header_line("Bo", "x")
    messages_df = messages(
        spark,
        [
            message_line,
            left_line,
            message_line,
            left_line,
            added_line,
            message_line,
            added_line,
            message_line,
        ],
    )
    assert collect_sorted(
        membership_spans(messages_df), "stay", "from_seq", "to_seq", "n_messages"
    ) == [
        (1, None, 2, 1),
        (2, 5, None, 2),
    ]


def test_explicit_sender_overrides_most_active_default(spark):
    messages_df = messages(
        spark, [make_header_line(name, "x") for name in ["bo", "Ann", "Bo", "bo", "Bo"]]
    )
    assert collect_sorted(sender_messages(messages_df), "seq", "message_no") == [
        (3, 1),
        (5, 2),
    ]
    assert collect_sorted(sender_messages(messages_df, "Ann"), "seq", "message_no") == [
        (2, 1)
    ]


def test_day_at_exactly_three_times_average_is_not_peak(spark):
    exports = [
        [make_header_line("A", "x", "3/1/24")] * 10
        + [make_header_line("A", "x", "3/4/24")] * n
        for n in (10, 11)
    ]
    activity_df = daily_activity(messages(spark, *exports))
    assert activity_df.count() == 8
    assert collect_sorted(activity_df.filter("is_peak"), "chat_id", "n_messages") == [
        (2, 11)
    ]
