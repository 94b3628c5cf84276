"""Test the eleven statistics against hand-computed values on synthetic chats."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest

from palaver.operators.spans import longest_silence, longest_streak
from palaver.operators.statistics import chat_stats, top_items
from palaver.operators.words import message_tokens
from palaver.options import SMILEYS, Limit, StatOptions
from tests.builders import (
    TRIP_EXPORT,
    messages,
    collect_sorted,
    make_header_line,
    make_word_list,
)


def group_by_scope_and_stat(stats_df) -> dict:
    grouped = defaultdict(list)
    for row in stats_df.orderBy("rank").collect():
        is_span = row.stat in ("streak", "silence")
        grouped[row.sender, row.stat].append(
            (row.n, row.from_day, row.to_day) if is_span else (row.item, row.n)
        )
    return grouped


def with_unit_counts(*items: str) -> list[tuple]:
    return [(item, 1) for item in items]


@pytest.fixture(scope="module")
def trip(spark):
    lexicon = make_word_list(spark, "darn", "heck", "darn")
    return group_by_scope_and_stat(
        chat_stats(messages(spark, TRIP_EXPORT.splitlines()), lexicon)
    )


@pytest.mark.parametrize(
    ("stat", "expected"),
    {
        "sender": [("Ann", 4), ("Bo-Li", 4), ("Notification", 1)],
        "media": [(None, 2)],
        "date": [
            ("2/27/16", 3),
            *with_unit_counts("2/28/16", "2/29/16", "3/1/16", "3/12/16"),
        ],
        "time": [("9:05 AM", 4), ("7:00 AM", 2), ("8:15 PM", 2), ("9:00 AM", 1)],
        "text": [
            ("hello there", 2),
            *with_unit_counts(
                'Ann created group "Trip"', "darn  Darn darn!", "hello 😊"
            ),
            ("plan: train, 10:30 - okay?\nbring snacks", 1),
        ],
        "word": [("hello", 3), ("there", 2), *with_unit_counts('"Trip"', "-", "10:30")],
        "long_word": [
            *[
                ("hello", 3),
                ("there", 2),
                *with_unit_counts('"Trip"', "10:30", "created", "darn!", "group"),
            ],
            *with_unit_counts("okay?\nbring", "plan:", "snacks"),
        ],
        "flagged_word": [("darn", 1)],
        "smiley": [("😂", 2), ("😊", 1)],
        "streak": [(4, date(2016, 2, 27), date(2016, 3, 1))],
        "silence": [(5, date(2016, 3, 1), date(2016, 3, 6))],
    }.items(),
)
def test_chat_level_stats(spark, trip, stat, expected):
    assert trip[None, stat] == expected
    messages_df = messages(spark, TRIP_EXPORT.splitlines())
    single_stat = group_by_scope_and_stat(
        chat_stats(messages_df, make_word_list(spark, "darn"), stats=[stat])
    )
    assert single_stat == {
        key: rows for key, rows in trip.items() if key[1] == stat and rows
    }


def test_sender_level_stats(trip):
    assert trip["Ann", "sender"] == [("Ann", 4)]
    assert trip["Ann", "streak"] == [(3, date(2016, 2, 27), date(2016, 2, 29))]
    assert trip["Ann", "silence"] == [(12, date(2016, 2, 29), date(2016, 3, 12))]
    assert trip["Bo-Li", "media"] == [(None, 1)]
    assert trip["Bo-Li", "streak"] == [(2, date(2016, 3, 6), date(2016, 3, 7))]
    assert trip["Ann", "flagged_word"] == []


def test_notifications_have_counts_but_no_spans(trip):
    assert trip["Notification", "media"] == [(None, 0)]
    assert trip["Notification", "streak"] == trip["Notification", "silence"] == []


def test_rankings_are_truncated_to_their_limits(spark):
    words = [f"word{n}" for n in range(12)]
    lines = [make_header_line(f"S{n}", "hi") for n in range(55)]
    lines += [
        make_header_line("Ann", f"{words[n]} {SMILEYS[n]}", f"3/{n}/24", f"9:{n}")
        for n in range(12)
    ]
    actual = group_by_scope_and_stat(
        chat_stats(messages(spark, lines), make_word_list(spark, *words))
    )
    stats = [
        "sender",
        "date",
        "time",
        "text",
        "word",
        "long_word",
        "flagged_word",
        "smiley",
    ]
    assert [len(actual[None, stat]) for stat in stats] == [50, 5, 5, 5, 5, 10, 10, 10]
    assert [len(actual["Ann", stat]) for stat in stats] == [1, 3, 3, 3, 3, 4, 5, 5]
    assert all(actual[f"S{n}", "sender"] == [(f"S{n}", 1)] for n in range(55))


def test_chat_top_word_can_differ_from_all_sender_top_words(spark):
    lines = [
        make_header_line(name, f"{name}1 {name}2 {name}3 " * 2 + "shared")
        for name in "ABC"
    ]
    top_words_df = top_items(messages(spark, lines), "word").filter("rank = 1")
    assert collect_sorted(top_words_df, "sender", "item", "n")[:2] == [
        (None, "shared", 3),
        ("A", "A1", 2),
    ]


def test_custom_options_override_defaults(spark):
    options = StatOptions(
        limits={"word": Limit(chat=1, sender=0)},
        media_marker="[photo]",
        dropped_tokens=("[photo]", "uh"),
        long_word_length=2,
        smileys="👍",
        token_separator=r"\s",
    )
    lines = [
        make_header_line("A", "[photo]"),
        make_header_line("A", "uh uh uh yes"),
        "yes 👍 😂",
    ]
    actual = group_by_scope_and_stat(
        chat_stats(messages(spark, lines), options=options)
    )
    assert actual[None, "media"] == [(None, 1)]
    assert actual[None, "word"] == actual[None, "long_word"] == [("yes", 2)]
    assert actual["A", "word"] == []
    assert actual[None, "smiley"] == [("👍", 1)]


def test_unknown_stat_names_raise_value_error(spark):
    with pytest.raises(ValueError, match="choose statistics"):
        chat_stats(messages(spark, []), stats=["words"])
    with pytest.raises(ValueError, match="no ranking"):
        StatOptions(limits={"words": Limit(1, 1)})


def test_message_tokens_annotates_long_words_smileys_and_flagged_words(spark):
    text = "darn Darn darn! omitted>  😊😂 😂😂😂 ok😂 👍 😂"
    tokens_df = message_tokens(
        messages(spark, [make_header_line("A", text), ""]),
        make_word_list(spark, "darn"),
    )
    assert collect_sorted(
        tokens_df, "pos", "token", "is_long", "smiley", "is_flagged"
    ) == [
        (0, "darn", False, None, True),
        (1, "Darn", False, None, False),
        (2, "darn!", True, None, False),
        (5, "😊😂", False, "😂", False),
        (6, "😂😂😂", True, "😂", False),
        (7, "ok😂", False, None, False),
        (8, "👍", False, None, False),
        (9, "😂\n", False, None, False),
    ]


def test_spans_use_sorted_valid_dates_and_break_ties_by_earliest(spark):
    cases = {
        "1/1": ((1, 1, 1), (1, None, None)),
        "1/1 1/1 1/2": ((2, 1, 2), (1, None, None)),
        "1/1 1/3 1/5": ((1, 1, 1), (2, 1, 3)),
        "1/1 1/2 1/5 1/6": ((2, 1, 2), (3, 2, 5)),
        "1/1 1/2 1/1 1/2": ((2, 1, 2), (1, None, None)),
        "1/9 13/1 1/1": ((1, 1, 1), (8, 1, 9)),
    }
    exports = [
        [make_header_line("A", "x", f"{day}/16") for day in days.split()]
        for days in [*cases, "13/1"]
    ]
    messages_df = messages(spark, *exports)
    for span_fn, expected in zip(
        (longest_streak, longest_silence), zip(*cases.values())
    ):
        combined_df = span_fn(messages_df).filter("scope = 'combined'")
        actual = collect_sorted(
            combined_df.selectExpr("chat_id", "days", "day(from_day)", "day(to_day)")
        )
        assert [row[1:] for row in actual] == list(expected)
