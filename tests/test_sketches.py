"""Tests that compare sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from palaver.operators import sketches
from palaver.plans.definitions import build_reference_query
from palaver.plans.sketches import jobs
from tests.builders import make_post, collect_sorted, make_table
from tests.compare import fetch_sql_rows


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_tolerance(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_vocabulary_is_within_tolerance(spark, data_dir):
    word_counts = defaultdict(Counter)
    for chat_id, scope, sender, word, n, *_ in fetch_sql_rows(
        data_dir, build_reference_query("scoped_word_counts")
    ):
        word_counts[chat_id, scope, sender][word] += n
        word_counts[None, "all", None][word] += n * (scope == "combined")
    actual = collect_sorted(jobs.approx_vocabulary(spark, data_dir))
    assert len(actual) == len(word_counts)
    for *key, n_words, n_distinct in actual:
        assert n_words == word_counts[tuple(key)].total()
        assert_within_tolerance(n_distinct, len(word_counts[tuple(key)]))


def test_approx_active_senders_are_within_tolerance(spark, data_dir):
    posts = fetch_sql_rows(
        data_dir,
        f"SELECT app, sent_at::DATE, sender_id FROM ({build_reference_query('posts')})",
    )
    actual = collect_sorted(jobs.approx_active_senders(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == Counter(row[:2] for row in posts)
    for app, day, _, *estimates in actual:
        post_ages = [
            ((day - post_day).days, sender)
            for post_app, post_day, sender in posts
            if post_app == app
        ]
        for window_days, estimate in zip((1, 7, 30), estimates):
            assert_within_tolerance(
                estimate,
                len({sender for age, sender in post_ages if 0 <= age < window_days}),
            )


def test_approx_reply_delay_quantiles_are_within_rank_error(spark, data_dir):
    delays = defaultdict(list)
    replies_sql = (
        f"FROM ({build_reference_query('posts')}) WHERE sender_id <> prev_sender_id"
    )
    for chat_id, seconds in fetch_sql_rows(
        data_dir, f"SELECT chat_id, seconds {replies_sql} ORDER BY 2"
    ):
        delays[chat_id].append(seconds)
        delays[None].append(seconds)
    actual = collect_sorted(jobs.approx_reply_delay_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        chat: len(chat_delays) for chat, chat_delays in delays.items()
    }
    for chat_id, n, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in delays[chat_id]
            assert bisect_right(delays[chat_id], value) >= (q - 0.01) * n - 1
            assert bisect_left(delays[chat_id], value) <= (q + 0.01) * n + 1


def assert_frequent_words(actual: list[tuple], texts: list[tuple]) -> None:
    counts_by_month = defaultdict(Counter)
    for sent_at, body in texts:
        words = (
            word for word in body.split(" ") if word not in ("", "<Media", "omitted>")
        )
        counts_by_month[sent_at.date().replace(day=1)].update(words)
    actual_keys = {row[:2] for row in actual}
    assert len(actual_keys) == len(actual)
    for month, counts in counts_by_month.items():
        total = counts.total()
        assert {
            (month, word) for word, n in counts.items() if n >= 0.002 * total
        } <= actual_keys
    for month, word, estimate, n_words in actual:
        assert n_words == counts_by_month[month].total()
        assert counts_by_month[month][word] >= 0.001 * n_words
        assert abs(estimate - counts_by_month[month][word]) <= 0.001 * n_words


def test_approx_frequent_words_are_within_error_bounds(spark, data_dir):
    texts_sql = "SELECT DISTINCT * FROM app_messages WHERE msg_type = 'text'"
    dated_texts_sql = f"SELECT sent_at, body FROM ({texts_sql}) WHERE sent_at IS NOT NULL AND body IS NOT NULL"
    actual = collect_sorted(jobs.approx_frequent_words(spark, data_dir))
    assert_frequent_words(actual, fetch_sql_rows(data_dir, dated_texts_sql))


def test_frequent_words_are_found_when_vocabulary_exceeds_sketch_capacity(spark):
    rows = [
        make_post(
            n, body=" ".join([f"often{n % 4}", *(f"rare{n}-{i}" for i in range(99))])
        )
        for n in range(1000)
    ]
    actual = collect_sorted(
        sketches.approx_frequent_words(make_table(spark, "app_messages", rows))
    )
    assert len(actual) == 4
    assert_frequent_words(actual, [(row[4], row[7]) for row in rows])
