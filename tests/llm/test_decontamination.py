"""Test seeded alignment against brute-force alignment of every document and benchmark item."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from palaver.llm import jobs
from palaver.llm.decontamination import (
    LeakRules,
    align,
    find_leaks,
    find_remaining_leaks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    random_text,
    create_test_df,
    words,
)


def smith_waterman(item, text):
    best_score, prev_row = 0, [0] * (len(text) + 1)
    for item_word in item:
        row = [0]
        for n, text_word in enumerate(text):
            diagonal_score = prev_row[n] + (2 if item_word == text_word else -1)
            row.append(max(0, diagonal_score, prev_row[n + 1] - 1, row[n] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def benchmark(spark, rows):
    return create_test_df(spark, rows, "item_id bigint, text string")


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=15), st.lists(st.integers(0, 3), max_size=25)
)
def test_alignment_score_matches_smith_waterman(item, text):
    assert align(np.array(item), np.array(text))[0] == smith_waterman(item, text)


@pytest.mark.parametrize("block_bytes", [1000, 1 << 20])
def test_edited_copies_match_brute_force(spark, block_bytes):
    items = [(n, random_text(("item", n), 15 + 6 * n)) for n in range(8)]
    texts = [
        f"{random_text(n, n)} {mutate_text(items[n % 8][1], n, 0.06 * (n % 5)).upper()}, {random_text(-n, 9)}"
        for n in range(80)
    ]
    texts += [
        random_text(("clean", n), 60) + items[n][1][:30] for n in range(8)
    ] + EDGE_CASE_TEXTS
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in items:
            raw_score = smith_waterman(words(item), words(text))
            length = len(words(item))
            if raw_score >= LeakRules().needed_points(length):
                expected[doc_id, item_id] = raw_score / (2 * length)
    docs, items = documents(spark, enumerate(texts)), benchmark(spark, items)
    actual = find_leaks(docs, items, block_bytes=block_bytes).collect()
    assert len(expected) > 70
    assert {(row.doc_id, row.item_id): row.score for row in actual} == expected


def test_detects_items_with_every_third_word_edited(spark, medium_dir):
    items_df = jobs.read_corpus_table(spark, medium_dir, "benchmark")
    edits = [lambda word: "other", lambda word: f"added {word}"]
    rows = []
    for item_id, text in items_df.select("item_id", "text").collect():
        for edit_index, edit in enumerate(edits):
            edited_words = [
                edit(word) if n % 3 == 2 else word for n, word in enumerate(words(text))
            ]
            rows.append((-2 * item_id - edit_index - 1, " ".join(edited_words)))
    corpus_df = jobs.read_corpus_table(spark, medium_dir, "documents")
    leaks_df = find_leaks(
        documents(spark, rows).unionByName(corpus_df, allowMissingColumns=True),
        items_df,
    )
    assert leaks_df.filter(
        "doc_id < 0 AND item_id = (-doc_id - 1) div 2"
    ).count() >= 0.95 * len(rows)


def test_remaining_leaks_include_only_known_leaks_with_residual_overlap(spark):
    item = random_text("item", 40)
    fragment = " ".join(item.split()[10:14])
    rows = [
        (1, f"{random_text(1, 50_000)} {fragment}"),
        (2, random_text(2, 50)),
        (3, None),
        (4, fragment),
    ] * 2
    leaks_df = create_test_df(
        spark, [(n, 7) for n in (1, 2, 3, 5, None)], "doc_id bigint, item_id bigint"
    )
    remaining_df = find_remaining_leaks(
        documents(spark, rows), benchmark(spark, [(7, item), (7, None)]), leaks_df
    )
    assert remaining_df.collect() == [(1, 7, 0.1)]


def test_detects_high_frequency_item_in_every_document(spark):
    item = random_text("item", 30)
    rows = [
        (n, f"{random_text(n, 5)} {mutate_text(item, 0, 0.1)}") for n in range(3000)
    ]
    assert (
        find_leaks(documents(spark, rows), benchmark(spark, [(1, item)])).count()
        == 3000
    )


def test_match_positions_ties_short_items_and_edge_case_rows(spark):
    item = random_text("item", 20)
    short_item = random_text("short", 5)
    long_item = random_text("essay", 500)
    items = [
        (1, item),
        (1, item),
        (2, short_item),
        (3, "yes no"),
        (4, None),
        (None, item),
        (5, long_item),
    ]
    rows = [
        (1, f"{random_text(1, 100_000)} {item}"),
        (2, f"one two {item} {random_text(2, 50)} {item}"),
        (2, f"one two {item} {random_text(2, 50)} {item}"),
        (3, f"yes no {short_item}"),
        (4, short_item.rsplit(" ", 1)[0]),
        (5, " ".join(long_item.split()[100:150])),
        (None, item),
    ]
    assert sorted(
        find_leaks(documents(spark, rows), benchmark(spark, items)).collect()
    ) == [
        (1, 1, 1.0, 100_000, 100_020),
        (2, 1, 1.0, 2, 22),
        (3, 2, 1.0, 2, 7),
        (5, 5, 0.1, 0, 50),
    ]


def test_empty_documents_or_benchmark_returns_no_rows(spark):
    rows = [(1, random_text(1, 20))]
    assert find_leaks(documents(spark, []), benchmark(spark, rows)).collect() == []
    assert find_leaks(documents(spark, rows), benchmark(spark, [])).collect() == []


def test_job_finds_all_verbatim_leaks_and_matches_reference_scores(spark, medium_dir):
    tables = (
        jobs.read_corpus_table(spark, medium_dir, name)
        for name in ("documents", "benchmark")
    )
    docs, items = ({row[0]: words(row.text) for row in df.collect()} for df in tables)
    normalized_texts = {
        doc_id: " ".join(doc_words) for doc_id, doc_words in docs.items()
    }
    verbatim_pairs = {
        (d, i)
        for i, item in items.items()
        for d in docs
        if " ".join(item) in normalized_texts[d]
    }
    scores = {
        row[:2]: row.score for row in jobs.benchmark_leaks(spark, medium_dir).collect()
    }
    assert verbatim_pairs and verbatim_pairs <= set(scores)
    for (doc_id, item_id), score in scores.items():
        assert score == smith_waterman(items[item_id], docs[doc_id]) / (
            2 * len(items[item_id])
        )
