"""Test dynamic itemset counting and collocation ranking against brute-force phrase counts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from palaver.llm import jobs
from palaver.llm.collocations import mine_collocations, rank_collocations
from palaver.llm.itemsets import frequent_phrases
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    random_text,
    create_test_df,
)

PHRASE_SCHEMA = "lang string, phrase string, n_words int, count bigint"


def corpus(spark, rows):
    return create_test_df(spark, rows, "lang string, text string")


def reference_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for clause in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", clause)
            counts[lang, ()] += len(words)
            for n in range(1, max_words + 1):
                counts.update(
                    (lang, tuple(words[i : i + n])) for i in range(len(words) - n + 1)
                )
    return counts


def reference_ranking(counts, min_count, top_k):
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    scored = []
    for (lang, words), count in candidates.items():
        phrase = " ".join(words)
        superphrase_counts = (
            other_count
            for (other_lang, other_words), other_count in candidates.items()
            if other_lang == lang
            and other_words != words
            and f" {phrase} " in f" {' '.join(other_words)} "
        )
        if all(100 * other_count < 50 * count for other_count in superphrase_counts):
            split_points = range(1, len(words))
            splits = [
                (k, counts[lang, words[:k]], counts[lang, words[k:]])
                for k in split_points
            ]
            score, *split = min(
                (10**6 * count * count // (split[1] * split[2]), *split)
                for split in splits
            )
            scored.append((lang, phrase, count, *split, counts[lang, ()], score))
    scored.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    return sorted(
        (lang, rank, *row[1:])
        for lang in {row[0] for row in scored}
        for rank, row in enumerate([row for row in scored if row[0] == lang][:top_k], 1)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    vocabulary = [
        "a",
        "A",
        "New York",
        "É",
        "é",
        "x y",
        "😂",
        "\x00",
        "￮",
        *random_text(0, 40).split(),
    ]
    separators = [*" " * 20, "  ", "\t", *".,;:!?\n\x0b\x0c\r"]
    weights = [1 / n for n in range(1, len(vocabulary) + 1)]

    def generate_text(n_words):
        return "".join(
            word + rng.choice(separators)
            for word in rng.choices(vocabulary, weights, k=n_words)
        )

    random_rows = [
        (lang, generate_text(rng.randint(0, 60)))
        for lang in ["en", "en", "", "und", None] * 30
    ]
    edge_case_rows = [("en", text) for text in EDGE_CASE_TEXTS] * 4
    return [
        *random_rows,
        *edge_case_rows,
        ("long", "so " * 200_000),
        *[("fixed", "one two three four five")] * 4,
    ]


@pytest.mark.parametrize(
    ("max_words", "n_shards", "max_slots"), [(3, 3, 1 << 20), (4, 2, 61)]
)
def test_counts_and_ranks_match_brute_force(
    spark, rows, max_words, n_shards, max_slots
):
    counts = reference_counts(rows, max_words)
    phrases_df = frequent_phrases(
        corpus(spark, rows), 4, max_words, n_shards, max_slots
    )
    expected = [
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in counts.items()
        if n >= 4
    ]
    assert sorted(row[:4] for row in phrases_df.collect()) == sorted(expected)
    assert sorted(rank_collocations(phrases_df, top=30).collect()) == reference_ranking(
        counts, 4, 30
    )


def test_phrase_counting_starts_once_both_subphrases_are_frequent(spark):
    # Rows are assigned round-robin, so each text gets its own shard.
    texts = ["a b c. a b c. x y", "x. a b c. a b c", "x y. p q"]
    actual = frequent_phrases(
        corpus(spark, [("en", text) for text in texts]).coalesce(1), 2
    ).collect()
    assert {
        row.phrase: (row.first_step, row["count"]) for row in actual if row.n_words > 1
    } == {
        "a b": (1, 4),
        "b c": (1, 4),
        "a b c": (2, 4),
        "x y": (3, 2),
    }


def test_scores_are_exact_beyond_64_bits(spark):
    large_count = 10**15
    counts = {
        "": 9 * large_count,
        "a": large_count,
        "b": large_count + 1,
        "a b": large_count,
        "c": large_count,
        "c c": large_count,
    }
    phrases_df = create_test_df(
        spark,
        [("en", phrase, len(phrase.split()), n) for phrase, n in counts.items()],
        PHRASE_SCHEMA,
    )
    ranked_df = rank_collocations(phrases_df).select("rank", "phrase", "score")
    assert sorted(ranked_df.collect()) == [(1, "c c", 1_000_000), (2, "a b", 999_999)]


def test_empty_corpus_returns_no_rows_and_invalid_min_count_raises(spark):
    for rows_without_words in ([], [(None, None), ("en", " .")]):
        assert (
            mine_collocations(corpus(spark, rows_without_words), n_shards=1).collect()
            == []
        )
    with pytest.raises(ValueError, match="positive"):
        frequent_phrases(corpus(spark, []), min_count=0)


def test_job_matches_reference_sql(spark, medium_dir):
    result_df = jobs.phrase_collocations(spark, medium_dir)
    assert_matches_reference_sql(result_df, "phrase_collocations", medium_dir)
