"""Tests for length bucketing (checked against exhaustive search) and batch packing."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from palaver.llm import jobs
from palaver.llm.packing import batch_by_length, optimal_bucket_lengths, pack_batches
from palaver.llm.tokens import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    create_test_df,
    reference_token_ids,
    unpack_sequences,
)


def lengths(spark, rows):
    return create_test_df(spark, rows, "doc_id bigint, n_tokens bigint")


def total_padded_length(histogram, boundaries):
    return sum(
        n * min(boundary for boundary in boundaries if boundary >= size)
        for size, n in histogram
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(counts, n_buckets):
    histogram = sorted(counts.items())
    sizes = sorted(counts)
    boundaries = optimal_bucket_lengths(*np.array(histogram).T, n_buckets)
    candidates = combinations(sizes[:-1], min(n_buckets, len(sizes)) - 1)
    assert len(boundaries) <= n_buckets
    assert total_padded_length(histogram, boundaries) == min(
        total_padded_length(histogram, [*splits, sizes[-1]]) for splits in candidates
    )


def test_batches_are_full_and_contain_each_token_once(spark, settings):
    rng = random.Random(0)
    rows = [
        (n, rng.choice([30, rng.randint(1, 100), rng.randint(1, 400)]))
        for n in range(900)
    ]
    assignments = batch_by_length(
        lengths(spark, rows), 4, max_length=100, token_budget=450
    ).collect()

    chunks = [
        (n, offset, min(100, size - offset))
        for n, size in rows
        for offset in range(0, size, 100)
    ]
    assert sorted(row[:3] for row in assignments) == chunks
    boundaries = optimal_bucket_lengths(
        *np.unique([size for *_, size in chunks], return_counts=True), 4
    )
    batches = defaultdict(list)
    for row in assignments:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == boundaries[boundaries >= row.n_tokens][0]
        )
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 450
        assert len(slots) == 450 // length or (batch_id + 1, length) not in batches

    settings("spark.sql.shuffle.partitions", 3)
    rerun_df = batch_by_length(
        lengths(spark, rows[::-1]), 4, max_length=100, token_budget=450
    )
    assert sorted(rerun_df.collect()) == sorted(assignments)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(1, 5), (1, 5), (1, 3), (2, None), (3, 0), (None, 7)]
    assert batch_by_length(lengths(spark, rows)).collect() == [(1, 0, 5, 0, 5, 0, 0)]
    assert batch_by_length(count_tokens(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="must fit"):
        batch_by_length(lengths(spark, rows), max_length=10, token_budget=9)


def test_token_counts_include_end_token_for_edge_case_texts(spark):
    counts_df = count_tokens(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id")])
    )
    assert sorted(counts_df.collect()) == list(
        enumerate(len(reference_token_ids(t)) + 1 for t in EDGE_CASE_TEXTS)
    )


def test_packed_tokens_match_batch_assignments(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(random_text(n, n) for n in range(60)),
                random_text(0, 20_000),
            ]
        )
    )
    docs_df = documents(
        spark, [*texts.items(), (30, texts[30]), (40, "shorter"), (None, "no id")]
    )
    packed = pack_batches(docs_df, 4, 50, 200, end_id=70_000).collect()
    assert unpack_sequences(packed, 70_000) == {
        n: reference_token_ids(text) for n, text in texts.items()
    }
    assignments = batch_by_length(count_tokens(docs_df), 4, 50, 200).collect()
    assert sorted(row[:-2] for row in packed) == sorted(assignments)
    assert pack_batches(documents(spark, [])).collect() == []


def test_job_preserves_all_tokens(spark, small_dir):
    rows = jobs.read_corpus_table(spark, small_dir, "documents").collect()
    packed = jobs.length_batches(spark, small_dir).collect()
    assert unpack_sequences(packed) == {
        row.doc_id: reference_token_ids(row.text) for row in rows
    }
