"""Test segment bounds and hard negative mining against brute-force scoring of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from palaver.llm import jobs
from palaver.llm.arrays import to_binary_array, sizes_to_offsets
from palaver.llm.hard_negatives import MiningOptions, mine_hard_negatives
from palaver.llm.segments import (
    VectorBlock,
    exact_inner_products,
    filter_candidate_pairs,
    compute_segment_stats,
    summary_column,
)
from tests.llm.corpus import assert_matches_reference_sql, create_test_df

COMPONENT_STRATEGY = st.one_of(st.integers(-3, 3), st.integers(-(1 << 28), 1 << 28))
VECTOR_STRATEGY = st.one_of(
    st.lists(COMPONENT_STRATEGY, max_size=20),
    COMPONENT_STRATEGY.map(lambda value: [value] * 16),
)


def embeddings(spark, rows):
    return create_test_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )


def block(vectors, segment_lengths=(16, 4)):
    sizes = np.array([len(vector) for vector in vectors])
    values = np.array([value for vector in vectors for value in vector], np.int32)
    summaries = {
        summary_column(length): compute_segment_stats(values, sizes, length)
        for length in segment_lengths
    }
    batch = pa.record_batch(
        {"vector": to_binary_array(values, sizes_to_offsets(sizes)), **summaries}
    )
    return VectorBlock(batch, segment_lengths)


def dot(a, b):
    return sum(x * y for x, y in zip(a, b))


def reference_hard_negatives(rows, anchor_ids, options):
    quantized = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    }
    results = []
    for anchor_id in anchor_ids:
        anchor, anchor_label = quantized[anchor_id]
        scores = sorted(
            (-dot(anchor, vector), vec_id, label)
            for vec_id, (vector, label) in quantized.items()
            if vec_id != anchor_id
        )
        positives = [
            (vec_id, -score) for score, vec_id, label in scores if label == anchor_label
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, label in scores if label != anchor_label
        ]
        for positive_id, positive_score in positives[: options.n_positives]:
            low, high = (
                options.low_percent * positive_score,
                options.high_percent * positive_score,
            )
            candidates = [
                (vec_id, score)
                for vec_id, score in negatives
                if low <= 100 * score <= high
            ]
            for rank, (vec_id, score) in enumerate(
                candidates[: options.n_negatives], 1
            ):
                results.append(
                    (anchor_id, positive_id, rank, vec_id, positive_score, score)
                )
    return sorted(results)


@settings(deadline=None)
@given(VECTOR_STRATEGY, VECTOR_STRATEGY, st.sampled_from([1, 40]))
def test_bounds_never_exclude_exact_inner_product(a, b, n_copies):
    pair_mask = np.arange(n_copies)[None] == 0
    product = np.array([dot(a, b)])
    anchors = block([a])
    candidates = block([b] * n_copies)
    assert np.array_equal(
        filter_candidate_pairs(anchors, candidates, pair_mask, product, product),
        pair_mask,
    )
    assert exact_inner_products(anchors, candidates, pair_mask).tolist() == [dot(a, b)]


def test_finer_segments_prune_more_pairs():
    vectors = np.random.default_rng(0).integers(-9, 10, (500, 64)).cumsum(axis=1)
    scores = np.sort(vectors[:20] @ vectors.T)
    filter_args = np.ones(scores.shape, bool), scores[:, -20], scores[:, -10]
    pass_rates = [
        filter_candidate_pairs(
            block(vectors[:20], lengths), block(vectors, lengths), *filter_args
        ).mean()
        for lengths in [(64,), (64, 16), (64, 16, 4)]
    ]
    assert pass_rates[0] > pass_rates[1] > pass_rates[2] and pass_rates[2] < 0.05


@pytest.mark.parametrize(
    "rules", [MiningOptions(), MiningOptions(2, 3, 0, 100, 256, (8, 3), 500)]
)
def test_mining_matches_brute_force_with_ties_and_duplicate_vectors(spark, rules):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (5000, 20)).cumsum(axis=1) / 100
    vectors[::3] = vectors[1]
    labels = rng.choice([0, 0, 0, 1, 2, 3], len(vectors)).tolist()
    rows = list(zip(range(-1000, 4000), vectors.tolist(), labels))
    is_anchor = F.expr("vec_id % 200 = 0")
    actual = mine_hard_negatives(embeddings(spark, rows), is_anchor, rules).collect()
    assert len(actual) > 100
    assert sorted(actual) == reference_hard_negatives(
        rows, range(-1000, 4000, 200), rules
    )


def test_edge_case_rows_empty_input_and_invalid_options(spark):
    rng = np.random.default_rng(2)
    rows = [(n, rng.normal(size=n % 7).tolist(), n % 3) for n in range(300)]
    rows += [(300, [0.0, 0.0], 0), (301, [1.0], 9)]
    rows += [(302 + n, [4e6 - n * 1e6 + 1 / 256, 1.0], n // 2) for n in range(3)]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 1.0], [1e300]]
    invalid_rows = [
        *((400 + n, vector, 0) for n, vector in enumerate(invalid_vectors)),
        (None, [1.0], 0),
        (410, [1.0], None),
    ]
    result_df = mine_hard_negatives(
        embeddings(spark, rows + invalid_rows + rows[:50]), F.lit(True)
    )
    assert sorted(result_df.collect()) == reference_hard_negatives(
        rows, range(305), MiningOptions()
    )
    assert mine_hard_negatives(embeddings(spark, []), F.lit(True)).collect() == []
    assert (
        mine_hard_negatives(embeddings(spark, rows[:9]), F.expr("1 = NULL")).collect()
        == []
    )
    with pytest.raises(ValueError, match="percentages"):
        MiningOptions(low_percent=95)


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_reference_sql(
        jobs.hard_negatives(spark, medium_dir), "hard_negatives", medium_dir
    )
