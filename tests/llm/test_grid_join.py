"""Test the epsilon grid order join against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from palaver.llm import jobs
from palaver.llm.grid_join import (
    find_candidate_block_pairs,
    assign_tiles,
    near_duplicate_vectors,
)
from palaver.llm.links import merge_tallies, tally_links
from tests.llm.corpus import reference_components, create_test_df


def vectors(spark, rows, element_type="float"):
    return create_test_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>, label int"
    )


def brute_force_components(rows, min_cosine=0.93):
    ids, matrix, labels = map(np.array, zip(*rows))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    a, b = np.nonzero(
        np.triu(
            (unit_vectors @ unit_vectors.T >= min_cosine) & (labels[:, None] == labels),
            1,
        )
    )
    return reference_components(ids.tolist(), zip(ids[a].tolist(), ids[b].tolist()))


def collect_components(result_df):
    rows = result_df.collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    assert len({row.vec_id for row in rows}) == len(rows)
    return {row.vec_id: (row.n_links, row.component_id) for row in rows}


@pytest.mark.parametrize(
    ("width", "cosine", "block_rows"), [(3, 0.998, 25), (24, 0.93, 600)]
)
def test_dense_clusters_chains_and_duplicates_match_brute_force(
    spark, settings, width, cosine, block_rows
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", width > 3)
    rng = np.random.default_rng(width)
    points = rng.normal(size=(1800, width))
    points[:500] = points[0] + 0.25 * rng.normal(size=(500, width))
    points[500:800] = points[1]
    points[800:1000] = 3 * points[1000:1200] + rng.normal(size=(200, width))
    labels = rng.choice(3, len(points), p=[0.8, 0.19, 0.01]).tolist()
    ids = (rng.permutation(len(points)) - 900).tolist()
    rows = list(zip(ids, points.astype(np.float32).tolist(), labels))
    result_df = near_duplicate_vectors(
        vectors(spark, rows), cosine, block_bytes=8 * width * block_rows
    )
    assert collect_components(result_df) == brute_force_components(rows, cosine)


def test_tight_cluster_with_duplicates_and_outliers_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    noise_scale = np.where(np.arange(1500) % 50, 0.01, 0.4)[:, None]
    points = rng.normal(size=16) + noise_scale * rng.normal(size=(1500, 16))
    points[1400:] = points[rng.choice(40, 100)]
    rows = [(n * 7919 % 1511, point, 1) for n, point in enumerate(points.tolist())]
    result_df = near_duplicate_vectors(
        vectors(spark, rows, "double"), block_bytes=8 * 16 * 300
    )
    assert collect_components(result_df) == brute_force_components(rows)


@pytest.mark.parametrize("max_waiting", [1, 50, 10_000])
def test_merge_tallies_emits_each_linked_node_once(max_waiting):
    rng = np.random.default_rng(1)
    nodes = rng.permutation(300) - 100
    copies = np.ones(300, np.int64)
    a, b = np.nonzero(np.triu(rng.random((300, 300)) < 0.005, 1))
    tallies = (tally_links(nodes, copies, a[n::20], b[n::20]) for n in range(20))
    (merged,) = merge_tallies(tallies, max_waiting)
    expected = reference_components(
        nodes.tolist(), zip(nodes[a].tolist(), nodes[b].tolist())
    )
    assert merged.T.tolist() == sorted(
        [node, *stats] for node, stats in expected.items() if stats[0]
    )


def test_distant_block_pairs_are_pruned(spark):
    bounding_boxes = [
        (n, n // 70, 2, [float(n), 0.0], [n + 0.9, 1.0]) for n in range(100)
    ]
    schema = "block bigint, label int, width int, low array<double>, high array<double>"
    pairs = find_candidate_block_pairs(
        spark.createDataFrame(bounding_boxes, schema), epsilon=0.5
    ).collect()
    adjacent_pairs = [(n, n + 1) for n in range(99) if n != 69]
    assert sorted(pairs) == sorted([(n, n) for n in range(100)] + adjacent_pairs)


@pytest.mark.parametrize(
    ("min_tiles", "most_trips"), [(1, 4), (100, 16), (10_000, 128)]
)
def test_tiles_cover_each_pair_once_with_bounded_block_replication(
    spark, min_tiles, most_trips
):
    pairs = [(a, b) for a in range(128) for b in range(a, 128)]
    rows = assign_tiles(
        spark.createDataFrame(pairs, "a bigint, b bigint"), min_tiles
    ).collect()
    assert (
        sorted((row.block, partner) for row in rows for partner in row.partners)
        == pairs
    )
    assignments = {(row.low, row.high, row.block) for row in rows}
    assert all(
        (row.low, row.high, partner) in assignments
        for row in rows
        for partner in row.partners
    )
    assert max(Counter(row.block for row in rows).values()) == most_trips
    assert max(Counter((row.low, row.high) for row in rows).values()) <= 64


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    invalid_vectors += [[None, None], [-1.0, float("-inf")]]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    singletons = {vec_id: (0, vec_id) for vec_id, *_ in rows}
    rows += [
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (30, [5.0, 1.0], 2),
        (None, [1.0, 1.0], 1),
    ]
    rows += [(31, [1e300, 1e300], 1), (32, [1e-300, 1e-300], 1)]
    actual = collect_components(near_duplicate_vectors(vectors(spark, rows, "double")))
    assert actual == {**singletons, 30: (2, 30), 31: (2, 30), 32: (2, 30)}


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(vectors(spark, [])).collect() == []


def test_job_matches_brute_force(spark, medium_dir):
    rows = jobs.read_corpus_table(spark, medium_dir, "embeddings").collect()
    assert collect_components(
        jobs.embedding_duplicates(spark, medium_dir)
    ) == brute_force_components(rows)
