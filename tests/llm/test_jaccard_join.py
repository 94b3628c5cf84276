"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from palaver.llm import jobs
from palaver.llm.crowds import (
    find_large_cluster_links,
    in_blocks,
    assign_tiles,
    mark_cores,
)
from palaver.llm.jaccard_join import jaccard_join, split_clusters
from palaver.llm.links import with_links
from palaver.llm.lsh_forest import LshForestOptions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    reference_components,
    random_text,
    words,
)


def shingles(text):
    tokens = words(text)
    if len(tokens) < 5:
        return {tuple(tokens) or (text or "").lower()}
    return {tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)}


def brute_force_components(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y))
        and 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    return reference_components(shingle_sets, edges)


def collect_components(result_df):
    rows = result_df.collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: (row.n_links, row.class_id) for row in rows}


def create_dense_group_df(spark, rows):
    columns = (
        "0L AS cluster",
        "doc_id AS node",
        "1L AS copies",
        "text",
        "1L AS n_blocks",
    )
    return documents(spark, rows).selectExpr(*columns)


def compute_dense_group_components(texts_df, block_bytes):
    result_df = with_links(
        texts_df.select("node", "copies"),
        find_large_cluster_links(texts_df, LshForestOptions(), block_bytes),
    )
    return {row.node: (row.n_links, row.root) for row in result_df.collect()}


@pytest.mark.parametrize("block_bytes", [20_000, 60_000])
def test_large_clusters_boilerplate_and_edge_cases_match_brute_force(
    spark, settings, block_bytes
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    base = random_text("base", 200)
    footer = random_text("footer", 60)
    long_text = random_text("long", 60_000)
    texts = [mutate_text(base, n, 0.015) for n in range(150)] + [base] * 120
    texts += [f"{random_text(n, n % 40)} {footer}" for n in range(120)]
    texts += [
        long_text,
        mutate_text(long_text, 0, 0.005),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Hi, you",
        "hi you!",
    ]
    rows = [((n * 7919) % 1009 - 500, text) for n, text in enumerate(texts)]
    result_df = jaccard_join(documents(spark, rows), block_bytes=block_bytes)
    assert collect_components(result_df) == brute_force_components(rows)


def test_texts_sharing_only_boilerplate_are_not_compared(spark):
    footer = random_text("footer", 100)
    texts = [f"{random_text(n, 40)} {footer}" for n in range(300)]
    docs_df = documents(spark, enumerate([*texts, f"{texts[7]} more"]))
    clusters_df = split_clusters(
        docs_df.selectExpr("doc_id AS node", "text"), LshForestOptions()
    )
    assert sorted(clusters_df.select("node", "cluster").collect()) == [(7, 7), (300, 7)]


def test_link_counts_are_exact_for_cluster_with_only_core_members(spark):
    # Comparing all 200 million pairs would take two million tiles at this block size.
    text_expr = f"concat('{random_text('form', 60)} ', id % 20000) AS text"
    docs_df = spark.range(0, 21_000, 1, 4).selectExpr("id AS doc_id", text_expr)
    counts_df = (
        jaccard_join(docs_df, block_bytes=20_000).groupBy("class_id", "n_links").count()
    )
    assert counts_df.collect() == [(0, 20_999, 21_000)]


def test_core_excludes_texts_that_could_fall_below_pairwise_threshold(spark):
    tokens = random_text("base", 124).split()
    # With 120 base shingles, a text can lose 12 or gain 15 and stay in the core.
    texts = [tokens] * 9 + [
        tokens[12:],
        tokens[:-12],
        tokens + random_text(1, 15).split(),
    ]
    texts += [
        tokens[13:],
        tokens + random_text(2, 16).split(),
        random_text(3, 124).split(),
        [],
    ]
    rows = [(n, " ".join(text)) for n, text in enumerate(texts)]
    marked_df = mark_cores(create_dense_group_df(spark, rows), LshForestOptions())
    assert sorted(row.node for row in marked_df.collect() if row.in_core) == list(
        range(12)
    )
    assert set(brute_force_components(rows[:12]).values()) == {(11, 0)}


def test_loose_cluster_finds_all_links_at_any_distance_from_consensus(spark):
    base = random_text("base", 104)
    texts = [mutate_text(base, n, 0.002 * (n % 25)) for n in range(200)]
    # These texts are far from the consensus but similar to each other.
    texts += [
        mutate_text(mutate_text(base, 900 + n % 3, 0.2), n, 0.01) for n in range(30)
    ]
    # Many pairs of these texts are exactly at the similarity threshold.
    texts += [" ".join(base.split()[:n]) for n in range(5, 104)]
    texts += [f"{base} {random_text(n, n)}" for n in range(1, 40)] + [
        "",
        "hi",
        random_text("other", 900),
    ]
    rows = list(enumerate(texts))
    assert compute_dense_group_components(
        create_dense_group_df(spark, rows), block_bytes=4000
    ) == brute_force_components(rows)


def test_chain_without_consensus_links_across_chunks_of_a_block(spark):
    tokens = [f"w{n}" for n in range(2600)]
    # Each text has 18 shingles, so Jaccard similarity is 16/20 at offset 2 and 15/21 at offset 3.
    rows = [(n, " ".join(tokens[n : n + 22])) for n in range(2500)]
    expected = {n: (min(n, 2) + min(2499 - n, 2), 0) for n in range(2500)}
    assert (
        compute_dense_group_components(
            create_dense_group_df(spark, rows), block_bytes=2 << 20
        )
        == expected
    )


def unpruned_tile_fraction(spark, texts):
    blocks_df = in_blocks(
        mark_cores(create_dense_group_df(spark, enumerate(texts)), LshForestOptions()),
        0.8,
        10_000,
    )
    n_blocks = blocks_df.select("block").distinct().count()
    assert n_blocks >= 30
    return assign_tiles(blocks_df).select("low", "high").distinct().count() / (
        n_blocks**2 / 2
    )


def test_prunes_most_tiles_when_edits_are_unique_per_text(spark):
    base = random_text("base", 300).split()
    rng = random.Random(0)
    texts = [
        " ".join(f"own{n}" if rng.random() < 0.035 else word for word in base)
        for n in range(600)
    ]
    assert unpruned_tile_fraction(spark, texts) < 1 / 4


def test_prunes_some_tiles_when_edits_repeat_across_texts(spark):
    base = random_text("base", 300)
    assert (
        unpruned_tile_fraction(spark, [mutate_text(base, n, 0.035) for n in range(600)])
        < 3 / 4
    )


def test_links_pairs_at_threshold_but_not_just_below(spark):
    rows = []
    for n in range(150):
        tokens = random_text(n, 104).split()
        # The first text has 100 shingles, and the second shares 80 or 79 of them.
        rows += [(2 * n, " ".join(tokens)), (2 * n + 1, " ".join(tokens[: 84 - n % 2]))]
    actual = collect_components(jaccard_join(documents(spark, rows)))
    assert [actual[2 * n + 1][0] for n in range(150)] == [1, 0] * 75


def test_deduplicates_ids_and_drops_null_ids(spark):
    first = "a " + random_text(1, 30)
    second = "b " + random_text(2, 30)
    rows = [(1, first), (1, first), (2, second), (2, first), (3, second), (None, first)]
    assert collect_components(jaccard_join(documents(spark, rows))) == {
        1: (1, 1),
        2: (1, 1),
        3: (0, 3),
    }


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_lsh_prefix_depths_adapt_to_corpus_and_target_recall():
    options = LshForestOptions()
    assert set(options.depths({})) == {5, 6}
    assert set(options.depths({0.98: 1e6})) == {8}
    assert (
        sum(options.depths({})) < sum(options.depths({0.85: 1e6})) < 8 * options.trees
    )
    assert sum(LshForestOptions(target_recall=0.999).depths({})) > sum(
        options.depths({})
    )
    with pytest.raises(ValueError, match="too few trees"):
        LshForestOptions(trees=2).depths({})


def test_job_matches_brute_force(spark, medium_dir):
    rows = (
        jobs.read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_components(
        jobs.near_duplicate_documents(spark, medium_dir)
    ) == brute_force_components(rows)
