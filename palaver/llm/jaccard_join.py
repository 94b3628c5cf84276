"""Self-join a corpus on the Jaccard similarity of word shingles.

An LSH forest groups potentially similar documents into candidate clusters. Within a cluster, exact
duplicates are collapsed and the remaining texts are verified exactly. A large cluster is split into
blocks, and each pair of blocks (a tile) is computed as a matrix product in its own task.

Shared boilerplate can chain many dissimilar texts into one cluster, and the number of tiles grows
quadratically with cluster size. Very large clusters are therefore first split by a prefix filter,
which preserves every link. Clusters that remain large consist mostly of near-duplicates, which are
compared only by their differences from the cluster's consensus; see ``crowds``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.llm.crowds import find_large_cluster_links
from palaver.llm.links import LINK_TALLY_SCHEMA, components, tally_links, with_links
from palaver.llm.lsh_forest import LshForestOptions, candidate_clusters
from palaver.llm.overlaps import count_overlaps, build_shingle_index, find_similar_pairs
from palaver.llm.tasks import (
    Batches,
    Results,
    split_batches_by_bytes,
    concat_batches,
    select_texts_with_id,
    map_batches,
    map_groups,
    columns_to_numpy,
    staged,
)
from palaver.operators.groups import look_up, salt, with_group_totals
from palaver.workspace import materialize, materialize_with_metrics

# Minimum bytes charged per text, so that blocks are bounded in row count as well as in size.
_MIN_ROW_WEIGHT = 2048
# Above this many blocks, shuffling a cluster's shingles to split it is cheaper than verifying its tiles.
_SPLIT_THRESHOLD_BLOCKS = 8
_TEXT_COLUMNS = ["cluster", "node", "copies", "text"]


@staged
def jaccard_join(
    documents: DataFrame,
    forest: LshForestOptions = LshForestOptions(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Link documents whose Jaccard similarity reaches the threshold, and find connected components.

    Case, punctuation and whitespace are ignored. A text shorter than a shingle only matches texts
    with the same words, and a text without words only matches identical texts. Null text is treated
    as empty. Rows with a null id are dropped, and duplicate ids keep their first text in byte
    order. Long texts are not truncated. Other columns are ignored, and empty input yields no rows.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        forest: the similarity threshold, shingle length and target recall.
        block_bytes: approximate number of text bytes per verification block.

    Returns:
        One row per document: ``doc_id``; ``class_id``, the smallest id in its connected component;
        ``n_links``, the number of other documents directly linked to it; and ``kept``, true for the
        document with the smallest id in each component.
    """
    texts = select_texts_with_id(documents)
    candidates_df = materialize(
        texts.join(candidate_clusters(texts, forest), "doc_id")
        .groupBy("doc_id", "cluster")
        .agg(F.min("text").alias("text"))
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
    )
    distinct_texts_df = materialize(
        candidates_df.groupBy("cluster", "digest").agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.min("text").alias("text"),
        )
    )
    tallies_df = materialize(_find_links(distinct_texts_df, forest, block_bytes))
    doc_nodes_df = candidates_df.select("doc_id", "digest").join(
        distinct_texts_df, "digest"
    )
    linked_df = with_links(doc_nodes_df.select("doc_id", "node", "copies"), tallies_df)
    return (
        texts.select("doc_id")
        .distinct()
        .join(linked_df, "doc_id", "left")
        .selectExpr(
            "doc_id", "nvl(root, doc_id) AS class_id", "nvl(n_links, 0) AS n_links"
        )
        .selectExpr("*", "doc_id = class_id AS kept")
    )


@staged
def split_clusters(texts: DataFrame, forest: LshForestOptions) -> DataFrame:
    """Recluster each ``node`` by the rarest shingles of its ``text``, dropping singletons.

    This is a prefix filter: under any global ordering, two sets that reach the threshold share a
    shingle within their first ``1 - threshold`` fraction (Chaudhuri, Ganti and Kaushik, 2006).
    Ordering by ascending frequency puts boilerplate last.
    """

    def extract_shingles(batches: Batches) -> Results:
        for chunk in split_batches_by_bytes(batches):
            shingles, text_idx = build_shingle_index(
                chunk["text"], forest.shingle_words
            )
            yield chunk["node"].take(text_idx), shingles.view(np.int64), np.bincount(
                text_idx
            )[text_idx]

    schema = "node bigint, shingle bigint, size bigint"
    shingles_df = map_batches(texts.select("node", "text"), extract_shingles, schema)
    rank_expr = "row_number() OVER (PARTITION BY node ORDER BY count, shingle) AS rank"
    ranked_df = look_up(
        shingles_df, shingles_df.groupBy("shingle").count(), "shingle"
    ).selectExpr("*", rank_expr)
    in_prefix = f"rank <= size - floor(size * {forest.threshold!r}D) + 1"
    prefixes_df = materialize(
        ranked_df.filter(f"count > 1 AND {in_prefix}").select("node", "shingle")
    )
    star_edges_df = with_group_totals(
        prefixes_df, ["shingle"], salt(prefixes_df, "node"), b=(F.min, "node")
    )
    clusters_df = components(
        star_edges_df.selectExpr("node AS a", "b").filter("a != b")
    )
    return texts.drop("cluster").join(clusters_df.toDF("node", "cluster"), "node")


def _find_links(
    texts: DataFrame, forest: LshForestOptions, block_bytes: int
) -> DataFrame:
    """Find the links among each cluster's distinct texts, as ``LINK_TALLY_SCHEMA`` rows."""

    def split_by_cluster_size(df: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """Return the rows in small clusters, the rows in large clusters, and the latter's count."""
        is_large = F.col("n_blocks") > _SPLIT_THRESHOLD_BLOCKS
        sized_df, metrics = materialize_with_metrics(
            _with_block_counts(df.select(_TEXT_COLUMNS), block_bytes),
            n=F.count_if(is_large),
        )
        return sized_df.filter(~is_large), sized_df.filter(is_large), metrics["n"]

    small_df, large_df, n_large = split_by_cluster_size(texts)
    if n_large:
        reclustered_df, large_df, n_large = split_by_cluster_size(
            split_clusters(large_df, forest)
        )
        small_df = small_df.unionByName(reclustered_df)
    tallies_df = _verify_candidates(_assign_tiles(small_df), forest)
    return (
        tallies_df.unionByName(find_large_cluster_links(large_df, forest, block_bytes))
        if n_large
        else tallies_df
    )


def _with_block_counts(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Add each cluster's ``n_blocks`` and drop singleton clusters."""
    weight_expr = f"sum(greatest(octet_length(text), {_MIN_ROW_WEIGHT}))"
    n_blocks = F.expr(f"least(ceil({weight_expr} / {block_bytes:d}), count(*))")
    block_counts_df = texts.groupBy("cluster").agg(
        F.when(F.count("*") > 1, n_blocks).alias("n_blocks")
    )
    return look_up(texts, block_counts_df, "cluster").filter("n_blocks IS NOT NULL")


def _assign_tiles(sized_df: DataFrame) -> DataFrame:
    """Hash each text to a ``block`` and replicate it to every ``(low, high)`` tile with that block."""
    return (
        sized_df.selectExpr("*", "pmod(xxhash64(node), n_blocks) AS block")
        .withColumn("other", F.expr("explode(sequence(0, n_blocks - 1))"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select("low", "high", "block", *_TEXT_COLUMNS)
    )


def _verify_candidates(tiles_df: DataFrame, forest: LshForestOptions) -> DataFrame:
    def verify_tile(batches: Batches) -> Results:
        tile = concat_batches(batches)
        low, high, block, nodes, copies = columns_to_numpy(
            tile, "low", "high", "block", "node", "copies"
        )
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        if len(left) and len(right):
            shingles, text_idx = build_shingle_index(tile["text"], forest.shingle_words)
            overlaps = count_overlaps(shingles, text_idx, left, right)
            pairs = find_similar_pairs(
                overlaps, np.bincount(text_idx), left, right, forest.threshold
            )
            yield tally_links(nodes, copies, *pairs)

    return map_groups(
        tiles_df,
        ["cluster", "low", "high"],
        verify_tile,
        LINK_TALLY_SCHEMA,
        order=["block"],
    )
