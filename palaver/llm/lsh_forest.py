"""Find near-duplicate candidates with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each document's MinHash signature is split into one label per tree. Sorting a tree's labels gives
the leaf order of its prefix trie: documents under the same node are adjacent, and the common prefix
length of two neighbours is the depth at which they branch. A node with a million leaves therefore
becomes a million edges distributed across tasks, and is never collected into a list or expanded
into all pairs.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.llm.arrays import to_binary_array, flatten_bytes, random_odd_multipliers
from palaver.llm.links import components
from palaver.llm.tasks import (
    Batches,
    Results,
    split_batches_by_bytes,
    concat_batches,
    map_batches,
    columns_to_numpy,
    staged,
)
from palaver.llm.words import HashedWords
from palaver.workspace import materialize

logger = logging.getLogger(__name__)

_DIGIT_DTYPE = np.dtype(np.uint16)
_NEIGHBOURS_SCHEMA = "tree int, doc_id bigint, previous bigint, depth int, label binary"
# Prior count of pairs exactly at the threshold. Keeps the search conservative when few similar
# pairs are observed.
_ASSUMED_PAIRS = 100


@dataclass(frozen=True)
class LshForestOptions:
    """Similarity threshold and recall settings for the LSH forest.

    Attributes:
        threshold: minimum Jaccard similarity for an edge between two documents.
        shingle_words: number of words per shingle.
        target_recall: expected fraction of edges between non-identical texts found by prefix
            matching. Documents with a missed edge are still clustered if other edges connect them.
        trees: number of prefix tries.
        max_depth: number of MinHash digits per label.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.99999
    trees: int = 32
    max_depth: int = 8

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.trees, self.max_depth) < 1
        ):
            raise ValueError(f"{self} needs a threshold in (0, 1] and positive sizes")

    def depths(self, pair_counts: Mapping[float, float]) -> list[int]:
        """Return each tree's prefix length, shortening one at a time until target recall is met.

        ``pair_counts`` maps each similarity to the number of such pairs in the corpus.
        """
        similarity = np.array([self.threshold, *pair_counts])
        weights = [_ASSUMED_PAIRS, *pair_counts.values()]
        depths = np.full(self.trees, self.max_depth)
        while True:
            miss_probability = np.prod(1 - similarity[:, None] ** depths, axis=1)
            if 1 - np.average(miss_probability, weights=weights) >= self.target_recall:
                return depths.tolist()
            if depths.max() == 1:
                raise ValueError(f"{self} has too few trees for its target recall")
            depths[depths.argmax()] -= 1


@staged
def candidate_clusters(texts: DataFrame, forest: LshForestOptions) -> DataFrame:
    """Assign a ``cluster`` to each ``doc_id`` connected to others by shared label prefixes."""
    min_depth = min(forest.depths({}))
    signatures = materialize(_compute_signatures(texts, forest))
    neighbours = _find_neighbours(signatures, forest, min_depth)
    depths = forest.depths(
        _estimate_similar_pairs(neighbours, signatures, forest, min_depth)
    )
    logger.info("prefix lengths by tree: %s", depths)
    edges = neighbours.filter(F.col("depth") >= F.lit(depths)[F.col("tree")])
    clusters = components(edges.selectExpr("doc_id AS a", "previous AS b"))
    return clusters.selectExpr("node AS doc_id", "root AS cluster")


def _compute_signatures(texts: DataFrame, forest: LshForestOptions) -> DataFrame:
    multipliers = random_odd_multipliers(forest.trees * forest.max_depth).astype(
        np.uint32
    )

    def compute_minhash(batches: Batches) -> Results:
        for chunk in split_batches_by_bytes(batches):
            shingles, offsets = HashedWords(chunk["text"]).shingles(
                forest.shingle_words
            )
            hashes = shingles.astype(np.uint32)
            min_hashes = np.stack(
                [np.minimum.reduceat(hashes * m, offsets[:-1]) for m in multipliers], 1
            )
            digits = (min_hashes ^ min_hashes >> 16).astype(_DIGIT_DTYPE).ravel()
            yield chunk["doc_id"], to_binary_array(
                digits, len(multipliers) * np.arange(len(chunk) + 1)
            )

    return map_batches(texts, compute_minhash, "doc_id bigint, signature binary")


def _to_digit_matrix(values: pa.Array) -> np.ndarray:
    return flatten_bytes(values)[0].view(_DIGIT_DTYPE).reshape(len(values), -1)


def _find_neighbours(
    signatures: DataFrame, forest: LshForestOptions, min_depth: int
) -> DataFrame:
    """Pair each leaf with the ``previous`` leaf in its tree if they share ``min_depth`` digits."""

    def link_adjacent_leaves(batches: Batches) -> Results:
        """Emit edges between adjacent leaves, plus the partition's boundary leaves with labels."""
        boundary_leaves: list[pa.RecordBatch] = []
        for batch in batches:
            leaves = concat_batches([*boundary_leaves[1:], batch])
            boundary_leaves = [
                boundary_leaves[0] if boundary_leaves else batch[:1],
                batch[-1:],
            ]
            (tree, doc_id), labels = columns_to_numpy(
                leaves, "tree", "doc_id"
            ), _to_digit_matrix(leaves["label"])
            depth = np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(
                axis=1
            )
            match_idx = np.flatnonzero((tree[1:] == tree[:-1]) & (depth >= min_depth))
            yield tree[match_idx], doc_id[match_idx + 1], doc_id[match_idx], depth[
                match_idx
            ], pa.nulls(len(match_idx))
        for leaf in boundary_leaves:
            yield leaf["tree"], leaf["doc_id"], [None], [None], leaf["label"]

    label_bytes = forest.max_depth * _DIGIT_DTYPE.itemsize
    labels = F.array(
        *(
            F.substring("signature", 1 + label_bytes * i, label_bytes)
            for i in range(forest.trees)
        )
    )
    leaves = signatures.select("doc_id", F.posexplode(labels).alias("tree", "label"))
    sort_keys = ("tree", "label", "doc_id")
    sorted_leaves = leaves.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    within_partitions = materialize(
        map_batches(sorted_leaves, link_adjacent_leaves, _NEIGHBOURS_SCHEMA)
    )
    boundaries = (
        within_partitions.filter("label IS NOT NULL")
        .repartition(1)
        .sortWithinPartitions(*sort_keys)
    )
    across_partitions = map_batches(
        boundaries, link_adjacent_leaves, _NEIGHBOURS_SCHEMA
    )
    return within_partitions.unionByName(across_partitions).filter("label IS NULL")


def _estimate_similar_pairs(
    neighbours: DataFrame,
    signatures: DataFrame,
    forest: LshForestOptions,
    min_depth: int,
) -> dict[float, float]:
    """Estimate the number of non-identical pairs per similarity from the first tree's edges."""

    def estimate_jaccard(batches: Batches) -> Results:
        for batch in batches:
            yield [
                (
                    _to_digit_matrix(batch["signature"])
                    == _to_digit_matrix(batch["other"])
                ).mean(axis=1)
            ]

    # Deduplicate by doc_id so that duplicate rows do not fan out in the joins.
    unique_signatures = signatures.groupBy("doc_id").agg(
        F.min("signature").alias("signature")
    )
    pairs = (
        neighbours.filter("tree = 0 AND doc_id != previous")
        .join(unique_signatures, "doc_id")
        .join(unique_signatures.toDF("previous", "other"), "previous")
    )
    similarities = map_batches(
        pairs.select("signature", "other"), estimate_jaccard, "s double"
    )
    counts = (
        similarities.filter(f"s >= {forest.threshold} AND s < 1").groupBy("s").count()
    )
    return {similarity: n / similarity**min_depth for similarity, n in counts.collect()}
