"""Find exact similarity links in near-duplicate clusters too large for direct text comparison.

A cluster's consensus is the set of shingles that occur in most of its texts. Each text is encoded
as its symmetric difference from the consensus: its missing and extra shingles. Two texts then
differ in exactly the differences that only one of them has. This enables three optimizations:

* Links in the core (texts so close to the consensus that any two provably match) are only counted.
* Differences that no candidate can share are reduced to a count, which cuts shuffle size.
* Those counts bound which texts can link, so block pairs (tiles) that cannot match are pruned.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.llm.arrays import sizes_to_offsets, mix64, parent_indices
from palaver.llm.links import LINK_TALLY_SCHEMA, merge_tallies, tally_links
from palaver.llm.lsh_forest import LshForestOptions
from palaver.llm.overlaps import count_overlaps, build_shingle_index, find_similar_pairs
from palaver.llm.tasks import (
    Batches,
    Results,
    split_batches_by_bytes,
    concat_batches,
    map_batches,
    map_groups,
    columns_to_numpy,
    staged,
)
from palaver.operators.groups import look_up
from palaver.workspace import materialize

# Minimum bytes a text counts toward its block's size, which bounds the number of pairs per tile.
_MIN_ROW_WEIGHT = 512
# Number of texts from each side that a task compares at a time.
_STRIP_ROWS = 1024
_NUMERIC_COLUMNS = ("node", "copies", "n_shingles", "n_differences")


def find_large_cluster_links(
    sized: DataFrame, forest: LshForestOptions, block_bytes: int
) -> DataFrame:
    """Find all links within each ``cluster`` of ``n_blocks`` blocks, as ``LINK_TALLY_SCHEMA`` rows."""
    marked = mark_cores(sized, forest)
    core_links = _link_core_cliques(marked.filter("in_core"))
    if marked.filter("NOT in_core").isEmpty():
        return core_links
    blocked_texts = in_blocks(marked, forest.threshold, block_bytes)
    return core_links.unionByName(
        _verify_candidates(assign_tiles(blocked_texts), forest.threshold)
    )


@staged
def mark_cores(sized: DataFrame, forest: LshForestOptions) -> DataFrame:
    """Replace each ``text`` with ``n_shingles``, its ``differences`` and an ``in_core`` flag.

    A cluster's consensus is the ``c`` shingles that occur in most texts of its first block. Two
    texts with a combined ``m`` missing and ``e`` extra shingles share at least ``c - m`` of at most
    ``c + e`` shingles. A text is in the core if it uses at most half of the difference budget the
    threshold allows. This is correct for any consensus; a poor one only makes the core smaller.
    """

    def compute_consensus(batches: Batches) -> Results:
        block = concat_batches(batches)
        shingles, _ = build_shingle_index(block["text"], forest.shingle_words)
        values, doc_freqs = np.unique(shingles, return_counts=True)
        yield block["cluster"][:1], [values[2 * doc_freqs > len(block)].view(np.int64)]

    def diff_against_consensus(batches: Batches) -> Results:
        for chunk in split_batches_by_bytes(batches):
            shingles, text_idx = build_shingle_index(
                chunk["text"], forest.shingle_words
            )
            consensus_size = (
                chunk["consensus"].value_lengths().to_numpy().astype(np.int64)
            )
            consensus_shingles = chunk["consensus"].flatten().to_numpy().view(np.uint64)
            consensus_text_idx = parent_indices(consensus_size)
            text_keys = shingles + mix64(text_idx)
            consensus_keys = consensus_shingles + mix64(consensus_text_idx)
            is_extra, is_missing = _symmetric_difference_masks(
                text_keys, consensus_keys
            )
            n_extra = np.bincount(text_idx[is_extra], minlength=len(chunk))
            n_missing = np.bincount(
                consensus_text_idx[is_missing], minlength=len(chunk)
            )
            in_core = (consensus_size - 2 * n_missing) / (
                consensus_size + 2 * n_extra
            ) >= forest.threshold
            order = np.argsort(
                np.append(text_idx[is_extra], consensus_text_idx[is_missing]),
                kind="stable",
            )
            values = np.append(shingles[is_extra], consensus_shingles[is_missing])[
                order
            ].view(np.int64)
            differences = pa.ListArray.from_arrays(
                sizes_to_offsets(n_extra + n_missing).astype(np.int32), values
            )
            passthrough_columns = chunk.select(["cluster", "node", "copies"]).columns
            yield *passthrough_columns, consensus_size - n_missing + n_extra, differences, in_core

    blocked_texts = sized.withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks"))
    first_blocks = blocked_texts.groupBy("cluster").agg(F.min("block").alias("block"))
    sample_texts = blocked_texts.join(first_blocks, ["cluster", "block"]).select(
        "cluster", "text"
    )
    consensus = map_groups(
        sample_texts,
        ["cluster"],
        compute_consensus,
        "cluster bigint, consensus array<bigint>",
    )
    texts = sized.select("cluster", "node", "copies", "text")
    schema = """cluster bigint, node bigint, copies bigint, n_shingles bigint,
                differences array<bigint>, in_core boolean"""
    return map_batches(
        texts.join(materialize(consensus), "cluster"), diff_against_consensus, schema
    )


@staged
def in_blocks(marked: DataFrame, threshold: float, block_bytes: int) -> DataFrame:
    """Assign a ``block`` and the pruning bounds ``near`` and ``far`` to each text to be compared.

    Linked texts differ in at most ``(1 - threshold) / (1 + threshold)`` of their combined shingles.
    A text's slack is its share of that budget, minus the differences unique to it. Two texts can
    link only if their combined slack covers the gap between their counts of ``common`` differences,
    that is, if neither's ``near`` exceeds the other's ``far``.

    Blocks are range-partitioned by ``near``, and core blocks have negative ids. Boundaries come
    from a histogram and ties are distributed by hash, so no task has to sort a whole cluster.
    """
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    slack_expr = f"({max_diff_ratio!r}D * n_shingles - n_differences + size(common))"
    texts = materialize(
        _with_common_differences(marked).selectExpr(
            "*",
            f"floor(size(common) - {slack_expr}) AS near",
            f"ceil(size(common) + {slack_expr}) AS far",
            f"greatest(8L * size(common), {_MIN_ROW_WEIGHT}) AS weight",
        )
    )
    bin_keys = ("cluster", "in_core", "near")
    start_expr = (
        "sum(total) OVER (PARTITION BY cluster, in_core ORDER BY near) - total AS start"
    )
    histogram = (
        texts.groupBy(*bin_keys)
        .agg(F.expr("sum(weight) AS total"))
        .selectExpr("*", start_expr)
    )
    block_idx_expr = f"(start + pmod(xxhash64(node), total)) div {block_bytes:d}"
    block_expr = f"if(in_core, -1 - {block_idx_expr}, {block_idx_expr}) AS block"
    binned_texts = look_up(texts, histogram, *bin_keys)
    return binned_texts.selectExpr(
        "cluster", block_expr, "near", "far", *_NUMERIC_COLUMNS, "common"
    )


def assign_tiles(blocked_texts: DataFrame) -> DataFrame:
    """Replicate each text to every tile ``low, high`` of its block that the bounds do not prune.

    A non-core block is paired with itself, earlier blocks and the core. Core blocks are never
    paired with each other.
    """
    block_bounds = blocked_texts.groupBy("cluster", "block").agg(
        F.min("near").alias("near"), F.max("far").alias("far")
    )
    tile_assignments = (
        block_bounds.selectExpr("*", "min(block) OVER (PARTITION BY cluster) AS first")
        .filter("block >= 0")
        .repartition("cluster", "block")
        .selectExpr("*", "explode(sequence(first, block)) AS low", "block AS high")
        .join(
            block_bounds.toDF("cluster", "low", "other_near", "other_far"),
            ["cluster", "low"],
        )
        .filter("near <= other_far AND other_near <= far")
        .selectExpr(
            "cluster",
            "low",
            "high",
            "explode(array_distinct(array(low, high))) AS block",
        )
    )
    return blocked_texts.drop("near", "far").join(
        tile_assignments, ["cluster", "block"]
    )


def _symmetric_difference_masks(
    left: np.ndarray, right: np.ndarray
) -> list[np.ndarray]:
    """Return a mask per array of the values absent from the other. Neither may contain duplicates."""
    _, inverse, counts = np.unique(
        np.append(left, right), return_inverse=True, return_counts=True
    )
    return np.split(counts[inverse] == 1, [len(left)])


def _link_core_cliques(cores: DataFrame) -> DataFrame:
    """Count the links within each core, where every text is linked to all the others."""
    totals = cores.groupBy("cluster").agg(
        F.expr("sum(copies) AS n"), F.expr("min(node) AS root")
    )
    return look_up(cores, totals, "cluster").selectExpr(
        "node", "n - copies AS n_links", "root"
    )


def _with_common_differences(marked: DataFrame) -> DataFrame:
    """Count each text's differences, and collect those a candidate may share into ``common``."""
    exploded = marked.selectExpr(
        "cluster", "node", "in_core", "explode(differences) AS difference"
    )
    is_common = F.expr("count(*) > 1 AND NOT every(in_core) AS is_common")
    common_differences = (
        exploded.groupBy("cluster", "difference").agg(is_common).filter("is_common")
    )
    common_by_node = (
        look_up(exploded.drop("in_core"), common_differences, "cluster", "difference")
        .filter("is_common")
        .groupBy("node")
        .agg(F.collect_list("difference").alias("common"))
    )
    with_counts = marked.selectExpr(
        "* EXCEPT (differences)", "size(differences) AS n_differences"
    )
    return with_counts.join(common_by_node, "node", "left").withColumn(
        "common", F.expr("nvl(common, array())")
    )


def _verify_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    def verify_tile(batches: Batches) -> Results:
        tile = concat_batches(batches)
        low, high, block = columns_to_numpy(tile, "low", "high", "block")
        left, right = (
            _split_into_strips(tile.filter(block == side)) for side in (low, high)
        )
        pairs = (
            product(left, right)
            if low[0] < high[0]
            else combinations_with_replacement(left, 2)
        )
        yield from merge_tallies(_find_strip_links(*pair, threshold) for pair in pairs)

    return map_groups(tiles, ["cluster", "low", "high"], verify_tile, LINK_TALLY_SCHEMA)


def _split_into_strips(block: pa.RecordBatch) -> list[pa.RecordBatch]:
    return [
        block[start : start + _STRIP_ROWS]
        for start in range(0, len(block), _STRIP_ROWS)
    ]


def _find_strip_links(
    left_strip: pa.RecordBatch, right_strip: pa.RecordBatch, threshold: float
) -> list:
    """Find the links between two strips, or within one, as ``LINK_TALLY_SCHEMA`` columns."""
    rows = (
        left_strip
        if left_strip is right_strip
        else concat_batches([left_strip, right_strip])
    )
    left = np.arange(len(left_strip))
    right = np.arange(len(rows) - len(right_strip), len(rows))
    nodes, copies, sizes, n_differences = columns_to_numpy(rows, *_NUMERIC_COLUMNS)
    values = rows["common"].flatten().to_numpy()
    row_idx = parent_indices(rows["common"].value_lengths().to_numpy())
    order = np.argsort(values)
    # Intersection size = (sum of the set sizes - size of the symmetric difference) / 2.
    base_overlap = (sizes - n_differences) / 2
    intersections = (
        base_overlap[left, None]
        + base_overlap[right]
        + count_overlaps(values[order], row_idx[order], left, right)
    )
    return tally_links(
        nodes, copies, *find_similar_pairs(intersections, sizes, left, right, threshold)
    )
