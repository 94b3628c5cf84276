"""Find near-duplicate embeddings exactly with the epsilon grid order join (Böhm et al., 2001).

Two unit vectors are linked if they meet the cosine threshold. That requires them, and hence their
projections onto the leading principal axes, to be within a distance epsilon. Vectors are sorted by
their cell in a grid of that width. Intervals of the sorted sequence are split recursively, and
pairs of intervals whose bounding boxes are more than epsilon apart are pruned. Spark splits the
intervals down to blocks, and tasks continue the recursion within the remaining block pairs.
Neighbouring pairs are grouped into a tile that one task processes, so a block is shuffled once per
tile rather than once per pair. If two intervals fit into one ball of diameter epsilon, all their
pairs are links and are counted without being compared.

Pruning is data-dependent: vectors spread evenly over many dimensions are close on any small set of
axes, so nearly all block pairs within their label must be compared.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    slice_by_size,
    concat_ranges,
    find_run_offsets,
)
from palaver.llm.links import LINK_TALLY_SCHEMA, merge_tallies, tally_links, with_links
from palaver.llm.tasks import (
    Batches,
    Results,
    concat_batches,
    map_batches,
    map_groups,
    columns_to_numpy,
    staged,
)
from palaver.operators.groups import look_up, make_ids_consecutive
from palaver.workspace import materialize, materialize_with_metrics

# Spark splits each interval _FAN_OUT ways per level. Tasks then bisect down to _LEAF_ROWS rows.
_FAN_OUT, _LEAF_ROWS = 32, 256
# Cap each side of a tile at 2 ** 5 blocks to bound task memory.
_MAX_TILE_BITS = 5
# Margin for rounding errors in the projections; errs towards comparing more pairs.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Grid:
    """Orthonormal projection ``axes`` (as columns) and the minimum ``cosine`` for a link."""

    axes: np.ndarray
    cosine: float

    @property
    def epsilon(self) -> float:
        """Upper bound on the distance between two linked unit vectors."""
        return math.sqrt(2 - 2 * self.cosine) + _TOLERANCE

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project vectors onto the axes. Projection never increases a distance."""
        n_dims = min(unit_vectors.shape[1], len(self.axes))
        return unit_vectors[:, :n_dims] @ self.axes[:n_dims]

    def links_all(self, unit_vectors: np.ndarray) -> bool:
        """Check whether the vectors are so close to their centroid that every pair must link."""
        radius = np.linalg.norm(unit_vectors - unit_vectors.mean(axis=0), axis=1).max()
        return 2 * (radius + _TOLERANCE) < self.epsilon


class _Points(NamedTuple):
    """Unit vectors in grid order, with their projections (``places``), ids and duplicate counts."""

    units: np.ndarray
    places: np.ndarray
    nodes: np.ndarray
    copies: np.ndarray


@staged
def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    grid_dimensions: int = 8,
    sample_rows: int = 2048,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Link all same-label vectors whose double-precision cosine is at least ``min_cosine``.

    A vector has no links if its label is null, or if it is null, zero or has a null or non-finite
    component. Vectors of different lengths are not compared. Rows with a null id are dropped.
    Rows are deduplicated by id, keeping the first label and vector in sort order. Other columns
    are ignored, and empty input returns no rows.

    Args:
        embeddings: a DataFrame with ``vec_id``, ``embedding`` and ``label``.
        min_cosine: the cosine similarity threshold, from -1 to 1.
        grid_dimensions: the number of principal axes in the grid.
        sample_rows: the number of vectors sampled to fit the axes. Affects only performance.
        block_bytes: the target size of the blocks that tasks compare.

    Returns:
        One row per vector: ``vec_id``; ``n_links``, the number of directly linked vectors;
        ``component_id``, the smallest id in its connected component; and ``kept``, true for the
        vector with that id.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"a cosine lies between -1 and 1, unlike {min_cosine}")
    # With no NaN to find, array_contains returns null if a component is null, rejecting it too.
    is_usable_expr = """label IS NOT NULL AND NOT array_contains(embedding, float('nan'))
        AND abs(greatest(array_max(embedding), -array_min(embedding))) NOT IN (0, double('inf'))"""
    vectors_df = _deduplicate_by_id(embeddings).selectExpr(
        "*", f"nvl({is_usable_expr}, false) AS is_usable"
    )
    usable_df = _with_duplicate_counts(vectors_df.filter("is_usable"))
    distinct_df = usable_df.filter("vec_id = node")
    grid = Grid(
        _compute_principal_axes(distinct_df, grid_dimensions, sample_rows), min_cosine
    )
    blocks_df = materialize(_partition_into_blocks(distinct_df, grid, block_bytes))
    tallies_df = materialize(
        _compare_block_pairs(
            find_candidate_block_pairs(blocks_df, grid.epsilon), blocks_df, grid
        )
    )

    linked_df = with_links(usable_df.select("vec_id", "node", "copies"), tallies_df)
    unusable_df = vectors_df.filter("NOT is_usable").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS root"
    )
    return (
        linked_df.select(*unusable_df.columns)
        .unionByName(unusable_df)
        .selectExpr(
            "vec_id", "n_links", "root AS component_id", "vec_id = root AS kept"
        )
    )


def find_candidate_block_pairs(blocks_df: DataFrame, epsilon: float) -> DataFrame:
    """Return the block pairs ``a <= b`` with the same label and width that may contain a link.

    ``block`` must be a materialized ``monotonically_increasing_id``. ``low`` and ``high`` are the
    corners of the block's bounding box.
    """
    boxes_df = blocks_df.selectExpr(
        "block", "label", "width", "low", "high", "block AS number"
    )
    boxes_df, metrics = materialize_with_metrics(
        make_ids_consecutive(boxes_df, "number"), n=F.count("*")
    )
    tree_height = 1
    while _FAN_OUT**tree_height < metrics["n"]:
        tree_height += 1
    corner_template = "aggregate(collect_list({0}), first({0}), (all, one) -> zip_with(all, one, {1}))"
    keys = ["label", "width"]
    level_dfs = [boxes_df.selectExpr("*", f"number div {_FAN_OUT} AS parent")]
    for _ in range(tree_height - 1):
        by_parent = level_dfs[-1].groupBy(*keys, F.col("parent").alias("number"))
        parent_boxes_df = by_parent.agg(
            F.expr(corner_template.format("low", "(x, y) -> least(x, y)")).alias("low"),
            F.expr(corner_template.format("high", "(x, y) -> greatest(x, y)")).alias(
                "high"
            ),
        )
        level_dfs.append(
            parent_boxes_df.selectExpr("*", f"number div {_FAN_OUT} AS parent")
        )

    gaps_expr = "transform(x.low, (low, n) -> greatest(low - y.high[n], y.low[n] - x.high[n], 0))"
    within_epsilon_expr = (
        f"aggregate({gaps_expr}, 0D, (sum, gap) -> sum + gap * gap) <= {epsilon**2!r}D"
    )
    pairs_df = boxes_df.selectExpr(*keys, "0L AS a", "0L AS b").distinct()
    for level_df in reversed(level_dfs):
        candidates_df = (
            pairs_df.join(
                level_df.selectExpr(*keys, "parent AS a", "struct(*) AS x"),
                [*keys, "a"],
            )
            .join(
                level_df.selectExpr(*keys, "parent AS b", "struct(*) AS y"),
                [*keys, "b"],
            )
            .filter(f"x.number <= y.number AND {within_epsilon_expr}")
        )
        pairs_df = candidates_df.selectExpr(*keys, "x.number AS a", "y.number AS b")
    return candidates_df.selectExpr("x.block AS a", "y.block AS b")


def assign_tiles(pairs_df: DataFrame, min_tiles: int) -> DataFrame:
    """Group block pairs into tiles, returning one row per tile (``low``, ``high``) and ``block``.

    ``partners`` lists the ``b`` of each pair in the tile whose ``a`` is this block. Tiles are as
    large as possible while leaving about ``min_tiles`` of them to distribute across tasks.
    """
    pairs_df, metrics = materialize_with_metrics(pairs_df, n=F.count("*"))
    tile_side = max(math.isqrt(metrics["n"] // min_tiles), 1)
    tile_bits = min(tile_side.bit_length() - 1, _MAX_TILE_BITS)
    unpivot_expr = "stack(2, a, b, b, NULL) AS (block, partner)"
    return (
        pairs_df.selectExpr(
            f"a >> {tile_bits} AS low", f"b >> {tile_bits} AS high", unpivot_expr
        )
        .groupBy("low", "high", "block")
        .agg(F.collect_list("partner").alias("partners"))
    )


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys, materialized so Spark knows their size and can broadcast if small."""
    return materialize(df.groupBy(key).count().filter("count > 1").select(key))


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    """Keep the smallest (label, vector) per id. Only vectors with duplicate ids are shuffled."""
    df = embeddings.selectExpr("bigint(vec_id) AS vec_id", "label", "embedding")
    df = df.filter("vec_id IS NOT NULL")
    duplicate_ids_df = _find_duplicate_keys(df, "vec_id")
    deduplicated_df = materialize(
        df.join(duplicate_ids_df, "vec_id", "left_semi")
        .groupBy("vec_id")
        .agg(F.expr("min((label, embedding)) AS point"))
        .select("vec_id", "point.*")
    )
    return df.join(duplicate_ids_df, "vec_id", "left_anti").unionByName(deduplicated_df)


def _with_duplicate_counts(vectors_df: DataFrame) -> DataFrame:
    """Add the size (``copies``) and smallest id (``node``) of each group of exact duplicates."""
    keys = ["label", "embedding"]
    hashed_df = vectors_df.withColumn("hash", F.xxhash64(*keys))
    candidates_df = hashed_df.join(
        _find_duplicate_keys(hashed_df, "hash"), "hash", "left_semi"
    )
    groups_df = candidates_df.groupBy(*keys).agg(
        F.expr("min(vec_id) node"), F.expr("count(*) copies")
    )
    counts_df = materialize(
        look_up(candidates_df, groups_df, *keys).select("vec_id", "node", "copies")
    )
    defaults = {"node": F.expr("nvl(node, vec_id)"), "copies": F.expr("nvl(copies, 1)")}
    return vectors_df.join(counts_df, "vec_id", "left").withColumns(defaults)


def _to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert non-zero vectors to a matrix of zero-padded, L2-normalized rows."""
    widths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), widths.max(initial=1)))
    matrix[parent_indices(widths), concat_ranges(0, widths)] = (
        vectors.flatten().to_numpy()
    )
    # Scale by the largest component first so that the squares do not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_principal_axes(
    vectors_df: DataFrame, n_axes: int, sample_rows: int
) -> np.ndarray:
    sample = (
        vectors_df.orderBy(F.xxhash64("node"))
        .limit(sample_rows)
        .select("embedding")
        .toArrow()
    )
    if not len(sample):
        return np.ones((1, 1))
    unit_vectors = _to_unit_matrix(sample["embedding"].combine_chunks())
    return (
        np.linalg.svd(unit_vectors - unit_vectors.mean(axis=0), full_matrices=False)
        .Vh[:n_axes]
        .T
    )


def _partition_into_blocks(
    vectors_df: DataFrame, grid: Grid, block_bytes: int
) -> DataFrame:
    """Sort vectors into grid order and split them into blocks, each with one label and width."""
    dtypes = dict(vectors_df.dtypes)
    label_type = dtypes["label"]
    embedding_type = dtypes["embedding"]
    columns = ["label", "embedding", "node", "copies"]

    def assign_cells(batches: Batches) -> Results:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["embedding"].value_lengths().to_numpy(), block_bytes // 8
            ):
                chunk = batch[row_slice]
                cells = np.floor(
                    grid.project(_to_unit_matrix(chunk["embedding"])) / grid.epsilon
                )
                offsets = cells.shape[1] * np.arange(len(chunk) + 1, dtype=np.int32)
                yield *chunk.columns, pa.ListArray.from_arrays(
                    offsets, np.int32(cells).ravel()
                )

    def build_blocks(batches: Batches) -> Results:
        for batch in batches:
            (widths,) = columns_to_numpy(batch, "width")
            run_offsets = find_run_offsets(
                batch["label"].dictionary_encode().indices.to_numpy(), widths
            )
            index_in_block = concat_ranges(0, np.diff(run_offsets)) % np.maximum(
                block_bytes // 8 // widths, 1
            )
            block_starts = np.flatnonzero(index_in_block == 0)
            offsets = np.append(block_starts, len(batch)).astype(np.int32)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, batch[name]) for name in columns[1:]
            ]
            projections = [
                grid.project(_to_unit_matrix(block.values)) for block in list_arrays[0]
            ]
            corners = [
                [agg_fn(coords, axis=0) for coords in projections]
                for agg_fn in (np.min, np.max)
            ]
            yield batch["label"].take(block_starts), widths[
                block_starts
            ], *corners, *list_arrays

    point_schema = f"label {label_type}, embedding {embedding_type}, node bigint, copies bigint, cell array<int>"
    points_df = map_batches(vectors_df.select(*columns), assign_cells, point_schema)
    sort_keys = ("label", "width", "cell", "node")
    partitioned_df = points_df.withColumn(
        "width", F.size("embedding")
    ).repartitionByRange(*sort_keys)
    block_schema = f"""label {label_type}, width int, low array<double>, high array<double>,
        vectors array<{embedding_type}>, nodes array<bigint>, copies array<bigint>"""
    blocks_df = map_batches(
        partitioned_df.sortWithinPartitions(*sort_keys), build_blocks, block_schema
    )
    return blocks_df.withColumn("block", F.monotonically_increasing_id())


def _compare_block_pairs(
    pairs_df: DataFrame, blocks_df: DataFrame, grid: Grid
) -> DataFrame:
    def unpack_block(block: pa.RecordBatch) -> _Points:
        unit_vectors = _to_unit_matrix(block["vectors"].flatten())
        nodes, copies = (
            block[name].flatten().to_numpy() for name in ("nodes", "copies")
        )
        return _Points(unit_vectors, grid.project(unit_vectors), nodes, copies)

    def compare_tile(batches: Batches) -> Results:
        tile = concat_batches(batches)
        points_by_block = {
            block_id: unpack_block(tile[i : i + 1])
            for i, block_id in enumerate(tile["block"].to_pylist())
        }
        for block_id, partner_ids in zip(points_by_block, tile["partners"].to_pylist()):
            for partner_id in partner_ids:
                sides = [
                    points_by_block[side_id]
                    for side_id in sorted({block_id, partner_id})
                ]
                points = _Points(*map(np.concatenate, zip(*sides)))
                indices = range(len(points.nodes))
                left = indices[: len(sides[0].nodes)]
                right = indices[-len(sides[-1].nodes) :]
                yield from _join_intervals(points, left, right, grid)

    # Blocks are replicated to their tiles after the join, so the join shuffles each block only once.
    assignments_df = assign_tiles(
        pairs_df, 4 * pairs_df.sparkSession.sparkContext.defaultParallelism
    )
    tiles_df = assignments_df.join(
        blocks_df.select("block", "vectors", "nodes", "copies"), "block"
    )
    return map_groups(
        tiles_df,
        ["low", "high"],
        lambda tile: merge_tallies(compare_tile(tile)),
        LINK_TALLY_SCHEMA,
    )


def _join_intervals(points: _Points, left: range, right: range, grid: Grid) -> Results:
    """Tally the links between positions ``a`` in ``left`` and ``b`` in ``right`` with ``a < b``."""
    if left.start >= right.stop - 1:
        return
    unit_vectors, projections, nodes, copies = points
    left_slice = slice(left.start, left.stop)
    right_slice = slice(right.start, right.stop)
    x = projections[left_slice]
    y = projections[right_slice]
    gap_above = x.min(axis=0) - y.max(axis=0)
    gap_below = y.min(axis=0) - x.max(axis=0)
    if np.linalg.norm(np.maximum(np.maximum(gap_above, gap_below), 0)) > grid.epsilon:
        return
    span_within_epsilon = -np.minimum(gap_above, gap_below).min() <= grid.epsilon
    if span_within_epsilon and grid.links_all(
        unit_vectors[np.r_[left_slice, right_slice]]
    ):
        yield _tally_all_pairs(points, left, right)
    elif max(len(left), len(right)) <= _LEAF_ROWS:
        a, b = np.nonzero(
            unit_vectors[left_slice] @ unit_vectors[right_slice].T >= grid.cosine
        )
        a, b = a + left.start, b + right.start
        if (a < b).any():
            yield tally_links(nodes, copies, a[a < b], b[a < b])
    elif len(left) >= len(right):
        for half in (left[: len(left) // 2], left[len(left) // 2 :]):
            yield from _join_intervals(points, half, right, grid)
    else:
        for half in (right[: len(right) // 2], right[len(right) // 2 :]):
            yield from _join_intervals(points, left, half, grid)


def _tally_all_pairs(points: _Points, left: range, right: range) -> list[np.ndarray]:
    """Return ``LINK_TALLY_SCHEMA`` columns for two fully linked, possibly overlapping intervals."""
    a = np.arange(left.start, left.stop)
    b = np.arange(right.start, right.stop)
    prefix_sums = sizes_to_offsets(points.copies)
    left_link_counts = (
        prefix_sums[right.stop] - prefix_sums[np.clip(a + 1, right.start, right.stop)]
    )
    right_link_counts = (
        prefix_sums[np.clip(b, left.start, left.stop)] - prefix_sums[left.start]
    )
    nodes = points.nodes[np.append(a, b)]
    return [
        nodes,
        np.append(left_link_counts, right_link_counts),
        np.full(len(nodes), nodes.min()),
    ]
