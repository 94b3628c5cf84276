"""Mine hard negatives: vectors of other labels that score nearly as high as an anchor's positives.

Anchors are hash-partitioned into groups of bounded size, and all vectors into buckets (``lane``).
Each task holds one group in memory, streams one bucket, and keeps only the top k rows per anchor
and score band. The k-th best score is a threshold that rises during the scan. Segment summaries
prune the pairs that cannot reach it or that score above every band; the rest are scored exactly.

Both sides are partitioned by id, so a common label or many identical vectors do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palaver.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from palaver.llm.segments import (
    VectorBlock,
    exact_inner_products,
    filter_candidate_pairs,
    compute_segment_stats,
    summary_column,
)
from palaver.llm.tasks import (
    Batches,
    Results,
    concat_batches,
    map_batches,
    map_groups,
    staged,
)
from palaver.operators.groups import top_k
from palaver.session import shuffle_partitions
from palaver.workspace import materialize, materialize_with_metrics

# Exclusive upper bound on squared norms, and therefore on scores.
_SCORE_LIMIT = 1 << 62
# Block sizes for scoring anchors against candidates, and the bucket size that justifies a task.
_ANCHOR_BLOCK = 256
_ROW_BLOCK = 1024
_LANE_ROWS = 4096


@dataclass(frozen=True)
class MiningOptions:
    """Selection criteria and partitioning settings for hard negative mining.

    Attributes:
        n_positives: the number of top-scoring rows with the anchor's label to use as positives.
        n_negatives: the number of negatives per anchor-positive pair.
        low_percent: negatives below this percentage of the positive's score are too easy.
        high_percent: negatives above this percentage are probably mislabelled positives.
        scale: each component ``x`` is quantized to ``floor(scale * x)``, so all scores are exact.
        segment_lengths: the segment length of each summary level, coarsest first.
        group_bytes: the approximate size of the anchor group that one task holds in memory. Each
            vector is shuffled once per group.
    """

    n_positives: int = 5
    n_negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256
    segment_lengths: Sequence[int] = (16, 4)
    group_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if (
            min(
                self.n_positives,
                self.n_negatives,
                self.group_bytes,
                *self.segment_lengths,
            )
            < 1
        ):
            raise ValueError("counts, segment lengths and group_bytes must be positive")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the percentages must rise, and lie between 0 and 100")


@staged
def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, rules: MiningOptions = MiningOptions()
) -> DataFrame:
    """Return the top-scoring negatives within the score band of each anchor-positive pair.

    A row's score is its inner product with the anchor. Rows are ranked by descending score, with
    ties broken by the smaller id. The result matches a brute-force search over all pairs. A
    positive with a negative score has an empty band.

    Rows are dropped if their id, label or vector is null, if a component is null or non-finite, or
    if their squared norm exceeds 62 bits. Shorter vectors are zero-padded. Rows that share an id
    are deduplicated deterministically by content. Other columns are ignored, and empty input
    returns no rows.

    Args:
        embeddings: a DataFrame with ``vec_id``, ``embedding`` and ``label``.
        is_anchor: a predicate that selects the anchor rows of ``embeddings``.
        rules: the mining options.

    Returns:
        ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score`` and
        ``negative_score``.
    """
    index = _VectorIndex(embeddings, is_anchor, rules)
    anchors_df = index.rows.filter("is_anchor")
    unbounded_band = F.expr(
        f"array((0L AS band, {-_SCORE_LIMIT}L AS low, {_SCORE_LIMIT}L AS high))"
    )
    top_matches_df = index.search(
        anchors_df.withColumn("bands", unbounded_band), rules.n_positives, alike=True
    )
    # Each positive defines one score band, keyed by the positive's id.
    positives_df = materialize(
        top_matches_df.selectExpr("anchor_id", "vec_id AS band", "score positive_score")
    )

    percent_of_score = "CAST(positive_score AS DECIMAL(19, 0)) * {:d} * 0.01".format
    low_expr = f"ceil({percent_of_score(rules.low_percent)})"
    high_expr = f"floor({percent_of_score(rules.high_percent)})"
    bands_df = (
        positives_df.selectExpr(
            "*", f"bigint({low_expr}) AS low", f"bigint({high_expr}) AS high"
        )
        .filter("low <= high")
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.expr("collect_list((band, low, high)) AS bands"))
    )
    negatives_df = index.search(
        anchors_df.join(bands_df, "vec_id"), rules.n_negatives, alike=False
    )
    return negatives_df.join(positives_df, ["anchor_id", "band"]).selectExpr(
        "anchor_id",
        "band AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class _VectorIndex:
    """Materialized quantized vectors and their segment summaries."""

    def __init__(self, embeddings: DataFrame, is_anchor: Column, rules: MiningOptions):
        self.lengths = tuple(dict.fromkeys(rules.segment_lengths))
        self.rows, metrics = materialize_with_metrics(
            _quantize_and_summarise(embeddings, is_anchor, rules.scale, self.lengths),
            n_rows=F.count("*"),
            anchor_bytes=F.expr("nvl(sum(if(is_anchor, length(vector) + 8, 0)), 0)"),
            n_anchors=F.count_if("is_anchor"),
        )
        result_bytes = 16 * rules.n_positives * rules.n_negatives * metrics["n_anchors"]
        self.n_groups = (
            metrics["anchor_bytes"] + result_bytes
        ) // rules.group_bytes + 1
        tasks_per_group = -(-shuffle_partitions(embeddings) // self.n_groups)
        self.n_lanes = min(metrics["n_rows"] // _LANE_ROWS + 1, tasks_per_group)

    def search(self, anchors_df: DataFrame, k: int, alike: bool) -> DataFrame:
        """Return the top ``k`` rows per ``anchor_id`` and ``band``.

        Searches rows with the anchor's label if ``alike`` is true, and all other labels otherwise.
        """
        segment_lengths = self.lengths

        def search_tile(batches: Batches) -> Results:
            trackers = []
            for are_anchors, batch_group in groupby(
                _split_at_anchor_boundary(batches), _has_anchors
            ):
                if are_anchors:
                    anchor_blocks = pa.Table.from_batches(
                        [concat_batches(batch_group)]
                    ).to_batches(_ANCHOR_BLOCK)
                    trackers = [
                        _TopKTracker(block, segment_lengths, k, alike)
                        for block in anchor_blocks
                    ]
                    continue
                for block in _iter_growing_blocks(batch_group):
                    vectors = VectorBlock(block, segment_lengths)
                    for tracker in trackers:
                        tracker.consider(block, vectors)
            yield from (tracker.results() for tracker in trackers)

        def with_tile_keys(df: DataFrame, group_expr: str, lane_expr: str) -> DataFrame:
            tile_exprs = f"{group_expr} AS anchor_group", f"{lane_expr} AS lane"
            return df.selectExpr("* EXCEPT (is_anchor)", *tile_exprs)

        hash_bucket = "pmod(xxhash64(vec_id), {})".format
        all_buckets = "explode(sequence(0L, {} - 1))".format
        tiles_df = with_tile_keys(
            anchors_df, hash_bucket(self.n_groups), all_buckets(self.n_lanes)
        ).unionByName(
            with_tile_keys(
                self.rows, all_buckets(self.n_groups), hash_bucket(self.n_lanes)
            ),
            allowMissingColumns=True,
        )
        sort_keys = [F.isnull("bands"), "label", "vec_id"]
        schema = "anchor_id bigint, band bigint, vec_id bigint, score bigint"
        tile_top_k_df = map_groups(
            tiles_df, ["anchor_group", "lane"], search_tile, schema, sort_keys
        )
        return top_k(
            tile_top_k_df, ["anchor_id", "band"], [F.desc("score"), "vec_id"], k
        )


class _TopKTracker:
    """Track the running top k rows in each score band for a block of anchors."""

    def __init__(
        self,
        anchors: pa.RecordBatch,
        segment_lengths: Sequence[int],
        k: int,
        alike: bool,
    ):
        self._vectors = VectorBlock(anchors, segment_lengths)
        self._alike = alike
        self._anchor_ids = anchors["vec_id"].to_numpy()
        self._labels = anchors["label"]
        self._n_bands = anchors["bands"].value_lengths().to_numpy()
        self._first_band = sizes_to_offsets(self._n_bands)[:-1]
        self._band, self._low, self._high = map(
            np.asarray, anchors["bands"].flatten().flatten()
        )
        self._scores = np.full((len(self._band), k), -_SCORE_LIMIT)
        self._ids = np.zeros_like(self._scores)

    def consider(self, candidates: pa.RecordBatch, vectors: VectorBlock) -> None:
        """Score a block of candidates and update each band's top k."""
        ids = candidates["vec_id"].to_numpy()
        anchor_labels, candidate_labels = (
            pc.index_in(labels, self._labels).fill_null(-1).to_numpy()
            for labels in (self._labels, candidates["label"])
        )
        is_eligible = ((anchor_labels[:, None] == candidate_labels) == self._alike) & (
            self._anchor_ids[:, None] != ids
        )
        if not is_eligible.any():
            return
        thresholds = np.maximum(self._low, self._scores[:, -1])
        low = np.minimum.reduceat(thresholds, self._first_band)
        high = np.maximum.reduceat(self._high, self._first_band)
        pair_mask = filter_candidate_pairs(
            self._vectors, vectors, is_eligible, low, high
        )
        scores = np.full(pair_mask.shape, -_SCORE_LIMIT - 1)
        scores[pair_mask] = exact_inner_products(self._vectors, vectors, pair_mask)

        anchor_idx, row_idx = np.nonzero(
            (scores >= low[:, None]) & (scores <= high[:, None])
        )
        n_bands = self._n_bands[anchor_idx]
        band_idx = concat_ranges(self._first_band[anchor_idx], n_bands)
        pair_scores = np.repeat(scores[anchor_idx, row_idx], n_bands)
        vec_ids = np.repeat(ids[row_idx], n_bands)
        in_range = (pair_scores >= thresholds[band_idx]) & (
            pair_scores <= self._high[band_idx]
        )
        self._enter(band_idx[in_range], vec_ids[in_range], pair_scores[in_range])

    def results(self) -> list[np.ndarray]:
        """Return the anchor id, band, vector id and score of every filled top-k slot."""
        band_idx, slot_idx = np.nonzero(self._scores > -_SCORE_LIMIT)
        anchor_ids = np.repeat(self._anchor_ids, self._n_bands)[band_idx]
        return [
            anchor_ids,
            self._band[band_idx],
            self._ids[band_idx, slot_idx],
            self._scores[band_idx, slot_idx],
        ]

    def _enter(self, band_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_bands = np.unique(band_idx)
        k = self._scores.shape[1]
        band_idx = np.append(np.repeat(updated_bands, k), band_idx)
        ids = np.append(self._ids[updated_bands], ids)
        scores = np.append(self._scores[updated_bands], scores)
        order = np.lexsort((ids, -scores, band_idx))
        top_idx = order[
            np.searchsorted(band_idx[order], updated_bands)[:, None] + np.arange(k)
        ]
        self._ids[updated_bands], self._scores[updated_bands] = (
            ids[top_idx],
            scores[top_idx],
        )


def _quantize_and_summarise(
    embeddings: DataFrame, is_anchor: Column, scale: int, segment_lengths: Sequence[int]
) -> DataFrame:
    """Return one valid row per id, with its quantized ``vector`` and segment summaries."""

    def quantize_batches(batches: Batches) -> Results:
        for block in _iter_growing_blocks(batches):
            sizes = block["embedding"].value_lengths().to_numpy()
            # Null components become NaN, which fails the norm check below and drops the row.
            components = block["embedding"].flatten().to_numpy(zero_copy_only=False)
            with np.errstate(over="ignore"):
                values = np.floor(scale * components)
                is_valid = (
                    np.bincount(parent_indices(sizes), values**2, len(sizes))
                    < _SCORE_LIMIT
                )
            values, sizes = values[np.repeat(is_valid, sizes)], sizes[is_valid]
            vectors = to_binary_array(values.astype(np.int32), sizes_to_offsets(sizes))
            summaries = (
                compute_segment_stats(values, sizes, length)
                for length in segment_lengths
            )
            yield *block.drop_columns("embedding").filter(
                is_valid
            ).columns, vectors, *summaries

    input_df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("string"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.col("embedding").cast("array<double>"),
    )
    binary_fields = "".join(
        f", {name} binary" for name in ("vector", *map(summary_column, segment_lengths))
    )
    schema = f"vec_id bigint, label string, is_anchor boolean{binary_fields}"
    return (
        map_batches(input_df.dropna(), quantize_batches, schema)
        .selectExpr("vec_id", "struct(* EXCEPT (vec_id)) AS content")
        .groupBy("vec_id")
        .agg(F.min("content").alias("content"))
        .select("vec_id", "content.*")
    )


def _split_at_anchor_boundary(batches: Batches) -> Batches:
    """Split batches so that each contains only anchors or only candidates."""
    for batch in batches:
        n_anchors = len(batch) - batch["bands"].null_count
        yield from filter(len, (batch[:n_anchors], batch[n_anchors:]))


def _has_anchors(batch: pa.RecordBatch) -> bool:
    return not batch["bands"].null_count


def _iter_growing_blocks(batches: Batches) -> Batches:
    """Yield blocks that double in size up to ``_ROW_BLOCK`` rows.

    The first blocks are small because there is no top-k threshold to prune their rows yet.
    """
    block_size = 64
    for batch in batches:
        while len(batch):
            yield batch[:block_size]
            batch = batch[block_size:]
            block_size = min(2 * block_size, _ROW_BLOCK)
