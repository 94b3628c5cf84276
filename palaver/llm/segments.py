"""Bound inner products using per-segment means and standard deviations, from coarse to fine.

Over a segment of ``m`` components, the inner product of two vectors ``x`` and ``y`` lies within::

    m * (mean(x) * mean(y)  +/-  std(x) * std(y))

by the Cauchy-Schwarz inequality. Summing over all segments bounds the full inner product, and
shorter segments give tighter bounds. Exact products are computed only for pairs that are not pruned
at any segment length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from palaver.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
)

# Gathering one pair costs about as much as computing this many pairs in a dense matrix product.
_GATHER_COST_FACTOR = 16


def summary_column(length: int) -> str:
    """Return the name of the column that stores the statistics for a segment length."""
    return f"summary_{length:d}"


def compute_segment_stats(
    components: np.ndarray, sizes: np.ndarray, length: int
) -> pa.Array:
    """Return the float32 mean and standard deviation of each segment of each zero-padded vector."""
    offsets = sizes_to_offsets(-(-sizes // length))
    segments = np.zeros((offsets[-1], length))
    segments.ravel()[concat_ranges(offsets[:-1] * length, sizes)] = components
    stats = np.stack([segments.mean(axis=1), segments.std(axis=1)], axis=1)
    return to_binary_array(stats.astype(np.float32).ravel(), 2 * offsets)


class VectorBlock:
    """A block of rows with an int32 ``vector`` column and its segment statistics.

    Attributes:
        components: zero-padded matrix with one row per vector.
        levels: means and standard deviations for each segment length, scaled by ``sqrt(length)``.
    """

    def __init__(self, rows: pa.RecordBatch, lengths: Sequence[int]):
        self.components = _to_padded_matrix(rows["vector"], np.int32).astype(np.float64)
        self.norms = np.linalg.norm(self.components, axis=1)
        self.levels = []
        for length in lengths:
            stats = (
                _to_padded_matrix(rows[summary_column(length)], np.float32)
                * length**0.5
            )
            # An extra deviation term widens the bounds by more than the worst-case rounding error.
            margin = (
                self.norms * ((stats.shape[1] + 16) * np.finfo(np.float32).eps) ** 0.5
            )
            stds = np.column_stack([margin.astype(np.float32), stats[:, 1::2]])
            self.levels.append((stats[:, ::2].copy(), stds))


def filter_candidate_pairs(
    anchors: VectorBlock,
    others: VectorBlock,
    pair_mask: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Filter a mask to the pairs whose inner product may lie in the anchor's ``[low, high]``."""
    is_candidate = pair_mask.copy()
    for (means, stds), (other_means, other_stds) in zip(anchors.levels, others.levels):
        if _is_sparse(is_candidate):
            anchor_idx, other_idx = np.nonzero(is_candidate)
            centre = _rowwise_inner_products(means[anchor_idx], other_means[other_idx])
            radius = _rowwise_inner_products(stds[anchor_idx], other_stds[other_idx])
            overlaps = (centre + radius >= low[anchor_idx]) & (
                centre - radius <= high[anchor_idx]
            )
            is_candidate[anchor_idx, other_idx] = overlaps
        else:
            centre = _pairwise_inner_products(means, other_means)
            radius = _pairwise_inner_products(stds, other_stds)
            is_candidate &= (centre + radius >= low[:, None]) & (
                centre - radius <= high[:, None]
            )
    return is_candidate


def exact_inner_products(
    anchors: VectorBlock, others: VectorBlock, pair_mask: np.ndarray
) -> np.ndarray:
    """Return the integer inner products of the selected pairs, in ``numpy.nonzero`` order."""
    left = anchors.components
    right = others.components
    # float64 is much faster than int64, and exact as long as no partial sum exceeds 53 bits.
    if anchors.norms.max() * others.norms.max() >= 2.0**52:
        left = left.astype(np.int64)
        right = right.astype(np.int64)
    if _is_sparse(pair_mask):
        anchor_idx, other_idx = np.nonzero(pair_mask)
        return _rowwise_inner_products(left[anchor_idx], right[other_idx]).astype(
            np.int64
        )
    return _pairwise_inner_products(left, right)[pair_mask].astype(np.int64)


def _is_sparse(pair_mask: np.ndarray) -> bool:
    return np.count_nonzero(pair_mask) * _GATHER_COST_FACTOR < pair_mask.size


def _pairwise_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left[:, : right.shape[1]] @ right[:, : left.shape[1]].T


def _rowwise_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left[:, : right.shape[1]], right[:, : left.shape[1]])


def _to_padded_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    data, offsets = flatten_bytes(values)
    sizes = np.diff(offsets) // np.dtype(dtype).itemsize
    matrix = np.zeros((len(sizes), sizes.max()), dtype)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = data.view(dtype)
    return matrix
