"""Compute exact intersection sizes for many small sets by multiplying incidence matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from palaver.llm.arrays import parent_indices, find_run_offsets
from palaver.llm.words import HashedWords

_MATRIX_COLUMNS = 4096


def build_shingle_index(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Build an inverted index of distinct (shingle, text index) pairs, sorted by shingle."""
    shingles, offsets = HashedWords(texts).shingles(n)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_idx = parent_indices(np.diff(offsets))[order]
    unique_idx = find_run_offsets(shingles, text_idx)[:-1]
    return shingles[unique_idx], text_idx[unique_idx]


def count_overlaps(
    values: np.ndarray, set_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each left set with each right set other than itself.

    ``values`` must be sorted, and ``set_ids`` gives the set that each value belongs to. Every set
    must appear in ``left`` or ``right``.
    """
    n_sets = max(left.max(), right.max()) + 1
    frequencies = np.diff(find_run_offsets(values))
    # A value that occurs in only one set cannot be in an intersection, so it needs no column.
    set_ids = set_ids[np.repeat(frequencies > 1, frequencies)]
    column_idx = parent_indices(frequencies[frequencies > 1])
    overlaps = np.zeros((len(left), len(right)))
    block_offsets = find_run_offsets(column_idx // _MATRIX_COLUMNS)
    for start, end in zip(block_offsets[:-1], block_offsets[1:]):
        incidence = np.zeros(
            (n_sets, column_idx[end - 1] - column_idx[start] + 1), np.float32
        )
        incidence[set_ids[start:end], column_idx[start:end] - column_idx[start]] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps


def find_similar_pairs(
    overlaps: np.ndarray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set id pairs with left < right and Jaccard similarity >= ``threshold``."""
    similarity = overlaps / (sizes[left, None] + sizes[right] - overlaps)
    left_idx, right_idx = np.nonzero(
        (similarity >= threshold) & (left[:, None] < right)
    )
    return left[left_idx], right[right_idx]
