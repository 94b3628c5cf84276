"""A run-length compressed Burrows-Wheeler transform (BWT) index over one shard of text.

Implements the r-index of Gagie, Navarro and Prezza (2020): the BWT is run-length encoded, and the
suffix array is sampled only at the first and last row of each run. Matching statistics are computed
in a single streaming backward pass, following Boucher et al. (2021).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from palaver.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_offsets,
)

# Suffix sorting packs two ranks and a position into 64 bits.
_SYMBOL_BITS = 21
MAX_SYMBOLS = (1 << _SYMBOL_BITS) - 1
# Symbols 0 and 1 are reserved as the text terminator and string separator, so no match spans them.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
# Queries are split into lanes of this length, which are processed in lockstep for vectorization.
_LANE_LENGTH = 512


class RunIndex:
    """An index of byte strings that finds matches of up to ``cap`` bytes.

    The total length of the strings, plus one separator each, must be less than ``MAX_SYMBOLS``.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, cap: int):
        symbols = np.insert(
            data.astype(np.uint16) + _FIRST_BYTE, bounds[1:], _SEPARATOR
        )
        text = np.append(symbols, np.uint16(_END))
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        run_offsets = find_run_offsets(bwt)
        self.cap = cap
        self._string_starts = bounds[:-1] + np.arange(len(bounds) - 1)
        self._ahead = _sliding_windows(text, cap)
        self._runs = run_offsets.astype(np.int32)
        self._heads = bwt[run_offsets[:-1]]
        self._first_samples = suffix_array[run_offsets[:-1]]
        self._last_samples = suffix_array[run_offsets[1:] - 1]

        # LF mapping: a backward step in the text shifts every row of a run by the same offset.
        head_order = np.argsort(self._heads, kind="stable")
        self._keys = (
            self._heads[head_order].astype(np.int32) << _SYMBOL_BITS
        ) | head_order.astype(np.int32)
        self._shifts = np.empty(self.n_runs, np.int32)
        self._shifts[head_order] = (
            sizes_to_offsets(np.diff(run_offsets)[head_order])[:-1]
            - run_offsets[head_order]
        )

        # A bit vector marks the last row of each run, so a rank query maps a row to its run.
        is_run_end = np.zeros(-(-len(text) // 32) * 32, bool)
        is_run_end[run_offsets[1:] - 1] = True
        self._marks = (
            np.packbits(is_run_end, bitorder="little").view("<u4").astype(np.int64)
        )
        self._marks_before = sizes_to_offsets(np.bitwise_count(self._marks))

    @property
    def n_runs(self) -> int:
        """The number of runs in the BWT, which is small for repetitive text."""
        return len(self._heads)

    def matching_statistics(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and text position of the longest match starting at each query byte.

        Lengths are capped at ``cap``. Use ``string_at`` to map a position to its indexed string.
        """
        query = data.astype(np.uint16) + _FIRST_BYTE
        query_windows = _sliding_windows(query, self.cap)
        lengths, positions = np.zeros((2, len(query)), np.int32)
        cursor, lane_lengths = _split_into_lanes(bounds, self.cap)
        row, length = np.zeros((2, len(cursor)), np.int64)
        position = np.full(len(cursor), self._first_samples[0], np.int64)
        for n_active in np.searchsorted(
            -lane_lengths, -np.arange(lane_lengths.max(initial=0))
        ):
            cursor = cursor[:n_active]
            row = row[:n_active]
            length = length[:n_active]
            position = position[:n_active]
            cursor -= 1
            symbol, run = query[cursor], self._run_of(row)
            mismatches = np.flatnonzero(self._heads[run] != symbol)
            if len(mismatches):
                (
                    run[mismatches],
                    row[mismatches],
                    position[mismatches],
                    length[mismatches],
                ) = self._jump(
                    symbol[mismatches],
                    run[mismatches],
                    query_windows[cursor[mismatches] + 1],
                    length[mismatches],
                )
            row += self._shifts[run]
            length += 1
            position -= 1
            lengths[cursor], positions[cursor] = length, position
        return np.minimum(lengths, self.cap), positions % self._runs[-1]

    def string_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the string that contains each text position."""
        return np.searchsorted(self._string_starts, positions, "right") - 1

    def _run_of(self, row: np.ndarray) -> np.ndarray:
        word_idx = row >> 5
        preceding_bits = self._marks[word_idx] & (1 << (row & 31)) - 1
        return self._marks_before[word_idx] + np.bitwise_count(preceding_bits)

    def _jump(
        self,
        symbol: np.ndarray,
        run: np.ndarray,
        query_windows: np.ndarray,
        length: np.ndarray,
    ) -> np.ndarray:
        """Jump to the previous or next run of ``symbol``, whichever preserves the longer match.

        Returns the run, its nearest boundary row, that row's suffix array sample and the preserved
        match length, which is -1 if the symbol does not occur in the text.
        """
        insertion_idx = np.searchsorted(
            self._keys, (symbol.astype(np.int32) << _SYMBOL_BITS) | np.int32(run)
        )
        prev_run = self._keys.take(insertion_idx - 1, mode="clip") & MAX_SYMBOLS
        next_run = self._keys.take(insertion_idx, mode="clip") & MAX_SYMBOLS
        candidates = []
        for candidate_run, row, sample in (
            (prev_run, self._runs[prev_run + 1] - 1, self._last_samples[prev_run]),
            (next_run, self._runs[next_run], self._first_samples[next_run]),
        ):
            is_mismatch = self._ahead[sample] != query_windows
            is_mismatch[:, -1] = True
            match_length = np.minimum(is_mismatch.argmax(axis=1), length)
            candidates.append(
                [
                    candidate_run,
                    row,
                    sample,
                    np.where(self._heads[candidate_run] == symbol, match_length, -1),
                ]
            )
        return np.where(candidates[0][-1] >= candidates[1][-1], *candidates)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end with a unique 0 sentinel.

    Each pass sorts only the suffixes that are still tied.
    """
    if len(text) > MAX_SYMBOLS:
        raise ValueError(
            f"an index holds at most {MAX_SYMBOLS} symbols, not {len(text)}"
        )
    codes = np.cumsum(np.bincount(text) > 0) - 1
    code_bits = max(int(codes[-1]).bit_length(), 1)
    prefix_length = 2 * _SYMBOL_BITS // code_bits
    padded = np.append(codes[text], np.zeros(prefix_length, np.int64))
    keys = np.zeros(len(text), np.int64)
    for offset in range(prefix_length):
        keys <<= code_bits
        keys |= padded[offset : offset + len(text)]

    suffix_array, rank = np.empty((2, len(text)), np.int32)
    rows = tied_suffixes = np.arange(len(text))
    while len(rows):
        packed = np.sort(keys << _SYMBOL_BITS | tied_suffixes)
        tied_suffixes = packed & MAX_SYMBOLS
        group_offsets = find_run_offsets(packed >> _SYMBOL_BITS)
        group_sizes = np.diff(group_offsets)
        group_ranks = np.repeat(rows[group_offsets[:-1]], group_sizes)
        suffix_array[rows], rank[tied_suffixes] = tied_suffixes, group_ranks
        unresolved_idx = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        rows = rows[unresolved_idx]
        tied_suffixes = tied_suffixes[unresolved_idx]
        keys = (
            group_ranks[unresolved_idx] << _SYMBOL_BITS
            | rank[tied_suffixes + prefix_length]
        )
        prefix_length *= 2
    return suffix_array


def _sliding_windows(symbols: np.ndarray, size: int) -> np.ndarray:
    return sliding_window_view(
        np.append(symbols, np.full(size, _END, symbols.dtype)), size
    )


def _split_into_lanes(bounds: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray]:
    """Split queries into lanes and return their end offsets and lengths, longest first.

    Each lane starts its backward scan ``cap - 1`` bytes into the next lane, so that matches can
    reach full length by the time it gets to its own bytes. The next lane processes the overlap
    later and overwrites those results.
    """
    lane_counts = -(-np.diff(bounds) // _LANE_LENGTH)
    query_idx = parent_indices(lane_counts)
    starts = bounds[query_idx] + _LANE_LENGTH * concat_ranges(0, lane_counts)
    ends = np.minimum(starts + _LANE_LENGTH + cap - 1, bounds[query_idx + 1])
    order = np.argsort(starts - ends, kind="stable")
    return ends[order], (ends - starts)[order]
