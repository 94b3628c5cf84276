"""Re-Pair grammar compression (Larsson and Moffat, 2000) of one shard of token ids.

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Each pass replaces many
pairs at once; when two overlap, the more frequent one takes priority, as in sequential Re-Pair.
The expanded length of every rule is stored, so any range can be decoded independently.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from palaver.llm.arrays import sizes_to_offsets, find_run_offsets

# Sampling interval, in symbols, of the index of uncompressed offsets.
SAMPLE_STEP = 256
# Storing a rule and its length costs up to four symbols, so it needs five uses to save space.
_MIN_PAIR_COUNT = 5
_SLOT_BITS = 18


@dataclass(frozen=True)
class Grammar:
    """A compressed symbol sequence and the rules that expand it to token ids.

    Attributes:
        n_ids: symbols below this value are token ids; symbol ``n_ids + r`` refers to rule ``r``.
        rules: the left and right symbol of each rule.
        lengths: the number of ids that each rule expands to.
        sequence: the compressed symbol sequence.
        samples: the uncompressed offset of every ``SAMPLE_STEP``-th symbol, then the total length.
    """

    n_ids: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    samples: np.ndarray

    def extract(self, start: int, end: int) -> np.ndarray:
        """Decode the ids in ``[start, end)``, expanding only the symbols that overlap the range."""
        symbol_lengths = np.append(np.ones(self.n_ids, np.int64), self.lengths)
        first = np.searchsorted(self.samples, start, "right") - 1
        last = np.searchsorted(self.samples, end)
        symbols = self.sequence[first * SAMPLE_STEP : last * SAMPLE_STEP]
        offsets = self.samples[first] + sizes_to_offsets(symbol_lengths[symbols])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, end)
        base_offset = offsets[first]
        symbols = symbols[first:last]
        positions = offsets[first:last] - base_offset

        ids = np.empty(offsets[last] - base_offset, "<u4")
        left_symbols, right_symbols = np.ascontiguousarray(self.rules.T)
        while len(symbols):
            ids[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.n_ids)
            rule_idx = symbols[nonterminal_idx].astype(np.int64) - self.n_ids
            positions = positions[nonterminal_idx]
            left = left_symbols[rule_idx]
            symbols = np.append(left, right_symbols[rule_idx])
            positions = np.append(positions, positions + symbol_lengths[left])
        return ids[start - base_offset : end - base_offset]


def compress(ids: np.ndarray, n_ids: int, min_gain: float = 0.01) -> Grammar:
    """Build a grammar for token ids below ``n_ids``.

    Stops once a pass shortens the sequence by a fraction of at most ``min_gain``. Symbols use two
    bytes if that leaves room for 8,192 rules, and four bytes otherwise.
    """
    symbol_bytes = 2 if n_ids + (1 << 13) <= 1 << 16 else 4
    sequence = ids.astype(f"<u{symbol_bytes}")
    rules = np.empty((0, 2), sequence.dtype)
    symbol_lengths = np.ones(n_ids, np.int64)
    max_rules = min((1 << 8 * symbol_bytes) - n_ids, 1 << 15)
    while len(sequence) > _MIN_PAIR_COUNT:
        prev_length = len(sequence)
        # Reserve half of the unused symbols for the new pairs that this pass creates.
        sequence, new_rules = _replace_pairs(
            sequence, len(symbol_lengths), (max_rules - len(rules)) // 2
        )
        rules = np.concatenate([rules, new_rules])
        symbol_lengths = np.append(
            symbol_lengths, symbol_lengths[new_rules].sum(axis=1)
        )
        if prev_length - len(sequence) <= min_gain * prev_length:
            break
    offsets = sizes_to_offsets(symbol_lengths[sequence])
    samples = np.append(offsets[:-1:SAMPLE_STEP], offsets[-1])
    return Grammar(
        n_ids, rules, symbol_lengths[n_ids:].astype("<u4"), sequence, samples
    )


def _replace_pairs(
    sequence: np.ndarray, first_symbol: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one pass; return the shortened sequence and new rules, numbered from ``first_symbol``."""
    symbol_bytes = sequence.itemsize
    pairs = np.ndarray(
        len(sequence) - 1, f"<u{2 * symbol_bytes}", sequence, strides=(symbol_bytes,)
    ).copy()
    top_pairs = _select_top_pairs(pairs, max_rules)
    ranks = _lookup_pair_ranks(pairs, top_pairs)

    is_selected = ranks < len(top_pairs)
    is_selected[1:] &= ranks[1:] <= ranks[:-1]
    is_selected[:-1] &= ranks[:-1] <= ranks[1:]
    # Selected pairs can overlap only in a run of one repeated symbol. Drop every second pair there.
    overlap_idx = np.flatnonzero(is_selected[1:] & is_selected[:-1]) + 1
    run_offsets = find_run_offsets(overlap_idx - np.arange(len(overlap_idx)))
    is_selected[
        overlap_idx[
            (
                overlap_idx
                - np.repeat(overlap_idx[run_offsets[:-1]], np.diff(run_offsets))
            )
            % 2
            == 0
        ]
    ] = False

    positions = np.flatnonzero(is_selected)
    ranks = ranks[positions].astype(np.int64)
    meets_min_count = np.bincount(ranks, minlength=len(top_pairs)) >= _MIN_PAIR_COUNT
    replace_idx = np.flatnonzero(meets_min_count[ranks])
    positions = positions[replace_idx]
    new_symbols = (first_symbol - 1 + np.cumsum(meets_min_count)).astype(sequence.dtype)
    sequence[positions] = new_symbols[ranks[replace_idx]]
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    return np.compress(keep_mask, sequence), top_pairs[meets_min_count].view(
        sequence.dtype
    ).reshape(-1, 2)


def _select_top_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    sorted_pairs = np.sort(pairs)
    # Drop the first few occurrences of each pair to filter out the many rare pairs before counting.
    shifted_pairs = sorted_pairs[_MIN_PAIR_COUNT - 1 :]
    repeated_pairs = np.compress(
        shifted_pairs == sorted_pairs[: len(shifted_pairs)], shifted_pairs
    )
    run_offsets = find_run_offsets(repeated_pairs)
    return repeated_pairs[
        run_offsets[np.argsort(-np.diff(run_offsets), kind="stable")[:limit]]
    ]


def _lookup_pair_ranks(pairs: np.ndarray, top_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``top_pairs``, or ``len(top_pairs)`` if it is not found.

    On a hash collision, only the most frequent pair is found; the rest are left for a later pass.
    """
    pair_bits = 8 * pairs.itemsize
    # Fibonacci hashing: the multiplier is the word range divided by the golden ratio.
    multiplier = pairs.dtype.type(0x9E3779B97F4A7C15 >> 64 - pair_bits | 1)

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return values * multiplier >> pair_bits - _SLOT_BITS

    hash_table = np.full(1 << _SLOT_BITS, len(top_pairs), np.uint16)
    np.minimum.at(
        hash_table, hash_to_slots(top_pairs), np.arange(len(top_pairs), dtype=np.uint16)
    )
    ranks = hash_table.take(hash_to_slots(pairs).astype(np.int64))
    is_mismatch = np.append(top_pairs, pairs[:1]).take(ranks) != pairs
    return np.maximum(ranks, is_mismatch * np.uint16(len(top_pairs)))
