"""Vectorized word tokenization and hashing, without creating a Python object per word.

A word is a lowercased sequence of letters, digits and combining marks in any script. All other
characters are delimiters.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from palaver.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    hash_spans,
    mix64,
    random_odd_multipliers,
    parent_indices,
    concat_ranges,
)

# Lookup tables by byte value: whether it can be part of a word, and the UTF-8 length it starts.
_WORD_BYTE_CANDIDATES = bytes(
    byte >= 0x80 or chr(byte).isalnum() for byte in range(256)
)
_UTF8_CHAR_LENGTHS = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right")


class HashedWords:
    """Word hashes for a batch of texts, stored in one flat array.

    Attributes:
        hashes: a 64-bit hash of each word.
        bounds: the offsets of each text's words in ``hashes``.
        counts: the number of words in each text.
    """

    def __init__(self, texts: pa.Array):
        self._data, self._edges = flatten_bytes(pc.utf8_lower(texts))
        is_word_byte = word_byte_mask(self._data, _word_character_lookup())
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self._edges] = False
        self._starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self._ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.hashes = hash_spans(self._data, self._starts, self._ends)
        self.bounds = np.searchsorted(self._starts, self._edges)
        self.counts = np.diff(self.bounds)

    def stems(self, prefix_length: int, positions: np.ndarray) -> np.ndarray:
        """Hash the first ``prefix_length`` characters of the words at the given positions."""
        starts = ends = self._starts[positions]
        for _ in range(prefix_length):
            ends = ends + _UTF8_CHAR_LENGTHS[self._data.take(ends, mode="clip")]
        return hash_spans(self._data, starts, np.minimum(ends, self._ends[positions]))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start position of every word ``n``-gram within each text."""
        positions = concat_ranges(self.bounds[:-1], np.maximum(self.counts - n + 1, 0))
        return _hash_ngrams(self.hashes, n)[positions], positions

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed ``n``-grams of each text, including duplicates, and their offsets.

        A text with fewer than ``n`` words yields one shingle: all of its words, or all of its bytes
        if it has no words.
        """
        pad_offsets = n * np.arange(len(self.counts))
        padded = np.zeros(len(self.hashes) + n * len(self.counts), np.uint64)
        padded[
            np.arange(len(self.hashes)) + pad_offsets[parent_indices(self.counts)]
        ] = self.hashes
        text_starts = self.bounds[:-1] + pad_offsets
        wordless = np.flatnonzero(self.counts == 0)
        byte_spans = self._edges[wordless], self._edges[wordless + 1]
        padded[text_starts[wordless]] = hash_spans(self._data, *byte_spans)
        sizes = np.maximum(self.counts - n + 1, 1)
        return _hash_ngrams(padded, n)[
            concat_ranges(text_starts, sizes)
        ], sizes_to_offsets(sizes)


def word_byte_mask(data: np.ndarray, char_lookup: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in valid UTF-8 ``data`` that belong to word characters.

    These are ASCII letters and digits, plus the non-ASCII characters set in ``char_lookup``. The
    table is indexed by code point, and its last entry applies to all higher code points.
    """
    mask = np.frombuffer(bytearray(data).translate(_WORD_BYTE_CANDIDATES), bool)
    lead_indices = np.flatnonzero(data >= 0xC0)
    char_lengths = _UTF8_CHAR_LENGTHS[data[lead_indices]]
    code_points = data[lead_indices] & (0x7F >> char_lengths)
    for n in (1, 2, 3):
        pending = np.flatnonzero(char_lengths > n)
        code_points[pending] = (
            code_points[pending] << 6 | data[lead_indices[pending] + n] & 0x3F
        )
    is_delimiter = ~char_lookup.take(code_points, mode="clip")
    mask[concat_ranges(lead_indices[is_delimiter], char_lengths[is_delimiter])] = False
    return mask


@cache
def _word_character_lookup() -> np.ndarray:
    """Build a lookup table of word characters, covering the first four Unicode planes."""
    is_word_char = np.array(
        [unicodedata.category(chr(code))[0] in "LMN" for code in range(0x40000)]
    )
    # Exclude variation selectors: they are marks, but only style the preceding emoji.
    is_word_char[0xFE00:0xFE10] = False
    return is_word_char


def _hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    combined = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for offset, multiplier in enumerate(random_odd_multipliers(n)):
        combined += hashes[offset : offset + len(combined)] * multiplier
    return mix64(combined)
