"""Vectorized byte-level BPE: pre-tokenize, merge and decode batches of texts.

A word (pre-token) is a run of letters, digits or symbols with an optional leading space; a run of
whitespace; an English contraction; or one of the tokenizer's added tokens.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from palaver.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    lookup_sorted,
    flatten_bytes,
    parent_indices,
    concat_ranges,
    find_run_offsets,
)

# Suffixes that form a separate word together with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _DIGIT, _SIGN, _BLANK = range(4)
# Merging in rounds is quadratic in word length, so longer words use a heap.
_LONG_WORD_THRESHOLD = 128
_TOMBSTONE = -1


class ByteBpe:
    """A byte-level BPE tokenizer built from the vocabulary and merges of a ``tokenizers`` file.

    Raises:
        ValueError: the file defines another tokenizer type, or uses options that change token ids.
    """

    def __init__(self, definition: str):
        settings = json.loads(definition)
        _validate_tokenizer_settings(settings)
        vocabulary = settings["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        self._byte_ids = np.array([vocabulary[character] for character in alphabet])
        self._added = {
            token["content"].encode(): token["id"] for token in settings["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._any_added = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )

        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in settings["model"]["merges"]
        ]
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )
        self._rank_of = {
            vocabulary[a] << 32 | vocabulary[b]: rank
            for rank, (a, b) in enumerate(merges)
        }
        self._pairs = np.array(sorted(self._rank_of), np.int64)
        self._ranks = np.array(
            [*map(self._rank_of.get, self._pairs.tolist()), len(merges)]
        )

        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        id_to_token = {token_id: token for token, token_id in vocabulary.items()}
        id_to_token |= {
            token_id: token.decode() for token, token_id in self._added.items()
        }
        # The last entry is an empty placeholder for all out-of-vocabulary ids.
        token_bytes = [
            _token_bytes(id_to_token.get(i, ""), byte_decoder)
            for i in range(max(id_to_token) + 2)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize valid UTF-8 texts, returning the words and each text's word offsets."""
        data, offsets = flatten_bytes(texts)
        offset_list = offsets.tolist()
        matches_by_text = (
            self._any_added.finditer(data, *span)
            for span in zip(offset_list, offset_list[1:])
        )
        added_spans = np.array(
            [m.span() for matches in matches_by_text for m in matches], np.int64
        ).reshape(-1, 2)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[added_spans] = True

        char_classes = _classify_bytes(data)
        is_start = is_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        # Split off the last whitespace character before a word; if it is a space, attach it to the word.
        is_whitespace = char_classes == _BLANK
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        )
        is_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
        for _ in range(3):
            last_whitespace -= data[last_whitespace] >> 6 == 0b10
        is_start[last_whitespace] = True

        apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
        for suffix in CONTRACTIONS:
            positions = apostrophes
            for offset, byte in enumerate(suffix, 1):
                positions = positions[~is_boundary[positions + offset]]
                positions = positions[data[positions + offset] == byte]
            is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True

        is_start[
            concat_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False
        starts = np.flatnonzero(is_start)
        return to_binary_array(data, starts), np.searchsorted(starts, offsets)

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply the BPE merges, returning the token ids and each word's token offsets.

        The lowest-ranked pair is merged first, with ties going to the leftmost.
        """
        data, offsets = flatten_bytes(words)
        # Each token id is stored at the position of the token's first byte.
        ids = self._byte_ids[data]
        sizes = np.diff(offsets)
        is_added = pc.is_in(words, pa.array(list(self._added), words.type))
        is_unbatched = (sizes > _LONG_WORD_THRESHOLD) | np.asarray(is_added)
        for start, end in zip(offsets[:-1][is_unbatched], offsets[1:][is_unbatched]):
            if (word := data[start:end].tobytes()) in self._added:
                ids[start], ids[start + 1 : end] = self._added[word], _TOMBSTONE
            else:
                ids[start:end] = self._merge_by_heap(ids[start:end].tolist())
        sizes = sizes[~is_unbatched]
        self._merge_in_rounds(
            ids,
            concat_ranges(offsets[:-1][~is_unbatched], sizes),
            parent_indices(sizes),
        )
        return (
            ids[ids != _TOMBSTONE].astype(np.int32),
            sizes_to_offsets(ids != _TOMBSTONE)[offsets],
        )

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, offsets = flatten_bytes(self._spellings.take(lookup_ids))
        texts = to_binary_array(
            data,
            offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
        )
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _merge_in_rounds(
        self, ids: np.ndarray, positions: np.ndarray, word_idx: np.ndarray
    ) -> None:
        """Merge ``ids`` in place, one pair per word per round, until no merge applies."""
        no_merge_rank = self._ranks[-1]
        ranks = np.full(len(positions), no_merge_rank)
        is_stale = np.ones(len(positions), bool)
        while len(positions):
            ranks[is_stale] = no_merge_rank
            idx = np.flatnonzero(is_stale[:-1] & (word_idx[:-1] == word_idx[1:]))
            ranks[idx] = self._ranks[
                lookup_sorted(
                    self._pairs, ids[positions[idx]] << 32 | ids[positions[idx + 1]]
                )
            ]
            offsets = find_run_offsets(word_idx)
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(positions)), offsets[:-1]
            )
            has_merge = best >> 32 < no_merge_rank
            idx = best[has_merge] & 0xFFFFFFFF
            ids[positions[idx]], ids[positions[idx + 1]] = (
                self._merged[ranks[idx]],
                _TOMBSTONE,
            )
            is_stale = np.zeros(len(positions), bool)
            keep = np.repeat(has_merge, np.diff(offsets))
            is_stale[idx], is_stale[idx - 1], keep[idx + 1] = True, True, False
            positions = positions[keep]
            word_idx = word_idx[keep]
            ranks = ranks[keep]
            is_stale = is_stale[keep]

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        """Merge one word using a heap and a linked list. Stale heap entries are skipped when popped."""
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def get_rank(pos: int) -> int | None:
            if pos < 0 or ids[pos] == _TOMBSTONE or next_pos[pos] == len(ids):
                return None
            return self._rank_of.get(ids[pos] << 32 | ids[next_pos[pos]])

        heap = [
            rank << 32 | pos
            for pos in range(len(ids))
            if (rank := get_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if get_rank(pos) == rank:
                ids[pos], ids[next_pos[pos]] = int(self._merged[rank]), _TOMBSTONE
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(changed_pos)) is not None:
                        heapq.heappush(heap, rank << 32 | changed_pos)
        return ids


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class of each byte: letter, digit, symbol or whitespace."""
    ascii_table = bytes(
        _classify_character(bytes([byte])) for byte in range(0x80)
    ).ljust(256, b"\0")
    char_classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    is_multibyte = data >= 0x80
    non_ascii = data[is_multibyte]
    offsets = np.append(np.flatnonzero(non_ascii >= 0xC0), len(non_ascii))
    encoded = to_binary_array(non_ascii, offsets).dictionary_encode()
    class_lookup = np.array(
        [
            _classify_character(character)
            for character in encoded.dictionary.to_pylist()
        ],
        np.uint8,
    )
    char_classes[is_multibyte] = np.repeat(
        class_lookup[encoded.indices.to_numpy()], np.diff(offsets)
    )
    return char_classes


@cache
def _classify_character(character: bytes) -> int:
    """Classify a character by probing ``tokenizers``, whose Unicode tables may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character.decode())) == 1:
            return char_class
    return _BLANK


def _build_byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: printable bytes to themselves, the rest from U+0100 up."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(
        sorted(character for character in alphabet if character > "\xff")
    )
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]


def _token_bytes(token: str, byte_decoder: dict[int, int]) -> bytes:
    is_byte_encoded = all(ord(character) in byte_decoder for character in token)
    return (
        token.translate(byte_decoder).encode("latin-1")
        if is_byte_encoded
        else token.encode()
    )


def _validate_tokenizer_settings(settings: dict) -> None:
    model = settings["model"]
    added_tokens = settings["added_tokens"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    decoder = settings["decoder"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == decoder.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and set(ByteLevel.alphabet()) <= set(model["vocab"])
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and len({token["normalized"] for token in added_tokens}) <= 1
    )
    if not is_supported:
        raise ValueError(
            "only a plain byte-level BPE tokenizer without a normalizer will do"
        )
