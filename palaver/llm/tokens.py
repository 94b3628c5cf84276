"""Tokenize texts with a ``tokenizers`` file, caching the token ids of each word.

A byte-level BPE tokenizer pre-tokenizes text at word ends and before spaces, then encodes each
piece independently. Splitting at those boundaries therefore leaves the token ids unchanged, and
most pieces are cache hits. Other tokenizer types bypass the cache and encode whole texts.
"""

from __future__ import annotations

import json
import os
from functools import cache, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from palaver.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
)
from palaver.llm.tasks import (
    Batches,
    Results,
    split_batches_by_bytes,
    select_texts_with_id,
    map_batches,
)
from palaver.llm.words import word_byte_mask

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Larger chunks have fewer distinct pieces per byte.
CHUNK_BYTES = 4 << 20

_MEMORY_BYTES = 16 << 20
_WORDS_PER_CALL = 64
_ENCODE_BATCH_SIZE = 256


class CachingTokenizer:
    """A tokenizer that caches the token ids of previously seen pieces of text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        config = json.loads(definition)
        self._by_pieces = _is_plain_byte_level(config)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        tokens = map(self._tokenizer.id_to_token, range(self.n_ids))
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, without adding special tokens."""
        if not self._by_pieces:
            ids, counts = self._ask(texts)
            return ids, sizes_to_offsets(counts)
        cache_idx, offsets = self._entries(texts)
        counts = np.diff(self._bounds)[cache_idx]
        return (
            self._ids[concat_ranges(self._bounds[cache_idx], counts)],
            sizes_to_offsets(counts)[offsets],
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not self._by_pieces:
            return self._ask(texts)[1]
        cache_idx, offsets = self._entries(texts)
        return np.diff(sizes_to_offsets(np.diff(self._bounds)[cache_idx])[offsets])

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._ids, self._bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _entries(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into pieces; return each piece's cache index and the per-text offsets."""
        if self._known.total_values_length > _MEMORY_BYTES:
            self._forget()
        data, offsets = flatten_bytes(texts)
        split_mask = _find_safe_split_points(data)
        for token in self._added_tokens:
            for text_idx in pc.indices_nonzero(
                pc.match_substring(texts, token)
            ).to_pylist():
                split_mask[offsets[text_idx] : offsets[text_idx + 1]] = False
        split_mask[offsets] = True
        piece_offsets = np.flatnonzero(split_mask)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()

        cache_idx = np.full(len(pieces.dictionary), -1)
        hits = pc.index_in(self._known, pieces.dictionary)
        cache_idx[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = self._learn(pieces.dictionary.take(misses))
        return cache_idx[pieces.indices.to_numpy()], np.searchsorted(
            piece_offsets, offsets
        )

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache new pieces, and return their cache indices."""
        data, offsets = flatten_bytes(pieces)
        in_word = word_byte_mask(data, _alphanumeric_lookup())
        # Pieces like " word" never merge when concatenated, so join them to save tokenizer calls.
        is_word = (data[offsets[:-1]] == ord(" ")) & in_word[offsets[1:] - 1]
        words = pieces.filter(is_word)
        others = pieces.filter(~is_word)
        data, offsets = flatten_bytes(words)
        word_ids, _ = self._ask(
            to_binary_array(data, np.append(offsets[::_WORDS_PER_CALL], len(data)))
        )
        word_ends = np.searchsorted(
            np.cumsum(self._token_bytes[word_ids]), offsets[1:], "right"
        )
        other_ids, counts = self._ask(others)

        cache_idx = np.empty(len(pieces), np.int64)
        cache_idx[np.argsort(~is_word, kind="stable")] = len(self._known) + np.arange(
            len(pieces)
        )
        ends = np.append(word_ends, len(word_ids) + np.cumsum(counts))
        self._bounds = np.append(self._bounds, len(self._ids) + ends)
        self._ids = np.concatenate([self._ids, word_ids, other_ids])
        self._known = pa.concat_arrays([self._known, words, others])
        return cache_idx

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts without the cache; return the concatenated token ids and per-text counts."""
        strings = texts.cast(pa.large_string()).to_pylist()
        id_lists = []
        for start in range(0, len(strings), _ENCODE_BATCH_SIZE):
            batch = strings[start : start + _ENCODE_BATCH_SIZE]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists += [encoding.ids for encoding in encodings]
        counts = np.fromiter(map(len, id_lists), np.int64)
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), counts


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> CachingTokenizer:
    """Return this worker process's tokenizer, whose cache is reused across tasks."""
    # Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingTokenizer(definition)


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``n_tokens`` per row with a ``doc_id``, including an end token. Null text is empty."""
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def count_partition(batches: Batches) -> Results:
        for chunk in split_batches_by_bytes(batches, max_bytes=CHUNK_BYTES):
            yield chunk["doc_id"], encoder_for(tokenizer.value).count(chunk["text"]) + 1

    return map_batches(
        select_texts_with_id(documents),
        count_partition,
        "doc_id bigint, n_tokens bigint",
    )


@cache
def _alphanumeric_lookup() -> np.ndarray:
    """Flag code points a tokenizer is sure to treat as alphanumeric: BMP only, and no marks."""
    return np.array([chr(code_point).isalnum() for code_point in range(0x10000)])


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Mark where non-word ASCII follows a word, or a space or newline follows visible ASCII."""
    in_word = word_byte_mask(data, _alphanumeric_lookup())
    is_ascii = data < 0x80
    is_visible = is_ascii & (data > ord(" "))
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = (
        in_word[:-1] & ~in_word[1:] & is_ascii[1:] | is_visible[:-1] & is_whitespace[1:]
    )
    return split_mask


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        # The vocabulary must cover every byte, and each token's length must equal its byte count.
        and set(ByteLevel.alphabet()) <= set(model["vocab"])
        and all(token["content"].isascii() for token in added_tokens)
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    )
