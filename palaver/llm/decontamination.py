"""Detect benchmark items in training documents, including edited or reworded copies.

Rare word n-grams from the items serve as seeds: long ones are more selective, while short ones
survive dense edits. A hash join finds the seeds in the documents, and two hits that imply about the
same item start position define a candidate passage. Word-level Smith-Waterman local alignment then
scores the passage against the item.

An n-gram's rarity is estimated from the corpus frequencies of its words. Its own count is
unsuitable: an item that leaked into thousands of documents would have no rare n-grams left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.graph.forest import union_all
from palaver.llm.arrays import (
    lookup_sorted,
    mix64,
    parent_indices,
    slice_by_size,
    concat_ranges,
    find_run_offsets,
)
from palaver.llm.tasks import (
    Batches,
    Results,
    split_batches_by_bytes,
    select_texts_with_id,
    map_batches,
    columns_to_numpy,
    staged,
)
from palaver.llm.words import HashedWords
from palaver.workspace import materialize

# Alignment score for a matching word, and the penalty for a substitution, insertion or deletion.
MATCH, EDIT = 2, 1

_LEAKS_SCHEMA = (
    "doc_id bigint, item_id bigint, score double, first_word bigint, end_word bigint"
)
# Minimum denominator for word frequencies; otherwise every word in a tiny corpus would look common.
_SMALL_CORPUS_THRESHOLD = 100_000


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak detection and seed n-gram selection.

    Attributes:
        min_score: the fraction of a perfect alignment score that a passage must reach.
        min_words: the score must also be worth this many matching words, or all of a shorter item.
        enough_words: a score worth this many matching words is a leak regardless of item length.
        seed_lengths: seed n-gram lengths in words. An item shorter than the longest seed cannot be
            distinguished from ordinary text.
        max_seed_rate: the maximum expected chance occurrences of a rare n-gram per word of text.
        max_seed_items: an n-gram found in more items than this is template text, and not rare.

    Every item keeps at least the rarer half of its n-grams of each length as seeds.
    """

    min_score: float = 0.5
    min_words: int = 8
    enough_words: int = 25
    seed_lengths: tuple[int, ...] = (2, 3)
    max_seed_rate: float = 1e-7
    max_seed_items: int = 20

    def needed_points(self, n_words: int) -> float:
        """Return the minimum raw alignment score that counts as a leak for an item of this length."""
        required_words = min(
            max(self.min_score * n_words, self.min_words), self.enough_words, n_words
        )
        return MATCH * required_words


@staged
def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return the best alignment of each document with each benchmark item that leaked into it.

    Case and punctuation are ignored. Null and empty texts match nothing, rows with a null id are
    dropped, and duplicate rows count once. Ties go to the first passage. Texts may have any length,
    other columns are ignored, and the result is empty if either input is empty.

    Args:
        documents: ``doc_id`` and ``text``.
        items: the benchmark's ``item_id`` and ``text``.
        rules: the leak detection thresholds.
        block_bytes: the benchmark is broadcast in blocks of about this size, and the documents are
            scanned twice per block. They are never shuffled.

    Returns:
        ``doc_id``, ``item_id``, ``score`` (1 for a verbatim copy), and the passage's 0-based word
        offsets in the document, ``first_word`` (inclusive) and ``end_word`` (exclusive).
    """
    texts, items = (
        select_texts_with_id(documents),
        select_texts_with_id(items, "item_id").distinct(),
    )
    n_blocks = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    block_leaks = [
        _scan_for_leaks(texts, items.filter(block_id == i).toArrow(), rules)
        for i in range(n_blocks)
    ]
    best_match = F.expr(
        "min_by((score, first_word, end_word), (-score, first_word, end_word)) AS best"
    )
    leaks = union_all(block_leaks).groupBy("doc_id", "item_id").agg(best_match)
    return leaks.select("doc_id", "item_id", "best.*")


def find_remaining_leaks(
    documents: DataFrame, items: DataFrame, leaks: DataFrame, min_words: int = 4
) -> DataFrame:
    """Return the ``leaks`` from earlier document versions that are still at least partly present.

    Trimming a text can leave a fragment that is too short to detect but still reveals the item.
    Since the pairs to check are known, a score worth ``min_words`` matching words is enough here.
    Null, empty and duplicate rows are handled as in ``find_leaks``. The result has ``doc_id``,
    ``item_id`` and ``score``.
    """

    def score_pairs(batches: Batches) -> Results:
        for chunk in split_batches_by_bytes(batches):
            doc_words, item_words = HashedWords(chunk["text"]), HashedWords(
                chunk["item"]
            )
            sequences = (
                np.split(words.hashes, words.bounds[1:-1])
                for words in (item_words, doc_words)
            )
            raw_scores = np.array([align(*pair)[0] for pair in zip(*sequences)])
            leak_idx = np.flatnonzero(raw_scores >= MATCH * max(min_words, 1))
            scores = raw_scores[leak_idx] / (MATCH * item_words.counts[leak_idx])
            yield chunk["doc_id"].take(leak_idx), chunk["item_id"].take(
                leak_idx
            ), scores

    item_texts = (
        select_texts_with_id(items, "item_id").distinct().toDF("item_id", "item")
    )
    candidates = materialize(
        leaks.select("doc_id", "item_id").join(item_texts, "item_id")
    )
    pairs = select_texts_with_id(documents).join(candidates, "doc_id")
    remaining_leaks = map_batches(
        pairs, score_pairs, "doc_id bigint, item_id bigint, score double"
    )
    return remaining_leaks.groupBy("doc_id", "item_id").agg(
        F.max("score").alias("score")
    )


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Return the best local alignment's raw score and its earliest end offset in the passage."""
    gap_penalties = EDIT * np.arange(len(passage) + 1)
    row, best = np.zeros((2, len(passage) + 1), np.int64)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH, -EDIT)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] - EDIT), 0)
        # Horizontal gaps reduce to a running maximum once the linear gap penalty is factored out.
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        np.maximum(best, row, out=best)
    return int(best.max()), int(best.argmax())


class _HashSet:
    """A sorted set of hashes with a bitmap prefilter that cheaply rejects most non-members."""

    def __init__(self, hashes: np.ndarray):
        sorted_hashes = np.sort(hashes)
        self.bounds = find_run_offsets(sorted_hashes)
        self.values = sorted_hashes[self.bounds[:-1]]
        self._mask = (32 << len(self.values).bit_length()) - 1
        self._bitmap = np.zeros(self._mask // 8 + 1, np.uint8)
        np.bitwise_or.at(self._bitmap, *self._slots(self.values))

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hashes found in the set, and their indices in ``values``."""
        byte_idx, bit_mask = self._slots(hashes)
        candidates = np.flatnonzero(self._bitmap[byte_idx] & bit_mask)
        value_idx = lookup_sorted(self.values, hashes[candidates])
        return candidates[value_idx >= 0], value_idx[value_idx >= 0]

    def _slots(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slot = hashes.view(np.int64) & self._mask
        return slot >> 3, np.uint8(1) << (slot & 7).astype(np.uint8)


class _SeedIndex:
    """An index of the rare n-grams in a block of items, used as the build side of a hash join."""

    def __init__(
        self,
        ids: np.ndarray,
        words: HashedWords,
        word_freqs: np.ndarray,
        rules: LeakRules,
    ):
        self.ids, self.rules = ids, rules
        self.words = words.hashes
        self.bounds = words.bounds
        self.lengths = words.counts
        seeds = (
            _select_rare_ngrams(words, n, word_freqs, rules) for n in rules.seed_lengths
        )
        ngrams, positions, item_idx = map(np.concatenate, zip(*seeds))
        order = np.argsort(ngrams)
        self.grams = _HashSet(ngrams)
        self.item = item_idx[order]
        self.offset = positions[order] - self.bounds[self.item]
        self.needed_hits = np.minimum(np.bincount(self.item, minlength=len(ids)), 2)

    def leaks(self, doc_ids: np.ndarray, words: HashedWords) -> Iterator[tuple]:
        """Yield a ``_LEAKS_SCHEMA`` row for each leak in the given documents."""
        for doc_idx, item_idx, start, end in self._passages(words):
            item_words = self.words[self.bounds[item_idx] : self.bounds[item_idx + 1]]
            raw_score, end_offset = align(item_words, words.hashes[start:end])
            if raw_score >= self.rules.needed_points(len(item_words)):
                # Align in reverse from the end of the match to find where it starts.
                _, match_length = align(
                    item_words[::-1], words.hashes[start : start + end_offset][::-1]
                )
                end_word = start + end_offset - words.bounds[doc_idx]
                score = raw_score / (MATCH * len(item_words))
                yield doc_ids[doc_idx], self.ids[
                    item_idx
                ], score, end_word - match_length, end_word

    def _passages(self, words: HashedWords) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(doc_idx, item_idx, start, end)`` for each passage with enough aligned seed hits."""
        ngrams, positions = map(
            np.concatenate, zip(*map(words.ngrams, self.rules.seed_lengths))
        )
        matched, ngram_idx = self.grams.probe(ngrams)
        order = np.argsort(positions[matched])
        hit_positions = positions[matched[order]]
        ngram_idx = ngram_idx[order]
        fanout = self.grams.bounds[ngram_idx + 1] - self.grams.bounds[ngram_idx]
        hit_docs = np.searchsorted(words.bounds, hit_positions, "right") - 1
        pairs_per_doc = np.bincount(hit_docs, fanout, len(words.counts)).astype(
            np.int64
        )
        for doc_slice in slice_by_size(pairs_per_doc, 1 << 20):
            hits = slice(*np.searchsorted(hit_docs, [doc_slice.start, doc_slice.stop]))
            seed_idx = concat_ranges(self.grams.bounds[ngram_idx[hits]], fanout[hits])
            # The item's implied start position, assuming no insertions or deletions before the seed.
            diagonal = (
                np.repeat(hit_positions[hits], fanout[hits]) - self.offset[seed_idx]
            )
            joined = np.stack(
                [diagonal, self.item[seed_idx], np.repeat(hit_docs[hits], fanout[hits])]
            )
            diagonal, item_idx, doc_idx = joined[:, np.lexsort(joined)]
            slack = self.lengths[item_idx] // 2
            band_offsets = find_run_offsets(
                doc_idx, item_idx, np.cumsum(np.diff(diagonal, prepend=0) > slack)
            )
            first = band_offsets[:-1]
            last = band_offsets[1:] - 1
            has_enough_hits = np.diff(band_offsets) >= self.needed_hits[item_idx[first]]
            first = first[has_enough_hits]
            last = last[has_enough_hits]
            doc_idx = doc_idx[first]
            item_idx = item_idx[first]
            slack = slack[first]
            start = np.maximum(diagonal[first] - slack, words.bounds[doc_idx])
            end = np.minimum(
                diagonal[last] + self.lengths[item_idx] + slack,
                words.bounds[doc_idx + 1],
            )
            yield from zip(doc_idx, item_idx, start, end)


def _select_rare_ngrams(
    words: HashedWords, n: int, word_freqs: np.ndarray, rules: LeakRules
) -> list[np.ndarray]:
    """Return the hash, position and item index of each seed of ``n`` words."""
    ngrams, positions = words.ngrams(n)
    item_idx = parent_indices(words.counts)[positions]
    _, unique_idx = np.unique(ngrams + mix64(item_idx), return_index=True)
    unique_idx = unique_idx[
        words.counts[item_idx[unique_idx]] >= max(rules.seed_lengths)
    ]
    ngrams, positions, item_idx = (
        ngrams[unique_idx],
        positions[unique_idx],
        item_idx[unique_idx],
    )

    expected_rate = np.prod(
        [word_freqs[positions + offset] for offset in range(n)], axis=0
    )
    _, ngram_idx, items_per_ngram = np.unique(
        ngrams, return_inverse=True, return_counts=True
    )
    is_template = items_per_ngram[ngram_idx] > rules.max_seed_items
    ngrams_per_item = np.bincount(item_idx, minlength=len(words.counts))
    rank = np.empty(len(ngrams), np.int64)
    rank[np.lexsort((positions, expected_rate, is_template, item_idx))] = concat_ranges(
        0, ngrams_per_item
    )
    is_rare = (expected_rate <= rules.max_seed_rate) & ~is_template
    return [
        column[is_rare | (2 * rank < ngrams_per_item[item_idx])]
        for column in (ngrams, positions, item_idx)
    ]


def _scan_for_leaks(texts: DataFrame, items: pa.Table, rules: LeakRules) -> DataFrame:
    words = HashedWords(items["text"].combine_chunks())
    word_freqs = _compute_word_frequencies(texts, words.hashes)
    seed_index = _SeedIndex(items["item_id"].to_numpy(), words, word_freqs, rules)
    broadcast_index = texts.sparkSession.sparkContext.broadcast(seed_index)

    def scan_partition(batches: Batches) -> Results:
        for chunk in split_batches_by_bytes(batches):
            if rows := list(
                broadcast_index.value.leaks(
                    *columns_to_numpy(chunk, "doc_id"), HashedWords(chunk["text"])
                )
            ):
                yield [list(column) for column in zip(*rows)]

    return map_batches(texts, scan_partition, _LEAKS_SCHEMA)


def _compute_word_frequencies(texts: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """Return the relative corpus frequency of each given word hash."""
    vocabulary = _HashSet(hashes)
    vocab_size = len(vocabulary.values)
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count_words(batches: Batches) -> Results:
        # The last element holds the total word count.
        counts = np.zeros(vocab_size + 1, np.int64)
        for chunk in split_batches_by_bytes(batches):
            chunk_hashes = HashedWords(chunk["text"]).hashes
            np.add.at(counts, broadcast_vocab.value.probe(chunk_hashes)[1], 1)
            counts[vocab_size] += len(chunk_hashes)
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = (
        map_batches(texts, count_words, "word bigint, n bigint")
        .groupBy("word")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(vocab_size + 1)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts[lookup_sorted(vocabulary.values, hashes)] / max(
        counts[vocab_size], _SMALL_CORPUS_THRESHOLD
    )
