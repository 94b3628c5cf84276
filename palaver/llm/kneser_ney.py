"""Two interpolated Kneser-Ney language models, one per class, that back off to shared counts.

Each model interpolates its class's bigram counts, its unigram counts, and finally a shared
distribution based on how many classes contain the word::

    P(word | context) = discounted(context, word) + backoff(context) * P(word)
    P(word)           = discounted(word) + backoff * shared(word)

``discounted`` is the class's count minus a discount, divided by its total, and ``backoff`` is the
remaining probability mass. All counts are continuation counts: a bigram counts once per distinct
preceding word, a word once per distinct context, and in ``shared`` once per class. A text that is
duplicated a million times therefore contributes no more than a single copy.

Rare words with the same stem are pooled into one entry, which also covers unseen forms of that
stem. Stems that are still rare are pooled into the unknown word. Words are identified by 31 bits of
their hash.

For cross-validation, a single pass computes counts for several such model pairs, each holding out
one fold of the examples. Arrays are therefore indexed by entry, fold and class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palaver.graph.forest import union_all
from palaver.llm.arrays import lookup_sorted, mix64
from palaver.llm.tasks import (
    Batches,
    Results,
    split_batches_by_bytes,
    map_batches,
    columns_to_numpy,
    staged,
)
from palaver.llm.words import HashedWords
from palaver.workspace import materialize, scratch_scope

DISCOUNT = 0.75
STEM_LENGTH = 4
# Below these counts, summed over both classes, a word is rare and a bigram backs off to its last word.
MIN_WORD_COUNT, MIN_PAIR_COUNT = 4, 8


class ClassModels:
    """Language models for classes 0 and 1. The last row of each table is used for unknown keys."""

    def __init__(self, counts: pa.Table, n_folds: int):
        kinds = ("total", "stem", "word", "context", "pair")
        totals, stems, words, contexts, bigrams = (
            _CountTable(counts, kind, n_folds) for kind in kinds
        )
        self._stems = stems.keys
        self._words = words.keys
        self._pairs = bigrams.keys
        zero_row = np.zeros((1, n_folds, 2))

        word_counts = _apply_min_count(words.n, MIN_WORD_COUNT)
        stem_idx = lookup_sorted(stems.keys, words.parents)
        np.subtract.at(stems.n, stem_idx, word_counts)
        stem_counts = _apply_min_count(stems.n, MIN_WORD_COUNT)
        unknown_counts = (
            totals.n.sum(axis=0) - word_counts.sum(axis=0) - stem_counts.sum(axis=0)
        )
        probs = _word_probabilities(
            np.concatenate([word_counts, stem_counts, [unknown_counts]])
        )
        word_probs, stem_probs, unknown_probs = np.split(probs, [len(word_counts), -1])
        stem_probs = np.where(
            stem_counts.any(axis=2, keepdims=True), stem_probs, unknown_probs
        )
        word_probs = np.where(
            word_counts.any(axis=2, keepdims=True), word_probs, stem_probs[stem_idx]
        )
        self._of_stem = np.concatenate([stem_probs, unknown_probs])
        self._of_word = np.concatenate([word_probs, zero_row])

        context_totals = contexts.n[lookup_sorted(contexts.keys, bigrams.parents)]
        bigram_probs = _discounted_probabilities(
            _apply_min_count(bigrams.n, MIN_PAIR_COUNT), context_totals
        )
        self._of_pair, self._rest = np.concatenate(
            [bigram_probs, zero_row]
        ), np.ones_like(self._of_word)
        # A bigram's first word has at least as many contexts as the bigram, so it is in the word table.
        np.subtract.at(
            self._rest, lookup_sorted(words.keys, bigrams.parents), bigram_probs
        )

    def probabilities(self, words: HashedWords) -> np.ndarray:
        """Return the probability of each word given the previous word, by fold and class."""
        word_keys = _truncate_hashes(words.hashes)
        word_idx = lookup_sorted(self._words, word_keys)
        probs = self._of_word.take(word_idx, axis=0)
        oov_positions = np.flatnonzero(word_idx < 0)
        probs[oov_positions] = self._of_stem[
            lookup_sorted(
                self._stems, _truncate_hashes(words.stems(STEM_LENGTH, oov_positions))
            )
        ]
        probs *= self._rest.take(_lag_within_text(word_idx, words, -1), axis=0)
        bigram_idx = lookup_sorted(
            self._pairs, _lag_within_text(word_keys, words) << 32 | word_keys
        )
        probs += self._of_pair.take(bigram_idx, axis=0)
        return probs


def assign_fold_by_text(n_folds: int) -> Column:
    """Assign a fold by hashing the text, so that duplicates land in the same fold."""
    return F.crc32(F.col("text").cast("binary")) % n_folds


def fit_class_models(
    examples: DataFrame, n_folds: int = 1, max_entries: int = 5_000_000
) -> ClassModels:
    """Fit the models on all examples, which need a ``text`` and a boolean ``label`` column.

    Each fold's models are trained on all other folds, or on all examples if there is only one fold.

    Raises:
        ValueError: the count tables exceed ``max_entries`` and are too large to broadcast.
    """
    if not 1 <= n_folds <= 15:
        raise ValueError(f"there can be 1 to 15 folds, not {n_folds}")
    with scratch_scope():
        counts_df = _count(examples, n_folds)
        if (n_entries := counts_df.count()) > max_entries:
            raise ValueError(
                f"the models need {n_entries} entries, but max_entries is {max_entries}"
            )
        return ClassModels(counts_df.toArrow(), n_folds)


class _CountTable:
    """The counts of a single ``kind``, sorted by key."""

    def __init__(self, counts: pa.Table, kind: str, n_folds: int):
        rows = (
            counts.filter(pc.equal(counts["kind"], kind))
            .sort_by("key")
            .drop_columns("kind")
        )
        self.keys, self.parents, *counts_by_model = (
            column.to_numpy() for column in rows.columns
        )
        self.n = np.stack(counts_by_model, axis=1).reshape(-1, n_folds, 2)


def _apply_min_count(counts: np.ndarray, min_count: int) -> np.ndarray:
    return counts * (counts.sum(axis=2, keepdims=True) >= min_count)


def _discounted_probabilities(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.maximum(counts - DISCOUNT, 0) / np.maximum(totals, 1)


def _word_probabilities(counts: np.ndarray) -> np.ndarray:
    discounted = _discounted_probabilities(counts, counts.sum(axis=0))
    shared_counts = (counts > 0).sum(axis=2, keepdims=True)
    # Give the unknown word a nonzero probability even if it was never observed.
    shared_counts[-1] = np.maximum(shared_counts[-1], 1)
    return discounted + (
        1 - discounted.sum(axis=0)
    ) * shared_counts / shared_counts.sum(axis=0)


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Truncate hashes to 31 bits, so that a bigram key fits in a positive long."""
    return (hashes >> 33).view(np.int64)


def _lag_within_text(
    values: np.ndarray, words: HashedWords, fill_value: int = 0
) -> np.ndarray:
    """Return the previous word's value for each word, or ``fill_value`` at the start of a text."""
    shifted = np.append(fill_value, values)
    shifted[words.bounds] = fill_value
    return shifted[:-1]


def _count_trigrams(batches: Batches) -> Results:
    """Yield each chunk's distinct trigrams, with a bitmask of the models that they train."""
    for chunk in split_batches_by_bytes(batches):
        words = HashedWords(chunk["text"])
        word_keys = _truncate_hashes(words.hashes)
        context_keys = _lag_within_text(word_keys, words)
        bigram_keys = context_keys << 32 | word_keys
        preceding_keys = _lag_within_text(context_keys, words)
        model_masks = np.repeat(*columns_to_numpy(chunk, "models"), words.counts)
        _, unique_idx = np.unique(
            mix64(bigram_keys) + mix64(~(preceding_keys << 32 | model_masks)),
            return_index=True,
        )
        yield bigram_keys[unique_idx], preceding_keys[unique_idx], _truncate_hashes(
            words.stems(STEM_LENGTH, unique_idx)
        ), model_masks[unique_idx]


@staged
def _count(examples: DataFrame, n_folds: int) -> DataFrame:
    """Compute counts by ``kind`` and ``key``. ``parent`` is a word's stem or a bigram's context."""
    # Each model has the index 2 * fold + class, which is also its bit in the ``models`` bitmask.
    count_columns = [f"n{model}" for model in range(2 * n_folds)]
    held_out_bit = "shiftleft(1, 2 * int(fold))" if n_folds > 1 else "0"
    mask_expr = f"shiftleft({sum(4**fold for fold in range(n_folds))} - {held_out_bit}, int(label))"
    training_df = examples.withColumn("fold", assign_fold_by_text(n_folds)).selectExpr(
        "text", f"{mask_expr} models"
    )
    bigrams_df = materialize(
        map_batches(
            training_df,
            _count_trigrams,
            "pair bigint, before int, stem int, models int",
        )
        .repartition("pair")
        .groupBy("pair", "stem", "before")
        .agg(F.expr("bit_or(models) AS models"))
        .groupBy("pair", "stem")
        .agg(
            *(
                F.expr(f"sum(getbit(models, {n})) AS {name}")
                for n, name in enumerate(count_columns)
            )
        )
    )

    def sum_by_key(
        df: DataFrame, key: str, parent: str = "0L", count_template: str = "{}"
    ) -> DataFrame:
        sums = (
            F.expr(f"sum({count_template.format(name)}) AS {name}")
            for name in count_columns
        )
        return df.groupBy(F.expr(f"{key} AS key")).agg(
            F.expr(f"min({parent}) AS parent"), *sums
        )

    max_fold_count = f"greatest(0, {', '.join(map(' + '.join, zip(count_columns[::2], count_columns[1::2])))})"
    is_frequent = f"{max_fold_count} >= {MIN_WORD_COUNT}"
    context_expr = "shiftright(pair, 32)"
    frequent_bigrams_df = bigrams_df.filter(f"{max_fold_count} >= {MIN_PAIR_COUNT}")
    words_df = materialize(
        sum_by_key(bigrams_df, "pair & 4294967295", "bigint(stem)", "least({}, 1)")
    )
    counts_by_kind = {
        "pair": frequent_bigrams_df.selectExpr(
            "pair AS key", f"{context_expr} AS parent", *count_columns
        ),
        "context": sum_by_key(bigrams_df, context_expr).join(
            frequent_bigrams_df.selectExpr(f"{context_expr} AS key"), "key", "semi"
        ),
        "word": words_df.filter(is_frequent),
        "stem": sum_by_key(words_df, "parent").filter(is_frequent),
        "total": sum_by_key(words_df, "0L"),
    }
    return union_all(
        [
            counts_df.withColumn("kind", F.lit(kind))
            for kind, counts_df in counts_by_kind.items()
        ]
    )
