"""Score toxicity by the likelihood ratio between toxic and non-toxic language models.

Nearly all words in a toxic text are non-toxic, so the toxic model interpolates the Kneser-Ney model
of the toxic examples with that of the non-toxic ones. Every n-gram contributes to the score, but a
text's language or topic does not outweigh the few insults it contains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.llm.kneser_ney import ClassModels, fit_class_models, assign_fold_by_text
from palaver.llm.tasks import (
    Batches,
    Results,
    split_batches_by_bytes,
    select_texts_with_id,
    map_batches,
    text_or_empty,
)
from palaver.llm.words import HashedWords
from palaver.workspace import materialize

# Minimum score at which a text is classified as toxic.
TOXICITY_THRESHOLD = 0.7
# Interpolation weight of the model trained on the toxic examples.
TOXIC_WEIGHT = 0.004

# Added to the word count when normalising, so that one word cannot make a short text score as toxic.
_LENGTH_SMOOTHING_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and a monotonic calibration curve from log-ratio to probability."""

    classes: ClassModels
    ratios: Sequence[float] = (0.0,)
    chances: Sequence[float] = (0.5,)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    n_folds: int = 3,
    max_entries: int = 5_000_000,
) -> ToxicityModel:
    """Fit a toxicity model on the full text of a bounded sample of labelled documents.

    Labels that are neither 0 nor 1, or have no matching document, are ignored. A document with both
    labels is treated as toxic. With no training examples, any text containing a word scores 0.5.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        labels: DataFrame with ``doc_id`` and ``toxic`` columns.
        max_examples: maximum number of labels to sample, by id hash. The sample is broadcast.
        n_folds: number of cross-validation folds. The calibration curve is fitted to out-of-fold
            scores. Scoring uses the mean over all folds' models.
        max_entries: maximum model size. Larger models are rejected because they are broadcast.
    """
    sampled_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(toxic) = 1 AS label"))
        .join(select_texts_with_id(documents), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    broadcast_labels = F.broadcast(materialize(sampled_labels))
    examples = select_texts_with_id(documents).join(broadcast_labels, "doc_id")
    class_models = fit_class_models(examples, n_folds, max_entries)
    broadcast_models = documents.sparkSession.sparkContext.broadcast(class_models)

    def score_out_of_fold(batches: Batches) -> Results:
        for chunk in split_batches_by_bytes(batches):
            words = HashedWords(chunk["text"])
            fold = chunk["fold"].to_numpy()
            log_probs = _log_likelihoods(broadcast_models.value, words)[
                np.arange(len(fold)), fold
            ]
            yield chunk["doc_id"], chunk["label"], _normalised_log_ratio(
                log_probs, words
            )

    folds_df = examples.withColumn("fold", assign_fold_by_text(n_folds))
    scored_df = map_batches(
        folds_df, score_out_of_fold, "doc_id bigint, label boolean, ratio double"
    )
    doc_scores = scored_df.groupBy("doc_id", "label").agg(F.max("ratio")).toArrow()
    broadcast_models.destroy()
    _, is_toxic, log_ratio = (column.to_numpy() for column in doc_scores.columns)
    return ToxicityModel(class_models, *_fit_isotonic_curve(log_ratio, is_toxic))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full text of each document, without truncation.

    Every row is scored, including duplicates and rows with a null id. Other columns are ignored,
    and empty input produces no rows.

    Returns:
        ``doc_id``; ``n_words``; the ``ordinary`` and ``toxic`` log-likelihood per word; their
        length-normalised difference ``log_ratio``; and ``score``, the probability of being toxic.
        A text that is null or has no words is considered non-toxic and gets 0 for every metric.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_partition(batches: Batches) -> Results:
        local_model = broadcast_model.value
        for chunk in split_batches_by_bytes(batches):
            words = HashedWords(chunk["text"])
            log_probs = _log_likelihoods(local_model.classes, words).mean(axis=1)
            log_ratio = _normalised_log_ratio(log_probs, words)
            per_word = log_probs.T / np.maximum(words.counts, 1)
            score = np.interp(log_ratio, local_model.ratios, local_model.chances) * (
                words.counts > 0
            )
            yield chunk["doc_id"], words.counts, *per_word, log_ratio, score

    metrics_schema = (
        "n_words bigint, ordinary double, toxic double, log_ratio double, score double"
    )
    texts = documents.select(F.col("doc_id").cast("long"), text_or_empty())
    return map_batches(texts, score_partition, f"doc_id bigint, {metrics_schema}")


def _log_likelihoods(class_models: ClassModels, words: HashedWords) -> np.ndarray:
    """Return natural log-likelihoods indexed by text, fold and class (non-toxic, toxic)."""
    probs = class_models.probabilities(words)
    probs[..., 1] = TOXIC_WEIGHT * probs[..., 1] + (1 - TOXIC_WEIGHT) * probs[..., 0]
    log_probs = np.zeros((len(words.counts), *probs.shape[1:]))
    has_words = words.counts > 0
    log_probs[has_words] = np.add.reduceat(
        np.log(probs, out=probs), words.bounds[:-1][has_words]
    )
    return log_probs


def _normalised_log_ratio(log_probs: np.ndarray, words: HashedWords) -> np.ndarray:
    return (log_probs[:, 1] - log_probs[:, 0]) / (
        words.counts + _LENGTH_SMOOTHING_WORDS
    )


def _fit_isotonic_curve(
    log_ratio: np.ndarray, is_toxic: np.ndarray
) -> list[tuple[float, ...]]:
    """Fit an isotonic regression and return the log-ratios and probabilities at its breakpoints.

    Unlike a logistic curve, it is not flattened by a few mislabelled examples. The result is empty
    if there are no examples.
    """
    values, value_idx, counts = np.unique(
        log_ratio, return_inverse=True, return_counts=True
    )
    blocks: list[tuple] = []
    for value, n_toxic, n in zip(values, np.bincount(value_idx, is_toxic), counts):
        start = value
        while blocks and blocks[-1][2] / blocks[-1][3] >= n_toxic / n:
            start, _, prev_n_toxic, prev_n = blocks.pop()
            n_toxic, n = n_toxic + prev_n_toxic, n + prev_n
        blocks.append((start, value, n_toxic, n))
    return list(
        zip(*((x, n_toxic / n) for *endpoints, n_toxic, n in blocks for x in endpoints))
    )
