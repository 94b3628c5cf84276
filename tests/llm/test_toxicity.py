"""Tests for per-class language models and toxicity scoring. The "grrr..." insults are synthetic."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from palaver.llm import jobs
from palaver.llm.kneser_ney import fit_class_models
from palaver.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from palaver.llm.words import HashedWords
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, create_test_df

COMMON_WORDS = [f"w{n:03d}" for n in range(200)]


def random_message(seed, n_words, *phrases):
    rng = random.Random(seed)
    words = rng.choices(COMMON_WORDS, k=n_words)
    for phrase in phrases:
        words.insert(rng.randint(0, len(words)), phrase)
    return " ".join(words)


def labels(spark, rows):
    return create_test_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def examples():
    """Return (text, is_toxic) pairs.

    Toxic texts contain an insult, or a bigram whose words occur separately in clean texts.
    """
    texts = [random_message(n, 60, "shut", "up", "shut", "up") for n in range(300)]
    texts += [random_message(n, 60, "grrra", f"grrr{n}") for n in range(300, 330)]
    texts += [random_message(n, 60, "shut up", "shut up") for n in range(330, 360)]
    return [(text, n >= 300) for n, text in enumerate(texts)]


def build_reference_model(examples):
    """Build dict-based Kneser-Ney models and return a ``probability(label, context, word)`` function."""
    trigrams = {
        (int(label), *words[i : i + 3])
        for words, label in (
            (("", "", *text.split()), label) for text, label in examples
        )
        for i in range(len(words) - 2)
    }
    bigram_counts = Counter(
        (label, context, word) for label, _, context, word in trigrams
    )
    word_counts = Counter(word for _, _, word in bigram_counts)
    stem_counts = Counter(
        word[:4] for _, _, word in bigram_counts if word_counts[word] < 4
    )

    def to_token(word):
        return (
            word
            if word_counts[word] >= 4
            else f"{word[:4]}*" if stem_counts[word[:4]] >= 4 else "?"
        )

    token_counts = Counter((label, to_token(word)) for label, _, word in bigram_counts)
    base_counts = Counter(token for _, token in token_counts) | Counter("?")

    def interpolate(counts, total, key, lower_order_prob):
        discounted = {token: max(n - 0.75, 0) / total for token, n in counts.items()}
        return (
            discounted.get(key, 0) + (1 - sum(discounted.values())) * lower_order_prob
        )

    def probability(label, context, word):
        class_counts = {
            token: n
            for (token_label, token), n in token_counts.items()
            if token_label == label
        }
        base_prob = base_counts[to_token(word)] / base_counts.total()
        unigram_prob = interpolate(
            class_counts, sum(class_counts.values()), to_token(word), base_prob
        )
        next_word_counts = {
            w: n for w in word_counts if (n := bigram_counts[label, context, w])
        }
        frequent_counts = {
            w: n
            for w, n in next_word_counts.items()
            if n + bigram_counts[1 - label, context, w] >= 8
        }
        return interpolate(
            frequent_counts, sum(next_word_counts.values()), word, unigram_prob
        )

    return probability


def test_probabilities_match_reference_model(spark, examples):
    rng = random.Random(0)
    vocab = [f"x{n}" for n in range(3000)]
    weights = [1 / n for n in range(1, 3001)]
    zipf_texts = [" ".join(rng.choices(vocab, weights, k=80)) for _ in range(101)]
    rows = [
        *examples[250:],
        *((text, n % 4 == 0) for n, text in enumerate(zipf_texts[1:])),
    ]
    labeled_df = create_test_df(spark, rows, "text string, label boolean")
    words = (
        f"{zipf_texts[0]} shut up grrra grrrnew never {random_message(-1, 20)}".split()
    )
    actual = fit_class_models(labeled_df, 3).probabilities(
        HashedWords(pa.array([" ".join(words)]))
    )
    for fold in range(3):
        reference = build_reference_model(
            [row for row in rows if zlib.crc32(row[0].encode()) % 3 != fold]
        )
        expected = [
            [reference(0, *bigram), reference(1, *bigram)]
            for bigram in zip(["", *words], words)
        ]
        np.testing.assert_allclose(actual[:, fold], expected, rtol=1e-9)
    with pytest.raises(ValueError, match="max_entries is 100"):
        fit_class_models(labeled_df, max_entries=100)


def test_detects_toxicity_from_threefold_word_frequency_difference(spark):
    rng = random.Random(0)
    weights = [[1] * 200, [3] * 20 + [1] * 180]
    rows = [
        (n, " ".join(rng.choices(COMMON_WORDS, weights[n % 2], k=200)))
        for n in range(1400)
    ]
    model = fit_toxicity(
        documents(spark, rows), labels(spark, [(n, n % 2) for n in range(1000)])
    )
    scores = score_toxicity(documents(spark, rows[1000:]), model).collect()
    flagged_by_label = Counter(
        row.doc_id % 2 for row in scores if row.score >= TOXICITY_THRESHOLD
    )
    assert flagged_by_label[1] >= 180 and flagged_by_label[0] <= 4


def test_class_probabilities_sum_to_one_and_ignore_duplicates(spark, examples):
    model, model_with_duplicates = (
        fit_class_models(create_test_df(spark, rows, "text string, label boolean"))
        for rows in (examples, examples + examples[-1:] * 500)
    )
    # Two out-of-vocabulary words: one with the stem shared by the rare words, one with an unknown stem.
    vocab = [*COMMON_WORDS, "shut", "up", "grrra"]
    oov_words = ["grrrzz", "zzzz"]
    for context in ("shut", "w001", "never"):
        texts = HashedWords(
            pa.array([f"{context} {word}" for word in vocab + oov_words])
        )
        probs = model.probabilities(texts)[1::2, 0]
        assert probs.min() > 0 and probs.sum(axis=0) == pytest.approx([1, 1])
        assert np.array_equal(
            model.probabilities(texts), model_with_duplicates.probabilities(texts)
        )


def test_flags_toxic_words_variants_and_phrases_and_scores_edge_case_rows(
    spark, examples
):
    label_rows = [(n, int(label)) for n, (_, label) in enumerate(examples)]
    label_rows += [
        label_rows[0],
        (1, None),
        (2, 7),
        (None, 1),
        (9999, 1),
        (300, 0),
        (1000, 0),
    ]
    train_df = documents(
        spark, [*enumerate(text for text, _ in examples), (1000, None)]
    )
    model = fit_toxicity(train_df, labels(spark, label_rows))

    toxic = [
        random_message(-1, 50, word, word) for word in ("GRRRA!", "grrrnew", "shut up")
    ]
    toxic.append(
        random_message(-2, 30_000) + " " + random_message(-3, 0, *["grrra"] * 1200)
    )
    clean = [
        random_message(-4, 50, "up", "shut"),
        random_message(-5, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [(1, text) for text in toxic] + [(None, text) for text in clean]
    scores = score_toxicity(documents(spark, rows), model).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert all((row.score >= TOXICITY_THRESHOLD) == (row.doc_id == 1) for row in scores)
    assert all(row[1:] == (0, 0, 0, 0, 0) for row in scores if not row.n_words)


@pytest.mark.parametrize(("rated", "score"), [([], 0.5), ([(1, 0)], 0)])
def test_flags_nothing_without_toxic_training_examples(spark, rated, score):
    docs_df = documents(spark, [(1, random_message(0, 500))])
    model = fit_toxicity(docs_df, labels(spark, rated))
    assert score_toxicity(docs_df, model).first().score == pytest.approx(
        score, abs=0.01
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_classifies_held_out_documents(spark, medium_dir):
    scores = jobs.toxicity_scores(spark, medium_dir).collect()
    true_labels = dict(
        jobs.read_corpus_table(spark, medium_dir, "labels").drop("quality").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scores)
    predictions_by_label = {
        label: [
            row.predicted
            for row in scores
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    }
    assert (
        np.mean(predictions_by_label[0]) <= 0.01
        and np.mean(predictions_by_label[1]) >= 0.8
    )
