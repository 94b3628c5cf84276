"""Test that topic models recover planted topics and produce coherent topics on typical chats."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.ml.clustering import LDA

from palaver.learning import topics
from palaver.learning.topics import TopicModel, TopicOptions, choose_topic_count
from palaver.plans.definitions import build_reference_query
from palaver.plans.learning import jobs
from palaver.workspace import materialize
from tests.builders import make_df, collect_sorted
from tests.compare import fetch_sql_rows

TERM_COUNT_SCHEMA = "chat_id bigint, day date, term string, n bigint"
SUBJECTS = ["food", "sport", "work"]
DAY = date(2024, 1, 1)


@pytest.fixture(scope="module")
def planted(spark):
    """Return term counts for three synthetic chats, each drawn from a different topic."""
    rng = random.Random(3)
    rows = [
        (chat_id, DAY + timedelta(day_offset), f"{subject}{term}", n)
        for chat_id, subject in enumerate(SUBJECTS)
        for day_offset in range(60)
        for term, n in Counter(rng.choices(range(25), k=20)).items()
    ]
    return make_df(spark, TERM_COUNT_SCHEMA, rows)


@pytest.fixture(scope="module")
def model(planted):
    return TopicModel.fit(planted, TopicOptions(topics=3))


@pytest.fixture(scope="module")
def typical(medium_dir):
    documents = defaultdict(Counter)
    for chat_id, _, day, term in fetch_sql_rows(
        medium_dir, build_reference_query("message_terms")
    ):
        if day is not None:
            documents[chat_id, day][term] += 1
    return documents


def test_recovers_planted_topics(model, planted):
    dominant_topics = collect_sorted(
        model.chat_topics(planted).filter("share > 0.8"), "chat_id", "gist"
    )
    assert len(dominant_topics) == 3
    for chat_id, top_terms in dominant_topics:
        assert all(term.startswith(SUBJECTS[chat_id]) for term in top_terms.split())


def test_loaded_model_scores_new_days_and_returns_null_when_out_of_vocabulary(
    spark, model, tmp_path
):
    model.save(str(tmp_path))
    loaded_model = TopicModel.load(spark, str(tmp_path))
    assert collect_sorted(loaded_model.terms()) == collect_sorted(model.terms())
    documents_df = make_df(
        spark,
        TERM_COUNT_SCHEMA,
        [(1, DAY, "food1", 9), (1, DAY, "new", 1), (2, DAY, "new", 4)],
    )
    scored_row, unscored_row = collect_sorted(loaded_model.main_topics(documents_df))
    assert (
        scored_row[2] == 10 and scored_row[4] > 0.8 and scored_row[5].startswith("food")
    )
    assert unscored_row == (2, DAY, 4, None, None, None)


def test_model_fit_on_empty_corpus_has_no_terms_or_topics(spark, planted):
    empty_model = TopicModel.fit(planted.limit(0))
    assert collect_sorted(empty_model.terms()) == []
    assert collect_sorted(
        empty_model.main_topics(planted).select("topic", "gist").distinct()
    ) == [(None, None)]


def test_planted_topic_count_has_lowest_perplexity(planted):
    scores = collect_sorted(
        choose_topic_count(planted, sizes=(2, 3)), "n_topics", "perplexity", "chosen"
    )
    assert [(n, chosen) for n, _, chosen in scores] == [(2, False), (3, True)]
    # Each planted topic has 25 equally likely terms.
    assert 25 <= scores[1][1] < 30


def test_terms_within_a_topic_co_occur(spark, medium_dir, typical):
    term_rows = collect_sorted(jobs.topic_terms(spark, medium_dir))
    assert [row[:2] for row in term_rows] == [
        (t, rank) for t in range(10) for rank in range(1, 11)
    ]
    same_topic_pairs = set()
    for topic in range(10):
        terms, weights = zip(*(row[2:] for row in term_rows if row[0] == topic))
        assert list(weights) == sorted(weights, reverse=True)
        assert 0 < weights[-1] < sum(weights) <= 1
        same_topic_pairs.update(combinations(sorted(terms), 2))
    docs_by_term = {
        row[2]: {key for key, terms in typical.items() if row[2] in terms}
        for row in term_rows
    }
    assert len(docs_by_term) >= 50

    def mean_jaccard(pairs) -> float:
        doc_sets = [(docs_by_term[a], docs_by_term[b]) for a, b in pairs]
        return fmean(len(a & b) / len(a | b) for a, b in doc_sets)

    assert mean_jaccard(same_topic_pairs) > mean_jaccard(
        set(combinations(sorted(docs_by_term), 2)) - same_topic_pairs
    )


def test_dominant_topic_terms_are_overrepresented_in_chat(spark, medium_dir, typical):
    counts_by_chat = defaultdict(Counter)
    corpus_counts = Counter()
    for (chat_id, _), term_counts in typical.items():
        counts_by_chat[chat_id].update(term_counts)
        corpus_counts.update(term_counts)
    topic_rows = jobs.chat_topics(spark, medium_dir).collect()
    assert len(topic_rows) == 10 * len(counts_by_chat)
    is_overrepresented = []
    for chat_id, term_counts in counts_by_chat.items():
        topic_mixture = [row for row in topic_rows if row.chat_id == chat_id]
        assert {row.n_terms for row in topic_mixture} == {term_counts.total()}
        assert sum(row.share for row in topic_mixture) == pytest.approx(1)
        if term_counts.total() >= 100:
            top_terms = max(topic_mixture, key=lambda row: row.share).gist.split()
            chat_freq, corpus_freq = (
                sum(c[term] for term in top_terms) / c.total()
                for c in (term_counts, corpus_counts)
            )
            is_overrepresented.append(chat_freq > corpus_freq)
    assert fmean(is_overrepresented) >= 0.7


def test_scored_days_contain_top_terms_of_assigned_topic(spark, medium_dir, typical):
    scored_rows = jobs.topic_of_day(spark, medium_dir).collect()
    expected_totals = {
        key: counts.total()
        for key, counts in typical.items()
        if key[1] >= jobs.FIRST_SCORED_DAY
    }
    assert {
        (row.chat_id, row.day): row.n_terms for row in scored_rows
    } == expected_totals
    has_top_term = [
        not typical[row.chat_id, row.day].keys().isdisjoint(row.gist.split())
        for row in scored_rows
        if row.n_terms >= 30
    ]
    assert fmean(has_top_term) >= 0.7


def test_large_fit_includes_all_documents_and_shared_terms(spark):
    # Each shared term appears in two of the 12,000 documents, with counts of 1 and 2.
    document_keys_df = spark.range(12_000).selectExpr(
        "id AS chat_id", "date '2024-01-01' AS day"
    )
    shared_terms_df = document_keys_df.selectExpr(
        "*", "concat('t', chat_id div 2) AS term", "chat_id % 2 + 1 AS n"
    )
    unique_terms_df = document_keys_df.selectExpr(
        "*", "concat('own', chat_id) AS term", "1L AS n"
    )
    model = TopicModel.fit(
        shared_terms_df.union(unique_terms_df), TopicOptions(topics=2, iterations=1)
    )
    expected_terms = sorted(f"t{n}" for n in range(6000))
    assert collect_sorted(model.vocabulary) == list(enumerate(expected_terms))
    assert model.lda.topicsMatrix().toArray().sum(axis=1) == pytest.approx([3] * 6000)


def test_fit_matches_mllib_em_without_calling_lda_fit(planted, monkeypatch):
    monkeypatch.setattr(topics, "_TERMS_PER_TASK", 1000)
    with monkeypatch.context() as patch:
        patch.setattr(LDA, "fit", None)
        model = TopicModel.fit(planted, TopicOptions(topics=4, iterations=16))
    vectors_df = topics._vectors(planted, model.vocabulary, 75)
    partitioned_df = vectors_df.repartition(
        1 + planted.count() // 1000, *topics.DOCUMENT_KEY
    )
    priors = {"docConcentration": [1.05], "topicConcentration": 1.05}
    estimator = LDA(k=4, optimizer="em", seed=42, maxIter=16, **priors)
    expected = estimator.fit(
        partitioned_df.sortWithinPartitions(*topics.DOCUMENT_KEY)
    ).topicsMatrix()
    np.testing.assert_allclose(
        model.lda.topicsMatrix().toArray(), expected.toArray(), rtol=1e-9
    )


def test_fit_raises_instead_of_truncating_when_max_weights_exceeded(planted):
    with pytest.raises(ValueError, match="3 topics of 75 terms exceed"):
        TopicModel.fit(planted, TopicOptions(topics=3, max_weights=224))


def test_terms_are_aggregated_per_block_and_merged_across_blocks(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(topics, "materialize", materialize_spy)
    # Synthetic chats. The first day of chat 1 spans two blocks, as does the day with a null chat_id.
    next_day = DAY + timedelta(1)
    rows = [
        (1, 1, DAY, "tea and tea"),
        (1, 9000, DAY, "tea cake"),
        (1, 9001, next_day, "tea"),
    ]
    rows += [(2, 1, DAY, "tea"), (2, 2, None, "tea")]
    rows += [(None, 1, DAY, "jam"), (None, 9000, DAY, "jam")]
    texts_df = make_df(spark, "chat_id bigint, seq bigint, day date, text string", rows)
    messages_df = texts_df.selectExpr("*", "'message' AS kind", "false AS is_media")
    result_df = topics.build_chat_day_documents(
        messages_df, materialize(make_df(spark, "word string", [("and",)]))
    )
    expected = [
        (1, DAY, "cake", 1),
        (1, DAY, "tea", 3),
        (1, next_day, "tea", 1),
        (2, DAY, "tea", 1),
    ]
    assert Counter(result_df.collect()) == Counter([*expected, (None, DAY, "jam", 2)])
    # Physical plans list operators in reverse execution order.
    assert (
        "Exchange"
        not in re.search(r"(?s)HashAggregate.*?Generate explode", plans[0]).group()
    )


def test_fitting_multiple_topic_counts_persists_documents_once(planted, monkeypatch):
    save_calls = []
    original_save = RDD.saveAsPickleFile
    monkeypatch.setattr(
        RDD, "saveAsPickleFile", lambda *args: save_calls.append(original_save(*args))
    )
    options = TopicOptions(topics=3, iterations=15)
    _, sweep_model, _ = topics._fit_topic_models(planted, options, (2, 3, 4))
    assert len(save_calls) == 1
    standalone_model = TopicModel.fit(planted, options)
    matrices = (
        model.lda.topicsMatrix().toArray() for model in (sweep_model, standalone_model)
    )
    np.testing.assert_allclose(*matrices, rtol=1e-9)


def test_adjacent_terms_of_a_document_are_packed_into_one_row():
    columns = {
        "chat_id": [1, 1, 1, 2, 1],
        "day": [DAY] * 5,
        "term_id": [4, None, 2, None, 0],
    }
    batch = pa.record_batch({**columns, "n": [1, 2, 3, 4, 5]})
    (runs,) = topics._runs(2.0, [batch[:0], batch])
    assert [tuple(run.values()) for run in runs.to_pylist()] == [
        (1, DAY, 6, [4, 2], [2.0, 6.0]),
        (2, DAY, 4, [], []),
        (1, DAY, 5, [0], [10.0]),
    ]


def test_vectors_are_independent_of_row_order(planted, model):
    shuffled_df = planted.repartition(3, "term").sortWithinPartitions("term")
    vector_dfs = [
        topics._vectors(df, model.vocabulary, 75) for df in (planted, shuffled_df)
    ]
    assert collect_sorted(vector_dfs[0]) == collect_sorted(vector_dfs[1])


def test_large_vocabulary_does_not_split_documents_across_partitions(
    planted, model, settings, monkeypatch
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffled_row_counts = []

    def repartition_spy(df, *keys):
        shuffled_row_counts.append(df.count())
        return df.repartition(*keys)

    monkeypatch.setattr(topics, "spread", repartition_spy)
    documents_df = materialize(
        planted.coalesce(1).sortWithinPartitions(*topics.DOCUMENT_KEY)
    )
    topics._vectors(documents_df, model.vocabulary, 75)
    assert shuffled_row_counts == [180]
