"""Topic modeling with latent Dirichlet allocation (Blei, Ng and Jordan, 2003) on chat-day documents.

Models are fitted by expectation maximization, with a full pass over the corpus in every iteration.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.learning.lda import CONCENTRATION, fit_lda
from palaver.operators.blocks import BLOCK_COLUMN, BLOCK_KEYS, with_block
from palaver.operators.groups import with_global_index
from palaver.operators.sizing import spread
from palaver.operators.terms import message_terms
from palaver.session import shuffle_partitions
from palaver.workspace import materialize, create_scratch_folder, ship_package

DOCUMENT_KEY = ("chat_id", "day")
N_SUMMARY_TERMS = 5

# Fitting adds CONCENTRATION - 1 to a document's counts, while scoring adds CONCENTRATION. Scale the
# counts up for scoring so that the prior has the same relative weight in both.
_SCORING_WEIGHT = CONCENTRATION / (CONCENTRATION - 1)
# Iterations are short, so give each task at least this many (document, term) pairs.
_TERMS_PER_TASK = 100_000


@dataclass(frozen=True)
class TopicOptions:
    """Options for fitting a topic model.

    Attributes:
        topics: the number of topics.
        seed: the random seed.
        iterations: the number of passes over the corpus.
        max_weights: the maximum size of the topic-term matrix, which every scoring task holds in
            memory. A corpus that would exceed it is rejected rather than truncated.
    """

    topics: int = 10
    seed: int = 42
    iterations: int = 40
    max_weights: int = 1 << 27


DEFAULT_TOPIC_OPTIONS = TopicOptions()


def build_chat_day_documents(messages: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return the count ``n`` of each ``term`` per chat and day, materialized for reuse.

    Terms are counted per block. Only the counts of days that span multiple blocks are shuffled.
    """
    partitioned = spread(with_block(messages.filter("day IS NOT NULL")), *BLOCK_KEYS)
    terms = message_terms(partitioned, stop_words, *DOCUMENT_KEY, BLOCK_COLUMN)
    counts = materialize(
        terms.groupBy(*DOCUMENT_KEY, BLOCK_COLUMN, "term").agg(F.count("*").alias("n"))
    )
    days = counts.groupBy(*DOCUMENT_KEY).agg(
        F.expr(f"min({BLOCK_COLUMN}) < max({BLOCK_COLUMN}) AS is_split")
    )
    split_days = materialize(
        days.filter("is_split").selectExpr("chat_id AS _chat_id", "day AS _day")
    )
    join_condition = F.expr("chat_id <=> _chat_id AND day = _day")
    partial_counts = spread(
        counts.join(split_days, join_condition, "left_semi"), *DOCUMENT_KEY, "term"
    )
    merged_counts = materialize(
        partial_counts.groupBy(*DOCUMENT_KEY, "term").agg(F.sum("n").alias("n"))
    )
    return (
        counts.join(split_days, join_condition, "left_anti")
        .drop(BLOCK_COLUMN)
        .unionByName(merged_counts)
    )


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model and its vocabulary, which maps ``term`` to ``term_id``."""

    lda: LocalLDAModel
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls, documents: DataFrame, options: TopicOptions = DEFAULT_TOPIC_OPTIONS
    ) -> TopicModel:
        """Fit a model on ``build_chat_day_documents`` output, using terms in two or more documents.

        Raises:
            ValueError: the model would exceed ``options.max_weights``.
        """
        return _fit_topic_models(documents, options, [options.topics])[0]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TopicModel:
        """Load a saved model."""
        return cls(
            LocalLDAModel.load(f"{folder}/lda"),
            spark.read.parquet(f"{folder}/vocabulary"),
        )

    def save(self, folder: str) -> None:
        """Save the model and its vocabulary to a folder, which must not already contain a model."""
        self.lda.save(f"{folder}/lda")
        self.vocabulary.write.parquet(f"{folder}/vocabulary")

    def terms(self, per_topic: int = 10) -> DataFrame:
        """Return each topic's top terms as ``topic, rank, term`` and ``weight`` (a probability)."""
        return (
            self.lda.describeTopics(per_topic)
            .selectExpr(
                "topic", "termWeights", "posexplode(termIndices) AS (pos, term_id)"
            )
            .join(self.vocabulary, "term_id")
            .selectExpr(
                "topic", "pos + 1 AS rank", "term", "termWeights[pos] AS weight"
            )
        )

    def gists(self) -> DataFrame:
        """Return one row per topic, with its top five terms as a space-separated ``gist``."""
        summary = F.expr(
            "array_join(sort_array(collect_list((rank, term))).term, ' ') AS gist"
        )
        return self.terms(N_SUMMARY_TERMS).groupBy("topic").agg(summary)

    def mixtures(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``n_terms`` and topic distribution, ``shares``.

        ``shares`` is null if all of the document's terms are out of vocabulary.
        """
        vectors = _vectors(
            documents, self.vocabulary, self.lda.vocabSize(), _SCORING_WEIGHT
        )
        shares = F.when(
            F.col("n_known") > 0, vector_to_array(F.col("topicDistribution"))
        )
        return self.lda.transform(vectors).select(
            *DOCUMENT_KEY, "n_terms", shares.alias("shares")
        )

    def chat_topics(self, documents: DataFrame) -> DataFrame:
        """Return each chat's topic distribution, averaged over its days and weighted by term count.

        A day with only out-of-vocabulary terms contributes a uniform distribution.
        """
        k = self.lda.getK()
        shares = F.coalesce("shares", F.array_repeat(F.lit(1 / k), k))
        return (
            self.mixtures(documents)
            .select("chat_id", "n_terms", F.posexplode(shares).alias("topic", "share"))
            .groupBy("chat_id", "topic")
            .agg(
                F.expr("sum(n_terms) AS total"),
                F.expr("sum(share * n_terms) AS weighted"),
            )
            .join(F.broadcast(self.gists()), "topic")
            .selectExpr(
                "chat_id",
                "topic",
                "total AS n_terms",
                "weighted / total AS share",
                "gist",
            )
        )

    def main_topics(self, documents: DataFrame) -> DataFrame:
        """Return each document's dominant topic, share and gist, or nulls if no term is known."""
        # Materialize first, or computing the join key would rerun inference for every document.
        return (
            materialize(self.mixtures(documents))
            .withColumn("share", F.array_max("shares"))
            .withColumn("topic", F.expr("int(array_position(shares, share)) - 1"))
            .join(F.broadcast(self.gists()), "topic", "left")
            .select(*DOCUMENT_KEY, "n_terms", "topic", "share", "gist")
        )


def choose_topic_count(
    documents: DataFrame,
    sizes: Sequence[int] = (5, 10, 15, 20),
    options: TopicOptions = DEFAULT_TOPIC_OPTIONS,
    folds: int = 5,
) -> DataFrame:
    """Evaluate several topic counts on held-out documents and mark the best as ``chosen``.

    One in ``folds`` documents is held out and evaluated by document completion (Wallach et al.,
    2009): topics are inferred from half of its terms and used to predict the other half. The model
    with the lowest ``perplexity`` is chosen, with ties going to the smaller model.
    """
    is_held_out = (
        F.pmod(F.xxhash64(*DOCUMENT_KEY, F.lit(options.seed)), F.lit(folds)) == 0
    )
    is_observed = F.xxhash64(*DOCUMENT_KEY, "term", F.lit(options.seed)) > 0
    models = _fit_topic_models(documents.filter(~is_held_out), options, sizes)
    vocabulary = models[0].vocabulary
    vocab_size = models[0].lda.vocabSize()

    # For each model, add a topic distribution column to the documents and a weights column to the terms.
    observed = _vectors(
        documents.filter(is_held_out & is_observed),
        vocabulary,
        vocab_size,
        _SCORING_WEIGHT,
    )
    weights = vocabulary
    for k, model in zip(sizes, models):
        inferred = model.lda.transform(
            observed, {model.lda.topicDistributionCol: f"shares_{k}"}
        )
        observed = inferred.withColumn(
            f"shares_{k}", vector_to_array(F.col(f"shares_{k}"))
        )
        weights = weights.withColumn(f"weights_{k}", _term_weights(model))
    stack_args = ", ".join(f"{k}, shares_{k}, weights_{k}" for k in sizes)
    probability_sql = (
        "aggregate(zip_with(shares, weights, (s, w) -> s * w), 0D, (sum, p) -> sum + p)"
    )
    scores = materialize(
        documents.filter(is_held_out & ~is_observed)
        .join(
            materialize(observed.filter("n_known > 0").drop("features")),
            list(DOCUMENT_KEY),
        )
        .join(materialize(weights), "term")
        .selectExpr(
            "n", f"stack({len(sizes)}, {stack_args}) AS (n_topics, shares, weights)"
        )
        .groupBy("n_topics")
        .agg(
            F.sum("n").alias("n_predicted_terms"),
            F.expr(f"exp(-sum(n * ln({probability_sql})) / sum(n)) AS perplexity"),
        )
    )
    best_n_topics = scores.selectExpr(
        "min_by(n_topics, (perplexity, n_topics))"
    ).scalar()
    return scores.withColumn("chosen", F.col("n_topics") == best_n_topics)


def _fit_topic_models(
    documents: DataFrame, options: TopicOptions, sizes: Sequence[int]
) -> list[TopicModel]:
    """Fit one model per topic count, reusing the same vocabulary and feature vectors."""
    vocabulary = _build_vocabulary(documents)
    vocab_size = vocabulary.count()
    if vocab_size * max(sizes) > options.max_weights:
        raise ValueError(
            f"{max(sizes)} topics of {vocab_size} terms exceed max_weights={options.max_weights}"
        )
    if vocab_size:
        vectors = _vectors(documents, vocabulary, vocab_size)
    else:
        # MLlib cannot fit an empty corpus, so use a placeholder term that no document can contain.
        placeholder_exprs = (
            "id AS chat_id",
            "date(NULL) AS day",
            "'' AS term",
            "1L AS n",
            "0 AS term_id",
        )
        placeholder = documents.sparkSession.range(1).selectExpr(*placeholder_exprs)
        vectors = _vectors(
            placeholder.drop("term_id"), placeholder.select("term", "term_id"), 1
        )
    n_nonzeros = vectors.agg(F.sum("n_known")).first()[0]
    # Random initialization is per partition, so a seed is only reproducible with a fixed layout.
    n_partitions = min(1 + n_nonzeros // _TERMS_PER_TASK, shuffle_partitions(vectors))
    partitioned = vectors.repartition(n_partitions, *DOCUMENT_KEY).sortWithinPartitions(
        *DOCUMENT_KEY
    )
    sparse = F.unwrap_udt("features")
    corpus = partitioned.select(
        sparse["indices"].alias("term_ids"), sparse["values"].alias("counts")
    )
    models = fit_lda(
        corpus, max(vocab_size, 1), sizes, options.seed, options.iterations
    )
    return [TopicModel(lda, vocabulary) for lda in models]


def _build_vocabulary(documents: DataFrame) -> DataFrame:
    """Assign ids to terms with a document frequency of at least two, or to all terms if none qualify."""
    doc_freqs = documents.groupBy("term").count()
    min_doc_freq = doc_freqs.selectExpr("least(max(count), 2)").scalar()
    indexed = with_global_index(
        doc_freqs.filter(F.col("count") >= min_doc_freq), "term_id", "term"
    )
    return materialize(indexed.selectExpr("int(term_id) AS term_id", "term"))


def _vectors(
    documents: DataFrame, vocabulary: DataFrame, size: int, weight: float = 1.0
) -> DataFrame:
    """Return one row per document with a sparse term count vector, bounded by the vocabulary size.

    Input rows may be in any order, but consecutive rows of a document are combined before the
    shuffle. Vectors are written in MLlib's underlying struct format and read back as ``VectorUDT``,
    which avoids constructing them row by row in Python.
    """
    spark = documents.sparkSession
    ship_package(spark)
    # Broadcast the vocabulary, which like the model is bounded by ``max_weights``. A shuffle by term
    # would scatter each document's rows across partitions and be skewed by common terms.
    counts = documents.join(F.broadcast(vocabulary), "term", "left")
    counts = counts.select(*DOCUMENT_KEY, "term_id", "n")
    totals = counts.groupBy(*DOCUMENT_KEY).agg(F.sum("n").alias("n"))
    schema = f"{totals.schema.toDDL()}, term_ids array<int>, counts array<double>"
    runs = counts.mapInArrow(partial(_runs, weight), schema)
    known_terms_sql = "sort_array(arrays_zip(term_ids, counts)) AS known"
    vector_sql = f"(0Y AS type, {size} AS size, known.term_ids AS indices, known.counts AS values)"
    vectors = (
        spread(runs, *DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sum("n").alias("n_terms"),
            F.expr("collect_list((term_ids, counts)) AS runs"),
        )
        .withColumns(
            {name: F.flatten(f"runs.{name}") for name in ("term_ids", "counts")}
        )
        .selectExpr(*DOCUMENT_KEY, "n_terms", known_terms_sql)
        .selectExpr(
            *DOCUMENT_KEY,
            "n_terms",
            "size(known) AS n_known",
            f"{vector_sql} AS features",
        )
    )
    path = f"{create_scratch_folder(spark)}/rows"
    vectors.write.parquet(path)
    return spark.read.schema(vectors.schema[:-1].add("features", VectorUDT())).parquet(
        path
    )


def _runs(weight: float, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine a document's consecutive rows into a total ``n`` and arrays of in-vocabulary terms."""
    for batch in filter(len, batches):
        key_changed = pc.or_(
            *(pc.not_equal(batch[key][1:], batch[key][:-1]) for key in DOCUMENT_KEY)
        )
        starts = np.flatnonzero(
            np.append(True, key_changed.fill_null(True).to_numpy(False))
        )
        known_rows = np.flatnonzero(batch["term_id"].is_valid().to_numpy(False))
        offsets = np.append(known_rows.searchsorted(starts), len(known_rows))
        counts = batch["n"].to_numpy()
        yield pa.record_batch(
            {
                **{key: batch[key].take(starts) for key in DOCUMENT_KEY},
                "n": np.add.reduceat(counts, starts),
                "term_ids": pa.ListArray.from_arrays(
                    offsets, batch["term_id"].take(known_rows)
                ),
                "counts": pa.ListArray.from_arrays(
                    offsets, counts[known_rows] * weight
                ),
            }
        )


def _term_weights(model: TopicModel) -> Column:
    """Return an array column with the probability of the row's ``term_id`` under each topic."""
    counts = model.lda.topicsMatrix().toArray()
    # Safe to broadcast: the matrix size is bounded by ``max_weights``.
    broadcast_counts = model.vocabulary.sparkSession.sparkContext.broadcast(
        counts + CONCENTRATION - 1
    )
    totals = broadcast_counts.value.sum(axis=0)

    @F.arrow_udf("array<double>")
    def lookup_weights(term_ids: pa.Array) -> pa.Array:
        weights = broadcast_counts.value[term_ids.to_numpy()] / totals
        return pa.ListArray.from_arrays(
            np.arange(len(weights) + 1) * len(totals), weights.ravel()
        )

    return lookup_weights("term_id")
