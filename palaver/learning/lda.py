"""Fit latent Dirichlet allocation (LDA) by expectation maximization (Asuncion et al., 2009).

MLlib's EM optimizer stores documents and terms in a graph, and shuffles the topic counts of all
documents in every iteration. Here each document's topic counts stay cached with its terms. An
iteration broadcasts the model and shuffles only each task's partial sums per term, whose size is
independent of the number of documents. Initialization and updates match MLlib's, so the same seed
produces the same model.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate
from operator import add, iadd
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.clustering import LocalLDAModel
from pyspark.ml.linalg import DenseMatrix, DenseVector, MatrixUDT, VectorUDT
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from palaver.workspace import create_scratch_folder, scratch_scope, ship_package

# Just above EM's lower bound of 1, to favor few topics per day and few terms per topic.
CONCENTRATION = 1.05

_PRIOR = CONCENTRATION - 1
# Approximate limit on term counts x topics per chunk, so one topic's values fit in the CPU cache.
_MAX_CHUNK_CELLS = 1 << 20
# Number of terms whose partial sums are shuffled as one record.
_TERMS_PER_STRIPE = 1 << 12
# Checkpoint interval for the chunks, which bounds recomputation after an executor is lost.
_PASSES_PER_CHECKPOINT = 14
_MODEL_SCHEMA = (
    StructType()
    .add("vocabSize", "integer")
    .add("topicsMatrix", MatrixUDT())
    .add("docConcentration", VectorUDT())
    .add("topicConcentration", "double")
    .add("gammaShape", "double")
)


class _DocumentChunk(NamedTuple):
    """A group of complete documents, concatenated into flat arrays.

    Attributes:
        sizes: the number of term counts in each document.
        terms: the ids of the chunk's distinct terms.
        places: for each count, the index of its term in ``terms``.
        counts: the frequency of each term in its document.
        topics: the topic-by-document count matrix.
    """

    sizes: np.ndarray
    terms: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    topics: np.ndarray | None = None


def fit_lda(
    corpus: DataFrame, n_terms: int, sizes: Sequence[int], seed: int, passes: int
) -> list[LocalLDAModel]:
    """Fit one LDA model for each number of topics in ``sizes``.

    ``corpus`` has one row per document, with the array columns ``term_ids`` and ``counts``. The
    models share one cached copy of the documents and every pass over it, but each result is the
    same as if fitted separately. Random initialization is seeded per partition, so results are
    reproducible given the same partitioning and row order.
    """
    ship_package(corpus.sparkSession)
    with scratch_scope():
        counts = _LdaTrainer(corpus, n_terms, sizes, seed).run(passes)
        return [
            _to_mllib_model(corpus.sparkSession, counts[topic_slice])
            for topic_slice in _get_topic_slices(sizes)
        ]


@dataclass(frozen=True)
class _LdaTrainer:
    """Runs EM. The state is an RDD of all chunks plus each task's indexed stripes of partial sums."""

    corpus: DataFrame
    n_terms: int
    sizes: Sequence[int]
    seed: int

    def run(self, passes: int, checkpoint_path: str | None = None) -> np.ndarray:
        """Run EM and return the topic-term counts. Save the chunks to ``checkpoint_path`` if set."""
        spark = self.corpus.sparkSession
        sc = self.corpus.sparkSession.sparkContext
        start_pass = (
            max(passes - 1, 0) // _PASSES_PER_CHECKPOINT * _PASSES_PER_CHECKPOINT
        )
        with scratch_scope():
            if start_pass:
                previous_checkpoint = f"{create_scratch_folder(spark)}/chunks"
                counts = self.run(start_pass, previous_checkpoint)
                state = sc.pickleFile(previous_checkpoint, 1).coalesce(
                    sc.defaultParallelism
                )
            else:
                state = self._start().persist(StorageLevel.MEMORY_AND_DISK)
                counts = _aggregate_term_counts(state)
            broadcasts = []
            for _ in range(start_pass, passes):
                totals = counts.sum(axis=1, keepdims=True) + self.n_terms * _PRIOR
                broadcasts.append(sc.broadcast((counts + _PRIOR) / totals))
                em_step = partial(_run_em_step, self.sizes, broadcasts[-1])
                previous_state, state = state, state.mapPartitions(em_step)
                counts = _aggregate_term_counts(
                    state.persist(StorageLevel.MEMORY_AND_DISK)
                )
                previous_state.unpersist()
                broadcasts[-1].unpersist()
            if checkpoint_path:
                state.filter(_is_chunk).saveAsPickleFile(checkpoint_path, 1)
            state.unpersist()
            for weights in broadcasts:
                weights.destroy()
        return counts

    def _start(self) -> RDD:
        documents = self.corpus.selectExpr(
            "spark_partition_id() AS part", "term_ids", "counts"
        )
        pack = partial(_pack_chunks, max(_MAX_CHUNK_CELLS // max(self.sizes), 1))
        packed = documents.mapInArrow(
            pack, "part int, sizes binary, term_ids binary, counts binary"
        )
        # Each task shuffles a full matrix of partial sums, so use at most one partition per core.
        coalesced = packed.coalesce(
            documents.sparkSession.sparkContext.defaultParallelism
        )
        return coalesced.rdd.mapPartitions(
            partial(_initialize_assignments, self.sizes, self.n_terms, self.seed)
        )


def _get_topic_slices(sizes: Sequence[int]) -> list[slice]:
    """Return each model's slice of the combined topic axis."""
    return [slice(end - k, end) for k, end in zip(sizes, accumulate(sizes))]


def _is_chunk(record: tuple) -> bool:
    return isinstance(record, _DocumentChunk)


def _aggregate_term_counts(state: RDD) -> np.ndarray:
    """Reduce the partial sums of all tasks into one topic-term count matrix."""
    stripes = state.filter(lambda record: not _is_chunk(record))
    if state.getNumPartitions() > 1:
        stripes = stripes.reduceByKey(add, state.getNumPartitions())
    stripes_by_index = stripes.collectAsMap()
    stripes.cleanShuffleDependencies()
    return np.hstack([stripes_by_index[index] for index in sorted(stripes_by_index)])


def _pack_chunks(
    chunk_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack documents into one row per chunk, skipping documents with no terms."""
    for batch in batches:
        sizes = batch["term_ids"].value_lengths().to_numpy()
        if not sizes.any():
            continue
        sizes = sizes[sizes > 0].astype(np.int32)
        offsets = np.cumsum(sizes) - sizes
        boundaries = np.flatnonzero(np.diff(offsets // chunk_size)) + 1
        splits = {"sizes": np.split(sizes, boundaries)}
        for name in ("term_ids", "counts"):
            splits[name] = np.split(
                batch[name].flatten().to_numpy(), offsets[boundaries]
            )
        columns = {
            name: [array.tobytes() for array in arrays]
            for name, arrays in splits.items()
        }
        yield pa.record_batch({"part": batch["part"][: len(boundaries) + 1], **columns})


def _initialize_assignments(
    sizes: Sequence[int], n_terms: int, seed: int, rows: Iterable[Row]
) -> Iterator[tuple]:
    """Randomly distribute each term count across the topics."""
    partial_sums = np.zeros((sum(sizes), n_terms))
    rngs = {}
    for row in rows:
        counts = np.frombuffer(row.counts, np.float64)
        downcast_counts = counts.astype(np.min_scalar_type(int(counts.max())))
        terms, term_indices = np.unique(
            np.frombuffer(row.term_ids, np.int32), return_inverse=True
        )
        chunk = _DocumentChunk(
            np.frombuffer(row.sizes, np.int32),
            terms,
            term_indices.astype(np.min_scalar_type(len(terms))),
            downcast_counts if (downcast_counts == counts).all() else counts,
        )
        topic_counts = []
        for k, topic_slice in zip(sizes, _get_topic_slices(sizes)):
            rng = rngs.setdefault(
                (row.part, topic_slice.start), _JavaRandom(seed + row.part)
            )
            scores = rng.take(len(counts) * k).reshape(-1, k).T.copy()
            topic_counts += _distribute_counts(chunk, scores, partial_sums[topic_slice])
        yield chunk._replace(topics=np.stack(topic_counts))
    yield from _split_into_stripes(partial_sums)


def _run_em_step(
    sizes: Sequence[int], weights: Broadcast, records: Iterable[tuple]
) -> Iterator[tuple]:
    """Redistribute each count in proportion to topic-term weight times document-topic weight."""
    partial_sums = np.zeros(weights.value.shape)
    for chunk in filter(_is_chunk, records):
        terms = chunk.terms.astype(np.intp)
        term_indices = chunk.places.astype(np.intp)
        topic_counts = []
        for topic_slice in _get_topic_slices(sizes):
            scores = []
            for term_weights, doc_weights in zip(
                weights.value[topic_slice], chunk.topics[topic_slice] + _PRIOR
            ):
                scores.append(term_weights.take(terms).take(term_indices))
                scores[-1] *= doc_weights.repeat(chunk.sizes)
            topic_counts += _distribute_counts(chunk, scores, partial_sums[topic_slice])
        yield chunk._replace(topics=np.stack(topic_counts))
    yield from _split_into_stripes(partial_sums)


def _distribute_counts(
    chunk: _DocumentChunk, scores: Sequence[np.ndarray], partial_sums: np.ndarray
) -> list[np.ndarray]:
    """Split counts across topics in proportion to ``scores`` and return each topic's document totals.

    Rescales ``scores`` and adds the per-term totals to ``partial_sums``, both in place.
    """
    scale = chunk.counts / reduce(iadd, scores, np.zeros(len(chunk.counts)))
    terms = chunk.terms.astype(np.intp)
    term_indices = chunk.places.astype(np.intp)
    offsets = np.cumsum(chunk.sizes) - chunk.sizes
    topic_counts = []
    for assignments, term_sums in zip(scores, partial_sums):
        assignments *= scale
        np.add.at(term_sums, terms, np.bincount(term_indices, assignments))
        topic_counts.append(np.add.reduceat(assignments, offsets))
    return topic_counts


def _split_into_stripes(partial_sums: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    return enumerate(
        np.hsplit(
            partial_sums,
            range(_TERMS_PER_STRIPE, partial_sums.shape[1], _TERMS_PER_STRIPE),
        )
    )


class _JavaRandom:
    """Vectorized port of ``java.util.Random.nextDouble``, so that seeds match MLlib's."""

    _FACTOR, _OFFSET, _MASK = 0x5DEECE66D, 11, (1 << 48) - 1
    # Values are generated in blocks of this size, using precomputed jump-ahead factors and offsets.
    _STRIDE = 1 << 12
    _POWERS = np.cumprod(np.full(2 * _STRIDE, _FACTOR, np.uint64))
    _OFFSETS = _OFFSET * (np.cumsum(_POWERS) - _POWERS + 1)

    def __init__(self, seed: int):
        self._state = np.uint64((seed ^ self._FACTOR) & self._MASK)

    def take(self, count: int) -> np.ndarray:
        """Return the next ``count`` doubles. Each one consumes two steps of the generator."""
        values = np.empty(count)
        for block in np.split(values, range(self._STRIDE, count, self._STRIDE)):
            steps = 2 * len(block)
            states = (
                self._POWERS[:steps] * self._state + self._OFFSETS[:steps]
            ) & self._MASK
            self._state = states[-1]
            block[:] = ((states[::2] >> 22 << 27) + (states[1::2] >> 21)).view(
                np.int64
            ) / 2**53
        return values


def _to_mllib_model(spark: SparkSession, counts: np.ndarray) -> LocalLDAModel:
    """Build a model from the counts via MLlib's save format, the only way to import a fitted one."""
    (k, n_terms), folder = counts.shape, create_scratch_folder(spark)
    metadata = {
        "class": "org.apache.spark.ml.clustering.LocalLDAModel",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": f"LDA_{k}",
        "paramMap": {"k": k},
        "defaultParamMap": {},
    }
    model_row = Row(
        vocabSize=n_terms,
        topicsMatrix=DenseMatrix(n_terms, k, counts.ravel()),
        docConcentration=DenseVector([CONCENTRATION] * k),
        topicConcentration=CONCENTRATION,
        gammaShape=100.0,
    )
    spark.sparkContext.parallelize([json.dumps(metadata)], 1).saveAsTextFile(
        f"{folder}/metadata"
    )
    model_df = spark.createDataFrame(
        spark.sparkContext.parallelize([model_row], 1), _MODEL_SCHEMA
    )
    model_df.write.parquet(f"{folder}/data")
    return LocalLDAModel.load(folder)
