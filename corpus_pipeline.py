"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the retained documents with
all their columns. ``sf_dir`` contains the tables ``documents``, ``labels`` and ``benchmark``.

Filtering is keyed on ``doc_id``: rows with a null id cannot be checked and are dropped, and rows
that share an id are kept or dropped together. Null text is treated as empty, and long text is
evaluated and kept without truncation. Extra columns are passed through regardless of their names.
Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.llm.decontamination import find_leaks, find_remaining_leaks
from palaver.llm.jaccard_join import jaccard_join
from palaver.llm.jobs import read_corpus_table
from palaver.llm.packing import pack_batches
from palaver.llm.repeats import clean_repeated_passages
from palaver.llm.tasks import stored_in
from palaver.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from palaver.workspace import materialize, create_result_folder, create_scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using models trained on the labels in ``sf_dir``. Empty text is kept."""
    training_tables = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scores = score_toxicity(docs, fit_toxicity(*training_tables))
    return _exclude_documents(docs, scores.filter(F.col("score") >= TOXICITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, then deduplicate to one row per id."""
    canonical_docs = _exclude_documents(docs, jaccard_join(docs).filter("NOT kept"))
    rows = canonical_docs.select("doc_id", F.struct("*").alias("row"))
    first_row = F.expr("min_by(row, (row.text, xxhash64(string(row)))) AS row")
    return rows.groupBy("doc_id").agg(first_row).select("row.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, drop emptied documents and update ``n_chars``."""
    cleaned = clean_repeated_passages(docs.filter("doc_id IS NOT NULL"))
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, or fragments of one left by passage removal.

    Passage removal strips the verbatim spans from an edited copy and leaves fragments, so the
    original texts in ``sf_dir`` are checked as well. A contaminated document is kept only if its
    copy was verbatim and has been removed entirely.
    """
    raw_docs, items = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    raw_leaks = find_leaks(raw_docs, items)
    remaining_leaks = find_remaining_leaks(docs, items, raw_leaks.filter("score = 1"))
    leaks = find_leaks(docs, items).union(raw_leaks.filter("score < 1"))
    leaked_ids = leaks.select("doc_id").union(remaining_leaks.select("doc_id"))
    return _exclude_documents(docs, materialize(leaked_ids.distinct()))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into padded, masked batches. An empty document still gets an end token."""
    return pack_batches(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_tokens),
]
# Output subfolders of the stages whose results are retained: cleaned documents and packed batches.
STAGE_OUTPUTS = {"decontamination": "documents", "packing": "batches"}


def run(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run all stages on ``documents`` and return the batches.

    Each stage's output is written as Parquet and read by the next stage. The tables
    ``documents/rows`` and ``batches/rows`` are retained in the output folder, which defaults to a
    new folder whose path is logged.
    """
    output_folder = output_folder or create_result_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = (
            f"{output_folder}/{STAGE_OUTPUTS[name]}"
            if name in STAGE_OUTPUTS
            else create_scratch_folder(spark)
        )
        docs = stored_in(spark, folder, partial(stage, spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    valid_docs = docs.filter("doc_id IS NOT NULL").alias("docs")
    rejected_ids = rejected.select("doc_id").alias("rejected")
    return valid_docs.join(
        rejected_ids, F.col("docs.doc_id") == F.col("rejected.doc_id"), "left_anti"
    )
