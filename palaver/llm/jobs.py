"""Predefined corpus jobs that run on the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.llm.bpe import build_lexicon, decode_ids, encode_texts
from palaver.llm.collocations import mine_collocations
from palaver.llm.decontamination import find_leaks
from palaver.llm.fixity import audit, write_merkle_tree
from palaver.llm.grid_join import near_duplicate_vectors
from palaver.llm.hard_negatives import mine_hard_negatives
from palaver.llm.jaccard_join import jaccard_join
from palaver.llm.language import fit_dictionaries, identify_languages
from palaver.llm.packing import pack_batches
from palaver.llm.preferences import SIDES, format_preferences
from palaver.llm.repeats import remove_repeats
from palaver.llm.token_shards import read_token_shards, write_token_shards
from palaver.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from palaver.workspace import create_result_folder


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table such as ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def replica_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that differ between the WARC files under ``primary`` and ``mirror``.

    Both Merkle trees are persisted so that either replica can be audited against them later.
    """
    trees_dir = create_result_folder(spark, "merkle-trees")
    replicas = ("primary", "mirror")
    return audit(
        *(
            write_merkle_tree(spark, f"{data_dir}/{replica}", f"{trees_dir}/{replica}")
            for replica in replicas
        )
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count (5-word shingles, Jaccard 0.8)."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing a benchmark item, verbatim or edited, with the aligned passage."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(*tables)


def preference_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the ``chosen`` and ``rejected`` conversation tables as prompts and completions."""
    return format_preferences(
        *(read_corpus_table(spark, data_dir, side) for side in SIDES)
    )


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all token ids into padded, masked token-budget batches using optimal length buckets."""
    return pack_batches(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 50 bytes or more, and report each document's removal counts and digest."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four fifths of the documents.

    ``rejected`` flags predictions whose margin is too small to be reliable.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    return identify_languages(
        documents, fit_dictionaries(documents.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("best_lang").alias("lang_pred"),
        "score",
        "margin",
        (F.col("lang") != F.col("best_lang")).alias("rejected"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and component within its label, at a cosine threshold of 0.93."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on two thirds of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores_df = score_toxicity(documents, model)
    return scores_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def token_shard_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token shards, read them back and checksum each document."""
    shards_dir = create_result_folder(spark, "token-shards")
    write_token_shards(
        read_corpus_table(spark, data_dir, "documents"), shards_dir, end_id=0
    )
    stored_df = read_token_shards(spark, shards_dir)
    return stored_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine ten hard negatives for each of the top five positives of every hundredth vector."""
    return hard_negatives_of(read_corpus_table(spark, data_dir, "embeddings"))


def hard_negatives_of(embeddings: DataFrame) -> DataFrame:
    """Run the ``hard_negatives`` job on any DataFrame of embeddings."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents with a lexicon built from them, and hash both outputs."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded_df = encode_texts(
        documents, build_lexicon(documents, create_result_folder(spark, "lexicon"))
    )
    digest_expr = "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256"
    hashed_df = encoded_df.selectExpr("*", "bigint(size(ids)) AS n_tokens", digest_expr)
    token_columns = ("doc_id", "n_tokens", "ids_sha256")
    word_columns = ("n_words", "n_unseen")
    decoded_df = decode_ids(hashed_df, keep=[*token_columns, *word_columns])
    return decoded_df.selectExpr(
        *token_columns, "sha2(text, 256) AS decoded_sha256", *word_columns
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word collocations for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its
    weakest split, and ``n`` is the total word count.
    """
    count_exprs = (
        "count AS a",
        "first_count AS l",
        "rest_count AS r",
        "total_words AS n",
    )
    collocations_df = mine_collocations(read_corpus_table(spark, data_dir, "documents"))
    return collocations_df.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", *count_exprs, "score"
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
