"""Batch sequences of similar length to minimize padding.

Every sequence is padded to the length of its bucket. Bucket lengths are computed from the histogram
of sequence lengths, which has at most ``max_length`` entries regardless of corpus size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    parent_indices,
    slice_by_size,
    concat_ranges,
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
from palaver.llm.tokens import CHUNK_BYTES, encoder_for, broadcast_tokenizer
from palaver.session import shuffle_partitions
from palaver.workspace import materialize


def pack_batches(
    documents: DataFrame,
    n_buckets: int = 16,
    max_length: int = 4096,
    token_budget: int = 65_536,
    seed: int = 0,
    tokenizer_path: str | None = None,
    end_id: int | None = None,
) -> DataFrame:
    """Tokenize each full text once and pack the tokens into batches as in ``batch_by_length``.

    Each document ends with ``end_id`` (default: the last id in the vocabulary), which is also the
    padding token. A null or empty text therefore has one token. Rows with a null id are dropped,
    and duplicate ids keep the longest row. Other columns are ignored, and empty input returns no
    rows.

    Returns:
        The columns of ``batch_by_length``, plus each sequence's ``input_ids`` and
        ``attention_mask``, padded to ``padded_length``. The mask is true for tokens and false for
        padding. Rows within a partition are sorted by batch and slot.
    """
    _validate_limits(n_buckets, max_length, token_budget)
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    vocab_size = encoder_for(tokenizer.value).n_ids
    end_id = vocab_size - 1 if end_id is None else end_id
    end_token = np.min_scalar_type(max(vocab_size - 1, end_id)).type(end_id)
    sequences = _deduplicate_by_id(
        _tokenize_into_sequences(
            select_texts_with_id(documents), tokenizer, end_token, max_length
        )
    )
    batched = _assign_batches(sequences, n_buckets, max_length, token_budget, seed)

    def pad_sequences(batches: Batches) -> Results:
        for batch in batches:
            for row_slice in slice_by_size(
                *columns_to_numpy(batch, "padded_length"), 1 << 19
            ):
                rows = batch[row_slice]
                n_tokens, padded_lengths = columns_to_numpy(
                    rows, "n_tokens", "padded_length"
                )
                run_lengths = np.stack(
                    [n_tokens, padded_lengths - n_tokens], axis=1
                ).ravel()
                attention_mask = np.repeat(
                    np.tile([True, False], len(rows)), run_lengths
                )
                input_ids = np.full(len(attention_mask), end_token, np.int32)
                input_ids[attention_mask] = flatten_bytes(rows["ids"])[0].view(
                    end_token.dtype
                )
                offsets = sizes_to_offsets(padded_lengths).astype(np.int32)
                list_arrays = (
                    pa.ListArray.from_arrays(offsets, values)
                    for values in (input_ids, attention_mask)
                )
                yield *rows.drop_columns("ids").columns, *list_arrays

    base_schema = batched.drop("ids").schema.toNullable().toDDL()
    schema = f"{base_schema}, input_ids array<int>, attention_mask array<boolean>"
    return map_batches(batched, pad_sequences, schema)


def batch_by_length(
    lengths: DataFrame,
    n_buckets: int = 16,
    max_length: int = 4096,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Bucket documents by length to minimize padding, then assign batches within each bucket.

    A document longer than ``max_length`` is split into several sequences, so no tokens are lost.
    Within a bucket, sequences are shuffled by ``seed``, and all batches but the last are full. Rows
    with a null id or no tokens are dropped, and duplicate ids keep the maximum length. Other
    columns are ignored, and empty input returns no rows.

    Args:
        lengths: ``doc_id`` and ``n_tokens``, as returned by ``tokens.count_tokens``.
        n_buckets: maximum number of distinct padded lengths.
        max_length: maximum sequence length.
        token_budget: maximum number of tokens per batch, including padding.
        seed: seed for the order within buckets, which is independent of partitioning.

    Returns:
        One row per sequence: ``doc_id``, its ``first_token`` offset in the document, ``n_tokens``,
        ``bucket``, ``padded_length``, ``batch_id`` and its ``slot`` in that batch. All indices are
        zero-based.
    """
    _validate_limits(n_buckets, max_length, token_budget)
    sequences = materialize(
        lengths.select("doc_id", F.col("n_tokens").cast("long"))
        .filter("doc_id IS NOT NULL AND n_tokens > 0")
        .groupBy("doc_id")
        .agg(F.max("n_tokens").alias("total"))
        .selectExpr(
            "*", f"explode(sequence(0L, total - 1, {max_length:d})) AS first_token"
        )
        .selectExpr(
            "doc_id",
            "first_token",
            f"least(total - first_token, {max_length:d}) n_tokens",
        )
    )
    return _assign_batches(sequences, n_buckets, max_length, token_budget, seed)


def optimal_bucket_lengths(
    sizes: np.ndarray, counts: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return the bucket lengths that minimize padding for a histogram with ascending ``sizes``.

    Uses dynamic programming: ``cost[b, n]`` is the minimum total padded length of the first ``n``
    sizes in ``b`` buckets. Ties favour shorter buckets.
    """
    n_buckets = min(n_buckets, len(sizes))
    cumulative_counts = sizes_to_offsets(counts)
    cost = np.full((n_buckets + 1, len(sizes) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    last_bucket_start = np.zeros_like(cost)
    for n, size in enumerate(sizes, 1):
        candidate_costs = cost[:-1, :n] + size * (
            cumulative_counts[n] - cumulative_counts[:n]
        )
        cost[1:, n], last_bucket_start[1:, n] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)
    bucket_ends = [len(sizes)]
    for bucket in range(n_buckets, 1, -1):
        bucket_ends.append(last_bucket_start[bucket, bucket_ends[-1]])
    return sizes[np.array(bucket_ends[::-1]) - 1]


def _validate_limits(n_buckets: int, max_length: int, token_budget: int) -> None:
    if n_buckets < 1 or not 1 <= max_length <= token_budget:
        raise ValueError(
            "there must be a bucket, and the longest sequence must fit into a batch"
        )


@staged
def _tokenize_into_sequences(
    texts: DataFrame, tokenizer: Broadcast, end: np.integer, limit: int
) -> DataFrame:
    """Tokenize each ``row`` into sequences, packing ``ids`` in the compact dtype of ``end``."""

    def tokenize_and_split(batches: Batches) -> Results:
        for chunk in split_batches_by_bytes(batches, max_bytes=CHUNK_BYTES):
            token_ids, offsets = encoder_for(tokenizer.value).encode(chunk["text"])
            doc_lengths = np.diff(offsets) + 1
            sequence_counts = -(-doc_lengths // limit)
            text_idx = parent_indices(sequence_counts)
            first_token = limit * concat_ranges(0, sequence_counts)
            n_tokens = np.minimum(doc_lengths[text_idx] - first_token, limit)
            packed_ids = to_binary_array(
                np.insert(token_ids.astype(end.dtype), offsets[1:], end),
                sizes_to_offsets(n_tokens),
            )
            yield *chunk.drop_columns("text").take(text_idx).columns, doc_lengths[
                text_idx
            ], first_token, n_tokens, packed_ids

    rows = texts.selectExpr(
        "*", "monotonically_increasing_id() AS row", "xxhash64(text) AS digest"
    )
    row_schema = "doc_id bigint, row bigint, digest bigint, total bigint"
    return map_batches(
        rows,
        tokenize_and_split,
        f"{row_schema}, first_token bigint, n_tokens bigint, ids binary",
    )


def _deduplicate_by_id(sequences: DataFrame) -> DataFrame:
    """Keep the longest row's sequences per id. Token data is joined only if duplicates exist."""
    rank_expr = "row_number() OVER (PARTITION BY doc_id ORDER BY total DESC, digest, row) AS place"
    rows = sequences.filter("first_token = 0")
    longest_rows = rows.selectExpr("row", rank_expr).filter("place = 1")
    duplicate_rows = materialize(
        rows.select("row").join(longest_rows, "row", "left_anti")
    )
    deduplicated = (
        sequences
        if duplicate_rows.isEmpty()
        else sequences.join(duplicate_rows, "row", "left_anti")
    )
    return deduplicated.select("doc_id", "first_token", "n_tokens", "ids")


def _assign_batches(
    sequences: DataFrame, n_buckets: int, max_length: int, token_budget: int, seed: int
) -> DataFrame:
    """Assign a bucket, padded length, batch and slot to each materialized sequence."""
    histogram = sorted(sequences.groupBy("n_tokens").count().collect()) or [
        (max_length, 0)
    ]
    sizes, counts = np.array(histogram).T
    bucket_lengths = optimal_bucket_lengths(sizes, counts, n_buckets)
    batch_sizes = token_budget // bucket_lengths
    bucket_counts = np.bincount(np.searchsorted(bucket_lengths, sizes), counts).astype(
        np.int64
    )
    first_batch_ids = sizes_to_offsets(-(-bucket_counts // batch_sizes))[:-1]

    def lookup_by_bucket(values: np.ndarray) -> str:
        return f"array({', '.join(f'{value}L' for value in values)})[bucket]"

    when_clauses = " ".join(
        f"WHEN n_tokens <= {length} THEN {bucket}"
        for bucket, length in enumerate(bucket_lengths)
    )
    return _number_within_buckets(
        sequences.selectExpr("*", f"CASE {when_clauses} END AS bucket"), seed
    ).selectExpr(
        *sequences.columns,
        "bucket",
        f"{lookup_by_bucket(bucket_lengths)} AS padded_length",
        f"{lookup_by_bucket(first_batch_ids)} + number div {lookup_by_bucket(batch_sizes)} AS batch_id",
        f"int(number % {lookup_by_bucket(batch_sizes)}) AS slot",
    )


def _number_within_buckets(sequences: DataFrame, seed: int) -> DataFrame:
    """Add ``number``, each sequence's index within its bucket in seeded random order.

    Buckets are split into hash ranges (``lane``) so that the window runs across many tasks.
    """
    hashed = sequences.selectExpr(
        "*",
        f"shiftrightunsigned(xxhash64({seed:d}, doc_id, first_token), 33) AS lot",
        f"shiftright(lot * {shuffle_partitions(sequences)}, 31) AS lane",
    )
    # Safe to broadcast: one row per (bucket, lane), regardless of corpus size.
    lane_offsets = (
        hashed.groupBy("bucket", "lane")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY bucket ORDER BY lane) - count AS earlier",
        )
    )
    row_number_expr = "row_number() OVER (PARTITION BY bucket, lane ORDER BY lot, doc_id, first_token)"
    joined = hashed.join(F.broadcast(lane_offsets), ["bucket", "lane"])
    return joined.selectExpr("*", f"earlier + {row_number_expr} - 1 AS number")
