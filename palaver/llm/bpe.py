"""Encode and decode text with byte-level BPE, using a precompiled lexicon of frequent words.

Spark computes word counts over the corpus. The most frequent words are encoded once and compiled
with their token ids into a minimal finite-state transducer. Executors memory-map this file, look up
most words in it, and fall back to exact BPE merging for the rest. The lexicon only affects speed:
token ids always match those of the ``tokenizers`` library.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import lru_cache
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.files import resolve_filesystem, write_atomically
from palaver.llm.arrays import sizes_to_offsets, slice_by_size, concat_ranges
from palaver.llm.byte_bpe import ByteBpe
from palaver.llm.tasks import (
    Batches,
    Results,
    split_batches_by_bytes,
    map_batches,
    staged,
    text_or_empty,
)
from palaver.llm.tokens import CHUNK_BYTES, broadcast_tokenizer
from palaver.llm.transducer import Transducer, compile_transducer
from palaver.workspace import qualify_path, scratch_scope

# Longer words are excluded from the lexicon, which bounds its size in bytes as well as in words.
MAX_WORD_BYTES = 64


def build_lexicon(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    max_words: int = 1 << 17,
) -> str:
    """Compile the most frequent words into a new lexicon file in a shared folder and return its path.

    Words must occur at least twice, and words with the same count are either all included or all
    excluded. An empty corpus produces an empty but usable lexicon. The file also embeds the tokenizer.

    Args:
        documents: rows with a ``text`` column.
        folder: the output folder.
        tokenizer_path: a ``tokenizers`` file, with the same default as ``tokens.broadcast_tokenizer``.
        max_words: the maximum number of words to compile on the driver and send to the executors.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    bpe = ByteBpe(tokenizer.value)

    def count_words(batches: Batches) -> Results:
        for chunk in split_batches_by_bytes(batches, max_bytes=CHUNK_BYTES):
            words, _ = _load_bpe(tokenizer.value).split(chunk["text"])
            yield words.value_counts().flatten()

    with scratch_scope():
        partial_counts = map_batches(
            documents.select(text_or_empty()), count_words, "word binary, n bigint"
        )
        words = _select_top_words(_count_repeated_words(partial_counts), max_words)
    ids, offsets = (values.tolist() for values in bpe.merge(words))
    entries = {
        word: ids[start:end]
        for word, start, end in zip(words.to_pylist(), offsets, offsets[1:])
    }
    # Spark identifies an application's added files by base name, so the name must be unique.
    uri = qualify_path(documents.sparkSession, folder)
    name = f"lexicon-{uuid.uuid4().hex}.arrow"
    write_atomically(
        *resolve_filesystem(uri), name, [compile_transducer(entries, tokenizer.value)]
    )
    return f"{uri}/{name}"


def encode_texts(documents: DataFrame, lexicon_file: str) -> DataFrame:
    """Encode each text as token ids, without adding special tokens, truncating or padding.

    Every input row produces an output row, including duplicates and rows with a null id. Null text
    is treated as empty, and an added token such as ``<|endoftext|>`` maps to its own id. Other
    columns are ignored, and empty input returns no rows. No shuffle is required.

    Args:
        documents: rows with ``doc_id`` and ``text`` columns.
        lexicon_file: a path returned by ``build_lexicon``, for this or any other corpus.

    Returns:
        ``doc_id``, ``ids``, ``n_words``, and ``n_unseen``: the number of words not in the lexicon.
    """
    spark = documents.sparkSession
    name = lexicon_file.rsplit("/", 1)[-1]
    spark.sparkContext.addFile(quote(qualify_path(spark, lexicon_file), safe=":/@"))

    def encode(batches: Batches) -> Results:
        lexicon = _load_lexicon(SparkFiles.get(name))
        bpe = _load_bpe(lexicon.note)
        for chunk in split_batches_by_bytes(batches, max_bytes=CHUNK_BYTES):
            words, doc_offsets = bpe.split(chunk["text"])
            dict_encoded = words.dictionary_encode()
            word_idx = dict_encoded.indices.to_numpy()
            is_known, ids, starts, sizes = _encode_words(
                dict_encoded.dictionary, lexicon, bpe
            )
            id_offsets = sizes_to_offsets(sizes[word_idx])[doc_offsets].astype(np.int32)
            id_lists = pa.ListArray.from_arrays(
                id_offsets, ids[concat_ranges(starts[word_idx], sizes[word_idx])]
            )
            yield chunk["doc_id"], id_lists, np.diff(doc_offsets), np.diff(
                sizes_to_offsets(~is_known[word_idx])[doc_offsets]
            )

    texts = documents.select(F.col("doc_id").cast("long"), text_or_empty())
    return map_batches(
        texts, encode, "doc_id bigint, ids array<int>, n_words long, n_unseen long"
    )


def decode_ids(
    encoded: DataFrame,
    tokenizer_path: str | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode ``ids``, including special tokens, and return the ``keep`` columns followed by ``text``.

    A null list is treated as empty, and null or unknown ids are skipped. Invalid UTF-8, for example
    from a truncated list, is replaced with U+FFFD. Empty input returns no rows.
    """
    tokenizer = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)

    def decode(batches: Batches) -> Results:
        for batch in batches:
            sizes = batch.columns[-1].value_lengths().fill_null(0).to_numpy()
            for row_slice in slice_by_size(sizes, CHUNK_BYTES // 4):
                *passthrough_columns, ids = batch[row_slice].columns
                yield *passthrough_columns, _load_bpe(tokenizer.value).spell(ids)

    schema = encoded.select(*keep, F.lit("").alias("text")).schema.toNullable().toDDL()
    return map_batches(
        encoded.select(*keep, F.col("ids").alias("_ids")), decode, schema
    )


@lru_cache(maxsize=1)
def _load_bpe(definition: str) -> ByteBpe:
    return ByteBpe(definition)


@lru_cache(maxsize=1)
def _load_lexicon(path: str) -> Transducer:
    return Transducer(path)


@staged
def _count_repeated_words(seen: DataFrame) -> DataFrame:
    short_words = seen.filter(F.length("word") <= MAX_WORD_BYTES)
    return short_words.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")


def _select_top_words(counts: DataFrame, max_words: int) -> pa.Array:
    """Select the most frequent words by a histogram threshold, so that no task has to rank all words."""
    histogram = (
        counts.groupBy("n").count().orderBy(F.desc("n")).limit(max_words).toArrow()
    )
    freqs, n_words = (column.to_numpy() for column in histogram.columns)
    top_freqs = freqs[np.cumsum(n_words) <= max_words]
    top_words = (
        counts.filter(F.col("n") >= int(top_freqs[-1]))
        if len(top_freqs)
        else counts.limit(0)
    )
    return top_words.toArrow()["word"].combine_chunks().cast(pa.large_binary())


def _encode_words(
    words: pa.Array, lexicon: Transducer, bpe: ByteBpe
) -> tuple[np.ndarray, ...]:
    """Encode words by lexicon lookup, falling back to BPE merging.

    Returns:
        A mask of the words found in the lexicon, a flat array of token ids, and each word's start
        and size in that array.
    """
    is_known, known_ids, offsets = lexicon.look_up(words)
    starts, sizes = offsets[:-1], np.diff(offsets)
    merged_ids, offsets = bpe.merge(words.filter(~is_known))
    starts[~is_known], sizes[~is_known] = len(known_ids) + offsets[:-1], np.diff(
        offsets
    )
    return is_known, np.append(known_ids, merged_ids), starts, sizes
