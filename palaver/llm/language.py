"""Identify a text's language by how well it compresses with each language's dictionary.

A language's most frequent words form a raw-content zstandard dictionary. The language with the
smallest compressed size is chosen, unless its margin over the runner-up is too small. All words of
a text are lowercased and compressed in short frames, whose sizes are summed. Frames cannot
reference earlier frames, so every part of a text is weighted by its length, even if it repeats.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.llm.tasks import (
    Batches,
    Results,
    split_batches_by_bytes,
    map_batches,
    columns_to_numpy,
    text_or_empty,
)
from palaver.operators.groups import top_k
from palaver.workspace import materialize, scratch_scope

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_NON_LETTERS_TO_SPACES = bytes(
    b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)
)
# Frames are kept small so that back-references within the text never outweigh dictionary matches.
_FRAME_BYTES = 256
# Zstandard skips match search in the last bytes, and stores input raw if it compresses too little.
_TAIL_PADDING = bytes(64)
_PREDICTIONS_SCHEMA = (
    "doc_id bigint, best_lang string, margin double, score double, lang string"
)


@dataclass(frozen=True)
class LanguageDictionaries:
    """Compression dictionary content per language. Ties go to the language listed first."""

    contents: Mapping[str, bytes]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """Build one compressor per language."""
        # Negative levels store literals uncompressed, so every match reduces the output size.
        params = zstandard.ZstdCompressionParameters.from_level(
            -1, min_match=5, hash_log=16
        )
        compressors = []
        for content in self.contents.values():
            dictionary = zstandard.ZstdCompressionDict(
                content + _TAIL_PADDING, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )
        return compressors


def fit_dictionaries(
    examples: DataFrame,
    sample_rows: int = 1000,
    dictionary_bytes: int = 1 << 15,
    max_languages: int = 1024,
) -> LanguageDictionaries:
    """Build a dictionary per ``lang`` from a bounded sample, most frequent language first.

    Rows with a null language or no letters are ignored, and texts are deduplicated. Sampling is
    deterministic: it depends only on the texts, not on their order or partitioning.

    Args:
        examples: DataFrame with ``text`` and ``lang`` columns.
        sample_rows: number of texts to sample per language. Texts are not truncated.
        dictionary_bytes: maximum size of a dictionary.
        max_languages: maximum number of languages. More raise an error, as the model is broadcast.
    """
    labelled_df = (
        examples.select(F.col("lang").cast("string"), text_or_empty())
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN))
        .selectExpr("*", "xxhash64(text) >>> 1 AS lot")
    )
    with scratch_scope():
        hashes_df = materialize(labelled_df.select("lang", "lot").distinct())
        counts_df = hashes_df.groupBy("lang").count()
        languages = counts_df.orderBy(F.desc("count"), "lang").take(max_languages + 1)
        if len(languages) > max_languages:
            raise ValueError(f"the examples have more than {max_languages} languages")
        # Only the lowest hashes can be sampled, so prefilter to avoid sending a whole language to one task.
        is_candidate = f"lot / pow(2, 63) * count < {2 * sample_rows + 50}"
        candidates_df = hashes_df.join(F.broadcast(counts_df), "lang").filter(
            is_candidate
        )
        sample_keys_df = F.broadcast(
            top_k(candidates_df, ["lang"], ["lot"], sample_rows)
        )
        sample_df = labelled_df.join(
            sample_keys_df, ["lang", "lot"], "left_semi"
        ).select("lang", "text")
        content_by_lang = dict(
            _build_dictionary_content(sample_df.distinct(), dictionary_bytes).collect()
        )
    return LanguageDictionaries(
        {
            lang: content_by_lang[lang].encode()[-dictionary_bytes:]
            for lang, _ in languages
        }
    )


def identify_languages(
    documents: DataFrame, model: LanguageDictionaries, min_margin: float = 0.05
) -> DataFrame:
    """Compress each full text with every dictionary, and pick the language with the smallest output.

    Every row gets a prediction, including duplicates and rows with a null id. A text that is null
    or has no letters gets ``und`` with margin and score 0, as does every text if the model is
    empty. Texts may have any length, other columns are ignored, and empty input yields no rows.

    Returns:
        ``doc_id``; ``best_lang``; ``margin``, the fraction of bytes saved relative to the
        runner-up; ``score``, from 0 to 1, where each byte saved doubles a language's odds; and
        ``lang``, which is ``best_lang``, or ``und`` if the margin is below ``min_margin``.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    labels = np.array([*model.contents, UNDETERMINED], object)

    def predict(batches: Batches) -> Results:
        compressors = broadcast_model.value.compressors()
        for chunk in split_batches_by_bytes(batches):
            best_idx = np.full(len(chunk), -1)
            margin, score = np.zeros((2, len(chunk)))
            valid_idx = np.flatnonzero(*columns_to_numpy(chunk, "has_letter"))
            if compressors and len(valid_idx):
                texts = chunk["text"].take(valid_idx).to_pylist()
                sizes = np.array(
                    [_compressed_sizes(text, compressors) for text in texts]
                ).T
                best_size, runner_up_size = np.sort(
                    np.vstack([sizes, np.full(len(valid_idx), np.inf)]), axis=0
                )[:2]
                best_idx[valid_idx], margin[valid_idx] = (
                    sizes.argmin(axis=0),
                    1 - best_size / runner_up_size,
                )
                score[valid_idx] = 1 / np.exp2(best_size - sizes).sum(axis=0)
            accepted_idx = np.where(margin >= min_margin, best_idx, -1)
            yield chunk["doc_id"], labels[best_idx], margin, score, labels[accepted_idx]

    texts_df = documents.select(F.col("doc_id").cast("long"), text_or_empty())
    flagged_df = texts_df.withColumn("has_letter", F.col("text").rlike(_LETTER_PATTERN))
    return map_batches(flagged_df, predict, _PREDICTIONS_SCHEMA)


def _words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()


def _build_dictionary_content(texts_df: DataFrame, target_bytes: int) -> DataFrame:
    """Concatenate each language's top words by document frequency until they fill ``target_bytes``.

    The most frequent words come last, because the end of a dictionary is the cheapest to reference.
    """

    def extract_distinct_words(batches: Batches) -> Results:
        for chunk in split_batches_by_bytes(batches):
            yield chunk["lang"], [
                list(set(_words(text))) for text in chunk["text"].to_pylist()
            ]

    words_df = map_batches(
        texts_df, extract_distinct_words, "lang string, words array<string>"
    )
    doc_freq_df = (
        words_df.select("lang", F.explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    cumulative_bytes = "sum(octet_length(word) + 1) OVER (PARTITION BY lang ORDER BY count DESC, word DESC)"
    sorted_words = f"sort_array(collect_list((filled, right(word, {target_bytes:d}) AS word)), false).word"
    return (
        doc_freq_df.selectExpr("*", f"{cumulative_bytes} AS filled")
        .filter(f"filled - octet_length(word) <= {target_bytes:d}")
        .groupBy("lang")
        .agg(F.expr(f"concat_ws(' ', '', {sorted_words}, '')"))
    )


def _compressed_sizes(
    text: str, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    normalized = b" ".join([b"", *_words(text), b""])
    frames = [
        normalized[start : start + _FRAME_BYTES] + _TAIL_PADDING
        for start in range(0, len(normalized), _FRAME_BYTES)
    ]
    return [
        sum(map(len, map(compressor.compress, frames))) for compressor in compressors
    ]
