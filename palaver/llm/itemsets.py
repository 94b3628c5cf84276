"""Find all frequent phrases by dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is split round-robin into a few shards, which are scanned cyclically, one Spark job per
step. Single words are counted from the first step. A longer phrase becomes active as soon as both
its prefix and its suffix (one word shorter) have reached the threshold, so phrases of all lengths
share the same scans. It is then counted for exactly one cycle, after which its count is final.

Tasks look up active phrases in a bounded-size schedule, which maps each hash slot to the step by
which a phrase in that slot first reached the threshold. Slots are write-once, so a hash collision
can only start a cycle early or unnecessarily. It never changes a count, because counters are keyed
by phrase text. Most counters stay tiny, so many are packed into each row for shuffle and storage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.graph.forest import union_all
from palaver.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    hash_spans,
    mix64,
    parent_indices,
    find_run_offsets,
)
from palaver.llm.counters import PACKED_COUNTS_SCHEMA, sum_bucket_counts, packed
from palaver.llm.tasks import (
    Batches,
    Results,
    split_batches_by_bytes,
    map_batches,
    map_groups,
    staged,
    text_or_empty,
)
from palaver.workspace import materialize_with_metrics, create_scratch_folder

UNKNOWN_LANGUAGE = "und"
# Characters that end a clause. Spaces and tabs delimit words.
CLAUSE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_NORMALIZATION_TABLE = bytes.maketrans(
    b"\t" + CLAUSE_DELIMITERS, b" " + b"\n" * len(CLAUSE_DELIMITERS)
).lower()
_NEVER_STEP = 255
# Bytes of text per scanned chunk, per counter bucket and per schedule slot.
_CHUNK_BYTES = 3 << 20
_BYTES_PER_BUCKET = 4 << 20
_BYTES_PER_SLOT = 32
# Number of bits in a bitmap returned by ``bitmap_construct_agg``.
_BITMAP_BITS = 1 << 15
_PHRASES_SCHEMA = (
    "lang string, phrase string, n_words int, count bigint, first_step int"
)


@staged
def frequent_phrases(
    documents: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    n_shards: int = 3,
    max_slots: int = 1 << 26,
) -> DataFrame:
    """Return exact counts of the phrases that occur at least ``min_count`` times in a language.

    ASCII letters are lowercased. Texts of any length are split into clauses on
    ``CLAUSE_DELIMITERS``, and clauses into words on spaces and tabs. A phrase is an n-gram within a
    clause. Overlapping occurrences and duplicate rows are all counted. Null text is treated as
    empty and a null language as ``und``. Other columns are ignored, and empty input yields no rows.

    Args:
        documents: DataFrame with ``text`` and ``lang`` columns.
        min_count: minimum support, as a number of occurrences.
        max_words: maximum phrase length in words.
        n_shards: number of steps per cycle. More steps activate phrases sooner but run more jobs.
        max_slots: maximum size of the broadcast schedule, in bytes. As the number of frequent
            phrases approaches this, the schedule saturates and rare phrases get counted too.

    Returns:
        ``lang``, the space-joined ``phrase``, its ``n_words`` and ``count``, and the ``first_step``
        in which it was counted. The empty phrase holds the total word count of its language.
    """
    if (
        min(min_count, max_words, n_shards, max_slots) < 1
        or n_shards * max_words >= _NEVER_STEP
    ):
        raise ValueError(
            f"all limits must be positive, and n_shards * max_words below {_NEVER_STEP}"
        )
    shards, n_bytes = _shard_round_robin(documents, n_shards)
    schedule = np.full(
        min(n_bytes // _BYTES_PER_SLOT + _BITMAP_BITS, max_slots), _NEVER_STEP, np.uint8
    )
    pending_dfs = []
    completed_dfs = []
    last_step = n_shards - 1
    for step in count():
        broadcast_schedule = documents.sparkSession.sparkContext.broadcast(schedule)
        active_steps = range(step - n_shards + 1, step + 1)
        n_buckets = n_bytes // _BYTES_PER_BUCKET + 1
        shard_counts_df = _count_shard_phrases(
            shards[step % n_shards],
            broadcast_schedule,
            active_steps,
            max_words,
            n_buckets,
        )
        is_extendable = F.col("n_words").between(1, max_words - 1)
        counters_df, metrics = materialize_with_metrics(
            _merge_counters(
                union_all([shard_counts_df, *pending_dfs]), active_steps, min_count
            ),
            n=F.count_if(is_extendable),
        )
        broadcast_schedule.destroy()
        pending_dfs = [
            counters_df.filter("bucket IS NOT NULL").select(shard_counts_df.columns)
        ]
        completed_dfs.append(
            counters_df.filter(f"first_step = {active_steps.start}").drop(
                *shard_counts_df.columns
            )
        )
        if metrics["n"]:
            is_newly_frequent = _build_slot_bitmap(
                counters_df.filter(is_extendable), len(schedule)
            ) & (schedule == _NEVER_STEP)
            if is_newly_frequent.any():
                schedule[is_newly_frequent], last_step = step + 1, step + n_shards
        if step == last_step:
            return union_all(completed_dfs)


class _TokenizedClauses:
    """The flattened words of a batch of texts, each with its language and clause id (``piece``)."""

    def __init__(self, rows: pa.RecordBatch):
        raw_bytes, text_offsets = flatten_bytes(rows["text"])
        data = np.frombuffer(
            raw_bytes.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        is_clause_end = data == ord("\n")
        is_word_byte = ~is_clause_end & (data != ord(" "))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        word_starts, word_ends = (
            np.flatnonzero(is_word_byte & ~mask)
            for mask in (continues_word[:-1], continues_word[1:])
        )
        self.bounds = np.searchsorted(word_starts, text_offsets)
        self.words = to_binary_array(
            data[is_word_byte], sizes_to_offsets(word_ends + 1 - word_starts)
        ).dictionary_encode()
        self.langs = (
            rows["lang"].dictionary_encode().take(parent_indices(np.diff(self.bounds)))
        )
        is_clause_start = np.zeros(len(word_starts) + 1, bool)
        is_clause_start[self.bounds] = is_clause_start[
            np.searchsorted(word_starts, np.flatnonzero(is_clause_end))
        ] = True
        self.piece = np.cumsum(is_clause_start[:-1])

    def hashes(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams starting at each position, for n = 0, 1, 2 and so on."""
        hashes = _hash_dictionary_array(self.langs)
        word_hashes = _hash_dictionary_array(self.words)
        for offset in count():
            yield hashes
            next_word_hashes = word_hashes[offset:]
            hashes = mix64(hashes[: len(next_word_hashes)] + next_word_hashes)

    def tally(self, starts: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Run-length encode the phrases at ``starts``, returning each run's first position and length."""
        word_codes = self.words.indices.to_numpy()
        lang_codes = self.langs.indices.to_numpy()
        run_offsets = find_run_offsets(
            lang_codes[starts], *(word_codes[starts + n] for n in range(n_words))
        )
        return starts[run_offsets[:-1]], np.diff(run_offsets)

    def keys(
        self, starts: np.ndarray, n_words: int, first_step: np.ndarray
    ) -> pa.Array:
        """Build counter keys: the phrase, a newline, the language and one byte for the first step."""
        empty, space, newline = pa.array([b"", b" ", b"\n"], pa.large_binary())
        words = (
            self.words.take(starts + n).dictionary_decode() for n in range(n_words)
        )
        phrase_parts = [part for word in words for part in (space, word)][1:]
        langs = self.langs.take(starts).dictionary_decode().cast(pa.large_binary())
        steps = to_binary_array(first_step[starts], np.arange(len(starts) + 1))
        return pc.binary_join_element_wise(*phrase_parts, newline, langs, steps, empty)


def _hash_dictionary_array(encoded: pa.DictionaryArray) -> np.ndarray:
    data, offsets = flatten_bytes(encoded.dictionary)
    return hash_spans(data, offsets[:-1], offsets[1:])[encoded.indices.to_numpy()]


def _shard_round_robin(
    documents: DataFrame, n_shards: int
) -> tuple[list[DataFrame], int]:
    """Shard rows round-robin, and return the shards and the total text size in bytes.

    The rows are written partitioned by shard, so each step reads only its own partition.
    """
    lang = F.make_valid_utf8(
        F.nvl(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    )
    sharded_df = documents.select(lang.alias("lang"), text_or_empty()).selectExpr(
        "*",
        "octet_length(text) AS size",
        f"monotonically_increasing_id() % {n_shards:d} AS shard",
    )
    path = f"{create_scratch_folder(sharded_df.sparkSession)}/shards"
    sharded_df.write.partitionBy("shard").parquet(path)
    stored_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    shards = [
        stored_df.filter(f"shard = {n}").select("lang", "text") for n in range(n_shards)
    ]
    return shards, stored_df.agg(F.sum("size")).first()[0] or 0


def _count_shard_phrases(
    shard_df: DataFrame,
    schedule: Broadcast,
    active_steps: range,
    max_words: int,
    n_buckets: int,
) -> DataFrame:
    """Return packed counts of the shard's phrases whose first step is in ``active_steps``."""

    def count_phrases(batches: Batches) -> Results:
        for chunk in split_batches_by_bytes(batches, max_bytes=_CHUNK_BYTES):
            tokens = _TokenizedClauses(chunk)
            first_step = np.zeros(len(tokens.piece), np.uint8)
            for n_words, hashes in zip(range(max_words + 1), tokens.hashes()):
                starts = np.flatnonzero(
                    (first_step >= active_steps.start)
                    & (first_step < active_steps.stop)
                )
                if len(starts):
                    # Sorting by hash makes both identical phrases and buckets contiguous.
                    starts, counts = tokens.tally(
                        starts[np.argsort(hashes[starts])], n_words
                    )
                    buckets = ((hashes[starts] >> 32) * n_buckets >> 32).view(np.int64)
                    yield packed(
                        buckets, tokens.keys(starts, n_words, first_step), counts
                    )
                if 0 < n_words < max_words:
                    frequent_since = schedule.value[hashes % len(schedule.value)]
                    first_step = np.maximum(frequent_since[:-1], frequent_since[1:])
                    first_step[tokens.piece[:-n_words] != tokens.piece[n_words:]] = (
                        _NEVER_STEP
                    )

    return map_batches(shard_df, count_phrases, PACKED_COUNTS_SCHEMA)


def _merge_counters(
    counters_df: DataFrame, active_steps: range, min_count: int
) -> DataFrame:
    """Sum counters by key, repack those still active, and decode those that reach ``min_count``."""

    def merge_bucket(batches: Batches) -> Results:
        bucket, keys, counts = sum_bucket_counts(batches)
        data, offsets = flatten_bytes(keys)
        first_step = data[offsets[1:] - 1].astype(np.int32)
        pending_idx = np.flatnonzero(first_step > active_steps.start)
        packed_columns = packed(
            np.full(len(pending_idx), bucket),
            keys.take(pending_idx),
            counts[pending_idx],
        )
        yield *packed_columns, *[pa.nulls(len(packed_columns[0]))] * 5

        frequent_idx = np.flatnonzero(counts >= min_count)
        key_parts = pc.split_pattern(
            pc.binary_slice(keys.take(frequent_idx), 0, -1), "\n", max_splits=1
        )
        phrase, lang = (pc.list_element(key_parts, n) for n in (0, 1))
        n_words = np.asarray(pc.count_substring(phrase, " ")) + np.sign(
            pc.binary_length(phrase)
        )
        phrase_columns = (
            lang,
            phrase,
            n_words,
            counts[frequent_idx],
            first_step[frequent_idx],
        )
        yield *[pa.nulls(len(frequent_idx))] * len(packed_columns), *phrase_columns

    return map_groups(
        counters_df,
        ["bucket"],
        merge_bucket,
        f"{PACKED_COUNTS_SCHEMA}, {_PHRASES_SCHEMA}",
    )


def _build_slot_bitmap(counters_df: DataFrame, n_slots: int) -> np.ndarray:
    """Return a mask of the slots that the phrases hash to. The driver collects one bit per slot."""

    def hash_to_slots(batches: Batches) -> Results:
        for chunk in split_batches_by_bytes(batches):
            phrases = _TokenizedClauses(chunk)
            starts = phrases.bounds[:-1]
            lengths = np.diff(phrases.bounds)
            for n_words, hashes in zip(range(lengths.max() + 1), phrases.hashes()):
                yield [(hashes[starts[lengths == n_words]] % n_slots).view(np.int64)]

    bitmaps_df = (
        map_batches(
            counters_df.selectExpr("lang", "phrase AS text"),
            hash_to_slots,
            "slot bigint",
        )
        .groupBy(F.expr(f"slot div {_BITMAP_BITS}"))
        .agg(F.expr(f"bitmap_construct_agg(slot % {_BITMAP_BITS})"))
    )
    is_occupied = np.zeros((n_slots // _BITMAP_BITS + 1, _BITMAP_BITS), bool)
    for bitmap_idx, bitmap in bitmaps_df.collect():
        is_occupied[bitmap_idx] = np.unpackbits(
            np.frombuffer(bitmap, np.uint8), bitorder="little"
        )
    return is_occupied.ravel()[:n_slots]
