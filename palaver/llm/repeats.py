"""Exact substring deduplication: remove passages that also occur in earlier documents.

The corpus is sharded by anchor. Each shard builds a run-length index of the text it owns and
streams later text against it to compute matching statistics. A window is a repeat if its match
length reaches the window length.

A window that does not occur in its anchor's owner document may still occur in two later documents.
In that case all of its occurrences remain unmatched, so the unmatched segments are processed again
with the whole window as the anchor. Hashes are used only for partitioning, and every match comes
from the index, so the result is exact.
"""

from __future__ import annotations

from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palaver.graph.forest import union_all
from palaver.llm.anchors import (
    PIECE_BYTES,
    SEGMENT_SCHEMA,
    AnchorScheme,
    SegmentBatch,
    shard_candidate_segments,
)
from palaver.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    parent_indices,
)
from palaver.llm.run_index import RunIndex
from palaver.llm.tasks import (
    Batches,
    Results,
    Wave,
    split_batches_by_bytes,
    concat_batches,
    map_batches,
    map_groups,
    staged,
    materialize_in_waves,
)
from palaver.session import shuffle_partitions
from palaver.workspace import create_scratch_folder, scratch_scope

SPANS_TYPE = "array<struct<start: bigint, end: bigint, source_id: bigint>>"
# Maximum bytes of text per index, leaving room for the string separators.
_INDEX_BYTES = 1_800_000


def remove_repeats(
    documents: DataFrame, min_bytes: int = 50, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every substring of ``min_bytes`` or more that occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes, with null treated as empty. Matches are computed on the
    original input and never cross document boundaries. Repeats within the first document that
    contains a substring are kept. Rows with a null id are dropped. Rows with the same id each get
    their own result and are not deduplicated against each other. Very long texts are searched in
    full, in overlapping chunks. Other columns are ignored, and empty input returns no rows.

    Args:
        documents: ``doc_id`` and ``text``.
        min_bytes: minimum length of a repeat to remove; must be at least 8.
        shard_bytes: input bytes per shard. Only candidate repeats are sent to the shard.

    Returns:
        Per row: ``doc_id``; ``version``, the ``xxhash64`` of its bytes; ``n_bytes``; ``spans`` as
        in ``find_repeats``; and the ``kept`` bytes, which may be cut inside a multi-byte character.
    """
    repeats = find_repeats(documents, min_bytes, shard_bytes)
    rows = _documents_to_segments(documents).join(
        repeats, ["doc_id", "version"], "left"
    )
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans")

    def strip_repeats(batches: Batches) -> Results:
        for chunk in split_batches_by_bytes(batches, "data"):
            n_bytes = np.diff(flatten_bytes(chunk["data"])[1])
            cleaned = _remove_spans(chunk["data"], chunk["spans"])
            yield chunk["doc_id"], chunk["version"], n_bytes, chunk["spans"], cleaned

    schema = f"doc_id bigint, version bigint, n_bytes bigint, spans {SPANS_TYPE}, kept binary"
    return map_batches(
        rows.select("doc_id", "version", "data", spans), strip_repeats, schema
    )


def clean_repeated_passages(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove repeated passages from ``text``, preserving all other columns.

    Partially removed characters are dropped, as are documents left empty or whitespace-only by the
    removal. Rows without repeats pass through unchanged, including those with a null id or text.
    """
    repeats = find_repeats(documents, min_bytes)
    other_columns = (f"`{name}`" for name in documents.columns if name != "text")
    rows = documents.select(
        F.struct(*other_columns).alias("row"),
        F.col("doc_id").cast("long"),
        F.xxhash64(_text_bytes()).alias("version"),
        F.col("text").cast("binary").alias("data"),
    ).join(repeats, ["doc_id", "version"], "left")

    @F.arrow_udf("string")
    def clean_text(data: pa.Array, spans: pa.Array) -> pa.Array:
        batch = pa.record_batch({"data": data, "spans": spans})
        cleaned_chunks = (
            _remove_spans(*chunk.columns).to_pylist()
            for chunk in split_batches_by_bytes([batch], "data")
        )
        return pa.array(
            [
                text.decode(errors="ignore")
                for texts in cleaned_chunks
                for text in texts
            ],
            "string",
        )

    # Send only the texts that have repeats to the Python UDF.
    has_repeats = F.col("spans").isNotNull()
    cleaned_text = F.explode(
        F.array(clean_text(F.when(has_repeats, F.col("data")), "spans"))
    )
    return (
        rows.withColumn("kept", cleaned_text)
        .filter(~has_repeats | F.col("kept").rlike(r"\S"))
        .select("row.*", F.expr("if(spans IS NULL, string(data), kept) AS text"))
        .select(*(f"`{name}`" for name in documents.columns))
    )


@staged
def find_repeats(
    documents: DataFrame, min_bytes: int = 50, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Return the maximal repeated ``spans`` for each ``doc_id`` and ``version`` that has any.

    Each span has ``start`` and ``end`` byte offsets and a ``source_id``, the earliest document that
    contains the span's first ``min_bytes`` bytes.
    """
    if not 8 <= min_bytes <= PIECE_BYTES:
        raise ValueError(f"min_bytes must be from 8 to {PIECE_BYTES}, not {min_bytes}")
    pending = _documents_to_segments(documents).filter(F.length("data") >= min_bytes)
    matches = []
    for attempt in count():
        # A half-window anchor rarely matches by chance, yet can be shared by about a dozen windows.
        anchor_length = min_bytes if attempt else max(min_bytes // 16 * 8, 8)
        folder = create_scratch_folder(documents.sparkSession)
        with scratch_scope():
            sharded = shard_candidate_segments(
                pending, AnchorScheme(min_bytes, anchor_length, attempt), shard_bytes
            )
            total_bytes = sharded.agg(F.sum("size")).first()[0] or 0
            results = _match(
                _salt_skewed_shards(sharded, total_bytes, 4 * shard_bytes),
                total_bytes,
                min_bytes,
                folder,
            )
        matches.append(results.filter("end IS NOT NULL"))
        pending = results.filter("end IS NULL")
        if pending.isEmpty():
            return _merge(union_all(matches))


def _text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def _documents_to_segments(documents: DataFrame) -> DataFrame:
    rows = documents.select(F.col("doc_id").cast("long"), _text_bytes().alias("data"))
    rows_with_id = rows.filter("doc_id IS NOT NULL")
    return rows_with_id.selectExpr(
        "doc_id", "xxhash64(data) AS version", "0L AS start", "data"
    )


def _salt_skewed_shards(
    sharded: DataFrame, total_bytes: int, bytes_per_salt: int
) -> DataFrame:
    """Salt the queries of skewed shards by ``lane``, replicating the indexed rows to every salt."""
    shard_loads = (
        sharded.filter("is_query").groupBy("shard").agg(F.sum("size").alias("load"))
    )
    # The number of shards above this threshold is less than the partition count, which bounds the
    # broadcast size.
    skew_threshold = max(bytes_per_salt, total_bytes // shuffle_partitions(sharded) + 1)
    skewed_shards = shard_loads.selectExpr(
        "shard", f"ceil(load / {skew_threshold}) AS n"
    ).filter("n > 1")
    salts_expr = (
        "if(is_query, array(pmod(xxhash64(doc_id, start), n)), sequence(0L, n - 1))"
    )
    with_salt_counts = sharded.join(F.broadcast(skewed_shards), "shard", "left").fillna(
        1, "n"
    )
    return with_salt_counts.selectExpr(
        "* EXCEPT (n, size)", f"explode({salts_expr}) AS lane"
    )


def _match(sharded: DataFrame, total_bytes: int, window: int, folder: str) -> DataFrame:
    """Match each shard's queries against its indexes and materialize the resulting window runs.

    Matched runs have ``end`` and ``source_id`` set; unmatched runs have ``data`` set.
    """

    def match_shard(batches: Batches) -> Results:
        indexes = []
        for is_query, group in groupby(
            _split_at_query_boundary(batches),
            lambda batch: batch["is_query"][0].as_py(),
        ):
            for rows in _rebatch_by_size(group, _INDEX_BYTES):
                segments = SegmentBatch(rows, window)
                if is_query:
                    yield from _query_indexes(segments, indexes)
                else:
                    indexes.append(
                        (
                            RunIndex(segments.data, segments.bounds, window),
                            segments.doc_id,
                        )
                    )

    def match_wave(wave: Wave) -> DataFrame:
        wave_segments = sharded.filter(wave.holds(F.col("shard") + F.col("lane")))
        schema = f"{SEGMENT_SCHEMA}, end bigint, source_id bigint"
        return map_groups(
            wave_segments,
            ["shard", "lane"],
            match_shard,
            schema,
            ["is_query"],
            wave.count,
        )

    return materialize_in_waves(sharded.sparkSession, folder, total_bytes, match_wave)


def _split_at_query_boundary(batches: Batches) -> Batches:
    for batch in batches:
        n_indexed = batch["is_query"].false_count
        yield from filter(len, (batch[:n_indexed], batch[n_indexed:]))


def _rebatch_by_size(batches: Batches, max_bytes: int) -> Batches:
    """Regroup segments into batches of close to ``max_bytes`` bytes."""
    buffer, buffered_bytes = [], 0
    for chunk in split_batches_by_bytes(batches, "data", max_bytes // 8):
        chunk_bytes = len(flatten_bytes(chunk["data"])[0])
        if buffered_bytes + chunk_bytes > max_bytes:
            yield concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(chunk)
        buffered_bytes += chunk_bytes
    yield concat_batches(buffer)


def _query_indexes(
    queries: SegmentBatch, indexes: list[tuple[RunIndex, np.ndarray]]
) -> Results:
    """Yield the matched spans from each index, followed by the unmatched segments.

    Only anchor owners are indexed, so every match comes from an earlier document.
    """
    is_matched = np.zeros(len(queries.data), bool)
    for index, doc_ids in indexes:
        lengths, positions = index.matching_statistics(queries.data, queries.bounds)
        is_full_match = lengths == queries.window
        is_matched |= is_full_match
        row_idx, run_start, run_end = _find_matching_runs(queries, is_full_match)
        doc_id, version, span_start = queries.locate(row_idx, run_start)
        span_end = span_start + run_end - run_start + queries.window - 1
        source_id = doc_ids[index.string_at(positions[run_start])]
        yield doc_id, version, span_start, pa.nulls(len(row_idx)), span_end, source_id
    row_idx, run_start, run_end = _find_matching_runs(queries, ~is_matched)
    yield *queries.cut(row_idx, run_start, run_end), pa.nulls(len(row_idx)), pa.nulls(
        len(row_idx)
    )


def _find_matching_runs(segments: SegmentBatch, mask: np.ndarray) -> list[np.ndarray]:
    row_idx, run_start, run_end = segments.runs(mask)
    return [column[mask[run_start]] for column in (row_idx, run_start, run_end)]


def _merge(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into spans, using a single shuffle by document."""
    window_spec = "PARTITION BY doc_id, version ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING"
    return (
        matches.select("doc_id", "version", "start", "end", "source_id")
        .repartition("doc_id", "version")
        .distinct()
        .selectExpr("*", f"max(end) OVER ({window_spec} AND 1 PRECEDING) AS reached")
        .selectExpr(
            "*",
            f"count_if(start > reached) OVER ({window_spec} AND CURRENT ROW) AS span_no",
        )
        .groupBy("doc_id", "version", "span_no")
        .agg(F.expr("(min(start), max(end), min_by(source_id, start)) AS span"))
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_list("span")).cast(SPANS_TYPE).alias("spans"))
    )


def _remove_spans(values: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the given byte spans from each value. Spans must be sorted and disjoint."""
    data, offsets = flatten_bytes(values)
    row_idx = parent_indices(spans.value_lengths().fill_null(0).to_numpy())
    start, end, _ = (field.to_numpy() for field in spans.flatten().flatten())
    boundaries = np.stack(
        [offsets[row_idx] + start, offsets[row_idx] + end], axis=1
    ).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    removed_bytes = np.bincount(row_idx, end - start, len(values)).astype(np.int64)
    return to_binary_array(data[keep_mask], offsets - sizes_to_offsets(removed_bytes))
