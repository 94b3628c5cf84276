"""Shard a corpus so that identical byte windows are co-located, without shuffling every window.

A window's anchor is its minimizer: the smallest hash among its fixed-length substrings. Identical
windows have the same anchor, and adjacent windows usually do too. The first document that contains
an anchor owns it. The owner's windows with that anchor are indexed in the owner's shard, and all
later windows with that anchor are looked up there. Windows whose anchor occurs in no other document
cannot be duplicates and are dropped.

Text is passed as segments: the ``data`` at byte offset ``start`` in a ``version`` of a ``doc_id``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    sliding_uint64,
    flatten_bytes,
    mix64,
    random_odd_multipliers,
    parent_indices,
    slice_by_size,
    concat_ranges,
    find_run_offsets,
    group_indices_by_key,
)
from palaver.llm.tasks import (
    Batches,
    Results,
    Wave,
    concat_batches,
    map_batches,
    map_groups,
    columns_to_numpy,
    staged,
    staging,
    materialize_in_waves,
)
from palaver.operators.groups import look_up
from palaver.session import shuffle_partitions
from palaver.workspace import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)

SEGMENT_SCHEMA = "doc_id bigint, version bigint, start bigint, data binary"
# Maximum windows per segment. Long documents are split into pieces of this size, sharded separately.
PIECE_BYTES = 1 << 18

_BLOCK_BYTES = 2 << 20
_ANCHORS_PER_BUCKET = 1 << 20
# Above this limit, a block has too few claims per bucket for packing them to pay off.
MAX_BUCKETS = 4096
_HASH_BATCH_SIZE = 1 << 15
# A claim is an (anchor, doc_id, piece) record stating that a piece of a document contains an anchor.
_CLAIM_FIELDS = 3
_PACKED_CLAIM_BYTES = 9


@dataclass(frozen=True)
class AnchorScheme:
    """Minimizer scheme that anchors each ``window``-byte window on a ``length``-byte substring."""

    window: int
    length: int
    seed: int

    def anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor of the window starting at each position."""
        offsets = [*range(0, self.length - 8, 8), self.length - 8]
        mix_multiplier, *multipliers = random_odd_multipliers(
            len(offsets) + 1, self.seed
        )
        n_substrings = self.window - self.length + 1
        anchors = np.empty(len(data) - self.window + 1, np.int64)
        for start in range(0, len(anchors), _HASH_BATCH_SIZE):
            chunk = data[start : start + _HASH_BATCH_SIZE + self.window - 1]
            words = sliding_uint64(chunk) * mix_multiplier
            words ^= words >> 32
            hashes = np.zeros(len(chunk) - self.length + 1, np.uint64)
            for offset, multiplier in zip(offsets, multipliers):
                hashes += words[offset : offset + len(hashes)] * multiplier
            covered = 1
            while step := min(covered, n_substrings - covered):
                hashes = np.minimum(hashes[:-step], hashes[step:])
                covered = covered + step
            anchors[start : start + len(hashes)] = hashes.view(np.int64)
        return anchors


class SegmentBatch:
    """A batch of segments whose bytes are stored in one contiguous array."""

    def __init__(self, rows: pa.RecordBatch, window: int):
        self.window = window
        self.doc_id, self.version, self.start = columns_to_numpy(
            rows, "doc_id", "version", "start"
        )
        self.data, self.bounds = flatten_bytes(rows["data"])

    def runs(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start and end of each run of windows with the same value.

        ``values`` has one entry per position. Windows that cross a segment boundary are excluded.
        """
        limits = self.bounds[1:] - self.window + 1
        is_boundary = np.zeros(limits[-1] + 1, bool)
        is_boundary[1:-1] = values[1 : limits[-1]] != values[: limits[-1] - 1]
        is_boundary[self.bounds[:-1]] = is_boundary[limits] = True
        run_offsets = np.flatnonzero(is_boundary)
        row = parent_indices(np.diff(np.searchsorted(run_offsets[:-1], self.bounds)))
        valid_runs = np.flatnonzero(run_offsets[:-1] < limits[row])
        return row[valid_runs], run_offsets[valid_runs], run_offsets[valid_runs + 1]

    def locate(self, row: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
        """Map batch positions in the given rows to their ``doc_id``, ``version`` and ``start``."""
        return [
            self.doc_id[row],
            self.version[row],
            self.start[row] + positions - self.bounds[row],
        ]

    def cut(self, row: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list:
        """Extract the segments that exactly cover the given runs of windows, as a list of columns."""
        sizes = ends - starts + self.window - 1
        data = to_binary_array(
            self.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )
        return [*self.locate(row, starts), data]


def shard_candidate_segments(
    segments: DataFrame, anchoring: AnchorScheme, shard_bytes: int
) -> DataFrame:
    """Return the sub-segments that may be duplicated, each with its ``shard`` and ``is_query`` flag.

    Input segments must contain at least one window. There is one shard per ``shard_bytes`` of input.

    The anchor claims are about as large as the text itself, so they are resolved before the text is
    shuffled, and both shuffles run in waves.
    """
    spark = segments.sparkSession
    folder = create_scratch_folder(spark)
    with staging(spark):
        metric_exprs = {
            name: F.coalesce(F.sum(name), F.lit(0)) for name in ("size", "n_windows")
        }
        materialized, metrics = materialize_with_metrics(
            _pack_blocks(segments, anchoring.window), **metric_exprs
        )
        blocks = materialized.select("block", "content")
        replies = _resolve_claims(blocks, anchoring, metrics["n_windows"])
        route = partial(
            _route_shared_segments,
            blocks,
            replies,
            anchoring,
            metrics["size"] // shard_bytes + 1,
        )
        return materialize_in_waves(spark, folder, metrics["size"], route)


def _route_shared_segments(
    blocks: DataFrame,
    replies: DataFrame,
    anchoring: AnchorScheme,
    n_shards: int,
    wave: Wave,
) -> DataFrame:
    """Extract and shard a wave's segments with shared anchors, using the resolved claims in ``replies``."""

    def route_block(batches: Batches) -> Results:
        contents = concat_batches(batches)["content"]
        yield _AnchorBlock(contents[0].as_buffer(), anchoring).route(
            _unpack_claims(contents[1:])[0], n_shards
        )

    combined = blocks.selectExpr("*", "false AS is_reply").unionByName(
        replies.selectExpr("*", "true AS is_reply")
    )
    wave_rows = combined.filter(
        wave.holds(F.shiftrightunsigned(F.xxhash64("block"), 1))
    )
    schema = f"shard bigint, is_query boolean, size bigint, {SEGMENT_SCHEMA}"
    return map_groups(
        wave_rows, ["block"], route_block, schema, order=["is_reply"], waves=wave.count
    )


def _resolve_claims(
    blocks: DataFrame, anchoring: AnchorScheme, n_windows: int
) -> DataFrame:
    """Resolve the owner of each anchor claimed by multiple blocks and materialize the per-block replies."""
    spark = blocks.sparkSession
    n_anchors = 2 * n_windows // (anchoring.window - anchoring.length + 2)
    n_buckets = max(
        min(shuffle_partitions(blocks), MAX_BUCKETS),
        n_anchors // _ANCHORS_PER_BUCKET,
        1,
    )
    if n_buckets > MAX_BUCKETS:
        return _resolve_claims_as_rows(blocks, anchoring)
    resolve = partial(_resolve_claims_packed, blocks, anchoring, n_buckets)
    return materialize_in_waves(
        spark, create_scratch_folder(spark), n_anchors * _PACKED_CLAIM_BYTES, resolve
    )


@staged
def _resolve_claims_as_rows(blocks: DataFrame, anchoring: AnchorScheme) -> DataFrame:
    """Return, per ``block``, the packed first claims to the anchors that other blocks also claim.

    The cost per block is independent of corpus size. Partial aggregation reduces the claims to a
    hot anchor before the shuffle, and Spark can split skewed partitions in the lookup join.
    """

    def emit_claims(batches: Batches) -> Results:
        for batch in batches:
            for block, content in zip(batch["block"].to_pylist(), batch["content"]):
                claims = _AnchorBlock(content.as_buffer(), anchoring).claims
                yield np.full(claims.shape[1], block), *claims

    def pack_replies(batches: Batches) -> Results:
        block, *claim_fields = columns_to_numpy(
            concat_batches(batches), "block", "anchor", "doc_id", "piece"
        )
        yield _pack_claims(np.stack(claim_fields), block)

    schema = "block bigint, anchor bigint, doc_id bigint, piece bigint"
    claims = materialize(map_batches(blocks, emit_claims, schema))
    first_claim = F.expr("min((doc_id, piece)) AS first")
    owners = claims.groupBy("anchor").agg(first_claim, F.count("*").alias("n"))
    resolved = look_up(
        claims.select("block", "anchor"), owners.filter("n > 1"), "anchor"
    )
    shared_claims = resolved.filter("n > 1").select("block", "anchor", "first.*")
    return map_groups(
        shared_claims, ["block"], pack_replies, "block bigint, content binary"
    )


def _resolve_claims_packed(
    blocks: DataFrame, anchoring: AnchorScheme, n_buckets: int, wave: Wave
) -> DataFrame:
    """Resolve claims like ``_resolve_claims_as_rows``, but packed, which is far cheaper for smaller corpora."""

    def emit_claims(batches: Batches) -> Results:
        """Emit each block's first claim per anchor, bucketed by anchor hash."""
        for batch in batches:
            for block, content in zip(batch["block"].to_pylist(), batch["content"]):
                claims = _AnchorBlock(content.as_buffer(), anchoring).claims
                claims = claims[:, wave.holds(mix64(claims[0]) % n_buckets)]
                # Sort by doc_id so that every field except the anchor compresses to almost nothing.
                claims = claims[:, np.argsort(claims[1])]
                buckets, payloads = _pack_claims(claims, mix64(claims[0]) % n_buckets)
                yield buckets, [block] * len(buckets), payloads

    def resolve_bucket(batches: Batches) -> Results:
        """Emit the first claim to each shared anchor for every block that claimed it."""
        bucket = concat_batches(batches)
        claims, sizes = _unpack_claims(bucket["content"])
        first_claim_idx, claim_counts, anchor_idx = _find_first_claims(claims)
        shared_idx = np.flatnonzero(claim_counts[anchor_idx] > 1)
        block = np.repeat(*columns_to_numpy(bucket, "block"), sizes)
        yield _pack_claims(
            claims[:, first_claim_idx[anchor_idx[shared_idx]]], block[shared_idx]
        )

    claims = map_batches(
        blocks, emit_claims, "bucket bigint, block bigint, content binary"
    )
    return map_groups(
        claims,
        ["bucket"],
        resolve_bucket,
        "block bigint, content binary",
        waves=wave.count,
    )


class _AnchorBlock:
    """A decoded block, with its runs of same-anchor windows and its first claim to each anchor."""

    def __init__(self, content: pa.Buffer, anchoring: AnchorScheme):
        self.text = SegmentBatch(
            pa.ipc.open_stream(content).read_next_batch(), anchoring.window
        )
        anchors = anchoring.anchors(self.text.data)
        self.row, self.first, self.end = self.text.runs(anchors)
        self.doc_id = self.text.doc_id[self.row]
        claims = np.stack(
            [
                anchors[self.first],
                self.doc_id,
                (self.text.start // PIECE_BYTES)[self.row],
            ]
        )
        first_claim_idx, _, self.anchor_no = _find_first_claims(claims)
        self.claims = claims[:, first_claim_idx]

    def route(self, resolved_claims: np.ndarray, n_shards: int) -> list:
        """Extract the runs with a shared anchor and assign shards, given the claims resolved across blocks."""
        resolved_idx = np.searchsorted(self.claims[0], resolved_claims[0])
        self.claims[:, resolved_idx] = resolved_claims
        _, owner, piece = self.claims
        is_query = self.doc_id != owner[self.anchor_no]
        is_shared = np.zeros(len(owner), bool)
        is_shared[resolved_idx] = is_shared[self.anchor_no[is_query]] = True
        owner_shard = (mix64(mix64(owner) + mix64(piece)) % n_shards).astype(np.int64)
        shard = np.where(is_shared, owner_shard, -1)[self.anchor_no]

        merged_offsets = find_run_offsets(self.row, shard, is_query)
        shared_idx = np.flatnonzero(shard[merged_offsets[:-1]] >= 0)
        first_run = merged_offsets[shared_idx]
        starts = self.first[first_run]
        ends = self.end[merged_offsets[shared_idx + 1] - 1]
        sizes = ends - starts + self.text.window - 1
        return [
            shard[first_run],
            is_query[first_run],
            sizes,
            *self.text.cut(self.row[first_run], starts, ends),
        ]


def _pack_blocks(segments: DataFrame, window: int) -> DataFrame:
    """Pack segments into compressed blocks with unique ids, splitting long segments into pieces."""

    def pack(batches: Batches) -> Results:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            segment_batch = SegmentBatch(batch, window)
            limits = segment_batch.bounds[1:] - window + 1
            piece_counts = -((segment_batch.bounds[:-1] - limits) // PIECE_BYTES)
            row = parent_indices(piece_counts)
            starts = segment_batch.bounds[row] + PIECE_BYTES * concat_ranges(
                0, piece_counts
            )
            ends = np.minimum(starts + PIECE_BYTES, limits[row])
            sizes = ends - starts + window - 1
            for block_slice in slice_by_size(sizes, _BLOCK_BYTES):
                columns = segment_batch.cut(
                    row[block_slice], starts[block_slice], ends[block_slice]
                )
                block = pa.record_batch(columns, batch.schema.names)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                    writer.write(block)
                n_windows = (ends[block_slice] - starts[block_slice]).sum()
                yield [sizes[block_slice].sum()], [n_windows], [
                    sink.getvalue().to_pybytes()
                ]

    projected = segments.select("doc_id", "version", "start", "data")
    blocks = map_batches(
        projected, pack, "size bigint, n_windows bigint, content binary"
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _find_first_claims(claims: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the claim with the smallest ``(doc_id, piece)`` for each anchor.

    Returns:
        The index of the first claim and the claim count per anchor, in ascending anchor order, and
        the anchor index of each claim.
    """
    anchor, doc_id, piece = claims
    _, anchor_idx, claim_counts = np.unique(
        anchor, return_inverse=True, return_counts=True
    )
    candidates = np.arange(len(anchor))
    for field in (doc_id, piece):
        min_values = np.full(len(claim_counts), np.iinfo(np.int64).max)
        np.minimum.at(min_values, anchor_idx[candidates], field[candidates])
        candidates = candidates[field[candidates] == min_values[anchor_idx[candidates]]]
    first_claim_idx = np.empty(len(claim_counts), np.int64)
    first_claim_idx[anchor_idx[candidates]] = candidates
    return first_claim_idx, claim_counts, anchor_idx


def _pack_claims(claims: np.ndarray, keys: np.ndarray) -> tuple[list[int], list[bytes]]:
    """Group claims by key and return the distinct keys with one compressed payload each."""
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = {
        key: compress(claims[:, indices].tobytes())
        for key, indices in group_indices_by_key(keys)
    }
    return list(payloads), list(payloads.values())


def _unpack_claims(payloads: pa.Array) -> tuple[np.ndarray, list[int]]:
    """Decompress payloads and return the concatenated claims and the claim count per payload."""
    contents = map(zstandard.ZstdDecompressor().decompress, payloads.to_pylist())
    claims = [
        np.frombuffer(content, np.int64).reshape(_CLAIM_FIELDS, -1)
        for content in contents
    ]
    empty = np.empty((_CLAIM_FIELDS, 0), np.int64)
    return np.concatenate([empty, *claims], axis=1), [part.shape[1] for part in claims]
