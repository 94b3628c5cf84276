"""Store a corpus as token ids in grammar-compressed binary shards, with random-access reads.

A corpus folder contains data files with many shards each, and a Parquet table ``manifest`` with
every shard's file and offset. The manifest is written last, and only the shards it lists belong to
the corpus. Each shard has its own grammar, is padded to a multiple of eight bytes, and is
little-endian throughout::

    header      "REPAIR01", then six u64: symbol width in bytes, and the number of ids, documents,
                samples, rules and symbols
    doc_ids     i64 per document, ascending
    bounds      i64 per document plus one: start and end offsets of its token ids in the shard
    samples     i64, see Grammar
    lengths     u32 per rule
    rules       two symbols per rule
    sequence    the compressed symbol sequence
"""

from __future__ import annotations

import struct
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.files import get_file_type, resolve_filesystem, write_atomically
from palaver.llm.arrays import to_binary_array, find_run_offsets
from palaver.llm.grammar import Grammar, compress
from palaver.llm.tasks import (
    Batches,
    Results,
    split_batches_by_bytes,
    select_texts_with_id,
    map_batches,
    staged,
)
from palaver.llm.tokens import CHUNK_BYTES, encoder_for, broadcast_tokenizer
from palaver.session import shuffle_partitions
from palaver.workspace import qualify_path

_MAGIC = b"REPAIR01"
_HEADER = struct.Struct("<8s6Q")
_SHARD_METADATA_SCHEMA = "file string, offset long, n_bytes long, first_doc long, last_doc long, n_tokens long"


@dataclass(frozen=True)
class TokenShard:
    """The compressed token ids of a range of consecutive documents."""

    doc_ids: np.ndarray
    bounds: np.ndarray
    grammar: Grammar

    def to_bytes(self) -> bytes:
        """Serialize the shard to its storage format."""
        grammar = self.grammar
        sizes = map(
            len, (self.doc_ids, grammar.samples, grammar.rules, grammar.sequence)
        )
        header = _HEADER.pack(_MAGIC, grammar.sequence.itemsize, grammar.n_ids, *sizes)
        index = np.concatenate([self.doc_ids, self.bounds, grammar.samples]).astype(
            "<i8"
        )
        sections = (index, grammar.lengths, grammar.rules, grammar.sequence)
        content = header + b"".join(section.tobytes() for section in sections)
        return content + bytes(-len(content) % 8)

    @classmethod
    def from_bytes(cls, content: bytes) -> TokenShard:
        """Return a zero-copy view of a serialized or memory-mapped shard, without decoding it."""
        magic, width, n_ids, n_docs, n_samples, n_rules, n_symbols = (
            _HEADER.unpack_from(content)
        )
        if magic != _MAGIC:
            raise ValueError("this is no token shard")
        dtypes = ["<i8", "<i8", "<i8", "<u4", f"<u{width}", f"<u{width}"]
        sizes = [n_docs, n_docs + 1, n_samples, n_rules, 2 * n_rules, n_symbols]
        sections, offset = [], _HEADER.size
        for dtype, size in zip(dtypes, sizes):
            sections.append(np.frombuffer(content, dtype, size, offset))
            offset += sections[-1].nbytes
        doc_ids, bounds, samples, lengths, rules, sequence = sections
        grammar = Grammar(n_ids, rules.reshape(-1, 2), lengths, sequence, samples)
        return cls(doc_ids, bounds, grammar)


def write_token_shards(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_bytes: int = CHUNK_BYTES,
    file_bytes: int = 1 << 30,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ``doc_id`` order.

    Null text is treated as empty. Rows with a null id are dropped. Rows with duplicate ids are all
    written, ordered by text. Other columns are ignored, and empty input produces a corpus with no
    shards. Task retries are idempotent: they rewrite the same files.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        folder: output folder; must not already contain a corpus.
        end_id: end-of-document token id.
        tokenizer_path: path to a ``tokenizers`` file; see ``tokens.broadcast_tokenizer``.
        shard_bytes: bytes of input text per shard. A larger document gets its own shard.
        file_bytes: approximate file size at which a task rolls over to a new file.
    """
    uri = qualify_path(documents.sparkSession, folder)
    if get_file_type(documents.sparkSession, f"{uri}/manifest") != FileType.NotFound:
        raise FileExistsError(f"{folder} already holds token shards")
    texts = select_texts_with_id(documents)
    shards = _write_shards(texts, uri, end_id, tokenizer_path, shard_bytes, file_bytes)
    # Only one row per write task, so the global window and the broadcast are cheap.
    partition_offsets = (
        shards.groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
        .selectExpr("part", "sum(n) OVER (ORDER BY part) - n AS earlier")
    )
    joined_df = shards.join(F.broadcast(partition_offsets), "part")
    manifest = joined_df.selectExpr(
        "* EXCEPT (part, earlier, within)", "earlier + within AS start"
    )
    manifest.write.parquet(f"{uri}/manifest")


def read_token_shards(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Decode all documents, or only ``doc_ids``, skipping shards that cannot contain them.

    Returns:
        A DataFrame with ``doc_id``, ``start`` (the document's token offset in the corpus),
        ``n_tokens``, and ``ids`` (the token ids as little-endian unsigned 32-bit integers).
    """
    uri = qualify_path(spark, folder)
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def read_partition(batches: Batches) -> Results:
        filesystem, root = resolve_filesystem(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            first = entry["first_doc"]
            last = entry["last_doc"]
            if (
                requested_ids is None
                or ((first <= requested_ids) & (requested_ids <= last)).any()
            ):
                with filesystem.open_input_file(f"{root}/{entry['file']}") as stream:
                    content = stream.read_at(entry["n_bytes"], entry["offset"])
                yield from _decode_shard(
                    TokenShard.from_bytes(content), entry["start"], requested_ids
                )

    manifest = spark.read.schema(f"{_SHARD_METADATA_SCHEMA}, start bigint").parquet(
        f"{uri}/manifest"
    )
    partitioned_df = manifest.repartition(
        shuffle_partitions(manifest), "file", "offset"
    )
    return map_batches(
        partitioned_df,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


@staged
def _write_shards(
    texts: DataFrame,
    uri: str,
    end_id: int,
    tokenizer_path: str | None,
    shard_bytes: int,
    file_bytes: int,
) -> DataFrame:
    tokenizer = broadcast_tokenizer(texts.sparkSession, tokenizer_path)

    def build_shards(
        batches: Batches, manifest_rows: list[tuple]
    ) -> Iterator[tuple[str, bytes]]:
        """Yield each shard's file name and content, appending its metadata to ``manifest_rows``."""
        partition_id = TaskContext.get().partitionId()
        file_idx = 0
        offset = 0
        token_offset = 0
        for chunk in split_batches_by_bytes(batches, max_bytes=shard_bytes):
            encoder = encoder_for(tokenizer.value)
            doc_ids = chunk["doc_id"].to_numpy()
            ids, bounds = encoder.encode(chunk["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            grammar = compress(ids, max(encoder.n_ids, end_id + 1))
            content = TokenShard(
                doc_ids, bounds + np.arange(len(bounds)), grammar
            ).to_bytes()
            if offset >= file_bytes:
                file_idx, offset = file_idx + 1, 0
            file = f"shards-{partition_id:06d}-{file_idx:06d}.repair"
            manifest_rows.append(
                (
                    file,
                    offset,
                    len(content),
                    *doc_ids[[0, -1]],
                    len(ids),
                    partition_id,
                    token_offset,
                )
            )
            yield file, content
            offset = offset + len(content)
            token_offset = token_offset + len(ids)

    def write_partition(batches: Batches) -> Results:
        manifest_rows: list[tuple] = []
        for file, file_shards in groupby(
            build_shards(batches, manifest_rows), itemgetter(0)
        ):
            write_atomically(
                *resolve_filesystem(uri), file, map(itemgetter(1), file_shards)
            )
        if manifest_rows:
            yield map(list, zip(*manifest_rows))

    partitioned_df = texts.repartitionByRange(shuffle_partitions(texts), "doc_id")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    return map_batches(
        sorted_df, write_partition, f"{_SHARD_METADATA_SCHEMA}, part int, within bigint"
    )


def _decode_shard(
    shard: TokenShard, start: int, requested_ids: np.ndarray | None
) -> Results:
    """Decode the requested documents, yielding one batch per contiguous run."""
    doc_ids = shard.doc_ids
    is_requested = (
        np.ones(len(doc_ids), bool)
        if requested_ids is None
        else np.isin(doc_ids, requested_ids)
    )
    run_offsets = find_run_offsets(is_requested)
    for run_start, run_end in zip(run_offsets[:-1], run_offsets[1:]):
        if is_requested[run_start]:
            bounds = shard.bounds[run_start : run_end + 1]
            ids = to_binary_array(
                shard.grammar.extract(bounds[0], bounds[-1]), bounds - bounds[0]
            )
            yield doc_ids[run_start:run_end], start + bounds[:-1], np.diff(bounds), ids
