"""Audit replicas of a WARC archive with Merkle trees and locate the differences.

Each replica is scanned once to build and persist its tree. Below the root, the levels are: two
levels of file name hash prefixes, the file, progressively narrower offset ranges, and the records.
A node's digest covers the names and digests of its children, in order. A record's position in the
tree depends only on its file and offset, so a corrupt record does not affect other branches.

An audit compares the roots and descends only where digests differ. A persisted tree also serves as
the baseline for later audits of the same replica.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.files import get_file_type, list_files, resolve_filesystem
from palaver.llm.tasks import Batches, Results, map_batches, staged
from palaver.llm.warc import WarcRecord, scan_records
from palaver.session import shuffle_partitions
from palaver.workspace import materialize, materialize_with_metrics, qualify_path

# Bucketing per level: name hash prefix lengths (hex digits) for files, offset ranges for records.
_NAME_DIGITS = (2, 4)
_RANGE_BYTES = (1 << 24, 1 << 16)

FILE_LEVEL = len(_NAME_DIGITS) + 1
RECORD_LEVEL = FILE_LEVEL + len(_RANGE_BYTES) + 1
NODE_SCHEMA = """level int, parent string, node string, digest binary, file string, offset bigint,
    length bigint, is_record boolean, record_id string, url string"""

_EMPTY_FILE_RECORDS = [WarcRecord(0, 0, hashlib.sha256().digest(), None)]


class _MerkleNode(NamedTuple):
    level: int
    parent: str
    node: str
    digest: bytes
    file: str | None = None
    offset: int | None = None
    length: int | None = None
    is_record: bool | None = None
    record_id: str | None = None
    url: str | None = None


def write_merkle_tree(
    spark: SparkSession, archive_path: str, tree_path: str
) -> DataFrame:
    """Build, write and return the Merkle tree of a directory's ``.warc`` and ``.warc.gz`` files.

    Unparseable byte ranges also become leaves. An empty file has one leaf of length 0, and an
    archive with no files has an empty tree. Each file is streamed by a single task.
    """
    archive_uri = qualify_path(spark, archive_path)
    if get_file_type(spark, archive_uri) != FileType.Directory:
        raise FileNotFoundError(f"there is no folder {archive_path}")

    def hash_files(batches: Batches) -> Results:
        filesystem, root = resolve_filesystem(archive_uri)
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            with filesystem.open_input_file(f"{root}/{file}") as stream:
                nodes = _build_file_nodes(
                    file, scan_records(stream) if stream.size() else _EMPTY_FILE_RECORDS
                )
                while rows := list(islice(nodes, 10_000)):
                    yield [list(column) for column in zip(*rows)]

    files_df = (
        list_files(spark, archive_uri)
        .filter(F.col("file").rlike(r"\.warc(\.gz)?\z"))
        .select("file")
    )
    repartitioned_df = files_df.repartition(shuffle_partitions(files_df), "file")
    tree_df = materialize(map_batches(repartitioned_df, hash_files, NODE_SCHEMA))
    level_df = tree_df.filter(f"level = {FILE_LEVEL}")
    child_digests_expr = (
        "array_join(sort_array(collect_list(concat(node, ' ', hex(digest), '\n'))), '')"
    )
    for level in range(FILE_LEVEL - 1, -1, -1):
        parent_expr = f"left(name, {(0, 0, *_NAME_DIGITS)[level]}) AS parent"
        level_df = (
            level_df.groupBy(F.col("parent").alias("name"))
            .agg(F.expr(f"unhex(sha2({child_digests_expr}, 256)) AS digest"))
            .selectExpr(f"{level} AS level", parent_expr, "name AS node", "digest")
        )
        tree_df = tree_df.unionByName(level_df, allowMissingColumns=True)
    tree_df.write.partitionBy("level").parquet(tree_path)
    return read_merkle_tree(spark, tree_path)


def read_merkle_tree(spark: SparkSession, tree_path: str) -> DataFrame:
    """Read a tree written by ``write_merkle_tree``."""
    return spark.read.schema(NODE_SCHEMA).parquet(tree_path)


def find_differing_nodes(expected: DataFrame, actual: DataFrame) -> Iterator[DataFrame]:
    """Yield the differing nodes of each level, starting at the root.

    Each row has the ``node`` name and its ``expected`` and ``actual`` structs. Only children of
    differing nodes are compared, and iteration stops after the first level with no differences.
    """
    differing_parents_df = None
    for level in range(RECORD_LEVEL + 1):
        side_dfs = []
        for side, tree_df in (("expected", expected), ("actual", actual)):
            nodes_df = tree_df.filter(f"level = {level}")
            if differing_parents_df is not None:
                nodes_df = nodes_df.join(differing_parents_df, "parent", "left_semi")
            side_dfs.append(
                nodes_df.selectExpr(
                    "node", f"struct(* EXCEPT (parent, node)) AS {side}"
                )
            )
        joined_df = side_dfs[0].join(side_dfs[1], "node", "full")
        differing_df, metrics = materialize_with_metrics(
            joined_df.filter("NOT expected.digest <=> actual.digest"), n=F.count("*")
        )
        yield differing_df
        if not metrics["n"]:
            return
        differing_parents_df = differing_df.selectExpr("node AS parent")


@staged
def audit(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare a replica's tree against that of a trusted replica. Identical replicas give no rows.

    Returns:
        One row per differing ``file`` and ``offset``, with the ``record_id`` and ``url`` for that
        position, the expected and actual lengths and SHA-256 digests, and a ``status``:

        - ``moved``: the record is intact, but earlier inserts or deletes shifted it to ``moved_to``;
        - ``missing``: nothing starts at this offset;
        - ``unreadable``: the bytes at this offset are not a valid record;
        - ``changed``: a record with different content starts at this offset;
        - ``unexpected``: nothing starts at this offset in the trusted replica.
    """
    *_, leaves_df = find_differing_nodes(expected, actual)

    def select_leaves(side: str) -> DataFrame:
        """Return one side's differing leaves, numbering duplicates by offset so they join 1:1."""
        occurrence_expr = (
            "row_number() OVER (PARTITION BY file, digest ORDER BY offset) AS twin"
        )
        side_df = leaves_df.filter(f"{side} IS NOT NULL").select(side, f"{side}.*")
        return side_df.selectExpr("file", "digest", occurrence_expr, side)

    join_keys = ["file", "digest", "twin"]
    by_content_df = materialize(
        select_leaves("expected").join(select_leaves("actual"), join_keys, "full")
    )
    moved_df = by_content_df.filter("expected IS NOT NULL AND actual IS NOT NULL")
    expected_only_df = by_content_df.filter("actual IS NULL").select(
        "file", "expected.offset", "expected"
    )
    actual_only_df = by_content_df.filter("expected IS NULL").select(
        "file", "actual.offset", "actual"
    )
    by_offset_df = expected_only_df.join(actual_only_df, ["file", "offset"], "full")
    status_expr = """CASE WHEN expected IS NULL THEN 'unexpected'
                     WHEN actual IS NULL THEN 'missing'
                     WHEN expected.digest = actual.digest THEN 'moved'
                     WHEN actual.is_record THEN 'changed'
                     ELSE 'unreadable' END AS status"""
    diff_df = by_offset_df.unionByName(
        moved_df.select("file", "expected.offset", "expected", "actual")
    )
    return diff_df.selectExpr(
        "file",
        "offset",
        status_expr,
        "nullif(actual.offset, offset) AS moved_to",
        "nvl(expected, actual).record_id AS record_id",
        "nvl(expected, actual).url AS url",
        *(f"{side}.length AS {side}_length" for side in ("expected", "actual")),
        *(
            f"lower(hex({side}.digest)) AS {side}_sha256"
            for side in ("expected", "actual")
        ),
    )


def _build_file_nodes(
    file: str, records: Iterable[WarcRecord]
) -> Iterator[_MerkleNode]:
    """Yield a file's nodes in post-order. Node names are prefixed with a hash of the file name."""
    name_hash = hashlib.sha256(file.encode()).hexdigest()[:32]

    def build_subtree(
        level: int, parent: str, node: str, node_records: Iterable[WarcRecord]
    ) -> Iterator[_MerkleNode]:
        if level == RECORD_LEVEL:
            ((offset, length, digest, headers),) = node_records
            id_and_url = map((headers or {}).get, ("warc-record-id", "warc-target-uri"))
            yield _MerkleNode(
                level,
                parent,
                node,
                digest,
                file,
                offset,
                length,
                bool(headers),
                *id_and_url,
            )
            return
        range_bytes = (*_RANGE_BYTES, 1)[level - FILE_LEVEL]
        hasher = hashlib.sha256()
        for start, child_records in groupby(
            node_records, lambda record: record.offset // range_bytes * range_bytes
        ):
            for last_node in build_subtree(
                level + 1, node, f"{name_hash}:{start:012x}", child_records
            ):
                yield last_node
            hasher.update(
                f"{last_node.node} {last_node.digest.hex().upper()}\n".encode()
            )
        yield _MerkleNode(level, parent, node, hasher.digest())

    return build_subtree(FILE_LEVEL, name_hash[: _NAME_DIGITS[-1]], name_hash, records)
