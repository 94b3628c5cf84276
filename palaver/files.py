"""List, read and write plain files from Spark tasks.

Spark's built-in writers generate their own file names, and its readers skip some files. Exports and
reports need exact names, so these operations use Arrow's file systems: local or mounted disks,
HDFS, S3 and GCS. The ``file`` column holds a path relative to the given folder.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.operators.sizing import estimate_tasks
from palaver.session import shuffle_partitions
from palaver.workspace import materialize_with_metrics, qualify_path, ship_package

URI_PREFIX_PATTERN = r"^([^:/]+):(?://([^/]*))?"
# Maximum file name length, in bytes, on common file systems.
MAX_NAME_BYTES = 255
# Maximum number of directory entries a listing task traverses itself; also its output batch size.
MAX_ENTRIES_PER_TASK = 4096

Batches = Iterable[pa.RecordBatch]

_IN_PROGRESS_MARKER = ".palaver-unfinished"
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_LISTING_SCHEMA = "file string, size bigint, modified bigint, is_file boolean"


def get_file_type(spark: SparkSession, path: str) -> FileType:
    """Return whether a path is a file, a directory or missing."""
    filesystem, fs_path = resolve_filesystem(qualify_path(spark, path))
    return filesystem.get_file_info(fs_path).type


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the file system for a fully qualified URI and the path within it."""
    prefix = re.match(URI_PREFIX_PATTERN, uri)
    (scheme, authority), path = prefix.groups(), uri[prefix.end() :]
    if scheme == "file":
        return LocalFileSystem(), path
    filesystem, root = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}"
    )
    return filesystem, root.rstrip("/") + path


def in_folder(
    rows: DataFrame,
    folder: str,
    work: Callable[[Batches, FileSystem, str], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition's batches, passing the folder's file system and path."""
    ship_package(rows.sparkSession)
    uri = qualify_path(rows.sparkSession, folder)
    return rows.mapInArrow(
        lambda batches: work(batches, *resolve_filesystem(uri)), schema
    )


def list_files(
    spark: SparkSession,
    folder: str,
    name: str = "",
    task_entries: int = MAX_ENTRIES_PER_TASK,
) -> DataFrame:
    """Recursively list a folder, or only the file ``name`` in it, skipping only in-progress files.

    Each row has the ``file``, its ``size`` and its ``modified`` time in nanoseconds since the Unix
    epoch. The listing is computed eagerly by ``listing_passes`` and materialized.
    """
    entries = reduce(DataFrame.union, listing_passes(spark, folder, name, task_entries))
    is_complete = F.col("is_file") & ~F.col("file").rlike(
        rf"(^|/)\.[0-9a-f]+\Q{_IN_PROGRESS_MARKER}\E\z"
    )
    return entries.filter(is_complete).drop("is_file")


def listing_passes(
    spark: SparkSession,
    folder: str,
    name: str = "",
    task_entries: int = MAX_ENTRIES_PER_TASK,
) -> Iterator[DataFrame]:
    """List a directory tree top-down, yielding each pass's files and still unvisited entries.

    Each task traverses breadth-first and visits at most ``task_entries`` of the entries it finds.
    The rest are redistributed across the tasks of the next pass. A small tree therefore takes one
    job, and no task lists a large subtree, however skewed the tree is.
    """

    def list_partition(batches: Batches, filesystem: FileSystem, root: str) -> Batches:
        start_entries = (
            entry
            for batch in batches
            for entry in _get_file_infos(batch, filesystem, root)
        )
        discovered = _walk_entries(start_entries, filesystem, task_entries)
        while entries := list(islice(discovered, MAX_ENTRIES_PER_TASK)):
            yield _entries_to_batch(entries, root)

    pending = spark.range(0, 1, 1, 1).select(F.lit(name).alias("file"))
    while True:
        entries, metrics = materialize_with_metrics(
            in_folder(pending, folder, list_partition, _LISTING_SCHEMA),
            n_open=F.expr("count_if(NOT is_file)"),
        )
        yield entries
        if not metrics["n_open"]:
            return
        pending = repartition_by_file(entries.filter("NOT is_file").select("file"))


def stat_files(files: DataFrame, folder: str) -> DataFrame:
    """Return the ``list_files`` columns for each existing ``file``, without listing directories."""

    def stat_partition(batches: Batches, filesystem: FileSystem, root: str) -> Batches:
        for batch in batches:
            yield _entries_to_batch(_get_file_infos(batch, filesystem, root), root)

    entries = in_folder(
        repartition_by_file(files.select("file")),
        folder,
        stat_partition,
        _LISTING_SCHEMA,
    )
    return entries.filter("is_file").drop("is_file")


def read_files(
    files: DataFrame,
    folder: str,
    max_bytes: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read each ``file`` into ``content``, up to ``max_bytes``, retaining the ``keep`` columns."""

    def read_partition(batches: Batches, filesystem: FileSystem, root: str) -> Batches:
        for batch in batches:
            for row_index, file in enumerate(batch["file"].to_pylist()):
                with filesystem.open_input_file(f"{root}/{file}") as stream:
                    content = pa.array([stream.read(max_bytes)], pa.binary())
                yield batch.slice(row_index, 1).append_column("content", content)

    partitioned = repartition_by_file(files.select("file", *keep))
    return in_folder(
        partitioned,
        folder,
        read_partition,
        f"{partitioned.schema.toDDL()}, content binary",
    )


def read_text_files(
    files: DataFrame, folder: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read each whole ``file`` into ``text``, exactly as stored, retaining the ``keep`` columns.

    Spark estimates the result's size from the list of file names, so it would broadcast the result
    in a join.
    """
    text = F.expr("string(content) AS text")
    return read_files(files, folder, keep=keep).select("file", *keep, text)


def write_text_files(
    chunks: DataFrame, folder: str, order: Sequence[str] = (), placed: bool = False
) -> int:
    """Write the ordered ``text`` rows of each ``file`` as UTF-8 and return the number of files.

    Rows are streamed from a sort that can spill to disk, so a file may be larger than memory. Each
    file is written atomically and replaces any existing version; other files are left untouched.
    Reruns and task retries are therefore idempotent.

    Set ``placed`` to skip the shuffle only if all rows of each file are already in one partition.
    """

    def write_partition(batches: Batches, filesystem: FileSystem, root: str) -> Batches:
        n_written = 0
        for file, buffers in groupby(_buffers_by_file(batches), itemgetter(0)):
            write_atomically(filesystem, root, file, map(itemgetter(1), buffers))
            n_written += 1
        yield pa.record_batch({"n": [n_written]})

    if not placed:
        chunks = chunks.repartition(
            max(estimate_tasks(chunks), shuffle_partitions(chunks)), "file"
        )
    sorted_chunks = chunks.sortWithinPartitions("file", *order).select("file", "text")
    return sum(
        row.n
        for row in in_folder(
            sorted_chunks, folder, write_partition, "n bigint"
        ).collect()
    )


def repartition_by_file(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition by file. The cost is per file, so small partitions must not be coalesced."""
    return rows.repartition(shuffle_partitions(rows), "file", *columns)


def write_atomically(
    filesystem: FileSystem, root: str, file: str, chunks: Iterable[bytes]
) -> None:
    """Write to a temporary file unique to this attempt, then rename it to the target path."""
    if {"", ".", ".."} & set(file.split("/")):
        raise ValueError(f"{file!r} is not a plain path inside the folder")
    target_path = f"{root}/{file}"
    temp_path = f"{root}/.{uuid.uuid4().hex}{_IN_PROGRESS_MARKER}"
    filesystem.create_dir(posixpath.dirname(target_path))
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    )
    try:
        with stream:
            for chunk in chunks:
                stream.write(chunk)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, target_path)


def truncate_filename_sql(name: str, max_bytes: int = MAX_NAME_BYTES) -> str:
    """Return SQL that truncates an overlong file name, appending its hash to keep it unique."""
    prefix = f"make_valid_utf8(string(left(binary({name}), {max_bytes - 20})))"
    truncated = f"concat({prefix}, '~', left(sha2({name}, 256), 16))"
    return f"if(octet_length({name}) > {max_bytes}, {truncated}, {name})"


def _get_file_infos(
    batch: pa.RecordBatch, filesystem: FileSystem, root: str
) -> list[FileInfo]:
    paths = [f"{root}/{file}" if file else root for file in batch["file"].to_pylist()]
    return filesystem.get_file_info(paths)


def _walk_entries(
    start_entries: Iterable[FileInfo], filesystem: FileSystem, limit: int
) -> Iterator[FileInfo]:
    """Yield the files at or under ``start_entries``, and unvisited entries beyond ``limit``."""
    for start_entry in start_entries:
        queue = deque([start_entry])
        while queue:
            entry = queue.popleft()
            if entry.type == FileType.Unknown:
                entry = filesystem.get_file_info(entry.path)
            # Skip broken symlinks, pipes and other entries that are neither files nor directories.
            if entry.is_file:
                yield entry
            elif entry.type == FileType.Directory:
                children = _list_directory(entry.path, filesystem)
                to_visit = list(islice(children, limit))
                limit -= len(to_visit)
                queue += to_visit
                yield from children


def _list_directory(folder: str, filesystem: FileSystem) -> Iterator[FileInfo]:
    """Yield a directory's direct children. Local listings stream only paths, deferring the stat."""
    if isinstance(filesystem, LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (FileInfo(entry.path) for entry in entries)
    else:
        yield from filesystem.get_file_info(FileSelector(folder))


def _entries_to_batch(entries: Sequence[FileInfo], root: str) -> pa.RecordBatch:
    entries = [entry for entry in entries if entry.type != FileType.NotFound]
    columns = {
        "file": pa.array(
            [entry.path[len(root) :].lstrip("/") for entry in entries], pa.string()
        ),
        "size": pa.array([entry.size for entry in entries], pa.int64()),
        "modified": pa.array([entry.mtime_ns or 0 for entry in entries], pa.int64()),
        "is_file": pa.array([entry.is_file for entry in entries], pa.bool_()),
    }
    return pa.record_batch(columns)


def _buffers_by_file(batches: Batches) -> Iterator[tuple[str, pa.Buffer]]:
    """Concatenate each batch's text per file in Arrow, without converting to Python strings."""
    for batch in batches:
        if batch["text"].null_count:
            raise ValueError("a file cannot hold a null text")
        runs = pc.run_end_encode(batch["file"])
        chunks = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["text"]
        )
        texts = pc.binary_join(chunks, pa.scalar("", batch["text"].type))
        yield from zip(runs.values.to_pylist(), (text.as_buffer() for text in texts))
