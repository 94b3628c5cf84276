"""Read export files as numbered lines.

Tasks list a folder once to build a manifest, then read the files in it regardless of their names.
LF, CR and CRLF are all line terminators, and a leading byte order mark is stripped. Large files are
read in splits, and line numbers are assigned without shuffling the lines.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.files import (
    URI_PREFIX_PATTERN,
    Batches,
    repartition_by_file,
    get_file_type,
    in_folder,
    list_files,
    read_files,
)
from palaver.operators.report import (
    CHAT_BANNER,
    MOOD_BANNER,
    MOOD_SUFFIX,
    REPORT_SUFFIX,
)
from palaver.session import file_listing_conf, with_conf_defaults
from palaver.workspace import materialize, materialize_with_metrics, qualify_path

SPLIT_BYTES = 32 << 20
# Paths that Spark's file stream source ignores, such as ``_chat.txt``.
HIDDEN_PATH_PATTERN = r"(^|/)[_.]|\._COPYING_(/|\z)"

# File name suffix -> content prefix for non-export files found alongside exports: this library's
# reports, and the checksum files that Hadoop writes next to data on local disks.
_NON_EXPORT_SIGNATURES = {
    REPORT_SUFFIX: CHAT_BANNER,
    MOOD_SUFFIX: MOOD_BANNER,
    ".crc": "crc\0",
}
# Magic bytes that identify each compression codec.
_CODEC_SIGNATURES = {
    "gzip": rb"\x1f\x8b",
    "zstd": rb"\x28\xb5\x2f\xfd",
    "bz2": rb"BZh[1-9]1AY&SY",
}
_LINE_END = re.compile(rb"\r\n?|\n")
_CHUNK_BYTES = 1 << 20


def list_exports(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Return the base folder and materialized manifest for an export file or directory tree.

    The manifest has the schema of ``list_files`` and excludes this library's own reports.
    """
    source = qualify_path(spark, path)
    file_type = get_file_type(spark, path)
    if file_type == FileType.NotFound:
        raise FileNotFoundError(f"there are no exports at {path}")
    folder, name = source.rsplit("/", 1) if file_type == FileType.File else (source, "")
    return folder, filter_export_files(list_files(spark, folder, name), folder)


def filter_export_files(files: DataFrame, folder: str) -> DataFrame:
    """Materialize a listing without reports and checksums, opening only files with their suffixes."""
    file = F.col("file")
    header = F.col("content").cast("string")
    signature = F.coalesce(
        *(
            F.when(file.endswith(suffix), prefix)
            for suffix, prefix in _NON_EXPORT_SIGNATURES.items()
        )
    )
    manifest, metrics = materialize_with_metrics(files, doubtful=F.count(signature))
    if not metrics["doubtful"]:
        return manifest
    headers = read_files(manifest.filter(signature.isNotNull()), folder, 64)
    return materialize(
        manifest.join(headers.filter(header.startswith(signature)), "file", "left_anti")
    )


def read_export_lines(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read ``file, line_no, line`` from one export file, or recursively from a folder.

    ``file`` is relative to the folder, so same-named files in different subfolders stay distinct.
    """
    folder, manifest = list_exports(spark, path)
    return read_lines(manifest, folder, split_bytes)


def read_lines(
    manifest: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read ``file, line_no, line`` from the files in a materialized manifest, numbering from 1.

    A file that fits in one split is read in a single pass. For larger files, every split but the
    last is read twice, first to count its lines. Files compressed with gzip, zstandard or bzip2 are
    not splittable, so each is streamed through a single task.
    """

    def count_lines(batches: Batches, filesystem: FileSystem, root: str) -> Batches:
        for batch in batches:
            counts = [
                (
                    sum(
                        chunk.count(b"\n")
                        for chunk in _read_split_chunks(filesystem, root, split)
                    )
                    if split["end"] < split["size"]
                    else 0
                )
                for split in batch.to_pylist()
            ]
            yield batch.append_column("n_lines", pa.array(counts, pa.int64()))

    def read_chunks(batches: Batches, filesystem: FileSystem, root: str) -> Batches:
        for split in (split for batch in batches for split in batch.to_pylist()):
            first_line_no = split["first"]
            for chunk in _read_split_chunks(filesystem, root, split):
                yield pa.record_batch(
                    {
                        "file": [split["file"]],
                        "first": [first_line_no],
                        "piece": [chunk],
                    }
                )
                first_line_no += chunk.count(b"\n")

    small_files = manifest.filter(f"size BETWEEN 1 AND {split_bytes:d}")
    large_files = manifest.filter(f"size > {split_bytes:d}")
    numbered_splits = small_files.selectExpr(
        "file", "size", "0L AS start", "size AS end", "1L AS first"
    )
    if not large_files.isEmpty():
        start_expr = f"explode(sequence(0L, size - 1, {split_bytes:d})) AS start"
        splits = large_files.selectExpr("file", "size", start_expr)
        splits = repartition_by_file(
            splits.withColumn("end", F.col("start") + split_bytes), "start"
        )
        schema = "file string, size bigint, start bigint, end bigint, n_lines bigint"
        first_line_expr = "sum(n_lines) OVER (PARTITION BY file ORDER BY start) - n_lines + 1 AS first"
        large_splits = in_folder(splits, folder, count_lines, schema).selectExpr(
            "* EXCEPT (n_lines)", first_line_expr
        )
        numbered_splits = numbered_splits.union(large_splits)
    numbered_splits = repartition_by_file(numbered_splits, "start")
    lines_expr = "split(make_valid_utf8(string(left(piece, length(piece) - 1))), '\\n')"
    return (
        in_folder(
            numbered_splits,
            folder,
            read_chunks,
            "file string, first bigint, piece binary",
        )
        .selectExpr("file", "first", f"posexplode({lines_expr}) AS (pos, line)")
        .selectExpr("file", "first + pos AS line_no", "line")
    )


def stream_export_files(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``file`` and ``size`` of each file arriving in a folder, for ``read_lines``.

    Files must appear atomically. Spark ignores files that match ``HIDDEN_PATH_PATTERN``, so jobs
    must look for those themselves in the folder returned by ``get_watched_folder``.
    """
    source = qualify_path(spark, folder)
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", True)
    reader = reader.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    with with_conf_defaults(spark, file_listing_conf(spark)):
        file_stream = reader.load(re.sub(r"([\\*?\[\]{}])", r"\\\1", source))
    path = F.regexp_replace("path", URI_PREFIX_PATTERN, "")
    relative_path = F.substr(
        path, F.lit(len(re.sub(URI_PREFIX_PATTERN, "", source).rstrip("/")) + 2)
    )
    files = file_stream.select(
        relative_path.alias("file", metadata={"folder": source}),
        F.expr("length AS size"),
    )
    return files.filter(~F.col("file").rlike(HIDDEN_PATH_PATTERN))


def get_watched_folder(stream: DataFrame) -> str:
    """Return the source folder of a stream created by ``stream_export_files``."""
    return stream.schema["file"].metadata["folder"]


def _read_split_chunks(
    filesystem: FileSystem, root: str, split: dict
) -> Iterator[bytes]:
    """Yield the contents of a split as chunks of complete, LF-terminated lines."""
    with filesystem.open_input_file(f"{root}/{split['file']}") as file:
        header = file.read_at(16, 0)
        codec = next(
            (
                name
                for name, magic in _CODEC_SIGNATURES.items()
                if re.match(magic, header)
            ),
            None,
        )
        if codec is None:
            start, end = (
                _find_next_line_start(file, split[bound]) for bound in ("start", "end")
            )
            yield from _iter_line_chunks(
                file.get_stream(start, end - start), start == 0
            )
        elif split["start"] == 0:
            compressed = file.get_stream(0, file.size())
            yield from _iter_line_chunks(
                pa.CompressedInputStream(compressed, codec), True
            )


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Align a nonzero split offset to just past the first line terminator at or after it."""
    if not offset:
        return 0
    for start in range(offset, file.size(), 1 << 16):
        # Read one extra byte to detect a CRLF that spans the buffer boundary.
        match = _LINE_END.search(file.read_at((1 << 16) + 1, start))
        if match and match.start() < 1 << 16:
            return start + match.end()
    return file.size()


def _iter_line_chunks(stream: pa.NativeFile, is_file_start: bool) -> Iterator[bytes]:
    remainder = stream.read(3).removeprefix(codecs.BOM_UTF8) if is_file_start else b""
    while True:
        data = stream.read(_CHUNK_BYTES)
        buffer = remainder + data
        # Carry a trailing CR over to the next read, in case it is part of a CRLF.
        end = (
            max(buffer.rfind(b"\n"), buffer.rfind(b"\r", 0, -1)) + 1
            if data
            else len(buffer)
        )
        chunk = buffer[:end].replace(b"\r\n", b"\n").replace(b"\r", b"\n")
        remainder = buffer[end:]
        if chunk:
            yield chunk.removesuffix(b"\n") + b"\n"
        if not data:
            return
