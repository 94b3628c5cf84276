"""Write web pages as WARC files (ISO 28500), and scan WARC files for records.

A file is either uncompressed or has one gzip member per record. Scanning recovers from corruption:
unparseable byte ranges are reported too, so that every byte of a file is accounted for.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.files import resolve_filesystem, write_atomically
from palaver.llm.tasks import Batches, Results, split_batches_by_bytes, map_batches
from palaver.workspace import materialize, qualify_path

_GZIP_START = b"\x1f\x8b\x08"
_PLAIN_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (_GZIP_START, _PLAIN_START)))
)
_READ_BYTES, _MAX_HEADER_BYTES = 1 << 13, 1 << 16
# Files are fetched in blocks of this size to amortise object store request latency.
_BLOCK_BYTES = 8 << 20


class WarcRecord(NamedTuple):
    """A byte range of a WARC file: a record, or unparseable bytes if ``fields`` is None."""

    offset: int
    length: int
    digest: bytes
    fields: dict[str, str] | None


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write each page as a compressed ``resource`` record, and return the ``file`` names.

    Every row, including duplicates, is written in full with a unique record id. Null HTML is
    written as empty, and a null URL as ``about:blank``. Other columns are ignored, and empty input
    produces no files. No shuffle is needed, and a retried task rewrites the same files.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html`` columns.
        folder: output folder.
        date: capture timestamp for each record's ``WARC-Date`` header.
        file_bytes: approximate file size at which a task rolls over to a new file.
    """
    uri = qualify_path(pages.sparkSession, folder)

    def build_gzip_members(batches: Batches) -> Iterator[tuple[int, bytes]]:
        bytes_written = 0
        partition_id = TaskContext.get().partitionId()
        counter = count()
        for chunk in split_batches_by_bytes(batches, "html"):
            for page in zip(*(column.to_pylist() for column in chunk.columns)):
                record = _build_resource_record(
                    *page, date, f"{partition_id}-{next(counter)}"
                )
                member = gzip.compress(record, compresslevel=1, mtime=0)
                yield bytes_written // file_bytes, member
                bytes_written += len(member)

    def write_partition(batches: Batches) -> Results:
        for file_idx, members in groupby(build_gzip_members(batches), itemgetter(0)):
            file = f"pages-{TaskContext.get().partitionId():06d}-{file_idx:05d}.warc.gz"
            write_atomically(
                *resolve_filesystem(uri), file, map(itemgetter(1), members)
            )
            yield [[file]]

    df = pages.select(
        "page_id", *(F.col(name).cast("binary") for name in ("url", "html"))
    )
    return materialize(
        map_batches(
            df.sortWithinPartitions(*df.columns), write_partition, "file string"
        )
    )


def scan_records(
    source: pa.NativeFile, block_bytes: int = _BLOCK_BYTES
) -> Iterator[WarcRecord]:
    """Yield the consecutive byte ranges of a file, each with the SHA-256 of its raw bytes.

    The file is fetched sequentially in a single pass, except for records larger than a block.
    """
    file = _CachedBlockReader(source, block_bytes)
    offset, size = 0, file.size
    while offset < size:
        end, fields = _parse_record_at(file, offset) or (
            _find_next_record_offset(file, offset + 1),
            None,
        )
        digest = hashlib.sha256()
        for start in range(offset, end, 1 << 20):
            digest.update(file.read_at(min(1 << 20, end - start), start))
        yield WarcRecord(offset, end - offset, digest.digest(), fields)
        offset = end


class _CachedBlockReader:
    """A random-access file reader with a small LRU cache of blocks."""

    def __init__(self, file: pa.NativeFile, block_bytes: int):
        self.size, self._width = file.size(), block_bytes
        self._block_at = lru_cache(maxsize=3)(
            lambda start: file.read_at(block_bytes, start)
        )

    def read_at(self, length: int, offset: int) -> bytes:
        """Read ``length`` bytes at ``offset``, or fewer if the file ends first."""
        end = min(offset + length, self.size)
        block_starts = range(offset - offset % self._width, end, self._width)
        return b"".join(
            self._block_at(pos)[max(offset - pos, 0) : end - pos]
            for pos in block_starts
        )


def _build_resource_record(
    page_id: object, url: bytes | None, html: bytes | None, date: str, row_id: str
) -> bytes:
    body = html or b""
    # Percent-encode to keep line breaks out of the header, preserving reserved URL characters.
    target_uri = quote(url or b"about:blank", safe="%/:?#[]@!$&'()*+,;=")
    uuid_name = f"{row_id} {date} {page_id} {target_uri} {zlib.crc32(body)}"
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>",
        f"WARC-Date: {date}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(body)}",
        f"WARC-Target-URI: {target_uri}",
    )
    return "\r\n".join(header).encode() + _BLANK_LINE + body + _BLANK_LINE


def _parse_record_at(
    file: _CachedBlockReader, offset: int
) -> tuple[int, dict[str, str]] | None:
    """Return the end offset and header fields of the record at ``offset``, or None if invalid."""
    magic = file.read_at(len(_PLAIN_START), offset)
    if magic.startswith(_GZIP_START):
        return _parse_gzip_member_at(file, offset)
    if magic != _PLAIN_START:
        return None
    header = file.read_at(_MAX_HEADER_BYTES, offset).partition(_BLANK_LINE)[0]
    fields = _parse_header_fields(header)
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    end = offset + len(header) + int(fields["content-length"]) + 2 * len(_BLANK_LINE)
    is_terminated = end <= file.size and file.read_at(4, end - 4) == _BLANK_LINE
    return (end, fields) if is_terminated else None


def _parse_gzip_member_at(
    file: _CachedBlockReader, offset: int
) -> tuple[int, dict[str, str]] | None:
    decompressor = zlib.decompressobj(wbits=31)
    head = b""
    end = offset
    try:
        while not decompressor.eof and end < file.size:
            compressed = file.read_at(_READ_BYTES, end)
            head += decompressor.decompress(compressed)[: _MAX_HEADER_BYTES - len(head)]
            end += len(compressed)
    except zlib.error:
        return None
    if not decompressor.eof or not head.startswith(_PLAIN_START):
        return None
    return end - len(decompressor.unused_data), _parse_header_fields(
        head.partition(_BLANK_LINE)[0]
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _find_next_record_offset(file: _CachedBlockReader, offset: int) -> int:
    """Return the offset of the next complete record, or the file size if there is none."""
    for start in range(offset, file.size, _READ_BYTES):
        for match in _RECORD_START_PATTERN.finditer(
            file.read_at(_READ_BYTES + len(_PLAIN_START), start)
        ):
            if _parse_record_at(file, start + match.start()):
                return start + match.start()
    return file.size
