"""Ingest folders of export files into a typed message table and quarantine malformed lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.operators.assembly import DEFAULT_FORMAT, ExportFormat, assemble_messages
from palaver.operators.audit import find_quarantine_lines
from palaver.operators.formats import detect_export_formats, with_formats
from palaver.schemas import MESSAGE_FIELDS
from palaver.sinks.tables import Table, TableSet
from palaver.sources.export_files import list_exports, read_lines
from palaver.sources.uploads import with_upload_columns
from palaver.workspace import materialize

# Exports are keyed by path and content hash. Size and mtime determine when a file is re-read.
EXPORT_KEY = ["source", "digest"]
_FILE_VERSION_KEY = ["source", "size", "modified"]
_ORIGIN_SCHEMA = (
    "source string, digest bigint, file string, upload_id bigint, chat_id bigint"
)
_DEFAULT_FORMAT = {"bracketed": False, "long_year": False, "date_order": "MDY"}

TABLES = {
    "files": Table(
        "source string, size bigint, modified bigint, digest bigint, "
        "bracketed boolean, long_year boolean, date_order string",
        order=("modified",),
    ),
    "messages": Table(f"{_ORIGIN_SCHEMA}, {MESSAGE_FIELDS}", order=("digest", "seq")),
    "quarantine": Table(
        f"{_ORIGIN_SCHEMA}, line_no bigint, line string, reason string"
    ),
}


class ExportArchive:
    """Stores the messages of all export files loaded so far. Each file is parsed independently.

    An export is identified by its fully qualified path, ``source``, and a ``digest`` of its lines.
    Files with the same name in different folders therefore stay distinct, and a modified file is
    stored as a new export alongside its previous version. ``upload_id`` and ``chat_id`` are
    populated if the loaded folder is an upload folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = TableSet(spark, folder, TABLES)

    def load(
        self, path: str, export_format: ExportFormat = DEFAULT_FORMAT
    ) -> DataFrame:
        """Ingest the exports under a path that have not been loaded before.

        Returns:
            One row per export currently under the path: ``file``, ``source``, ``size``,
            ``modified``, ``digest``, and the detected ``bracketed``, ``long_year`` and
            ``date_order``.
        """
        folder, manifest = list_exports(self.tables.spark, path)
        listed_files = manifest.withColumn(
            "source", F.concat(F.lit(f"{folder}/"), "file")
        )
        loaded_files = self.tables.read(
            "files", listed_files.select(*_FILE_VERSION_KEY)
        )
        new_files = materialize(
            listed_files.join(loaded_files, _FILE_VERSION_KEY, "left_anti")
        )
        if not new_files.isEmpty():
            loaded_files = loaded_files.unionByName(
                self._add(new_files, folder, export_format)
            )
        return listed_files.join(loaded_files, _FILE_VERSION_KEY)

    def messages(self, exports: DataFrame | None = None) -> DataFrame:
        """Return the stored messages, optionally only for ``exports`` as returned by ``load``."""
        return self.tables.read(
            "messages", None if exports is None else exports.select(*EXPORT_KEY)
        )

    def quarantine(self) -> DataFrame:
        """Return the lines that were dropped or only partially parsed, with the reason."""
        return self.tables.read("quarantine")

    def _add(
        self, files: DataFrame, folder: str, export_format: ExportFormat
    ) -> DataFrame:
        with self.tables.batch(uuid.uuid4()) as batch:
            lines = materialize(read_lines(files, folder))
            digest = F.expr("bit_xor(xxhash64(line_no, line)) AS digest")
            file_metadata = files.join(
                detect_export_formats(lines, "file", digest), "file", "left"
            )
            file_versions = batch.write(
                "files", file_metadata.fillna({"digest": 0, **_DEFAULT_FORMAT})
            )
            existing = self.tables.read("files", file_versions.select(*EXPORT_KEY))
            new_exports = file_versions.join(existing, EXPORT_KEY, "left_anti").join(
                files, _FILE_VERSION_KEY
            )
            new_exports = materialize(with_upload_columns(new_exports))

            lines = with_formats(lines, export_format, "file", new_exports)
            messages = assemble_messages(lines, export_format, key="file")
            quarantined_lines = find_quarantine_lines(lines, export_format, key="file")
            batch.write("messages", messages.join(new_exports, "file"))
            batch.write("quarantine", quarantined_lines.join(new_exports, "file"))
        return file_versions
