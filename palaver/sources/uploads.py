"""Upload folder layout: each export is stored in a subfolder that encodes its upload metadata.

A path looks like ``11/17_4_2024-03-07T09~05~00/Chat with Ann.txt``: one of 256 shard prefixes, to
keep the top level small; the upload id, chat id and upload time; and the original file name. Jobs
therefore need no separate catalog, and uploads with the same file name do not collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.files import truncate_filename_sql, write_text_files

# The shard prefix is optional.
_UPLOAD_PATH_PATTERN = r"^(?:[0-9a-f]{2}/)?(-?[0-9]+)_(-?[0-9]+)_([^/]+)/"


def with_upload_path(uploads: DataFrame) -> DataFrame:
    """Add a ``file`` column with each upload's relative path.

    The original file name is sanitized: separators and control characters become hyphens, an empty
    name, ``.`` or ``..`` gets a hyphen prefix, and names over 255 bytes are truncated.
    """
    shard = F.expr("format_string('%02x', pmod(upload_id, 256))")
    folder = F.expr(
        "concat_ws('_', upload_id, chat_id, translate(uploaded_at, ' :', 'T~'))"
    )
    invalid_pattern = r"[\x00-\x1f/\\:]|^(?=\.{0,2}\z)"
    safe_name = F.regexp_replace(
        F.expr(truncate_filename_sql("file_name")), invalid_pattern, "-"
    )
    return uploads.withColumn("file", F.concat_ws("/", shard, folder, safe_name))


def with_upload_columns(df: DataFrame) -> DataFrame:
    """Add ``upload_id``, ``chat_id`` and ``uploaded_at`` parsed from ``file``; null if invalid."""
    upload_id, chat_id, uploaded_at = (
        F.regexp_extract("file", _UPLOAD_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    return df.withColumns(
        {
            "upload_id": upload_id.try_cast("bigint"),
            "chat_id": chat_id.try_cast("bigint"),
            "uploaded_at": F.translate(uploaded_at, "~", ":").try_cast("timestamp_ntz"),
        }
    )


def unpack_uploads(uploads: DataFrame, folder: str) -> int:
    """Write each non-null ``file_text`` to the upload folder, and return the number of files."""
    files = with_upload_path(uploads).filter("file_text IS NOT NULL")
    return write_text_files(files.selectExpr("file", "file_text AS text"), folder)
