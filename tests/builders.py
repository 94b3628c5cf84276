"""Helpers for building small test inputs. All names and chat messages in the tests are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from palaver.operators.assembly import assemble_messages
from palaver.sources.tables import SCHEMAS

NOON = datetime(2024, 3, 1, 12)

# A synthetic export with a preamble, a notification, media, a two-line message and a leap day.
TRIP_EXPORT = """exported from phone
2/27/16, 9:00 AM - Ann created group "Trip"
2/27/16, 9:05 AM - Ann: hello there
2/27/16, 9:05 AM - Bo-Li: hello there
2/28/16, 9:05 AM - Ann: <Media omitted>
2/29/16, 8:15 PM - Ann: plan: train, 10:30 - okay?
bring snacks
3/1/16, 8:15 PM - Bo-Li: 😂😂😂 😊😂 ok😂
3/6/16, 7:00 AM - Bo-Li: darn  Darn darn!
3/7/16, 9:05 AM - Bo-Li: <Media omitted>
3/12/16, 7:00 AM - Ann: hello 😊
"""


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows that can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return make_df(spark, SCHEMAS[name], rows)


def export_lines(spark: SparkSession, *exports: list[str]) -> DataFrame:
    """Create an ``export_lines`` table with one chat per list, numbering chats and lines from 1."""
    rows = [
        (chat_id, line_no, line)
        for chat_id, lines in enumerate(exports, 1)
        for line_no, line in enumerate(lines, 1)
    ]
    return make_table(spark, "export_lines", rows)


def messages(spark: SparkSession, *exports: list[str]) -> DataFrame:
    """Assemble messages from the given exports."""
    return assemble_messages(export_lines(spark, *exports))


def make_header_line(
    sender: str, text: str, day: str = "3/1/24", time: str = "12:00"
) -> str:
    """Format a message header line."""
    return f"{day}, {time} - {sender}: {text}"


def make_word_list(spark: SparkSession, *words: str) -> DataFrame:
    """Create a single-column DataFrame for use as a lexicon or stop word list."""
    return make_df(spark, "word string", [(word,) for word in words])


def make_post(
    message_id: int,
    sender_id: int | None = 1,
    minute: float | None = 0,
    body: str | None = "hi",
    *,
    chat_id: int = 1,
    msg_type: str | None = "text",
    reply_to: int | None = None,
    hours_late: float = 0,
) -> tuple:
    """Build a feed row sent ``minute`` minutes after noon."""
    sent_at = None if minute is None else at(minute)
    received_at = at((minute or 0) + 60 * hours_late)
    return (
        message_id,
        chat_id,
        "app",
        sender_id,
        sent_at,
        received_at,
        msg_type,
        body,
        reply_to,
    )


def at(minute: float) -> datetime:
    """Return the timestamp ``minute`` minutes after noon."""
    return NOON + timedelta(minutes=minute)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in sorted order, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def write_files(folder: Path, contents: dict[str, str]) -> None:
    """Write each text to its relative path as UTF-8, without newline translation."""
    for relative_path, text in contents.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(text.encode())


def read_files(folder: Path) -> dict[str, str]:
    """Return the text of every file under a folder by relative path, including hidden files."""
    paths = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes().decode() for path in paths}
