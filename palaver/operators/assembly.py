"""Parse the lines of chat exports into typed messages.

An export has three kinds of line::

    3/7/24, 9:05 AM - Ann: hello      message header
    3/7/24, 9:06 AM - Ann left        notification header
    anything else                     continuation of the previous message

Lines before a chat's first header are not part of any message.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palaver.functions.clock import parse_timestamp
from palaver.functions.text import trim_whitespace
from palaver.operators.blocks import BLOCK_COLUMN, with_block
from palaver.operators.ordering import Ordering
from palaver.operators.sizing import spread
from palaver.options import MEDIA_MARKER, NOTIFICATION_SENDER, UNKNOWN_SENDER

MESSAGE_COLUMNS = (
    "seq",
    "date_raw",
    "time_raw",
    "day",
    "sender",
    "text",
    "kind",
    "is_media",
)


@dataclass(frozen=True)
class ExportFormat:
    """The header format of a chat export.

    Attributes:
        header_pattern: regular expression that matches header lines. A header's date ends at the
            first comma. Its time runs from there to the first hyphen, or to the first ``]`` if the
            line starts with ``[``.
        date_format: Spark datetime pattern of the date. Two-digit years map to 2000 to 2099.
        media_marker: the single-line placeholder that is the entire text of a media message.
        notification_sender: the sender assigned to notifications.
    """

    header_pattern: str = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,2},"
    date_format: str = "M/d/yy"
    media_marker: str = MEDIA_MARKER
    notification_sender: str = NOTIFICATION_SENDER

    def is_header(self, line: Column) -> Column:
        """Return whether a line starts a new message."""
        return line.rlike(self.header_pattern)

    def day(self, date_raw: Column) -> Column:
        """Parse a header's date, returning null if it is invalid."""
        return F.try_to_date(date_raw, self.date_format)


DEFAULT_FORMAT = ExportFormat()


def classify_lines(
    lines: DataFrame, export_format: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Add an ``is_header`` column to the lines."""
    return lines.withColumn("is_header", export_format.is_header(F.col("line")))


def with_header_fields(
    lines: DataFrame, export_format: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Parse each line as a header, adding its date, time, sender, first line of text and kind.

    A header with no colon after its time is a ``notification``. It is ``malformed`` if the time has
    no closing delimiter or nothing follows it; everything after the date then becomes its text.
    """
    parsed = _split_on_first(lines, "line", "','", "_date", "_after_date")
    parsed = _split_on_first(
        parsed, "_after_date", "if(startswith(line, '['), ']', '-')", "_time", "_rest"
    )
    parsed = _split_on_first(parsed, "_rest", "':'", "_name", "_said")
    kind_sql = """CASE WHEN _rest = '' THEN 'malformed'
                   WHEN contains(_rest, ':') THEN 'message'
                   ELSE 'notification' END AS kind"""
    text_sql = """CASE kind WHEN 'message' THEN _said
                        WHEN 'notification' THEN _rest
                        ELSE _after_date END AS text"""
    is_malformed = F.expr("_rest = ''")
    fields = {
        "date_raw": F.expr("trim(LEADING '[' FROM _date)"),
        "time_raw": F.when(~is_malformed, trim_whitespace("_time")),
        "sender": F.when(F.expr("contains(_rest, ':')"), trim_whitespace("_name"))
        .when(is_malformed, UNKNOWN_SENDER)
        .otherwise(export_format.notification_sender),
        "text": trim_whitespace("text"),
    }
    return (
        parsed.selectExpr("*", kind_sql)
        .selectExpr("*", text_sql)
        .withColumns({**fields, "day": export_format.day(fields["date_raw"])})
        .drop("_date", "_after_date", "_time", "_rest", "_name", "_said")
    )


def _split_on_first(
    df: DataFrame, column: str, separator: str, prefix_col: str, suffix_col: str
) -> DataFrame:
    """Split a column at the first single-byte separator. The suffix is empty if there is none."""
    # Slicing bytes is a plain copy, whereas slicing characters decodes the whole string.
    suffix_sql = f"string(substr(binary({column}), octet_length({prefix_col}) + 2))"
    with_prefix = df.selectExpr(
        "*", f"substring_index({column}, {separator}, 1) AS {prefix_col}"
    )
    return with_prefix.selectExpr("*", f"{suffix_sql} AS {suffix_col}")


def parse_headers(
    lines: DataFrame, export_format: ExportFormat = DEFAULT_FORMAT, key: str = "chat_id"
) -> DataFrame:
    """Return one row per header, with the fields parsed from that line. Requires no shuffle."""
    headers = with_header_fields(
        lines.filter(export_format.is_header(F.col("line"))), export_format
    )
    return headers.selectExpr(key, "line_no AS seq", *MESSAGE_COLUMNS[1:-1])


def assemble_messages(
    lines: DataFrame,
    export_format: ExportFormat = DEFAULT_FORMAT,
    key: str = "chat_id",
    for_counting: bool = False,
) -> DataFrame:
    """Return one row per header, with its continuation lines appended to its text.

    Args:
        lines: rows of ``key``, ``line_no`` and ``line``, in any order. Line numbers may have gaps.
        export_format: how to detect and parse headers.
        key: the column that identifies an export.
        for_counting: assemble in the size-bounded partitions used for word counting, so that the
            text is shuffled only once. Does not change the output rows.

    The result is partitioned by export and ``seq_block``, which splits a very large export across
    tasks. Downstream operators use this extra column to avoid shuffles, but it is safe to drop. If
    the caller does not use ``text``, the optimizer skips concatenating continuation lines. If
    ``is_media`` is also unused, it reduces the plan to a scan of the headers.
    """
    lines = lines.filter(f"{key} IS NOT NULL")
    headers = parse_headers(lines, export_format, key).selectExpr(
        "*", "false AS is_tail"
    )
    continuations = _continuation_texts(lines, export_format, key).selectExpr(
        "*", "true AS is_tail"
    )
    # A continuation row sorts directly after its header. Any other next row has a null ``tail``.
    window_sql = f"OVER (PARTITION BY {key}, {BLOCK_COLUMN} ORDER BY seq, is_tail)"
    is_single_line = F.expr(f"lead(is_tail) {window_sql} IS NOT TRUE")
    assembled_columns = {
        "text": F.concat_ws("\n", "text", F.expr(f"lead(tail) {window_sql}")),
        "is_media": (F.col("text") == export_format.media_marker) & is_single_line,
    }
    parts = with_block(headers.unionByName(continuations, allowMissingColumns=True))
    return (
        (spread(parts, key, BLOCK_COLUMN) if for_counting else parts)
        .withColumns(assembled_columns)
        .filter("NOT is_tail")
        .selectExpr(key, *MESSAGE_COLUMNS, BLOCK_COLUMN)
    )


def _continuation_texts(
    lines: DataFrame, export_format: ExportFormat, key: str
) -> DataFrame:
    """Return each multiline message's ``seq`` and concatenated continuation lines (``tail``)."""
    ordering = Ordering.by_line(key, position="line_no")
    # Drop the text of headers so that only their line numbers are shuffled.
    classified = classify_lines(lines, export_format).selectExpr(
        key, "line_no", "if(is_header, NULL, line) AS continuation"
    )
    header_line_no = F.expr("if(continuation IS NULL, line_no, NULL)")
    sorted_lines = F.expr(
        "sort_array(collect_list(struct(line_no, continuation))).continuation"
    )
    return (
        ordering.with_earlier(
            ordering.in_blocks(classified), latest={"seq": header_line_no}
        )
        .filter("continuation IS NOT NULL AND seq IS NOT NULL")
        .groupBy(key, "seq")
        .agg(F.array_join(sorted_lines, "\n").alias("tail"))
    )


def filter_user_messages(messages: DataFrame) -> DataFrame:
    """Keep user messages, excluding notifications and malformed headers."""
    return messages.filter("kind = 'message'")


def with_timestamps(messages: DataFrame) -> DataFrame:
    """Add ``sent_at``, which is null if the day is unknown or the time is invalid."""
    return messages.withColumn(
        "sent_at", parse_timestamp(F.col("day"), F.col("time_raw"))
    )


def timestamped_user_messages(messages: DataFrame) -> DataFrame:
    """Return the user messages that have a valid timestamp, adding it as ``sent_at``."""
    # The explode blocks predicate pushdown, which would otherwise parse every timestamp twice.
    sent_at = F.explode(F.array(parse_timestamp(F.col("day"), F.col("time_raw"))))
    return (
        filter_user_messages(messages)
        .withColumn("sent_at", sent_at)
        .filter("sent_at IS NOT NULL")
    )
