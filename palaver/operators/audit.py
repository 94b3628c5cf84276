"""Check the data quality of exports, and list the lines the parser drops or cannot fully parse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.operators.assembly import (
    DEFAULT_FORMAT,
    ExportFormat,
    classify_lines,
    with_header_fields,
)
from palaver.operators.groups import with_group_totals
from palaver.operators.ordering import Ordering, line_block


def export_audit(
    lines: DataFrame, export_format: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Count each export's lines by kind, its invalid and out-of-order dates, and missing lines."""
    ordering = Ordering.by_line("chat_id", position="line_no")
    line_metadata = _parse_lines(lines, export_format).selectExpr(
        "chat_id",
        "line_no",
        "if(is_header, kind, NULL) AS kind",
        "if(is_header, day, NULL) AS day",
    )
    with_context = ordering.with_earlier(
        ordering.in_blocks(line_metadata),
        counts={"headers_before": F.col("kind").isNotNull()},
        latest={"day_before": F.col("day")},
    )
    return with_context.groupBy("chat_id").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("count_if(kind IS NULL AND headers_before = 0) AS n_preamble"),
        F.expr("count_if(kind IS NULL AND headers_before > 0) AS n_continuation"),
        F.expr("count_if(kind = 'message') AS n_message"),
        F.expr("count_if(kind = 'notification') AS n_notification"),
        F.expr("count_if(kind = 'malformed') AS n_malformed"),
        F.expr("count_if(kind IS NOT NULL AND day IS NULL) AS n_bad_date"),
        F.expr("count_if(day < day_before) AS n_backward"),
        F.expr("max(line_no) - min(line_no) + 1 - count(*) AS n_missing"),
    )


def find_quarantine_lines(
    lines: DataFrame, export_format: ExportFormat = DEFAULT_FORMAT, key: str = "chat_id"
) -> DataFrame:
    """Return the lines to quarantine, each with the first ``reason`` that applies.

    ``no_header``: the export has no headers. ``preamble``: the line precedes the first header.
    ``malformed``: the header is malformed. ``bad_date``: the header has an invalid date.
    """
    with_first_header = with_group_totals(
        _parse_lines(lines, export_format),
        [key],
        line_block("line_no"),
        first_header=(F.min, F.expr("if(is_header, line_no, NULL)")),
    )
    reason_sql = """CASE WHEN first_header IS NULL THEN 'no_header'
                     WHEN NOT is_header THEN 'preamble'
                     WHEN kind = 'malformed' THEN 'malformed'
                     ELSE 'bad_date' END AS reason"""
    # The first filter can be pushed below the join, so valid headers are never shuffled.
    return (
        with_first_header.filter("NOT is_header OR kind = 'malformed' OR day IS NULL")
        .filter("is_header OR first_header IS NULL OR line_no < first_header")
        .selectExpr(key, "line_no", "line", reason_sql)
    )


def _parse_lines(lines: DataFrame, export_format: ExportFormat) -> DataFrame:
    return with_header_fields(classify_lines(lines, export_format), export_format)
