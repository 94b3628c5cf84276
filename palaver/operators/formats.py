"""Detect and parse export formats from other devices and locales.

Exports may use day-first dates, four-digit years, or bracketed headers such as
``[7/3/2024, 09:05] Ann: hello``. Each export's format is inferred by majority over its dated lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palaver.functions.clock import is_valid_date, parse_date
from palaver.operators.assembly import ExportFormat, assemble_messages
from palaver.operators.groups import look_up
from palaver.workspace import materialize

DATED_LINE_PATTERN = r"^\[?([0-9]{1,2}/[0-9]{1,2}/(?:[0-9]{4}|[0-9]{2})),"


@dataclass(frozen=True)
class DetectedFormat(ExportFormat):
    """A format inferred per export. Requires the columns added by ``with_formats``."""

    header_pattern: str = DATED_LINE_PATTERN

    def is_header(self, line: Column) -> Column:
        return (
            line.startswith("[") == F.expr("bracketed IS TRUE")
        ) & super().is_header(line)

    def day(self, date_raw: Column) -> Column:
        day_first_date = parse_date(date_raw, day_first=True)
        return F.when(F.col("day_first"), day_first_date).otherwise(
            parse_date(date_raw)
        )


DETECTED_FORMAT = DetectedFormat()


def detect_export_formats(
    lines: DataFrame, key: str = "chat_id", *extra_aggs: Column
) -> DataFrame:
    """Return each export's header layout and date order, with the supporting counts.

    Any ``extra_aggs`` are computed over the export's lines in the same pass.
    """
    first, second, year = (
        F.expr(f"try_cast(get(parts, {i}) AS int)") for i in range(3)
    )
    is_long_year = F.expr("length(get(parts, 2)) = 4")
    year = F.when(is_long_year, year).otherwise(year + 2000)
    n_dated = F.count("parts")
    date = F.nullif(F.col("date"), F.lit(""))
    return (
        lines.withColumn("date", F.regexp_extract("line", DATED_LINE_PATTERN, 1))
        .withColumn("parts", F.split(date, "/"))
        .groupBy(key)
        .agg(
            n_dated.alias("n_dated"),
            (F.expr("2 * count_if(date != '' AND line LIKE '[%')") > n_dated).alias(
                "bracketed"
            ),
            (2 * F.count_if(is_long_year) > n_dated).alias("long_year"),
            F.count_if(is_valid_date(year, first, second)).alias("n_month_first"),
            F.count_if(is_valid_date(year, second, first)).alias("n_day_first"),
            *extra_aggs,
        )
        .withColumn(
            "date_order", F.expr("if(n_day_first > n_month_first, 'DMY', 'MDY')")
        )
    )


def parse_regional_exports(
    lines: DataFrame,
    export_format: ExportFormat = DETECTED_FORMAT,
    for_counting: bool = False,
) -> DataFrame:
    """Assemble messages using each export's detected format, or one explicit format for all."""
    lines_with_formats = with_formats(lines, export_format)
    return assemble_messages(
        lines_with_formats, export_format, for_counting=for_counting
    )


def with_formats(
    lines: DataFrame,
    export_format: ExportFormat,
    key: str = "chat_id",
    detected_formats: DataFrame | None = None,
) -> DataFrame:
    """Add any columns the format requires, reusing ``detected_formats`` if provided."""
    if not isinstance(export_format, DetectedFormat):
        return lines
    # Few exports use a non-default format. Materializing them gives Spark the size statistics it
    # needs to decide on a broadcast join.
    non_default_formats = materialize(
        (
            detect_export_formats(lines, key)
            if detected_formats is None
            else detected_formats
        )
        .selectExpr(key, "bracketed", "date_order = 'DMY' AS day_first")
        .filter("bracketed OR day_first")
    )
    return look_up(lines, non_default_formats, key)
