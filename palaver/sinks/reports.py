"""Write reports as UTF-8 text files: one per export file, or one per chat in a line table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.files import (
    MAX_NAME_BYTES,
    stat_files,
    truncate_filename_sql,
    list_files,
    read_text_files,
    write_text_files,
)
from palaver.operators.assembly import DEFAULT_FORMAT, ExportFormat
from palaver.operators.formats import parse_regional_exports
from palaver.operators.report import (
    REPORT_ORDER,
    REPORT_SUFFIX,
    render_report,
    with_report_text,
)
from palaver.operators.statistics import chat_stats
from palaver.options import DEFAULT_OPTIONS, StatOptions
from palaver.sources.export_files import list_exports, read_lines
from palaver.sources.replay import split_by_range
from palaver.workspace import materialize, qualify_path

CHAT_REPORT_NAME = "report.txt"


def write_export_reports(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    lexicon: DataFrame | None = None,
    group_flags: DataFrame | bool = False,
    options: StatOptions = DEFAULT_OPTIONS,
    export_format: ExportFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Read export files, compute all statistics and write one report per file.

    The report for ``a/chat.txt`` is written to ``a/chat.txt_output.txt`` in the output folder,
    overwriting any existing report. Files with no message header are skipped. The output folder
    may be the input folder: reports are never read as exports and never overwrite an export.

    Args:
        spark: the Spark session.
        input_path: a single export file, or a folder to search recursively.
        output_folder: the destination folder for the reports.
        lexicon: the flagged words, as returned by ``read_lexicon``.
        group_flags: one group-chat flag for all exports, or a table of ``file`` and ``is_group``.
        options: options that control what the statistics count.
        export_format: the message header format of the exports, or ``formats.DETECTED_FORMAT``.

    Returns:
        One row per report: ``file``, ``report_file`` and the columns of ``report_sizes``.
    """
    lines = read_report_input_lines(spark, input_path, output_folder)
    messages = parse_regional_exports(lines, export_format, for_counting=True)
    stats = materialize(chat_stats(messages, lexicon, options, lines=lines))
    write_reports_by_file(stats, output_folder, group_flags)
    sizes = report_sizes(stats).withColumn("report_file", report_file("chat_id"))
    return sizes.withColumnRenamed("chat_id", "file")


def read_report_input_lines(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    suffix: str = REPORT_SUFFIX,
) -> DataFrame:
    """Check for report path collisions, then read export lines with file paths as ``chat_id``."""
    folder, exports = list_exports(spark, input_path)
    check_report_path_collisions(exports, folder, output_folder, suffix)
    # Parsing scans the lines more than once, so materialize them to avoid rereading small files.
    return materialize(read_lines(exports, folder).withColumnRenamed("file", "chat_id"))


def write_reports(
    stats: DataFrame, group_flags: DataFrame | bool, file: Column, folder: str
) -> int:
    """Write each chat's report from materialized statistics to ``file``; return the file count."""
    report_rows = with_report_text(render_report(stats, group_flags, by_chat=True))
    return write_text_files(
        report_rows.withColumn("file", file), folder, REPORT_ORDER, placed=True
    )


def write_reports_by_file(
    stats: DataFrame, folder: str, group_flags: DataFrame | bool
) -> int:
    """Write reports from materialized statistics whose ``chat_id`` is an export file path.

    Returns:
        The number of reports written.
    """
    if isinstance(group_flags, DataFrame):
        group_flags = group_flags.selectExpr("file AS chat_id", "is_group")
    return write_reports(stats, group_flags, report_file("chat_id"), folder)


def report_file(file: str, suffix: str = REPORT_SUFFIX) -> Column:
    """Build report paths from a column of export paths, truncating file names only if too long."""
    filename_sql = truncate_filename_sql(
        f"substring_index({file}, '/', -1)", MAX_NAME_BYTES - len(suffix)
    )
    return F.concat(
        F.regexp_replace(F.expr(file), r"[^/]*\z", ""),
        F.expr(filename_sql),
        F.lit(suffix),
    )


def chat_report_file(suffix: str = REPORT_SUFFIX) -> Column:
    """Build the report file name from ``chat_id``, URL-encoded so that any ID is path-safe."""
    return report_file("url_encode(string(chat_id))", suffix)


def check_report_path_collisions(
    exports: DataFrame, folder: str, output_folder: str, suffix: str = REPORT_SUFFIX
) -> None:
    """Raise ``FileExistsError`` if the report for one export would overwrite another export."""
    source_prefix, target_prefix = (
        f"{qualify_path(exports.sparkSession, path)}/"
        for path in (folder, output_folder)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        report_paths = exports.select(
            F.concat(F.lit(target_prefix), report_file("file", suffix))
        )
        if (
            collision := exports.select(F.concat(F.lit(source_prefix), "file"))
            .intersect(report_paths)
            .first()
        ):
            raise FileExistsError(
                f"a report would replace {collision[0]}, which is no report"
            )


def write_chat_reports(
    stats: DataFrame,
    folder: str,
    group_flags: DataFrame | bool = False,
    waves: int = 1,
    stop_after: int | None = None,
) -> int:
    """Write ``<chat_id>/report.txt`` for each chat without a report; return the number written.

    Reports are written atomically, so the output folder acts as a checkpoint: call again to resume
    after a planned stop or a failure. Each task checks whether its own chats' reports exist, so
    the folder is never listed.

    Args:
        stats: all eleven statistics, preferably materialized because every batch reads them.
        folder: the destination folder for the reports.
        group_flags: one group-chat flag for all chats, or a table of ``chat_id`` and ``is_group``.
        waves: the number of batches to split the chats into, each written as a separate job.
        stop_after: the maximum number of batches to write, to fit a large run into a time window.
    """
    file = F.concat(
        F.url_encode(F.col("chat_id").cast("string")), F.lit(f"/{CHAT_REPORT_NAME}")
    )
    chats = stats.filter("stat = 'media' AND scope = 'combined'")
    existing_reports = materialize(
        stat_files(chats.select(file.alias("file")), folder).select("file")
    )
    pending_stats = stats.join(existing_reports, file == F.col("file"), "left_anti")
    return sum(
        write_reports(batch, group_flags, file, folder)
        for batch in split_by_range(pending_stats, F.hash("chat_id"), waves)[
            :stop_after
        ]
    )


def read_chat_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in ``write_chat_reports`` subfolders as ``chat_id`` (string), ``report``."""
    files = list_files(spark, folder).filter(F.col("file").contains("/"))
    return read_text_files(files, folder).selectExpr(
        "url_decode(substring_index(file, '/', 1)) AS chat_id", "text AS report"
    )


def report_sizes(stats: DataFrame) -> DataFrame:
    """Count the messages, report blocks and report entries for each chat."""
    return stats.groupBy("chat_id").agg(
        F.expr(
            "sum(n) FILTER (WHERE stat = 'sender' AND scope = 'individual') AS n_messages"
        ),
        F.expr("count_if(stat = 'media') AS n_blocks"),
        F.expr("count(*) AS n_entries"),
    )
