"""Jobs that render reports and write reports or full chat exports as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.files import list_files, read_text_files
from palaver.incremental.app_reports import refresh_reports
from palaver.incremental.folders import process_folder
from palaver.incremental.ingest import ExportArchive
from palaver.operators import report, statistics
from palaver.plans import inputs
from palaver.plans.parsing.jobs import messages_from_table
from palaver.plans.statistics.jobs import chat_stats
from palaver.sinks import reports
from palaver.sinks.exports import EXPORT_SUFFIX, write_exports
from palaver.sinks.moods import write_app_mood_reports, write_mood_reports
from palaver.sources.export_files import read_export_lines
from palaver.sources.replay import split_by_range
from palaver.sources.tables import read_table
from palaver.sources.uploads import with_upload_columns, with_upload_path
from palaver.workspace import materialize, create_result_folder

_REPORT_SIZE_COLUMNS = ("n_messages", "n_blocks", "n_entries")


def render_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each chat's report as ordered rows of headings, captions and entries."""
    stats = materialize(chat_stats(spark, data_dir))
    return report.render_report(stats, read_table(spark, data_dir, "chats"))


def export_files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one report per export file in a folder, then read the reports back."""
    output_folder = create_result_folder(spark, "reports")
    written_reports = reports.write_export_reports(
        spark,
        inputs.create_upload_folder(spark, data_dir),
        output_folder,
        lexicon=inputs.lexicon(spark, data_dir),
        group_flags=_group_flags(spark, data_dir),
    )
    return _read_written_reports(
        with_upload_columns(written_reports),
        output_folder,
        "upload_id",
        "chat_id",
        *_REPORT_SIZE_COLUMNS,
    )


def export_files_to_mood_and_gist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sentiment, reply delay and main topic report for each export file in a folder."""
    folders = inputs.create_upload_folder(spark, data_dir), create_result_folder(
        spark, "moods"
    )
    moods = write_mood_reports(spark, *folders, *_read_mood_lexicons(spark, data_dir))
    return with_upload_columns(moods).select("upload_id", "chat_id", *moods.columns[1:])


def app_mood_and_gist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sentiment, reply delay and main topic report for each chat in the app feed."""
    return write_app_mood_reports(
        inputs.feed(spark, data_dir),
        inputs.FEED_MAPPING,
        create_result_folder(spark, "moods"),
        *_read_mood_lexicons(spark, data_dir),
        users=read_table(spark, data_dir, "app_users"),
    )


def refresh_app_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh each app chat's report from batches of messages and changes."""
    folders = create_result_folder(spark, "feed-logs"), create_result_folder(
        spark, "reports"
    )
    refresh_kwargs = {
        "lexicon": inputs.lexicon(spark, data_dir),
        "group_flags": read_table(spark, data_dir, "chats"),
        "users": read_table(spark, data_dir, "app_users"),
    }
    message_batches = split_by_range(
        inputs.feed(spark, data_dir), inputs.arrival_order(), 2
    )
    change_batches = split_by_range(
        read_table(spark, data_dir, "message_edits"), F.col("edit_id"), 2
    )
    for batch in zip(message_batches, change_batches):
        current_reports = refresh_reports(
            *batch, inputs.FEED_MAPPING, *folders, **refresh_kwargs
        )
    return _read_written_reports(
        current_reports, folders[1], "chat_id", *_REPORT_SIZE_COLUMNS
    )


def process_mixed_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a folder of mixed-format exports in place twice and summarize each export."""
    folder = inputs.create_upload_folder(spark, data_dir)
    archive_folder = create_result_folder(spark, "archive")
    lexicon = inputs.lexicon(spark, data_dir)
    for _ in range(2):
        exports = process_folder(
            spark, folder, archive_folder, lexicon, _group_flags(spark, data_dir)
        )
    exports = materialize(with_upload_columns(exports))

    non_export_files = list_files(spark, folder).join(exports, "file", "left_anti")
    upload_reports = with_upload_columns(
        read_text_files(non_export_files, folder)
    ).groupBy("upload_id")
    upload_reports = upload_reports.agg(
        F.count("*").alias("n_reports"), F.max("text").alias("report")
    )
    # Force a sort-merge join: Spark estimates the size from the file names alone and would
    # otherwise broadcast all reports.
    upload_reports = upload_reports.hint("merge")
    messages = (
        ExportArchive(spark, archive_folder)
        .messages()
        .withColumn("chat_id", F.col("upload_id"))
    )
    sizes = reports.report_sizes(statistics.chat_stats(messages, lexicon, stored=True))
    count_columns = ["n_reports", "n_blocks", "n_entries"]
    return (
        exports.join(upload_reports, "upload_id", "left")
        .join(
            sizes.selectExpr("chat_id AS upload_id", *count_columns[1:]),
            "upload_id",
            "left",
        )
        .fillna(0, count_columns)
        .select(
            *("upload_id", "chat_id", "bracketed", "long_year", "date_order"),
            *("n_messages", "first_day", "last_day", *count_columns, "report"),
        )
    )


def write_reports_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one report per chat, stopping early and resuming, then read the reports back."""
    stats = materialize(chat_stats(spark, data_dir))
    chats = read_table(spark, data_dir, "chats")
    folder = create_result_folder(spark, "reports")
    reports.write_chat_reports(stats, folder, chats, waves=2, stop_after=1)
    reports.write_chat_reports(stats, folder, chats)
    chat_reports = (
        reports.read_chat_reports(spark, folder)
        .groupBy(F.col("chat_id").cast("long").alias("chat_id"))
        .agg(F.count("*").alias("n_files"), F.max("report").alias("report"))
    )
    return chat_reports.join(reports.report_sizes(stats), "chat_id").select(
        "chat_id", "n_files", "n_blocks", "n_entries", "report"
    )


def feed_to_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each chat in the app feed as an export file, then read the lines back."""
    folder = create_result_folder(spark, "exports")
    write_exports(messages_from_table(spark, data_dir), folder)
    chat_id = F.substring_index("file", EXPORT_SUFFIX, 1).cast("long").alias("chat_id")
    return read_export_lines(spark, folder).select(chat_id, "line_no", "line")


def _read_written_reports(
    written_reports: DataFrame, folder: str, *columns: str
) -> DataFrame:
    files = written_reports.withColumn("file", F.col("report_file"))
    return read_text_files(files, folder, columns).selectExpr(
        *columns, "text AS report"
    )


def _group_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    uploads = with_upload_path(read_table(spark, data_dir, "export_files"))
    return uploads.join(read_table(spark, data_dir, "chats"), "chat_id")


def _read_mood_lexicons(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("word_scores", "smiley_scores", "stop_words")
    ]
