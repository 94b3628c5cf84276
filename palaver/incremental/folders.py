"""Incrementally process a folder of exports in place, in any phone or regional format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.files import stat_files
from palaver.incremental.ingest import EXPORT_KEY, ExportArchive
from palaver.operators.assembly import MESSAGE_COLUMNS, ExportFormat
from palaver.operators.formats import DETECTED_FORMAT
from palaver.operators.statistics import chat_stats
from palaver.options import DEFAULT_OPTIONS, StatOptions
from palaver.sinks.reports import (
    check_report_path_collisions,
    report_file,
    write_reports_by_file,
)
from palaver.workspace import materialize, qualify_path


def process_folder(
    spark: SparkSession,
    folder: str,
    archive_folder: str,
    lexicon: DataFrame | None = None,
    group_flags: DataFrame | bool = False,
    options: StatOptions = DEFAULT_OPTIONS,
    export_format: ExportFormat = DETECTED_FORMAT,
) -> DataFrame:
    """Ingest every export under a folder and write each report next to its export.

    The format of each file is detected from its contents. Subsequent runs read only new or
    modified exports, and write only missing or stale reports.

    Args:
        spark: the Spark session.
        folder: directory searched recursively for exports of any name. Exports are not modified.
        archive_folder: location of the ``ExportArchive`` for messages; must be outside ``folder``.
        lexicon: the flagged words.
        group_flags: a single flag for all exports, or a DataFrame of ``file`` and ``is_group``.
        options: options for computing the statistics.
        export_format: overrides format detection for all exports, or sets a custom media marker.

    Returns:
        One row per export, including empty ones: ``file``, ``bracketed``, ``long_year``,
        ``date_order``, ``n_messages``, ``first_day``, ``last_day`` and ``report_file``, which
        is null if the export has no messages.
    """
    if f"{qualify_path(spark, archive_folder)}/".startswith(
        f"{qualify_path(spark, folder)}/"
    ):
        raise ValueError("the archive must lie outside the folder of exports")
    archive = ExportArchive(spark, archive_folder)
    previously_loaded = archive.tables.read("files").select(*EXPORT_KEY)
    exports = materialize(archive.load(folder, export_format))
    check_report_path_collisions(exports, folder, folder)

    report_paths = exports.select(report_file("file").alias("file"))
    reports = stat_files(report_paths, folder).selectExpr(
        "file AS report", "modified AS written"
    )
    is_current = (report_file("file") == F.col("report")) & F.expr(
        "written >= modified"
    )
    up_to_date = exports.join(previously_loaded, EXPORT_KEY, "left_semi").join(
        reports, is_current, "left_semi"
    )
    pending = exports.join(up_to_date.select("file"), "file", "left_anti")
    # Word counts are keyed by chat id, so use a numeric surrogate key instead of the long path.
    pending = materialize(
        pending.select(
            "file", *EXPORT_KEY, F.monotonically_increasing_id().alias("chat_id")
        )
    )
    messages = (
        archive.messages(pending)
        .select(*EXPORT_KEY, *MESSAGE_COLUMNS)
        .join(pending, EXPORT_KEY)
    )
    chats = materialize(messages.select("chat_id", *MESSAGE_COLUMNS))
    if not chats.isEmpty():
        stats = chat_stats(chats, lexicon, options, stored=True).join(
            pending, "chat_id"
        )
        write_reports_by_file(
            stats.withColumn("chat_id", F.col("file")), folder, group_flags
        )

    totals = archive.messages(exports).groupBy(*EXPORT_KEY)
    totals = totals.agg(
        *map(F.expr, ["count(*) AS n", "min(day) first_day", "max(day) last_day"])
    )
    return exports.join(totals, EXPORT_KEY, "left").select(
        "file",
        "bracketed",
        "long_year",
        "date_order",
        F.expr("nvl(n, 0) AS n_messages"),
        "first_day",
        "last_day",
        F.when(F.col("n") > 0, report_file("file")).alias("report_file"),
    )
