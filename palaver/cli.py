"""Chat analytics on Spark: write reports for export files, load them into tables, or run a job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from palaver.incremental.app_reports import refresh_reports
from palaver.incremental.folders import process_folder
from palaver.incremental.ingest import ExportArchive
from palaver.operators.assembly import DEFAULT_FORMAT, ExportFormat
from palaver.operators.formats import DetectedFormat
from palaver.options import MEDIA_MARKER, StatOptions
from palaver.plans.catalog import all_jobs
from palaver.session import build_session
from palaver.sinks.moods import write_app_mood_reports, write_mood_reports
from palaver.sinks.reports import write_export_reports
from palaver.sources.lexicon import read_lexicon
from palaver.sources.mapping import ColumnMapping
from palaver.sources.tables import SCHEMAS


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("palaver").setLevel(logging.INFO)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    export_parser = argparse.ArgumentParser(add_help=False)
    export_parser.add_argument(
        "input", help="an export file, or a folder of them at any depth"
    )
    export_parser.add_argument("output", help="the folder to write to")
    export_parser.add_argument(
        "--header-pattern",
        default=DEFAULT_FORMAT.header_pattern,
        help="regular expression that finds the lines that open a message",
    )
    export_parser.add_argument(
        "--date-format", default=DEFAULT_FORMAT.date_format, help="for example d/M/yy"
    )
    export_parser.add_argument(
        "--detect-formats",
        action="store_true",
        help="read each export in the header layout and date order that its own lines show",
    )
    export_parser.add_argument(
        "--media-marker",
        default=MEDIA_MARKER,
        help="what the exports print for an attachment",
    )

    stats_parser = argparse.ArgumentParser(add_help=False, parents=[export_parser])
    stats_parser.add_argument(
        "--lexicon", help="text file with one flagged word per line"
    )
    group_options = stats_parser.add_mutually_exclusive_group()
    group_options.add_argument(
        "--group", action="store_true", help="all exports are group chats"
    )
    group_options.add_argument(
        "--group-flags", help="CSV file with the header file,is_group"
    )

    parser = argparse.ArgumentParser(prog="palaver", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    reports = commands.add_parser(
        "reports", parents=[stats_parser], help="write a report per export"
    )
    reports.set_defaults(command=_handle_reports)

    process_help = (
        "store the messages of mixed exports, and write each report beside its export"
    )
    process = commands.add_parser("process", parents=[stats_parser], help=process_help)
    process.set_defaults(command=_handle_process)

    moods_help = "report moods and main topics"
    moods = commands.add_parser(
        "moods", parents=[export_parser, _build_score_parser()], help=moods_help
    )
    moods.set_defaults(command=_handle_moods)

    parents = [_build_table_parser(), _build_score_parser()]
    app_moods = commands.add_parser(
        "app-moods", parents=parents, help=f"{moods_help} of a table"
    )
    app_moods.set_defaults(command=_handle_app_moods)

    refresh_help = (
        "take in a batch of an app's messages, and renew the reports that it touches"
    )
    refresh = commands.add_parser(
        "refresh", parents=[_build_table_parser()], help=refresh_help
    )
    refresh.add_argument(
        "--state", required=True, help="the folder that is kept between batches"
    )
    refresh.add_argument("--changes", help="Parquet table of new edits and deletions")
    refresh.add_argument("--lexicon", help="text file with one flagged word per line")
    refresh.add_argument("--chats", help="Parquet table of chat_id and is_group")
    refresh.set_defaults(command=_handle_refresh)

    ingest = commands.add_parser(
        "ingest", parents=[export_parser], help="load new exports into tables"
    )
    ingest.set_defaults(command=_handle_ingest)

    jobs = commands.add_parser("jobs", help="list the ready-made jobs")
    jobs.set_defaults(command=_handle_list_jobs)

    run = commands.add_parser(
        "run", help="run a ready-made job on a folder of input tables"
    )
    run.add_argument(
        "job", choices=all_jobs(), metavar="job", help="a name that 'jobs' lists"
    )
    run.add_argument("data_dir", help="the folder with the input tables")
    run.add_argument(
        "--output", help="new folder for the result as Parquet; else rows are shown"
    )
    run.set_defaults(command=_handle_run)
    return parser


def _build_score_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--word-scores", required=True, help="CSV file with the header word,score"
    )
    parser.add_argument(
        "--smiley-scores", required=True, help="the same for smiley,polarity"
    )
    parser.add_argument(
        "--stop-words", required=True, help="text file with one word per line"
    )
    return parser


def _build_table_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("input", help="Parquet table of an app's messages")
    parser.add_argument("output", help="the folder to write to")
    parser.add_argument(
        "--columns",
        required=True,
        type=_parse_column_mapping,
        help="which column holds what: chat_id=…,message_id=…,sender=…,text=…,"
        " and if there are such, sent_at=… and message_type=…",
    )
    parser.add_argument("--users", help="Parquet table of user_id and display_name")
    return parser


def _parse_column_mapping(text: str) -> ColumnMapping:
    return ColumnMapping(**dict(pair.split("=", 1) for pair in text.split(",")))


def _resolve_export_format(
    args: argparse.Namespace, detect: bool = False
) -> ExportFormat:
    """Resolve the export format from the CLI options; a custom format overrides ``detect``."""
    requested_format = ExportFormat(
        args.header_pattern, args.date_format, args.media_marker
    )
    is_default = requested_format == ExportFormat(media_marker=args.media_marker)
    if args.detect_formats or (detect and is_default):
        return DetectedFormat(media_marker=args.media_marker)
    return requested_format


def _build_statistics_kwargs(spark: SparkSession, args: argparse.Namespace) -> dict:
    flags = args.group_flags and _read_csv(
        spark, args.group_flags, "file string, is_group boolean"
    )
    return {
        "lexicon": read_lexicon(spark, args.lexicon) if args.lexicon else None,
        "group_flags": flags if args.group_flags else args.group,
        "options": StatOptions(dropped_tokens=tuple(args.media_marker.split(" "))),
    }


def _read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.csv(path, schema, header=True, mode="FAILFAST")


def _read_parquet(spark: SparkSession, path: str | None) -> DataFrame | None:
    return spark.read.parquet(path) if path else None


def _read_score_tables(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, ...]:
    return (
        _read_csv(spark, args.word_scores, "word string, score int"),
        _read_csv(spark, args.smiley_scores, "smiley string, polarity int"),
        read_lexicon(spark, args.stop_words),
    )


def _handle_reports(args: argparse.Namespace) -> None:
    spark = build_session()
    kwargs = {
        **_build_statistics_kwargs(spark, args),
        "export_format": _resolve_export_format(args),
    }
    reports = write_export_reports(spark, args.input, args.output, **kwargs)
    print(f"{reports.count()} report(s) written to {args.output}")


def _handle_process(args: argparse.Namespace) -> None:
    spark = build_session()
    kwargs = {
        **_build_statistics_kwargs(spark, args),
        "export_format": _resolve_export_format(args, True),
    }
    exports = process_folder(spark, args.input, args.output, **kwargs)
    n_exports, n_reports = exports.selectExpr("count(*)", "count(report_file)").first()
    print(
        f"{n_reports} of {n_exports} export(s) in {args.input} hold messages and have a report"
    )


def _handle_moods(args: argparse.Namespace) -> None:
    spark = build_session()
    score_tables = _read_score_tables(spark, args)
    export_format = _resolve_export_format(args)
    moods = write_mood_reports(
        spark, args.input, args.output, *score_tables, export_format=export_format
    )
    print(
        f"{moods.filter('sender IS NULL').count()} report(s) written to {args.output}"
    )


def _handle_app_moods(args: argparse.Namespace) -> None:
    spark = build_session()
    messages = spark.read.parquet(args.input)
    users = _read_parquet(spark, args.users)
    score_tables = _read_score_tables(spark, args)
    moods = write_app_mood_reports(
        messages, args.columns, args.output, *score_tables, users
    )
    print(
        f"{moods.filter('sender IS NULL').count()} report(s) written to {args.output}"
    )


def _handle_refresh(args: argparse.Namespace) -> None:
    spark = build_session()
    reports = refresh_reports(
        spark.read.parquet(args.input),
        _read_parquet(spark, args.changes)
        or spark.createDataFrame([], SCHEMAS["message_edits"]),
        args.columns,
        args.state,
        args.output,
        lexicon=read_lexicon(spark, args.lexicon) if args.lexicon else None,
        group_flags=_read_parquet(spark, args.chats) or False,
        users=_read_parquet(spark, args.users),
    )
    print(f"{reports.count()} chat(s) have a current report in {args.output}")


def _handle_ingest(args: argparse.Namespace) -> None:
    archive = ExportArchive(build_session(), args.output)
    archive.load(args.input, _resolve_export_format(args))
    n_messages = archive.messages().count()
    n_quarantined = archive.quarantine().count()
    print(
        f"{args.output} holds {n_messages} message(s) and {n_quarantined} quarantined line(s)"
    )


def _handle_list_jobs(args: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:30}{job.__doc__.splitlines()[0]}")


def _handle_run(args: argparse.Namespace) -> None:
    result = all_jobs()[args.job](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
