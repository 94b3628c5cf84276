"""Tests for parsing export lines into messages. All chat lines, valid or not, are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from palaver.functions.clock import (
    format_date,
    format_time,
    parse_date,
    parse_timestamp,
)
from palaver.operators.assembly import ExportFormat, assemble_messages, classify_lines
from palaver.operators.audit import find_quarantine_lines, export_audit
from palaver.operators.formats import detect_export_formats, parse_regional_exports
from tests.builders import (
    export_lines,
    make_df,
    messages,
    collect_sorted,
    make_header_line,
    make_table,
)

HEADER_CASES = {
    "1/2/16, 21:05 - Ann: hi": ("21:05", "Ann", "hi", "message"),
    "1/2/16, 9:05 AM - +1 555-0100: a: b": (
        "9:05 AM",
        "+1 555-0100",
        "a: b",
        "message",
    ),
    "1/2/16, 9:05 AM - Ann left": (
        "9:05 AM",
        "Notification",
        "Ann left",
        "notification",
    ),
    '1/2/16, 9:05 - Ann set topic "a: b"': (
        "9:05",
        'Ann set topic "a',
        'b"',
        "message",
    ),
    "1/2/16, 9:05 AM - Ann: ": ("9:05 AM", "Ann", "", "message"),
    "1/2/16, 9:05 AM - Ann:": ("9:05 AM", "Ann", "", "message"),
    "1/2/16, 9:05 AM - ": ("9:05 AM", "Notification", "", "notification"),
    "1/2/16, 9:05:33 AM - Ann: hi": ("9:05:33 AM", "Ann", "hi", "message"),
    "1/2/16, 9.05 -\tAnn\x01:\u00a0hi\u2028\t": (
        "9.05",
        "Ann",
        "\u00a0hi\u2028",
        "message",
    ),
    "1/5/16, works for me": (None, "unavailable", "works for me", "malformed"),
    "1/2/16,": (None, "unavailable", "", "malformed"),
    "1/2/16,-": (None, "unavailable", "-", "malformed"),
}


def test_parses_header_fields(spark):
    actual = collect_sorted(
        messages(spark, list(HEADER_CASES)), "seq", "time_raw", "sender", "text", "kind"
    )
    assert [row[1:] for row in actual] == list(HEADER_CASES.values())


def test_header_requires_short_date_and_comma(spark):
    non_headers = [
        "1/2/2016, 9:05 - A: hi",
        "[1/2/16, 9:05] A: hi",
        " 1/2/16,",
        "1/2/16",
        "١/٢/١٦,",
        "",
    ]
    classified_df = classify_lines(export_lines(spark, ["1/2/3,", *non_headers]))
    assert collect_sorted(classified_df.filter("is_header"), "line") == [("1/2/3,",)]


def test_appends_continuation_lines_untrimmed_and_drops_preamble(spark):
    media_line = make_header_line("Ann", "<Media omitted>")
    lines = [
        "preamble",
        make_header_line("Ann", "one "),
        "  two ",
        "",
        media_line,
        media_line,
        "caption",
        media_line,
        "",
    ]
    assert collect_sorted(
        messages(spark, lines, ["no header"]), "chat_id", "seq", "text", "is_media"
    ) == [
        (1, 2, "one\n  two \n", False),
        (1, 5, "<Media omitted>", True),
        (1, 6, "<Media omitted>\ncaption", False),
        (1, 8, "<Media omitted>\n", False),
    ]


def test_assembles_message_spanning_multiple_blocks(spark):
    lines = [
        (1, 5, make_header_line("Ann", "start")),
        (1, 10**12, make_header_line("Bo", "next")),
        (1, 1, "preamble"),
    ]
    lines += [(1, line_no, str(line_no)) for line_no in range(6, 60_000, 7)]
    actual = collect_sorted(
        assemble_messages(make_table(spark, "export_lines", lines[::-1])), "seq", "text"
    )
    assert actual == [
        (5, "\n".join(["start", *map(str, range(6, 60_000, 7))])),
        (10**12, "next"),
    ]


def test_supports_custom_export_format(spark):
    custom_format = ExportFormat(r"^\d+\.\d+\.\d{4},", "d.M.yyyy", "<Medien>", "System")
    lines_df = export_lines(
        spark, ["24.12.2023, 18:00 - Jo: <Medien>", "31.2.2024, 9:00 - Jo ging"]
    )
    for parse in (assemble_messages, parse_regional_exports):
        assert collect_sorted(
            parse(lines_df, custom_format), "seq", "day", "sender", "is_media"
        ) == [
            (1, date(2023, 12, 24), "Jo", True),
            (2, None, "System", False),
        ]


def test_parses_each_export_with_its_detected_format(spark):
    lines_df = export_lines(
        spark,
        ["[13/3/2024, 9:05] A-B: c", "3/7/24, 9:05 - quoted: line", "[2/3/2024, 9:06]"],
        ["3/7/24, 9:05 - A: b", "[3/7/24, 9:05] quoted: line"],
        ["nothing dated"],
    )
    assert collect_sorted(detect_export_formats(lines_df)) == [
        (1, 3, True, True, 2, 3, "DMY"),
        (2, 2, False, False, 2, 2, "MDY"),
        (3, 0, False, False, 0, 0, "MDY"),
    ]
    assert collect_sorted(
        parse_regional_exports(lines_df), "chat_id", "seq", "day", "sender", "text"
    ) == [
        (1, 1, date(2024, 3, 13), "A-B", "c\n3/7/24, 9:05 - quoted: line"),
        (1, 3, date(2024, 3, 2), "unavailable", "9:06]"),
        (2, 1, date(2024, 3, 7), "A", "b\n[3/7/24, 9:05] quoted: line"),
    ]


def test_audit_and_quarantine_report_all_invalid_lines(spark):
    lines_df = export_lines(
        spark,
        [
            "",
            make_header_line("A", "x", "3/2/24"),
            "more",
            make_header_line("A", "x", "2/30/24"),
            "3/1/24, broken",
            "more",
        ],
        ["just a note"],
    )
    assert collect_sorted(export_audit(lines_df)) == [
        (1, 6, 1, 2, 2, 0, 1, 1, 1, 0),
        (2, 1, 1, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert collect_sorted(
        find_quarantine_lines(lines_df), "chat_id", "line_no", "reason"
    ) == [
        (1, 1, "preamble"),
        (1, 4, "bad_date"),
        (1, 5, "malformed"),
        (2, 1, "no_header"),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_dates_parse_to_null(spark, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    expected = {
        "2/29/16": date(2016, 2, 29),
        "01/02/00": date(2000, 1, 2),
        "12/31/99": date(2099, 12, 31),
        "3/7/1999": date(1999, 3, 7),
        **dict.fromkeys(
            ["2/29/23", "13/1/16", "0/1/16", "1/0/16", "1/2/3", "1/1/0000"]
        ),
    }
    dates_df = make_df(spark, "raw string", [(raw,) for raw in expected]).repartition(1)
    assert (
        dict(collect_sorted(dates_df.withColumn("day", parse_date(F.col("raw")))))
        == expected
    )


def test_parses_times_strictly_without_time_zone(spark):
    expected = {
        "12:00 AM": (0, 0, 0),
        "12:00 pm": (12, 0, 0),
        "9:05:33\u202fPM": (21, 5, 33),
        "21.05": (21, 5, 0),
        # On this date, 2:30 falls in the DST gap of the session time zone.
        "2:30": (2, 30, 0),
        **dict.fromkeys(
            ["24:00", "0:10 AM", "13:00 PM", "9:60", "9:5", "9:05AM", "9:05\n", ""]
        ),
    }
    times_df = make_df(spark, "raw string", [(raw,) for raw in expected]).repartition(1)
    parsed_df = times_df.withColumn(
        "at", parse_timestamp(F.lit(date(2024, 3, 10)), F.col("raw"))
    )
    assert dict(collect_sorted(parsed_df)) == {
        raw: parts and datetime(2024, 3, 10, *parts) for raw, parts in expected.items()
    }


def test_format_and_parse_round_trip_every_minute_of_day(spark):
    timestamps_df = spark.range(1440).selectExpr(
        "TIMESTAMP_NTZ '2024-03-10 00:00:00' + make_dt_interval(0, 0, int(id)) AS moment"
    )
    round_tripped = parse_timestamp(
        parse_date(format_date("moment")), format_time("moment")
    )
    assert timestamps_df.filter(round_tripped == F.col("moment")).count() == 1440
