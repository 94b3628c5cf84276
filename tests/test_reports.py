"""Tests for report rendering, report file output and the CLI. All chats are synthetic."""

from __future__ import annotations

import pytest

from palaver.cli import main
from palaver.operators.report import SPAN_CAPTIONS, render_report
from palaver.operators.statistics import chat_stats
from palaver.plans.reports import jobs
from palaver.sinks.reports import write_chat_reports, write_export_reports
from palaver.workspace import materialize
from tests.builders import (
    TRIP_EXPORT,
    read_files,
    messages,
    collect_sorted,
    make_header_line,
    write_files,
)

REPORT_BLOCK_TEMPLATE = """
Messages per sender
(Ann,1)

Media files sent
0

Busiest dates
(3/1/24,1)

Busiest times of day
(12:00,1)

Most repeated messages
(darn 😂,1)

Most used words
(darn,1)
(😂,1)

Most used long words

Most used flagged words
(darn, 1)

Most used smileys
(😂, 1)

Longest streak of {who}: 1 days from 3/1/24 to 3/1/24

Longest silence of {who}: 1 days from  to\x20
"""
EXPECTED_REPORT = (
    f"##### WHOLE CHAT #####\n{REPORT_BLOCK_TEMPLATE.format(who='the group')}"
    f"\n##### SENDER BY SENDER #####\n\n----- Ann -----\n{REPORT_BLOCK_TEMPLATE.format(who='this member')}"
)


@pytest.fixture(scope="module")
def stats(spark):
    exports = [TRIP_EXPORT.splitlines()[:length] for length in range(1, 12)]
    return materialize(chat_stats(messages(spark, *exports)))


def assert_contains_in_order(report: str, rows: list[tuple]) -> None:
    offset = 0
    for _, block, section, position, sender, caption, entry in sorted(
        rows, key=lambda row: row[:4]
    ):
        for part in (
            sender if block and (section, position) == (1, 0) else None,
            caption,
            entry,
        ):
            if part is not None:
                offset = report.index(part, offset) + len(part)


def test_group_flag_changes_only_span_captions(stats):
    direct_rows, group_rows = (
        collect_sorted(render_report(stats, is_group)) for is_group in (False, True)
    )
    changed = [(a, b) for a, b in zip(direct_rows, group_rows, strict=True) if a != b]
    assert all(a[2] in (10, 11) and a[:5] == b[:5] and a[6] == b[6] for a, b in changed)
    assert len({row[5] for pair in changed for row in pair}) == len(SPAN_CAPTIONS) == 8


def test_interrupted_run_resumes_without_rewriting_completed_reports(stats, tmp_path):
    assert write_chat_reports(stats, str(tmp_path / "in one go")) == 10
    output_dir = tmp_path / "resumed"
    assert 0 < write_chat_reports(stats, str(output_dir), waves=3, stop_after=1) < 10
    completed_mtimes = {
        path: path.stat().st_mtime_ns for path in output_dir.glob("*/report.txt")
    }
    assert write_chat_reports(stats, str(output_dir), waves=2) == 10 - len(
        completed_mtimes
    )
    assert {
        path: path.stat().st_mtime_ns for path in completed_mtimes
    } == completed_mtimes
    assert read_files(output_dir) == read_files(tmp_path / "in one go")


def test_resume_does_not_list_directories(stats, tmp_path, monkeypatch):
    monkeypatch.delattr("palaver.files.listing_passes")
    write_files(
        tmp_path, {"2/report.txt": "done", "3/notes.txt": "", "99/report.txt": "other"}
    )
    assert write_chat_reports(stats, str(tmp_path)) == 9
    assert read_files(tmp_path)["2/report.txt"] == "done"


def test_reports_command_is_idempotent_when_writing_to_input_dir(
    spark, tmp_path, capsys
):
    exports = {
        "a/_chat.txt": make_header_line("Ann", "darn 😂"),
        "empty.txt": "",
        "note.txt": "no chat",
    }
    write_files(tmp_path / "in", exports)
    write_files(tmp_path, {"words.txt": "  darn \n"})
    write_files(tmp_path, {"flags.csv": "file,is_group\na/_chat.txt,true"})
    input_dir = str(tmp_path / "in")
    lexicon_path = str(tmp_path / "words.txt")
    for flags in (["--group"], ["--group-flags", str(tmp_path / "flags.csv")]):
        main(["reports", input_dir, input_dir, "--lexicon", lexicon_path, *flags])
        assert capsys.readouterr().out.startswith("1 report(s)")
        assert read_files(tmp_path / "in") == {
            **exports,
            "a/_chat.txt_output.txt": EXPECTED_REPORT,
        }


def test_report_with_dated_line_is_not_ingested_and_exports_are_not_overwritten(
    spark, tmp_path
):
    names = ["c.txt", "x" * 244, "x" * 255]
    write_files(
        tmp_path,
        dict.fromkeys(names, f"{make_header_line('Ann', 'see you on')}\n3/9/24"),
    )
    for _ in range(2):
        assert write_export_reports(spark, str(tmp_path), str(tmp_path)).count() == 3
    files = read_files(tmp_path)
    assert len(files) == 6 and "\n3/9/24,1)" in files["x" * 244 + "_output.txt"]
    write_files(tmp_path, {"c.txt_output.txt": make_header_line("Bo", "an export")})
    with pytest.raises(FileExistsError, match="c.txt_output.txt"):
        write_export_reports(spark, str(tmp_path), str(tmp_path))


def test_jobs_run_and_ingest_commands(spark, small_dir, tmp_path, capsys):
    main(["jobs"])
    assert "top_senders" in capsys.readouterr().out
    main(["run", "load_lexicon", small_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).columns == ["word", "n_entries"]
    write_files(tmp_path / "in", {"trip.txt": TRIP_EXPORT})
    main(["ingest", str(tmp_path / "in"), str(tmp_path / "archive")])
    assert "9 message(s) and 1 quarantined" in capsys.readouterr().out
