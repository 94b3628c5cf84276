"""Tests for folder jobs: in-place mixed-format processing and mood reports (synthetic data)."""

from __future__ import annotations

import re
from datetime import date

import pytest

from palaver.cli import main
from palaver.incremental.folders import process_folder
from palaver.incremental.ingest import ExportArchive
from palaver.plans.definitions import build_reference_query
from palaver.plans.reports import jobs
from tests.builders import read_files, collect_sorted, make_header_line, write_files
from tests.compare import assert_same_rows, fetch_sql_rows


def per_upload_sql(name: str) -> str:
    """Return the named reference query as a subquery that treats each upload as its own chat."""
    return f"(WITH export_lines AS ({build_reference_query('upload_lines')}) FROM ({build_reference_query(name)}))"


def test_mixed_format_folder_processing_is_idempotent_and_incremental(spark, tmp_path):
    input_dir = tmp_path / "in"
    archive_dir = str(tmp_path / "archive")
    exports = {
        "a/_chat.txt": "[13/3/2024, 09:05] Ann: see you on\n3/9/24",
        "b/_chat.txt": make_header_line("Bo", "hi", "3/13/24"),
        "odd_output.txt": make_header_line("Cy", "an export all the same"),
        "empty.txt": "",
    }
    write_files(input_dir, exports)
    march_13 = date(2024, 3, 13)
    march_1 = date(2024, 3, 1)
    expected_summary = [
        (
            "a/_chat.txt",
            True,
            True,
            "DMY",
            1,
            march_13,
            march_13,
            "a/_chat.txt_output.txt",
        ),
        (
            "b/_chat.txt",
            False,
            False,
            "MDY",
            1,
            march_13,
            march_13,
            "b/_chat.txt_output.txt",
        ),
        ("empty.txt", False, False, "MDY", 0, None, None, None),
        (
            "odd_output.txt",
            False,
            False,
            "MDY",
            1,
            march_1,
            march_1,
            "odd_output.txt_output.txt",
        ),
    ]
    assert (
        collect_sorted(process_folder(spark, str(input_dir), archive_dir))
        == expected_summary
    )
    files = read_files(input_dir)
    assert exports.items() <= files.items() and len(files) == 7
    assert "1 days from 3/13/24 to 3/13/24" in files["a/_chat.txt_output.txt"]

    def get_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.rglob("*")
            if path.is_file()
        }

    mtimes_before = get_mtimes()
    assert (
        collect_sorted(process_folder(spark, str(input_dir), archive_dir))
        == expected_summary
        and get_mtimes() == mtimes_before
    )

    (input_dir / "a/_chat.txt_output.txt").unlink()
    write_files(input_dir, {"b/_chat.txt": make_header_line("Di", "changed")})
    main(["process", str(input_dir), archive_dir])
    changed_files = {
        name for name, text in read_files(input_dir).items() if text != files[name]
    }
    assert (
        changed_files == {"b/_chat.txt", "b/_chat.txt_output.txt"}
        and len(read_files(input_dir)) == 7
    )
    assert "Bo" not in read_files(input_dir)["b/_chat.txt_output.txt"]
    assert ExportArchive(spark, archive_dir).messages().count() == 4
    with pytest.raises(ValueError, match="outside"):
        process_folder(spark, str(input_dir), str(input_dir / "archive"))


def test_upload_moods_match_reference_queries(spark, awkward_dir):
    expected_sql = f"""
        SELECT w.chat_id, w.sender, s.score, w.score, coalesce(n, 0), delay, terms
        FROM {per_upload_sql("text_sentiment")} w
        JOIN {per_upload_sql("smiley_sentiment")} s
          ON s.chat_id = w.chat_id AND s.sender IS NOT DISTINCT FROM w.sender
        LEFT JOIN (SELECT chat_id, sender, count(*) n, median(minutes) delay
                   FROM {per_upload_sql("reply_delays")} GROUP BY chat_id, ROLLUP (sender)) r
          ON r.chat_id = w.chat_id AND r.sender IS NOT DISTINCT FROM w.sender
        LEFT JOIN (SELECT chat_id, count(*) terms
                   FROM {per_upload_sql("message_terms")} WHERE day NOT NULL GROUP BY 1) t
          ON t.chat_id = w.chat_id AND w.sender IS NULL"""
    actual = collect_sorted(
        jobs.export_files_to_mood_and_gist(spark, awkward_dir).drop("chat_id", "scope")
    )
    assert_same_rows(
        [row[:7] for row in actual], fetch_sql_rows(awkward_dir, expected_sql)
    )
    assert all(
        row[7:] == (None,) * 3 if row[6] is None else 0.1 <= row[8] <= 1
        for row in actual
    )
    assert (
        len({(row[7], row[9]) for row in actual}) == len({row[7] for row in actual}) > 1
    )


def test_mood_report_matches_expected_text_and_overwrites_stale_report(spark, tmp_path):
    chat_text = f"{make_header_line('Ann', 'the good 😂')}\n{make_header_line('Bo', 'ok', time='12:03')}"
    stale_report = "##### MOOD AND GIST #####\n3/9/24, stale"
    write_files(
        tmp_path / "in",
        {"chat.txt": chat_text, "empty.txt": "", "chat.txt_mood.txt": stale_report},
    )
    lexicons = {
        "word-scores": "word,score\ngood,3",
        "smiley-scores": "smiley,polarity\n😂,2",
    }
    write_files(tmp_path, {**lexicons, "stop-words": "the"})
    options = [f"--{name}={tmp_path / name}" for name in (*lexicons, "stop-words")]
    main(["moods", str(tmp_path / "in"), str(tmp_path / "in"), *options])
    reply_stats = "Replies: 1\nMedian reply delay: 3.00 minutes\n"
    expected_report = (
        f"##### MOOD AND GIST #####\nSmiley score: 2\nWord score: 3\n{reply_stats}Gist: good (…)\n"
        "\n----- Ann -----\nSmiley score: 2\nWord score: 3\nReplies: 0\n"
        f"\n----- Bo -----\nSmiley score: 0\nWord score: 0\n{reply_stats}"
    )
    topic_pattern = re.compile(r"topic \d, \d+% of 1 terms")
    files = {
        name: topic_pattern.sub("…", text)
        for name, text in read_files(tmp_path / "in").items()
    }
    assert files == {
        "chat.txt": chat_text,
        "empty.txt": "",
        "chat.txt_mood.txt": expected_report,
    }
