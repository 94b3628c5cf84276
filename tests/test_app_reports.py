"""Tests for reports built from other apps' message tables. All chats are synthetic."""

from __future__ import annotations

import pytest

from palaver.cli import main
from palaver.incremental import app_reports
from palaver.incremental.app_reports import refresh_reports
from palaver.plans.definitions import build_reference_query
from palaver.plans.reports import jobs
from palaver.sinks.moods import write_app_mood_reports
from palaver.sources.mapping import ColumnMapping
from tests.builders import (
    at,
    read_files,
    make_df,
    collect_sorted,
    make_table,
    make_word_list,
    write_files,
)
from tests.compare import assert_same_rows, fetch_sql_rows

ROOM_MESSAGE_SCHEMA = (
    "room string, id int, who string, said string, at timestamp_ntz, type string"
)
MAPPING = ColumnMapping("room", "id", "who", "said", sent_at="at", message_type="type")


def refresh(spark, base_dir, messages, edits):
    batch = make_df(spark, ROOM_MESSAGE_SCHEMA, messages), make_table(
        spark, "message_edits", edits
    )
    summary_df = refresh_reports(
        *batch, MAPPING, str(base_dir / "state"), str(base_dir / "out")
    )
    return collect_sorted(summary_df, "chat_id", "n_messages", "n_blocks")


def test_refresh_updates_only_affected_chats_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    first_messages = [
        ("a/b", 1, "Ann", "typo", at(0), "text"),
        ("gone", 2, "Bo", "oops", None, "text"),
        ("quiet", 3, "Cy", "hello", at(0), "text"),
        (None, 9, "Cy", "nowhere", at(0), "text"),
    ]
    first_edits = [(1, 4, at(9), "edit", "ahead"), (2, 5, at(9), "delete", None)]
    second_messages = [("a/b", n, "Bo", "first try", at(n), "text") for n in (4, 5)]
    second_messages += [("a/b", 6, "Bo", None, at(6), "media"), first_messages[2]]
    second_edits = [
        (3, 1, at(8), "edit", "mended"),
        (4, 1, at(7), "edit", "older"),
        first_edits[0],
    ]
    second_edits += [(5, 2, at(8), "delete", None), (6, 6, at(8), "edit", "caption")]
    second_edits += [(7, 3, at(8), "react", "nothing")]
    before = refresh(spark, tmp_path, first_messages, first_edits)
    assert before == [("a/b", 1, 2), ("gone", 1, 2), ("quiet", 1, 2)]
    original_mtime = (tmp_path / "out/quiet_output.txt").stat().st_mtime_ns

    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(app_reports, "chat_stats")
        refresh(spark, tmp_path, second_messages, second_edits)
    after = refresh(spark, tmp_path, second_messages, second_edits)
    assert after == [("a/b", 3, 3), ("quiet", 1, 2)]
    assert (tmp_path / "out/quiet_output.txt").stat().st_mtime_ns == original_mtime
    reports = read_files(tmp_path / "out")
    assert reports["gone_output.txt"] == "" and len(reports) == 3
    assert "sent\n1\n" in reports["a%2Fb_output.txt"]
    assert "messages\n(ahead,1)\n(mended,1)\n\n" in reports["a%2Fb_output.txt"]

    assert (
        refresh(
            spark,
            tmp_path,
            first_messages + second_messages,
            first_edits + second_edits,
        )
        == after
    )
    assert read_files(tmp_path / "out") == reports


def test_app_moods_match_reference_sql(spark, awkward_dir):
    def build_app_subquery(name):
        timestamps_sql = "FROM apps NATURAL JOIN (SELECT DISTINCT message_id, sent_at FROM app_messages)"
        return f"({build_reference_query(name, assemble_messages='FROM apps', message_timestamps=timestamps_sql)})"

    expected_sql = f"""
        WITH apps AS ({build_reference_query("messages_from_table")})
        SELECT w.chat_id, w.sender, s.score, w.score, coalesce(n, 0), delay, terms
        FROM {build_app_subquery("text_sentiment")} w
        JOIN {build_app_subquery("smiley_sentiment")} s
          ON s.chat_id = w.chat_id AND s.sender IS NOT DISTINCT FROM w.sender
        LEFT JOIN (SELECT chat_id, sender, count(*) n, median(minutes) delay
                   FROM {build_app_subquery("reply_delays")} GROUP BY chat_id, ROLLUP (sender)) r
          ON r.chat_id = w.chat_id AND r.sender IS NOT DISTINCT FROM w.sender
        LEFT JOIN (SELECT chat_id, count(*) terms
                   FROM {build_app_subquery("message_terms")} WHERE day NOT NULL GROUP BY 1) t
          ON t.chat_id = w.chat_id AND w.sender IS NULL"""
    actual = collect_sorted(jobs.app_mood_and_gist(spark, awkward_dir).drop("scope"))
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


def test_app_mood_report_keeps_second_precision_and_overwrites_stale_file(
    spark, tmp_path
):
    messages = [
        ("r", 1, "Ann", "the good 😂", at(0.1), "text"),
        ("r", 2, "Ann", "joined", at(0.2), "system"),
        ("r", 3, "Bo", "ok", at(0.35), "text"),
        ("r", 4, "Ann", "good undated", None, "text"),
    ]
    write_files(tmp_path, {"r_mood.txt": "stale"})
    word_scores_df = make_df(spark, "word string, score int", [("good", 3)])
    lexicons = (
        word_scores_df,
        make_table(spark, "smiley_scores", [("😂", 2)]),
        make_word_list(spark, "the"),
    )
    moods_df = write_app_mood_reports(
        make_df(spark, ROOM_MESSAGE_SCHEMA, messages), MAPPING, str(tmp_path), *lexicons
    )
    assert collect_sorted(moods_df.drop("chat_id", "scope", "topic", "share")) == [
        (None, 2, 6, 1, 0.25, 1, "good"),
        ("Ann", 2, 6, 0, None, None, None),
        ("Bo", 0, 0, 1, 0.25, None, None),
        ("Notification", 0, 0, 0, None, None, None),
    ]
    (report,) = read_files(tmp_path).values()
    assert (
        "Word score: 6\nReplies: 1\nMedian reply delay: 0.25 minutes\nGist: good ("
        in report
    )


def test_cli_commands_accept_custom_column_mapping(spark, tmp_path, capsys):
    make_df(
        spark, ROOM_MESSAGE_SCHEMA, [("r", 1, "Ann", "good", None, None)]
    ).write.parquet(f"{tmp_path}/in")
    lexicons = {
        "word-scores": "word,score\ngood,3",
        "smiley-scores": "smiley,polarity\n😂,2",
    }
    write_files(tmp_path, {**lexicons, "stop-words": "the"})
    columns_arg = "--columns=chat_id=room,message_id=id,sender=who,text=said"
    common_args = [f"{tmp_path}/in", f"{tmp_path}/out", columns_arg]
    main(["refresh", *common_args, f"--state={tmp_path}/state"])
    main(
        [
            "app-moods",
            *common_args,
            *(
                f"--{option}={tmp_path / option}"
                for option in (*lexicons, "stop-words")
            ),
        ]
    )
    assert [line[:2] for line in capsys.readouterr().out.splitlines()] == ["1 ", "1 "]
    reports = read_files(tmp_path / "out")
    assert (
        "(good,1)" in reports["r_output.txt"]
        and "Word score: 3" in reports["r_mood.txt"]
    )
