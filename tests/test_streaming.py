"""Test that streaming jobs match batch results despite out-of-order data, cross-batch duplicates and crashes."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from palaver.plans import inputs
from palaver.sinks.tables import TableSet
from palaver.sources.export_files import stream_export_files
from palaver.sources.replay import StreamReplay, UploadReplay
from palaver.sources.tables import read_table
from palaver.streaming.activity import LiveHourlyActivity, LiveStreaks
from palaver.streaming.conversations import LiveQuotedReplies, LiveSessions
from palaver.streaming.exports import LiveMessages, LiveUploadStats
from palaver.streaming.ingest import LiveFeed
from palaver.streaming.words import LiveFlaggedAlerts, LiveSenderTotals, LiveTopWords
from tests.builders import (
    at,
    make_post,
    collect_sorted,
    make_header_line,
    make_table,
    make_word_list,
    write_files,
)
from tests.compare import assert_matches_reference_query, run_checks_concurrently

JOBS = {
    "stream_assemble_messages": LiveMessages,
    "stream_upload_stats": LiveUploadStats,
    "stream_ingest_feed": LiveFeed,
    "stream_counts_with_edits": LiveSenderTotals,
    "stream_top_words": LiveTopWords,
    "stream_hourly_activity": LiveHourlyActivity,
    "stream_sessions": LiveSessions,
    "stream_flagged_alerts": LiveFlaggedAlerts,
    "stream_streaks": LiveStreaks,
    "stream_quoted_replies": LiveQuotedReplies,
}
# Source tables by job. Jobs not listed here read only the app_messages feed.
SOURCES = {
    LiveMessages: ["export_lines"],
    LiveUploadStats: ["export_files"],
    LiveSenderTotals: ["app_messages", "message_edits"],
}


class CrashingTables(TableSet):
    """A TableSet that fails once just before committing batch 0 and once just after committing batch 1."""

    def __init__(self, tables: TableSet):
        super().__init__(tables.spark, tables.folder, tables.tables)
        self.crashes = {(0, "before"), (1, "after")}

    @contextmanager
    def batch(self, batch_id):
        with super().batch(batch_id) as batch:
            yield batch
            self.crash_at(batch_id, "before")
        self.crash_at(batch_id, "after")

    def crash_at(self, *crash_point) -> None:
        if crash_point in self.crashes:
            self.crashes.remove(crash_point)
            raise InterruptedError("planned crash")


def make_shuffled_replay(spark, data_dir: str, table_name: str) -> StreamReplay:
    """Split a table's shuffled rows round-robin into three batches so that duplicates span batches."""
    rows = [tuple(row) for row in read_table(spark, data_dir, table_name).collect()]
    replay_cls = UploadReplay if table_name == "export_files" else StreamReplay
    return replay_cls(
        [make_table(spark, table_name, rows[start::3]) for start in range(3)]
    )


@pytest.fixture(scope="module")
def crash_runs(request, spark, awkward_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")

    def check_crash_recovery(name: str) -> None:
        job_cls = JOBS[name]
        replays = [
            make_shuffled_replay(spark, awkward_dir, table)
            for table in SOURCES.get(job_cls, ["app_messages"])
        ]
        needs_lexicon = job_cls in (LiveFlaggedAlerts, LiveUploadStats)
        extra_args = [inputs.lexicon(spark, awkward_dir)] if needs_lexicon else []
        job = job_cls(spark, str(base_dir / name), *extra_args)
        job.tables = CrashingTables(job.tables)
        streams = [replay.stream() for replay in replays]
        for batch_index in range(3):
            for replay in replays:
                replay.deliver(batch_index)
            if job.tables.crashes:
                with pytest.raises(StreamingQueryException, match="planned crash"):
                    job.catch_up(*streams)
        resumed_job = job_cls(spark, str(base_dir / name), *extra_args)
        resumed_job.catch_up(*streams)
        result_df = resumed_job.result().drop("app", "received_at", "reply_to")
        assert_matches_reference_query(result_df, name, awkward_dir)

    yield from run_checks_concurrently(request, check_crash_recovery)


def iter_batch_results(job, replay: StreamReplay, *columns: str):
    for batch_index in range(len(replay.batches)):
        replay.deliver(batch_index)
        job.catch_up(replay.stream())
        yield collect_sorted(job.result(), *columns)


def test_late_lines_extend_messages_and_late_headers_split_them(spark, tmp_path):
    # A synthetic chat whose lines span multiple blocks.
    batches = [
        [
            (1, 10, make_header_line("Ann", "<Media omitted>")),
            (1, 5, "early"),
            (1, 90_000, make_header_line("Cy", "far")),
        ],
        [(1, 20_000, "caption")],
        [
            (1, 10_000, make_header_line("Bo", "mine")),
            (1, 1, make_header_line("Bo", "first")),
        ],
    ]
    job = LiveMessages(spark, str(tmp_path))
    replay = StreamReplay([make_table(spark, "export_lines", rows) for rows in batches])
    unaffected_row = (90_000, "far", False)
    media_row = (10, "<Media omitted>", True)
    assert list(iter_batch_results(job, replay, "seq", "text", "is_media")) == [
        [media_row, unaffected_row],
        [(10, "<Media omitted>\ncaption", False), unaffected_row],
        [
            (1, "first\nearly", False),
            media_row,
            (10_000, "mine\ncaption", False),
            unaffected_row,
        ],
    ]
    all_versions_df = spark.read.parquet(str(tmp_path / "messages" / "*"))
    assert all_versions_df.filter(F.col("seq") == unaffected_row[0]).count() == 1


def test_late_post_merges_two_sessions(spark, tmp_path):
    batches = [
        [make_post(1, minute=0), make_post(2, minute=60), make_post(3, minute=91)],
        [make_post(4, minute=30)],
    ]
    job = LiveSessions(spark, str(tmp_path))
    job.state_partitions = 2
    replay = StreamReplay([make_table(spark, "app_messages", rows) for rows in batches])
    assert list(iter_batch_results(job, replay, "started_at", "n_posts")) == [
        [(at(0), 1), (at(60), 1), (at(91), 1)],
        [(at(0), 3), (at(91), 1)],
    ]
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 2


def test_only_newer_upload_with_header_overwrites_chat_stats(spark, tmp_path):
    # Synthetic uploads of a single chat.
    batches = [
        [(1, 1, "chat.txt", at(1), make_header_line("Ann", "hi"))],
        [(2, 1, "chat.txt", at(2), make_header_line("Bo", "hi"))],
        [
            (3, 1, "chat.txt", at(0), make_header_line("Cy", "hi")),
            (4, 1, "chat.txt", at(9), "no header"),
        ],
    ]
    job = LiveUploadStats(spark, str(tmp_path))
    replay = UploadReplay([make_table(spark, "export_files", rows) for rows in batches])
    assert [
        set(rows) for rows in iter_batch_results(job, replay, "upload_id", "sender")
    ] == [
        {(1, None), (1, "Ann")},
        {(2, None), (2, "Bo")},
        {(2, None), (2, "Bo")},
    ]


def test_every_file_in_watched_directory_is_ingested_or_rejected(spark, tmp_path):
    # Synthetic exports.
    file_names = ["É [1]*%20+#.txt", "_chat.txt", "plain.gz", "9:05.txt"]
    paths = (f"{n}_{n}_2024-03-01T09~05~00/{name}" for n, name in enumerate(file_names))
    files = dict.fromkeys(paths, make_header_line("Ann", "hi"))
    files |= {
        "inbox/chat.txt": make_header_line("Bo", "hi"),
        "9_9_2024-03-01T09~05~00/note": "no chat",
    }
    write_files(tmp_path / "my [uploads]", files)
    job = LiveUploadStats(spark, str(tmp_path / "job"))
    for _ in range(2):
        job.catch_up(stream_export_files(spark, str(tmp_path / "my [uploads]")))
    assert collect_sorted(job.result().select("chat_id").distinct()) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted(job.rejects()) == [
        ("9_9_2024-03-01T09~05~00/note", "no_header"),
        ("inbox/chat.txt", "not_in_an_upload_folder"),
    ]


MINUTES_PER_DAY = 24 * 60
STREAK = (2, date(2024, 3, 1), date(2024, 3, 9), 1, 3)
# Edge cases for each job, as (synthetic feed, columns to compare, expected rows).
WORKED_EXAMPLES = {
    "stream_ingest_feed": (
        [
            make_post(1, hours_late=24),
            make_post(2, hours_late=24.01),
            make_post(3, None, None, msg_type="poll"),
        ]
        + [
            make_post(4, None, msg_type=None),
            make_post(5, None),
            make_post(6, None, msg_type="system"),
        ],
        ["message_id", "status", "quarantined"],
        [(1, "ok", False), (2, "late", False), (3, "no_time", True)]
        + [(4, "bad_type", True), (5, "no_sender", True), (6, "ok", False)],
    ),
    "stream_counts_with_edits": (
        [
            make_post(1, body="a b c"),
            make_post(2),
            make_post(3, body="a  b"),
            make_post(4, None, body=None),
        ],
        [],
        [(1, None, 1, 0, 0), (1, 1, 2, 1, 3)],
    ),
    "stream_top_words": (
        [
            make_post(1, body="f e d c b a"),
            make_post(2, None, None, "f"),
            make_post(3, msg_type="media"),
        ],
        ["rank", "word", "n"],
        [(1, "f", 2), (2, "a", 1), (3, "b", 1), (4, "c", 1), (5, "d", 1)],
    ),
    "stream_hourly_activity": (
        [
            make_post(1, hours_late=24),
            make_post(2, 1, 59.99, msg_type="media"),
            make_post(3, None),
        ]
        + [make_post(4, 2, 60, hours_late=25), make_post(5, 3, None)],
        [],
        [(1, at(0), 3, 1, 1, 0), (1, at(60), 0, 0, 0, 1)],
    ),
    "stream_flagged_alerts": (
        [make_post(1, 1, 0, "darn darn"), make_post(2, 1, 44, "darn Darn")]
        + [make_post(3, 2, 0, "darn darn"), make_post(4, 2, 60, "darn")],
        [],
        [(1, 1, at(-15), 3, 2), (1, 1, at(0), 3, 2)],
    ),
    "stream_streaks": (
        [make_post(day, 1, day * MINUTES_PER_DAY) for day in (8, 0, 1, 4, 5)]
        + [make_post(9, 2, msg_type="system")],
        [],
        [(1, "combined", None, *STREAK), (1, "individual", 1, *STREAK)],
    ),
    "stream_quoted_replies": (
        [
            make_post(1),
            make_post(2, 2, 0, reply_to=1),
            make_post(3, 2, MINUTES_PER_DAY, reply_to=1),
            make_post(4, 1, 1, reply_to=1),
        ]
        + [
            make_post(5, 2, MINUTES_PER_DAY + 1, reply_to=1),
            make_post(6, 2, -1, reply_to=1),
        ]
        + [make_post(7, 2, 1, reply_to=1, chat_id=2)],
        [],
        [(2, 1, 2, 1, 1, 0.0), (3, 1, 2, 1, 1, 86_400.0)],
    ),
}


@pytest.fixture(scope="module")
def worked_runs(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("worked")

    def check_worked_example(name: str) -> None:
        job_cls, (feed, columns, expected) = JOBS[name], WORKED_EXAMPLES[name]
        replays = [StreamReplay([make_table(spark, "app_messages", feed * 2)])]
        if job_cls is LiveSenderTotals:
            edits = [
                (2, 1, at(1), "edit", "last"),
                (1, 1, at(1), "edit", "tied in time"),
            ]
            edits += [(3, 2, at(1), "delete", None), (4, 2, at(2), "edit", "too late")]
            replays.append(StreamReplay([make_table(spark, "message_edits", edits)]))
        extra_args = (
            [make_word_list(spark, "darn")] if job_cls is LiveFlaggedAlerts else []
        )
        job = job_cls(spark, str(base_dir / name), *extra_args)
        job.state_partitions = 1
        assert collect_sorted(job.backfill(*replays), *columns) == expected

    yield from run_checks_concurrently(request, check_worked_example)


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_job_output_matches_worked_example(request, worked_runs, name):
    worked_runs[request.node.name].result()
