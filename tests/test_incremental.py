"""Tests that stored tables apply each batch exactly once, in any order (synthetic data)."""

from __future__ import annotations

import gzip
import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from palaver.incremental.daily_counts import DailyCounts
from palaver.incremental.edits import EditedMessageStore
from palaver.incremental.erasure import FeedStore
from palaver.incremental.ingest import ExportArchive
from palaver.incremental.reexports import ChatHistory
from palaver.operators.statistics import chat_stats
from palaver.sinks import tables as stored_tables
from palaver.sinks.tables import Table, TableSet
from palaver.sources.replay import split_by_range
from palaver.workspace import materialize
from tests.builders import (
    at,
    make_df,
    make_post,
    collect_sorted,
    make_header_line,
    make_table,
    write_files,
)

SCHEMA = "key string, n bigint"


@pytest.fixture
def tables(spark, tmp_path):
    return TableSet(
        spark, str(tmp_path), {"log": Table(SCHEMA), "totals": Table(SCHEMA, ("key",))}
    )


def test_batches_append_upsert_increment_and_delete(spark, tables):
    with tables.batch("first/1") as batch:
        written_df = batch.write(
            "log", make_df(spark, SCHEMA, [("a", 1), ("b", 2), (None, 3)])
        )
        batch.write("totals", written_df)
    with tables.batch(2) as batch:
        batch.write(
            "totals",
            make_df(spark, SCHEMA, [("a", 0), ("b", 5)]),
            delete_if=F.expr("n = 0"),
        )
    with tables.batch(3) as batch:
        batch.add(
            "totals", batch.write("log", make_df(spark, SCHEMA, [(None, -1), ("c", 4)]))
        )
    expected = [(None, 2), ("b", 5), ("c", 4)]
    assert collect_sorted(tables.read("totals")) == expected
    keys_df = make_df(spark, "key string", [(None,), ("a",)])
    assert collect_sorted(tables.read("totals", keys_df)) == [(None, 2)]

    tables.compact("totals")
    assert len(tables.unused_folders()) == 3
    tables.compact()
    assert len(tables.unused_folders()) == 5
    assert collect_sorted(tables.read("totals")) == expected
    assert tables.read("log").count() == 5
    assert tables.has_batch("first/1") and not tables.has_batch(4)


def test_interrupted_batch_is_not_committed(spark, tables):
    df = make_df(spark, SCHEMA, [("a", 1)])
    with pytest.raises(InterruptedError), tables.batch(1) as batch:
        batch.write("log", df)
        raise InterruptedError
    assert not tables.has_batch(1) and tables.read("log").isEmpty()
    with tables.batch(1) as batch:
        batch.write("log", df)
    with pytest.raises(ValueError, match="already"), tables.batch(1):
        pass
    assert collect_sorted(tables.read("log")) == [("a", 1)]
    assert len(tables.unused_folders()) == 1


def test_versions_are_compacted_at_merge_threshold(spark, tables, monkeypatch):
    monkeypatch.setattr(stored_tables, "MERGE_AT", 2)
    for n in range(6):
        df = make_df(spark, SCHEMA, [(f"k{n}", n), ("k0", -1)][: 1 + (n == 4)])
        with tables.batch(n) as batch:
            batch.write("totals", batch.write("log", df), delete_if=F.expr("n < 0"))
    reopened = TableSet(spark, tables.folder, tables.tables)
    assert len(reopened.versions("log")) == len(reopened.versions("totals")) == 2
    assert collect_sorted(reopened.read("totals")) == [
        (f"k{n}", n) for n in range(1, 6)
    ]
    assert reopened.read("log").count() == 7
    assert [reopened.has_batch(n) for n in range(7)] == [True] * 6 + [False]


def test_key_lookup_scans_small_fraction_of_large_table(spark, settings, tmp_path):
    table_set = TableSet(
        spark, str(tmp_path), {"totals": Table("key bigint, n bigint", ("key",))}
    )
    for n in range(3):
        with table_set.batch(n) as batch:
            df = spark.range(0, 10**6, 1, 2).selectExpr(
                f"hash(id, {n}) AS key", "id AS n"
            )
            batch.write("totals", df)
    keys_df = materialize(spark.range(5, 7).selectExpr("bigint(hash(id, 1)) AS key"))
    settings("spark.sql.adaptive.enabled", False)
    actual_df = table_set.read("totals", keys_df)
    assert sorted(row.n for row in actual_df.collect()) == [5, 6]
    scan = actual_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 0.1 * 3 * 10**6


def test_detects_concurrent_writer(tables):
    with pytest.raises(RuntimeError, match="another writer"), tables.batch(
        1
    ), tables.batch(2):
        pass


def test_range_splits_contain_each_row_exactly_once(spark):
    df = spark.range(300).selectExpr("id", "greatest(id, 220) AS position")
    splits = split_by_range(df, F.col("position"), 4)
    assert sorted(row.id for split_df in splits for row in split_df.collect()) == list(
        range(300)
    )


def test_reloading_folder_ingests_only_new_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    archive = ExportArchive(spark, str(tmp_path / "archive"))
    write_files(
        input_dir,
        {"a.txt": f"preamble\n{make_header_line('Ann', 'one')}", "_b.txt": "no header"},
    )
    (input_dir / "old.gz").write_bytes(gzip.compress(b""))
    archive.load(str(input_dir))
    archive.load(str(input_dir))
    # Deliberately corrupt the file so that any attempt to re-read it fails.
    mtime_ns = (input_dir / "old.gz").stat().st_mtime_ns
    (input_dir / "old.gz").write_bytes(gzip.compress(b"")[:10] + b"\xff" * 10)
    os.utime(input_dir / "old.gz", ns=(mtime_ns, mtime_ns))
    write_files(
        input_dir,
        {"7_8_2024-03-01T09~05~00/a.txt": make_header_line("Bo", "two", day="2/30/24")},
    )
    archive.load(str(input_dir))
    assert collect_sorted(
        archive.messages(), "upload_id", "chat_id", "seq", "text"
    ) == [
        (None, None, 2, "one"),
        (7, 8, 1, "two"),
    ]
    assert collect_sorted(archive.quarantine(), "reason") == [
        ("bad_date",),
        ("no_header",),
        ("preamble",),
    ]


def test_load_deduplicates_files_by_full_path_and_content(spark, tmp_path):
    archive = ExportArchive(spark, str(tmp_path / "archive"))
    for folder, text in [("a", "one"), ("b", "two"), ("a", "new"), ("a", "new")]:
        write_files(tmp_path / folder, {"chat.txt": make_header_line("Ann", text)})
        archive.load(str(tmp_path / folder))
    actual = collect_sorted(archive.messages().selectExpr("right(source, 10)", "text"))
    assert actual == [
        ("a/chat.txt", "new"),
        ("a/chat.txt", "one"),
        ("b/chat.txt", "two"),
    ]


def test_merges_overlapping_exports_regardless_of_order(spark, tmp_path):
    ok_line = make_header_line("Ann", "ok")
    early_line = make_header_line("Ann", "early")
    late_line = "3/1/24, malformed"
    older_upload = (9, 1, "chat.txt", at(0), "\n".join([early_line, ok_line, ok_line]))
    newer_upload = (5, 1, "chat.txt", at(1), "\r\n".join([ok_line, late_line]))
    history = ChatHistory(spark, str(tmp_path))
    for batch_id, uploads in [
        (1, [newer_upload]),
        (1, [newer_upload]),
        (2, [newer_upload, older_upload]),
    ]:
        history.merge(make_table(spark, "export_files", uploads), batch_id)
    assert sorted(row[4:] for row in collect_sorted(history.messages())) == [
        ("early", 1, 9, 1, 9, 1),
        ("malformed", 1, 5, 2, 5, 1),
        ("ok", 1, 9, 2, 5, 2),
        ("ok", 2, 9, 3, 9, 1),
    ]
    sender_counts_df = chat_stats(history.as_chats(), stats=["sender"]).filter(
        "sender IS NULL"
    )
    assert collect_sorted(sender_counts_df, "item", "n") == [
        ("Ann", 3),
        ("unavailable", 1),
    ]


def test_applies_changes_arriving_before_or_after_their_message(spark, tmp_path):
    store = EditedMessageStore(spark, str(tmp_path))
    first_batch = [
        (1, 1, at(9), "edit", "newest"),
        (2, 2, at(1), "delete", None),
        (3, 3, at(1), "edit", None),
    ]
    second_batch = [
        first_batch[0],
        (4, 1, at(2), "edit", "older"),
        (5, 2, at(5), "edit", "too late"),
    ]
    store.load(make_table(spark, "app_messages", [make_post(1), make_post(2)]), "a")
    for batch_id, changes in [
        ("b", first_batch),
        ("c", second_batch),
        ("c", second_batch),
    ]:
        store.merge(make_table(spark, "message_edits", changes), batch_id)
    assert collect_sorted(store.unmatched_changes(), "edit_id") == [(3,)]

    store.load(
        make_table(
            spark,
            "app_messages",
            [make_post(1), make_post(2), make_post(3), make_post(4)],
        ),
        "d",
    )
    assert store.unmatched_changes().isEmpty()
    assert collect_sorted(
        store.messages(), "message_id", "body", "n_edits", "edited_at"
    ) == [
        (1, "newest", 2, at(9)),
        (3, None, 1, at(1)),
        (4, "hi", 0, None),
    ]


def test_daily_counts_include_late_messages_and_ignore_duplicates(spark, tmp_path):
    late_post = make_post(2, body="three more words", hours_late=900)
    batches = [
        (0, [make_post(1)]),
        (1, [late_post, make_post(3, None, None, None)]),
        (1, [late_post]),
        (2, [make_post(1)]),
    ]
    for batch_id, rows in batches:
        DailyCounts(spark, str(tmp_path)).add(
            make_table(spark, "app_messages", rows), batch_id
        )
    assert collect_sorted(DailyCounts(spark, str(tmp_path)).counts()) == [
        (1, None, None, 1, 0, 0),
        (1, 1, date(2024, 3, 1), 2, 0, 4),
    ]


def read_parquet_rows(directory):
    return [
        row
        for file in directory.rglob("*.parquet")
        for row in pq.read_table(file).to_pylist()
    ]


def test_erase_purges_sender_data_from_all_files(spark, tmp_path):
    feed = [
        make_post(1, 7, body="secret"),
        make_post(2, 8, reply_to=1),
        make_post(3, None, reply_to=99),
    ]
    edits = [(1, 1, at(1), "edit", "secret"), (2, 99, at(1), "edit", "unknown")]
    rows_by_table = {
        "app_messages": feed * 2,
        "message_edits": edits,
        "mood_labels": [(1, "secret", True)],
    }
    store = FeedStore(spark, str(tmp_path))
    store.load(
        **{name: make_table(spark, name, rows) for name, rows in rows_by_table.items()}
    )
    assert store.erase([7]) == store.erase([7]) == []
    reply_refs = collect_sorted(
        store.tables.read("app_messages"), "message_id", "reply_to"
    )
    assert reply_refs == [(2, None), (3, 99)]
    stored_rows = read_parquet_rows(tmp_path)
    tombstone_ids = [tuple(row.items())[0] for row in stored_rows if len(row) == 3]
    assert sorted(tombstone_ids) == [("message_id", 1), ("sender_id", 7)]
    assert sorted(row["message_id"] for row in stored_rows if len(row) > 3) == [
        2,
        3,
        99,
    ]

    # A later run must not delete folders written by an earlier run, so it returns them instead.
    reopened = FeedStore(spark, str(tmp_path))
    assert len(reopened.erase([8])) == 3
    assert collect_sorted(reopened.tables.read("app_messages"), "message_id") == [(3,)]


def test_erased_senders_stay_erased_after_feed_replay(spark, tmp_path):
    def load_tables(store, **rows_by_table):
        return store.load(
            **{
                name: make_table(spark, name, rows)
                for name, rows in rows_by_table.items()
            }
        )

    # The reply, edit and mood label that reference message 4 arrive before the message itself.
    feed = [
        make_post(1, 7, body="secret"),
        make_post(2, 8, reply_to=1),
        make_post(3, 8, reply_to=4),
    ]
    edits = [(n, n, at(1), "edit", "kept" if n == 2 else "secret") for n in (1, 2, 4)]
    labels = [(n, "kept" if n == 3 else "secret", True) for n in (1, 3, 4)]
    store = FeedStore(spark, str(tmp_path))
    load_tables(store, app_messages=feed, message_edits=edits, mood_labels=labels)
    assert store.erase([7, 9]) == []
    feed += [make_post(4, 9, body="secret"), make_post(5, 8, reply_to=1)]
    assert load_tables(store, app_messages=feed) == []

    reopened = FeedStore(spark, str(tmp_path))
    assert (
        load_tables(
            reopened, app_messages=feed, message_edits=edits, mood_labels=labels
        )
        == []
    )
    reply_refs = collect_sorted(
        reopened.tables.read("app_messages"), "message_id", "reply_to"
    )
    assert reply_refs == [(2, None), (3, None), (5, None)]
    assert collect_sorted(reopened.tables.read("message_edits"), "new_body") == [
        ("kept",)
    ]
    assert collect_sorted(reopened.tables.read("mood_labels"), "mood") == [("kept",)]
    assert "secret" not in str(read_parquet_rows(tmp_path))
