"""Tests for reading and writing export files and reports. All chat data is synthetic."""

from __future__ import annotations

import bz2
import gzip
import os
import random
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from palaver.files import (
    stat_files,
    list_files,
    listing_passes,
    read_text_files,
    write_text_files,
)
from palaver.operators.assembly import MESSAGE_COLUMNS, assemble_messages
from palaver.sinks.exports import write_exports
from palaver.sources.export_files import read_export_lines
from palaver.sources.lexicon import read_lexicon
from palaver.sources.uploads import unpack_uploads
from tests.builders import (
    TRIP_EXPORT,
    at,
    read_files,
    make_df,
    messages,
    collect_sorted,
    make_table,
    write_files,
)


def test_splits_lines_only_on_lf_cr_and_crlf(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "a/chat.txt": "\ufeffone\r\n\rtwo \u0085 \n\nlast",
            "a/b/chat.txt": "\ufeff\ufeffkept\n",
            "empty.txt": "",
            "only mark.txt": "\ufeff",
        },
    )
    assert collect_sorted(read_export_lines(spark, str(tmp_path))) == [
        ("a/b/chat.txt", 1, "\ufeffkept"),
        ("a/chat.txt", 1, "one"),
        ("a/chat.txt", 2, ""),
        ("a/chat.txt", 3, "two \u0085 "),
        ("a/chat.txt", 4, ""),
        ("a/chat.txt", 5, "last"),
    ]


def test_reads_files_with_hidden_or_special_names(spark, tmp_path):
    names = [
        "_chat.txt",
        ".hidden",
        "_in/x.txt",
        "_a=b",
        "x._COPYING_",
        "9:05.txt",
        "É [1]*%20+#",
    ]
    input_dir = tmp_path / "my [exports]"
    write_files(input_dir, {name: f"{name}\nend" for name in names})
    (input_dir / "_packed.gz").write_bytes(gzip.compress(b"_packed.gz\nend"))
    names.append("_packed.gz")
    expected = [row for name in names for row in [(name, 1, name), (name, 2, "end")]]
    assert collect_sorted(read_export_lines(spark, str(input_dir))) == sorted(expected)


@pytest.mark.parametrize("name", ["chat [1].txt", "_chat.txt"])
def test_reads_single_file(spark, tmp_path, name):
    write_files(tmp_path, {name: "line", "other.txt": "other"})
    assert collect_sorted(read_export_lines(spark, str(tmp_path / name))) == [
        (name, 1, "line")
    ]


def test_missing_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_export_lines(spark, str(tmp_path / "missing"))


def test_line_numbers_do_not_depend_on_splits(spark, tmp_path):
    rng = random.Random(0)
    text = (
        "".join(rng.choices(["\r\n", "\r", "\n", "é", "a line of some length"], k=3000))
        + "end"
    )
    write_files(tmp_path, {"chat.txt": "\ufeff" + text, "plain.gz": text})
    (tmp_path / "packed").write_bytes(bz2.compress(text.encode()))
    lines = list(enumerate(re.split("\r\n|\r|\n", text), 1))
    expected = [
        (file, *line) for file in ("chat.txt", "packed", "plain.gz") for line in lines
    ]
    assert (
        collect_sorted(read_export_lines(spark, str(tmp_path), split_bytes=37))
        == expected
    )


@pytest.mark.parametrize("split_bytes", [(1 << 20) - (1 << 16) + 3, 1 << 30])
def test_handles_crlf_across_read_boundary(spark, tmp_path, split_bytes):
    write_files(tmp_path, {"chat.txt": "x" * ((1 << 20) + 2) + "\r\ny"})
    lines_df = read_export_lines(spark, str(tmp_path), split_bytes)
    assert collect_sorted(lines_df.selectExpr("line_no", "length(line)")) == [
        (1, (1 << 20) + 2),
        (2, 1),
    ]


def test_unpack_uploads_sanitizes_only_invalid_file_names(spark, tmp_path):
    names = ["é" * 127 + "x", "_chat.txt", "no suffix", "é" * 128, "a/b", ".."]
    uploads = [(n, 1, name, at(0), name) for n, name in enumerate(names)]
    unpack_uploads(make_table(spark, "export_files", uploads), str(tmp_path))
    stored_names = {
        text: path.split("/")[2] for path, text in read_files(tmp_path).items()
    }
    assert re.fullmatch("é{117}.~[0-9a-f]{16}", stored_names.pop("é" * 128))
    assert stored_names == {
        **{name: name for name in names[:3]},
        "a/b": "a-b",
        "..": "-..",
    }


def test_replaces_invalid_utf8_bytes(spark, tmp_path):
    (tmp_path / "cut.txt").write_bytes("ok 😂".encode()[:-1])
    assert collect_sorted(read_export_lines(spark, str(tmp_path)), "line") == [
        ("ok \ufffd",)
    ]


def test_read_lexicon_trims_entries(spark, tmp_path):
    write_files(tmp_path, {"words.txt": "    darn \r\n\theck \n    darn \n \nDarn"})
    actual = collect_sorted(read_lexicon(spark, str(tmp_path / "words.txt")))
    assert actual == [("Darn", 1), ("darn", 2), ("heck", 1)]
    with pytest.raises(ValueError, match="hidden"):
        read_lexicon(spark, str(tmp_path / "_words.txt"))


def test_writes_chunks_in_order_and_overwrites_only_target_files(spark, tmp_path):
    write_files(tmp_path, {"0/out.txt": "old", "bystander.txt": "stays"})
    chunks_df = spark.range(0, 25_000, 1, 5).selectExpr(
        "concat(id % 2, '/out.txt') AS file",
        "concat(id, '\\r\\n') AS text",
        "-id AS place",
    )
    assert write_text_files(chunks_df, str(tmp_path), ["place"]) == 2
    expected = {
        f"{n}/out.txt": "".join(f"{i}\r\n" for i in reversed(range(n, 25_000, 2)))
        for n in (0, 1)
    }
    assert read_files(tmp_path) == {**expected, "bystander.txt": "stays"}
    read_back_df = read_text_files(chunks_df.select("file").distinct(), str(tmp_path))
    assert dict(collect_sorted(read_back_df)) == expected


def test_failed_write_preserves_existing_file(spark, tmp_path):
    write_files(tmp_path, {"out.txt": "old"})
    chunks_df = make_df(spark, "text string, place int", [("half", 1), (None, 2)])
    with pytest.raises(PythonException):
        write_text_files(
            chunks_df.withColumn("file", F.lit("out.txt")), str(tmp_path), ["place"]
        )
    assert read_files(tmp_path) == {"out.txt": "old"}


def test_ignores_partial_files_from_lost_executors(spark, tmp_path):
    write_files(tmp_path, {".0123.palaver-unfinished": "half", "whole.txt": "whole"})
    assert collect_sorted(read_export_lines(spark, str(tmp_path))) == [
        ("whole.txt", 1, "whole")
    ]


def test_write_rejects_path_traversal(spark, tmp_path):
    chunks_df = make_df(spark, "file string, text string", [("../outside.txt", "x")])
    with pytest.raises(PythonException, match="not a plain path"):
        write_text_files(chunks_df, str(tmp_path / "inside"))
    assert read_files(tmp_path) == {}


def test_messages_round_trip_through_export_and_parse(spark, tmp_path):
    lines = [*TRIP_EXPORT.splitlines()[1:], "3/13/16, works for me"]
    original_df = messages(spark, lines)
    for _ in range(2):
        write_exports(original_df, str(tmp_path))
    assert read_files(tmp_path) == {"1.txt": "\n".join(lines) + "\n"}
    reparsed_df = assemble_messages(read_export_lines(spark, str(tmp_path)), key="file")
    assert collect_sorted(reparsed_df, *MESSAGE_COLUMNS) == collect_sorted(
        original_df, *MESSAGE_COLUMNS
    )


def test_skewed_directory_listing_is_distributed_across_tasks(spark, tmp_path):
    names = [f"most/{n % 40}/{n}.txt" for n in range(400)] + [
        f"most/{n}.txt" for n in range(200)
    ]
    names += ["top.txt", "few/a/b/deep.txt"]
    write_files(tmp_path, {name: name for name in names})
    files_per_task = []
    for entries_df in listing_passes(spark, str(tmp_path), task_entries=20):
        files_per_task += collect_sorted(
            entries_df.filter("is_file").groupBy(F.input_file_name()).count(), "count"
        )
    assert sum(n for (n,) in files_per_task) == len(names) > 4 * max(files_per_task)[0]
    for task_entries in (20, 10_000):
        files_df = list_files(spark, str(tmp_path), task_entries=task_entries)
        assert collect_sorted(files_df, "file", "size") == sorted(
            (name, len(name)) for name in names
        )


def test_list_and_stat_return_only_regular_files(spark, tmp_path):
    write_files(tmp_path, {"a/b.txt": "b"})
    (tmp_path / "empty").mkdir()
    (tmp_path / "broken").symlink_to(tmp_path / "nowhere")
    os.mkfifo(tmp_path / "pipe")
    assert collect_sorted(list_files(spark, str(tmp_path), task_entries=0), "file") == [
        ("a/b.txt",)
    ]
    assert list_files(spark, str(tmp_path / "nowhere")).isEmpty()
    paths_df = make_df(
        spark, "file string", list(zip(["a/b.txt", "a", "a/c.txt", "pipe", "x/y"]))
    )
    assert collect_sorted(stat_files(paths_df, str(tmp_path)), "file", "size") == [
        ("a/b.txt", 1)
    ]


def test_precounts_lines_only_for_multi_split_files(spark, tmp_path):
    write_files(tmp_path, {"small.txt": "a\nb", "large.txt": "line\n" * 10})
    expected = [("large.txt", n + 1, "line") for n in range(10)]
    expected += [("small.txt", 1, "a"), ("small.txt", 2, "b")]
    for split_bytes in (49, 50):
        lines_df = read_export_lines(spark, str(tmp_path), split_bytes)
        assert ("Window" in lines_df._jdf.queryExecution().toString()) == (
            split_bytes < 50
        )
        assert collect_sorted(lines_df) == expected
