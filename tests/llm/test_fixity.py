"""Test WARC reading, writing and fixity audits. All corruption in these tests is synthetic."""

from __future__ import annotations

import gzip
import hashlib
import random
from itertools import accumulate
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from palaver.llm import jobs
from palaver.llm.fixity import audit, find_differing_nodes, write_merkle_tree
from palaver.llm.warc import scan_records, write_warc
from tests.llm.corpus import random_text, create_test_df


def make_record(record_id, body):
    header = f"WARC/1.0\r\nWARC-Record-ID: {record_id}\r\nContent-Length: {len(body.encode())}"
    return f"{header}\r\n\r\n{body}\r\n\r\n".encode()


def packed(records):
    return [gzip.compress(record, mtime=0) for record in records]


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def build_merkle_tree(spark, archive_dir, files):
    archive_dir.mkdir()
    for name, records in files.items():
        (archive_dir / name).parent.mkdir(exist_ok=True)
        (archive_dir / name).write_bytes(b"".join(records))
    return write_merkle_tree(spark, str(archive_dir), f"{archive_dir}-tree")


RECORDS = [make_record(f"r{n}", random_text(n, 80)) for n in range(400)]
OFFSETS = [0, *accumulate(map(len, RECORDS))]


def test_pages_round_trip_through_warc_files(spark, tmp_path):
    pages = [(n, f"http://example.org/{n}", random_text(n, 300)) for n in range(30)]
    pages += [
        pages[0],
        (None, None, None),
        (31, "http://example.org/é\r\nx: y", random_text(0, 100_000)),
    ]
    pages_df = create_test_df(spark, pages, "page_id bigint, url string, html string")
    files = write_warc(pages_df, str(tmp_path), file_bytes=5000).collect()
    actual = []
    for (file,) in files:
        content = (tmp_path / file).read_bytes()
        for offset, length, _, fields in scan_records(pa.BufferReader(content)):
            body = gzip.decompress(content[offset : offset + length]).split(
                b"\r\n\r\n"
            )[1]
            assert int(fields["content-length"]) == len(body)
            actual.append((fields["warc-target-uri"], body.decode()))
    expected = [page[1:] for page in pages[:-2]]
    expected += [
        ("about:blank", ""),
        ("http://example.org/%C3%A9%0D%0Ax:%20y", pages[-1][2]),
    ]
    assert len(files) > 3 and sorted(actual) == sorted(expected)
    assert write_warc(pages_df.limit(0), str(tmp_path / "none")).collect() == []


@settings(deadline=None)
@given(st.booleans(), st.integers(0, 1500), st.integers(0, 30), st.binary(max_size=20))
def test_scan_covers_every_byte_and_recovers_after_corruption(
    compressed, offset, n_deleted, inserted
):
    records = packed(RECORDS[:8]) if compressed else RECORDS[:8]
    original = b"".join(records)
    content = original[:offset] + inserted + original[offset + n_deleted :]
    scanned = list(scan_records(pa.BufferReader(content)))
    chunks = [
        content[record.offset : record.offset + record.length] for record in scanned
    ]
    assert b"".join(chunks) == content and chunks[-1] == records[-1]
    assert [record.digest for record in scanned] == [
        hashlib.sha256(chunk).digest() for chunk in chunks
    ]


def test_audit_locates_every_type_of_corruption(spark, tmp_path):
    gzip_members = packed(RECORDS[:3])
    records = RECORDS[:3]
    unchanged = {"a/same.warc": records * 2, "empty.warc": []}
    trusted = {
        "rot.warc": RECORDS,
        "_z.warc.gz": gzip_members,
        "gap.warc": records,
        "cut.warc": records,
    }
    corrupted = {
        "rot.warc": [flip_bit(b"".join(RECORDS), OFFSETS[250] + 200)],
        "_z.warc.gz": [
            gzip_members[0],
            flip_bit(gzip_members[1], 100),
            gzip_members[2],
        ],
        "gap.warc": [records[0], records[2]],
        "cut.warc": [records[0], records[1][:-9]],
        "new.warc": records[1:2],
        "notes.txt": [b"no archive"],
    }
    expected_tree = build_merkle_tree(
        spark, tmp_path / "trusted", {**unchanged, **trusted, "lost.warc": records[:1]}
    )
    findings = audit(
        expected_tree,
        build_merkle_tree(spark, tmp_path / "other", {**unchanged, **corrupted}),
    ).collect()
    assert sorted(row[:5] for row in findings) == [
        ("_z.warc.gz", len(gzip_members[0]), "unreadable", None, "r1"),
        ("cut.warc", OFFSETS[1], "unreadable", None, "r1"),
        ("cut.warc", OFFSETS[2], "missing", None, "r2"),
        ("gap.warc", OFFSETS[1], "missing", None, "r1"),
        ("gap.warc", OFFSETS[2], "moved", OFFSETS[1], "r2"),
        ("lost.warc", 0, "missing", None, "r0"),
        ("new.warc", 0, "unexpected", None, "r1"),
        ("rot.warc", OFFSETS[250], "changed", None, "r250"),
    ]


def test_merkle_diff_traverses_only_the_corrupted_branch(spark, tmp_path):
    files = {f"{n}.warc": RECORDS[n:] for n in range(12)}
    expected_tree = build_merkle_tree(spark, tmp_path / "trusted", files)
    identical_tree = build_merkle_tree(spark, tmp_path / "copy", files)
    assert [
        level.count() for level in find_differing_nodes(expected_tree, identical_tree)
    ] == [0]
    assert audit(expected_tree, identical_tree).collect() == []
    files["3.warc"][-1] = flip_bit(RECORDS[-1], 300)
    corrupted_tree = build_merkle_tree(spark, tmp_path / "rotten", files)
    assert [
        level.count() for level in find_differing_nodes(expected_tree, corrupted_tree)
    ] == [1] * 7


def test_empty_archive_is_valid_and_missing_archive_raises(spark, tmp_path):
    empty_tree = build_merkle_tree(spark, tmp_path / "empty", {})
    assert empty_tree.collect() == [] and audit(empty_tree, empty_tree).collect() == []
    with pytest.raises(FileNotFoundError):
        write_merkle_tree(spark, str(tmp_path / "absent"), str(tmp_path / "tree"))


@pytest.mark.parametrize("records", [RECORDS, packed(RECORDS)])
def test_scan_reads_file_in_one_sequential_pass(records):
    content = flip_bit(b"".join(records), 40_000)
    mock_file = Mock(wraps=pa.BufferReader(content))
    assert list(scan_records(mock_file, 1 << 16)) == list(
        scan_records(pa.BufferReader(content))
    )
    read_calls = [call.args for call in mock_file.read_at.call_args_list]
    assert read_calls == [(1 << 16, start) for start in range(0, len(content), 1 << 16)]


def test_duplicate_pages_get_unique_record_ids(spark, tmp_path):
    pages_df = spark.range(0, 20, 1, 2).selectExpr(
        "1 AS page_id", "'u' AS url", "'h' AS html"
    )
    write_warc(pages_df, str(tmp_path))
    files = (pa.BufferReader(path.read_bytes()) for path in tmp_path.iterdir())
    assert (
        len(
            {
                record.fields["warc-record-id"]
                for file in files
                for record in scan_records(file)
            }
        )
        == 20
    )


def test_job_matches_brute_force_diff_under_random_corruption(spark, tmp_path):
    rng = random.Random(0)
    manifests = {"primary": set(), "mirror": set()}
    for file_index in range(12):
        name = f"{file_index}.warc.gz" if file_index % 2 else f"{file_index}.warc"
        original = corrupted = b"".join(packed(RECORDS) if file_index % 2 else RECORDS)
        for position in rng.sample(range(len(original) - 9000), file_index // 2):
            inserted = rng.randbytes(rng.choice([0, 1, 1, 700]))
            corrupted = (
                corrupted[:position]
                + inserted
                + corrupted[position + rng.choice([0, 1, 1, 1500]) :]
            )
        for replica, content in (("primary", original), ("mirror", corrupted)):
            (tmp_path / replica).mkdir(exist_ok=True)
            (tmp_path / replica / name).write_bytes(content)
            for offset, length, *_ in scan_records(pa.BufferReader(content)):
                digest = hashlib.sha256(content[offset : offset + length]).hexdigest()
                manifests[replica].add((name, offset, digest))
    findings_df = jobs.replica_audit(spark, str(tmp_path))
    primary_only = (
        findings_df.select("file", "offset", "expected_sha256").dropna().collect()
    )
    mirror_only = (
        findings_df.selectExpr("file", "nvl(moved_to, offset)", "actual_sha256")
        .dropna()
        .collect()
    )
    assert primary_only and sorted(primary_only) == sorted(
        manifests["primary"] - manifests["mirror"]
    )
    assert mirror_only and sorted(mirror_only) == sorted(
        manifests["mirror"] - manifests["primary"]
    )
