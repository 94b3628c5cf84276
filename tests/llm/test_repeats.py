"""The run-length index and the removal of repeats, against plain searches."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Observation
from pyspark.sql import functions as F

from palaver.llm import jobs, tasks
from palaver.llm.arrays import flatten_bytes
from palaver.llm.repeats import remove_repeats, clean_repeated_passages
from palaver.llm.run_index import RunIndex, build_suffix_array
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, mutate_text, random_text

BYTE_STRINGS_STRATEGY = st.lists(
    st.lists(st.sampled_from(b"aab\x00\xff"), max_size=40).map(bytes), min_size=1
)


def build_run_index(strings, cap):
    return RunIndex(*flatten_bytes(pa.array(strings, pa.binary())), cap)


def brute_force_repeats(rows, size=50):
    """Per row with an id: the id, its bytes, its spans and what it keeps."""
    texts = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    first_holder, results = {}, []
    for doc_id, text in texts:
        covered = bytearray(len(text))
        for start in range(len(text) - size + 1):
            if first_holder.setdefault(text[start : start + size], doc_id) < doc_id:
                covered[start : start + size] = b"\1" * size
        runs = [run.span() for run in re.finditer(b"\1+", covered)]
        spans = [
            (start, end, first_holder[text[start : start + size]])
            for start, end in runs
        ]
        kept = b"".join(
            text[slice(*run.span())] for run in re.finditer(b"\0+", covered)
        )
        results.append((doc_id, len(text), spans, kept))
    return sorted(results)


def collect_repeats(result):
    rows = result.collect()
    return sorted(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([1, 1, 1, 2, 257]), max_size=200))
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda n: text[n:]
    )


@settings(deadline=None)
@given(BYTE_STRINGS_STRATEGY, BYTE_STRINGS_STRATEGY, st.integers(1, 12))
def test_matching_statistics_are_the_longest_matches_and_say_where(
    strings, queries, cap
):
    queries = [*queries, b"az" + strings[0] * 30]
    index = build_run_index(strings, cap)
    lengths, places = index.matching_statistics(
        *flatten_bytes(pa.array(queries, pa.binary()))
    )
    rests = [
        query[start : start + cap] for query in queries for start in range(len(query))
    ]
    for rest, length, holder in zip(
        rests, lengths, index.string_at(places), strict=True
    ):
        assert rest[:length] in strings[holder]
        assert length == len(rest) or not any(
            rest[: length + 1] in text for text in strings
        )


def test_copies_add_next_to_no_runs():
    text = random_text(0, 300).encode()
    assert (
        build_run_index([text] * 200, 50).n_runs
        <= build_run_index([text], 50).n_runs + 2
    )


@pytest.mark.parametrize(("size", "as_rows"), [(8, False), (50, False), (50, True)])
def test_edited_copies_and_odd_rows_match_brute_force(
    spark, settings, monkeypatch, size, as_rows
):
    if as_rows:
        monkeypatch.setattr("palaver.llm.anchors.MAX_BUCKETS", 0)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 61)
    draw = random.Random(size)
    base = random_text("base", 150)
    footer = random_text("footer", 12)
    texts = [base]
    for n in range(80):
        texts.append(mutate_text(draw.choice(texts), n, 0.04))
    texts += (
        [base] * 100
        + [f"{random_text(n, n)} {footer}" for n in range(40)]
        + EDGE_CASE_TEXTS
    )
    texts += ["".join(draw.choices("ab", [9, 1], k=300)) for _ in range(20)]
    texts += [
        "z" * 49,
        "z" * 49,
        "z" * 50,
        "z" * 51,
        "z" * 3000,
        random_text("own", 30) * 3,
    ]
    rows = list(zip(draw.sample(range(-(2**62), 2**62, 2**50), len(texts)), texts))
    rows += [rows[3], (rows[4][0], texts[9]), (None, base)]
    found = remove_repeats(documents(spark, rows), size, shard_bytes=3000)
    assert collect_repeats(found) == brute_force_repeats(rows, size)


def test_a_large_corpus_is_shuffled_a_share_at_a_time(spark, monkeypatch):
    shuffled = {"settle": [], "route": [], "match": []}

    def measured(rows, keys, work, *args, **kwargs):
        shuffled[work.__name__].append(seen := Observation())
        size = F.sum(F.length("data" if "data" in rows.columns else "content")).alias(
            "size"
        )
        return tasks.map_groups(rows.observe(seen, size), keys, work, *args, **kwargs)

    monkeypatch.setattr("palaver.llm.anchors.map_groups", measured)
    monkeypatch.setattr("palaver.llm.repeats.map_groups", measured)
    monkeypatch.setattr("palaver.llm.anchors._BLOCK_BYTES", 2000)
    monkeypatch.setattr(tasks, "WAVE_BYTES", 10_000, raising=False)
    rows = [(n, random_text(n % 40, 200)) for n in range(80)]
    assert collect_repeats(
        remove_repeats(documents(spark, rows), shard_bytes=3000)
    ) == brute_force_repeats(rows)
    for waves in shuffled.values():
        sizes = [seen.get["size"] for seen in waves]
        assert max(sizes) < sum(sizes) / 2


def test_long_documents_are_matched_across_their_pieces_and_indexes(spark):
    long = random_text("long", 400_000, "abcdefgh")
    middle = len(long) // 2
    rows = [
        (1, long),
        (2, f"{long[:middle]}#{long[middle:]}"),
        (3, "x" + long[262_120:262_170]),
    ]
    assert collect_repeats(
        remove_repeats(documents(spark, rows), shard_bytes=1 << 30)
    ) == [
        (1, len(long), [], long.encode()),
        (2, len(long) + 1, [(0, middle, 1), (middle + 1, len(long) + 1, 1)], b"#"),
        (3, 51, [(1, 51, 1)], b"x"),
    ]


def test_a_match_does_not_run_from_one_document_into_the_next(spark):
    left = random_text(1, 20)
    right = random_text(2, 20)
    rows = [(1, left), (2, right), (3, left[-40:] + right[:40])]
    assert [
        spans
        for _, _, spans, _ in collect_repeats(remove_repeats(documents(spark, rows)))
    ] == [[]] * 3


def test_texts_lose_whole_characters_and_other_columns_stay(spark):
    shared = random_text(1, 20)
    # The two accented letters begin with the same byte.
    rows = [
        (1, shared + "é"),
        (2, f"A{shared}èB"),
        (3, f" {shared}"),
        (4, None),
        (None, shared),
    ]
    docs = documents(spark, rows)
    kept = clean_repeated_passages(docs)
    assert kept.columns == docs.columns
    expected = {(1, shared + "é"), (2, "AB"), (4, None), (None, shared)}
    assert set(kept.collect()) == set(documents(spark, expected).collect())


def test_no_documents_give_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_the_job_matches_brute_force(spark, medium_dir):
    rows = (
        jobs.read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(jobs.repeated_passages(spark, medium_dir).collect()) == [
        (doc_id, size, size - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
        for doc_id, size, spans, kept in brute_force_repeats(rows)
    ]
