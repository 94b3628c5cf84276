"""Tests for encoder parity with the reference tokenizer, and for grammar and shard round trips."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from palaver.llm import jobs, tokens
from palaver.llm.grammar import compress
from palaver.llm.token_shards import read_token_shards, write_token_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    reference_token_ids,
    tokenizer_path,
)

EDGE_CASE_FRAGMENTS = [
    *"ab 1é.,'\n\t\r\x00\x1c\x85 ́²日😂𝒜",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def encode_texts(texts, tokenizer_name=tokens.DEFAULT_TOKENIZER):
    encoder = tokens.encoder_for(
        Path(tokenizer_path(tokenizer_name)).read_text(encoding="utf-8")
    )
    ids, offsets = encoder.encode(pa.array(texts))
    assert encoder.count(pa.array(texts)).tolist() == np.diff(offsets).tolist()
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def expected_stored_documents(rows, end_id):
    expected, start = [], 0
    for doc_id, text in sorted((n, text or "") for n, text in rows if n is not None):
        ids = np.array([*reference_token_ids(text), end_id], "<u4")
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    return expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
    )
)
def test_splitting_texts_preserves_token_ids(texts):
    assert encode_texts(texts) == [reference_token_ids(text) for text in texts]


def test_does_not_split_between_combining_mark_and_following_punctuation():
    def find_split_points(text):
        return np.flatnonzero(
            tokens._find_safe_split_points(np.frombuffer(text.encode(), np.uint8))
        ).tolist()

    assert (find_split_points("e."), find_split_points("e\u0301.")) == ([1], [])
    texts = ["cafe\u0301... किताब, 𝐬𝐚𝐥𝐞!", " की."]
    assert encode_texts(texts) == [reference_token_ids(text) for text in texts]


def test_encoder_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 100)
    for n in (63, 64, 65, 128):
        assert encode_texts([" " + random_text(n, n)]) == [
            reference_token_ids(" " + random_text(n, n))
        ]


def test_other_tokenizers_encode_unsplit_texts():
    texts = ["Hello,  World", "", random_text(0, 50)]
    tokenizer_name = "word_bpe_49k.json"
    assert encode_texts(texts, tokenizer_name) == [
        reference_token_ids(text, tokenizer_name) for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=6), st.integers(1, 300)),
        max_size=8,
    ),
    st.sampled_from([4, 50_257, 200_000]),
    st.data(),
)
def test_any_grammar_range_decodes_to_original_ids(phrases, vocab_size, data):
    ids = [
        vocab_size - 1 - symbol
        for phrase, n_repeats in phrases
        for symbol in phrase * n_repeats
    ]
    ids += np.random.default_rng(0).integers(vocab_size, size=len(ids) // 2).tolist()
    grammar = compress(np.array(ids, np.uint32), vocab_size)
    start, end = sorted(data.draw(st.tuples(*[st.integers(0, len(ids))] * 2)))
    assert grammar.extract(0, len(ids)).tolist() == ids
    assert grammar.extract(start, end).tolist() == ids[start:end]


def test_nested_rules_compress_long_repeats():
    grammar = compress(
        np.tile(np.random.default_rng(0).integers(5000, size=500), 400), 5000
    )
    assert len(grammar.sequence) + 2 * len(grammar.rules) < 1200
    assert grammar.lengths.max() >= 500


def test_shards_round_trip_with_full_and_filtered_reads(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n % 50, 40) for n in range(200)),
        random_text("long", 20_000),
    ]
    rows = [((n * 7919) % 1009 - 500, text) for n, text in enumerate(texts)]
    rows += [rows[20], (rows[21][0], "another text"), (None, "no id")]
    shard_dir = str(tmp_path / "shards")
    expected = expected_stored_documents(rows, 50_256)
    write_token_shards(
        documents(spark, rows), shard_dir, 50_256, shard_bytes=3000, file_bytes=6000
    )
    files = sorted(Path(shard_dir).glob("*.repair"))
    assert 8 < len(files) < spark.read.parquet(f"{shard_dir}/manifest").count()
    assert sorted(read_token_shards(spark, shard_dir).collect()) == expected
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, rows), shard_dir, 0)

    # Corrupt the first file to verify that reading documents from other files does not open it.
    files[0].write_bytes(b"spoilt")
    requested_ids = {expected[n][0] for n in (100, 101, 103, -1)}
    actual = read_token_shards(spark, shard_dir, {*requested_ids, 10**9}).collect()
    assert sorted(actual) == [row for row in expected if row[0] in requested_ids]


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_shards(documents(spark, []), str(tmp_path), 0)
    assert read_token_shards(spark, str(tmp_path)).collect() == []


def test_job_matches_reference_tokenizer(spark, small_dir):
    rows = (
        jobs.read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in expected_stored_documents(rows, 0)
    ]
    assert sorted(jobs.token_shard_digests(spark, small_dir).collect()) == expected
