"""Test transducer lookups, and BPE encoding and decoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import random
from os.path import commonprefix
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from palaver.llm import jobs
from palaver.llm.bpe import build_lexicon, decode_ids, encode_texts
from palaver.llm.byte_bpe import ByteBpe
from palaver.llm.transducer import Transducer, compile_transducer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    create_test_df,
    reference_token_ids,
    tokenizer_path,
)

EDGE_CASE_FRAGMENTS = [
    *"'' \n\t\r\x1c\x85\xa0\u2028\u3000\u200b\u0301²٣1!_aSé😂日",
    "  ",
    "<|",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS += ["s", "t", "re", "ve", "m", "ll", "d", "l", "r"]
TEXT_STRATEGY = st.one_of(
    st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
)
WORD_STRATEGY = st.lists(st.sampled_from(b"\x00a\xff"), max_size=5).map(bytes)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(Path(tokenizer_path()).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def encoded(bpe, texts):
    words, text_offsets = bpe.split(pa.array(texts, pa.string()))
    ids, word_offsets = bpe.merge(words)
    return [
        ids[start:end].tolist()
        for start, end in zip(
            word_offsets[text_offsets], word_offsets[text_offsets][1:]
        )
    ]


def minimal_state_count(entries):
    """Count the states of the minimal transducer for the entries.

    Prefixes share a state if their suffixes have the same outputs once the common IDs are emitted.
    """
    states = set()
    for prefix in {b"", *(word[:n] for word in entries for n in range(len(word) + 1))}:
        suffixes = {
            word[len(prefix) :]: ids
            for word, ids in entries.items()
            if word.startswith(prefix)
        }
        n_emitted = len(commonprefix(list(suffixes.values()))) if prefix else 0
        states.add(
            frozenset(
                (suffix, tuple(ids[n_emitted:])) for suffix, ids in suffixes.items()
            )
        )
    return len(states)


@settings(deadline=None)
@given(
    st.dictionaries(WORD_STRATEGY, st.lists(st.integers(0, 2), max_size=3)),
    st.lists(WORD_STRATEGY),
)
def test_transducer_is_minimal_and_accepts_only_its_entries(
    tmp_path_factory, entries, extra_words
):
    path = tmp_path_factory.mktemp("lexicon") / "words.arrow"
    path.write_bytes(compile_transducer(entries))
    transducer = Transducer(str(path))
    words = [*extra_words, *entries]
    is_known, ids, offsets = transducer.look_up(pa.array(words, pa.binary()))
    assert is_known.tolist() == [word in entries for word in words]
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [entries.get(word, []) for word in words]
    assert transducer.n_states == minimal_state_count(entries)


@settings(deadline=None, max_examples=500)
@given(st.lists(TEXT_STRATEGY, max_size=6))
def test_split_and_merge_match_reference_tokenizer(bpe, texts):
    assert encoded(bpe, texts) == [reference_token_ids(text) for text in texts]


def test_long_words_and_all_unicode_planes_match_reference_tokenizer(bpe):
    rng = random.Random(0)
    texts = [
        "a" * 5001,
        " " * 999 + "x",
        "=" * 1000,
        "".join(rng.choices("aeinrst", k=20_000)),
    ]
    texts += ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=20_000)), "ab" * 64, "ab" * 65]
    code_points = [
        code for code in range(0, 0x110000, 37) if not 0xD800 <= code < 0xE000
    ]
    texts.append(
        "".join(
            chr(code) + rng.choice(["", "a", "1", " ", "'s"]) for code in code_points
        )
    )
    assert encoded(bpe, texts) == [reference_token_ids(text) for text in texts]


@settings(deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(90, 260), st.integers(50_200, 50_300)))))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(bpe, library, id_lists):
    decoded = bpe.spell(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [
        library.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


@pytest.mark.parametrize("max_words", [0, 3, 1000])
def test_edge_case_rows_round_trip_for_any_lexicon_size(spark, tmp_path, max_words):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "it's<|endoftext|> over"),
        (20, random_text(0, 50_000)),
    ]
    rows += [(21, " common" * 500 + " unheardofword")] * 2
    docs_df = documents(spark, rows)
    lexicon = build_lexicon(docs_df, str(tmp_path / "my lexicons"), max_words=max_words)
    encoded_df = encode_texts(docs_df, lexicon)
    actual = encoded_df.collect()
    assert [row[:2] for row in actual] == [
        (doc_id, reference_token_ids(text)) for doc_id, text in rows
    ]
    assert actual[-1][2:] == (501, {0: 501, 3: 1, 1000: 1}[max_words])
    assert decode_ids(encoded_df).collect() == [
        (doc_id, text or "") for doc_id, text in rows
    ]


def test_empty_input_invalid_ids_and_unsupported_tokenizer(spark, tmp_path):
    empty_df = documents(spark, [])
    assert (
        decode_ids(
            encode_texts(empty_df, build_lexicon(empty_df, str(tmp_path)))
        ).collect()
        == []
    )
    ids_df = create_test_df(
        spark, [(1, None), (2, [64, None, -5, 1 << 40, 65])], "n int, ids array<long>"
    )
    assert decode_ids(ids_df, keep=["n"]).collect() == [(1, ""), (2, "ab")]
    with pytest.raises(ValueError, match="byte-level"):
        build_lexicon(empty_df, str(tmp_path), tokenizer_path("word_bpe_49k.json"))


def test_job_matches_reference_tokenizer(spark, medium_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in jobs.read_corpus_table(spark, medium_dir, "documents").collect():
        ids = reference_token_ids(row.text)
        expected.append(
            (
                row.doc_id,
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(row.text),
            )
        )
    actual = jobs.bpe_round_trip(spark, medium_dir).collect()
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert (
        0 < sum(row.n_unseen for row in actual) < sum(row.n_words for row in actual) / 4
    )
