"""Tests for word hashing, shingling and connected components."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from palaver.llm.links import components
from palaver.llm.words import HashedWords
from tests.llm.corpus import reference_components, words


@settings(deadline=None)
@given(st.lists(st.text("aAbé É1_.\n\x00×—日😂 ", max_size=30), min_size=1, max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashed = HashedWords(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in words(text)]
    assert hashed.counts.tolist() == [len(words(text)) for text in texts]
    pairs = set(zip(expected, hashed.hashes.tolist()))
    assert len(pairs) == len(set(expected)) == len(set(hashed.hashes.tolist()))


def test_combining_marks_and_non_bmp_letters_are_word_characters():
    texts = ["किताब", "कुतुब", "cafe\u0301s", "cafes", "𝐬𝐚𝐥𝐞", "𝐬𝐚𝐯𝐞", "𠮷田", "田"]
    hashed = HashedWords(pa.array([*texts, "❤\ufe0f 😂 \U0010ffff"]))
    assert hashed.counts.tolist() == [1] * len(texts) + [0]
    assert len(set(hashed.hashes.tolist())) == len(texts)


def test_long_word_hash_depends_on_every_character():
    variants = ["a" * n + "b" + "a" * (99 - n) for n in range(100)]
    assert len(set(HashedWords(pa.array([" ".join(variants)])).hashes.tolist())) == 100


def test_short_and_wordless_texts_have_one_shingle():
    texts = ["a b c d e f", "A, b", "a b", "b a", "?!", "?", ""]
    shingles, offsets = HashedWords(pa.array(texts)).shingles(5)
    assert offsets.tolist() == [0, 2, 3, 4, 5, 6, 7, 8]
    assert shingles[2] == shingles[3] and len(set(shingles.tolist())) == 7


@pytest.mark.parametrize("task_edges", [0, 10_000])
def test_join_based_and_single_task_components_match_reference(spark, task_edges):
    rng = random.Random(1)
    edges = [(rng.randint(-150, 150), rng.randint(-150, 150)) for _ in range(170)]
    components_df = components(
        spark.createDataFrame(edges, "a bigint, b bigint"), task_edges
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(components_df.collect()) == sorted(
        (node, root) for node, (_, root) in expected.items()
    )
