"""Tests for language identification, including accuracy on held-out documents."""

from __future__ import annotations

import zlib

import pytest
import zstandard

from palaver.llm import jobs
from palaver.llm.language import (
    LanguageDictionaries,
    fit_dictionaries,
    identify_languages,
)
from tests.llm.corpus import documents, random_text, create_test_df, words


def create_examples_df(spark, rows):
    return create_test_df(spark, rows, "text string, lang string")


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    labels_df = jobs.read_corpus_table(spark, medium_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        jobs.document_languages(spark, medium_dir).join(labels_df, "doc_id").collect()
    )
    assert len(rows) == labels_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_mixed_languages_are_weighted_by_length_and_match_reference(spark, medium_dir):
    train_df = jobs.read_corpus_table(spark, medium_dir, "documents")
    model = fit_dictionaries(train_df)
    words_by_lang = {}
    for row in train_df.filter("n_chars > 1500").orderBy("doc_id").collect():
        words_by_lang.setdefault(
            row.lang, [word for word in words(row.text) if word.isalpha()]
        )
    english = words_by_lang["en"][:30]
    french = words_by_lang["fr"][:90]
    mixed_texts = [
        " ".join(english * a + french * b) for a, b in [(100, 1), (1, 1), (100, 200)]
    ]
    actual = sorted(
        identify_languages(documents(spark, enumerate(mixed_texts)), model).collect()
    )
    assert [row.lang for row in actual] == ["en", "fr", "fr"]

    params = zstandard.ZstdCompressionParameters.from_level(
        -1, min_match=5, hash_log=16
    )
    for row, text in zip(actual, mixed_texts):
        data, sizes = f" {text} ".encode(), []
        for lang, content in model.contents.items():
            zstd_dict = zstandard.ZstdCompressionDict(
                content + bytes(64), zstandard.DICT_TYPE_RAWCONTENT
            )
            zstd_dict.precompute_compress(compression_params=params)
            compress = zstandard.ZstdCompressor(
                dict_data=zstd_dict, compression_params=params
            ).compress
            frames = (
                data[offset : offset + 256] + bytes(64)
                for offset in range(0, len(data), 256)
            )
            sizes.append((sum(len(compress(frame)) for frame in frames), lang))
        (best_size, lang), (second_size, _) = sorted(sizes)[:2]
        assert (row.best_lang, row.margin) == (lang, 1 - best_size / second_size)


def test_handles_edge_case_rows_ties_and_low_margins(spark):
    rows = [(random_text(n, 60, "abc"), "one") for n in range(30)]
    rows += [(random_text(n, 60, "xyz"), "two") for n in range(40)]
    model = fit_dictionaries(create_examples_df(spark, rows))
    noisy_rows = [
        *rows[::-1],
        *[rows[0]] * 500,
        (None, "three"),
        ("123", "three"),
        ("abc", None),
    ]
    assert fit_dictionaries(create_examples_df(spark, noisy_rows)) == model

    text = random_text("new", 50, "abc")
    docs = [(1, text), (1, text), (None, random_text("long", 50_000, "xyz")), (2, "é")]
    docs += [(3, None), (4, ""), (5, "12 ?! 😂")]
    actual = (
        identify_languages(documents(spark, docs), model).orderBy("doc_id").collect()
    )
    assert [row.best_lang for row in actual[:3]] == ["two", "one", "one"]
    assert all(row.lang == row.best_lang for row in actual[:3])
    assert actual[3] == (2, "two", 0.0, 0.5, "und")
    assert actual[4:] == [(doc_id, "und", 0.0, 0.0, "und") for doc_id in (3, 4, 5)]


@pytest.mark.parametrize("size", [1, 5, 6, 7, 10, 100])
def test_dictionary_ends_with_highest_document_frequency_words(spark, size):
    rows = [
        ("Né " + "filler " * 5000 + "last!", "one"),
        ("last, né", "one"),
        ("LAST", "one"),
    ]
    model = fit_dictionaries(create_examples_df(spark, rows), dictionary_bytes=size)
    assert model.contents == {"one": " filler né last ".encode()[-size:]}


def test_handles_zero_one_and_too_many_languages(spark):
    docs_df = documents(spark, [(1, "word")])
    empty_model = fit_dictionaries(create_examples_df(spark, []))
    assert identify_languages(docs_df, empty_model).collect() == [
        (1, "und", 0.0, 0.0, "und")
    ]
    single_lang_model = LanguageDictionaries({"one": b"a"})
    assert identify_languages(docs_df, single_lang_model).collect() == [
        (1, "one", 1.0, 1.0, "one")
    ]
    assert identify_languages(documents(spark, []), single_lang_model).collect() == []
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_dictionaries(
            create_examples_df(spark, [("a", "1"), ("b", "2"), ("c", "3")]),
            max_languages=2,
        )
