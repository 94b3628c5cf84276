"""Tests for the corpus pipeline stages. "grrr" is a synthetic stand-in for a toxic word."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from palaver.workspace import materialize, scratch_scope
from tests.llm.corpus import (
    mutate_text,
    random_text,
    create_test_df,
    tokenizer_path,
    unpack_sequences,
)

SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint"
ITEM = random_text("item", 30)
PASSAGE = random_text("passage", 60)


def make_toxic_text(seed):
    return " grrr ".join(random_text((seed, n), 10) for n in range(5))


def make_document_rows(texts):
    return [(doc_id, text, None, text and len(text) or 0) for doc_id, text in texts]


TEXTS = {
    1: random_text(1, 300),
    2: mutate_text(random_text(1, 300), 0, 0.005),
    3: random_text(1, 300),
    4: make_toxic_text("new"),
    5: f"{random_text(5, 100)}[{PASSAGE}]",
    6: f"{random_text(6, 100)}({PASSAGE})",
    7: f"{random_text(7, 100)} {mutate_text(ITEM, 1, 0.1)}",
    8: None,
    9: "",
    10: random_text(10, 30_000),
    11: PASSAGE[:200],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labeled_texts = {
        n: make_toxic_text(n) if n % 5 == 0 else random_text(n, 50)
        for n in range(100, 200)
    }
    texts = [
        *TEXTS.items(),
        (10, TEXTS[10]),
        (None, random_text(0, 50)),
        *labeled_texts.items(),
    ]
    tables = {
        "documents": create_test_df(spark, make_document_rows(texts), SCHEMA),
        "labels": create_test_df(
            spark,
            [(n, int(n % 5 == 0)) for n in labeled_texts],
            "doc_id long, toxic int",
        ),
        "benchmark": create_test_df(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_filters_documents_and_matches_full_run(spark, folder, tmp_path):
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.schema == input_df.schema
        ids = sorted(row.doc_id for row in docs_df.collect())
        assert ids[-80:] == [n for n in range(100, 200) if n % 5]
        ids_by_stage[name] = ids[:-80]
    assert ids_by_stage == {
        "toxicity": [1, 2, 3, 5, 6, 7, 8, 9, 10, 10, 11],
        "near_duplicates": [1, 5, 6, 7, 8, 10, 11],
        "repeated_passages": [1, 5, 6, 7, 8, 10],
        "decontamination": [1, 5, 6, 8, 10],
    }
    rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert rows_by_id[6][:4] == make_document_rows([(6, f"{random_text(6, 100)}()")])[0]
    assert [rows_by_id[n].text for n in (1, 5, 8, 10)] == [
        TEXTS[n] for n in (1, 5, 8, 10)
    ]
    with scratch_scope():
        batches_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    decode = Tokenizer.from_file(tokenizer_path()).decode
    decoded = {
        doc_id: decode(ids)
        for doc_id, ids in unpack_sequences(batches_df.collect()).items()
    }
    assert decoded == {doc_id: row.text or "" for doc_id, row in rows_by_id.items()}
    stored_rows = (
        pq.read_table(tmp_path / "documents/rows").sort_by("doc_id").to_pylist()
    )
    assert stored_rows == [rows_by_id[doc_id].asDict() for doc_id in sorted(rows_by_id)]


def test_repeat_removal_does_not_mask_fuzzy_contamination(spark, tmp_path):
    item = random_text("long item", 60)
    copies = [item, item, *(mutate_text(item, n, 0.15) for n in range(40))]
    texts = [
        (n, f"{random_text(n, 50)} {copy} {random_text(-n - 1, 50)}")
        for n, copy in enumerate(copies)
    ]
    docs_df = create_test_df(
        spark, make_document_rows([*texts, (99, random_text(99, 100))]), SCHEMA
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = create_test_df(spark, [(1, item)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[2:4]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
    assert sorted(row.doc_id for row in docs_df.collect()) == [1, 99]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    edge_case_df = create_test_df(
        spark, make_document_rows([(None, "a"), (1, None), (1, None), (2, "?")]), SCHEMA
    )
    deduplicates_ids = name in ("near_duplicates", "packing")
    ids = sorted(row.doc_id for row in stage(spark, edge_case_df, folder).collect())
    assert ids == ([1, 2] if deduplicates_ids else [1, 1, 2])
    assert stage(spark, edge_case_df.limit(0), folder).collect() == []
