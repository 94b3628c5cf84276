"""Synthetic test documents and reference implementations for the corpus operators."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from functools import cache

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from palaver.llm.definitions import get_reference_query
from palaver.llm.tokens import DEFAULT_TOKENIZER

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = "node root cluster data spans kept row score start version label side lane a".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "?!",
    "a",
    "é",
    "日本語、テキスト",
    "😂 x\x00y",
    "İß Σ ",
]


def random_text(
    seed: object, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwé"
) -> str:
    """Generate seeded random words, varied enough that n-grams do not repeat by chance."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def mutate_text(text: str, seed: object, rate: float) -> str:
    """Apply a random substitution, deletion or insertion at each word with probability ``rate``."""
    rng, output_words = random.Random(str(seed)), []
    for word in text.split():
        new_word = random_text(rng.random(), 1)
        output_words += (
            rng.choice([[new_word], [], [word, new_word]])
            if rng.random() < rate
            else [word]
        )
    return " ".join(output_words)


def create_test_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns that operators must tolerate."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a test DataFrame from ``(doc_id, text)`` rows."""
    return create_test_df(spark, rows, "doc_id bigint, text string")


def words(text: str | None) -> list[str]:
    """Split text into lowercase alphanumeric words."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple]:
    """Map each node ID to its degree and the smallest ID in its connected component."""
    neighbours: dict[int, set] = {node: set() for node in ids}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots: dict[int, int] = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return {node: (len(neighbours[node]), roots[node]) for node in neighbours}


def unpack_sequences(
    sequences: Iterable[Row], eos_id: int = 50256
) -> dict[int, list[int]]:
    """Reassemble each document's token IDs, checking attention masks, padding and the EOS token."""
    ids_by_doc: dict[int, list[int]] = {}
    for row in sorted(sequences):
        padding, ids = row.padded_length - row.n_tokens, ids_by_doc.setdefault(
            row.doc_id, []
        )
        assert row.attention_mask == [True] * row.n_tokens + [False] * padding
        assert row.input_ids[row.n_tokens :] == [
            eos_id
        ] * padding and row.first_token == len(ids)
        ids += row.input_ids[: row.n_tokens]
    assert all(ids[-1] == eos_id for ids in ids_by_doc.values())
    return {doc_id: ids[:-1] for doc_id, ids in ids_by_doc.items()}


def assert_matches_reference_sql(
    result_df: DataFrame, name: str, data_dir: str
) -> None:
    """Assert that a job's result matches its reference SQL query."""
    assert_matches_sql(result_df, get_reference_query(name), data_dir)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result is non-empty and matches a DuckDB query's column names, types and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        tables = result_df.toArrow(), connection.sql(sql).to_arrow_table()
    actual, expected = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert actual == expected
    actual, expected = (
        sorted(tuple(row.values()) for row in table.to_pylist()) for table in tables
    )
    assert actual and actual == expected


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of a tokenizer file in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    """Encode the full text with the tokenizers library and return its token IDs."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))
