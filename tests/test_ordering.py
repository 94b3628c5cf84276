"""Tests that the skew-resistant operators match their simple, single-task equivalents."""

from __future__ import annotations

import statistics
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from palaver.operators.groups import salt, summarize_groups, top_k, with_group_totals
from palaver.operators.ordering import Ordering
from tests.builders import make_df, collect_sorted
from tests.compare import assert_same_rows

SCHEMA = "key int, position bigint, value bigint"

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
keyed_values_strategy = st.dictionaries(
    st.tuples(st.integers(0, 2), st.integers(-20, 40)),
    st.none() | st.integers(0, 5),
    min_size=15,
).map(lambda entries: sorted((*sort_key, value) for sort_key, value in entries.items()))


def make_block_ordering() -> Ordering:
    return Ordering(["key"], ["position"], F.shiftright("position", 2))


def group_rows_by_key(rows: list[tuple]) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return list(groups.values())


@few_examples
@given(rows=keyed_values_strategy)
def test_with_neighbours_matches_lag_and_lead_across_blocks(spark, rows):
    expected = [
        (*row, prev_row and prev_row[1], next_row and next_row[1])
        for group in group_rows_by_key(rows)
        for prev_row, row, next_row in zip([None, *group], group, [*group[1:], None])
    ]
    result = make_block_ordering().with_neighbours(
        make_df(spark, SCHEMA, rows), "position"
    )
    assert (
        collect_sorted(
            result, "key", "position", "value", "prev.position", "next.position"
        )
        == expected
    )


@few_examples
@given(rows=keyed_values_strategy, backwards=st.booleans())
def test_running_counts_and_latest_values_carry_across_blocks(spark, rows, backwards):
    expected = []
    for group in group_rows_by_key(rows):
        n_large, latest = 0, None
        for key, position, value in reversed(group) if backwards else group:
            expected.append((key, position, value, n_large, latest))
            if value is not None:
                n_large, latest = n_large + (value > 2), value
    ordering = make_block_ordering().reversed() if backwards else make_block_ordering()
    result = ordering.with_earlier(
        make_df(spark, SCHEMA, rows),
        counts={"n_large": F.col("value") > 2},
        latest={"latest": F.col("value")},
    )
    assert_same_rows(collect_sorted(result), expected)


@few_examples
@given(rows=keyed_values_strategy)
def test_histogram_median_is_exact(spark, rows):
    rows = [row for row in rows if row[2] is not None]
    expected = []
    for group in group_rows_by_key(rows):
        values = [value for *_, value in group]
        mean_and_median = statistics.fmean(values), statistics.median(values)
        expected.append((group[0][0], len(values), *mean_and_median, max(values)))
    assert_same_rows(
        collect_sorted(
            summarize_groups(make_df(spark, SCHEMA, rows), ["key"], "value")
        ),
        expected,
    )


def test_row_numbers_are_consecutive(spark):
    df = make_df(
        spark, SCHEMA, [(1, position, None) for position in (-9, 0, 1, 50, 51, 400)]
    )
    numbered = make_block_ordering().with_number(df, "number")
    assert [number for _, number in collect_sorted(numbered, "position", "number")] == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize(
    ("combine", "expected"), [(F.sum, [5, 5, 12, 12]), (F.min, [2, 2, 5, 5])]
)
def test_group_totals_treat_null_as_a_key(spark, combine, expected):
    df = make_df(spark, SCHEMA, [(None, 1, 2), (None, 2, 3), (7, 3, 5), (7, 4, 7)])
    result = with_group_totals(
        df, ["key"], salt(df, "position"), total=(combine, "value")
    )
    assert [
        total for _, total in collect_sorted(result, "position", "total")
    ] == expected


def test_top_k_limits_each_group_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    result = top_k(df, ["key"], [F.desc("id")], 2)
    assert collect_sorted(result) == [(0, 96, 2), (0, 98, 1), (1, 97, 2), (1, 99, 1)]
    assert (
        "row_number(), 2, Partial"
        in result._jdf.queryExecution().executedPlan().toString()
    )
