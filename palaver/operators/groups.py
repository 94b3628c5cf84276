"""Per-group rankings, totals and medians that stay parallel under heavy data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palaver.session import shuffle_partitions
from palaver.workspace import materialize

Aggregate = Callable[[Column | str], Column]


def top_k(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered in a ``rank`` column.

    Because the limit is a literal, Spark prunes every group to ``k`` rows per task before the
    shuffle, for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_global_index(
    rows: DataFrame, index_col: str, *order_by: Column | str
) -> DataFrame:
    """Add a 0-based index using an eager distributed sort. The ordering must have no ties."""
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.withColumn(index_col, F.monotonically_increasing_id())
    )
    return make_ids_consecutive(materialized_df, index_col)


def make_ids_consecutive(materialized_df: DataFrame, id_col: str) -> DataFrame:
    """Renumber a materialized ``monotonically_increasing_id`` column from 0, preserving order."""
    # The upper bits hold the partition ID; the lower 33 bits hold the row number within it.
    rows = materialized_df.withColumn("_task", F.shiftright(id_col, 33))
    # One row per partition, which bounds the size of both the window and the broadcast.
    offset_sql = (
        "sum(count) OVER (ORDER BY _task) - count - shiftleft(_task, 33) AS _shift"
    )
    offsets = rows.groupBy("_task").count().selectExpr("_task", offset_sql)
    joined = rows.join(F.broadcast(offsets), "_task")
    return joined.withColumn(id_col, F.col(id_col) + F.col("_shift")).drop(
        "_task", "_shift"
    )


def salt(rows: DataFrame, column: str) -> Column:
    """Return a salt from the hash of ``column``, with as many buckets as shuffle partitions."""
    return F.pmod(F.xxhash64(column), F.lit(shuffle_partitions(rows)))


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    **totals: tuple[Aggregate, Column | str],
) -> DataFrame:
    """Add group-level aggregates to each row, such as ``size=(F.sum, "n")``.

    A window or a join on the keys would send a whole group to one task. Instead, each ``bucket`` of
    a group is aggregated, the partial results are merged, and the totals are joined back by bucket.
    Each aggregate must therefore be able to merge its own partial results, like ``sum``, ``min`` or
    ``max``. The input is read twice. Keys may be null.
    """
    bucketed = rows.withColumn("_piece", F.struct(*keys, bucket.alias("piece")))
    group_window = Window.partitionBy(*(f"_piece.{key}" for key in keys))
    partial_aggs = [
        agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items()
    ]
    final_aggs = [
        agg_fn(name).over(group_window).alias(name)
        for name, (agg_fn, _) in totals.items()
    ]
    group_totals = (
        bucketed.groupBy("_piece").agg(*partial_aggs).select("_piece", *final_aggs)
    )
    return bucketed.join(group_totals, "_piece").drop("_piece")


def group_size() -> tuple[Aggregate, Column]:
    """Return the ``with_group_totals`` aggregate that counts a group's rows."""
    return F.sum, F.lit(1)


def look_up(rows: DataFrame, aggregated: DataFrame, *keys: str) -> DataFrame:
    """Left-join an aggregate on null-safe keys in a way that lets Spark split a hot key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    Wrapping the keys in a struct forces a shuffle after the aggregate, which plain keys would not.
    """
    join_key = F.struct(*keys)
    lookup_df = aggregated.withColumn("_key", join_key).drop(*keys)
    return (
        rows.withColumn("_key", join_key).join(lookup_df, "_key", "left").drop("_key")
    )


def summarize_groups(
    rows: DataFrame, keys: Sequence[str], value_col: str, **counts: Column
) -> DataFrame:
    """Compute ``n``, ``mean``, exact ``median`` and ``max`` of a non-null column per group.

    Each entry in ``counts`` adds a column counting the group's rows that match a condition.

    Equal values are pre-aggregated, so a task sorts a group's histogram rather than its rows.
    For delays between consecutive messages the histogram is small however busy the chat: they sum
    to the chat's lifetime, so a year has at most about 250,000 distinct millisecond values.
    """
    histogram = rows.groupBy(*keys, F.col(value_col).alias("value")).agg(
        F.count("*").alias("n"),
        *(F.count_if(cond).alias(name) for name, cond in counts.items()),
    )
    value_window = Window.partitionBy(*keys).orderBy("value")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("n").over(value_window.rowsBetween(start, 0)),
            "total": F.sum("n").over(value_window.rowsBetween(start, end)),
        }
    )
    return cumulative.groupBy(*keys).agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(value * n) / sum(n) AS mean"),
        F.expr(
            "avg(value) FILTER (WHERE total BETWEEN 2 * (up_to - n) AND 2 * up_to) AS median"
        ),
        F.expr("max(value) AS max"),
        *(F.sum(name).alias(name) for name in counts),
    )
