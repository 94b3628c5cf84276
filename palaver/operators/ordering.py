"""Order-dependent columns for groups that are too large for one task.

A window partitioned by chat sorts the whole chat in a single task, and one chat may hold a third
of all rows. ``Ordering`` splits each group into consecutive blocks instead. The window runs on
each block separately, and only one or two rows per block are shuffled together to propagate values
across block boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palaver.session import shuffle_partitions

# Each block of an export spans 2 ** 12 line numbers.
LINE_BLOCK_BITS = 12

# Range sampling: the number of ranges, and the number of sampled rows per range.
_RANGES_PER_TASK = 8
_MAX_RANGES = 16384
_NUM_SAMPLES = 16
_FULL_PRECISION_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_BLOCK_COLUMN = "_block"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def line_block(line_no: Column | str) -> Column:
    """Return the block ID for a line number or a message's ``seq``."""
    # Non-nullable, so a join on it infers no null filter that would prevent shuffle reuse.
    return F.coalesce(F.shiftright(line_no, LINE_BLOCK_BITS), F.lit(0))


@dataclass(frozen=True, eq=False)
class Ordering:
    """The sort order of rows within groups, and how the groups are split into blocks.

    Attributes:
        keys: the grouping columns. Rows with a null key are dropped.
        order: the sort columns within a group. They must not produce ties.
        block: a non-null block ID expression that is non-decreasing in that order.
        descending: whether to sort each group in descending order.
        cuts: for a ``by_range`` ordering, the key and sort values at which blocks begin.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column
    descending: bool = False
    cuts: Column | None = None

    @classmethod
    def by_line(cls, *keys: str, position: str = "seq") -> Ordering:
        """Create an ordering by line number within an export."""
        return cls(keys, [position], line_block(position))

    @classmethod
    def by_range(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        min_tasks: int = 0,
    ) -> Ordering:
        """Create an ordering on any columns, with evenly sized blocks for data distributed like ``df``.

        As in a distributed sort, the range boundaries come from a small, eagerly drawn sample. They
        follow the data distribution: most groups stay in one block, and even a burst of rows with
        one timestamp is split. The sample only affects load balancing, never results. There are
        enough blocks for the number of shuffle partitions, or for ``min_tasks`` if that is larger.
        """
        sort_key = F.struct(*keys, *order)
        n_ranges = min(
            _RANGES_PER_TASK * max(min_tasks, shuffle_partitions(df)), _MAX_RANGES
        )
        fraction = min(1.0, n_ranges * _NUM_SAMPLES / max(df.count(), 1))
        sample = df.sample(fraction=fraction, seed=0).select(sort_key.alias("at"))
        # A boundary is needed only where a single group fills the entire preceding range.
        same_group = " AND ".join(
            f"at.{key} = get(drawn, i - {_NUM_SAMPLES}).{key}" for key in keys
        )
        bounds_df = sample.selectExpr(
            "sort_array(collect_set(at)) AS drawn"
        ).selectExpr(
            f"filter(drawn, (at, i) -> i % {_NUM_SAMPLES} = 0 AND {same_group}) AS cuts"
        )
        n_bounds, bounds_json = bounds_df.select(
            F.size("cuts"), F.to_json("cuts", _FULL_PRECISION_OPTIONS)
        ).first()
        bounds = F.from_json(
            F.lit(bounds_json),
            bounds_df.schema["cuts"].dataType,
            _FULL_PRECISION_OPTIONS,
        )
        # Binary search for the number of boundaries at or before each row.
        steps = F.lit(
            [1 << bit for bit in reversed(range(max(n_bounds, 1).bit_length()))]
        )
        block = F.aggregate(
            steps,
            F.lit(0),
            lambda acc, step: F.when(
                F.get(bounds, acc + step - 1) <= sort_key, acc + step
            ).otherwise(acc),
        )
        return cls(keys, order, block, cuts=bounds)

    def is_whole(self) -> Column:
        """Return whether a row's block holds its entire group, i.e. neither boundary splits it."""
        split_at_start, split_at_end = (
            reduce(and_, (bound[key].eqNullSafe(F.col(key)) for key in self.keys))
            for bound in (
                F.get(self.cuts, self.block - 1),
                F.get(self.cuts, self.block),
            )
        )
        return ~(split_at_start | split_at_end)

    def reversed(self) -> Ordering:
        """Return the reverse ordering, in which ``with_earlier`` looks at the following rows."""
        return replace(self, descending=not self.descending)

    def in_blocks(self, df: DataFrame) -> DataFrame:
        """Repartition so that each block is in a single partition.

        ``with_earlier`` reads its input twice. If it references every column, both passes reuse
        this shuffle, and the upstream plan runs only once.
        """
        return df.repartition(*self.keys, self.block)

    def with_neighbours(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``prev`` and ``next`` structs holding the given columns of the adjacent rows.

        They are null at the ends of a group. One window resolves the rows inside a block; a second
        window, over only the first and last row of each block, fills in their missing neighbours.
        """
        struct_sql = f"struct({', '.join(columns)})"
        block_window = self._over([*self.keys, _BLOCK_COLUMN], self.order)
        group_window = self._over(self.keys, self.order)
        windowed = self._with_block(df).selectExpr(
            f"* EXCEPT ({_BLOCK_COLUMN})",
            f"lag({struct_sql}) {block_window} AS prev",
            f"lead({struct_sql}) {block_window} AS next",
        )
        boundary_rows = windowed.filter("prev IS NULL OR next IS NULL").selectExpr(
            "* EXCEPT (prev, next)",
            f"nvl(prev, lag({struct_sql}) {group_window}) AS prev",
            f"nvl(next, lead({struct_sql}) {group_window}) AS next",
        )
        return windowed.filter("prev IS NOT NULL AND next IS NOT NULL").unionByName(
            boundary_rows
        )

    def with_earlier(
        self,
        df: DataFrame,
        *,
        counts: Mapping[str, Column] | None = None,
        latest: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running aggregates over the strictly preceding rows of each group.

        Args:
            df: the input rows.
            counts: maps each new column to a condition; the column counts the matching rows.
            latest: maps each new column to an expression; the column holds its last non-null value.
        """
        counts, latest = counts or {}, latest or {}
        block_keys = [*self.keys, _BLOCK_COLUMN]
        preceding_rows = self._over(block_keys, self.order, _PRECEDING_ROWS_FRAME)
        preceding_blocks = self._over(self.keys, [_BLOCK_COLUMN], _PRECEDING_ROWS_FRAME)
        last_by = "min_by" if self.descending else "max_by"
        order_sql = ", ".join(self.order)

        local_exprs = []
        block_aggs = []
        carry_exprs = []
        final_exprs = []
        for name in counts:
            local_exprs.append(f"count_if({name}) {preceding_rows} AS _own_{name}")
            block_aggs.append(f"count_if({name}) AS {name}")
            carry_exprs.append(f"sum({name}) {preceding_blocks} AS _carried_{name}")
            final_exprs.append(f"_own_{name} + nvl(_carried_{name}, 0) AS {name}")
        for name in latest:
            local_exprs.append(
                f"last({name}) IGNORE NULLS {preceding_rows} AS _own_{name}"
            )
            block_aggs.append(
                f"{last_by}({name}, nvl2({name}, ({order_sql}), NULL)) AS {name}"
            )
            carry_exprs.append(
                f"last({name}) IGNORE NULLS {preceding_blocks} AS _carried_{name}"
            )
            final_exprs.append(f"nvl(_own_{name}, _carried_{name}) AS {name}")

        blocked_df = self._with_block(df).withColumns({**counts, **latest})
        carry_df = (
            blocked_df.groupBy(*block_keys)
            .agg(*map(F.expr, block_aggs))
            .selectExpr(
                *block_keys,
                *carry_exprs,
                f"count(*) {preceding_blocks} AS _earlier_blocks",
            )
            .filter("_earlier_blocks > 0")
        )
        return (
            blocked_df.selectExpr("*", *local_exprs)
            .join(carry_df, block_keys, "left")
            .selectExpr(*(f"`{name}`" for name in df.columns), *final_exprs)
        )

    def with_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based, 64-bit row number within each group."""
        counted = self.with_earlier(df, counts={output_col: F.lit(True)})
        return counted.withColumn(output_col, F.col(output_col) + 1)

    def _with_block(self, df: DataFrame) -> DataFrame:
        # A join would infer this filter for only one of the two passes, preventing shuffle reuse.
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in self.keys)
        return df.filter(keys_not_null).withColumn(_BLOCK_COLUMN, self.block)

    def _over(self, keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
        sort_exprs = (
            f"{name} {'DESC' if self.descending else 'ASC'}" for name in order
        )
        return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(sort_exprs)} {frame})"
