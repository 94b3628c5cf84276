"""Partition-local aggregation over blocks of messages.

A chat has far more distinct words than messages, so shuffling word counts is much more expensive
than shuffling the text. Assembly leaves each block of a chat's lines in one partition, and most
chats fit in a single block. Adding the block to the grouping keys therefore avoids a shuffle and
gives final results for those chats. Only the partial results of multi-block chats need merging.
Large inputs are first repartitioned by block so that each task counts a bounded amount of text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palaver.operators.groups import top_k
from palaver.operators.ordering import Ordering, line_block
from palaver.operators.sizing import spread, estimate_text_tasks

BLOCK_COLUMN = "seq_block"
BLOCK_KEYS = ("chat_id", BLOCK_COLUMN)


def with_block(messages: DataFrame) -> DataFrame:
    """Add ``seq_block`` if missing. An existing one is kept, as Spark may partition by it already."""
    return (
        messages
        if BLOCK_COLUMN in messages.columns
        else messages.withColumn(BLOCK_COLUMN, line_block("seq"))
    )


def message_order() -> Ordering:
    """Return the ordering of a chat's messages by ``seq``, using the blocks from ``with_block``."""
    return Ordering(["chat_id"], ["seq"], F.col(BLOCK_COLUMN))


def in_blocks(messages: DataFrame, *columns: str) -> DataFrame:
    """Select the sender and given columns, partitioned by block for reuse across several passes."""
    partitioned = spread(
        with_block(messages), *BLOCK_KEYS, tasks=estimate_text_tasks(messages)
    )
    partitioned = partitioned.select(*BLOCK_KEYS, "sender", *columns)
    # Always true. Referencing every column prevents pruning, so all passes reuse the same exchange.
    return partitioned.filter(f"sender >= '' OR hash({', '.join(columns)}) = 0")


def partition_and_mark_blocks(
    messages: DataFrame, *columns: str, lines: DataFrame | None = None
) -> DataFrame:
    """Like ``in_blocks`` for one pass, adding ``is_whole``: whether the block is the entire chat.

    The flag depends only on chat IDs and block numbers, and is cheapest to compute from the source
    ``lines`` of the messages. Messages that are already marked are not repartitioned.
    """
    if {BLOCK_COLUMN, "is_whole"} <= set(messages.columns):
        return messages.select(*BLOCK_KEYS, "sender", *columns, "is_whole")
    if BLOCK_COLUMN in messages.columns:
        partitioned = spread(messages, *BLOCK_KEYS)
        blocks = messages
    else:
        partitioned = blocks = in_blocks(messages, *columns)
    if lines is not None:
        blocks = lines.select("chat_id", line_block("line_no").alias(BLOCK_COLUMN))
    single_block_chats = (
        blocks.groupBy("chat_id")
        .agg(
            F.expr(f"min({BLOCK_COLUMN}) AS {BLOCK_COLUMN}"),
            F.expr(f"min({BLOCK_COLUMN}) = max({BLOCK_COLUMN}) AS is_whole"),
        )
        .filter("is_whole")
    )
    marked = partitioned.join(single_block_chats, list(BLOCK_KEYS), "left")
    return marked.selectExpr(
        *BLOCK_KEYS, "sender", *columns, "is_whole IS NOT NULL AS is_whole"
    )


def count_in_blocks(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``n`` by block, sender and ``keys``. The input must have an ``is_whole`` column.

    This runs as a hash aggregate that can spill to disk and requires no shuffle.
    """
    return items.groupBy(*BLOCK_KEYS, "is_whole", "sender", *keys).agg(
        F.expr("sum(n) AS n")
    )


def contenders(
    counts: DataFrame,
    limit: Column,
    longest: int,
    rivals: Sequence[str] = (),
    is_final: str = "is_whole",
) -> DataFrame:
    """Roll sender counts up to chat level (null sender) and keep only the top-k candidates.

    An item with a final count is pruned if at least ``limit`` items with the same ``rivals`` column
    values outrank it in its scope. Most items have a single sender, and anything that outranks them
    for that sender also does so at chat level. Their chat-level row is therefore emitted only if
    they are not pruned.

    No row's ``limit`` may exceed ``longest``, the per-group limit Spark applies after sorting.
    """
    # Put each partial count in its own group so that it is never pruned.
    group_keys = [*BLOCK_KEYS, "sender", *rivals, F.expr(f"if({is_final}, NULL, item)")]
    # Spark compares the first sort key without reading the rows, so lead with a hash of the group.
    partition_keys = [F.xxhash64(*group_keys), *group_keys]
    sort_order = [F.desc("n"), "item"]
    ranked = top_k(
        _roll_up_senders(counts, [*rivals, "item"]),
        partition_keys,
        sort_order,
        max(longest, 1),
    )
    exploded = ranked.selectExpr(
        "* EXCEPT (sender, is_alone)", _explode_scopes_sql("is_alone")
    )
    return exploded.filter(~F.expr(is_final) | (F.col("rank") <= limit)).drop("rank")


def _roll_up_senders(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a total row for each item with multiple senders in a block. Flag others ``is_alone``."""
    keys_sql = ", ".join([*BLOCK_KEYS, *keys])
    window_sql = f"OVER (PARTITION BY xxhash64({keys_sql}), {keys_sql})"
    is_single_sender = f"count(*) {window_sql} = 1 AS is_alone"
    is_first_sender = f"min(sender) {window_sql} = sender AS leads"
    return (
        counts.selectExpr(
            "*", f"sum(n) {window_sql} AS total", is_single_sender, is_first_sender
        )
        .selectExpr(
            "* EXCEPT (sender, leads)", _explode_scopes_sql("leads AND NOT is_alone")
        )
        .selectExpr("* EXCEPT (n, total)", "if(sender IS NULL, total, n) AS n")
    )


def _explode_scopes_sql(condition: str) -> str:
    return f"explode(if({condition}, array(sender, NULL), array(sender))) AS sender"
